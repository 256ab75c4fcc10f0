"""Strict parsers for numbers, dates and timestamps. Surrounding whitespace is ignored and invalid input returns null.

Spark's casts accept far more than the file formats allow (``1d``, ``Infinity``, ``2025-7``), so each parser first
extracts the value with a regex and casts only the match.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR_MINUTE_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_SECOND_PATTERN = r":[0-5][0-9]"
_FRACTION_PATTERN = r"(?:\.[0-9]++)?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-](?:(?:0[0-9]|1[0-7]):[0-5][0-9]|18:00))"


def _extract_full_match_sql(text: str, pattern: str) -> str:
    """Build SQL that returns the first capture group if the stripped text fully matches, else an empty string."""
    return rf"regexp_extract({text}, r'(?U)\A\s*+{pattern}\s*+\z', 1)"


def _build_time_pattern(fractions: bool) -> str:
    return (
        _HOUR_MINUTE_PATTERN
        + _SECOND_PATTERN
        + (_FRACTION_PATTERN if fractions else "")
    )


def _parse_double_sql(text: str) -> str:
    return (
        f"try_cast({_extract_full_match_sql(text, f'({_NUMBER_PATTERN})')} AS double)"
    )


def to_number(text: str) -> Column:
    """Parse a finite double in decimal or scientific notation."""
    return F.expr(
        f"nullif(nullif({_parse_double_sql(text)}, double('inf')), double('-inf'))"
    )


def to_integer(text: str) -> Column:
    """Parse a number as a 64-bit integer, truncating toward zero: ``3.7`` gives 3. Overflow returns null."""
    integer_part_sql = _extract_full_match_sql(text, r"([+-]?[0-9]++)(?:\.[0-9]*+)?")
    bounded_double_sql = f"IF(abs({_parse_double_sql(text)}) < pow(2, 63), {_parse_double_sql(text)}, NULL)"
    return F.expr(
        f"coalesce(try_cast({integer_part_sql} AS bigint), try_cast({bounded_double_sql} AS bigint))"
    )


def to_decimal(text: str, precision: int = 18, scale: int = 6) -> Column:
    """Parse a number as a decimal, rounding half away from zero. Overflow returns null."""
    # Replace tiny values with zero before the cast, which would expand an exponent such as 1e-999999999 digit by digit.
    number_sql = f"IF(abs({_parse_double_sql(text)}) < 1e-{scale + 1}, '0', {_extract_full_match_sql(text, f'({_NUMBER_PATTERN})')})"
    return F.expr(f"try_cast({number_sql} AS decimal({precision}, {scale}))")


def leading_integer(text: str) -> Column:
    """Parse the leading digits of trimmed text: ``30b`` gives 30, ``x`` gives 0, and a minus or overflow gives null."""
    digits_sql = rf"concat('0', regexp_extract(trim({text}), r'\A\+?([0-9]*)', 1))"
    return F.expr(
        f"IF(startswith(trim({text}), '-'), NULL, try_cast({digits_sql} AS bigint))"
    )


def to_time(text: str, fractions: bool = False) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as ``timestamp_ntz``, optionally allowing fractional seconds."""
    return F.expr(
        f"try_cast({_extract_full_match_sql(text, f'({_DATE_PATTERN} {_build_time_pattern(fractions)})')} AS timestamp_ntz)"
    )


def to_date(text: str, fractions: bool = False) -> Column:
    """Parse a date from ``yyyy-MM-dd`` or the date part of ``yyyy-MM-dd HH:mm:ss``."""
    return F.expr(
        f"try_cast({_extract_full_match_sql(text, f'({_DATE_PATTERN})(?: {_build_time_pattern(fractions)})?')} AS date)"
    )


def to_instant(text: str) -> Column:
    """Parse an ISO 8601 timestamp, truncated to microseconds. Seconds are optional and the offset defaults to UTC."""
    is_complete_sql = rf"{text} RLIKE r'\A{_DATE_PATTERN}T{_build_time_pattern(True)}{_UTC_OFFSET_PATTERN}\z'"
    timestamp_sql = _extract_full_match_sql(
        text,
        f"({_DATE_PATTERN}T{_HOUR_MINUTE_PATTERN}(?:{_SECOND_PATTERN}{_FRACTION_PATTERN})?{_UTC_OFFSET_PATTERN}?)",
    )
    with_seconds_sql = (
        rf"regexp_replace({timestamp_sql}, r'(T{_HOUR_MINUTE_PATTERN})(?!:)', '$1:00')"
    )
    with_offset_sql = rf"regexp_replace({with_seconds_sql}, r'(T[0-9:.]+)\z', '$1Z')"
    return F.expr(
        f"try_cast(IF({is_complete_sql}, {text}, {with_offset_sql}) AS timestamp)"
    )
