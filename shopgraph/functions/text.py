"""String cleaning functions.

*Trimming* removes leading and trailing spaces, matching the planning database. *Stripping* removes leading and trailing
Unicode whitespace, which is how graph keys are normalized. A string is *blank* if it is null or empty after stripping.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# The planning database's sentinel value for an unset datetime.
ZERO_DATETIME = "0000-00-00 00:00:00"

# Characters with the Unicode White_Space property, escaped for a SQL string literal.
_WHITESPACE_CHARS = (
    r"\u0009\u000A\u000B\u000C\u000D\u0020\u0085\u00A0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008"
    r"\u2009\u200A\u2028\u2029\u202F\u205F\u3000"
)


def stripped(text: str) -> Column:
    """Strip surrounding whitespace, returning null for blank strings."""
    # Fast path: nearly every key starts and ends with visible ASCII, and checking two bytes is far cheaper than btrim.
    last_byte_sql = f"substring(binary({text}), -1)"
    is_clean_sql = f"{text} >= '!' AND {text} < '~' AND {last_byte_sql} >= binary('!') AND {last_byte_sql} <= binary('~')"
    return F.expr(
        f"IF({is_clean_sql}, {text}, nullif(btrim({text}, '{_WHITESPACE_CHARS}'), ''))"
    )


def strip_columns(**source_cols: str) -> list[Column]:
    """Strip each source column and alias it to its keyword argument name."""
    return [
        stripped(source_col).alias(name) for name, source_col in source_cols.items()
    ]


def empty_to_null(text: str) -> Column:
    """Convert empty strings to null, leaving other values unchanged."""
    return F.expr(f"nullif({text}, '')")


def trimmed_or_null(text: str) -> Column:
    """Trim surrounding spaces, returning null if the result is empty."""
    return empty_to_null(f"trim({text})")


def zero_datetime_to_null(text: str) -> Column:
    """Convert the ``ZERO_DATETIME`` sentinel to null, leaving other values unchanged."""
    return F.expr(f"nullif({text}, '{ZERO_DATETIME}')")


def decoded(code: str, mapping: Mapping[str, str]) -> Column:
    """Map a trimmed one-letter code to its label, ignoring case. Unmapped values pass through; empty becomes null."""
    value = trimmed_or_null(code)
    matches = [
        F.when(value.isin(letter.upper(), letter.lower()), label)
        for letter, label in mapping.items()
    ]
    return F.coalesce(*matches, value)
