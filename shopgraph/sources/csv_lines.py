"""Strict parsing of raw CSV records stored as table rows, from any number of files with different layouts.

Spark's CSV reader applies one schema to all files and parses malformed quoting leniently. Here column positions come
from each file's own header, and records with malformed quoting are rejected. Input rows are ``(folder_name,
file_path, line_no, line_text)``, and line 1 is the file's header.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopgraph.operators.frames import with_column_no_pushdown
from shopgraph.operators.skew import skew_safe_join

FILE_KEY_COLUMNS = ("folder_name", "file_path")

# A cell is either fully enclosed in double quotes, with inner quotes doubled, or contains no quotes or commas.
CELL_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'

_STRIP_BOM_SQL = r"regexp_replace(line_text, r'\A\x{FEFF}', '')"
_IS_DATA_LINE_SQL = "line_no > 1 AND line_text <> ''"
_FIELD_TYPE = "struct<name: string, aliases: array<string>, required: boolean>"
_LAYOUTS_TYPE = f"map<string, struct<kind: string, fields: array<{_FIELD_TYPE}>>>"


@dataclass(frozen=True)
class Field:
    """A record field. Its value is the first non-empty cell among the columns named in ``aliases``."""

    name: str
    aliases: Sequence[str]
    required: bool = False


@dataclass(frozen=True)
class Layout:
    """The fields to read from files of a given ``kind``."""

    kind: str
    fields: Sequence[Field]


def ascii_lower(expr: str) -> str:
    """Return a SQL expression that lowercases only the ASCII letters in ``expr``."""
    return f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')"


def _is_well_formed(expr: str) -> str:
    return rf"""(NOT contains({expr}, '"') OR {expr} RLIKE r'\A{CELL_PATTERN}(?:,{CELL_PATTERN})*+\z')"""


def _split_cells(expr: str) -> str:
    unquote_sql = """IF(startswith(cell, '"'), replace(substring(cell, 2, length(cell) - 2), '""', '"'), cell)"""
    split_quoted_sql = rf"transform(regexp_extract_all(concat({expr}, ','), r'\G({CELL_PATTERN}),', 1), cell -> {unquote_sql})"
    return f"""IF(contains({expr}, '"'), {split_quoted_sql}, split({expr}, ','))"""


def describe_files(
    lines_df: DataFrame,
    layouts: Mapping[str, Layout],
    layout_key: Column,
    ignore_case: bool,
) -> DataFrame:
    """Return one row per file: ``kind``, header ``names``, each field's column indexes (``places``) and line counts.

    ``layout_key`` selects the file's layout, and ``kind`` is null if none matches. ``names`` is null if line 1 is
    missing, empty or malformed. An alias resolves to the first column with that exact name. With ``ignore_case``, it
    falls back to the first ASCII case-insensitive match. ``digest`` is an order-independent checksum of the lines
    after the header.
    """
    file_stats_df = lines_df.groupBy(*FILE_KEY_COLUMNS).agg(
        F.expr(f"max(IF(line_no = 1, {_STRIP_BOM_SQL}, NULL)) AS header"),
        F.max("line_no").alias("last_line_no"),
        F.expr(f"count_if({_IS_DATA_LINE_SQL}) AS body_lines"),
        F.expr(
            f"count_if({_IS_DATA_LINE_SQL} AND NOT {_is_well_formed('line_text')}) AS malformed_lines"
        ),
        F.expr(
            "sum(IF(line_no > 1, CAST(xxhash64(line_text) AS decimal(28)), 0)) AS digest"
        ),
        F.expr("bit_xor(xxhash64(line_no, line_text)) AS ordered_digest"),
    )
    layout_map = F.from_json(
        F.lit(json.dumps({key: asdict(layout) for key, layout in layouts.items()})),
        _LAYOUTS_TYPE,
    )
    names_sql = f"IF(header <> '' AND {_is_well_formed('header')}, {_split_cells('header')}, NULL)"
    position_sql = "nullif(array_position(names, alias), 0)"
    if ignore_case:
        ignore_case_sql = f"array_position(transform(names, name -> {ascii_lower('name')}), {ascii_lower('alias')})"
        position_sql = f"coalesce({position_sql}, nullif({ignore_case_sql}, 0))"
    indexes_sql = f"transform(layout.fields, field -> array_compact(transform(field.aliases, alias -> int({position_sql}) - 1)))"
    metadata_df = file_stats_df.withColumns(
        {"layout": layout_map[layout_key], "names": F.expr(names_sql)}
    )
    return metadata_df.selectExpr(
        "* EXCEPT (layout)", "layout.*", f"{indexes_sql} AS places"
    )


def parse_records(
    lines_df: DataFrame, metadata_df: DataFrame, *extra_columns: str
) -> DataFrame:
    """Parse the well-formed data lines of files with a known layout, adding the file's ``kind`` and ``extra_columns``.

    ``cells`` maps each field name to its value. Missing and empty cells are null; all others are kept verbatim.
    """
    parsable_df = metadata_df.filter("kind IS NOT NULL AND names IS NOT NULL")
    layouts_df = parsable_df.selectExpr(
        *FILE_KEY_COLUMNS,
        "kind",
        "fields.name AS field_names",
        "places",
        *extra_columns,
    )
    records_df = skew_safe_join(
        lines_df.filter(f"{_IS_DATA_LINE_SQL} AND {_is_well_formed('line_text')}"),
        layouts_df,
        FILE_KEY_COLUMNS,
    )
    first_non_empty_sql = "aggregate(own, string(NULL), (found, place) -> coalesce(found, nullif(get(row, place), '')))"
    cells_sql = f"map_from_arrays(field_names, transform(places, own -> {first_non_empty_sql})) AS cells"
    split_df = with_column_no_pushdown(
        records_df, "row", F.expr(_split_cells("line_text"))
    )
    return split_df.selectExpr(
        *FILE_KEY_COLUMNS, "line_no", "kind", *extra_columns, cells_sql
    )


def malformed_lines(lines_df: DataFrame, metadata_df: DataFrame) -> DataFrame:
    """Return the lines with malformed quoting from files with a known layout, adding a ``reason`` column."""
    text_sql = f"IF(line_no = 1, {_STRIP_BOM_SQL}, line_text)"
    malformed_df = lines_df.filter(f"NOT {_is_well_formed(text_sql)}").withColumn(
        "reason", F.lit("malformed")
    )
    return skew_safe_join(
        malformed_df,
        metadata_df.filter("kind IS NOT NULL"),
        FILE_KEY_COLUMNS,
        "left_semi",
    )


def file_findings(metadata_df: DataFrame) -> DataFrame:
    """Return each file's validation findings, with the affected ``header_name`` and ``line_count``."""
    if_missing_sql = (
        "(field, own) -> IF(field.required AND size(own) = 0, field.aliases[0], NULL)"
    )
    missing_headers_sql = f"array_compact(zip_with(fields, places, {if_missing_sql}))"
    ignored_headers_sql = "filter(names, (name, place) -> name <> '' AND NOT array_contains(flatten(places), place))"

    def build_findings_sql(
        finding: str,
        headers_sql: str = "array(string(NULL))",
        count_column: str = "body_lines",
    ) -> str:
        struct_sql = f"struct('{finding}' AS finding, one AS header_name, {count_column} AS line_count)"
        return f"transform(array_distinct({headers_sql}), one -> {struct_sql})"

    if_malformed_sql = "array_repeat(string(NULL), int(malformed_lines > 0))"
    findings_sql = f"""CASE
        WHEN kind IS NULL THEN {build_findings_sql("unknown_file")}
        WHEN names IS NULL THEN {build_findings_sql("no_header")}
        ELSE concat(
            {build_findings_sql("missing_header", missing_headers_sql)},
            {build_findings_sql("ignored_header", ignored_headers_sql)},
            {build_findings_sql("malformed_lines", if_malformed_sql, "malformed_lines")}
        )
    END"""
    return metadata_df.selectExpr(*FILE_KEY_COLUMNS, f"inline({findings_sql})")
