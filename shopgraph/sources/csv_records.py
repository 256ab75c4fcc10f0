"""Read folders of CSV files as rows of unparsed records, in parallel regardless of file size.

Spark's CSV reader cannot split a file whose cells may contain line breaks. Here files are read as plain text, which
is splittable, and only the few lines of multiline records are merged afterwards. An unclosed quote corrupts only its
own line.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopgraph.operators.frames import union_all
from shopgraph.operators.key_filter import BloomFilter
from shopgraph.operators.ordered import OrderedGroups
from shopgraph.operators.skew import skew_safe_join
from shopgraph.sources import files
from shopgraph.sources.csv_lines import CELL_PATTERN
from shopgraph.sources.scratch import MaterializedFrame, Scratch, save

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_OPEN_QUOTE_PATTERN = rf'(?:{CELL_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}'
# A line of a multiline record can leave a quote open, lie entirely inside a quoted cell, or end the record.
_LEAVES_QUOTE_OPEN_SQL = (
    rf"""text RLIKE r'\A(?:{_QUOTED_CONTENT_PATTERN}",)??{_OPEN_QUOTE_PATTERN}\z'"""
)
_IS_INSIDE_QUOTES_SQL = rf"text RLIKE r'\A{_QUOTED_CONTENT_PATTERN}\z'"
_CLOSES_QUOTE_SQL = (
    rf"""text RLIKE r'\A{_QUOTED_CONTENT_PATTERN}"(?:,{CELL_PATTERN})*+\r?\z'"""
)
# Match one well-formed record and its line terminator, falling back to a single line.
_SINGLE_LINE_CELL_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|[^",\n]*+)'
_RECORD_PATTERN = (
    rf"\G({_SINGLE_LINE_CELL_PATTERN}(?:,{_SINGLE_LINE_CELL_PATTERN})*+\r?|[^\n]*+)\n"
)


def read_folders(spark: SparkSession, *folders: str) -> DataFrame:
    """Read the folders recursively into one ``(folder_name, file_path, line_no, line_text)`` row per record.

    A folder may be a glob pattern such as ``imports/*``. Zero-byte files are treated as missing.
    """
    return _assemble_records(
        union_all(
            _lines(spark, [folder], _folder_depth(spark, folder)) for folder in folders
        ),
        save,
    )


def read_files(
    spark: SparkSession,
    paths: Sequence[str],
    folder_glob: str,
    materialize: Callable[[DataFrame], MaterializedFrame],
) -> DataFrame:
    """Read the given files under ``folder_glob`` as ``read_folders`` does, saving the result with ``materialize``."""
    escaped_paths = [
        "".join(f"\\{char}" if char in "*?[]{}\\" else char for char in path)
        for path in paths
    ]
    return _assemble_records(
        _lines(spark, escaped_paths, _folder_depth(spark, folder_glob)), materialize
    )


def _folder_depth(spark: SparkSession, folder: str) -> int:
    return urlparse(files.full_uri(spark, folder)).path.rstrip("/").count("/")


def _lines(spark: SparkSession, paths: Sequence[str], depth: int) -> DataFrame:
    """Read files as text lines. ``block`` and ``serial`` order the lines of each file regardless of partitioning."""
    decoded_path_sql = "url_decode(replace(_metadata.file_path, '+', '%2B'))"
    path_parts_sql = rf"split(regexp_replace({decoded_path_sql}, r'\A[^/]*(//[^/]*)?/', ''), '/', {depth + 1})"
    return spark.read.text(
        list(paths), lineSep="\n", recursiveFileLookup=True
    ).selectExpr(
        f"array_join(slice({path_parts_sql}, {depth}, 2), '/') AS file",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS serial",
        "value AS text",
    )


def _assemble_records(
    lines_df: DataFrame, materialize: Callable[[DataFrame], MaterializedFrame]
) -> DataFrame:
    with Scratch(lines_df.sparkSession) as scratch:
        flagged_df = lines_df.selectExpr(
            "*", f"""contains(text, '"') AND {_LEAVES_QUOTE_OPEN_SQL} AS leaves_open"""
        )
        saved_lines = scratch.save(flagged_df, open=F.count_if("leaves_open"))
        records = (
            scratch.save(_merge_multiline_records(saved_lines))
            if saved_lines.measures["open"]
            else saved_lines
        )
        numbered_df = OrderedGroups(
            records.rows, "file", ["block", "serial"], records.row_count
        ).with_position("line_no")
        return materialize(
            numbered_df.selectExpr(
                "split(file, '/', 2)[0] AS folder_name",
                "split(file, '/', 2)[1] AS file_path",
                "line_no",
                r"regexp_replace(text, r'\r\z', '') AS line_text",
            )
        ).rows


def _merge_multiline_records(lines: MaterializedFrame) -> DataFrame:
    """Merge the lines of each multiline record into a single row.

    A line that contains a quote but cannot leave a cell open always ends a record. Only the segment from a line with
    an open quote to the next such boundary is therefore ambiguous. If any line in the segment closes a record, the
    segment is concatenated and parsed as a whole. Files with no open quotes pass through unsorted.
    """
    position = F.struct("block", "serial")
    open_quote_filter = BloomFilter.of(
        lines.rows.filter("leaves_open").select("file"), lines.measures["open"]
    )
    candidate_df = open_quote_filter.matching(lines.rows, ["file"])
    flagged_df = OrderedGroups(
        candidate_df, "file", ["block", "serial"], lines.row_count
    ).with_maxima_before(
        last_open=F.when(F.col("leaves_open"), position),
        last_end=F.when(
            F.expr(f"NOT (leaves_open OR {_IS_INSIDE_QUOTES_SQL})"), position
        ),
    )
    flagged_df = flagged_df.withColumn(
        "last_end", F.expr("coalesce(last_end, struct(-1L AS block, -1L AS serial))")
    )
    flagged_df = flagged_df.withColumn(
        "follows_open", F.expr("coalesce(last_open > last_end, false)")
    )
    segment_keys = ["file", "last_end"]
    closed_df = (
        flagged_df.filter(f"follows_open AND {_CLOSES_QUOTE_SQL}")
        .selectExpr(*segment_keys, "true AS is_closed")
        .distinct()
    )
    ambiguous_df = skew_safe_join(
        flagged_df.filter("leaves_open OR follows_open"),
        closed_df,
        segment_keys,
        "left",
    )

    parsed_df = (
        ambiguous_df.filter("is_closed")
        .groupBy(*segment_keys)
        .agg(F.expr("sort_array(collect_list(struct(block, serial, text))) AS lines"))
        .selectExpr(
            "*",
            rf"posexplode(regexp_extract_all(array_join(lines.text, '\n') || '\n', r'{_RECORD_PATTERN}', 1))",
        )
        # A segment never has more records than lines, so the nth record can reuse the nth line's sort key.
        .selectExpr("file", "lines[pos].block", "lines[pos].serial", "col")
    )
    single_line_dfs = [
        open_quote_filter.others(lines.rows, ["file"]),
        flagged_df.filter("NOT (leaves_open OR follows_open)"),
        ambiguous_df.filter("is_closed IS NULL"),
    ]
    return union_all(
        df.select("file", "block", "serial", "text") for df in single_line_dfs
    ).union(parsed_df)
