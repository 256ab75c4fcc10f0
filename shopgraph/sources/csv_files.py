"""Read and write RFC 4180 CSV files: UTF-8, a header row, doubled quotes and all values as strings.

Spark's defaults would escape with backslashes, trim values on write and turn ``007`` into 7.
Each output is a folder of part files, each with a header, so that it can be written and read in parallel.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F

from shopgraph.functions.text import stripped
from shopgraph.operators.frames import find_column, quoted, union_all
from shopgraph.sources import files

# Spark reads any value equal to ``nullValue`` as null. With a sentinel of Unicode noncharacters, only an unquoted
# empty cell is null and a quoted one is an empty string, so both survive a round trip.
_NULL_MARKER = "\ufdd0null\ufdd0"


def camel_case(name: str) -> str:
    """Convert a column name to its camelCase CSV header: ``work_order_id`` becomes ``workOrderId``."""
    first, *rest = name.split("_")
    return first + "".join(word.capitalize() for word in rest)


def _csv_reader(spark: SparkSession, multiline: bool = True) -> DataFrameReader:
    return spark.read.options(
        header=True, escape='"', multiLine=multiline, nullValue=_NULL_MARKER
    )


def read_csv(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read a CSV file, or a folder of part files with the same schema, as string columns named by the header.

    With ``multiline``, quoted values may contain line breaks and each file is read by a single task. Pass ``False``
    to let Spark split large files.
    """
    if not files.exists(spark, path):
        raise FileNotFoundError(path)
    return _csv_reader(spark, multiline).csv(path)


def write_csv(frame: DataFrame, path: str) -> int:
    """Overwrite ``path`` with CSV output and return the record count. An empty output still has a header."""
    string_df = frame.selectExpr(
        *[f"string({quoted(name)}) AS {quoted(name)}" for name in frame.columns]
    )
    if len(frame.columns) == 1:
        # A null in the only column would be written as a blank line, which is not read as a record.
        string_df = string_df.fillna("")
    observation = Observation()
    string_df.observe(observation, F.expr("count(*) AS records")).write.csv(
        path,
        mode="overwrite",
        header=True,
        escape='"',
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return observation.get["records"]


def export_csv(
    frame: DataFrame, path: str, headers: Sequence[str] | None = None
) -> DataFrame:
    """Overwrite ``path`` with CSV output and read it back with the original schema. Headers default to camelCase."""
    headers = headers or [camel_case(name) for name in frame.columns]
    write_csv(frame.toDF(*headers), path)
    string_df = (
        _csv_reader(frame.sparkSession)
        .schema(", ".join(f"{quoted(header)} string" for header in headers))
        .csv(path)
    )
    return string_df.selectExpr(
        *[
            f"CAST({quoted(header)} AS {dtype}) AS {quoted(name)}"
            for header, (name, dtype) in zip(headers, frame.dtypes)
        ]
    )


def select_distinct_ids(
    sources: Iterable[tuple[DataFrame, str]], name: str = "id"
) -> DataFrame:
    """Return the distinct, trimmed, non-blank IDs from the given columns as a single column called ``name``.

    Each column is resolved by exact name, falling back to a case-insensitive match.
    """
    id_dfs = []
    for df, column_name in sources:
        column = find_column(df.columns, column_name)
        if column is None:
            raise ValueError(f"No column {column_name!r} among {df.columns}")
        id_dfs.append(df.select(stripped(quoted(column)).alias("id")))
    return union_all(id_dfs).dropna().distinct().toDF(name)
