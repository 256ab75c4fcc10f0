"""Small test corpora and pure-Python reference implementations. All texts and vectors here are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.rows import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two\u00a0joined WORDS\u2003here \x1c\x85 ",
    "It's 12,345 o'clock!!\n\n\n  indented\r\n",
    "ÉCOLE école e\u0301cole ΟΔΟΣ İstanbul 日本語のテキスト 🙂🙂 \x00",
    "<|endoftext|> and<|startoftext|>",
    "x" * 30_000,
    "again " * 3000,
]

# Column names that the operators use internally, plus two that require quoting.
_CONFLICTING_COLUMNS = [
    "node",
    "size",
    "words",
    "cuts",
    "plan",
    "copy",
    "prediction",
    "row",
    "original",
    "label",
    "weight",
    "start",
    "block_id",
    "component",
    "digest",
    "length",
    "rank",
    "taken",
    "is_training",
    "a.b",
    "c d",
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add extra columns that every operator must handle without name collisions or quoting errors."""
    return df.select(
        "*", *[F.lit(f"own {name}").alias(name) for name in _CONFLICTING_COLUMNS]
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition documents DataFrame with conflicting columns. Rows may omit trailing values."""
    return with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, rows)).repartition(
        3
    )


def vectors(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition embeddings DataFrame with conflicting columns."""
    return with_conflicting_columns(
        make_df(spark, "vec_id bigint, embedding array<float>", rows)
    ).repartition(3)


def make_invalid_vectors(first_id: int, dim: int) -> list[tuple]:
    """Return one row for each way a vector can be invalid for similarity search."""
    padding = [1.0] * (dim - 1)
    invalid = [
        None,
        [],
        [0.0] * dim,
        [None, *padding],
        [float("nan"), *padding],
        [float("-inf"), *padding],
    ]
    return [*enumerate(invalid, first_id), (None, [1.0, *padding])]


def random_words(
    rng: random.Random, count: int, vocabulary: int = 100_000
) -> list[str]:
    """Sample ``count`` words from a synthetic vocabulary of the given size."""
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def words_of(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing ASCII letters."""
    text = (
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        if lower
        else text or ""
    )
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component, computed by merging sets."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
