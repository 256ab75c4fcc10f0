"""Pipeline that turns raw documents into the token ids of a training data mixture.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except the
last preserve their input columns. Every stage accepts nulls in any column, duplicate rows, extra columns and empty
input; see the underlying operator for how each case is handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopgraph.llm import byte_bpe
from shopgraph.llm.language_id import fit_language_model, filter_by_language_score
from shopgraph.llm.minhash import drop_near_duplicates
from shopgraph.llm.mixing import mix_sources
from shopgraph.llm.queries import (
    BYTE_RANKS_FILE,
    MIXTURE,
    read_table,
    resolve_tokenizer_path,
    with_token_digests,
)
from shopgraph.llm.runtime import CheckpointScope, save_result
from shopgraph.llm.substring_dedup import remove_repeated_spans


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language ID model on the labeled documents and drop documents with an unknown or ambiguous language.

    A document is dropped if it contains no letters or if no language reaches a probability of 0.5.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 50 or more words that also occur in an earlier document, and drop documents this empties."""
    deduplicated = remove_repeated_spans(_pack_original_row(docs, "doc_id", "text"))
    return _restore_with_updated_text(
        deduplicated.filter("n_removed = 0 OR text <> ''")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its word budget. A document sampled in two epochs appears twice with the same id."""
    return _restore_with_updated_text(
        mix_sources(_pack_original_row(docs, "doc_id", "text", "source"), **MIXTURE)
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, byte-level BPE ``ids``, token count, and digests of the ids and decoded text."""
    ranks = byte_bpe.read_ranks(spark, resolve_tokenizer_path(BYTE_RANKS_FILE))
    return with_token_digests(byte_bpe.encode(docs, ranks, and_decode=True))


STAGES = [
    ("language_id", identify_language),
    ("minhash_near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, checkpointing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, final_stage = [stage for _, stage in STAGES]
    with CheckpointScope(spark) as checkpoints:
        for stage in cleaning_stages:
            docs = checkpoints.save(stage(spark, docs, sf_dir)).rows
        return save_result(final_stage(spark, docs, sf_dir)).rows


def _pack_original_row(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select an operator's input columns and pack the full row into a struct so its output cannot overwrite them."""
    return docs.select(*required_cols, F.struct("*").alias("original"))


def _restore_with_updated_text(df: DataFrame) -> DataFrame:
    """Unpack the original rows with the operator's ``text``, recomputing ``n_chars`` where the text changed."""
    updated_row = F.col("original").withField("text", F.col("text"))
    if "n_chars" in (original_schema := df.schema["original"].dataType).names:
        char_count = F.length("text").cast(original_schema["n_chars"].dataType)
        text_changed = F.col("text") != F.col("original.text")
        updated_row = updated_row.withField(
            "n_chars",
            F.when(text_changed, char_count).otherwise(F.col("original.n_chars")),
        )
    return df.select(updated_row.alias("changed")).select("changed.*")
