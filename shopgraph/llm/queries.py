"""Corpus jobs. Each applies one operator to a full table in a data directory, using the production settings.

When an operator's output is large, the job returns counts and digests instead, which can be used to compare runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopgraph.llm import byte_bpe, language_id, toxicity
from shopgraph.llm.embedding_dedup import find_near_duplicate_vectors
from shopgraph.llm.minhash import find_near_duplicate_groups
from shopgraph.llm.mixing import plan_mixture
from shopgraph.llm.nearest import find_nearest_neighbours
from shopgraph.llm.ngram_scoring import score_documents
from shopgraph.llm.substring_dedup import remove_repeated_spans
from shopgraph.llm.token_files import read_token_files, write_token_files
from shopgraph.llm.words import NON_WHITESPACE_PATTERN
from shopgraph.sources.scratch import scratch_path

WORD_TOKENIZER_FILE = "word_bpe_49k.json"
BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
END_OF_DOCUMENT_ID = 2

MIXTURE = {"weights": (5, 2, 1), "total_share": 1.5, "max_epochs": 2}


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{filename}"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def _is_in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Fold assignment is stable across runs and tables."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and its probability, excluding the ``held_out`` quarter from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _is_in_fold(2, 4)
    )
    model = language_id.fit_language_model(docs.filter("NOT held_out"))
    return language_id.identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def pack_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_folder: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as bit-packed token files, then read back each document's offset, length and checksum."""
    folder = output_folder or scratch_path(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    write_token_files(
        docs,
        folder,
        resolve_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir),
        END_OF_DOCUMENT_ID,
    )
    stored = read_token_files(spark, folder, as_bytes=True)
    return stored.selectExpr(
        "doc_id",
        "start",
        "octet_length(ids) div 4 AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )


def search_neighbours(
    spark: SparkSession, data_dir: str, every: int = 20, k: int = 20
) -> DataFrame:
    """For each embedding whose id is a multiple of ``every``, find the top ``k`` other embeddings by inner product."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors.filter(F.col("vec_id") % every == 0), vectors, k
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of at least 0.75, and keep one per group."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def score_with_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on all but the ``held_out`` seventh."""
    scores = score_documents(
        read_table(spark, data_dir, "documents"), ~_is_in_fold(2, 7)
    )
    return scores.selectExpr(
        "doc_id", "NOT is_training AS held_out", "* EXCEPT (doc_id, is_training)"
    )


def encode_and_decode(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each document through byte-level BPE. Returns its token count and digests of the ids and text."""
    ranks = byte_bpe.read_ranks(
        spark, resolve_tokenizer_path(BYTE_RANKS_FILE, tokenizer_dir)
    )
    decoded = byte_bpe.encode(
        read_table(spark, data_dir, "documents"), ranks, and_decode=True
    )
    return with_token_digests(decoded).drop("ids")


def with_token_digests(decoded: DataFrame) -> DataFrame:
    """Return each document's token ``ids``, token count, and SHA-256 digests of the ids and the decoded text."""
    return decoded.selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "ids",
    )


def group_similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with a cosine similarity of at least 0.9, and keep one per group."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 50-word window that also occurs in an earlier document.

    Returns each document's word counts and a digest of its remaining text.
    """
    cleaned = remove_repeated_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    words = F.regexp_extract_all(
        F.coalesce("text", F.lit("")), F.lit(f"{NON_WHITESPACE_PATTERN}+"), 0
    )
    return cleaned.withColumn("words", words).selectExpr(
        "doc_id",
        "size(words) + n_removed AS n_words",
        "n_removed",
        "sha2(array_join(words, ' '), 256) AS kept_sha256",
    )


def predict_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the ``held_out`` fifth.

    ``predicted`` thresholds the score at 0.5, while ``flagged`` uses the ``threshold`` for the document's language.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(0, 5).alias("held_out")
    model = toxicity.fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (
        (F.col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted")
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out, "score", predicted, "threshold", "flagged"
    )


def mix_to_target_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a mixture 1.5 times the corpus size, with source weights cycling through 5, 2, 1 and at most two epochs."""
    return plan_mixture(read_table(spark, data_dir, "documents"), **MIXTURE)
