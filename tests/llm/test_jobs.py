"""Integration tests for the corpus jobs and pipeline on the test datasets."""

from __future__ import annotations

import hashlib
import random
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from shopgraph.llm import __main__ as command_line
from shopgraph.llm import byte_bpe, definitions, queries
from shopgraph.llm.runtime import save_result
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import documents, random_words, words_of


def read_texts(data_dir: str) -> list[tuple[int, str]]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return sorted(
        zip(table["doc_id"].to_pylist(), table["text"].fill_null("").to_pylist())
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (queries.search_neighbours, definitions.NEAREST_NEIGHBOURS_SQL),
        (queries.group_near_duplicates, definitions.NEAR_DUPLICATE_GROUPS_SQL),
        (queries.remove_repeated_passages, definitions.REPEATED_PASSAGES_SQL),
    ],
    ids=["neighbours", "near duplicates", "repeated passages"],
)
def test_job_matches_reference_sql(spark, medium_dir, job, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{medium_dir}/{name}.parquet'"
            )
        assert_same_rows(
            job(spark, medium_dir), connection.sql(statement).to_arrow_table()
        )


def test_token_digests_match_reference_tokenizers(spark, small_dir):
    ranks = byte_bpe.read_ranks(
        spark, queries.resolve_tokenizer_path(queries.BYTE_RANKS_FILE)
    )
    byte_tokenizer = tiktoken.Encoding(
        "whole",
        pat_str=byte_bpe.SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    word_tokenizer = Tokenizer.from_file(
        queries.resolve_tokenizer_path(queries.WORD_TOKENIZER_FILE)
    )
    expected_encoded = []
    expected_packed = []
    offset = 0
    for doc_id, text in read_texts(small_dir):
        ids = byte_tokenizer.encode_ordinary(text)
        expected_encoded.append(
            (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(text))
        )
        ids = np.array(
            [*word_tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        expected_packed.append((doc_id, offset, len(ids), zlib.crc32(ids.tobytes())))
        offset += len(ids)
    assert (
        collect_sorted_rows(queries.encode_and_decode(spark, small_dir))
        == expected_encoded
    )
    assert (
        collect_sorted_rows(queries.pack_token_ids(spark, small_dir)) == expected_packed
    )


def test_models_meet_quality_thresholds_on_held_out_documents(spark, medium_dir):
    def compute_held_out_mean(job, label_table: str, metric_sql: str) -> float:
        held_out_df = (
            job(spark, medium_dir)
            .filter("held_out")
            .join(queries.read_table(spark, medium_dir, label_table), "doc_id")
        )
        return held_out_df.agg(F.expr(f"avg(double({metric_sql}))")).first()[0]

    assert (
        compute_held_out_mean(
            queries.predict_languages, "documents", "lang_pred = lang"
        )
        > 0.98
    )
    assert (
        compute_held_out_mean(queries.predict_toxicity, "labels", "predicted = toxic")
        > 0.93
    )
    assert (
        compute_held_out_mean(
            queries.score_with_ngrams, "documents", "score - base_score"
        )
        > 0
    )


def test_mixture_and_embedding_groups_cover_all_input_rows(spark, small_dir):
    total_words, sampled_words = (
        queries.mix_to_target_weights(spark, small_dir)
        .agg(F.sum("size"), F.sum("taken"))
        .first()
    )
    assert total_words == sum(len(words_of(text)) for _, text in read_texts(small_dir))
    assert sampled_words == pytest.approx(1.5 * total_words, abs=20)
    ids_df = queries.read_table(spark, small_dir, "embeddings").select("vec_id")
    assert_same_rows(
        queries.group_similar_embeddings(spark, small_dir).select("vec_id"), ids_df
    )


def test_job_runs_from_command_line(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main(
        [
            "search_neighbours",
            small_dir,
            f"{tmp_path}/found",
            "--every",
            "1000000",
            "--k",
            "2",
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/found").select("query_id", "rank")
    ) == [(0, 1), (0, 2)]


def test_each_pipeline_stage_applies_its_transformation(spark):
    rng = random.Random(18)
    base_words = random_words(rng, 200)
    other_words = random_words(rng, 100)
    texts = [
        " ".join(words)
        for words in (
            base_words,
            base_words[:-3],
            other_words + base_words[:60],
            base_words[100:170],
            ["12", "34"],
        )
    ]
    docs_df = documents(
        spark,
        [
            *[(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)],
            (5, None),
            (None, None),
        ],
    )
    conflicting_columns = dict.fromkeys(["score", "n_removed", "epoch"], F.lit("own"))
    docs_df = docs_df.withColumns({"n_chars": F.length("text"), **conflicting_columns})

    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, save_result(stage(spark, docs_df, "")).rows
        assert docs_df.dtypes == input_df.dtypes
        ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(docs_df.select("doc_id"))]
        )
    assert ids_by_stage[:3] == [[0, 1, 2, 3], [0, 2, 3], [0, 2]]

    mixed_rows = collect_sorted_rows(
        docs_df.select("doc_id", "text", "n_chars", "epoch")
    )
    assert sum(len(words_of(row[1])) for row in mixed_rows) == 450
    assert all(row[2:] == (len(row[1]), "own") for row in mixed_rows)
    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, "")
    assert collect_sorted_rows(encoded_df.select("doc_id", "decoded_sha256")) == sorted(
        (row[0], sha256(row[1])) for row in mixed_rows
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(1, "the same row", "en", None)] * 2],
    ids=["no rows", "a repeated row"],
)
def test_pipeline_runs_from_input_directory(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 2 * len(rows)
