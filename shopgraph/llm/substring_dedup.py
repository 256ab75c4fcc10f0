"""Substring deduplication: find passages repeated from an earlier document using seed-and-extend matching.

A *window* is a sequence of ``min_words`` words. It is repeated if it also occurs in a document with a lower id.

1. Winnowing (Schleimer et al., SIGMOD 2003) selects the k-gram with the lowest hash in each window as its *anchor*.
   Identical windows have identical anchors and adjacent windows usually share one, so few seeds cover all windows.
2. Each seed is joined only with the earliest occurrence of its anchor, the *leader*.
3. An excerpt of the leader around the seed is joined to the later document, where the match is extended word by word
   in both directions. Matches of at least ``min_words`` words are repeats.
4. A window that does not match the leader may still match a third occurrence of its anchor. These few unresolved
   windows are grouped by anchor and a 64-bit hash of their words, so no repeat is missed and no pairwise comparison of
   occurrences is needed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopgraph.llm.arrays import lists_of, run_offsets, split_batches
from shopgraph.llm.runtime import (
    CheckpointScope,
    prepare,
    save_result,
    select_text_bytes,
    unique_column_name,
    with_lookup,
)
from shopgraph.llm.words import (
    NON_WHITESPACE_PATTERN,
    WHITESPACE_PATTERN,
    hash_windows,
    hash_words,
)
from shopgraph.operators.skew import skew_safe_join, prefilter_by_keys
from shopgraph.sources.scratch import MaterializedFrame

MIN_WORDS = 50
# Leader text is split into excerpts of this many windows to keep rows small regardless of document length.
EXCERPT_WINDOWS = 128

_POSITION_MASK = np.uint64(2**32 - 1)


def find_repeated_spans(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Return ``(doc_id, start, end)`` for each maximal span of words covered by repeated windows.

    ``end`` is exclusive. Words are compared exactly, and windows are evaluated on the original input, not on the text
    left after removal. Repeats within a single document are ignored. Null, empty and short texts have no windows. Rows
    with a null id are skipped. Rows that share an id are treated as one document, with the union of their spans. An
    empty input returns no rows.
    """
    return _compute_and_save_spans(docs, min_words).rows


def remove_repeated_spans(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Remove the spans found by ``find_repeated_spans`` from each ``text`` and add the word count ``n_removed``.

    Texts without repeats, including nulls, are unchanged. In other texts, each remaining word keeps its trailing
    whitespace.
    """
    spans = _compute_and_save_spans(docs, min_words)
    spans_col = unique_column_name(docs, "cuts")
    words_col = unique_column_name(docs, "words")
    spans_by_doc = spans.rows.groupBy("doc_id").agg(
        F.expr("sort_array(collect_list(struct(start, end))) AS spans")
    )
    cleaned_text_sql = f"""array_join(zip_with(
        array_prepend({spans_col}.spans.end, 0L), array_append({spans_col}.spans.start, bigint(size({words_col}))),
        (low, high) -> array_join(slice({words_col}, low + 1, greatest(high - low, 0)), '')
    ), '')"""
    has_repeats = F.isnotnull(spans_col) & F.isnotnull("text")
    num_removed = F.aggregate(
        f"{spans_col}.spans",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span.end - span.start,
    )
    return (
        with_lookup(docs, spans_by_doc, spans_col, spans.row_count)
        .withColumn(
            words_col,
            F.when(
                has_repeats,
                F.regexp_extract_all(
                    "text", F.lit(f"{NON_WHITESPACE_PATTERN}+{WHITESPACE_PATTERN}*"), 0
                ),
            ),
        )
        .withColumn("n_removed", F.when(has_repeats, num_removed).otherwise(0))
        .withColumn(
            "text",
            F.when(has_repeats, F.expr(cleaned_text_sql)).otherwise(F.col("text")),
        )
        .drop(spans_col, words_col)
    )


@dataclass(frozen=True)
class _Windows:
    """Per-window arrays for one document: the window hash, anchor position and anchor hash."""

    hashes: np.ndarray
    places: np.ndarray
    anchors: np.ndarray


def _winnow(words: Sequence[bytes], min_words: int) -> _Windows:
    seed_words = max(1, min_words // 3)
    kgram_hashes = hash_windows(hash_words(words), seed_words)
    # Pack the position into the low bits so that a sliding minimum finds each window's lowest hash, leftmost on ties.
    minima = kgram_hashes & ~_POSITION_MASK | np.arange(
        len(kgram_hashes), dtype=np.uint64
    )
    covered_words = seed_words
    while covered_words < min_words:
        step = min(covered_words - seed_words + 1, min_words - covered_words)
        minima = np.minimum(minima[:-step], minima[step:])
        covered_words = covered_words + step
    positions = (minima & _POSITION_MASK).astype(np.int32)
    return _Windows(
        hash_windows(kgram_hashes, min_words, seed_words).view(np.int64),
        positions,
        kgram_hashes[positions].view(np.int64),
    )


def _compute_and_save_spans(docs: DataFrame, min_words: int) -> MaterializedFrame:
    if min_words < 1:
        raise ValueError("A repeat has at least one word")
    texts = select_text_bytes(docs).filter("doc_id IS NOT NULL")
    with CheckpointScope(prepare(docs.sparkSession)) as scope:
        followers = scope.save(
            _find_follower_seeds(scope.save(_build_seeds(texts, min_words)).rows)
        )
        extended = scope.save(_extend_seeds(texts, followers, min_words)).rows

        leader_matches = extended.selectExpr(
            "doc_id", "inline(arrays_zip(starts, ends)) AS (start, end)"
        )
        unresolved = extended.selectExpr(
            "doc_id",
            "inline(arrays_zip(open_anchors, open_hashes, open_starts)) AS (anchor, hash, start)",
        )
        doc_id_ranges = unresolved.groupBy("hash", "anchor").agg(
            F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
        )
        hash_matches = skew_safe_join(
            unresolved, doc_id_ranges.filter("first < last"), ["hash", "anchor"]
        ).filter("doc_id > first")
        return save_result(
            _merge_spans(
                leader_matches.union(
                    hash_matches.selectExpr("doc_id", "start", f"start + {min_words}")
                )
            )
        )


def _build_seeds(texts: DataFrame, min_words: int) -> DataFrame:
    """Return each anchor's position (``place``) and the ``first`` and ``last`` window that it covers.

    Identical windows within a document are seeded only once, so a periodic text yields only one period's seeds.
    """
    column_names = ["doc_id", "anchor", "place", "first", "last"]

    def compute_seeds(text: bytes) -> tuple[np.ndarray, ...]:
        windows = _winnow(text.split(), min_words)
        distinct_indices = np.sort(
            np.unique(windows.hashes, return_index=True)[1]
        ).astype(np.int32)
        offsets = run_offsets(windows.places[distinct_indices])
        first = distinct_indices[offsets[:-1]]
        last = distinct_indices[offsets[1:] - 1]
        return windows.anchors[first], windows.places[first], first, last

    def generate_seed_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            columns = list(zip(*map(compute_seeds, batch["text"].to_pylist())))
            doc_ids = np.repeat(batch["doc_id"].to_numpy(), list(map(len, columns[0])))
            yield pa.record_batch(
                [doc_ids, *map(np.concatenate, columns)], column_names
            )

    return texts.mapInArrow(
        generate_seed_batches,
        "doc_id bigint, anchor bigint, place int, first int, last int",
    )


def _find_follower_seeds(seeds: DataFrame) -> DataFrame:
    """Return the seeds after each anchor's earliest, with the ``leader`` id and the ``shift`` to its word positions."""
    anchors = seeds.groupBy("anchor").agg(
        F.expr("min(struct(doc_id, place)) AS earliest"), F.count("*").alias("seeds")
    )
    return (
        skew_safe_join(seeds, anchors.filter("seeds > 1"), "anchor")
        .filter("struct(doc_id, place) <> earliest")
        .selectExpr(
            "doc_id",
            "anchor",
            "first",
            "last",
            "earliest.doc_id AS leader",
            "earliest.place - place AS shift",
            "seeds > 2 AS has_rivals",
        )
    )


def _extend_seeds(
    texts: DataFrame, followers: MaterializedFrame, min_words: int
) -> DataFrame:
    """For each document with a follower seed, return the repeats found by extension and the unresolved windows."""

    def with_text(per_doc_df: DataFrame, id_col: str) -> DataFrame:
        doc_ids = followers.rows.selectExpr(f"{id_col} AS doc_id").distinct()
        return prefilter_by_keys(texts, doc_ids, ["doc_id"], followers.row_count).join(
            per_doc_df, "doc_id"
        )

    excerpt_indices_sql = f"sequence((first + shift) div {EXCERPT_WINDOWS}, (last + shift) div {EXCERPT_WINDOWS})"
    requests = followers.rows.filter("leader < doc_id AND last + shift >= 0")
    requests = requests.selectExpr(
        "doc_id", "leader", "shift", f"explode({excerpt_indices_sql}) AS number"
    ).filter("number >= 0")
    requests_by_leader = requests.groupBy(F.col("leader").alias("doc_id")).agg(
        F.collect_set("number").alias("numbers")
    )
    excerpts = skew_safe_join(
        requests.distinct(),
        _extract_excerpts(with_text(requests_by_leader, "leader"), min_words),
        ["leader", "number"],
    )

    aligned = excerpts.selectExpr(
        "doc_id",
        f"struct(number * {EXCERPT_WINDOWS} - shift AS start, words) AS excerpt",
    )
    ambiguous_anchors = followers.rows.filter("has_rivals").select("doc_id", "anchor")
    candidates_by_doc = (
        aligned.unionByName(ambiguous_anchors, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            F.collect_list("excerpt").alias("excerpts"),
            F.collect_list("anchor").alias("contested"),
        )
    )
    column_names = ["starts", "ends", "open_starts", "open_anchors", "open_hashes"]

    def extend_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            matches = [
                _extend_matches(
                    row["text"], row["excerpts"], row["contested"], min_words
                )
                for row in batch.to_pylist()
            ]
            yield pa.record_batch(
                [batch["doc_id"], *map(lists_of, zip(*matches))],
                ["doc_id", *column_names],
            )

    schema = ", ".join(
        ["doc_id bigint", *[f"{name} array<bigint>" for name in column_names]]
    )
    return with_text(candidates_by_doc, "doc_id").mapInArrow(extend_batches, schema)


def _extract_excerpts(leaders: DataFrame, min_words: int) -> DataFrame:
    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            excerpts = []
            for row in batch.to_pylist():
                words = row["text"].split()
                for index in row["numbers"]:
                    excerpt_words = words[
                        index * EXCERPT_WINDOWS : (index + 1) * EXCERPT_WINDOWS
                        + min_words
                        - 1
                    ]
                    excerpts.append(
                        {
                            "leader": row["doc_id"],
                            "number": index,
                            "words": b" ".join(excerpt_words),
                        }
                    )
            yield pa.RecordBatch.from_pylist(excerpts)

    return leaders.mapInArrow(
        extract_batches, "leader bigint, number bigint, words binary"
    )


def _extend_matches(
    text: bytes,
    excerpts: Sequence[dict],
    ambiguous_anchors: Sequence[int],
    min_words: int,
) -> tuple[np.ndarray, ...]:
    """Align each excerpt with the text at its seed and extend the match in both directions."""
    words = text.split()
    windows = _winnow(words, min_words)
    is_repeated = np.zeros(len(windows.hashes), bool)
    for excerpt in excerpts:
        start = max(excerpt["start"], 0)
        leader_words = excerpt["words"].split()[start - excerpt["start"] :]
        run_starts, run_ends = _find_true_runs(
            np.fromiter(
                map(eq, leader_words, words[start : start + len(leader_words)]), bool
            )
        )
        for run_start, run_end in zip(run_starts, run_ends):
            if run_end - run_start >= min_words:
                is_repeated[start + run_start : start + run_end - min_words + 1] = True

    is_repeated = np.isin(windows.hashes, windows.hashes[is_repeated], kind="sort")
    unresolved = np.flatnonzero(
        ~is_repeated
        & np.isin(windows.anchors, np.array(ambiguous_anchors, np.int64), kind="sort")
    )
    starts, stops = _find_true_runs(is_repeated)
    return (
        starts,
        stops + min_words - 1,
        unresolved,
        windows.anchors[unresolved],
        windows.hashes[unresolved],
    )


def _find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    offsets = run_offsets(mask)
    is_true = mask[offsets[:-1]]
    return offsets[:-1][is_true], offsets[1:][is_true]


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    max_previous_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("is_apart", F.col("start") > max_previous_end)
        .withColumn("stretch", F.count_if("is_apart").over(doc_window))
        .groupBy("doc_id", "stretch")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("stretch")
    )
