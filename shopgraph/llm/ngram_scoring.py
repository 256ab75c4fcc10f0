"""Score every document with an n-gram language model trained on the corpus itself.

The model contains every n-gram of every training text, so it grows with the corpus and is never loaded on one machine.
Each block of documents sends its distinct n-grams, with their counts in its training texts, to hash-partitioned shards.
Each shard sums the counts and returns the global totals. This single exchange both trains the model and gives the block
exactly the automaton states and arcs reachable from its texts. The block then scores its texts with that automaton.

N-grams are identified by 63-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopgraph.llm.arrays import (
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    run_offsets,
)
from shopgraph.llm.automaton import BackoffAutomaton, NgramLevel
from shopgraph.llm.blocks import Block, WordSplitter, iter_blocks, save_blocks
from shopgraph.llm.runtime import (
    CheckpointScope,
    prepare,
    save_result,
    select_text_bytes,
)
from shopgraph.llm.words import mix_hashes, hash_words
from shopgraph.operators.frames import union_all

BLOCK_BYTES = 6 * 1024 * 1024
# Approximate upper bound on the number of counts aggregated by one shard.
COUNTS_PER_SHARD = 1_000_000

# End-of-text token. It cannot collide with a word because words are never empty.
_END_TOKEN = b""
_LOW_BIT = np.uint64(1)


def score_documents(
    docs: DataFrame,
    is_training: Column | None = None,
    order: int = 3,
    smoothing: float = 8.0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the rows where ``is_training`` is true (all rows by default) and score every row.

    Tokens are ASCII-lowercased words, plus one end token per text. Returns ``doc_id``, ``is_training``, ``n_tokens``,
    ``n_known`` (tokens seen in training), the corpus-wide ``train_tokens``, and two log10 probabilities of the text:
    ``base_score`` from a unigram model with add-one smoothing, and ``score`` from the model of the given ``order``.
    Higher ``smoothing`` gives less weight to long contexts.

    A null or empty text consists of the end token only. Rows with a null or duplicate id are counted and scored
    normally. Without training rows, every token maps to the unknown word and both scores are 0. An empty input
    returns no rows.
    """
    if order < 1 or smoothing <= 0:
        raise ValueError("The order and the smoothing must be positive")
    training_flag = (
        F.lit(True) if is_training is None else F.coalesce(is_training, F.lit(False))
    )
    texts = select_text_bytes(docs, training_flag.alias("is_training"))
    with CheckpointScope(prepare(docs.sparkSession)) as scope:
        blocks = save_blocks(
            scope,
            texts,
            WordSplitter(lambda text: text.lower().split(), end=_END_TOKEN),
            block_bytes,
        )
        # Process one n-gram length at a time so that only one large shuffle is on disk at once.
        saved_counts = []
        for length in range(1, order + 1):
            max_ngrams = blocks.measures["entries" if length == 1 else "positions"]
            num_shards = max(
                scope.spark.sparkContext.defaultParallelism,
                max_ngrams // COUNTS_PER_SHARD,
            )
            totals = _aggregate_global_counts(
                _count_ngrams_by_shard(blocks.rows, length, num_shards)
            ).withColumn("length", F.lit(length))
            saved_counts.append(
                scope.save(
                    totals, tokens=F.sum("shard_tokens"), types=F.sum("shard_types")
                )
            )
        params = _ModelParams(
            order,
            smoothing,
            saved_counts[0].measures["tokens"] or 0,
            saved_counts[0].measures["types"] or 0,
        )

        def score_group(block: pa.Table, global_counts: pa.Table) -> pa.Table:
            return _score_block(Block(block), global_counts, params)

        global_counts = union_all(saved.rows for saved in saved_counts).select(
            "block_id", "length", "shard", "totals"
        )
        schema = (
            "doc_id bigint, is_training boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
            "base_score double, score double"
        )
        cogrouped = blocks.rows.groupBy("block_id").cogroup(
            global_counts.groupBy("block_id")
        )
        return save_result(cogrouped.applyInArrow(score_group, schema)).rows


@dataclass(frozen=True)
class _ModelParams:
    order: int
    smoothing: float
    train_tokens: int
    train_types: int


class _TokenStream:
    """A block's texts concatenated into a single sequence of word ids."""

    def __init__(self, block: Block):
        vocabulary = block.words()
        self.end = vocabulary.index(_END_TOKEN)
        self.hashes = hash_words(vocabulary)
        self.words = block.positions()
        self.offsets = block.offsets()

    def ngrams(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the end position of each n-gram and its hash, with the low bit cleared.

        An n-gram may start with the end token that precedes its text.
        """
        padded = np.pad(self.words, (length - 1, 0), constant_values=self.end)
        hashes = self.hashes[padded[: len(self.words)]]
        is_valid = np.ones(len(self.words), bool)
        for offset in range(1, length):
            words = padded[offset : offset + len(self.words)]
            hashes = mix_hashes(hashes) + self.hashes[words]
            if offset < length - 1:
                is_valid &= words != self.end
        return np.flatnonzero(is_valid), hashes[is_valid] & ~_LOW_BIT


def _count_ngrams_by_shard(
    blocks: DataFrame, length: int, num_shards: int
) -> DataFrame:
    """Return each block's sorted distinct n-gram hashes and their training counts, sharded by hash range."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            stream = _TokenStream(block)
            is_training = block.documents()["is_training"].to_numpy(
                zero_copy_only=False
            )
            positions, hashes = stream.ngrams(length)
            # Pack the training flag into the unused low bit so that one plain sort serves both grouping and counting.
            packed = np.sort(
                hashes | np.repeat(is_training, np.diff(stream.offsets))[positions]
            )
            run_starts = run_offsets(packed & ~_LOW_BIT)[:-1]
            keys = packed[run_starts] & ~_LOW_BIT
            counts = np.add.reduceat(packed & _LOW_BIT, run_starts)
            shard_ids = (
                (keys >> np.uint64(32)) * np.uint64(num_shards) >> np.uint64(32)
            ).astype(np.int64)
            offsets = run_offsets(shard_ids)
            yield pa.record_batch(
                {
                    "shard": shard_ids[offsets[:-1]],
                    "block_id": np.full(len(offsets) - 1, block.block_id),
                    "keys": to_list_array(offsets, keys.view(np.int64)),
                    "counts": to_list_array(offsets, counts.astype(np.int32)),
                }
            )

    return blocks.mapInArrow(
        count_ngrams,
        "shard bigint, block_id bigint, keys array<bigint>, counts array<int>",
    )


def _aggregate_global_counts(block_counts: DataFrame) -> DataFrame:
    """Map each list of n-grams to their counts across all blocks.

    The first row of each shard also carries the shard's token and type totals.
    """

    def aggregate_shard(shard_counts: pa.Table) -> pa.Table:
        key_indices = np.unique(
            flatten_lists(shard_counts["keys"]), return_inverse=True
        )[1]
        totals = np.bincount(key_indices, flatten_lists(shard_counts["counts"])).astype(
            np.int64
        )
        is_first = np.arange(shard_counts.num_rows) == 0
        return pa.table(
            {
                "shard": shard_counts["shard"],
                "block_id": shard_counts["block_id"],
                "totals": to_list_array(
                    lengths_to_offsets(
                        pc.list_value_length(shard_counts["keys"]).to_numpy()
                    ),
                    totals[key_indices],
                ),
                "shard_tokens": is_first * totals.sum(),
                "shard_types": is_first * np.count_nonzero(totals),
            }
        )

    schema = "shard bigint, block_id bigint, totals array<bigint>, shard_tokens bigint, shard_types bigint"
    return block_counts.groupBy("shard").applyInArrow(aggregate_shard, schema)


def _score_block(
    block: Block, global_counts: pa.Table, params: _ModelParams
) -> pa.Table:
    stream = _TokenStream(block)
    counts = _unpack_global_counts(global_counts, 1)[
        np.unique(stream.hashes & ~_LOW_BIT, return_inverse=True)[1]
    ]
    probabilities = (counts + 1) / (params.train_tokens + params.train_types + 1)
    higher_order_levels = _iter_seen_ngrams(stream, global_counts, params.order)
    automaton = BackoffAutomaton(
        counts,
        probabilities,
        higher_order_levels,
        params.order,
        stream.end,
        params.smoothing,
    )

    documents = block.documents()
    starts = stream.offsets[:-1]
    return pa.table(
        {
            **dict(zip(documents.column_names, documents.columns)),
            "n_tokens": np.diff(stream.offsets),
            "n_known": np.add.reduceat(
                (counts > 0)[stream.words], starts, dtype=np.int64
            ),
            "train_tokens": np.full(len(starts), params.train_tokens),
            "base_score": np.add.reduceat(
                np.log10(probabilities)[stream.words], starts
            ),
            "score": np.add.reduceat(automaton.walk(stream.words), starts),
        }
    )


def _unpack_global_counts(global_counts: pa.Table, length: int) -> np.ndarray:
    """Return the corpus-wide count of each of a block's distinct n-grams, in ascending hash order."""
    return flatten_lists(
        global_counts.filter(pc.equal(global_counts["length"], length)).sort_by(
            "shard"
        )["totals"]
    )


def _iter_seen_ngrams(
    stream: _TokenStream, global_counts: pa.Table, order: int
) -> Iterator[NgramLevel]:
    # Id of the (n-1)-gram ending at each position, preceded by one entry for the position before the first.
    lower_order_ids = np.concatenate([[stream.end], stream.words]).astype(np.int32)
    for length in range(2, order + 1):
        positions, hashes = stream.ngrams(length)
        ngram_ids = np.unique(hashes, return_inverse=True)[1]
        counts = _unpack_global_counts(global_counts, length)
        position_by_ngram = np.empty(len(counts), np.int32)
        position_by_ngram[ngram_ids] = positions
        seen_positions = position_by_ngram[counts > 0]
        yield NgramLevel(
            lower_order_ids[seen_positions],
            lower_order_ids[seen_positions + 1],
            stream.words[seen_positions],
            counts[counts > 0],
        )
        lower_order_ids[positions + 1] = (np.cumsum(counts > 0, dtype=np.int32) - 1)[
            ngram_ids
        ]
