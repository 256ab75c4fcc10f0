"""Byte-level BPE tokenization using a global shuffle of distinct words.

1. Split texts into pre-tokens and store them by position in blocks.
2. Hash-partition each block's distinct pre-tokens. Each word in the corpus goes to a single task, which applies the
   BPE merges once, regardless of how many documents contain the word.
3. Join the token ids back to the blocks and reassemble them in position order.

Words and ids are shuffled as compressed lists per block and shard, never as one row per occurrence.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopgraph.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    iter_slices,
)
from shopgraph.llm.blocks import (
    BLOCK_COLUMNS,
    Block,
    WordSplitter,
    iter_blocks,
    pack_integers,
    pack_words,
    estimate_vocabulary_size,
    save_blocks,
    unpack_integers,
    unpack_words,
)
from shopgraph.llm.runtime import (
    CheckpointScope,
    prepare,
    read_vocabulary_file,
    select_text_bytes,
)
from shopgraph.llm.words import hash_words

# Pre-tokenization regex of the published byte-level vocabularies: contractions, letters, digits, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

BLOCK_BYTES = 24 * 1024 * 1024
# Approximate upper bound on the number of distinct words whose token ids a task caches.
WORDS_PER_SHARD = 150_000


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Read a vocabulary file where each line holds a Base64-encoded token and its rank, which is also its id."""
    lines = read_vocabulary_file(spark, path).splitlines()
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(str.split, filter(None, lines))
    }


def encode(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    and_decode: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Tokenize each row's text and return its ``doc_id`` and token ``ids``.

    Each match of ``pattern`` is one word. The pattern must not contain capture groups. ``and_decode`` adds the same
    column as ``decode``, but computes it in the same Python worker to avoid running a second one.

    There are no special tokens. Null or empty text yields no ids, and invalid UTF-8 is treated as the replacement
    character. Rows with a null or duplicate id are encoded like any other. Empty input returns no rows.
    """
    spark = prepare(docs.sparkSession)
    pre_tokenizer = regex.compile(pattern)
    if pre_tokenizer.groups:
        raise ValueError("The split pattern must not capture groups")
    id_dtype = np.min_scalar_type(max(ranks.values()))
    token_bytes = _broadcast_token_bytes(spark, ranks) if and_decode else None

    def pre_tokenize(text: bytes) -> list[bytes]:
        return list(
            map(str.encode, pre_tokenizer.findall(text.decode(errors="replace")))
        )

    def reassemble_block(block: pa.Table, encoded_words: pa.Table) -> pa.Table:
        encoded = _reassemble_documents(Block(block), encoded_words, id_dtype)
        if not and_decode:
            return encoded
        return encoded.append_column(
            "decoded",
            [
                _decode_token_ids(id_lists, token_bytes.value)
                for id_lists in encoded["ids"].chunks
            ],
        )

    splitter = WordSplitter(pre_tokenize, is_piecewise=pattern == SPLIT_PATTERN)
    blocks = save_blocks(
        CheckpointScope(spark), select_text_bytes(docs), splitter, block_bytes
    ).rows
    num_shards = max(
        spark.sparkContext.defaultParallelism,
        estimate_vocabulary_size(blocks) // WORDS_PER_SHARD,
    )
    encoded_words = _encode_words(
        _partition_words_by_shard(blocks, num_shards),
        spark.sparkContext.broadcast(dict(ranks)),
        id_dtype,
    )
    grouped_blocks = blocks.select(*BLOCK_COLUMNS).groupBy("block_id")
    schema = "doc_id bigint, ids array<int>" + ", decoded binary" * and_decode
    return grouped_blocks.cogroup(encoded_words.groupBy("block_id")).applyInArrow(
        reassemble_block, schema
    )


def decode(encoded_df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Add a ``decoded`` column with the bytes for each row's ``ids``.

    The result is null if the list is null or contains a null or unknown id.

    The id-to-bytes lookup table is only as large as the vocabulary, so it is broadcast and applied within each task.
    Tokens stay in their row, so no shuffle is needed to restore their order.
    """
    token_bytes = _broadcast_token_bytes(prepare(encoded_df.sparkSession), ranks)

    @F.arrow_udf("binary")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _decode_token_ids(id_lists[chunk], token_bytes.value)
                for chunk in iter_slices(_list_lengths(id_lists))
            ]
        )

    return encoded_df.withColumn("decoded", decode_ids(F.col("ids").cast("array<int>")))


def _broadcast_token_bytes(
    spark: SparkSession, ranks: Mapping[bytes, int]
) -> Broadcast:
    tokens_by_id = {rank: token for token, rank in ranks.items()}
    return spark.sparkContext.broadcast(
        pa.array(
            [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)],
            pa.binary(),
        )
    )


def _list_lengths(lists: pa.ListArray) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def _decode_token_ids(id_lists: pa.ListArray, token_bytes: pa.Array) -> pa.Array:
    """Look up the bytes for each token id and concatenate them per list."""
    ids = id_lists.flatten()
    valid_ids = pc.if_else(
        pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(token_bytes))), ids, None
    )
    decoded = pc.binary_join(
        to_list_array(
            lengths_to_offsets(_list_lengths(id_lists)), token_bytes.take(valid_ids)
        ),
        b"",
    )
    return pc.if_else(id_lists.is_valid(), decoded, None)


def _partition_words_by_shard(blocks: DataFrame, num_shards: int) -> DataFrame:
    """Hash-partition each block's words into shards. ``gaps`` holds their delta-encoded indices within the block."""

    def partition_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            words = np.array(block.words(), object)
            shard_ids = hash_words(words) % np.uint64(num_shards)
            order = np.argsort(shard_ids, kind="stable")
            rows = [
                {
                    "shard": int(shard_ids[order[start]]),
                    "block_id": block.block_id,
                    "gaps": pack_integers(np.diff(order[start:end], prepend=0)),
                    **pack_words(words[order[start:end]]),
                }
                for start, end in pairwise(run_offsets(shard_ids[order]))
            ]
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    schema = "shard bigint, block_id bigint, gaps binary, word_lengths binary, word_bytes binary"
    return blocks.select("block_id", "word_lengths", "word_bytes").mapInArrow(
        partition_words, schema
    )


def _encode_words(
    sharded_words: DataFrame, ranks: Broadcast, id_dtype: np.dtype
) -> DataFrame:
    """Encode each word list to token ids. A shard's lists are streamed; only its distinct words are cached."""

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tiktoken.Encoding(
            "one_word",
            pat_str=r"(?s).+",
            mergeable_ranks=ranks.value,
            special_tokens={},
        )
        cache: dict[bytes, bytes] = {}

        def encode_word(word: bytes) -> bytes:
            return array(
                id_dtype.char, encoder.encode_ordinary(word.decode())
            ).tobytes()

        for batch in batches:
            encoded_rows = []
            for row in batch.to_pylist():
                words = unpack_words(row["word_lengths"], row["word_bytes"])
                cache.update(
                    {word: encode_word(word) for word in words if word not in cache}
                )
                packed_ids = [cache[word] for word in words]
                encoded_rows.append(
                    {
                        "block_id": row["block_id"],
                        "gaps": row["gaps"],
                        "id_counts": pack_integers(
                            np.fromiter(map(len, packed_ids), np.int64)
                            // id_dtype.itemsize
                        ),
                        "ids": zstandard.compress(b"".join(packed_ids)),
                    }
                )
            yield pa.RecordBatch.from_pylist(encoded_rows)

    return sharded_words.groupBy("shard").applyInArrow(
        encode_shard, "block_id bigint, gaps binary, id_counts binary, ids binary"
    )


def _reassemble_documents(
    block: Block, encoded_words: pa.Table, id_dtype: np.dtype
) -> pa.Table:
    """Return the token ids of each document in a block, in word position order."""
    rows = encoded_words.to_pylist()
    empty = np.empty(0, np.int64)
    word_indices = np.concatenate(
        [
            empty,
            *[np.cumsum(unpack_integers(row["gaps"]), dtype=np.int64) for row in rows],
        ]
    )
    counts = np.concatenate(
        [empty, *[unpack_integers(row["id_counts"]) for row in rows]]
    )
    ids = np.frombuffer(
        b"".join(zstandard.decompress(row["ids"]) for row in rows), id_dtype
    ).astype(np.int32)
    order = np.argsort(word_indices)
    starts = lengths_to_offsets(counts)[order]
    counts = counts[order]

    documents = block.documents()
    offsets = block.offsets()
    positions = block.positions()
    batches = []
    for chunk in iter_slices(np.diff(offsets)):
        bounds = offsets[chunk.start : chunk.stop + 1]
        words = positions[bounds[0] : bounds[-1]]
        id_lists = to_list_array(
            lengths_to_offsets(counts[words])[bounds - bounds[0]],
            ids[concat_ranges(starts[words], counts[words])],
        )
        batches.append(documents[chunk].append_column("ids", id_lists))
    return pa.Table.from_batches(batches)
