"""Dictionary-encoded corpus blocks. Each block stores its distinct words once, plus a word ID for every position.

This is equivalent to a ``posexplode`` with words deduplicated before any shuffle. A block looks up each distinct word
only once, so the most frequent word adds no more shuffle data than any other word that appears in every block.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgraph.llm.arrays import (
    to_list_array,
    lists_of,
    lengths_to_offsets,
    concat_ranges,
    split_batches,
    iter_text_slices,
)
from shopgraph.llm.runtime import CheckpointScope
from shopgraph.llm.words import SPACE_BYTE, hash_words
from shopgraph.sources.scratch import MaterializedFrame

# Per-document overhead added to the block size, so that empty texts also count toward the limit.
_ROW_BYTES = 64
# Vocabulary size is estimated from a sample: the words whose hash is divisible by this factor.
_VOCABULARY_SAMPLING_FACTOR = 256

# Lookup table by byte value: true if no UTF-8 whitespace character starts with that byte.
_IS_NON_SPACE_LEAD_BYTE = (np.arange(256) > SPACE_BYTE) & ~np.isin(
    np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3]
)

# Each position has one byte in ``heads``: a frequent word's ID or one of these escape codes. ``_LONE`` marks words that
# occur once in the block. They get the last IDs in order of appearance, so only ``_RARE`` IDs are stored separately.
_LONE, _RARE = 254, 255
# The columns that encode word positions, excluding the vocabulary.
BLOCK_COLUMNS = ("block_id", "documents", "lengths", "heads", "rare", "word_count")


def pack_integers(values: np.ndarray | Sequence[int]) -> bytes:
    """Compress unsigned 32-bit integers, grouping bytes by significance first (byte shuffle) for better compression."""
    return zstandard.compress(
        np.asarray(values, "<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def unpack_integers(packed: bytes) -> np.ndarray:
    """Decompress the output of ``pack_integers``."""
    return (
        np.frombuffer(zstandard.decompress(packed), np.uint8)
        .reshape(4, -1)
        .T.ravel()
        .view("<u4")
    )


def pack_words(words: Sequence[bytes]) -> dict[str, bytes]:
    """Compress words into the columns ``word_lengths`` and ``word_bytes``."""
    return {
        "word_lengths": pack_integers(list(map(len, words))),
        "word_bytes": zstandard.compress(b"".join(words)),
    }


def unpack_words(word_lengths: bytes, word_bytes: bytes) -> list[bytes]:
    """Decompress the output of ``pack_words``."""
    joined = zstandard.decompress(word_bytes)
    return [
        joined[start:stop]
        for start, stop in pairwise(
            lengths_to_offsets(unpack_integers(word_lengths)).tolist()
        )
    ]


@dataclass(frozen=True)
class WordSplitter:
    """Configuration for splitting a text into words."""

    split: Callable[[bytes], list[bytes]]
    # Whether pre-splitting a text before each space that is not followed by whitespace yields the same words. If so,
    # only a block's distinct pieces need splitting, which are a small fraction of the total.
    is_piecewise: bool = False
    # Optional end-of-text token appended to every text.
    end: bytes | None = None


@dataclass(frozen=True)
class Block:
    """One row of a blocks table. Each accessor decodes on demand and requires only the columns it reads."""

    row: pa.RecordBatch | pa.Table

    @property
    def block_id(self) -> int:
        return self.row["block_id"][0].as_py()

    def documents(self) -> pa.RecordBatch:
        """Return the documents' input columns, excluding ``text``."""
        return pa.RecordBatch.from_struct_array(self.row["documents"][0].values)

    def offsets(self) -> np.ndarray:
        """Return the start position of each document, followed by the total number of positions."""
        return lengths_to_offsets(unpack_integers(self.row["lengths"][0].as_py()))

    def words(self) -> list[bytes]:
        """Return the block's distinct words."""
        return unpack_words(
            self.row["word_lengths"][0].as_py(), self.row["word_bytes"][0].as_py()
        )

    def positions(self) -> np.ndarray:
        """Return the word ID (an index into ``words``) at every position."""
        heads = np.frombuffer(
            zstandard.decompress(self.row["heads"][0].as_py()), np.uint8
        )
        word_ids = heads.astype(np.uint32)
        vocabulary_size = self.row["word_count"][0].as_py()
        singleton_positions = np.flatnonzero(heads == _LONE)
        word_ids[heads == _RARE] = unpack_integers(self.row["rare"][0].as_py())
        word_ids[singleton_positions] = np.arange(
            vocabulary_size - len(singleton_positions), vocabulary_size
        )
        return word_ids


def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    """Yield a ``Block`` for each row of a task's batches."""
    for batch in batches:
        for index in range(batch.num_rows):
            yield Block(batch.slice(index, 1))


def save_blocks(
    checkpoints: CheckpointScope,
    texts: DataFrame,
    splitter: WordSplitter,
    block_bytes: int,
) -> MaterializedFrame:
    """Split every ``text`` into words, and materialize whole documents in blocks of about ``block_bytes`` of text.

    Materializing keeps the assignment of documents to blocks stable across later task retries. The ``positions``
    metric is the total word count, and ``entries`` is the sum of the blocks' vocabulary sizes.
    """

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, pending_bytes = [], 0
        for batch in split_batches(batches):
            pending.append(batch)
            pending_bytes += batch["text"].nbytes + _ROW_BYTES * batch.num_rows
            if pending_bytes >= block_bytes:
                yield _build_block_row(pending, splitter)
                pending, pending_bytes = [], 0
        if pending:
            yield _build_block_row(pending, splitter)

    schema = (
        f"documents array<{texts.drop('text').schema.simpleString()}>, lengths binary, heads binary, rare binary, "
        "word_lengths binary, word_bytes binary, sampled_words array<bigint>, position_count bigint, word_count bigint"
    )
    return checkpoints.save(
        texts.mapInArrow(build_blocks, schema).withColumn(
            "block_id", F.monotonically_increasing_id()
        ),
        positions=F.expr("coalesce(sum(position_count), 0)"),
        entries=F.expr("coalesce(sum(word_count), 0)"),
    )


def _split_into_pieces(
    texts: pa.BinaryArray, is_piecewise: bool
) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return the texts' pieces (zero-copy) and the index of each text's first piece, followed by the piece count."""
    if not is_piecewise:
        return texts, np.arange(len(texts) + 1)
    _, offset_buffer, data_buffer = texts.buffers()
    text_offsets = np.frombuffer(
        offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset
    )
    data = np.frombuffer(data_buffer, np.uint8)[text_offsets[0] : text_offsets[-1]]
    space_positions = np.flatnonzero(data[:-1] == SPACE_BYTE)
    split_points = (
        space_positions[_IS_NON_SPACE_LEAD_BYTE[data[space_positions + 1]]]
        + text_offsets[0]
    )
    split_points = split_points[~np.isin(split_points + 1, text_offsets)]
    piece_offsets = np.insert(
        split_points, np.searchsorted(split_points, text_offsets), text_offsets
    ).astype(np.int32)
    pieces = pa.Array.from_buffers(
        pa.binary(),
        len(piece_offsets) - 1,
        [None, pa.py_buffer(piece_offsets), data_buffer],
    )
    return pieces, np.searchsorted(split_points, text_offsets) + np.arange(
        len(text_offsets)
    )


def _dictionary_encode_words(
    batches: Sequence[pa.RecordBatch], splitter: WordSplitter
) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Return the distinct words in order of appearance, each text's word count, and the word ID at every position."""
    pieces, first_piece_indices = zip(
        *[
            _split_into_pieces(batch["text"].cast(pa.binary()), splitter.is_piecewise)
            for batch in batches
        ]
    )
    encoded_chunks = pa.chunked_array(pieces).dictionary_encode().chunks
    word_to_id: dict[bytes, int] = defaultdict(count().__next__)
    piece_word_ids = array("I")
    piece_sizes = array("q")
    distinct_pieces = encoded_chunks[-1].dictionary
    for piece_slice in iter_text_slices(distinct_pieces):
        for words in map(
            splitter.split, distinct_pieces[piece_slice].to_numpy(zero_copy_only=False)
        ):
            piece_word_ids.extend(map(word_to_id.__getitem__, words))
            piece_sizes.append(len(words))

    piece_word_ids, piece_sizes, piece_starts, lengths, word_ids = (
        np.array(piece_word_ids),
        np.array(piece_sizes),
        lengths_to_offsets(piece_sizes),
        [],
        [],
    )
    for chunk, first_pieces in zip(encoded_chunks, first_piece_indices, strict=True):
        piece_ids = chunk.indices.to_numpy()
        offsets = lengths_to_offsets(piece_sizes[piece_ids])[first_pieces]
        words = piece_word_ids[
            concat_ranges(piece_starts[piece_ids], piece_sizes[piece_ids])
        ]
        lengths.append(np.diff(offsets) + (splitter.end is not None))
        word_ids.append(
            words
            if splitter.end is None
            else np.insert(words, offsets[1:], word_to_id[splitter.end])
        )
    return list(word_to_id), np.concatenate(lengths), np.concatenate(word_ids)


def _build_block_row(
    batches: Sequence[pa.RecordBatch], splitter: WordSplitter
) -> pa.RecordBatch:
    words, lengths, word_ids = _dictionary_encode_words(batches, splitter)
    counts = np.bincount(word_ids)
    frequency_order = np.argsort(-counts, kind="stable")
    words = np.array(words, object)[frequency_order].tolist()
    frequency_ranks = np.argsort(frequency_order).astype(np.uint32)
    heads = np.where(
        counts == 1, _LONE, np.where(frequency_ranks < _LONE, frequency_ranks, _RARE)
    ).astype(np.uint8)[word_ids]

    documents = pa.concat_batches(
        [batch.drop_columns("text") for batch in batches]
    ).to_struct_array()
    hashes = hash_words(words).view(np.int64)
    return pa.record_batch(
        {
            "documents": to_list_array(lengths_to_offsets([len(documents)]), documents),
            "lengths": [pack_integers(lengths)],
            "heads": [zstandard.compress(heads.tobytes(), 1)],
            "rare": [pack_integers(frequency_ranks[word_ids[heads == _RARE]])],
            **{name: [packed] for name, packed in pack_words(words).items()},
            "sampled_words": lists_of(
                [hashes[hashes % _VOCABULARY_SAMPLING_FACTOR == 0]]
            ),
            "position_count": [len(word_ids)],
            "word_count": [len(words)],
        }
    )


def estimate_vocabulary_size(blocks: DataFrame) -> int:
    """Estimate the number of distinct words across all blocks, for sizing a shuffle."""
    sampled = blocks.select(F.explode("sampled_words").alias("word"))
    return (
        sampled.agg(F.approx_count_distinct("word")).first()[0]
        * _VOCABULARY_SAMPLING_FACTOR
    )
