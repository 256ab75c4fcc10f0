"""Speed up a Hugging Face ``tokenizers`` tokenizer by caching the token ids of words.

Some tokenizers ignore whitespace and case, and never merge a letter with a following period or comma. For those, a text
can be split into segments that are encoded independently, and most segments in a corpus are cache hits. All other
tokenizers fall back to encoding whole texts.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Sequence
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from shopgraph.llm.arrays import lengths_to_offsets, concat_ranges
from shopgraph.llm.words import SPACE_BYTE

# Approximate limit on the number of segments cached per Python worker.
MAX_CACHE_ENTRIES = 1_000_000

# Synthetic text that exercises every assumption made by segment-wise encoding.
_PROBE_TEXT = (
    " It's 12 34,\tan éx.\n\nNew  LINE, \r\n!\x0b?\x0ca.b,c... end., ".encode()
)
_PIECES_PER_CALL = 10_000
_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\x0b\x0c\r", b" " * 5)


class CachingEncoder:
    """Encodes texts without special tokens, truncation or padding."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[bytes, bytes] = {}
        self._added = [
            token.content.encode().lower()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self.highest_id = max(self._tokenizer.get_vocab().values())
        may_split_added_tokens = any(
            set(token.translate(_WHITESPACE_TO_SPACE)) & set(b" .,")
            for token in self._added
        )
        self.goes_by_pieces = (
            not may_split_added_tokens
            and self._by_pieces([_PROBE_TEXT])[1].tobytes()
            == self._ids([_PROBE_TEXT])[0]
        )

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return ``(offsets, token_ids)``, where ``offsets`` holds each text's start followed by the token count."""
        return (
            self._by_pieces(texts)
            if self.goes_by_pieces
            else _to_ragged_array(self._ids(texts))
        )

    def _by_pieces(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        joined = b" ".join([b"", *texts]).translate(_WHITESPACE_TO_SPACE)
        lowercased = joined.lower()
        data = np.frombuffer(joined, np.uint8)
        lowercase_data = np.frombuffer(lowercased, np.uint8)
        # Added tokens and combining accents are handled before lowercasing, so preserve case where they may occur.
        if not any(token in lowercased for token in self._added):
            data = np.where(np.append(data[1:] < 0x80, True), lowercase_data, data)
        is_start = data == SPACE_BYTE
        is_start[1:] |= ((data[1:] == ord(".")) | (data[1:] == ord(","))) & (
            lowercase_data[:-1] - np.uint8(ord("a")) < 26
        )
        starts = np.append(np.flatnonzero(is_start), len(data)).astype(np.int32)

        segments = pa.Array.from_buffers(
            pa.binary(),
            len(starts) - 1,
            [None, pa.py_buffer(starts), pa.py_buffer(data)],
        )
        dict_encoded = segments.dictionary_encode()
        offsets, token_ids = _to_ragged_array(
            self._remembered(
                dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
            )
        )
        dict_indices = dict_encoded.indices.to_numpy()
        token_counts = np.diff(offsets)[dict_indices]
        first_segment_indices = np.searchsorted(
            starts, lengths_to_offsets([len(text) + 1 for text in texts])
        )
        return (
            lengths_to_offsets(token_counts)[first_segment_indices],
            token_ids[concat_ranges(offsets[dict_indices], token_counts)],
        )

    def _remembered(self, segments: list[bytes]) -> list[bytes]:
        if len(self._known) > MAX_CACHE_ENTRIES:
            self._known.clear()
        encoded = list(map(self._known.get, segments))
        for miss_indices in batched(
            [i for i, token_ids in enumerate(encoded) if token_ids is None],
            _PIECES_PER_CALL,
        ):
            for i, token_ids in zip(
                miss_indices, self._ids([segments[i].strip() for i in miss_indices])
            ):
                encoded[i] = self._known[segments[i]] = token_ids
        return encoded

    def _ids(self, texts: Sequence[bytes]) -> list[bytes]:
        decoded = [text.decode(errors="replace") for text in texts]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return [array("I", encoding.ids).tobytes() for encoding in encodings]


def _to_ragged_array(buffers: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    token_ids = np.frombuffer(b"".join(buffers), np.uint32)
    return (
        lengths_to_offsets(np.fromiter(map(len, buffers), np.int64, len(buffers)))
        // token_ids.itemsize,
        token_ids,
    )


@lru_cache(maxsize=1)
def workers_encoder(definition: str) -> CachingEncoder:
    """Return this worker's encoder, which is reused across tasks.

    Tokenizer parallelism is disabled by default because Spark already runs one task per core.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachingEncoder(definition)
