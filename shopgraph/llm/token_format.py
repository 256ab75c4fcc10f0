"""Binary file format for token ids, bit-packed to the minimum width the vocabulary requires.

Both byte order and bit order are little-endian::

    blocks          packed token ids of consecutive whole documents; each block is byte-aligned
    doc_ids         int64 per document with a non-null id, ascending; documents with a null id are stored last
    doc_offsets     int64 per document, plus an end offset: the document's token offset in the file
    block_docs      int64 per block, plus an end offset: the index of the block's first document
    block_offsets   int64 per block, plus an end offset: the block's byte offset
    trailer         counts of non-null doc ids, documents and blocks, the bits per token id, and the magic bytes

A group of eight token ids always fills a whole number of bytes. A block therefore unpacks in eight strided array
operations, and any document can be located by offset arithmetic and read without decoding the whole block.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from shopgraph.llm.arrays import lengths_to_offsets

GROUP = 8

_MAGIC = b"TOKPACK1"
_TRAILER = struct.Struct("<4q8s")
_INDEX_DTYPE = np.dtype("<i8")


def pack(token_ids: np.ndarray, bits: int) -> bytes:
    """Pack token ids into ``bits`` bits each (at most 32), zero-padded to a multiple of eight ids."""
    if len(token_ids) and int(token_ids.max()) >> bits:
        raise ValueError(f"The id {token_ids.max()} does not fit in {bits} bits")
    groups = np.pad(token_ids, (0, -len(token_ids) % GROUP)).reshape(-1, GROUP)
    packed = np.zeros((len(groups), bits), np.uint8)
    for position in range(GROUP):
        first_byte, shift = divmod(position * bits, 8)
        shifted = groups[:, position].astype(np.uint64) << np.uint64(shift)
        for byte_index in range((shift + bits + 7) // 8):
            packed[:, first_byte + byte_index] |= (
                shifted >> np.uint64(8 * byte_index)
            ).astype(np.uint8)
    return packed.tobytes()


def unpack(packed: bytes, bits: int) -> np.ndarray:
    """Unpack the token ids of all complete groups in a packed buffer, including any padding."""
    token_ids = np.empty((len(packed) // bits, GROUP), "<u4")
    padded = packed + bytes(bits + 8)
    for position in range(GROUP):
        first_byte, shift = divmod(position * bits, 8)
        uint64_view = np.ndarray(
            len(token_ids), "<u8", padded, first_byte, strides=bits
        )
        token_ids[:, position] = (uint64_view >> np.uint64(shift)) & np.uint64(
            2**bits - 1
        )
    return token_ids.ravel()


class TokenFileWriter:
    """Writes blocks to a stream, followed by the index and trailer."""

    def __init__(self, stream: pa.NativeFile, bits: int):
        self.stream, self.bits = stream, bits
        self.doc_ids: list[int] = []
        self.lengths: list[int] = []
        self._block_docs, self._block_offsets = [0], [0]

    def add_block(
        self, doc_ids: list[int | None], lengths: list[int], token_ids: np.ndarray
    ) -> None:
        """Append a block of documents. ``lengths`` holds each document's token count."""
        self.stream.write(pack(token_ids, self.bits))
        self.doc_ids += [doc_id for doc_id in doc_ids if doc_id is not None]
        self.lengths += lengths
        self._block_docs.append(len(self.lengths))
        self._block_offsets.append(self.stream.tell())

    def finish(self) -> None:
        """Write the index and trailer. Readers require them, so a partial file is never mistaken for a complete one."""
        for section in (
            self.doc_ids,
            lengths_to_offsets(self.lengths),
            self._block_docs,
            self._block_offsets,
        ):
            self.stream.write(np.asarray(section, _INDEX_DTYPE).tobytes())
        num_blocks = len(self._block_docs) - 1
        self.stream.write(
            _TRAILER.pack(
                len(self.doc_ids), len(self.lengths), num_blocks, self.bits, _MAGIC
            )
        )


class TokenFile:
    """Reads a token file sequentially by block or randomly by document. Only the index is held in memory."""

    def __init__(self, stream: pa.NativeFile):
        self.stream = stream
        index_end = stream.size() - _TRAILER.size
        trailer = stream.read_at(_TRAILER.size, max(index_end, 0))
        if index_end < 0 or not trailer.endswith(_MAGIC):
            raise ValueError("Not a finished token file")
        num_doc_ids, num_docs, num_blocks, self.bits, _ = _TRAILER.unpack(trailer)
        section_ends = np.cumsum(
            [num_doc_ids, num_docs + 1, num_blocks + 1, num_blocks + 1]
        )
        index_bytes = int(section_ends[-1]) * _INDEX_DTYPE.itemsize
        index = np.frombuffer(
            stream.read_at(index_bytes, index_end - index_bytes), _INDEX_DTYPE
        )
        self.doc_ids, self.doc_offsets, self.block_docs, self.block_offsets = np.split(
            index, section_ends[:-1]
        )

    def blocks(self) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each block's slice of document indices and its token ids."""
        for block_index, (start_doc, stop_doc) in enumerate(
            pairwise(self.block_docs.tolist())
        ):
            yield slice(start_doc, stop_doc), self._read(
                block_index, start_doc, stop_doc
            )

    def document(self, doc_id: int) -> np.ndarray:
        """Return the token ids of the first document with the given ``doc_id``."""
        doc_index = np.searchsorted(self.doc_ids, doc_id)
        if doc_index == len(self.doc_ids) or self.doc_ids[doc_index] != doc_id:
            raise KeyError(doc_id)
        return self._read(
            np.searchsorted(self.block_docs, doc_index, "right") - 1,
            doc_index,
            doc_index + 1,
        )

    def _read(self, block_index: int, start_doc: int, stop_doc: int) -> np.ndarray:
        start_token, stop_token = (
            self.doc_offsets[[start_doc, stop_doc]]
            - self.doc_offsets[self.block_docs[block_index]]
        ).tolist()
        first_group = start_token // GROUP
        num_groups = -(-stop_token // GROUP) - start_token // GROUP
        packed = self.stream.read_at(
            num_groups * self.bits,
            int(self.block_offsets[block_index]) + first_group * self.bits,
        )
        return unpack(packed, self.bits)[
            start_token - first_group * GROUP : stop_token - first_group * GROUP
        ]
