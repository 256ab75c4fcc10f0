"""Store a corpus as bit-packed token files for a training loop, sorted by ascending ``doc_id``.

::

    <folder>/data/<partition>-<index>-<attempt>.tokens    see token_format.py
    <folder>/manifest                                     Parquet: each file's doc_id range and global token offset

Documents are range-partitioned and sorted, and each task tokenizes its partition and writes its own files. Every task
attempt uses unique file names, and Spark commits the manifest from successful attempts only, so files left by failed
attempts are never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopgraph.llm.arrays import to_list_array, split_batches
from shopgraph.llm.prefix_sums import with_prefix_sums
from shopgraph.llm.runtime import (
    CheckpointScope,
    prepare,
    read_vocabulary_file,
    select_text_bytes,
)
from shopgraph.llm.token_format import TokenFile, TokenFileWriter
from shopgraph.llm.word_cache import CachingEncoder, workers_encoder
from shopgraph.operators.skew import get_shuffle_partitions
from shopgraph.sources import files

FILE_BYTES = 256 * 1024 * 1024
FILE_DOCUMENTS = 1_000_000
# Approximate amount of input text tokenized into one block.
BLOCK_TEXT_BYTES = 1024 * 1024

_MANIFEST_SCHEMA = "file_name string, first_doc_id bigint, last_doc_id bigint, n_documents bigint, n_tokens bigint"


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Tokenize each text without special tokens, append ``end_id``, write the token files and return their manifest.

    ``output_dir`` must be on shared storage that Arrow can also access, and must not already contain a manifest. A null
    or empty text is encoded as just ``end_id``. Rows with duplicate ``doc_id`` values are all written, ordered by text
    hash, and rows with a null ``doc_id`` come last. An empty input produces an empty manifest.
    """
    spark = prepare(docs.sparkSession)
    if not 0 <= end_id < 2**31:
        raise ValueError(f"{end_id} is no token id")
    if files.exists(spark, f"{output_dir}/manifest"):
        raise FileExistsError(f"{output_dir}/manifest")
    broadcast_tokenizer = spark.sparkContext.broadcast(
        read_vocabulary_file(spark, tokenizer_path)
    )
    files.make_folder(spark, f"{output_dir}/data")
    data_uri = files.full_uri(spark, f"{output_dir}/data")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = split_batches(batches, min(BLOCK_TEXT_BYTES, file_bytes))
        return _write_range(
            blocks,
            data_uri,
            workers_encoder(broadcast_tokenizer.value),
            end_id,
            file_bytes,
        )

    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    sorted_df = (
        select_text_bytes(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    with CheckpointScope(spark) as checkpoints:
        file_stats_df = checkpoints.save(
            sorted_df.mapInArrow(write_partition, _MANIFEST_SCHEMA)
        ).rows
        with_prefix_sums(
            checkpoints, file_stats_df, [], ["file_name"], start="n_tokens"
        ).write.parquet(f"{output_dir}/manifest")
    return read_manifest(spark, output_dir)


def read_manifest(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Return one row per file: its name, ``doc_id`` range, document and token counts, and token offset (``start``)."""
    return spark.read.schema(f"{_MANIFEST_SCHEMA}, start bigint").parquet(
        f"{dataset_dir}/manifest"
    )


def read_token_files(
    spark: SparkSession, dataset_dir: str, as_bytes: bool = False
) -> DataFrame:
    """Return each stored document's ``doc_id``, ``start`` (its token offset across all files) and token ``ids``.

    ``ids`` is an array or, if ``as_bytes`` is set, a binary value of little-endian unsigned 32-bit integers.
    """
    data_uri = files.full_uri(prepare(spark), f"{dataset_dir}/data")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = FileSystem.from_uri(data_uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with filesystem.open_input_file(f"{path}/{entry['file_name']}") as stream:
                yield from _iter_document_batches(
                    TokenFile(stream), entry["start"], as_bytes
                )

    manifest_df = (
        read_manifest(spark, dataset_dir)
        .select("file_name", "start")
        .repartition(get_shuffle_partitions(spark), "file_name")
    )
    return manifest_df.mapInArrow(
        read_partition,
        f"doc_id bigint, start bigint, ids {'binary' if as_bytes else 'array<int>'}",
    )


def read_document(dataset_uri: str, doc_id: int) -> np.ndarray:
    """Read one document's token ids without Spark, loading only the index and the document's bytes from its file."""
    filesystem, path = FileSystem.from_uri(dataset_uri)
    range_filters = [("first_doc_id", "<=", doc_id), ("last_doc_id", ">=", doc_id)]
    file_names = pq.read_table(
        f"{path}/manifest", filesystem=filesystem, filters=range_filters
    )["file_name"].to_pylist()
    if not file_names:
        raise KeyError(doc_id)
    with filesystem.open_input_file(f"{path}/data/{min(file_names)}") as stream:
        return TokenFile(stream).document(doc_id)


def _write_range(
    batches: Iterator[pa.RecordBatch],
    data_uri: str,
    encoder: CachingEncoder,
    end_id: int,
    file_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Write each batch as one block and yield a manifest row per file. File names sort in document order."""
    filesystem, path = FileSystem.from_uri(data_uri)
    for file_index, first_batch in enumerate(batches):
        file_name = f"{TaskContext.get().partitionId():08d}-{file_index:06d}-{uuid.uuid4().hex}.tokens"
        with filesystem.open_output_stream(f"{path}/{file_name}") as stream:
            writer = TokenFileWriter(
                stream, max(1, end_id, encoder.highest_id).bit_length()
            )
            for batch in chain([first_batch], batches):
                offsets, token_ids = encoder.encode(batch["text"].to_pylist())
                lengths = (np.diff(offsets) + 1).tolist()
                writer.add_block(
                    batch["doc_id"].to_pylist(),
                    lengths,
                    np.insert(token_ids, offsets[1:], end_id),
                )
                if stream.tell() >= file_bytes or len(writer.lengths) >= FILE_DOCUMENTS:
                    break
            writer.finish()
        yield pa.record_batch(
            {
                "file_name": [file_name],
                "first_doc_id": pa.array(
                    [min(writer.doc_ids, default=None)], pa.int64()
                ),
                "last_doc_id": pa.array(
                    [max(writer.doc_ids, default=None)], pa.int64()
                ),
                "n_documents": [len(writer.lengths)],
                "n_tokens": [sum(writer.lengths)],
            }
        )


def _iter_document_batches(
    token_file: TokenFile, start_offset: int, as_bytes: bool
) -> Iterator[pa.RecordBatch]:
    for doc_slice, token_ids in token_file.blocks():
        offsets = token_file.doc_offsets[doc_slice.start : doc_slice.stop + 1]
        non_null_doc_ids = pa.array(token_file.doc_ids[doc_slice])
        num_docs = len(offsets) - 1
        if as_bytes:
            byte_offsets = ((offsets - offsets[0]) * token_ids.itemsize).astype(
                np.int32
            )
            ids_column = pa.Array.from_buffers(
                pa.binary(),
                num_docs,
                [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)],
            )
        else:
            ids_column = to_list_array(offsets - offsets[0], token_ids.view(np.int32))
        doc_ids = pa.concat_arrays(
            [non_null_doc_ids, pa.nulls(num_docs - len(non_null_doc_ids), pa.int64())]
        )
        yield pa.record_batch(
            {"doc_id": doc_ids, "start": start_offset + offsets[:-1], "ids": ids_column}
        )
