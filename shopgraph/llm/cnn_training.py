"""Distributed training of the text classifier using iterative parameter mixing (McDonald et al., NAACL 2010).

The network is initialized from document frequencies over all texts. The texts are then partitioned into shards of
bounded size and trained over a few rounds. All shards in a round start from the same parameters, and their deltas are
averaged to produce the parameters for the next round.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgraph.llm.runtime import CheckpointScope
from shopgraph.llm.text_cnn import (
    EMBEDDING_DIM,
    NUM_EMBEDDINGS,
    TextCnn,
    count_document_frequencies,
    init_parameters,
    text_to_embedding_indices,
    train,
)

TRAINING_ROUNDS = 4
# A label with fewer texts per shard than this is replicated across shards, so that every shard sees both labels.
MIN_TEXTS_PER_SHARD = 200

# Deltas are summed as integer multiples of this unit, so that their mean does not depend on summation order.
_DELTA_UNIT = 2.0**-16
_DELTA_COLUMNS = [f"change_{dim}" for dim in range(EMBEDDING_DIM)]


@dataclass(frozen=True)
class BroadcastNetwork:
    """Training state: the initial document frequencies and each round's parameter deltas, each broadcast only once."""

    holding: Broadcast
    changes: tuple[Broadcast, ...] = ()

    def parameters(self) -> np.ndarray:
        """Build a new parameter matrix for ``TextCnn.over``."""
        parameters = init_parameters(self.holding.value)
        for update in self.changes:
            rows, deltas = update.value
            parameters[rows] += deltas
        return parameters

    def release(self) -> None:
        for broadcast in (self.holding, *self.changes):
            broadcast.unpersist()


def train_distributed(
    texts: DataFrame,
    checkpoints: CheckpointScope,
    max_rows: int,
    max_bytes: int,
    num_batches: int,
) -> BroadcastNetwork:
    """Train on checkpointed rows with ``text``, ``label`` and a hash column ``draw``. Both labels must be present.

    Each shard holds at most about ``max_rows`` texts or ``max_bytes`` per label. Training runs for at least
    ``num_batches`` steps in total across all rounds.
    """
    sc = texts.sparkSession.sparkContext
    network = BroadcastNetwork(
        sc.broadcast(_collect_document_frequencies(texts, checkpoints))
    )
    sharded_texts, num_shards = _assign_shards(texts, max_rows, max_bytes)
    num_rounds = min(TRAINING_ROUNDS, num_shards)
    for round_idx in range(num_rounds):
        # Use more partitions than this round has shards, so that few tasks get two shards.
        shards = sharded_texts.filter(
            F.col("shard") % num_rounds == round_idx
        ).repartition(num_shards, "shard")
        delta_sums = _sum_shard_deltas(
            shards,
            network,
            math.ceil(num_batches / num_rounds),
            (round_idx / num_rounds, (round_idx + 1) / num_rounds),
        )
        scale = _DELTA_UNIT / len(range(round_idx, num_shards, num_rounds))
        scaled_columns = {
            name: (F.col(name) * scale).cast("float") for name in _DELTA_COLUMNS
        }
        mean_deltas = checkpoints.save(
            delta_sums.withColumns(scaled_columns)
        ).rows.toArrow()
        update = mean_deltas["row"].to_numpy(), np.column_stack(
            [mean_deltas[name].to_numpy() for name in _DELTA_COLUMNS]
        )
        network = replace(network, changes=(*network.changes, sc.broadcast(update)))
    return network


def _collect_document_frequencies(
    texts: DataFrame, checkpoints: CheckpointScope
) -> np.ndarray:
    """Aggregate ``count_document_frequencies`` over all texts. The embedding table size bounds what is collected."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(batch["text"], batch["label"]))
        doc_freqs = count_document_frequencies(
            (text_to_embedding_indices(text.as_py()), label.as_py())
            for text, label in rows
        ).ravel()
        indices = np.flatnonzero(doc_freqs).astype(np.int32)
        yield pa.record_batch({"place": indices, "holders": doc_freqs[indices]})

    partial_counts = texts.select("text", "label").mapInArrow(
        count_partition, "place int, holders int"
    )
    totals = checkpoints.save(
        partial_counts.groupBy("place").agg(
            F.sum("holders").cast("float").alias("holders")
        )
    ).rows.toArrow()
    doc_freqs = np.zeros(2 * NUM_EMBEDDINGS, np.float32)
    doc_freqs[totals["place"].to_numpy()] = totals["holders"].to_numpy()
    return doc_freqs.reshape(2, NUM_EMBEDDINGS)


def _assign_shards(
    texts: DataFrame, max_rows: int, max_bytes: int
) -> tuple[DataFrame, int]:
    """Return one row per text and assigned ``shard``, along with the number of shards."""
    row_cost = F.greatest(
        F.lit(math.ceil(max_bytes / max_rows)), F.octet_length("text")
    )
    label_stats = sorted(
        texts.groupBy("label")
        .agg(F.count("*"), F.ceil(F.sum(row_cost) / max_bytes))
        .collect()
    )
    num_shards = max(min_shards for _, _, min_shards in label_stats)
    buckets_per_label = [
        min(max(min_shards, count // MIN_TEXTS_PER_SHARD), num_shards)
        for _, count, min_shards in label_stats
    ]
    num_buckets = F.lit(buckets_per_label)[F.col("label")]
    shard_ids = F.sequence(
        F.pmod(F.xxhash64("draw"), num_buckets), F.lit(num_shards - 1), num_buckets
    )
    return (
        texts.select("text", "label", "draw", F.explode(shard_ids).alias("shard")),
        num_shards,
    )


def _sum_shard_deltas(
    shards: DataFrame,
    network: BroadcastNetwork,
    num_batches: int,
    progress: tuple[float, float],
) -> DataFrame:
    """Train a copy of the network on each shard and sum the deltas for each parameter ``row``."""

    def train_shard(shard: pa.Table) -> pa.Table:
        labels = shard["label"].to_numpy()
        order = np.argsort(shard["draw"].to_numpy())
        texts = [text_to_embedding_indices(text.as_py()) for text in shard["text"]]
        params = network.parameters()
        initial_params = params.copy()
        train(
            [texts[row] for row in order],
            labels[order],
            num_batches,
            network=TextCnn.over(params),
            progress=progress,
        )
        params -= initial_params  # From here on, params holds the deltas.
        changed_rows = np.flatnonzero(
            np.abs(params, out=initial_params).max(axis=1) >= _DELTA_UNIT
        )
        quantized_deltas = np.rint(params[changed_rows] / _DELTA_UNIT).astype(np.int64)
        return pa.table(
            {
                "row": changed_rows.astype(np.int32),
                **dict(zip(_DELTA_COLUMNS, quantized_deltas.T)),
            }
        )

    schema = ", ".join(["row int", *[f"{name} bigint" for name in _DELTA_COLUMNS]])
    deltas = shards.groupBy("shard").applyInArrow(train_shard, schema)
    return deltas.groupBy("row").agg(
        *[F.sum(name).alias(name) for name in _DELTA_COLUMNS]
    )
