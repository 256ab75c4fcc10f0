"""Bounded, deterministic sampling of labelled rows for fitting classifiers."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Models store weights per class, so label columns with a higher cardinality are rejected.
MAX_CLASSES = 1000


def stratified_sample(
    df: DataFrame, row_hash: Column, cost: Column, max_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` rows, splitting a total ``cost`` budget of 1 equally across ``label`` values.

    Rare labels therefore keep all their rows. Each row's ``weight`` is multiplied by the inverse of its sampling rate.
    Rows are selected and ordered by ``row_hash``, so the result does not depend on partitioning.
    """
    cost_by_label = dict(
        df.groupBy("label").agg(F.sum(cost)).limit(MAX_CLASSES + 1).collect()
    )
    if len(cost_by_label) > MAX_CLASSES:
        raise ValueError(f"More than {MAX_CLASSES} different labels")
    # Round so that the rates do not depend on floating-point summation order.
    rates = {
        label: float(f"{min(1, 1 / (len(cost_by_label) * total)):.6g}")
        for label, total in cost_by_label.items()
    }
    rate = F.coalesce(
        *[F.when(F.col("label") == label, rate) for label, rate in rates.items()],
        F.lit(1.0),
    )
    sampled = df.withColumn("draw", (row_hash / 2.0**64 + 0.5) / rate).filter(
        "draw <= 1"
    )
    return (
        sampled.withColumn("weight", F.col("weight") / rate)
        .orderBy("draw")
        .limit(max_rows)
        .drop("draw")
    )


def bounded_sample(df: DataFrame, max_rows: int, max_bytes: int) -> DataFrame:
    """Return a ``stratified_sample`` of at most ``max_rows`` untruncated texts, totalling up to about ``max_bytes``."""
    cost = F.greatest(F.lit(1 / max_rows), F.octet_length("text") / max_bytes)
    return stratified_sample(df, F.xxhash64("doc_id", "text"), cost, max_rows)


def fit_on_executor[Model](
    sample: DataFrame, fit: Callable[[pa.Table], Model]
) -> Model | None:
    """Fit a model to a bounded sample on an executor, so that only the model is collected to the driver.

    Returns ``None`` if the sample is empty.
    """

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if non_empty_batches := [batch for batch in batches if batch.num_rows]:
            yield pa.record_batch(
                {"model": [pickle.dumps(fit(pa.Table.from_batches(non_empty_batches)))]}
            )

    model_rows = sample.coalesce(1).mapInArrow(fit_partition, "model binary").collect()
    return pickle.loads(model_rows[0].model) if model_rows else None
