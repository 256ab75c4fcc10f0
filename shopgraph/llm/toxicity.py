"""Toxicity scoring with a CNN classifier and per-language decision thresholds.

Fitting uses every labelled document. Most train the network, and the rest form a held-out calibration set used to pick
the threshold that maximizes F1 for each language. The network is then broadcast, so scoring needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopgraph.llm.cnn_training import BroadcastNetwork, train_distributed
from shopgraph.llm.runtime import (
    CheckpointScope,
    prepare,
    select_text_bytes,
    with_lookup,
)
from shopgraph.llm.text_cnn import TextCnn, sigmoid, text_to_embedding_indices

DEFAULT_THRESHOLD = 0.5

# Reserve this many texts per class for training, so rare classes lose none. A fifth of the rest is held out.
_MIN_TRAINING_TEXTS = 100
_CALIBRATION_FOLDS = 5
# Minimum number of held-out texts per class required to tune a threshold.
_MIN_CALIBRATION_TEXTS = 5
_CANDIDATE_THRESHOLDS = sigmoid(np.array(sorted(np.linspace(-5, 5, 41), key=abs)))


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network and its decision thresholds. If ``network`` is ``None``, every text scores ``base_rate``."""

    network: TextCnn | None
    base_rate: float
    # Fallback for unknown languages and languages without their own threshold.
    threshold: float
    thresholds: Mapping[str, float]

    def score(self, text: bytes | None) -> float:
        return (
            float(sigmoid(self.network.logit(text_to_embedding_indices(text))))
            if self.network
            else self.base_rate
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 8000,
    max_bytes: int = 16 * 1024 * 1024,
    num_batches: int = 600,
) -> ToxicityModel:
    """Fit a model on ``docs`` joined by ``doc_id`` to ``labels``, whose ``toxic`` column is 1 or 0.

    All labelled documents are used, without truncation. Each task trains on about ``max_rows`` texts or ``max_bytes``
    per class at a time, and small datasets are repeated for ``num_batches`` steps. Null and unmatched labels are
    ignored, and a document with conflicting labels counts as toxic. Unless both classes are present, no network is
    trained and the model scores every text with the smoothed fraction of toxic documents.
    """
    binary_labels_df = labels.select(
        F.col("doc_id").cast("bigint"),
        (F.col("toxic").cast("int") > 0).cast("int").alias("label"),
    )
    with CheckpointScope(prepare(docs.sparkSession)) as checkpoints:
        deduped_labels = checkpoints.save(
            binary_labels_df.dropna()
            .groupBy("doc_id")
            .agg(F.max("label").alias("label"))
        )
        joined_df = with_lookup(
            select_text_bytes(docs, _language_column(docs).alias("lang")),
            deduped_labels.rows,
            "mark",
            deduped_labels.row_count,
            "inner",
        )
        hashed_df = joined_df.select(
            "text", "lang", "mark.label", F.xxhash64("doc_id", "text").alias("draw")
        )
        labelled = checkpoints.save(hashed_df, toxic=F.expr("count_if(label = 1)"))
        base_rate = (labelled.measures["toxic"] + 0.5) / (labelled.row_count + 2)
        if labelled.measures["toxic"] in (0, labelled.row_count):
            return ToxicityModel(None, base_rate, DEFAULT_THRESHOLD, {})

        is_held_out = _is_calibration_row(labelled.rows)
        broadcast_network = train_distributed(
            labelled.rows.filter(~is_held_out),
            checkpoints,
            max_rows,
            max_bytes,
            num_batches,
        )
        histogram = _build_score_histogram(
            labelled.rows.filter(is_held_out), broadcast_network
        ).toArrow()
        network = TextCnn.over(broadcast_network.parameters())
        broadcast_network.release()

    scores, y_true, weights, languages = (
        histogram[name].to_numpy() for name in ("score", "label", "count", "lang")
    )
    global_threshold = find_best_threshold(scores, y_true, weights, DEFAULT_THRESHOLD)
    thresholds = {}
    for language in sorted(set(languages) - {None}):
        mask = languages == language
        thresholds[language] = find_best_threshold(
            scores[mask], y_true[mask], weights[mask], global_threshold
        )
    return ToxicityModel(network, base_rate, global_threshold, thresholds)


def _is_calibration_row(labelled_df: DataFrame) -> Column:
    """Return a predicate for rows held out for calibration. Duplicate rows always fall in the same split."""
    is_eligible = F.lit(False)
    for label in (0, 1):
        reserved_rows = (
            labelled_df.filter(F.col("label") == label)
            .select("draw")
            .orderBy("draw")
            .take(_MIN_TRAINING_TEXTS)
        )
        is_eligible |= (F.col("label") == label) & (
            F.col("draw") > reserved_rows[-1].draw
        )
    return is_eligible & (F.col("draw") % _CALIBRATION_FOLDS == 0)


def _build_score_histogram(
    calibration_df: DataFrame, broadcast_network: BroadcastNetwork
) -> DataFrame:
    """Count texts by ``lang``, ``label`` and ``score``, with each score rounded down to a candidate threshold."""
    bin_edges = np.append(0, np.sort(_CANDIDATE_THRESHOLDS))

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = TextCnn.over(broadcast_network.parameters())
        for batch in batches:
            scores = sigmoid(
                np.array(
                    [
                        network.logit(text_to_embedding_indices(text.as_py()))
                        for text in batch["text"]
                    ]
                )
            )
            binned_scores = bin_edges[bin_edges.searchsorted(scores, side="right") - 1]
            yield pa.record_batch(
                {"lang": batch["lang"], "label": batch["label"], "score": binned_scores}
            )

    scored_df = calibration_df.select("text", "lang", "label").mapInArrow(
        score_partition, "lang string, label int, score double"
    )
    return scored_df.groupBy("lang", "label", "score").count()


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1, the ``threshold`` for the row's ``lang``, and ``flagged`` (score >= threshold).

    The score depends only on the full ``text``, and a null text is scored as an empty one. A null, missing or unseen
    ``lang`` uses the global threshold. Rows are scored independently, and an empty input produces an empty output.
    """
    broadcast_model = prepare(docs.sparkSession).sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [broadcast_model.value.score(text.as_py()) for text in texts], pa.float64()
        )

    language_thresholds = [
        F.when(_language_column(docs) == language, threshold)
        for language, threshold in model.thresholds.items()
    ]
    return (
        # Mark the UDF as nondeterministic so that a filter on its result does not evaluate it a second time.
        docs.withColumn(
            "score", score_texts.asNondeterministic()(F.col("text").cast("binary"))
        )
        .withColumn(
            "threshold", F.coalesce(*language_thresholds, F.lit(model.threshold))
        )
        .withColumn("flagged", F.col("score") >= F.col("threshold"))
    )


def find_best_threshold(
    scores: np.ndarray, y_true: np.ndarray, weights: np.ndarray, fallback: float
) -> float:
    """Return the threshold that maximizes F1, or ``fallback`` if either class has too few texts.

    Ties go to the threshold closest to 0.5. ``weights`` holds the number of texts with each score and label.
    """
    if min(weights @ y_true, weights @ (1 - y_true)) < _MIN_CALIBRATION_TEXTS:
        return fallback
    is_flagged = scores >= _CANDIDATE_THRESHOLDS[:, None]
    f1 = (
        2
        * (is_flagged @ (weights * y_true))
        / (is_flagged @ weights + weights @ y_true)
    )
    return float(_CANDIDATE_THRESHOLDS[f1.round(9).argmax()])


def _language_column(docs: DataFrame) -> Column:
    return (F.col("lang") if "lang" in docs.columns else F.lit(None)).cast("string")
