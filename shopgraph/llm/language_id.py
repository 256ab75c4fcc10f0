"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are counted over all labelled texts. The weights are fitted on a bounded sample of them by
follow-the-regularised-leader with L1 and L2 penalties (McMahan et al., KDD 2013), which leaves most of them at zero.
A fifth of the sample is kept back to calibrate a temperature (Guo et al., ICML 2017). Prediction needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgraph.llm.arrays import (
    lengths_to_offsets,
    positions_in_runs,
    concat_ranges,
    run_offsets,
    split_batches,
    iter_text_slices,
)
from shopgraph.llm.runtime import prepare, select_text_bytes, unique_column_name
from shopgraph.llm.sampling import bounded_sample, fit_on_executor
from shopgraph.llm.words import (
    SPACE_BYTE,
    letter_table,
    decode_lowercase,
    to_letter_code_points,
)

UNDETERMINED = "und"

# N-grams of up to this many characters are hashed to this many bits. The other 14 of 32 number a slice's texts.
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 18
NUM_FEATURES = 2**FEATURE_BITS

_HASH_FACTOR = np.uint32(0x9E3779B1)
_CALIBRATION_FOLDS = 5
_TEMPERATURES = np.geomspace(0.05, 20, 121)


@dataclass(frozen=True)
class FtrlConfig:
    """How the weights are fitted."""

    # The sample holds at most this many texts and about this many bytes, shared equally among the languages.
    max_rows: int = 8000
    max_bytes: int = 24 * 1024 * 1024
    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01
    batch_rows: int = 16
    epochs: int = 2
    # A small sample is gone through more often, until this many batches are done.
    min_batches: int = 200


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix with one row per text."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> SparseRows:
        lengths = self.offsets[rows + 1] - self.offsets[rows]
        entries = concat_ranges(self.offsets[rows], lengths)
        return SparseRows(
            lengths_to_offsets(lengths), self.columns[entries], self.values[entries]
        )

    def per_entry(self, per_row: np.ndarray) -> np.ndarray:
        """A value of each row, for each of its entries."""
        return np.repeat(per_row, np.diff(self.offsets))

    def row_sums(self, per_entry: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(self.offsets) - 1)
        is_filled = np.diff(self.offsets) > 0
        sums[is_filled] = np.add.reduceat(
            per_entry, self.offsets[:-1][is_filled], dtype=np.float64
        )
        return sums

    def times(self, weights: np.ndarray) -> np.ndarray:
        """The product with weights that have one row per class. The result has one column per class."""
        return np.stack(
            [self.row_sums(row.take(self.columns) * self.values) for row in weights],
            axis=1,
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier. Its size is bounded by the numbers of features and languages, whatever the corpus."""

    languages: tuple[str, ...]
    idf: np.ndarray
    # For each feature, its column in ``weights``. All features that the penalty removed share a column of zeros.
    columns: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, rows: SparseRows) -> np.ndarray:
        return (
            replace(rows, columns=self.columns.take(rows.columns)).times(self.weights)
            / self.temperature
        )

    def predict(self, texts: Sequence[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """The likeliest language of each text in a slice, and its probability."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        counts, has_letter = count_ngrams(texts)
        probabilities = _softmax(self.logits(tf_idf(counts, self.idf)))
        likeliest = np.array(self.languages, object)[probabilities.argmax(axis=1)]
        return (
            np.where(has_letter, likeliest, UNDETERMINED),
            probabilities.max(axis=1) * has_letter,
        )


def fit_language_model(
    docs: DataFrame, settings: FtrlConfig = FtrlConfig()
) -> LanguageModel:
    """Learn from the rows that have a ``lang`` and a ``text`` with a letter. Repeated rows count each time.

    ``doc_id`` only helps to draw the sample, and may be null. Without any such row the model knows no language.
    """
    prepare(docs.sparkSession)
    usable = docs.filter(F.isnotnull("lang") & F.col("text").rlike(r"\p{L}"))
    labelled = select_text_bytes(
        usable, F.col("lang").cast("string").alias("label"), F.lit(1.0).alias("weight")
    )
    idf = _inverse_document_frequencies(labelled)
    sample = bounded_sample(labelled, settings.max_rows, settings.max_bytes)
    model = fit_on_executor(sample, partial(_fit_on_sample, idf=idf, settings=settings))
    return model or LanguageModel(
        (), idf, np.zeros(NUM_FEATURES, np.int32), np.zeros((0, 1), np.float32)
    )


def _fit_on_sample(
    sample: pa.Table, idf: np.ndarray, settings: FtrlConfig
) -> LanguageModel:
    sample = sample.sort_by("label")
    languages, labels = np.unique(sample["label"].to_numpy(), return_inverse=True)
    parts = [
        tf_idf(count_ngrams(sample["text"][part].to_pylist())[0], idf)
        for part in iter_text_slices(sample["text"])
    ]
    rows = SparseRows(
        lengths_to_offsets(np.concatenate([np.diff(part.offsets) for part in parts])),
        np.concatenate([part.columns for part in parts]),
        np.concatenate([part.values for part in parts]),
    )
    is_kept_back = (
        positions_in_runs(labels) % _CALIBRATION_FOLDS == _CALIBRATION_FOLDS - 1
    )
    model = LanguageModel(
        tuple(languages),
        idf,
        *_fit_weights(rows, labels, np.flatnonzero(~is_kept_back), settings),
    )
    logits = model.logits(rows.take(np.flatnonzero(is_kept_back)))
    return replace(model, temperature=fit_temperature(logits, labels[is_kept_back]))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its calibrated probability ``score``, from the whole ``text`` and nothing else.

    A text that is null or has no letter is ``und`` with score 0, and so is every text if the model knows no language.
    Languages that tie go by code point. Every row is answered on its own, and an empty input gives no rows.
    """
    shared = prepare(docs.sparkSession).sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def predicted(texts: pa.Array) -> pa.Array:
        languages, scores = zip(
            *[
                shared.value.predict(texts[part].to_pylist())
                for part in iter_text_slices(texts)
            ]
        )
        return pa.StructArray.from_arrays(
            [np.concatenate(languages), np.concatenate(scores)], ["lang_pred", "score"]
        )

    name = unique_column_name(docs, "prediction")
    # Marked this way, the function is not evaluated a second time for a filter on its result.
    rows = docs.withColumn(
        name, predicted.asNondeterministic()(F.col("text").cast("binary"))
    )
    return rows.withColumns(
        {field: F.col(name)[field] for field in ("lang_pred", "score")}
    ).drop(name)


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """The input rows, unchanged, whose language the model names with a probability of at least ``min_score``.

    A model that knows no language cannot judge, and then only texts without a letter go.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    judged = identify_languages(docs.select("text", F.struct("*").alias("row")), model)
    return judged.filter((F.col("score") > 0) & (F.col("score") >= min_score)).select(
        "row.*"
    )


def count_ngrams(texts: Sequence[bytes | None]) -> tuple[SparseRows, np.ndarray]:
    """The counts of hashed n-grams in each text of a slice, and whether it has a letter.

    N-grams lie within a lower-cased run of letters and the blank on either side of it.
    """
    padded = [f" {decode_lowercase(text)} " for text in texts]
    points = to_letter_code_points("".join(padded))
    lengths = list(map(len, padded))
    row_keys = np.arange(len(texts) + 1, dtype=np.uint32) << FEATURE_BITS
    owners = np.repeat(row_keys[:-1], lengths)
    in_word = points != SPACE_BYTE

    hashes = points * _HASH_FACTOR
    is_inside = in_word
    keys = []
    for length in range(1, MAX_NGRAM_LENGTH + 1):
        if length > 1:
            hashes = (hashes[:-1] + points[length - 1 :]) * _HASH_FACTOR
            is_inside = (
                in_word[:-1] | in_word[1:]
                if length == 2
                else is_inside[:-1] & in_word[length - 2 : -1]
            )
        keys.append((owners[: len(hashes)] | hashes >> (32 - FEATURE_BITS))[is_inside])

    entries = np.sort(np.concatenate(keys))
    offsets = run_offsets(entries)
    entries = entries[offsets[:-1]]
    counts = SparseRows(
        np.searchsorted(entries, row_keys),
        (entries % NUM_FEATURES).astype(np.int32),
        np.diff(offsets),
    )
    return counts, np.logical_or.reduceat(
        letter_table().take(points), lengths_to_offsets(lengths)[:-1]
    )


def tf_idf(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    """Logarithmic term frequencies times inverse document frequencies, with each row scaled to length 1."""
    values = (1 + np.log(counts.values, dtype=np.float32)) * idf.take(counts.columns)
    return replace(
        counts,
        values=values
        / counts.per_entry(np.sqrt(counts.row_sums(values**2)).astype(np.float32)),
    )


def _inverse_document_frequencies(texts: DataFrame) -> np.ndarray:
    """Each task counts its texts into one array, whose extra last cell is the number of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(NUM_FEATURES + 1, np.int64)
        for batch in split_batches(batches):
            np.add.at(totals, count_ngrams(batch["text"].to_pylist())[0].columns, 1)
            totals[NUM_FEATURES] += batch.num_rows
        yield pa.record_batch(
            {"feature": np.flatnonzero(totals), "texts": totals[totals > 0]}
        )

    per_task = texts.select("text").mapInArrow(count, "feature bigint, texts bigint")
    counted = per_task.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    totals = np.zeros(NUM_FEATURES + 1)
    totals[counted["feature"].to_numpy()] = counted["texts"].to_numpy()
    return (
        1 + np.log((1 + totals[NUM_FEATURES]) / (1 + totals[:NUM_FEATURES]))
    ).astype(np.float32)


def _fit_weights(
    rows: SparseRows, labels: np.ndarray, chosen: np.ndarray, ftrl: FtrlConfig
) -> tuple[np.ndarray, np.ndarray]:
    """FTRL-Proximal on batches of the chosen rows. Returns a model's ``columns`` and ``weights``."""
    features = np.flatnonzero(np.bincount(rows.columns))
    slots = np.zeros(NUM_FEATURES, np.int32)
    slots[features] = np.arange(len(features))
    pulls, squares = np.zeros((2, labels.max() + 1, len(features)), np.float32)

    def leader(pull: np.ndarray, square: np.ndarray) -> np.ndarray:
        shrunk = np.sign(pull) * np.maximum(np.abs(pull) - ftrl.l1, 0)
        return -shrunk / ((ftrl.beta + np.sqrt(square)) / ftrl.alpha + ftrl.l2)

    random = np.random.default_rng(0)
    batches = -(-len(chosen) // ftrl.batch_rows)
    for _ in range(max(ftrl.epochs, ftrl.min_batches // batches)):
        for numbers in np.array_split(random.permutation(chosen), batches):
            batch = rows.take(numbers)
            touched, columns = np.unique(slots[batch.columns], return_inverse=True)
            square = squares[:, touched]
            weights = leader(pulls[:, touched], square)
            errors = _softmax(replace(batch, columns=columns).times(weights))
            errors[np.arange(len(numbers)), labels[numbers]] -= 1
            gradient = np.stack(
                [
                    np.bincount(columns, batch.per_entry(error) * batch.values)
                    for error in errors.T
                ]
            )
            pulls[:, touched] += (
                gradient
                - weights
                * (np.sqrt(square + gradient**2) - np.sqrt(square))
                / ftrl.alpha
            )
            squares[:, touched] += gradient**2

    weights = leader(pulls, squares)
    is_used = weights.any(axis=0)
    slots[features] = np.cumsum(is_used) * is_used
    return slots, np.pad(weights[:, is_used], ((0, 0), (1, 0)))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the logits that gives the labels the highest likelihood, or 1 without labels.

    Labels are trusted only as far as their number warrants, so a sample without any mistake does not lead to certainty.
    """
    if not len(labels):
        return 1.0
    doubt = 1 / (len(labels) + 2)
    targets = np.eye(logits.shape[1])[labels] * (1 - doubt) + doubt / logits.shape[1]
    losses = [
        -(targets * np.log(_softmax(logits / temperature) + 1e-300)).sum()
        for temperature in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def _softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)
