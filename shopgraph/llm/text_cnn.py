"""A small convolutional text classifier in NumPy (based on Kim, EMNLP 2014).

A word's embedding is the sum of the embedding table rows selected by hashing the word and its prefixes, so inflected
and unseen forms share parameters. Filters of several widths are convolved over the whole text, and k-max pooling keeps
each filter's top activations (Kalchbrenner et al., ACL 2014), which distinguishes one isolated match from several. A
logistic output layer combines the pooled activations with the text length.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

from shopgraph.llm.words import (
    decode_lowercase,
    mix_hashes,
    to_letter_code_points,
    hash_words,
)

TABLE_BITS = 20
EMBEDDING_DIM = 8
# Byte lengths of the prefixes that are hashed in addition to the whole word.
PREFIX_LENGTHS = (5, 7)
FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
POOLING_TOP_K = 3

LEARNING_RATE = 0.03
EMBEDDING_LEARNING_RATE = 0.1
# Pseudo-count for initialization: each word is smoothed with this many texts that follow the overall label mix.
PRIOR_TEXTS = 30

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
# All filters are stored at the maximum width, with unused taps masked to zero.
_FILTER_MASK = np.repeat(
    np.arange(_MAX_FILTER_WIDTH) < np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)[:, None],
    EMBEDDING_DIM,
    axis=1,
)
# The embedding table has an extra last row that stays zero and is used to pad every text.
_PADDING_INDEX = 2**TABLE_BITS
_WORDS_PER_CHUNK = 16_384
NUM_EMBEDDINGS = _PADDING_INDEX + 1
# Parameter counts of the filters, biases and output layer.
_DENSE_SIZES = (
    _FILTER_MASK.size,
    len(_FILTER_MASK),
    POOLING_TOP_K * len(_FILTER_MASK) + 2,
)


def text_to_embedding_indices(text: bytes | None) -> np.ndarray:
    """Return the embedding indices of each lowercased run of letters, right-padded so that any text can be pooled."""
    words = (
        to_letter_code_points(decode_lowercase(text))
        .tobytes()
        .decode("utf-32-le")
        .encode()
        .split()
    )
    leading_bytes = np.array(words, "S8").view("<u8")
    prefix_hashes = [
        mix_hashes(
            mix_hashes(leading_bytes % np.uint64(256**size) + np.uint64(size << 56))
        )
        for size in PREFIX_LENGTHS
    ]
    indices = np.full(
        (1 + len(PREFIX_LENGTHS), len(words) + _MAX_FILTER_WIDTH + POOLING_TOP_K - 1),
        _PADDING_INDEX,
        np.int32,
    )
    indices[:, : len(words)] = np.stack(
        [hash_words(words), *prefix_hashes]
    ) >> np.uint64(64 - TABLE_BITS)
    return indices


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class TextCnn:
    """Network parameters. ``output`` holds weights for the pooled activations, the log length and the intercept."""

    table: np.ndarray
    filters: np.ndarray
    biases: np.ndarray
    output: np.ndarray

    @classmethod
    def over(cls, parameters: np.ndarray) -> TextCnn:
        """Create a network as a view of one matrix: the embedding table rows, followed by the dense parameters."""
        filters, biases, output, _ = np.split(
            parameters[NUM_EMBEDDINGS:].ravel(), np.cumsum(_DENSE_SIZES)
        )
        return cls(
            parameters[:NUM_EMBEDDINGS],
            filters.reshape(_FILTER_MASK.shape),
            biases,
            output,
        )

    def pooled(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the output layer's input features for one text and the positions of each filter's top activations.

        Long texts are processed in chunks.
        """
        num_windows = indices.shape[1] - _MAX_FILTER_WIDTH + 1
        filter_ids = np.arange(len(self.filters))
        peaks, positions = [], []
        for start in range(0, num_windows, _WORDS_PER_CHUNK):
            chunk_size = min(_WORDS_PER_CHUNK, num_windows - start)
            embedded = self.table.take(
                indices[:, start : start + chunk_size + _MAX_FILTER_WIDTH - 1], axis=0
            ).sum(axis=0)
            activations = (
                self.filters
                @ np.hstack(
                    [
                        embedded[tap : tap + chunk_size]
                        for tap in range(_MAX_FILTER_WIDTH)
                    ]
                ).T
            )
            for _ in range(POOLING_TOP_K):
                max_positions = activations.argmax(axis=1)
                peaks.append(activations[filter_ids, max_positions])
                positions.append(start + max_positions)
                activations[filter_ids, max_positions] = -np.inf
        peaks = np.array(peaks)
        positions = np.array(positions)
        top_k = np.argsort(-peaks, axis=0, kind="stable")[:POOLING_TOP_K]
        features = np.maximum(peaks[top_k, filter_ids] + self.biases, 0)
        return (
            np.append(features, [np.log10(num_windows) - 2, 1]),
            positions[top_k, filter_ids],
        )

    def logit(self, indices: np.ndarray) -> float:
        return float(self.pooled(indices)[0] @ self.output)


def train(
    texts: Sequence[np.ndarray],
    labels: np.ndarray,
    batches: int,
    batch_size: int = 16,
    network: TextCnn | None = None,
    progress: tuple[float, float] = (0, 1),
) -> TextCnn:
    """Train a network on texts encoded by ``text_to_embedding_indices``, using Adam on class-balanced batches.

    Runs at least ``batches`` batches, and more if needed to see every text. If ``network`` is given, it is updated in
    place. ``progress`` gives this call's start and end as fractions of the full training run, over which the learning
    rate decays linearly to zero.
    """
    rng = np.random.default_rng(0)
    network = network or TextCnn.over(
        init_parameters(count_document_frequencies(zip(texts, labels)))
    )
    dense_params = (network.filters, network.biases, network.output)
    first_moments = [np.zeros_like(param) for param in dense_params]
    second_moments = [np.zeros_like(param) for param in dense_params]
    ids_by_label = [np.flatnonzero(labels == label) for label in np.unique(labels)]
    rows_per_label = batch_size // 2
    batches = max(batches, math.ceil(max(map(len, ids_by_label)) / rows_per_label))
    shuffled_by_label = [
        np.concatenate(
            [
                rng.permutation(ids)
                for _ in range(math.ceil(batches * rows_per_label / len(ids)))
            ]
        )
        for ids in ids_by_label
    ]

    for step in range(1, batches + 1):
        learning_rate = LEARNING_RATE * (
            1 - np.interp(step, (0, batches + 1), progress)
        )
        batch_ids = np.concatenate(
            [
                ids[(step - 1) * rows_per_label : step * rows_per_label]
                for ids in shuffled_by_label
            ]
        )
        dense_grads, indices, embedding_grads = _compute_gradients(
            network, [texts[i] for i in batch_ids], labels[batch_ids]
        )
        for param, grad, first_moment, second_moment in zip(
            dense_params, dense_grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            param -= (
                learning_rate
                * (first_moment / (1 - 0.9**step))
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-6)
            )
        # Plain SGD keeps embedding updates proportional to the gradient. Adam would overfit to a text's rare words.
        np.subtract.at(
            network.table, indices, EMBEDDING_LEARNING_RATE * embedding_grads
        )
        network.table[_PADDING_INDEX] = 0
    return network


def count_document_frequencies(
    examples: Iterable[tuple[np.ndarray, int]],
) -> np.ndarray:
    """Count, for each label, the texts that contain each embedding index."""
    doc_freqs = np.zeros((2, NUM_EMBEDDINGS), np.int32)
    for indices, label in examples:
        doc_freqs[label, indices.ravel()] += 1
    return doc_freqs


def init_parameters(doc_freqs: np.ndarray) -> np.ndarray:
    """Initialize parameters so that embedding dimension 0 and the first filter of each width detect label 1 words.

    Max pooling only propagates gradients to the words it selects, and with random initialization a rare but informative
    word would seldom be selected. The result is deterministic for a given ``count_document_frequencies`` output.
    """
    rng = np.random.default_rng(0)
    positive_rate = doc_freqs[1].sum() / doc_freqs.sum()
    log_lift = np.log(
        (doc_freqs[1] + PRIOR_TEXTS * positive_rate)
        / (doc_freqs.sum(axis=0) + PRIOR_TEXTS)
        / positive_rate
    )

    parameters = np.zeros(
        (NUM_EMBEDDINGS + math.ceil(sum(_DENSE_SIZES) / EMBEDDING_DIM), EMBEDDING_DIM),
        np.float32,
    )
    network = TextCnn.over(parameters)
    table = rng.standard_normal(dtype=np.float32, out=network.table)
    table *= 0.01 * doc_freqs.any(axis=0)[:, None]
    table[:, 0] = np.maximum(log_lift, 0) / -np.log(positive_rate)
    table[_PADDING_INDEX] = 0
    network.filters[:] = (
        0.1 * rng.standard_normal(_FILTER_MASK.shape, np.float32) * _FILTER_MASK
    )
    network.filters[::FILTERS_PER_WIDTH, 0] = 1
    return parameters


def _compute_gradients(
    network: TextCnn, texts: Sequence[np.ndarray], labels: np.ndarray
) -> tuple:
    """Backpropagate the mean log loss.

    Returns the gradients of the filters, biases and output layer, the embedding indices used, and their gradients.
    """
    features, positions = zip(*map(network.pooled, texts))
    features = np.stack(features)
    # Axes: hash, text, pooling rank, filter, tap.
    indices = np.stack(
        [
            text[:, top_positions[..., None] + np.arange(_MAX_FILTER_WIDTH)]
            for text, top_positions in zip(texts, positions)
        ],
        axis=1,
    )
    windows = network.table[indices].sum(axis=0).reshape(-1, *_FILTER_MASK.shape)

    logit_grads = (sigmoid(features @ network.output) - labels) / len(texts)
    activation_grads = (
        logit_grads[:, None] * network.output[:-2] * (features[:, :-2] > 0)
    ).reshape(len(windows), -1)
    dense_grads = (
        (activation_grads[:, :, None] * windows).sum(axis=0) * _FILTER_MASK,
        activation_grads.sum(axis=0),
        logit_grads @ features,
    )
    embedding_grads = (activation_grads[:, :, None] * network.filters).reshape(
        *indices.shape[1:], EMBEDDING_DIM
    )
    return dense_grads, indices, embedding_grads.astype(np.float32)
