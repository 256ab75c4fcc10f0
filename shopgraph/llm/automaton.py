"""An n-gram language model as a weighted automaton with failure arcs (Allauzen, Mohri and Roark, ACL 2003).

Each state is a history seen in training. A word seen after that history has an arc to the longest matching history.
Any other word follows the failure arc to the next shorter history, adds the backoff weight, and is looked up again.

Smoothing uses a Dirichlet prior whose strength grows with the history's count, like its number of distinct successors::

    P(word | history) = (count(history word) + a * P(word | shorter history)) / (count(history) + a)
    a = smoothing * count(history) ** HEAPS_EXPONENT

These probabilities sum to one and need only raw counts, so the n-grams of a frequent history never have to be
shuffled to a single task.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

HEAPS_EXPONENT = 0.85
# Words are scored in vectorized lanes of this length, so one long text is as fast as many short ones.
LANE_WORDS = 64

_EMPTY_HISTORY = 0


@dataclass(frozen=True)
class NgramLevel:
    """The training n-grams for a single n > 1. ``prefix`` and ``suffix`` are indices into the (n-1)-grams."""

    prefix: np.ndarray
    suffix: np.ndarray
    last_word: np.ndarray
    count: np.ndarray


class BackoffAutomaton:
    """States and arcs over integer word IDs. ``end`` terminates each text and is the initial history of the next."""

    def __init__(
        self,
        word_counts: np.ndarray,
        word_probabilities: np.ndarray,
        ngram_levels: Iterable[NgramLevel],
        order: int,
        end: int,
        smoothing: float,
    ):
        self.order = order
        self.end = end
        self.smoothing = smoothing
        self._width = len(word_counts)
        self._failures = np.zeros(1, np.int32)
        self._backoffs = np.zeros(1)
        count = word_counts
        probability = word_probabilities
        state = self._add_states(
            count,
            np.full(self._width, _EMPTY_HISTORY, np.int32),
            (count > 0) & (order > 1),
        )
        # The empty history has an arc for every word, including unseen ones, so backoff always terminates there.
        labels = [np.arange(self._width)]
        targets = [state]
        weights = [np.log10(probability)]

        for length, ngrams in enumerate(ngram_levels, 2):
            history_count = count[ngrams.prefix]
            prior = self._prior(history_count)
            count = ngrams.count
            probability = (ngrams.count + prior * probability[ngrams.suffix]) / (
                history_count + prior
            )
            label = (
                state[ngrams.prefix].astype(np.int64) * self._width + ngrams.last_word
            )
            state = self._add_states(
                count,
                state[ngrams.suffix],
                (ngrams.last_word != end) & (length < order),
            )
            # Longer histories have higher state IDs, so sorting the arcs within each level sorts them globally.
            sort_order = np.argsort(label)
            labels.append(label[sort_order])
            targets.append(state[sort_order])
            weights.append(np.log10(probability[sort_order]))
        self._labels, self._targets, self._weights = map(
            np.concatenate, (labels, targets, weights)
        )

    def _prior(self, history_counts: np.ndarray) -> np.ndarray:
        return self.smoothing * history_counts**HEAPS_EXPONENT

    def _add_states(
        self, count: np.ndarray, backoff_states: np.ndarray, is_history: np.ndarray
    ) -> np.ndarray:
        """Add a state for each n-gram that is a history, and return the state reached after each n-gram."""
        prior = self._prior(count[is_history])
        states = backoff_states.copy()
        states[is_history] = np.arange(len(prior)) + len(self._failures)
        self._failures = np.concatenate([self._failures, backoff_states[is_history]])
        self._backoffs = np.concatenate(
            [self._backoffs, np.log10(prior / (count[is_history] + prior))]
        )
        return states

    def step(
        self, states: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one word. Return the next states and the words' log10 probabilities."""
        states = states.copy()
        scores = np.zeros(len(words))
        pending = np.arange(len(words))
        while len(pending):
            labels = states[pending] * self._width + words[pending]
            # Binary search is several times faster when the lookup keys are sorted.
            sort_order = np.argsort(labels)
            pending = pending[sort_order]
            labels = labels[sort_order]
            arcs = np.searchsorted(self._labels, labels, "right") - 1
            has_arc = self._labels[arcs] == labels
            matched = pending[has_arc]
            arcs = arcs[has_arc]
            pending = pending[~has_arc]
            scores[matched] += self._weights[arcs]
            states[matched] = self._targets[arcs]
            scores[pending] += self._backoffs[states[pending]]
            states[pending] = self._failures[states[pending]]
        return states, scores

    def walk(self, words: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each word of the concatenated texts, in a single left-to-right pass.

        A state depends only on the last ``order - 1`` words. Each lane reads those first as context, which puts it
        in the same state that a sequential pass from the start would have reached.
        """
        context_length = self.order - 1
        padded = np.pad(
            words, (context_length, -len(words) % LANE_WORDS), constant_values=self.end
        )
        lanes = np.lib.stride_tricks.sliding_window_view(
            padded, context_length + LANE_WORDS
        )[::LANE_WORDS]
        states = np.full(len(lanes), _EMPTY_HISTORY, np.int64)
        scores = np.empty(lanes.shape)
        for position in range(lanes.shape[1]):
            states, scores[:, position] = self.step(states, lanes[:, position])
        return scores[:, context_length:].ravel()[: len(words)]
