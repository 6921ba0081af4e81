"""Per-class interpolated Kneser-Ney trigram models that back off to pooled counts.

Each n-gram is packed into one integer, with 16 bits per symbol and the predicted symbol in the
lowest bits.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from parcelcast.llm.arrays import concat_ranges

ORDER = 3
SYMBOL_BITS = 16
START_SYMBOL = 0
# Represents all out-of-vocabulary words.
UNKNOWN_SYMBOL = 1


class _NgramLevel(NamedTuple):
    """Discounted n-gram probabilities and per-context backoff weights for one n-gram order."""

    order: int
    ngrams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    passed: np.ndarray

    def interpolate(
        self, ngrams: np.ndarray, lower_order_probs: np.ndarray
    ) -> np.ndarray:
        ngrams = _ngram_suffixes(ngrams, self.order)
        backoff_weights = _lookup_or_default(
            self.contexts, self.passed, ngrams >> SYMBOL_BITS, 1.0
        )
        return (
            _lookup_or_default(self.ngrams, self.shares, ngrams, 0.0)
            + backoff_weights * lower_order_probs
        )


class KneserNeyModel(NamedTuple):
    """A distribution over symbols 1 to ``n_symbols``, conditioned on the previous two symbols."""

    n_symbols: int
    levels: list[_NgramLevel]

    def log_probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the log-probability of the last symbol of each trigram."""
        probabilities = np.full(len(ngrams), 1 / self.n_symbols)
        for level in self.levels:
            probabilities = level.interpolate(ngrams, probabilities)
        return np.log(probabilities)


def extract_ngrams(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the trigram ending at each symbol, left-padding each text with ``START_SYMBOL``."""
    ngrams = symbols.copy()
    positions = concat_ranges(0, np.diff(offsets))
    for lag in range(1, ORDER):
        prev_symbols = np.where(positions[lag:] >= lag, symbols[:-lag], START_SYMBOL)
        ngrams[lag:] |= prev_symbols << (lag * SYMBOL_BITS)
    return ngrams


def fit_class_models(
    ngrams: np.ndarray,
    counts_by_class: Sequence[np.ndarray],
    n_symbols: int,
    discount: float,
) -> list[KneserNeyModel]:
    """Fit one model per class from its counts of the given distinct trigrams.

    Lower orders use continuation counts (the number of distinct words preceding an n-gram), with
    each occurrence of ``UNKNOWN_SYMBOL`` counted as a new word. Each class's unigrams back off to
    unigrams pooled over all classes, which smooths estimates for words that are rare in one class.
    """
    pooled_unigrams = _build_levels(ngrams, sum(counts_by_class), discount)[0]
    return [
        KneserNeyModel(
            n_symbols,
            [
                pooled_unigrams,
                *_build_levels(ngrams[counts > 0], counts[counts > 0], discount),
            ],
        )
        for counts in counts_by_class
    ]


def _build_levels(
    ngrams: np.ndarray, counts: np.ndarray, discount: float
) -> list[_NgramLevel]:
    """Return one level per n-gram order, starting with unigrams."""
    sort_indices = np.argsort(ngrams)
    ngrams = ngrams[sort_indices]
    counts = counts[sort_indices]
    levels = []
    for order in range(ORDER, 0, -1):
        contexts, _, context_indices, n_successors = np.unique_all(
            ngrams >> SYMBOL_BITS
        )
        totals = np.bincount(context_indices, counts)
        discounted_probs = (counts - discount) / totals[context_indices]
        levels.append(
            _NgramLevel(
                order,
                ngrams,
                discounted_probs,
                contexts,
                discount * n_successors / totals,
            )
        )
        continuations = np.where(
            ngrams >> ((order - 1) * SYMBOL_BITS) == UNKNOWN_SYMBOL, counts, 1
        )
        ngrams, suffix_indices = np.unique_inverse(_ngram_suffixes(ngrams, order - 1))
        counts = np.bincount(suffix_indices, continuations)
    return levels[::-1]


def _ngram_suffixes(ngrams: np.ndarray, order: int) -> np.ndarray:
    return ngrams & ((1 << (order * SYMBOL_BITS)) - 1)


def _lookup_or_default(
    keys: np.ndarray, values: np.ndarray, queries: np.ndarray, default: float
) -> np.ndarray:
    if len(keys) == 0:
        return np.full(len(queries), default)
    indices = keys.searchsorted(queries).clip(max=len(keys) - 1)
    return np.where(keys[indices] == queries, values[indices], default)
