"""A linear-chain conditional random field (CRF) with binary labels, 0 and 1."""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from parcelcast.llm.arrays import concat_ranges

L2_PENALTY = 0.1
TRAINING_STEPS = 150


class LinearChainCRF(NamedTuple):
    """A CRF with feature ``weights`` for label 1 and ``transitions`` scores for each label pair."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each sequence's most likely labels using Viterbi decoding. Ties resolve to 1."""
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        scores = (features * self.weights).sum(axis=1).tolist()
        labels = np.zeros(len(scores), bool)
        for start, stop in pairwise(np.unique(offsets).tolist()):
            best_0 = 0.0
            best_1 = scores[start]
            backpointers = []
            for score in scores[start + 1 : stop]:
                to_0 = (best_0 + trans_00, best_1 + trans_10)
                to_1 = (best_0 + trans_01, best_1 + trans_11)
                backpointers.append((to_0[1] >= to_0[0], to_1[1] >= to_1[0]))
                best_0, best_1 = max(to_0), max(to_1) + score
            path = [best_1 >= best_0]
            for prev_labels in reversed(backpointers):
                path.append(prev_labels[path[-1]])
            labels[start:stop] = path[::-1]
        return labels

    def marginals(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each item's probability of label 1, and the expected count of each transition."""
        positions = concat_ranges(0, np.diff(offsets))
        timesteps = [
            np.flatnonzero(positions == t)
            for t in range(1, positions.max(initial=0) + 1)
        ]
        scores = np.exp((features @ self.weights).clip(-30, 30))
        emissions = np.column_stack([np.ones(len(scores)), scores])
        transitions = np.exp(self.transitions)
        forward = emissions.copy()
        backward = np.ones_like(emissions)
        for rows in timesteps:
            forward[rows] = (
                _normalize_pairs(forward[rows - 1] @ transitions) * emissions[rows]
            )
        for rows in reversed(timesteps):
            backward[rows - 1] = _normalize_pairs(
                (emissions[rows] * backward[rows]) @ transitions.T
            )
        non_initial = np.flatnonzero(positions)
        prefix = forward[non_initial - 1]
        suffix = emissions[non_initial] * backward[non_initial]
        normalizers = ((prefix @ transitions) * suffix) @ np.ones((2, 1))
        return _normalize_pairs(forward * backward)[:, 1], transitions * (
            (prefix / normalizers).T @ suffix
        )


def fit_crf(
    features: np.ndarray, labels: np.ndarray, offsets: np.ndarray
) -> LinearChainCRF:
    """Fit a CRF to labelled sequences, maximising L2-penalised conditional likelihood by Rprop."""
    non_initial = np.flatnonzero(concat_ranges(0, np.diff(offsets)))
    observed_transitions = np.bincount(
        2 * labels[non_initial - 1] + labels[non_initial], minlength=4
    )
    parameters = np.zeros(features.shape[1] + 4)
    step_sizes = np.full_like(parameters, 0.1)
    direction = np.zeros_like(parameters)
    model = LinearChainCRF(parameters[:-4], parameters[-4:].reshape(2, 2))
    for _ in range(TRAINING_STEPS):
        probs, expected_transitions = model.marginals(features, offsets)
        gradients = [
            features.T @ (labels - probs),
            observed_transitions - expected_transitions.ravel(),
        ]
        gradient_sign = np.sign(np.concatenate(gradients) - L2_PENALTY * parameters)
        step_sizes *= np.choose(
            (gradient_sign * direction).astype(int) + 1, [0.5, 1.0, 1.2]
        )
        direction = np.where(gradient_sign * direction < 0, 0, gradient_sign)
        parameters += direction * step_sizes.clip(max=1, out=step_sizes)
    return model


def _normalize_pairs(pairs: np.ndarray) -> np.ndarray:
    return pairs / (pairs[:, :1] + pairs[:, 1:])
