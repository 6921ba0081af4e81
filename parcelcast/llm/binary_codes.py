"""Binary codes learned by iterative quantization (ITQ), with hash tables for Hamming search.

The codes follow Gong and Lazebnik ("Iterative quantization", 2011). Each table is keyed by a
subset of the code's bits, as in multi-index hashing (Norouzi, Punjani and Fleet, 2012).
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from parcelcast.llm.arrays import mix_hashes

CODE_BITS = 256
CODE_WORDS = CODE_BITS // 64
ROTATION_BITS = 64
ROTATION_STEPS = 20
MAX_TABLES = 128
CALIBRATION_PAIRS = 4_000


class HammingIndex(NamedTuple):
    """Multi-index hash over the sign bits of ``(vector - mean) @ planes``, one table per mask.

    Candidate pairs match on all bits of at least one mask and have a Hamming distance of at most
    ``radius``.
    """

    mean: np.ndarray
    planes: np.ndarray
    masks: np.ndarray
    radius: int

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Encode unit vectors, truncating or zero-padding them to the index's dimension."""
        width = min(vectors.shape[1], len(self.mean))
        return _pack_bits(
            vectors[:, :width] @ self.planes[:width] > self.mean @ self.planes
        )

    def buckets(self, codes: np.ndarray, width: int) -> np.ndarray:
        """Hash each code to a bucket per table. Vectors of different dimensions share no bucket."""
        keys = np.arange(len(self.masks), dtype=np.uint64) + np.uint64(
            width * MAX_TABLES
        )
        for word in range(CODE_WORDS):
            keys = mix_hashes(
                mix_hashes(keys) + (codes[:, None, word] & self.masks[:, word])
            )
        return keys.view(np.int64)

    def candidates(
        self, left: np.ndarray, right: np.ndarray, table_index: int
    ) -> np.ndarray:
        """Return a bucket's index pairs within ``radius``, skipping any found by earlier tables."""
        distances = np.zeros((len(left), len(right)), np.uint16)
        for word in range(CODE_WORDS):
            distances += np.bitwise_count(left[:, None, word] ^ right[:, word])
        pairs = np.argwhere(distances <= self.radius)
        for mask in self.masks[:table_index]:
            if len(pairs) == 0:
                break
            pairs = pairs[((left[pairs[:, 0]] ^ right[pairs[:, 1]]) & mask).any(axis=1)]
        return pairs


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize finite, nonzero vectors without overflow."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def fit_rotation(
    projected: np.ndarray, rng: np.random.Generator, n_iter: int
) -> np.ndarray:
    """Fit an ITQ rotation from a random start, alternating binarization and Procrustes updates."""
    rotation = np.linalg.qr(rng.standard_normal((projected.shape[1],) * 2)).Q
    for _ in range(n_iter):
        u, _, vt = np.linalg.svd(projected.T @ np.sign(projected @ rotation))
        rotation = u @ vt
    return rotation


def fit_index(
    sample: np.ndarray, key_bits: int, threshold: float, target_recall: float, seed: int
) -> HammingIndex:
    """Fit an index on unit vectors, with enough tables for ``target_recall`` on borderline pairs.

    Recall is estimated on synthetic pairs, made by rotating sample vectors towards each other
    until their cosine similarity is exactly ``threshold``. Keys use fewer than ``key_bits`` bits
    if ``MAX_TABLES`` tables cannot otherwise reach the target.
    """
    rng = np.random.default_rng(seed)
    mean = sample.mean(axis=0)
    centred = sample - mean
    pca_axes = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -ROTATION_BITS:]
    n_rotations = math.ceil(CODE_BITS / pca_axes.shape[1])
    rotations = [
        fit_rotation(centred @ pca_axes, rng, ROTATION_STEPS)
        for _ in range(n_rotations)
    ]
    planes = (pca_axes @ np.hstack(rotations))[:, :CODE_BITS]
    index = HammingIndex(mean, planes, np.zeros((1, CODE_WORDS), np.uint64), CODE_BITS)

    anchors, neighbours = _make_calibration_pairs(sample, threshold, rng)
    diff_bits = index.codes(anchors) ^ index.codes(neighbours)
    distances = np.bitwise_count(diff_bits).sum(axis=1)
    index = index._replace(radius=int(distances.max() + 2 * distances.std()) + 1)
    for n_bits in range(min(key_bits, CODE_BITS), 0, -1):
        masks = _generate_masks(n_bits, rng)
        collisions = ~(diff_bits[:, None] & masks).any(axis=2)
        cumulative_recall = np.logical_or.accumulate(collisions, axis=1).mean(axis=0)
        if cumulative_recall[-1] >= target_recall:
            return index._replace(
                masks=masks[: cumulative_recall.searchsorted(target_recall) + 1]
            )
    return index


def _make_calibration_pairs(
    sample: np.ndarray, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    anchors, targets = sample[rng.integers(len(sample), size=(2, CALIBRATION_PAIRS))]
    targets = targets + 1e-6 * rng.standard_normal(targets.shape)
    orthogonal = targets - anchors * (targets * anchors).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True).clip(min=1e-300)
    return anchors, cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal


def _generate_masks(n_bits: int, rng: np.random.Generator) -> np.ndarray:
    """Split the code into disjoint masks, reshuffling the bits until there are ``MAX_TABLES``."""
    masks, bit_order = [], np.arange(CODE_BITS)
    while len(masks) < MAX_TABLES:
        masks += [bit_order // n_bits == band for band in range(CODE_BITS // n_bits)]
        bit_order = rng.permutation(bit_order)
    return _pack_bits(np.array(masks[:MAX_TABLES]))


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.packbits(bits, axis=1)).view(np.uint64)
