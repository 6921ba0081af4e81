"""Seeded row and feature sampling that matches ``pyspark.ml``'s tree learners."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

ROWS_PER_LANE = 64
NODE_BATCH_SIZE = 64


def sample_row_masks(
    seeds: Sequence[int], partitions: Sequence[tuple[int, int]], fraction: float
) -> np.ndarray:
    """Return one row mask per seed, equivalent to ``rand(seed + 1) < fraction``.

    ``partitions`` holds (partition ID, row count) pairs.
    """
    partition_ids, row_counts = zip(*partitions)
    # XORShift is linear over GF(2), so advancing the basis vectors gives a jump-ahead matrix
    # that skips to the start of each lane.
    jump_matrix = basis = np.uint64(1) << np.arange(64, dtype=np.uint64)
    for _ in range(2 * ROWS_PER_LANE):
        jump_matrix = _advance_states(jump_matrix)

    def jump_ahead(states: np.ndarray) -> np.ndarray:
        return np.bitwise_xor.reduce(
            (states[..., None] & basis > 0) * jump_matrix, axis=-1
        )

    lanes = _initial_states(np.add.outer(seeds, partition_ids) + 1)[..., None]
    while (n_missing := -(-max(row_counts) // ROWS_PER_LANE) - lanes.shape[-1]) > 0:
        lanes, jump_matrix = np.concatenate(
            [lanes, jump_ahead(lanes[..., :n_missing])], axis=-1
        ), jump_ahead(jump_matrix)
    uniforms = _uniforms(lanes)
    masks = np.stack([next(uniforms) < fraction for _ in range(ROWS_PER_LANE)], axis=-1)
    masks = masks.reshape(len(seeds), len(partitions), -1)
    return np.hstack([masks[:, i, :n_rows] for i, n_rows in enumerate(row_counts)])


def sample_features(
    seed: int, n_features: int, sample_size: int
) -> Iterator[np.ndarray]:
    """Yield a reservoir sample of feature indices for each successive node."""
    seeds = _node_seeds(seed)
    node_indices = np.arange(NODE_BATCH_SIZE)
    while True:
        uniforms = _uniforms(
            _initial_states(np.fromiter(seeds, np.uint64, len(node_indices)))
        )
        # The extra last column is a discard slot for rejected features.
        reservoirs = np.tile(np.arange(sample_size + 1), (len(node_indices), 1))
        for feature in range(sample_size, n_features):
            reservoirs[
                node_indices,
                np.minimum(next(uniforms) * (feature + 1), sample_size).astype(int),
            ] = feature
        yield from reservoirs[:, :-1]


def _node_seeds(seed: int) -> Iterator[int]:
    """Yield the ``java.util.Random(seed).nextLong()`` sequence as unsigned integers."""
    state = seed ^ 0x5DEECE66D
    while True:
        high = (state * 0x5DEECE66D + 11) % 2**48
        state = (high * 0x5DEECE66D + 11) % 2**48
        yield ((high >> 16 << 32) + (state >> 16) - (state >> 47 << 32)) % 2**64


def _uniforms(states: np.ndarray) -> Iterator[np.ndarray]:
    while True:
        high = _advance_states(states)
        states = _advance_states(high)
        yield ((high & 2**26 - 1) << 27 | states & 2**27 - 1).view(np.int64) * 2.0**-53


def _advance_states(states: np.ndarray) -> np.ndarray:
    states = states ^ states << 21
    states ^= states >> 35
    states ^= states << 4
    return states


def _initial_states(seeds: np.ndarray) -> np.ndarray:
    """Derive RNG states from two chained MurmurHash3 digests of each seed's eight bytes."""
    words = seeds.astype(">u8")[..., None].view("<u4") * 0xCC9E2D51
    words = (words << 15 | words >> 17) * 0x1B873593

    def digest(state: np.ndarray | int) -> np.ndarray:
        for i in range(2):
            state = state ^ words[..., i]
            state = (state << 13 | state >> 19) * 5 + 0xE6546B64
        state ^= 8
        state = (state ^ state >> 16) * 0x85EBCA6B
        state = (state ^ state >> 13) * 0xC2B2AE35
        return state ^ state >> 16

    low = digest(0x3C074A61)
    return digest(low).astype(np.uint64) << 32 | low
