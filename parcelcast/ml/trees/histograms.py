"""Level-wise tree growth: tasks build histograms, and splits are chosen from their totals.

Each bin's statistics are packed into a complex number: the row count (real part) and the label
sum (imaginary part). Labels are quantized to integers, so sums are exact and splits do not depend
on task completion order.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from itertools import islice

import numpy as np

from parcelcast.ml.trees.draws import sample_features
from parcelcast.ml.trees.nodes import NODE, Edges, find_leaves

# A partially built tree's nodes, and the indices of the leaves that need a histogram.
Request = tuple[np.ndarray, np.ndarray]
# Maps each tree to an array with one row per requested leaf, holding all features' bin statistics.
Histograms = dict[int, np.ndarray]

# Features share a joint histogram if it has at least this many rows per cell and 16-bit indices.
JOINT_CELL_ROWS = 4
MAX_JOINT_CELLS = 2**16 - 1


def bin_offsets(edges: Edges) -> np.ndarray:
    """Return each feature's start offset in a histogram, followed by the total bin count."""
    return np.cumsum([0, *(len(inner_edges) + 1 for inner_edges in edges)])


def label_quantization_step(n_rows: int, stddev: float) -> float:
    """Return a power-of-two quantization step that keeps label sums exact.

    The step is about 1e-15 of the largest possible sum of centred labels.
    """
    return math.ldexp(1.0, math.frexp(4 * n_rows * stddev)[1] - 53)


def compute_row_stats(labels: np.ndarray, label_step: float) -> np.ndarray:
    """Encode each row as a complex number holding a count of 1 and its quantized label."""
    row_stats = np.ones(len(labels), complex)
    row_stats.imag = np.rint(labels / label_step)
    return row_stats


def select_requested_rows(
    request: Request, bins: np.ndarray, sample_mask: np.ndarray | bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of sampled rows in requested leaves, and each leaf's index in the request."""
    nodes, leaves = request
    leaf_indices = np.full(len(nodes), -1, np.int32)
    leaf_indices[leaves] = np.arange(len(leaves))
    leaf_indices = leaf_indices.take(find_leaves(nodes, bins))
    row_indices = np.flatnonzero((leaf_indices >= 0) & sample_mask)
    return row_indices, leaf_indices.take(row_indices).astype(np.intp)


def accumulate_histograms(
    histograms: np.ndarray,
    offsets: np.ndarray,
    leaf_indices: np.ndarray,
    bins: np.ndarray,
    row_stats: np.ndarray,
) -> None:
    """Add each row's statistics to its leaf's histogram, in place.

    Grouped features share a joint histogram over all combinations of their bins, so one addition
    per row covers several features. Its marginals are the per-feature histograms.
    """
    starts = offsets.tolist()
    n_bins = np.diff(offsets).tolist()
    n_leaves = len(histograms)
    cells = histograms.reshape(-1)
    leaf_offsets = leaf_indices * starts[-1]
    leaf_indices_u16 = leaf_indices.astype(np.uint16)
    max_cells = min(len(leaf_indices) // JOINT_CELL_ROWS, MAX_JOINT_CELLS) // n_leaves
    for group in _group_features(n_bins, max_cells):
        if len(group) == 1:
            np.add.at(
                cells[starts[group[0]] :], leaf_offsets + bins[group[0]], row_stats
            )
            continue
        cell_indices = leaf_indices_u16
        for feature in group:
            cell_indices = cell_indices * n_bins[feature]
            cell_indices += bins[feature]
        joint_hist = np.zeros(
            n_leaves * math.prod(n_bins[feature] for feature in group), complex
        )
        np.add.at(joint_hist, cell_indices.astype(np.intp), row_stats)
        for feature in group:
            joint_hist = joint_hist.reshape(n_leaves, n_bins[feature], -1)
            histograms[:, starts[feature] : starts[feature + 1]] += joint_hist.sum(
                axis=2
            )
            joint_hist = joint_hist.sum(axis=1)


def _group_features(n_bins: list[int], max_cells: int) -> Iterator[list[int]]:
    """Greedily group features for joint histograms.

    Each group combines the remaining feature with the most bins, listed last, with as many of the
    smallest features as fit within ``max_cells``.
    """
    remaining = sorted(range(len(n_bins)), key=n_bins.__getitem__)
    while remaining:
        group = [remaining.pop()]
        n_cells = n_bins[group[0]]
        while remaining and (n_cells := n_cells * n_bins[remaining[0]]) <= max_cells:
            group.insert(0, remaining.pop(0))
        yield group


def added(first: Histograms, second: Histograms) -> Histograms:
    """Merge two tasks' histograms by summing them per tree."""
    return first | {
        tree_id: first.get(tree_id, 0) + stats for tree_id, stats in second.items()
    }


class TreeBuilder:
    """Builds one tree level by level, choosing the first split when gains are tied.

    Uses histogram subtraction: only the smaller sibling's histogram is computed from the data,
    and the other is derived by subtracting it from the parent's.
    """

    def __init__(
        self,
        offsets: np.ndarray,
        label_step: float,
        depth: int,
        leaf_size: int,
        features_per_split: int,
        seed: int,
        min_split_size: int = 0,
    ) -> None:
        self.nodes = np.zeros(1, NODE)
        self.sizes = [0.0]
        self.levels = [0]
        self.requested = np.zeros(1, int)
        self._offsets = offsets
        self._unit = label_step
        self._depth = depth
        self._leaf_size = leaf_size
        self._split_size = max(min_split_size, 2 * leaf_size)
        n_features = len(offsets) - 1
        self._draws = (
            sample_features(seed, n_features, features_per_split)
            if features_per_split < n_features
            else None
        )
        self._leaves, self._features, self._parents = (
            self.requested,
            self._draw(1),
            None,
        )

    def split(self, requested_histograms: np.ndarray) -> None:
        """Grow the tree by one level, given the histograms of the requested leaves."""
        if self._parents is None:
            histograms = requested_histograms
            root_stats = requested_histograms[0, : self._offsets[1]].sum()
            self.nodes["value"] = root_stats.imag / max(root_stats.real, 1) * self._unit
            self.sizes = [root_stats.real]
        else:
            histograms = np.repeat(self._parents - requested_histograms, 2, axis=0)
            histograms[self._leaves == np.repeat(self.requested, 2)] = (
                requested_histograms
            )
        leaf_indices, features, thresholds, child_stats = self._best_splits(histograms)
        parents = self._leaves[leaf_indices]
        first_child = len(self.nodes)
        level = self.levels[-1] + 1
        nodes = np.zeros(first_child + child_stats.size, NODE)
        nodes[:first_child] = self.nodes
        nodes["feature"][parents], nodes["cut"][parents] = features, thresholds
        nodes["left"][parents] = np.arange(first_child, len(nodes), 2)
        nodes["value"][first_child:] = (
            child_stats.imag / child_stats.real
        ).ravel() * self._unit
        self.nodes = nodes
        self.sizes += child_stats.real.ravel().tolist()
        self.levels += [level] * child_stats.size

        # Features are sampled in reverse creation order, starting with the newest leaf.
        siblings = np.arange(first_child, len(nodes))[::-1].reshape(-1, 2)
        sizes = child_stats.real[::-1, ::-1]
        can_split = (sizes.max(axis=1) >= self._split_size) & (level < self._depth)
        self.requested = np.where(sizes[:, 0] < sizes[:, 1], *siblings.T)[can_split]
        if can_split.any():
            self._leaves, self._parents = (
                siblings[can_split].ravel(),
                histograms[leaf_indices[::-1][can_split]],
            )
            self._features = self._draw(siblings.size)[np.repeat(can_split, 2)]

    def _draw(self, n_leaves: int) -> np.ndarray:
        if self._draws is None:
            return np.tile(np.arange(len(self._offsets) - 1), (n_leaves, 1))
        return np.array(list(islice(self._draws, n_leaves)))

    def _best_splits(self, histograms: np.ndarray) -> tuple[np.ndarray, ...]:
        """Find the best split for each leaf that has one with positive gain.

        Returns the leaf indices, split features, bin thresholds and (left, right) child statistics.
        """
        starts = self._offsets[:-1]
        ends = self._offsets[1:]
        totals = histograms[:, : ends[0]].sum(axis=1, keepdims=True)
        left_stats = histograms.copy()
        # Each feature's bins sum to the total, so this resets the cumulative sum between features.
        left_stats[:, starts[1:]] -= totals
        right_stats = totals - left_stats.cumsum(axis=1, out=left_stats)
        gains = split_gains(left_stats, right_stats, self._leaf_size)
        feature_gains = np.take_along_axis(
            np.maximum.reduceat(gains, starts, 1), self._features, 1
        )
        leaf_indices = np.flatnonzero(
            (feature_gains.max(axis=1) > 0) & (self._depth > 0)
        )
        features = self._features[
            leaf_indices, feature_gains[leaf_indices].argmax(axis=1)
        ]
        bin_ranges = zip(leaf_indices, starts[features], ends[features], strict=True)
        thresholds = np.array(
            [
                gains[leaf_idx, start:end].argmax()
                for leaf_idx, start, end in bin_ranges
            ],
            int,
        )
        split_cells = leaf_indices, starts[features] + thresholds
        return (
            leaf_indices,
            features,
            thresholds,
            np.column_stack([left_stats[split_cells], right_stats[split_cells]]),
        )


def split_gains(
    left_stats: np.ndarray, right_stats: np.ndarray, leaf_size: int
) -> np.ndarray:
    """Compute each split's reduction in squared error, multiplied by the node's row count.

    The gain is 0 if either child has fewer than ``leaf_size`` rows.
    """
    gains = left_stats.imag * right_stats.real
    gains -= right_stats.imag * left_stats.real
    gains *= gains
    gains /= np.maximum(left_stats.real * right_stats.real, 1)
    gains *= np.minimum(left_stats.real, right_stats.real) >= leaf_size
    return gains


def grow_trees_levelwise(
    builders: Mapping[int, TreeBuilder],
    compute_histograms: Callable[[dict[int, Request]], Histograms],
) -> None:
    """Grow all trees to completion, calling ``compute_histograms`` once per level."""
    while requests := {
        tree_id: (builder.nodes, builder.requested)
        for tree_id, builder in builders.items()
        if len(builder.requested)
    }:
        histograms = compute_histograms(requests)
        for tree_id in requests:
            builders[tree_id].split(histograms[tree_id])
