"""Array-based decision trees, evaluated on binned data of shape (n_features, n_rows)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

# Rows whose bin exceeds ``cut`` go to the right child, ``left + 1``. Leaves have ``left == 0``.
NODE = np.dtype([("feature", "<i4"), ("cut", "<i4"), ("left", "<i4"), ("value", "<f8")])
BLOCK_ROWS = 60_000
# At this node count and above, traversal is faster than evaluating every split on full columns.
TRAVERSAL_NODE_THRESHOLD = 1024

Edges = list[list[float]]


def binned(columns: Sequence[pa.Array], edges: Edges) -> np.ndarray:
    """Return one row of bin indices per feature. A value on an edge falls in the upper bin."""
    bins = np.empty((len(edges), len(columns[0])), bin_dtype(edges))
    for feature, (feature_edges, column) in enumerate(zip(edges, columns, strict=True)):
        bins[feature] = np.searchsorted(feature_edges, column.to_numpy(), side="right")
    return bins


def bin_dtype(edges: Edges) -> np.dtype:
    """Return the smallest dtype that can hold every bin index."""
    return np.min_scalar_type(max(map(len, edges)))


def coalesce_batches(
    batches: Iterable[tuple[np.ndarray, ...]],
) -> Iterator[list[np.ndarray]]:
    """Concatenate small batches to amortize the fixed per-batch cost of tree traversal."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(buffered[0].shape[-1] for buffered in buffer) >= BLOCK_ROWS:
            yield [np.hstack(arrays) for arrays in zip(*buffer)]
            buffer = []
    if buffer:
        yield [np.hstack(arrays) for arrays in zip(*buffer)]


def find_leaves(nodes: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Return the leaf node ID for each row."""
    if 1 < len(nodes) < 256:
        return _find_subtree_leaves(nodes.tolist(), 0, bins)
    if 1 < len(nodes) < TRAVERSAL_NODE_THRESHOLD:
        leaves, leaf_indices = _subtree_leaf_indices(nodes.tolist(), 0, bins)
        return np.array(leaves).take(leaf_indices)
    node_ids = np.zeros(bins.shape[1], np.intp)
    active = np.arange(len(node_ids) if len(nodes) > 1 else 0)
    while len(active):
        splits = nodes.take(node_ids[active])
        node_ids[active] = children = splits["left"] + (
            bins[splits["feature"], active] > splits["cut"]
        )
        active = active[nodes["left"][children] > 0]
    return node_ids


def values_of(nodes: np.ndarray, weight: float, bins: np.ndarray) -> np.ndarray:
    """Return the tree's prediction for each row, scaled by ``weight``."""
    return (nodes["value"] * weight).take(find_leaves(nodes, bins))


def _find_subtree_leaves(
    nodes: list[tuple], node_id: int, bins: np.ndarray
) -> np.ndarray | int:
    """Find leaf IDs by evaluating every split on full byte columns; faster for small trees."""
    feature, threshold, left, _ = nodes[node_id]
    if not left:
        return node_id
    left_ids = _find_subtree_leaves(nodes, left, bins)
    right_ids = _find_subtree_leaves(nodes, left + 1, bins)
    leaf_ids = (bins[feature] > threshold).view(np.uint8)
    if nodes[left][2] or nodes[left + 1][2]:
        leaf_ids *= right_ids - left_ids
    leaf_ids += left_ids
    return leaf_ids


def _subtree_leaf_indices(
    nodes: list[tuple], node_id: int, bins: np.ndarray
) -> tuple[list[int], np.ndarray | int]:
    """Return a subtree's leaves and each row's index into them, which usually fits in a byte."""
    feature, threshold, left, _ = nodes[node_id]
    if not left:
        return [node_id], 0
    (left_leaves, left_idx), (right_leaves, right_idx) = (
        _subtree_leaf_indices(nodes, left + side, bins) for side in (0, 1)
    )
    dtype = np.uint8 if len(left_leaves) + len(right_leaves) <= 256 else np.uint16
    leaf_indices = (bins[feature] > threshold).view(np.uint8).astype(dtype, copy=False)
    leaf_indices *= dtype(len(left_leaves)) + right_idx - left_idx
    leaf_indices += left_idx
    return left_leaves + right_leaves, leaf_indices
