"""Gradient boosting on blocks of rows.

A block belongs to one ``fit`` and holds either training rows or validation rows. It stores their
binned features in ``bins``, their residuals in ``labels``, and the index and row count of their
source partitions in ``runs``. A plan holds a fit's hyperparameters and the ``seeds`` for its next
rounds. Both are plain namespaces, so a task can deserialize them without this package.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from itertools import chain, groupby
from types import SimpleNamespace

import numpy as np

from parcelcast.ml.trees.draws import sample_row_masks
from parcelcast.ml.trees.histograms import (
    TreeBuilder,
    Histograms,
    Request,
    accumulate_histograms,
    grow_trees_levelwise,
    select_requested_rows,
    compute_row_stats,
)
from parcelcast.ml.trees.nodes import BLOCK_ROWS, coalesce_batches, values_of

Block = Plan = SimpleNamespace
# The blocks of all fits over the same rows. Storing them as one record avoids duplicating the bins.
Bundle = list[Block]
Plans = Mapping[int, Plan]
# Maps each fit ID to a list of trees, each stored as a node array.
TreesByFit = dict[int, list[np.ndarray]]


def copy_with(original: SimpleNamespace, **overrides: object) -> SimpleNamespace:
    """Return a shallow copy of a block or plan with the given fields overridden."""
    return SimpleNamespace(**vars(original) | overrides)


def merged(blocks: Iterable[Block]) -> Iterator[Block]:
    """Coalesce small blocks from the same fit and split (training or validation)."""

    def concat_blocks(parts: list[Block]) -> Block:
        return copy_with(
            parts[0],
            bins=np.hstack([part.bins for part in parts]),
            labels=np.hstack([part.labels for part in parts]),
            runs=[run for part in parts for run in part.runs],
        )

    buffers: dict[tuple[int, bool], list[Block]] = {}
    for block in blocks:
        key = block.fit, block.validates
        buffers.setdefault(key, []).append(block)
        if sum(len(part.labels) for part in buffers[key]) >= BLOCK_ROWS:
            yield concat_blocks(buffers.pop(key))
    yield from map(concat_blocks, buffers.values())


def map_bundles(
    transform: Callable[[Iterable[Block]], Iterable[Block]], bundles: Iterable[Bundle]
) -> Iterator[Bundle]:
    """Apply ``transform`` to all blocks, then rebundle adjacent blocks that share a bins array."""
    for _, bundle in groupby(
        transform(chain.from_iterable(bundles)), lambda block: id(block.bins)
    ):
        yield list(bundle)


def advanced(
    plans: Plans, grown: TreesByFit, blocks: Iterable[Block]
) -> Iterator[Block]:
    """Update the residuals with the ``grown`` trees and sample rows for the planned rounds.

    Validation blocks append their sum of absolute residuals to ``errors`` after each tree.
    """
    for block in blocks:
        if (plan := plans.get(block.fit)) is None:
            continue
        residuals = block.labels.copy()
        errors = list(block.errors)
        sample_masks = None
        for nodes in grown.get(block.fit, ()):
            residuals -= values_of(nodes, plan.rate, block.bins)
            if block.validates:
                errors.append(float(np.abs(residuals).sum()))
        if plan.seeds and plan.row_share < 1 and not block.validates:
            sample_masks = np.packbits(
                sample_row_masks(plan.seeds, block.runs, plan.row_share), axis=1
            )
        yield copy_with(
            block, labels=residuals, errors=errors, drawn=sample_masks, trees=[]
        )


def counted(
    plans: Plans,
    since: TreesByFit,
    requests: Mapping[int, Request],
    blocks: Iterable[Block],
) -> Histograms:
    """Build this round's histograms. ``since`` holds the trees not yet applied to the residuals."""

    def select_rows(block: Block) -> tuple[np.ndarray, ...]:
        fit_id, sample_mask = block.fit, True
        if block.drawn is not None:
            sample_mask = np.unpackbits(
                block.drawn[len(since[fit_id])], count=len(block.labels)
            ).view(bool)
        row_indices, node_slots = select_requested_rows(
            requests[fit_id], block.bins, sample_mask
        )
        return (
            node_slots,
            block.bins.take(row_indices, axis=1),
            block.labels.take(row_indices),
        )

    histograms: Histograms = {}
    train_blocks = (
        block for block in blocks if block.fit in requests and not block.validates
    )
    for fit_id, fit_blocks in groupby(train_blocks, lambda block: block.fit):
        plan = plans[fit_id]
        if fit_id not in histograms:
            histograms[fit_id] = np.zeros(
                (len(requests[fit_id][1]), plan.offsets[-1]), complex
            )
        for node_slots, bins, residuals in coalesce_batches(
            map(select_rows, fit_blocks)
        ):
            for nodes in since[fit_id]:
                residuals -= values_of(nodes, plan.rate, bins)
            accumulate_histograms(
                histograms[fit_id],
                plan.offsets,
                node_slots,
                bins,
                compute_row_stats(residuals, plan.unit),
            )
    return histograms


def grow_planned_trees(
    plans: Plans, count: Callable[[TreesByFit, dict[int, Request]], Histograms]
) -> TreesByFit:
    """Grow one tree per seed in each plan, running all fits' boosting rounds in lockstep."""
    grown: TreesByFit = {fit_id: [] for fit_id in plans}
    for round_index in range(max(len(plan.seeds) for plan in plans.values())):
        builders = {
            fit_id: TreeBuilder(
                plan.offsets, plan.unit, plan.depth, plan.leaf_size, plan.n_open, seed
            )
            for fit_id, plan in plans.items()
            for seed in plan.seeds[round_index : round_index + 1]
        }
        grow_trees_levelwise(builders, partial(count, grown))
        for fit_id, builder in builders.items():
            grown[fit_id].append(builder.nodes)
    return grown


def boosted_in_place(plans: Plans, blocks: Iterable[Block]) -> Iterator[Block]:
    """Run the planned rounds for single-partition fits, which need no cross-partition aggregation.

    Residuals are updated after every tree. Each fit's first block holds its new ``trees``.
    """
    prepared_blocks = list(advanced(plans, {}, blocks))
    for fit_id in {block.fit for block in prepared_blocks}:
        fit_blocks, trees = [
            block for block in prepared_blocks if block.fit == fit_id
        ], []
        for seed in plans[fit_id].seeds:
            round_plans = {fit_id: copy_with(plans[fit_id], seeds=[seed])}
            grown = grow_planned_trees(
                round_plans, partial(counted, round_plans, blocks=fit_blocks)
            )
            updated_blocks = advanced(
                {fit_id: copy_with(plans[fit_id], seeds=[])}, grown, fit_blocks
            )
            fit_blocks = [
                new if old.drawn is None else copy_with(new, drawn=old.drawn[1:])
                for old, new in zip(fit_blocks, updated_blocks, strict=True)
            ]
            trees += grown[fit_id]
        yield from (copy_with(fit_blocks[0], trees=trees), *fit_blocks[1:])
