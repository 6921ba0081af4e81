"""Non-recursive suffix array construction by grouping on Lyndon prefixes.

Implements Baier's algorithm ("Linear-time suffix sorting", 2016). Its steps are sequential, so it
is vectorized across many short texts rather than within one: each step handles one group per text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from parcelcast.llm.arrays import (
    offsets_to_parent_indices,
    concat_ranges,
    run_offsets,
    stable_argsort,
)

ALPHABET_SIZE = 257


class _GroupingStep(NamedTuple):
    """One finalized suffix group per text.

    Each member is ``repeats`` copies of its Lyndon prefix followed by the suffix at ``after``.
    """

    groups: np.ndarray
    members: np.ndarray
    repeats: np.ndarray
    after: np.ndarray


def build_suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of all texts, as positions in ``data``."""
    padded_offsets = offsets + np.arange(len(offsets))
    symbols = np.insert(data.astype(np.int16) + 1, offsets, 0)
    groups = _SuffixGroups(symbols, padded_offsets)
    steps = list(groups.finish_descending())

    # Within a group, rank by repeat count, then by the smaller suffix after the Lyndon prefixes.
    rank = np.zeros(len(symbols), np.int64)
    for step in reversed(steps):
        sizes = groups.size.take(step.groups)
        prefix_keys = step.groups.astype(np.int64).repeat(sizes) + step.repeats
        order = (prefix_keys * len(symbols) + rank.take(step.after)).argsort()
        rank[step.members.take(order)] = concat_ranges(step.groups, sizes)
    positions = np.empty(len(data), np.int64)
    positions[rank[symbols > 0] - offsets_to_parent_indices(offsets) - 1] = np.arange(
        len(data)
    )
    return positions


class _SuffixGroups:
    """Suffixes grouped by their current prefix. A group's id is its first suffix array index.

    Texts are separated by the symbol 0. Deletion is lazy: reassigned suffixes stay in their old
    group's member list and are skipped when that group is processed.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray) -> None:
        n = len(symbols)
        self._is_separator = symbols == 0
        self._offsets = offsets
        self.size, self._group, self._ending_at, self._list_at, self._list_size = (
            np.zeros((5, n), np.int32)
        )
        self._lists = np.empty(2 * n, np.int32)
        self._n_listed = 0
        keys = offsets_to_parent_indices(offsets) * ALPHABET_SIZE + symbols[:-1]
        order = stable_argsort(keys)
        runs = run_offsets(keys.take(order))
        self._open(runs[:-1], order, runs)

    def finish_descending(self) -> Iterator[_GroupingStep]:
        """Finalize groups in descending order, extending the prefixes that precede their members.

        Unprocessed suffixes form a doubly linked list. Once all higher groups are unlinked, the
        node before a run of group members is their previous smaller suffix.
        """
        n = len(self.size)
        prev_links = np.arange(-1, n - 1, dtype=np.int32)
        next_links = prev_links + 2
        groups = self._offsets[1:]
        while len(ends := groups[~self._is_separator.take(groups - 1)]):
            groups = self._ending_at.take(ends)
            n_candidates = self._list_size.take(groups)
            candidates = self._lists.take(
                concat_ranges(self._list_at.take(groups), n_candidates)
            )
            members = candidates[
                self._group.take(candidates) == groups.repeat(n_candidates)
            ]

            predecessors = prev_links.take(members)
            is_boundary = np.ones(len(members) + 1, bool)
            is_boundary[1:-1] = predecessors[1:] != members[:-1]
            runs = is_boundary.nonzero()[0]
            lengths = runs[1:] - runs[:-1]
            prev_smaller = predecessors.take(runs[:-1])
            next_smaller = next_links.take(members.take(runs[1:] - 1))
            next_links[prev_smaller], prev_links[next_smaller] = (
                next_smaller,
                prev_smaller,
            )
            self._extend(prev_smaller, lengths)
            repeats = runs[1:].repeat(lengths) - np.arange(len(members))
            yield _GroupingStep(
                groups, members, repeats.astype(np.int32), next_smaller.repeat(lengths)
            )

    def _extend(self, suffixes: np.ndarray, repeats: np.ndarray) -> None:
        """Move suffixes to new groups at the end of their old ones, by ascending repeat count."""
        old_groups = self._group.take(suffixes).astype(np.int64)
        keys = old_groups * len(self.size) + repeats
        order = keys.argsort(kind="stable")
        old_groups = old_groups.take(order)
        runs = run_offsets(old_groups)
        old_groups = old_groups.take(runs[:-1])
        n_moved = runs[1:] - runs[:-1]
        self.size[old_groups] = n_remaining = self.size.take(old_groups) - n_moved
        ends = old_groups + n_remaining
        is_nonempty = n_remaining > 0
        self._ending_at[ends[is_nonempty]] = old_groups[is_nonempty]
        runs = run_offsets(keys.take(order))
        self._open(
            concat_ranges(ends, n_moved).take(runs[:-1]), suffixes.take(order), runs
        )

    def _open(
        self, groups: np.ndarray, members: np.ndarray, offsets: np.ndarray
    ) -> None:
        sizes = offsets[1:] - offsets[:-1]
        self.size[groups] = self._list_size[groups] = sizes
        self._ending_at[groups + sizes] = groups
        self._group[members] = groups.repeat(sizes)
        self._list_at[groups] = self._n_listed + offsets[:-1]
        self._lists[self._n_listed : self._n_listed + len(members)] = members
        self._n_listed += len(members)
