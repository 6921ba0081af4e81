"""Bin packing over a length histogram using the configuration linear program (LP).

A configuration is a combination of item lengths that fits in one sequence. The LP covers the
histogram with as few sequences as possible (Gilmore and Gomory, 1961). Its size depends only on the
capacity, not on the number of documents.
"""

from __future__ import annotations

import bisect
import math
from collections import Counter
from typing import NamedTuple

import numpy as np

Configuration = tuple[int, ...]

PRICING_ROUNDS = 40
ROUNDS_PER_ROUNDING = 5
STEPS_PER_ROUND = 100
# Small differences in configuration value must produce large changes in usage.
USAGE_LEARNING_RATE = 256.0
MAX_EXPONENT = 30.0
# Prices must stay positive because the knapsack treats 0 as a length with no demand.
PRICE_RANGE = (1e-9, 2.0)
ENTERING_FRACTION = 1e-3
LEAVING_FRACTION = 1e-5


class PackingSolution(NamedTuple):
    """Sequence counts per configuration, and a lower bound on the total for any packing."""

    sequences: Counter[Configuration]
    lower_bound: int


def pack_histogram(demand: np.ndarray) -> PackingSolution:
    """Pack ``demand[n]`` items of each length ``n`` into sequences of size ``len(demand) - 1``."""
    if not demand.any():
        return PackingSolution(Counter(), 0)
    usage, lower_bound = solve_lp_relaxation(demand)
    return PackingSolution(round_lp_solution(usage, demand), _ceil_bound(lower_bound))


def solve_lp_relaxation(demand: np.ndarray) -> tuple[dict[Configuration, float], float]:
    """Return fractional configuration usage that covers the demand, and a lower bound on its sum.

    Uses column generation with multiplicative primal-dual updates: a length's dual price rises
    while its demand is unmet, and a configuration's usage grows while its value exceeds the cost of
    a sequence. Between updates, a knapsack prices all configurations, and the best for each length
    is added if its value reaches that cost. Best-fit decreasing supplies the initial columns. Stops
    early once the rounded solution meets the lower bound.
    """
    capacity = len(demand) - 1
    prices = np.arange(capacity + 1) / capacity * (demand > 0)
    usage = {
        config: float(n)
        for config, n in pack_best_fit_decreasing(Counter(), demand).items()
    }
    lower_bound = float(prices @ demand)
    for round_number in range(1, PRICING_ROUNDS + 1):
        candidates = find_best_configurations(prices)
        lower_bound = max(
            lower_bound, float(prices @ demand) / max(candidates.values())
        )
        for config, value in candidates.items():
            if value >= 1:
                usage.setdefault(config, ENTERING_FRACTION * _most_uses(config, demand))
        usage, prices = _update_uses_and_prices(usage, prices, demand)
        should_round = round_number % ROUNDS_PER_ROUNDING == 0
        if should_round and round_lp_solution(usage, demand).total() <= _ceil_bound(
            lower_bound
        ):
            break
    return usage, lower_bound


def find_best_configurations(prices: np.ndarray) -> dict[Configuration, float]:
    """Return the highest-value configuration containing each priced length, with its value."""
    capacity = len(prices) - 1
    best_value = np.zeros(capacity + 1)
    last_item = [0] * (capacity + 1)
    # Break ties in favour of fewer, longer items.
    item_values = prices * (1 + 1e-9 * np.arange(capacity + 1) / capacity)
    for space in range(1, capacity + 1):
        choices = item_values[space:0:-1] + best_value[:space]
        remainder = int(choices.argmax())
        best_value[space], last_item[space] = choices[remainder], space - remainder
    candidates = {}
    for length in np.flatnonzero(prices).tolist():
        items, space = [length], capacity - length
        while space:
            if prices[last_item[space]]:
                items.append(last_item[space])
            space -= last_item[space]
        candidates[tuple(sorted(items, reverse=True))] = (
            item_values[length] + best_value[capacity - length]
        )
    return candidates


def round_lp_solution(
    usage: dict[Configuration, float], demand: np.ndarray
) -> Counter[Configuration]:
    """Round usage down, round up fractions >= 0.5 while demand remains, and best-fit the rest."""
    sequences, remaining = Counter(), demand.copy()
    rounded_down = [
        (config, int(usage[config])) for config in sorted(usage, reverse=True)
    ]
    by_fraction = sorted(usage, key=lambda config: -(usage[config] % 1))
    rounded_up = [(config, 1) for config in by_fraction if usage[config] % 1 >= 0.5]
    for config, requested in rounded_down + rounded_up:
        if requested and (
            allocated := min(requested, int(_most_uses(config, remaining)))
        ):
            sequences[config] += allocated
            np.subtract.at(remaining, list(config), allocated)
    return pack_best_fit_decreasing(sequences, remaining)


def pack_best_fit_decreasing(
    sequences: Counter[Configuration], demand: np.ndarray
) -> Counter[Configuration]:
    """Add each item, longest first, to the fullest sequence it fits in, or else to a new one."""
    capacity = len(demand) - 1
    empty_bins = (capacity, (), int(demand.sum()))
    bins = sorted(
        [empty_bins, *((capacity - sum(key), key, n) for key, n in sequences.items())]
    )
    for length in np.flatnonzero(demand)[::-1].tolist():
        remaining = int(demand[length])
        while remaining:
            space, config, n = bins.pop(bisect.bisect_left(bins, (length,)))
            per_bin = min(space // length, remaining)
            n_filled = min(n, remaining // per_bin)
            remaining -= n_filled * per_bin
            bisect.insort(
                bins, (space - per_bin * length, config + (length,) * per_bin, n_filled)
            )
            if n_filled < n:
                bisect.insort(bins, (space, config, n - n_filled))
    packed = Counter()
    for _, config, n in bins:
        if config:
            packed[tuple(sorted(config, reverse=True))] += n
    return packed


def _ceil_bound(bound: float) -> int:
    return math.ceil(bound * (1 - 1e-12))


def _most_uses(config: Configuration, demand: np.ndarray) -> float:
    return min(demand[length] / n for length, n in Counter(config).items())


def _update_uses_and_prices(
    usage: dict[Configuration, float], prices: np.ndarray, demand: np.ndarray
) -> tuple[dict[Configuration, float], np.ndarray]:
    """Scale each configuration's usage exponentially by its profit, at prices that cover demand.

    Prices are found by iterative scaling with momentum, holding the initial usage fixed. Updating
    both in every step would make each overshoot the other, and the usage would diverge.
    """
    entries = [
        (row, *item)
        for row, config in enumerate(usage)
        for item in Counter(config).items()
    ]
    rows, lengths, counts = map(np.array, zip(*entries))
    demand_fractions = counts / demand[lengths]
    n_items = np.bincount(rows, counts)[rows]
    initial_usage = np.array(list(usage.values()))
    lookahead_prices = prices
    for step in range(STEPS_PER_ROUND):
        profits = np.bincount(rows, counts * lookahead_prices[lengths]) - 1
        new_usage = initial_usage * np.exp(
            np.clip(USAGE_LEARNING_RATE * profits, -MAX_EXPONENT, MAX_EXPONENT)
        )
        contributions = demand_fractions * new_usage[rows]
        coverage = np.bincount(lengths, contributions, len(demand)).clip(
            min=np.finfo(float).tiny
        )
        # Every item in a configuration affects its profit, so divide the step among the items.
        damping = (
            np.bincount(lengths, contributions * n_items, len(demand)) / coverage
        ).clip(min=1)
        raw_prices = lookahead_prices - np.log(coverage) / (
            USAGE_LEARNING_RATE * damping
        )
        prev_prices = prices
        prices = raw_prices.clip(*PRICE_RANGE) * (demand > 0)
        lookahead_prices = prices + step / (step + 3) * (prices - prev_prices)
    is_active = np.bincount(rows, demand_fractions) * new_usage >= LEAVING_FRACTION
    return {
        config: n
        for config, n, active in zip(usage, new_usage.tolist(), is_active)
        if active
    }, prices
