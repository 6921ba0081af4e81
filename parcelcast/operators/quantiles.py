"""Exact medians, weighted medians and order statistics, computed without a global sort.

Each pass builds a weighted histogram of the range containing the result, and the next pass refines
only the bucket where the cumulative weight crosses the target. A pass shuffles a few thousand rows
per column and task, regardless of row count or duplicate values, and narrows the range by a factor
of about 1,000. The input is scanned once per pass, so cache it.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelcast.functions.literals import array_literal
from parcelcast.operators.columns import unpivot_columns

BUCKET_BITS = 11

Number = int | float
Histogram = dict[str, np.ndarray]


@dataclass(frozen=True)
class QuantileBounds:
    """Lower and upper bounds of a weighted quantile of one series.

    ``reaching`` is the smallest value whose cumulative weight is at least the target. ``passing``
    is the smallest whose cumulative weight exceeds it, or the maximum value if there is none.
    """

    reaching: Number
    passing: Number
    total_weight: Number

    @property
    def midpoint(self) -> Number:
        """The mean of the two bounds."""
        if self.reaching == self.passing:
            return self.reaching
        return self.reaching / 2 + self.passing / 2


@dataclass(frozen=True)
class _Bracket:
    low: Number
    high: Number
    target: float


def column_medians(rows: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return each column's exact median (the mean of the two middle values), or None if empty."""
    values_df = unpivot_columns(rows, columns).withColumn("weight", F.lit(1))
    bounds = find_quantile_bounds(values_df, lambda _, total: total / 2)
    return {
        name: bounds[i].midpoint if i in bounds else None
        for i, name in enumerate(columns)
    }


def weighted_medians(
    rows: DataFrame, values_and_weights: Sequence[tuple[Column, Column]]
) -> list[float | None]:
    """For each pair, return the smallest value whose cumulative weight reaches half the total."""
    structs = [
        F.struct(
            F.lit(series).alias("series"), value.alias("value"), weight.alias("weight")
        )
        for series, (value, weight) in enumerate(values_and_weights)
    ]
    bounds = find_quantile_bounds(
        rows.select(F.inline(F.array(*structs))), lambda _, total: total / 2
    )
    return [
        bounds[series].reaching if series in bounds else None
        for series in range(len(structs))
    ]


def values_at_ranks(
    rows: DataFrame, values_and_ranks: Sequence[tuple[Column, Callable[[int], int]]]
) -> list[Number | None]:
    """For each ``(column, rank_fn)`` pair, return the value at 1-based rank ``rank_fn(n_values)``.

    Nulls are ignored, and rank 0 returns None. All value columns must have the same type.
    """
    columns, rank_fns = zip(*values_and_ranks, strict=True)
    values_df = rows.select(F.posexplode(F.array(*columns)).alias("series", "value"))
    bounds = find_quantile_bounds(
        values_df.withColumn("weight", F.lit(1)),
        lambda series, count: rank_fns[series](count),
    )
    return [
        bounds[series].reaching if series in bounds else None
        for series in range(len(rank_fns))
    ]


def find_quantile_bounds(
    values_df: DataFrame, target_fn: Callable[[int, Number], Number]
) -> dict[int, QuantileBounds]:
    """Find each series' quantile bounds at cumulative weight ``target_fn(series, total_weight)``.

    ``values_df`` must have a small integer ``series``, a long or double ``value`` and a ``weight``.
    Series with no weight or a target of 0 are omitted from the result.
    """
    values_df = values_df.filter(F.col("value").isNotNull() & (F.col("weight") > 0))
    histograms = _histograms(values_df, F.lit(0))
    totals = {
        series: histogram["weight"].sum().item()
        for series, histogram in histograms.items()
    }
    targets = {series: target_fn(series, total) for series, total in totals.items()}
    bounds: dict[int, QuantileBounds] = {}
    while True:
        results = {
            series: _narrow_bracket(histograms[series], target, totals[series])
            for series, target in targets.items()
            if target > 0
        }
        bounds |= {
            series: result
            for series, result in results.items()
            if isinstance(result, QuantileBounds)
        }
        brackets = {
            series: result
            for series, result in results.items()
            if isinstance(result, _Bracket)
        }
        if not brackets:
            return bounds
        targets = {series: bracket.target for series, bracket in brackets.items()}
        histograms = _refine_histograms(values_df, brackets)


def _narrow_bracket(
    histogram: Histogram, target: Number, total: Number
) -> QuantileBounds | _Bracket:
    cum_weights = np.cumsum(histogram["weight"])
    last = len(cum_weights) - 1
    index = min(int(np.searchsorted(cum_weights, target)), last)
    low = histogram["low"][index].item()
    high = histogram["high"][index].item()
    if cum_weights[index] <= target:
        return QuantileBounds(
            high, histogram["low"][index + 1].item() if index < last else high, total
        )
    if low == high:
        return QuantileBounds(low, low, total)
    return _Bracket(
        low, high, target - cum_weights[index - 1].item() if index else target
    )


def _refine_histograms(
    values_df: DataFrame, brackets: dict[int, _Bracket]
) -> dict[int, Histogram]:
    def lookup_by_series(getter: Callable[[_Bracket], Number]) -> Column:
        items = (
            getter(brackets[i]) if i in brackets else None
            for i in range(max(brackets) + 1)
        )
        return F.get(array_literal(items), F.col("series"))

    value = F.col("value")
    if dict(values_df.dtypes)["value"] == "bigint":
        bucket = F.call_function(
            "shiftright", value, lookup_by_series(_bucket_shift).cast("int")
        )
    else:
        bucket = F.rint(value / lookup_by_series(_bucket_width))
    in_bracket = value.between(
        lookup_by_series(lambda b: b.low), lookup_by_series(lambda b: b.high)
    )
    return _histograms(values_df.filter(in_bracket), bucket)


def _bucket_shift(bracket: _Bracket) -> int:
    return max(0, (bracket.high - bracket.low).bit_length() - BUCKET_BITS)


def _bucket_width(bracket: _Bracket) -> float:
    """Return a power-of-two width, so division is exact and can separate even adjacent doubles."""
    low = max(bracket.low, -sys.float_info.max)
    high = min(bracket.high, sys.float_info.max)
    span = math.ldexp(high, -BUCKET_BITS) - math.ldexp(low, -BUCKET_BITS)
    width = max(span, math.ulp(min(abs(low), abs(high))))
    return math.ldexp(0.5, math.frexp(width)[1])


def _histograms(values_df: DataFrame, bucket: Column) -> dict[int, Histogram]:
    """Collect the weight, min and max of each bucket (at most 4,099 per series) in value order."""
    bucket_stats = (
        values_df.groupBy("series", bucket.alias("bucket"))
        .agg(
            F.sum("weight").alias("weight"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .toArrow()
        .sort_by("low")
    )
    series_ids = bucket_stats["series"].to_numpy()
    columns = {
        name: bucket_stats[name].to_numpy() for name in ("weight", "low", "high")
    }
    return {
        int(series): {
            name: column[series_ids == series] for name, column in columns.items()
        }
        for series in np.unique(series_ids)
    }
