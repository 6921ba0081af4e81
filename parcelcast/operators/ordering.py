"""Row indices, running totals and forward/backward fills that avoid sorting a group in one task.

Each operator range-partitions the rows by the ordering column, processes the ranges in parallel,
and propagates one summary row per range to the subsequent ranges.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelcast.functions.literals import array_literal
from parcelcast.operators.partitioning import (
    find_hot_keys,
    compute_range_boundaries,
    range_index,
)

RANGE = "_range"


def with_row_index(df: DataFrame, order_by: str, output_col: str) -> DataFrame:
    """Add a 0-based row index, ordered by the unique column ``order_by``."""
    boundaries = compute_range_boundaries(df, order_by)
    ranged_df = df.withColumn(RANGE, range_index(F.col(order_by), boundaries))
    sizes = dict(ranged_df.groupBy(RANGE).count().collect())
    offsets = itertools.accumulate(
        (sizes.get(i, 0) for i in range(len(boundaries))), initial=0
    )
    local_index = F.row_number().over(Window.partitionBy(RANGE).orderBy(order_by)) - 1
    return ranged_df.withColumn(
        output_col, array_literal(offsets)[F.col(RANGE)] + local_index
    ).drop(RANGE)


def with_running_weight(
    df: DataFrame, group_by: Sequence[str], order_by: str, weight: Column
) -> DataFrame:
    """Add the per-group exclusive running sum ``weight_before`` and the total ``weight_total``.

    Group columns must not be null, and ``order_by`` must be unique within a group. ``df`` is
    scanned several times, so materialize it first.
    """
    ranged_df = df.withColumn(
        RANGE, range_index(F.col(order_by), compute_range_boundaries(df, order_by))
    )
    range_keys = [*group_by, RANGE]
    group_window = Window.partitionBy(*group_by)
    offsets_df = (
        ranged_df.groupBy(*range_keys)
        .agg(F.sum(weight).alias("_weight"))
        .select(
            *range_keys,
            (
                F.sum("_weight").over(group_window.orderBy(RANGE)) - F.col("_weight")
            ).alias("_offset"),
            F.sum("_weight").over(group_window).alias("weight_total"),
        )
    )
    running_window = (
        Window.partitionBy(*range_keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    weight_before = F.col("_offset") + F.sum(weight).over(running_window) - weight
    return (
        ranged_df.join(offsets_df, range_keys)
        .withColumn("weight_before", weight_before)
        .drop(RANGE, "_offset")
    )


def forward_backward_fill(
    df: DataFrame, group_by: str, order_by: str, columns: Sequence[str]
) -> DataFrame:
    """Forward-fill and backward-fill the given columns within each group.

    Returns one row per group and order value. ``<column>_forward`` is the last non-null value at or
    before that row, and ``<column>_backward`` is the first at or after it. Rows with the same group
    and order value are assumed to be duplicates. Only skewed groups are range-partitioned.
    """
    hot_keys = find_hot_keys(df, group_by)
    is_hot = F.col(group_by).isin(list(hot_keys))
    boundaries = (
        compute_range_boundaries(df.filter(is_hot), order_by) if hot_keys else []
    )
    ranged_df = (
        df.select(group_by, order_by, *columns)
        .distinct()
        .withColumn(
            RANGE, F.when(is_hot, range_index(F.col(order_by), boundaries)).otherwise(0)
        )
    )
    directions = {"forward": (F.asc, F.max_by), "backward": (F.desc, F.min_by)}
    local_fills, carry_out, carry_in = {}, {}, {}
    for (direction, (sort_order, last_by)), column in itertools.product(
        directions.items(), columns
    ):
        name = f"{column}_{direction}"
        local_window = Window.partitionBy(group_by, RANGE).orderBy(sort_order(order_by))
        group_window = Window.partitionBy(group_by).orderBy(sort_order(RANGE))
        local_fills[name] = F.last(column, True).over(
            local_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        carry_out[name] = last_by(
            column, F.when(F.col(column).isNotNull(), F.col(order_by))
        )
        carry_in[name] = F.last(name, True).over(
            group_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    filled_df = ranged_df.withColumns(local_fills)
    if boundaries:
        carry_df = (
            ranged_df.filter(is_hot)
            .groupBy(group_by, RANGE)
            .agg(*(expr.alias(name) for name, expr in carry_out.items()))
            .select(
                group_by,
                RANGE,
                *(expr.alias(f"_{name}") for name, expr in carry_in.items()),
            )
        )
        filled_df = filled_df.join(carry_df, [group_by, RANGE], "left").withColumns(
            {name: F.coalesce(name, f"_{name}") for name in local_fills}
        )
    return filled_df.select(group_by, order_by, *local_fills)
