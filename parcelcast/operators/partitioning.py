"""Size and skew estimates that guide partitioning. They affect performance, never results."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelcast.functions.literals import Scalar, array_literal
from parcelcast.session import SHUFFLE_PARTITIONS

HOT_KEY_ROWS = 20_000
SAMPLE_FRACTION = 0.001
# Any key beyond this limit has under 0.1% of the rows and is left to adaptive query execution.
MAX_HOT_KEYS = 1_000

ROWS_PER_RANGE = 2_000_000
MAX_RANGES = 20_000
SAMPLES_PER_RANGE = 20


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's estimate of the DataFrame's size in bytes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def find_hot_keys(df: DataFrame, key: str) -> dict[Any, int]:
    """Return the skewed values of ``key``, which may include null, with estimated row counts."""
    counts_df = (
        df.select(key).sample(fraction=SAMPLE_FRACTION, seed=0).groupBy(key).count()
    )
    hot_df = counts_df.filter(F.col("count") >= HOT_KEY_ROWS * SAMPLE_FRACTION).orderBy(
        F.desc("count")
    )
    return {
        value: round(count / SAMPLE_FRACTION)
        for value, count in hot_df.head(MAX_HOT_KEYS)
    }


def compute_range_boundaries(df: DataFrame, column: str) -> list[Scalar]:
    """Return ascending boundaries that split the column into ranges with similar row counts."""
    values_df = df.select(column).dropna()
    n_rows = values_df.count()
    if n_rows == 0:
        return []
    n_ranges = max(
        4 * shuffle_partitions(df.sparkSession), math.ceil(n_rows / ROWS_PER_RANGE)
    )
    fraction = min(1.0, min(n_ranges, MAX_RANGES) * SAMPLES_PER_RANGE / n_rows)
    samples = sorted(
        row[0] for row in values_df.sample(fraction=fraction, seed=0).collect()
    )
    return sorted(set(samples[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE]))


def range_index(value: Column, boundaries: Sequence[Scalar]) -> Column:
    """Return the number of boundaries below ``value``, using binary search.

    The boundaries are literals in the query plan, so a retried task assigns every row to the
    same range as before.
    """
    if not boundaries:
        return F.lit(0)
    boundary_array = array_literal(boundaries)
    strides = F.lit([1 << bit for bit in reversed(range(len(boundaries).bit_length()))])

    def advance(index: Column, stride: Column) -> Column:
        exceeds_boundary = F.get(boundary_array, index + stride - 1) < value
        return F.when(exceeds_boundary, index + stride).otherwise(index)

    return F.aggregate(strides, F.lit(0), advance)


def repartition_for_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition an input too small for its scan to parallelize, before expensive per-row work."""
    spark = df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    min_split_bytes = spark._jsparkSession.sessionState().conf().filesOpenCostInBytes()
    return (
        df.repartition(n_cores, key)
        if estimated_bytes(df) < n_cores * min_split_bytes
        else df
    )
