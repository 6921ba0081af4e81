"""Many-to-one joins against lookup tables with one row per join key."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelcast.functions.literals import quoted
from parcelcast.operators.columns import align_columns, drop_columns, select_columns
from parcelcast.operators.partitioning import (
    broadcast_threshold,
    estimated_bytes,
    find_hot_keys,
    shuffle_partitions,
)

ROWS_PER_SALT = 1_000
# The hottest keys get more salts than there are partitions, so their rows are distributed evenly.
SALTS_PER_PARTITION = 4
# Memory footprint of one integer key in a broadcast hash table.
BYTES_PER_KEY = 32


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    *,
    spread_by: str | None = None,
    table_bytes: int | None = None,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Left join ``df`` to ``lookup_df`` on ``key``. Unmatched rows get null lookup columns.

    The lookup table is broadcast if it fits within the session's broadcast threshold; pass
    ``table_bytes`` if its size is already known. Otherwise both sides are shuffled, and hot keys
    and null keys are salted with a hash of ``spread_by`` to distribute them across tasks. That
    column should have high cardinality, and defaults to the first column.

    Hot keys are detected in ``probe``, which defaults to ``df``. When chaining lookups, pass the
    input of the first join so that detection does not recompute the earlier joins.
    """
    output_columns = [*df.columns, *(name for name in lookup_df.columns if name != key)]
    size_bytes = estimated_bytes(lookup_df) if table_bytes is None else table_bytes
    if size_bytes <= broadcast_threshold(df.sparkSession):
        joined_df = df.join(F.broadcast(lookup_df), key, "left")
    elif hot_keys := find_hot_keys(df if probe is None else probe, key):
        joined_df = _salted_join(
            df, lookup_df, key, hot_keys, spread_by or df.columns[0]
        )
    else:
        joined_df = df.join(lookup_df, key, "left")
    return select_columns(joined_df, output_columns)


def prefilter_lookup_table(
    lookup_df: DataFrame, batch_df: DataFrame, key: str
) -> DataFrame:
    """Semi-join the lookup table to a small batch's keys to avoid shuffling unmatched rows.

    Returns the table unchanged if the batch has too many integer keys to broadcast.
    """
    keys_df = batch_df.select(key).distinct()
    if keys_df.count() * BYTES_PER_KEY > broadcast_threshold(batch_df.sparkSession):
        return lookup_df
    return lookup_df.join(F.broadcast(keys_df), key, "left_semi")


def salt_count(spark: SparkSession, key: str, hot_keys: Mapping[Any, int]) -> Column:
    """Return the number of salts for each row's key: based on row count if hot, otherwise 1."""
    non_null_keys = [value for value in hot_keys if value is not None]
    if not non_null_keys:
        return F.lit(1)
    max_salts = _max_salts(spark)
    counts = [
        min(max_salts, math.ceil(hot_keys[value] / ROWS_PER_SALT))
        for value in non_null_keys
    ]
    index = F.array_position(F.lit(non_null_keys), F.col(key)).cast("int")
    return F.when(
        F.col(key).isin(non_null_keys), F.element_at(F.lit(counts), index)
    ).otherwise(1)


def _max_salts(spark: SparkSession) -> int:
    return SALTS_PER_PARTITION * shuffle_partitions(spark)


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    hot_keys: Mapping[Any, int],
    spread_by: str,
) -> DataFrame:
    """Left join with hot keys salted by row count, replicating each lookup row once per salt."""
    n_salts = salt_count(df.sparkSession, key, hot_keys)
    # Null keys never match, so they can take any salt without replicating lookup rows.
    n_row_salts = F.when(F.col(key).isNull(), _max_salts(df.sparkSession)).otherwise(
        n_salts
    )
    df = df.withColumn(
        "_salt", F.pmod(F.xxhash64(quoted(spread_by)), n_row_salts).cast("int")
    )
    lookup_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return df.join(lookup_df, [key, "_salt"], "left")


def overlay_columns(
    base_df: DataFrame, overlay_df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Replace the given columns of ``base_df`` with those of ``overlay_df``, joining on ``key``.

    Both inputs must have one row per key. Unmatched keys get null, with no fallback to base values.
    """
    replacements_df = select_columns(overlay_df, [key, *columns])
    return align_columns(
        drop_columns(base_df, columns).join(replacements_df, key, "left"), base_df
    )


def split_by_keys(
    df: DataFrame, selected_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose unique key appears in ``selected_df`` and the remaining rows."""
    keys_df = selected_df.select(key).distinct()
    return df.join(keys_df, key, "left_semi"), df.join(keys_df, key, "left_anti")
