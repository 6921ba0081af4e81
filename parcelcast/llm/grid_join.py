"""A many-to-many skew join that spreads each hot key's rows and output pairs across tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelcast.llm.documents import temp_column_name
from parcelcast.operators.joins import salt_count
from parcelcast.operators.partitioning import find_hot_keys


def grid_join(
    left: DataFrame, right: DataFrame, key: str, salt_by: tuple[str, str]
) -> DataFrame:
    """Inner join on ``key``, salting hot keys on both sides to split their pairs into a grid.

    A side on which a key is hot salts those rows with a hash of its ``salt_by`` column, and the
    other side replicates its rows for every salt value. Both inputs are scanned for hot keys
    first, so they should be materialized tables.
    """
    hot_keys = [find_hot_keys(side, key) for side in (left, right)]
    if not any(hot_keys):
        return left.join(right, key)
    n_left_salts, n_right_salts = (
        salt_count(left.sparkSession, key, side_keys) for side_keys in hot_keys
    )
    left_salt = temp_column_name("row")
    right_salt = temp_column_name("column")
    left = left.withColumns(
        {
            left_salt: _hash_salt(n_left_salts, salt_by[0]),
            right_salt: _explode_salts(n_right_salts),
        }
    )
    right = right.withColumns(
        {
            left_salt: _explode_salts(n_left_salts),
            right_salt: _hash_salt(n_right_salts, salt_by[1]),
        }
    )
    return left.join(right, [key, left_salt, right_salt]).drop(left_salt, right_salt)


def _hash_salt(n_salts: Column, salt_by: str) -> Column:
    return F.pmod(F.xxhash64(salt_by), n_salts).cast("int")


def _explode_salts(n_salts: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), n_salts - 1))
