from __future__ import annotations

import math
import statistics
import sys

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from parcelcast.operators import columns
from parcelcast.operators.apply import apply_to_values
from parcelcast.operators.joins import lookup_join, split_by_keys
from parcelcast.operators.partitioning import range_index
from parcelcast.operators.quantiles import column_medians, values_at_ranks
from parcelcast.operators.statistics import approx_median
from parcelcast.plans.cleaning import approx_column_medians, impute_apply
from parcelcast.plans.regions import approx_region_medians, region_counts
from parcelcast.schema import NUMERIC_ATTRIBUTES, REGION_LEVELS
from parcelcast.session import cached, create_lookup_df
from tests.support import to_pandas, physical_plan, read_table, session_settings, tuples


def largest_partition_fraction(df):
    sizes = to_pandas(df.groupBy(F.spark_partition_id()).count())["count"]
    return sizes.max() / sizes.sum()


def assert_approx_median(estimate, values, rank_error):
    values = values.dropna()
    if values.empty:
        assert pd.isna(estimate)
        return
    assert values.min() <= estimate <= values.max()
    assert (
        max((values < estimate).mean(), (values > estimate).mean()) <= 0.5 + rank_error
    )


def test_unknown_columns_raise(spark):
    for transform in (
        columns.select_columns,
        columns.drop_columns,
        columns.log_columns,
    ):
        with pytest.raises(columns.MissingColumnError, match="typo"):
            transform(spark.range(1), ["id", "typo"])


def test_union_and_align_resolve_columns_by_name(spark):
    first_df = create_lookup_df(spark, [(1, 2)], "a int, b int")
    second_df = create_lookup_df(spark, [(3,)], "b int")
    union_df = columns.union_by_name([second_df, first_df, first_df])
    assert tuples(columns.align_columns(union_df, first_df)) == [
        (None, 3),
        (1, 2),
        (1, 2),
    ]


def test_downcast_returns_null_on_overflow(spark):
    df = create_lookup_df(
        spark, [(2**40, 2**31, 1e39), (1, -5, 0.5)], "key long, n long, x double"
    )
    assert tuples(columns.downcast_numeric_columns(df, keep=["key"])) == [
        (1, -5, 0.5),
        (2**40, None, None),
    ]


def test_overlapping_roles_do_not_duplicate_columns():
    names = ["taxdelinquencyyear", "taxdelinquencyflag", "latitude", "patiosqft"]
    assert columns.columns_with_role(names, "tax", "count") == ["taxdelinquencyyear"]
    assert columns.columns_with_role(names, "continuous") == ["patiosqft"]


def test_lookup_join_spreads_skewed_and_null_keys_across_partitions(spark):
    join_key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id"))
    skewed_df = spark.range(300_000).withColumn("key", join_key)
    lookup_df = spark.range(200_000).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("double")
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "1000",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        joined_df = lookup_join(skewed_df, lookup_df, "key")
        expected = F.when(F.col("key") < 200_000, F.col("key") * 2)
        assert joined_df.count() == 300_000
        assert joined_df.where(~F.col("double").eqNullSafe(expected)).isEmpty()
        assert largest_partition_fraction(joined_df) < 0.25
        assert "Broadcast" not in physical_plan(joined_df)


def test_imputation_strategies_share_one_snapshot_scan(spark, small):
    assert physical_plan(impute_apply(spark, small)).count("ReadSchema") == 1


def test_split_by_keys_assigns_each_row_exactly_once(spark):
    keys_df = create_lookup_df(spark, [(1,), (1,), (9,), (None,)], "id long")
    assert [*map(tuples, split_by_keys(spark.range(3), keys_df, "id"))] == [
        [(1,)],
        [(0,), (2,)],
    ]


def test_region_counts_prunes_unused_columns(spark, small):
    plan = physical_plan(region_counts(spark, small))
    assert (
        "ReadSchema: struct<parcelid:bigint,regionidcity:bigint,regionidzip:bigint>"
        in plan
    )


def test_column_medians_are_exact_for_edge_cases(spark):
    rng = np.random.default_rng(3)
    data = {
        "even": rng.lognormal(0, 3, 20_000),
        "odd": rng.standard_cauchy(19_999),
        "hot": np.where(rng.random(9_000) < 0.4, 0.0, rng.normal(size=9_000)),
        "adjacent": np.nextafter(2.0, 0) + rng.integers(-2, 4, 1_001) * 2.0**-52,
        "every_size": np.ldexp(1.0, np.arange(-60, 61)),
        "tiny": np.arange(1, 10) * 5e-324,
        "extreme": [-math.inf, *[sys.float_info.max] * 3, math.inf],
        "interpolated": [1.0, 2.0, 3.0, 4.0],
    }
    pdf = pd.DataFrame({name: pd.Series(data[name]) for name in data}).assign(
        none=np.nan
    )
    expected = {name: statistics.median(values) for name, values in data.items()} | {
        "none": None
    }
    with cached(spark.createDataFrame(pdf).repartition(5)) as df:
        assert column_medians(df, df.columns) == expected


def test_values_at_ranks_are_exact_beyond_double_precision(spark):
    keys = sorted([-(2**63), 0, *(2**63 - 1 - offset for offset in range(50))])
    df = create_lookup_df(spark, [(key,) for key in [*keys, None]], "key long")
    rank_funcs = [lambda n: 0, lambda n: 1, lambda n: 30, lambda n: n]
    actual = values_at_ranks(
        df, [(F.col("key"), rank_func) for rank_func in rank_funcs]
    )
    assert actual == [None, keys[0], keys[29], keys[-1]]


def test_approx_column_medians_are_within_rank_error(spark, medium):
    medians = to_pandas(approx_column_medians(spark, medium))
    assert len(medians) == 2 * len(NUMERIC_ATTRIBUTES)
    for year, estimates in medians.groupby("snapshot_year"):
        parcels = read_table(medium, f"properties_{year}").to_pandas()
        for row in estimates.itertuples():
            assert row.n_values == parcels[row.column_name].count()
            assert_approx_median(row.median_value, parcels[row.column_name], 0.001)


def test_median_of_empty_column_is_null(spark, empty):
    medians_df = approx_column_medians(spark, empty).select("n_values", "median_value")
    assert set(tuples(medians_df)) == {(0, None)}


def test_approx_region_medians_are_within_rank_error(spark, medium):
    medians = to_pandas(approx_region_medians(spark, medium)).set_index(
        ["region_level", "region_id"]
    )
    parcels = read_table(medium, "properties_2017").to_pandas()
    assert len(medians) == parcels[list(REGION_LEVELS.values())].nunique().sum()
    for level, column in REGION_LEVELS.items():
        for region, region_parcels in parcels.groupby(column):
            row = medians.loc[level, region]
            assert row.n_parcels == len(region_parcels)
            assert_approx_median(
                row.med_area, region_parcels.calculatedfinishedsquarefeet, 0.01
            )
            assert_approx_median(row.med_year, region_parcels.yearbuilt, 0.01)
            assert_approx_median(row.med_lat, region_parcels.latitude, 0.01)
            assert_approx_median(row.med_long, region_parcels.longitude, 0.01)


def test_approx_median_is_within_rank_error_across_many_partitions(spark):
    df = spark.range(0, 300_000, numPartitions=97)
    assert abs(df.agg(approx_median(F.col("id"), 0.01)).first()[0] - 150_000) <= 3_000


def test_range_index_handles_many_boundaries(spark):
    index = range_index(F.col("id"), list(range(0, 60_000, 3)))
    assert spark.range(60_000).where(index != F.ceil(F.col("id") / 3)).isEmpty()


def test_apply_to_values_passes_nulls_and_full_precision_longs(spark):
    df = create_lookup_df(
        spark, [(2**62 + 1,), (None,), (2**62 + 1,)], "x long"
    ).coalesce(1)
    result_df = apply_to_values(df, "x", lambda value: f"<{value}>", "string", "shown")
    assert [row.shown for row in result_df.collect()] == [
        f"<{2**62 + 1}>",
        "<None>",
        f"<{2**62 + 1}>",
    ]


def test_cached_preserves_existing_cache(spark):
    with cached(spark.range(3)) as df:
        with cached(df):
            pass
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory
