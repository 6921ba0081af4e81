from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from parcelcast.features.holdouts import (
    split_by_month,
    split_by_position,
    remove_outliers,
)
from parcelcast.operators import sampling
from parcelcast.plans import splits
from parcelcast.session import create_lookup_df
from parcelcast.sources.tables import Tables
from tests.support import to_pandas, physical_plan, tuples, write_variant


def assert_sampling_fraction(is_sampled, group_keys, fraction):
    for _, group in is_sampled.groupby(group_keys):
        n = len(group)
        assert abs(group.sum() - n * fraction) <= 3 + 5 * math.sqrt(
            n * fraction * (1 - fraction)
        )


def get_sale_months(sales):
    return sales.transactiondate.str[:7]


@pytest.mark.parametrize(
    ("n", "share", "size"),
    [(0, 0.5, 0), (1, 0.5, 0), (3, 0.5, 2), (5, 0.5, 2), (35, 0.1, 4)],
)
def test_sample_size_is_rounded_half_to_even(spark, n, share, size):
    assert sampling.sample(spark.range(n), "id", share).count() == size


def test_sample_depends_on_seed_not_partitioning(spark):
    df = spark.range(20_000)
    sampled_rows = tuples(sampling.sample(df, "id", 0.2))
    assert len(sampled_rows) == 4_000
    assert tuples(sampling.sample(df.repartition(13), "id", 0.2)) == sampled_rows
    assert tuples(sampling.sample(df, "id", 0.2, seed=1)) != sampled_rows


def test_sample_rejects_fraction_above_one(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        sampling.sample(spark.range(1), "id", 20)


def test_sample_fraction_is_uniform_without_shuffle(spark, medium):
    df = splits.sample_fraction(spark, medium)
    sales = to_pandas(df, "txn_id")
    assert sales.sampled.sum() == round(len(sales) / 5)
    assert_sampling_fraction(sales.sampled, sales.index * 10 // len(sales), 0.2)
    assert_sampling_fraction(sales.sampled, get_sale_months(sales), 0.2)
    assert "Exchange" not in physical_plan(df)


def test_stratified_split_has_exact_train_fraction_per_stratum(spark, odd):
    sales = to_pandas(splits.stratified_split(spark, odd))
    assert set(sales.split_name) == {"train", "valid"}
    for flag, fraction in [(1, 0.5), (0, 0.8)]:
        is_train = sales.split_name[sales.month_flag == flag] == "train"
        assert is_train.sum() == round(fraction * len(is_train))
        assert_sampling_fraction(is_train, get_sale_months(sales), fraction)
    train_df, valid_df = split_by_month(Tables(spark, odd).sales(2016))
    assert set(to_pandas(train_df).txn_id) == set(
        sales.txn_id[sales.split_name == "train"]
    )
    assert set(to_pandas(valid_df).txn_id) == set(
        sales.txn_id[sales.split_name == "valid"]
    )


def test_train_fraction_of_one_leaves_no_validation_rows(spark, odd):
    assert split_by_month(Tables(spark, odd).sales(2016), shares=(1, 1))[1].isEmpty()
    assignments_df = splits.approx_stratified_split(spark, odd, shares=(1, 0))[
        "month_flag", "split_name"
    ]
    assert tuples(assignments_df.distinct()) == [(0, "valid"), (1, "train")]


def test_approx_split_assignment_is_stable_as_table_grows(spark, medium, tmp_path):
    overrides = {"transactions_2016": "FROM transactions_2016 LIMIT 900"}
    subset_dir = write_variant(medium, tmp_path, overrides)
    before, after = (
        to_pandas(splits.approx_stratified_split(spark, data_dir))
        for data_dir in (subset_dir, medium)
    )
    assert len(before.merge(after, on=["txn_id", "split_name"])) == 900
    for flag, fraction in [(1, 0.5), (0, 0.8)]:
        is_train = after.split_name[after.month_flag == flag] == "train"
        assert_sampling_fraction(is_train, after.month_flag, fraction)
        assert_sampling_fraction(is_train, get_sale_months(after), fraction)


def test_oversampling_duplicates_ten_percent_of_forecast_month_sales(spark, medium):
    sales = to_pandas(splits.oversample_months(spark, medium))
    flagged_sales = sales[sales.month_flag == 1]
    assert set(sales.copies[sales.month_flag == 0]) == {1}
    assert flagged_sales.copies.sum() == len(flagged_sales) + round(
        len(flagged_sales) / 10
    )
    assert_sampling_fraction(
        flagged_sales.copies == 2, get_sale_months(flagged_sales), 0.1
    )


def test_undersampling_keeps_all_forecast_month_sales(spark, medium):
    sales = to_pandas(splits.undersample_months(spark, medium))
    unflagged_sales = sales[sales.month_flag == 0]
    assert sales.kept[sales.month_flag == 1].all()
    assert unflagged_sales.kept.sum() == round(0.8 * len(unflagged_sales))
    assert_sampling_fraction(
        unflagged_sales.kept, get_sale_months(unflagged_sales), 0.8
    )


def test_resampling_preserves_columns(spark):
    df = spark.range(100)
    is_minority = F.when(F.col("id") < 40, True)
    oversampled_df = sampling.oversample(df, "id", is_minority, 0.1)
    undersampled_df = sampling.undersample(df, "id", is_minority, 0.5)
    assert oversampled_df.columns == undersampled_df.columns == ["id"]
    assert (oversampled_df.count(), oversampled_df.where(is_minority).count()) == (
        104,
        44,
    )
    assert (undersampled_df.count(), undersampled_df.where(is_minority).count()) == (
        70,
        40,
    )


def test_key_range_split_matches_positional_split(spark, odd):
    assignments_df = splits.positional_split(spark, odd)
    train_df, _ = split_by_position(Tables(spark, odd).sales(2016))
    folds_df = train_df.select(
        "txn_id",
        (sampling.contiguous_fold_index(train_df, "txn_id", 3) + 1).alias("fold"),
    )
    assert tuples(folds_df) == tuples(
        assignments_df.where("split_name = 'train'").select("txn_id", "fold")
    )


def test_positional_split_uses_custom_ranges(spark, small):
    assignments = to_pandas(
        splits.positional_split(spark, small, valid=(1, 3), train=(4, 8)), "row_index"
    )
    assert list(assignments.split_name[:9]) == [
        None,
        "valid",
        "valid",
        None,
        *["train"] * 4,
        None,
    ]
    assert list(assignments.fold.dropna()) == [1, 1, 2, 3]
    with pytest.raises(ValueError, match="overlap"):
        splits.positional_split(spark, small, valid=(0, 5), train=(4, 8))


def test_outlier_bounds_are_exclusive(spark):
    sales_df = create_lookup_df(
        spark, [(-0.4,), (0.0,), (0.41,), (0.419,), (None,)], "logerror double"
    )
    assert tuples(remove_outliers(sales_df, "range")) == [(0.0,), (0.41,)]
    assert tuples(remove_outliers(sales_df, "absolute")) == [(0.0,)]
