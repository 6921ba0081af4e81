"""Train/validation splits, resampling and outlier filtering for sales."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelcast.functions.dates import month_flag, is_on_or_after, sale_date
from parcelcast.functions.numeric import strictly_between
from parcelcast.operators.sampling import (
    DEFAULT_SEED,
    Stratum,
    contiguous_split_index,
    oversample,
    split,
    undersample,
)
from parcelcast.schema import FORECAST_MONTHS, LABEL, SALE_ID

# Exclusive (lower, upper) bounds on the labels retained by each outlier rule.
OUTLIER_RULES = {"range": (-0.4, 0.419), "absolute": (-0.4, 0.4)}
OutlierRule = str | Sequence[float]
# Start date of the first year's late holdout. Later years use the same month and day.
FIRST_HOLDOUT_CUTOFF = date(2016, 9, 15)
# Training fractions for sales in the forecast months and for all other sales, respectively.
TRAIN_FRACTIONS = (0.5, 0.8)
# Fraction of rows taken from the start of the file for validation.
LEADING_VALIDATION_FRACTION = Fraction(20_000, 90_275)


def is_inlier(rule: OutlierRule) -> Column:
    """Check the label against a named rule or (lower, upper) bounds. Null if the label is null."""
    if isinstance(rule, str) and rule not in OUTLIER_RULES:
        raise ValueError(
            f"unknown outlier rule {rule!r}; choose from {list(OUTLIER_RULES)}"
        )
    return strictly_between(
        F.col(LABEL), OUTLIER_RULES[rule] if isinstance(rule, str) else rule
    )


def remove_outliers(sales: DataFrame, rule: OutlierRule = "range") -> DataFrame:
    """Filter out unlabelled sales and those that are outliers under ``rule``."""
    return sales.filter(is_inlier(rule))


def is_late_holdout(year: int) -> Column:
    """Check whether a sale is on or after the year's holdout cutoff. False for null dates."""
    return is_on_or_after(sale_date(), FIRST_HOLDOUT_CUTOFF.replace(year=year))


def build_month_strata(
    months: Sequence[int] = FORECAST_MONTHS, shares: Sequence[float] = TRAIN_FRACTIONS
) -> list[Stratum]:
    """Build (condition, fraction) strata for ``months`` and for the rest, including null dates."""
    in_months = month_flag(sale_date(), months) == 1
    return list(zip([in_months, ~in_months], shares, strict=True))


def split_by_month(
    sales: DataFrame,
    months: Sequence[int] = FORECAST_MONTHS,
    shares: Sequence[float] = TRAIN_FRACTIONS,
    seed: int = DEFAULT_SEED,
) -> tuple[DataFrame, DataFrame]:
    """Return an exact stratified train/validation split. Fractions of 1 leave validation empty."""
    return split(sales, SALE_ID, build_month_strata(months, shares), seed)


def union_splits(train_df: DataFrame, valid_df: DataFrame) -> DataFrame:
    """Union the training and validation sets, tagging each row with ``split_name``."""
    train_df, valid_df = (
        split_df.withColumn("split_name", F.lit(name))
        for name, split_df in (("train", train_df), ("valid", valid_df))
    )
    return train_df.unionByName(valid_df)


def rebalance(
    sales: DataFrame,
    months: Sequence[int],
    oversample_rate: float | None,
    keep_fraction: float | None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Oversample sales in ``months`` by duplicating a fraction, and undersample all others."""
    in_months = month_flag(sale_date(), months) == 1
    if keep_fraction is not None:
        sales = undersample(sales, SALE_ID, in_months, keep_fraction, seed)
    if oversample_rate is not None:
        sales = oversample(sales, SALE_ID, in_months, oversample_rate, seed)
    return sales


def split_by_position(
    sales: DataFrame, valid_fraction: Fraction | float = LEADING_VALIDATION_FRACTION
) -> tuple[DataFrame, DataFrame]:
    """Return a train/validation split that uses the file's leading rows for validation."""
    split_index = contiguous_split_index(
        sales, SALE_ID, [lambda n: int(n * valid_fraction)]
    )
    return sales.filter(split_index == 1), sales.filter(split_index == 0)
