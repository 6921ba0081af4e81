"""Outlier trimming, sampling, train/validation splits and resampling of sales.

These reports flag rows instead of filtering them. The functions in
:mod:`parcelcast.operators.sampling` and :mod:`parcelcast.features.holdouts` return the same
samples as DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelcast.features.holdouts import (
    LEADING_VALIDATION_FRACTION,
    TRAIN_FRACTIONS,
    OUTLIER_RULES,
    is_inlier,
    is_late_holdout,
    build_month_strata,
)
from parcelcast.functions.dates import month_flag, sale_date
from parcelcast.functions.numeric import bin_index
from parcelcast.operators.columns import union_by_name
from parcelcast.operators.ordering import with_row_index
from parcelcast.operators.sampling import (
    DEFAULT_SEED,
    exact_sample_condition,
    bernoulli_sample_condition,
    fold_end,
    oversample_counts,
    undersample_condition,
)
from parcelcast.schema import FORECAST_MONTHS, LABEL, PARCEL_ID, SALE_ID, YEARS
from parcelcast.sources.tables import Tables


def trim_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report outlier counts and the mean label before and after trimming, per year and rule."""
    tables = Tables(spark, data_dir)
    label = F.col(LABEL)
    rule_stats = F.array(
        *(
            F.struct(
                F.lit(rule).alias("trim_rule"),
                F.count_if(label.isNull()).alias("n_unlabelled"),
                F.count_if(label <= low).alias("n_low"),
                F.count_if(label >= high).alias("n_high"),
                F.count_if(is_inlier(rule)).alias("n_kept"),
                F.avg(label).alias("mean_all"),
                F.avg(F.when(is_inlier(rule), label)).alias("mean_kept"),
            )
            for rule, (low, high) in OUTLIER_RULES.items()
        )
    )
    return union_by_name(
        tables.sales(year)
        .agg(rule_stats.alias("reports"))
        .select(F.lit(year).alias("source_year"), F.inline("reports"))
        for year in YEARS
    )


def sample_fraction(
    spark: SparkSession, data_dir: str, *, share: float = 0.2, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Flag an exact fraction of the 2016 sales as ``sampled``."""
    sales = Tables(spark, data_dir).sales(2016)
    return sales.withColumn(
        "sampled", exact_sample_condition(sales, SALE_ID, [(F.lit(True), share)], seed)
    )


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    *,
    months: Sequence[int] = FORECAST_MONTHS,
    shares: Sequence[float] = TRAIN_FRACTIONS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split sales with exact training fractions for two strata: ``months`` and all other sales."""
    sales = _flagged_sales(spark, data_dir, months)
    is_train = exact_sample_condition(
        sales, SALE_ID, build_month_strata(months, shares), seed
    )
    return sales.withColumn("split_name", _split_name(is_train))


def approx_stratified_split(
    spark: SparkSession,
    data_dir: str,
    *,
    months: Sequence[int] = FORECAST_MONTHS,
    shares: Sequence[float] = TRAIN_FRACTIONS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split each stratum with approximate fractions; assignments stay stable as the table grows."""
    is_train = bernoulli_sample_condition(
        SALE_ID, build_month_strata(months, shares), seed
    )
    return _flagged_sales(spark, data_dir, months).withColumn(
        "split_name", _split_name(is_train)
    )


def cutoff_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each year's sales at 15 September so that validation data follows training data."""
    tables = Tables(spark, data_dir)
    return union_by_name(
        tables.sales(year).select(
            F.lit(year).alias("source_year"),
            SALE_ID,
            PARCEL_ID,
            LABEL,
            sale_date().alias("sale_date"),
            _split_name(~is_late_holdout(year)).alias("split_name"),
        )
        for year in YEARS
    )


def positional_split(
    spark: SparkSession,
    data_dir: str,
    *,
    valid: Sequence[int] | None = None,
    train: Sequence[int] | None = None,
    folds: int = 3,
) -> DataFrame:
    """Split sales by row index and divide the training set into contiguous folds.

    ``valid`` and ``train`` are half-open (start, end) index ranges. By default the leading rows
    are used for validation and the rest for training. Rows in neither range get a null split.
    """
    sales = Tables(spark, data_dir).sales(2016).select(SALE_ID)
    n_rows = sales.count()
    valid_start, valid_end = valid or (0, int(n_rows * LEADING_VALIDATION_FRACTION))
    train_start, train_end = (
        min(bound, n_rows) for bound in train or (valid_end, n_rows)
    )
    if max(valid_start, train_start) < min(valid_end, train_end):
        raise ValueError("the validation and training ranges overlap")

    row_index = F.col("row_index")
    is_train = row_index.between(train_start, train_end - 1)
    n_train = train_end - train_start
    fold_upper_bounds = [
        train_start + fold_end(n_train, fold, folds) - 1 for fold in range(1, folds)
    ]
    split_name = F.when(is_train, "train").when(
        row_index.between(valid_start, valid_end - 1), "valid"
    )
    fold = F.when(is_train, bin_index("row_index", fold_upper_bounds) + 1)
    return with_row_index(sales, SALE_ID, "row_index").withColumns(
        {"split_name": split_name, "fold": fold}
    )


def oversample_months(
    spark: SparkSession,
    data_dir: str,
    *,
    months: Sequence[int] = FORECAST_MONTHS,
    rate: float = 0.1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add each sale's ``copies`` count after duplicating a fraction of the sales in ``months``."""
    sales = _flagged_sales(spark, data_dir, months)
    copies = oversample_counts(sales, SALE_ID, F.col("month_flag") == 1, rate, seed)
    return sales.withColumn("copies", copies)


def undersample_months(
    spark: SparkSession,
    data_dir: str,
    *,
    months: Sequence[int] = FORECAST_MONTHS,
    keep_share: float = 0.8,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Flag which sales are ``kept`` after undersampling those outside ``months``."""
    sales = _flagged_sales(spark, data_dir, months)
    is_retained = undersample_condition(
        sales, SALE_ID, F.col("month_flag") == 1, keep_share, seed
    )
    return sales.withColumn("kept", is_retained)


def _flagged_sales(
    spark: SparkSession, data_dir: str, months: Sequence[int]
) -> DataFrame:
    sales = Tables(spark, data_dir).sales(2016)
    return sales.withColumn("month_flag", month_flag(sale_date(), months))


def _split_name(is_train: Column) -> Column:
    return F.when(is_train, "train").otherwise("valid")
