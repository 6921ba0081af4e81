"""Compute statistics for many columns at once, returning one entry per column."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelcast.functions.literals import array_literal, quoted
from parcelcast.operators.columns import unpivot_columns

# Values that differ only by floating-point rounding error are treated as equal.
ROUNDING_TOLERANCE = 1e-15


@dataclass(frozen=True)
class Moments:
    """Counts, mean and sum of squared deviations of a column's non-null values."""

    n_rows: int = 0
    n_values: int = 0
    mean: float | None = None
    squared_deviations: float = 0.0


def column_moments(rows: DataFrame, columns: Sequence[str]) -> dict[str, Moments]:
    """Return each column's moments. Constant columns get an exact mean and zero variance."""
    is_constant = F.min("value") == F.max("value")
    squared_deviations = F.coalesce(F.var_pop("value") * F.count("value"), F.lit(0.0))
    stats_df = (
        unpivot_columns(rows, columns)
        .groupBy("series")
        .agg(
            F.count("*"),
            F.count("value"),
            F.when(is_constant, F.min("value")).otherwise(F.avg("value")),
            F.when(is_constant, 0.0).otherwise(squared_deviations),
        )
    )
    moments = {series: Moments(*values) for series, *values in stats_df.collect()}
    return {name: moments.get(series, Moments()) for series, name in enumerate(columns)}


def column_means(rows: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return each column's mean, or None if it has no non-null values."""
    return {
        name: moments.mean for name, moments in column_moments(rows, columns).items()
    }


def column_modes(rows: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return each column's mode (the smallest on ties), or None if it has no non-null values."""
    counts_df = (
        unpivot_columns(rows, columns).dropna().groupBy("series", "value").count()
    )
    modes_df = counts_df.groupBy("series").agg(
        F.min_by("value", F.struct(-F.col("count"), "value"))
    )
    return _key_by_column_name(dict(modes_df.collect()), columns)


def approx_median(value: Column, rank_error: float) -> Column:
    """Return a single-pass aggregate picking an input value within ``rank_error`` of the median."""
    # Half the error budget goes to the sketch; the rest covers rank rounding in small groups.
    return F.percentile_approx(value, 0.5, math.ceil(2 / rank_error))


def squared_correlations(
    rows: DataFrame, columns: Sequence[str], label_col: str
) -> dict[str, float | None]:
    """Return each column's Pearson r-squared with the label, or None if either is constant."""
    correlations = _correlations(rows, columns, label_col)
    return _key_by_column_name(
        {series: r2 for series, (r2, _) in correlations.items()}, columns
    )


def regression_f_scores(
    rows: DataFrame, columns: Sequence[str], label_col: str
) -> dict[str, float | None]:
    """Return each column's univariate regression F-statistic, or None where undefined."""
    scores = {
        series: (n - 2) * r2 / (1 - r2)
        for series, (r2, n) in _correlations(rows, columns, label_col).items()
        if 1 - r2 > ROUNDING_TOLERANCE
    }
    return _key_by_column_name(scores, columns)


def anova_f(
    rows: DataFrame, columns: Sequence[str], label_col: str
) -> dict[str, float | None]:
    """Return each column's one-way ANOVA F-statistic, treating each distinct label as a class."""
    rows = rows.filter(F.col(quoted(label_col)).isNotNull())
    grand_means = array_literal(
        mean or 0.0 for mean in column_means(rows, columns).values()
    )
    variance = F.when(F.min("value") < F.max("value"), F.var_pop("value")).otherwise(
        0.0
    )
    class_stats_df = (
        _unpivot_with_label(rows, columns, label_col)
        .groupBy("series", "label")
        .agg(
            F.count("*").alias("n"),
            F.avg("value").alias("mean"),
            variance.alias("variance"),
        )
    )
    deviation = F.col("mean") - grand_means[F.col("series")]
    totals_df = class_stats_df.groupBy("series").agg(
        F.count("*"),
        F.sum("n"),
        F.sum(F.col("n") * deviation * deviation),
        F.sum(F.col("n") * F.col("variance")),
    )
    scores = {
        series: (ss_between / (n_classes - 1)) / (ss_within / (n - n_classes))
        for series, n_classes, n, ss_between, ss_within in totals_df.collect()
        if n_classes > 1 and ss_within > 0
    }
    return _key_by_column_name(scores, columns)


def _correlations(
    rows: DataFrame, columns: Sequence[str], label_col: str
) -> dict[int, tuple[float, int]]:
    def has_variance(name: str) -> Column:
        return F.max(name) - F.min(name) > ROUNDING_TOLERANCE * F.abs(F.max(name))

    stats_df = (
        _unpivot_with_label(rows, columns, label_col)
        .groupBy("series")
        .agg(
            F.count("*"),
            has_variance("value") & has_variance("label"),
            F.covar_pop("value", "label"),
            F.stddev_pop("value") * F.stddev_pop("label"),
        )
    )
    return {
        series: ((covariance / stddev_product) ** 2, n)
        for series, n, both_vary, covariance, stddev_product in stats_df.collect()
        if both_vary and 0 < stddev_product < math.inf
    }


def _unpivot_with_label(
    rows: DataFrame, columns: Sequence[str], label_col: str
) -> DataFrame:
    return unpivot_columns(
        rows, columns, F.col(quoted(label_col)).cast("double").alias("label")
    ).dropna()


def _key_by_column_name(
    stats_by_series: dict[int, float], columns: Sequence[str]
) -> dict[str, float | None]:
    return {name: stats_by_series.get(series) for series, name in enumerate(columns)}
