"""Missing value imputation and standardisation using statistics from the training data."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from parcelcast.functions.literals import literal, quoted
from parcelcast.ml.stage import Setting, StageEstimator, StageModel
from parcelcast.operators.columns import select_columns, with_expressions
from parcelcast.operators.quantiles import column_medians
from parcelcast.operators.statistics import column_means, column_modes, column_moments
from parcelcast.session import cached

STRATEGIES = ("mean", "median", "mode")


class Imputer(StageEstimator):
    """Computes each feature's mean, exact median, or mode (the smallest value on a tie).

    Unlike Spark's imputer, it interpolates the median and accepts all-null columns.
    """

    strategy = Setting("mean", "mean, median or mode")
    if_empty = Setting(
        None, "the fill value of a feature without any; by default its gaps stay"
    )

    def _fit(self, df: DataFrame) -> ImputerModel:
        feature_cols = self._inputs(df)
        strategy = self["strategy"]
        if strategy == "mean":
            fill_values = column_means(df, feature_cols)
        elif strategy == "mode":
            fill_values = column_modes(df, feature_cols)
        elif strategy == "median":
            with cached(select_columns(df, feature_cols)) as features_df:
                fill_values = column_medians(features_df, feature_cols)
        else:
            raise ValueError(f"unknown strategy {strategy!r}; choose from {STRATEGIES}")
        fallbacks = {
            name: self["if_empty"]
            for name, value in fill_values.items()
            if value is None
        }
        return ImputerModel(
            input_cols=feature_cols, fill_values=fill_values | fallbacks
        )


class ImputerModel(StageModel):
    """Casts features to double and imputes them. Missing values stay null without a fill value."""

    fill_values = Setting(None, "the learned value of each feature")

    def filled(self, name: str) -> str:
        """Return the SQL expression that imputes one feature."""
        return (
            f"coalesce({_nan_to_null_sql(name)}, {literal(self['fill_values'][name])})"
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        return with_expressions(
            df, {name: self.filled(name) for name in self._inputs(df)}
        )


class Standardizer(StageEstimator):
    """Computes each feature's mean and population stddev, treating missing values as the mean."""

    def _fit(self, df: DataFrame) -> StandardizerModel:
        moments = column_moments(df, self._inputs(df))
        return StandardizerModel(
            input_cols=list(moments),
            means={name: stats.mean for name, stats in moments.items()},
            deviations={
                name: math.sqrt(stats.squared_deviations / max(stats.n_rows, 1)) or 1.0
                for name, stats in moments.items()
            },
        )


class StandardizerModel(StageModel):
    """Centres and scales features. Missing values and features with no training values become 0."""

    means = Setting(None, "the mean of each feature")
    deviations = Setting(
        None, "the standard deviation of each feature, or 1 if that is 0"
    )

    def _transform(self, df: DataFrame) -> DataFrame:
        def build_zscore_sql(name: str) -> str:
            mean = literal(self["means"][name])
            stddev = literal(self["deviations"][name])
            return f"coalesce(({_nan_to_null_sql(name)} - {mean}) / {stddev}, 0D)"

        return with_expressions(
            df, {name: build_zscore_sql(name) for name in self._inputs(df)}
        )


def _nan_to_null_sql(name: str) -> str:
    return f"nanvl(double({quoted(name)}), double(NULL))"
