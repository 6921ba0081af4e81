"""Monthly effects on the valuation error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelcast.features.holdouts import is_late_holdout, remove_outliers
from parcelcast.features.months import fit_month_effects, monthly_totals, with_effects
from parcelcast.functions.dates import date_literal, month_index, sale_date
from parcelcast.functions.numeric import mean_absolute_error
from parcelcast.ml.groups import GroupSummary, PeriodEffects
from parcelcast.schema import CITY, LABEL, PARCEL_ID, PERIODS, ZIP
from parcelcast.sources.tables import Tables, filter_labelled


def month_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each month's mean valuation error and its difference from the two-year mean."""
    return with_effects(
        monthly_totals(Tables(spark, data_dir).all_sales()).drop("label_std")
    )


def month_effect_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a baseline forecast: the mean error in the parcel's ZIP code plus the month effect."""
    tables = Tables(spark, data_dir)
    effects = fit_month_effects(tables)
    sales = tables.with_attributes(filter_labelled(tables.all_sales()), 2017, [ZIP])
    zip_means = GroupSummary(group_col=ZIP, summaries={"level": (LABEL, "mean")}).fit(
        sales
    )
    baseline = F.coalesce("level", F.lit(effects["mean"]))
    forecast_cols = [
        (baseline + effects.effect_of(month_index(date_literal(day)))).alias(
            f"m{period}"
        )
        for period, day in PERIODS.items()
    ]
    return zip_means.transform(tables.wanted_with_attributes(2017, [ZIP])).select(
        PARCEL_ID, *forecast_cols
    )


def month_effect_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean baseline's holdout MAE per city, with and without calendar month effects."""
    tables = Tables(spark, data_dir)
    sales = filter_labelled(tables.all_sales()).withColumn(
        "month", F.month(sale_date())
    )
    effects = PeriodEffects(period_col="month").fit(
        remove_outliers(sales.filter(~is_late_holdout(2017)))
    )
    holdout = effects.transform(
        tables.with_attributes(sales.filter(is_late_holdout(2017)), 2017, [CITY])
    )
    label = F.col(LABEL)
    mean = F.lit(effects["mean"]).cast("double")
    return holdout.groupBy(CITY).agg(
        F.count("*").alias("n_sales"),
        mean_absolute_error(label, mean).alias("mae_mean"),
        mean_absolute_error(label, mean + F.col("effect")).alias("mae_month"),
    )
