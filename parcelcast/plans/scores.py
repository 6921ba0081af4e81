"""Blend, evaluate, calibrate and export the stored predictions of earlier models."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import astuple
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelcast.features.holdouts import FIRST_HOLDOUT_CUTOFF
from parcelcast.functions.dates import is_on_or_after, sale_date
from parcelcast.functions.numeric import mean_absolute_error, round_float
from parcelcast.operators.calibration import DAMPING, calibrate
from parcelcast.operators.columns import union_by_name
from parcelcast.operators.forecasts import PERIOD, Blend
from parcelcast.operators.joins import lookup_join
from parcelcast.schema import (
    DATE,
    DELIVERED_SALE_TYPES,
    LABEL,
    LINEAR_SCORES,
    PARCEL_ID,
    PERIOD_COLUMNS,
    PERIODS,
    SALE_ID,
    TEMPLATE_CSV_HEADER,
    TREE_SCORES,
    YEARS,
)
from parcelcast.session import cached, run_concurrently, create_lookup_df
from parcelcast.sources.deliveries import parse_lines
from parcelcast.sources.exports import export_forecast
from parcelcast.sources.tables import Tables, filter_labelled
from parcelcast.storage import new_temp_path, materialize


def blend_ensemble(
    spark: SparkSession, data_dir: str, *, weights: Mapping[str, float] | None = None
) -> DataFrame:
    """Blend the stored scores into a six-month forecast; see :class:`Blend` for the weights."""
    tables = Tables(spark, data_dir)
    blend = Blend(**(weights or {}))
    depth_blend = blend.pair(F.col("depth5_score"), F.col("depth6_score"))
    forecast_cols = [
        round_float(
            blend.combine(depth_blend, F.col("binned_score"), F.col(linear_col)), 4
        ).alias(f"m{period}")
        for period, linear_col in LINEAR_SCORES.items()
    ]
    scores = tables.wanted_parcels().join(
        tables.read("prior_scores"), PARCEL_ID, "left"
    )
    return scores.select(PARCEL_ID, depth_blend.alias("depth_blend"), *forecast_cols)


def score_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly MAE for the stored tree models, the depth blend and a constant baseline."""
    tables, blend = Tables(spark, data_dir), Blend()
    predictions = {model: F.col(score_col) for model, score_col in TREE_SCORES.items()}
    predictions["pair"] = blend.pair(predictions["depth5"], predictions["depth6"])
    predictions["constant"] = F.lit(blend.constant_value)
    metrics = F.array(
        *(
            F.struct(
                F.lit(model).alias("model"),
                F.count(prediction).alias("n_scored"),
                F.count_if(prediction.isNull()).alias("n_unscored"),
                mean_absolute_error(F.col(LABEL), prediction).alias("mae"),
            )
            for model, prediction in predictions.items()
        )
    )
    return union_by_name(
        _with_tree_scores(tables, tables.labelled_sales(year))
        .agg(metrics.alias("grades"))
        .select(F.lit(year).alias("source_year"), F.inline("grades"))
        for year in YEARS
    )


def forecast_error_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored linear forecast's MAE and bias per period on all available sales."""
    tables = Tables(spark, data_dir)
    reported_df = tables.all_sales().select(
        SALE_ID, PARCEL_ID, LABEL, sale_date().alias(DATE)
    )
    parsed_df = parse_lines(tables.read("transaction_lines"), DELIVERED_SALE_TYPES)
    delivered_df = materialize(
        parsed_df.select("line_no", PARCEL_ID, LABEL, DATE), "delivered-sales"
    )
    # Rejected lines parse to nulls, so the label filter drops them too.
    sales = (
        filter_labelled(reported_df.union(delivered_df))
        .withColumn(PERIOD, (F.year(DATE) * 100 + F.month(DATE)).cast("string"))
        .filter(F.col(PERIOD).isin(*PERIODS))
    )
    prediction = F.coalesce(
        *(
            F.when(F.col(PERIOD) == period, F.col(score_col))
            for period, score_col in LINEAR_SCORES.items()
        )
    )
    forecast = tables.read("prior_scores").select(PARCEL_ID, *LINEAR_SCORES.values())
    metrics = (
        lookup_join(sales, forecast, PARCEL_ID)
        .groupBy(PERIOD)
        .agg(
            F.count(prediction).alias("n_scored"),
            F.count_if(prediction.isNull()).alias("n_unscored"),
            mean_absolute_error(F.col(LABEL), prediction).alias("mae"),
            F.avg(prediction - F.col(LABEL)).alias("bias"),
        )
    )
    periods_df = create_lookup_df(
        spark, [(period,) for period in PERIODS], f"{PERIOD} string"
    )
    return periods_df.join(metrics, PERIOD, "left").fillna(
        0, ["n_scored", "n_unscored"]
    )


def lad_scale_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the scale factor that minimises each stored model's MAE on both years' sales."""
    tables = Tables(spark, data_dir)
    calibrations = _calibrations(tables, tables.all_sales())
    return calibrations.select("model", "n_sales", "factor", "mae_scaled")


def damped_calibration(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date | str = FIRST_HOLDOUT_CUTOFF,
    exponent: float = DAMPING,
    enabled: bool = True,
) -> DataFrame:
    """Fit each stored model's scale factor on the holdout and report raw, scaled and damped MAE."""
    tables = Tables(spark, data_dir)
    holdout = tables.sales(2016).filter(is_on_or_after(sale_date(), cutoff))
    return _calibrations(tables, holdout, exponent, enabled)


def export_forecast_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    score: float | None = None,
) -> DataFrame:
    """Export the stored linear forecast as CSV at 4 and 5 decimal places, then read both back."""
    tables = Tables(spark, data_dir)
    output_dir = output or new_temp_path(spark, "export")
    scores = tables.read("prior_scores").select(PARCEL_ID, *LINEAR_SCORES.values())
    forecast = tables.wanted_parcels().join(
        scores.toDF(PARCEL_ID, *PERIOD_COLUMNS), PARCEL_ID, "left"
    )

    def write_and_read(decimals: int) -> DataFrame:
        stem = f"forecast_{decimals}dp"
        path = export_forecast(
            forecast, output_dir, decimals=decimals, score=score, stem=stem
        )
        records = spark.read.text(path).filter(
            F.col("value") != ",".join(TEMPLATE_CSV_HEADER)
        )
        parcel_id = F.substring_index("value", ",", 1).try_cast("bigint")
        return records.select(
            parcel_id.alias(PARCEL_ID), F.col("value").alias(f"line_{decimals}")
        )

    with cached(forecast):
        lines_4dp, lines_5dp = run_concurrently(spark, write_and_read, [4, 5])
    return lines_4dp.join(lines_5dp, PARCEL_ID)


def _with_tree_scores(tables: Tables, sales: DataFrame) -> DataFrame:
    return lookup_join(
        sales,
        tables.read("prior_scores").select(PARCEL_ID, *TREE_SCORES.values()),
        PARCEL_ID,
    )


def _calibrations(
    tables: Tables, sales: DataFrame, exponent: float = DAMPING, enabled: bool = True
) -> DataFrame:
    scored_df = _with_tree_scores(tables, filter_labelled(sales))
    score_cols = list(TREE_SCORES.values())
    calibrations = calibrate(
        scored_df, LABEL, score_cols, exponent=exponent, enabled=enabled
    )
    return create_lookup_df(
        tables.spark,
        [
            (model, *astuple(calibrations[score_col]))
            for model, score_col in TREE_SCORES.items()
        ],
        "model string, n_sales bigint, factor double, damped_factor double, "
        "mae_raw double, mae_scaled double, mae_damped double",
    )
