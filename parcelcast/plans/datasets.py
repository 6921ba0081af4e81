"""Joined and preprocessed datasets for model training and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelcast.features.holdouts import is_inlier, remove_outliers
from parcelcast.features.preparation import (
    BINNED_ATTRIBUTES,
    CALENDAR_INPUTS,
    fit_sentinel_pipeline,
    build_linear_pipeline,
    build_median_pipeline,
    prepare_sentinel_training_data,
    with_match_flag,
)
from parcelcast.features.steps import add_age_at_sale
from parcelcast.features.two_years import two_year_sales
from parcelcast.functions.dates import date_parts
from parcelcast.ml.pipeline import FeaturePipelineModel
from parcelcast.ml.vectors import assemble
from parcelcast.operators.compare import report_shape
from parcelcast.operators.forecasts import PERIOD, expand_periods
from parcelcast.operators.joins import overlay_columns
from parcelcast.schema import (
    ASSESSED_TAXES,
    ATTRIBUTES,
    DATE,
    LABEL,
    PARCEL_ID,
    SALE_ID,
    SALE_TYPES,
)
from parcelcast.sources.tables import Tables


def join_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join the 2016 sales to parcel attributes; ``matched`` is true if the parcel exists."""
    tables = Tables(spark, data_dir)
    return with_match_flag(tables, tables.sales(2016)).select(
        *SALE_TYPES, "matched", *ATTRIBUTES
    )


def snapshot_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the 2017 snapshot's taxes with the 2016 values, which predate the 2016 sales."""
    tables = Tables(spark, data_dir)
    return overlay_columns(
        tables.snapshot(2017), tables.snapshot(2016), PARCEL_ID, ASSESSED_TAXES
    )


def two_year_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both years' sales, each with its month index and the attributes valid for its year."""
    sales = two_year_sales(Tables(spark, data_dir))
    return sales.select(
        "source_year", SALE_ID, PARCEL_ID, LABEL, "month_index", *ATTRIBUTES
    )


def scoring_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a feature row per scoring parcel and period, using its first day as the sale date."""
    scenarios = expand_periods(
        Tables(spark, data_dir).wanted_with_attributes(2016, ATTRIBUTES)
    )
    enriched = add_age_at_sale(scenarios.withColumns(date_parts(F.col(DATE))))
    calendar_cols = (
        "trans_year",
        "trans_month",
        "trans_day",
        "trans_qtr",
        "sold_after_build",
    )
    return enriched.select(PARCEL_ID, PERIOD, DATE, *calendar_cols, *ATTRIBUTES)


def linear_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the linear model's features for the 2016 sales, filling missing values with -1."""
    tables = Tables(spark, data_dir)
    sales = tables.with_attributes(tables.sales(2016), 2016)
    pipeline = build_linear_pipeline(tables.snapshot(2016)).fit(sales)
    attributes = [F.col(name).cast("double") for name in pipeline["input_cols"]]
    return pipeline.transform(sales).select(
        SALE_ID, LABEL, *attributes, *CALENDAR_INPUTS
    )


def fit_median_preparation(tables: Tables) -> tuple[FeaturePipelineModel, DataFrame]:
    """Return the fitted pipeline (feature names, medians, bin edges) and its training sales."""
    sales = tables.stored_with_attributes(
        tables.labelled_sales(2016), 2016, BINNED_ATTRIBUTES
    )
    return build_median_pipeline().fit(sales), sales


def prepare_median_filled(
    spark: SparkSession, data_dir: str, *, as_vectors: bool = False
) -> DataFrame:
    """Build the binned model's training matrix: 46 columns, or one vector, per labelled sale."""
    pipeline, sales = fit_median_preparation(Tables(spark, data_dir))
    return _build_feature_matrix(pipeline, sales, [SALE_ID, LABEL], as_vectors)


def prepare_scoring_matrix(
    spark: SparkSession, data_dir: str, *, as_vectors: bool = False
) -> DataFrame:
    """Build the binned model's scoring matrix using the training medians and bin edges."""
    tables = Tables(spark, data_dir)
    pipeline, _ = fit_median_preparation(tables)
    return _build_feature_matrix(
        pipeline, tables.wanted_with_attributes(2016), [PARCEL_ID], as_vectors
    )


def prepare_sentinel_encoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the depth-limited models' training set, with outliers removed.

    ``y_mean`` is the label mean, used as the initial prediction. Sales with no matching parcel
    are neither imputed nor encoded, so their attributes stay null.
    """
    tables = Tables(spark, data_dir)
    sales = tables.sales(2016)
    inliers = remove_outliers(sales)
    pipeline = fit_sentinel_pipeline(tables.snapshot(2016), inliers)
    prepared = prepare_sentinel_training_data(tables, inliers, pipeline)
    inlier_label = F.when(is_inlier("range"), F.col(LABEL))
    n_total, n_inliers, mean = sales.agg(
        F.count("*"), F.count(inlier_label), F.avg(inlier_label)
    ).first()
    report_shape(prepared, "before trimming", n_total)
    report_shape(prepared, "after trimming", n_inliers)
    return prepared.withColumn("y_mean", F.lit(mean).cast("double"))


def prepare_sentinel_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sentinel-encoded features for all 2016 parcels with the training encodings and bins."""
    tables = Tables(spark, data_dir)
    snapshot = tables.snapshot(2016)
    pipeline = fit_sentinel_pipeline(snapshot, remove_outliers(tables.sales(2016)))
    return _build_feature_matrix(pipeline, snapshot, [PARCEL_ID], as_vectors=False)


def _build_feature_matrix(
    pipeline: FeaturePipelineModel,
    df: DataFrame,
    keep_cols: list[str],
    as_vectors: bool,
) -> DataFrame:
    prepared = pipeline.transform(df)
    features = pipeline.output_cols
    return (
        assemble(prepared, features, keep_cols)
        if as_vectors
        else prepared.select(*keep_cols, *features)
    )
