"""Aggregate statistics by city, ZIP code and neighbourhood."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelcast.features.holdouts import FIRST_HOLDOUT_CUTOFF, is_late_holdout
from parcelcast.features.regional import (
    AMENITY,
    LABEL_DEVIATIONS,
    REGION_COUNTS,
    REGION_MEDIANS,
    REGIONAL_INPUTS,
    SEASON,
    RegionalFeatures,
)
from parcelcast.functions.numeric import sample_std
from parcelcast.ml.groups import GroupLookup, GroupSummary
from parcelcast.ml.pipeline import fit_stages
from parcelcast.operators.columns import union_by_name
from parcelcast.operators.groups import summarize_groups
from parcelcast.operators.statistics import approx_median
from parcelcast.schema import (
    CITY,
    LABEL,
    NEIGHBORHOOD,
    REGION_LEVELS,
    SALE_ID,
    SALE_TYPES,
    YEARS,
)
from parcelcast.session import cached
from parcelcast.sources.tables import Tables

REGION_KEY = ("region_level", "region_id")


def region_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parcel with its ZIP and city parcel counts and both columns' non-null totals."""
    region_cols = list(REGION_COUNTS.values())
    parcels = Tables(spark, data_dir).snapshot(2017, region_cols)
    estimators = [
        GroupSummary(group_col=region_col, summaries={name: (region_col, "count")})
        for name, region_col in REGION_COUNTS.items()
    ]
    zip_lookup, city_lookup = fit_stages(
        [(estimator, parcels) for estimator in estimators]
    )
    non_null_counts = {
        "zip_filled": zip_lookup.table.selectExpr(
            "coalesce(sum(zip_count), 0)"
        ).scalar(),
        "city_filled": city_lookup.table.selectExpr(
            "coalesce(sum(city_count), 0)"
        ).scalar(),
    }
    return (
        city_lookup.transform(zip_lookup.transform(parcels))
        .withColumns(non_null_counts)
        .drop(*region_cols)
    )


def neighborhood_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each neighbourhood's parcel count and exact median area, build year and location."""
    medians = {name: (column, "median") for name, column in REGION_MEDIANS.items()}
    summaries = {"n_parcels": (NEIGHBORHOOD, "count"), **medians}
    return summarize_groups(
        Tables(spark, data_dir).snapshot(2017), NEIGHBORHOOD, summaries
    )


def approx_region_medians(
    spark: SparkSession, data_dir: str, *, rank_error: float = 0.01
) -> DataFrame:
    """Approximate ``REGION_MEDIANS`` for every region using fixed-size quantile sketches."""
    median_exprs = [
        approx_median(F.col(column), rank_error).alias(name)
        for name, column in REGION_MEDIANS.items()
    ]
    parcels = _explode_region_levels(
        Tables(spark, data_dir).snapshot(2017), list(REGION_MEDIANS.values())
    )
    return parcels.groupBy(*REGION_KEY).agg(
        F.count("*").alias("n_parcels"), *median_exprs
    )


def region_label_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the label's standard deviation per year and region, excluding each year's holdout."""
    tables = Tables(spark, data_dir)

    def load_training_sales(year: int) -> DataFrame:
        train_df = tables.labelled_sales(year).filter(~is_late_holdout(year))
        enriched_df = tables.with_attributes(
            train_df, year, list(REGION_LEVELS.values())
        )
        return enriched_df.withColumn("source_year", F.lit(year))

    sales = _explode_region_levels(
        union_by_name(map(load_training_sales, YEARS)), ["source_year", LABEL]
    )
    return sales.groupBy("source_year", *REGION_KEY).agg(
        F.count("*").alias("n_sales"), sample_std(F.col(LABEL)).alias("label_std")
    )


def fit_group_summary(
    tables: Tables, group_col: str, value_cols: Sequence[str], aggregates: Sequence[str]
) -> GroupLookup:
    """Fit group aggregates on the 2016 sales and return a stage that can transform other tables."""
    estimator = GroupSummary.of(group_col, value_cols, aggregates)
    required_cols = list(dict.fromkeys([group_col, *value_cols]))
    attributes = [name for name in required_cols if name not in SALE_TYPES]
    sales = tables.with_attributes(tables.sales(2016), 2016, attributes)
    with cached(sales.select(required_cols)) as df:
        return estimator.fit(df)


def group_summary_stage(
    spark: SparkSession,
    data_dir: str,
    *,
    group: str = CITY,
    values: Sequence[str] = (LABEL, "taxamount"),
    aggregates: Sequence[str] = ("count", "mean", "median", "std"),
) -> DataFrame:
    """Join group aggregates of the 2016 sales onto the parcels in the 2017 snapshot."""
    tables = Tables(spark, data_dir)
    stage = fit_group_summary(tables, group, values, aggregates)
    return stage.transform(tables.snapshot(2017, [group]))


def regional_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regional features for the 2016 sales without leaking holdout labels."""
    tables = Tables(spark, data_dir)
    sales = tables.stored_with_attributes(tables.sales(2016), 2016, REGIONAL_INPUTS)
    features = (
        RegionalFeatures(cutoff=str(FIRST_HOLDOUT_CUTOFF)).fit(sales).transform(sales)
    )
    stat_cols = [*REGION_COUNTS, *REGION_MEDIANS, *LABEL_DEVIATIONS]
    return features.select(SALE_ID, *stat_cols, AMENITY, *SEASON)


def _explode_region_levels(df: DataFrame, columns: list[str]) -> DataFrame:
    """Unpivot the region columns into one row per region level, dropping null region IDs."""
    renamed_df = df.withColumnsRenamed(
        {column: level for level, column in REGION_LEVELS.items()}
    )
    return renamed_df.unpivot(columns, list(REGION_LEVELS), *REGION_KEY).dropna(
        subset="region_id"
    )
