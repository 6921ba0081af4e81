"""Data quality checks for job inputs and for forecasts before submission."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelcast.operators.columns import union_by_name
from parcelcast.operators.compare import (
    compare_tables,
    compare_with_template,
    describe_table,
)
from parcelcast.schema import LINEAR_SCORES, PARCEL_ID
from parcelcast.sources.tables import Tables

JOB_INPUTS = (
    "transactions_2016",
    "transactions_2017",
    "properties_2016",
    "properties_2017",
    "scoring_template",
)


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, column count and first keys of each input table."""
    tables = Tables(spark, data_dir)
    return union_by_name(describe_table(tables.read(name), name) for name in JOB_INPUTS)


def check_output_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the stored linear forecast against the template for shape, parcel IDs and nulls."""
    tables = Tables(spark, data_dir)
    forecast = tables.read("prior_scores").select(PARCEL_ID, *LINEAR_SCORES.values())
    return compare_with_template(forecast, tables.read("scoring_template"))


def check_snapshots_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the parcels whose value changed between the two snapshots, per attribute."""
    tables = Tables(spark, data_dir)
    differences = compare_tables(
        tables.snapshot(2016), tables.snapshot(2017), PARCEL_ID
    )
    return differences.withColumnsRenamed(
        {"n_only_left": "n_only_2016", "n_only_right": "n_only_2017"}
    )
