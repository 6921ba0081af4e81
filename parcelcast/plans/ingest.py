"""CSV ingestion and schema inference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelcast.operators.columns import union_by_name
from parcelcast.schema import DELIVERED_SALE_TYPES, PARCEL_ID, SNAPSHOT_TYPES
from parcelcast.sources.deliveries import LINE_KEY, OK, DeliveryStore, infer_types
from parcelcast.sources.tables import Tables
from parcelcast.storage import new_temp_path


def ingest_transactions_csv(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Ingest the sales CSV files and return each stored line with its validation status."""
    store_path = f"{output or new_temp_path(spark, 'ingest')}/delivered_sales"
    store = DeliveryStore(spark, store_path, DELIVERED_SALE_TYPES)
    store.load_files(Tables(spark, data_dir).read("transaction_lines"))
    lines = union_by_name(
        [store.accepted().withColumn("status", F.lit(OK)), store.rejected()]
    )
    return lines.select(*LINE_KEY, "status", *DELIVERED_SALE_TYPES)


def ingest_properties_csv(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Ingest the property CSV files and return the rows that pass validation."""
    store_path = f"{output or new_temp_path(spark, 'ingest')}/delivered_parcels"
    store = DeliveryStore(spark, store_path, SNAPSHOT_TYPES, required=(PARCEL_ID,))
    store.load_files(Tables(spark, data_dir).read("property_lines"))
    return store.accepted()


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each property CSV file to reveal schema drift between files."""
    return infer_types(Tables(spark, data_dir).read("property_lines"))
