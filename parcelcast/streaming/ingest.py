"""Streaming, line-by-line ingestion of delivered sales files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parcelcast.operators.columns import union_by_name
from parcelcast.schema import DATE, DELIVERED_SALE_TYPES, LABEL
from parcelcast.sources.deliveries import DeliveryStore
from parcelcast.sources.tables import Tables
from parcelcast.storage import new_temp_path
from parcelcast.streaming.batches import start_foreach_batch


def start_ingest(
    lines: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Append accepted sales to a typed table and rejected lines to a quarantine table.

    Lines are deduplicated against the stored tables, so the query itself is stateless.
    """

    def write_batch(batch_df: DataFrame, _: int) -> None:
        DeliveryStore(batch_df.sparkSession, folder, DELIVERED_SALE_TYPES).load_lines(
            batch_df
        )

    return start_foreach_batch(lines, write_batch, folder, interval=interval)


def summarize_ingested_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the accepted and rejected line counts, sale date range and mean label per file."""
    store = DeliveryStore(spark, folder, DELIVERED_SALE_TYPES)
    return (
        union_by_name([store.accepted(), store.rejected()])
        .groupBy("file_name")
        .agg(
            F.count_if(F.isnull("status")).alias("n_ok"),
            F.count("status").alias("n_rejected"),
            F.min(DATE).alias("first_date"),
            F.max(DATE).alias("last_date"),
            F.avg(LABEL).alias("mean_logerror"),
        )
    )


def stream_ingest_transactions(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest all available sales lines and return a summary per file."""
    folder = f"{output or new_temp_path(spark, 'stream')}/streamed_sales"
    lines = Tables(spark, data_dir).stream("transaction_lines", files_per_batch)
    start_ingest(lines, folder).awaitTermination()
    return summarize_ingested_files(spark, folder)
