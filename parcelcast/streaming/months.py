"""Streaming updates of the monthly effects, including late-arriving sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from parcelcast.features.months import monthly_totals, with_effects
from parcelcast.operators.columns import union_by_name
from parcelcast.schema import YEARS
from parcelcast.session import cached
from parcelcast.sources.appends import AppendTable
from parcelcast.sources.tables import Tables
from parcelcast.storage import new_temp_path
from parcelcast.streaming.batches import start_foreach_batch


def start_month_effects(
    sales: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Write a full snapshot of the effects per batch, since every sale affects the overall mean.

    The streaming state holds one row per month.
    """

    def write_batch(totals: DataFrame, batch_id: int) -> None:
        effects_table = AppendTable(totals.sparkSession, f"{folder}/effects")
        with cached(totals):
            if not effects_table.append(with_effects(totals), batch_id):
                # Spark commits state as a batch is consumed, so consume replayed batches too.
                totals.count()

    return start_foreach_batch(
        monthly_totals(sales), write_batch, folder, mode="complete", interval=interval
    )


def read_latest_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly effects as of the latest batch."""
    effects_table = AppendTable(spark, f"{folder}/effects")
    return effects_table.read_load(effects_table.loads()[-1])


def stream_month_effects(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Process all available sales and return each month's mean, standard deviation and effect."""
    tables = Tables(spark, data_dir)
    folder = f"{output or new_temp_path(spark, 'stream')}/month_effects"
    sales = union_by_name(
        tables.stream(f"transactions_{year}", files_per_batch) for year in YEARS
    )
    start_month_effects(sales, folder).awaitTermination()
    return read_latest_effects(spark, folder)
