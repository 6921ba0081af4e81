"""Streaming scoring of sales with a pretrained model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parcelcast.functions.dates import month_index, sale_date
from parcelcast.functions.numeric import mean_absolute_error
from parcelcast.jobs.linear_models import fit_measure_model
from parcelcast.ml.stage import StageModel, load_stage
from parcelcast.operators.joins import lookup_join, prefilter_lookup_table
from parcelcast.schema import (
    CITY,
    LABEL,
    MEASURES,
    PARCEL_ID,
    PREDICTION,
    SALE_ID,
    SALE_TYPES,
)
from parcelcast.sources.appends import AppendTable
from parcelcast.sources.tables import Tables
from parcelcast.storage import Location, new_temp_path
from parcelcast.streaming.batches import start_foreach_batch


def scored_sales(spark: SparkSession, folder: str) -> AppendTable:
    """Return the table of scored sales, each with its city and prediction."""
    return AppendTable(spark, f"{folder}/scored_sales")


def start_scoring(
    sales: DataFrame,
    parcels: DataFrame,
    model: StageModel,
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Join each batch of sales to the static ``parcels`` table, score it and append the results."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_parcels = prefilter_lookup_table(parcels, batch_df, PARCEL_ID)
        scored_df = model.transform(
            lookup_join(batch_df, batch_parcels, PARCEL_ID, spread_by=SALE_ID)
        )
        table = scored_sales(batch_df.sparkSession, folder)
        table.append(scored_df.select(*SALE_TYPES, CITY, PREDICTION), batch_id)

    return start_foreach_batch(sales, write_batch, folder, interval=interval)


def error_by_city_and_month(scored_df: DataFrame) -> DataFrame:
    """Return the sale counts, mean prediction and MAE per city and month index."""
    return scored_df.groupBy(CITY, month_index(sale_date()).alias("month_index")).agg(
        F.count("*").alias("n_sales"),
        F.count(LABEL).alias("n_labelled"),
        F.avg(PREDICTION).alias("mean_prediction"),
        mean_absolute_error(F.col(LABEL), F.col(PREDICTION)).alias("mae"),
    )


def stream_score_transactions(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score all available 2017 sales and return the error per city and month.

    The first run fits and saves the model. Later runs reload it, so one model scores all sales.
    """
    tables = Tables(spark, data_dir)
    folder = Location(spark, output or new_temp_path(spark, "stream")) / "scoring"
    if (folder / "model").exists():
        model = load_stage(spark, (folder / "model").path)
    else:
        model = fit_measure_model(tables)
        with folder.publishing("model") as path:
            model.save(path)
    sales = tables.stream("transactions_2017", files_per_batch)
    parcels = tables.snapshot(2017, [*MEASURES, CITY])
    start_scoring(sales, parcels, model, folder.path).awaitTermination()
    return error_by_city_and_month(scored_sales(spark, folder.path).read())
