"""Streaming upserts of one row per modelling run, from entries that may arrive out of order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parcelcast.session import cached
from parcelcast.sources.appends import AppendTable
from parcelcast.sources.run_log import RUN, last_assignment
from parcelcast.sources.tables import Tables
from parcelcast.storage import new_temp_path
from parcelcast.streaming.batches import start_foreach_batch

TRACKED_SETTINGS = ("model", "funcsused", "paramsused", "cvacc")
COUNTERS = ("n_entries", "last_seq")


def start_run_upserts(
    entries: DataFrame,
    folder: str,
    settings: Sequence[str] = TRACKED_SETTINGS,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert run summaries, writing a new row only for the runs each batch changed.

    Duplicates can arrive arbitrarily late, so entries are deduplicated against a stored table
    rather than in streaming state, which would grow without bound.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        entries_table = AppendTable(batch_df.sparkSession, f"{folder}/entries", RUN)
        runs_table = AppendTable(batch_df.sparkSession, f"{folder}/runs", RUN)
        tracked_value = F.when(F.col("setting").isin(*settings), F.col("setting_value"))
        with cached(
            batch_df.withColumn("setting_value", tracked_value).distinct()
        ) as batch_entries:
            entries_table.append_new(batch_entries, [RUN, "seq"], batch_id)
        updated_runs = _summarize_runs(entries_table.read_load(batch_id), settings)
        if runs_table.loads():
            existing_runs = runs_table.read_current(updated_runs)
            updated_runs = _merge_summaries(
                updated_runs.unionByName(existing_runs), settings
            )
        runs_table.append(updated_runs, batch_id)

    return start_foreach_batch(entries, write_batch, folder, interval=interval)


def current_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest stored row for each run."""
    runs = AppendTable(spark, f"{folder}/runs", RUN).read_current()
    settings = [name for name in runs.columns if name not in (RUN, *COUNTERS)]
    return runs.withColumns({name: F.col(name).setting_value for name in settings})


def stream_run_log_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Process all available run entries and return the latest row for each run."""
    folder = f"{output or new_temp_path(spark, 'stream')}/current_runs"
    entries = Tables(spark, data_dir).stream("run_entries", files_per_batch)
    start_run_upserts(entries, folder).awaitTermination()
    return current_runs(spark, folder)


def _summarize_runs(entries: DataFrame, settings: Sequence[str]) -> DataFrame:
    """Aggregate per run, keeping each setting's ``seq`` so stale entries cannot overwrite it."""
    return entries.groupBy(RUN).agg(
        F.count("*").alias("n_entries"),
        F.max("seq").alias("last_seq"),
        *(last_assignment(name).alias(name) for name in settings),
    )


def _merge_summaries(summaries: DataFrame, settings: Sequence[str]) -> DataFrame:
    latest_values = (F.max(name).alias(name) for name in ("last_seq", *settings))
    return summaries.groupBy(RUN).agg(
        F.sum("n_entries").alias("n_entries"), *latest_values
    )
