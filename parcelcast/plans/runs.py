"""Update and query the log of modelling runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelcast.operators.ordering import forward_backward_fill
from parcelcast.schema import RUN_LOG_TYPES
from parcelcast.sources.run_log import RUN, RunLog, last_assignment, rendered_fields
from parcelcast.sources.tables import Tables
from parcelcast.storage import new_temp_path

# Settings in the original log schema, in column order, followed by those added by newer runs.
LOGGED_SETTINGS = tuple(name for name in RUN_LOG_TYPES if name != RUN)
NEWER_SETTINGS = ("trainrows", "note")
SETTINGS = (*LOGGED_SETTINGS, *NEWER_SETTINGS)
TRACKED_SETTINGS = ("model", "funcsused", "cvacc")


def run_record_pivot(
    spark: SparkSession, data_dir: str, *, settings: Sequence[str] = SETTINGS
) -> DataFrame:
    """Pivot to one row per run with each setting's latest value and the distinct setting count."""
    assignments = {name: last_assignment(name) for name in settings}
    # Only unlisted settings need a distinct count, so each run shuffles one row instead of twenty.
    n_unlisted = F.count_distinct(
        F.when(~F.col("setting").isin(*settings), F.col("setting"))
    )
    n_settings = sum(
        (entry.isNotNull().cast("int") for entry in assignments.values()), n_unlisted
    )
    value_cols = [
        entry.setting_value.alias(name) for name, entry in assignments.items()
    ]
    entries = Tables(spark, data_dir).read("run_entries")
    return entries.groupBy(RUN).agg(*value_cols, n_settings.alias("n_settings"))


def run_log_append(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Append new runs to the stored log, export it as CSV, and return the updated log."""
    tables = Tables(spark, data_dir)
    output = output or new_temp_path(spark, "run-log")
    log = RunLog(spark, f"{output}/run_log")
    log.start_from(tables.read("run_log"))
    log.append_entries(tables.read("run_entries"), SETTINGS)
    log.export(output)
    log_df = log.read()
    missing_cols = {
        name: F.lit(None).cast("string")
        for name in SETTINGS
        if name not in log_df.columns
    }
    return log_df.withColumns(missing_cols).select(RUN, *SETTINGS, "is_new")


def run_record_render(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each completed run's lists, parameters, timings and score as run log fields."""
    fields = [value.alias(name) for name, value in rendered_fields().items()]
    return Tables(spark, data_dir).read("run_records").select(RUN, *fields).distinct()


def run_entries_fill(
    spark: SparkSession, data_dir: str, *, settings: Sequence[str] = TRACKED_SETTINGS
) -> DataFrame:
    """Forward-fill and backward-fill each setting per run, and coalesce the two in that order."""
    value_cols = {
        name: F.when(F.col("setting") == name, F.col("setting_value"))
        for name in settings
    }
    entries = Tables(spark, data_dir).read("run_entries").withColumns(value_cols)
    columns = []
    for name in settings:
        fill_cols = [f"{name}_forward", f"{name}_backward"]
        columns += [*fill_cols, F.coalesce(*fill_cols).alias(f"{name}_filled")]
    return forward_backward_fill(entries, RUN, "seq", settings).select(
        RUN, "seq", *columns
    )


def best_logged_runs(spark: SparkSession, data_dir: str, *, top: int = 5) -> DataFrame:
    """Return each model's runs with the lowest validation error, breaking ties by earliest run."""
    scored_runs = (
        Tables(spark, data_dir).read("run_log").filter(F.col("cvacc").isNotNull())
    )
    # Spark pushes the rank limit into each task before the shuffle, so a model with
    # most of the runs does not skew the shuffle.
    rank = F.row_number().over(Window.partitionBy("model").orderBy("cvacc", RUN))
    top_runs = scored_runs.withColumn("place", rank).filter(F.col("place") <= top)
    run_counts = scored_runs.groupBy(F.col("model").alias("counted")).agg(
        F.count("*").alias("n_runs")
    )
    return top_runs.join(
        run_counts, F.col("model").eqNullSafe(F.col("counted"))
    ).select(RUN, "model", "place", "paramsused", "cvacc", "n_runs")
