"""SparkSession setup, and helpers for caching and running concurrent Spark jobs."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

# Performance settings only: results do not depend on them.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
ADAPTIVE_CACHING = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
CONCURRENT_JOBS = 8

_cache_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings; ``settings`` take precedence.

    In local mode, shuffle partitions default to one per core unless set explicitly.
    """
    builder = SparkSession.builder.appName("parcelcast")
    if master:
        builder = builder.master(master)
    spark = builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
    sc = spark.sparkContext
    if (
        sc.master.startswith("local")
        and spark.conf.get(SHUFFLE_PARTITIONS, None) is None
    ):
        spark.conf.set(SHUFFLE_PARTITIONS, sc.defaultParallelism)
    return spark


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Call ``action`` on each item in a thread pool so that the Spark jobs run concurrently.

    The threads inherit the caller's job group, so cancelling it cancels their jobs too.
    """
    items = list(items)
    if len(items) <= 1:
        return [action(item) for item in items]
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the block and unpersist it on exit, unless it was already cached."""
    storage_level = rows.storageLevel
    if storage_level.useMemory or storage_level.useDisk:
        yield rows
        return
    _persist_with_aqe(rows)
    try:
        yield rows
    finally:
        rows.unpersist()


def create_lookup_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a lookup DataFrame of fitted values, using Arrow to avoid starting a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def _persist_with_aqe(rows: DataFrame) -> None:
    """Persist ``rows`` with adaptive partitioning enabled, unless configured otherwise.

    By default Spark neither coalesces small partitions nor splits skewed ones in a cached plan.
    """
    conf = rows.sparkSession.conf
    with _cache_lock, ExitStack() as stack:
        if conf.get(ADAPTIVE_CACHING, None) is None:
            conf.set(ADAPTIVE_CACHING, "true")
            stack.callback(conf.unset, ADAPTIVE_CACHING)
        rows.persist()
