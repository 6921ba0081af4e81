"""Materialize DataFrames in shared storage to truncate lineage and survive executor loss."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from parcelcast.storage import Location, scratch_folder, create_session_folder

Store = Callable[[DataFrame], DataFrame]

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Rows can be large, so keep row groups small and check their size often.
LONG_ROW_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 100,
}
FAST_COMPRESSION = {"compression": "zstd", "parquet.compression.codec.zstd.level": 1}


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` as a temporary table that is kept until the application ends."""
    return _materialize(df, create_session_folder(df.sparkSession, purpose) / "rows")


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """Yield a function that materializes DataFrames as tables that are deleted on context exit."""
    table_ids = itertools.count()
    with scratch_folder(spark, purpose) as folder:
        yield lambda df: _materialize(df, folder / f"table-{next(table_ids)}")


def _materialize(df: DataFrame, target: Location) -> DataFrame:
    """Write ``df`` to Parquet and read it back.

    Its shuffle files are not needed after the write, so by default they are cleaned up immediately.
    """
    spark = df.sparkSession
    with ExitStack() as stack:
        if spark.conf.get(SHUFFLE_CLEANUP, None) is None:
            spark.conf.set(SHUFFLE_CLEANUP, "true")
            stack.callback(spark.conf.unset, SHUFFLE_CLEANUP)
        df.write.options(**LONG_ROW_OPTIONS, **FAST_COMPRESSION).parquet(target.path)
    return spark.read.schema(df.schema).parquet(target.path)
