"""Helpers for Hadoop file system paths and shared storage of intermediate tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


@dataclass(frozen=True)
class Location:
    """A path resolved using the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def is_file(self) -> bool:
        file_system, path = self._resolve()
        return file_system.getFileStatus(path).isFile()

    def names(self) -> list[str]:
        """Return the sorted names of this folder's direct children, or ``[]`` if it is missing."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    @contextmanager
    def publishing(self, name: str) -> Iterator[str]:
        """Yield a hidden staging path and rename it to ``name`` if the block succeeds.

        Readers never see partial output, and existing output is never overwritten.
        """
        staging = self / f"_staging-{uuid.uuid4().hex}"
        target = self / name
        try:
            yield staging.path
            if target.exists():
                raise FileExistsError(target.path)
            file_system, source = staging._resolve()
            if not file_system.rename(source, target._resolve()[1]):
                raise OSError(f"could not move {staging.path} to {target.path}")
        finally:
            _delete_temp_folder(staging)

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the folder shared by all executors."""
    return f"{_get_shared_folder(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def create_session_folder(spark: SparkSession, purpose: str) -> Location:
    """Create a temporary folder in shared storage that is deleted when the application exits."""
    folder = Location(spark, new_temp_path(spark, purpose))
    file_system, path = folder._resolve()
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[Location]:
    """Yield a temporary location in shared storage and delete it when the block exits."""
    folder = Location(spark, new_temp_path(spark, purpose))
    try:
        yield folder
    finally:
        _delete_temp_folder(folder)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to shared storage as Parquet and read them back.

    This truncates the lineage, tolerates executor loss and gives the planner size
    statistics. The files are deleted when the application exits.
    """
    folder = create_session_folder(rows.sparkSession, purpose) / "rows"
    rows.write.parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def checkpointed(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield ``rows`` with truncated lineage, preserving partitioning and row order.

    The data is cached on the executors and checkpointed to shared storage to recover from executor
    loss. The cache and checkpoint are both released on exit, so this is safe to use in a loop.
    """
    spark = rows.sparkSession
    _ensure_checkpoint_dir(spark)
    checkpointed_df = rows.checkpoint(eager=False)
    # Only the underlying RDD exposes the checkpoint path.
    rdd = checkpointed_df._jdf.queryExecution().analyzed().rdd()
    try:
        rdd.persist(
            spark._jvm.org.apache.spark.storage.StorageLevel.MEMORY_AND_DISK()
        ).count()
        yield checkpointed_df
    finally:
        rdd.unpersist(False)
        if rdd.isCheckpointed():
            _delete_temp_folder(Location(spark, rdd.getCheckpointFile().get()))


@contextmanager
def kept(spark: SparkSession, blocks: RDD, checkpoint: bool = False) -> Iterator[RDD]:
    """Lazily persist and optionally checkpoint an RDD, releasing its storage on exit."""
    blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    if checkpoint:
        _ensure_checkpoint_dir(spark)
        blocks.checkpoint()
    try:
        yield blocks
    finally:
        blocks.unpersist()
        if checkpoint and blocks.isCheckpointed():
            _delete_temp_folder(Location(spark, blocks.getCheckpointFile()))


def _ensure_checkpoint_dir(spark: SparkSession) -> None:
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(_get_shared_folder(spark))


def _delete_temp_folder(temp_folder: Location) -> None:
    """Recursively delete a folder. Use only for randomly named folders this module created."""
    file_system, path = temp_folder._resolve()
    file_system.delete(path, True)


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="parcelcast-"))
    return sc.getCheckpointDir()
