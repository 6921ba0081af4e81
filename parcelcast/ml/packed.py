"""Labelled rows for tree training, binned once and stored in blocks at about one byte per value."""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelcast.ml.trees.histograms import Histograms, added
from parcelcast.ml.trees.nodes import Edges, binned
from parcelcast.ml.trees.residuals import Block, copy_with, merged
from parcelcast.workers import settle_worker

# A pass over the blocks uses one task per core, unless a task would read more values than this.
MAX_TASK_VALUES = 100_000_000
# Above this many tasks, histograms are partially aggregated on the executors first.
DIRECT_SUM_TASKS = 16


@dataclass(frozen=True)
class PackedRows:
    """Materialized blocks with labels centred on ``mean``, plus training set metadata."""

    blocks: DataFrame
    partitions: int
    edges: Edges
    n_train: int
    n_valid: int
    mean: float
    unit: float


def pack_blocks(df: DataFrame, edges: Edges) -> DataFrame:
    """Pack each partition into at most one training block and one validation block.

    The input columns must be ``label``, ``validates`` and then the feature values.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        settle_worker()
        chunks = []
        for batch in batches:
            non_feature_arrays = [
                column.to_numpy(zero_copy_only=False) for column in batch.columns[:3]
            ]
            chunks.append(
                [*map(np.copy, non_feature_arrays), binned(batch.columns[3:], edges)]
            )
        if not chunks:
            return
        partition_ids, labels, validation_mask, bins = map(np.hstack, zip(*chunks))
        for is_validation in np.unique(validation_mask).tolist():
            row_indices = np.flatnonzero(validation_mask == is_validation)
            block = Block(
                validates=is_validation,
                bins=bins.take(row_indices, axis=1),
                labels=labels[row_indices],
                runs=[(int(partition_ids[0]), len(row_indices))],
                errors=[],
            )
            yield pa.record_batch(
                {"number": partition_ids[:1], "block": [pickle.dumps(block)]}
            )

    return df.select(F.spark_partition_id(), "*").mapInArrow(
        pack_partition, "number int, block binary"
    )


def distribute_blocks(datasets: Sequence[PackedRows]) -> RDD[Block]:
    """Assign partitions to tasks round-robin. A block's ``fit`` is the index of its dataset."""
    indexed_dfs, total_partitions = [], 0
    for fit_idx, dataset in enumerate(datasets):
        indexed_dfs.append(
            dataset.blocks.selectExpr(
                f"{fit_idx} AS fit", f"number + {total_partitions} AS n", "block"
            )
        )
        total_partitions += dataset.partitions
    blocks_df = reduce(DataFrame.unionByName, indexed_dfs)
    n_cores = blocks_df.sparkSession.sparkContext.defaultParallelism
    n_values = sum(
        (dataset.n_train + dataset.n_valid) * len(dataset.edges) for dataset in datasets
    )
    n_tasks = min(
        total_partitions, n_cores * math.ceil(n_values / n_cores / MAX_TASK_VALUES)
    )
    partition_key = F.col("fit" if total_partitions == len(datasets) else "n")
    partitioned_rdd = blocks_df.repartitionById(n_tasks, partition_key % n_tasks).rdd
    blocks_rdd = partitioned_rdd.map(
        lambda row: copy_with(pickle.loads(row.block), fit=row.fit)
    )
    return blocks_rdd.mapPartitions(merged)


def summed(histograms: RDD[Histograms]) -> Histograms:
    """Sum the histograms from all tasks."""
    if histograms.getNumPartitions() <= DIRECT_SUM_TASKS:
        return histograms.reduce(added)
    return histograms.treeReduce(added)
