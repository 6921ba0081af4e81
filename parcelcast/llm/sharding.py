"""Size-balanced sharding using histogram sort (Kale and Krishnan, 1993).

Candidate key boundaries (probes) are evaluated by counting the exact bytes below them, then
refined until each splitter is within tolerance of its target. Rows are shuffled once, at the end.
"""

from __future__ import annotations

import bisect
import itertools
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelcast.functions.literals import array_literal
from parcelcast.llm.documents import identity_exprs, temp_column_name, text_or_empty
from parcelcast.llm.storing import scratch_tables
from parcelcast.operators.partitioning import range_index, shuffle_partitions

MIN_KEY = -(1 << 63)
ID_BITS = 24
# Each shard is sorted in separate partitions (pieces), so it does not have to fit in one task.
PIECE_BYTES = 256 << 20
MAX_PIECES = 50_000
PIECE_TOLERANCE = 0.25
PROBE_BITS = 12
MIN_PROBE_BITS = 2


class _KeyRange(NamedTuple):
    """A histogram bucket summarizing the rows between two adjacent probes."""

    least_key: int
    greatest_key: int
    size: int
    n_rows: int


def content_key() -> Column:
    """Return a pseudorandom sort key that keeps identical texts adjacent but splittable by id."""
    doc_id, text_hash = identity_exprs().values()
    id_bits = F.xxhash64(doc_id).bitwiseAND((1 << ID_BITS) - 1)
    return F.shiftleft(text_hash, ID_BITS).bitwiseOR(id_bits)


def assign_shards(
    documents: DataFrame,
    n_shards: int,
    key: Column | None = None,
    tolerance: float = 0.001,
) -> DataFrame:
    """Range-partition documents by an integer ``key`` into ``n_shards`` of roughly equal size.

    Adds ``size`` (UTF-8 byte length plus one, so 1 for empty or null text), ``shard``, and ``slot``
    (zero-based position within the shard). Existing columns with these names are overwritten and
    all others are preserved. The default key is :func:`content_key`. Null keys sort first, and
    ties are broken by id and text hash.

    Each boundary deviates from its ideal position by at most ``tolerance`` times the shard size.
    If a very long text or rows with the same key (such as duplicates) span that position, the
    boundary moves to their nearest end, which may leave a shard empty. Empty input returns no rows.
    """
    if not 1 <= n_shards <= MAX_PIECES or tolerance < 0:
        raise ValueError(
            f"sharding needs 1 to {MAX_PIECES} shards and a tolerance of 0 or more"
        )
    spark = documents.sparkSession
    key = F.coalesce(
        (content_key() if key is None else key).cast("long"), F.lit(MIN_KEY)
    )
    size = F.octet_length(text_or_empty()).cast("long") + 1
    with scratch_tables(spark, "shard-keys") as materialize:
        key_sizes = materialize(documents.select(key.alias("key"), size.alias("size")))
        buckets = _cells(key_sizes, F.lit(0).alias("cell"))
        total_size = sum(bucket.size for bucket in buckets)
        target_partitions = min(
            max(shuffle_partitions(spark), total_size // PIECE_BYTES), MAX_PIECES
        )
        partitions_per_shard = math.ceil(target_partitions / n_shards)
        partition_size = total_size / (n_shards * partitions_per_shard)
        tolerances = [
            tolerance * partitions_per_shard,
            *[PIECE_TOLERANCE] * (partitions_per_shard - 1),
        ]
        targets = [
            (i * partition_size, tolerances[i % partitions_per_shard] * partition_size)
            for i in range(1, n_shards * partitions_per_shard)
        ]
        splitters, rows_below = _find_splitters(key_sizes, buckets, targets)

    partition_col = temp_column_name("piece")
    sort_col = temp_column_name("order")
    # Boundaries with no rows below them have no splitter key, so they offset the partition ids.
    partition_offset = len(targets) - len(splitters)
    keyed = documents.withColumn(
        sort_col, F.struct(key.alias("key"), *identity_exprs().values())
    )
    with_partition_ids = keyed.withColumns(
        {
            "size": size,
            partition_col: partition_offset
            + range_index(F.col(sort_col)["key"], splitters),
        }
    )
    row_offsets = [0, *rows_below]
    slot_offsets = (
        offset - row_offsets[i - i % partitions_per_shard]
        for i, offset in enumerate(row_offsets)
    )
    row_index = (
        F.row_number().over(Window.partitionBy(partition_col).orderBy(sort_col)) - 1
    )
    shard_columns = {
        "shard": F.floor(F.col(partition_col) / partitions_per_shard).cast("int"),
        "slot": array_literal(slot_offsets)[F.col(partition_col)] + row_index,
    }
    return (
        with_partition_ids.repartitionById(len(targets) + 1, partition_col)
        .withColumns(shard_columns)
        .drop(partition_col, sort_col)
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write :func:`assign_shards` output as Parquet, partitioned by shard and sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _find_splitters(
    key_sizes: DataFrame,
    buckets: list[_KeyRange],
    targets: Sequence[tuple[float, float]],
) -> tuple[list[int], list[int]]:
    """Return the last key and the row count below each (byte offset, max error) target."""
    while True:
        bytes_below = [0, *itertools.accumulate(bucket.size for bucket in buckets)]
        selected_edges, buckets_to_refine = [], set()
        for target, max_error in targets:
            bucket_index = bisect.bisect_right(bytes_below, target) - 1
            edges = range(bucket_index, min(bucket_index + 2, len(bytes_below)))
            error, edge = min((abs(bytes_below[edge] - target), edge) for edge in edges)
            selected_edges.append(edge)
            if (
                error > max_error
                and buckets[bucket_index].least_key < buckets[bucket_index].greatest_key
            ):
                buckets_to_refine.add(buckets[bucket_index])
        if not buckets_to_refine:
            rows_below = [0, *itertools.accumulate(bucket.n_rows for bucket in buckets)]
            splitters = [
                buckets[edge - 1].greatest_key for edge in selected_edges if edge
            ]
            return splitters, [rows_below[edge] for edge in selected_edges]
        buckets = sorted(
            [
                *(set(buckets) - buckets_to_refine),
                *_refine_key_ranges(key_sizes, sorted(buckets_to_refine)),
            ]
        )


def _refine_key_ranges(
    key_sizes: DataFrame, buckets: Sequence[_KeyRange]
) -> list[_KeyRange]:
    """Split buckets at evenly spaced probes: a few thousand in total, but at least a few each."""
    probe_bits = max(PROBE_BITS - len(buckets).bit_length(), MIN_PROBE_BITS)
    widths = (bucket.greatest_key - bucket.least_key for bucket in buckets)
    shifts = array_literal(max(width.bit_length() - probe_bits, 0) for width in widths)
    min_keys = array_literal(bucket.least_key for bucket in buckets)
    rows_in_range = (
        key_sizes.withColumn(
            "cell",
            range_index(F.col("key"), [bucket.greatest_key for bucket in buckets]),
        )
        .filter(F.col("key") >= F.get(min_keys, "cell"))
        .withColumn("shift", F.get(shifts, "cell").cast("int"))
    )
    return _cells(rows_in_range, F.col("cell"), F.expr("shiftright(key, shift)"))


def _cells(key_sizes: DataFrame, *group_cols: Column) -> list[_KeyRange]:
    histogram = key_sizes.groupBy(*group_cols).agg(
        F.min("key"), F.max("key"), F.sum("size"), F.count("*")
    )
    return [_KeyRange(*row[len(group_cols) :]) for row in histogram.collect()]
