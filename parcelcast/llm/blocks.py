"""Partition documents into size-bounded blocks and compute corpus-wide key counts.

Attaching shingle frequencies to each document normally takes an aggregation and a join over one row
per shingle. Instead, each block sends each bucket one packed row of its distinct keys and receives
one packed row of totals. This costs about four bytes per key, and a hot key costs one entry per
block. The numbers of blocks and buckets both scale with the corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import Protocol, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from parcelcast.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    run_offsets,
    stable_argsort,
    segment_sums,
)
from parcelcast.llm.documents import IDENTITY_COLUMNS, select_identity_and_text
from parcelcast.llm.storing import stored

BLOCK_BYTES = 3 << 20
ROW_OVERHEAD_BYTES = 32
BLOCKS_PER_BUCKET = 2
SLOT_BITS = np.uint64(32)
MAX_COUNT = np.iinfo(np.uint32).max


class KeyedItems(Protocol):
    """Items extracted from a block, with one unsigned 64-bit hash key per item."""

    keys: np.ndarray


Found = TypeVar("Found", bound=KeyedItems)


class BlockProcessor:
    """Applies functions to deterministic blocks of about ``block_bytes`` of documents each.

    A block is an Arrow table of ``block``, ``doc_id``, ``text_hash`` and ``text``, sorted by text,
    so byte offsets into it are stable across passes and task retries.
    """

    def __init__(self, documents: DataFrame, block_bytes: int = BLOCK_BYTES) -> None:
        self._rows = select_identity_and_text(documents)
        self._dealt_by = IDENTITY_COLUMNS
        row_bytes = F.octet_length("text") + ROW_OVERHEAD_BYTES
        total_bytes, max_duplicate_bytes = (
            self._rows.groupBy(*IDENTITY_COLUMNS)
            .agg(F.sum(row_bytes).alias("size"), F.max(row_bytes).alias("one"))
            .agg(F.sum("size"), F.max(F.col("size") - F.col("one")))
            .first()
        )
        if (max_duplicate_bytes or 0) > block_bytes:
            # Distributing this many duplicate rows deterministically requires a persisted row id.
            with_row_ids = self._rows.withColumn("row", F.monotonically_increasing_id())
            self._rows = stored(with_row_ids, "numbered-documents")
            self._dealt_by = ("row",)
        parallelism = documents.sparkSession.sparkContext.defaultParallelism
        self._count = max(parallelism, math.ceil((total_bytes or 0) / block_bytes))

    def map_with(
        self, df: DataFrame, func: Callable[[pa.Table, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Cogroup the blocks with ``df`` on column ``block`` and apply ``func`` to each pair."""
        cogrouped = self._grouped().cogroup(df.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda block, rows: func(block.sort_by("text"), rows), schema
        )

    def map_with_counts(
        self,
        extract_items: Callable[[pa.Table], Found],
        func: Callable[[pa.Table, Found, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Call ``func`` with each block, its extracted items and their corpus-wide key counts.

        A key has the same count in every block. Counts are never underestimated, and are
        overestimated only for the few keys in ten thousand that collide on a bucket's 32-bit slot.
        """
        n_buckets = math.ceil(self._count / BLOCKS_PER_BUCKET)

        def compute_slots(items: Found) -> np.ndarray:
            return items.keys % (np.uint64(n_buckets) << SLOT_BITS)

        def count_block_keys(block: pa.Table) -> pa.Table:
            slots, counts = np.unique(
                compute_slots(extract_items(block.sort_by("text"))), return_counts=True
            )
            offsets = run_offsets(slots >> SLOT_BITS)
            columns = {
                "block": pa.repeat(block["block"][0], len(offsets) - 1),
                "bucket": (slots[offsets[:-1]] >> SLOT_BITS).astype(np.int32),
                "slots": to_binary_array(slots.astype(np.uint32), offsets),
                "counts": to_binary_array(counts.astype(np.uint32), offsets),
            }
            return pa.table(columns)

        def apply_with_counts(block: pa.Table, bucket_counts: pa.Table) -> pa.Table:
            items = extract_items(block)
            totals = flatten_bytes(bucket_counts.sort_by("bucket")["counts"])[0].view(
                np.uint32
            )
            slot_indices = np.unique_inverse(compute_slots(items)).inverse_indices
            return func(block, items, totals.take(slot_indices))

        counts_schema = "block int, bucket int, counts binary"
        local_counts = self._grouped().applyInArrow(
            count_block_keys, f"{counts_schema}, slots binary"
        )
        global_counts = local_counts.groupBy("bucket").applyInArrow(
            _sum_bucket_counts, counts_schema
        )
        return self.map_with(global_counts, apply_with_counts, schema)

    def _grouped(self) -> GroupedData:
        """Group rows by block. Fresh aliases let a plan use the blocks twice with one shuffle."""
        block_id = F.pmod(F.xxhash64(*self._dealt_by), F.lit(self._count)).cast("int")
        columns = (F.col(name).alias(name) for name in (*IDENTITY_COLUMNS, "text"))
        return self._rows.select(block_id.alias("block"), *columns).groupBy("block")


def _sum_bucket_counts(asked: pa.Table) -> pa.Table:
    """Replace each block's local counts with the bucket's per-slot totals."""
    slot_bytes, offsets = flatten_bytes(asked["slots"])
    slots = slot_bytes.view(np.uint32)
    counts = flatten_bytes(asked["counts"])[0].view(np.uint32)
    order = stable_argsort(slots)
    runs = run_offsets(slots.take(order))
    totals = np.empty_like(counts)
    totals[order] = (
        segment_sums(counts.take(order), runs).clip(max=MAX_COUNT).repeat(np.diff(runs))
    )
    packed_totals = to_binary_array(totals, offsets // totals.itemsize)
    return asked.select(["block", "bucket"]).append_column("counts", packed_totals)
