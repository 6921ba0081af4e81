from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from parcelcast.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    collect_row_counts,
    corpus,
    rows_from_texts,
    edge_case_rows,
    random_text,
    preserved_columns,
)
from tests.support import to_pandas, physical_plan


def collect_and_validate_shards(sharded, n_shards):
    rows = to_pandas(
        sharded.select("doc_id", "text", "size", "shard", "slot"), "shard", "slot"
    )
    assert list(rows["size"]) == [len((text or "").encode()) + 1 for text in rows.text]
    assert list(rows.slot) == list(rows.groupby("shard").cumcount())
    assert set(rows.shard) <= set(range(n_shards))
    return rows


def test_skewed_duplicate_texts_are_split_across_shards_to_meet_tolerance(spark):
    rng = random.Random(1)
    texts = [random_text(rng, rng.randrange(8)) for _ in range(8_000)] + [
        "the same short text"
    ] * 4_000
    rows = collect_and_validate_shards(
        assign_shards(corpus(spark, rows_from_texts(texts)), 5, tolerance=0.002), 5
    )
    target_size = rows["size"].sum() / 5
    boundaries = rows.groupby("shard")["size"].sum().cumsum()
    np.testing.assert_allclose(
        boundaries, target_size * np.arange(1, 6), atol=0.002 * target_size
    )


def test_zero_tolerance_boundaries_match_global_sort(spark):
    rng = random.Random(2)
    ids = sorted(
        {int(rng.choice([-1, 1]) * 2 ** rng.uniform(0, 62)) for _ in range(400)}
    )
    documents = corpus(
        spark, [(doc_id, random_text(rng, rng.randrange(90)), "a") for doc_id in ids]
    )
    rows = collect_and_validate_shards(
        assign_shards(documents, 3, F.col("doc_id"), tolerance=0), 3
    )
    cum_sizes = rows["size"].cumsum()
    expected_boundaries = [
        cum_sizes[(cum_sizes - cum_sizes.max() * shard / 3).abs().idxmin()]
        for shard in (1, 2, 3)
    ]
    assert list(rows.doc_id) == ids
    assert list(rows.groupby("shard")["size"].sum().cumsum()) == expected_boundaries


@pytest.mark.parametrize("by_id", [False, True])
def test_assigns_all_edge_case_rows_independently_of_partitioning(spark, by_id):
    documents = corpus(spark, edge_case_rows())
    sort_key = F.col("doc_id") if by_id else None
    sharded = assign_shards(documents, 8, sort_key)
    collect_and_validate_shards(sharded, 8)
    assert collect_row_counts(sharded, "doc_id", "text", "source") == Counter(
        edge_case_rows()
    )
    assert preserved_columns(sharded) == set(CONFLICTING_COLUMNS) - {
        "size",
        "shard",
        "slot",
    }
    repartitioned = assign_shards(documents.repartition(5, "text"), 8, sort_key)
    assert collect_row_counts(
        repartitioned, "doc_id", "shard", "slot"
    ) == collect_row_counts(sharded, "doc_id", "shard", "slot")


def test_handles_empty_input(spark):
    assert collect_and_validate_shards(assign_shards(corpus(spark, []), 8), 8).empty


def test_shuffles_once_without_python_udfs_and_writes_in_slot_order(
    spark, small, tmp_path
):
    sharded = assign_shards(spark.read.parquet(f"{small}/documents.parquet"), 2)
    plan = physical_plan(sharded)
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
    write_shards(sharded, str(tmp_path / "shards"))
    files = sorted(tmp_path.glob("shards/shard=1/*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert len(files) > 1 and slots == list(range(len(slots)))
