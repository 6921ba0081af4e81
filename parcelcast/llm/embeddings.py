"""Cluster near-duplicate embeddings using binary codes, verified by exact cosine similarity.

Identical vectors are deduplicated first. The Hamming tables shuffle only the short codes, and only
entries with a nearby code are joined back to their vector. Oversized buckets are split into tiles
of bounded size. Each tile emits link counts and a spanning forest rather than the full edge list.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelcast.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    rebatch_by_key,
)
from parcelcast.llm.binary_codes import (
    CODE_WORDS,
    HammingIndex,
    fit_index,
    normalize_vectors,
)
from parcelcast.llm.components import (
    find_local_roots,
    find_connected_components,
    with_root,
)
from parcelcast.llm.storing import Store, scratch_tables, stored
from parcelcast.operators.joins import lookup_join

VECTORS_PER_BUCKET = 32
MIN_KEY_BITS = 8
ENTRY_SCHEMA = "node long, code binary, table int, tile long, side int"


def embedding_classes(
    embeddings: DataFrame,
    threshold: float = 0.95,
    *,
    recall: float = 0.99,
    sample_size: int = 5_000,
    tile_size: int = 512,
    seed: int = 42,
) -> DataFrame:
    """Link (``vec_id``, ``embedding``) rows whose cosine similarity is at least ``threshold``.

    Similarities use double precision, and no pair below the threshold is linked. The codes are
    learned from at most ``sample_size`` vectors. All vectors are indexed, in enough tables to find
    about ``recall`` of the pairs at the threshold, with higher recall for more similar pairs.
    ``tile_size`` bounds memory usage and does not affect the result.

    Returns one row per input row: ``vec_id``, ``n_links`` (links to other rows), ``component_id``
    (the minimum id in its connected component), and ``kept`` (whether that id is its own).
    Duplicate rows are linked to each other. A null id is linked normally but never used as the
    minimum id. Vectors that are null, empty, all zero, or contain a null or non-finite value are
    never linked, nor are vectors of different dimensions. Empty input returns no rows, and other
    input columns are dropped.
    """
    if not 0 < threshold <= 1 or not 0 < recall <= 1 or min(sample_size, tile_size) < 1:
        raise ValueError(
            "threshold and recall must be above 0 and up to 1, and sizes positive"
        )
    vector = F.col("embedding")
    rows = embeddings.select(
        F.col("vec_id").cast("long"), _vector_digest(vector).alias("digest"), vector
    )
    with scratch_tables(embeddings.sparkSession, "embedding-links") as store:
        nodes = store(
            rows.dropna(subset="digest")
            .groupBy("digest", "embedding")
            .agg(F.count("*").alias("copies"), F.min("vec_id").alias("least_id"))
            .withColumn("node", F.monotonically_increasing_id())
        )
        index = _fit_index_on_sample(nodes, threshold, recall, sample_size, seed)
        entries = _filter_candidate_entries(
            _build_table_entries(nodes, index, tile_size, store), index
        )
        with_vectors = entries.join(nodes.select("node", "copies", "embedding"), "node")
        links = store(_rerank(with_vectors, index, threshold))

        components = find_connected_components(links, store)
        node_roots = store(
            with_root(nodes.select("node", "digest", "copies", "least_id"), components)
        )
        component_ids = node_roots.groupBy("root").agg(
            F.min("least_id").alias("component_id")
        )
        degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        node_stats = lookup_join(node_roots, component_ids, "root").join(
            degrees, "node", "left"
        )
        n_links = F.coalesce("n_links", F.lit(0)) + F.coalesce(
            F.col("copies") - 1, F.lit(0)
        )
        component_id = F.coalesce("component_id", "vec_id")
        classes = lookup_join(rows.drop("embedding"), node_stats, "digest").select(
            "vec_id",
            n_links.alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
        )
        return stored(classes, "embedding-classes")


def _vector_digest(vector: Column) -> Column:
    """Return a 128-bit hash of each valid vector, or null for an invalid one."""
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = is_finite & F.exists(vector, lambda value: value != 0)
    return F.when(
        is_valid, F.concat_ws("/", F.xxhash64(vector), F.xxhash64(F.lit(1), vector))
    )


def _to_unit_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = pc.list_flatten(vectors).to_numpy().astype(np.float64)
    return normalize_vectors(values.reshape(len(vectors), -1))


def _fit_index_on_sample(
    nodes: DataFrame, threshold: float, recall: float, sample_size: int, seed: int
) -> HammingIndex:
    """Fit the index on a sample, growing keys with the vector count to keep bucket sizes stable."""
    n_vectors, modal_dim = nodes.agg(
        F.count("*"), F.mode(F.size("embedding"), True)
    ).first()
    if n_vectors == 0:
        return fit_index(np.ones((1, 1)), 0, threshold, recall, seed)
    modal_dim_nodes = nodes.filter(F.size("embedding") == modal_dim)
    sample = (
        modal_dim_nodes.orderBy("digest")
        .limit(sample_size)
        .select("embedding")
        .toArrow()
    )
    key_bits = max(MIN_KEY_BITS, round(math.log2(n_vectors / VECTORS_PER_BUCKET)))
    return fit_index(
        _to_unit_matrix(sample["embedding"]), key_bits, threshold, recall, seed
    )


def _build_table_entries(
    nodes: DataFrame, index: HammingIndex, tile_size: int, store: Store
) -> DataFrame:
    """Build one row per vector, table and tile. ``side`` is -1 or 1 in two-chunk tiles, else 0."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch["embedding"].value_lengths().to_numpy()
            for dim in np.unique(dims).tolist():
                group = batch.filter(dims == dim)
                codes = index.codes(_to_unit_matrix(group["embedding"]))
                offsets = np.arange(len(group) + 1)
                buckets = to_list_array(
                    index.buckets(codes, dim).ravel(), offsets * len(index.masks)
                )
                packed_codes = to_binary_array(codes.ravel(), offsets * CODE_WORDS)
                yield pa.record_batch(
                    {"node": group["node"], "code": packed_codes, "buckets": buckets}
                )

    schema = "node long, code binary, buckets array<long>"
    encoded = store(nodes.select("node", "embedding").mapInArrow(encode, schema))
    entries = encoded.select(
        "node", "code", F.posexplode("buckets").alias("table", "bucket")
    )
    n_chunks = F.ceil(F.count("*") / tile_size).alias("n_chunks")
    oversized_buckets = store(
        entries.groupBy("bucket").agg(n_chunks).filter(F.col("n_chunks") > 1)
    )
    chunk = F.pmod(F.xxhash64("node"), "n_chunks")
    other_chunk = F.col("other")
    return (
        lookup_join(entries, oversized_buckets, "bucket")
        .fillna({"n_chunks": 1})
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_chunks") - 1)))
        .select(
            "node",
            "code",
            "table",
            F.xxhash64(
                "bucket", F.least(chunk, other_chunk), F.greatest(chunk, other_chunk)
            ).alias("tile"),
            F.signum(chunk - other_chunk).cast("int").alias("side"),
        )
    )


def _partition_by_tile(entries: DataFrame) -> DataFrame:
    return entries.repartition("tile").sortWithinPartitions("tile")


def _iter_candidate_pairs(
    batches: Iterator[pa.RecordBatch], index: HammingIndex
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield each tile that has candidate pairs, with the pairs' left and right row indices."""
    for batch, offsets in rebatch_by_key(batches, "tile"):
        codes = flatten_bytes(batch["code"])[0].view(np.uint64).reshape(-1, CODE_WORDS)
        sides = batch["side"].to_numpy()
        tables = batch["table"].to_numpy()
        for start, stop in pairwise(offsets.tolist()):
            tile_codes = codes[start:stop]
            tile_sides = sides[start:stop]
            left = np.flatnonzero(tile_sides <= 0)
            right = np.flatnonzero(tile_sides >= 0)
            pairs = index.candidates(tile_codes[left], tile_codes[right], tables[start])
            if tile_sides[0] == 0:
                pairs = pairs[pairs[:, 0] < pairs[:, 1]]
            if len(pairs):
                yield batch[start:stop], left[pairs[:, 0]], right[pairs[:, 1]]


def _filter_candidate_entries(entries: DataFrame, index: HammingIndex) -> DataFrame:
    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile, left, right in _iter_candidate_pairs(batches, index):
            yield tile.filter(
                np.bincount(np.append(left, right), minlength=len(tile)) > 0
            )

    return _partition_by_tile(entries).mapInArrow(filter_batches, ENTRY_SCHEMA)


def _rerank(entries: DataFrame, index: HammingIndex, threshold: float) -> DataFrame:
    """Verify pairs by exact cosine and return each linked node's link count and root per tile."""

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile, left, right in _iter_candidate_pairs(batches, index):
            vectors = _to_unit_matrix(tile["embedding"])
            is_match = (vectors @ vectors.T)[left, right] >= threshold
            left, right = left[is_match], right[is_match]
            nodes = tile["node"].to_numpy()
            copies = tile["copies"].to_numpy()
            n_links = np.bincount(
                np.append(left, right), copies[np.append(right, left)]
            )
            rows, roots = find_local_roots(left, right)
            columns = [nodes[rows], nodes[roots], n_links[rows].astype(np.int64)]
            yield pa.record_batch(columns, ["node", "parent", "n_links"])

    return _partition_by_tile(entries).mapInArrow(
        verify_pairs, "node long, parent long, n_links long"
    )
