"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelcast.llm.storing import Store
from parcelcast.operators.joins import lookup_join

TASK_EDGES = 1_000_000


def find_local_roots(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an edge list and the minimum node in each one's component."""
    nodes, endpoints = np.unique_inverse(np.stack([left, right]))
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        endpoints = roots[endpoints]
    return nodes, nodes[roots]


def find_connected_components(edges: DataFrame, store: Store) -> DataFrame:
    """Reduce persisted (``node``, ``parent``) edges to stars rooted at each component's minimum.

    Each iteration contracts size-bounded edge partitions with union-find, points every node at its
    grandparent (pointer jumping), and repartitions by node. Even a chain converges in a logarithmic
    number of iterations, and each task emits only one edge for a high-degree node.
    """
    n_partitions = max(1, math.ceil(edges.count() / TASK_EDGES))
    edges = edges.select("node", "parent").repartition(n_partitions)
    while True:
        edges = store(edges.mapInArrow(_contract_edges, "node long, parent long"))
        if _is_star_forest(edges):
            return edges
        grandparents = (
            edges.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
        )
        parent = F.coalesce("grandparent", "parent").alias("parent")
        edges = (
            lookup_join(edges, grandparents, "parent")
            .select("node", parent)
            .repartition(n_partitions, "node")
        )


def with_root(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add a ``root`` column with the minimum node in the component of each row's ``node``."""
    joined = lookup_join(rows, components, "node")
    return joined.withColumn("root", F.coalesce("parent", "node")).drop("parent")


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if partition_batches := list(batches):
        edges = pa.concat_batches(partition_batches)
        nodes, roots = find_local_roots(
            edges["node"].to_numpy(), edges["parent"].to_numpy()
        )
        yield pa.record_batch({"node": nodes, "parent": roots}).filter(nodes != roots)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "parent")).alias("place", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.min("place").alias("place"), F.count("*").alias("n")
    )
    return degrees.filter((F.col("place") == 0) & (F.col("n") > 1)).count() == 0
