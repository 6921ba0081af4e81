"""Mix sources to target weights using pivotal rounding (Deville and Tille, 1998).

A source's target gives each of its documents a fractional copy count. Rounding these independently
would accumulate error like a random walk. Instead, word mass is randomly transferred between two
documents at a time until one has an integer copy count, preserving both their expected values and
their total mass. Each group of documents leaves at most one fractional count, which is carried to
the next level of a reduction tree.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelcast.functions.literals import array_literal
from parcelcast.llm.arrays import rebatch_by_key
from parcelcast.llm.documents import (
    WORD_PATTERN,
    join_results,
    identity_exprs,
    temp_column_name,
    text_or_empty,
)
from parcelcast.llm.storing import Store, scratch_tables, stored
from parcelcast.operators.joins import lookup_join
from parcelcast.operators.ordering import with_row_index

Weights = Mapping[str | None, float] | Sequence[float]

# These prefixes keep source keys non-null and ordered by code point, with the null source last.
NAMED, UNNAMED = "0", "1"
ROUNDING_TOLERANCE = 1e-9


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_copies: int = 2,
    *,
    seed: int = 42,
    fan_in: int = 1024,
) -> DataFrame:
    """Compute each document's integer copy count for a mix weighted by ``source``.

    A budget of ``total_share`` times the corpus word count is split across sources by weight.
    ``weights`` is either a mapping by source name, defaulting to 0, or a sequence cycled over the
    sources in code point order, with the null source last. Each target is capped at ``max_copies``
    times the source size, and the excess is redistributed to the other sources.

    Adds ``size`` (in words), ``source_size``, the source's ``target`` and ``copies``, replacing any
    columns with these names. Other columns pass through. A source's word count differs from its
    target by at most half of one document, which may be arbitrarily long. Rows with the same id,
    text and source are rounded as one unit. Null texts and texts without words get zero copies.
    Empty input returns no rows.
    """
    plan = _build_plan(documents, weights, total_share, max_copies, seed, fan_in)
    return join_results(documents, plan, _join_key_exprs())


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_copies: int = 2,
    *,
    seed: int = 42,
    fan_in: int = 1024,
) -> DataFrame:
    """Replicate each row by its :func:`plan_mix` copy count, leaving all columns unchanged."""
    join_keys = _join_key_exprs()
    copies_col = temp_column_name("copies")
    plan = _build_plan(documents, weights, total_share, max_copies, seed, fan_in)
    with_copies = join_results(
        documents, plan.select(*join_keys, F.col("copies").alias(copies_col)), join_keys
    )
    explode_copies = F.explode(F.array_repeat(F.lit(0), F.col(copies_col)))
    return with_copies.withColumn(copies_col, explode_copies).drop(copies_col)


def pivot(
    first: float, first_mass: int, second: float, second_mass: int, draw: float
) -> tuple[float, float]:
    """Transfer mass between two fractional copy counts, without bias, until one is an integer."""
    max_increase = min((1 - first % 1) * first_mass, second % 1 * second_mass)
    max_decrease = min(first % 1 * first_mass, (1 - second % 1) * second_mass)
    delta = (
        max_increase
        if draw * (max_increase + max_decrease) < max_decrease
        else -max_decrease
    )
    return _snap_to_integer(first + delta / first_mass), _snap_to_integer(
        second - delta / second_mass
    )


def _snap_to_integer(copies: float) -> float:
    return (
        float(round(copies))
        if abs(copies - round(copies)) < ROUNDING_TOLERANCE
        else copies
    )


def _join_key_exprs() -> dict[str, Column]:
    source_key = F.coalesce(
        F.concat(F.lit(NAMED), F.col("source").cast("string")), F.lit(UNNAMED)
    )
    return {**identity_exprs(), "source_key": source_key}


def _build_plan(
    documents: DataFrame,
    weights: Weights,
    total_share: float,
    max_copies: int,
    seed: int,
    fan_in: int,
) -> DataFrame:
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(weight_values) < 0
        or total_share < 0
        or max_copies < 1
        or fan_in < 2
    ):
        raise ValueError(
            "a mix needs weights and a share of 0 or more, a copy and a fan-in of 2"
        )
    join_keys = _join_key_exprs()
    word_count = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    )
    with scratch_tables(documents.sparkSession, "mixing") as store:
        doc_sizes = documents.select(
            *(expr.alias(name) for name, expr in join_keys.items()), word_count
        )
        units = store(
            doc_sizes.groupBy(*join_keys, "size").agg(F.sum("size").alias("mass"))
        )
        source_aggs = [
            F.sum("mass").alias("source_size"),
            F.count("*").alias("n_units"),
        ]
        sources = store(
            _with_weights(store(units.groupBy("source_key").agg(*source_aggs)), weights)
        )
        expected_copies = F.when(
            F.col("size") > 0, F.col("target") / F.col("source_size")
        ).otherwise(0.0)
        targets = _with_targets(sources, total_share, max_copies)
        unrounded = lookup_join(units, targets, "source_key").withColumn(
            "copies", expected_copies
        )
        max_units = sources.agg(F.max("n_units")).first()[0] or 1
        rounded = _round_hierarchically(unrounded, max_units, seed, fan_in, store)
        return stored(
            rounded.select(*join_keys, "size", "source_size", "target", "copies"),
            "mix-plan",
        )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        source_keys = array_literal(
            UNNAMED if name is None else NAMED + name for name in weights
        )
        weight_map = F.map_from_arrays(
            source_keys, array_literal(map(float, weights.values()))
        )
        weight = F.coalesce(F.try_element_at(weight_map, "source_key"), F.lit(0.0))
        return sources.withColumn("weight", weight)
    weight = array_literal(map(float, weights))[F.col("place") % len(weights)]
    return (
        with_row_index(sources, "source_key", "place")
        .withColumn("weight", weight)
        .drop("place")
    )


def _with_targets(sources: DataFrame, total_share: float, max_copies: int) -> DataFrame:
    """Add ``target`` by water-filling, redistributing excess from capped to uncapped sources."""
    cap = F.col("source_size") * max_copies
    words_per_weight = 0.0
    while True:
        is_capped = cap <= F.col("weight") * words_per_weight
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (
                updated := (total_share * total_words - (capped_words or 0))
                / uncapped_weight
            )
            <= words_per_weight
        ):
            return sources.withColumn(
                "target", F.least(cap, F.col("weight") * words_per_weight)
            )
        words_per_weight = updated


def _round_hierarchically(
    unrounded: DataFrame, max_units: int, seed: int, fan_in: int, store: Store
) -> DataFrame:
    """Round ``copies`` in groups of about ``fan_in`` rows, regardless of source size."""

    def row_hash(salt: int) -> Column:
        return F.xxhash64(F.lit(seed), F.lit(salt), *_join_key_exprs())

    def uniform(salt: int) -> Column:
        return F.shiftrightunsigned(row_hash(salt), 11) / float(1 << 53)

    is_integer = F.col("copies") % 1 == 0
    rounded_dfs = []
    leaf = F.pmod(row_hash(0), "n_units")
    for level in range(1, math.floor(math.log(max_units, fan_in)) + 2):
        node = F.xxhash64("source_key", F.floor(leaf / fan_in**level))
        with_draws = unrounded.withColumns({"node": node, "draw": uniform(level)})
        # Pair long documents first so the leftover fraction is less likely to fall on one.
        grouped = with_draws.repartition("node").sortWithinPartitions(
            "node", F.desc("mass"), row_hash(0)
        )
        level_result = store(grouped.mapInArrow(_round_groups, grouped.schema))
        rounded_dfs.append(level_result.filter(is_integer))
        unrounded = level_result.filter(~is_integer)
    combined = reduce(DataFrame.union, rounded_dfs, unrounded)
    return combined.withColumn("copies", F.round("copies").cast("int"))


def _round_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, offsets in rebatch_by_key(batches, "node"):
        copies, masses, draws = (
            batch[name].to_pylist() for name in ("copies", "mass", "draw")
        )
        for start, stop in pairwise(offsets.tolist()):
            carry_row = start
            for row in range(start + 1, stop):
                if copies[carry_row] % 1 and copies[row] % 1:
                    copies[carry_row], copies[row] = pivot(
                        copies[carry_row],
                        masses[carry_row],
                        copies[row],
                        masses[row],
                        draws[row],
                    )
                if copies[row] % 1:
                    carry_row = row
        yield batch.set_column(
            batch.schema.get_field_index("copies"), "copies", pa.array(copies)
        )
