"""Near-duplicate document clustering using an exact Jaccard similarity join on word shingles.

Implements the grouped prefix join of Bouros, Ge and Mamoulis ("Spatio-textual similarity joins",
2012). With shingles sorted by ascending frequency, similar sets must share a prefix shingle. Sets
with the same prefix and size form a group. Group pairs are pruned by prefix, size and positional
filters before being expanded to member pairs and verified.

A thousand near-duplicates produce half a million edges, but about a thousand suffice to connect
them. Each set is therefore first compared with the leader of its own group and the leader of the
best candidate group for each prefix shingle. The full join then only considers pairs that are not
yet connected. A large group, its leader and its prefix shingles are hot keys, so every join on
them is salted.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelcast.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    run_offsets,
    segment_sums,
)
from parcelcast.llm.blocks import BLOCK_BYTES, BlockProcessor
from parcelcast.llm.components import find_connected_components, with_root
from parcelcast.llm.documents import IDENTITY_COLUMNS, identity_exprs, temp_column_name
from parcelcast.llm.grid_join import grid_join
from parcelcast.llm.storing import Store, scratch_tables, stored
from parcelcast.llm.words import hash_shingles, split_words, count_remaining_words
from parcelcast.operators.joins import lookup_join

PARITY_WORDS = 4
PROFILE_SCHEMA = (
    "doc_id long, text_hash long, size long, set_key string, group_key string, "
    "prefix array<long>, shared array<long>, n_shared long, parity array<long>"
)


class _ShingleSets(NamedTuple):
    """Each document's distinct shingle hashes in ascending order."""

    keys: np.ndarray
    offsets: np.ndarray


def near_duplicate_classes(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    *,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is ASCII-lowercased and split on ASCII whitespace, and shingles are compared by 64-bit
    hash. A text with fewer than ``shingle_words`` words forms a single shingle. Null texts and
    texts without words never match. The threshold is inclusive.

    Returns one row per input row, including duplicates: ``doc_id``, ``text_hash``, ``n_shingles``,
    ``component_id`` (the minimum id in the connected component) and ``is_first`` (true for the
    document with that id). Null ids sort last, and ties are broken by text hash. Empty input
    returns no rows, and all other columns are dropped.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need a word or more, and a threshold above 0 and up to 1"
        )
    similarity = Fraction(threshold).limit_denominator(1_000_000)
    with scratch_tables(documents.sparkSession, "jaccard-join") as store:
        profiles = store(
            BlockProcessor(documents, block_bytes).map_with_counts(
                partial(_build_shingle_sets, width=shingle_words),
                partial(_build_profiles, similarity=similarity),
                PROFILE_SCHEMA,
            )
        )
        distinct_sets = (
            profiles.drop(*IDENTITY_COLUMNS)
            .dropna(subset="set_key")
            .dropDuplicates(["set_key"])
        )
        sets = store(distinct_sets.withColumn("node", F.monotonically_increasing_id()))
        roots = with_root(
            sets.select("set_key", "node"),
            _cluster_similar_sets(sets, similarity, store),
        )
        doc_roots = store(
            lookup_join(
                profiles.select(*IDENTITY_COLUMNS, "size", "set_key"), roots, "set_key"
            )
        )

        sort_key = F.struct(
            F.col("doc_id").isNull().alias("unnamed"), *IDENTITY_COLUMNS
        )
        representatives = (
            doc_roots.dropna(subset="root")
            .groupBy("root")
            .agg(F.min(sort_key).alias("first"))
        )
        representative = F.coalesce("first", sort_key)
        clusters = lookup_join(doc_roots, representatives, "root").select(
            *IDENTITY_COLUMNS,
            F.col("size").alias("n_shingles"),
            representative["doc_id"].alias("component_id"),
            (representative == sort_key).alias("is_first"),
        )
        return stored(clusters, "near-duplicate-classes")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the first document of each :func:`near_duplicate_classes` cluster, with all its columns.

    Rows with the same id and text are deduplicated to one arbitrary row.
    """
    join_key = temp_column_name("document")
    clusters = near_duplicate_classes(documents, shingle_words, threshold)
    representatives = clusters.filter("is_first").select(
        F.concat_ws("/", *IDENTITY_COLUMNS).alias(join_key)
    )
    keyed_docs = documents.withColumn(
        join_key, F.concat_ws("/", *identity_exprs().values())
    )
    return (
        keyed_docs.dropDuplicates([join_key])
        .join(representatives, join_key, "left_semi")
        .drop(join_key)
    )


def _build_shingle_sets(block: pa.Table, width: int) -> _ShingleSets:
    words = split_words(pc.ascii_lower(block["text"]))
    hashes = hash_shingles(words.hashes(), count_remaining_words(words.offsets), width)
    sets = []
    for start, stop in pairwise(words.offsets.tolist()):
        doc_hashes = np.sort(hashes[start:stop][: max(stop - start - width + 1, 1)])
        sets.append(doc_hashes[run_offsets(doc_hashes)[:-1]])
    return _ShingleSets(
        np.concatenate(sets),
        lengths_to_offsets([len(doc_hashes) for doc_hashes in sets]),
    )


def _build_profiles(
    block: pa.Table, sets: _ShingleSets, counts: np.ndarray, similarity: Fraction
) -> pa.Table:
    """Build a profile of each set from the shingles it shares with other documents.

    Shingles unique to one document sort first and cannot match. A set whose prefix contains only
    such shingles has no similar set and gets null keys. Each shared shingle flips one bit of
    ``parity``, so the Hamming distance between two parity bitmaps is a lower bound on the size of
    the sets' symmetric difference.
    """
    sizes = np.diff(sets.offsets)
    n_shared = segment_sums(counts > 1, sets.offsets)
    min_overlap = -(-sizes * similarity.numerator // similarity.denominator)
    prefix_lengths = np.where(sizes > 0, n_shared - min_overlap + 1, 0).clip(min=0)
    set_keys = [None] * len(block)
    group_keys = [None] * len(block)
    hashes = sets.keys.view(np.int64)
    prefixes, shared = [hashes[:0]], [hashes[:0]]
    parity_bits = np.zeros((len(block), 64 * PARITY_WORDS), bool)
    for row in np.flatnonzero(prefix_lengths):
        doc_slice = slice(sets.offsets[row], sets.offsets[row + 1])
        shared.append(
            hashes[doc_slice][
                counts[doc_slice].argsort(kind="stable")[-n_shared[row] :]
            ]
        )
        prefixes.append(shared[-1][: prefix_lengths[row]])
        parity_bits[row] = (
            np.bincount(
                shared[-1] % parity_bits.shape[1], minlength=parity_bits.shape[1]
            )
            % 2
        )
        set_keys[row] = xxhash.xxh3_128_hexdigest(hashes[doc_slice])
        group_keys[row] = xxhash.xxh3_128_hexdigest(prefixes[-1], seed=int(sizes[row]))
    columns = {
        **{name: block[name] for name in IDENTITY_COLUMNS},
        "size": sizes,
        "set_key": pa.array(set_keys, pa.string()),
        "group_key": pa.array(group_keys, pa.string()),
        "prefix": to_list_array(
            np.concatenate(prefixes), lengths_to_offsets(prefix_lengths)
        ),
        "shared": to_list_array(
            np.concatenate(shared), lengths_to_offsets(n_shared * (prefix_lengths > 0))
        ),
        "n_shared": n_shared,
        "parity": list(np.packbits(parity_bits, axis=1).view(np.int64)),
    }
    return pa.table(columns)


def _cluster_similar_sets(
    sets: DataFrame, similarity: Fraction, store: Store
) -> DataFrame:
    """Return edges from each matched set to the minimum node of its connected component."""
    leaders = sets.groupBy("group_key").agg(F.min("node").alias("leader"))
    with_leader = lookup_join(
        sets.select("node", "group_key", "parity"), leaders, "group_key"
    )
    members = store(with_leader.drop("group_key"))
    is_leader = F.col("node") == F.col("leader")
    groups = sets.join(members.filter(is_leader).select("node", "leader"), "node")
    postings = store(_build_postings(groups, similarity))

    best_pairs = store(_find_best_group_pairs(postings))
    cross_group_pairs = grid_join(
        members, best_pairs, "leader", ("node", "other_leader")
    )
    within_group_pairs = members.filter(~is_leader).select("node", "leader")
    initial_pairs = store(
        cross_group_pairs.select("node", "other_leader").union(within_group_pairs)
    )
    components = find_connected_components(
        store(_verify_pairs(initial_pairs, sets, similarity)), store
    )

    member_roots = store(with_root(members, components))
    unresolved_postings = store(
        _find_unresolved_postings(postings, member_roots, store)
    )
    if (
        group_pairs := store(
            _find_candidate_group_pairs(unresolved_postings, similarity)
        )
    ).isEmpty():
        return components
    member_pairs = store(_expand_to_member_pairs(group_pairs, member_roots, store))
    if (
        member_pairs.isEmpty()
        or (edges := store(_verify_pairs(member_pairs, sets, similarity))).isEmpty()
    ):
        return components
    return find_connected_components(components.union(edges), store)


def _build_postings(groups: DataFrame, similarity: Fraction) -> DataFrame:
    """Return one row per group and prefix ``shingle``, with the previous shingle in ``before``.

    If ``shingle`` is the first one two sets share, their overlap is bounded by the number of
    shingles from that position onward. ``reach`` is the largest candidate set size for which this
    bound still meets the threshold.
    """
    prev_shingles = F.slice(
        F.array_prepend("prefix", F.lit(None).cast("long")), 1, F.size("prefix")
    )
    shingle_pairs = F.arrays_zip(
        F.col("prefix").alias("shingle"), prev_shingles.alias("before")
    )
    exploded = groups.select(
        "leader",
        "size",
        "n_shared",
        F.posexplode(shingle_pairs).alias("position", "at"),
    )
    ratio_sum = similarity.numerator + similarity.denominator
    max_candidate_size = F.expr(
        f"(n_shared - position) * {ratio_sum} div {similarity.numerator} - size"
    )
    return exploded.select(
        "leader", "at.*", "size", "n_shared", max_candidate_size.alias("reach")
    )


def _passes_positional_filter(other: Column) -> Column:
    return (F.col("size") <= other["reach"]) & (other["size"] <= F.col("reach"))


def _find_best_group_pairs(postings: DataFrame) -> DataFrame:
    """Pair each group, per prefix shingle, with the group that has the highest ``reach / size``."""
    slack = (F.col("reach") / F.col("size")).alias("spare")
    best_groups = (
        postings.filter(F.col("reach") >= F.col("size"))
        .groupBy("shingle")
        .agg(F.max(F.struct(slack, "leader", "size", "reach")).alias("best"))
    )
    pairs = lookup_join(postings, best_groups, "shingle").filter(
        (F.col("leader") != F.col("best.leader"))
        & _passes_positional_filter(F.col("best"))
    )
    return pairs.select("leader", F.col("best.leader").alias("other_leader")).distinct()


def _find_unresolved_postings(
    postings: DataFrame, member_roots: DataFrame, store: Store
) -> DataFrame:
    """Return the postings, per group and component, that may still match another component.

    ``always`` and ``ever`` are the bitwise AND and OR of the parity bitmaps of the group's members
    in that component.
    """
    parity_words = [F.col("parity")[i] for i in range(PARITY_WORDS)]
    parities = store(
        member_roots.groupBy("leader", "root").agg(
            F.array(*map(F.bit_and, parity_words)).alias("always"),
            F.array(*map(F.bit_or, parity_words)).alias("ever"),
        )
    )
    component_postings = grid_join(
        postings, parities.select("leader", "root"), "leader", ("shingle", "root")
    )
    size_bounds = [F.min("size").alias("size"), F.max("reach").alias("reach")]
    cross_component_shingles = (
        component_postings.groupBy("shingle", "root")
        .agg(F.count("*").alias("n"), *size_bounds)
        .groupBy("shingle")
        .agg(
            F.count("*").alias("classes"),
            F.max(F.struct("n", "root")).alias("top"),
            *size_bounds,
        )
        .filter(F.col("classes") > 1)
        .select("shingle", F.struct("size", "reach", "top.root").alias("all"))
    )
    return (
        lookup_join(component_postings, store(cross_component_shingles), "shingle")
        .filter(_passes_positional_filter(F.col("all")))
        .withColumn("in_largest", F.col("root") == F.col("all.root"))
        .drop("all")
        .join(parities, ["leader", "root"])
    )


def _find_candidate_group_pairs(postings: DataFrame, similarity: Fraction) -> DataFrame:
    """Return all group pairs that pass the filters and still have members in different components.

    Each shingle's largest component appears on only one side of the join, so it is never joined
    with itself. Pairs that also share the previous shingle are handled there and skipped here.
    """
    other = F.col("other")
    is_canonical_order = other["in_largest"] | (F.col("root") < other["root"])
    shares_previous = (F.col("before") == other["before"]).eqNullSafe(True)
    min_overlap = _min_overlap("size + other.size", similarity)
    right = postings.select("shingle", F.struct(*postings.columns).alias("other"))
    left = postings.filter(~F.col("in_largest")).withColumn(
        "entry", F.struct("leader", "root")
    )
    min_distance = _count_bits_only_in("always", "other.ever") + _count_bits_only_in(
        "other.always", "ever"
    )
    return (
        grid_join(left, right, "shingle", ("entry", "other"))
        .withColumn(
            "may_differ", F.col("n_shared") + other["n_shared"] - 2 * min_overlap
        )
        .filter(
            is_canonical_order
            & ~shares_previous
            & _passes_positional_filter(other)
            & (min_distance <= F.col("may_differ"))
        )
        .select("leader", "root", "other.leader", "other.root", "may_differ")
        .toDF("leader", "root", "other_leader", "other_root", "may_differ")
        .distinct()
    )


def _expand_to_member_pairs(
    group_pairs: DataFrame, member_roots: DataFrame, store: Store
) -> DataFrame:
    """Expand group pairs to member pairs, filtered by the Hamming distance of their parities."""
    left = member_roots.select(
        "node", "leader", F.col("root").alias("member_root"), "parity"
    )
    right = left.toDF("parent", "other_leader", "member_root", "other_parity")
    left_expanded = store(
        grid_join(left, group_pairs, "leader", ("node", "other_leader"))
        .filter(F.col("member_root") == F.col("root"))
        .select("node", "parity", "other_leader", "other_root", "may_differ")
    )
    distance = _count_bits_only_in("parity", "other_parity") + _count_bits_only_in(
        "other_parity", "parity"
    )
    return (
        grid_join(left_expanded, right, "other_leader", ("node", "parent"))
        .filter(
            (F.col("member_root") == F.col("other_root"))
            & (distance <= F.col("may_differ"))
        )
        .select("node", "parent")
    )


def _count_bits_only_in(bitmap_col: str, other_col: str) -> Column:
    return sum(
        F.expr(f"bit_count({bitmap_col}[{i}] & ~{other_col}[{i}])")
        for i in range(PARITY_WORDS)
    )


def _verify_pairs(pairs: DataFrame, sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Filter materialized node pairs to those whose sets meet the similarity threshold."""
    pairs = pairs.toDF("node", "parent")
    left = sets.select("node", "size", "shared")
    right = left.toDF("parent", "other_size", "other_shared")
    overlap = F.size(F.array_intersect("shared", "other_shared"))
    is_similar = overlap >= _min_overlap("size + other_size", similarity)
    with_left = lookup_join(pairs, left, "node", spread_by="parent")
    joined = lookup_join(with_left, right, "parent", spread_by="node", probe=pairs)
    return joined.filter(is_similar).select("node", "parent")


def _min_overlap(size_sum_sql: str, similarity: Fraction) -> Column:
    """Return the minimum overlap for two sets of this combined size to meet the threshold."""
    ratio_sum = similarity.numerator + similarity.denominator
    return F.expr(
        f"(({size_sum_sql}) * {similarity.numerator} + {ratio_sum - 1}) div {ratio_sum}"
    )
