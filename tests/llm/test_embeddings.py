from __future__ import annotations

import math
from collections import Counter

import numpy as np

from parcelcast.llm.binary_codes import fit_index, fit_rotation, normalize_vectors
from parcelcast.llm.embeddings import embedding_classes
from parcelcast.session import create_lookup_df
from tests.llm.support import CONFLICTING_COLUMNS, collect_row_counts, component_min_ids
from tests.support import to_pandas


def table(spark, rows):
    df = create_lookup_df(
        spark, rows, "vec_id long, embedding array<double>"
    ).repartition(3)
    return df.selectExpr("*", *(f"'own' AS `{name}`" for name in CONFLICTING_COLUMNS))


def rotate_vectors(vectors, cosine, rng):
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def classes(spark, vectors, **options):
    return to_pandas(
        embedding_classes(table(spark, enumerate(vectors.tolist())), **options),
        "vec_id",
    )


def reference_adjacency_matrix(vectors):
    unit_vectors = normalize_vectors(vectors)
    return (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(len(vectors), dtype=bool)


def test_rotation_reduces_quantization_error_and_bits_are_balanced():
    sample = np.random.default_rng(1).normal(size=(2_000, 16)) * np.linspace(0.2, 3, 16)

    def quantization_error(n_iterations):
        rotated = sample @ fit_rotation(sample, np.random.default_rng(2), n_iterations)
        return ((np.sign(rotated) - rotated) ** 2).sum()

    assert quantization_error(20) < quantization_error(3) < quantization_error(0)
    shifted = normalize_vectors(sample + 1)
    codes = fit_index(shifted, 8, 0.95, 0.99, 1).codes(shifted)
    assert (
        np.abs(np.unpackbits(codes.view(np.uint8), axis=1).mean(axis=0) - 0.5).max()
        < 0.08
    )


def test_high_recall_just_above_threshold_and_no_matches_just_below(spark):
    rng = np.random.default_rng(3)
    base_vectors = normalize_vectors(rng.normal(size=(1_000, 64)) + 0.5)
    vectors = np.vstack(
        [
            base_vectors,
            rotate_vectors(base_vectors, 0.9501, rng),
            rotate_vectors(base_vectors, 0.9499, rng),
        ]
    )
    expected = reference_adjacency_matrix(vectors).sum(axis=1)
    actual = classes(spark, vectors * 7).n_links
    assert (actual <= expected).all()
    assert actual.sum() >= 0.97 * expected.sum()


def test_dense_cluster_matches_brute_force_with_small_tiles(spark):
    rng = np.random.default_rng(4)
    background = normalize_vectors(rng.normal(size=(300, 32)))
    cluster = rotate_vectors(np.tile(background[0], (150, 1)), 0.998, rng)
    vectors = rng.permutation(
        np.vstack([background, cluster, cluster[:20], cluster[:5]])
    )
    adjacency = reference_adjacency_matrix(vectors)
    actual = classes(spark, vectors, tile_size=40)
    assert list(actual.n_links) == list(adjacency.sum(axis=1))
    ids = range(len(vectors))
    assert list(actual.component_id) == component_min_ids(
        len(ids), np.argwhere(adjacency), ids
    )
    assert actual.kept.equals(actual.vec_id == actual.component_id)


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0, 0.0],
        [1.0, None, 0.0],
        [1.0, math.nan, 0.0],
        [math.inf] * 3,
    ]
    rows = [*enumerate(invalid_vectors * 2), (None, None)]
    rows += [(20, [1e300, 0.0, 0.0]), (21, [1e-300, 0.0, 0.0]), (None, [2.0, 0.0, 0.0])]
    rows += [
        (22, [1.0, 0.0]),
        (23, [0.0, 1.0, 0.0]),
        (23, [0.0, 1.0, 0.0]),
        (23, [0.0, 0.0, 1.0]),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id in (*range(12), None, 22, 23)] + [
        (23, 1, 23, True)
    ] * 2
    expected += [(20, 2, 20, True), (21, 2, 20, False), (None, 2, 20, False)]
    actual = embedding_classes(table(spark, rows))
    assert collect_row_counts(actual, *actual.columns) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert embedding_classes(table(spark, [])).isEmpty()
