from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from parcelcast.llm.mixing import mix_sources, pivot, plan_mix
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    collect_row_counts,
    corpus,
    edge_case_rows,
    random_text,
    preserved_columns,
    split_words,
)
from tests.support import to_pandas


def skewed_rows():
    rng = random.Random(1)
    sources = rng.choices(["a", "b", "c", "d", None], [10, 1, 3, 3, 1], k=600)
    return [
        (n, random_text(rng, rng.randrange(1, 60)), source)
        for n, source in enumerate(sources)
    ]


@pytest.mark.parametrize(
    "pair", [(0.3, 10, 0.3, 10), (1.9, 3, 0.2, 500), (0.5, 70, 1.75, 2)]
)
def test_pivot_preserves_word_count_and_expected_copies(pair):
    first, first_size, second, second_size = pair
    outcomes = np.array([pivot(*pair, u) for u in np.arange(0.00005, 1, 0.0001)])
    assert (outcomes % 1 == 0).any(axis=1).all()
    total_words = first * first_size + second * second_size
    np.testing.assert_allclose(outcomes @ [first_size, second_size], total_words)
    np.testing.assert_allclose(outcomes.mean(axis=0), [first, second], atol=1e-4)


@pytest.mark.parametrize(
    ("weights", "expected"),
    [
        ((5, 2, 1), {"B": 20, "a": 80, "É": 125, None: 200}),
        ({"a": 1, "É": 3, "absent": 9}, {"B": 0, "a": 80, "É": 345, None: 0}),
    ],
)
def test_capped_targets_match_hand_computed_values(spark, weights, expected):
    sizes = {"B": 10, "a": 40, "É": 190, None: 100}
    rows = [
        (n, "word " * size, source) for n, (source, size) in enumerate(sizes.items())
    ]
    plan = plan_mix(corpus(spark, rows), weights, total_share=1.25)
    assert dict(plan.select("source", "target").collect()) == pytest.approx(expected)


def test_mix_plan_is_within_half_a_document_of_targets_and_deterministic(spark):
    documents = corpus(spark, skewed_rows())
    plan = plan_mix(documents, (5, 2, 1), 1.2, fan_in=8)
    for _, group in to_pandas(plan).groupby("source", dropna=False):
        [(target, source_size)] = set(zip(group.target, group.source_size))
        assert source_size == sum(len(split_words(text)) for text in group.text)
        assert abs(group["size"] @ group.copies - target) <= group["size"].max() / 2
        assert ((group.copies - target / source_size).abs() < 1).all()
    repartitioned = plan_mix(documents.repartition(7, "text"), (5, 2, 1), 1.2, fan_in=8)
    reseeded = plan_mix(documents, (5, 2, 1), 1.2, fan_in=8, seed=1)
    assert collect_row_counts(repartitioned, "doc_id", "copies") == collect_row_counts(
        plan, "doc_id", "copies"
    )
    assert collect_row_counts(reseeded, "doc_id", "copies") != collect_row_counts(
        plan, "doc_id", "copies"
    )


def test_mix_replicates_edge_case_rows_as_planned_and_preserves_columns(spark):
    documents = corpus(spark, edge_case_rows())
    plan = plan_mix(documents, (1,), 1.5)
    mixed = mix_sources(documents, (1,), 1.5)
    assert collect_row_counts(plan, "doc_id", "text", "source") == Counter(
        edge_case_rows()
    )
    assert {row.copies for row in plan.where("size = 0").collect()} == {0}
    expected = [row[:3] for row in plan.collect() for _ in range(row.copies)]
    assert collect_row_counts(mixed, "doc_id", "text", "source") == Counter(expected)
    assert (
        preserved_columns(mixed) == set(CONFLICTING_COLUMNS)
        and mixed.columns == documents.columns
    )
    assert preserved_columns(plan) == set(CONFLICTING_COLUMNS) - {
        "size",
        "target",
        "copies",
    }


def test_handles_empty_input(spark):
    assert mix_sources(corpus(spark, []), (5, 2, 1)).isEmpty()
