from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from parcelcast.llm import components
from parcelcast.llm.components import find_connected_components
from parcelcast.llm.jaccard import drop_near_duplicates, near_duplicate_classes
from parcelcast.llm.storing import scratch_tables
from parcelcast.session import create_lookup_df
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    collect_row_counts,
    corpus,
    component_min_ids,
    rows_from_texts,
    edge_case_rows,
    random_text,
    preserved_columns,
    split_words,
)


def reference_clusters(rows, width, threshold_pct):
    def extract_shingles(text):
        words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        starts = range(max(len(words) - width + 1, 1)) if words else ()
        return {tuple(words[start : start + width]) for start in starts}

    ids = [row[0] for row in rows]
    shingle_sets = [extract_shingles(row[1]) for row in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and 100 * overlap
        >= threshold_pct * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    return Counter(
        zip(ids, map(len, shingle_sets), component_min_ids(len(rows), edges, ids))
    )


def classes(spark, rows, width, threshold_pct, **options):
    clusters = near_duplicate_classes(
        corpus(spark, rows), width, threshold_pct / 100, **options
    )
    return collect_row_counts(clusters, "doc_id", "n_shingles", "component_id")


def make_near_duplicates(seed):
    """Repeatedly copy and lightly edit texts, so many pairs fall near the similarity threshold."""
    rng = random.Random(seed)
    texts = [random_text(rng, n_words).split() for n_words in (3, 12, 40, 80, 150)]
    for _ in range(300):
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randrange(2)] = random_text(
                rng, rng.randrange(2)
            ).split()
        texts.append(words)
    rng.shuffle(texts)
    return [rng.choice(" \n\t").join(words) for words in texts]


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (1, 93)])
def test_near_duplicates_and_edge_cases_match_brute_force(spark, width, percent):
    rows = (
        rows_from_texts([*make_near_duplicates(width), "ONE", "Été b", "été B"])
        + edge_case_rows()
    )
    actual = classes(spark, rows, width, percent, block_bytes=30_000)
    assert actual == reference_clusters(rows, width, percent)


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix, n_words):
        return " ".join(f"{prefix}{i}" for i in range(n_words))

    rows = rows_from_texts(
        [make_text("a", 23), make_text("a", 20), make_text("b", 23), make_text("b", 19)]
    )
    assert set(classes(spark, rows, 4, 85)) == {
        (0, 20, 0),
        (1, 17, 0),
        (2, 20, 2),
        (3, 16, 3),
    }


def test_keeps_one_document_per_cluster_and_preserves_columns(spark):
    text = random_text(random.Random(3), 200)
    other_text = random_text(random.Random(4), 20)
    expected_rows = [
        (4, text, "a"),
        (8, other_text, "a"),
        (9, None, None),
        (10, "", "a"),
    ]
    duplicate_rows = [(7, text + " more", "b"), (None, text, "a"), (8, other_text, "a")]
    deduplicated_df = drop_near_duplicates(
        corpus(spark, expected_rows + duplicate_rows)
    )
    assert collect_row_counts(deduplicated_df, "doc_id", "text", "source") == Counter(
        expected_rows
    )
    assert preserved_columns(deduplicated_df) == set(CONFLICTING_COLUMNS)


def test_empty_input_returns_no_rows(spark):
    assert not classes(spark, [], 5, 80)


def test_finds_chain_and_star_components_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "TASK_EDGES", 60)
    chain = random.Random(1).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((299, leaf) for leaf in range(200, 299)),
        (500, 500),
    ]
    with scratch_tables(spark, "test") as materialize:
        actual = find_connected_components(
            materialize(create_lookup_df(spark, edges, "node long, parent long")),
            materialize,
        )
        expected = [(node, 0) for node in range(1, 100)] + [
            (node, 200) for node in range(201, 300)
        ]
        assert collect_row_counts(actual, "node", "parent") == Counter(expected)
