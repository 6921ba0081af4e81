from __future__ import annotations

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from parcelcast.llm.crf import LinearChainCRF
from parcelcast.llm.quality import assess_quality, fit_line_labeller
from parcelcast.session import create_lookup_df
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    collect_row_counts,
    corpus,
    rows_from_texts,
    edge_case_rows,
    random_text,
    preserved_columns,
    split_words,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[pos : pos + 5]) for pos in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        pos + n
        for pos, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def page(rng, layout):
    """Generate a page with one line per layout character: ``s`` sentence, ``m`` menu, ``-`` blank."""
    line_generators = {
        "s": lambda: random_text(rng, 20).capitalize() + ".",
        "m": lambda: random_text(rng, 16).replace(" ", " | "),
        "-": str,
    }
    return "\n".join(line_generators[kind]() for kind in layout)


def labels(spark, rows):
    return create_lookup_df(spark, rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def labeller(spark):
    rng = random.Random(1)
    texts = [page(rng, ("s" if n % 4 else "m") * rng.randint(1, 6)) for n in range(120)]
    label_rows = [(n, int(n % 4 > 0)) for n in range(120)] + [
        (900, 1),
        (None, 0),
        (3, None),
    ]
    return fit_line_labeller(
        corpus(spark, rows_from_texts(texts) + edge_case_rows()),
        labels(spark, label_rows),
    )


@pytest.mark.parametrize("seed", range(10))
def test_crf_decoding_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    model = LinearChainCRF(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(7, 3))
    paths = np.array(list(product([0, 1], repeat=7)))
    transition_ids = np.delete(2 * paths[:, :-1] + paths[:, 1:], 4, axis=1)
    scores = paths @ features @ model.weights + model.transitions.ravel()[
        transition_ids
    ].sum(axis=1)
    path_probs = np.exp(scores) / np.exp(scores).sum()
    offsets = np.array([0, 5, 5, 7])
    np.testing.assert_array_equal(
        model.decode(features, offsets), paths[scores.argmax()]
    )
    label_marginals, transition_counts = model.marginals(features, offsets)
    np.testing.assert_allclose(label_marginals, path_probs @ paths)
    np.testing.assert_allclose(
        transition_counts.ravel(), path_probs @ np.eye(4)[transition_ids].sum(axis=1)
    )


def test_metrics_match_brute_force_on_edge_case_rows(spark, labeller):
    rng = random.Random(2)
    parts = ["a ", "a ", "b ", "é\n", "\n", "\r\n", "<#> ", "\xa0"]
    rows = rows_from_texts(
        "".join(rng.choices(parts, k=rng.randrange(80))) for _ in range(200)
    )
    rows += edge_case_rows()
    assessed = assess_quality(corpus(spark, rows), labeller)
    expected = Counter((doc_id, *reference_metrics(text)) for doc_id, text, _ in rows)
    assert collect_row_counts(assessed, "doc_id", *METRIC_COLUMNS) == expected
    assert assessed.filter("kept IS NULL OR base_failed AND kept").isEmpty()
    assert preserved_columns(assessed) == set(CONFLICTING_COLUMNS) - {"kept", "n_words"}


def test_labels_boilerplate_lines_and_keeps_documents_by_content_ratio(spark, labeller):
    rng = random.Random(3)
    texts = [page(rng, layout) for layout in ("sss", "mm-sssssmm", "mmmmmsss", "mm")]
    result = (
        assess_quality(corpus(spark, rows_from_texts(texts)), labeller)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.boilerplate_lines for row in result] == [
        [],
        [0, 1, 8, 9],
        [0, 1, 2, 3, 4],
        [0, 1],
    ]
    assert [row.kept for row in result] == [True, True, False, False]
    assert not any(row.base_failed for row in result)


def test_falls_back_to_base_rules_without_training_data(spark):
    untrained = fit_line_labeller(corpus(spark, []), labels(spark, []))
    texts = [page(random.Random(4), "mm"), "too short"]
    result = assess_quality(corpus(spark, rows_from_texts(texts)), untrained)
    assert set(collect_row_counts(result, "doc_id", "kept")) == {(0, True), (1, False)}
    assert assess_quality(corpus(spark, []), untrained).isEmpty()
