from __future__ import annotations

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from parcelcast.llm.kneser_ney import fit_class_models, extract_ngrams
from parcelcast.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from parcelcast.session import create_lookup_df
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    collect_row_counts,
    corpus,
    rows_from_texts,
    edge_case_rows,
    random_text,
    preserved_columns,
)

# Synthetic insults used as test data.
INSULTS = ("zorgy", "zorged", "Zorgish!", "VEXWIT")


def text_of(number):
    rng = random.Random(number)
    words = random_text(rng, rng.randint(30, 200)).split()
    for _ in range(len(words) // 25 + 1 if number % 5 == 0 else 0):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def labels(spark, rows):
    return create_lookup_df(spark, rows, "doc_id long, toxic int")


def trigram(*symbols):
    return extract_ngrams(np.array(symbols), np.array([0, len(symbols)]))[-1]


@pytest.fixture(scope="module")
def model(spark):
    label_rows = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)]
    edge_case_labels = [(None, 1), (1, None), (2, 0), (900, 0), (903, 0), (5_000, 1)]
    documents = corpus(
        spark, rows_from_texts(map(text_of, range(400))) + edge_case_rows()
    )
    return fit_toxicity(documents, labels(spark, label_rows + edge_case_labels))


def test_probabilities_sum_to_one_for_every_context():
    rng = np.random.default_rng(1)
    ngrams = np.unique(extract_ngrams(rng.integers(1, 5, 60), np.array([0, 25, 60])))
    counts = [rng.integers(1, 9, len(ngrams)), rng.integers(0, 2, len(ngrams))]
    models = fit_class_models(ngrams, counts, 5, 0.75)
    for class_model, context in product(models, product(range(6), repeat=2)):
        continuations = np.array([trigram(*context, symbol) for symbol in range(1, 6)])
        assert np.exp(
            class_model.log_probabilities(continuations)
        ).sum() == pytest.approx(1)


def test_probabilities_match_hand_computed_values_with_symbol_only_in_other_class():
    ngrams = np.array([trigram(5, 5, 2), trigram(2, 5, 2), trigram(5, 5, 3)])
    first_model, _ = fit_class_models(
        ngrams, [np.array([4, 1, 0]), np.array([0, 0, 9])], 5, 0.5
    )
    base_probs = {2: 0.25 + 0.5 / 5, 3: 0.25 + 0.5 / 5, 4: 0.5 / 5}
    bigram_prob = 1.5 / 2 + 0.5 / 2 * (0.5 + 0.5 * base_probs[2])
    expected = [
        3.5 / 4 + 0.5 / 4 * bigram_prob,
        *(0.5 / 4 * 0.5 / 2 * 0.5 * base_probs[n] for n in (3, 4)),
    ]
    query_ngrams = np.array([trigram(5, 5, symbol) for symbol in base_probs])
    np.testing.assert_allclose(
        np.exp(first_model.log_probabilities(query_ngrams)), expected
    )


def test_drops_only_toxic_held_out_documents(spark, model):
    held_out = [(doc_id, text_of(doc_id), "a") for doc_id in range(300, 400)]
    non_toxic = drop_toxic(corpus(spark, held_out), model)
    assert {row.doc_id for row in non_toxic.collect()} == {
        n for n in range(300, 400) if n % 5
    }
    assert preserved_columns(non_toxic) == set(CONFLICTING_COLUMNS)


def test_margins_are_length_normalized_use_full_text_and_generalize_to_unseen_words(
    model,
):
    clean, toxic = text_of(301), text_of(305)
    texts = [
        clean,
        toxic,
        " ".join([toxic] * 50),
        " ".join([clean] * 99 + ["zorgful"] * 500),
    ]
    clean_margin, toxic_margin, repeated_margin, toxic_suffix_margin = model.margins(
        pa.array(texts)
    )
    assert clean_margin < 0 < min(toxic_margin, toxic_suffix_margin)
    assert repeated_margin == pytest.approx(toxic_margin, rel=0.1)


def test_exceeding_max_ngrams_falls_back_to_smaller_sample(spark, caplog):
    documents = corpus(spark, rows_from_texts(map(text_of, range(300))))
    labels_df = labels(spark, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)])
    sampled_model = fit_toxicity(documents, labels_df, max_examples=150)
    n_trigrams = len(
        np.union1d(
            sampled_model.toxic.levels[-1].ngrams,
            sampled_model.ordinary.levels[-1].ngrams,
        )
    )
    capped_model = fit_toxicity(documents, labels_df, max_ngrams=n_trigrams)
    assert "trying 150 examples" in caplog.text
    texts = pa.array([text_of(doc_id) for doc_id in range(300, 320)])
    np.testing.assert_allclose(
        capped_model.margins(texts), sampled_model.margins(texts)
    )


def test_scores_all_edge_case_rows(spark, model):
    scored = score_toxicity(corpus(spark, edge_case_rows()), model)
    actual = collect_row_counts(scored, "doc_id", "score")
    assert actual.total() == len(edge_case_rows()) and all(
        0 <= score < 0.5 for _, score in actual
    )
    assert {(900, 0.0), (901, 0.0), (902, 0.0), (None, 0.0)} <= set(actual)
    assert preserved_columns(scored) == set(CONFLICTING_COLUMNS) - {"score"}


def test_drops_nothing_without_toxic_training_examples(spark):
    documents = corpus(spark, rows_from_texts(map(text_of, range(10))))
    empty_df = corpus(spark, [])
    for train_df in (documents, empty_df):
        fitted_model = fit_toxicity(train_df, labels(spark, [(1, 0)]))
        assert drop_toxic(documents, fitted_model).count() == 10
    assert score_toxicity(empty_df, fitted_model).isEmpty()
