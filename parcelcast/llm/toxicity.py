"""Toxicity scoring with two Kneser-Ney language models, trained on toxic and non-toxic text.

A text's margin is its mean log-likelihood ratio per word. Over the full vocabulary, the margin
would mostly reflect the topics and languages of the few toxic examples. So only words and stems
significantly more frequent in toxic text get their own symbols; the rest map to the unknown symbol.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelcast.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    offsets_to_parent_indices,
    run_offsets,
    slice_by_text_bytes,
)
from parcelcast.llm.documents import sample_labelled_texts, text_or_empty
from parcelcast.llm.kneser_ney import (
    UNKNOWN_SYMBOL,
    SYMBOL_BITS,
    KneserNeyModel,
    fit_class_models,
    extract_ngrams,
)
from parcelcast.llm.storing import Store, scratch_tables
from parcelcast.llm.words import EncodedWords, split_words

logger = logging.getLogger(__name__)

MAX_TERMS = (1 << SYMBOL_BITS) - UNKNOWN_SYMBOL - 1
# A term is a word or a stem (a prefix plus a hyphen). Each word maps to its highest-ranked term.
STEM_LENGTHS = (6, 5, 4, 3)
STEM_MARKER = "-"
# A term must be at least MIN_RATIO times as frequent in toxic text, at this Wilson z-score.
MIN_RATIO = 3.0
WILSON_Z_SCORE = 4.0

MARGIN_BIN_WIDTH = 0.001
RIDGE_PENALTY = 1e-4
NEWTON_STEPS = 50

# Maps each non-alphanumeric ASCII byte to a space.
SEPARATOR_TO_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class ToxicityModel:
    """The two language models and the logistic calibration that maps a margin to a score.

    Model size is bounded by ``MAX_TERMS`` and the ``max_ngrams`` argument of :func:`fit_toxicity`.
    """

    terms: pa.Array
    toxic: KneserNeyModel
    ordinary: KneserNeyModel
    slope: float = 1.0
    intercept: float = 0.0

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return each text's mean log-likelihood ratio per word, or NaN if it has no words."""
        ngrams, offsets = _texts_to_ngrams(texts, self.terms)
        encoded = pa.array(ngrams).dictionary_encode()
        distinct_ngrams = encoded.dictionary.to_numpy()
        log_ratios = self.toxic.log_probabilities(
            distinct_ngrams
        ) - self.ordinary.log_probabilities(distinct_ngrams)
        totals = np.bincount(
            offsets_to_parent_indices(offsets),
            log_ratios.take(encoded.indices.to_numpy()),
            len(texts),
        )
        n_words = np.diff(offsets)
        return totals / np.where(n_words > 0, n_words, np.nan)

    def score(self, text: Column) -> Column:
        """Return the probability that a text is toxic, or 0 if it has no words."""

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            margins = np.concatenate(
                [self.margins(texts[chunk]) for chunk in slice_by_text_bytes(texts)]
            )
            return pa.array(
                np.nan_to_num(_sigmoid(self.slope * margins + self.intercept))
            )

        return toxicity(text)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    *,
    max_examples: int = 500_000,
    max_ngrams: int = 1_000_000,
    discount: float = 0.75,
) -> ToxicityModel:
    """Fit a toxicity model on up to ``max_examples`` documents labelled 0 or 1 in ``labels``.

    The sample is halved, with a warning, while it has more than ``max_ngrams`` distinct trigrams or
    ``MAX_TERMS`` terms. Downsampling instead of pruning keeps all of the sample's counts, since
    Kneser-Ney smoothing depends on rare trigrams.

    Null labels and ids are skipped. Texts are deduplicated and count as toxic if any duplicate is
    labelled toxic. Without toxic examples, the model classifies everything as non-toxic.
    """
    if not 0 < discount < 1 or min(max_examples, max_ngrams) < 1:
        raise ValueError(
            "the discount must lie between 0 and 1, and the bounds must be positive"
        )
    with scratch_tables(documents.sparkSession, "toxicity") as store:
        while True:
            examples = store(
                sample_labelled_texts(documents, labels, label_col, max_examples)
            )
            if sample_counts := _count_sample_ngrams(examples, max_ngrams, store):
                break
            max_examples = min(max_examples, examples.count()) // 2
            logger.warning(
                "the toxicity model is too large; trying %d examples", max_examples
            )
        terms, ngram_table = sample_counts
        ngrams, *counts = (column.to_numpy() for column in ngram_table)
        model = ToxicityModel(
            terms, *fit_class_models(ngrams, counts, len(terms) + 1, discount)
        )
        return _calibrate(model, examples)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column in [0, 1], computed solely from each document's full text.

    Null texts and texts without words score 0. All rows are preserved regardless of id, as are all
    columns except an existing ``score``, which is overwritten. Empty input returns no rows.
    """
    return documents.withColumn("score", model.score(text_or_empty()))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all columns unchanged."""
    return documents.filter(model.score(text_or_empty()) < threshold)


def _words(texts: pa.Array) -> EncodedWords:
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    return split_words(
        to_binary_array(SEPARATOR_TO_SPACE.take(data), offsets).view(pa.string())
    )


def _texts_to_ngrams(texts: pa.Array, terms: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    codes, offsets, vocabulary = _words(texts)
    stems = (pc.utf8_slice_codeunits(vocabulary, 0, length) for length in STEM_LENGTHS)
    forms = [
        vocabulary,
        *(pc.binary_join_element_wise(stem, STEM_MARKER, "") for stem in stems),
    ]
    term_indices = pc.min_element_wise(
        *(pc.index_in(form, terms) for form in forms)
    ).fill_null(-1)
    symbols = term_indices.to_numpy().astype(np.int64) + UNKNOWN_SYMBOL + 1
    return extract_ngrams(symbols.take(codes), offsets), offsets


def _iter_labelled_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        for chunk in slice_by_text_bytes(batch["text"]):
            yield batch["text"][chunk], batch["label"][chunk].to_numpy(
                zero_copy_only=False
            )


def _count_sample_ngrams(
    examples: DataFrame, max_ngrams: int, store: Store
) -> tuple[pa.Array, pa.Table] | None:
    """Return the selected terms and per-class trigram counts, or None if either exceeds its limit."""
    word_counts = examples.mapInArrow(
        _count_document_frequencies, "key string, toxic long, ordinary long"
    )
    terms = _select_discriminative_terms(
        store(_sum_class_counts(word_counts)), MAX_TERMS + 1
    )
    if len(terms) > MAX_TERMS:
        return None

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, is_toxic in _iter_labelled_slices(batches):
            ngrams, offsets = _texts_to_ngrams(texts, terms)
            encoded = pa.array(ngrams).dictionary_encode()
            codes = encoded.indices.to_numpy()
            yield _count_by_class(
                encoded.dictionary, codes, is_toxic[offsets_to_parent_indices(offsets)]
            )

    ngram_counts = examples.mapInArrow(
        count_ngrams, "key long, toxic long, ordinary long"
    )
    ngram_table = _sum_class_counts(ngram_counts).limit(max_ngrams + 1).toArrow()
    return (terms, ngram_table) if len(ngram_table) <= max_ngrams else None


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the documents containing each word, per class."""
    for texts, is_toxic in _iter_labelled_slices(batches):
        codes, offsets, vocabulary = _words(texts)
        doc_word_pairs = np.sort(offsets_to_parent_indices(offsets) << 32 | codes)
        doc_word_pairs = doc_word_pairs[run_offsets(doc_word_pairs)[:-1]]
        yield _count_by_class(
            vocabulary, doc_word_pairs & 0xFFFFFFFF, is_toxic[doc_word_pairs >> 32]
        )


def _count_by_class(
    keys: pa.Array, codes: np.ndarray, is_toxic: np.ndarray
) -> pa.RecordBatch:
    non_toxic, toxic = (
        np.bincount(2 * codes + is_toxic, minlength=2 * len(keys)).reshape(-1, 2).T
    )
    return pa.record_batch({"key": keys, "toxic": toxic, "ordinary": non_toxic})


def _sum_class_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("key").agg(
        *(F.sum(name).alias(name) for name in ("toxic", "ordinary"))
    )


def _select_discriminative_terms(word_counts: DataFrame, limit: int) -> pa.Array:
    """Return the terms whose toxic proportion has a high Wilson lower bound, highest first."""
    total_toxic, total_non_toxic = word_counts.agg(
        F.sum("toxic"), F.sum("ordinary")
    ).first()
    if not total_toxic:
        return pa.array([], pa.string())
    threshold = MIN_RATIO * total_toxic / (MIN_RATIO * total_toxic + total_non_toxic)
    stems = [
        F.when(
            F.length("key") >= n, F.concat(F.substring("key", 1, n), F.lit(STEM_MARKER))
        )
        for n in STEM_LENGTHS
    ]
    term_counts = word_counts.withColumn(
        "key", F.explode(F.array("key", *stems))
    ).dropna()
    toxic = F.col("toxic").cast("double")
    non_toxic = F.col("ordinary")
    z = WILSON_Z_SCORE
    spread = z * F.sqrt(F.try_divide(toxic * non_toxic, toxic + non_toxic) + z * z / 4)
    lower_bound = (toxic + z * z / 2 - spread) / (toxic + non_toxic + z * z)
    ranked_terms = (
        _sum_class_counts(term_counts)
        .filter(lower_bound >= threshold)
        .orderBy(lower_bound.desc(), "key")
    )
    return pa.array(
        [row.key for row in ranked_terms.limit(limit).collect()], pa.string()
    )


def _calibrate(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    """Fit the logistic calibration with Newton's method on a histogram of training margins."""

    def count_margins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, is_toxic in _iter_labelled_slices(batches):
            bins, codes = np.unique_inverse(
                np.round(model.margins(texts) / MARGIN_BIN_WIDTH)
            )
            yield _count_by_class(pa.array(bins * MARGIN_BIN_WIDTH), codes, is_toxic)

    margin_counts = examples.mapInArrow(
        count_margins, "key double, toxic long, ordinary long"
    )
    # A non-toxic pseudocount keeps scores below 0.5 when there is no evidence.
    histogram = [
        (0.0, 0, 1),
        *sorted(_sum_class_counts(margin_counts.dropna()).collect()),
    ]
    margins, toxic, non_toxic = np.array(histogram).T
    features = np.column_stack([margins, np.ones(len(margins))])
    weights = np.zeros(2)
    for _ in range(NEWTON_STEPS):
        expected = (toxic + non_toxic) * (scores := _sigmoid(features @ weights))
        gradient = features.T @ (expected - toxic) + RIDGE_PENALTY * weights
        hessian = (
            features.T * expected * (1 - scores)
        ) @ features + RIDGE_PENALTY * np.eye(2)
        weights -= np.linalg.solve(hessian, gradient) / 2
    return replace(model, slope=float(weights[0]), intercept=float(weights[1]))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits.clip(-700, 700)))
