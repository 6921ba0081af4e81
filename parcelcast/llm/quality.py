"""Document quality filtering using heuristic metrics and a boilerplate line labeller.

A conditional random field (CRF) labels each non-blank line as content or boilerplate. Features
depend only on the line and its document, so scoring a corpus takes one pass and no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelcast.llm.arrays import (
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_offsets,
    mix_hashes,
    segment_sums,
    slice_by_text_bytes,
)
from parcelcast.llm.crf import LinearChainCRF, fit_crf
from parcelcast.llm.documents import (
    sample_labelled_texts,
    temp_column_name,
    text_or_empty,
)
from parcelcast.llm.words import hash_shingles, split_words, count_remaining_words

REPEAT_WORDS = 5
# Training treats a line as boilerplate if it appears in at least this many distinct texts or
# belongs to a low-quality document.
BOILERPLATE_MIN_TEXTS = 3
TRAINING_CHAIN_LINES = 32

# UTF-8 byte classes. Unlisted bytes are lowercase letters or lead bytes of non-ASCII characters.
BYTE_CLASSES = {
    "space": b" \t\n\v\f\r",
    "continuation": bytes(range(0x80, 0xC0)),
    "symbol": b"#*$%&|<>",
    "capital": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "stop": b".,",
    "mark": b"!\"'()+-/:;=?@[\\]^_`{}~",
}
BYTE_CLASS_LOOKUP = np.array(
    [
        next(
            (
                class_id
                for class_id, members in enumerate(BYTE_CLASSES.values())
                if byte in members
            ),
            len(BYTE_CLASSES),
        )
        for byte in range(256)
    ],
    np.uint8,
)
SYMBOL_CLASS = list(BYTE_CLASSES).index("symbol")
N_FEATURES = 12

EXAMPLE_SCHEMA = "label boolean, text_hash long, number long, chars long, line string, features array<double>"
METRIC_TYPES = {
    "n_words": "long",
    "word_chars": "long",
    "n_symbols": "long",
    "n_dup_lines": "long",
    "n_repeat_words": "long",
    "content_share": "double",
    "boilerplate_lines": "array<long>",
}


class _ParsedLines(NamedTuple):
    """Non-blank lines with their zero-based line numbers, counts and features."""

    texts: pa.Array
    offsets: np.ndarray
    numbers: np.ndarray
    counts: dict[str, np.ndarray]
    features: np.ndarray


def fit_line_labeller(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    *,
    max_examples: int = 5_000,
    max_lines: int = 50_000,
) -> LinearChainCRF:
    """Fit a CRF on at most ``max_lines`` lines from ``max_examples`` documents labelled 1 or 0.

    Line labels are inferred from document labels: lines in high-quality documents count as content
    unless they are shared with other texts. Null labels are skipped. With no training examples,
    the model labels every line as content.
    """

    def extract_line_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_text_bytes(batch["text"]):
                lines = _parse_lines(batch["text"][chunk])
                rows = (
                    batch[chunk]
                    .drop_columns("text")
                    .take(offsets_to_parent_indices(lines.offsets))
                )
                feature_offsets = np.arange(len(rows) + 1) * N_FEATURES
                features = to_list_array(lines.features.ravel(), feature_offsets)
                line_columns = [
                    lines.numbers,
                    lines.counts["word_chars"],
                    lines.texts,
                    features,
                ]
                names = [*rows.column_names, "number", "chars", "line", "features"]
                yield pa.record_batch([*rows.columns, *line_columns], names)

    sample = (
        sample_labelled_texts(documents, labels, label_col, max_examples)
        .withColumn("text_hash", F.xxhash64("text"))
        .mapInArrow(extract_line_features, EXAMPLE_SCHEMA)
        .withColumn("line", F.xxhash64("line"))
        .orderBy("text_hash", "number")
        .limit(max_lines)
        .toArrow()
    )
    offsets = run_offsets(sample["text_hash"].to_numpy())
    is_chain_start = concat_ranges(0, np.diff(offsets)) % TRAINING_CHAIN_LINES == 0
    features = pc.list_flatten(sample["features"]).to_numpy().reshape(-1, N_FEATURES)
    chain_offsets = np.append(np.flatnonzero(is_chain_start), len(sample))
    return fit_crf(features, _infer_line_labels(sample, offsets), chain_offsets)


def assess_quality(
    documents: DataFrame,
    labeller: LinearChainCRF,
    *,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    min_content_share: float = 0.5,
) -> DataFrame:
    """Add document-level quality metrics, line labels and a ``kept`` flag.

    - ``n_words`` and ``word_chars``: counts of ASCII-whitespace-delimited words and their code points.
    - ``n_symbols``: number of characters in ``#*$%&|<>``.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words covered by a 5-gram that repeats within the text.
    - ``boilerplate_lines``: zero-based line numbers of the boilerplate lines.
    - ``content_share``: fraction of ``word_chars`` in non-boilerplate lines.
    - ``base_failed``: the text has fewer than ``min_words`` words or too many repeated words.
    - ``kept``: the base rules pass and the content share is at least ``min_content_share``.

    Null or empty texts get 0 for every count and are not kept. Results depend only on each row's
    text, so ids and duplicate rows have no effect. Existing columns with these names are
    overwritten and all others are preserved. Empty input returns no rows.
    """

    @F.arrow_udf(
        ", ".join(f"{name} {data_type}" for name, data_type in METRIC_TYPES.items())
    )
    def metrics_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _compute_metrics(texts[chunk], labeller)
                for chunk in slice_by_text_bytes(texts)
            ]
        )

    metrics_col = temp_column_name("measures")
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    return (
        documents.withColumn(metrics_col, metrics_udf(text_or_empty()))
        .withColumns({name: F.col(metrics_col)[name] for name in METRIC_TYPES})
        .withColumn("base_failed", (F.col("n_words") < min_words) | is_repetitive)
        .withColumn(
            "kept",
            ~F.col("base_failed") & (F.col("content_share") >= min_content_share),
        )
        .drop(metrics_col)
    )


def _compute_metrics(texts: pa.Array, labeller: LinearChainCRF) -> pa.Array:
    lines = _parse_lines(texts)
    is_content = labeller.decode(lines.features, lines.offsets)
    totals = {
        name: segment_sums(counts, lines.offsets)
        for name, counts in lines.counts.items()
    }
    content_chars = segment_sums(lines.counts["word_chars"] * is_content, lines.offsets)
    boilerplate_lines = to_list_array(
        lines.numbers[~is_content], lengths_to_offsets(~is_content)[lines.offsets]
    )
    columns = [
        *totals.values(),
        content_chars / totals["word_chars"].clip(min=1),
        boilerplate_lines,
    ]
    return pa.StructArray.from_arrays(columns, list(METRIC_TYPES))


def _parse_lines(texts: pa.Array) -> _ParsedLines:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    line_offsets = lengths_to_offsets(lines_by_text.value_lengths().to_numpy())
    words = split_words(lines)
    class_counts = _count_byte_classes(lines)
    is_duplicate = np.ones(len(lines), bool)
    dedup_keys = (
        offsets_to_parent_indices(line_offsets) << 32
        | lines.dictionary_encode().indices.to_numpy()
    )
    is_duplicate[np.unique(dedup_keys, return_index=True)[1]] = False
    is_repeated_word = _flag_repeated_words(words.hashes(), words.offsets[line_offsets])
    counts = {
        "n_words": np.diff(words.offsets),
        "word_chars": class_counts[:, SYMBOL_CLASS:].sum(axis=1),
        "n_symbols": class_counts[:, SYMBOL_CLASS],
        "n_dup_lines": is_duplicate,
        "n_repeat_words": segment_sums(is_repeated_word, words.offsets),
    }

    has_word = counts["n_words"] > 0
    counts = {name: values[has_word] for name, values in counts.items()}
    offsets = lengths_to_offsets(has_word)[line_offsets]
    line_numbers = concat_ranges(0, np.diff(line_offsets))[has_word]
    n_distinct = _count_distinct_words(words.codes, words.offsets)[has_word]
    features = _features(counts, class_counts[has_word], n_distinct, offsets)
    return _ParsedLines(lines.filter(has_word), offsets, line_numbers, counts, features)


def _count_byte_classes(lines: pa.Array) -> np.ndarray:
    data, offsets = flatten_bytes(lines)
    n_classes = len(BYTE_CLASSES) + 1
    bin_indices = np.repeat(np.arange(len(lines)) * n_classes, np.diff(offsets))
    bin_indices += BYTE_CLASS_LOOKUP[data]
    return np.bincount(bin_indices, minlength=len(lines) * n_classes).reshape(
        -1, n_classes
    )


def _flag_repeated_words(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Flag words covered by a shingle of ``REPEAT_WORDS`` words that repeats within its text."""
    n_remaining = count_remaining_words(offsets)
    keys = mix_hashes(
        hash_shingles(hashes, n_remaining, REPEAT_WORDS)
    ) + offsets_to_parent_indices(offsets).view(np.uint64)
    starts = np.flatnonzero(n_remaining >= REPEAT_WORDS)
    sorted_keys = np.sort(keys[starts])
    duplicate_keys = pa.array(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
    starts = starts[
        pc.is_in(keys[starts], duplicate_keys).to_numpy(zero_copy_only=False)
    ]
    is_repeated = np.zeros(len(hashes), bool)
    is_repeated[starts[:, None] + np.arange(REPEAT_WORDS)] = True
    return is_repeated


def _count_distinct_words(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    line_word_keys = np.sort(offsets_to_parent_indices(offsets) << 32 | codes)
    return np.diff(run_offsets(line_word_keys).searchsorted(offsets))


def _features(
    counts: dict[str, np.ndarray],
    class_counts: np.ndarray,
    n_distinct: np.ndarray,
    offsets: np.ndarray,
) -> np.ndarray:
    n_words = counts["n_words"]
    n_chars = counts["word_chars"].clip(min=1)
    features = [
        np.ones(len(n_chars)),
        np.log(n_words / 20),
        np.log(n_chars / n_words / 5),
        np.sqrt(class_counts[:, SYMBOL_CLASS:-1] / n_chars[:, None]),
        1 - n_distinct / n_words,
        counts["n_repeat_words"] / n_words,
        counts["n_dup_lines"],
        n_chars / segment_sums(n_chars, offsets)[offsets_to_parent_indices(offsets)],
    ]
    return np.column_stack(features)


def _infer_line_labels(sample: pa.Table, offsets: np.ndarray) -> np.ndarray:
    """Return a training label per line: 1 for content, 0 for boilerplate.

    A text made up mostly of shared lines is a near-duplicate, so its shared lines also inherit the
    document label.
    """
    text_indices = offsets_to_parent_indices(offsets)
    n_chars = sample["chars"].to_numpy()
    line_codes = np.unique_inverse(sample["line"].to_numpy()).inverse_indices
    n_texts = np.bincount(np.unique(line_codes << 32 | text_indices) >> 32)
    is_shared = n_texts[line_codes] >= BOILERPLATE_MIN_TEXTS
    is_near_duplicate = 2 * segment_sums(n_chars * is_shared, offsets) > segment_sums(
        n_chars, offsets
    )
    return (
        sample["label"].to_numpy() & (~is_shared | is_near_duplicate[text_indices])
    ).astype(np.int64)
