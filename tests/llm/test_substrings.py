from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from parcelcast.llm.arrays import lengths_to_offsets
from parcelcast.llm.substrings import remove_repeated_substrings
from parcelcast.llm.suffix_array import build_suffix_arrays
from tests.llm.support import corpus, rows_from_texts, edge_case_rows, random_text


def reference_substring_dedup(rows, width):
    texts = [(text or "").encode() for _, text, _ in rows]
    window_counts = Counter(
        text[pos : pos + width]
        for text in texts
        for pos in range(len(text) - width + 1)
    )
    for (doc_id, _, _), text in zip(rows, texts):
        mask = bytearray(len(text))
        for pos in range(len(text) - width + 1):
            if window_counts[text[pos : pos + width]] > 1:
                mask[pos : pos + width] = b"x" * width
        spans = tuple(match.span() for match in re.finditer(b"x+", mask))
        yield doc_id, len(text), spans, bytes(
            b for b, is_duplicate in zip(text, mask) if not is_duplicate
        )


def cut(spark, rows, width, **options):
    result = remove_repeated_substrings(corpus(spark, rows), width, **options).collect()
    return [
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.removed)), r.kept_bytes)
        for r in result
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 97, 98, 255]), max_size=60).map(bytes), min_size=1
    )
)
def test_suffix_arrays_equal_sorted_suffixes(texts):
    offsets = lengths_to_offsets([len(text) for text in texts])
    expected = [
        start + pos
        for text, start in zip(texts, offsets)
        for pos in sorted(range(len(text)), key=lambda pos: text[pos:])
    ]
    assert (
        build_suffix_arrays(np.frombuffer(b"".join(texts), np.uint8), offsets).tolist()
        == expected
    )


@pytest.mark.parametrize("options", [{}, {"lane_segments": 2, "block_bytes": 20_000}])
def test_injected_duplicates_and_edge_case_rows_match_brute_force(spark, options):
    rng = random.Random(1)
    passage = random_text(rng, 70)
    base = random_text(rng, 400)
    texts = [
        random_text(rng, 30) + passage[rng.randrange(80) :] + random_text(rng, 30)
        for _ in range(60)
    ]
    texts += [base[:pos] + "#" + base[pos + 1 :] for pos in range(0, len(base), 150)]
    texts += ["ab" * 900, "tail " + "cde" * 70, passage + random_text(rng, 9) + passage]
    rows = rows_from_texts(texts) + edge_case_rows()
    assert Counter(cut(spark, rows, 200, **options)) == Counter(
        reference_substring_dedup(rows, 200)
    )


@pytest.mark.parametrize("width", [1, 13])
def test_finds_dense_matches_with_small_lane_segments(spark, width):
    rng = random.Random(width)
    rows = rows_from_texts(
        "".join(rng.choices("ab", k=rng.randrange(70))) for _ in range(80)
    )
    assert Counter(cut(spark, rows, width, lane_segments=3)) == Counter(
        reference_substring_dedup(rows, width)
    )


def test_removes_overlapping_repeats_within_a_document(spark):
    rng = random.Random(2)
    patterns = (rng.randbytes(20).hex()[: rng.randint(3, 40)] for _ in range(200))
    rows = rows_from_texts(
        f"<{(pattern * 30)[: 30 + len(pattern) + rng.randint(-2, 2)]}>"
        for pattern in patterns
    )
    assert Counter(cut(spark, rows, 30)) == Counter(reference_substring_dedup(rows, 30))


def test_matches_respect_min_length_and_document_boundaries(spark):
    texts = [
        "<0123456789>",
        "(0123456789)",
        "[abcdefghi]",
        "{abcdefghi}",
        "KLMNO",
        "PQRST",
    ]
    actual = {
        row[0]: row[3]
        for row in cut(spark, rows_from_texts([*texts, "KLMNOPQRST"]), 10)
    }
    assert [actual[n].decode() for n in range(7)] == [
        "<>",
        "()",
        *texts[2:],
        "KLMNOPQRST",
    ]


def test_partial_utf8_sequence_becomes_replacement_character(spark):
    result = remove_repeated_substrings(
        corpus(spark, rows_from_texts(["abcdé!", "abcdè?"])), 5
    )
    assert sorted(row.text for row in result.collect()) == ["\ufffd!", "\ufffd?"]


def test_heavily_duplicated_row_matches_brute_force_across_blocks(spark):
    rows = [(None, "the same row again", "a")] * 300 + rows_from_texts(
        ["something else here"]
    )
    assert Counter(cut(spark, rows, 9, block_bytes=2_000)) == Counter(
        reference_substring_dedup(rows, 9)
    )


def test_handles_empty_input(spark):
    assert cut(spark, [], 200) == []
