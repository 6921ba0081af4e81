"""Tests for PII detection and masking. All addresses, numbers and passwords are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter

from parcelcast.llm.personal_data import find_personal_data, mask_personal_data
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    collect_row_counts,
    corpus,
    rows_from_texts,
    edge_case_rows,
    preserved_columns,
)
from tests.support import physical_plan

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_sum = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def reference_seed_spans(text):
    spans = [
        (*match.span(), kind)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[0])


def detect_identifiers(spark, texts, **options):
    rows = find_personal_data(
        corpus(spark, rows_from_texts(texts)), **options
    ).collect()
    return {
        r.text[s.start : s.end] for r in rows for s in r.spans if s.kind == "identifier"
    }


def test_seed_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    parts = [
        *"ab1.@-_+( )é😀\n",
        "4111 1111-1111 1111",
        "10.0.0.255",
        "256",
        "x@y.z",
        "+1 555 0100",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(1_500)]
    texts += ["a@b.c_d@e.f", "0000000000001.2.3.4", "99999999999.2.3.4"]
    rows = rows_from_texts(texts) + edge_case_rows()
    result = find_personal_data(corpus(spark, rows))
    assert collect_row_counts(result, "doc_id", "text", "source") == Counter(rows)
    for row in result.collect():
        seeds = [tuple(span) for span in row.spans if span.kind != "identifier"]
        assert seeds == reference_seed_spans(row.text), row.text
        identifiers = [span for span in row.spans if span.kind == "identifier"]
        assert not any(
            s.start < end and start < s.end
            for s in identifiers
            for start, end, _ in seeds
        )
    assert preserved_columns(result) == set(CONFLICTING_COLUMNS) - {"spans"}
    assert not re.search("Python|Pandas|InArrow", physical_plan(result))


def test_confidence_propagates_one_pattern_per_round(spark):
    emails = [f"user{n}@example.com" for n in range(40)]
    handles = [f"@handle{n}" for n in range(8)]
    texts = [f"Reach me at {value}, please." for value in emails + handles]
    texts += [f"They go by {value}" for value in [*handles, "nick_2041"]]
    texts += [f"Order no. {n}" for n in range(100_000, 100_030)] + [
        f"Order no. {emails[0]}"
    ] * 99
    assert detect_identifiers(spark, texts, rounds=1) == set(handles)
    assert detect_identifiers(spark, texts) == {*handles, "nick_2041"}


def test_masking_replaces_only_detected_spans(spark):
    masked_by_input = {
        "😀 é a.b@example.org, 10.0.0.1 and +1 (555) 010-0199.": "😀 é [EMAIL], [IP] and [PHONE].",
        "4111111111111111": "[CARD]",
        "to 1.2.3.4@example.org now": "to [EMAIL] now",
        'password = "hunter2222" is weak': 'password = "[IDENTIFIER]" is weak',
        "Version 2.0 of 2016-10-31 costs 1,000": "Version 2.0 of 2016-10-31 costs 1,000",
    }
    documents = corpus(spark, rows_from_texts(masked_by_input) + edge_case_rows())
    result = mask_personal_data(documents)
    expected = Counter(rows_from_texts(masked_by_input.values()) + edge_case_rows())
    assert collect_row_counts(result, "doc_id", "text", "source") == expected
    assert result.columns == documents.columns and preserved_columns(result) == set(
        CONFLICTING_COLUMNS
    )


def test_handles_very_long_tokens_and_many_spans(spark):
    texts = [
        "7" * 200_000,
        "a" * 200_000 + "@",
        "a@b" + ".c" * 50_000,
        "10.0.0.1, " * 3_000,
    ]
    rows = [*rows_from_texts(texts), (None, "a@b.c", None), (None, "a@b.c", None)]
    span_counts = find_personal_data(corpus(spark, rows)).selectExpr(
        "doc_id", "size(spans) AS n"
    )
    expected = [(0, 0), (1, 0), (2, 1), (3, 3_000), (None, 1), (None, 1)]
    assert collect_row_counts(span_counts, "doc_id", "n") == Counter(expected)


def test_handles_empty_input(spark):
    assert mask_personal_data(corpus(spark, [])).isEmpty()
