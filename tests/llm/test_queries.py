"""Tests that run the audit queries on the stored tables with production settings."""

from __future__ import annotations

import hashlib
import math
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest

from parcelcast.llm import queries
from tests.llm.support import reference_token_ids, load_reference_tokenizer, split_words
from tests.llm.test_embeddings import reference_adjacency_matrix
from tests.llm.test_jaccard import reference_clusters
from tests.llm.test_personal_data import reference_seed_spans
from tests.llm.test_substrings import reference_substring_dedup
from tests.support import to_pandas, read_table, tuples


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4"))


@pytest.fixture(scope="module")
def stored_rows(small):
    table = read_table(small, "documents").sort_by("doc_id")
    return list(
        zip(*(table[name].to_pylist() for name in ("doc_id", "text", "source")))
    )


def test_substring_audit_matches_brute_force(spark, small, stored_rows):
    assert tuples(queries.repeated_substrings(spark, small)) == [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in reference_substring_dedup(
            stored_rows, 200
        )
    ]


def test_personal_data_audit_matches_reference_regexes(spark, small, stored_rows):
    actual = to_pandas(queries.personal_data_spans(spark, small), "doc_id")
    expected_spans = [
        ",".join(
            f"{kind}:{start}:{end}" for start, end, kind in reference_seed_spans(text)
        )
        for _, text, _ in stored_rows
    ]
    assert list(actual.base_sha256) == [
        hashlib.sha256(spans.encode()).hexdigest() for spans in expected_spans
    ]
    assert list(actual.n_email) == [
        spans.count("email") for spans in expected_spans
    ] and any(expected_spans)


def test_toxicity_and_quality_accuracy_on_held_out_data(spark, medium):
    labels = read_table(medium, "labels").to_pandas()
    scores = to_pandas(queries.toxicity_scores(spark, medium))
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in scores.doc_id
    ]
    verdicts = to_pandas(queries.quality_verdicts(spark, medium))
    held_out = scores[scores.held_out].merge(labels).merge(verdicts)
    assert (held_out.predicted == held_out.toxic).mean() > 0.97
    assert (held_out.kept == (held_out.quality == 1))[
        ~held_out.base_failed
    ].mean() > 0.97


def test_duplicate_audits_match_brute_force(spark, small, stored_rows):
    actual = tuples(queries.shingle_duplicates(spark, small))
    assert Counter(actual) == reference_clusters(stored_rows, 4, 85)
    vectors = read_table(small, "embeddings").sort_by("vec_id")["embedding"].to_pylist()
    actual = to_pandas(queries.embedding_duplicates(spark, small), "vec_id")
    assert list(actual.n_links) == list(
        reference_adjacency_matrix(np.array(vectors)).sum(axis=1)
    )


def test_token_index_matches_reference_tokenizer(spark, small, stored_rows):
    tokenizer = load_reference_tokenizer("byte_bpe_50k.json")
    ids = {
        doc_id: reference_token_ids(tokenizer, text, 2)
        for doc_id, text, _ in stored_rows
    }
    sizes = list(map(len, ids.values()))
    expected = zip(
        ids, accumulate(sizes, initial=0), sizes, map(checksum, ids.values())
    )
    assert tuples(queries.token_file_index(spark, small)) == list(expected)


def test_packed_pieces_match_tokenizer_and_use_at_most_one_extra_sequence(
    spark, small, stored_rows
):
    tokenizer = load_reference_tokenizer("word_bpe_49k.json")
    pieces = to_pandas(queries.packed_pieces(spark, small), "doc_id", "piece")
    assert list(pieces.ids_crc32) == [
        checksum(ids[start : start + 2048])
        for ids in (
            reference_token_ids(tokenizer, text, 0) for _, text, _ in stored_rows
        )
        for start in range(0, len(ids), 2048)
    ]
    assert pieces.sequence_id.nunique() <= math.ceil(pieces.length.sum() / 2048) + 1


def test_shards_are_balanced_and_source_mix_meets_targets(spark, small, stored_rows):
    shards = to_pandas(queries.balanced_shards(spark, small), "doc_id")
    assert list(shards.text_crc32) == [
        zlib.crc32(text.encode()) for _, text, _ in stored_rows
    ]
    sizes = shards.groupby("shard")["size"].sum()
    assert (
        len(sizes) == 8 and (sizes - sizes.mean()).abs().max() <= shards["size"].max()
    )

    mix = to_pandas(queries.source_mix(spark, small), "doc_id")
    assert list(mix["size"]) == [len(split_words(text)) for _, text, _ in stored_rows]
    sources = mix.groupby([source for _, _, source in stored_rows])
    assert sources.target.first().sum() == pytest.approx(1.5 * mix["size"].sum())
    assert (
        (sources.taken.sum() - sources.target.first()).abs()
        <= sources["size"].max() / 2
    ).all()
