from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
import pytest

from parcelcast.llm.configurations import (
    find_best_configurations,
    pack_best_fit_decreasing,
    pack_histogram,
    round_lp_solution,
    solve_lp_relaxation,
)
from parcelcast.llm.packing import assemble_sequences, pack_documents
from tests.llm.support import (
    corpus,
    reference_token_ids,
    load_reference_tokenizer,
    rows_from_texts,
    edge_case_rows,
    random_text,
    unpack_token_ids,
)
from tests.support import to_pandas

WORD_BPE = "word_bpe_49k.json"


def pack_and_validate(demand):
    sequences, lower_bound = pack_histogram(demand)
    packed = sum(
        n * np.bincount(pieces, minlength=len(demand))
        for pieces, n in sequences.items()
    )
    np.testing.assert_array_equal(packed, demand)
    assert max(map(sum, sequences)) < len(demand) and lower_bound <= sequences.total()
    return sequences.total(), lower_bound


def test_pricing_matches_brute_force():
    prices = np.random.default_rng(1).uniform(0.5, 1.5, 13) * np.arange(13) / 12
    prices[[1, 5]] = 0

    def max_value(capacity):
        return max(
            [
                0,
                *(
                    prices[length] + max_value(capacity - length)
                    for length in range(1, capacity + 1)
                ),
            ]
        )

    configurations = find_best_configurations(prices)
    for length in np.flatnonzero(prices):
        value = max(
            prices[list(pieces)].sum() for pieces in configurations if length in pieces
        )
        assert value == pytest.approx(prices[length] + max_value(12 - length))
    assert max(map(sum, configurations)) <= 12


@pytest.mark.parametrize("n", [100, 10**9])
def test_lp_packing_outperforms_best_fit_decreasing(n):
    demand = np.zeros(101, np.int64)
    demand[[51, 27, 26, 23]] = [6 * n, 6 * n, 6 * n, 12 * n]
    assert pack_best_fit_decreasing(Counter(), demand).total() == 11 * n
    assert pack_and_validate(demand)[0] <= 9 * n * 1.001 + 1


def test_dual_bound_is_tighter_than_token_count_bound():
    demand = np.zeros(101, np.int64)
    demand[[60, 45]] = [1_000, 1_000]
    n_sequences, lower_bound = pack_and_validate(demand)
    assert n_sequences == 1_500 and lower_bound >= 1_495


@pytest.mark.parametrize("n_pieces", [1, 300, 100_000])
def test_lognormal_lengths_pack_close_to_lower_bound(n_pieces):
    lengths = (
        np.random.default_rng(2).lognormal(4.2, 0.7, n_pieces).astype(int) % 256 + 1
    )
    n_sequences, lower_bound = pack_and_validate(np.bincount(lengths, minlength=257))
    assert n_sequences <= 1.002 * lower_bound + 1


@pytest.mark.parametrize("copies", [1, 10**6])
def test_lp_converges_and_reduces_best_fit_optimality_gap(copies):
    lengths = (
        np.random.default_rng(4).lognormal(4.6, 0.7, 100_000).astype(int) % 256 + 1
    )
    demand = np.bincount(lengths, minlength=257) * copies
    solution, lower_bound = solve_lp_relaxation(demand)
    covered = sum(
        n * np.bincount(pieces, minlength=257) for pieces, n in solution.items()
    )
    np.testing.assert_allclose(covered, demand, rtol=0.01)
    assert sum(solution.values()) == pytest.approx(lower_bound, rel=2e-4)
    best_fit_gap = pack_best_fit_decreasing(Counter(), demand).total() - lower_bound
    assert round_lp_solution(solution, demand).total() - lower_bound < best_fit_gap / 5


def test_packs_edge_case_and_duplicate_texts_without_loss_or_overlap(spark):
    rng = random.Random(3)
    tokenizer = load_reference_tokenizer(WORD_BPE)
    texts = [random_text(rng, rng.randrange(50)) for _ in range(200)] + [
        "same text"
    ] * 100
    rows = rows_from_texts([*texts, "a " * 63, "a " * 64]) + edge_case_rows()
    packed = pack_documents(corpus(spark, rows), WORD_BPE, 0, capacity=64)

    expected = Counter(
        (doc_id, start // 64, start, tuple(ids[start : start + 64]))
        for doc_id, text, _ in rows
        for ids in [reference_token_ids(tokenizer, text, 0)]
        for start in range(0, len(ids), 64)
    )
    actual = [
        (r.doc_id, r.piece, r.start, tuple(unpack_token_ids(r.ids)))
        for r in packed.collect()
    ]
    assert Counter(actual) == expected
    pieces = to_pandas(packed, "sequence_id", "offset")
    ends = pieces.groupby("sequence_id").length.cumsum()
    assert ends.max() == 64 and list(pieces.offset) == list(ends - pieces.length)
    assert list(pieces.ids_crc32) == list(map(zlib.crc32, pieces.ids))
    sequences = to_pandas(assemble_sequences(packed), "sequence_id")
    assert list(sequences.sequence_id) == list(range(len(sequences)))
    assert b"".join(sequences.ids) == b"".join(pieces.ids)


def test_handles_empty_input(spark):
    assert pack_documents(corpus(spark, []), WORD_BPE, 0).isEmpty()
