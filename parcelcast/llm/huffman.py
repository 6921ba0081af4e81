"""Length-limited canonical Huffman codes with table-driven decoding."""

from __future__ import annotations

from functools import cached_property

import numpy as np

from parcelcast.llm.arrays import lengths_to_offsets, run_offsets

MAX_CODE_BITS = 24
CHECKPOINT_TOKENS = 256
WORD_TYPE = np.dtype(">u4")


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits`` for ``counts`` using package-merge."""
    n = len(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or n > 1 << max_bits:
        raise ValueError(
            f"cannot code {n} ids in {max_bits} bits; {MAX_CODE_BITS} is the most"
        )
    if n <= 1:
        return np.ones(n, np.int64)
    order = np.argsort(counts, kind="stable")
    packages, is_leaf = counts[:0], []
    for _ in range(max_bits):
        weights = np.concatenate([counts[order], packages])
        weight_order = np.argsort(weights, kind="stable")
        is_leaf.append(weight_order < n)
        packages = (
            weights[weight_order[: len(weights) // 2 * 2]].reshape(-1, 2).sum(axis=1)
        )
    lengths = np.zeros(n, np.int64)
    n_selected = 2 * n - 2
    for level in reversed(is_leaf):
        n_leaves = level[:n_selected].sum()
        lengths[order[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman code built from token ids and their code lengths.

    Codewords are assigned in ascending order of length, then id. They are written most significant
    bit first, and each block is zero-padded to a multiple of four bytes.
    """

    def __init__(self, token_ids: np.ndarray, lengths: np.ndarray) -> None:
        order = np.lexsort([token_ids, lengths])
        self._token_ids = token_ids[order]
        self._lengths = lengths[order].astype(np.int64)
        self._longest = int(lengths.max(initial=1))

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Return one encoded block and the bit offset of every ``CHECKPOINT_TOKENS``-th id."""
        codewords, lengths = self._encoding_table
        bit_offsets = lengths_to_offsets(lengths.take(ids))[:-1]
        shifted = codewords.take(ids) >> (bit_offsets & 31).view(np.uint64)
        packed = np.bitwise_or.reduceat(shifted, run_offsets(bit_offsets >> 5)[:-1])
        output = np.append(packed >> np.uint64(32), np.uint64(0))
        output[1:] |= packed & np.uint64(0xFFFFFFFF)
        return output.astype(WORD_TYPE).tobytes(), bit_offsets[::CHECKPOINT_TOKENS]

    def decode(self, bits: bytes, checkpoints: np.ndarray, n_tokens: int) -> np.ndarray:
        """Decode ``n_tokens`` ids, starting at the first of the consecutive ``checkpoints``.

        Decoding is vectorized across the segments between checkpoints, one table lookup per id.
        """
        token_ids, lengths = self._decoding_table
        words = np.frombuffer(bits, WORD_TYPE).astype(np.uint64)
        word_pairs = words << np.uint64(32)
        word_pairs[:-1] |= words[1:]
        bit_offsets = checkpoints.astype(np.int64)
        ids = np.empty((min(n_tokens, CHECKPOINT_TOKENS), len(bit_offsets)), np.uint32)
        for row in ids:
            lookahead = word_pairs.take(bit_offsets >> 5, mode="clip") << (
                bit_offsets & 31
            ).view(np.uint64)
            table_indices = (lookahead >> np.uint64(64 - self._longest)).view(np.int64)
            row[:] = token_ids.take(table_indices)
            bit_offsets += lengths.take(table_indices)
        return ids.T.ravel()[:n_tokens]

    @cached_property
    def _encoding_table(self) -> tuple[np.ndarray, np.ndarray]:
        """Lookup table from token id to its codeword (left-aligned in 64 bits) and code length."""
        size = self._token_ids.max(initial=0) + 1
        codewords = np.zeros(size, np.uint64)
        lengths = np.zeros(size, np.int64)
        table_offsets = lengths_to_offsets(1 << (self._longest - self._lengths))[:-1]
        codewords[self._token_ids] = table_offsets.view(np.uint64) << np.uint64(
            64 - self._longest
        )
        lengths[self._token_ids] = self._lengths
        return codewords, lengths

    @cached_property
    def _decoding_table(self) -> tuple[np.ndarray, np.ndarray]:
        """Lookup table from lookahead bits to the token id and length of their leading codeword."""
        n_entries = 1 << (self._longest - self._lengths)
        token_ids = self._token_ids.astype(np.uint32)
        lengths = self._lengths.astype(np.uint8)
        return token_ids.repeat(n_entries), lengths.repeat(n_entries)
