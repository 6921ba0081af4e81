"""Word splitting and shingle hashing for batches of texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from parcelcast.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    mix_hashes,
    combine_chunks,
)


class EncodedWords(NamedTuple):
    """A batch's flattened, dictionary-encoded words: ``codes`` index into ``vocabulary``."""

    codes: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across batches."""
        distinct_words = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words),
            np.uint64,
            len(distinct_words),
        )
        return hashes.take(self.codes)


def split_words(texts: pa.Array | pa.ChunkedArray) -> EncodedWords:
    """Split non-null texts on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(combine_chunks(texts))
    encoded = word_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
    empty_indices = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
    offsets -= empty_indices.searchsorted(offsets)
    return EncodedWords(np.delete(codes, empty_indices), offsets, encoded.dictionary)


def count_remaining_words(offsets: np.ndarray) -> np.ndarray:
    """Count the words from each position to the end of its text, inclusive."""
    return offsets[1:].take(offsets_to_parent_indices(offsets)) - np.arange(offsets[-1])


def hash_shingles(
    word_hashes: np.ndarray, n_remaining: np.ndarray, width: int
) -> np.ndarray:
    """Hash the ``width``-word shingle starting at each word, truncated to ``n_remaining`` words."""
    hashes = word_hashes.copy()
    for step in range(1, width):
        hashes = mix_hashes(hashes)
        np.add(
            hashes[:-step],
            word_hashes[step:],
            out=hashes[:-step],
            where=n_remaining[:-step] > step,
        )
    return mix_hashes(hashes)
