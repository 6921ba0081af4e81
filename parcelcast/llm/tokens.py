"""Tokenize text with a ``tokenizers`` file, caching the token ids of each distinct word."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, models, pre_tokenizers

from parcelcast.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    slice_by_text_bytes,
)
from parcelcast.workers import settle_worker

# Token id columns are binary, with each id stored as a little-endian unsigned 32-bit integer.
ID_TYPE = np.dtype("<u4")

BATCH_BYTES = 4 << 20
TOKENIZER_CALL_BYTES = 4 << 10
CACHE_BYTES = 64 << 20

SPACE, NEWLINE = b" \n"
PUNCTUATION = ".,;:!?"
# Lead bytes of all two- and three-byte UTF-8 whitespace characters.
TWO_BYTE_SPACE_LEAD = 0xC2
THREE_BYTE_SPACE_LEADS = (0xE1, 0xE2, 0xE3)
# A word the byte-level pre-tokenizer never splits: Latin, Greek or Cyrillic letters after a space.
PLAIN_WORD_PATTERN = "^[ \n][A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁ]+$"
# Byte-level BPE's byte-to-character mapping: a space becomes U+0120 and a newline U+010A.
UNPRINTABLE = [*range(33), *range(127, 161), 173]
BYTE_TO_UNICODE = np.array(
    [
        256 + UNPRINTABLE.index(byte) if byte in UNPRINTABLE else byte
        for byte in range(256)
    ],
    "<u2",
)
# Matches tokens that could span two plain words. No letter in a plain word has lead byte 0xC2.
WORD_BOUNDARY_PATTERN = re.compile("(?<!Â)[^ĠĊĉč][ĠĊ]")
PROBE_TEXT = "It's one  of the 1,024.\n\n In\tÉté  \xa0 \u2003 a - (b) 漢字 ΟΔΟΣ e \u0301 the end. \n"


class WordEncoder:
    """Caching encoder whose ids match tokenizing whole texts without adding special tokens.

    Texts are split before each space that follows a non-whitespace character, and each word's ids
    are cached, up to ``CACHE_BYTES``. If splitting changes the tokenizer's output, texts are encoded
    whole. Byte-level BPE can also split before newlines and punctuation, for far fewer cache misses.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._token_bytes = _bytes_per_token(tokenizer)
        self._cuts_marks = self._token_bytes is not None and _splits_at_delimiters(
            tokenizer
        )
        self._merger = (
            _build_merges_only_tokenizer(tokenizer) if self._cuts_marks else None
        )
        self._forget()
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        probe = " ".join([PROBE_TEXT, *added_tokens, PROBE_TEXT])
        self._cuts_words = True
        expected = tokenizer.encode(probe, add_special_tokens=False).ids
        self._cuts_words = (
            self.encode(pa.array([probe]), 0)[0][:-1].tolist() == expected
        )

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids, with ``eos_id`` after each text, and per-text offsets."""
        data, offsets = flatten_bytes(texts)
        splits = offsets
        if self._cuts_words:
            delimiter_starts = _find_delimiter_starts(data) if self._cuts_marks else ()
            splits = np.sort(
                np.concatenate([offsets, *delimiter_starts, _find_word_starts(data)]),
                kind="stable",
            )
        words = to_binary_array(data, splits).dictionary_encode()
        encoded = self._ids_of(words.dictionary).take(words.indices)
        token_offsets = lengths_to_offsets(encoded.value_lengths().to_numpy())[
            splits.searchsorted(offsets)
        ]
        ids = np.insert(encoded.flatten().to_numpy(), token_offsets[1:], eos_id)
        return ids.astype(ID_TYPE, copy=False), token_offsets + np.arange(
            len(token_offsets)
        )

    def encode_batches(
        self, batches: Iterator[pa.RecordBatch], eos_id: int
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield documents in batches of bounded size, with their token ids and offsets."""
        for batch in batches:
            for chunk in slice_by_text_bytes(batch["text"], BATCH_BYTES):
                yield batch[chunk], *self.encode(batch["text"][chunk], eos_id)
                # Otherwise Arrow retains the memory of every earlier copy of the growing cache.
                pa.default_memory_pool().release_unused()

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > CACHE_BYTES:
            self._forget()
        # Build the hash table on the batch's words, which are far fewer than the cached ones.
        batch_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        uncached_words = words.take(misses)
        can_concat = (
            _can_concatenate(uncached_words, self._cuts_marks) & self._cuts_words
        )
        is_plain = np.zeros(len(misses), bool)
        if self._merger is not None:
            is_plain = np.asarray(
                pc.match_substring_regex(
                    uncached_words.view(pa.string()), PLAIN_WORD_PATTERN
                )
            )
            is_plain = is_plain & can_concat
        misses = np.concatenate(
            [misses[is_plain], misses[can_concat & ~is_plain], misses[~can_concat]]
        )
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = words.take(misses)
        n_plain = int(is_plain.sum())
        n_concat = int(can_concat.sum())
        groups = [
            (self._tokenize_plain, new_words[:n_plain]),
            (self._tokenize_joined, new_words[n_plain:n_concat]),
            (self._tokenize_each, new_words[n_concat:]),
        ]
        ids = [
            tokenize(group[chunk])
            for tokenize, group in groups
            for chunk in slice_by_text_bytes(group, TOKENIZER_CALL_BYTES)
        ]
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, *ids])
        return self._ids.take(cache_indices)

    def _tokenize_plain(self, words: pa.Array) -> pa.Array:
        """Encode plain words without pre-tokenization, which costs as much as the BPE merges."""
        data, offsets = flatten_bytes(words)
        text = BYTE_TO_UNICODE.take(data).tobytes().decode("utf-16-le")
        [encoding] = self._merger.encode_batch_fast([text], add_special_tokens=False)
        ids = np.fromiter(encoding.ids, np.uint32, len(encoding))
        return to_list_array(
            ids, lengths_to_offsets(self._token_bytes.take(ids)).searchsorted(offsets)
        )

    def _tokenize_joined(self, words: pa.Array) -> pa.Array:
        """Encode words as one concatenated text (twice as fast), then split the ids by offset.

        Skips the tokenizer's offset tracking when offsets can be derived from token byte lengths.
        """
        data, offsets = flatten_bytes(words)
        text = data.tobytes().decode()
        if self._token_bytes is not None:
            [encoding] = self._tokenizer.encode_batch_fast(
                [text], add_special_tokens=False
            )
            ids = np.fromiter(encoding.ids, np.uint32, len(encoding))
            token_starts = lengths_to_offsets(self._token_bytes.take(ids))
            if token_starts[-1] == len(data):
                return to_list_array(ids, token_starts.searchsorted(offsets))
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        token_starts = np.fromiter(
            map(itemgetter(0), encoding.offsets), np.int64, len(encoding)
        )
        word_starts = lengths_to_offsets(
            pc.utf8_length(words.view(pa.string())).to_numpy()
        )
        return to_list_array(
            np.array(encoding.ids, np.uint32), token_starts.searchsorted(word_starts)
        )

    def _tokenize_each(self, words: pa.Array) -> pa.Array:
        word_list = words.view(pa.string()).to_pylist()
        encoding = self._tokenizer.encode(
            word_list, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return to_list_array(np.array(encoding.ids, np.uint32), offsets)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.uint32())
        )


def make_encoder_provider(
    spark: SparkSession, tokenizer_file: str
) -> Callable[[], WordEncoder]:
    """Return a getter for the per-worker encoder, whose cache is reused across tasks.

    Only the submitting machine needs the file. A relative path is resolved against
    ``$TOKENIZER_DIR`` if set. The broadcast size scales with the vocabulary.
    """
    path = Path(os.environ.get("TOKENIZER_DIR", "")) / tokenizer_file
    tokenizer_broadcast = spark.sparkContext.broadcast(
        {"definition": path.read_bytes()}
    )

    def get_encoder() -> WordEncoder:
        settle_worker()
        worker_state = tokenizer_broadcast.value
        if "encoder" not in worker_state:
            # Each task has one core, so the tokenizer's own threads would only add overhead.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            worker_state["encoder"] = WordEncoder(
                Tokenizer.from_buffer(worker_state["definition"])
            )
        return worker_state["encoder"]

    return get_encoder


def _bytes_per_token(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return each token id's minimum byte length, or None unless this is plain byte-level BPE."""
    model = tokenizer.model
    pre_tokenizer = tokenizer.pre_tokenizer
    if not isinstance(model, models.BPE) or not isinstance(
        pre_tokenizer, pre_tokenizers.ByteLevel
    ):
        return None
    markers = model.unk_token, model.continuing_subword_prefix, model.end_of_word_suffix
    changes_text = tokenizer.normalizer is not None or pre_tokenizer.add_prefix_space
    if changes_text or any(markers) or model.byte_fallback:
        return None
    sizes = {
        token_id: len(token) for token, token_id in tokenizer.get_vocab(False).items()
    }
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        size = len(token.content.encode())
        sizes[token_id] = min(size, sizes.get(token_id, size))
    lengths = np.zeros(max(sizes, default=0) + 1, np.int64)
    lengths[list(sizes)] = list(sizes.values())
    return lengths


def _splits_at_delimiters(tokenizer: Tokenizer) -> bool:
    """Check that no byte-level token can span a boundary from :func:`_find_delimiter_starts`."""
    added_chars = "".join(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    return tokenizer.pre_tokenizer.use_regex and set(added_chars).isdisjoint(
        PUNCTUATION + "\n"
    )


def _build_merges_only_tokenizer(tokenizer: Tokenizer) -> Tokenizer | None:
    """Build a tokenizer from the BPE merges alone, if they preserve plain word boundaries."""
    model = tokenizer.model
    vocabulary = tokenizer.get_vocab(False)
    has_all_bytes = vocabulary.keys() >= set(pre_tokenizers.ByteLevel.alphabet())
    added_tokens = (
        token.content.strip() for token in tokenizer.get_added_tokens_decoder().values()
    )
    if (
        model.ignore_merges
        or not has_all_bytes
        or any(not content or content.isalpha() for content in added_tokens)
    ):
        return None
    return (
        None if any(map(WORD_BOUNDARY_PATTERN.search, vocabulary)) else Tokenizer(model)
    )


def _find_delimiter_starts(data: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the offsets of newlines after non-whitespace, and of punctuation marks after a-z."""
    newlines = np.flatnonzero(data == NEWLINE)
    yield newlines[_follows_non_whitespace(data, newlines)]
    for delimiter in PUNCTUATION.encode():
        positions = np.flatnonzero(data == delimiter)
        prev_bytes = data.take(positions - 1, mode="clip")
        yield positions[(prev_bytes >= ord("a")) & (prev_bytes <= ord("z"))]


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    spaces = np.flatnonzero(data == SPACE)
    return spaces[_follows_non_whitespace(data, spaces)]


def _can_concatenate(words: pa.Array, split_on_newlines: bool) -> np.ndarray:
    """Return a mask of the words whose boundaries are preserved when concatenated in any order."""
    data, offsets = flatten_bytes(words)
    data = np.append(data, np.uint8(0))
    separators = [SPACE, NEWLINE] if split_on_newlines else [SPACE]
    starts_with_separator = np.isin(data[offsets[:-1]], separators) & (
        np.diff(offsets) > 0
    )
    return starts_with_separator & _follows_non_whitespace(data, offsets[1:])


def _follows_non_whitespace(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return a mask of the positions whose preceding character is definitely not whitespace."""
    last = data.take(positions - 1, mode="clip")
    is_non_whitespace = last > SPACE
    multibyte_indices = np.flatnonzero(last >= 0x80)
    second_last, third_last = (
        data.take(positions[multibyte_indices] - lookback, mode="clip")
        for lookback in (2, 3)
    )
    may_be_whitespace = (second_last == TWO_BYTE_SPACE_LEAD) | np.isin(
        third_last, THREE_BYTE_SPACE_LEADS
    )
    is_non_whitespace[multibyte_indices[may_be_whitespace]] = False
    return is_non_whitespace
