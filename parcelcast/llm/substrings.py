"""Exact substring deduplication across a corpus using suffix arrays.

A corpus-wide suffix array would not fit in memory, so the work is partitioned by content. A
window's anchor (minimizer) is the minimum hash over its substrings of one third its length.
Identical windows have the same anchor. Adjacent windows usually share an anchor too, so they are
shuffled together as one segment.

1. Count anchors across the corpus and shuffle segments with a shared anchor to its bucket (lane).
2. Build a suffix array per lane, in which identical windows are adjacent.
3. Frequent anchors are salted across several lanes. Each of these lanes emits a 128-bit digest per
   distinct window, to detect windows whose duplicates are all in other lanes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelcast.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_offsets,
    slice_by_size,
    mix_hashes,
    segment_sums,
    rebatch_by_key,
)
from parcelcast.llm.blocks import BLOCK_BYTES, BlockProcessor
from parcelcast.llm.storing import stored
from parcelcast.llm.suffix_array import build_suffix_arrays

MAX_SEGMENT_WINDOWS = 1024
SORT_BATCH_BYTES = 2 << 20
CACHED_WINDOWS = 1 << 14

SEGMENT_SCHEMA = "lane long, n_sharing long, block int, start long, bytes binary"
MATCH_SCHEMA = "block int, start long, end long, digest binary"
REMOVAL_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start long, end long>>, kept_bytes binary"


class _Segments(NamedTuple):
    """Runs of consecutive windows with the same anchor, stored as byte ranges of ``data``."""

    keys: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    data: np.ndarray


def remove_repeated_substrings(
    documents: DataFrame,
    min_bytes: int = 200,
    *,
    lane_segments: int = 128,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove all substrings of at least ``min_bytes`` that occur more than once in the corpus.

    Every occurrence is removed, including overlapping ones and those within a single document, so
    identical texts and duplicate rows become empty unless they are shorter than ``min_bytes``.
    Matches never span document boundaries. ``lane_segments`` and ``block_bytes`` limit memory use
    and do not affect the result.

    Returns one row per input row, regardless of id, with ``doc_id``, ``n_bytes``, the merged
    ``removed`` spans (``start`` and exclusive ``end``, in UTF-8 bytes), ``kept_bytes``, and those
    bytes decoded as ``text``, with U+FFFD replacing partially removed characters. Null text is
    treated as empty, empty input returns no rows, and other columns are dropped.
    """
    if min_bytes < 1 or lane_segments < 1:
        raise ValueError("min_bytes and lane_segments must be positive")
    blocks = BlockProcessor(documents, block_bytes)
    segments = blocks.map_with_counts(
        partial(_find_segments, width=min_bytes),
        partial(_select_shared_segments, lane_segments=lane_segments),
        SEGMENT_SCHEMA,
    )

    def find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, lane_offsets in rebatch_by_key(batches, "lane"):
            lane_bytes = np.diff(flatten_bytes(batch["bytes"])[1][lane_offsets])
            for chunk in slice_by_size(lane_bytes, SORT_BATCH_BYTES):
                chunk_rows = batch[lane_offsets[chunk.start] : lane_offsets[chunk.stop]]
                yield from _find_repeats_in_lanes(chunk_rows, min_bytes, lane_segments)

    # Batch lanes of similar size, since suffix sorting takes as many steps as the longest lane needs.
    by_lane = segments.repartition("lane").sortWithinPartitions("n_sharing", "lane")
    matches = stored(by_lane.mapInArrow(find_repeats, MATCH_SCHEMA), "repeated-windows")

    window_digests = matches.filter(F.col("digest").isNotNull())
    duplicate_digests = (
        window_digests.groupBy("digest").count().filter(F.col("count") > 1)
    )
    cross_lane_matches = window_digests.dropna(subset="block").join(
        duplicate_digests, "digest", "left_semi"
    )
    spans = (
        matches.filter(F.col("digest").isNull())
        .unionByName(cross_lane_matches)
        .drop("digest")
    )
    deduplicated = blocks.map_with(spans, _remove_spans, REMOVAL_SCHEMA)
    return deduplicated.withColumn(
        "text", F.make_valid_utf8(F.col("kept_bytes").cast("string"))
    )


def _find_segments(block: pa.Table, width: int) -> _Segments:
    data, offsets = flatten_bytes(block["text"])
    n_windows = max(len(data) - width + 1, 0)
    anchors = np.empty(n_windows, np.uint64)
    starts_with_anchor = np.empty(n_windows, bool)
    for start in range(0, n_windows, CACHED_WINDOWS):
        chunk = slice(start, start + CACHED_WINDOWS)
        anchors[chunk], starts_with_anchor[chunk] = _compute_anchors(
            data[start : chunk.stop + width - 1], width
        )
    boundaries = np.concatenate([run_offsets(anchors), offsets, offsets - width + 1])
    boundaries = np.unique(boundaries.clip(0, n_windows))

    # If a window starts with its anchor and the next window has the same one, the anchor recurs and
    # the run may contain repeats. Splitting there makes the anchor count as shared, and further
    # splits limit the length of periodic runs.
    recurrences = np.flatnonzero(
        starts_with_anchor[:-1] & (anchors[1:] == anchors[:-1])
    )
    group_ids = (
        boundaries.searchsorted(recurrences, "right")
        + recurrences // MAX_SEGMENT_WINDOWS
    )
    boundaries = np.union1d(boundaries, recurrences[run_offsets(group_ids)[:-1]] + 1)
    starts = boundaries[:-1]
    lengths = np.diff(boundaries) + width - 1
    within_document = starts + width <= offsets[offsets.searchsorted(starts, "right")]
    return _Segments(
        mix_hashes(anchors[starts[within_document]]),
        starts[within_document],
        lengths[within_document],
        data,
    )


def _compute_anchors(data: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor hash and whether the window starts with that anchor."""
    anchor_bytes = max(width // 3, 1)
    hashes = _sliding_reduce(
        data.astype(np.uint64),
        anchor_bytes,
        lambda left, right: mix_hashes(left) + right,
    )
    hashes = mix_hashes(hashes)
    anchors = _sliding_reduce(hashes, width - anchor_bytes + 1, np.minimum)
    return anchors, hashes[: len(anchors)] == anchors


def _sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width on each pass."""
    current_width = 1
    while step := min(current_width, width - current_width):
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _select_shared_segments(
    block: pa.Table, found: _Segments, counts: np.ndarray, lane_segments: int
) -> pa.Table:
    is_shared = counts > 1
    starts = found.starts[is_shared]
    lengths = found.lengths[is_shared]
    counts = counts[is_shared]
    block_id = block["block"][0]
    position_hashes = mix_hashes(
        mix_hashes(starts.astype(np.uint64)) + np.uint64(block_id.as_py())
    )
    salts = position_hashes % ((counts - 1) // lane_segments + 1)
    text = found.data.tobytes()
    segment_bytes = [
        text[start:end]
        for start, end in zip(starts.tolist(), (starts + lengths).tolist())
    ]
    columns = {
        "lane": (found.keys[is_shared] + salts).view(np.int64),
        "n_sharing": counts.astype(np.int64),
        "block": pa.repeat(block_id, len(starts)),
        "start": starts,
        "bytes": pa.array(segment_bytes, pa.binary()),
    }
    return pa.table(columns)


def _find_repeats_in_lanes(
    batch: pa.RecordBatch, width: int, lane_segments: int
) -> Iterator[pa.RecordBatch]:
    """Yield the spans that repeat within each lane, then the window digests for salted anchors."""
    row_to_lane = offsets_to_parent_indices(run_offsets(batch["lane"].to_numpy()))
    dedup_keys = (
        row_to_lane * len(batch) + batch["bytes"].dictionary_encode().indices.to_numpy()
    )
    _, first_rows, row_to_segment, segment_counts = np.unique_all(dedup_keys)
    segments = batch.take(first_rows)
    data, offsets = flatten_bytes(segments["bytes"])
    byte_to_segment = offsets_to_parent_indices(offsets)

    suffixes = build_suffix_arrays(data, offsets[run_offsets(row_to_lane[first_rows])])
    is_window_start = np.arange(len(data)) + width <= offsets[1:].take(byte_to_segment)
    window_starts = suffixes[is_window_start.take(suffixes)]
    group_offsets = _find_equal_window_runs(data, window_starts, width)
    occurrences = segment_sums(
        segment_counts[byte_to_segment[window_starts]], group_offsets
    )

    repeat_starts = np.sort(
        window_starts[np.repeat(occurrences > 1, np.diff(group_offsets))]
    )
    runs = run_offsets(
        repeat_starts - np.arange(len(repeat_starts)) + byte_to_segment[repeat_starts]
    )
    starts = repeat_starts[runs[:-1]]
    ends = repeat_starts[runs[1:] - 1] + width
    span_offsets = starts.searchsorted(offsets)
    n_spans = np.diff(span_offsets)[row_to_segment]
    spans = concat_ranges(span_offsets[row_to_segment], n_spans)
    shifts = np.repeat(batch["start"].to_numpy() - offsets[row_to_segment], n_spans)
    blocks = batch["block"].to_numpy().repeat(n_spans)
    yield _build_match_batch(
        blocks, starts[spans] + shifts, ends[spans] + shifts, [None] * len(spans)
    )

    distinct_starts = window_starts[group_offsets[:-1]]
    is_salted = (
        segments["n_sharing"].to_numpy()[byte_to_segment[distinct_starts]]
        > lane_segments
    )
    distinct_starts, already_matched = (
        distinct_starts[is_salted],
        occurrences[is_salted] > 1,
    )
    segment_indices = byte_to_segment[distinct_starts]
    text = data.tobytes()
    digests = [
        xxhash.xxh3_128_digest(text[start : start + width])
        for start in distinct_starts.tolist()
    ]
    starts = (
        segments["start"].to_numpy()[segment_indices]
        + distinct_starts
        - offsets[segment_indices]
    )
    blocks = pa.array(
        segments["block"].to_numpy()[segment_indices], mask=already_matched
    )
    yield _build_match_batch(blocks, starts, starts + width, digests)


def _find_equal_window_runs(
    data: np.ndarray, window_starts: np.ndarray, width: int
) -> np.ndarray:
    """Return the run offsets of byte-identical windows, given windows sorted by content."""
    is_boundary = np.ones(len(window_starts) + 1, bool)
    view = sliding_window_view(data, width)
    for start in range(0, len(window_starts), CACHED_WINDOWS):
        chunk = view[window_starts[start : start + CACHED_WINDOWS + 1]]
        is_boundary[start + 1 : start + len(chunk)] = (chunk[1:] != chunk[:-1]).any(
            axis=1
        )
    return is_boundary.nonzero()[0]


def _build_match_batch(
    blocks: np.ndarray | pa.Array, starts: np.ndarray, ends: np.ndarray, digests: list
) -> pa.RecordBatch:
    digest_array = pa.array(digests, pa.binary())
    return pa.record_batch(
        {"block": blocks, "start": starts, "end": ends, "digest": digest_array}
    )


def _remove_spans(block: pa.Table, spans: pa.Table) -> pa.Table:
    data, offsets = flatten_bytes(block["text"])
    spans = spans.sort_by("start")
    starts = spans["start"].to_numpy()
    max_ends = np.maximum.accumulate(spans["end"].to_numpy())
    doc_starts = offsets[offsets.searchsorted(starts, "right") - 1]
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > max_ends[:-1]) | (
        doc_starts[1:] != doc_starts[:-1]
    )
    starts = starts[is_boundary[:-1]]
    ends = max_ends[is_boundary[1:]]
    doc_starts = doc_starts[is_boundary[:-1]]

    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    kept_bytes = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
    span_offsets = starts.searchsorted(offsets)
    removed_spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    columns = {
        "doc_id": block["doc_id"],
        "n_bytes": np.diff(offsets),
        "removed": to_list_array(removed_spans, span_offsets),
        "kept_bytes": to_binary_array(
            kept_bytes, offsets - lengths_to_offsets(ends - starts)[span_offsets]
        ),
    }
    return pa.table(columns)
