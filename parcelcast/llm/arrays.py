"""NumPy and Arrow helpers for the work inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several consecutive items starts, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each element, the number of the item that holds it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """All the ranges from ``start`` to ``start + length``, one after the other."""
    shifts = (starts - lengths.cumsum() + lengths).repeat(lengths)
    shifts += np.arange(len(shifts))
    return shifts


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of the whole numbers between each offset and the next."""
    return np.diff(lengths_to_offsets(values)[offsets])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """The offsets of the runs of equal neighbours."""
    opens = np.ones(len(values) + 1, bool)
    opens[1:-1] = values[1:] != values[:-1]
    return opens.nonzero()[0]


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """A stable ``argsort`` of unsigned 32-bit keys, several times faster than NumPy's own."""
    tagged = keys.astype(np.uint64) << np.uint64(32) | np.arange(
        len(keys), dtype=np.uint64
    )
    tagged.sort()
    return (tagged & np.uint64(0xFFFFFFFF)).view(np.int64)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of unsigned 64-bit numbers."""
    product = hashes * np.uint64(0x9E3779B97F4A7C15)
    product ^= product >> np.uint64(29)
    return product


def combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """A column in one piece."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def flatten_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text or binary column in a row, and each value's offset. Null is empty."""
    values = combine_chunks(column.cast(pa.large_binary())).fill_null(b"")
    if len(values) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The memory of ``values`` as a binary column, cut at offsets that count elements."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """``values`` as a column of lists."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to less than ``limit`` plus their last item."""
    cuts = run_offsets(lengths_to_offsets(sizes)[:-1] // limit)
    return (slice(start, stop) for start, stop in pairwise(cuts.tolist()))


def slice_by_text_bytes(texts: pa.Array, limit: int = 2 << 20) -> Iterator[slice]:
    """Slices of about ``limit`` bytes, which bound the memory that work on them takes."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Recut sorted batches so that no key is split, and give each with its groups' offsets."""
    held = None
    for batch in filter(len, batches):
        batch = batch if held is None else pa.concat_batches([held, batch])
        offsets = run_offsets(batch[key].to_numpy())[:-1]
        held = batch[offsets[-1] :]
        if offsets[-1]:
            yield batch[: offsets[-1]], offsets
    if held is not None:
        yield held, np.array([0, len(held)])
