"""NumPy helpers for ragged arrays: concatenated texts or lists, with `offsets` marking the start of each segment."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Odd 64-bit multiplier (derived from the golden ratio) for combining hashes.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def to_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def to_bytes_and_offsets(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary column. Nulls are treated as empty."""
    values = to_contiguous_array(column.cast(pa.large_binary())).fill_null(b"")
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the raw bytes of each segment of `data`. Offsets are in elements, not bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any column, including the first row."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for values in columns:
        is_start[1:] |= values[1:] != values[:-1]
    return is_start


def sort_within_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a copy of `values` with each segment sorted."""
    values = values.copy()
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    return values


def sliding_byte_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return an overlapping view of `data` with one `dtype` value at every byte offset where one fits."""
    count = len(data) - np.dtype(dtype).itemsize + 1
    return (
        np.ndarray(count, dtype, data, strides=(1,))
        if count > 0
        else np.empty(0, dtype)
    )


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return data | ((data - np.uint8(ord("A")) < 26).view(np.uint8) * np.uint8(32))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 finalizer."""
    values = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))
