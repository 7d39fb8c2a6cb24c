"""Helpers for ragged arrays in Arrow's list layout: a flat values array plus offsets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The multipliers of the SplitMix64 finalizer.
_FIRST_FACTOR = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_FACTOR = np.uint64(0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def reduce_lists(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each list with ``ufunc``, returning zero for empty lists."""
    non_empty = offsets[1:] > offsets[:-1]
    reduced = np.zeros(len(non_empty), values.dtype)
    reduced[non_empty] = ufunc.reduceat(values, offsets[:-1][non_empty])
    return reduced


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Batch all items into consecutive slices of at most ``max_weight``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values.astype(np.uint64)
    for shift, multiplier in ((30, _FIRST_FACTOR), (27, _SECOND_FACTOR)):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    return values ^ (values >> np.uint64(31))


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype | str = "u1"
) -> tuple[np.ndarray, np.ndarray]:
    """Convert a string or binary column to a flat values array and row offsets. Nulls are treated as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = column.buffers()
    byte_offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    values = np.frombuffer(data_buffer or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from flat values and row offsets. Inverse of :func:`from_binary`."""
    byte_offsets = np.asarray(offsets, np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
