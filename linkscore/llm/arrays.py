"""NumPy and Arrow helpers for processing a batch of rows within a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group id and index within that group, given the group sizes."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return group_ids, np.arange(len(group_ids)) - counts_to_offsets(counts)[group_ids]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Sorting is faster than the hash table in ``np.unique``."""
    values = np.sort(values)
    return values[run_start_mask(values)]


def group_minimum(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the minimum integer value per group. Group ids are zero-based."""
    minimums = np.full(
        group_ids.max(initial=-1) + 1, np.iinfo(values.dtype).max, values.dtype
    )
    np.minimum.at(minimums, group_ids, values)
    return minimums


def merge_intervals(
    row_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals within each row.

    Offsets must be global across rows, and intervals must be sorted by start.
    """
    max_ends = np.maximum.accumulate(ends)
    is_start = run_start_mask(row_ids)
    is_start[1:] |= starts[1:] > max_ends[:-1]
    return row_ids[is_start], starts[is_start], max_ends[np.roll(is_start, -1)]


def interval_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` marking positions in sorted, non-overlapping intervals."""
    boundaries = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from the slices of ``values`` between consecutive offsets."""
    values = np.ascontiguousarray(values)
    byte_offsets = (
        offsets.astype(np.int64) * values.itemsize * int(np.prod(values.shape[1:]))
    )
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(values.reshape(-1).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Invert :func:`to_binary`, returning flat values and row offsets. Nulls are read as empty."""
    array = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(array, pa.ChunkedArray):
        array = array.combine_chunks()
    if not len(array):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_lists(
    values: np.ndarray | pa.Array, row_ids: np.ndarray, num_rows: int
) -> pa.Array:
    """Build a list column with ``num_rows`` rows from values sorted by ``row_ids``."""
    offsets = counts_to_offsets(np.bincount(row_ids, minlength=num_rows)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(offsets, values)


def to_struct(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build a struct column from named arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
