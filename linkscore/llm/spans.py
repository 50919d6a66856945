"""Utilities for text spans: zero-based, half-open ``[start, end)`` intervals."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import expr

from linkscore.llm.arrays import (
    counts_to_offsets,
    interval_mask,
    from_binary,
    to_binary,
    to_lists,
    to_struct,
)

SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"


def intervals_to_spans(
    row: np.ndarray, starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Convert batch-relative intervals to a list of spans per text, given the text ``offsets``."""
    spans = to_struct(start=starts - offsets[row], end=ends - offsets[row])
    return to_lists(spans, row, len(offsets) - 1)


def spans_to_intervals(
    spans: pa.Array, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Invert :func:`intervals_to_spans`: return each span's row and batch-relative start and end."""
    row = np.repeat(
        np.arange(len(spans)), pc.list_value_length(spans).fill_null(0).to_numpy()
    )
    starts, ends = (field.to_numpy() for field in spans.flatten().flatten())
    return row, starts + offsets[row], ends + offsets[row]


def remove_spans(
    texts: pa.Array | pa.ChunkedArray,
    row: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> pa.Array | pa.ChunkedArray:
    """Remove disjoint, batch-relative byte intervals from the texts. Nulls are preserved."""
    data, offsets = from_binary(texts)
    bytes_removed = np.bincount(row, ends - starts, len(texts)).astype(np.int64)
    remaining = to_binary(
        data[~interval_mask(len(data), starts, ends)],
        offsets - counts_to_offsets(bytes_removed),
    )
    return pc.if_else(texts.is_valid(), remaining, None)


def total_span_length(spans_column: str) -> Column:
    """Return the total length covered by each row's disjoint spans."""
    return expr(
        f"aggregate({spans_column}, 0L, (total, span) -> total + span.end - span.start)"
    )
