"""Helpers for filtering Spark embedding columns and converting them to matrices within a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from linkscore.llm.arrays import expand_group_indices, run_start_mask


def select_valid_vectors(df: DataFrame, id_column: str) -> DataFrame:
    """Select the id, ``vector`` and vector ``digest`` of the rows that are valid for search.

    A valid row has a non-null id and a non-zero ``embedding`` containing only finite values.
    """
    all_finite = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    return df.filter(
        f"{id_column} IS NOT NULL AND {all_finite} AND exists(embedding, x -> x <> 0)"
    ).select(
        col(id_column).cast("long").alias(id_column),
        col("embedding").alias("vector"),
        expr("concat(xxhash64(embedding), '/', hash(embedding)) AS digest"),
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list column and the length of each list."""
    return pc.list_flatten(lists).to_numpy(), pc.list_value_length(lists).to_numpy()


def to_matrix(
    vectors: pa.ChunkedArray,
    dimensions: int,
    dtype: type = np.float64,
    scale: float = 1.0,
) -> np.ndarray:
    """Stack vectors as rows, divided by ``scale`` and zero-padded or truncated to ``dimensions``."""
    matrix = np.zeros((len(vectors), dimensions), dtype)
    row_offset = 0
    for chunk in vectors.chunks:
        values, lengths = flatten_lists(chunk)
        width = max(lengths.max(initial=0), dimensions)
        padded = np.zeros((len(chunk), width))
        padded[np.arange(width) < lengths[:, None]] = values
        matrix[row_offset : row_offset + len(chunk)] = padded[:, :dimensions] / scale
        row_offset += len(chunk)
    return matrix


def top_k_per_group(group_ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Return each group's top ``k`` indices, stably sorted by group and then descending score."""
    order = np.lexsort((-scores, group_ids))
    group_sizes = np.diff(
        np.flatnonzero(run_start_mask(group_ids[order])), append=len(order)
    )
    return order[expand_group_indices(group_sizes)[1] < k]
