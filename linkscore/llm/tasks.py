"""Helpers for processing bounded batches of rows with NumPy inside Spark tasks."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import arrow_udf, col

from linkscore.llm.arrays import run_start_mask

# Intermediate arrays are tens of times the text size, so this keeps them near the CPU cache size.
SLICE_BYTES = 1 << 19
# Maximum number of blocks that one task processes sequentially.
BLOCKS_PER_TASK = 16


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Iterate over row slices of about ``slice_bytes`` bytes, plus at most one text's length."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        run_start_mask((np.cumsum(lengths) - lengths) // slice_bytes)
    ).tolist() or [0]
    return map(slice, starts, [*starts[1:], len(texts)])


def map_texts(
    func: Callable[..., pa.Array],
    return_type: str,
    *extra_columns: Column | str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func(texts, *extra_columns)`` to the bytes of ``text`` as an Arrow UDF, in slices.

    Only these columns are serialised to Python, so other columns may have any name and type.
    """

    def process_batch(*columns):
        slices = iter_slices(columns[0], slice_bytes)
        return pa.concat_arrays(
            [func(*(column[row_slice] for column in columns)) for row_slice in slices]
        )

    add_package_to_worker_path(SparkSession.active())
    # Mark the UDF nondeterministic, or Spark re-evaluates it for every filter on its result.
    udf = arrow_udf(process_batch, return_type).asNondeterministic()
    return udf(text_bytes(), *extra_columns)


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes."""
    return col("text").cast("string").cast("binary")


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Flatten a struct into top-level columns, overwriting columns of the same names."""
    temp_column = unused_column_name(df)
    struct_df = df.withColumn(temp_column, struct)
    field_names = struct_df.schema[temp_column].dataType.names
    return struct_df.withColumns(
        {name: col(temp_column)[name] for name in field_names}
    ).drop(temp_column)


def unused_column_name(df: DataFrame) -> str:
    """Return a name that does not collide with any column in ``df``."""
    return "_" * (max(map(len, df.columns)) + 1)


def group_by_block(df: DataFrame, blocks: int) -> GroupedData:
    """Group by ``block``, an id below ``blocks``, assigning groups to partitions round-robin.

    Hash partitioning so few large groups would cause skew, giving some tasks several times the work.
    """
    add_package_to_worker_path(df.sparkSession)
    num_partitions = max(
        get_shuffle_partitions(df.sparkSession), -(-blocks // BLOCKS_PER_TASK)
    )
    # Fresh attribute ids allow two DataFrames with the same lineage to be cogrouped.
    return (
        df.toDF(*df.columns)
        .repartitionById(num_partitions, col("block"))
        .groupBy("block")
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package's location on the driver to the Python workers' ``PYTHONPATH``.

    This works for a checkout on one machine or a shared filesystem. Otherwise use ``--py-files``.
    """
    root = str(Path(__file__).resolve().parents[2])
    worker_env = spark.sparkContext.environment
    paths = [
        path for path in worker_env.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if root not in paths:
        worker_env["PYTHONPATH"] = os.pathsep.join([*paths, root])
