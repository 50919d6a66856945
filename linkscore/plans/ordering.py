"""Distributed row numbers and running totals for data too large for one task.

A window function would send a whole group, or the whole table, to one task. These helpers
range-partition and sort the rows instead, so a large group spans many partitions, and each
partition is offset by the totals of the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, row_number, spark_partition_id

from linkscore.plans.combining import broadcast_if_small
from linkscore.plans.workspace import checkpoint, materialize, store

SortKeys = Sequence[str | Column]


def sort_globally(
    df: DataFrame, sort_keys: SortKeys, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Sort by the group columns and sort keys, then checkpoint to keep the partitioning stable.

    The input partition id is the final tiebreaker, so large runs of identical rows are also split.
    """
    tagged_df = df.withColumn("_origin", spark_partition_id())
    return checkpoint(
        tagged_df.orderBy(*group_cols, *sort_keys, "_origin").drop("_origin")
    )


def add_sorted_positions(
    sorted_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based ``position`` within each group to the output of :func:`sort_globally`."""
    indexed_df = _with_partition_and_row_ids(sorted_df)
    num_partitions = _get_partition_count(sorted_df)
    if group_cols and num_partitions > 1:
        return add_row_numbers_from_runs(
            indexed_df, group_cols, ["_run"], ["_run"], "position"
        )
    if group_cols:
        offset = 1 - F.min("_slot").over(Window.partitionBy(*group_cols))
    else:
        offset = (
            _compute_partition_offset(indexed_df, num_partitions)
            if num_partitions > 1
            else lit(1)
        )
    return indexed_df.withColumn("position", col("_slot") + offset).drop(
        "_run", "_slot"
    )


def add_row_numbers_from_runs(
    df: DataFrame,
    group_cols: Sequence[str],
    run_cols: Sequence[str],
    run_sort_keys: SortKeys,
    output_col: str,
) -> DataFrame:
    """Add 1-based row numbers to groups made up of runs of consecutive ``_slot`` values.

    The only window operates on one summary row per run, never on the input rows.
    """
    runs = df.groupBy(*group_cols, *run_cols).agg(
        F.expr("min(_slot) AS start"), F.expr("count(*) AS length")
    )
    cumulative_count = F.sum("length").over(
        Window.partitionBy(*group_cols).orderBy(*run_sort_keys)
    )
    offset = cumulative_count + F.expr("1 - length - start")
    offsets = store(runs.select(*group_cols, *run_cols, offset.alias("_shift")))
    joined_df = df.join(
        broadcast_if_small(offsets.frame, offsets.rows),
        [*group_cols, *run_cols],
        "left",
    )
    return joined_df.withColumn(output_col, F.expr("_slot + _shift")).drop(
        *run_cols, "_slot", "_shift"
    )


def with_positions(
    df: DataFrame, sort_keys: SortKeys, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group, ordered by ``sort_keys``."""
    return add_sorted_positions(sort_globally(df, sort_keys, group_cols), group_cols)


def with_running_totals(
    df: DataFrame,
    sort_keys: SortKeys,
    value_exprs: Mapping[str, str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute running totals of SQL expressions within each group, ordered by ``sort_keys``.

    For every ``name`` in ``value_exprs``, adds ``name`` (the running total including the current
    row) and ``all_name`` (the group total).
    """
    sorted_df = sort_globally(df, sort_keys, group_cols)
    indexed_df = _with_partition_and_row_ids(sorted_df)
    sums = {name: F.expr(f"sum({expr})") for name, expr in value_exprs.items()}
    partition_window = Window.partitionBy(*group_cols, "_run")
    running_totals = {
        name: total.over(partition_window.orderBy("_slot"))
        for name, total in sums.items()
    }
    if _get_partition_count(sorted_df) <= 1:
        group_totals = {
            f"all_{name}": total.over(partition_window) for name, total in sums.items()
        }
        return indexed_df.withColumns(running_totals | group_totals).drop(
            "_run", "_slot"
        )
    partition_totals = indexed_df.groupBy(*group_cols, "_run").agg(
        *(total.alias(n) for n, total in sums.items())
    )
    group_window = Window.partitionBy(*group_cols)
    offsets = partition_totals.select(
        *group_cols,
        "_run",
        *(
            (F.sum(n).over(group_window.orderBy("_run")) - col(n)).alias(f"_before_{n}")
            for n in sums
        ),
        *(F.sum(n).over(group_window).alias(f"all_{n}") for n in sums),
    )
    return (
        indexed_df.join(materialize(offsets), [*group_cols, "_run"], "left")
        .withColumns(
            {
                name: total + col(f"_before_{name}")
                for name, total in running_totals.items()
            }
        )
        .drop("_run", "_slot", *(f"_before_{name}" for name in sums))
    )


def top_n_per_group(
    df: DataFrame, sort_keys: SortKeys, group_cols: Sequence[str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with their ``position``.

    For limits up to 1,000, Spark applies the group limit to each input partition before the
    shuffle, so even the largest group shuffles at most ``limit`` rows per partition.
    """
    position = row_number().over(Window.partitionBy(*group_cols).orderBy(*sort_keys))
    return df.withColumn("position", position).filter(f"position <= {limit}")


def _get_partition_count(sorted_df: DataFrame) -> int:
    """Return a sorted table's partition count. Spark uses one partition only for small tables."""
    return sorted_df.rdd.getNumPartitions()


def _compute_partition_offset(df: DataFrame, num_partitions: int) -> Column:
    """Return the offset from ``_slot`` to a global position. Collects one row per partition."""
    offsets, position = [0] * num_partitions, 1
    partition_stats = df.groupBy("_run").agg(F.min("_slot"), count("*"))
    for partition_id, first_row_id, row_count in sorted(partition_stats.collect()):
        offsets[partition_id] = position - first_row_id
        position += row_count
    return F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[_run]")


def _with_partition_and_row_ids(sorted_df: DataFrame) -> DataFrame:
    return sorted_df.selectExpr(
        "*", "spark_partition_id() AS _run", "monotonically_increasing_id() AS _slot"
    )
