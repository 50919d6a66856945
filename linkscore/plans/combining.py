"""Union, join and broadcast helpers shared across operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, lit

# Maximum measured row count for broadcasting a narrow table (a few numeric columns).
MAX_BROADCAST_ROWS = 1_000_000


def union_by_name(dfs: Iterable[DataFrame | None]) -> DataFrame:
    """Union DataFrames by column name, skipping None and filling missing columns with nulls.

    A union followed by an aggregation by key replaces an outer join with a single shuffle, and
    partially aggregates hot keys on the map side.
    """
    non_null_dfs = (df for df in dfs if df is not None)
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), non_null_dfs
    )


def fits_broadcast(spark: SparkSession, row_count: int) -> bool:
    """Return whether broadcasting is enabled and a narrow table of this size is within the limit."""
    broadcast_enabled = not spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return broadcast_enabled and row_count <= MAX_BROADCAST_ROWS


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Hint a broadcast join if this narrow table fits, and a sort-merge join otherwise."""
    return (
        broadcast(df)
        if fits_broadcast(df.sparkSession, row_count)
        else df.hint("merge")
    )


def create_single_row_df(spark: SparkSession) -> DataFrame:
    """Create a one-row DataFrame with no columns, for selecting a report's fixed labels."""
    return spark.range(0, 1, 1, 1).drop("id")


def join_group_columns(
    df: DataFrame, group_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Left join ``group_df``, which has one row per group, onto ``df``.

    With no group columns, ``group_df`` is a single row whose values are added as literals.
    """
    if group_cols:
        return df.join(group_df, list(group_cols), "left")
    values = group_df.first()
    fields = group_df.schema.fields
    return df.withColumns(
        {f.name: lit(values[f.name]).cast(f.dataType) for f in fields}
    )


def add_exists_flag(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Flag whether each row's key exists in ``lookup_df``, which must be unique on ``join_keys``."""
    flagged_keys = lookup_df.selectExpr(*join_keys, f"true AS {flag_col}")
    return df.join(flagged_keys, list(join_keys), "left").withColumn(
        flag_col, expr(f"{flag_col} IS NOT NULL")
    )
