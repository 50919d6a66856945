"""Skew handling for high fan-out operations, splitting hot groups across tasks.

Adaptive query execution splits a join by input size, so it misses a small group with a huge
output, such as the pairs of a hub's neighbours. These helpers compute group sizes first, hash the
members of each large group into blocks of bounded size, and partition the work by block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, lit

from linkscore.plans.combining import broadcast_if_small, fits_broadcast, union_by_name
from linkscore.plans.workspace import store

BLOCK_SIZE = 512
ROWS_PER_TASK = 4_000_000
MAX_TASKS = 200_000
# Below this many output rows, a single task is faster than repartitioning.
MIN_ROWS_TO_REPARTITION = ROWS_PER_TASK // 16


def estimate_task_count(spark: SparkSession, output_rows: float) -> int:
    """Estimate the number of tasks for a step that produces about ``output_rows`` rows."""
    required_tasks = math.ceil(output_rows / ROWS_PER_TASK)
    return min(max(required_tasks, spark.sparkContext.defaultParallelism), MAX_TASKS)


@dataclass(frozen=True)
class GroupStats:
    """Group size statistics for a DataFrame.

    ``sizes`` holds the group columns and ``size``. A group is oversized if it has more than
    ``block_size`` members, and ``pairs`` is the total number of within-group member pairs.
    """

    columns: list[str]
    sizes: DataFrame
    block_size: int
    count: int
    members: int
    largest: int
    oversized: int
    pairs: float
    oversized_pairs: float

    @classmethod
    def of(
        cls, df: DataFrame, group_cols: Sequence[str], block_size: int = BLOCK_SIZE
    ) -> GroupStats:
        """Compute statistics by counting the rows in each group."""
        sizes = df.groupBy(*group_cols).agg(expr("count(*) AS size"))
        return cls.from_sizes(sizes, group_cols, block_size)

    @classmethod
    def from_sizes(
        cls, sizes: DataFrame, group_cols: Sequence[str], block_size: int
    ) -> GroupStats:
        """Materialize and summarise precomputed group sizes."""
        is_oversized_sql = f"size > {block_size}"
        pair_count_sql = "double(size) * (size - 1) / 2"
        stored = store(
            sizes,
            members="nvl(sum(size), 0)",
            largest="nvl(max(size), 0)",
            oversized=f"count(if({is_oversized_sql}, 1, NULL))",
            pairs=f"nvl(sum({pair_count_sql}), 0)",
            oversized_pairs=f"nvl(sum(if({is_oversized_sql}, {pair_count_sql}, 0)), 0)",
        )
        return cls(
            list(group_cols), stored.frame, block_size, stored.rows, **stored.figures
        )

    def joined_rows(self, df: DataFrame) -> int:
        """Return the output row count of joining ``df`` to the members of its groups."""
        sizes = df.select(*self.columns).join(self.sizes, self.columns)
        return sizes.agg(expr("nvl(sum(size), 0)")).first()[0]

    def in_own_block(
        self, df: DataFrame, hash_key_sql: str, block_col: str = "_block"
    ) -> DataFrame:
        """Add ``block_col``, assigning each row a block in its group by hashing ``hash_key_sql``."""
        block_id = expr(f"int(pmod(xxhash64({hash_key_sql}), _blocks))")
        return (
            self._with_block_count(df).withColumn(block_col, block_id).drop("_blocks")
        )

    def in_every_block(self, df: DataFrame, block_col: str = "_block") -> DataFrame:
        """Replicate each row once per block of its group, with the block id in ``block_col``."""
        # Never use a literal: Spark would drop it from the join keys and add another shuffle.
        block_ids = expr("explode(sequence(0, _blocks - 1))")
        return (
            self._with_block_count(df).withColumn(block_col, block_ids).drop("_blocks")
        )

    def _with_block_count(self, df: DataFrame) -> DataFrame:
        if not (self.oversized and self.columns):
            return df.withColumn(
                "_blocks", lit(math.ceil(self.largest / self.block_size) or 1)
            )
        oversized_groups = self.sizes.filter(f"size > {self.block_size}").selectExpr(
            *self.columns, f"int(ceil(size / {self.block_size})) AS _blocks"
        )
        joined_df = df.join(
            broadcast_if_small(oversized_groups, self.oversized), self.columns, "left"
        )
        return joined_df.fillna({"_blocks": 1})


def build_tiles(df: DataFrame, member_col: str, groups: GroupStats) -> DataFrame:
    """Build a tile per block pair ``_row <= _column``, as the arrays ``_down`` and ``_across``.

    Members must be distinct within a group, and all other columns constant within it. A tile pairs
    two blocks of one group, so it holds about ``2 * block_size`` members regardless of group size.
    """
    tile_keys = [
        *(name for name in df.columns if name != member_col),
        "_row",
        "_column",
    ]
    replicated_members = groups.in_every_block(
        groups.in_own_block(df, member_col), "_partner"
    ).selectExpr(
        "*", "least(_block, _partner) AS _row", "greatest(_block, _partner) AS _column"
    )
    return (
        replicated_members.repartition(
            estimate_task_count(df.sparkSession, groups.pairs + groups.members),
            *tile_keys,
        )
        .groupBy(*tile_keys)
        .agg(
            expr(f"collect_list(if(_block = _row, {member_col}, NULL)) AS _down"),
            expr(f"collect_list(if(_block = _column, {member_col}, NULL)) AS _across"),
        )
    )


def generate_tiled_pairs(
    df: DataFrame, member_col: str, groups: GroupStats
) -> DataFrame:
    """Replace ``member_col`` with all within-group pairs ``low < high`` via :func:`build_tiles`."""
    passthrough_cols = [name for name in df.columns if name != member_col]
    tile_keys = [*passthrough_cols, "_row", "_column"]
    return (
        build_tiles(df, member_col, groups)
        .selectExpr(*tile_keys, "explode(_down) AS _one", "_across")
        .selectExpr(*tile_keys, "_one", "explode(_across) AS _other")
        .filter("_row < _column OR _one < _other")
        .selectExpr(
            *passthrough_cols,
            "least(_one, _other) AS low",
            "greatest(_one, _other) AS high",
        )
    )


def generate_tiled_pairs_except(
    df: DataFrame, member_col: str, groups: GroupStats, excluded_pairs: DataFrame
) -> DataFrame:
    """Return the group columns and ``low < high`` for all member pairs not in ``excluded_pairs``.

    Exclusions are routed to their tile and applied there, so generated pairs are never shuffled.
    """
    tile_keys = [*groups.columns, "_row", "_column"]
    num_partitions = estimate_task_count(df.sparkSession, groups.pairs + groups.members)
    members = groups.in_own_block(
        df.selectExpr(*groups.columns, f"{member_col} AS _one"), "_one"
    )
    replicated_members = groups.in_every_block(members, "_partner")
    exclusions = excluded_pairs.selectExpr(
        *groups.columns, "stack(2, low, high, high, low) AS (_one, _skip)"
    )
    exclusions = groups.in_own_block(
        groups.in_own_block(exclusions, "_one"), "_skip", "_partner"
    )
    row_members = (
        union_by_name([replicated_members, exclusions])
        .withColumnsRenamed({"_block": "_row", "_partner": "_column"})
        .filter("_row <= _column")
        .repartition(num_partitions, *tile_keys)
        .groupBy(*tile_keys, "_one")
        .agg(
            expr("collect_list(_skip) AS _skips"),
            expr("any(_skip IS NULL) AS _is_member"),
        )
        .filter("_is_member")
    )
    column_blocks = (
        replicated_members.withColumnsRenamed({"_block": "_column", "_partner": "_row"})
        .filter("_row <= _column")
        .repartition(num_partitions, *tile_keys)
        .groupBy(*tile_keys)
        .agg(expr("collect_list(_one) AS _across"))
    )
    return (
        row_members.join(column_blocks.hint("merge"), tile_keys)
        .selectExpr(
            *tile_keys, "_one", "explode(array_except(_across, _skips)) AS _other"
        )
        .filter("_row < _column OR _one < _other")
        .selectExpr(
            *groups.columns,
            "least(_one, _other) AS low",
            "greatest(_one, _other) AS high",
        )
    )


class GroupJoin:
    """Skew-aware join of rows to all members of their group.

    The members table is broadcast if it is small and ``narrow`` (a few numeric columns). Otherwise
    the join is salted: members of a large group are partitioned by block, and each row that joins
    to the group is replicated to all of its blocks.

    The partition count is set explicitly from the expected output size. Otherwise Spark would
    coalesce the blocks again because their input is small.
    """

    def __init__(
        self,
        members: DataFrame,
        member_col: str,
        groups: GroupStats,
        narrow: bool = True,
    ):
        self._groups = groups
        self._broadcast = narrow and fits_broadcast(
            members.sparkSession, groups.members
        )
        self._salted = groups.oversized > 0 and not self._broadcast
        self._members = (
            groups.in_own_block(members, member_col) if self._salted else members
        )
        self._on = [*groups.columns, "_block"] if self._salted else groups.columns
        self._pinned_tasks = 0

    def __call__(self, df: DataFrame, output_rows: float = 0) -> DataFrame:
        """Join each row to every member of its group. ``output_rows`` estimates the result size."""
        spark, groups = df.sparkSession, self._groups
        if self._broadcast:
            if output_rows > MIN_ROWS_TO_REPARTITION:
                df = df.repartition(
                    estimate_task_count(spark, output_rows), *df.columns
                )
            return df.join(broadcast(self._members), self._on)
        members, join_keys = self._members, self._on
        if not self._pinned_tasks and output_rows > ROWS_PER_TASK:
            # The probe side can also be skewed, so salt it into blocks of its own.
            probe_stats = GroupStats.of(
                df, groups.columns, ROWS_PER_TASK // groups.block_size
            )
            df = probe_stats.in_own_block(df, ", ".join(df.columns), "_visit")
            members = probe_stats.in_every_block(members, "_visit")
            join_keys = [*join_keys, "_visit"]
        if self._salted:
            df = groups.in_every_block(df)
        estimated_rows = groups.members + (output_rows or groups.pairs)
        num_partitions = self._pinned_tasks or estimate_task_count(
            spark, estimated_rows
        )
        if not self._pinned_tasks:
            members = members.repartition(num_partitions, *join_keys)
        return (
            df.repartition(num_partitions, *join_keys)
            .join(members.hint("merge"), join_keys)
            .drop("_block", "_visit")
        )

    def measured(self, df: DataFrame) -> DataFrame:
        """Join a materialized DataFrame, computing the exact output row count first."""
        return self(df, self._groups.joined_rows(df))

    @contextmanager
    def pinned(self) -> Iterator[GroupJoin]:
        """Repartition, sort and cache the members once for repeated joins within the context."""
        original_members = self._members
        if not self._broadcast:
            num_partitions = estimate_task_count(
                original_members.sparkSession, self._groups.members
            )
            num_partitions = max(
                num_partitions,
                int(
                    original_members.sparkSession.conf.get(
                        "spark.sql.shuffle.partitions"
                    )
                ),
            )
            partitioned_members = original_members.repartition(
                num_partitions, *self._on
            ).sortWithinPartitions(*self._on)
            self._members, self._pinned_tasks = (
                partitioned_members.persist(),
                num_partitions,
            )
        try:
            yield self
        finally:
            self._members.unpersist()
            self._members, self._pinned_tasks = original_members, 0


def explode_range(
    df: DataFrame, start_sql: str, end_sql: str, output_col: str
) -> DataFrame:
    """Emit one row per integer from ``start_sql`` to ``end_sql``, inclusive.

    Both bounds are SQL expressions over ``df``, which should be materialized. Long ranges are split
    into chunks and repartitioned before being exploded.
    """
    chunk_size = 16 * BLOCK_SIZE
    ranges = df.filter(f"{start_sql} <= {end_sql}")
    output_rows = ranges.agg(
        expr(f"nvl(sum(double({end_sql}) - ({start_sql}) + 1), 0)")
    ).first()[0]
    chunks = ranges.selectExpr(
        "*",
        f"explode(sequence(bigint({start_sql}), bigint({end_sql}), {chunk_size}L)) AS _start",
    )
    if output_rows > MIN_ROWS_TO_REPARTITION:
        chunks = chunks.repartition(
            estimate_task_count(df.sparkSession, output_rows), *chunks.columns
        )
    sequence_sql = f"sequence(_start, least(_start + {chunk_size - 1}, {end_sql}))"
    return chunks.selectExpr("*", f"explode({sequence_sql}) AS {output_col}").drop(
        "_start"
    )
