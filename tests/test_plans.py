"""Test the distributed primitives for correctness and even partitioning of skewed keys."""

from __future__ import annotations

import math
from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from linkscore import Graph
from linkscore.plans import workspace
from linkscore.plans.ordering import (
    add_sorted_positions,
    sort_globally,
    with_running_totals,
)
from linkscore.plans.tiling import (
    GroupJoin,
    GroupStats,
    explode_range,
    generate_tiled_pairs,
    generate_tiled_pairs_except,
)
from linkscore.session import temporary_settings
from tests.support import frame, collect_sorted_rows


def largest_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    sizes = [
        size
        for _, size in collect_sorted_rows(df.groupBy(spark_partition_id()).count())
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def one_hot_group(spark):
    """Return a skewed DataFrame with 600 rows for key 0 and 300 more in groups of three."""
    return spark.range(0, 900, 1, 9).selectExpr(
        "if(id < 600, 0, id div 3) AS key", "id AS member"
    )


def test_duplicate_rows_of_skewed_key_are_numbered_across_partitions(
    one_hot_group, as_on_a_cluster
):
    sorted_df = sort_globally(
        one_hot_group.selectExpr("key", "0 AS value"), ["value"], ["key"]
    )
    assert largest_partition_fraction(sorted_df) < 0.5
    expected = [(0, n + 1) for n in range(600)] + [
        (n // 3, n % 3 + 1) for n in range(600, 900)
    ]
    assert (
        collect_sorted_rows(add_sorted_positions(sorted_df, ["key"]), "key", "position")
        == expected
    )


def test_positions_are_consecutive_across_partitions(one_hot_group, as_on_a_cluster):
    numbered_df = add_sorted_positions(sort_globally(one_hot_group, [desc("member")]))
    assert collect_sorted_rows(numbered_df, "member", "position") == [
        (n, 900 - n) for n in range(900)
    ]


def test_running_totals_accumulate_across_partitions(one_hot_group, as_on_a_cluster):
    totals_df = with_running_totals(
        one_hot_group, [desc("member")], {"sum": "member"}, ["key"]
    )
    for key, members in ((0, range(599, -1, -1)), (250, [752, 751, 750])):
        expected = [(*row, sum(members)) for row in zip(members, accumulate(members))]
        group_df = totals_df.filter(f"key = {key}")
        assert collect_sorted_rows(group_df, "member", "sum", "all_sum") == sorted(
            expected
        )


def test_tiled_pairs_spread_skewed_key_across_partitions(one_hot_group):
    pairs_df = generate_tiled_pairs(
        one_hot_group, "member", GroupStats.of(one_hot_group, ["key"], block_size=40)
    )
    assert largest_partition_fraction(pairs_df) < 0.5
    assert (
        pairs_df.count()
        == pairs_df.filter("low < high").distinct().count()
        == math.comb(600, 2) + 300
    )


def test_group_join_spreads_skewed_key_across_partitions(
    one_hot_group, as_on_a_cluster
):
    join = GroupJoin(
        one_hot_group, "member", GroupStats.of(one_hot_group, ["key"], block_size=10)
    )
    joined_df = join(one_hot_group.withColumnRenamed("member", "visitor"))
    assert largest_partition_fraction(joined_df) < 0.5
    assert joined_df.count() == joined_df.distinct().count() == 600 * 600 + 900


@pytest.mark.parametrize(("members", "visitors"), [(6_000, 6_000), (300, 100_000)])
def test_aqe_does_not_coalesce_partitions_of_skewed_key(spark, members, visitors):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "200",
    }
    with temporary_settings(spark, settings):
        group_df = workspace.materialize(
            spark.range(members).selectExpr("0 AS key", "id AS member")
        )
        probe_df = workspace.materialize(
            spark.range(visitors).selectExpr("0 AS key", "id")
        )
        joined_df = GroupJoin(
            group_df, "member", GroupStats.of(group_df, ["key"])
        ).measured(probe_df)
        assert largest_partition_fraction(joined_df) < 0.5
        assert joined_df.count() == members * visitors


def test_small_frontier_at_hub_expands_across_partitions(spark):
    hub_edges_df = spark.range(5_000).selectExpr("-1L AS src", "id AS dst")
    graph = Graph(
        hub_edges_df.union(spark.range(20_000).selectExpr("id AS src", "id + 1 AS dst"))
    )
    frontier_df = spark.range(0, 5_000, 1, 1).selectExpr("id AS origin", "-1L AS id")
    expanded_df = graph.step(workspace.materialize(frontier_df), 5_000)
    assert largest_partition_fraction(expanded_df) < 0.5
    assert expanded_df.count() == 5_000**2


def test_excluded_pairs_are_filtered_within_tiles(
    spark, one_hot_group, as_on_a_cluster
):
    group_stats = GroupStats.of(one_hot_group, ["key"], block_size=40)
    pairs_df = generate_tiled_pairs(one_hot_group, "member", group_stats)
    unmatched_df = frame(
        spark, [(0, 5, 9_999), (7, 1, 2)], "key bigint, low bigint, high bigint"
    )
    excluded_df = pairs_df.filter("(low + high) % 7 = 0").union(unmatched_df)
    remaining_df = generate_tiled_pairs_except(
        one_hot_group, "member", group_stats, excluded_df
    )
    assert largest_partition_fraction(remaining_df) < 0.5
    expected_df = pairs_df.filter("(low + high) % 7 > 0")
    assert (
        remaining_df.count() == expected_df.count()
        and expected_df.exceptAll(remaining_df).isEmpty()
    )


def test_explode_range_handles_long_and_empty_ranges(spark):
    ranges_df = frame(
        spark, [(-2, 20_000), (5, 4), (7, 7)], "first bigint, last bigint"
    )
    actual = collect_sorted_rows(
        explode_range(ranges_df, "first", "last", "n"), "first", "n"
    )
    assert actual == [(-2, n) for n in range(-2, 20_001)] + [(7, 7)]


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer = workspace.store(spark.range(3))
    with workspace.scratch_scope(spark):
        inner = workspace.store(spark.range(5), largest="max(id)")
        assert (inner.rows, inner.figures) == (5, {"largest": 4})
    assert inner.path.startswith(workspace.get_shared_folder(spark))
    assert not Path(urlparse(inner.path).path).exists()
    assert outer.frame.count() == 3


def test_materialize_with_cleanup_keeps_result_and_deletes_intermediates(spark):
    intermediates = []

    def compute():
        intermediates.append(workspace.store(spark.range(4)))
        return intermediates[0].frame.filter("id > 1")

    assert collect_sorted_rows(
        workspace.materialize_with_cleanup(spark, compute).frame
    ) == [(2,), (3,)]
    assert not Path(urlparse(intermediates[0].path).path).exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[3,2,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
