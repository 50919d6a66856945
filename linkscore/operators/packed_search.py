"""Bidirectional BFS over many pairs, with each pair's frontiers packed as arrays in one row.

Adjacency lists are partitioned by the ``shelf`` column, one partition per task. In each hop, a
partition emits one array per search instead of one row per edge. The hop in which the two frontiers
intersect dominates the cost of a search, and the vertices it reaches are never materialized.
"""

from __future__ import annotations

import math
from dataclasses import replace
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from linkscore.functions.pairs import PAIR_COLUMNS, explode_both_directions
from linkscore.operators.graph import Graph
from linkscore.operators.regions import COPARTITIONED_JOIN_SETTINGS
from linkscore.plans.combining import union_by_name
from linkscore.plans.ordering import with_positions
from linkscore.plans.tiling import estimate_task_count
from linkscore.plans.workspace import (
    FREE_SHUFFLES,
    MaterializedTable,
    materialize,
    read_materialized_tables,
    store,
)
from linkscore.session import temporary_settings

# Maximum number of ids that one hop collects into a single row.
IDS_PER_ROW = 1 << 19
# Adjacency partitions are held in memory, so each edge counts as this many rows when sizing tasks.
LIST_COST = 4
# Pairs start in batches, one per iteration, so disk usage scales with graph size rather than total
# work. A batch is sized for this many visits per edge or this many edges in total, if that is more.
VISITS_PER_WAVE = 32
LINKS_PER_WAVE = 1 << 30

_LARGE_ROW_CONF = {
    # Use sort-based aggregation so that collecting the lists and the following join share one sort.
    "spark.sql.execution.useObjectHashAggregateExec": "false",
    "spark.sql.parquet.columnarReaderBatchSize": "64",
    "parquet.enable.dictionary": "false",
}
_ADJACENCY_LIST_KEY = ["list", "shelf"]
_UNRESOLVED_CONDITION = "near.links > 0 AND nvl(hops + 1 < best, true)"
_OPEN_CONDITION = f"NOT outgrown AND {_UNRESOLVED_CONDITION}"


def packed_search(
    graph: Graph, pairs: DataFrame, max_frontier_size: float
) -> DataFrame:
    """Return ``src, dst, best, outgrown``, lowering ``best`` to the graph distance if shorter.

    A pair is flagged as ``outgrown`` and left unchanged for the caller to resolve if a hop does not
    fit in one row or both frontiers exceed ``max_frontier_size`` vertices.
    """
    adjacency = _AdjacencyCache(graph)
    pending = _store_searches(
        _init_searches(graph.at_both_ends(pairs, adjacency.vertices))
    )
    num_batches = _estimate_batch_count(graph, pending.figures["open"])
    results = [_store_closed_searches(pending)]
    active = None
    settings = temporary_settings(
        graph.spark, FREE_SHUFFLES | COPARTITIONED_JOIN_SETTINGS | _LARGE_ROW_CONF
    )
    with settings, adjacency:
        for batch_index in count():
            input_dfs, estimated_edges = [], 0
            if active and active.figures["open"]:
                input_dfs.append(active.frame)
                estimated_edges += active.figures["links"]
            if batch_index < num_batches:
                input_dfs.append(
                    pending.frame.filter(f"search % {num_batches} = {batch_index}")
                )
                estimated_edges += pending.figures["links"] / num_batches
            if not input_dfs:
                return read_materialized_tables(results)
            expanded = _expand_frontiers(
                graph,
                adjacency,
                union_by_name(input_dfs).filter(_OPEN_CONDITION),
                estimated_edges,
            )
            is_oversized = expr(
                f"outgrown OR ({_UNRESOLVED_CONDITION} AND size(near.ids) > {max_frontier_size})"
            )
            previous, active = active, _store_searches(
                expanded.withColumn("outgrown", is_oversized)
            )
            if active.rows > active.figures["open"]:
                results.append(_store_closed_searches(active))
            if previous:
                previous.discard()


class _AdjacencyCache:
    """Adjacency lists, one per vertex or hub block, cached for the duration of a ``with`` block.

    Searches identify a vertex by its ``number`` in ``vertices``, which is half the size of its id.
    """

    def __init__(self, graph: Graph):
        group_stats = graph.neighbourhoods
        max_lists = group_stats.count * (
            group_stats.largest // group_stats.block_size + 1
        )
        index_type = "int" if max_lists < 2**31 else "bigint"
        self._stride = f"{index_type}({group_stats.count})"
        indexed = with_positions(graph.degrees, ["degree", "id"])
        indexed = indexed.selectExpr(
            "id", "degree", f"{index_type}(position) AS number"
        )
        self.vertices = materialize(indexed)
        sizes = self.vertices.selectExpr("number AS id", "degree AS size")
        self._groups = replace(group_stats, sizes=sizes)
        self._count = estimate_task_count(graph.spark, LIST_COST * group_stats.members)
        links = graph.at_both_ends(graph.links, self.vertices)
        edges = links.select("src_number", "dst_number").toDF(*PAIR_COLUMNS)
        edges = self._groups.in_own_block(
            edges.select(explode_both_directions("id", "other")), "other"
        )
        grouped_edges = self._shelved(edges).groupBy(*_ADJACENCY_LIST_KEY)
        self._lists = grouped_edges.agg(expr("collect_list(other) AS neighbours"))

    def __enter__(self) -> None:
        self._lists.persist()

    def __exit__(self, *_) -> None:
        self._lists.unpersist()

    def around(self, frontiers: DataFrame) -> DataFrame:
        """Return ``search, ids``: neighbours of the frontier ``id`` rows per search and partition."""
        lookups = self._shelved(self._groups.in_every_block(frontiers))
        matches = lookups.join(
            self._lists.hint("shuffle_hash"), _ADJACENCY_LIST_KEY
        ).groupBy("search", "shelf")
        return matches.agg(expr("flatten(collect_list(neighbours)) AS ids")).drop(
            "shelf"
        )

    def _shelved(self, df: DataFrame) -> DataFrame:
        with_list_id = df.withColumn("list", expr(f"id + _block * {self._stride}"))
        with_partition_id = with_list_id.withColumn(
            "shelf", expr(f"pmod(hash(list), {self._count})")
        )
        return with_partition_id.repartitionById(self._count, col("shelf"))


def _init_searches(pairs: DataFrame) -> DataFrame:
    """Initialize one search per pair. Its distance always exceeds ``hops``, summed over both sides.

    Each side holds its frontier (``ids``), the previous level (``behind``) and an estimated outgoing
    edge count (``links``). The ``near`` side has fewer edges and is expanded next, which defers
    expanding a hub.
    """
    side_exprs = [
        f"struct(array({endpoint}_number) AS ids, array({endpoint}_number) AS behind,"
        f" double(nvl({endpoint}_degree, 0)) AS links) AS {side}"
        for endpoint, side in zip(PAIR_COLUMNS, ("near", "far"))
    ]
    initial_state = [
        "monotonically_increasing_id() AS search",
        "0 AS hops",
        "false AS outgrown",
    ]
    return _swap_to_cheaper_side(
        pairs.selectExpr(*PAIR_COLUMNS, "best", *initial_state, *side_exprs)
    )


def _estimate_batch_count(graph: Graph, num_pairs: int) -> int:
    """Estimate the batch count, assuming each search traverses about sqrt(total degree) edges."""
    total_degree = graph.neighbourhoods.members
    return math.ceil(
        num_pairs
        * math.sqrt(total_degree)
        / max(VISITS_PER_WAVE * total_degree, LINKS_PER_WAVE)
    )


def _expand_frontiers(
    graph: Graph,
    adjacency: _AdjacencyCache,
    searches: DataFrame,
    estimated_edges: float,
) -> DataFrame:
    """Expand every ``near`` frontier by one hop, traversing about ``estimated_edges`` in total."""
    num_partitions = estimate_task_count(graph.spark, estimated_edges)
    neighbours = (
        adjacency.around(searches.selectExpr("search", "explode(near.ids) AS id"))
        .repartition(num_partitions, "search")
        .withColumn(
            "fits", expr(f"sum(size(ids)) OVER (PARTITION BY search) <= {IDS_PER_ROW}")
        )
        .groupBy("search")
        .agg(
            expr("flatten(collect_list(ids) FILTER (WHERE fits)) AS reached"),
            expr("every(fits) AS fits"),
        )
    )
    joined = searches.repartition(num_partitions, "search").join(
        neighbours.hint("merge"), "search", "left"
    )
    next_frontier_sql = (
        "array_except(nvl(reached, array()), concat(near.ids, near.behind))"
    )
    outgoing_edges_sql = f"size(ids) * double({graph.onward_degree})"
    expanded = (
        joined.withColumn("met", expr("size(array_intersect(reached, far.ids)) > 0"))
        .withColumn("ids", expr(f"if(met, array(), {next_frontier_sql})"))
        .selectExpr(
            *PAIR_COLUMNS,
            "if(met, hops + 1, best) AS best",
            "search",
            "hops + 1 AS hops",
            "fits IS FALSE AS outgrown",
            f"struct(ids, if(met, array(), near.ids) AS behind, {outgoing_edges_sql} AS links) AS near",
            "if(met, NULL, far) AS far",
        )
    )
    return _swap_to_cheaper_side(expanded)


def _swap_to_cheaper_side(searches: DataFrame) -> DataFrame:
    should_swap = "far.links < near.links"
    return searches.withColumns(
        {
            "near": expr(f"if({should_swap}, far, near)"),
            "far": expr(f"if({should_swap}, near, far)"),
        }
    )


def _store_searches(searches: DataFrame) -> MaterializedTable:
    return store(
        searches,
        open=f"count(if({_OPEN_CONDITION}, 1, NULL))",
        links=f"sum(if({_OPEN_CONDITION}, near.links + size(far.ids), 0))",
    )


def _store_closed_searches(searches: MaterializedTable) -> MaterializedTable:
    return store(
        searches.frame.filter(f"NOT ({_OPEN_CONDITION})").select(
            *PAIR_COLUMNS, "best", "outgrown"
        )
    )
