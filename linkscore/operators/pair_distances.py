"""Exact shortest-path distances for given pairs in a single graph, using bidirectional BFS.

A pair's search is packed into one row if it fits. Larger searches use one row per vertex, with one
BFS per distinct endpoint whose levels are written once and reused by all pairs with that endpoint.

Hubs would inflate the frontier of every search that reaches them. Paths through hubs are therefore
computed once, from the hubs themselves, and the searches only look for a shorter path in the graph
without them (Farhan, Wang, Lin and McKay, "A Highly Scalable Labelling Approach for Exact Distance
Queries in Complex Networks", 2019).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from linkscore.functions.pairs import (
    PAIR_COLUMNS,
    explode_both_directions,
    explode_endpoints,
)
from linkscore.operators.components import component_labels
from linkscore.operators.edges import distinct_links
from linkscore.operators.graph import Graph, Step
from linkscore.operators.hubs import remove_hub_edges
from linkscore.operators.packed_search import packed_search
from linkscore.operators.paths import with_distance_bounds
from linkscore.plans.combining import broadcast_if_small, union_by_name
from linkscore.plans.workspace import (
    MaterializedTable,
    materialize,
    read_materialized_tables,
    store,
)

# Expand the smaller frontier, so a search from a small component ends before the other side has
# traversed a large one. While all frontiers total at most FEW_ROWS, iteration overhead dominates,
# so the other side is expanded too unless it is IMBALANCE times as large.
FEW_ROWS = 1_000_000
IMBALANCE = 8
# Two frontiers of this many times sqrt(vertex count) would normally have intersected. If they have
# not, the pair may span two large components, so computing connected components is worth the cost.
SUSPICIOUS_WIDTH = 16

_STILL_OPEN = (
    "src_width > 0 AND dst_width > 0 AND nvl(src_radius + dst_radius + 1 < best, true)"
)
_LEVEL = ["origin", "hops"]


def with_distance(graph: Graph, pairs: DataFrame) -> DataFrame:
    """Add ``distance``: the minimum hop count, 0 for equal ids, or null for a null id or no path."""
    query_pairs = distinct_links(pairs)
    hubs = _find_high_fanout_hubs(graph, query_pairs)
    if hubs is None:
        query_pairs = query_pairs.selectExpr(*PAIR_COLUMNS, "int(NULL) AS best")
    else:
        query_pairs = with_distance_bounds(graph, query_pairs, hubs).selectExpr(
            *PAIR_COLUMNS, "upper_bound AS best"
        )
    distances = _bidirectional_search(
        remove_hub_edges(graph, hubs), query_pairs
    ).select(explode_both_directions(), "best")
    return pairs.join(distances, PAIR_COLUMNS, "left").selectExpr(
        *pairs.columns, "if(src = dst, 0, best) AS distance"
    )


def _find_high_fanout_hubs(graph: Graph, query_pairs: DataFrame) -> DataFrame | None:
    """Return the hubs that would add more rows to the searches than a BFS from the hub produces.

    Two frontiers intersect after about sqrt(total degree) edges, which gives the probability of
    reaching a hub of a given degree. A hub with fewer edges than that does not inflate a search: it
    only makes the frontiers intersect sooner.
    """
    group_stats = graph.neighbourhoods
    degree_threshold = max(graph.hub_degree, math.isqrt(group_stats.members))
    if group_stats.largest <= degree_threshold:
        return None
    num_pairs = query_pairs.count()
    fanout_sql = (
        f"{num_pairs} * degree * least(degree / sqrt({group_stats.members}), 1)"
    )
    hubs = store(
        graph.degrees.filter(
            f"degree > {degree_threshold} AND {fanout_sql} > {group_stats.count + num_pairs}"
        )
    )
    return hubs.frame if hubs.rows else None


def _bidirectional_search(graph: Graph, query_pairs: DataFrame) -> DataFrame:
    """Lower each pair's ``best`` to its distance in ``graph``, if that is shorter."""
    frontier_threshold = SUSPICIOUS_WIDTH * math.sqrt(graph.neighbourhoods.count + 1)
    packed_results = packed_search(graph, query_pairs, frontier_threshold)
    resolved = packed_results.filter("NOT outgrown AND best IS NOT NULL").drop(
        "outgrown"
    )
    oversized = store(packed_results.filter("outgrown").drop("outgrown"))
    return union_by_name(
        [
            resolved,
            (
                _search_unpacked(graph, oversized.frame, frontier_threshold)
                if oversized.rows
                else None
            ),
        ]
    )


def _search_unpacked(
    graph: Graph, query_pairs: DataFrame, frontier_threshold: float
) -> DataFrame:
    """Like :func:`_bidirectional_search`, but with one row per vertex to allow any frontier size.

    ``searches`` has one row per pair, with each side's radius and frontier size.
    """
    initial_state = [
        "0 AS src_radius",
        "0 AS dst_radius",
        "1L AS src_width",
        "1L AS dst_width",
    ]
    history = [_store_searches(query_pairs.selectExpr("*", *initial_state))]
    with graph.stepping(graph.legs) as step:
        levels = _BfsLevels(
            history[0].frame.select(explode_endpoints()).distinct(), step
        )
        while (searches := history[-1]).figures["open"]:
            if searches.figures["width"] > frontier_threshold:
                frontier_threshold = math.inf
                history.append(_store_searches(_close_disconnected(graph, searches)))
            else:
                history.append(
                    _store_searches(_expand_frontiers(graph, searches, levels))
                )
    resolved = read_materialized_tables(history).filter(
        f"NOT ({_STILL_OPEN}) AND best IS NOT NULL"
    )
    return materialize(resolved.select(*PAIR_COLUMNS, "best"))


class _BfsLevels:
    """The BFS levels requested so far by any pair, as ``origin, hops, id`` rows."""

    def __init__(self, origins: DataFrame, step: Step):
        self._step = step
        self._parts = [store(origins.selectExpr("id AS origin", "0 AS hops", "id"))]
        self._widths = [store(self._parts[0].frame.selectExpr(*_LEVEL, "1L AS count"))]

    @property
    def rows(self) -> DataFrame:
        """The rows of all computed levels."""
        return read_materialized_tables(self._parts)

    @property
    def widths(self) -> DataFrame:
        """``origin, hops, count`` of each non-empty level."""
        return read_materialized_tables(self._widths)

    def reach(self, requested_levels: DataFrame, output_rows: float) -> None:
        """Compute the missing requested levels. Each must be one hop beyond an existing level."""
        missing_levels = store(
            requested_levels.distinct().join(self.widths, _LEVEL, "left_anti")
        )
        previous_levels = missing_levels.frame.selectExpr(
            "origin", "hops AS goal", "explode(array(hops - 1, hops - 2)) AS hops"
        )
        visited = self.rows.join(
            broadcast_if_small(previous_levels, 2 * missing_levels.rows), _LEVEL
        )
        frontier = visited.filter("hops = goal - 1").withColumn("hops", col("goal"))
        grouped = union_by_name([visited, self._step(frontier, output_rows)]).groupBy(
            "origin", "goal", "id"
        )
        next_frontier = grouped.agg(expr("min(hops) AS hops")).filter("hops = goal")
        self._parts.append(store(next_frontier.select(*_LEVEL, "id")))
        self._widths.append(store(self._parts[-1].frame.groupBy(*_LEVEL).count()))


def _store_searches(searches: DataFrame) -> MaterializedTable:
    return store(
        searches.select(
            *PAIR_COLUMNS, "best", "src_radius", "dst_radius", "src_width", "dst_width"
        ),
        open=f"count(if({_STILL_OPEN}, 1, NULL))",
        width=f"max(if({_STILL_OPEN}, least(src_width, dst_width), 0))",
        frontiers=f"sum(if({_STILL_OPEN}, src_width + dst_width, 0))",
    )


def _close_disconnected(graph: Graph, searches: MaterializedTable) -> DataFrame:
    """Return the open searches, zeroing ``src_width`` where the endpoints' components differ."""
    labelled = graph.at_both_ends(
        searches.frame.filter(_STILL_OPEN), component_labels(graph)
    )
    src_width = expr("if(src_component = dst_component, src_width, 0)")
    return labelled.withColumn("src_width", src_width)


def _expand_frontiers(
    graph: Graph, searches: MaterializedTable, levels: _BfsLevels
) -> DataFrame:
    """Expand the smaller frontier, or both frontiers, of every open search by one hop."""
    frontier_rows = searches.figures["frontiers"]
    max_imbalance = IMBALANCE if frontier_rows <= FEW_ROWS else 1
    expanded = searches.frame.filter(_STILL_OPEN).selectExpr(
        *PAIR_COLUMNS,
        "best",
        "src_radius + dst_radius AS ruled_out",
        f"src_radius + int(src_width <= {max_imbalance} * dst_width) AS src_radius",
        f"dst_radius + int(dst_width < {max_imbalance} * src_width) AS dst_radius",
    )
    requested_levels = expanded.selectExpr(
        "stack(2, src, src_radius, dst, dst_radius) AS (origin, hops)"
    )
    levels.reach(requested_levels, frontier_rows * graph.onward_degree)
    level_sizes = levels.widths
    for side in PAIR_COLUMNS:
        level_key = [side, f"{side}_radius"]
        expanded = expanded.join(
            level_sizes.toDF(*level_key, f"{side}_width"), level_key, "left"
        )
    expanded = expanded.fillna(0, ["src_width", "dst_width"])
    joined = expanded.join(
        _meetings(expanded, levels, searches.figures["open"]), PAIR_COLUMNS, "left"
    )
    return joined.withColumn("best", expr("least(best, through)"))


def _meetings(searches: DataFrame, levels: _BfsLevels, pairs: int) -> DataFrame:
    """Return ``src, dst, through`` by joining each smaller frontier to the other side's levels."""
    probes = searches.withColumn("from_src", expr("src_width <= dst_width")).selectExpr(
        *PAIR_COLUMNS,
        "ruled_out",
        "if(from_src, src, dst) AS origin",
        "if(from_src, src_radius, dst_radius) AS hops",
        "if(from_src, dst, src) AS far",
        "if(from_src, dst_radius, src_radius) AS radius",
    )
    unchecked_hops_sql = (
        "explode(sequence(greatest(ruled_out + 1 - hops, 0), radius)) AS hops"
    )
    target_levels = broadcast_if_small(
        probes.selectExpr("far AS origin", unchecked_hops_sql), 2 * pairs
    )
    targets = levels.rows.join(target_levels, _LEVEL, "left_semi")
    return (
        levels.rows.join(broadcast_if_small(probes, 2 * pairs), _LEVEL)
        .join(targets.toDF("far", "rest", "id").hint("merge"), ["far", "id"])
        .groupBy(*PAIR_COLUMNS)
        .agg(expr("min(hops + rest) AS through"))
    )
