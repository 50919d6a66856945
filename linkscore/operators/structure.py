"""Graph structure metrics: triangle closure, and data quality and skew profiles of snapshots."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit

from linkscore.functions.pairs import PAIR_COLUMNS, has_both_endpoints, canonical_pair
from linkscore.operators.graph import Graph
from linkscore.plans.combining import create_single_row_df, union_by_name
from linkscore.plans.tiling import GroupStats
from linkscore.plans.workspace import materialize


def compute_triangle_closure(graph: Graph) -> DataFrame:
    """Compute ``id, closed_pairs, open_pairs, clustering`` over each vertex's neighbour pairs.

    Each triangle is found once, from its lowest-degree vertex. That is rarely a hub, so a hub's
    neighbour pairs are counted from its degree rather than enumerated.
    """
    graph = graph.without_loops()
    oriented_edges = materialize(
        graph.with_degrees(graph.links).selectExpr(
            *graph.keys,
            "if(src_degree <= dst_degree, src, dst) AS id",
            "if(src_degree <= dst_degree, dst, src) AS neighbour",
        )
    )
    triangle_vertices = (
        graph.wedges(
            oriented_edges,
            GroupStats.of(oriented_edges, graph.vertex_key, graph.hub_degree),
        )
        .join(graph.links, graph.pair_key, "left_semi")
        .selectExpr(*graph.keys, "explode(array(id, src, dst)) AS id", "1 AS closed")
    )
    counts = (
        union_by_name([triangle_vertices, graph.degrees])
        .groupBy(*graph.vertex_key)
        .agg(
            expr("count(closed) AS closed_pairs"),
            expr("max(degree * (degree - 1) div 2) AS pairs"),
        )
    )
    return counts.selectExpr(
        *graph.vertex_key,
        "closed_pairs",
        "pairs - closed_pairs AS open_pairs",
        "if(pairs = 0, 0D, closed_pairs / pairs) AS clustering",
    )


def snapshot_profile(
    snapshots: Mapping[str, DataFrame], declared_vertices: DataFrame
) -> DataFrame:
    """Return one row of data quality, size and skew metrics per snapshot, keyed by ``era``.

    ``wedges`` is the number of two-hop paths, which the neighbourhood scorers will enumerate.
    Degrees here count distinct neighbours, excluding self-loops.
    """
    edges = union_by_name(
        df.select(lit(name).alias("era"), *PAIR_COLUMNS)
        for name, df in snapshots.items()
    )
    pairs = materialize(
        edges.groupBy(
            "era", has_both_endpoints().alias("complete"), *canonical_pair()
        ).agg(
            expr("count(*) AS copies"),
            expr("max(src < dst) AND max(src > dst) AS two_way"),
        )
    )
    endpoints = pairs.filter("complete").selectExpr(
        "era", "explode(array(src, dst)) AS id", "src <> dst AS is_link"
    )
    snapshot_col = explode(lit(list(snapshots))).alias("era")
    vertices = (
        union_by_name(
            [
                endpoints,
                declared_vertices.select(
                    snapshot_col, "id", lit(True).alias("declared")
                ),
            ]
        )
        .groupBy("era", "id")
        .agg(
            expr("sum(int(is_link)) AS degree"),
            expr("count(declared) = 0 AS undeclared"),
        )
        .filter("degree IS NOT NULL")
    )
    placeholder_rows = create_single_row_df(declared_vertices.sparkSession).select(
        snapshot_col
    )
    return (
        union_by_name([pairs, vertices, placeholder_rows])
        .groupBy("era")
        .agg(
            expr("sum(copies) AS edge_rows"),
            expr("sum(copies) FILTER (WHERE NOT complete) AS null_rows"),
            expr("sum(copies) FILTER (WHERE complete AND src = dst) AS self_loop_rows"),
            expr("count_if(complete AND src < dst) AS links"),
            expr("count_if(two_way) AS two_way_links"),
            expr("count(degree) AS vertices"),
            expr("count_if(undeclared) AS undeclared"),
            expr("max(degree) AS max_degree"),
            expr("sum(degree * (degree - 1) div 2) AS wedges"),
        )
        .fillna(0)
    )
