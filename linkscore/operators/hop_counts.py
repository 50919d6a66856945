"""Exact counts of pairs within three hops in one graph, without enumerating pairs around hubs.

Vertices with the same distances to all hubs within three hops form an equivalence class (``kind``).
The shortest path through a hub depends only on those distances, so it is computed once per pair of
classes. Only pairs within three hops on a hub-free path are enumerated. A pair counted by both
methods is subtracted at the larger of its two distances.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from linkscore.operators.graph import Graph, filter_pairs_within, filter_by_vertices
from linkscore.operators.hops import pairs_by_distance
from linkscore.operators.hubs import set_signature, remove_hub_edges, select_hubs
from linkscore.operators.overlap import CLASS_PAIR_COUNT_SQL, join_class_pairs
from linkscore.operators.paths import breadth_first_search
from linkscore.plans.combining import union_by_name
from linkscore.plans.tiling import GroupJoin, GroupStats
from linkscore.plans.workspace import materialize

MAX_HOPS = 3


def count_pairs_by_distance(graph: Graph, vertices: DataFrame) -> DataFrame:
    """Return ``distance, pairs`` for distances 1 to 3 between the materialized ``vertices``.

    Paths may pass through any vertex in the graph.
    """
    hubs = select_hubs(graph)
    hub_free_pairs = union_by_name(
        pairs_by_distance(remove_hub_edges(graph, hubs), MAX_HOPS, vertices)
    )
    hub_free_counts = hub_free_pairs.groupBy("distance").agg(expr("count(*) AS pairs"))
    if hubs is None:
        return hub_free_counts
    with breadth_first_search(graph, hubs) as search:
        search.advance(MAX_HOPS)
    hub_distances = materialize(
        filter_by_vertices(search.distances(), "id", vertices, [])
    )
    classes = materialize(
        hub_distances.groupBy("id").agg(
            set_signature("landmark", "distance").alias("kind")
        )
    )
    detours = materialize(_count_hub_detours(hub_distances, classes, graph.hub_degree))
    double_count_corrections = (
        join_class_pairs(
            graph.at_both_ends(filter_pairs_within(hub_free_pairs, classes), classes),
            detours,
        )
        .filter("detour IS NOT NULL")
        .selectExpr("greatest(distance, detour) AS distance", "-1L AS pairs")
    )
    counts = union_by_name(
        [
            detours.selectExpr("detour AS distance", "pairs"),
            hub_free_counts,
            double_count_corrections,
        ]
    )
    return counts.groupBy("distance").agg(expr("sum(pairs) AS pairs"))


def _count_hub_detours(
    hub_distances: DataFrame, classes: DataFrame, block_size: int
) -> DataFrame:
    """Return ``low <= high, detour, pairs`` for each class pair within three hops via a hub.

    On such a path the hub is at most one hop from one endpoint, which bounds its distance to the
    other endpoint.
    """
    representatives = classes.groupBy("kind").agg(
        expr("min(id) AS id"), expr("count(*) AS count")
    )
    class_distances = hub_distances.join(representatives, "id").withColumn(
        "kind", expr("struct(kind, count)")
    )
    near_classes = class_distances.filter("distance <= 1").selectExpr(
        "landmark", "distance AS near", "kind AS other"
    )
    far_classes = class_distances.withColumn("near", expr("explode(array(0, 1))"))
    far_classes = materialize(
        far_classes.filter(f"near + distance BETWEEN 1 AND {MAX_HOPS}")
    )
    join = GroupJoin(
        far_classes, "id", GroupStats.of(far_classes, ["landmark", "near"], block_size)
    )
    return (
        join.measured(materialize(near_classes))
        .groupBy(
            expr("least(kind, other) AS low"), expr("greatest(kind, other) AS high")
        )
        .agg(expr("min(near + distance) AS detour"))
        .selectExpr(
            "low.kind AS low",
            "high.kind AS high",
            "detour",
            f"{CLASS_PAIR_COUNT_SQL} AS pairs",
        )
    )
