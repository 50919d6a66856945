"""Graph partitioning into regions: small, densely connected vertex sets that each fit in one task.

Most edges stay within a region, so partitioning by region sends a large value, such as a vector,
once per destination region rather than once per edge. Regions are computed by affinity clustering
(Bateni et al., 2017). They only affect partitioning, never results.
"""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from linkscore.functions.pairs import explode_both_directions, canonical_pair
from linkscore.operators.graph import Graph
from linkscore.plans.tiling import GroupStats
from linkscore.plans.workspace import materialize

# Lets tables co-partitioned by region be joined on additional keys without a shuffle.
COPARTITIONED_JOIN_SETTINGS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
MERGING_PASSES = 3
# Chains of maximum-weight edges longer than this are split across several clusters.
CHAIN_LENGTH = 4
# A cluster whose total degree exceeds the capacity of this many blocks is split by hash.
BLOCKS_PER_REGION = 32

_known: WeakKeyDictionary[Graph, DataFrame] = WeakKeyDictionary()


def get_vertex_regions(graph: Graph) -> DataFrame:
    """Return materialized ``id, _region`` for every vertex, computed once per graph."""
    if graph not in _known:
        clusters = _cluster_vertices(graph)
        cluster_key = [*graph.keys, "leader"]
        cluster_sizes = clusters.groupBy(*cluster_key).agg(expr("sum(degree) AS size"))
        group_stats = GroupStats.from_sizes(
            cluster_sizes, cluster_key, BLOCKS_PER_REGION * graph.hub_degree
        )
        region_id = F.hash(*cluster_key, "_block").alias("_region")
        cluster_blocks = group_stats.in_own_block(clusters, "id")
        _known[graph] = materialize(cluster_blocks.select(*graph.vertex_key, region_id))
    return _known[graph]


def _cluster_vertices(graph: Graph) -> DataFrame:
    """Return materialized ``id, degree, leader``.

    Each pass merges every cluster along its maximum-weight edge.
    """
    keys = graph.keys
    edges = graph.adjacency.filter("id < neighbour").toDF(*graph.pair_key, "weight")
    leaders_by_pass = [_find_cluster_leaders(graph, edges)]
    for _ in range(MERGING_PASSES - 1):
        inter_cluster_edges = graph.at_both_ends(edges, leaders_by_pass[-1]).filter(
            "NOT src_leader <=> dst_leader"
        )
        grouped_edges = inter_cluster_edges.groupBy(
            *keys, *canonical_pair("src_leader", "dst_leader")
        )
        edges = materialize(grouped_edges.agg(expr("sum(weight) AS weight")))
        leaders_by_pass.append(_find_cluster_leaders(graph, edges))
    clusters = graph.degrees.withColumn("leader", col("id"))
    for leaders in leaders_by_pass:
        joined = clusters.join(
            leaders.toDF(*keys, "leader", "next"), [*keys, "leader"], "left"
        )
        clusters = joined.selectExpr(
            *graph.vertex_key, "degree", "nvl(next, leader) AS leader"
        )
    return materialize(clusters)


def _find_cluster_leaders(graph: Graph, edges: DataFrame) -> DataFrame:
    """Return materialized ``id, leader`` by following each vertex's maximum-weight edge.

    Every chain of such edges ends in two vertices that point to each other.
    """
    keys = graph.keys
    edges_by_vertex = edges.select(
        *keys, explode_both_directions("id", "other"), "weight"
    ).groupBy(*graph.vertex_key)
    # Break ties on weight with the XOR of the ids, which is the same from both endpoints.
    best_neighbour = expr("max(struct(weight, id ^ other AS ends)).ends ^ id AS last")
    chains = successors = materialize(edges_by_vertex.agg(best_neighbour))
    for _ in range(CHAIN_LENGTH - 1):
        chains = chains.selectExpr(*graph.vertex_key, "last AS via").join(
            successors.toDF(*keys, "via", "last"), [*keys, "via"], "left"
        )
    return materialize(
        chains.selectExpr(*graph.vertex_key, "least(via, last) AS leader")
    )
