"""Scores for a given table of pairs, at a cost that scales with the table rather than the graph.

Each distinct pair is evaluated once, by looking up every neighbour of its lower-degree endpoint in
the other endpoint's links. This avoids expanding a hub's edges when it is the higher-degree side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from linkscore.functions.scores import JACCARD, PREFERENTIAL_ATTACHMENT
from linkscore.operators.graph import Graph
from linkscore.plans.combining import add_exists_flag
from linkscore.plans.workspace import materialize, store

KATZ_DAMPING = 0.05


def shared_neighbours(graph: Graph, pairs: DataFrame) -> DataFrame:
    """Return ``src, dst, id`` for every common neighbour of each distinct ordered pair."""
    expanded = _expand_lower_degree_endpoint(graph, pairs)
    return expanded.join(
        _far_endpoint_adjacency(graph), [*graph.vertex_key, "far"], "left_semi"
    ).drop("far")


def with_shared_count(graph: Graph, pairs: DataFrame) -> DataFrame:
    """Add ``shared``: the number of common neighbours, or 0 for unknown ids."""
    counts = shared_neighbours(graph, pairs).groupBy(*graph.pair_key).count()
    shared_counts = materialize(counts.withColumnRenamed("count", "shared"))
    return pairs.join(shared_counts, graph.pair_key, "left").fillna(0, ["shared"])


def common_neighbours_for_pairs(graph: Graph, pairs: DataFrame) -> DataFrame:
    """Add the common-neighbour count as ``score``, dropping self-pairs and linked pairs."""
    with_counts = with_shared_count(graph, graph.unlinked(pairs.filter("src <> dst")))
    return with_counts.select(*pairs.columns, expr("shared AS score"))


def pair_features(graph: Graph, pairs: DataFrame) -> DataFrame:
    """Add all neighbourhood scores to both linked and unlinked pairs, dropping self-pairs."""
    with_counts = graph.with_degrees(
        with_shared_count(graph, pairs.filter("src <> dst"))
    )
    return add_exists_flag(with_counts, graph.arcs, graph.pair_key, "linked").select(
        *pairs.columns,
        "linked",
        "src_degree",
        "dst_degree",
        expr("shared AS common_neighbours"),
        JACCARD.score(JACCARD.name),
        PREFERENTIAL_ATTACHMENT.score(PREFERENTIAL_ATTACHMENT.name),
    )


def with_walk_counts(graph: Graph, candidates: DataFrame) -> DataFrame:
    """Add ``walks_two`` and ``walks_three`` to pairs of different, unlinked ids.

    Three-step walks are counted as the common neighbours between each neighbour of one endpoint
    and the other endpoint. Both expansions start from the lower-degree side.
    """
    pair_key = graph.pair_key
    first_hops = materialize(_expand_lower_degree_endpoint(graph, candidates))
    second_hops = shared_neighbours(
        graph, first_hops.selectExpr(*graph.keys, "id AS src", "far AS dst")
    )
    counts = second_hops.groupBy(
        *graph.keys, expr("src AS id"), expr("dst AS far")
    ).count()
    join_keys = [*graph.vertex_key, "far"]
    walk_counts = (
        add_exists_flag(
            first_hops, _far_endpoint_adjacency(graph), join_keys, "arrives"
        )
        .join(materialize(counts), join_keys, "left")
        .groupBy(*pair_key)
        .agg(expr("count_if(arrives) AS walks_two"), expr("sum(count) AS walks_three"))
    )
    return candidates.join(materialize(walk_counts), pair_key, "left").fillna(
        0, ["walks_two", "walks_three"]
    )


def katz_scores(
    graph: Graph, pairs: DataFrame, damping: float = KATZ_DAMPING
) -> DataFrame:
    """Compute the Katz index truncated at three steps, dropping self-pairs and linked pairs.

    The index breaks ties between pairs at the same distance. Self-loops are ignored.
    """
    simple_graph = graph.without_loops()
    walk_counts = with_walk_counts(
        simple_graph, simple_graph.unlinked(pairs.filter("src <> dst"))
    )
    score = damping**2 * col("walks_two") + damping**3 * col("walks_three")
    return walk_counts.select(
        *pairs.columns, "walks_two", "walks_three", score.alias("score")
    )


def with_short_distance(graph: Graph, pairs: DataFrame) -> DataFrame:
    """Add ``distance`` to pairs of different ids: 1, 2 or 3, or null if farther or unreachable."""
    linked = pairs.join(graph.arcs, graph.pair_key, "left_semi").withColumn(
        "distance", lit(1)
    )
    distance_sql = (
        "CASE WHEN walks_two > 0 THEN 2 WHEN walks_three > 0 THEN 3 END AS distance"
    )
    unlinked = with_walk_counts(graph, graph.unlinked(pairs)).selectExpr(
        *pairs.columns, distance_sql
    )
    return linked.unionByName(unlinked)


def explain_pairs(graph: Graph, pairs: DataFrame, authors: DataFrame) -> DataFrame:
    """Add ``src_name``, ``dst_name`` and ascending ``shared_ids`` to ``pairs`` for reporting."""
    pairs = materialize(pairs)
    endpoint_ids = pairs.selectExpr(*graph.keys, "explode(array(src, dst)) AS id")
    authors_by_id = authors.join(endpoint_ids, graph.vertex_key, "left_semi").groupBy(
        *graph.vertex_key
    )
    shared_by_pair = shared_neighbours(graph, pairs).groupBy(*graph.pair_key)
    return graph.at_both_ends(pairs, authors_by_id.agg(expr("min(name) AS name"))).join(
        shared_by_pair.agg(expr("sort_array(collect_list(id)) AS shared_ids")),
        graph.pair_key,
        "left",
    )


def _expand_lower_degree_endpoint(graph: Graph, pairs: DataFrame) -> DataFrame:
    """Return ``src, dst, id, far`` for each neighbour ``id`` of a pair's lower-degree endpoint.

    ``far`` is the other endpoint.
    """
    distinct_pairs = graph.with_degrees(pairs.select(*graph.pair_key).distinct())
    frontier = distinct_pairs.selectExpr(
        *graph.pair_key,
        "if(src_degree <= dst_degree, src, dst) AS id",
        "if(src_degree <= dst_degree, dst, src) AS far",
    )
    stored_frontier = store(frontier)
    return graph.step(stored_frontier.frame, stored_frontier.rows)


def _far_endpoint_adjacency(graph: Graph) -> DataFrame:
    return graph.adjacency.selectExpr(*graph.vertex_key, "neighbour AS far")
