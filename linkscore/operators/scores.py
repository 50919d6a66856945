"""Link prediction scorers that enumerate every candidate pair they score.

By default the neighbourhood scorers only generate candidates with a common neighbour, which costs
one row per wedge (two-hop path) rather than one per vertex pair. For top-k results or counts,
:mod:`linkscore.operators.shortlist` and :mod:`linkscore.operators.overlap` avoid enumerating a
hub's neighbour pairs altogether.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, shiftright

from linkscore.functions.pairs import DEFAULT_SEED, PAIR_COLUMNS, seeded_hash
from linkscore.functions.scores import JACCARD, PREFERENTIAL_ATTACHMENT
from linkscore.operators.candidates import all_candidates
from linkscore.operators.graph import Graph
from linkscore.operators.strips import aggregate_wedges_by_candidate
from linkscore.plans.workspace import materialize


def common_neighbours(
    graph: Graph, include_zeros: bool = False, min_id: int | None = None
) -> DataFrame:
    """Score candidates by their number of common neighbours.

    Ids below ``min_id`` are excluded from pairs but still count as neighbours.
    """
    scores = _count_common_neighbours(graph).withColumnRenamed("shared", "score")
    if min_id is not None:
        scores = scores.filter(col("src") >= min_id)
    return _add_zero_scores(graph, scores, min_id) if include_zeros else scores


def jaccard_coefficient(graph: Graph, include_zeros: bool = False) -> DataFrame:
    """Score candidates by the Jaccard similarity of their neighbours; 0 if both are isolated."""
    # Carry the degrees on the wedges to avoid two shuffles of all candidates.
    legs_with_degree = graph.legs.join(graph.degrees, graph.vertex_key, "left")
    legs = legs_with_degree.selectExpr(
        *graph.keys, "neighbour AS id", "struct(id, degree) AS neighbour"
    )
    degree_aggs = [
        expr(f"max({endpoint}_degree) AS {endpoint}_degree")
        for endpoint in PAIR_COLUMNS
    ]
    counts = aggregate_wedges_by_candidate(
        graph, expr("count(*) AS shared"), *degree_aggs, legs=legs
    )
    scores = counts.select(*graph.pair_key, JACCARD.score())
    return _add_zero_scores(graph, scores) if include_zeros else scores


def preferential_attachment(graph: Graph) -> DataFrame:
    """Score every candidate by the product of its endpoint degrees."""
    pairs = graph.with_degrees(all_candidates(graph))
    return pairs.select(*graph.pair_key, PREFERENTIAL_ATTACHMENT.score())


def random_scores(graph: Graph, seed: int = DEFAULT_SEED) -> DataFrame:
    """Assign every candidate a uniformly distributed signed 32-bit score as a random baseline."""
    score = shiftright(seeded_hash(seed, *graph.pair_key), 32)
    return all_candidates(graph).withColumn("score", score)


def adamic_adar(graph: Graph) -> DataFrame:
    """Compute ``adamic_adar`` and ``resource_allocation`` for candidates with a common neighbour.

    Each common neighbour adds ``1 / ln(degree)`` to the first and ``1 / degree`` to the second, so
    high-degree neighbours contribute less.
    """
    wedges = graph.wedges(graph.legs.join(graph.degrees, graph.vertex_key, "left"))
    return graph.per_candidate(
        wedges,
        expr("sum(1 / ln(degree)) AS adamic_adar"),
        expr("sum(1 / degree) AS resource_allocation"),
    )


def weighted_jaccard(graph: Graph) -> DataFrame:
    """Score candidates with a common neighbour by Jaccard similarity weighted by joint papers.

    The score is ``sum(min weight) / sum(max weight)`` over the endpoints' edges to other vertices.
    The denominator equals both endpoints' total weight minus the numerator, avoiding an outer join.
    """
    min_weight_sum = expr("sum(least(src_weight, dst_weight)) AS shared")
    shared_weights = graph.per_candidate(build_weighted_wedges(graph), min_weight_sum)
    strengths = compute_vertex_strengths(graph).withColumnRenamed("strength", "degree")
    return graph.at_both_ends(shared_weights, strengths).select(
        *graph.pair_key, JACCARD.score()
    )


def compute_vertex_strengths(graph: Graph) -> DataFrame:
    """Materialize ``id, strength``: each vertex's edge row count, excluding self-loops."""
    legs = graph.adjacency.filter("id <> neighbour")
    return materialize(
        legs.groupBy(*graph.vertex_key).agg(expr("sum(weight) AS strength"))
    )


def build_weighted_wedges(
    graph: Graph, centre_attributes: DataFrame | None = None
) -> DataFrame:
    """Build wedges with ``src_weight``, ``dst_weight`` and any ``centre_attributes`` columns."""
    legs = graph.adjacency.filter("id <> neighbour").selectExpr(
        *graph.vertex_key, "struct(neighbour AS id, weight) AS neighbour"
    )
    if centre_attributes is not None:
        legs = legs.join(centre_attributes, graph.vertex_key, "left")
    wedges = graph.wedges(legs)
    centre_cols = [name for name in wedges.columns if name not in PAIR_COLUMNS]
    weight_exprs = [
        f"{endpoint}.weight AS {endpoint}_weight" for endpoint in PAIR_COLUMNS
    ]
    return wedges.selectExpr(
        *centre_cols, "src.id AS src", "dst.id AS dst", *weight_exprs
    )


def _count_common_neighbours(graph: Graph) -> DataFrame:
    return aggregate_wedges_by_candidate(graph, expr("count(*) AS shared"))


def _add_zero_scores(
    graph: Graph, positive_scores: DataFrame, min_id: int | None = None
) -> DataFrame:
    positive_scores = materialize(positive_scores)
    unscored_pairs = all_candidates(graph, min_id, without=positive_scores)
    return positive_scores.unionByName(unscored_pairs.withColumn("score", lit(0)))
