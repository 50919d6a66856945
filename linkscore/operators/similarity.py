"""Threshold similarity joins on Jaccard or common neighbour count, using prefix filtering.

When neighbour lists are sorted by ascending degree, two similar lists must have overlapping
prefixes (Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection", 2008).
Hubs sort last, so a hub generates a candidate pair only if one of the two vertices has very few
other neighbours. The filter has no false negatives.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from linkscore.functions.pairs import canonical_pair
from linkscore.functions.scores import COMMON_NEIGHBOURS, JACCARD, Formula
from linkscore.operators.graph import Graph, filter_by_vertices
from linkscore.operators.lookups import shared_neighbours
from linkscore.plans.ordering import with_positions
from linkscore.plans.tiling import GroupJoin, GroupStats
from linkscore.plans.workspace import materialize, store

FILTERED_FORMULAS = (COMMON_NEIGHBOURS, JACCARD)


def find_similar_pairs(graph: Graph, threshold: float = 0.5) -> DataFrame:
    """Return ``src, dst, score`` for all candidates with a Jaccard coefficient >= ``threshold``."""
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    return find_pairs_meeting_threshold(graph, JACCARD, threshold).select(
        *graph.pair_key, JACCARD.score()
    )


def find_pairs_meeting_threshold(
    graph: Graph,
    formula: Formula,
    threshold: float,
    vertex_subset: DataFrame | None = None,
    budget: float = math.inf,
) -> DataFrame | None:
    """Return ``src, dst, shared, src_degree, dst_degree`` for candidates that meet ``threshold``.

    ``formula`` must be in :data:`FILTERED_FORMULAS`; ``vertex_subset`` restricts both endpoints.
    Row counts are computed before each expensive step. Returns None if a step would produce more
    than ``budget`` rows, in which case the caller must fall back to another strategy.
    """
    keys = graph.keys
    upper_bound_predicate = partial(_build_upper_bound_predicate, formula, threshold)
    neighbours = _order_neighbours_by_frequency(graph, vertex_subset)
    index_prefixes = neighbours.filter(upper_bound_predicate("rest", "2 * size"))
    probe_prefixes = neighbours.filter(
        upper_bound_predicate("rest", "size + rest")
    ).selectExpr(
        *keys, "via", "id AS other", "size AS other_size", "rest AS other_rest"
    )
    groups = GroupStats.of(index_prefixes, [*keys, "via"], graph.hub_degree)
    join_row_count = groups.joined_rows(probe_prefixes)
    if join_row_count > budget:
        return None
    prefix_matches = (
        GroupJoin(index_prefixes, "id", groups)(probe_prefixes, join_row_count)
        .filter("size < other_size OR (size = other_size AND id < other)")
        .filter(upper_bound_predicate("least(rest, other_rest)", "size + other_size"))
        .select(*keys, *canonical_pair("id", "other"), "size")
    )
    candidates = store(
        graph.unlinked(prefix_matches.distinct()), lookups="nvl(sum(size), 0)"
    )
    if candidates.figures["lookups"] > budget:
        return None
    shared_by_pair = shared_neighbours(graph, candidates.frame).groupBy(*graph.pair_key)
    pair_stats = graph.with_degrees(shared_by_pair.agg(expr("count(*) AS shared")))
    return pair_stats.filter(expr(formula.sql) >= threshold)


def _order_neighbours_by_frequency(
    graph: Graph, vertex_subset: DataFrame | None
) -> DataFrame:
    """Materialize neighbour lists as ``via, id, size, rest``; ``rest`` counts from ``via`` onward."""
    keys = graph.keys
    arcs = (
        graph.arcs
        if vertex_subset is None
        else filter_by_vertices(graph.arcs, "src", vertex_subset, keys)
    )
    ranked_arcs = with_positions(
        graph.with_degrees(arcs), ["dst_degree", "dst"], [*keys, "src"]
    )
    columns = [
        "dst AS via",
        "src AS id",
        "src_degree AS size",
        "src_degree - position + 1 AS rest",
    ]
    return materialize(ranked_arcs.selectExpr(*keys, *columns))


def _build_upper_bound_predicate(
    formula: Formula, threshold: float, shared: str, both_sizes: str
) -> str:
    """Build a SQL predicate that holds whenever an overlap of ``shared`` meets the threshold."""
    if formula == COMMON_NEIGHBOURS:
        return f"{shared} >= {threshold}"
    # Round the threshold down to thousandths so the filters use exact integer arithmetic.
    scaled_threshold = int(Fraction(str(threshold)) * 1000)
    scale = 1000
    return (
        f"{shared} * {scale + scaled_threshold} >= ({both_sizes}) * {scaled_threshold}"
    )
