"""Evaluation of the built-in scorers over all candidate pairs, without enumerating them all."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit

from linkscore.evaluation.holdout import Holdout
from linkscore.functions.pairs import PAIR_COLUMNS, explode_both_directions
from linkscore.functions.scores import (
    COMMON_NEIGHBOURS,
    JACCARD,
    NEIGHBOURHOOD_FORMULAS,
    PREFERENTIAL_ATTACHMENT,
    Formula,
)
from linkscore.operators.edges import distinct_links
from linkscore.operators.graph import Graph, filter_pairs_within, filter_by_vertices
from linkscore.operators.lookups import with_shared_count
from linkscore.operators.overlap import CLASS_PAIR_COUNT_SQL, Overlap, class_pairs
from linkscore.operators.paths import breadth_first_search
from linkscore.operators.ranking import rank_pairs
from linkscore.operators.shortlist import Shortlist, best_partners
from linkscore.plans.combining import (
    add_exists_flag,
    create_single_row_df,
    union_by_name,
)
from linkscore.plans.ordering import with_running_totals
from linkscore.plans.workspace import MaterializedTable, materialize, store

GRAPH_DISTANCE = "graph_distance"
FORMULAS = {formula.name: formula for formula in NEIGHBOURHOOD_FORMULAS}
DETERMINISTIC_SCORERS = (*FORMULAS, GRAPH_DISTANCE)

_TWO_HOPS = Formula(GRAPH_DISTANCE, "-2L", ("id",))


def evaluate_scorers(
    graph: Graph, holdout: Holdout, scorers: Sequence[str] = DETERMINISTIC_SCORERS
) -> DataFrame:
    """Compute ``scorer, core_size, true_positives, total, correctness`` as if ranking all pairs."""
    shortlist = Shortlist(graph, holdout.quota, holdout.core)

    def score_candidates(scorer: str) -> DataFrame:
        if scorer == GRAPH_DISTANCE:
            return _nearest_core_pairs(shortlist, holdout)
        return shortlist.scored(FORMULAS[scorer])

    return holdout.compare({scorer: score_candidates(scorer) for scorer in scorers})


def scorer_auc(graph: Graph, holdout: Holdout) -> DataFrame:
    """Compute ``scorer, positives, negatives, auc`` over all unlinked core pairs of one graph.

    ROC AUC needs only the number of pairs at each score. These counts are derived from vertex
    equivalence classes, and the zero-score count is obtained by subtraction.
    """
    overlap = Overlap(graph, holdout.core)
    degree_classes = (
        overlap.vertices.groupBy("degree")
        .count()
        .selectExpr("struct(degree, count) AS kind")
    )
    degree_pair_counts = class_pairs(
        materialize(degree_classes), [], graph.hub_degree
    ).selectExpr(
        "low.degree AS src_degree",
        "high.degree AS dst_degree",
        f"{CLASS_PAIR_COUNT_SQL} AS pairs",
    )
    existing_links = graph.with_degrees(overlap.links).withColumn("pairs", lit(-1))
    positive_pairs = with_shared_count(
        graph, graph.unlinked(holdout.truth.filter("src < dst"))
    )
    counts = union_by_name(
        [
            _score_with_formulas(
                _complete_histogram(overlap), [COMMON_NEIGHBOURS, JACCARD], "pairs"
            ),
            _score_with_formulas(
                union_by_name([degree_pair_counts, existing_links]),
                [PREFERENTIAL_ATTACHMENT],
                "pairs",
            ),
            _score_with_formulas(
                graph.with_degrees(positive_pairs),
                NEIGHBOURHOOD_FORMULAS,
                "1 AS positive",
            ),
        ]
    )
    per_score = counts.groupBy("scorer", "score").agg(
        expr("count(positive) AS positives"),
        expr("sum(pairs) - count(positive) AS negatives"),
    )
    cumulative = with_running_totals(
        per_score, ["score"], {"up_to": "negatives"}, ["scorer"]
    )
    u_statistic_sql = "sum(positives * (up_to - negatives / 2))"
    return cumulative.groupBy("scorer").agg(
        expr("sum(positives) AS positives"),
        expr("nvl(sum(negatives), 0) AS negatives"),
        expr(
            f"try_divide({u_statistic_sql}, double(sum(positives)) * sum(negatives)) AS auc"
        ),
    )


def link_rate_by_shared(graph: Graph, new: DataFrame) -> DataFrame:
    """Compute how often one graph's candidates become links in ``new``, by common neighbour count.

    Returns ``shared, candidates, linked, rate``.
    """
    positive_pairs = graph.unlinked(
        filter_pairs_within(distinct_links(new), graph.degrees)
    )
    linked = with_shared_count(graph, materialize(positive_pairs)).selectExpr(
        "shared", "1 AS linked"
    )
    counts = union_by_name([_complete_histogram(Overlap(graph)), linked]).groupBy(
        "shared"
    )
    return (
        counts.agg(expr("sum(pairs) AS candidates"), expr("count(linked) AS linked"))
        .filter("candidates > 0")
        .withColumn("rate", expr("linked / candidates"))
    )


def scorer_overlap(graph: Graph, new: DataFrame, limit: int) -> DataFrame:
    """Compare the scorers' top pairs, returning ``scorer_a, scorer_b, shared, shared_hits``.

    Each scorer contributes its top ``limit`` candidates with a positive score.
    """
    shortlist = Shortlist(graph, limit)
    top_pairs = union_by_name(
        rank_pairs(shortlist.scored(formula, include_zeros=False), limit).selectExpr(
            *PAIR_COLUMNS, f"true AS {name}"
        )
        for name, formula in FORMULAS.items()
    )
    pairs = top_pairs.groupBy(*PAIR_COLUMNS).agg(
        *(F.max(name).alias(name) for name in FORMULAS)
    )
    scorer_pairs = list(combinations_with_replacement(sorted(FORMULAS), 2))
    structs_sql = ", ".join(
        f"struct('{a}' AS scorer_a, '{b}' AS scorer_b, count_if({a} AND {b}) AS shared, "
        f"count_if({a} AND {b} AND hit) AS shared_hits)"
        for a, b in scorer_pairs
    )
    flagged = add_exists_flag(pairs, distinct_links(new), PAIR_COLUMNS, "hit")
    return flagged.agg(expr(f"array({structs_sql}) AS cells")).selectExpr(
        "inline(cells)"
    )


def recommendation_quality(
    graph: Graph, new: DataFrame, recommendations: DataFrame | None = None
) -> DataFrame:
    """Evaluate the recommendations for each vertex that gains a partner in ``new``.

    Returns ``id, new_partners, suggested, hits, first_hit``. ``recommendations`` has columns
    ``id, partner, position`` and defaults to the top ten partners by Jaccard score.
    """
    recommendations = (
        best_partners(graph) if recommendations is None else recommendations
    )
    new_partners = graph.unlinked(distinct_links(new)).select(
        explode_both_directions("id", "partner"), lit(True).alias("gained")
    )
    pairs = union_by_name([new_partners, recommendations]).groupBy("id", "partner")
    merged = pairs.agg(expr("max(gained) AS gained"), expr("min(position) AS position"))
    per_vertex = merged.groupBy("id").agg(
        expr("count(gained) AS new_partners"),
        expr("count(position) AS suggested"),
        expr("count(position) FILTER (WHERE gained) AS hits"),
        expr("min(position) FILTER (WHERE gained) AS first_hit"),
    )
    return per_vertex.filter("new_partners > 0")


def _score_with_formulas(
    df: DataFrame, formulas: Sequence[Formula], extra_expr: str
) -> DataFrame:
    """Select ``scorer, score`` and ``extra_expr``. Every scorer gets a row even for empty input."""
    scores_sql = ", ".join(
        f"'{formula.name}', double({formula.sql})" for formula in formulas
    )
    scored = df.selectExpr(
        f"stack({len(formulas)}, {scores_sql}) AS (scorer, score)", extra_expr
    )
    scorer_names = explode(lit([formula.name for formula in formulas])).alias("scorer")
    return union_by_name(
        [scored, create_single_row_df(df.sparkSession).select(scorer_names)]
    )


def _complete_histogram(overlap: Overlap) -> DataFrame:
    """Return the overlap histogram plus a row counting the candidates with no common neighbours."""
    histogram = materialize(overlap.histogram())
    zero_overlap = union_by_name(
        [overlap.vertices, overlap.links, histogram.select("pairs")]
    ).agg(
        expr(
            "count(id) * (count(id) - 1) div 2 - count(src) - nvl(sum(pairs), 0) AS pairs"
        )
    )
    return union_by_name([histogram, zero_overlap.withColumn("shared", expr("0L"))])


def _nearest_core_pairs(shortlist: Shortlist, holdout: Holdout) -> DataFrame:
    """Score core pairs by negated distance, expanding the BFS until each graph meets its quota."""
    graph = shortlist.graph

    def compute_remaining_quota(
        quota: DataFrame, found_pairs: DataFrame
    ) -> MaterializedTable:
        grouped = union_by_name(
            [quota, found_pairs.selectExpr(*graph.keys, "-1L AS quota")]
        ).groupBy(*graph.keys)
        return store(grouped.agg(expr("sum(quota) AS quota")).filter("quota > 0"))

    def score_core_pairs(paths: DataFrame) -> DataFrame:
        return filter_by_vertices(
            paths.filter("id < landmark"), "id", holdout.core, graph.keys
        ).selectExpr(
            *graph.keys, "id AS src", "landmark AS dst", "bigint(-distance) AS score"
        )

    two_hop_pairs = materialize(shortlist.scored(_TWO_HOPS, include_zeros=False))
    remaining_quota = compute_remaining_quota(holdout.quota, two_hop_pairs)
    if not remaining_quota.rows:
        return two_hop_pairs
    with breadth_first_search(graph, holdout.core) as search:
        search.advance(2, remaining_quota.frame)
        while remaining_quota.rows and search.advance(1, remaining_quota.frame):
            remaining_quota = compute_remaining_quota(
                remaining_quota.frame,
                score_core_pairs(search.distances(latest_only=True)),
            )
    return union_by_name(
        [two_hop_pairs, score_core_pairs(search.distances().filter("distance > 2"))]
    )
