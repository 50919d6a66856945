"""Random and distance-only baselines, and upper bounds on precision, for a single graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from linkscore.evaluation.holdout import Holdout
from linkscore.operators.components import component_labels
from linkscore.operators.edges import distinct_links
from linkscore.operators.graph import Graph
from linkscore.operators.hop_counts import count_pairs_by_distance
from linkscore.operators.lookups import with_short_distance
from linkscore.plans.combining import (
    join_group_columns,
    create_single_row_df,
    union_by_name,
)
from linkscore.plans.workspace import materialize, store


def random_baseline_precision(graph: Graph, holdout: Holdout) -> DataFrame:
    """Return one row with the random baseline and the upper bound for a scorer's precision.

    ``expected_correctness`` is the expected precision of random scores, and ``best_correctness``
    is the precision when all ``true_candidates`` are ranked first.
    """
    existing_links = holdout.in_core(graph.links).selectExpr("1 AS linked")
    positive_pairs = graph.unlinked(holdout.truth.filter("src < dst")).selectExpr(
        "1 AS came_true"
    )
    counts = union_by_name([holdout.totals, existing_links, positive_pairs]).agg(
        expr("max(core_size) AS core_size"),
        expr(
            "max(core_size * (core_size - 1) div 2) - count(linked) AS core_candidates"
        ),
        expr("count(came_true) AS true_candidates"),
        expr("max(total) AS total"),
    )
    return counts.selectExpr(
        "*",
        _expected_correctness_sql("true_candidates", "core_candidates"),
        "try_divide(true_candidates, total) AS best_correctness",
    )


def distance_baseline_precision(graph: Graph, holdout: Holdout) -> DataFrame:
    """Return ``distance, core_pairs, true_pairs, total, expected_correctness`` at 2 and 3 hops."""
    positive_pairs = with_short_distance(graph, holdout.truth.filter("src < dst"))
    placeholder_rows = create_single_row_df(graph.spark).selectExpr(
        "explode(array(2, 3)) AS distance"
    )
    counts = (
        union_by_name(
            [
                count_pairs_by_distance(graph, holdout.core),
                positive_pairs,
                placeholder_rows,
            ]
        )
        .filter("distance IN (2, 3)")
        .groupBy("distance")
        .agg(expr("nvl(sum(pairs), 0) AS core_pairs"), expr("count(src) AS true_pairs"))
    )
    return join_group_columns(counts, holdout.totals.select("total"), []).selectExpr(
        "*", _expected_correctness_sql("true_pairs", "core_pairs")
    )


def new_links_by_distance(graph: Graph, new: DataFrame) -> DataFrame:
    """Count the pairs in ``new`` by their distance in ``graph``, as ``reach, pairs, share``.

    ``reach`` is ``repeat``, ``two``, ``three``, ``farther`` or ``unreachable``. The counts give an
    upper bound on the recall of the neighbourhood and distance scorers.
    """
    pairs = with_short_distance(graph, materialize(distinct_links(new)))
    reach_sql = (
        "CASE WHEN distance IS NOT NULL THEN elt(distance, 'repeat', 'two', 'three') "
        "WHEN src_component = dst_component THEN 'farther' ELSE 'unreachable' END AS reach"
    )
    classified = graph.at_both_ends(pairs, component_labels(graph)).selectExpr(
        reach_sql
    )
    counts = store(
        classified.groupBy("reach").agg(expr("count(*) AS pairs")), total="sum(pairs)"
    )
    return counts.frame.withColumn(
        "share", col("pairs") / (counts.figures["total"] or 1)
    )


def _expected_correctness_sql(positives_column: str, candidates_column: str) -> str:
    return f"if(total = 0, NULL, {positives_column} / greatest(total, {candidates_column})) AS expected_correctness"
