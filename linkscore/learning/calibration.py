"""Calibrate model scores to probabilities using isotonic regression.

The isotonic fit is the slope of the lower convex hull of cumulative links against cumulative pairs,
in score order. The hull is computed as in Quickhull: each iteration splits every segment at the
point farthest below it. The remaining search area shrinks fourfold per iteration, so the number of
iterations is logarithmic in the counts. Each iteration costs one aggregation and one join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from linkscore.evaluation.sensitivity import count_labels_by_score
from linkscore.plans.ordering import with_running_totals
from linkscore.plans.workspace import read_materialized_tables, store

# Twice the exact signed area between a point and its segment; positive below the segment.
_CROSS_PRODUCT_SQL = (
    "CAST(last.y - first.y AS decimal(18)) * (point.x - first.x)"
    " - CAST(point.y - first.y AS decimal(18)) * (last.x - first.x)"
)


def calibrate_scores(
    scores: DataFrame, old_edges: DataFrame, new_edges: DataFrame
) -> DataFrame:
    """Return ``score, pairs, linked, probability`` per distinct score, excluding ``old_edges``.

    ``probability`` is the least-squares fit to whether a pair is in ``new_edges``, constrained to
    be non-decreasing in the score.
    """
    return isotonic_fit(
        count_labels_by_score(scores, old_edges, new_edges).filter("score IS NOT NULL")
    )


def isotonic_fit(counts: DataFrame) -> DataFrame:
    """Add a fitted ``probability`` to the ``pairs`` and ``linked`` counts per distinct ``score``."""
    base_columns = ["score", "pairs", "linked"]
    points = with_running_totals(
        counts, ["score"], {"x": "pairs", "y": "linked"}
    ).selectExpr(
        *base_columns,
        "struct(x, y) AS point",
        "struct(0L AS x, 0L AS y) AS first",
        "struct(all_x AS x, all_y AS y) AS last",
    )
    iterations = []
    while not iterations or iterations[-1].figures["unsettled"]:
        points_below = points.withColumn("depth", expr(_CROSS_PRODUCT_SQL)).filter(
            "depth > 0"
        )
        hull_points = points_below.groupBy("last").agg(
            expr("max(struct(depth, point)).point AS corner")
        )
        updated_points = points.join(hull_points, "last", "left").selectExpr(
            *base_columns,
            "point",
            "if(point.x > corner.x, corner, first) AS first",
            "if(point.x <= corner.x, corner, last) AS last",
            "corner IS NULL AS settled",
        )
        iterations.append(store(updated_points, unsettled="count_if(NOT settled)"))
        points = iterations[-1].frame.filter("NOT settled")
    slope_sql = "(last.y - first.y) / (last.x - first.x) AS probability"
    return (
        read_materialized_tables(iterations)
        .filter("settled")
        .selectExpr(*base_columns, slope_sql)
    )
