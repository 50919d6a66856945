"""Rooted PageRank (random walk with restart) from a small set of roots in a single graph."""

from __future__ import annotations

from pyspark.sql import DataFrame

from linkscore.operators.gathering import gathering
from linkscore.operators.graph import Graph, filter_by_vertices
from linkscore.plans.combining import add_exists_flag, union_by_name
from linkscore.plans.iteration import iterate
from linkscore.plans.ordering import with_positions
from linkscore.plans.workspace import materialize, store

# Number of roots whose walks are packed into one row, one column each, to share a shuffle.
ROOTS_PER_ROW = 16


def rooted_pagerank(
    graph: Graph, roots: DataFrame, restart: float = 0.15, steps: int = 20
) -> DataFrame:
    """Return ``root, id, score, candidate``: each walk's distribution after exactly ``steps``.

    At each step the walk returns to its root with probability ``restart``, and otherwise moves to a
    random neighbour. Self-loops and roots without neighbours are ignored. Every vertex within
    ``steps`` hops has a row; ``candidate`` flags those not yet linked to the root.
    """
    graph = graph.without_loops()
    valid_roots = filter_by_vertices(
        graph.degrees.filter("degree > 0"), "id", roots, []
    )
    root_slots = store(
        with_positions(valid_roots, ["id"]).selectExpr(
            "id",
            "id AS root",
            f"(position - 1) div {ROOTS_PER_ROW} AS batch",
            f"int((position - 1) % {ROOTS_PER_ROW}) AS seat",
        )
    )
    walk_columns = [
        f"walk_{slot}" for slot in range(min(root_slots.rows, ROOTS_PER_ROW) or 1)
    ]

    def build_root_scores(mass: float) -> DataFrame:
        score_exprs = [
            f"if(seat = {slot}, {mass!r}D, NULL) AS {column}"
            for slot, column in enumerate(walk_columns)
        ]
        return root_slots.frame.selectExpr("id", "batch", *score_exprs)

    transitions = graph.adjacency.join(graph.degrees, "id", "left").selectExpr(
        "id", "neighbour", f"{1 - restart!r}D / degree AS share"
    )
    message_exprs = [f"{column} * share AS {column}" for column in walk_columns]
    agg_exprs = [f"sum({column}) AS {column}" for column in walk_columns]
    with gathering(graph, transitions, 8 * root_slots.rows) as messenger:
        restart_scores = materialize(messenger.placed(build_root_scores(restart)))

        def propagate_scores(probabilities: DataFrame, _: int) -> DataFrame:
            return messenger(
                probabilities, message_exprs, agg_exprs, ["batch"], restart_scores
            )

        final_state = iterate(
            messenger.placed(build_root_scores(1.0)), propagate_scores, steps
        )

    scores = (
        final_state.selectExpr(
            "id",
            "batch",
            f"posexplode(array({', '.join(walk_columns)})) AS (seat, score)",
        )
        .filter("score IS NOT NULL")
        .join(root_slots.frame.drop("id"), ["batch", "seat"], "left")
    )
    root_neighbours = materialize(
        graph.step(root_slots.frame, root_slots.rows).select("root", "id")
    )
    return add_exists_flag(
        scores, root_neighbours, ["root", "id"], "linked"
    ).selectExpr("root", "id", "score", "id <> root AND NOT linked AS candidate")
