"""Detect communities of bounded size so that all-pairs scorers can run on each one.

Uses label propagation (Raghavan, Albert and Kumara, 2007): each vertex adopts the label with the
highest total weight among its neighbours. A neighbour's vote is weighted by ``1 / sqrt(degree)``,
because co-authoring with a consortium is a weaker signal than co-authoring with one colleague.
Every edge contributes to the vote.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, greatest, least, lit, struct

from linkscore.functions.pairs import DEFAULT_SEED, PAIR_COLUMNS, seeded_hash
from linkscore.operators.graph import Graph, Step, at_both_ends
from linkscore.operators.strips import AGGREGATION_COST
from linkscore.plans.combining import broadcast_if_small, fits_broadcast, union_by_name
from linkscore.plans.ordering import with_running_totals
from linkscore.plans.tiling import estimate_task_count
from linkscore.plans.workspace import (
    MaterializedTable,
    materialize,
    read_materialized_tables,
    store,
)

# Limits each community to about half a million pairs.
MAX_COMMUNITY_SIZE = 1_000
# Vote weights are integers so that totals and ties do not depend on summation order.
MAX_VOTE_WEIGHT = 1 << 24


def find_communities(
    graph: Graph, max_size: int = MAX_COMMUNITY_SIZE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return ``id, community, community_size`` for every vertex.

    A community is identified by its smallest vertex id. Communities larger than ``max_size`` are
    split into connected subcommunities along their weakest links.
    """
    labels = _propagate_labels(graph, seed)
    communities = _store_communities(labels)
    if communities.figures["largest"] > max_size:
        oversized = communities.frame.filter(f"community_size > {max_size}")
        subcommunities = _build_subcommunities(
            graph, labels.join(oversized, "label", "left_semi"), max_size, seed
        )
        labelled = labels.join(subcommunities, "id", "left").fillna(0, ["piece"])
        labels = materialize(labelled.selectExpr("id", "struct(label, piece) AS label"))
        communities = _store_communities(labels)
    return labels.join(communities.frame, "label", "left").drop("label")


def split_graph(graph: Graph, communities: DataFrame) -> Graph:
    """Return the induced subgraph of each ``community``, for use with any scorer."""
    members = materialize(communities.select("id", "community"))
    internal_edges = graph.at_both_ends(graph.links, members).filter(
        "src_community <=> dst_community"
    )
    edges = internal_edges.selectExpr("src_community AS community", *PAIR_COLUMNS)
    return Graph(edges, members, ["community"], graph.hub_degree)


def _propagate_labels(graph: Graph, seed: int) -> DataFrame:
    """Return ``id, label`` after convergence. Labels are hashes, so tie-breaking is unbiased.

    Synchronous updates with these weights always reach a cycle of period at most two (Poljak and
    Sůra, 1983). A vertex that still oscillates takes the larger of its two labels.

    If a vertex's neighbours all vote as they did two iterations ago, its own label repeats too.
    Once few labels in a large graph change, only their neighbours are recomputed, and the changes
    are stored as a delta layer over the labels from two iterations ago.
    """
    adjacency = graph.neighbourhoods
    is_small_graph = fits_broadcast(graph.spark, adjacency.members)
    vote_weight = expr(
        f"int(ceil({MAX_VOTE_WEIGHT} / sqrt(greatest(degree, 1)))) AS vote"
    )
    initial_labels = graph.degrees.select(
        "id", seeded_hash(seed, "id").alias("label"), vote_weight
    )
    previous = current = [store(initial_labels.withColumn("turn", lit(0)))]
    num_changed = adjacency.count
    with graph.stepping(graph.legs) as step:
        for iteration in count(1):
            if (
                is_small_graph
                or 2 * num_changed * graph.onward_degree >= adjacency.count
            ):
                base_layers, updates = [], _vote_on_labels(
                    graph,
                    step(_merge_label_layers(current)),
                    _merge_label_layers(previous),
                )
            else:
                base_layers, updates = previous, _update_affected_labels(
                    graph, step, current, previous
                ).filter("moved")
            layer = store(
                updates.withColumn("turn", lit(iteration)), moved="count_if(moved)"
            )
            if not base_layers and previous is not current:
                for stale_layer in previous:
                    stale_layer.discard()
            previous, current, num_changed = (
                current,
                [*base_layers, layer],
                layer.figures["moved"],
            )
            if not num_changed:
                break
    labels_by_vertex = union_by_name(
        [_merge_label_layers(current), _merge_label_layers(previous)]
    ).groupBy("id")
    return materialize(labels_by_vertex.agg(expr("max(label) AS label")))


def _vote_on_labels(
    graph: Graph,
    votes: DataFrame,
    previous_labels: DataFrame,
    num_votes: int | None = None,
) -> DataFrame:
    """Return ``id, label, vote, moved`` with the highest-weighted label for each vertex.

    ``moved`` is true if the label differs from ``previous_labels``. Pass ``num_votes`` when only a
    subset of the edges contributed a vote.
    """
    num_votes = graph.neighbourhoods.members if num_votes is None else num_votes
    combined = union_by_name([votes, previous_labels.withColumn("own", lit(True))])
    partitioned = graph.by_vertex(
        combined, "id", estimate_task_count(graph.spark, AGGREGATION_COST * num_votes)
    )
    vote_totals = partitioned.groupBy("id", "label").agg(
        expr("sum(if(own, 0, vote)) AS votes"), expr("max(if(own, vote, NULL)) AS vote")
    )
    new_labels = vote_totals.groupBy("id").agg(
        expr("max(struct(votes, label)).label AS label"),
        expr("max(vote) AS vote"),
        expr("max(if(vote IS NULL, NULL, label)) AS earlier"),
    )
    return new_labels.selectExpr("id", "label", "vote", "label <> earlier AS moved")


def _update_affected_labels(
    graph: Graph,
    step: Step,
    current: list[MaterializedTable],
    previous: list[MaterializedTable],
) -> DataFrame:
    """Run :func:`_vote_on_labels` for the neighbours of vertices changed in the last iteration."""
    affected = step(current[-1].frame.filter("moved").select("id")).distinct()
    neighbours = store(step(affected.withColumn("chooser", col("id"))))
    neighbour_labels = read_materialized_tables(current).join(
        broadcast_if_small(neighbours.frame, neighbours.rows), "id"
    )
    votes = _get_latest_labels(neighbour_labels, "chooser").selectExpr(
        "chooser AS id", "label", "vote"
    )
    affected_ids = broadcast_if_small(
        neighbours.frame.selectExpr("chooser AS id"), neighbours.rows
    )
    previous_labels = _get_latest_labels(
        read_materialized_tables(previous).join(affected_ids, "id", "left_semi")
    )
    return _vote_on_labels(graph, votes, previous_labels, neighbours.rows)


def _merge_label_layers(layers: list[MaterializedTable]) -> DataFrame:
    labels = read_materialized_tables(layers)
    return (
        _get_latest_labels(labels)
        if len(layers) > 1
        else labels.select("id", "label", "vote")
    )


def _get_latest_labels(labels: DataFrame, *extra_keys: str) -> DataFrame:
    latest_label = expr("max_by(label, turn) AS label")
    return labels.groupBy("id", *extra_keys).agg(
        latest_label, expr("max(vote) AS vote")
    )


def _build_subcommunities(
    graph: Graph, members: DataFrame, max_size: int, seed: int
) -> DataFrame:
    """Return ``id, piece``, assigning each vertex to a subcommunity by agglomerative merging.

    Starts from single vertices and stops when no two adjacent subcommunities fit in ``max_size``.
    """
    members = materialize(members)
    internal_edges = graph.at_both_ends(graph.arcs, members).filter(
        "src_label = dst_label"
    )
    edges = internal_edges.selectExpr(*PAIR_COLUMNS, "1L AS links")
    assignments = store(members.selectExpr("id", "id AS piece"))
    while True:
        sizes = assignments.frame.groupBy(expr("piece AS id")).agg(
            expr("count(*) AS size")
        )
        candidates = store(
            at_both_ends(edges, sizes).filter(
                f"src <> dst AND src_size + dst_size <= {max_size}"
            )
        )
        if not candidates.rows:
            return assignments.frame
        merges = materialize(_select_merges(candidates.frame, max_size, seed))
        endpoints = (
            expr(f"nvl({column}_into, {column}) AS {column}") for column in PAIR_COLUMNS
        )
        edges = (
            at_both_ends(candidates.frame, merges)
            .groupBy(*endpoints)
            .agg(expr("sum(links) links"))
        )
        joined = assignments.frame.join(merges.toDF("piece", "into"), "piece", "left")
        stale_assignments = assignments
        assignments = store(joined.selectExpr("id", "nvl(`into`, piece) AS piece"))
        stale_assignments.discard()


def _select_merges(edges: DataFrame, max_size: int, seed: int) -> DataFrame:
    """Return ``id, into``, merging subcommunities into their most densely linked neighbour.

    A merge target is never also a source, and accepts proposals by descending density up to
    ``max_size``. Only one of two mutual proposals is kept, so every iteration makes progress.
    """
    density = expr("links / (src_size * dst_size) AS density")
    tiebreaker = seeded_hash(seed, least(*PAIR_COLUMNS), greatest(*PAIR_COLUMNS)).alias(
        "luck"
    )
    best_target = F.max(struct(density, tiebreaker, "dst", "dst_size")).alias("best")
    targets = materialize(
        edges.groupBy("src", "src_size").agg(best_target).select("*", "best.*")
    )
    reversed_pairs = targets.filter("src < dst").selectExpr("dst AS src", "src AS dst")
    proposals = targets.join(reversed_pairs, PAIR_COLUMNS, "left_anti")
    eligible = proposals.join(
        proposals.selectExpr("dst AS src").distinct(), "src", "left_anti"
    )
    ranked = with_running_totals(
        eligible, [desc("density"), "luck"], {"taken": "src_size"}, ["dst"]
    )
    return (
        ranked.filter(f"dst_size + taken <= {max_size}")
        .select(*PAIR_COLUMNS)
        .toDF("id", "into")
    )


def _store_communities(labels: DataFrame) -> MaterializedTable:
    communities = labels.groupBy("label").agg(
        expr("min(id) AS community"), expr("count(*) AS community_size")
    )
    return store(communities, largest="coalesce(max(community_size), 0)")
