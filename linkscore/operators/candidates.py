"""Candidate pair generation: exhaustive, pruned for top-k ranking, or uniformly sampled."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, pmod

from linkscore.functions.pairs import (
    DEFAULT_SEED,
    PAIR_COLUMNS,
    seeded_hash,
    canonical_pair,
)
from linkscore.operators.graph import Graph
from linkscore.plans.combining import add_exists_flag, union_by_name
from linkscore.plans.ordering import SortKeys, with_positions, with_running_totals
from linkscore.plans.tiling import (
    GroupStats,
    explode_range,
    estimate_task_count,
    generate_tiled_pairs,
    generate_tiled_pairs_except,
)
from linkscore.plans.workspace import materialize, store


def all_pairs(graph: Graph, first_id: int | None = None) -> DataFrame:
    """Return all vertex pairs ``src < dst``, optionally limited to ids of at least ``first_id``.

    The output is inherently quadratic. It is generated in bounded tiles, so one large graph among
    many small ones is spread across all tasks. Only existing ids are paired, so gaps add no cost.
    """
    vertices, group_stats = _get_eligible_vertices(graph, first_id)
    return generate_tiled_pairs(vertices, "id", group_stats).toDF(*graph.pair_key)


def all_pairs_with_link_flag(graph: Graph) -> DataFrame:
    """Return ``src, dst, linked`` for all vertex pairs, flagging those connected by an edge."""
    return add_exists_flag(all_pairs(graph), graph.links, graph.pair_key, "linked")


def all_candidates(
    graph: Graph, first_id: int | None = None, without: DataFrame | None = None
) -> DataFrame:
    """Return the unlinked pairs ``src < dst`` from :func:`all_pairs` that are not in ``without``."""
    excluded_pairs = union_by_name([graph.links, without]).selectExpr(
        *graph.keys, "src AS low", "dst AS high"
    )
    vertices, group_stats = _get_eligible_vertices(graph, first_id)
    return generate_tiled_pairs_except(
        vertices, "id", group_stats, excluded_pairs
    ).toDF(*graph.pair_key)


def generate_top_candidate_pairs(
    vertices: DataFrame, sort_keys: SortKeys, group_keys: Sequence[str]
) -> DataFrame:
    """Return a superset of each group's top ``quota`` candidates, as pairs ``src < dst``.

    ``vertices`` contains the group keys, ``id``, ``degree`` and the group's ``quota``. The pruning
    is valid for any ranking in which a pair ranks higher when one endpoint is replaced by a vertex
    that sorts earlier by ``sort_keys``.

    The pair at positions i < j then has ``i * j - i * (i + 1) / 2`` pairs ranked at or above it.
    The number of those that are linked is at most the sum of the first i degrees. The pair is
    pruned if the remainder exceeds the quota, which leaves about ``quota * log(quota)`` pairs
    regardless of group size.
    """
    totals = {"place": "1", "links": "degree"}
    ranked = materialize(with_running_totals(vertices, sort_keys, totals, group_keys))
    max_partner_position = (
        "least(all_place, (quota + links) div place + (place + 1) div 2 + 1)"
    )
    partners = ranked.selectExpr(*group_keys, "place AS partner_place", "id AS partner")
    return (
        explode_range(ranked, "place + 1", max_partner_position, "partner_place")
        .join(partners, [*group_keys, "partner_place"], "left")
        .select(*group_keys, *canonical_pair("id", "partner"))
    )


def sample_candidates(
    graph: Graph, size: int | None = None, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Uniformly sample a single graph's candidates ``src < dst``, or return all if too few exist.

    ``size`` defaults to the number of links, which gives balanced negative examples. Pairs are
    drawn by hashing a counter, and the first ``size`` distinct candidates are kept.
    """
    if graph.keys:
        raise ValueError("Candidates are sampled from one graph at a time.")
    num_vertices = graph.neighbourhoods.count
    num_links = graph.links.count()
    size = num_links if size is None else size
    num_candidates = math.comb(num_vertices, 2) - num_links
    if num_candidates <= 2 * size:
        sampled = all_candidates(graph).withColumn(
            "draw", seeded_hash(seed, *PAIR_COLUMNS)
        )
    else:
        # Expected number of draws needed to get `size` distinct candidates.
        expected_draws = -math.log1p(-size / num_candidates) * num_vertices**2 / 2
        sampled = _sample_candidates(
            graph, size, math.ceil(1.05 * expected_draws) + 100, seed
        )
    ordered = with_positions(sampled, ["draw", *PAIR_COLUMNS])
    return ordered.filter(col("position") <= size).select(*PAIR_COLUMNS)


def _get_eligible_vertices(
    graph: Graph, first_id: int | None
) -> tuple[DataFrame, GroupStats]:
    vertices = graph.degrees.select(*graph.vertex_key)
    if first_id is not None:
        vertices = vertices.filter(col("id") >= first_id)
    return vertices, GroupStats.of(vertices, graph.keys, graph.hub_degree)


def _sample_candidates(graph: Graph, size: int, num_draws: int, seed: int) -> DataFrame:
    """Sample at least ``size`` distinct candidates, each with the index of its first ``draw``."""
    indexed_vertices = materialize(with_positions(graph.degrees.select("id"), ["id"]))
    while True:
        draws = graph.spark.range(
            0, num_draws, 1, estimate_task_count(graph.spark, num_draws)
        ).toDF("draw")
        for side, endpoint in enumerate(PAIR_COLUMNS):
            position = (
                pmod(seeded_hash(seed, "draw", lit(side)), graph.neighbourhoods.count)
                + 1
            )
            draws = draws.withColumn("position", position).join(
                indexed_vertices.withColumnRenamed("id", endpoint), "position", "left"
            )
        pairs = draws.filter("NOT src <=> dst").select(*canonical_pair(), "draw")
        sampled = store(
            graph.unlinked(pairs.groupBy(*PAIR_COLUMNS).agg(expr("min(draw) AS draw")))
        )
        if sampled.rows >= size:
            return sampled.frame
        sampled.discard()
        num_draws *= 2
