"""Exact top-k candidate selection, overall or per vertex, without scoring every pair."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit

from linkscore.functions.pairs import explode_both_directions, canonical_pair
from linkscore.functions.scores import JACCARD, PREFERENTIAL_ATTACHMENT, Formula
from linkscore.operators.candidates import generate_top_candidate_pairs
from linkscore.operators.graph import Graph
from linkscore.operators.lookups import with_shared_count
from linkscore.operators.overlap import Overlap
from linkscore.operators.ranking import rank_pairs
from linkscore.operators.similarity import (
    FILTERED_FORMULAS,
    find_pairs_meeting_threshold,
)
from linkscore.plans.combining import join_group_columns, union_by_name
from linkscore.plans.ordering import top_n_per_group, with_running_totals
from linkscore.plans.tiling import explode_range
from linkscore.plans.workspace import materialize, store

# Approximate cost of one prefix filter row, relative to enumerating one pair.
LOOKUP_COST = 4


class Shortlist:
    """Scored candidates guaranteed to include the top ``quota`` rows of the full ranking.

    ``quota`` is an integer or a materialized DataFrame with one ``quota`` per graph. Zero-score
    candidates are eligible, so the top rows of a shortlist match those of the all-pairs ranking.
    Scorers that share a shortlist reuse its intermediate results.
    """

    def __init__(
        self,
        graph: Graph,
        quota: int | DataFrame,
        vertex_subset: DataFrame | None = None,
    ):
        self.graph = graph
        self.quota = (
            quota if isinstance(quota, int) or graph.keys else quota.first().quota
        )
        self.overlap = Overlap(graph, vertex_subset)

    def scored(self, formula: Formula, include_zeros: bool = True) -> DataFrame:
        """Return ``src, dst, score`` with at most one row per candidate."""
        if formula is PREFERENTIAL_ATTACHMENT:
            pairs = self._by_degree(include_zeros)
        elif (pairs := self._above_floor(formula)) is None:
            pairs = self._by_overlap(formula, include_zeros)
        return pairs.select(*self.graph.pair_key, formula.score())

    def _above_floor(self, formula: Formula) -> DataFrame | None:
        """Find candidates by prefix filtering when hubs overlap too much to handle separately.

        The minimum score of any ``quota`` candidates is a lower bound on the cutoff score. The top
        pairs found without hubs give a high bound, and prefix filtering finds all pairs that meet
        it. Returns None if this strategy does not apply or enumerating the pairs is cheaper.
        """
        graph = self.graph
        wedge_stats = self.overlap.walked
        is_hub_dominated = 2 * wedge_stats.oversized_pairs > wedge_stats.pairs
        if graph.keys or not (
            self.quota and is_hub_dominated and formula in FILTERED_FORMULAS
        ):
            return None
        non_hub_pairs = self.overlap.away_from_hubs
        budget = wedge_stats.pairs / LOOKUP_COST
        if non_hub_pairs.rows < self.quota:
            return None
        pairs = non_hub_pairs.frame
        if non_hub_pairs.figures["lookups"] <= budget:
            pairs = with_shared_count(graph, pairs.drop("shared"))
        top_pairs = rank_pairs(
            pairs.select(*graph.pair_key, formula.score()), self.quota
        )
        threshold = top_pairs.agg(F.min("score")).first()[0]
        return find_pairs_meeting_threshold(
            graph, formula, threshold, self.overlap.among, budget
        )

    def _by_overlap(self, formula: Formula, include_zeros: bool) -> DataFrame:
        extra_pair_dfs = list(self._zero_overlap_pairs) if include_zeros else []
        if self.overlap.hubs is not None:
            hub_groups = self._with_quota(self.overlap.circles)
            group_cols = [*self.graph.keys, "circle"]
            extra_pair_dfs.append(
                generate_top_candidate_pairs(
                    hub_groups, formula.vertex_order(), group_cols
                )
            )
        if not extra_pair_dfs:
            return self.overlap.listed
        return union_by_name(
            [self.overlap.listed, self.overlap.unlisted(union_by_name(extra_pair_dfs))]
        )

    @cached_property
    def _zero_overlap_pairs(self) -> list[DataFrame]:
        return self._zero_fill(self.overlap.listed, "count(src)")

    def _by_degree(self, include_zeros: bool) -> DataFrame:
        non_isolated = self.overlap.vertices.filter("degree > 0")
        sort_keys = PREFERENTIAL_ATTACHMENT.vertex_order()
        pairs = generate_top_candidate_pairs(
            self._with_quota(non_isolated), sort_keys, self.graph.keys
        )
        min_positives_sql = (
            "(double(count(id)) * (count(id) - 1) - nvl(sum(degree), 0)) / 2"
        )
        if include_zeros and (
            padding_dfs := self._zero_fill(non_isolated, min_positives_sql)
        ):
            pairs = union_by_name([pairs, *padding_dfs]).distinct()
        return self.graph.with_degrees(self.graph.unlinked(pairs))

    def _zero_fill(self, df: DataFrame, min_positives_sql: str) -> list[DataFrame]:
        """Return the lowest-id pairs to pad graphs whose positive scores may not fill the quota.

        ``min_positives_sql`` aggregates ``df`` to a lower bound on the number of positive scores.
        """
        keys = self.graph.keys
        vertices = self.overlap.vertices
        by_graph = union_by_name(
            [df, self._with_quota(vertices.select(*keys))]
        ).groupBy(*keys)
        counts = by_graph.agg(
            expr(f"{min_positives_sql} AS found"), expr("max(quota) AS quota")
        )
        under_quota = store(counts.filter("found < quota").drop("found"))
        if not under_quota.rows:
            return []
        return [
            generate_top_candidate_pairs(
                join_group_columns(vertices, under_quota.frame, keys).filter(
                    "quota > 0"
                ),
                ["id"],
                keys,
            )
        ]

    def _with_quota(self, df: DataFrame) -> DataFrame:
        if isinstance(self.quota, int):
            return df.withColumn("quota", lit(self.quota).cast("long"))
        return join_group_columns(df, self.quota, self.graph.keys)


def best_candidates(
    graph: Graph, formula: Formula, limit: int, include_zeros: bool = True
) -> DataFrame:
    """Return the top ``limit`` candidates as ``src, dst, score, position``."""
    return rank_pairs(
        Shortlist(graph, limit).scored(formula, include_zeros), limit, graph.keys
    )


def best_partners(
    graph: Graph, limit: int = 10, formula: Formula = JACCARD
) -> DataFrame:
    """Return ``id, partner, score, position`` for each vertex's top two-hop candidates.

    A partner whose only common neighbours are hubs ranks below every earlier member of their hub
    group (``circle``), excluding the vertex itself and its neighbours. Each vertex therefore only
    needs the first ``limit + 1 + degree`` members of a group, so the cost is linear in hub size.
    """
    overlap, keys = Overlap(graph), graph.keys
    pairs = overlap.listed
    if overlap.hubs is not None:
        top_hub_pairs = _generate_top_group_pairs(overlap, limit, formula)
        pairs = union_by_name([pairs, overlap.unlisted(top_hub_pairs)])
    partner_scores = pairs.select(
        *keys, explode_both_directions("id", "partner"), formula.score()
    )
    return top_n_per_group(
        partner_scores, [desc("score"), "partner"], graph.vertex_key, limit
    )


def _generate_top_group_pairs(
    overlap: Overlap, limit: int, formula: Formula
) -> DataFrame:
    """Pair each hub group member with the group's top ``limit + 1 + degree``, as ``src < dst``."""
    keys = overlap.graph.keys
    group_cols = [*keys, "circle"]
    ranked_members = materialize(
        with_running_totals(
            overlap.circles, formula.vertex_order(), {"place": "1"}, group_cols
        )
    )
    partners = ranked_members.selectExpr(
        *group_cols, "place AS wanted", "id AS partner"
    )
    return (
        explode_range(
            ranked_members, "1", f"least(all_place, {limit} + 1 + degree)", "wanted"
        )
        .filter("wanted <> place")
        .join(partners, [*group_cols, "wanted"], "left")
        .select(*keys, *canonical_pair("id", "partner"))
    )
