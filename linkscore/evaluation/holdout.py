"""Precision at n, following Liben-Nowell and Kleinberg, "The Link-Prediction Problem for Social
Networks" (2007).

Only the *core* is evaluated: declared vertices that are active in both snapshots. The *ground
truth* is the set of distinct ordered new pairs within the core, and ``total`` is its size. A ranking
is truncated to its top ``total`` core pairs, and ``correctness`` is their hit count over ``total``.

The ground truth includes self-loops, old links and both orientations of a pair, so even a perfect
scorer stays below 1. :func:`linkscore.evaluation.baselines.random_baseline_precision` computes
that upper bound.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit

from linkscore.functions.pairs import (
    PAIR_COLUMNS,
    explode_both_directions,
    canonical_pair,
)
from linkscore.operators.edges import count_edge_endpoints
from linkscore.operators.graph import filter_pairs_within
from linkscore.operators.ranking import rank_pairs
from linkscore.plans.combining import join_group_columns, add_exists_flag, union_by_name
from linkscore.plans.workspace import materialize


@dataclass(frozen=True)
class CoreRule:
    """Minimum edge endpoint counts for a core vertex in each snapshot. Both must be at least 1."""

    old_ends: int = 5
    new_ends: int = 4

    def __post_init__(self):
        if min(self.old_ends, self.new_ends) < 1:
            raise ValueError(
                "A core vertex occurs in both snapshots, so thresholds start at 1."
            )

    @property
    def condition(self) -> str:
        """The rule as a SQL predicate on ``old_ends`` and ``new_ends``."""
        return f"old_ends >= {self.old_ends} AND new_ends >= {self.new_ends}"


DEFAULT_CORE = CoreRule()


def core_vertices(
    declared: DataFrame,
    old: DataFrame,
    new: DataFrame,
    rule: CoreRule = DEFAULT_CORE,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return ``id, old_ends, new_ends`` for the declared vertices that satisfy the rule."""
    return count_edge_endpoints(old, new, keys, only=declared).filter(rule.condition)


def core_new_edges(
    new: DataFrame, core: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct new ``src, dst`` pairs within the core, preserving their orientation."""
    return filter_pairs_within(
        new.select(*keys, *PAIR_COLUMNS).distinct(), core, keys
    ).select(*keys, *PAIR_COLUMNS)


class Holdout:
    """Core vertices and ground truth for one experiment, computed once and reused across rankings.

    To evaluate multiple graphs, pass ``graphs`` with one row per graph. Its columns are the keys,
    which all other tables must also contain. A graph with no rows in those is still reported.
    """

    def __init__(
        self,
        declared: DataFrame,
        old: DataFrame,
        new: DataFrame,
        rule: CoreRule = DEFAULT_CORE,
        graphs: DataFrame | None = None,
    ):
        self.declared = declared
        self.old = old
        self.new = new
        self.rule = rule
        self.graphs = graphs
        self.keys = [] if graphs is None else graphs.columns

    @cached_property
    def core(self) -> DataFrame:
        """Materialized core vertices, with columns ``id, old_ends, new_ends``."""
        return materialize(
            core_vertices(self.declared, self.old, self.new, self.rule, self.keys)
        )

    @cached_property
    def truth(self) -> DataFrame:
        """Materialized ground-truth pairs (``src <= dst``), each with an ``orientations`` count."""
        pairs = core_new_edges(self.new, self.core, self.keys).groupBy(
            *self.keys, *canonical_pair()
        )
        return materialize(pairs.agg(expr("count(*) AS orientations")))

    @cached_property
    def totals(self) -> DataFrame:
        """Materialized ``core_size, total`` counts, with one row per graph."""
        combined = union_by_name([self.core, self.truth, self.graphs])
        return materialize(
            combined.groupBy(*self.keys).agg(
                expr("count(id) AS core_size"),
                expr("nvl(sum(orientations), 0) AS total"),
            )
        )

    @property
    def quota(self) -> DataFrame:
        """The number of top-ranked core pairs to evaluate per graph, in a ``quota`` column."""
        return self.totals.selectExpr(*self.keys, "total AS quota")

    def in_core(self, pairs: DataFrame) -> DataFrame:
        """Filter to the pairs with both endpoints in the core."""
        return filter_pairs_within(pairs, self.core, self.keys)

    def top_predictions(self, ranking: DataFrame) -> DataFrame:
        """Return a ranking's top ``total`` core pairs, with their ``position`` among core pairs."""
        return self._cut(self.in_core(ranking), [])

    def mark_hits(self, pairs: DataFrame) -> DataFrame:
        """Add ``hit``: 1 if the pair is in the ground truth in either orientation, else 0."""
        self_loops = self.truth.filter("src = dst")
        symmetric_pairs = self.truth.filter("src < dst").select(
            *self.keys, explode_both_directions()
        )
        flagged = add_exists_flag(
            pairs,
            union_by_name([self_loops, symmetric_pairs]),
            [*self.keys, *PAIR_COLUMNS],
            "hit",
        )
        return flagged.withColumn("hit", expr("int(hit)"))

    def evaluate(self, ranking: DataFrame) -> DataFrame:
        """Compute ``core_size, true_positives, total, correctness`` for a ranking, per graph.

        Duplicate rows count separately, and the denominator is ``total`` even for a shorter
        ranking, so include zero-score pairs or use
        :func:`linkscore.evaluation.scorers.evaluate_scorers`.
        """
        select_top = (
            self._head_of_runs if "run" in ranking.columns else self.top_predictions
        )
        return self._report(select_top(ranking), self.totals, [])

    def compare(self, rankings: Mapping[str, DataFrame]) -> DataFrame:
        """Evaluate each ``scorer``'s ranking of core pairs like :meth:`evaluate`, in one sort."""
        combined = union_by_name(
            ranking.withColumn("scorer", lit(name))
            for name, ranking in rankings.items()
        )
        totals = self.totals.withColumn("scorer", explode(lit(list(rankings))))
        return self._report(self._cut(combined, ["scorer"]), totals, ["scorer"])

    def _cut(self, ranking: DataFrame, group_columns: list[str]) -> DataFrame:
        ranked = rank_pairs(ranking, keys=[*self.keys, *group_columns])
        return (
            join_group_columns(ranked, self.quota, self.keys)
            .filter("position <= quota")
            .drop("quota")
        )

    def _head_of_runs(self, ranking: DataFrame) -> DataFrame:
        """Return the top ``total`` core pairs, unnumbered, sorting only the run at the cutoff."""
        run_keys = [*self.keys, "run"]
        pairs = materialize(self.in_core(ranking))
        cumulative_count = F.sum("count").over(
            Window.partitionBy(*self.keys).orderBy("run")
        )
        runs = join_group_columns(
            pairs.groupBy(*run_keys).count(), self.quota, self.keys
        ).select(
            *run_keys, "count", (expr("quota + count") - cumulative_count).alias("room")
        )
        pairs = pairs.join(materialize(runs.filter("room > 0")), run_keys)
        row_number = F.row_number().over(Window.partitionBy(*run_keys).orderBy("ord"))
        boundary_rows = (
            pairs.filter("count > room")
            .withColumn("place", row_number)
            .filter("place <= room")
        )
        return union_by_name([pairs.filter("count <= room"), boundary_rows])

    def _report(
        self, predictions: DataFrame, totals: DataFrame, group_columns: list[str]
    ) -> DataFrame:
        hits = self.mark_hits(predictions).select(*self.keys, *group_columns, "hit")
        metrics = (
            union_by_name([totals, hits])
            .groupBy(*self.keys, *group_columns)
            .agg(
                expr("max(core_size) AS core_size"),
                expr("nvl(sum(hit), 0) AS true_positives"),
                expr("max(total) AS total"),
            )
        )
        return metrics.withColumn(
            "correctness", expr("try_divide(true_positives, total)")
        )
