"""Sensitivity of a single graph's evaluation to tie-breaking, the cutoff and the core rule."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    desc_nulls_last,
    expr,
    least,
    lit,
    row_number,
)

from linkscore.evaluation.holdout import DEFAULT_CORE, CoreRule, Holdout
from linkscore.functions.pairs import PAIR_COLUMNS, canonical_pair
from linkscore.operators.edges import unordered_edges
from linkscore.operators.graph import at_both_ends, filter_pairs_within
from linkscore.operators.ranking import rank_pairs, filter_valid_scores
from linkscore.plans.combining import (
    join_group_columns,
    broadcast_if_small,
    create_single_row_df,
    union_by_name,
)
from linkscore.plans.ordering import with_running_totals
from linkscore.plans.workspace import materialize, store

_RULE_COLUMNS = ["kappa_old", "kappa_new"]


def tie_aware_precision(holdout: Holdout, ranking: DataFrame) -> DataFrame:
    """Return one row with the min, max and mean hits over all orderings of ties at the cutoff."""
    per_score = (
        holdout.mark_hits(holdout.in_core(ranking))
        .groupBy("score")
        .agg(expr("count(*) AS tied"), expr("sum(hit) AS tied_hits"))
    )
    cumulative_columns = {"seen": "tied", "hits": "tied_hits"}
    cumulative = with_running_totals(per_score, [desc("score")], cumulative_columns)
    total = holdout.totals.select("total")
    at_cutoff = (
        join_group_columns(cumulative, total, [])
        .withColumn("kept", expr("least(total, all_seen) - (seen - tied)"))
        .filter("kept BETWEEN 1 AND tied")
        .withColumn("sure", expr("hits - tied_hits"))
    )
    return union_by_name([total, at_cutoff]).agg(
        expr("max(total) AS total"),
        expr("max(score) AS cut_score"),
        expr("nvl(max(tied), 0) AS tied_rows"),
        expr("nvl(max(sure + greatest(0, kept - (tied - tied_hits))), 0) AS min_hits"),
        expr("nvl(max(sure + least(kept, tied_hits)), 0) AS max_hits"),
        expr("nvl(max(sure + double(kept) * tied_hits / tied), 0) AS expected_hits"),
    )


def count_labels_by_score(
    scored: DataFrame, old: DataFrame, new: DataFrame
) -> DataFrame:
    """For each ``score``, count the ``pairs`` not in ``old`` and those ``linked`` in ``new``.

    Pairs are unordered and use their highest finite score. The row with a null score counts the
    unscored new links.
    """
    combined = union_by_name(
        [
            filter_valid_scores(scored).select(*PAIR_COLUMNS, "score"),
            old.selectExpr(*PAIR_COLUMNS, "true AS is_old"),
            new.selectExpr(*PAIR_COLUMNS, "true AS is_new"),
        ]
    )
    pairs = (
        combined.filter("src <> dst")
        .groupBy(*canonical_pair())
        .agg(*(F.max(name).alias(name) for name in ("score", "is_old", "is_new")))
    )
    return (
        pairs.filter("is_old IS NULL")
        .groupBy("score")
        .agg(expr("count(*) AS pairs"), expr("count(is_new) AS linked"))
    )


def precision_recall_curve(
    scored: DataFrame, old: DataFrame, new: DataFrame
) -> DataFrame:
    """Compute ``threshold, predicted, hits, precision, recall`` at each distinct model score."""
    counts = count_labels_by_score(scored, old, new)
    cumulative_columns = {"predicted": "pairs", "hits": "linked"}
    cumulative = with_running_totals(
        counts, [desc_nulls_last("score")], cumulative_columns
    )
    return cumulative.filter("score IS NOT NULL").selectExpr(
        "score AS threshold",
        "predicted",
        "hits",
        "hits / predicted AS precision",
        "try_divide(hits, all_hits) AS recall",
    )


def core_threshold_sweep(
    declared: DataFrame,
    old: DataFrame,
    new: DataFrame,
    ranking: DataFrame,
    max_threshold: int = 6,
) -> DataFrame:
    """Evaluate a ranking for every core rule ``kappa_old, kappa_new`` from 1 to ``max_threshold``.

    The cores are nested, so each vertex or pair is tagged with the strictest rule it satisfies, and
    counts are pre-aggregated before expanding to the looser rules. The ranking is sorted only once.
    """
    loosest_holdout = Holdout(declared, old, new, CoreRule(1, 1))
    vertices = loosest_holdout.core.selectExpr(
        "id",
        *(
            f"int(least({snapshot}_ends, {max_threshold})) AS kappa_{snapshot}"
            for snapshot in ("old", "new")
        ),
    )

    def with_strictest_rule(pairs: DataFrame) -> DataFrame:
        thresholds = {
            name: least(f"src_{name}", f"dst_{name}") for name in _RULE_COLUMNS
        }
        return (
            at_both_ends(pairs, vertices)
            .withColumns(thresholds)
            .select(*pairs.columns, *_RULE_COLUMNS)
        )

    placeholder_row = create_single_row_df(declared.sparkSession).withColumns(
        dict.fromkeys(_RULE_COLUMNS, lit(max_threshold))
    )
    counts = union_by_name(
        [vertices, with_strictest_rule(loosest_holdout.truth), placeholder_row]
    ).selectExpr(
        *_RULE_COLUMNS,
        "int(id IS NOT NULL) AS core_size",
        "nvl(orientations, 0) AS total",
    )
    totals = materialize(_sum_by_rule(counts, [], ["core_size", "total"]))
    ranked = rank_pairs(
        with_strictest_rule(loosest_holdout.mark_hits(loosest_holdout.in_core(ranking)))
    )
    hits = _count_hits_before_cutoff(ranked, totals.drop("core_size"))
    metrics = (
        union_by_name([totals, hits])
        .groupBy(*_RULE_COLUMNS)
        .agg(
            expr("max(core_size) AS core_size"),
            expr("nvl(sum(hit), 0) AS true_positives"),
            expr("max(total) AS total"),
        )
    )
    return metrics.withColumn("correctness", expr("try_divide(true_positives, total)"))


def stable_core(
    declared: DataFrame, old: DataFrame, new: DataFrame, rule: CoreRule = DEFAULT_CORE
) -> DataFrame:
    """Return ``id, old_ends, new_ends`` for the largest core whose induced subgraph meets the rule.

    Starting from the standard core, each iteration prunes the vertices below a threshold and
    subtracts only their edges from the remaining vertices' counts.
    """
    edges = union_by_name(
        [
            unordered_edges(old).selectExpr(
                *PAIR_COLUMNS, "1 AS old_ends", "0 AS new_ends"
            ),
            unordered_edges(new).selectExpr(
                *PAIR_COLUMNS, "0 AS old_ends", "1 AS new_ends"
            ),
        ]
    )
    sums = [expr("sum(old_ends) AS old_ends"), expr("sum(new_ends) AS new_ends")]
    pairs = filter_pairs_within(
        edges.groupBy(*PAIR_COLUMNS).agg(*sums), Holdout(declared, old, new, rule).core
    )
    adjacency = materialize(
        pairs.selectExpr(
            "stack(2, src, dst, dst, src) AS (id, partner)", "old_ends", "new_ends"
        )
    )
    prune_count_sql = f"count(if({rule.condition}, NULL, 1))"
    core = store(adjacency.groupBy("id").agg(*sums), leaving=prune_count_sql)
    while prune_count := core.figures["leaving"]:
        pruned_vertices = core.frame.filter(f"NOT ({rule.condition})").selectExpr(
            "id AS partner"
        )
        decrements = adjacency.join(
            broadcast_if_small(pruned_vertices, prune_count), "partner"
        ).selectExpr("id", "-old_ends AS old_ends", "-new_ends AS new_ends")
        updated = (
            union_by_name([core.frame.filter(rule.condition), decrements])
            .groupBy("id")
            .agg(*sums)
        )
        # Already pruned vertices have only decrement rows, so their counts are negative.
        remaining = updated.filter("old_ends + new_ends > 0")
        previous = core
        core = store(remaining, leaving=prune_count_sql)
        previous.discard()
    return core.frame


def _expand_to_looser_rules(df: DataFrame) -> DataFrame:
    for name in _RULE_COLUMNS:
        df = df.withColumn(name, expr(f"explode(sequence(1, {name}))"))
    return df


def _sum_by_rule(
    df: DataFrame, group_columns: list[str], measures: list[str]
) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in measures]
    partial_sums = df.groupBy(*_RULE_COLUMNS, *group_columns).agg(*sums)
    return (
        _expand_to_looser_rules(partial_sums)
        .groupBy(*_RULE_COLUMNS, *group_columns)
        .agg(*sums)
    )


def _count_hits_before_cutoff(ranked: DataFrame, totals: DataFrame) -> DataFrame:
    """Return rows whose ``hit`` values sum, per rule, to the hits among its top ``total`` pairs.

    The n positions are split into about sqrt(n) buckets. Each rule uses pre-aggregated sums for
    full buckets and scans individual rows only in the bucket containing its cutoff. ``totals`` and
    the table of cutoff buckets have one row per rule, so both are broadcast.
    """
    materialized = store(
        ranked.selectExpr("position", *_RULE_COLUMNS, "hit", "1 AS length")
    )
    bucketed = materialized.frame.withColumn(
        "stretch", expr(f"position div {math.isqrt(materialized.rows) + 1}")
    )
    rule_window = Window.partitionBy(*_RULE_COLUMNS)
    preceding_count = F.sum("length").over(rule_window.orderBy("stretch")) - col(
        "length"
    )
    buckets = materialize(
        _sum_by_rule(bucketed, ["stretch"], ["length", "hit"])
        .join(broadcast(totals), _RULE_COLUMNS)
        .withColumn("room", col("total") - preceding_count)
    )
    cutoff_buckets = buckets.filter("room > 0 AND room < length").select(
        *_RULE_COLUMNS, "stretch", "room"
    )
    boundary_rows = (
        _expand_to_looser_rules(
            bucketed.join(broadcast(cutoff_buckets), "stretch", "left_semi")
        )
        .join(broadcast(cutoff_buckets), [*_RULE_COLUMNS, "stretch"])
        .withColumn("length", row_number().over(rule_window.orderBy("position")))
    )
    return (
        union_by_name([buckets, boundary_rows])
        .filter("length <= room")
        .select(*_RULE_COLUMNS, "hit")
    )
