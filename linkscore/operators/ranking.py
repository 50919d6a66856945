"""Sorting and ranking of scored pairs.

A ranking is a table of ``src, dst, score``, ordered by score descending, then ``src`` and ``dst``.
An ``ord`` column, present in rankings that were read from files or randomized, takes precedence.
If there is also a ``run`` column, which identifies a chunk of bounded size, it is the first sort
key. Results never depend on the physical row order of a DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, get, lit, percentile_approx, row_number

from linkscore.functions.pairs import (
    DEFAULT_SEED,
    PAIR_COLUMNS,
    has_both_endpoints,
    is_finite,
    seeded_hash,
)
from linkscore.plans.ordering import with_positions

# Up to this limit, the top rows of all partitions are few enough to merge in a single task.
SMALL_LIMIT_THRESHOLD = 100_000
# The quantile sketch has a relative rank error of at most 1 / CUTOFF_ACCURACY.
CUTOFF_ACCURACY = 10_000


def filter_valid_scores(scored_pairs: DataFrame) -> DataFrame:
    """Keep rows with both ids and a finite score, preserving pair orientation and duplicates."""
    return scored_pairs.filter(has_both_endpoints() & is_finite(col("score")))


def get_ranking_sort_keys(ranking: DataFrame) -> list[str | Column]:
    """Return the sort keys that order a ranking from best to worst."""
    return [
        *(name for name in ("run", "ord") if name in ranking.columns),
        desc("score"),
        *PAIR_COLUMNS,
    ]


def rank_pairs(
    ranking: DataFrame, limit: int | None = None, keys: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based ``position`` within each graph, keeping only the top ``limit`` rows if given."""
    sort_keys = get_ranking_sort_keys(ranking)
    if limit is not None and limit <= SMALL_LIMIT_THRESHOLD and not keys:
        top_pairs = ranking.orderBy(*sort_keys).limit(limit)
        return top_pairs.withColumn(
            "position", row_number().over(Window.orderBy(*sort_keys)).cast("long")
        )
    ranked = with_positions(ranking, sort_keys, keys)
    return ranked if limit is None else ranked.filter(col("position") <= limit)


def shuffle_pairs(
    ranking: DataFrame, seed: int = DEFAULT_SEED, keys: Sequence[str] = ()
) -> DataFrame:
    """Assign a random order that is deterministic for a given seed, leaving scores unchanged."""
    return ranking.withColumn("ord", seeded_hash(seed, *keys, *PAIR_COLUMNS))


def estimate_score_cutoffs(
    ranking: DataFrame, top_percents: Sequence[int]
) -> DataFrame:
    """Return ``top_percent, cutoff``: the approximate score threshold for each top percentage.

    Uses a single pass with a mergeable sketch to avoid a sort. An empty ranking returns no rows.
    """
    quantiles = [(100 - percent) / 100 for percent in top_percents]
    cutoffs = ranking.agg(
        percentile_approx("score", quantiles, CUTOFF_ACCURACY).alias("found")
    )
    return cutoffs.selectExpr("posexplode(found) AS (place, cutoff)").select(
        get(lit(list(top_percents)), "place").alias("top_percent"), "cutoff"
    )
