"""Streaming evaluation monitors for core membership and the hit rate of a deployed ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, get

from linkscore.evaluation.holdout import DEFAULT_CORE, CoreRule
from linkscore.functions.pairs import (
    PAIR_COLUMNS,
    explode_endpoints,
    has_both_endpoints,
    canonical_pair,
)
from linkscore.functions.times import utc_date
from linkscore.operators.graph import filter_by_vertices
from linkscore.operators.ranking import filter_valid_scores
from linkscore.plans.combining import union_by_name
from linkscore.plans.ordering import top_n_per_group
from linkscore.plans.workspace import materialize
from linkscore.streaming.feed import INITIAL_VERSION, FeedJob, deduplicate_events

PREDICTION_SCORE_THRESHOLD = 0.5


class CoreEntries(FeedJob):
    """Tracks core vertices as ``id, new_ends, entered_at``.

    Feed events with an event time form the new snapshot. A vertex enters the core at the time of
    its nth occurrence as an endpoint, where n is ``rule.new_ends``. Only its n earliest event times
    are stored, which is enough for a late event to move ``entered_at`` earlier.
    """

    def __init__(
        self,
        declared: DataFrame,
        old: DataFrame,
        folder: str,
        rule: CoreRule = DEFAULT_CORE,
    ):
        super().__init__(old.sparkSession, folder)
        self.declared = declared
        self.old = old
        self.rule = rule
        self.eligible = self._table("eligible", "id bigint", ["id"])
        core_schema = "id bigint, new_ends bigint, earliest array<timestamp>, entered_at timestamp"
        self.core = self._table("core", core_schema, ["id"])

    def result(self) -> DataFrame:
        return self.core.read().filter("entered_at IS NOT NULL").drop("earliest")

    def _initialise(self) -> None:
        endpoint_counts = (
            self.old.filter(has_both_endpoints())
            .select(explode_endpoints())
            .groupBy("id")
            .count()
        )
        active_vertices = endpoint_counts.filter(f"count >= {self.rule.old_ends}")
        declared_ids = self.declared.select("id").distinct()
        self.eligible.commit(INITIAL_VERSION, active_vertices.join(declared_ids, "id"))

    def _events(self, feed: DataFrame) -> DataFrame:
        valid_events = feed.filter(has_both_endpoints() & col("event_time").isNotNull())
        return deduplicate_events(valid_events.drop("received_at")).select(
            explode_endpoints(), "event_time"
        )

    def _apply(self, events: DataFrame, version: int) -> None:
        min_endpoints = self.rule.new_ends
        endpoints = filter_by_vertices(events, "id", self.eligible.read(), [])
        previous_state = materialize(self.core.lookup(events, version))
        event_times = union_by_name(
            [
                endpoints,
                previous_state.selectExpr("id", "explode(earliest) AS event_time"),
            ]
        )
        input_dfs = [
            top_n_per_group(event_times, ["event_time"], ["id"], min_endpoints),
            endpoints.selectExpr("id", "1L AS new_ends"),
            previous_state.select("id", "new_ends"),
        ]
        merged_df = (
            union_by_name(input_dfs)
            .groupBy("id")
            .agg(
                expr("sum(new_ends) AS new_ends"),
                expr("sort_array(collect_list(event_time)) AS earliest"),
            )
        )
        self.core.commit(
            version,
            merged_df.withColumn("entered_at", get("earliest", min_endpoints - 1)),
        )


class DailyHitRate(FeedJob):
    """Tracks the daily hit rate on new links as ``link_date, new_links, predicted, hit_rate``.

    A link is counted on the UTC date of its earliest event. If a late event changes that date, the
    link is subtracted from the previous date and added to the new one. It counts as predicted if
    its score in ``scored`` is at least ``threshold``.
    """

    def __init__(
        self,
        old: DataFrame,
        scored: DataFrame,
        folder: str,
        threshold: float = PREDICTION_SCORE_THRESHOLD,
    ):
        super().__init__(old.sparkSession, folder)
        self.old = old
        self.scored = scored
        self.threshold = threshold
        pair_schema = "src bigint, dst bigint"
        self.known = self._table(
            "old_or_predicted", f"{pair_schema}, is_old boolean", PAIR_COLUMNS
        )
        self.links = self._table(
            "links", f"{pair_schema}, link_date date", PAIR_COLUMNS
        )
        stats_schema = (
            "link_date date, new_links bigint, predicted bigint, hit_rate double"
        )
        self.days = self._table("days", stats_schema, ["link_date"])

    def result(self) -> DataFrame:
        return self.days.read()

    def _initialise(self) -> None:
        predictions = filter_valid_scores(self.scored).filter(
            col("score") >= self.threshold
        )
        combined_df = union_by_name(
            [self.old.selectExpr(*PAIR_COLUMNS, "true AS is_old"), predictions]
        ).filter("src <> dst")
        pairs = combined_df.groupBy(*canonical_pair()).agg(
            expr("count(is_old) > 0 AS is_old")
        )
        self.known.commit(INITIAL_VERSION, pairs)

    def _events(self, feed: DataFrame) -> DataFrame:
        valid_events = feed.filter("src <> dst AND event_time IS NOT NULL")
        return valid_events.select(
            *canonical_pair(), utc_date("event_time").alias("link_date")
        )

    def _apply(self, events: DataFrame, version: int) -> None:
        previous_links = self.links.lookup(events, version).withColumnRenamed(
            "link_date", "former_date"
        )
        changed_links = materialize(
            events.groupBy(*PAIR_COLUMNS)
            .agg(expr("min(link_date) AS link_date"))
            .join(self.known.lookup(events), PAIR_COLUMNS, "left")
            .join(previous_links, PAIR_COLUMNS, "left")
            .filter("is_old IS NOT true AND nvl(link_date < former_date, true)")
        )
        # Old links were filtered out above, so a non-null is_old means the pair was predicted.
        deltas = changed_links.selectExpr(
            "stack(2, link_date, 1L, former_date, -1L) AS (day, change)",
            "int(is_old IS NOT NULL) AS foreseen",
        ).selectExpr(
            "day AS link_date", "change AS new_links", "change * foreseen AS predicted"
        )
        combined_df = union_by_name([deltas, self.days.lookup(deltas, version)])
        daily_stats = (
            combined_df.filter("link_date IS NOT NULL")
            .groupBy("link_date")
            .agg(
                expr("sum(new_links) AS new_links"),
                expr("sum(predicted) AS predicted"),
                expr("try_divide(sum(predicted), sum(new_links)) AS hit_rate"),
            )
        )
        self.links.commit(version, changed_links)
        self.days.commit(version, daily_stats, deleted="new_links = 0")
