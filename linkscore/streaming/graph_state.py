"""Links, degrees and common-neighbour scores, updated incrementally from the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from linkscore.functions.pairs import PAIR_COLUMNS, has_both_endpoints, canonical_pair
from linkscore.operators.edges import adjacency, unordered_edges
from linkscore.operators.incremental import CommonNeighbourStore
from linkscore.plans.combining import add_exists_flag, union_by_name
from linkscore.streaming.feed import INITIAL_VERSION, FeedJob, deduplicate_events

PAIR_SCHEMA = "src bigint, dst bigint"


class LinkHistory(FeedJob):
    """Tracks the ``events`` count, ``first_time`` and ``last_time`` per feed pair ``src <= dst``.

    ``is_new`` flags pairs that are not among the ``old`` edges.
    """

    def __init__(self, old: DataFrame, folder: str):
        super().__init__(old.sparkSession, folder)
        self.old = old
        self.old_links = self._table("old_links", PAIR_SCHEMA, PAIR_COLUMNS)
        stats_schema = (
            "events bigint, first_time timestamp, last_time timestamp, is_new boolean"
        )
        self.links = self._table(
            "links", f"{PAIR_SCHEMA}, {stats_schema}", PAIR_COLUMNS
        )

    def result(self) -> DataFrame:
        return self.links.read()

    def _initialise(self) -> None:
        self.old_links.commit(INITIAL_VERSION, unordered_edges(self.old).distinct())

    def _events(self, feed: DataFrame) -> DataFrame:
        deduplicated_df = deduplicate_events(
            feed.filter(has_both_endpoints()).drop("received_at")
        )
        return deduplicated_df.select(*canonical_pair(), "event_time")

    def _apply(self, events: DataFrame, version: int) -> None:
        updates = events.selectExpr(
            *PAIR_COLUMNS,
            "1L AS events",
            "event_time AS first_time",
            "event_time AS last_time",
        )
        merged_df = (
            union_by_name([updates, self.links.lookup(events, version)])
            .groupBy(*PAIR_COLUMNS)
            .agg(
                expr("sum(events) AS events"),
                expr("min(first_time) AS first_time"),
                expr("max(last_time) AS last_time"),
            )
        )
        flagged_df = add_exists_flag(
            merged_df, self.old_links.lookup(events), PAIR_COLUMNS, "is_old"
        )
        self.links.commit(version, flagged_df.withColumn("is_new", expr("NOT is_old")))


class VertexDegrees(FeedJob):
    """Maintains ``id, degree, gained``, counting distinct neighbours across ``old`` and the feed.

    Only the first link between a pair changes a degree, so no event deduplication state is needed.
    """

    def __init__(self, old: DataFrame, folder: str):
        super().__init__(old.sparkSession, folder)
        self.old = old
        self.links = self._table("links", PAIR_SCHEMA, PAIR_COLUMNS)
        self.degrees = self._table(
            "degrees", "id bigint, degree bigint, gained bigint", ["id"]
        )

    def result(self) -> DataFrame:
        return self.degrees.read()

    def _initialise(self) -> None:
        if self.degrees.has(INITIAL_VERSION):
            return
        self.links.commit(INITIAL_VERSION, unordered_edges(self.old).distinct())
        neighbour_counts = (
            adjacency(self.links.read(INITIAL_VERSION + 1)).groupBy("id").count()
        )
        degrees = neighbour_counts.selectExpr("id", "count AS degree", "0L AS gained")
        self.degrees.commit(INITIAL_VERSION, degrees)

    def _events(self, feed: DataFrame) -> DataFrame:
        return unordered_edges(feed)

    def _apply(self, events: DataFrame, version: int) -> None:
        new_links = self.links.insert_missing(version, events)
        increments = adjacency(new_links).selectExpr(
            "id", "1L AS degree", "1L AS gained"
        )
        by_vertex = union_by_name(
            [increments, self.degrees.lookup(increments, version)]
        ).groupBy("id")
        self.degrees.commit(
            version,
            by_vertex.agg(expr("sum(degree) AS degree"), expr("sum(gained) AS gained")),
        )


class CommonNeighbourScores(FeedJob):
    """Maintains ``src, dst, score`` for candidates that share a neighbour in ``old`` plus the feed.

    A pair is removed once it becomes linked.
    """

    def __init__(self, old: DataFrame, folder: str):
        super().__init__(old.sparkSession, folder)
        self.old = old
        self.store = CommonNeighbourStore(self.spark, folder)

    def result(self) -> DataFrame:
        return self.store.scores()

    def _initialise(self) -> None:
        self.store.initialise(self.old)

    def _events(self, feed: DataFrame) -> DataFrame:
        return feed.select(*PAIR_COLUMNS)

    def _apply(self, events: DataFrame, version: int) -> None:
        self.store.add_edges(events, version)
