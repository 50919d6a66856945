"""Exactly-once ingestion of the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from linkscore.functions.pairs import has_both_endpoints
from linkscore.functions.times import more_than_hours_apart
from linkscore.plans import filesystem
from linkscore.streaming.feed import FeedJob, deduplicate_events

LATE_AFTER_HOURS = 168
_SCHEMA = "event_id bigint, src bigint, dst bigint, event_time timestamp, status string"
_TABLE_FILTERS = {"edges": "status <> 'invalid'", "quarantine": "status = 'invalid'"}


class EdgeIngest(FeedJob):
    """Appends each event exactly once, with status ``on_time``, ``late`` or ``invalid``.

    Valid events go to the ``edges`` table, and those with a null endpoint or event time go to
    ``quarantine``. Each batch overwrites its own partition in both, so replays are idempotent.
    """

    def __init__(
        self, spark: SparkSession, folder: str, late_after_hours: int = LATE_AFTER_HOURS
    ):
        super().__init__(spark, folder)
        self.late_after_hours = late_after_hours

    def result(self) -> DataFrame:
        """Return ``event_id, src, dst, event_time, status`` for all events."""
        return self.edges().unionByName(self.quarantine())

    def edges(self) -> DataFrame:
        """Return the on-time and late events."""
        return self._read("edges")

    def quarantine(self) -> DataFrame:
        """Return the invalid events."""
        return self._read("quarantine")

    def _initialise(self) -> None:
        for table in _TABLE_FILTERS:
            filesystem.make_folder(self.spark, f"{self.folder}/{table}")

    def _events(self, feed: DataFrame) -> DataFrame:
        is_valid = has_both_endpoints() & col("event_time").isNotNull()
        is_late = more_than_hours_apart(
            "event_time", "received_at", self.late_after_hours
        )
        status = when(~is_valid, "invalid").when(is_late, "late").otherwise("on_time")
        return deduplicate_events(feed).withColumn("status", status).drop("received_at")

    def _apply(self, events: DataFrame, version: int) -> None:
        for table, condition in _TABLE_FILTERS.items():
            partition_path = f"{self.folder}/{table}/batch={version}"
            events.filter(condition).write.mode("overwrite").parquet(partition_path)

    def _read(self, table: str) -> DataFrame:
        return (
            self.spark.read.schema(_SCHEMA)
            .parquet(f"{self.folder}/{table}")
            .drop("batch")
        )
