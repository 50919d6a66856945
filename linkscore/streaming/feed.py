"""Streaming reader for the feed and the base class for jobs that consume it.

Events can arrive months late and be redelivered at any time, so no job sets a watermark. Late
events are never dropped, and the final result is independent of batch boundaries and arrival order.
"""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, expr, first
from pyspark.sql.streaming import StreamingQuery

from linkscore.plans import filesystem
from linkscore.plans.workspace import materialize, scratch_scope
from linkscore.session import temporary_settings
from linkscore.sources.keyed_table import KeyedTable
from linkscore.sources.tables import SCHEMAS

# Maximum micro-batch size when processing a backlog.
MAX_BATCH_BYTES = 8 * 2**30
# The version that holds a table's initial rows. Batch n writes version n + 1.
INITIAL_VERSION = 0
# State has one row per event ever seen, so keep it on disk and checkpoint only each batch's changes.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_feed(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet landing folder, or a single Parquet file, as a stream."""
    reader = spark.readStream.schema(SCHEMAS["edge_feed"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
    if filesystem.is_file(spark, path):
        # The file source only accepts a folder or a glob, so convert the file name to a glob.
        path = re.sub(r"[^/]+$", r"{\g<0>}", path)
    return reader.parquet(path)


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Emit each event once, in the batch where it first arrives. Duplicates must be identical rows.

    State tracks the first and last batch time of each event. Unlike ``dropDuplicates``, an
    aggregation combines duplicates before the shuffle, so a hot ``event_id`` does not cause skew.
    """
    timestamped_df = events.withColumn("batch_time", current_timestamp())
    is_first = expr("min(batch_time) = max(batch_time) AS is_first")
    first_values = (
        first(name).alias(name) for name in events.columns if name != "event_id"
    )
    return (
        timestamped_df.groupBy("event_id")
        .agg(is_first, *first_values)
        .filter("is_first")
        .drop("is_first")
    )


class FeedJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint in ``folder``.

    A job restarted on the same folder resumes from its checkpoint: Spark replays the unfinished
    batch with the same ID. Each batch reads the tables as of the previous version and commits are
    idempotent, so a replay never double-counts events, even if the job stopped between commits to
    two tables.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(
        self,
        feed: DataFrame,
        trigger_interval: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the streaming query with a ``trigger_interval`` such as ``"1 minute"``.

        Without an interval, the query processes all available data and stops. The first run fixes
        ``state_partitions``, which defaults to the session's number of shuffle partitions.
        """
        with scratch_scope(self.spark):
            self._initialise()
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self._events(feed)
            .writeStream.outputMode("update")
            .foreachBatch(self._process)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
        )
        config_key = "spark.sql.shuffle.partitions"
        partition_settings = {
            config_key: str(state_partitions or self.spark.conf.get(config_key))
        }
        with temporary_settings(self.spark, STATE_STORE_SETTINGS | partition_settings):
            return writer.start()

    def catch_up(self, feed: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(feed).awaitTermination()
        return self.result()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    @abstractmethod
    def _initialise(self) -> None:
        """Write the job's initial state, unless a previous run already did."""

    @abstractmethod
    def _events(self, feed: DataFrame) -> DataFrame:
        """Select the rows and columns of the feed that this job needs."""

    @abstractmethod
    def _apply(self, events: DataFrame, version: int) -> None:
        """Commit one materialized micro-batch of events as ``version``."""

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self._apply(materialize(batch_df, self.spark), batch_id + 1)

    def _table(self, name: str, schema: str, key_columns: Sequence[str]) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/{name}", schema, key_columns)
