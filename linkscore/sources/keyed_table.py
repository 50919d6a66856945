"""A bucketed Parquet table that applies versioned batches of upserts and deletes exactly once.

Each version is a folder and is committed only once its ``_SUCCESS`` marker exists. It contains the
changed rows, partitioned by bucket, and a ``layers.json`` manifest listing each bucket's current
layer folders. A lookup reads only the buckets for its keys, and a bucket that accumulates too many
layers is compacted into one ``full`` layer, so a batch's cost scales with the data it touches.
Layers not referenced by the last two versions are no longer read and can be removed by a retention
policy.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, expr, lit, max_by, pmod, xxhash64
from pyspark.sql.types import StructType

from linkscore.plans import filesystem
from linkscore.plans.combining import union_by_name

CHANGES_PER_REWRITE = 16
VERSION_FOLDER_PATTERN = re.compile(r"(\d+)(?:-(\w+))?")
BUCKET_COLUMN = "key_bucket"


class KeyedTable:
    """A persistent table with one row per ``key``. Concurrent writers are not supported.

    Rows are bucketed by ``bucket_by``, a subset of the key columns (default: all of them). The
    first commit fixes ``num_buckets``, which defaults to the session's shuffle partition count.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        changes_per_rewrite: int = CHANGES_PER_REWRITE,
        bucket_by: Sequence[str] | None = None,
        num_buckets: int | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self.columns = StructType.fromDDL(schema).names
        self.changes_per_rewrite = changes_per_rewrite
        self._bucket_by = list(bucket_by or key)
        self._first_buckets = num_buckets or int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )

    def latest_version(self) -> int:
        """Return the latest committed version, or -1 if the table has no commits."""
        return self._latest()[0]

    def has(self, version: int) -> bool:
        """Return whether this version or a later one has been committed."""
        return version <= self.latest_version()

    def version_for(self, label: str) -> int:
        """Return the version committed with ``label``, or the next version if there is none."""
        version, folder = self._latest(label=label)
        return version if folder else self.latest_version() + 1

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current rows or, for batch replay, the snapshot prior to version ``before``."""
        return self._merged(self._layers(before))

    def lookup(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Return rows matching the materialized ``keys`` on whichever key columns it contains."""
        join_keys = [name for name in self.key if name in keys.columns]
        return self.buckets_of(keys, before).join(
            keys.select(*join_keys).distinct(), join_keys, "left_semi"
        )

    def buckets_of(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Return all rows in the buckets that :meth:`lookup` reads, for use in a custom join."""
        layers = self._layers(before)
        if any(layers):
            bucket_ids = keys.agg(collect_set(self._bucket_of(len(layers)))).first()[0]
            layers = [layers[bucket] for bucket in bucket_ids]
        return self._merged(layers)

    def changes(self, version: int) -> DataFrame:
        """Return the change rows committed in this version, including deletes."""
        found_version, folder = self._latest(version + 1)
        layers = (
            self._written(f"{folder}/changes").values()
            if found_version == version
            else []
        )
        return self._scan(layers).select(*self.columns)

    def insert_missing(
        self, version: int, keys: DataFrame, label: str = ""
    ) -> DataFrame:
        """Insert and return the keys that did not exist before ``version``. For key-only tables."""
        if not self.has(version):
            missing_keys = keys.distinct().join(
                self.lookup(keys), self.key, "left_anti"
            )
            self.commit(version, missing_keys, label=label)
        return self.changes(version)

    def commit(
        self, version: int, changes: DataFrame, deleted: str = "false", label: str = ""
    ) -> None:
        """Upsert one row per key, deleting those that match the SQL predicate ``deleted``.

        Committing the same version again is a no-op, so a restarted job can safely retry.
        """
        if self.has(version):
            return
        folder = f"{version:010d}-{label}".rstrip("-")
        layers = self._layers()
        if not VERSION_FOLDER_PATTERN.fullmatch(folder):
            raise ValueError(
                f"A label is letters, digits and underscores, not {label!r}."
            )
        df = changes.withColumn("_deleted", expr(deleted))
        for bucket, layer in self._write(
            df, version, f"{folder}/changes", len(layers)
        ).items():
            layers[bucket].append(layer)
        buckets_to_compact = [
            bucket
            for bucket, paths in enumerate(layers)
            if len(paths) > self.changes_per_rewrite
        ]
        if buckets_to_compact:
            df = self._merged([layers[bucket] for bucket in buckets_to_compact])
            df = df.withColumn("_deleted", lit(False))
            compacted_layers = self._write(df, version, f"{folder}/full", len(layers))
            for bucket in buckets_to_compact:
                layers[bucket] = (
                    [compacted_layers[bucket]] if bucket in compacted_layers else []
                )
        filesystem.write_text(
            self.spark, f"{self.path}/{folder}/layers.json", json.dumps(layers)
        )
        filesystem.mark_complete(self.spark, f"{self.path}/{folder}")

    def _merged(self, buckets: list[list[str]]) -> DataFrame:
        """Merge the layers of the given buckets and return the current, non-deleted rows.

        Base layers hold most of the data, so they are only filtered, not aggregated.
        """
        df = self._scan(layers[0] for layers in buckets if layers)
        if delta_layers := [layer for layers in buckets for layer in layers[1:]]:
            changes = latest_changes = self._scan(delta_layers)
            if any(len(layers) > 2 for layers in buckets):
                value_columns = [
                    name for name in changes.columns if name not in self.key
                ]
                latest_values = [
                    max_by(name, "_version").alias(name) for name in value_columns
                ]
                latest_changes = changes.groupBy(*self.key).agg(*latest_values)
            df = union_by_name(
                [df.join(changes, self.key, "left_anti"), latest_changes]
            )
        return df.filter("NOT _deleted").select(*self.columns)

    def _scan(self, layers: Iterable[str]) -> DataFrame:
        reader = self.spark.read.schema(
            f"{self.schema}, _deleted boolean, _version bigint"
        )
        return reader.parquet(*(f"{self.path}/{layer}" for layer in layers))

    def _write(
        self, df: DataFrame, version: int, folder: str, num_buckets: int
    ) -> dict[int, str]:
        """Write uncommitted layers, overwriting any partial output from an interrupted attempt."""
        bucketed_df = df.select(*self.columns, "_deleted", self._bucket_of(num_buckets))
        # The writer sorts by bucket anyway. Also sorting by key improves compression.
        sorted_df = bucketed_df.hint("rebalance", BUCKET_COLUMN).sortWithinPartitions(
            BUCKET_COLUMN, *self.key
        )
        versioned_df = sorted_df.withColumn("_version", lit(version).cast("long"))
        writer = (
            versioned_df.write.mode("overwrite")
            .partitionBy(BUCKET_COLUMN)
            .option("compression", "zstd")
        )
        writer.option("partitionOverwriteMode", "static").parquet(
            f"{self.path}/{folder}"
        )
        return self._written(folder)

    def _written(self, folder: str) -> dict[int, str]:
        names = filesystem.list_folder(self.spark, f"{self.path}/{folder}")
        layers = [name for name in names if name.startswith(f"{BUCKET_COLUMN}=")]
        return {int(name.partition("=")[2]): f"{folder}/{name}" for name in layers}

    def _bucket_of(self, num_buckets: int) -> Column:
        schema = StructType.fromDDL(self.schema)
        hash_columns = (
            col(name).cast(schema[name].dataType) for name in self._bucket_by
        )
        return pmod(xxhash64(*hash_columns), lit(num_buckets)).alias(BUCKET_COLUMN)

    def _layers(self, before: int | None = None) -> list[list[str]]:
        """Return each bucket's layer paths, oldest first."""
        _, folder = self._latest(before)
        if not folder:
            return [[] for _ in range(self._first_buckets)]
        return json.loads(
            filesystem.read_text(self.spark, f"{self.path}/{folder}/layers.json")
        )

    def _latest(
        self, before: int | None = None, label: str | None = None
    ) -> tuple[int, str]:
        """Return the version and folder of the latest matching commit, or ``(-1, "")`` if none."""
        for name in sorted(filesystem.list_folder(self.spark, self.path), reverse=True):
            if (
                (match := VERSION_FOLDER_PATTERN.fullmatch(name))
                and (before is None or int(match[1]) < before)
                and (label is None or match[2] == label)
                and filesystem.is_complete(self.spark, f"{self.path}/{name}")
            ):
                return int(match[1]), name
        return -1, ""
