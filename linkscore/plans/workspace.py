"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``.

A step that is read more than once, or that ends a pass of a loop, is written there as Parquet.
That cuts the lineage in a way that survives the loss of any executor. It also gives Spark the
table's true size, so a join broadcasts it only if it really is small, and otherwise sees two plain
shuffles, which is the shape in which adaptive execution can split a hot key.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from linkscore.plans.filesystem import NO_SUCCESS_MARKER_OPTIONS, resolve

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Environment variable used as a fallback for the setting above in local mode.
LOCAL_FOLDER_VARIABLE = "LINKSCORE_LOCAL_DIR"
# Delete shuffle files once a result is written. Spark otherwise keeps them until garbage collection.
FREE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

_scoped_scratch: ContextVar[str | None] = ContextVar("scoped_scratch", default=None)
_application_scratch: dict[str, str] = {}


@dataclass(frozen=True)
class MaterializedTable:
    """An intermediate table and the metrics collected while writing it."""

    frame: DataFrame
    rows: int
    figures: dict[str, Any]
    path: str

    def discard(self) -> None:
        """Delete the table's files. ``frame`` must not be read afterwards."""
        _remove_scratch(self.frame.sparkSession, self.path)


def store(frame: DataFrame, **figures: str) -> MaterializedTable:
    """Write an intermediate table. ``figures`` are SQL aggregates computed in the same pass."""
    return _store_at(_generate_scratch_path(frame.sparkSession), frame, figures)


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame], **figures: str
) -> MaterializedTable:
    """Materialize the result of ``compute`` and delete the intermediate tables it created."""
    path = _generate_scratch_path(spark)
    with scratch_scope(spark):
        return _store_at(path, compute(), figures)


def materialize(frame: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``frame`` to the shared folder and return a DataFrame that reads it back.

    Pass ``spark`` to choose the reading session, as a streaming micro-batch has its own session.
    """
    spark = spark or frame.sparkSession
    return _write(frame, _generate_scratch_path(spark), spark)


def read_materialized_tables(tables: list[MaterializedTable]) -> DataFrame:
    """Read any number of materialized tables with the same schema in a single scan."""
    first_df = tables[0].frame
    return first_df.sparkSession.read.schema(first_df.schema).parquet(
        *(table.path for table in tables)
    )


def checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame``. Unlike :func:`materialize`, this preserves partitions and row order."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, and set it as the checkpoint directory if unset.

    Configuring the folder is optional only in local mode, where it defaults to
    ``$LINKSCORE_LOCAL_DIR`` or, failing that, a folder in the Spark warehouse.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
            )
        warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
        folder = os.environ.get(LOCAL_FOLDER_VARIABLE) or f"{warehouse_dir}/checkpoints"
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def generate_folder_path(spark: SparkSession, label: str) -> str:
    """Generate a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/linkscore-{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created inside the block on exit.

    Graphs and results that are first used inside the block must not be used after it. Outside any
    scope, tables are kept until the application ends, since a lazy result may still read them.
    """
    folder = generate_folder_path(spark, "scratch")
    token = _scoped_scratch.set(folder)
    try:
        yield
    finally:
        _scoped_scratch.reset(token)
        _remove_scratch(spark, folder)


def _store_at(
    path: str, frame: DataFrame, figures: dict[str, str]
) -> MaterializedTable:
    observation = Observation()
    aggregates = [expr(f"{sql} AS {name}") for name, sql in figures.items()]
    observed_df = frame.observe(observation, expr("count(*) AS row_count"), *aggregates)
    materialized_df = _write(observed_df, path, frame.sparkSession)
    metrics = dict(observation.get)
    return MaterializedTable(materialized_df, metrics.pop("row_count"), metrics, path)


def _write(frame: DataFrame, path: str, spark: SparkSession) -> DataFrame:
    frame.write.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def _generate_scratch_path(spark: SparkSession) -> str:
    return (
        f"{_scoped_scratch.get() or _get_application_scratch(spark)}/{uuid.uuid4().hex}"
    )


def _get_application_scratch(spark: SparkSession) -> str:
    shared_folder = get_shared_folder(spark)
    if shared_folder not in _application_scratch:
        folder = generate_folder_path(spark, "scratch")
        fs, hadoop_path = resolve(spark, folder)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        _application_scratch[shared_folder] = folder
    return _application_scratch[shared_folder]


def _remove_scratch(spark: SparkSession, path: str) -> None:
    """Recursively delete a scratch folder created by this module during the current run."""
    fs, hadoop_path = resolve(spark, path)
    fs.delete(hadoop_path, True)
