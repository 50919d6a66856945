"""Schemas and readers for the input tables, each stored as a ``<name>.parquet`` file or folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "authors": "id bigint, name string",
    "edges_old": "src bigint, dst bigint",
    "edges_new": "src bigint, dst bigint",
    "scored_pairs": "src bigint, dst bigint, score double",
    "pair_requests": "request_id bigint, src bigint, dst bigint",
    "landmarks": "id bigint",
    "edge_feed": (
        "event_id bigint, src bigint, dst bigint, event_time timestamp, received_at timestamp"
    ),
    "papers": "paper_id bigint, published_at timestamp, author_ids array<bigint>",
    "vertex_lines": "dataset string, line_no bigint, line string",
    "edge_lines": "dataset string, era string, line_no bigint, line string",
    "ranking_lines": "dataset string, file_name string, line_no bigint, line string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named input tables and return them in the given order."""
    return [read_table(spark, data_dir, name) for name in names]
