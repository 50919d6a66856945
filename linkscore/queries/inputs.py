"""Helpers for loading graphs, holdouts and rankings from a data folder and writing query output."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from linkscore.evaluation.holdout import Holdout
from linkscore.operators.graph import Graph
from linkscore.operators.ranking import filter_valid_scores
from linkscore.plans.workspace import generate_folder_path
from linkscore.sources.rankings import write_numbered_ranking
from linkscore.sources.tables import read_table, read_tables

log = logging.getLogger(__name__)


def load_old_graph(spark: SparkSession, data_dir: str) -> Graph:
    """Load the graph from ``edges_old``."""
    return Graph(read_table(spark, data_dir, "edges_old"))


def load_author_graph(spark: SparkSession, data_dir: str) -> Graph:
    """Load the graph from ``edges_old``, including isolated vertices from ``authors``."""
    return Graph(*read_tables(spark, data_dir, "edges_old", "authors"))


def load_holdout(spark: SparkSession, data_dir: str) -> Holdout:
    """Load the holdout split for predicting ``edges_new`` from ``edges_old``."""
    return Holdout(*read_tables(spark, data_dir, "authors", "edges_old", "edges_new"))


def load_external_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid rows from ``scored_pairs``."""
    return filter_valid_scores(read_table(spark, data_dir, "scored_pairs"))


def resolve_output_folder(spark: SparkSession, output: str | None, label: str) -> str:
    """Return ``output`` if provided, otherwise a new path in the cluster's shared folder."""
    folder = output or generate_folder_path(spark, label)
    log.info("Writing %s to %s", label, folder)
    return folder


def publish_ranking(ranking_df: DataFrame, output: str | None) -> DataFrame:
    """Write a ranking folder in overwrite mode and return its rows with their positions."""
    folder = resolve_output_folder(ranking_df.sparkSession, output, "ranking")
    return write_numbered_ranking(ranking_df, folder, "overwrite")
