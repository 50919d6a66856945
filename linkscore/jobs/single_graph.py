"""Jobs that score and evaluate a single graph read from text files.

A malformed line fails the job before its output is modified, with an error identifying the line.
``mode`` is a Spark save mode; existing output is overwritten by default.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from linkscore.evaluation.holdout import DEFAULT_CORE, CoreRule, Holdout
from linkscore.jobs.scorers import DEFAULT_SCORER, Scorer
from linkscore.operators.graph import Graph
from linkscore.plans.workspace import scratch_scope
from linkscore.sources.rankings import completed, write_ranking
from linkscore.sources.text import (
    validate_output_excludes_inputs,
    read_edges,
    read_ranking_runs,
    read_vertices,
)


@dataclass(frozen=True)
class Evaluation:
    """Evaluation metrics for a ranking. ``correctness`` is None if there was nothing to predict."""

    core_size: int
    true_positives: int
    total: int
    correctness: float | None

    def __str__(self) -> str:
        return (
            f"core size={self.core_size}\n"
            f"{self.true_positives}/{self.total}\n"
            f"correctness={self.correctness}"
        )


def rank_files(
    spark: SparkSession,
    vertices_path: str,
    old_edges_path: str,
    output_path: str,
    scorer: Scorer = DEFAULT_SCORER,
    mode: str = "overwrite",
) -> None:
    """Rank the pairs that have no old edge and write the ranking to ``output_path``."""
    validate_output_excludes_inputs(spark, output_path, vertices_path, old_edges_path)
    with scratch_scope(spark):
        graph = Graph(
            read_edges(spark, old_edges_path), read_vertices(spark, vertices_path)
        )
        write_ranking(scorer.score(graph), output_path, mode)


def evaluate_files(
    spark: SparkSession,
    vertices_path: str,
    old_edges_path: str,
    new_edges_path: str,
    ranking_path: str,
    rule: CoreRule = DEFAULT_CORE,
) -> Evaluation:
    """Measure how many of a saved ranking's top core pairs appear in the new edges."""
    with scratch_scope(spark):
        holdout = _read_holdout(
            spark, vertices_path, old_edges_path, new_edges_path, rule
        )
        return _evaluate(holdout, read_ranking_runs(spark, ranking_path))


def rank_and_evaluate_files(
    spark: SparkSession,
    vertices_path: str,
    old_edges_path: str,
    new_edges_path: str,
    output_path: str,
    scorer: Scorer = DEFAULT_SCORER,
    rule: CoreRule = DEFAULT_CORE,
    mode: str = "overwrite",
) -> Evaluation:
    """Write a ranking to ``output_path`` and evaluate the files once the write completes."""
    validate_output_excludes_inputs(
        spark, output_path, vertices_path, old_edges_path, new_edges_path
    )
    with scratch_scope(spark):
        holdout = _read_holdout(
            spark, vertices_path, old_edges_path, new_edges_path, rule
        )
        write_ranking(
            scorer.score(Graph(holdout.old, holdout.declared)), output_path, mode
        )
        return _evaluate(
            holdout, read_ranking_runs(spark, completed(spark, output_path))
        )


def _read_holdout(
    spark: SparkSession,
    vertices_path: str,
    old_edges_path: str,
    new_edges_path: str,
    rule: CoreRule,
) -> Holdout:
    vertices = read_vertices(spark, vertices_path)
    return Holdout(
        vertices,
        read_edges(spark, old_edges_path),
        read_edges(spark, new_edges_path),
        rule,
    )


def _evaluate(holdout: Holdout, ranking: DataFrame) -> Evaluation:
    return Evaluation(**holdout.evaluate(ranking).first().asDict())
