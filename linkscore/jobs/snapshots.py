"""Build the old and new edge snapshots from a table of papers."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from linkscore.functions.lines import format_edge_line
from linkscore.functions.pairs import PAIR_COLUMNS
from linkscore.operators.bylines import coauthor_edges
from linkscore.plans.workspace import materialize
from linkscore.sources.text import write_lines

DEFAULT_SPLIT = datetime(2020, 1, 1, tzinfo=timezone.utc)


def write_snapshots(
    papers: DataFrame,
    output_path: str,
    cutoff: datetime = DEFAULT_SPLIT,
    mode: str = "overwrite",
) -> DataFrame:
    """Write the ``edges_old`` and ``edges_new`` directories under ``output_path``.

    Each has one line per paper and author pair, and can be used as a job's edge input. Papers
    published before ``cutoff`` go to ``edges_old``.
    Returns ``era, src, dst, joint_papers``: the number of lines written for each pair.
    """
    era = when(col("published_at") < lit(cutoff), "old").otherwise("new").alias("era")
    edges = materialize(coauthor_edges(papers, era))
    for era_name in ("old", "new"):
        lines = edges.filter(col("era") == era_name).select(format_edge_line())
        write_lines(lines, f"{output_path}/edges_{era_name}", mode)
    return edges.groupBy("era", *PAIR_COLUMNS).agg(expr("count(*) AS joint_papers"))
