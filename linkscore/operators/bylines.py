"""Build co-author edges from papers (``paper_id, published_at, author_ids``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from linkscore.plans.tiling import BLOCK_SIZE, GroupStats, generate_tiled_pairs
from linkscore.plans.workspace import materialize


def coauthor_edges(
    papers: DataFrame, period: Column, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return one row per paper and author pair, with ``src < dst`` and the named ``period`` column.

    Duplicate papers, undated papers and null or duplicate authors are dropped. Pairs for very long
    author lists are generated in tiles, which spreads the work across tasks.
    """
    paper_authors = papers.filter("published_at IS NOT NULL").select(
        "paper_id", period, expr("explode(author_ids) AS author")
    )
    authors = materialize(paper_authors.filter("author IS NOT NULL").distinct())
    pairs = generate_tiled_pairs(
        authors, "author", GroupStats.of(authors, ["paper_id"], block_size)
    )
    return pairs.withColumnsRenamed({"low": "src", "high": "dst"}).drop("paper_id")
