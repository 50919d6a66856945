"""Year-by-year link prediction backtest over a table of papers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, explode, lit, sort_array

from linkscore.evaluation.holdout import DEFAULT_CORE, CoreRule, Holdout
from linkscore.evaluation.scorers import evaluate_scorers
from linkscore.functions.pairs import PAIR_COLUMNS, explode_endpoints
from linkscore.functions.times import utc_year
from linkscore.operators.bylines import coauthor_edges
from linkscore.operators.graph import Graph
from linkscore.plans.combining import create_single_row_df
from linkscore.plans.workspace import materialize


def rolling_backtest(
    papers: DataFrame,
    scorers: Sequence[str] = ("jaccard",),
    rule: CoreRule = DEFAULT_CORE,
) -> DataFrame:
    """Evaluate each ``scorer`` on each ``test_year``, using all earlier papers for scoring.

    Every UTC year with a paper is tested, except the first. The years are processed as separate
    graphs in one query plan rather than in a loop, and all authors count as declared vertices.
    """
    year = utc_year("published_at")
    years = papers.agg(sort_array(collect_set(year))).first()[0]
    test_years = explode(lit(years[1:]).cast("array<int>")).alias("test_year")
    edges = materialize(coauthor_edges(papers, year.alias("year")))
    old = edges.select(*PAIR_COLUMNS, "year", test_years).filter("year < test_year")
    new = edges.withColumnRenamed("year", "test_year").filter(
        col("test_year").isin(years[1:])
    )
    graphs = create_single_row_df(papers.sparkSession).select(test_years)
    holdout = Holdout(
        new.select("test_year", explode_endpoints()), old, new, rule, graphs
    )
    return evaluate_scorers(Graph(old, keys=["test_year"]), holdout, scorers)
