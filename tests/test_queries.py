"""Every deterministic query matches its reference SQL on sample and edge-case data."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from linkscore.plans.workspace import scratch_scope
from linkscore.queries import get_query_catalog
from tests.support import assert_matches_sql

QUERIES = {name: query for name, query in get_query_catalog().items() if query.sql}
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow"
)


@pytest.fixture
def executed(monkeypatch):
    """Capture every DataFrame written to Parquet or checkpointed during the test."""
    captured_dfs = []

    def spy_on(cls, method_name, get_df):
        original = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            captured_dfs.append(get_df(self))
            return original(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    spy_on(DataFrameWriter, "parquet", lambda writer: writer._df)
    spy_on(DataFrame, "checkpoint", lambda df: df)
    return captured_dfs


@pytest.mark.parametrize("name", get_query_catalog())
def test_matches_sql_on_sample_data_without_cross_joins_or_python_udfs(
    spark, small_data, executed, name
):
    with scratch_scope(spark):
        result_df = get_query_catalog()[name].run(spark, small_data)
        if name in QUERIES:
            assert_matches_sql(result_df, QUERIES[name].sql, small_data)
        for df in (*executed, result_df):
            assert not UNSCALABLE_PLAN_PATTERN.search(
                df._jdf.queryExecution().sparkPlan().toString()
            )


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_edge_case_data_with_cluster_plans(
    spark, odd_data, as_on_a_cluster, name
):
    with scratch_scope(spark):
        assert_matches_sql(
            QUERIES[name].run(spark, odd_data), QUERIES[name].sql, odd_data
        )
