"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkscore.sources.tables import SCHEMAS, table_path

PAIR_SCHEMA = "src bigint, dst bigint"
SCORED_PAIR_SCHEMA = "src bigint, dst bigint, score double"


def frame(spark, rows, schema=PAIR_SCHEMA):
    """Create a DataFrame from tuples, using Arrow to avoid starting a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table, schema)


def ids(spark, values):
    return frame(spark, [(value,) for value in values], "id bigint")


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame as sorted tuples, with nulls last."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()),
        key=_nulls_last_key,
    )


def read_table_rows(data_dir, table_name):
    """Read an input table as tuples without using Spark."""
    return [
        tuple(row.values())
        for row in pq.read_table(table_path(data_dir, table_name)).to_pylist()
    ]


def read_part_file_lines(directory):
    """Read all lines from a directory's part files in filename order."""
    part_files = sorted(Path(directory).glob("part-[0-9][0-9][0-9][0-9][0-9]*"))
    return [
        line for part_file in part_files for line in part_file.read_text().splitlines()
    ]


def run_sql(sql, data_dir):
    """Run a DuckDB query over the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, table_name)).create_view(
                table_name
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df, sql, data_dir):
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert_same_rows(
        *([tuple(row.values()) for row in t.to_pylist()] for t in (actual, expected))
    )


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, with a relative tolerance of 1e-9 for floats."""
    approx_expected = [
        tuple(
            pytest.approx(v, rel=1e-9, abs=0) if isinstance(v, float) else v
            for v in row
        )
        for row in sorted(expected, key=_exact_values_first_key)
    ]
    assert sorted(actual, key=_exact_values_first_key) == approx_expected


def _nulls_last_key(row):
    return [(value is None, value) for value in row]


def _exact_values_first_key(row):
    exact_values = [None if isinstance(value, float) else value for value in row]
    return _nulls_last_key(exact_values), _nulls_last_key(row)
