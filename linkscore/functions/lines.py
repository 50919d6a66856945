"""Parse and format vertex, edge and ranking records stored as text in a ``line`` column.

Each parser adds the typed fields and a ``reason``, which is null for a well-formed line and
otherwise ``field_count`` or ``bad_id``. Spark's CSV source is too permissive for this: it skips
blank lines and reads an empty field as null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, expr, when

from linkscore.functions.pairs import PAIR_COLUMNS, is_finite

# Ids are signed decimal integers and scores are decimal numbers. Neither may contain whitespace.
ID_PATTERN = r"\A[+-]?[0-9]+\z"
SCORE_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Regex and glob that match the part files in a ranking folder.
RANKING_FILE_PATTERN = r"\Apart-[0-9]"
RANKING_FILE_GLOB = "part-[0-9]*"

_TAB_SPLIT_SQL = r"split(trim(TRAILING '\t' FROM line), '\t') AS fields"
_COMMA_SPLIT_SQL = "split(replace(replace(line, '('), ')'), ',') AS fields"


def parse_vertices(rows: DataFrame) -> DataFrame:
    """Parse ``id<TAB>name`` lines, adding ``id``, ``name`` and ``reason``."""
    parsed = _parse_ids(
        rows.selectExpr("*", _TAB_SPLIT_SQL), ["id"], "size(fields) <> 2"
    )
    return parsed.selectExpr("*", "get(fields, 1) AS name").drop("fields")


def parse_edges(rows: DataFrame) -> DataFrame:
    """Parse ``src<TAB>dst`` lines, adding ``src``, ``dst`` and ``reason``."""
    return _parse_ids(
        rows.selectExpr("*", _TAB_SPLIT_SQL), PAIR_COLUMNS, "size(fields) <> 2"
    ).drop("fields")


def parse_rankings(rows: DataFrame) -> DataFrame:
    """Parse ``((src,dst),score)`` lines, adding ``src``, ``dst``, ``score`` and ``reason``.

    The score is optional, and null unless it is a finite decimal number.
    """
    parsed = _parse_ids(
        rows.selectExpr("*", _COMMA_SPLIT_SQL), PAIR_COLUMNS, "size(fields) < 2"
    )
    scored = parsed.selectExpr(
        "*", _parse_field_sql(2, SCORE_PATTERN, "double", "score")
    ).drop("fields")
    return scored.withColumn("score", when(is_finite(col("score")), col("score")))


def clear_valid_line_text(parsed: DataFrame) -> DataFrame:
    """Set ``line`` to null for well-formed rows, whose raw text is not needed after parsing."""
    return parsed.withColumn("line", expr("nvl2(reason, line, NULL)"))


def format_ranking_line() -> Column:
    """Format a scored pair as a ``((src,dst),score)`` line. The score round-trips exactly."""
    score_sql = "nvl(string(score), 'NaN')"
    return expr(
        f"concat('((', string(src), ',', string(dst), '),', {score_sql}, ')') AS line"
    )


def format_edge_line() -> Column:
    """Format an edge as a ``src<TAB>dst`` line."""
    return concat_ws("\t", *PAIR_COLUMNS).alias("line")


def _parse_field_sql(index: int, pattern: str, data_type: str, name: str) -> str:
    field_sql = f"get(fields, {index})"
    return f"if({field_sql} RLIKE r'{pattern}', try_cast({field_sql} AS {data_type}), NULL) AS {name}"


def _parse_ids(
    rows: DataFrame, id_columns: list[str], invalid_count_sql: str
) -> DataFrame:
    id_exprs = [
        _parse_field_sql(index, ID_PATTERN, "bigint", name)
        for index, name in enumerate(id_columns)
    ]
    invalid_id_sql = " OR ".join(f"{name} IS NULL" for name in id_columns)
    reason_sql = f"CASE WHEN {invalid_count_sql} THEN 'field_count' WHEN {invalid_id_sql} THEN 'bad_id' END AS reason"
    return rows.selectExpr("*", *id_exprs).selectExpr("*", reason_sql)
