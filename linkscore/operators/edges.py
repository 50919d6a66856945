"""Single-pass operators on an edge table. All of them ignore rows with a null endpoint.

``keys`` lists the columns that identify each graph in a multi-graph table, such as a dataset name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from linkscore.functions.pairs import (
    explode_both_directions,
    explode_endpoints,
    has_both_endpoints,
    canonical_pair,
)
from linkscore.plans.combining import union_by_name
from linkscore.plans.workspace import materialize


def symmetrize_edges(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return ``src, dst`` for every edge row in both directions, without deduplicating."""
    return edges.filter(has_both_endpoints()).select(*keys, explode_both_directions())


def unordered_edges(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return every edge row in canonical order, ``src <= dst``."""
    return edges.filter(has_both_endpoints()).select(*keys, *canonical_pair())


def distinct_links(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the distinct linked pairs ``src < dst``, excluding self-loops."""
    return unordered_edges(edges.filter("src <> dst"), keys).distinct()


def exclude_connected(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """Drop rows of ``pairs`` that have a null endpoint or match an edge in either direction."""
    linked = materialize(symmetrize_edges(unordered_edges(edges).distinct()))
    unlinked = pairs.filter(has_both_endpoints()).join(
        linked, ["src", "dst"], "left_anti"
    )
    return unlinked.select(*pairs.columns)


def count_edge_endpoints(
    old_edges: DataFrame,
    new_edges: DataFrame,
    keys: Sequence[str] = (),
    only: DataFrame | None = None,
) -> DataFrame:
    """Return ``id, old_ends, new_ends``: how often each id is an endpoint in each snapshot.

    This measures activity rather than distinct neighbours: duplicate rows each count and a
    self-loop counts twice. If ``only`` is given, the result contains exactly its ids.
    """
    endpoint_dfs = [
        edges.filter(has_both_endpoints()).select(
            *keys, explode_endpoints(), lit(is_old).alias("is_old")
        )
        for edges, is_old in ((old_edges, True), (new_edges, False))
    ]
    if only is not None:
        endpoint_dfs.append(only.select(*keys, "id"))
    counts = (
        union_by_name(endpoint_dfs)
        .groupBy(*keys, "id")
        .agg(
            expr("count_if(is_old) AS old_ends"),
            expr("count_if(NOT is_old) AS new_ends"),
            expr("max(is_old IS NULL) AS wanted"),
        )
    )
    return (counts if only is None else counts.filter("wanted")).drop("wanted")


def build_vertex_table(
    authors: DataFrame, edges: DataFrame, default_name: str | None = None
) -> DataFrame:
    """Return ``id, name, declared`` with one row per id in ``authors`` or ``edges``.

    An id with several names keeps the minimum. Ids found only in ``edges`` get ``default_name``.
    """
    endpoint_ids = (
        edges.filter(has_both_endpoints()).select(explode_endpoints()).distinct()
    )
    vertices = (
        union_by_name(
            [authors.selectExpr("id", "name", "true AS declared"), endpoint_ids]
        )
        .groupBy("id")
        .agg(expr("min(name) AS name"), expr("count(declared) > 0 AS declared"))
    )
    name = when(col("declared"), col("name")).otherwise(lit(default_name))
    return vertices.withColumn("name", name)


def neighbour_sets(edges: DataFrame, declared_vertices: DataFrame) -> DataFrame:
    """Return ``id, neighbours``: distinct neighbours in ascending order, empty if isolated.

    Intended for export. Scorers avoid these arrays because a hub's array grows with the graph.
    """
    grouped = _neighbour_rows(edges, declared_vertices).groupBy("id")
    return grouped.agg(expr("sort_array(collect_list(neighbour)) AS neighbours"))


def degrees(edges: DataFrame, declared_vertices: DataFrame) -> DataFrame:
    """Return ``id, degree``, counting distinct neighbours. A self-loop adds one."""
    return (
        _neighbour_rows(edges, declared_vertices)
        .groupBy("id")
        .agg(expr("count(neighbour) AS degree"))
    )


def adjacency(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return ``id, neighbour, weight`` per distinct neighbour, weighted by edge row count."""
    edge_counts = unordered_edges(edges, keys).groupBy(*keys, "src", "dst").count()
    arcs_sql = "stack(2, src, dst, false, dst, src, true) AS (id, neighbour, reversed)"
    return (
        edge_counts.selectExpr(*keys, arcs_sql, "count AS weight")
        .filter("id <> neighbour OR NOT reversed")
        .drop("reversed")
    )


def _neighbour_rows(edges: DataFrame, declared_vertices: DataFrame) -> DataFrame:
    return union_by_name([adjacency(edges), declared_vertices.select("id")])
