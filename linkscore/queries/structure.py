"""Queries that describe the large graph: its vertices, degrees, triangles and components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkscore.operators import components, edges, structure
from linkscore.queries.definitions import (
    COMPONENTS_CTE,
    EDGE_ENDS_CTE,
    GRAPH_CTE,
    VERTICES_CTE,
)
from linkscore.queries.inputs import load_author_graph
from linkscore.sources.tables import read_table, read_tables


def graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vertex table, deduplicated by id and including ids that appear only in edges."""
    return edges.build_vertex_table(
        *read_tables(spark, data_dir, "authors", "edges_old")
    )


GRAPH_VERTICES_SQL = f"""
WITH {GRAPH_CTE}, {VERTICES_CTE}
SELECT id, min(name) AS name, count(authors.id) > 0 AS declared
FROM vertices LEFT JOIN authors USING (id) GROUP BY id"""


def symmetric_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make the old snapshot undirected by emitting every edge row in both directions."""
    return edges.symmetrize_edges(read_table(spark, data_dir, "edges_old"))


SYMMETRIC_EDGES_SQL = f"""
WITH {GRAPH_CTE} SELECT src, dst FROM old_rows UNION ALL SELECT dst, src FROM old_rows"""


def neighbour_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each author's distinct neighbours in the old snapshot."""
    return edges.neighbour_sets(*read_tables(spark, data_dir, "edges_old", "authors"))


NEIGHBOUR_SETS_SQL = f"""
WITH {GRAPH_CTE}, {VERTICES_CTE}
SELECT id, coalesce(list(dst ORDER BY dst) FILTER (dst IS NOT NULL), []) AS neighbours
FROM vertices LEFT JOIN arcs ON src = id GROUP BY id"""


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each author's distinct neighbours in the old snapshot (the degree used for scoring)."""
    return edges.degrees(*read_tables(spark, data_dir, "edges_old", "authors"))


VERTEX_DEGREES_SQL = f"WITH {GRAPH_CTE}, {VERTICES_CTE} SELECT id, degree FROM vertices"


def edge_end_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count edge endpoints per author in each snapshot. These counts determine core membership."""
    return edges.count_edge_endpoints(
        *read_tables(spark, data_dir, "edges_old", "edges_new")
    )


EDGE_END_COUNTS_SQL = (
    f"WITH {EDGE_ENDS_CTE} SELECT id, old_ends, new_ends FROM edge_ends"
)


def snapshot_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check both snapshots for dirt and skew, and size the scoring work before a run."""
    authors, old_edges, new_edges = read_tables(
        spark, data_dir, "authors", "edges_old", "edges_new"
    )
    return structure.snapshot_profile({"old": old_edges, "new": new_edges}, authors)


SNAPSHOT_PROFILE_SQL = " UNION ALL ".join(f"""(
WITH written AS (SELECT DISTINCT * FROM edges_{era} WHERE src IS NOT NULL AND dst IS NOT NULL),
ids AS (
    SELECT src AS id, count(*) FILTER (src <> dst) AS degree
    FROM (FROM written UNION SELECT dst, src FROM written) GROUP BY src)
SELECT '{era}' AS era, count(*) AS edge_rows,
    count(*) FILTER (src IS NULL OR dst IS NULL) AS null_rows,
    count(*) FILTER (src = dst) AS self_loop_rows,
    (SELECT coalesce(sum(degree), 0)::BIGINT // 2 FROM ids) AS links,
    (SELECT count(*) FROM written a JOIN written b ON a.src = b.dst AND a.dst = b.src
     WHERE a.src < a.dst) AS two_way_links,
    (SELECT count(*) FROM ids) AS vertices,
    (SELECT count(*) FROM ids ANTI JOIN authors USING (id)) AS undeclared,
    (SELECT coalesce(max(degree), 0) FROM ids) AS max_degree,
    (SELECT coalesce(sum(degree * (degree - 1) // 2), 0)::BIGINT FROM ids) AS wedges
FROM edges_{era})""" for era in ("old", "new"))


def triangle_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each author's closed (linked) and open (unlinked) neighbour pairs."""
    return structure.compute_triangle_closure(load_author_graph(spark, data_dir))


TRIANGLE_CLOSURE_SQL = f"""
WITH {GRAPH_CTE}, {VERTICES_CTE},
corners AS (
    SELECT via AS id, arcs.src IS NOT NULL AS closed
    FROM wedges LEFT JOIN arcs USING (src, dst) WHERE via NOT IN (wedges.src, wedges.dst))
SELECT id, count(*) FILTER (closed) AS closed_pairs, count(*) FILTER (NOT closed) AS open_pairs,
       coalesce(avg(closed::INT), 0) AS clustering
FROM vertices LEFT JOIN corners USING (id) GROUP BY id"""


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign authors to connected components. Distances are defined only within a component."""
    return components.connected_components(load_author_graph(spark, data_dir))


CONNECTED_COMPONENTS_SQL = f"""
WITH RECURSIVE {GRAPH_CTE}, {VERTICES_CTE}, {COMPONENTS_CTE}
SELECT *, count(*) OVER (PARTITION BY component) AS component_size
FROM (SELECT id, coalesce(component, id) AS component
      FROM vertices LEFT JOIN components USING (id))"""
