"""Common table expressions shared by the ``*_SQL`` constants defined alongside the queries.

Those constants are brute-force reference implementations in DuckDB SQL. The tests compare the
Spark results against them.
"""

GRAPH_CTE = """
old_rows AS (FROM edges_old WHERE src IS NOT NULL AND dst IS NOT NULL),
arcs AS (SELECT DISTINCT unnest([src, dst]) AS src, unnest([dst, src]) AS dst FROM old_rows),
degrees AS (SELECT src AS id, count(*) AS degree FROM arcs GROUP BY src),
wedges AS (
    SELECT a.dst AS src, b.dst AS dst, a.src AS via
    FROM arcs a JOIN arcs b ON a.src = b.src AND a.dst < b.dst),
open_wedges AS (FROM wedges ANTI JOIN arcs USING (src, dst)),
sharing AS (
    SELECT src, dst, count(*) AS shared, count(*) / (s.degree + d.degree - count(*)) AS jaccard
    FROM open_wedges JOIN degrees s ON s.id = src JOIN degrees d ON d.id = dst
    GROUP BY src, dst, s.degree, d.degree)"""

VERTICES_CTE = """
vertices AS (
    SELECT id, coalesce(degree, 0) AS degree
    FROM (SELECT DISTINCT id FROM authors) FULL JOIN degrees USING (id))"""

THREE_HOPS_CTE = """
three_hops AS (
    FROM (
        SELECT DISTINCT two.src, arcs.dst
        FROM (SELECT unnest([src, dst]) AS src, unnest([dst, src]) AS dst FROM sharing) two
        JOIN arcs ON arcs.src = two.dst AND two.src < arcs.dst)
    ANTI JOIN arcs USING (src, dst) ANTI JOIN sharing USING (src, dst))"""

COMPONENTS_CTE = """
lower_ids(id, other) AS (
    SELECT id, id FROM degrees
    UNION SELECT dst, other FROM lower_ids JOIN arcs ON src = id WHERE other < dst),
components AS (SELECT id, min(other) AS component FROM lower_ids GROUP BY id)"""

NEW_PAIRS_CTE = """
new_pairs AS (
    SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst
    FROM edges_new WHERE edges_new.src <> edges_new.dst)"""

VALID_SCORES_CTE = """
usable AS (FROM scored_pairs WHERE src IS NOT NULL AND dst IS NOT NULL AND isfinite(score))"""

EDGE_ENDS_CTE = """
edge_ends AS (
    SELECT id, count(*) FILTER (is_old) AS old_ends, count(*) FILTER (NOT is_old) AS new_ends
    FROM (
        SELECT unnest([src, dst]) AS id, is_old
        FROM (SELECT *, true AS is_old FROM edges_old UNION ALL SELECT *, false FROM edges_new)
        WHERE src IS NOT NULL AND dst IS NOT NULL)
    GROUP BY id)"""

CORE_CTE = f"""{EDGE_ENDS_CTE},
core AS (FROM edge_ends SEMI JOIN authors USING (id) WHERE old_ends >= 5 AND new_ends >= 4),
truth AS (
    SELECT DISTINCT src, dst FROM edges_new
    WHERE src IN (SELECT id FROM core) AND dst IN (SELECT id FROM core)),
true_arcs AS (
    SELECT DISTINCT unnest([src, dst]) AS src, unnest([dst, src]) AS dst, 1 AS hit FROM truth),
totals AS (SELECT (SELECT count(*) FROM core) AS core_size, count(*) AS total FROM truth)"""

CORE_CANDIDATES_CTE = """
core_candidates AS (
    SELECT src, dst, product, coalesce(shared, 0) AS shared, coalesce(jaccard, 0) AS jaccard, hit
    FROM (
        SELECT a.id AS src, b.id AS dst, a.degree * b.degree AS product
        FROM (FROM degrees SEMI JOIN core USING (id)) a
        JOIN (FROM degrees SEMI JOIN core USING (id)) b ON a.id < b.id)
    ANTI JOIN arcs USING (src, dst)
    LEFT JOIN sharing USING (src, dst) LEFT JOIN true_arcs USING (src, dst)),
core_scores AS (
    SELECT unnest(['common_neighbours', 'jaccard', 'preferential_attachment']) AS scorer,
           unnest([shared, jaccard, product]) AS score, src, dst, hit
    FROM core_candidates)"""

SUGGESTIONS_CTE = """
suggestions AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY score DESC, partner)::INT AS position
    FROM (
        SELECT unnest([src, dst]) AS id, unnest([dst, src]) AS partner, jaccard AS score
        FROM sharing)
    QUALIFY position <= 10)"""

LABELLED_SCORES_CTE = f"""{GRAPH_CTE}, {VALID_SCORES_CTE}, {NEW_PAIRS_CTE},
new_links AS (SELECT *, 1 AS hit FROM new_pairs ANTI JOIN arcs USING (src, dst)),
per_score AS (
    SELECT score, count(*) AS pairs, count(hit) AS linked
    FROM (
        SELECT least(src, dst) AS src, greatest(src, dst) AS dst, max(score) AS score
        FROM usable WHERE usable.src <> usable.dst GROUP BY ALL)
    ANTI JOIN arcs USING (src, dst) LEFT JOIN new_links USING (src, dst)
    GROUP BY score)"""

POSITION_EXPR = "row_number() OVER (ORDER BY score DESC, src, dst) AS position"


def hops_from(origins_table: str) -> str:
    """Build a BFS CTE, ``hops(origin, id, distance)``, over ``arcs`` from each origin ``id``."""
    return f"""
hops(origin, id, distance) USING KEY (origin, id) AS (
    SELECT DISTINCT id, id, 0 FROM {origins_table}
    UNION ALL
    SELECT DISTINCT origin, dst, distance + 1 FROM hops JOIN arcs ON src = id
    WHERE NOT EXISTS (
        FROM recurring.hops seen WHERE seen.origin = hops.origin AND seen.id = dst))"""
