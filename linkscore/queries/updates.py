"""Batch and streaming queries that build snapshots and incrementally update stored tables.

Rerunning a query with the same ``output`` resumes from the stored state, which acts as the old
graph. ``edges_new`` is added as the next period unless an identical snapshot was already added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkscore import streaming
from linkscore.jobs.snapshots import write_snapshots
from linkscore.operators.incremental import CommonNeighbourStore, LinkStore
from linkscore.queries.definitions import GRAPH_CTE, VALID_SCORES_CTE
from linkscore.queries.inputs import resolve_output_folder
from linkscore.sources.tables import read_table, read_tables, table_path

_EVENTS = "events AS (SELECT DISTINCT * FROM edge_feed WHERE src IS NOT NULL AND dst IS NOT NULL)"


def _build_updated_graph_sql(delta_table: str) -> str:
    """Build the ``later_arcs`` and ``later_scores`` CTEs over old edges plus ``delta_table``."""
    return f"""
later_arcs AS (
    SELECT DISTINCT unnest([src, dst]) AS src, unnest([dst, src]) AS dst
    FROM (FROM old_rows UNION ALL SELECT src, dst FROM {delta_table}) edges
    WHERE edges.src IS NOT NULL AND edges.dst IS NOT NULL),
later_scores AS (
    FROM (SELECT a.dst AS src, b.dst AS dst, count(*) AS score
          FROM later_arcs a JOIN later_arcs b ON a.src = b.src AND a.dst < b.dst GROUP BY ALL)
    ANTI JOIN later_arcs USING (src, dst))"""


def _consume_feed(job: streaming.FeedJob, data_dir: str) -> DataFrame:
    return job.catch_up(
        streaming.read_feed(job.spark, table_path(data_dir, "edge_feed"))
    )


def snapshots_from_papers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build old and new edge files from paper author lists, split at the start of 2020."""
    papers = read_table(spark, data_dir, "papers")
    return write_snapshots(papers, resolve_output_folder(spark, output, "snapshots"))


SNAPSHOTS_FROM_PAPERS_SQL = """
WITH signed AS (
    SELECT DISTINCT paper_id, unnest(author_ids) AS id,
           if(epoch_us(published_at) < epoch_us(TIMESTAMP '2020-01-01'), 'old', 'new') AS era
    FROM papers WHERE published_at IS NOT NULL)
SELECT a.era, a.id AS src, b.id AS dst, count(*) AS joint_papers
FROM signed a JOIN signed b ON a.paper_id = b.paper_id AND a.id < b.id GROUP BY ALL"""


def snapshot_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the new snapshot into a stored link table, which becomes the next run's old graph."""
    old_edges, new_edges = read_tables(spark, data_dir, "edges_old", "edges_new")
    link_store = LinkStore(spark, resolve_output_folder(spark, output, "links"))
    link_store.merge(old_edges, snapshot=0)
    link_store.add_snapshot(new_edges)
    return link_store.links()


SNAPSHOT_MERGE_SQL = """
SELECT least(src, dst) AS src, greatest(src, dst) AS dst,
       count(*) FILTER (is_old) AS old_rows, count(*) FILTER (NOT is_old) AS new_rows,
       CASE WHEN new_rows = 0 THEN 'lapsed' WHEN old_rows = 0 THEN 'new'
            ELSE 'continued' END AS status
FROM (SELECT *, true AS is_old FROM edges_old UNION ALL SELECT *, false FROM edges_new) edges
WHERE edges.src IS NOT NULL AND edges.dst IS NOT NULL GROUP BY 1, 2"""


def incremental_common_neighbours(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update stored common-neighbour scores with the new edges and return the changed rows."""
    old_edges, new_edges = read_tables(spark, data_dir, "edges_old", "edges_new")
    score_store = CommonNeighbourStore(
        spark, resolve_output_folder(spark, output, "scores")
    )
    score_store.initialise(old_edges)
    return score_store.changes(score_store.add_snapshot(new_edges))


INCREMENTAL_COMMON_NEIGHBOURS_SQL = f"""
WITH {GRAPH_CTE}, {_build_updated_graph_sql("edges_new")}
SELECT src, dst, shared AS old_score, score AS new_score,
       CASE WHEN shared IS NULL THEN 'insert' WHEN score IS NULL THEN 'delete'
            ELSE 'update' END AS action
FROM sharing FULL JOIN later_scores USING (src, dst) WHERE shared IS DISTINCT FROM score"""


def stream_edge_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the feed exactly once, flagging late events and quarantining invalid ones."""
    job = streaming.EdgeIngest(spark, resolve_output_folder(spark, output, "ingest"))
    return _consume_feed(job, data_dir)


STREAM_EDGE_INGEST_SQL = """
SELECT DISTINCT event_id, src, dst, event_time,
       CASE WHEN src IS NULL OR dst IS NULL OR event_time IS NULL THEN 'invalid'
            WHEN received_at > event_time + INTERVAL 168 HOUR THEN 'late'
            ELSE 'on_time' END AS status
FROM edge_feed"""


def stream_link_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert collaborating pairs from the feed into a link table, flagging first-time links."""
    old_edges = read_table(spark, data_dir, "edges_old")
    return _consume_feed(
        streaming.LinkHistory(old_edges, resolve_output_folder(spark, output, "links")),
        data_dir,
    )


STREAM_LINK_UPSERT_SQL = f"""
WITH {GRAPH_CTE}, {_EVENTS}
SELECT *, (src, dst) NOT IN (FROM arcs) AS is_new FROM (
    SELECT least(src, dst) AS src, greatest(src, dst) AS dst, count(*) AS events,
           min(event_time) AS first_time, max(event_time) AS last_time
    FROM events GROUP BY ALL)"""


def stream_vertex_degrees(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each author's degree from the feed."""
    old_edges = read_table(spark, data_dir, "edges_old")
    job = streaming.VertexDegrees(
        old_edges, resolve_output_folder(spark, output, "degrees")
    )
    return _consume_feed(job, data_dir)


STREAM_VERTEX_DEGREES_SQL = f"""
WITH {GRAPH_CTE}, {_build_updated_graph_sql("edge_feed")}
SELECT src AS id, count(*) AS degree, count(*) - count(arcs.src) AS gained
FROM later_arcs LEFT JOIN arcs USING (src, dst) GROUP BY src"""


def stream_common_neighbours(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update common-neighbour scores from the feed, deleting pairs that become linked."""
    old_edges = read_table(spark, data_dir, "edges_old")
    job = streaming.CommonNeighbourScores(
        old_edges, resolve_output_folder(spark, output, "scores")
    )
    return _consume_feed(job, data_dir)


STREAM_COMMON_NEIGHBOURS_SQL = f"""
WITH {GRAPH_CTE}, {_build_updated_graph_sql("edge_feed")} SELECT src, dst, score FROM later_scores"""


def stream_core_entries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track when authors enter the evaluation core, with the feed as the new snapshot."""
    authors, old_edges = read_tables(spark, data_dir, "authors", "edges_old")
    job = streaming.CoreEntries(
        authors, old_edges, resolve_output_folder(spark, output, "core")
    )
    return _consume_feed(job, data_dir)


STREAM_CORE_ENTRIES_SQL = f"""
WITH {GRAPH_CTE}, {_EVENTS},
active AS (
    SELECT id FROM (SELECT unnest([src, dst]) AS id FROM old_rows) SEMI JOIN authors USING (id)
    GROUP BY id HAVING count(*) >= 5)
SELECT id, count(*) AS new_ends, list(event_time ORDER BY event_time)[4] AS entered_at
FROM (SELECT unnest([src, dst]) AS id, event_time FROM events WHERE event_time IS NOT NULL)
SEMI JOIN active USING (id) GROUP BY id HAVING count(*) >= 4"""


def stream_daily_hit_rate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track a deployed ranking's daily hit rate: the fraction of first-time links it predicted."""
    old_edges, scored_pairs = read_tables(spark, data_dir, "edges_old", "scored_pairs")
    job = streaming.DailyHitRate(
        old_edges, scored_pairs, resolve_output_folder(spark, output, "hit-rate")
    )
    return _consume_feed(job, data_dir)


STREAM_DAILY_HIT_RATE_SQL = f"""
WITH {GRAPH_CTE}, {VALID_SCORES_CTE}, {_EVENTS},
links AS (
    SELECT least(src, dst) AS src, greatest(src, dst) AS dst,
           make_timestamp(epoch_us(min(event_time)))::DATE AS link_date
    FROM events WHERE events.src <> events.dst AND event_time IS NOT NULL GROUP BY ALL),
foreseen AS (
    SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst
    FROM usable WHERE score >= 0.5)
SELECT link_date, count(*) AS new_links, count(foreseen.src) AS predicted,
       predicted / new_links AS hit_rate
FROM links ANTI JOIN arcs USING (src, dst) LEFT JOIN foreseen USING (src, dst) GROUP BY link_date"""
