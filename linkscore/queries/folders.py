"""Queries over the raw input folders, whose lines are stored in the three ``*_lines`` tables.

Each query reports rejected inputs, with the malformed line, in ``_rejected/`` under ``output``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkscore.jobs import many_graphs
from linkscore.jobs.scorers import Scorer
from linkscore.operators.candidates import all_pairs_with_link_flag
from linkscore.operators.ranking import rank_pairs
from linkscore.queries.inputs import resolve_output_folder
from linkscore.sources.datasets import (
    DATASET,
    NEW,
    OLD,
    RANKING,
    VERTICES,
    DatasetLines,
    Datasets,
)


def _build_parsed_lines_sql(*kinds: str) -> str:
    """Build CTEs for ``parsed`` lines of ``kinds``, ``accepted`` datasets and their ``good`` lines."""
    sql_by_kind = {
        VERTICES: "SELECT dataset, 'vertices', 'vertices', line_no, line FROM vertex_lines",
        OLD: """SELECT dataset, if(era IN ('old', 'new'), era, NULL), era, line_no, line
                FROM edge_lines""",
        RANKING: """SELECT dataset, if(regexp_matches(file_name, '^part-[0-9]'), 'ranking', NULL),
                           file_name, line_no, line FROM ranking_lines""",
    }
    return f"""
lines(dataset, kind, file, line_no, line) AS (
    FROM ({" UNION ALL ".join(sql for kind, sql in sql_by_kind.items() if kind in kinds)})),
parsed AS (
    SELECT *,
        if(kind = 'ranking', split(translate(line, '()', ''), ','),
           split(rtrim(line, chr(9)), chr(9))) AS fields,
        if(regexp_full_match(fields[1], '[+-]?[0-9]+'), try_cast(fields[1] AS BIGINT), NULL) AS src,
        if(regexp_full_match(fields[2], '[+-]?[0-9]+'), try_cast(fields[2] AS BIGINT), NULL) AS dst,
        CASE WHEN len(fields) < 2 OR (len(fields) > 2 AND kind <> 'ranking') THEN 'field_count'
             WHEN src IS NULL OR (dst IS NULL AND kind <> 'vertices') THEN 'bad_id' END AS reason
    FROM lines WHERE kind IN {list(kinds)}),
accepted AS (
    SELECT DISTINCT dataset FROM lines
    WHERE dataset NOT IN (SELECT dataset FROM parsed WHERE reason IS NOT NULL)),
good AS (FROM parsed SEMI JOIN accepted USING (dataset))"""


_GRAPHS = """
declared AS (SELECT DISTINCT dataset, src AS id FROM good WHERE kind = 'vertices'),
arcs AS (
    SELECT DISTINCT dataset, unnest([src, dst]) AS src, unnest([dst, src]) AS dst
    FROM good WHERE kind = 'old'),
vertices AS (
    SELECT dataset, id, count(dst) AS degree
    FROM declared FULL JOIN (SELECT dataset, src AS id, dst FROM arcs) USING (dataset, id)
    GROUP BY ALL),
pairs AS (
    SELECT a.dataset, a.id AS src, b.id AS dst, a.degree AS src_degree, b.degree AS dst_degree
    FROM vertices a JOIN vertices b ON a.dataset = b.dataset AND a.id < b.id),
candidates AS (
    SELECT dataset, src, dst, coalesce(paths, 0) AS shared, src_degree * dst_degree AS product,
           coalesce(paths / (src_degree + dst_degree - paths), 0) AS jaccard
    FROM pairs ANTI JOIN arcs USING (dataset, src, dst) LEFT JOIN (
        SELECT dataset, a.dst AS src, b.dst AS dst, count(*) AS paths
        FROM arcs a JOIN arcs b USING (dataset, src) GROUP BY ALL) USING (dataset, src, dst)),
hops(dataset, src, dst, distance) USING KEY (dataset, src, dst) AS (
    SELECT dataset, id, id, 0::BIGINT FROM vertices
    UNION ALL
    SELECT DISTINCT hops.dataset, hops.src, arcs.dst, distance + 1
    FROM hops JOIN arcs ON arcs.dataset = hops.dataset AND arcs.src = hops.dst
    WHERE NOT EXISTS (
        FROM recurring.hops seen
        WHERE seen.dataset = hops.dataset AND seen.src = hops.src AND seen.dst = arcs.dst))"""


def _build_ranking_sql(score_expr: str, from_clause: str) -> str:
    return f"""
WITH RECURSIVE {_build_parsed_lines_sql(VERTICES, OLD)}, {_GRAPHS}
SELECT dataset, src, dst, {score_expr} AS score,
       row_number() OVER (PARTITION BY dataset ORDER BY score DESC, src, dst) AS position
FROM {from_clause}"""


def _build_evaluation_sql(
    rankings_sql: str, order_by: str, scorer_names: list[str]
) -> str:
    """Build the ``evaluated`` metrics CTE for rankings (dataset, scorer, src, dst) in the given order."""
    return f"""
core AS (
    SELECT dataset, id
    FROM (SELECT dataset, kind, unnest(if(kind = 'vertices', [src], [src, dst])) AS id FROM good)
    GROUP BY ALL
    HAVING bool_or(kind = 'vertices')
       AND count_if(kind = 'old') >= 5 AND count_if(kind = 'new') >= 4),
core_pairs AS (SELECT dataset, a.id AS src, b.id AS dst FROM core a JOIN core b USING (dataset)),
truth AS (FROM core_pairs SEMI JOIN (FROM good WHERE kind = 'new') USING (dataset, src, dst)),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY dataset, scorer ORDER BY {order_by}) AS position
    FROM ({rankings_sql}) SEMI JOIN core_pairs USING (dataset, src, dst)),
hits AS (
    FROM ranked SEMI JOIN (
        SELECT dataset, unnest([src, dst]) AS src, unnest([dst, src]) AS dst FROM truth)
    USING (dataset, src, dst)),
totals AS (
    SELECT dataset, unnest({scorer_names}) AS scorer,
           (SELECT count(*) FROM core WHERE core.dataset = accepted.dataset) AS core_size,
           (SELECT count(*) FROM truth WHERE truth.dataset = accepted.dataset) AS total
    FROM accepted),
evaluated AS (
    SELECT dataset, scorer, core_size, count(*) FILTER (position <= total) AS true_positives,
           total, true_positives / nullif(total, 0) AS correctness
    FROM totals LEFT JOIN hits USING (dataset, scorer)
    GROUP BY dataset, scorer, core_size, total)"""


def _load_accepted_datasets(
    spark: SparkSession, data_dir: str, *kinds: str
) -> Datasets:
    return DatasetLines.from_tables(spark, data_dir, kinds).accept()


def _report_rejected_datasets(datasets: Datasets, output: str | None) -> Datasets:
    datasets.report_rejected(
        resolve_output_folder(datasets.rows.sparkSession, output, "rejections")
    )
    return datasets


def _run_ranking_job(
    spark: SparkSession, data_dir: str, output: str | None, scorer: str
) -> DataFrame:
    datasets = _load_accepted_datasets(spark, data_dir, VERTICES, OLD)
    folder = resolve_output_folder(spark, output, "rankings")
    return many_graphs.rank_and_number_datasets(datasets, folder, Scorer(scorer))


def common_neighbours_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank each dataset's unlinked pairs by common neighbours, and write the rankings."""
    return _run_ranking_job(spark, data_dir, output, "common_neighbours")


COMMON_NEIGHBOURS_JOB_SQL = _build_ranking_sql("shared", "candidates")


def common_neighbours_range_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank unlinked pairs of positive vertex ids by common neighbours, and write the rankings."""
    return _run_ranking_job(spark, data_dir, output, "common_neighbours_range")


COMMON_NEIGHBOURS_RANGE_JOB_SQL = _build_ranking_sql(
    "shared", "candidates WHERE src >= 1"
)


def jaccard_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank each dataset's unlinked pairs by Jaccard coefficient, and write the rankings."""
    return _run_ranking_job(spark, data_dir, output, "jaccard")


JACCARD_JOB_SQL = _build_ranking_sql("jaccard", "candidates")


def preferential_attachment_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank each dataset's unlinked pairs by degree product, and write the rankings."""
    return _run_ranking_job(spark, data_dir, output, "preferential_attachment")


PREFERENTIAL_ATTACHMENT_JOB_SQL = _build_ranking_sql("product", "candidates")


def graph_distance_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank and write reachable, unlinked pairs whose larger id is declared, nearest first."""
    return _run_ranking_job(spark, data_dir, output, "graph_distance")


GRAPH_DISTANCE_JOB_SQL = _build_ranking_sql(
    "-distance",
    "hops WHERE src < dst AND distance >= 2 AND (dataset, dst) IN (FROM declared)",
)


def distance_two_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each dataset's pairs that are exactly two hops apart, in a seeded random order."""
    return _run_ranking_job(spark, data_dir, output, "distance_two")


def distance_three_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each dataset's pairs that are exactly three hops apart, in a seeded random order."""
    return _run_ranking_job(spark, data_dir, output, "distance_three")


def random_baseline_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank each dataset's unlinked pairs by a seeded random score, and write the rankings."""
    return _run_ranking_job(spark, data_dir, output, "random")


# Reference rows for the two- and three-hop jobs. Their order is random, so SQL cannot verify positions.
PAIRS_BY_DISTANCE_SQL = _build_ranking_sql("-distance", "hops WHERE src < dst")


def evaluate_ranking_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Evaluate the top core pairs in each dataset's ranking folder against the new edges."""
    datasets = _load_accepted_datasets(spark, data_dir, VERTICES, OLD, NEW, RANKING)
    return many_graphs.evaluate_datasets(_report_rejected_datasets(datasets, output))


_GIVEN_RANKINGS = "SELECT *, 'given' AS scorer FROM good WHERE kind = 'ranking'"
EVALUATE_RANKING_JOB_SQL = f"""
WITH {_build_parsed_lines_sql(VERTICES, OLD, NEW, RANKING)},
{_build_evaluation_sql(_GIVEN_RANKINGS, "file, line_no", ["given"])}
SELECT * EXCLUDE scorer FROM evaluated"""


def score_then_evaluate_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each dataset's Jaccard ranking, then evaluate the written files."""
    datasets = _load_accepted_datasets(spark, data_dir, VERTICES, OLD, NEW)
    folder = resolve_output_folder(spark, output, "rankings")
    return many_graphs.rank_and_evaluate_datasets(datasets, folder)


_SCORERS = ["common_neighbours", "jaccard", "preferential_attachment", "graph_distance"]
_ALL_RANKINGS = f"""
    SELECT dataset, src, dst, unnest({_SCORERS[:3]}) AS scorer,
           unnest([shared, jaccard, product]) AS score FROM candidates
    UNION ALL
    SELECT dataset, src, dst, 'graph_distance', -distance FROM hops
    WHERE src < dst AND distance >= 2"""
_ALL_EVALUATED = f"""
WITH RECURSIVE {_build_parsed_lines_sql(VERTICES, OLD, NEW)}, {_GRAPHS},
{_build_evaluation_sql(_ALL_RANKINGS, "score DESC, src, dst", _SCORERS)}"""
SCORE_THEN_EVALUATE_JOB_SQL = f"""{_ALL_EVALUATED}
SELECT * EXCLUDE scorer FROM evaluated WHERE scorer = 'jaccard'"""


def scorer_leaderboard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare the precision of the four deterministic scorers on every dataset."""
    datasets = _load_accepted_datasets(spark, data_dir, VERTICES, OLD, NEW)
    return many_graphs.leaderboard(_report_rejected_datasets(datasets, output)).drop(
        "core_size"
    )


SCORER_LEADERBOARD_SQL = f"{_ALL_EVALUATED} SELECT * EXCLUDE core_size FROM evaluated"


def read_vertex_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse vertex files into ids and names, rejecting files with malformed lines."""
    return _report_rejected_datasets(
        _load_accepted_datasets(spark, data_dir, VERTICES), output
    ).vertices()


READ_VERTEX_FILES_SQL = f"""
WITH {_build_parsed_lines_sql(VERTICES)} SELECT dataset, line_no, src AS id, fields[2] AS name FROM good"""


def read_edge_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse edge files into unnormalized pairs, rejecting files with malformed lines."""
    lines = DatasetLines.from_tables(spark, data_dir, (OLD, NEW))
    return _report_rejected_datasets(
        lines.accept(unit=("dataset", "file")), output
    ).edges(OLD, NEW)


READ_EDGE_FILES_SQL = f"""
WITH {_build_parsed_lines_sql(OLD, NEW)}
SELECT dataset, kind AS era, line_no, src, dst FROM parsed
QUALIFY count(reason) OVER (PARTITION BY dataset, kind) = 0"""


def read_ranking_folders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse ranking folders into pairs, assigning positions by file name and line number."""
    datasets = _report_rejected_datasets(
        _load_accepted_datasets(spark, data_dir, RANKING), output
    )
    ranked_df = rank_pairs(datasets.ranking(), keys=DATASET)
    return ranked_df.select("dataset", "position", "src", "dst", "score")


READ_RANKING_FOLDERS_SQL = f"""
WITH {_build_parsed_lines_sql(RANKING)}
SELECT dataset, row_number() OVER (PARTITION BY dataset ORDER BY file, line_no) AS position,
       src, dst,
       if(regexp_full_match(fields[3], '[-+0-9.eE]+') AND isfinite(try_cast(fields[3] AS DOUBLE)),
          try_cast(fields[3] AS DOUBLE), NULL) AS score
FROM good"""


def malformed_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every line that would make a job reject its dataset, with the reason."""
    return DatasetLines.from_tables(spark, data_dir).malformed()


MALFORMED_LINE_REPORT_SQL = f"""
WITH {_build_parsed_lines_sql(VERTICES, OLD, NEW, RANKING)}
SELECT dataset, file, line_no, line, reason FROM parsed WHERE reason IS NOT NULL"""


def all_vertex_pairs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """List every vertex pair in each dataset with a ``linked`` flag, for external scorers."""
    datasets = _report_rejected_datasets(
        _load_accepted_datasets(spark, data_dir, VERTICES, OLD), output
    )
    return all_pairs_with_link_flag(many_graphs.old_graphs(datasets))


ALL_VERTEX_PAIRS_SQL = f"""
WITH RECURSIVE {_build_parsed_lines_sql(VERTICES, OLD)}, {_GRAPHS}
SELECT dataset, src, dst, arcs.src IS NOT NULL AS linked
FROM pairs LEFT JOIN arcs USING (dataset, src, dst)"""
