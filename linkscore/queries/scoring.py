"""Queries that score and rank vertex pairs in the large graph using neighbourhood metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkscore.functions.scores import JACCARD, PREFERENTIAL_ATTACHMENT
from linkscore.operators import lookups, scores
from linkscore.operators.candidates import sample_candidates
from linkscore.operators.edges import exclude_connected
from linkscore.operators.ranking import (
    rank_pairs,
    estimate_score_cutoffs,
    shuffle_pairs,
)
from linkscore.operators.shortlist import best_candidates, best_partners
from linkscore.operators.similarity import find_similar_pairs
from linkscore.queries.definitions import (
    GRAPH_CTE,
    POSITION_EXPR,
    SUGGESTIONS_CTE,
    VALID_SCORES_CTE,
    VERTICES_CTE,
)
from linkscore.queries.inputs import (
    load_author_graph,
    load_old_graph,
    resolve_output_folder,
    load_external_ranking,
    publish_ranking,
)
from linkscore.sources.rankings import read_written_ranking, write_ranking
from linkscore.sources.tables import read_table, read_tables


def common_neighbours_ranking(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank and write all unlinked pairs with a common neighbour, by common-neighbour count."""
    return publish_ranking(
        scores.common_neighbours(load_old_graph(spark, data_dir)), output
    )


COMMON_NEIGHBOURS_RANKING_SQL = f"""
WITH {GRAPH_CTE} SELECT src, dst, shared AS score, {POSITION_EXPR} FROM sharing"""


def jaccard_ranking(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank and write all unlinked pairs with a common neighbour, by Jaccard coefficient."""
    return publish_ranking(
        scores.jaccard_coefficient(load_old_graph(spark, data_dir)), output
    )


JACCARD_RANKING_SQL = (
    f"WITH {GRAPH_CTE} SELECT src, dst, jaccard AS score, {POSITION_EXPR} FROM sharing"
)


def preferential_attachment_top_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10,000 unlinked pairs by degree product, regardless of graph distance."""
    return best_candidates(
        load_author_graph(spark, data_dir), PREFERENTIAL_ATTACHMENT, 10_000
    )


PREFERENTIAL_ATTACHMENT_TOP_PAIRS_SQL = f"""
WITH {GRAPH_CTE}, {VERTICES_CTE}
SELECT *, {POSITION_EXPR} FROM (
    FROM (SELECT a.id AS src, b.id AS dst, a.degree * b.degree AS score
          FROM vertices a JOIN vertices b ON a.id < b.id)
    ANTI JOIN arcs USING (src, dst) ORDER BY score DESC, src, dst LIMIT 10000)"""


def top_jaccard_pairs_explained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 1,000 Jaccard predictions with author names and common-neighbour ids."""
    graph = load_old_graph(spark, data_dir)
    top_pairs = best_candidates(graph, JACCARD, 1_000, include_zeros=False)
    enriched = lookups.explain_pairs(
        graph, top_pairs, read_table(spark, data_dir, "authors")
    )
    return enriched.select(
        "position", "src", "dst", "src_name", "dst_name", "score", "shared_ids"
    )


TOP_JACCARD_PAIRS_EXPLAINED_SQL = f"""
WITH {GRAPH_CTE}, best AS (SELECT src, dst, jaccard AS score, {POSITION_EXPR} FROM sharing)
SELECT position, src, dst,
       (SELECT min(name) FROM authors WHERE id = src) AS src_name,
       (SELECT min(name) FROM authors WHERE id = dst) AS dst_name, score, shared_ids
FROM best JOIN (SELECT src, dst, list(via ORDER BY via) AS shared_ids FROM wedges GROUP BY ALL)
USING (src, dst) WHERE position <= 1000"""


def recommendations_per_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top ten new collaborators for each author by Jaccard coefficient."""
    return best_partners(load_old_graph(spark, data_dir))


RECOMMENDATIONS_PER_AUTHOR_SQL = (
    f"WITH {GRAPH_CTE}, {SUGGESTIONS_CTE} SELECT * FROM suggestions"
)


def adamic_adar_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score unlinked pairs by common neighbours, down-weighting high-degree neighbours."""
    return scores.adamic_adar(load_old_graph(spark, data_dir))


ADAMIC_ADAR_SCORES_SQL = f"""
WITH {GRAPH_CTE}
SELECT src, dst, sum(1 / ln(degree)) AS adamic_adar, sum(1 / degree) AS resource_allocation
FROM open_wedges JOIN degrees ON id = via GROUP BY ALL"""


def weighted_jaccard_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score unlinked pairs by Jaccard coefficient, weighting edges by collaboration count."""
    return scores.weighted_jaccard(load_old_graph(spark, data_dir))


WEIGHTED_JACCARD_SCORES_SQL = f"""
WITH {GRAPH_CTE},
weights AS (
    SELECT id, other, count(*) AS weight
    FROM (SELECT unnest([src, dst]) AS id, unnest([dst, src]) AS other FROM old_rows)
    WHERE id <> other GROUP BY ALL),
compared AS (
    SELECT src, dst, other, if(count(*) = 2, min(weight), 0) AS smaller, max(weight) AS larger
    FROM (SELECT src, dst, unnest([src, dst]) AS id FROM sharing) JOIN weights USING (id)
    GROUP BY ALL)
SELECT src, dst, sum(smaller) / sum(larger) AS score FROM compared GROUP BY ALL"""


def approx_similar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unlinked pairs with a Jaccard coefficient of at least 0.5 without scoring every pair."""
    return find_similar_pairs(load_old_graph(spark, data_dir), 0.5)


APPROX_SIMILAR_PAIRS_SQL = f"""
WITH {GRAPH_CTE} SELECT src, dst, jaccard AS score FROM sharing WHERE jaccard >= 0.5"""


def random_candidate_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample as many unlinked pairs as there are links, uniformly and reproducibly."""
    return sample_candidates(load_author_graph(spark, data_dir))


def unlinked_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out requested pairs that are already linked in the old snapshot."""
    return exclude_connected(
        *read_tables(spark, data_dir, "pair_requests", "edges_old")
    )


UNLINKED_REQUESTS_SQL = f"""
WITH {GRAPH_CTE}
SELECT request_id, src, dst FROM pair_requests ANTI JOIN arcs USING (src, dst)
WHERE src IS NOT NULL AND dst IS NOT NULL"""


def common_neighbours_for_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the common neighbours of each requested unlinked pair, including zero counts."""
    requests = read_table(spark, data_dir, "pair_requests")
    return lookups.common_neighbours_for_pairs(
        load_old_graph(spark, data_dir), requests
    )


_SHARED_BY_REQUEST = """(
    SELECT count(*) FROM wedges
    WHERE wedges.src = least(r.src, r.dst) AND wedges.dst = greatest(r.src, r.dst))"""
COMMON_NEIGHBOURS_FOR_REQUESTS_SQL = f"""
WITH {GRAPH_CTE}
SELECT request_id, src, dst, {_SHARED_BY_REQUEST} AS score
FROM pair_requests r ANTI JOIN arcs USING (src, dst) WHERE src <> dst"""


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all neighbourhood scores as feature columns for each requested pair."""
    requests = read_table(spark, data_dir, "pair_requests")
    return lookups.pair_features(load_old_graph(spark, data_dir), requests).drop(
        "src", "dst"
    )


REQUEST_FEATURES_SQL = f"""
WITH {GRAPH_CTE},
counted AS (
    SELECT request_id, arcs.src IS NOT NULL AS linked, coalesce(s.degree, 0) AS src_degree,
           coalesce(d.degree, 0) AS dst_degree, {_SHARED_BY_REQUEST} AS common_neighbours
    FROM pair_requests r LEFT JOIN arcs USING (src, dst)
    LEFT JOIN degrees s ON s.id = r.src LEFT JOIN degrees d ON d.id = r.dst
    WHERE r.src <> r.dst)
SELECT *, common_neighbours / greatest(src_degree + dst_degree - common_neighbours, 1) AS jaccard,
       src_degree * dst_degree AS preferential_attachment
FROM counted"""


def katz_request_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Katz scores for requested unlinked pairs from walks of length two and three."""
    requests = read_table(spark, data_dir, "pair_requests")
    return lookups.katz_scores(load_old_graph(spark, data_dir), requests).drop(
        "src", "dst"
    )


KATZ_REQUEST_SCORES_SQL = f"""
WITH {GRAPH_CTE}, one AS (FROM arcs WHERE src <> dst),
two AS (SELECT a.src, b.dst, count(*) AS n FROM one a JOIN one b ON a.dst = b.src GROUP BY ALL),
three AS (SELECT a.src, b.dst, sum(n) AS n FROM two a JOIN one b ON a.dst = b.src GROUP BY ALL)
SELECT request_id, coalesce(two.n, 0) AS walks_two, coalesce(three.n, 0)::BIGINT AS walks_three,
       (0.0025 * walks_two + 0.000125 * walks_three)::DOUBLE AS score
FROM pair_requests ANTI JOIN arcs USING (src, dst)
LEFT JOIN two USING (src, dst) LEFT JOIN three USING (src, dst) WHERE src <> dst"""


def global_pair_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a global rank to every valid scored pair."""
    return rank_pairs(load_external_ranking(spark, data_dir)).select(
        "position", "src", "dst", "score"
    )


GLOBAL_PAIR_RANK_SQL = (
    f"WITH {VALID_SCORES_CTE} SELECT {POSITION_EXPR}, src, dst, score FROM usable"
)


def shuffled_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the valid scored pairs in a reproducible random order, leaving scores unchanged."""
    shuffled = shuffle_pairs(load_external_ranking(spark, data_dir))
    return rank_pairs(shuffled).select("position", "src", "dst", "score")


def write_ranking_folder(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the valid scored pairs to a ranking folder and return the rows read back from it."""
    folder = resolve_output_folder(spark, output, "ranking")
    write_ranking(load_external_ranking(spark, data_dir), folder, "overwrite")
    ranking = read_written_ranking(spark, folder, keep_text=True)
    return ranking.selectExpr("ord AS position", "src", "dst", "score", "line")


def approx_score_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the score thresholds for the top 1, 2, 5, 10, 25 and 50 percent of a ranking."""
    return estimate_score_cutoffs(
        load_external_ranking(spark, data_dir), [1, 2, 5, 10, 25, 50]
    )
