"""Queries that evaluate predictions on the large graph against the new snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkscore.evaluation import backtest, baselines, scorers, sensitivity
from linkscore.evaluation import holdout as experiment
from linkscore.queries.definitions import (
    COMPONENTS_CTE,
    CORE_CTE,
    CORE_CANDIDATES_CTE,
    EDGE_ENDS_CTE,
    GRAPH_CTE,
    LABELLED_SCORES_CTE,
    NEW_PAIRS_CTE,
    POSITION_EXPR,
    SUGGESTIONS_CTE,
    THREE_HOPS_CTE,
    VALID_SCORES_CTE,
    VERTICES_CTE,
)
from linkscore.queries.inputs import (
    load_author_graph,
    load_holdout,
    load_old_graph,
    load_external_ranking,
)
from linkscore.sources.tables import read_table, read_tables

_SNAPSHOTS = ("authors", "edges_old", "edges_new")

_OUTSIDE_RANKING = f"""{CORE_CTE}, {VALID_SCORES_CTE},
ranked AS (
    SELECT {POSITION_EXPR}, src, dst, score, hit FROM usable LEFT JOIN true_arcs USING (src, dst)
    WHERE src IN (SELECT id FROM core) AND dst IN (SELECT id FROM core)),
kept AS (FROM ranked WHERE position <= (SELECT total FROM totals))"""


def _build_scorer_metrics_sql(scorer: str) -> str:
    return f"""(
WITH {GRAPH_CTE}, {CORE_CTE}, {CORE_CANDIDATES_CTE},
ranked AS (SELECT hit, {POSITION_EXPR} FROM core_scores WHERE scorer = '{scorer}')
SELECT core_size, count(hit) AS true_positives, total, count(hit) / nullif(total, 0) AS correctness
FROM totals LEFT JOIN ranked ON position <= total GROUP BY core_size, total)"""


def core_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the core: declared authors who are active enough in both snapshots to be evaluated."""
    return experiment.core_vertices(*read_tables(spark, data_dir, *_SNAPSHOTS))


CORE_VERTICES_SQL = f"WITH {CORE_CTE} SELECT id, old_ends, new_ends FROM core"


def core_new_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ground truth: distinct new edges within the core, in their original direction."""
    holdout = load_holdout(spark, data_dir)
    return experiment.core_new_edges(holdout.new, holdout.core)


CORE_NEW_EDGES_SQL = f"WITH {CORE_CTE} SELECT src, dst FROM truth"


def stable_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prune the core until every vertex meets both thresholds using only edges within the core."""
    return sensitivity.stable_core(*read_tables(spark, data_dir, *_SNAPSHOTS))


STABLE_CORE_SQL = """
WITH RECURSIVE ends AS (
    SELECT unnest([src, dst]) AS id, unnest([dst, src]) AS other, is_old
    FROM (SELECT *, true AS is_old FROM edges_old UNION ALL SELECT *, false FROM edges_new)),
passes(id, old_ends, new_ends, size_before) AS (
    SELECT DISTINCT id, 0::BIGINT, 0::BIGINT, NULL::BIGINT FROM authors
    UNION
    SELECT id, count(*) FILTER (is_old), count(*) FILTER (NOT is_old),
           (SELECT count(*) FROM passes)
    FROM ends WHERE id IN (SELECT id FROM passes) AND other IN (SELECT id FROM passes)
    GROUP BY id HAVING count(*) FILTER (is_old) >= 5 AND count(*) FILTER (NOT is_old) >= 4)
SELECT id, old_ends, new_ends FROM passes
QUALIFY count(*) OVER (PARTITION BY size_before) = size_before"""


def top_core_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an external ranking's top k core pairs, where k is the ground-truth edge count."""
    top_df = load_holdout(spark, data_dir).top_predictions(
        load_external_ranking(spark, data_dir)
    )
    return top_df.select("position", "src", "dst", "score")


TOP_CORE_PREDICTIONS_SQL = (
    f"WITH {_OUTSIDE_RANKING} SELECT position, src, dst, score FROM kept"
)


def prediction_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each prediction of an external model that matches a ground-truth edge in the core."""
    return load_holdout(spark, data_dir).mark_hits(
        load_external_ranking(spark, data_dir)
    )


PREDICTION_HITS_SQL = f"""
WITH {CORE_CTE}, {VALID_SCORES_CTE}
SELECT src, dst, score, coalesce(hit, 0) AS hit FROM usable LEFT JOIN true_arcs USING (src, dst)"""


def evaluate_scored_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the precision of an external model."""
    return load_holdout(spark, data_dir).evaluate(
        load_external_ranking(spark, data_dir)
    )


EVALUATE_SCORED_PAIRS_SQL = f"""
WITH {_OUTSIDE_RANKING}
SELECT core_size, true_positives, total, true_positives / nullif(total, 0) AS correctness
FROM totals, (SELECT count(hit) AS true_positives FROM kept)"""


def evaluate_neighbour_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the precision of common neighbours and of the Jaccard coefficient."""
    scorer_names = ["common_neighbours", "jaccard"]
    return scorers.evaluate_scorers(
        load_old_graph(spark, data_dir), load_holdout(spark, data_dir), scorer_names
    )


EVALUATE_NEIGHBOUR_SCORERS_SQL = " UNION ALL ".join(
    f"SELECT '{scorer}' AS scorer, * FROM {_build_scorer_metrics_sql(scorer)}"
    for scorer in ("common_neighbours", "jaccard")
)


def evaluate_preferential_attachment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the precision of the degree product scorer over all unlinked core pairs."""
    graph = load_old_graph(spark, data_dir)
    holdout = load_holdout(spark, data_dir)
    return scorers.evaluate_scorers(graph, holdout, ["preferential_attachment"]).drop(
        "scorer"
    )


EVALUATE_PREFERENTIAL_ATTACHMENT_SQL = f"""
SELECT * FROM {_build_scorer_metrics_sql("preferential_attachment")}"""


def evaluate_distance_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expected precision of the randomly ordered two-hop and three-hop rankings."""
    return baselines.distance_baseline_precision(
        load_old_graph(spark, data_dir), load_holdout(spark, data_dir)
    )


EVALUATE_DISTANCE_SCORERS_SQL = f"""
WITH {GRAPH_CTE}, {THREE_HOPS_CTE}, {CORE_CTE},
near AS (
    FROM (SELECT src, dst, 2 AS distance FROM sharing UNION ALL SELECT *, 3 FROM three_hops)
    LEFT JOIN true_arcs USING (src, dst)
    WHERE src IN (SELECT id FROM core) AND dst IN (SELECT id FROM core))
SELECT distance, count(src) AS core_pairs, count(hit) AS true_pairs, total,
       if(total = 0, NULL, true_pairs / greatest(total, core_pairs)) AS expected_correctness
FROM (SELECT unnest([2, 3]) AS distance, total FROM totals) LEFT JOIN near USING (distance)
GROUP BY distance, total"""


def chance_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the random baseline precision and the maximum precision any scorer can achieve."""
    return baselines.random_baseline_precision(
        load_old_graph(spark, data_dir), load_holdout(spark, data_dir)
    )


CHANCE_PRECISION_SQL = f"""
WITH {GRAPH_CTE}, {CORE_CTE}, {CORE_CANDIDATES_CTE}
SELECT core_size, core_candidates, true_candidates, total,
    if(total = 0, NULL, true_candidates / greatest(total, core_candidates)) AS expected_correctness,
    true_candidates / nullif(total, 0) AS best_correctness
FROM totals,
    (SELECT count(*) AS core_candidates, count(hit) AS true_candidates FROM core_candidates)"""


def tie_aware_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how tie-breaking at the cutoff affects an external ranking's hit count."""
    ranking_df = load_external_ranking(spark, data_dir)
    return sensitivity.tie_aware_precision(load_holdout(spark, data_dir), ranking_df)


TIE_AWARE_PRECISION_SQL = f"""
WITH {_OUTSIDE_RANKING},
orders AS (
    SELECT *, avg(coalesce(hit, 0)) OVER (PARTITION BY score) AS chance,
           row_number() OVER (ORDER BY score DESC, hit NULLS FIRST) AS at_worst,
           row_number() OVER (ORDER BY score DESC, hit NULLS LAST) AS at_best
    FROM ranked)
SELECT total, cut_score, count(*) FILTER (score = cut_score) AS tied_rows,
       count(hit) FILTER (at_worst <= total) AS min_hits,
       count(hit) FILTER (at_best <= total) AS max_hits,
       coalesce(sum(chance) FILTER (position <= total), 0) AS expected_hits
FROM (FROM totals, (SELECT min(score) AS cut_score FROM kept)) LEFT JOIN orders ON true
GROUP BY ALL"""


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall at every score threshold of an external model."""
    tables = read_tables(spark, data_dir, "scored_pairs", "edges_old", "edges_new")
    return sensitivity.precision_recall_curve(*tables)


PRECISION_RECALL_CURVE_SQL = f"""
WITH {LABELLED_SCORES_CTE}
SELECT *, hits / predicted AS precision,
       hits / nullif((SELECT count(*) FROM new_links), 0) AS recall
FROM (
    SELECT score AS threshold, sum(pairs) OVER (ORDER BY score DESC)::BIGINT AS predicted,
           sum(linked) OVER (ORDER BY score DESC)::BIGINT AS hits
    FROM per_score)"""


def core_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate an external ranking for every combination of core thresholds from 1 to 6."""
    snapshots = read_tables(spark, data_dir, *_SNAPSHOTS)
    return sensitivity.core_threshold_sweep(
        *snapshots, load_external_ranking(spark, data_dir)
    )


CORE_THRESHOLD_SWEEP_SQL = f"""
WITH {EDGE_ENDS_CTE}, {VALID_SCORES_CTE},
rules AS (SELECT [a.range, b.range]::INT[] AS rule FROM range(1, 7) a, range(1, 7) b),
cores AS (
    SELECT rule, id FROM (FROM edge_ends SEMI JOIN authors USING (id))
    JOIN rules ON old_ends >= rule[1] AND new_ends >= rule[2]),
truths AS (
    SELECT DISTINCT a.rule, src, dst
    FROM edges_new JOIN cores a ON a.id = src JOIN cores b ON b.id = dst AND a.rule = b.rule),
ranked AS (
    SELECT a.rule, src, dst,
           row_number() OVER (PARTITION BY a.rule ORDER BY score DESC, src, dst) AS position
    FROM usable JOIN cores a ON a.id = src JOIN cores b ON b.id = dst AND a.rule = b.rule),
hits AS (
    FROM ranked SEMI JOIN (FROM truths UNION SELECT rule, dst, src FROM truths)
    USING (rule, src, dst)),
totals AS (
    SELECT rule, (SELECT count(*) FROM cores WHERE cores.rule = rules.rule) AS core_size,
           (SELECT count(*) FROM truths WHERE truths.rule = rules.rule) AS total
    FROM rules)
SELECT rule[1] AS kappa_old, rule[2] AS kappa_new, core_size,
       count(*) FILTER (position <= total) AS true_positives, total,
       true_positives / nullif(total, 0) AS correctness
FROM totals LEFT JOIN hits USING (rule) GROUP BY rule, core_size, total"""


def scorer_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare three scorers by ROC AUC over all unlinked core pairs."""
    return scorers.scorer_auc(
        load_old_graph(spark, data_dir), load_holdout(spark, data_dir)
    )


SCORER_AUC_SQL = f"""
WITH {GRAPH_CTE}, {CORE_CTE}, {CORE_CANDIDATES_CTE},
ranks AS (
    SELECT scorer, hit, rank() OVER (PARTITION BY scorer ORDER BY score)
           + (count(*) OVER (PARTITION BY scorer, score) - 1) / 2 AS mean_rank
    FROM core_scores)
SELECT scorer, count(hit) AS positives, count(mean_rank) - count(hit) AS negatives,
       (sum(mean_rank * hit) - positives * (positives + 1) / 2)
       / nullif(positives * negatives, 0) AS auc
FROM (SELECT unnest(['common_neighbours', 'jaccard', 'preferential_attachment']) AS scorer)
LEFT JOIN ranks USING (scorer) GROUP BY scorer"""


def scorer_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shared pairs and shared hits among the top 10,000 predictions of three scorers."""
    new_edges_df = read_table(spark, data_dir, "edges_new")
    return scorers.scorer_overlap(load_old_graph(spark, data_dir), new_edges_df, 10_000)


SCORER_OVERLAP_SQL = f"""
WITH {GRAPH_CTE}, {NEW_PAIRS_CTE},
names AS (SELECT unnest(['common_neighbours', 'jaccard', 'preferential_attachment']) AS scorer),
lists AS (
    FROM (
        SELECT 'common_neighbours' AS scorer, src, dst, shared AS score FROM sharing
        UNION ALL SELECT 'jaccard', src, dst, jaccard FROM sharing
        UNION ALL SELECT 'preferential_attachment', a.id, b.id, a.degree * b.degree
        FROM degrees a JOIN degrees b ON a.id < b.id)
    ANTI JOIN arcs USING (src, dst)
    QUALIFY row_number() OVER (PARTITION BY scorer ORDER BY score DESC, src, dst) <= 10000),
agreed AS (
    SELECT a.scorer AS scorer_a, b.scorer AS scorer_b, (src, dst) IN (FROM new_pairs) AS hit
    FROM lists a JOIN lists b USING (src, dst))
SELECT scorer_a, scorer_b, count(hit) AS shared, count(*) FILTER (hit) AS shared_hits
FROM names a(scorer_a) JOIN names b(scorer_b) ON scorer_a <= scorer_b
LEFT JOIN agreed USING (scorer_a, scorer_b) GROUP BY ALL"""


def recommendation_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of each author's top 10 recommendations became collaborators."""
    new_edges_df = read_table(spark, data_dir, "edges_new")
    return scorers.recommendation_quality(load_old_graph(spark, data_dir), new_edges_df)


RECOMMENDATION_QUALITY_SQL = f"""
WITH {GRAPH_CTE}, {NEW_PAIRS_CTE}, {SUGGESTIONS_CTE},
gained AS (
    SELECT unnest([src, dst]) AS id, unnest([dst, src]) AS partner
    FROM new_pairs ANTI JOIN arcs USING (src, dst))
SELECT id, count(*) AS new_partners,
       (SELECT count(*) FROM suggestions own WHERE own.id = gained.id) AS suggested,
       count(position) AS hits, min(position) AS first_hit
FROM gained LEFT JOIN suggestions USING (id, partner) GROUP BY id"""


def link_rate_by_common_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate of new collaborations by number of common neighbours."""
    new_edges_df = read_table(spark, data_dir, "edges_new")
    return scorers.link_rate_by_shared(load_author_graph(spark, data_dir), new_edges_df)


LINK_RATE_BY_COMMON_NEIGHBOURS_SQL = f"""
WITH {GRAPH_CTE}, {VERTICES_CTE}, {NEW_PAIRS_CTE}
SELECT coalesce(sharing.shared, 0) AS shared, count(*) AS candidates,
       count(new_pairs.src) AS linked, linked / candidates AS rate
FROM (SELECT a.id AS src, b.id AS dst FROM vertices a JOIN vertices b ON a.id < b.id)
ANTI JOIN arcs USING (src, dst)
LEFT JOIN sharing USING (src, dst) LEFT JOIN new_pairs USING (src, dst) GROUP BY 1"""


def new_links_by_old_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new links by distance in the old graph, showing which scorers could predict them."""
    new_edges_df = read_table(spark, data_dir, "edges_new")
    return baselines.new_links_by_distance(
        load_old_graph(spark, data_dir), new_edges_df
    )


NEW_LINKS_BY_OLD_DISTANCE_SQL = f"""
WITH RECURSIVE {GRAPH_CTE}, {THREE_HOPS_CTE}, {COMPONENTS_CTE}, {NEW_PAIRS_CTE}
SELECT CASE WHEN (src, dst) IN (FROM arcs) THEN 'repeat'
            WHEN (src, dst) IN (SELECT src, dst FROM sharing) THEN 'two'
            WHEN (src, dst) IN (FROM three_hops) THEN 'three'
            WHEN a.component = b.component THEN 'farther' ELSE 'unreachable' END AS reach,
       count(*) AS pairs, count(*) / sum(count(*)) OVER () AS share
FROM new_pairs LEFT JOIN components a ON a.id = src LEFT JOIN components b ON b.id = dst
GROUP BY 1"""


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the Jaccard scorer for each year, computing scores from all earlier papers."""
    return backtest.rolling_backtest(read_table(spark, data_dir, "papers")).drop(
        "scorer"
    )


ROLLING_BACKTEST_SQL = """
WITH dated AS (
    SELECT DISTINCT paper_id, author_ids, year(make_timestamp(epoch_us(published_at)))::INT AS year
    FROM papers WHERE published_at IS NOT NULL),
signed AS (SELECT DISTINCT paper_id, year, unnest(author_ids) AS id FROM dated),
years AS (SELECT DISTINCT year AS test_year FROM dated WHERE year > (SELECT min(year) FROM dated)),
ends AS (
    SELECT test_year, a.id AS src, b.id AS dst, a.year < test_year AS is_old
    FROM signed a JOIN signed b ON a.paper_id = b.paper_id AND a.id <> b.id
    JOIN years ON a.year <= test_year),
core AS (
    SELECT test_year, src AS id, list(DISTINCT dst) FILTER (is_old) AS old_partners,
           list(DISTINCT dst) FILTER (NOT is_old) AS new_partners
    FROM ends GROUP BY ALL HAVING count_if(is_old) >= 5 AND count_if(NOT is_old) >= 4),
pairs AS (
    SELECT a.test_year, a.id AS src, b.id AS dst,
           b.id IN a.old_partners AS linked, b.id IN a.new_partners AS hit,
           len(list_intersect(a.old_partners, b.old_partners))
           / list_unique(a.old_partners || b.old_partners) AS score
    FROM core a JOIN core b ON a.test_year = b.test_year AND a.id < b.id),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY test_year, linked ORDER BY score DESC, src, dst)
              <= count_if(hit) OVER (PARTITION BY test_year) AND NOT linked AS kept
    FROM pairs)
SELECT test_year, (SELECT count(*) FROM core WHERE core.test_year = years.test_year) AS core_size,
       count(*) FILTER (hit AND kept) AS true_positives, count(*) FILTER (hit) AS total,
       true_positives / nullif(total, 0) AS correctness
FROM years LEFT JOIN ranked USING (test_year) GROUP BY test_year"""
