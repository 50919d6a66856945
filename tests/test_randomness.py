"""Random and approximate results are valid, unbiased and reproducible for a given seed."""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import combinations
from statistics import correlation, median

import pytest
from pyspark.sql.functions import rand

from linkscore import Graph, random_scores, rank_pairs, shuffle_pairs
from linkscore.operators.candidates import sample_candidates
from linkscore.operators.ranking import estimate_score_cutoffs
from linkscore.queries import folders, inputs, scoring
from tests.brute_force import ReferenceGraph, generate_hub_heavy_edges
from tests.support import (
    SCORED_PAIR_SCHEMA,
    frame,
    ids,
    collect_sorted_rows,
    run_sql,
    read_table_rows,
)


def assert_uncorrelated(xs, ys):
    assert abs(correlation(xs, ys)) < 4 / math.sqrt(len(xs))


def assert_plausible_count(count, expected):
    assert abs(count - expected) <= 5 + 5 * math.sqrt(expected)


def collect_sql_rows(sql, data_dir, *columns):
    return sorted(zip(*run_sql(sql, data_dir).select(columns).to_pydict().values()))


def collect_rankings_by_dataset(df):
    """Return ranked ``(src, dst, score)`` rows per dataset, asserting consecutive positions."""
    rankings = defaultdict(list)
    for dataset, position, *row in collect_sorted_rows(
        df, "dataset", "position", "src", "dst", "score"
    ):
        rankings[dataset].append(tuple(row))
        assert position == len(rankings[dataset])
    return rankings


@pytest.mark.parametrize(
    ("job", "hops"), [(folders.distance_two_job, 2), (folders.distance_three_job, 3)]
)
@pytest.mark.parametrize("data", ["small_data", "odd_data"])
def test_distance_jobs_return_pairs_at_exact_distance_in_random_order(
    spark, request, data, job, hops
):
    data_dir = request.getfixturevalue(data)
    rankings = collect_rankings_by_dataset(job(spark, data_dir))
    reachable_pairs = collect_sql_rows(
        folders.PAIRS_BY_DISTANCE_SQL, data_dir, "dataset", "src", "dst", "score"
    )
    actual = sorted(
        (dataset, *row) for dataset, rows in rankings.items() for row in rows
    )
    assert actual == [row for row in reachable_pairs if row[3] == -hops]
    longest_ranking = max(rankings.values(), key=len)
    assert_uncorrelated(
        range(len(longest_ranking)),
        [longest_ranking.index(row) for row in sorted(longest_ranking)],
    )


@pytest.mark.parametrize("data", ["small_data", "odd_data"])
def test_random_baseline_scores_every_candidate_uniformly(spark, request, data):
    data_dir = request.getfixturevalue(data)
    rankings = collect_rankings_by_dataset(folders.random_baseline_job(spark, data_dir))
    for rows in rankings.values():
        assert rows == sorted(rows, key=lambda row: (-row[2], row))
    actual = sorted(
        (dataset, *row) for dataset, rows in rankings.items() for row in rows
    )
    candidates = collect_sql_rows(
        folders.JACCARD_JOB_SQL, data_dir, "dataset", "src", "dst"
    )
    assert [row[:3] for row in actual] == candidates
    buckets = [(row[3] + 2**31) // 2**30 for row in actual]
    assert set(buckets) == {0, 1, 2, 3}
    for bucket in range(4):
        assert_plausible_count(buckets.count(bucket), len(buckets) / 4)
    assert_uncorrelated(range(len(actual)), [row[3] for row in actual])


@pytest.mark.parametrize("draw", [random_scores, sample_candidates])
def test_random_output_depends_on_seed_not_input_layout(spark, draw):
    edges = generate_hub_heavy_edges(seed=6, size=30)
    graph = Graph(frame(spark, edges))
    equivalent_graph = Graph(
        frame(spark, [edge[::-1] for edge in edges[::-1]] * 2).repartition(7)
    )
    baseline = collect_sorted_rows(draw(graph))
    assert collect_sorted_rows(draw(equivalent_graph)) == baseline
    assert collect_sorted_rows(draw(graph, seed=7)) != baseline


@pytest.mark.parametrize("data", ["small_data", "odd_data"])
def test_shuffled_ranking_preserves_rows_and_randomizes_order(spark, request, data):
    data_dir = request.getfixturevalue(data)
    shuffled = collect_sorted_rows(scoring.shuffled_ranking(spark, data_dir))
    pairs = [row[1:] for row in shuffled]
    assert [row[0] for row in shuffled] == list(range(1, len(shuffled) + 1))
    assert sorted(pairs) == collect_sql_rows(
        scoring.GLOBAL_PAIR_RANK_SQL, data_dir, "src", "dst", "score"
    )
    assert_uncorrelated(range(len(pairs)), [score for _, _, score in pairs])

    reordered_df = (
        inputs.load_external_ranking(spark, data_dir).orderBy(rand(1)).repartition(5)
    )
    for seed in (42, 43):
        reshuffled_df = rank_pairs(shuffle_pairs(reordered_df, seed))
        assert (
            collect_sorted_rows(reshuffled_df, "position", "src", "dst", "score")
            == shuffled
        ) == (seed == 42)


@pytest.mark.parametrize("data", ["small_data", "odd_data"])
def test_sampled_candidates_are_uniform(spark, request, data):
    data_dir = request.getfixturevalue(data)
    authors = [author for author, _ in read_table_rows(data_dir, "authors")]
    reference = ReferenceGraph(read_table_rows(data_dir, "edges_old"), authors)
    sample = collect_sorted_rows(scoring.random_candidate_sample(spark, data_dir))
    candidates = reference.candidates()
    assert len(sample) == len(set(sample) & set(candidates)) == len(reference.links())
    median_id = median(reference.neighbours)
    predicates = [
        lambda a, b: b < median_id,
        lambda a, b: a > median_id,
        lambda a, b: reference.preferential_attachment(a, b) == 0,
        lambda a, b: reference.common_neighbours(a, b) > 0,
    ]
    for predicate in predicates:
        fraction = sum(predicate(*pair) for pair in candidates) / len(candidates)
        assert_plausible_count(
            sum(predicate(*pair) for pair in sample), fraction * len(sample)
        )


def test_sampling_dense_graph_returns_all_candidates(spark):
    dense_graph = Graph(
        frame(spark, list(combinations(range(6), 2))[1:]), ids(spark, [9])
    )
    assert collect_sorted_rows(sample_candidates(dense_graph)) == [
        (0, 1),
        *((n, 9) for n in range(6)),
    ]


@pytest.mark.parametrize("data", ["medium_data", "odd_data"])
def test_cutoffs_retain_requested_percentage(spark, request, data):
    data_dir = request.getfixturevalue(data)
    scores = [
        score
        for (score,) in collect_sql_rows(
            scoring.GLOBAL_PAIR_RANK_SQL, data_dir, "score"
        )
    ]
    cutoffs = collect_sorted_rows(scoring.approx_score_cutoffs(spark, data_dir))
    assert [percent for percent, _ in cutoffs] == [1, 2, 5, 10, 25, 50]
    for percent, cutoff in cutoffs:
        assert cutoff in scores
        assert 100 * sum(score > cutoff for score in scores) <= (percent + 0.1) * len(
            scores
        )
        assert 100 * sum(score >= cutoff for score in scores) >= (percent - 0.1) * len(
            scores
        )


def test_empty_ranking_has_no_cutoffs(spark):
    assert (
        collect_sorted_rows(
            estimate_score_cutoffs(frame(spark, [], SCORED_PAIR_SCHEMA), [1, 50])
        )
        == []
    )
