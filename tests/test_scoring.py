"""Test the scorers and evaluator on graphs small enough to verify by hand."""

from __future__ import annotations

import pytest

import linkscore
from linkscore import CoreRule, Graph, Holdout
from linkscore.operators import edges
from linkscore.operators.candidates import all_pairs
from linkscore.operators.lookups import common_neighbours_for_pairs
from tests.support import SCORED_PAIR_SCHEMA, frame, ids, collect_sorted_rows

OLD_EDGES = [(1, 2), (1, 3), (2, 3), (2, 4), (3, 4), (4, 5), (5, 6), (7, 8)]
NEW_EDGES = [(1, 4), (5, 2), (3, 6), (1, 2), (7, 9)]
MIN_ACTIVITY_RULE = CoreRule(1, 1)


@pytest.fixture(scope="module")
def tiny(spark):
    return Graph(frame(spark, OLD_EDGES), ids(spark, range(1, 11)))


@pytest.fixture(scope="module")
def holdout(spark, tiny):
    return Holdout(
        tiny.declared, tiny.edges, frame(spark, NEW_EDGES), MIN_ACTIVITY_RULE
    )


def test_ties_are_ranked_by_id(tiny):
    ranked_df = linkscore.rank_pairs(linkscore.common_neighbours(tiny))
    assert collect_sorted_rows(ranked_df) == [
        (1, 4, 2, 1),
        (2, 5, 1, 2),
        (3, 5, 1, 3),
        (4, 6, 1, 4),
    ]


def test_jaccard_includes_zero_scores_only_when_requested(tiny):
    positive_scores = [(1, 4, 2 / 3), (2, 5, 1 / 4), (3, 5, 1 / 4), (4, 6, 1 / 3)]
    assert collect_sorted_rows(linkscore.jaccard_coefficient(tiny)) == positive_scores
    all_scores = collect_sorted_rows(
        linkscore.jaccard_coefficient(tiny, include_zeros=True)
    )
    assert len(all_scores) == 37
    assert all_scores[-1] == (9, 10, 0.0)


def test_common_neighbours_lookup_matches_full_scoring(tiny):
    lookup_scores_df = common_neighbours_for_pairs(tiny, all_pairs(tiny))
    assert collect_sorted_rows(lookup_scores_df) == collect_sorted_rows(
        linkscore.common_neighbours(tiny, include_zeros=True)
    )


def test_all_pairs_from_first_id_handles_sparse_ids(spark):
    graph = Graph(frame(spark, []), ids(spark, [0, 1, 3, 10**15]))
    assert collect_sorted_rows(all_pairs(graph, first_id=1)) == [
        (1, 3),
        (1, 10**15),
        (3, 10**15),
    ]


def test_only_undeclared_vertices_get_the_default_name(spark):
    authors_df = frame(spark, [(1, "b"), (1, "a"), (2, None)], "id bigint, name string")
    vertices_df = edges.build_vertex_table(
        authors_df, frame(spark, [(1, 2), (2, 3), (4, None)]), "unknown"
    )
    assert collect_sorted_rows(vertices_df) == [
        (1, "a", True),
        (2, None, True),
        (3, "unknown", False),
    ]


def test_degree_counts_neighbours_and_activity_counts_endpoints(spark):
    edges_df = frame(spark, [(1, 2), (1, 2), (2, 1), (1, 1)])
    assert collect_sorted_rows(edges.degrees(edges_df, ids(spark, [3]))) == [
        (1, 2),
        (2, 1),
        (3, 0),
    ]
    assert collect_sorted_rows(
        edges.count_edge_endpoints(edges_df, frame(spark, []))
    ) == [(1, 5, 0), (2, 3, 0)]


def test_scorer_precision(tiny, holdout):
    ranking_df = linkscore.preferential_attachment(tiny)
    assert sum(score for _, _, score in collect_sorted_rows(ranking_df)) == 61
    assert collect_sorted_rows(holdout.evaluate(ranking_df)) == [(7, 2, 4, 0.5)]


def test_evaluation_filters_to_core_before_top_k_and_counts_duplicates(spark, holdout):
    non_core_pairs = [(8, 9, 5.0), (8, 10, 4.0), (9, 10, 3.0), (7, 9, 2.0)]
    ranking_df = frame(
        spark,
        [*non_core_pairs, (1, 4, 1.0), (4, 1, 1.0), (1, 4, 1.0)],
        SCORED_PAIR_SCHEMA,
    )
    assert collect_sorted_rows(holdout.evaluate(ranking_df)) == [(7, 3, 4, 0.75)]


def test_ground_truth_counts_both_directions_and_self_loops(spark):
    new_edges_df = frame(spark, [(1, 2), (1, 2), (2, 1), (1, 1)])
    bidirectional_holdout = Holdout(
        ids(spark, [1, 2]), frame(spark, [(1, 2)]), new_edges_df, MIN_ACTIVITY_RULE
    )
    assert collect_sorted_rows(
        bidirectional_holdout.evaluate(frame(spark, [(1, 2, 1.0)], SCORED_PAIR_SCHEMA))
    ) == [(2, 1, 3, 1 / 3)]


def test_precision_is_null_for_empty_core(spark, tiny):
    strict_holdout = Holdout(tiny.declared, tiny.edges, frame(spark, NEW_EDGES))
    assert collect_sorted_rows(
        strict_holdout.evaluate(linkscore.common_neighbours(tiny))
    ) == [(0, 0, 0, None)]


def test_core_rule_rejects_threshold_below_one():
    with pytest.raises(ValueError, match="both snapshots"):
        CoreRule(0, 4)
