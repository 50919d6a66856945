"""Validate fitted models on held-out data or against a reference implementation."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from linkscore import Graph, jaccard_coefficient
from linkscore.learning.calibration import calibrate_scores, isotonic_fit
from linkscore.learning.communities import find_communities, split_graph
from linkscore.session import temporary_settings
from tests.brute_force import ReferenceGraph
from tests.support import (
    SCORED_PAIR_SCHEMA,
    frame,
    ids,
    collect_sorted_rows,
    read_table_rows,
)


def auc(positives, negatives):
    negatives = np.sort(negatives)
    num_below, num_at_or_below = (
        np.searchsorted(negatives, positives, side) for side in ("left", "right")
    )
    return (num_below + num_at_or_below).mean() / 2 / len(negatives)


def load_simple_graph(data_dir, table="edges_old"):
    return ReferenceGraph(
        [(src, dst) for src, dst in read_table_rows(data_dir, table) if src != dst]
    )


def embedding_auc(embeddings_df, reference):
    """Validate embedding shape and norm, then return the AUC of linked versus unlinked pairs."""
    vertices, vectors = zip(*collect_sorted_rows(embeddings_df))
    vectors = np.array(vectors)
    vertex_index = {vertex: n for n, vertex in enumerate(vertices)}
    assert list(vertices) == sorted(reference.neighbours)
    assert vectors.shape[1] == 32
    assert np.allclose(np.linalg.norm(vectors, axis=1), 1)
    edge_mask = np.zeros((len(vertices), len(vertices)), bool)
    for src, dst in reference.links():
        edge_mask[vertex_index[src], vertex_index[dst]] = True
    scores = vectors @ vectors.T
    return auc(scores[edge_mask], scores[np.triu(~edge_mask, 1)])


def fit_isotonic(counts):
    """Fit an isotonic regression to ``(positives, total)`` counts given in score order."""
    pools = []
    for positives, total in counts:
        pools.append(np.array([positives, total, 1]))
        while (
            len(pools) > 1 and pools[-2][0] * pools[-1][1] > pools[-1][0] * pools[-2][1]
        ):
            pools.append(pools.pop() + pools.pop())
    return [
        positives / total
        for positives, total, num_scores in pools
        for _ in range(num_scores)
    ]


def test_calibration_of_distinct_scores_across_many_partitions(spark, as_on_a_cluster):
    labels = (
        np.random.default_rng(1).random(20_000) < np.linspace(0, 1, 20_000) ** 2
    ).astype(int)
    rows = [(score, 1, label) for score, label in enumerate(labels.tolist())]
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "12"}):
        fitted_df = isotonic_fit(
            frame(spark, rows, "score double, pairs bigint, linked bigint")
        )
    expected = fit_isotonic((label, 1) for label in labels)
    assert [row[3] for row in collect_sorted_rows(fitted_df)] == pytest.approx(
        expected, abs=1e-12
    )


def test_calibration_is_empty_without_candidates(spark):
    edges_df = frame(spark, [(2, 1)])
    assert (
        collect_sorted_rows(
            calibrate_scores(
                frame(spark, [(1, 2, 0.5)], SCORED_PAIR_SCHEMA), edges_df, edges_df
            )
        )
        == []
    )


def test_communities_sharing_a_hub_stay_separate_and_can_be_scored(spark):
    clique_edges = [*combinations(range(5), 2), *combinations(range(10, 24), 2)][1:]
    edges = [
        *clique_edges,
        *((99, vertex) for edge in clique_edges for vertex in edge),
        (None, 1),
        (3, 3),
    ]
    graph = Graph(frame(spark, edges), ids(spark, [50]))
    communities_df = find_communities(graph)
    assert Counter(label for _, label, _ in collect_sorted_rows(communities_df)) == {
        0: 5,
        10: 15,
        50: 1,
    }
    scores_df = jaccard_coefficient(
        split_graph(graph, communities_df), include_zeros=True
    )
    assert collect_sorted_rows(scores_df, "community", "src", "dst", "score") == [
        (0, 0, 1, 1.0)
    ]


def test_each_star_forms_one_community_regardless_of_degree(spark):
    edges = [
        (-degree, 1_000 * degree + leaf)
        for degree in (500, 501)
        for leaf in range(degree)
    ]
    actual = collect_sorted_rows(find_communities(Graph(frame(spark, edges))))
    assert Counter(label for _, label, _ in actual) == {-500: 501, -501: 502}


def test_oversized_community_splits_into_connected_parts_too_large_to_merge(spark):
    edges = [pair for pair in combinations(range(30), 2) if sum(pair) % 3]
    actual = collect_sorted_rows(
        find_communities(Graph(frame(spark, edges)), max_size=7)
    )
    labels, sizes = ({row[0]: row[column] for row in actual} for column in (1, 2))
    intra_community_graph = ReferenceGraph(
        [(a, b) for a, b in edges if labels[a] == labels[b]], labels
    )
    assert all(
        len(intra_community_graph.hops_from(vertex)) == sizes[vertex] <= 7
        for vertex in range(30)
    )
    assert all(sizes[a] + sizes[b] > 7 for a, b in edges if labels[a] != labels[b])
