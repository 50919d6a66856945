"""Test graph traversals and sketches on adversarial graph topologies."""

from __future__ import annotations

from collections import Counter

import pytest

from linkscore import Graph, graph_distance, shortest_paths
from linkscore.operators import pagerank, pair_distances
from linkscore.operators.components import connected_components
from tests.brute_force import ReferenceGraph, generate_hub_heavy_edges
from tests.support import (
    assert_same_rows,
    frame,
    ids,
    collect_sorted_rows,
    read_table_rows,
)


@pytest.fixture(scope="module")
def true_hops(medium_data):
    """Map each vertex of the sample graph to its exact vertex counts by hop distance."""
    authors = [author for author, _ in read_table_rows(medium_data, "authors")]
    reference = ReferenceGraph(read_table_rows(medium_data, "edges_old"), authors)
    return {
        vertex: Counter(reference.hops_from(vertex).values())
        for vertex in reference.neighbours
    }


def count_within_hops(counts, max_hops):
    return sum(counts[distance] for distance in range(1, max_hops + 1))


def test_shortest_paths_with_landmarks_spanning_multiple_bitmask_words(spark):
    edges = generate_hub_heavy_edges(seed=4, size=140)
    reference = ReferenceGraph(edges)
    expected = [
        (vertex, landmark, hops)
        for landmark in reference.neighbours
        for vertex, hops in reference.hops_from(landmark).items()
    ]
    assert collect_sorted_rows(shortest_paths(Graph(frame(spark, edges)))) == sorted(
        expected
    )


def test_distance_scores_can_be_limited_to_target_ids(spark):
    graph = Graph(frame(spark, [(1, 2), (2, 3), (3, 4)]))
    assert collect_sorted_rows(graph_distance(graph, targets=ids(spark, [1, 3]))) == [
        (1, 3, -2)
    ]


def test_connected_components_converge_on_long_chains(spark):
    chains_df = spark.range(5_998).selectExpr("id AS src", "id + 2 AS dst")
    components_df = connected_components(Graph(chains_df))
    assert collect_sorted_rows(components_df) == [
        (vertex, vertex % 2, 3_000) for vertex in range(6_000)
    ]


def test_wide_searches_between_components_terminate_early(spark, monkeypatch):
    monkeypatch.setattr(pair_distances, "SUSPICIOUS_WIDTH", 0.05)
    cycle_edges = [
        (start + n, start + (n + 1) % 200) for start in (0, 1000) for n in range(200)
    ]
    pairs_df = frame(spark, [(0, 1000), (5, 0)])
    distances_df = pair_distances.with_distance(
        Graph(frame(spark, cycle_edges)), pairs_df
    )
    assert collect_sorted_rows(distances_df) == [(0, 1000, None), (5, 0, 5)]


def test_rooted_pagerank_with_roots_spanning_multiple_rows(spark, as_on_a_cluster):
    edges = [(src, dst) for src, dst in generate_hub_heavy_edges(seed=5) if src != dst]
    reference = ReferenceGraph(edges)
    roots = sorted(reference.neighbours)[-pagerank.ROOTS_PER_ROW - 3 :]
    expected = []
    for root in roots:
        probs = {root: 1.0}
        for _ in range(3):
            next_probs = Counter({root: 0.3})
            for vertex, prob in probs.items():
                neighbours = reference.around(vertex)
                next_probs.update(
                    dict.fromkeys(neighbours, 0.7 * prob / len(neighbours))
                )
            probs = next_probs
        closed_neighbourhood = reference.around(root) | {root}
        expected += [
            (root, vertex, probs[vertex], vertex not in closed_neighbourhood)
            for vertex in probs
        ]
    graph = Graph(frame(spark, edges), hub_degree=6)
    pagerank_df = pagerank.rooted_pagerank(
        graph, ids(spark, roots), restart=0.3, steps=3
    )
    assert_same_rows(collect_sorted_rows(pagerank_df), expected)
