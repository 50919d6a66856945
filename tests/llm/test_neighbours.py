"""Test nearest-neighbour graph construction and search against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from linkscore.llm.graph_search import exact_search, search, search_to_recall
from linkscore.llm.neighbour_graph import build_neighbour_graph
from tests.llm.corpora import collect_multiset


def create_embeddings_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    return df.selectExpr(
        "*", "0 AS node", "0 AS vector", "0 AS block", "vec_id AS query_id"
    )


def test_nn_descent_and_search_meet_recall_targets(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(3_000, 12)) * rng.uniform(0.7, 1.3, (3_000, 1))).astype(
        np.float32
    )
    inner_products = vectors.astype(float) @ vectors.astype(float).T
    np.fill_diagonal(inner_products, -np.inf)
    true_neighbours = np.argsort(-inner_products)[:, :10]
    embeddings_df = create_embeddings_df(spark, list(enumerate(vectors.tolist())))

    graph = build_neighbour_graph(embeddings_df, degree=12, block_components=9_000)
    graph_hits = [
        np.isin(true_neighbours[node], neighbours)
        for node, neighbours in graph.links.collect()
    ]
    assert len(graph_hits) == 3_000 and np.mean(graph_hits) >= 0.9

    queries_df = embeddings_df.filter("vec_id % 20 = 0")
    results, recall = search_to_recall(graph, queries_df, k=10, beam=20)
    results = results.collect()
    assert len(results) == 1_500
    assert all(
        row.score == pytest.approx(inner_products[row.query_id, row.vec_id])
        for row in results
    )
    search_hits = [row.vec_id in true_neighbours[row.query_id] for row in results]
    assert np.mean(search_hits) == pytest.approx(recall)
    assert recall >= 0.93

    unseen_vectors = rng.normal(size=(50, 12))
    expected_ids = np.argsort(-unseen_vectors @ vectors.T)[:, :10]
    results = search(
        graph,
        create_embeddings_df(spark, list(enumerate(unseen_vectors.tolist(), 5_000))),
        10,
        60,
    )
    assert (
        sum(
            row.vec_id in expected_ids[row.query_id - 5_000]
            for row in results.collect()
        )
        >= 450
    )


def test_search_handles_duplicates_ties_and_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [(n, [1.0, 0.0]) for n in range(10, 2_000)] + list(
        enumerate(invalid_vectors, 3_000)
    )
    rows += [
        (1, [0.0, 2.0]),
        (1, [0.0, 2.0]),
        (2, [3.0]),
        (3, [-1.0, -1.0]),
        (None, [9.0, 9.0]),
    ]
    embeddings_df = create_embeddings_df(spark, rows)
    graph = build_neighbour_graph(embeddings_df)
    queries_df = embeddings_df.filter("vec_id IN (1, 11) OR vec_id > 2500")
    assert graph.size == 4
    expected = [(1, 1, 2, 0), (1, 2, 10, 0), (1, 3, 11, 0)]
    expected += [(11, 1, 2, 3), (11, 2, 10, 1), (11, 3, 12, 1)]
    assert (
        sorted(collect_multiset(search(graph, queries_df, k=3)).elements()) == expected
    )
    assert (
        sorted(collect_multiset(exact_search(graph, queries_df, k=3)).elements())
        == expected
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], []), ([(1, [2.0]), (2, [2.0])], [(1, 1, 2, 4), (2, 1, 1, 4)])],
)
def test_search_handles_fewer_than_k_candidates(spark, rows, expected):
    embeddings_df = create_embeddings_df(spark, rows)
    result_df, recall = search_to_recall(
        build_neighbour_graph(embeddings_df), embeddings_df
    )
    assert (sorted(collect_multiset(result_df)), recall) == (expected, 1)
