"""Expensive operators match their reference results within a shuffle size budget."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from linkscore.functions.pairs import PAIR_COLUMNS
from linkscore.learning.communities import find_communities
from linkscore.operators.graph import Graph
from linkscore.operators.hop_counts import count_pairs_by_distance
from linkscore.operators.incremental import CommonNeighbourStore
from linkscore.operators.overlap import Overlap
from linkscore.operators.pagerank import rooted_pagerank
from linkscore.operators.paths import shortest_paths
from linkscore.operators.scores import jaccard_coefficient
from linkscore.plans.ordering import add_sorted_positions, sort_globally
from linkscore.session import temporary_settings
from linkscore.sources.keyed_table import KeyedTable
from tests.brute_force import ReferenceGraph
from tests.support import PAIR_SCHEMA, assert_same_rows, frame, ids, collect_sorted_rows
from tests.traffic import (
    generate_random_edges,
    generate_team_edges,
    measure_shuffle_bytes,
)

COALESCE_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.enabled"
TEAM_EDGES = generate_team_edges(200)
RANDOM_EDGES = generate_random_edges(2_000, 15_000)


@pytest.fixture
def measured(spark):
    """Provide a function that runs an operator and returns its sorted rows and shuffle bytes.

    Automatic broadcast joins are disabled to reproduce the query plans of a large graph.
    """

    def run(edges, operator, partitions=12):
        settings = {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": str(partitions),
        }
        graph = Graph(frame(spark, edges))
        with temporary_settings(spark, settings):
            table, shuffle_bytes = measure_shuffle_bytes(
                spark, lambda: operator(graph).toArrow()
            )
        return sorted(zip(*table.to_pydict().values())), shuffle_bytes

    return run


def expected_scores(edges, scorer):
    reference = ReferenceGraph(edges)
    two_hop_pairs = {
        pair
        for neighbours in reference.neighbours.values()
        for pair in combinations(sorted(neighbours), 2)
    }
    return [
        (*pair, getattr(reference, scorer)(*pair))
        for pair in sorted(two_hop_pairs - set(reference.links()))
    ]


def test_label_propagation_does_not_recount_converged_votes(spark, measured):
    edges = [*TEAM_EDGES, *((-n, -n - 1) for n in range(1, 24))]
    actual, shuffle_bytes = measured(edges, find_communities, partitions=4)
    assert actual == collect_sorted_rows(find_communities(Graph(frame(spark, edges))))
    assert shuffle_bytes < 2_900_000


def test_per_group_row_numbering_avoids_extra_shuffle(spark):
    df = spark.range(0, 200_000, 1, 4).selectExpr(
        "id div 100 AS key", "xxhash64(id) AS value"
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "1",
        COALESCE_PARTITIONS_KEY: "false",
    }
    with temporary_settings(spark, settings):
        numbered_df = add_sorted_positions(
            sort_globally(df, ["value"], ["key"]), ["key"]
        )
        table, shuffle_bytes = measure_shuffle_bytes(spark, numbered_df.toArrow)
    assert Counter(table["position"].to_pylist()) == dict.fromkeys(range(1, 101), 2_000)
    assert shuffle_bytes < 1_000_000


def test_pagerank_aggregates_contributions_by_region(spark, measured):
    roots_df = ids(spark, sorted(ReferenceGraph(TEAM_EDGES).neighbours)[:16])
    actual, shuffle_bytes = measured(
        TEAM_EDGES, lambda graph: rooted_pagerank(graph, roots_df, steps=12)
    )
    expected_df = rooted_pagerank(Graph(frame(spark, TEAM_EDGES)), roots_df, steps=12)
    assert_same_rows(actual, collect_sorted_rows(expected_df))
    assert shuffle_bytes < 9_000_000


def test_distances_stay_packed_in_every_shuffle(measured):
    edges = generate_team_edges(50)
    paths, shuffle_bytes = measured(edges, shortest_paths, partitions=4)
    reference = ReferenceGraph(edges)
    expected = (
        (b, a, n)
        for a in reference.neighbours
        for b, n in reference.hops_from(a).items()
    )
    assert paths == sorted(expected)
    assert shuffle_bytes < 6_000_000


def test_incremental_update_shuffles_affected_scores_once_for_lookup(
    spark, measured, tmp_path
):
    store = CommonNeighbourStore(spark, str(tmp_path))
    store.initialise(frame(spark, RANDOM_EDGES[:100]))

    def apply_update(graph):
        store.add_edges(graph.edges, version=1)
        return store.changes(1).select(*PAIR_COLUMNS)

    _, shuffle_bytes = measured(RANDOM_EDGES, apply_update, partitions=4)
    assert collect_sorted_rows(store.scores()) == expected_scores(
        RANDOM_EDGES, "common_neighbours"
    )
    assert shuffle_bytes < 10_000_000


def test_pairs_far_from_hubs_are_counted_within_partitions(spark, measured):
    non_hub_edges = generate_random_edges(1_000, 6_000)
    edges = [*non_hub_edges, *((-1, -leaf) for leaf in range(2, 602))]
    vertices_df = ids(spark, ReferenceGraph(edges).neighbours)
    reference = ReferenceGraph(non_hub_edges)
    counts, shuffle_bytes = measured(
        edges, lambda g: count_pairs_by_distance(g, vertices_df), partitions=4
    )
    directed_counts = Counter(
        n
        for vertex in reference.neighbours
        for n in reference.hops_from(vertex).values()
    )
    assert counts == [
        (1, directed_counts[1] // 2 + 600),
        (2, directed_counts[2] // 2 + 300 * 599),
        (3, directed_counts[3] // 2),
    ]
    assert shuffle_bytes < 20_000_000


def test_paths_in_large_cliques_stay_within_shuffle_budget(measured, monkeypatch):
    monkeypatch.setattr("linkscore.plans.tiling.ROWS_PER_TASK", 400_000)
    authors = sorted(ReferenceGraph(RANDOM_EDGES).neighbours)[:1_000]
    edges = [
        pair for offset in range(10) for pair in combinations(authors[offset::10], 2)
    ][1:]
    actual, shuffle_bytes = measured(
        edges, lambda graph: Overlap(graph).listed, partitions=4
    )
    assert actual == [(authors[0], authors[10], 98, 98, 98)]
    assert shuffle_bytes < 5_000_000


def test_bucket_files_are_sorted_by_key(spark, tmp_path):
    pairs = list(dict.fromkeys(RANDOM_EDGES))
    table = KeyedTable(spark, str(tmp_path), PAIR_SCHEMA, PAIR_COLUMNS)
    table.commit(0, frame(spark, pairs))
    assert collect_sorted_rows(table.read()) == sorted(pairs)
    keys_per_file = [
        pq.read_table(path)["src"].to_pylist() for path in tmp_path.rglob("*.parquet")
    ]
    assert keys_per_file and all(keys == sorted(keys) for keys in keys_per_file)


def test_jaccard_avoids_joining_all_candidates(measured):
    scores, shuffle_bytes = measured(RANDOM_EDGES, jaccard_coefficient)
    assert scores == expected_scores(RANDOM_EDGES, "jaccard")
    assert shuffle_bytes < 5_500_000
