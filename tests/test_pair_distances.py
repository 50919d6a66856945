"""Exact distances of given pairs: equal to a plain search, however the work is divided."""

from __future__ import annotations

import random

import pytest

from linkscore.operators import pair_distances
from linkscore.operators.graph import Graph
from linkscore.operators.pair_distances import with_distance
from linkscore.plans import workspace
from tests.brute_force import ReferenceGraph, generate_hub_heavy_edges
from tests.support import frame, collect_sorted_rows
from tests.traffic import generate_random_edges

PACKED_SEARCH_MODULE = "linkscore.operators.packed_search"


def assert_distances_match_reference(spark, edges, requests, **options):
    plain = ReferenceGraph(edges)
    chance = random.Random(requests)
    people = sorted(plain.neighbours)
    pairs = sorted(tuple(chance.sample(people, 2)) for _ in range(requests))
    found = with_distance(Graph(frame(spark, edges), **options), frame(spark, pairs))
    assert collect_sorted_rows(found) == [
        (src, dst, plain.hops_from(src).get(dst)) for src, dst in pairs
    ]


@pytest.fixture
def stored_counts(monkeypatch):
    """The rows of every intermediate table that is stored during the test."""
    counts, original = [], workspace._store_at

    def counting(*args):
        stored = original(*args)
        counts.append(stored.rows)
        return stored

    monkeypatch.setattr(workspace, "_store_at", counting)
    return counts


def test_far_pairs_store_a_row_per_hop_and_not_per_vertex(spark, stored_counts):
    assert_distances_match_reference(spark, generate_random_edges(2_000, 6_000), 600)
    assert sum(stored_counts) < 25_000


def test_only_hubs_that_flood_get_a_search_of_their_own(spark, monkeypatch):
    searched = []
    original = pair_distances.with_distance_bounds

    def recording(graph, pairs, hubs):
        searched.extend(collect_sorted_rows(hubs, "id"))
        return original(graph, pairs, hubs)

    monkeypatch.setattr(pair_distances, "with_distance_bounds", recording)
    edges = generate_random_edges(300, 1_500)
    star = [(-1, src) for src, _ in edges[:200]]
    assert_distances_match_reference(spark, edges + star, 1_000, hub_degree=6)
    assert searched == [(-1,)]


def test_pairs_may_set_out_in_waves(spark, as_on_a_cluster, monkeypatch):
    monkeypatch.setattr(f"{PACKED_SEARCH_MODULE}.LINKS_PER_WAVE", 1)
    monkeypatch.setattr(f"{PACKED_SEARCH_MODULE}.VISITS_PER_WAVE", 4)
    apart = [(-1, -2), (-3, -3)]
    assert_distances_match_reference(
        spark, generate_random_edges(100, 300) + apart, 300, hub_degree=6
    )


@pytest.mark.parametrize(
    "few_rows", [0, 10**6], ids=["one side at a time", "both sides"]
)
def test_searches_that_outgrow_a_row_are_still_exact(spark, monkeypatch, few_rows):
    monkeypatch.setattr(f"{PACKED_SEARCH_MODULE}.IDS_PER_ROW", 3)
    monkeypatch.setattr(pair_distances, "FEW_ROWS", few_rows)
    assert_distances_match_reference(
        spark, generate_hub_heavy_edges(seed=1), 1_000, hub_degree=6
    )


@pytest.mark.parametrize(
    ("edges", "expected"),
    [([], [(1, 1, 0), (1, 2, None)]), ([(1, 2)], [])],
    ids=["no edges", "no pairs"],
)
def test_empty_tables(spark, edges, expected):
    pairs = frame(spark, [row[:2] for row in expected])
    assert (
        collect_sorted_rows(with_distance(Graph(frame(spark, edges)), pairs))
        == expected
    )
