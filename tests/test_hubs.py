"""Hub optimizations return the same results as brute-force pair enumeration."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations

import pytest

from linkscore import (
    COMMON_NEIGHBOURS,
    JACCARD,
    PREFERENTIAL_ATTACHMENT,
    CoreRule,
    Graph,
    Holdout,
    best_candidates,
    best_partners,
    evaluate_scorers,
    jaccard_coefficient,
)
from linkscore.evaluation.scorers import DETERMINISTIC_SCORERS
from linkscore.operators.hop_counts import count_pairs_by_distance
from linkscore.operators.hubs import select_hubs
from linkscore.operators.incremental import CommonNeighbourStore
from linkscore.operators.overlap import Overlap
from linkscore.operators.pair_distances import with_distance
from linkscore.operators.shortlist import Shortlist
from linkscore.operators.similarity import (
    find_pairs_meeting_threshold,
    find_similar_pairs,
)
from linkscore.operators.structure import compute_triangle_closure
from tests.brute_force import (
    ReferenceGraph,
    compute_core_and_ground_truth,
    generate_hub_heavy_edges,
    true_positives,
)
from tests.support import PAIR_SCHEMA, frame, ids, collect_sorted_rows

EDGES = generate_hub_heavy_edges(seed=1)
ISOLATED_VERTICES = [-50, 500]
REFERENCE_GRAPH = ReferenceGraph(EDGES, ISOLATED_VERTICES)
VERTEX_SUBSET = [vertex for vertex in REFERENCE_GRAPH.neighbours if vertex % 4]
HUB_DEGREE = 6


@pytest.fixture(scope="module")
def graph(spark):
    graph = Graph(
        frame(spark, EDGES), ids(spark, ISOLATED_VERTICES), hub_degree=HUB_DEGREE
    )
    assert select_hubs(graph).count() >= 3
    return graph


def expected_histogram(vertices=None):
    return Counter(
        (
            common_count,
            *sorted(
                (len(REFERENCE_GRAPH.around(src)), len(REFERENCE_GRAPH.around(dst)))
            ),
        )
        for src, dst, common_count in REFERENCE_GRAPH.ranking(
            "common_neighbours", vertices
        )
        if common_count
    )


def test_tiling_generates_each_candidate_once(graph, as_on_a_cluster):
    scores_df = jaccard_coefficient(graph, include_zeros=True)
    assert collect_sorted_rows(scores_df, "src", "dst", "score") == sorted(
        REFERENCE_GRAPH.ranking("jaccard")
    )


@pytest.mark.parametrize(
    "formula", [COMMON_NEIGHBOURS, JACCARD, PREFERENTIAL_ATTACHMENT]
)
@pytest.mark.parametrize("limit", [5, 600, 3300])
def test_best_candidates_match_global_top_k(graph, formula, limit):
    top_rows = collect_sorted_rows(
        best_candidates(graph, formula, limit), "position", "src", "dst", "score"
    )
    assert [row[1:] for row in top_rows] == REFERENCE_GRAPH.ranking(formula.name)[
        :limit
    ]


@pytest.mark.parametrize("formula", [COMMON_NEIGHBOURS, JACCARD])
def test_best_partners_match_top_k_per_vertex(graph, as_on_a_cluster, formula):
    expected = []
    for vertex, neighbours in REFERENCE_GRAPH.neighbours.items():
        candidates = REFERENCE_GRAPH.neighbours.keys() - neighbours - {vertex}
        ranked = sorted(
            (-getattr(REFERENCE_GRAPH, formula.name)(vertex, partner), partner)
            for partner in candidates
        )
        top_k = enumerate(ranked[:3], start=1)
        expected += [
            (vertex, partner, -neg_score, rank)
            for rank, (neg_score, partner) in top_k
            if neg_score
        ]
    assert collect_sorted_rows(best_partners(graph, 3, formula)) == sorted(expected)


def test_histogram_counts_all_candidates_in_vertex_subset(
    spark, graph, as_on_a_cluster
):
    histogram = collect_sorted_rows(
        Overlap(graph, ids(spark, VERTEX_SUBSET)).histogram()
    )
    assert {row[:3]: row[3] for row in histogram} == expected_histogram(VERTEX_SUBSET)


def test_histogram_is_exact_with_many_overlapping_hubs(spark, monkeypatch):
    monkeypatch.setattr("linkscore.operators.hubs.KIND_PAIR_COST", 0)
    hub_heavy_graph = Graph(frame(spark, EDGES), hub_degree=1)
    assert select_hubs(hub_heavy_graph).count() > 64
    histogram = collect_sorted_rows(Overlap(hub_heavy_graph).histogram())
    assert {row[:3]: row[3] for row in histogram} == expected_histogram()


@pytest.mark.parametrize("hubs", [63, 500])
def test_materialized_rows_scale_with_edges_for_any_hub_count(spark, hubs):
    stars = Graph(
        spark.range(hubs * 600).selectExpr(f"-1 - id % {hubs} AS src", "id AS dst")
    )
    overlap = Overlap(stars)
    assert (overlap.listed.count(), overlap.circles.count()) == (0, hubs * 601)
    assert collect_sorted_rows(overlap.histogram()) == [
        (1, 1, 1, hubs * math.comb(600, 2))
    ]


def test_select_hubs_skips_hubs_that_fragment_equivalence_classes(spark):
    bipartite_df = spark.range(3_000).selectExpr(
        "id AS dst", "explode(sequence(-40L, -1L)) AS src"
    )
    overlapping_df = bipartite_df.filter("pmod(xxhash64(src, dst), 5) = 0")
    assert select_hubs(Graph(overlapping_df)) is None
    large_hub_df = spark.range(5_000).selectExpr("id AS dst", "-99L AS src")
    assert collect_sorted_rows(
        select_hubs(Graph(overlapping_df.union(large_hub_df)))
    ) == [(-99,)]


def test_large_clique_forms_one_equivalence_class(spark):
    overlap = Overlap(
        Graph(frame(spark, [*combinations(range(60), 2), (0, -1)]), hub_degree=20)
    )
    assert (overlap.hubs.count(), overlap.listed.count()) == (60, 0)
    assert collect_sorted_rows(overlap.histogram()) == [(1, 1, 59, 59)]


def test_pair_counts_by_distance_match_reference(spark, graph, as_on_a_cluster):
    expected_counts = Counter(
        REFERENCE_GRAPH.hops_from(a).get(b) for a, b in combinations(VERTEX_SUBSET, 2)
    )
    counts_df = count_pairs_by_distance(graph, ids(spark, VERTEX_SUBSET))
    assert collect_sorted_rows(counts_df) == [
        (hops, expected_counts[hops]) for hops in (1, 2, 3)
    ]


@pytest.mark.parametrize(
    "few_rows", [0, 10**6], ids=["one side at a time", "both sides"]
)
def test_pair_distances_use_shortest_of_hub_and_non_hub_paths(
    spark, graph, monkeypatch, few_rows
):
    monkeypatch.setattr("linkscore.operators.pair_distances.FEW_ROWS", few_rows)
    pairs = list(combinations(REFERENCE_GRAPH.neighbours, 2))
    expected = [(a, b, REFERENCE_GRAPH.hops_from(a).get(b)) for a, b in sorted(pairs)]
    assert collect_sorted_rows(with_distance(graph, frame(spark, pairs))) == expected


@pytest.mark.parametrize("threshold", [0.2, 1 / 3, 0.5, 1.0])
def test_prefix_filter_finds_all_similar_pairs(graph, as_on_a_cluster, threshold):
    expected = [
        row for row in REFERENCE_GRAPH.ranking("jaccard") if row[2] >= threshold
    ]
    assert collect_sorted_rows(find_similar_pairs(graph, threshold)) == sorted(expected)


@pytest.mark.parametrize("formula", [COMMON_NEIGHBOURS, JACCARD])
@pytest.mark.parametrize("among", [None, VERTEX_SUBSET], ids=["all", "some"])
def test_score_threshold_keeps_exactly_the_top_ranked_pairs(
    spark, graph, monkeypatch, formula, among
):
    monkeypatch.setattr("linkscore.operators.shortlist.LOOKUP_COST", 1e-9)
    monkeypatch.setattr(Overlap, "hubs", None)
    monkeypatch.delattr(Overlap, "listed")
    actual = collect_sorted_rows(
        Shortlist(graph, 20, among and ids(spark, among)).scored(formula)
    )
    assert len(actual) >= 20
    assert actual == sorted(REFERENCE_GRAPH.ranking(formula.name, among)[: len(actual)])


def test_prefix_filter_returns_none_when_over_budget(graph):
    assert find_pairs_meeting_threshold(graph, COMMON_NEIGHBOURS, 1, budget=10) is None


def test_best_candidates_skip_pair_enumeration_for_overlapping_hubs(spark, monkeypatch):
    monkeypatch.delattr(Overlap, "listed")
    # 40 hubs of about 2,000 neighbours each would generate 80 million pairs.
    # The first ten vertices form five pairs with identical neighbourhoods.
    vertices_df = spark.range(10_000).selectExpr(
        "id AS dst", "if(id < 10, id div 2, id) AS twin"
    )
    hub_edges_df = vertices_df.selectExpr("*", "explode(sequence(-40L, -1L)) AS src")
    non_hub_edges_df = vertices_df.filter("dst < 10").selectExpr(
        "*", "-100 - twin AS src"
    )
    edges_df = (
        hub_edges_df.filter("pmod(xxhash64(src, twin), 5) = 0")
        .union(non_hub_edges_df)
        .select("src", "dst")
    )
    top_df = best_candidates(Graph(edges_df), JACCARD, 5)
    assert collect_sorted_rows(top_df) == [
        (2 * n, 2 * n + 1, 1.0, n + 1) for n in range(5)
    ]


def test_incremental_scores_match_reference_as_hubs_grow(
    spark, as_on_a_cluster, tmp_path
):
    store = CommonNeighbourStore(spark, str(tmp_path), HUB_DEGREE)
    store.initialise(frame(spark, EDGES[::2]))
    store.add_edges(frame(spark, EDGES[1::2]), version=1)
    assert collect_sorted_rows(store.scores()) == sorted(
        r for r in REFERENCE_GRAPH.ranking("common_neighbours") if r[2]
    )


def test_per_graph_evaluation_matches_full_ranking(spark):
    experiments = {
        "busy": (EDGES, generate_hub_heavy_edges(seed=2)),
        "dense": (
            generate_hub_heavy_edges(seed=3, size=25),
            list(combinations(range(-10, 15), 2))[::2],
        ),
    }

    def build_keyed_edges(snapshot_index):
        rows = [
            (name, *edge)
            for name, snapshots in experiments.items()
            for edge in snapshots[snapshot_index]
        ]
        return frame(spark, rows, f"name string, {PAIR_SCHEMA}")

    vertices_df = frame(
        spark,
        [(n, v) for n in experiments for v in VERTEX_SUBSET],
        "name string, id bigint",
    )
    holdout = Holdout(
        vertices_df,
        build_keyed_edges(0),
        build_keyed_edges(1),
        CoreRule(1, 2),
        vertices_df.drop("id").distinct(),
    )
    expected = []
    for name, (old_edges, new_edges) in experiments.items():
        core, ground_truth = compute_core_and_ground_truth(
            VERTEX_SUBSET, old_edges, new_edges, 1, 2
        )
        for scorer in DETERMINISTIC_SCORERS:
            hits = true_positives(
                ReferenceGraph(old_edges).ranking(scorer, core), core, ground_truth
            )
            expected.append(
                (
                    name,
                    scorer,
                    len(core),
                    hits,
                    len(ground_truth),
                    hits / len(ground_truth),
                )
            )
    graphs = Graph(build_keyed_edges(0), keys=["name"], hub_degree=HUB_DEGREE)
    assert collect_sorted_rows(evaluate_scorers(graphs, holdout)) == sorted(expected)


class TestHubsWithABillionPairsEach:
    """Tests on two star graphs that would not finish if hub neighbour pairs were enumerated."""

    LEAVES = 46_341

    @pytest.fixture
    def stars(self, spark):
        return Graph(
            spark.range(2 * self.LEAVES).selectExpr("-1 - id % 2 AS src", "id AS dst")
        )

    def test_degree_product_does_not_overflow(self, stars):
        top_df = best_candidates(stars, PREFERENTIAL_ATTACHMENT, 1)
        assert collect_sorted_rows(top_df) == [(-2, -1, 2_147_488_281, 1)]

    def test_best_candidates(self, stars):
        assert collect_sorted_rows(best_candidates(stars, JACCARD, 2)) == [
            (0, 2, 1.0, 1),
            (0, 4, 1.0, 2),
        ]

    def test_best_partners(self, stars):
        partners_df = best_partners(stars, 2).filter("id IN (0, 90001)")
        assert collect_sorted_rows(partners_df, "id", "partner") == [
            (0, 2),
            (0, 4),
            (90001, 1),
            (90001, 3),
        ]

    def test_histogram_and_triangle_closure_counts(self, stars):
        pair_count = math.comb(self.LEAVES, 2)
        assert collect_sorted_rows(Overlap(stars).histogram()) == [
            (1, 1, 1, 2 * pair_count)
        ]
        assert collect_sorted_rows(
            compute_triangle_closure(stars).filter("id = -1")
        ) == [(-1, 0, pair_count, 0.0)]
