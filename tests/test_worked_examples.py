"""Tests for the complex queries, using small tables with hand-computed expected results."""

from __future__ import annotations

import math
from datetime import datetime
from itertools import product

import pytest

from linkscore.queries import evaluation, scoring
from linkscore.sources.tables import table_path
from tests.odd_tables import write_table
from tests.support import assert_same_rows, collect_sorted_rows

# A 4-cycle 1-2-3-4 with chord 2-4 and pendant edge 3-5. The degrees are 2, 3, 3, 3 and 1.
KITE_EDGES = [(1, 2), (2, 3), (3, 4), (4, 1), (2, 4), (3, 5)]
AUTHORS = [(author_id, "name") for author_id in range(1, 6)]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, **tables):
        for name, rows in tables.items():
            write_table(table_path(tmp_path, name), name, rows)
        return collect_sorted_rows(query(spark, str(tmp_path)))

    return run_query


def test_adamic_adar_scores(run):
    # Pair 1-3 has common neighbours 2 and 4. Pairs 2-5 and 4-5 have common neighbour 3, whose
    # self-loop raises its degree to 4.
    assert_same_rows(
        run(scoring.adamic_adar_scores, edges_old=[*KITE_EDGES, (2, 1), (3, 3)]),
        [
            (1, 3, 2 / math.log(3), 2 / 3),
            *((src, 5, 1 / math.log(4), 1 / 4) for src in (2, 4)),
        ],
    )


def test_weighted_jaccard_scores(run):
    # Edge 1-2 occurs three times, so the neighbour weights are {2: 3, 4: 1} for vertex 1 and
    # {2: 1, 4: 1, 5: 1} for vertex 3.
    assert_same_rows(
        run(
            scoring.weighted_jaccard_scores,
            edges_old=[*KITE_EDGES, (2, 1), (1, 2), (3, 3)],
        ),
        [(1, 3, 2 / 5), (2, 5, 1 / 5), (4, 5, 1 / 3)],
    )


def test_katz_request_scores(run):
    # Paths from 1 to 3 go via 2 or 4 (length 2), or via both in either order (length 3).
    # Paths from 1 to 5 go via 2 or 4 and then 3 (length 3).
    requests = [(1, 1, 3), (2, 5, 1), (3, 1, 2), (4, 1, 99), (5, 1, 1)]
    assert_same_rows(
        run(
            scoring.katz_request_scores,
            edges_old=[*KITE_EDGES, (2, 2)],
            pair_requests=requests,
        ),
        [(1, 2, 2, 0.00525), (2, 0, 2, 0.00025), (4, 0, 0, 0.0)],
    )


def test_scorer_auc(run):
    # Scores are (common neighbours, Jaccard, preferential attachment).
    # Positives: 1-3 scores (2, 2/3, 6); 2-5 scores (1, 1/3, 3).
    # Negatives: 4-5 ties with 2-5; 1-5 scores (0, 0, 2).
    # The positive ranks higher in three of the four comparisons and ties in the other.
    new_edges = [(3, 1), (2, 5), (4, 4)] * 4
    assert run(
        evaluation.scorer_auc,
        authors=AUTHORS,
        edges_old=KITE_EDGES * 5,
        edges_new=new_edges,
    ) == [
        (scorer, 2, 2, 3.5 / 4)
        for scorer in ("common_neighbours", "jaccard", "preferential_attachment")
    ]


def test_tie_aware_precision(run):
    # The top three rows are one hit above the cutoff score and two of the four rows tied at it.
    # One of those four is a hit.
    tied_pairs = [(src, dst, 0.5) for src, dst in [(5, 2), (1, 5), (4, 5), (1, 2)]]
    assert run(
        evaluation.tie_aware_precision,
        authors=AUTHORS,
        edges_old=KITE_EDGES * 5,
        edges_new=[(3, 1), (2, 5), (4, 4)] * 4,
        scored_pairs=[(1, 3, 0.9), (1, 99, 0.8), *tied_pairs, (4, 4, 0.1)],
    ) == [(3, 0.5, 4, 1, 2, 1.5)]


def test_core_threshold_sweep(run):
    # Endpoint counts per vertex are 2, 3, 3, 3, 1 (old edges) and 2, 1, 2, 0, 1 (new edges).
    # The top-ranked pair is a miss involving vertex 5.
    tables = {
        "edges_new": [(1, 3), (1, 3), (2, 5)],
        "edges_old": KITE_EDGES,
        "authors": AUTHORS,
    }
    ranking = [(1, 5, 0.9), (3, 1, 0.8), (2, 5, 0.7)]
    expected = {
        (1, 1): (4, 1, 2, 0.5),
        (2, 1): (3, 1, 1, 1.0),
        (1, 2): (2, 1, 1, 1.0),
        (2, 2): (2, 1, 1, 1.0),
        (3, 1): (2, 0, 0, None),
        (3, 2): (1, 0, 0, None),
    }
    assert run(evaluation.core_threshold_sweep, scored_pairs=ranking, **tables) == [
        (*kappas, *expected.get(kappas, (0, 0, 0, None)))
        for kappas in product(range(1, 7), repeat=2)
    ]


def test_stable_core(run):
    # Vertex 5 has too few endpoint occurrences in the old edges. Pruning it drops 4 below the
    # threshold, and then 3. Only 1 and 2 remain, as their shared edges meet the threshold.
    old_edges = [(1, 2)] * 5 + [(2, 3)] * 3 + [(3, 4)] * 3 + [(4, 5)] * 3
    new_edges = [(1, 2), (3, 4), (5, 5)] * 4 + [(1, 1)]
    core = run(
        evaluation.stable_core,
        authors=AUTHORS,
        edges_old=old_edges,
        edges_new=new_edges,
    )
    assert core == [(1, 5, 6), (2, 5, 4)]


def test_precision_recall_curve(run):
    # The new links are 1-3, 2-5 and 7-8. Duplicate pair 1-3 keeps its higher score; 1-2 is an old link.
    scored_pairs = [
        (1, 3, 0.2),
        (3, 1, 0.9),
        (1, 5, 0.9),
        (4, 5, 0.5),
        (2, 5, 0.2),
        (1, 2, 1.0),
    ]
    new_edges = [(1, 3), (5, 2), (7, 8), (1, 2), (4, 4)]
    assert_same_rows(
        run(
            evaluation.precision_recall_curve,
            scored_pairs=scored_pairs,
            edges_old=KITE_EDGES,
            edges_new=new_edges,
        ),
        [
            (0.9, 2, 1, 1 / 2, 1 / 3),
            (0.5, 3, 1, 1 / 3, 1 / 3),
            (0.2, 4, 2, 1 / 2, 2 / 3),
        ],
    )


def test_rolling_backtest(run):
    # In 2019 the core is 1, 3, 4 and 5, and both top-ranked pairs, 1-3 and 4-5, are hits. In
    # 2020 it is 1, 2 and 5; of its two new pairs, 1-2 is an old link that no scorer can predict.
    coauthors = {
        2018: KITE_EDGES * 5,
        2019: [(1, 3), (4, 5)] * 4,
        2020: [(1, 5), (1, 2)] * 4,
    }
    dated_pairs = [
        (datetime(year, 6, 1), list(pair))
        for year in coauthors
        for pair in coauthors[year]
    ]
    papers = [(paper_id, *paper) for paper_id, paper in enumerate(dated_pairs)]
    assert run(evaluation.rolling_backtest, papers=papers) == [
        (2019, 4, 2, 2, 1.0),
        (2020, 3, 1, 2, 0.5),
    ]
