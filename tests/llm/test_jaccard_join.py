"""Test near-duplicate equivalence classes against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from linkscore.llm.classes import find_equivalence_classes
from linkscore.llm.jaccard_join import (
    SUBSET_COST,
    HeavyLightJoin,
    choose_heavy_light_boundary,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tests.llm.corpora import (
    collect_multiset,
    create_documents_df,
    replace_random_words,
    build_edge_case_corpus,
    generate_text,
)


def brute_force_classes(rows, width, threshold):
    shingle_sets = []
    for doc_id, text in rows:
        words = (text or "").encode().lower().split() if doc_id is not None else []
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    classes = [{index} for index in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and overlap >= threshold * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            for member in (merged := classes[a] | classes[b]):
                classes[member] = merged
    return Counter(
        (row[0], len(shingles), min(rows[member][0] for member in members))
        for row, shingles, members in zip(rows, shingle_sets, classes)
    )


def test_handles_edge_cases_transitive_matches_and_threshold_ties(
    spark, as_on_a_cluster
):
    words = generate_text(9, 200).split()
    chain = [(600 + n, " ".join(words[10 * n : 10 * n + 74])) for n in range(8)]
    below_threshold = [(700, " ".join(words[81:155]))]
    rows = build_edge_case_corpus() + chain + below_threshold
    actual = collect_multiset(
        near_duplicate_classes(create_documents_df(spark, rows), block_bytes=4_000)
    )
    assert actual == brute_force_classes(rows, 5, 0.75)
    assert {
        (607, 70, 600),
        (700, 70, 700),
        (5, 1, 4),
        (2, 0, 2),
        (None, 0, None),
    } <= set(actual)


@pytest.mark.parametrize(("boundary", "threshold"), [(0, 0.75), (4, 0.75), (99, 0.5)])
def test_classes_are_independent_of_heavy_light_boundary(spark, boundary, threshold):
    rng, rows = random.Random(boundary), []
    for topic in range(30):
        vocabulary = [f"w{rng.randrange(300)}" for _ in range(2 + topic // 2)]
        for _ in range(8):
            rows.append(
                (len(rows), " ".join(w for w in vocabulary if rng.random() < threshold))
            )
    classes_df = near_duplicate_classes(
        create_documents_df(spark, rows), 1, threshold, boundary
    )
    assert collect_multiset(classes_df) == brute_force_classes(rows, 1, threshold)


def test_comparison_count_is_linear_for_large_near_duplicate_class(spark, monkeypatch):
    comparison_counts = []
    original_verified = HeavyLightJoin._verified
    monkeypatch.setattr(
        HeavyLightJoin,
        "_verified",
        lambda join, pairs: comparison_counts.append(pairs.count())
        or original_verified(join, pairs),
    )
    rows = [
        (n, replace_random_words(generate_text(1, 150), n, 1 + n % 2))
        for n in range(1_000)
    ]
    unmatched_rows = [
        (None, generate_text(1, 150)),
        (2_000, generate_text(2, 150)),
        (2_001, None),
    ]
    docs_df = create_documents_df(spark, rows + unmatched_rows + rows[:2])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_multiset(deduplicated_df, "doc_id", "text") == Counter(
        [rows[0], *unmatched_rows]
    )
    assert sum(comparison_counts) <= 3 * len(rows)


@pytest.mark.parametrize(("rivals", "boundary"), [(1, 0), (10, 4), (100, 40)])
def test_boundary_increases_with_posting_list_length(spark, rivals, boundary):
    rows = [
        (size, size, True, rivals * SUBSET_COST)
        for size in (4, 40)
        for _ in range(size)
    ]
    schema = "id int, prefix int, in_short_prefix boolean, rivals int"
    assert choose_heavy_light_boundary(spark.createDataFrame(rows, schema)) == boundary


def test_finds_chain_and_star_components_across_blocks(spark):
    edges_df = spark.range(3, 3_000).selectExpr(
        "if(id % 3 = 0, 0, id - 3) AS src", "id AS dst"
    )
    labels = dict(
        find_equivalence_classes(edges_df, 2_997, links_per_block=500).collect()
    )
    assert len(set(labels.values())) == 3
    assert labels == {vertex: labels[vertex % 3] for vertex in range(3_000)}


def test_empty_corpus_returns_no_classes(spark):
    assert near_duplicate_classes(create_documents_df(spark, [])).collect() == []
