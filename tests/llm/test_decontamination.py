"""Tests for benchmark decontamination, checked against a brute-force n-gram search."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from linkscore.llm.decontamination import (
    WindowSet,
    cut_contamination,
    drop_contaminated,
    mark_contamination,
)
from linkscore.llm.words import NORMALISED, Words
from tests.llm.corpora import (
    collect_multiset,
    create_documents_df,
    to_intervals,
    build_edge_case_corpus,
    generate_text,
)

# These benchmark items are synthetic test data.
BENCHMARK_ITEMS = [
    (9, generate_text(1, 30).replace(" ", ", ")),
    (10, generate_text(1, 12)),
    (10, generate_text(1, 12)),
    (11, "TWO-words!"),
    (12, generate_text(3, 30_000)[-100:]),
    (13, "a a a a a a a a a a a"),
    (None, generate_text(6, 11)),
    (14, None),
    (15, "?!"),
]


def tokenize(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(text, items):
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in items
    ):
        width = min(len(item_words), 10)
        windows = {
            item_words[start : start + width]
            for start in range(len(item_words) - width + 1)
        } - {()}
        for start in range(len(words)):
            if words[start : start + width] in windows:
                hit_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return (
        len(words),
        to_intervals(hit_positions),
        tuple(sorted(map(str, matched_ids - {None}))),
    )


@pytest.mark.parametrize(
    ("items", "part_bytes"),
    [(BENCHMARK_ITEMS, 1 << 20), (BENCHMARK_ITEMS, 300), ([], 300)],
)
def test_hits_match_brute_force(spark, items, part_bytes):
    rows = build_edge_case_corpus()
    benchmark = create_documents_df(spark, items, "item_id")
    marked_df = mark_contamination(
        create_documents_df(spark, rows), benchmark, 10, part_bytes
    )
    assert collect_multiset(
        marked_df, "doc_id", "n_words", "hits", "item_ids", "score"
    ) == Counter(
        (doc_id, *brute_force_contamination(text, items), "score")
        for doc_id, text in rows
    )


def test_removes_contaminated_spans_or_documents(spark):
    rows = [(1, "Say two, Words. And two words"), (2, "two other words"), (3, None)]
    docs = create_documents_df(spark, rows)
    benchmark = create_documents_df(spark, BENCHMARK_ITEMS, "item_id")
    cleaned_df = cut_contamination(docs, benchmark)
    filtered_df = drop_contaminated(docs, benchmark)
    assert cleaned_df.columns == filtered_df.columns == docs.columns
    assert collect_multiset(cleaned_df, "doc_id", "text") == Counter(
        [(1, "Say . And "), *rows[1:]]
    )
    assert collect_multiset(filtered_df, "doc_id", "text") == Counter(rows[1:])
    assert drop_contaminated(create_documents_df(spark, []), benchmark).collect() == []


def test_hash_collision_does_not_cause_false_positive(monkeypatch):
    monkeypatch.setattr(
        Words, "hashes", lambda words: np.ones(len(words.starts), np.uint64)
    )
    windows = WindowSet(
        pa.table({"item_id": ["1", "2"], "text": ["red fox", "old dog"]}), 10
    )
    words = Words(pa.array(["red dog old dog"]), NORMALISED)
    assert list(windows.occurrences(words)) == [(0, 2, 4, {"2"})]
