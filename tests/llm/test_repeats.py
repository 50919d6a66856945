"""Test word-level and byte-level substring deduplication against brute force."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from linkscore.llm.arrays import from_binary
from linkscore.llm.corpus import Corpus
from linkscore.llm.prefix_free import sort_suffixes, parse_phrases
from linkscore.llm.substring_dedup import remove_repeated_windows
from linkscore.llm.suffix_dedup import remove_repeated_bytes
from linkscore.llm.words import VERBATIM, Words
from tests.llm.corpora import (
    collect_multiset,
    create_documents_df,
    to_intervals,
    build_edge_case_corpus,
    generate_text,
)


def find_repeated_positions(rows, width):
    """For each ``(id, sequence)``, return the positions in windows shared with a lower-id row."""
    min_id_by_window = {}
    for doc_id, sequence in sorted(row for row in rows if row[0] is not None):
        for start in range(len(sequence) - width + 1):
            min_id_by_window.setdefault(sequence[start : start + width], doc_id)
    return [
        {
            position
            for start in range(len(sequence) - width + 1)
            if doc_id is not None
            and min_id_by_window[sequence[start : start + width]] < doc_id
            for position in range(start, start + width)
        }
        for doc_id, sequence in rows
    ]


def expected_removals(rows, width):
    return Counter(
        (
            doc_id,
            len(text),
            to_intervals(removed),
            tuple(x for n, x in enumerate(text) if n not in removed),
        )
        for (doc_id, text), removed in zip(rows, find_repeated_positions(rows, width))
    )


def tokenize(text):
    return tuple((text or "").encode().split())


@pytest.mark.parametrize(("window", "block_bytes"), [(13, 2_000), (3, 1 << 20)])
def test_repeated_windows_match_brute_force(spark, window, block_bytes):
    rows = build_edge_case_corpus()
    result = remove_repeated_windows(
        create_documents_df(spark, rows), window, block_bytes
    ).collect()
    actual = Counter(
        (r.doc_id, r.n_words, tuple(map(tuple, r.removed)), tokenize(r.text))
        for r in result
    )
    assert actual == expected_removals(
        [(doc_id, tokenize(text)) for doc_id, text in rows], window
    )
    assert all((r.doc_id, r.text) in rows for r in result if not r.removed)
    assert {(r.block, r.others, r["a.b"]) for r in result} == {
        ("block", "others", "a.b")
    }


@pytest.mark.parametrize(
    ("length", "block_bytes", "crowded"),
    [(50, 2_000, 20_000), (50, 3_000, 3), (11, 1 << 20, 40)],
)
def test_repeated_bytes_match_brute_force(spark, length, block_bytes, crowded):
    rows = build_edge_case_corpus()
    result_df = remove_repeated_bytes(
        create_documents_df(spark, rows), length, False, block_bytes, crowded
    )
    actual = collect_multiset(
        result_df, "doc_id", "n_bytes", "removed", expr("binary(nvl(text, ''))")
    )
    assert Counter(
        (*row[:3], tuple(row[3])) for row in actual.elements()
    ) == expected_removals(
        [(doc_id, (text or "").encode()) for doc_id, text in rows], length
    )


def test_preserves_partially_repeated_characters_and_shuffles_text_once(spark):
    rows = [row for row in build_edge_case_corpus() if row[0] in (1, 2, 14, 15)]
    result_df = remove_repeated_bytes(create_documents_df(spark, rows))
    assert {r.doc_id: r.text for r in result_df.collect()} == dict(rows) | {15: "ĩê"}
    assert (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ReusedExchange")
        >= 2
    )


@pytest.mark.parametrize("remove", [remove_repeated_windows, remove_repeated_bytes])
@pytest.mark.parametrize("rows", [[], [(None, None), (1, "")]])
def test_corpus_without_text_is_unchanged(spark, remove, rows):
    assert collect_multiset(
        remove(create_documents_df(spark, rows)), "doc_id", "text"
    ) == Counter(rows)


@pytest.mark.parametrize("depth", [5, 6, 12, 50, 90])
@pytest.mark.parametrize("alphabet", [b"a", b"\0a", b"abcdefgh"])
def test_builds_suffix_array_from_prefix_free_parse(depth, alphabet):
    rng = random.Random(depth)
    fragments = [bytes(rng.choices(alphabet, k=rng.randint(1, 120))) for _ in range(6)]
    texts = [b"".join(rng.choices(fragments, k=rng.randint(0, 8))) for _ in range(20)]
    data, text_offsets = from_binary(pa.array(texts))
    phrases = parse_phrases(data, text_offsets, depth)
    occurrence, offset, differs_from_previous = sort_suffixes(data, phrases, depth)
    sorted_windows = [
        data[start : start + depth].tobytes()
        for start in phrases.start[occurrence] + offset
    ]
    assert sorted_windows == sorted(
        t[start : start + depth] for t in texts for start in range(len(t) - depth + 1)
    )
    assert differs_from_previous.tolist() == [
        a != b for a, b in zip(sorted_windows, [None, *sorted_windows])
    ]


def test_frequent_window_is_shuffled_once_per_block(spark):
    corpus = Corpus(
        create_documents_df(spark, [(n, generate_text(1, 13)) for n in range(3_000)]),
        40_000,
    )
    replies_df = corpus.census(
        lambda block: Words(block.texts, VERBATIM).windows(13)[2],
        lambda total, _: np.log10(total),
        width=7,
    )
    assert 5 < corpus.blocks < 15
    assert collect_multiset(replies_df, "replies") == {(b"\3",): corpus.blocks}
