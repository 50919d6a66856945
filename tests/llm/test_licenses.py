"""Test license name matching against a naive search, and fuzzy matching of edited notices."""

from __future__ import annotations

import random
import re

from linkscore.llm.license_templates import COMMON_NAMES, NOTICES
from linkscore.llm.licenses import lcs_length, scan_licenses
from tests.llm.corpora import (
    create_documents_df,
    replace_random_words,
    build_edge_case_corpus,
    generate_text,
)


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def test_finds_all_license_name_occurrences(spark, as_on_a_cluster):
    rng = random.Random(1)
    fragments = ["MIT", "license.", "general", "Public\n", "apache", "licensed"]
    rows = [(n % 90, " ".join(rng.choices(fragments, k=80))) for n in range(100)]
    rows += [
        rows[0],
        (None, "mit-license"),
        (7, generate_text(1, 100_000) + " MIT License"),
        *build_edge_case_corpus(),
    ]
    result = scan_licenses(create_documents_df(spark, rows)).collect()
    assert len(result) == len(rows) and {(r.row, r.bands) for r in result} == {
        ("row", "bands")
    }
    names = [(name.label, tokenize(name.text)) for name in COMMON_NAMES]
    for row in result:
        words = tokenize(row.text)
        assert row.n_words == len(words)
        assert [match[1:] for match in row.licenses] == [
            (label, start, start + len(name), 1.0)
            for start in range(len(words))
            for label, name in names
            if words[start : start + len(name)] == name
        ]


def test_matches_edited_notices_across_adjacent_diagonals(spark):
    notice = next(template.text for template in NOTICES if template.label == "mit")
    words = notice.split()
    # These edited notices are synthetic test data.
    shifted_notice = " ".join(
        [*words[:12], "kindly", *words[12:24], "and so", *words[24:36], *words[37:]]
    )
    rows = [
        (1, f"{generate_text(1, 10)} {notice} {generate_text(2, 30)} {notice.upper()}"),
        (2, shifted_notice),
        (3, replace_random_words(notice, 1, 5)),
        (4, " ".join(words[:20])),
        (5, " ".join(random.Random(1).sample(words, len(words)))),
    ]
    matches_by_doc = {
        row.doc_id: row.licenses
        for row in scan_licenses(create_documents_df(spark, rows)).collect()
    }
    n_words = len(tokenize(notice))
    assert [match[1:] for match in matches_by_doc[1]] == [
        ("mit", 10, 10 + n_words, 1.0),
        ("mit", 40 + n_words, 40 + 2 * n_words, 1.0),
    ]
    assert [match[1:] for match in matches_by_doc[2]] == [
        ("mit", 0, n_words + 2, (n_words - 1) / n_words)
    ]
    assert [match.label for match in matches_by_doc[3]] == ["mit"]
    assert matches_by_doc[4] == matches_by_doc[5] == []


def test_empty_corpus_or_templates_return_no_matches(spark):
    assert scan_licenses(create_documents_df(spark, [])).collect() == []
    assert (
        scan_licenses(create_documents_df(spark, [(1, "MIT License")]), [])
        .first()
        .licenses
        == []
    )


def test_lcs_length():
    assert lcs_length("ABCBDAB", "BDCABA") == 4
    assert lcs_length("AAA", "") == lcs_length("", "A") == 0
