"""Test the built-in reports on sample tables and the pipeline on a synthetic corpus."""

from __future__ import annotations

import hashlib
import html
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from linkscore.llm import queries
from linkscore.llm.tokens import read_vocabulary
from linkscore.sources.tables import table_path
from tests.llm.corpora import (
    collect_multiset,
    create_documents_df,
    replace_random_words,
    to_intervals,
    generate_text,
)
from tests.llm.test_repeats import find_repeated_positions


@pytest.mark.parametrize(
    ("report", "sql"),
    [
        (queries.benchmark_overlap, queries.BENCHMARK_OVERLAP_SQL),
        (queries.repeated_words, queries.REPEATED_WORDS_SQL),
        (queries.near_duplicates, queries.NEAR_DUPLICATES_SQL),
    ],
    ids=["benchmark_overlap", "repeated_words", "near_duplicates"],
)
def test_reports_match_reference_sql(spark, small_data, report, sql):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.read_parquet(table_path(small_data, name)).create_view(name)
    expected = connection.sql(sql)
    assert collect_multiset(report(spark, small_data), *expected.columns) == Counter(
        expected.fetchall()
    )


def test_repeated_bytes_match_brute_force(spark, small_data):
    docs = queries.read_corpus_table(spark, small_data, "documents").collect()
    rows = [(doc.doc_id, doc.text.encode()) for doc in docs]
    expected = Counter()
    for (doc_id, text), removed in zip(rows, find_repeated_positions(rows, 50)):
        digest = hashlib.sha256(
            bytes(byte for position, byte in enumerate(text) if position not in removed)
        )
        expected[
            doc_id,
            len(text),
            len(removed),
            len(to_intervals(removed)),
            digest.hexdigest(),
        ] += 1
    assert collect_multiset(queries.repeated_bytes(spark, small_data)) == expected


@pytest.mark.parametrize("report", [queries.repeated_words, queries.repeated_bytes])
def test_null_and_empty_text_have_same_digest(spark, tmp_path, report):
    create_documents_df(spark, [(1, None), (2, "")]).write.parquet(
        table_path(tmp_path, "documents")
    )
    assert collect_multiset(report(spark, tmp_path), "kept_sha256") == {
        (hashlib.sha256().hexdigest(),): 2
    }


@pytest.mark.parametrize(
    ("report", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_held_out_accuracy_on_sample_data(spark, medium_data, report, label):
    labels_df = queries.read_corpus_table(spark, medium_data, "labels")
    held_out = (
        report(spark, medium_data)
        .join(labels_df, "doc_id")
        .filter("held_out")
        .collect()
    )
    assert np.mean([row.predicted == row[label] for row in held_out]) >= 0.95


def test_extracts_article_text_from_sample_pages(spark, medium_data):
    expected = Counter()
    for page in queries.read_corpus_table(spark, medium_data, "pages").collect():
        article = re.search("<article>.*</article>", page.html, re.DOTALL)[0]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected[page.page_id, page.url, text, len(text)] += 1
    assert collect_multiset(queries.page_texts(spark, medium_data)) == expected


def test_license_mentions_distinguish_names_from_other_matches(spark, tmp_path):
    rows = [
        (1, "The MIT License, an Apache license; all rights reserved. mit license"),
        (2, None),
    ]
    create_documents_df(spark, rows).write.parquet(table_path(tmp_path, "documents"))
    assert set(collect_multiset(queries.license_mentions(spark, tmp_path))) == {
        (1, 11, 3, 1, 9, "apache,mit", "apache,mit,reserved", 1.0),
        (2, 0, 0, None, None, "", "", 0.0),
    }


def write_tables(spark, data_dir, docs, labels, benchmark_items):
    create_documents_df(spark, docs).write.parquet(table_path(data_dir, "documents"))
    create_documents_df(spark, benchmark_items, "item_id").write.parquet(
        table_path(data_dir, "benchmark")
    )
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    labels.write.parquet(table_path(data_dir, "labels"))


def test_pipeline_applies_all_stages(spark, tmp_path):
    # The toxic documents and the benchmark item are synthetic test data.
    clean_docs = {doc_id: generate_text(doc_id, 60) for doc_id in range(100)} | {
        100: None,
        None: "No id",
    }
    toxic_docs = {
        doc_id: f"{generate_text(doc_id, 60)} you nitwit" for doc_id in range(200, 230)
    }
    overlapping_docs = {
        300: clean_docs[1],
        301: replace_random_words(clean_docs[2], 1, 1),
        302: f"{generate_text(302, 60)}|{clean_docs[3]}",
        303: clean_docs[4][:100],
        304: f"{generate_text(304, 60)} {generate_text(999, 12)}",
    }
    labels = [(n, 0) for n in range(80)] + [(n, 1) for n in range(200, 220)]
    docs = list((clean_docs | toxic_docs | overlapping_docs).items())
    write_tables(spark, tmp_path, docs, labels, [(1, generate_text(999, 20))])

    token_ids_by_doc = {}
    for piece in corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect():
        assert piece.ids_crc32 == zlib.crc32(piece.ids)
        token_ids_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_str(read_vocabulary())
    texts = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert texts == clean_docs | {100: "", 302: f"{generate_text(302, 60)}|"}


def test_pipeline_accepts_empty_tables(spark, tmp_path):
    write_tables(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
