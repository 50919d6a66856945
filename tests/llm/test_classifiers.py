"""Tests for the toxicity and quality classifiers on held-out documents and edge cases."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from linkscore.llm.examples import build_training_examples
from linkscore.llm.quality import (
    FourierFeatures,
    fit_isotonic_curve,
    train_quality_model,
)
from linkscore.llm.text_statistics import text_statistics
from linkscore.llm.toxicity import train_toxicity_model
from tests.llm.corpora import (
    collect_multiset,
    create_documents_df,
    build_edge_case_corpus,
    generate_text,
)

# The insults and junk text below are synthetic test data.
INSULTS = ["Blockhead", "nitwit!", "DOLT", "dummköpfe"]
JUNK_TRANSFORMS = [
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", "### "),
    lambda text: f"{text.split()[0]} " * 90,
]


def insulting(number):
    text = f"{generate_text(number, 20 + number % 90)} {INSULTS[number % 4] if number % 5 == 0 else ''}"
    return text, int(number % 5 == 0)


def junky(number):
    text = generate_text(number, 40 + number % 90)
    return (text, 1) if number % 5 else (JUNK_TRANSFORMS[number % 3](text), 0)


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


@pytest.mark.parametrize(
    ("train", "example"),
    [(train_toxicity_model, insulting), (train_quality_model, junky)],
)
def test_classifies_held_out_documents_and_scores_edge_cases(spark, train, example):
    examples = {doc_id: example(doc_id) for doc_id in range(1_000, 1_600)}
    rows = [
        (doc_id, text) for doc_id, (text, _) in examples.items()
    ] + build_edge_case_corpus()
    labels = [(doc_id, examples[doc_id][1]) for doc_id in range(1_000, 1_400)]
    docs = create_documents_df(spark, rows)
    model = train(
        docs, create_labels_df(spark, labels * 2 + [(None, 1), (1, None), (9_999, 1)])
    )
    scored_rows = model.score(docs).collect()
    scores = {row.doc_id: row.score for row in scored_rows}
    assert sum((scores[n] >= 0.5) != examples[n][1] for n in range(1_400, 1_600)) <= 2
    assert len(scored_rows) == len(rows) and {row.label for row in scored_rows} == {
        "label"
    }
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert scores[1] == pytest.approx(scores[2])


def test_detects_insult_at_end_of_long_text(spark):
    examples = [(doc_id, *insulting(doc_id)) for doc_id in range(300)]
    labels = create_labels_df(spark, [(doc_id, label) for doc_id, _, label in examples])
    model = train_toxicity_model(create_documents_df(spark, examples), labels)
    long_docs = [
        (1, generate_text(1, 200_000)),
        (2, generate_text(1, 200_000) + " you nitwit"),
    ]
    assert collect_multiset(
        model.score(create_documents_df(spark, long_docs)).filter("score > 0.5"),
        "doc_id",
    ) == {(2,): 1}


@pytest.mark.parametrize("train", [train_toxicity_model, train_quality_model])
def test_score_is_constant_without_examples_of_both_classes(spark, train):
    docs = create_documents_df(spark, [(1, None), (2, "ab"), (3, generate_text(1, 9))])
    empty_df = create_documents_df(spark, [])
    default_model = train(empty_df, create_labels_df(spark, []))
    assert collect_multiset(default_model.score(docs), "score") == {(0.5,): 3}
    assert default_model.score(empty_df).collect() == []
    single_class_model = train(docs, create_labels_df(spark, [(1, 1), (2, 1), (3, 1)]))
    assert [
        score > 0.75
        for (score,) in collect_multiset(single_class_model.score(docs), "score")
    ] == [True]


def test_training_examples_are_capped_and_deduplicated(spark):
    docs = create_documents_df(
        spark, [(1, "b"), (1, "a"), (2, None), (3, "c"), (None, "d")]
    )
    labels = create_labels_df(spark, [(1, 0), (1, 1), (2, 0), (3, None), (None, 1)])
    assert collect_multiset(build_training_examples(docs, labels, 10)) == {
        (1, 1, "a"): 1,
        (2, 0, None): 1,
    }
    large_df = spark.range(5_000).selectExpr("id AS doc_id", "'' AS text", "1 AS label")
    assert 900 < build_training_examples(large_df, large_df, 1_000).count() <= 1_000


def test_distributed_fit_matches_closed_form_ridge_solution(spark):
    examples = [(doc_id, *junky(doc_id)) for doc_id in range(60)]
    labels = create_labels_df(spark, [(doc_id, label) for doc_id, _, label in examples])
    model = train_quality_model(
        create_documents_df(spark, examples), labels, features=32, penalty=0.5
    )
    design = model.features(
        text_statistics(pa.array([text for _, text, _ in examples]))
    )
    moments = design.T @ [label for *_, label in examples]
    assert np.allclose(
        model.weights, np.linalg.solve(design.T @ design + np.eye(33) / 2, moments)
    )


def test_fourier_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 3))
    features = FourierFeatures.draw(np.full(3, 2.0), 20_000, seed=1)(points)[:, :-1]
    squared_distances = ((points[:, None] - points) ** 2).sum(axis=2)
    assert np.abs(features @ features.T - np.exp(-squared_distances / 8)).max() < 0.03


def test_calibration_pools_adjacent_violators():
    knots, values = fit_isotonic_curve(
        [(0.3, 2, 0), (0.1, 4, 0), (0.2, 2, 2), (0.4, 1, 1)]
    )
    assert dict(zip(knots, values)) == {0.1: 0, 0.2: 0.5, 0.3: 0.5, 0.4: 1}
