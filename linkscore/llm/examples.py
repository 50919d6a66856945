"""Build a size-limited training set from labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from linkscore.plans.combining import broadcast_if_small


def build_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int,
    described_by: Column | str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``label`` and the text feature ``described_by`` for labelled documents.

    If there are more than ``max_examples`` labels, up to that many are sampled by hashing the id.
    ``labels`` has columns ``doc_id`` and ``label`` (0 or 1); rows where either is null are ignored.
    Conflicting labels for an id resolve to 1. If an id has several texts, the minimum feature value
    is used.
    """
    valid_labels = labels.selectExpr(
        "bigint(doc_id) AS doc_id", "int(int(label) <> 0) AS label"
    ).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(expr("max(label) AS label"))
    num_labels = valid_labels.count()
    if num_labels > max_examples:
        bucket = pmod(xxhash64("doc_id"), lit(num_labels))
        doc_labels = (
            doc_labels.filter(bucket < max_examples)
            .orderBy(bucket, "doc_id")
            .limit(max_examples)
        )
    examples = (
        docs.selectExpr("bigint(doc_id) AS doc_id", "text")
        .join(broadcast_if_small(doc_labels, min(num_labels, max_examples)), "doc_id")
        .select("doc_id", "label", described_by)
    )
    feature_col = examples.columns[-1]
    return examples.groupBy("doc_id", "label").agg(
        F.min(feature_col).alias(feature_col)
    )
