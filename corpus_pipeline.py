"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels``
and ``benchmark`` tables. All stages except the last preserve the input columns. Rows with null or
empty text, or a null id, are only filtered out if their own text fails the filter. Duplicate rows
are deduplicated, long texts are not truncated, and empty input produces no sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size, struct, when

from linkscore.llm.decontamination import drop_contaminated
from linkscore.llm.jaccard_join import drop_near_duplicates
from linkscore.llm.packing import pack_documents
from linkscore.llm.queries import read_corpus_table
from linkscore.llm.suffix_dedup import remove_repeated_bytes
from linkscore.llm.tasks import unused_column_name
from linkscore.llm.toxicity import train_toxicity_model
from linkscore.plans.workspace import store


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score above 0.5. Keep all of them if there are no labels."""
    labels = read_corpus_table(spark, sf_dir, "labels").selectExpr(
        "doc_id", "toxic AS label"
    )
    score_column = unused_column_name(docs)
    scored = train_toxicity_model(docs, labels).score(docs, score_column)
    return scored.filter(col(score_column) <= 0.5).drop(score_column)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-byte passages found in an earlier document, and drop any document this empties."""
    deduplicated = remove_repeated_bytes(
        docs.select("doc_id", "text", struct("*").dropFields("text").alias("given"))
    )
    is_changed = size("removed") > 0
    original = col("given")
    n_chars = when(is_changed, length("text")).otherwise(original["n_chars"])
    updated_columns = {"text": col("text"), "n_chars": n_chars}
    return deduplicated.filter(~is_changed | (col("text") != "")).select(
        *(
            updated_columns.get(name, original[name]).alias(name)
            for name in docs.columns
        )
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' token ids into 1,024-token sequences, with a checksum per segment."""
    return pack_documents(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_class),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared folder."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    current = None
    for _, stage in STAGES:
        previous = current
        current = store(stage(spark, docs, sf_dir))
        docs = current.frame
        if previous:
            previous.discard()
    return docs
