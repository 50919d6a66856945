"""Report queries that run each operator on a directory of Parquet tables, with validation SQL.

The tables are ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding). Reports
return counts and hashes instead of full texts, so runs are cheap to compare.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, lit, nvl, regexp_replace, sha2, trim

from linkscore.llm.decontamination import mark_contamination
from linkscore.llm.graph_search import search_to_recall
from linkscore.llm.html_extraction import train_content_model
from linkscore.llm.jaccard_join import near_duplicate_classes
from linkscore.llm.license_templates import COMMON_NAMES
from linkscore.llm.licenses import scan_licenses
from linkscore.llm.neighbour_graph import build_neighbour_graph
from linkscore.llm.packing import pack_documents
from linkscore.llm.quality import train_quality_model
from linkscore.llm.spans import total_span_length
from linkscore.llm.substring_dedup import remove_repeated_windows
from linkscore.llm.suffix_dedup import remove_repeated_bytes
from linkscore.llm.toxicity import train_toxicity_model
from linkscore.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with all its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each piece."""
    pieces = pack_documents(read_corpus_table(spark, data_dir, "documents"))
    return pieces.withColumn("ids_crc32", crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out 20% of them from training."""
    return _classify(
        spark, data_dir, train_toxicity_model, "toxic", _in_fold(0, 5), cutoff=0.5
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word count covered by benchmark 10-grams and the items matched."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, n) for n in ("documents", "benchmark")
    )
    return mark_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        total_span_length("hits").alias("n_hit"),
        expr("bigint(size(item_ids)) AS n_items"),
        expr("sha2(array_join(item_ids, ','), 256) AS items_sha256"),
        expr("size(hits) > 0 AS contaminated"),
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents),
words AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w FROM texts),
widths AS (SELECT DISTINCT least(len(w), 10) AS width FROM words WHERE is_item AND len(w) > 0),
windows AS (
    SELECT is_item, id, width, unnest([
        {'start': i, 'passage': array_to_string(w[i:i + width - 1], ' ')}
        FOR i IN range(1, len(w) - width + 2)], recursive := true)
    FROM words, widths WHERE NOT is_item OR width = least(len(w), 10)),
hits AS (
    SELECT d.id, CAST(b.id AS VARCHAR) AS item, unnest(range(d.start, d.start + d.width)) AS word
    FROM windows d JOIN windows b USING (passage) WHERE b.is_item AND NOT d.is_item)
SELECT id AS doc_id, any_value(len(w)) AS n_words, count(DISTINCT word) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(word) > 0 AS contaminated
FROM words LEFT JOIN hits USING (id) WHERE NOT is_item GROUP BY id"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, holding out 25% of them from training."""
    return _classify(
        spark, data_dir, train_quality_model, "quality", _in_fold(2, 4), cutoff=0.7
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report on each document after removing 13-word passages found in an earlier document."""
    deduplicated = remove_repeated_windows(_read_documents(spark, data_dir))
    normalised_text = trim(
        regexp_replace(nvl("text", lit("")), r"[\t-\r ]{2,}|[\t-\r]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        total_span_length("removed").alias("n_removed"),
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


REPEATED_WORDS_SQL = r"""
WITH words AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS w FROM documents),
windows AS (
    SELECT doc_id, unnest([{'start': i, 'passage': array_to_string(w[i:i + 12], ' ')}
        FOR i IN range(1, len(w) - 11)], recursive := true) FROM words),
late AS (SELECT * FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)),
removed AS (SELECT DISTINCT doc_id, unnest(range(start, start + 13)) AS place FROM late),
kept AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS rest
    FROM (SELECT doc_id, unnest(w) AS word, unnest(range(1, len(w) + 1)) AS place FROM words)
    ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(w) AS n_words, len(w) - coalesce(n, 0) AS n_removed,
    sha256(coalesce(rest, '')) AS kept_sha256
FROM words LEFT JOIN kept USING (doc_id)"""


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each document mentions the three common licenses, and all its license labels."""
    scanned = scan_licenses(_read_documents(spark, data_dir))
    name_matches = expr(
        f"filter(licenses, found -> found.template < {len(COMMON_NAMES)})"
    )
    return scanned.withColumn("base", name_matches).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.start) AS first_word",
        "array_max(base.start) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(licenses.label)), ',') AS labels",
        "coalesce(array_max(licenses.similarity), 0D) AS score",
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report on each document after removing 50-byte substrings found in an earlier document."""
    return remove_repeated_bytes(
        _read_documents(spark, data_dir), whole_characters=False
    ).select(
        "doc_id",
        "n_bytes",
        total_span_length("removed").alias("n_removed"),
        expr("bigint(size(removed)) AS n_spans"),
        expr("sha2(binary(coalesce(text, '')), 256) AS kept_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using a model trained on the pages with article markup."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted = train_content_model(pages).extract(pages)
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard threshold of 0.75."""
    return near_duplicate_classes(_read_documents(spark, data_dir))


NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(w[i:i + 4], ' ')
        FOR i IN range(1, greatest(len(w) - 3, 2))]) AS shingle FROM words WHERE len(w) > 0),
sizes AS (
    SELECT doc_id, count(shingle) AS n
    FROM words LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
members AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id AS src, b.doc_id AS dst FROM members a JOIN members b USING (shingle)
    GROUP BY src, dst, a.n, b.n HAVING 100 * count(*) >= 75 * (a.n + b.n - count(*))),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION SELECT doc_id, dst FROM reached JOIN links ON src = other)
SELECT doc_id, n AS n_shingles, min(other) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n"""


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest other rows by inner product for each row whose id is divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    queries = embeddings.filter("vec_id % 20 = 0").selectExpr(
        "vec_id AS query_id", "embedding"
    )
    neighbours, _ = search_to_recall(build_neighbour_graph(embeddings), queries, k=20)
    return neighbours


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _in_fold(fold: int, num_folds: int) -> Column:
    return expr(f"crc32(string(doc_id)) % {num_folds} <=> {fold}")


def _classify(
    spark: SparkSession,
    data_dir: str,
    train_fn: Callable,
    label_col: str,
    is_held_out: Column,
    cutoff: float,
) -> DataFrame:
    docs = _read_documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    model = train_fn(
        docs,
        labels.filter(~is_held_out).select("doc_id", col(label_col).alias("label")),
    )
    predicted = (col("score") >= cutoff).cast("int")
    return model.score(docs).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
