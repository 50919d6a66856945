"""Group near-duplicate documents into classes with an exact Jaccard join on word shingles.

Two sets that meet the threshold share at least two of their rarest shingles, known as their
*prefixes*. Prefixes are joined with the size-aware algorithm of Deng, Tao and Li, "Overlap Set
Similarity Joins with Theoretical Guarantees" (2018): small prefixes are joined on their two-element
subsets, large ones scan their shingles' posting lists, and the size boundary between the two is
chosen to minimize cost.

A large group of near duplicates would make either strategy quadratic. To avoid this, identical sets
are deduplicated before the join, members of a long posting list are first compared only with its
head, and sets already in the same class are never compared. All other candidate pairs are verified,
so the classes are exactly the connected components of the full similarity graph.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    desc,
    expr,
    monotonically_increasing_id,
    struct,
    when,
)

from linkscore.llm.classes import find_equivalence_classes
from linkscore.llm.corpus import BLOCK_BYTES
from linkscore.llm.shingle_sets import shingle_sets
from linkscore.llm.tasks import unused_column_name
from linkscore.plans.combining import broadcast_if_small, union_by_name
from linkscore.plans.ordering import top_n_per_group
from linkscore.plans.tiling import GroupJoin, GroupStats
from linkscore.plans.workspace import (
    MaterializedTable,
    materialize,
    read_materialized_tables,
    store,
    materialize_with_cleanup,
)
from linkscore.session import temporary_settings

# Members of a posting list longer than this are first compared with the list's head.
LARGE_GROUP_THRESHOLD = 8
MAX_HEAD_PROBES = 2
# Shuffling and materializing one subset costs about as much as scanning this many postings.
SUBSET_COST = 16
# Shuffle files are larger than the corpus and are no longer needed once a step is materialized.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def near_duplicate_classes(
    docs: DataFrame,
    shingle_size: int = 5,
    threshold: float = 0.75,
    boundary: int | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id, n_shingles, component_id`` for every row.

    Each document is represented by its distinct shingles of ``shingle_size`` words, split on ASCII
    whitespace with A-Z lowercased; a shorter document is a single shingle. Documents match when
    their Jaccard similarity is at least ``threshold``, and ``component_id`` is the smallest id in
    the connected component. ``boundary`` overrides the maximum prefix size treated as small and
    never affects the result.

    Null texts and texts without words have empty sets and match nothing. Long texts are not
    truncated. Rows with duplicate ids are treated as separate documents. A row with a null id has
    an empty set and no component. Other columns are ignored. Shingles are compared by 64-bit hash.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}.")
    threshold_ratio = Fraction(threshold).limit_denominator(10_000)

    def compute_classes() -> DataFrame:
        return _assign_duplicate_classes(
            shingle_sets(docs, shingle_size, threshold_ratio, block_bytes),
            threshold_ratio,
            boundary,
        )

    return materialize_with_cleanup(docs.sparkSession, compute_classes).frame


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Return the unmodified rows with the smallest id in each :func:`near_duplicate_classes` class.

    Rows with a null id are kept. Rows that share an id are kept or dropped together and are
    deduplicated by text.
    """
    classes = near_duplicate_classes(docs, shingle_size, threshold).dropna()
    join_key = unused_column_name(docs)
    duplicate_flags = classes.groupBy("doc_id").agg(
        expr("every(component_id < doc_id) AS is_copy"),
        expr("count(*) > 1 AS repeated"),
    )
    flagged_ids = store(
        duplicate_flags.filter("is_copy OR repeated"), staying="count_if(NOT is_copy)"
    )

    def join_docs(ids: DataFrame, how: str) -> DataFrame:
        ids = broadcast_if_small(
            ids.select(col("doc_id").alias(join_key)), flagged_ids.rows
        )
        return docs.join(ids, col("doc_id") == col(join_key), how)

    unflagged_docs = join_docs(flagged_ids.frame, "left_anti")
    if not flagged_ids.figures["staying"]:
        return unflagged_docs
    repeated_id_docs = join_docs(flagged_ids.frame.filter("NOT is_copy"), "left_semi")
    return unflagged_docs.unionByName(
        repeated_id_docs.dropDuplicates(["doc_id", "text"])
    )


def _assign_duplicate_classes(
    shingled_docs: DataFrame, threshold: Fraction, boundary: int | None
) -> DataFrame:
    """Self-join one representative per distinct set, then assign each row its set's class."""
    with temporary_settings(shingled_docs.sparkSession, SHUFFLE_CLEANUP_CONF):
        docs = materialize(
            shingled_docs.withColumn("id", monotonically_increasing_id())
        )
    representatives_table = store(
        docs.filter("size(shared) > 0")
        .groupBy("digest")
        .agg(expr("min(id) AS id"), expr("min(doc_id) AS first_doc"))
    )
    representatives = representatives_table.frame
    num_sets = representatives_table.rows
    sets = docs.join(
        broadcast_if_small(representatives.select("id"), num_sets), "id", "left_semi"
    )
    join = HeavyLightJoin(
        sets.selectExpr("id", "n_shingles AS size", "shared"), threshold
    )

    labelled = _with_class(representatives, join.classes(boundary))
    component_ids = labelled.groupBy("class").agg(
        expr("min(first_doc) AS component_id")
    )
    component_lookup = materialize(
        labelled.join(component_ids, "class").select("digest", "component_id")
    )
    # Empty sets all share one digest and need no lookup, so give them unique keys to avoid skew.
    join_key = expr("if(n_shingles > 0, digest, binary(string(id))) AS digest")
    return (
        docs.select("doc_id", "n_shingles", join_key)
        .join(broadcast_if_small(component_lookup, num_sets), "digest", "left")
        .selectExpr(
            "doc_id", "n_shingles", "coalesce(component_id, doc_id) AS component_id"
        )
    )


class HeavyLightJoin:
    """Similarity self-join over distinct sets ``id, size, shared`` (see :func:`shingle_sets`)."""

    def __init__(self, sets: DataFrame, threshold: Fraction) -> None:
        self._sets = sets
        self._above = threshold.numerator
        self._below = threshold.denominator

    def classes(self, boundary: int | None = None) -> DataFrame:
        """Return ``id, class`` for each set with a match. Classes are labelled by a member's id."""
        postings = materialize(self._with_partners(self._postings()))
        head_edges = self._verified(_pairs_with_heads(postings))
        initial_classes = find_equivalence_classes(head_edges.frame, head_edges.rows)
        postings = _find_multi_class_entries(
            _with_class(postings.drop("head"), initial_classes)
        )
        if boundary is None:
            boundary = choose_heavy_light_boundary(postings)
        is_large = expr(f"prefix > {boundary} OR least_overlap < 2")
        short_postings = postings.filter("in_short_prefix")
        subsets = _find_multi_class_entries(
            _generate_prefix_subsets(postings.filter(~is_large))
        )
        # Each shingle has two posting lists: one of all sets, probed by large sets, and one of
        # only the large sets, probed by small sets.
        large_only_key = bitwise_not("key")
        posting_lists = [
            short_postings,
            short_postings.filter(is_large).withColumn("key", large_only_key),
            subsets,
        ]
        probe_key = when(is_large, col("key")).otherwise(large_only_key)
        probes = [short_postings.withColumn("key", probe_key), subsets]
        edges = self._verified(
            self._pairs_across_classes(
                union_by_name(probes), union_by_name(posting_lists)
            )
        )
        return find_equivalence_classes(
            read_materialized_tables([edges, head_edges]), edges.rows + head_edges.rows
        )

    def _postings(self) -> DataFrame:
        """Return one row per prefix shingle (``key``), with its inclusive suffix length (``rest``).

        A matching set shares at least ``least_overlap`` shingles, so the first shared shingle has
        ``rest >= least_overlap`` and is in the short prefix. The second is at most one position
        past the short prefix.
        """
        min_overlap_expr = f"int((size * {self._above} - 1) div {self._below} + 1)"
        return (
            self._sets.withColumn("least_overlap", expr(min_overlap_expr))
            .withColumn("prefix", expr("size(shared) - greatest(least_overlap - 2, 0)"))
            .selectExpr(
                "id",
                "size",
                "least_overlap",
                "prefix",
                "size(shared) AS rest",
                "posexplode(slice(shared, 1, prefix)) AS (place, key)",
            )
            .withColumn("rest", expr("rest - place"))
            .withColumn("in_short_prefix", expr("rest >= least_overlap"))
            .drop("place")
        )

    def _with_partners(self, postings: DataFrame) -> DataFrame:
        """Keep postings whose suffix is long enough to match the smallest set in their list.

        Postings in a long list also get its ``head``: the set with the highest ``rest / size``.
        """
        list_stats = postings.groupBy("key").agg(
            expr("count(*) AS members"),
            expr("min(size) AS smallest"),
            expr("max_by(id, struct(rest / size, -id)) AS head"),
        )
        return (
            postings.join(materialize(list_stats.filter("members > 1")), "key")
            .filter(self._reaches("(rest + 1)", "size + smallest"))
            .withColumn(
                "head", expr(f"if(members > {LARGE_GROUP_THRESHOLD}, head, NULL)")
            )
            .drop("members", "smallest")
        )

    def _pairs_across_classes(self, probes: DataFrame, entries: DataFrame) -> DataFrame:
        """Return cross-class candidate pairs that share a key and pass the positional filter.

        Only probes outside a key's largest class scan its entries, in salted blocks.
        """
        entry_cols = ["id", "size", "rest", "class", "outside"]
        members = entries.select("key", struct(*entry_cols).alias("other"))
        join = GroupJoin(
            members, "other", GroupStats.of(members, ["key"]), narrow=False
        )
        return (
            join.measured(probes.filter("outside").select("key", *entry_cols))
            .filter("class <> other.class")
            .filter("id < other.id OR NOT other.outside")
            .filter(self._reaches("least(rest, other.rest)", "size + other.size"))
            .selectExpr("least(id, other.id) AS src", "greatest(id, other.id) AS dst")
            .distinct()
        )

    def _verified(self, pairs: DataFrame) -> MaterializedTable:
        for side in ("src", "dst"):
            sets = self._sets.toDF(side, f"{side}_size", f"{side}_shared")
            pairs = pairs.join(sets.hint("merge"), side)
        overlap = "size(array_intersect(src_shared, dst_shared))"
        edges = pairs.filter(self._reaches(overlap, "src_size + dst_size"))
        return store(edges.select("src", "dst"))

    def _reaches(self, overlap: str, size_sum: str) -> str:
        return (
            f"{self._above + self._below}L * {overlap} >= {self._above} * ({size_sum})"
        )


def choose_heavy_light_boundary(postings: DataFrame) -> int:
    """Return the prefix size up to which enumerating subsets is cheaper than scanning postings."""
    set_costs = postings.groupBy("id", "prefix").agg(
        expr("count(*) * (count(*) - 1) / 2 AS subsets"),
        expr("sum(if(in_short_prefix, rivals, 0)) AS scanned"),
    )
    # Bucket sizes on a log scale in steps of about 20%, so fewer than 130 rows are collected.
    bucket_savings = set_costs.groupBy(expr("ceil(4 * log2(prefix))")).agg(
        expr("max(prefix) AS prefix"),
        expr(f"sum(scanned - {SUBSET_COST} * subsets) AS saving"),
    )
    buckets = [
        (0, 0.0),
        *sorted((row.prefix, row.saving) for row in bucket_savings.collect()),
    ]
    return buckets[np.cumsum([saving for _, saving in buckets]).argmax()][0]


def _pairs_with_heads(postings: DataFrame) -> DataFrame:
    head_counts = postings.filter("id <> head").groupBy("id", "head").count()
    top_heads = top_n_per_group(
        head_counts, [desc("count"), "head"], ["id"], MAX_HEAD_PROBES
    )
    return top_heads.selectExpr("id AS src", "head AS dst")


def _generate_prefix_subsets(postings: DataFrame) -> DataFrame:
    """Return a row per pair of a set's prefix shingles, with the maximum overlap starting there."""
    prefixes = postings.groupBy("id", "size", "class").agg(
        expr("sort_array(collect_list(struct(rest, key)), false) AS shingles")
    )
    return (
        prefixes.selectExpr("*", "posexplode(shingles) AS (before, second)")
        .selectExpr(
            "id",
            "size",
            "class",
            "second",
            "explode(slice(shingles, 1, before)) AS first",
        )
        .selectExpr(
            "xxhash64(first.key, second.key) AS key",
            "id",
            "size",
            "class",
            "second.rest + 1 AS rest",
        )
    )


def _find_multi_class_entries(entries: DataFrame) -> DataFrame:
    """Materialize the entries whose key occurs in more than one class.

    Adds ``outside`` (whether the entry is outside the key's largest class) and ``rivals`` (the
    number of entries it would be compared with).
    """
    multi_class_keys = (
        entries.groupBy("key", "class")
        .count()
        .groupBy("key")
        .agg(
            expr("sum(count) AS members"), expr("max(struct(count, class)) AS largest")
        )
        .filter("largest.count < members")
    )
    return materialize(
        entries.join(materialize(multi_class_keys), "key")
        .withColumn("outside", expr("class <> largest.class"))
        .withColumn("rivals", expr("members - if(outside, 1, largest.count)"))
        .drop("members", "largest")
    )


def _with_class(df: DataFrame, classes: DataFrame) -> DataFrame:
    return df.join(classes, "id", "left").withColumn("class", coalesce("class", "id"))
