"""Detect exact and fuzzy matches of license names and notices using diagonal voting.

Each word k-gram shared by a document and a template votes for a *diagonal*: its position in the
document minus its position in the template. An exact copy puts all its votes on one diagonal, and
each inserted or deleted word shifts the remaining votes to an adjacent diagonal.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    expr,
    lag,
    posexplode,
    struct,
    xxhash64,
)

from linkscore.llm.arrays import to_lists, to_struct
from linkscore.llm.license_templates import TEMPLATES, Template
from linkscore.llm.tasks import (
    add_package_to_worker_path,
    map_texts,
    iter_slices,
    text_bytes,
    unused_column_name,
    with_struct_fields,
)
from linkscore.llm.words import NORMALISED, Words
from linkscore.plans.combining import broadcast_if_small
from linkscore.plans.workspace import store

MATCH_SCHEMA = "struct<template: int, label: string, start: bigint, end: bigint, similarity: double>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    ngram_size: int = 3,
    max_drift: int = 8,
    min_vote_ratio: float = 0.3,
    min_similarity: float = 0.7,
) -> DataFrame:
    """Add the word count (``n_words``) and all template matches (``licenses``) for ``text``.

    Words are runs of letters and digits, with A-Z lowercased. Diagonals at most ``max_drift`` apart
    are merged into bands. A band with at least ``min_vote_ratio`` of a template's k-grams is then
    verified: its span must contain at least the fraction ``min_similarity`` of the template's words
    in order. Exact templates require every word, on a single diagonal. Each match has the
    ``template`` index, its ``label``, the ``start`` and ``end`` word offsets and the
    ``similarity``. Matches are sorted by start, then by template.

    Existing columns with the same names are replaced; all rows and other columns are preserved.
    Null and empty texts have no words or matches, and long texts are not truncated. Each row's
    result depends only on its text, whether its id is null, unique or duplicated.
    """
    template_words = Words(
        pa.array([template.text for template in templates], pa.string()), NORMALISED
    )
    ngram_sizes = np.minimum(template_words.counts, ngram_size)
    template_ngrams = _build_template_ngrams(
        template_words, ngram_sizes, templates, max_drift, min_vote_ratio
    )
    # Duplicate texts have different ids, so including the id avoids key skew.
    row_key = xxhash64("doc_id", text_bytes())
    doc_ngrams = _build_document_ngrams(
        docs.select(row_key.alias("row"), text_bytes().alias("text")), ngram_sizes
    )
    votes = doc_ngrams.join(
        broadcast(docs.sparkSession.createDataFrame(template_ngrams)), "gram"
    )
    candidates = store(
        _find_candidate_bands(votes), bands="coalesce(sum(size(bands)), 0)"
    )

    def verify_candidates(texts: pa.Array, bands: pa.Array) -> pa.Array:
        words = Words(texts, NORMALISED)
        row_idx = np.repeat(
            np.arange(len(texts)), bands.value_lengths().fill_null(0).to_numpy()
        )
        start, template_ids, end = (
            field.to_numpy() for field in bands.flatten().flatten()
        )
        similarity = np.zeros(len(row_idx))
        for i, (template_id, doc_offset) in enumerate(
            zip(template_ids, words.bounds[row_idx])
        ):
            expected = template_words.between(
                *template_words.bounds[template_id : template_id + 2]
            )
            span = words.between(doc_offset + start[i], doc_offset + end[i])
            similarity[i] = lcs_length(expected, span) / len(expected)
        is_match = similarity >= [
            1 if templates[n].exact else min_similarity for n in template_ids
        ]
        matches = to_struct(
            template=template_ids[is_match],
            label=pa.array(
                [
                    templates[template_id].label
                    for template_id in template_ids[is_match]
                ],
                pa.string(),
            ),
            start=start[is_match],
            end=end[is_match],
            similarity=similarity[is_match],
        )
        return to_struct(
            n_words=words.counts,
            licenses=to_lists(matches, row_idx[is_match], len(texts)),
        )

    temp_col = unused_column_name(docs)
    bands_by_row = candidates.frame.select(struct("row", "bands").alias(temp_col))
    bands_by_row = broadcast_if_small(bands_by_row, candidates.figures["bands"])
    joined = docs.join(bands_by_row, row_key == col(temp_col)["row"], "left")
    verified = map_texts(
        verify_candidates,
        f"n_words long, licenses array<{MATCH_SCHEMA}>",
        col(temp_col)["bands"],
    )
    return with_struct_fields(joined, verified).drop(temp_col)


def lcs_length(first: Sequence, second: Sequence) -> int:
    """Return the longest common subsequence length, using Hyyrö's bit-vector algorithm (2004)."""
    position_masks: dict[object, int] = defaultdict(int)
    for i, word in enumerate(first):
        position_masks[word] |= 1 << i
    unmatched = full_mask = (1 << len(first)) - 1
    for word in second:
        matched = unmatched & position_masks.get(word, 0)
        unmatched = ((unmatched + matched) | (unmatched - matched)) & full_mask
    return len(first) - unmatched.bit_count()


def _build_template_ngrams(
    template_words: Words,
    ngram_sizes: np.ndarray,
    templates: Sequence[Template],
    max_drift: int,
    min_vote_ratio: float,
) -> pa.Table:
    """Return one row per template k-gram, with the template's drift limit and vote threshold."""
    template_ids, starts, hashes = template_words.windows(
        ngram_sizes.max(initial=1), keep_short=True
    )
    is_exact = np.array([template.exact for template in templates], bool)[template_ids]
    return pa.table(
        {
            "gram": hashes.view(np.int64),
            "template": template_ids.astype(np.int32),
            "in_template": starts - template_words.bounds[template_ids],
            "size": ngram_sizes[template_ids],
            "drift": np.where(is_exact, 0, max_drift),
            "quorum": np.where(is_exact, 1.0, min_vote_ratio)
            * (template_words.counts - ngram_sizes + 1)[template_ids],
        }
    )


def _build_document_ngrams(texts: DataFrame, ngram_sizes: np.ndarray) -> DataFrame:
    """Return ``row, place, gram`` for all k-grams, including shorter ones for short templates."""
    distinct_sizes = sorted(set(ngram_sizes.tolist()) - {0})

    def hash_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[part] for batch in batches for part in iter_slices(batch["text"])
        ):
            words = Words(rows["text"], NORMALISED)
            for row_idx, _, hashes in map(words.windows, distinct_sizes):
                ngrams = to_lists(hashes.view(np.int64), row_idx, len(rows))
                yield pa.record_batch({"row": rows["row"], "grams": ngrams})

    add_package_to_worker_path(texts.sparkSession)
    hashed = texts.mapInArrow(hash_ngrams, "row long, grams array<long>")
    return hashed.select("row", posexplode("grams").alias("place", "gram"))


def _find_candidate_bands(votes: DataFrame) -> DataFrame:
    """Return the spans to verify as ``row, bands``. Every group is limited to a single document."""
    group_cols = ["row", "template", "drift", "quorum"]
    diagonals = votes.groupBy(*group_cols, expr("place - in_template AS diagonal")).agg(
        expr("collect_set(in_template) AS voters"),
        expr("bigint(min(place)) AS start"),
        expr("max(place + size) AS end"),
    )
    diagonal_window = Window.partitionBy(*group_cols).orderBy("diagonal")
    is_new_band = col("diagonal") - lag("diagonal").over(diagonal_window) > col("drift")
    return (
        diagonals.repartition("row")
        .withColumn("apart", is_new_band)
        .withColumn("band", count_if("apart").over(diagonal_window))
        .groupBy(*group_cols, "band")
        .agg(
            expr("size(array_distinct(flatten(collect_list(voters)))) AS votes"),
            expr("min(start) AS start"),
            expr("max(end) AS end"),
        )
        .filter("votes >= quorum")
        .groupBy("row")
        .agg(expr("sort_array(collect_list(struct(start, template, end))) AS bands"))
    )
