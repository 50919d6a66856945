"""Detect and remove passages in training documents that overlap with benchmark items."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, size, struct

from linkscore.llm.arrays import merge_intervals, to_struct
from linkscore.llm.spans import (
    SPANS_SCHEMA,
    spans_to_intervals,
    intervals_to_spans,
    remove_spans,
)
from linkscore.llm.tasks import (
    map_texts,
    text_bytes,
    unused_column_name,
    with_struct_fields,
)
from linkscore.llm.words import NORMALISED, Words
from linkscore.plans.ordering import with_running_totals
from linkscore.plans.workspace import store

# Maximum bytes of benchmark text per broadcast. The broadcast itself is about ten times as large.
BROADCAST_TEXT_BYTES = 8 << 20
CONTAMINATION_SCHEMA = f"n_words long, hits {SPANS_SCHEMA}, item_ids array<string>"


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    broadcast_text_bytes: int = BROADCAST_TEXT_BYTES,
) -> DataFrame:
    """Find every document span that matches ``window`` consecutive words of a benchmark item.

    ``benchmark`` has columns ``item_id`` and ``text``. Words are runs of letters and digits, with
    A-Z lowercased. An item shorter than ``window`` is treated as a single window. Window hashes are
    broadcast, documents are scanned without a shuffle, and every hash match is verified word by
    word. A benchmark larger than ``broadcast_text_bytes`` is processed in chunks of that size, with
    one materialized scan per chunk.

    Returns every row with ``n_words``, ``hits`` (merged intervals of word indices) and ``item_ids``
    (distinct, sorted as strings). Existing columns with these names are overwritten; all others are
    preserved.

    Null and empty texts in either input have no words, and long texts are not truncated. Each row
    is checked independently, regardless of its id. An item with a null id produces hits but is
    omitted from ``item_ids``. An empty benchmark produces no hits.
    """
    scanned, result_col = _scan(docs, benchmark, window, broadcast_text_bytes)
    return with_struct_fields(scanned, col(result_col)).drop(result_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return the unmodified rows for which :func:`mark_contamination` finds no hits."""
    scanned, result_col = _scan(docs, benchmark, window, BROADCAST_TEXT_BYTES)
    return scanned.filter(size(col(result_col)["hits"]) == 0).drop(result_col)


def cut_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return all rows, removing the spans found by :func:`mark_contamination` from ``text``."""

    def remove_hits(texts: pa.Array, hits: pa.Array) -> pa.Array:
        words = Words(texts, NORMALISED)
        rows, starts, ends = spans_to_intervals(hits, words.bounds)
        return remove_spans(texts, rows, words.starts[starts], words.ends[ends - 1])

    scanned, result_col = _scan(docs, benchmark, window, BROADCAST_TEXT_BYTES)
    cleaned_text = map_texts(remove_hits, "binary", col(result_col)["hits"])
    return scanned.withColumn("text", cleaned_text.cast("string")).drop(result_col)


class WindowSet:
    """Hash index of benchmark windows (word n-grams), with the words needed to verify matches."""

    def __init__(self, items: pa.Table, window: int) -> None:
        self._item_ids = items["item_id"].to_pylist()
        self._words = Words(items["text"], NORMALISED)
        self._width = np.minimum(self._words.counts, window)
        item_idx, starts, hashes = self._words.windows(window, keep_short=True)
        order = np.argsort(hashes)
        self._item = item_idx[order]
        self._first = starts[order]
        self._hashes = hashes[order]
        self._widths = np.unique(self._width[item_idx]).tolist()
        self._occupied = np.zeros(1 << max(len(hashes).bit_length() + 3, 20), bool)
        self._occupied[self._slots(hashes)] = True

    def occurrences(
        self, words: Words
    ) -> Iterator[tuple[int, int, int, set[str | None]]]:
        """Yield ``(row, start, end, item_ids)`` for each verified match, using word indices."""
        match_cache: dict[tuple[bytes, ...], set[str | None]] = {}
        for width in self._widths:
            rows, starts, hashes = words.windows(width)
            candidates = np.flatnonzero(self._occupied[self._slots(hashes)])
            lows, highs = (
                self._hashes.searchsorted(hashes[candidates], s)
                for s in ("left", "right")
            )
            hits = np.column_stack([rows[candidates], starts[candidates], lows, highs])[
                lows < highs
            ]
            for row, start, low, high in hits.tolist():
                ngram = words.between(start, start + width)
                if ngram not in match_cache:
                    match_cache[ngram] = self._items_with(ngram, slice(low, high))
                if match_cache[ngram]:
                    yield row, start, start + width, match_cache[ngram]

    def _items_with(self, ngram: tuple[bytes, ...], entries: slice) -> set[str | None]:
        return {
            self._item_ids[item_idx]
            for item_idx, start in zip(self._item[entries], self._first[entries])
            if self._words.between(start, start + self._width[item_idx]) == ngram
        }

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & len(self._occupied) - 1


def _scan(
    docs: DataFrame, benchmark: DataFrame, window: int, chunk_bytes: int
) -> tuple[DataFrame, str]:
    """Add a ``CONTAMINATION_SCHEMA`` struct column and return the DataFrame and column name."""
    result_col = unused_column_name(docs)
    checkpoint = None
    empty_result = struct(lit(0), array(), array()).cast(
        f"struct<{CONTAMINATION_SCHEMA}>"
    )
    docs = docs.withColumn(result_col, empty_result)
    for chunk_idx, items in enumerate(_iter_benchmark_chunks(benchmark, chunk_bytes)):
        if chunk_idx:
            previous_checkpoint = checkpoint
            checkpoint = store(docs)
            docs = checkpoint.frame
            if previous_checkpoint:
                previous_checkpoint.discard()
        windows = docs.sparkSession.sparkContext.broadcast(WindowSet(items, window))
        previous_matches = (col(result_col)[name] for name in ("hits", "item_ids"))
        docs = docs.withColumn(
            result_col,
            map_texts(_make_scanner(windows), CONTAMINATION_SCHEMA, *previous_matches),
        )
    return docs, result_col


def _make_scanner(windows: Broadcast):
    def scan_batch(texts: pa.Array, hits: pa.Array, item_ids: pa.Array) -> pa.Array:
        words = Words(texts, NORMALISED)
        new_hits = []
        new_ids_by_row = defaultdict(set)
        for row, start, end, matched_ids in windows.value.occurrences(words):
            new_hits.append((row, start, end))
            new_ids_by_row[row] |= matched_ids
        previous_hits = np.column_stack(spans_to_intervals(hits, words.bounds))
        intervals = np.vstack(
            [previous_hits, np.array(new_hits, np.int64).reshape(-1, 3)]
        )
        merged = merge_intervals(*intervals[np.argsort(intervals[:, 1])].T)
        item_id_lists = item_ids.to_pylist()
        for row, matched_ids in new_ids_by_row.items():
            item_id_lists[row] = sorted(matched_ids.union(item_id_lists[row]) - {None})
        return to_struct(
            n_words=words.counts,
            hits=intervals_to_spans(*merged, words.bounds),
            item_ids=pa.array(item_id_lists, pa.list_(pa.string())),
        )

    return scan_batch


def _iter_benchmark_chunks(
    benchmark: DataFrame, chunk_bytes: int
) -> Iterator[pa.Table]:
    """Yield non-empty items and their sizes in chunks of at most ``chunk_bytes`` plus one item."""
    items = benchmark.select(col("item_id").cast("string"), text_bytes().alias("text"))
    items = items.filter("length(text) > 0").withColumn(
        "bytes", expr("length(text) + 32L")
    )
    total_bytes = items.agg(F.sum("bytes")).first()[0] or 0
    if total_bytes <= chunk_bytes:
        yield items.toArrow()
        return
    items_with_totals = store(
        with_running_totals(items, ["item_id"], {"through": "bytes"})
    )
    for offset in range(0, total_bytes, chunk_bytes):
        in_chunk = col("through").between(offset + 1, offset + chunk_bytes)
        yield items_with_totals.frame.filter(in_chunk).toArrow()
    items_with_totals.discard()
