"""Deduplicate passages across documents by counting Rabin-Karp hashes of sliding word windows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from linkscore.llm.arrays import group_minimum, merge_intervals
from linkscore.llm.corpus import BLOCK_BYTES, Block, Corpus, read_fingerprint_replies
from linkscore.llm.spans import SPANS_SCHEMA, intervals_to_spans, remove_spans
from linkscore.llm.words import VERBATIM, Words


def remove_repeated_windows(
    docs: DataFrame, window: int = 13, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every run of ``window`` words that also occurs under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared verbatim, and windows are matched against the
    original input. Returns every row with its deduplicated ``text``, ``n_words`` (before removal)
    and ``removed`` (maximal intervals of word indices). These overwrite columns of the same names;
    other columns are preserved.

    Null, empty and short texts are unchanged, and long texts are not truncated. Duplicates within
    one document, or among rows that share an id, are not removed. Rows with a null id are neither
    modified nor matched against. Windows are compared by hash: with N distinct windows in the
    corpus, the false positive probability per window is about max(N / 2**64, 2**-36).
    """

    def hash_windows(block: Block) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
        words = Words(block.texts, VERBATIM)
        row, starts, hashes = words.windows(window)
        has_id = block.has_id[row]
        return words, row[has_id], starts[has_id], hashes[has_id]

    def deduplicate_block(block: Block, replies: pa.Table) -> dict:
        words, row, starts, hashes = hash_windows(block)
        in_earlier_block, hash_idx = read_fingerprint_replies(hashes, replies)
        rank = block.rank[row]
        is_duplicate = (in_earlier_block > 0) | (
            group_minimum(hash_idx, rank)[hash_idx] < rank
        )
        row, starts, ends = merge_intervals(
            row[is_duplicate], starts[is_duplicate], starts[is_duplicate] + window
        )
        return {
            "text": remove_spans(
                block.texts, row, words.starts[starts], words.ends[ends - 1]
            ),
            "n_words": words.counts,
            "removed": intervals_to_spans(row, starts, ends, words.bounds),
        }

    corpus = Corpus(docs, block_bytes)
    replies = corpus.census(
        lambda block: hash_windows(block)[3], lambda _, earlier: earlier, width=7
    )
    return corpus.annotate(
        replies, deduplicate_block, f"text binary, n_words long, removed {SPANS_SCHEMA}"
    )
