"""Build word shingle sets per document, keeping only shingles shared with other documents."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from linkscore.llm.arrays import counts_to_offsets, distinct, to_binary, to_lists
from linkscore.llm.corpus import Block, Corpus, read_fingerprint_replies
from linkscore.llm.words import CASE_FOLDED, Words, mix64


def shingle_sets(
    docs: DataFrame, shingle_size: int, threshold: Fraction, block_bytes: int
) -> DataFrame:
    """Return ``doc_id, n_shingles, digest, shared`` for every row.

    ``shared`` lists the 64-bit hashes of the shingles that also occur in other rows, rarest first,
    using one global ordering. It is empty if there are too few to reach ``threshold``, which is the
    case for most documents. Identical shingle sets have the same ``digest``.
    """

    def extract_shingles(block: Block) -> tuple[np.ndarray, np.ndarray]:
        row, _, hashes = Words(block.texts, CASE_FOLDED).windows(
            shingle_size, keep_short=True
        )
        unique_hashes, hash_idx = np.unique(hashes, return_inverse=True)
        packed_keys = distinct((row << 32 | hash_idx)[block.has_id[row]])
        return packed_keys >> 32, unique_hashes[packed_keys & 0xFFFFFFFF]

    def build_shingle_columns(block: Block, replies: pa.Table) -> dict:
        (row, hashes), num_rows = extract_shingles(block), len(block.texts)
        frequency = read_fingerprint_replies(hashes, replies)[0]
        sizes = np.bincount(row, minlength=num_rows)
        num_shared = np.bincount(row, frequency > 0, num_rows)
        is_candidate = num_shared * threshold.denominator >= sizes * threshold.numerator
        shared_idx = np.flatnonzero((frequency > 0) & is_candidate[row])
        shared_idx = shared_idx[
            np.argsort(row[shared_idx] << 8 | frequency[shared_idx], kind="stable")
        ]
        prefix_sums = np.zeros((len(row) + 1, 2), np.uint64)
        np.cumsum(np.column_stack([hashes, mix64(hashes)]), axis=0, out=prefix_sums[1:])
        return {
            "n_shingles": sizes,
            "digest": to_binary(
                np.diff(prefix_sums[counts_to_offsets(sizes)], axis=0),
                np.arange(num_rows + 1),
            ),
            "shared": to_lists(
                hashes[shared_idx].view(np.int64), row[shared_idx], num_rows
            ),
        }

    corpus = Corpus(docs.select("doc_id", "text"), block_bytes)
    # Short fingerprints can collide and overcount a shingle. This affects ordering, never results.
    frequencies = corpus.census(
        lambda block: extract_shingles(block)[1],
        lambda total, _: np.ceil(3 * np.log2(total)),
        width=4,
    )
    output_schema = "n_shingles long, digest binary, shared array<long>"
    return corpus.annotate(frequencies, build_shingle_columns, output_schema).drop(
        "text"
    )
