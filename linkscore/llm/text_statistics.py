"""Language-independent document statistics for separating prose from low-quality text."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from linkscore.llm.arrays import run_start_mask
from linkscore.llm.words import VERBATIM, Words

SENTENCE_PUNCTUATION = ".,;:'\"()-"
# Byte classes, each measured as a fraction of the text's bytes.
BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase.encode(),
    "other_letters": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    "digits": string.digits.encode(),
    "sentence_marks": SENTENCE_PUNCTUATION.encode(),
    "symbols": bytes(
        ord(char) for char in string.punctuation if char not in SENTENCE_PUNCTUATION
    ),
    "line_breaks": b"\n",
}
STATISTICS = (
    *BYTE_CLASSES,
    "log_words",
    "log_word_length",
    "short_words",
    "vocabulary_growth",
    "top_word",
    "repeated_pairs",
    "repeated_phrases",
)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of finite :data:`STATISTICS` per text. Null texts are treated as empty."""
    words = Words(texts, VERBATIM)
    num_rows = len(texts)
    byte_count = np.diff(words.text_bounds)
    word_count = np.maximum(words.counts, 1)
    bin_idx = np.repeat(np.arange(num_rows) * 256, byte_count) + words.data
    histogram = np.bincount(bin_idx, minlength=num_rows * 256).reshape(num_rows, 256)
    class_fractions = [
        histogram[:, list(k)].sum(axis=1) / np.maximum(byte_count, 1)
        for k in BYTE_CLASSES.values()
    ]
    row = np.repeat(np.arange(num_rows), words.counts)
    word_lengths = words.ends - words.starts
    repeated_words, max_word_repeats = _count_repeated_ngrams(words, 1)
    return np.column_stack(
        [
            *np.sqrt(class_fractions),
            np.log1p(words.counts),
            np.log1p(np.bincount(row, word_lengths, num_rows) / word_count),
            np.bincount(row, word_lengths <= 3, num_rows) / word_count,
            np.log1p(words.counts - repeated_words) / np.log1p(word_count),
            max_word_repeats / word_count,
            _count_repeated_ngrams(words, 2)[0] / word_count,
            _count_repeated_ngrams(words, 5)[0] / word_count,
        ]
    )


def _count_repeated_ngrams(
    words: Words, gram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's total and maximum n-gram repeat counts, excluding first occurrences."""
    row, _, hashes = words.windows(gram_size)
    keys = np.sort(row << 40 | (hashes >> np.uint64(24)).astype(np.int64))
    run_starts = np.flatnonzero(run_start_mask(keys))
    repeats = np.diff(run_starts, append=len(keys)) - 1
    max_repeats = np.zeros(len(words.counts), np.int64)
    np.maximum.at(max_repeats, row[run_starts], repeats)
    return np.bincount(row[run_starts], repeats, len(max_repeats)), max_repeats
