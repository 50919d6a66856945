"""Fixed-depth prefix-free parsing (Boucher, Gagie, Kuhnle, Langmead, Manzini and Mun, 2019).

A *trigger* is a byte window selected only by its rolling hashes. A *phrase* runs from just after
the start of one trigger to the end of the next. A phrase suffix that includes its closing trigger
contains no other trigger, so none is a proper prefix of another. Corpus suffixes can therefore be
ordered by the rank of their phrase suffix in the dictionary's suffix array, with ties broken by the
rank of the remaining phrases in the parse's suffix array.

The usual trigger rule, a hash equal to 0 modulo p, allows unbounded phrase lengths. Here a window
is a trigger when its first or last four-byte gram has the minimum hash (Edgar's closed syncmers,
2021). This rule is also context-independent and guarantees a trigger in every ``depth`` bytes, so
suffixes that match to that depth share a closing trigger and can be sorted independently of all
others.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from linkscore.llm.arrays import counts_to_offsets, expand_group_indices, run_start_mask
from linkscore.llm.words import sliding_window_integers

GRAM_SIZE = 4
# Maximum number of suffixes starting in one phrase, so any subset fits in a 32-bit mask.
MAX_STRIDE = 32


class Phrases(NamedTuple):
    """Phrase occurrences, stored as byte offsets into a batch of texts."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    suffixes: (
        np.ndarray
    )  # number of suffixes of at least ``depth`` bytes starting in the phrase

    def take(self, selector: np.ndarray) -> Phrases:
        """Select occurrences by index array or boolean mask."""
        return Phrases(*(field[selector] for field in self))


def trigger_width(depth: int) -> int:
    """Return the largest trigger width that guarantees a trigger in every ``depth`` bytes."""
    return GRAM_SIZE + min((depth - GRAM_SIZE + 1) // 2, MAX_STRIDE)


def parse_phrases(data: np.ndarray, bounds: np.ndarray, depth: int) -> Phrases:
    """Split texts into phrases.

    Every position with at least ``depth`` bytes remaining belongs to exactly one phrase.
    """
    width = trigger_width(depth)
    triggers = _find_triggers(data, width)
    row_idx = np.searchsorted(bounds, triggers, "right") - 1
    start = np.maximum(np.append(0, triggers[:-1] + 1), bounds[row_idx])
    suffix_counts = np.minimum(triggers, bounds[row_idx + 1] - depth) - start + 1
    return Phrases(row_idx, start, triggers + width, suffix_counts).take(
        suffix_counts > 0
    )


def sort_suffixes(
    data: np.ndarray, phrases: Phrases, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort the suffixes starting in the given phrase occurrences by their first ``depth`` bytes.

    Returns, in sorted order, each suffix's occurrence index, its offset in that occurrence, and
    whether it differs from the previous suffix within that depth. The suffixes of each distinct
    phrase are sorted only once.
    """
    width = trigger_width(depth)
    lengths = phrases.end - phrases.start
    phrase_ids = _dense_rank(to_padded_matrix(data, phrases.start, lengths, depth))
    representatives = np.zeros(phrase_ids.max(initial=-1) + 1, np.int64)
    representatives[phrase_ids] = np.arange(len(phrase_ids))

    # Dictionary suffix array: rank every phrase suffix that includes its closing trigger.
    suffix_counts = lengths[representatives] - width + 1
    suffix_phrase_ids, suffix_offsets = expand_group_indices(suffix_counts)
    source_idx = representatives[suffix_phrase_ids]
    dictionary_rank = _dense_rank(
        to_padded_matrix(
            data,
            phrases.start[source_idx] + suffix_offsets,
            lengths[source_idx] - suffix_offsets,
            depth,
        )
    )

    # Parse suffix array: rank the phrases after each occurrence, up to the comparison depth.
    lookahead_lengths = phrases.suffixes - 1 + depth - lengths
    lookahead = to_padded_matrix(
        data, phrases.end, lookahead_lengths, max(depth - width, 1)
    )
    parse_rank = _dense_rank(lookahead)

    occurrence, offset = expand_group_indices(phrases.suffixes)
    suffix_rank = dictionary_rank[
        counts_to_offsets(suffix_counts)[phrase_ids[occurrence]] + offset
    ]
    sort_keys = suffix_rank << 32 | parse_rank[occurrence]
    order = np.argsort(sort_keys)
    occurrence = occurrence[order]
    offset = offset[order]

    differs = run_start_mask(suffix_rank[order])
    tie_idx = np.flatnonzero(run_start_mask(sort_keys[order]) & ~differs)
    lcp_lengths = (
        lookahead[occurrence[tie_idx]] != lookahead[occurrence[tie_idx - 1]]
    ).argmax(axis=1)
    differs[tie_idx] = (
        lengths[occurrence[tie_idx]] - offset[tie_idx] + lcp_lengths < depth
    )
    return occurrence, offset, differs


def to_padded_matrix(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Return a zero-padded matrix with one byte string per row."""
    if starts.max(initial=0) + width > len(data):
        data = np.concatenate([data, np.zeros(width, np.uint8)])
    matrix = sliding_window_view(data, width)[starts]
    matrix *= np.tri(width + 1, width, -1, np.uint8)[lengths]
    return matrix


def _dense_rank(strings: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each row of a byte matrix, in lexicographic order."""
    buffers = [None, pa.py_buffer(strings.reshape(-1))]
    column = pa.Array.from_buffers(pa.binary(strings.shape[1]), len(strings), buffers)
    return pc.rank(column, tiebreaker="dense").to_numpy().astype(np.int64) - 1


def _find_triggers(data: np.ndarray, width: int) -> np.ndarray:
    num_windows = len(data) - width + 1
    grams_per_window = width - GRAM_SIZE + 1
    if num_windows <= 0:
        return np.empty(0, np.int64)
    hashes = sliding_window_integers(data, GRAM_SIZE) * np.uint32(0x9E3779B1)
    rolling_min, span = hashes, 1
    while span < grams_per_window:
        step = min(span, grams_per_window - span)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        span = span + step
    endpoint_min = np.minimum(
        hashes[:num_windows], hashes[grams_per_window - 1 :][:num_windows]
    )
    return np.flatnonzero(endpoint_min == rolling_min[:num_windows])
