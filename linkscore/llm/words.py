"""Vectorised word splitting and rolling hashes over the UTF-8 bytes of a batch of texts."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from linkscore.llm.arrays import counts_to_offsets, expand_group_indices, from_binary

ROLLING_BASE = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


@dataclass(frozen=True)
class WordRule:
    """Word splitting options: the separator bytes and whether to apply ASCII case folding."""

    separators: bytes
    fold_case: bool


# Case-sensitive words, split on ASCII whitespace.
VERBATIM = WordRule(b" \t\n\v\f\r", fold_case=False)
CASE_FOLDED = WordRule(VERBATIM.separators, fold_case=True)
# Alphanumeric runs. Every non-ASCII character is treated as a letter.
NORMALISED = WordRule(
    bytes(b for b in range(128) if not chr(b).isalnum()), fold_case=True
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection that distributes 64-bit values uniformly."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def sliding_window_integers(data: np.ndarray, width: int) -> np.ndarray:
    """Return the ``width``-byte little-endian integer at each byte offset, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(width, np.uint8)])
    return np.ndarray(len(data), f"<u{width}", padded, strides=(1,))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte span of any length, in 8-byte chunks."""
    chunks = sliding_window_integers(data, 8)
    lengths = ends - starts
    hashes = mix64(
        chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    for batch in np.split(long_spans, range(1 << 15, len(long_spans), 1 << 15)):
        num_extra_chunks = (lengths[batch] - 1) // 8
        span_idx, chunk_idx = expand_group_indices(num_extra_chunks)
        offsets = starts[batch][span_idx] + 8 * (chunk_idx + 1)
        chunk_hashes = mix64(
            chunks[offsets]
            & _LOW_BYTE_MASKS[np.minimum(ends[batch][span_idx] - offsets, 8)]
        )
        chunk_hashes = mix64(chunk_hashes + (chunk_idx + 1).astype(np.uint64))
        hashes[batch] += np.add.reduceat(
            chunk_hashes, counts_to_offsets(num_extra_chunks)[:-1]
        )
    return mix64(hashes)


class Words:
    """The words of a text column, indexed across the whole batch. Null texts have no words."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray, rule: WordRule) -> None:
        data, self.text_bounds = from_binary(texts)
        self._bytes = data.tobytes().lower() if rule.fold_case else data.tobytes()
        self.data = np.frombuffer(self._bytes, np.uint8)
        word_byte_table = bytes(byte not in rule.separators for byte in range(256))
        is_word_byte = np.frombuffer(self._bytes.translate(word_byte_table), bool)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.text_bounds] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        return span_hashes(self.data, self.starts, self.ends)

    def windows(
        self, width: int, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row, start index and Rabin-Karp hash of each ``width``-word window in a text.

        With ``keep_short``, a text with fewer than ``width`` words (but at least one) is one window.
        """
        widths = np.clip(self.counts, 1 if keep_short else width, width)
        row, starts = expand_group_indices(np.maximum(self.counts - widths + 1, 0))
        starts += self.bounds[row]
        prefix_sums, inverse_powers = self._rolling
        return (
            row,
            starts,
            mix64(
                (prefix_sums[starts + widths[row]] - prefix_sums[starts])
                * inverse_powers[starts]
            ),
        )

    def between(self, start_idx: int, end_idx: int) -> tuple[bytes, ...]:
        """Return the words in the half-open index range ``[start_idx, end_idx)``."""
        spans = zip(
            self.starts[start_idx:end_idx].tolist(),
            self.ends[start_idx:end_idx].tolist(),
        )
        return tuple(self._bytes[start:stop] for start, stop in spans)

    @cached_property
    def _rolling(self) -> tuple[np.ndarray, np.ndarray]:
        """Prefix sums of ``hash[i] * base**i`` modulo 2**64, and inverse powers to undo the shift."""
        prefix_sums = np.zeros(len(self.starts) + 1, np.uint64)
        np.cumsum(self.hashes() * self._powers(ROLLING_BASE), out=prefix_sums[1:])
        return prefix_sums, self._powers(pow(ROLLING_BASE, -1, 1 << 64))

    def _powers(self, base: int) -> np.ndarray:
        return np.cumprod(np.full(len(self.starts), base, np.uint64))
