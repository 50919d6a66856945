"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from linkscore.llm.arrays import counts_to_offsets, from_binary, to_binary

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
# Limits for an encoder's word cache. Each entry takes about 150 bytes.
WORD_CACHE_SIZE = 500_000
MAX_CACHED_WORD_LENGTH = 40
# Uncached words are tokenized in batches, which halves tokenization time.
WORDS_PER_CALL = 200


def read_vocabulary(path: str | None = None) -> str:
    """Read a tokenizer file, defaulting to the byte-level one in ``$TOKENIZER_DIR``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    return file.read_text(encoding="utf-8")


class Encoder:
    """Tokenizer wrapper with a word cache. Produces identical ids and adds no special tokens.

    A byte-level tokenizer always starts a new token at a space that follows a visible ASCII
    character or precedes an ASCII letter, so texts are split there. Other tokenizers get whole texts.
    """

    def __init__(self, vocabulary: str) -> None:
        # Spark provides the parallelism.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_byte_lengths(json.loads(vocabulary))
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode valid UTF-8 texts into a flat array of token ids and each text's offsets in it."""
        data, offsets = from_binary(texts)
        if self._token_bytes is None:
            return self._tokenize(data, offsets)
        is_boundary = _token_boundary_mask(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary(data, boundaries).dictionary_encode()
        ids, word_offsets = from_binary(
            self._look_up(words.dictionary).take(words.indices), "<u4"
        )
        return ids, word_offsets[np.searchsorted(boundaries, offsets)]

    def _look_up(self, words: pa.Array) -> pa.Array:
        cached = pa.array(
            list(map(self._known.get, words.to_numpy(False))), pa.binary()
        )
        misses = words.filter(cached.is_null())
        data, offsets = from_binary(misses)
        is_batch_start = ~_token_boundary_mask(data)[offsets]
        is_batch_start[::WORDS_PER_CALL] = True
        ids = self._tokenize(data, offsets[is_batch_start])[0]
        encoded = to_binary(
            ids, np.searchsorted(counts_to_offsets(self._token_bytes[ids]), offsets)
        )
        if len(self._known) < WORD_CACHE_SIZE:
            cacheable = np.diff(offsets) <= MAX_CACHED_WORD_LENGTH
            self._known.update(
                zip(
                    misses.to_numpy(False)[cacheable],
                    encoded.to_numpy(False)[cacheable],
                )
            )
        return pc.replace_with_mask(cached, cached.is_null(), encoded)

    def _tokenize(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        raw = data.tobytes()
        encode = self._tokenizer.encode_batch_fast
        id_lists = [
            encode([raw[start:end].decode()], add_special_tokens=False)[0].ids
            for start, end in pairwise(offsets.tolist())
        ]
        return np.fromiter(chain.from_iterable(id_lists), "<u4"), counts_to_offsets(
            list(map(len, id_lists))
        )


def _token_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Flag guaranteed byte-level token starts, with one entry per offset including the end."""
    is_boundary = np.zeros(len(data) + 1, bool)
    prev_is_visible = data[:-2] - ord("!") < 94
    next_is_letter = (data[2:] | 0x20) - ord("a") < 26
    is_boundary[1:-2] = (data[1:-1] == ord(" ")) & (prev_is_visible | next_is_letter)
    return is_boundary


def _token_byte_lengths(config: dict) -> np.ndarray | None:
    """Return each token id's byte length, or None if this is not a plain byte-level tokenizer."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    added_tokens = config.get("added_tokens", [])
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
        or pre_tokenizer.get("add_prefix_space")
        or config.get("normalizer")
        or model.get("continuing_subword_prefix")
        or model.get("end_of_word_suffix")
        or any(symbol not in model["vocab"] for symbol in ByteLevel.alphabet())
        or any(
            " " in token["content"] or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        )
    ):
        return None
    length_by_id = {token_id: len(token) for token, token_id in model["vocab"].items()}
    length_by_id |= {
        token["id"]: len(token["content"].encode()) for token in added_tokens
    }
    lengths = np.zeros(max(length_by_id) + 1, np.int32)
    lengths[list(length_by_id)] = list(length_by_id.values())
    return lengths
