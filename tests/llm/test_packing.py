"""Test that sequence packing preserves every token and the LP relaxation reaches its optimum."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from linkscore.llm.cutting_stock import (
    first_fit_decreasing,
    plan_patterns,
    solve_relaxation,
)
from linkscore.llm.packing import assemble_sequences, pack_documents
from linkscore.llm.tokens import Encoder, read_vocabulary
from tests.llm.corpora import create_documents_df, build_edge_case_corpus


def histogram(capacity, counts):
    demand = np.zeros(capacity + 1, np.int64)
    demand[list(counts)] = list(counts.values())
    return demand


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(file):
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], file))
    encoder = Encoder(vocabulary)
    tokenizer = Tokenizer.from_str(vocabulary)
    rng = random.Random(1)
    fragments = [*"    \n\t  \x1c\0.é言😀7", "the", "'s", "Word", "<|endoftext|>"]
    for _ in range(3):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(500)
        ]
        token_ids, offsets = encoder.encode(pa.array(texts))
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])
        ] == [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


def test_column_generation_beats_first_fit_decreasing_worst_case():
    demand = histogram(100, {51: 600, 27: 600, 26: 600, 23: 1200})
    assert sum(pattern.repeats for pattern in first_fit_decreasing(demand)) == 1100
    assert sum(pattern.repeats for pattern in plan_patterns(demand)) == 900


def test_lp_relaxation_reaches_known_optimum():
    demand = histogram(100, {45: 9700, 36: 61000, 31: 39500, 14: 21100})
    objective_value = sum(
        pattern.repeats for pattern in solve_relaxation(demand, gap=0)
    )
    assert objective_value == pytest.approx(45225, abs=0.5)


@pytest.mark.parametrize("most", [2, 50, 10**11])
def test_patterns_use_every_piece_exactly_once(most):
    demand = np.append(0, np.random.default_rng(most).integers(0, most, 96))
    packed_counts = Counter()
    for pattern in plan_patterns(demand):
        assert pattern.tokens <= 96
        packed_counts.update(
            {
                length: count * pattern.repeats
                for length, count in pattern.pieces.items()
            }
        )
    assert (histogram(96, packed_counts) == demand).all()


@pytest.mark.parametrize(
    "rows",
    [build_edge_case_corpus(), [(n, " the" * 70) for n in range(300)]],
    ids=["odd", "one length"],
)
def test_packed_sequences_preserve_all_document_tokens(spark, rows):
    pieces_df = pack_documents(
        create_documents_df(spark, rows), capacity=128, max_padding=2
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(pieces_df, 128, 7).collect()
    }
    assert sorted(sequences) == list(range(len(sequences)))
    assert all(
        126 <= sequences[sequence_id].n_tokens <= 128
        for sequence_id in range(len(sequences) - 1)
    )

    actual, next_offsets = Counter(), Counter()
    for piece in sorted(pieces_df.collect(), key=lambda piece: piece.offset):
        assert piece.offset == next_offsets[piece.sequence_id]
        next_offsets[piece.sequence_id] += piece.length
        token_ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")[
            piece.offset :
        ][: piece.length]
        indexed_tokens = enumerate(token_ids, piece.start)
        actual.update(
            (piece.doc_id, piece.doc_tokens, *indexed_token)
            for indexed_token in indexed_tokens
        )
    tokenizer = Tokenizer.from_str(read_vocabulary())
    expected = Counter()
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.update(
            (doc_id, len(token_ids), *indexed_token)
            for indexed_token in enumerate(token_ids)
        )
    assert actual == expected
    for row in sequences.values():
        assert np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist() == [7] * (
            128 - row.n_tokens
        )


def test_empty_corpus_returns_no_pieces(spark):
    assert pack_documents(create_documents_df(spark, [])).collect() == []
