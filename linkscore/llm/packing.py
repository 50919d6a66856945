"""Pack tokenised documents into fixed-length sequences with few splits and little padding."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from linkscore.llm.arrays import counts_to_offsets, expand_group_indices, to_binary
from linkscore.llm.cutting_stock import plan_patterns
from linkscore.llm.tasks import add_package_to_worker_path, iter_slices
from linkscore.llm.tokens import Encoder, read_vocabulary
from linkscore.plans.combining import broadcast_if_small
from linkscore.plans.workspace import materialize, store

ID_BYTES = 4
ENCODE_BATCH_BYTES = 2 << 20
PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary, shard int, place long"
SLOT_COLUMNS = [
    "slot_length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_position",
]


def pack_documents(
    docs: DataFrame,
    capacity: int = 1024,
    eos_id: int = 0,
    max_padding: int = 8,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Assign every token of every document to exactly one sequence of at most ``capacity`` tokens.

    Each document is tokenised, terminated with ``eos_id`` and split into full-length pieces plus a
    remainder. Cutting-stock patterns are planned from the histogram of piece lengths, the only data
    collected to the driver. Each piece is assigned a slot by its rank among pieces of the same
    length. Pieces whose pattern would need more than ``max_padding`` padding tokens are instead
    concatenated and split again at sequence boundaries, so only the last sequence can exceed that
    limit.

    Returns one row per piece: ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``doc_tokens``, ``ids`` (little-endian unsigned 32-bit), ``sequence_id`` (consecutive from 0)
    and ``offset`` (in the sequence, without gaps).

    A null or empty text encodes to just ``eos_id``, and long texts are not truncated. Duplicate
    rows and rows with a null id are packed normally, other columns are ignored, and empty input
    produces no pieces.
    """
    pieces = materialize(_split_documents(docs, capacity, eos_id, tokenizer_file))
    shard_counts = store(
        pieces.groupBy("length", "shard").agg(expr("count(*) AS pieces"))
    )
    demand = np.zeros(capacity + 1, np.int64)
    for length, count in shard_counts.frame.groupBy("length").sum("pieces").collect():
        demand[length] = count
    slots = docs.sparkSession.createDataFrame(_slots(demand, max_padding))

    # Derive ranks from per-shard counts to avoid shuffling all pieces of a length to one task.
    running_total = F.sum("pieces").over(Window.partitionBy("length").orderBy("shard"))
    shard_offsets = shard_counts.frame.select(
        "length", "shard", (running_total - col("pieces")).alias("before")
    )
    ranked = pieces.join(
        broadcast_if_small(shard_offsets, shard_counts.rows), ["length", "shard"]
    )
    join_condition = expr(
        "length = slot_length AND before + place BETWEEN first_rank AND end_rank - 1"
    )
    positioned = (
        ranked.join(broadcast(slots), join_condition)
        .withColumn("nth", expr("before + place - first_rank"))
        .selectExpr(
            "*",
            f"first_position + (nth div per_sequence) * {capacity} + nth % per_sequence * length"
            " AS position",
        )
    )
    return _split_at_sequence_boundaries(positioned, capacity)


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into padded sequences: ``sequence_id, n_tokens, piece_lengths, ids``."""
    sorted_parts = expr(
        "sort_array(collect_list(struct(offset, length, ids))) AS parts"
    )
    pad_hex = pad_id.to_bytes(ID_BYTES, "little").hex()
    concat_sql = "aggregate(parts, X'', (so_far, part) -> concat(so_far, part.ids))"
    return (
        pieces.groupBy("sequence_id")
        .agg(expr("sum(length) AS n_tokens"), sorted_parts)
        .selectExpr(
            "sequence_id",
            "n_tokens",
            "parts.length AS piece_lengths",
            f"rpad({concat_sql}, {capacity * ID_BYTES}, X'{pad_hex}') AS ids",
        )
    )


def _split_documents(
    docs: DataFrame, capacity: int, eos_id: int, tokenizer_file: str | None
) -> DataFrame:
    """Tokenise documents and split them into pieces of at most ``capacity`` tokens.

    ``place`` is a piece's rank among pieces of the same length in its partition (``shard``).
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        read_vocabulary(tokenizer_file)
    )

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary.value)
        running_counts = np.zeros(capacity + 1, np.int64)
        for rows in (
            batch[part]
            for batch in batches
            for part in iter_slices(batch["text"], ENCODE_BATCH_BYTES)
        ):
            ids, bounds = encoder.encode(rows["text"])
            token_counts = np.diff(bounds) + 1
            row_idx, piece_idx = expand_group_indices(-(-token_counts // capacity))
            length = np.minimum(token_counts[row_idx] - piece_idx * capacity, capacity)
            batch_counts = np.bincount(length, minlength=capacity + 1)
            local_rank = running_counts[length]
            local_rank[np.argsort(length, kind="stable")] += expand_group_indices(
                batch_counts
            )[1]
            running_counts += batch_counts
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"].take(row_idx),
                    "start": piece_idx * capacity,
                    "length": length,
                    "doc_tokens": token_counts[row_idx],
                    "ids": to_binary(
                        np.insert(ids, bounds[1:], eos_id), counts_to_offsets(length)
                    ),
                    "shard": np.full(
                        len(row_idx), TaskContext.get().partitionId(), np.int32
                    ),
                    "place": local_rank,
                }
            )

    add_package_to_worker_path(docs.sparkSession)
    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "binary(make_valid_utf8(string(text))) AS text"
    )
    return texts.mapInArrow(encode_and_split, PIECE_SCHEMA)


def _slots(demand: np.ndarray, max_padding: int) -> pa.Table:
    """Map the rank ranges of each piece length to global token positions across all sequences.

    There is one row per pattern and length, and at most a few patterns per length.
    """
    capacity = len(demand) - 1
    slots = []
    num_sequences = 0
    assigned = np.zeros_like(demand)
    for pattern in plan_patterns(demand):
        if capacity - pattern.tokens <= max_padding:
            position = num_sequences * capacity
            for length, count in pattern.pieces.items():
                end_rank = assigned[length] + count * pattern.repeats
                slots.append((length, assigned[length], end_rank, count, position))
                assigned[length], position = end_rank, position + count * length
            num_sequences += pattern.repeats
    position = num_sequences * capacity
    for length in np.flatnonzero(demand - assigned):
        count = demand[length] - assigned[length]
        slots.append((length, assigned[length], demand[length], count, position))
        position += count * length
    columns = np.array(slots, np.int64).reshape(-1, len(SLOT_COLUMNS)).T
    return pa.table(dict(zip(SLOT_COLUMNS, columns)))


def _split_at_sequence_boundaries(pieces: DataFrame, capacity: int) -> DataFrame:
    return (
        pieces.withColumn(
            "fits", expr(f"least(length, {capacity} - position % {capacity})")
        )
        .withColumn(
            "skip", expr("explode(if(fits < length, array(0L, fits), array(0L)))")
        )
        .withColumn("length", expr("if(skip = 0, fits, length - fits)"))
        .selectExpr(
            "doc_id",
            "start + skip AS start",
            "length",
            "doc_tokens",
            f"substring(ids, int(skip * {ID_BYTES} + 1), int(length * {ID_BYTES})) AS ids",
            f"(position + skip) div {capacity} AS sequence_id",
            f"(position + skip) % {capacity} AS offset",
        )
    )
