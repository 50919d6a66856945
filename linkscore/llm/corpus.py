"""Range-partition a corpus into blocks by document id and count fingerprints across them.

A text has about as many windows as words, so shuffling one row per window would move several times
the size of the text. Instead, each block pre-aggregates its fingerprints and packs the distinct
ones into *messages*, one per counting block. Spark shuffles the messages and cogroups the replies
with the text. A fingerprint is sent at most once per block regardless of its frequency. Blocks are
ordered by id, so the sender also identifies which block contains the first occurrence.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from linkscore.llm.arrays import from_binary, group_minimum, run_start_mask, to_binary
from linkscore.llm.tasks import group_by_block, get_shuffle_partitions, text_bytes
from linkscore.plans.ordering import with_running_totals
from linkscore.plans.workspace import store

# A task needs about 25 times the block size in memory. Larger blocks send fewer, larger messages.
BLOCK_BYTES = 6 << 20
# A small corpus uses smaller blocks for full parallelism, down to this minimum.
MIN_BLOCK_BYTES = 64 << 10
MESSAGE_HEADER_SCHEMA = "block int, sender int"


class Block:
    """Task-local view of the documents in one block."""

    def __init__(self, table: pa.Table) -> None:
        self.number = table["block"][0].as_py()
        self.texts = table["text"]
        self.has_id = table["doc_id"].is_valid().to_numpy()
        self.rank = (
            pc.rank(table["doc_id"], tiebreaker="dense").to_numpy().astype(np.uint32)
        )


class Corpus:
    """Documents range-partitioned by ``doc_id`` into blocks of about ``block_bytes`` of text.

    Rows with the same id share a block, and rows with a null id are hashed across all blocks. Only
    the block boundaries are collected to the driver. All passes in a query reuse a single shuffle
    of the text.
    """

    def __init__(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> None:
        self._columns = docs.columns
        other_columns = [name for name in docs.columns if name != "text"]
        prepared = docs.select(
            col("doc_id").cast("long").alias("doc_id"),
            text_bytes().alias("text"),
            struct(*map(_quote_identifier, other_columns)).alias("others"),
        )
        splits = [
            -math.inf,
            *_compute_block_boundaries(prepared, block_bytes),
            math.inf,
        ]
        self.blocks = len(splits) - 1
        bucketed = Bucketizer(
            splits=splits, inputCol="doc_id", outputCol="block"
        ).transform(prepared)
        fallback_block = pmod(xxhash64("text"), lit(self.blocks))
        self._rows = bucketed.withColumn(
            "block", coalesce("block", fallback_block).cast("int")
        )

    def census(
        self,
        fingerprint_fn: Callable[[Block], np.ndarray],
        reply_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
        width: int,
    ) -> DataFrame:
        """Count 64-bit fingerprints across the corpus and return the reply messages.

        ``reply_fn(total, in_earlier_block)`` computes the byte returned to a block for each
        fingerprint. Decode the replies with :func:`read_fingerprint_replies`.
        A fingerprint's high bits select the counting block, and only its low ``width`` bytes are
        sent, so its collision probability does not grow with the corpus.
        """
        num_blocks = self.blocks

        def count_local(table: pa.Table) -> pa.Table:
            block = Block(table)
            fingerprints, counts = np.unique(fingerprint_fn(block), return_counts=True)
            keys = fingerprints.view(np.uint8).reshape(-1, 8)[:, :width]
            counts = np.minimum(counts, np.iinfo(np.uint16).max).astype(np.uint16)
            return pack_messages(
                assign_blocks(fingerprints, num_blocks),
                block.number,
                keys=keys,
                counts=counts,
            )

        def merge_counts(messages: pa.Table) -> pa.Table:
            counts, senders = unpack_messages(messages, "counts", np.uint16)
            keys = np.zeros((len(counts), 8), np.uint8)
            keys[:, :width] = from_binary(messages["keys"])[0].reshape(-1, width)
            key_ids = np.unique(keys.view(np.uint64).ravel(), return_inverse=True)[1]
            replies = reply_fn(
                np.bincount(key_ids, counts)[key_ids],
                group_minimum(key_ids, senders)[key_ids] < senders,
            )
            return pack_messages(
                senders, messages["block"][0].as_py(), replies=replies.astype(np.uint8)
            )

        partial_counts = group_by_block(self._rows, num_blocks).applyInArrow(
            count_local, f"{MESSAGE_HEADER_SCHEMA}, keys binary, counts binary"
        )
        return group_by_block(partial_counts, num_blocks).applyInArrow(
            merge_counts, f"{MESSAGE_HEADER_SCHEMA}, replies binary"
        )

    def respond(
        self,
        messages: DataFrame,
        block_fn: Callable[[Block, pa.Table], pa.Table],
        payload_schema: str,
    ) -> DataFrame:
        """Apply ``block_fn`` to each block and its incoming messages to produce new messages."""
        return self._meet(messages).applyInArrow(
            lambda table, incoming: block_fn(Block(table), incoming),
            f"{MESSAGE_HEADER_SCHEMA}, {payload_schema}",
        )

    def annotate(
        self,
        messages: DataFrame,
        block_fn: Callable[[Block, pa.Table], dict],
        added_schema: str,
    ) -> DataFrame:
        """Return the documents with the columns ``block_fn`` computes from each block's messages."""
        fields = StructType.fromDDL(added_schema)
        passthrough = ["others"] if "text" in fields.names else ["others", "text"]

        def annotate_block(table: pa.Table, incoming: pa.Table) -> pa.Table:
            return pa.table(
                {name: table[name] for name in passthrough}
                | block_fn(Block(table), incoming)
            )

        schema = StructType(
            [*(self._rows.schema[name] for name in passthrough), *fields]
        )
        original_columns = [
            (
                col("text").cast("string")
                if name == "text"
                else col("others")[name].alias(name)
            )
            for name in self._columns
            if name == "text" or name.lower() not in fields.names
        ]
        annotated = self._meet(messages).applyInArrow(annotate_block, schema)
        return annotated.select(
            *original_columns, *(name for name in fields.names if name != "text")
        )

    def _meet(self, messages: DataFrame):
        return group_by_block(self._rows, self.blocks).cogroup(
            group_by_block(messages, self.blocks)
        )


def assign_blocks(fingerprints: np.ndarray, blocks: int) -> np.ndarray:
    """Map each fingerprint to a block by its high bits. The mapping preserves sort order."""
    return (
        (fingerprints >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)
    ).astype(np.int32)


def pack_messages(
    destinations: np.ndarray, sender: int, **payload: np.ndarray
) -> pa.Table:
    """Pack the payload into one message row per run of items with the same destination."""
    run_starts = np.flatnonzero(run_start_mask(destinations))
    offsets = np.append(run_starts, len(destinations))
    header = {
        "block": destinations[run_starts].astype(np.int32),
        "sender": np.full(len(run_starts), sender, np.int32),
    }
    return pa.table(
        header | {name: to_binary(values, offsets) for name, values in payload.items()}
    )


def unpack_messages(
    messages: pa.Table, name: str, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values of payload column ``name`` across all messages, and each value's sender."""
    values, offsets = from_binary(messages[name], dtype)
    return values, np.repeat(messages["sender"].to_numpy(), np.diff(offsets))


def read_fingerprint_replies(
    fingerprints: np.ndarray, messages: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return each fingerprint's reply and its index among the block's distinct fingerprints."""
    inverse = np.unique(fingerprints, return_inverse=True)[1]
    return from_binary(messages.sort_by("sender")["replies"])[0][inverse], inverse


def _compute_block_boundaries(docs: DataFrame, block_bytes: int) -> list[float]:
    """Return the ids at which the cumulative byte count crosses a multiple of the block size."""
    size_sql = "coalesce(length(text), 0) + 32L AS bytes"
    sizes = store(docs.selectExpr("doc_id", size_sql), total="coalesce(sum(bytes), 0)")
    total_bytes = sizes.figures["total"]
    block_size = min(
        block_bytes,
        max(total_bytes // get_shuffle_partitions(docs.sparkSession), MIN_BLOCK_BYTES),
    )
    cumulative = with_running_totals(
        sizes.frame.dropna(), ["doc_id"], {"through": "bytes"}
    )
    boundary_docs = cumulative.filter(
        f"through div {block_size + 1} > (through - bytes) div {block_size + 1}"
    )
    boundaries = sorted(
        {float(row.doc_id) for row in boundary_docs.select("doc_id").collect()}
    )
    sizes.discard()
    # Add blocks beyond the largest possible id to provide capacity for rows with a null id.
    extra_blocks = max(total_bytes // (block_size + 1), 1) - len(boundaries)
    return boundaries + [2.0**64 * (i + 1) for i in range(extra_blocks)]


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
