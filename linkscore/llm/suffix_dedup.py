"""Deduplicate byte substrings across documents, using a suffix array built by prefix-free parsing.

1. Parse each corpus block into phrases and count their closing triggers. A phrase whose trigger
   occurs only once cannot start a duplicate, so only the repetitive part of the text is retained.
2. Shuffle the remaining phrases by trigger, each with its trailing bytes. The receiving task
   combines the suffix arrays of its partition of the dictionary and of the parse into corpus order
   (``prefix_free``), where equal substrings are adjacent, and reports every occurrence outside the
   earliest document.
3. Send the results back to the source blocks, which merge them into spans and remove those spans.

Each block sends each distinct phrase and continuation once. If a trigger is still too frequent for
one task (a skewed key), its suffixes are partitioned individually by a hash of their own bytes.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from linkscore.llm.arrays import (
    counts_to_offsets,
    expand_group_indices,
    from_binary,
    group_minimum,
    merge_intervals,
    run_start_mask,
    to_binary,
)
from linkscore.llm.corpus import (
    BLOCK_BYTES,
    MESSAGE_HEADER_SCHEMA,
    Block,
    Corpus,
    assign_blocks,
    pack_messages,
    read_fingerprint_replies,
    unpack_messages,
)
from linkscore.llm.prefix_free import (
    GRAM_SIZE,
    MAX_STRIDE,
    Phrases,
    sort_suffixes,
    to_padded_matrix,
    parse_phrases,
    trigger_width,
)
from linkscore.llm.spans import SPANS_SCHEMA, intervals_to_spans, remove_spans
from linkscore.llm.tasks import group_by_block
from linkscore.llm.words import span_hashes

UNIQUE, SHARED, CROWDED = 0, 1, 2
# Number of phrase occurrences a task sorts per batch.
SORT_BATCH_SIZE = 8_000
OCCURRENCE_SCHEMA = (
    "rank binary, ticket binary, length binary, suffixes binary, bytes binary"
)


def remove_repeated_bytes(
    docs: DataFrame,
    min_length: int = 50,
    whole_characters: bool = True,
    block_bytes: int = BLOCK_BYTES,
    crowded_trigger: int = 20_000,
) -> DataFrame:
    """Remove every substring of ``min_length`` bytes that also occurs under a smaller ``doc_id``.

    Substrings never span documents and are matched against the original input. Returns every row
    with its deduplicated ``text``, ``n_bytes`` (before removal) and ``removed`` (maximal byte
    intervals). These overwrite columns of the same names; other columns are preserved. With
    ``whole_characters``, partially covered characters are kept, so the text remains valid UTF-8.
    ``crowded_trigger`` is the count at which a trigger is treated as skewed and its suffixes are
    distributed across all tasks; like ``block_bytes``, it never affects the result.

    Null, empty and short texts are unchanged, and long texts are not truncated. Duplicates within
    one document, or among rows that share an id, are not removed. Rows with a null id are neither
    modified nor matched against.
    """
    if not GRAM_SIZE < min_length < 1 << 8:
        raise ValueError(
            f"min_length must be above {GRAM_SIZE} and below 256, not {min_length}."
        )
    corpus = Corpus(docs, block_bytes)
    trigger_classes = corpus.census(
        lambda block: _ParsedBlock(block, min_length).trigger_hashes(),
        lambda total, _: np.digitize(total, [2, max(crowded_trigger, 2)]),
        width=4,
    )
    send_phrases = partial(_send_shared_phrases, depth=min_length, blocks=corpus.blocks)
    occurrences = corpus.respond(trigger_classes, send_phrases, OCCURRENCE_SCHEMA)
    duplicates = group_by_block(occurrences, corpus.blocks).applyInArrow(
        lambda messages: _find_repeats(messages, min_length),
        f"{MESSAGE_HEADER_SCHEMA}, ticket binary, repeated binary",
    )
    deduplicate_block = partial(
        _cut, depth=min_length, whole_characters=whole_characters
    )
    return corpus.annotate(
        duplicates,
        deduplicate_block,
        f"text binary, n_bytes long, removed {SPANS_SCHEMA}",
    )


class _ParsedBlock:
    """A block parsed into phrases. Re-parsing is cheaper than persisting the parse between passes."""

    def __init__(self, block: Block, depth: int) -> None:
        self.depth = depth
        self.data, self.bounds = from_binary(block.texts)
        phrases = parse_phrases(self.data, self.bounds, depth)
        self.phrases = phrases.take(block.has_id[phrases.row])
        self.rank = block.rank

    def trigger_hashes(self) -> np.ndarray:
        """Return the hash of each phrase's closing trigger."""
        return _trigger_hashes(self.data, self.phrases, self.depth)

    def contexts(self, phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Group phrases by context: all the bytes covered by their suffixes.

        Returns each phrase's context hash, group id and whether it is in the group's first document.
        """
        context_ends = phrases.start + phrases.suffixes + self.depth - 1
        hashes = span_hashes(self.data, phrases.start, context_ends)
        group_ids = np.unique(hashes, return_inverse=True)[1]
        rank = self.rank[phrases.row]
        return hashes, group_ids, group_minimum(group_ids, rank)[group_ids] == rank


def _send_shared_phrases(
    block: Block, replies: pa.Table, depth: int, blocks: int
) -> pa.Table:
    """Pack phrases into shuffle messages. ``ticket`` identifies the context and suffix in replies."""
    parsed = _ParsedBlock(block, depth)
    triggers = parsed.trigger_hashes()
    trigger_class = read_fingerprint_replies(triggers, replies)[0]
    _, context_ids, in_first_doc = parsed.contexts(parsed.phrases)
    send_idx = np.flatnonzero(in_first_doc & (trigger_class != UNIQUE))
    send_idx = send_idx[np.unique(context_ids[send_idx], return_index=True)[1]]
    full_phrases = parsed.phrases.take(send_idx)
    request_ids = context_ids[send_idx] * MAX_STRIDE

    # Phrases with a skewed trigger are compared within their own block. Each of their suffixes not
    # seen in an earlier document of the block is also hash-partitioned, to match across blocks.
    is_skewed = trigger_class[send_idx] == CROWDED
    phrase_destination = np.where(
        is_skewed, block.number, assign_blocks(triggers[send_idx], blocks)
    )
    parent, offset = expand_group_indices(full_phrases.suffixes * is_skewed)
    single_suffixes = Phrases(
        full_phrases.row[parent],
        full_phrases.start[parent] + offset,
        full_phrases.end[parent],
        np.ones_like(offset),
    )
    hashes, _, suffix_in_first_doc = parsed.contexts(single_suffixes)

    destination = np.append(
        phrase_destination, assign_blocks(hashes[suffix_in_first_doc], blocks)
    )
    order = np.argsort(destination)
    phrases = Phrases(
        *map(np.append, full_phrases, single_suffixes.take(suffix_in_first_doc))
    ).take(order)
    messages = pack_messages(
        destination[order],
        block.number,
        rank=block.rank[phrases.row],
        ticket=np.append(
            request_ids, (request_ids[parent] + offset)[suffix_in_first_doc]
        )[order].astype(np.uint32),
        length=(phrases.end - phrases.start).astype(np.uint8),
        suffixes=phrases.suffixes.astype(np.uint8),
    )
    sizes = phrases.suffixes + depth - 1
    max_width = MAX_STRIDE + depth
    payload = to_padded_matrix(parsed.data, phrases.start, sizes, max_width)[
        np.arange(max_width) < sizes[:, None]
    ]
    payload_offsets = counts_to_offsets(sizes)[
        np.append(run_start_mask(destination[order]), True)
    ]
    # Overlapping phrases are several times the text size, and Spark's codec barely compresses them.
    compress = zstandard.ZstdCompressor(level=1).compress
    compressed = map(compress, to_binary(payload, payload_offsets).to_pylist())
    return messages.append_column("bytes", pa.array(compressed, pa.binary()))


def _find_repeats(messages: pa.Table, depth: int) -> pa.Table:
    """Return, for each source block, bitmasks of the phrase suffixes seen in an earlier document."""
    rank, source_block = unpack_messages(messages, "rank", np.uint32)
    doc_keys = source_block.astype(np.int64) << 32 | rank
    suffix_counts = from_binary(messages["suffixes"])[0].astype(np.int64)
    starts = counts_to_offsets(suffix_counts + depth - 1)[:-1]
    phrases = Phrases(
        doc_keys, starts, starts + from_binary(messages["length"])[0], suffix_counts
    )
    decompressed = map(
        zstandard.ZstdDecompressor().decompress, messages["bytes"].to_pylist()
    )
    data = np.frombuffer(b"".join([*decompressed, bytes(depth)]), np.uint8)

    masks = np.zeros(len(doc_keys), np.uint32)
    num_batches = len(doc_keys) // SORT_BATCH_SIZE + 1
    batch_ids = _trigger_hashes(data, phrases, depth) % np.uint64(num_batches)
    for phrase_idx in (
        np.flatnonzero(batch_ids == batch_id) for batch_id in range(num_batches)
    ):
        occurrence, offset, is_run_start = sort_suffixes(
            data, phrases.take(phrase_idx), depth
        )
        suffix_doc_keys = doc_keys[phrase_idx][occurrence]
        run_ids = np.cumsum(is_run_start) - 1
        is_duplicate = (
            group_minimum(run_ids, suffix_doc_keys)[run_ids] < suffix_doc_keys
        )
        masks[phrase_idx] = np.bincount(
            occurrence[is_duplicate], 1 << offset[is_duplicate], len(phrase_idx)
        )

    has_repeats = masks > 0
    request_ids = from_binary(messages["ticket"], np.uint32)[0]
    block_id = messages["block"][0].as_py()
    return pack_messages(
        source_block[has_repeats],
        block_id,
        ticket=request_ids[has_repeats],
        repeated=masks[has_repeats],
    )


def _cut(block: Block, replies: pa.Table, depth: int, whole_characters: bool) -> dict:
    parsed = _ParsedBlock(block, depth)
    phrases = parsed.phrases
    _, context_ids, in_first_doc = parsed.contexts(phrases)
    reply_context_ids, suffix_offsets = np.divmod(
        from_binary(replies["ticket"], np.uint32)[0], MAX_STRIDE
    )
    context_masks = np.zeros(len(context_ids), np.uint32)
    np.bitwise_or.at(
        context_masks,
        reply_context_ids,
        from_binary(replies["repeated"], np.uint32)[0] << suffix_offsets,
    )
    masks = np.where(
        in_first_doc, context_masks[context_ids], (1 << phrases.suffixes) - 1
    )

    # A phrase's suffixes start less than ``depth`` bytes apart, so their substrings form one span.
    matched = phrases.take(masks > 0)
    masks = masks[masks > 0]
    lowest_bit = np.frexp(masks & -masks)[1] - 1
    highest_bit = np.frexp(masks)[1] - 1
    row, starts, ends = merge_intervals(
        matched.row, matched.start + lowest_bit, matched.start + highest_bit + depth
    )
    if whole_characters:
        is_continuation_byte = np.append(parsed.data >> 6 == 0b10, False)
        is_continuation_byte[parsed.bounds] = False
        for _ in range(3):
            starts, ends = (
                starts + is_continuation_byte[starts],
                ends - is_continuation_byte[ends],
            )
        row, starts, ends = (values[starts < ends] for values in (row, starts, ends))
    return {
        "text": remove_spans(block.texts, row, starts, ends),
        "n_bytes": np.diff(parsed.bounds),
        "removed": intervals_to_spans(row, starts, ends, parsed.bounds),
    }


def _trigger_hashes(data: np.ndarray, phrases: Phrases, depth: int) -> np.ndarray:
    return span_hashes(data, phrases.end - trigger_width(depth), phrases.end)
