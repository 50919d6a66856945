"""Build an inner-product nearest-neighbour graph with NN-descent (Dong, Charikar and Li, 2011).

A neighbour of a neighbour is likely to be a neighbour. Each iteration combines forward and reverse
edges into every node's neighbourhood, joins in the vectors, and treats each pair of members as
candidate neighbours. Neighbourhoods are processed in blocks, so a block fetches each vector once
and emits one candidate list per node. Identical vectors are deduplicated into one node, and hub
nodes use a different bounded sample of their reverse neighbours in each iteration, so group sizes
do not grow with the data.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, desc, expr, inline, lit

from linkscore.llm.arrays import expand_group_indices, run_start_mask, to_lists
from linkscore.llm.tasks import group_by_block
from linkscore.llm.vectors import flatten_lists, to_matrix, select_valid_vectors
from linkscore.plans.ordering import top_n_per_group, with_positions
from linkscore.plans.workspace import materialize, store

# Total vector components of a block's own nodes. A block fetches up to 2 * degree times as many, at
# eight bytes each, or 270 MB at most. Fewer blocks means each vector is replicated less often.
BLOCK_COMPONENTS = 1 << 19
# Minimum nodes per block when a small index is split further to use every core.
MIN_BLOCK_NODES = 1 << 10
# Each node is initialised with its nearest neighbours in two random groups of about this size.
SEED_GROUP_SIZE = 200
# Number of scores a task computes per batch, and of candidates it buffers before pruning.
SCORE_BATCH_SIZE = 1 << 20
NEIGHBOUR_LIST_SCHEMA = (
    "node long, neighbours array<long>, scores array<float>, fresh array<boolean>"
)


@dataclass(frozen=True)
class NeighbourGraph:
    """A vector index whose tables are stored in the shared directory."""

    copies: DataFrame  # vec_id, digest: every valid row
    nodes: DataFrame  # node, digest, vector: distinct vectors, numbered in order of smallest id
    links: DataFrame  # node, neighbours
    size: int
    dimensions: int
    blocks: int


def build_neighbour_graph(
    embeddings: DataFrame,
    degree: int = 32,
    tolerance: float = 0.05,
    block_components: int = BLOCK_COMPONENTS,
) -> NeighbourGraph:
    """Index every valid row of ``embeddings`` (``vec_id, embedding``); other columns are ignored.

    Each node keeps its top ``degree`` neighbours. The descent converges when an iteration replaces
    at most the fraction ``tolerance`` of all neighbours. Rows with a null id, and vectors that are
    null, zero or contain a null or non-finite component, are excluded. Short vectors are
    zero-padded, duplicate rows count once, and empty input produces an empty index.
    """
    valid_vectors = select_valid_vectors(embeddings, "vec_id")
    distinct_vectors = valid_vectors.groupBy("digest", "vector").agg(
        expr("min(vec_id) AS first_id")
    )
    numbered = with_positions(distinct_vectors, ["first_id", "digest"])
    nodes = store(
        numbered.selectExpr("position - 1 AS node", "digest", "vector"),
        dimensions="coalesce(max(size(vector)), 1)",
        scale="double(max(greatest(array_max(vector), -array_min(vector))))",
    )
    dimensions = nodes.figures["dimensions"]
    parallelism = embeddings.sparkSession.sparkContext.defaultParallelism
    min_blocks = -(-nodes.rows * dimensions // block_components)
    num_blocks = max(min_blocks, min(parallelism, nodes.rows // MIN_BLOCK_NODES), 1)
    descent = _NNDescent(num_blocks, degree, dimensions, nodes.figures["scale"])

    metrics = {"fresh": "coalesce(sum(size(array_remove(fresh, false))), 0)"}
    adjacency = store(descent.start(nodes.frame, nodes.rows), **metrics)
    iteration = 0
    while adjacency.figures["fresh"] > tolerance * degree * nodes.rows:
        iteration += 1
        previous = adjacency
        adjacency = store(
            descent.improve(nodes.frame, adjacency.frame, iteration), **metrics
        )
        previous.discard()

    # Add two random links per node so a search can escape a disconnected cluster.
    random_links_sql = f"transform(array(1, 2), salt -> pmod(xxhash64(pivot, salt), {max(nodes.rows, 1)}))"
    neighbourhoods = _build_neighbourhoods(
        adjacency.frame, degree, desc("score")
    ).groupBy("pivot")
    links = neighbourhoods.agg(
        expr(f"concat(collect_set(node), {random_links_sql})")
    ).toDF("node", "neighbours")
    links = materialize(links)
    id_mapping = materialize(valid_vectors.select("vec_id", "digest").distinct())
    adjacency.discard()
    return NeighbourGraph(
        id_mapping, nodes.frame, links, nodes.rows, dimensions, num_blocks
    )


@dataclass(frozen=True)
class _NNDescent:
    """NN-descent steps. A neighbour is flagged ``fresh`` for one iteration after it is found."""

    blocks: int
    degree: int
    dimensions: int
    scale: float

    def start(self, nodes: DataFrame, num_nodes: int) -> DataFrame:
        num_groups = num_nodes // SEED_GROUP_SIZE + 1
        group_ids_sql = ", ".join(
            f"2 * pmod(xxhash64(node, {n}), {num_groups}) + {n}" for n in (0, 1)
        )
        members = nodes.selectExpr(
            f"explode(array({group_ids_sql})) AS pivot", "node", "true AS fresh"
        )
        return self._merge(
            self._offers(members, nodes.withColumn("floor", lit(-np.inf)))
        )

    def improve(self, nodes: DataFrame, adjacency: DataFrame, salt: int) -> DataFrame:
        members = _build_neighbourhoods(
            adjacency, self.degree, desc("fresh"), F.hash("node", lit(salt))
        )
        threshold_sql = (
            f"coalesce(try_element_at(scores, {self.degree}), float('-inf')) AS floor"
        )
        candidates = self._offers(
            members, nodes.join(adjacency.selectExpr("node", threshold_sql), "node")
        )
        existing = adjacency.withColumn(
            "fresh", expr("array_repeat(false, size(neighbours))")
        )
        return self._merge(candidates.unionByName(existing))

    def _offers(self, members: DataFrame, vectors: DataFrame) -> DataFrame:
        members = members.withColumn("block", expr(f"int(pivot % {self.blocks})"))
        blocks_by_node = members.groupBy("node").agg(
            expr("collect_set(block) AS blocks")
        )
        block_vectors = blocks_by_node.join(vectors, "node").selectExpr(
            "explode(blocks) AS block", "node", "vector", "floor"
        )
        cogrouped = group_by_block(members, self.blocks).cogroup(
            group_by_block(block_vectors, self.blocks)
        )
        return cogrouped.applyInArrow(
            lambda left, right: self._introduce(left, right), NEIGHBOUR_LIST_SCHEMA
        )

    def _merge(self, adjacency: DataFrame) -> DataFrame:
        with_block = adjacency.withColumn("block", expr(f"int(node % {self.blocks})"))
        return group_by_block(with_block, self.blocks).applyInArrow(
            lambda rows: self._choose(rows), NEIGHBOUR_LIST_SCHEMA
        )

    def _introduce(self, members: pa.Table, block_vectors: pa.Table) -> pa.Table:
        """Score pairs per neighbourhood; return candidates that beat a node's worst neighbour."""
        node_ids = block_vectors["node"].to_numpy()
        vectors = to_matrix(
            block_vectors["vector"], self.dimensions, np.float32, self.scale
        )
        thresholds = block_vectors["floor"].to_numpy().astype(np.float32)
        member_idx, is_valid, is_new = _pad_neighbourhoods(members, node_ids)
        width = member_idx.shape[1]
        off_diagonal, batch_size, pending = (
            ~np.eye(width, dtype=bool),
            SCORE_BATCH_SIZE // width**2 + 1,
            [],
        )
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(member_idx), batch_size)
        ):
            member_vectors = vectors[member_idx[batch]]
            scores = member_vectors @ np.ascontiguousarray(
                member_vectors.transpose(0, 2, 1)
            )
            is_candidate = (
                is_valid[batch, :, None] & is_valid[batch, None, :] & off_diagonal
            )
            is_candidate &= (is_new[batch, :, None] | is_new[batch, None, :]) & (
                scores > thresholds[member_idx[batch], None]
            )
            if width > 2 * self.degree:
                partitioned = np.partition(
                    np.where(is_candidate, scores, -np.inf), -self.degree
                )
                is_candidate &= scores >= partitioned[..., -self.degree, None]
            flat_idx = np.flatnonzero(is_candidate)
            src = flat_idx // width
            dst = flat_idx // width**2 * width + flat_idx % width
            pending.append(
                (
                    member_idx[batch].take(src),
                    member_idx[batch].take(dst),
                    scores.take(flat_idx),
                )
            )
            if sum(len(candidates[0]) for candidates in pending[1:]) > SCORE_BATCH_SIZE:
                pending = [self._pruned(*map(np.concatenate, zip(*pending)))]
        src, dst, score = self._pruned(*map(np.concatenate, zip(*pending)))
        return _to_neighbour_lists(
            node_ids[src], node_ids[dst], score, np.ones(len(src), bool)
        )

    def _choose(self, adjacency: pa.Table) -> pa.Table:
        """Select each node's top neighbours from its existing neighbours and new candidates."""
        dst, counts = flatten_lists(adjacency["neighbours"])
        node_ids, src = np.unique(adjacency["node"].to_numpy(), return_inverse=True)
        src = np.repeat(src, counts)
        existing_edges = (src << 40 | dst)[~flatten_lists(adjacency["fresh"])[0]]
        src, dst, score = self._pruned(src, dst, flatten_lists(adjacency["scores"])[0])
        is_new = ~np.isin(src << 40 | dst, existing_edges, assume_unique=True)
        return _to_neighbour_lists(node_ids[src], dst, score, is_new)

    def _pruned(
        self, src: np.ndarray, dst: np.ndarray, score: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the top distinct edges per source, sorted by source, then by descending score."""
        edge_keys = src.astype(np.int64) << 40 | dst
        unique_idx = np.argsort(edge_keys)
        unique_idx = unique_idx[run_start_mask(edge_keys[unique_idx])]
        # Floats sort correctly as integers once the non-sign bits of negative values are flipped.
        bits = score[unique_idx].view(np.int32)
        score_keys = bits ^ (bits >> 31 & 0x7FFFFFFF)
        order = unique_idx[
            np.argsort((src[unique_idx].astype(np.int64) << 32) - score_keys)
        ]
        top_idx = order[expand_group_indices(np.bincount(src[order]))[1] < self.degree]
        return src[top_idx], dst[top_idx], score[top_idx]


def _build_neighbourhoods(adjacency: DataFrame, degree: int, *order_by) -> DataFrame:
    """Return ``pivot, node, fresh`` for all forward and up to ``degree`` reverse neighbours."""
    edges = adjacency.select(
        "node", inline(arrays_zip("neighbours", "scores", "fresh"))
    )
    forward = edges.toDF("pivot", "node", "score", "fresh")
    reverse = top_n_per_group(
        edges.toDF("node", "pivot", "score", "fresh"),
        [*order_by, "node"],
        ["pivot"],
        degree,
    )
    return forward.drop("score").unionByName(reverse.select("pivot", "node", "fresh"))


def _pad_neighbourhoods(
    members: pa.Table, node_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert neighbourhoods to padded matrices with one row per neighbourhood.

    Returns the indices into ``node_ids``, a mask of non-padding entries and the ``fresh`` flags.
    """
    pivot_idx = np.unique(members["pivot"].to_numpy(), return_inverse=True)[1]
    node_idx = (
        pc.index_in(members["node"], pa.array(node_ids)).to_numpy().astype(np.int64)
    )
    keys = np.sort(pivot_idx << 33 | node_idx << 1 | ~members["fresh"].to_numpy())
    keys = keys[run_start_mask(keys >> 1)]
    sizes = np.bincount(keys >> 33)
    is_valid = np.arange(sizes.max()) < sizes[:, None]
    member_idx = np.zeros(is_valid.shape, np.int32)
    is_new = np.zeros_like(is_valid)
    member_idx[is_valid], is_new[is_valid] = keys >> 1 & 0xFFFFFFFF, keys & 1 == 0
    return member_idx, is_valid, is_new


def _to_neighbour_lists(
    node_ids: np.ndarray,
    neighbour_ids: np.ndarray,
    scores: np.ndarray,
    is_new: np.ndarray,
) -> pa.Table:
    is_run_start = run_start_mask(node_ids)
    row_idx = np.cumsum(is_run_start) - 1
    columns = {"neighbours": neighbour_ids, "scores": scores, "fresh": is_new}
    list_columns = {
        name: to_lists(values, row_idx, is_run_start.sum())
        for name, values in columns.items()
    }
    return pa.table({"node": node_ids[is_run_start]} | list_columns)
