"""Batched greedy beam search over a nearest-neighbour graph, with recall evaluation."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline, lit, xxhash64

from linkscore.llm.arrays import run_start_mask, to_lists, to_struct
from linkscore.llm.neighbour_graph import NeighbourGraph
from linkscore.llm.tasks import group_by_block
from linkscore.llm.vectors import (
    top_k_per_group,
    flatten_lists,
    to_matrix,
    select_valid_vectors,
)
from linkscore.plans.ordering import top_n_per_group
from linkscore.plans.workspace import MaterializedTable, materialize, store

# Cost is the negated inner product, so an ascending sort puts the best entries first.
BEAM_SCHEMA = (
    "query long, beam array<struct<cost: double, node: bigint, visited: boolean>>"
)
PAIR_BATCH_SIZE = 1 << 11
QUERY_BATCH_SIZE = 1 << 6
QUERIES_PER_TILE = 1 << 8


def search(
    graph: NeighbourGraph, queries: DataFrame, k: int = 20, beam: int = 192
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for the approximate top ``k`` by inner product.

    ``queries`` has columns ``query_id`` and ``embedding``. Self-matches, where ``vec_id`` equals
    ``query_id``, are excluded. Each query starts from random entry points, plus its own node if it
    is indexed. Each iteration expands the neighbours of its top ``beam`` nodes, until the top half
    of the beam has no unvisited nodes.

    Scores are computed in double precision from the original vectors, and ties go to the smaller
    id. Queries that are not valid for indexing return no rows, and duplicate queries are dropped.
    """
    unique_queries = _deduplicate_queries(queries).frame
    beam = max(beam, k + 1)
    num_nodes = max(graph.size, 1)
    num_seeds = min(beam, num_nodes)
    seed_expr = (
        f"(pmod(query, {num_nodes}) + n * {num_nodes}L div {num_seeds}) % {num_nodes}"
    )
    seed_array_expr = f"transform(sequence(1, {num_seeds}), n -> {seed_expr})"
    adjacency = graph.nodes.join(graph.links, "node").select(
        "digest", "node", "neighbours"
    )
    candidates = (
        unique_queries.filter(lit(graph.size > 0))
        .join(adjacency, "digest", "left")
        .selectExpr(
            "query",
            "vector",
            f"array_union({seed_array_expr}, nvl(array_append(neighbours, node), array())) AS nodes",
            "double('inf') AS ceiling",
        )
    )
    beams = _merged(_score_candidates(graph, candidates, beam), k, beam)
    while beams.figures["searching"]:
        scored = _score_candidates(
            graph, _expand_beams(graph, unique_queries, beams.frame), beam
        )
        mark_visited = "e -> struct(e.cost AS cost, e.node AS node, e.visited OR searching AS visited)"
        visited_beams = beams.frame.selectExpr(
            "query", f"transform(beam, {mark_visited}) AS beam"
        )
        previous_beams = beams
        beams = _merged(scored.unionByName(visited_beams), k, beam)
        previous_beams.discard()
    return _rank_results(graph, unique_queries, beams.frame, k)


def search_to_recall(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int = 20,
    min_recall: float = 0.93,
    beam: int = 192,
    max_eval_queries: int = 256,
) -> tuple[DataFrame, float]:
    """Return :func:`search` results and recall, doubling the beam until ``min_recall`` is met.

    Recall is measured against brute force over all rows, for at most ``max_eval_queries`` queries.
    """
    valid_queries = select_valid_vectors(queries, "query_id").selectExpr(
        "query_id", "vector AS embedding"
    )
    eval_queries = valid_queries.orderBy(xxhash64("query_id")).limit(max_eval_queries)
    ground_truth = materialize(exact_search(graph, eval_queries, k))
    while True:
        results = materialize(search(graph, queries, k, beam))
        recall = compute_recall(results, ground_truth)
        if recall >= min_recall or beam >= graph.size:
            return results, recall
        beam *= 2


def exact_search(graph: NeighbourGraph, queries: DataFrame, k: int = 20) -> DataFrame:
    """Run a brute-force :func:`search`, scoring every query-vector pair in bounded-size tiles."""
    unique_queries = _deduplicate_queries(queries)
    num_groups = unique_queries.rows // QUERIES_PER_TILE + 1
    blocks = graph.blocks
    dimensions = graph.dimensions

    def score_tile(tile_queries: pa.Table, tile_nodes: pa.Table) -> pa.Table:
        tile_nodes = tile_nodes.sort_by("node")
        scores = (
            to_matrix(tile_queries["vector"], dimensions)
            @ to_matrix(tile_nodes["vector"], dimensions).T
        )
        top_idx = np.argsort(-scores, kind="stable")[:, : k + 1]
        query_idx = np.repeat(np.arange(len(top_idx)), top_idx.shape[1])
        node_idx = top_idx.ravel()
        return _to_beam_table(
            tile_queries["query"],
            query_idx,
            tile_nodes["node"].to_numpy()[node_idx],
            scores[query_idx, node_idx],
        )

    def replicate_to_tiles(df: DataFrame, num_copies: int, tile_expr: str):
        replicated = df.withColumn(
            "copy", expr(f"explode(sequence(0, {num_copies - 1}))")
        )
        return group_by_block(
            replicated.withColumn("block", expr(f"int({tile_expr})")),
            num_groups * blocks,
        )

    query_tiles = replicate_to_tiles(
        unique_queries.frame, blocks, f"pmod(query, {num_groups}) * {blocks} + copy"
    )
    node_tiles = replicate_to_tiles(
        graph.nodes, num_groups, f"copy * {blocks} + node % {blocks}"
    )
    return _rank_results(
        graph,
        unique_queries.frame,
        query_tiles.cogroup(node_tiles).applyInArrow(score_tile, BEAM_SCHEMA),
        k,
    )


def compute_recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of :func:`exact_search` rows in ``results``, or 1 if there are none."""
    join_keys = ["query_id", "vec_id"]
    joined = ground_truth.select(join_keys).join(
        results.selectExpr(*join_keys, "1 AS hit"), join_keys, "left"
    )
    return joined.agg(expr("coalesce(avg(coalesce(hit, 0)), 1D)")).first()[0]


def _deduplicate_queries(queries: DataFrame) -> MaterializedTable:
    unique_queries = select_valid_vectors(queries, "query_id").distinct()
    return store(unique_queries.withColumn("query", xxhash64("query_id", "digest")))


def _score_candidates(
    graph: NeighbourGraph, candidates: DataFrame, beam: int
) -> DataFrame:
    """Score candidate ``nodes``, routing each query once to every block that contains any."""
    blocks = graph.blocks
    dimensions = graph.dimensions

    def split_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), QUERY_BATCH_SIZE):
                yield _group_nodes_by_block(
                    batch.slice(offset, QUERY_BATCH_SIZE), blocks
                )

    def score_block(queries: pa.Table, nodes: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("node")
        node_vectors, query_vectors = (
            to_matrix(table["vector"], dimensions) for table in (nodes, queries)
        )
        node_ids, counts = flatten_lists(queries["nodes"])
        query_idx = np.repeat(np.arange(len(counts)), counts)
        node_idx = np.searchsorted(nodes["node"].to_numpy(), node_ids)
        scores = np.empty(len(node_ids))
        for batch in (
            slice(i, i + PAIR_BATCH_SIZE)
            for i in range(0, len(node_ids), PAIR_BATCH_SIZE)
        ):
            scores[batch] = np.einsum(
                "ij,ij->i",
                query_vectors[query_idx[batch]],
                node_vectors[node_idx[batch]],
            )
        eligible_idx = np.flatnonzero(
            -scores <= queries["ceiling"].to_numpy()[query_idx]
        )
        top_idx = eligible_idx[
            top_k_per_group(query_idx[eligible_idx], scores[eligible_idx], beam)
        ]
        return _to_beam_table(
            queries["query"], query_idx[top_idx], node_ids[top_idx], scores[top_idx]
        )

    unrouted_queries = candidates.withColumn("block", lit(0))
    routed_queries = unrouted_queries.mapInArrow(
        split_by_block, unrouted_queries.schema
    )
    routed_nodes = graph.nodes.selectExpr(
        f"int(node % {blocks}) AS block", "node", "vector"
    )
    return (
        group_by_block(routed_queries, blocks)
        .cogroup(group_by_block(routed_nodes, blocks))
        .applyInArrow(score_block, BEAM_SCHEMA)
    )


def _group_nodes_by_block(candidates: pa.RecordBatch, blocks: int) -> pa.RecordBatch:
    """Return one row per query and ``block``, with the candidate ``nodes`` in that block."""
    node_ids, counts = flatten_lists(candidates["nodes"])
    group_keys = np.repeat(np.arange(len(counts)) * blocks, counts) + node_ids % blocks
    order = np.argsort(group_keys)
    is_group_start = run_start_mask(group_keys[order])
    query_idx, block_ids = np.divmod(group_keys[order][is_group_start], blocks)
    nodes = to_lists(
        node_ids[order], np.cumsum(is_group_start) - 1, len(query_idx)
    ).cast(candidates["nodes"].type)
    overrides = {"nodes": nodes, "block": block_ids.astype(np.int32)}
    columns = [
        overrides[name] if name in overrides else candidates[name].take(query_idx)
        for name in candidates.schema.names
    ]
    return pa.record_batch(columns, schema=candidates.schema)


def _to_beam_table(
    query_keys: pa.ChunkedArray,
    query_idx: np.ndarray,
    node_ids: np.ndarray,
    scores: np.ndarray,
) -> pa.Table:
    entries = to_struct(
        cost=0.0 - scores, node=node_ids, visited=np.zeros(len(node_ids), bool)
    )
    return pa.table(
        {"query": query_keys, "beam": to_lists(entries, query_idx, len(query_keys))}
    )


def _merged(partial_beams: DataFrame, k: int, beam: int) -> MaterializedTable:
    """Merge into one best-first ``beam`` per ``query``; ``searching`` flags unconverged queries."""
    top_entries = expr(
        f"slice(sort_array(flatten(collect_list(beam))), 1, {beam}) AS beam"
    )
    top_visited_flags = f"slice(beam.visited, 1, {max(beam // 2, k + 1)})"
    has_unvisited = expr(f"array_contains({top_visited_flags}, false)")
    beams = (
        partial_beams.groupBy("query")
        .agg(top_entries)
        .withColumn("searching", has_unvisited)
    )
    return store(beams, searching="bool_or(searching)")


def _expand_beams(
    graph: NeighbourGraph, queries: DataFrame, beams: DataFrame
) -> DataFrame:
    """Return the new neighbours of each query's unvisited nodes and the cost cutoff for them."""
    active_beams = beams.filter("searching")
    frontier = active_beams.select("query", inline("beam")).filter("NOT visited")
    neighbours = (
        frontier.join(graph.links, "node")
        .groupBy("query")
        .agg(expr("flatten(collect_list(neighbours)) AS nodes"))
    )
    return (
        neighbours.join(active_beams, "query")
        .join(queries, "query")
        .withColumn("nodes", expr("array_except(nodes, beam.node)"))
        .selectExpr("query", "vector", "nodes", "array_max(beam.cost) AS ceiling")
    )


def _rank_results(
    graph: NeighbourGraph, queries: DataFrame, beams: DataFrame, k: int
) -> DataFrame:
    """Map nodes back to vector ids and return the top ``k`` per query.

    Only the first ``k + 1`` nodes per query and ``k + 1`` duplicates per node can be in the result.
    """
    entries = beams.selectExpr("query", f"inline(slice(beam, 1, {k + 1}))")
    top_duplicates = top_n_per_group(graph.copies, ["vec_id"], ["digest"], k + 1)
    node_vec_ids = top_duplicates.join(graph.nodes, "digest").select("node", "vec_id")
    candidates = (
        top_n_per_group(entries, ["cost", "node"], ["query"], k + 1)
        .join(queries.select("query", "query_id"), "query")
        .join(node_vec_ids, "node")
        .filter("vec_id <> query_id")
    )
    ranked = top_n_per_group(candidates, ["cost", "vec_id"], ["query"], k)
    return ranked.selectExpr(
        "query_id", "position AS rank", "vec_id", "0 - cost AS score"
    )
