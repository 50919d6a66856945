"""Find equivalence classes (connected components) by contracting bounded blocks of edges.

Each iteration hash-partitions the edges into blocks, finds the components within each block, and
rewrites the edges to connect component representatives. This contracts at least as much as merging
with a random neighbour, so the number of iterations is logarithmic in the graph size. Partitioning
by edge avoids skew from high-degree vertices.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from linkscore.llm.tasks import group_by_block
from linkscore.llm.words import mix64
from linkscore.operators.graph import at_both_ends
from linkscore.plans.workspace import materialize, store

LINKS_PER_BLOCK = 1 << 20


def find_equivalence_classes(
    links: DataFrame, num_links: int, links_per_block: int = LINKS_PER_BLOCK
) -> DataFrame:
    """Return a materialized ``id, class`` table for the endpoints of ``links``.

    ``links`` must be materialized and have ``num_links`` rows. ``class`` is the id of a member.
    """
    mappings = []
    while num_links or not mappings:
        mappings.append(
            _find_representatives(
                links, num_links // links_per_block + 1, salt=len(mappings)
            )
        )
        cross_class_links = at_both_ends(links, mappings[-1]).filter(
            "src_class <> dst_class"
        )
        pair_exprs = (
            "least(src_class, dst_class) AS src",
            "greatest(src_class, dst_class) AS dst",
        )
        remaining = store(cross_class_links.selectExpr(*pair_exprs).distinct())
        links, num_links = remaining.frame, remaining.rows
    classes = mappings.pop()
    while mappings:
        resolved = mappings.pop().join(classes.toDF("class", "final"), "class", "left")
        classes = materialize(
            resolved.selectExpr("id", "coalesce(final, class) AS class")
        )
    return classes


def _find_representatives(links: DataFrame, blocks: int, salt: int) -> DataFrame:
    """Return ``id, class``, mapping each vertex to the lowest-hash vertex it reaches in any block."""

    def contract_block(table: pa.Table) -> pa.Table:
        ids = np.concatenate([table["src"].to_numpy(), table["dst"].to_numpy()])
        hashes = mix64(mix64(ids.view(np.uint64)) + np.uint64(salt)).view(np.int64)
        priority, first_idx, inverse = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        roots = _find_roots(*inverse.reshape(2, -1), len(first_idx))
        return pa.table(
            {
                "id": ids[first_idx],
                "class": ids[first_idx][roots],
                "priority": priority[roots],
            }
        )

    bucketed = links.selectExpr(
        "src", "dst", f"int(pmod(xxhash64(src, dst), {blocks})) AS block"
    )
    candidates = group_by_block(bucketed, blocks).applyInArrow(
        contract_block, "id long, class long, priority long"
    )
    return materialize(
        candidates.groupBy("id").agg(expr("min_by(class, priority) AS class"))
    )


def _find_roots(src: np.ndarray, dst: np.ndarray, num_vertices: int) -> np.ndarray:
    """Return the smallest vertex connected to each vertex, by union-find with path compression."""
    roots = np.arange(num_vertices)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
