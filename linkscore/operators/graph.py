"""An undirected graph backed by two materialized tables, with operations shared by all algorithms."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from linkscore.functions.pairs import PAIR_COLUMNS
from linkscore.operators import edges as edge_tables
from linkscore.plans.combining import fits_broadcast, union_by_name
from linkscore.plans.tiling import (
    BLOCK_SIZE,
    MIN_ROWS_TO_REPARTITION,
    GroupJoin,
    GroupStats,
    estimate_task_count,
    generate_tiled_pairs,
)
from linkscore.plans.workspace import MaterializedTable, store

# Propagates rows to the neighbours of their ``id``, given an estimated output row count.
Step = Callable[..., DataFrame]


class Graph:
    """One undirected graph, or one per value of the ``keys`` columns.

    Edge direction and duplicates do not matter, and rows with a null endpoint are ignored. A
    self-loop makes a vertex its own neighbour. The vertices are the edge endpoints plus the ids in
    ``declared_vertices``. All input and output DataFrames also include the ``keys`` columns.

    A vertex with more than ``hub_degree`` neighbours is a hub. This threshold affects how work is
    partitioned but never changes results.
    """

    def __init__(
        self,
        edges: DataFrame,
        declared_vertices: DataFrame | None = None,
        keys: Sequence[str] = (),
        hub_degree: int = BLOCK_SIZE,
    ):
        self.spark = edges.sparkSession
        self.edges = edges
        self.keys = list(keys)
        self.vertex_key = [*keys, "id"]
        self.pair_key = [*keys, *PAIR_COLUMNS]
        self.declared = (
            None
            if declared_vertices is None
            else declared_vertices.select(*self.vertex_key)
        )
        self.hub_degree = hub_degree
        self._loop_free = False

    def without_loops(self) -> Graph:
        """Return a graph with the same vertices and links but no self-loops."""
        if self._loop_free:
            return self
        self_loop_vertices = self.edges.filter("src = dst").selectExpr(
            *self.keys, "src AS id"
        )
        declared_vertices = union_by_name([self_loop_vertices, self.declared])
        simple_graph = Graph(
            self.edges.filter("src <> dst"),
            declared_vertices,
            self.keys,
            self.hub_degree,
        )
        simple_graph._loop_free = True
        return simple_graph

    @cached_property
    def adjacency(self) -> DataFrame:
        """``id, neighbour, weight``, partitioned by pair to spread a hub's rows across all files."""
        return self._stored_adjacency.frame

    @cached_property
    def _stored_adjacency(self) -> MaterializedTable:
        return store(edge_tables.adjacency(self.edges, self.keys))

    @cached_property
    def neighbourhoods(self) -> GroupStats:
        """The size of every vertex's neighbourhood, with summary statistics for planning."""
        neighbour_rows = union_by_name([self.adjacency, self.declared])
        sizes = neighbour_rows.groupBy(*self.vertex_key).agg(
            expr("count(neighbour) AS size")
        )
        return GroupStats.from_sizes(sizes, self.vertex_key, self.hub_degree)

    @cached_property
    def degrees(self) -> DataFrame:
        """``id, degree`` for every vertex, including isolated vertices."""
        return self.neighbourhoods.sizes.withColumnRenamed("size", "degree")

    @cached_property
    def legs(self) -> DataFrame:
        """``id, neighbour``: the adjacency table without self-loops, which no shortest path uses."""
        return self.adjacency.filter("id <> neighbour").drop("weight")

    @cached_property
    def arcs(self) -> DataFrame:
        """``src, dst``: every linked pair in both directions, and every self-loop once."""
        return self.adjacency.selectExpr(*self.keys, "id AS src", "neighbour AS dst")

    @cached_property
    def links(self) -> DataFrame:
        """``src < dst``: the distinct linked pairs, excluding self-loops."""
        return self.arcs.filter("src < dst")

    def unlinked(self, pairs: DataFrame) -> DataFrame:
        """Return the rows of ``pairs`` that match no edge in either direction."""
        return pairs.join(self.arcs, self.pair_key, "left_anti")

    def per_candidate(self, df: DataFrame, *aggregates: Column) -> DataFrame:
        """Aggregate rows by pair ``src < dst``, excluding linked pairs.

        A small link table is broadcast and anti-joined before the shuffle. A large one is unioned
        into the aggregation as flagged rows, which avoids the sort that a join would need.
        """
        if fits_broadcast(self.spark, self._stored_adjacency.rows // 2):
            unlinked = df.join(broadcast(self.links), self.pair_key, "left_anti")
            df = unlinked.withColumn("_linked", lit(None).cast("boolean"))
        else:
            df = union_by_name([df, self.links.withColumn("_linked", lit(True))])
        pairs = df.groupBy(*self.pair_key).agg(
            *aggregates, expr("max(_linked) AS _linked")
        )
        return pairs.filter("_linked IS NULL").drop("_linked")

    def at_both_ends(self, pairs: DataFrame, vertex_attrs: DataFrame) -> DataFrame:
        """Add each column ``x`` of a materialized vertex table as ``src_x`` and ``dst_x``."""
        return at_both_ends(pairs, vertex_attrs, self.keys)

    def with_degrees(self, pairs: DataFrame) -> DataFrame:
        """Add ``src_degree`` and ``dst_degree``, which are 0 for an unknown id."""
        return self.at_both_ends(pairs, self.degrees).fillna(
            0, ["src_degree", "dst_degree"]
        )

    def wedges(
        self, adjacency: DataFrame | None = None, group_stats: GroupStats | None = None
    ) -> DataFrame:
        """Return ``id, src, dst`` for every path src - id - dst with ``src < dst``, in bounded tiles.

        ``adjacency`` restricts the paths to a subset of :attr:`legs`. It may include attributes of
        ``id``, and ``neighbour`` may be a struct whose first field is the id. If the subset has far
        fewer paths, pass its neighbourhood sizes as ``group_stats``.
        """
        adjacency = self.legs if adjacency is None else adjacency
        pairs = generate_tiled_pairs(
            adjacency, "neighbour", group_stats or self.neighbourhoods
        )
        return pairs.withColumnsRenamed({"low": "src", "high": "dst"})

    @property
    def onward_degree(self) -> float:
        """The expected degree of an endpoint of a random edge."""
        return 1 + 2 * self.neighbourhoods.pairs / max(self.neighbourhoods.members, 1)

    @property
    def has_giant_hub(self) -> bool:
        """Whether any degree exceeds the number of pairs per tile, which is too large for one task."""
        return self.neighbourhoods.largest > self.hub_degree**2

    def by_vertex(self, df: DataFrame, column: str, num_partitions: int) -> DataFrame:
        """Repartition once for all groupings that include ``column``, unless there is a giant hub."""
        return (
            df
            if self.has_giant_hub
            else df.repartition(num_partitions, *self.keys, column)
        )

    def step(self, frontier: DataFrame, num_rows: int) -> DataFrame:
        """Propagate each row of a narrow, materialized ``frontier`` from ``id`` to every neighbour.

        ``num_rows`` is the frontier's row count. A small frontier is broadcast to avoid shuffling
        the adjacency table. The matching edges are still repartitioned if the join would produce
        too many rows for the tasks that read them.
        """
        adjacency = self.adjacency.drop("weight")
        group_stats = self.neighbourhoods
        output_rows = (
            group_stats.joined_rows(frontier)
            if group_stats.oversized
            else num_rows * self.onward_degree
        )
        if num_rows > group_stats.members / 4 or not fits_broadcast(
            self.spark, num_rows
        ):
            return _rekey_by_neighbour(
                GroupJoin(adjacency, "neighbour", group_stats)(frontier, output_rows)
            )
        if output_rows > MIN_ROWS_TO_REPARTITION:
            frontier_ids = broadcast(frontier.select(*self.vertex_key))
            frontier_edges = adjacency.join(frontier_ids, self.vertex_key, "left_semi")
            adjacency = frontier_edges.repartition(
                estimate_task_count(self.spark, output_rows), *frontier_edges.columns
            )
        return _rekey_by_neighbour(adjacency.join(broadcast(frontier), self.vertex_key))

    @contextmanager
    def stepping(self, adjacency: DataFrame) -> Iterator[Step]:
        """Yield a :meth:`step` for loops that shuffles ``adjacency`` once and broadcasts no rows.

        ``adjacency`` contains ``id, neighbour`` and any weights the loop needs, with at most one
        extra row per vertex. Lost cached partitions are recomputed from the materialized tables.
        """
        with GroupJoin(adjacency, "neighbour", self.neighbourhoods).pinned() as join:
            yield lambda df, output_rows=0: _rekey_by_neighbour(join(df, output_rows))


def at_both_ends(
    pairs: DataFrame, vertex_attrs: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Add each column ``x`` of a materialized vertex table as ``src_x`` and ``dst_x``.

    Left joins prevent Spark from broadcasting ``pairs``, whose size it cannot estimate.
    """
    attr_columns = [name for name in vertex_attrs.columns if name not in (*keys, "id")]
    for endpoint in PAIR_COLUMNS:
        alias_exprs = [
            f"id AS {endpoint}",
            *(f"{name} AS {endpoint}_{name}" for name in attr_columns),
        ]
        pairs = pairs.join(
            vertex_attrs.selectExpr(*keys, *alias_exprs), [*keys, endpoint], "left"
        )
    return pairs


def filter_by_vertices(
    df: DataFrame,
    column: str,
    vertices: DataFrame,
    keys: Sequence[str],
    how: str = "left_semi",
) -> DataFrame:
    """Keep rows whose ``column`` is an ``id`` in materialized ``vertices``; ``left_anti`` drops them."""
    return df.join(vertices.selectExpr(*keys, f"id AS {column}"), [*keys, column], how)


def filter_pairs_within(
    pairs: DataFrame, vertices: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the rows of ``pairs`` with both endpoints in ``vertices``."""
    return filter_by_vertices(
        filter_by_vertices(pairs, "src", vertices, keys), "dst", vertices, keys
    )


def _rekey_by_neighbour(joined: DataFrame) -> DataFrame:
    return joined.drop("id").withColumnRenamed("neighbour", "id")
