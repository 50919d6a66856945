"""Iterative message passing that aggregates wide neighbour values, such as vectors or sketches.

On a large graph, each region pre-aggregates its messages to a vertex before the shuffle, so an
iteration sends one value per vertex and neighbouring region instead of one per link.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from linkscore.operators.graph import Graph, Step
from linkscore.operators.regions import COPARTITIONED_JOIN_SETTINGS, get_vertex_regions
from linkscore.plans.combining import fits_broadcast, union_by_name
from linkscore.plans.tiling import estimate_task_count
from linkscore.session import temporary_settings

NARROW_ROW_BYTES = 32


class EdgeMessenger:
    """Sends a message along every edge in ``legs``. The ``key`` columns identify a vertex."""

    def __init__(self, graph: Graph, legs: DataFrame, step: Step):
        self.legs = legs
        self.key = graph.vertex_key
        self._step = step

    def placed(self, vertices: DataFrame) -> DataFrame:
        """Return the vertex rows unchanged, as they already have all ``key`` columns."""
        return vertices

    def __call__(
        self,
        vertices: DataFrame,
        message_exprs: Sequence[str],
        agg_exprs: Sequence[str],
        by: Sequence[str] = (),
        extra_messages: DataFrame | None = None,
        where: str = "true",
        output_rows: float = 0,
    ) -> DataFrame:
        """Run one iteration, aggregating messages by receiving vertex and the ``by`` columns.

        ``message_exprs`` and ``where`` are SQL over vertex rows joined to their edges, and
        ``output_rows`` estimates the size of that join. The SQL aggregates ``agg_exprs`` must keep
        their column names and may be applied in stages. ``extra_messages`` are aggregated with the
        sent messages. Both input DataFrames must be in the form returned by :meth:`placed`.
        """
        messages = (
            self._step(vertices, output_rows)
            .filter(where)
            .selectExpr(*self.key, *by, *message_exprs)
        )
        return (
            union_by_name([messages, extra_messages])
            .groupBy(*self.key, *by)
            .agg(*map(expr, agg_exprs))
        )


class RegionMessenger:
    """Like :class:`EdgeMessenger`, but with the edges partitioned by region."""

    def __init__(self, graph: Graph, legs: DataFrame, num_partitions: int):
        self.key = ["_region", *graph.vertex_key]
        self._graph = graph
        self._tasks = num_partitions
        neighbour_regions = get_vertex_regions(graph).toDF(
            *graph.keys, "neighbour", "_onward"
        )
        routed_edges = legs.join(neighbour_regions, [*graph.keys, "neighbour"], "left")
        self.legs = self.placed(routed_edges).sortWithinPartitions(*self.key)

    def placed(self, vertices: DataFrame) -> DataFrame:
        """Add ``_region`` to the vertex rows and repartition by it."""
        return self._at_home(
            vertices.join(
                get_vertex_regions(self._graph), self._graph.vertex_key, "left"
            )
        )

    def __call__(
        self,
        vertices: DataFrame,
        message_exprs: Sequence[str],
        agg_exprs: Sequence[str],
        by: Sequence[str] = (),
        extra_messages: DataFrame | None = None,
        where: str = "true",
        output_rows: float = 0,
    ) -> DataFrame:
        keys = self._graph.keys
        partial_aggregates = (
            self._at_home(vertices)
            .join(self.legs.hint("merge"), self.key)
            .filter(where)
            .selectExpr(
                "_region", "_onward", *keys, "neighbour AS id", *by, *message_exprs
            )
            .groupBy(*self.key, "_onward", *by)
            .agg(*map(expr, agg_exprs))
            .drop("_region")
            .withColumnRenamed("_onward", "_region")
        )
        shuffled = self._at_home(union_by_name([partial_aggregates, extra_messages]))
        return shuffled.groupBy(*self.key, *by).agg(*map(expr, agg_exprs))

    def _at_home(self, df: DataFrame) -> DataFrame:
        return df.repartition(self._tasks, "_region")


@contextmanager
def gathering(
    graph: Graph, legs: DataFrame, value_bytes: int, by_region: bool = True
) -> Iterator[EdgeMessenger | RegionMessenger]:
    """Yield a messenger for iterating over ``legs``, as described in :meth:`Graph.stepping`.

    Region partitioning is skipped for small graphs, where it is not worth the cost, and for graphs
    with a hub too large for one region.
    """
    spark = graph.spark
    num_adjacency_rows = graph.neighbourhoods.members
    if (
        not by_region
        or fits_broadcast(spark, num_adjacency_rows)
        or graph.has_giant_hub
    ):
        with graph.stepping(legs) as step:
            yield EdgeMessenger(graph, legs, step)
        return
    num_partitions = estimate_task_count(
        spark, num_adjacency_rows * (1 + value_bytes / NARROW_ROW_BYTES)
    )
    messenger = RegionMessenger(
        graph,
        legs,
        max(num_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))),
    )
    messenger.legs.persist()
    try:
        with temporary_settings(spark, COPARTITIONED_JOIN_SETTINGS):
            yield messenger
    finally:
        messenger.legs.unpersist()
