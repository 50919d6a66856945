"""Cost-based selection of hubs to process separately, with no limit on their number.

The number of pairs among a hub's neighbours is quadratic in its degree. Operators with much smaller
output process such hubs separately, grouping vertices linked to the same hubs into an equivalence
class (``kind``). This only helps when a hub's neighbours fall into few classes, so the classes are
counted first. Pairs around the remaining hubs are enumerated in tiles. Results are exact either
way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_xor, expr, lit, struct, xxhash64

from linkscore.functions.pairs import PAIR_COLUMNS
from linkscore.operators.graph import Graph, filter_by_vertices
from linkscore.plans.combining import join_group_columns, union_by_name
from linkscore.plans.workspace import store

# Approximate cost of processing one class pair, relative to enumerating one vertex pair.
KIND_PAIR_COST = 4


def set_signature(*columns: str) -> Column:
    """Return an aggregate that computes an order-independent 128-bit hash of distinct rows."""
    return struct(
        *(
            bit_xor(xxhash64(lit(field), *columns)).alias(field)
            for field in ("head", "tail")
        )
    )


def hub_neighbourhoods(graph: Graph, hubs: DataFrame) -> DataFrame:
    """Return each hub's closed neighbourhood as ``hub, id`` plus the other columns of ``hubs``.

    Counting a hub as its own neighbour does not affect unlinked pairs, and it puts all authors of
    a paper with many co-authors in the same equivalence class.
    """
    neighbourhoods = union_by_name(
        [graph.legs.join(hubs, graph.vertex_key), hubs.withColumn("neighbour", hubs.id)]
    )
    return neighbourhoods.withColumnRenamed("id", "hub").withColumnRenamed(
        "neighbour", "id"
    )


def select_hubs(graph: Graph) -> DataFrame | None:
    """Return the materialized ``id`` of hubs whose neighbours are cheaper to pair by class, or None.

    Many small hubs can split a large hub's neighbours into too many classes. Each doubling of the
    degree threshold is therefore evaluated, and each graph uses the ``cut`` that saves the most.
    """
    if not graph.neighbourhoods.oversized:
        return None
    keys = graph.keys
    cuts_sql = f"sequence(0, int(log2(degree / {graph.hub_degree})))"
    hubs = graph.degrees.filter(f"degree > {graph.hub_degree}")
    memberships = hub_neighbourhoods(graph, hubs).withColumn(
        "cut", expr(f"explode({cuts_sql})")
    )
    classes = memberships.groupBy(*graph.vertex_key, "cut").agg(
        set_signature("hub").alias("kind")
    )
    saving_sql = (
        f"pow(degree, 2) - {KIND_PAIR_COST} * pow(count(DISTINCT kind), 2) AS saving"
    )
    grouped_by_hub = memberships.join(classes, [*graph.vertex_key, "cut"]).groupBy(
        *keys, "cut", "hub", "degree"
    )
    savings = store(grouped_by_hub.agg(expr(saving_sql)).filter("saving > 0"))
    if not savings.rows:
        return None
    savings_by_cut = savings.frame.groupBy(*keys, "cut").agg(
        expr("sum(saving) AS saving")
    )
    best_cuts = savings_by_cut.groupBy(*keys).agg(
        expr("max(struct(saving, cut)).cut AS best")
    )
    selected_hubs = join_group_columns(savings.frame, best_cuts, keys).filter(
        "cut = best"
    )
    return store(selected_hubs.selectExpr(*keys, "hub AS id")).frame


def remove_hub_edges(graph: Graph, hubs: DataFrame | None) -> Graph:
    """Return the graph without the edges incident to ``hubs``."""
    if hubs is None:
        return graph
    links = graph.links
    for endpoint in PAIR_COLUMNS:
        links = filter_by_vertices(links, endpoint, hubs, graph.keys, "left_anti")
    return Graph(links, graph.declared, graph.keys, graph.hub_degree)
