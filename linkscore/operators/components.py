"""Connected components by randomised contraction.

In each iteration, every vertex picks the lowest-hash vertex among itself and its neighbours as its
representative, and the links are rewritten between representatives (Bögeholz, Brand and Todor,
"In-database Connected Component Analysis", 2020). The graph shrinks by a constant fraction each
time, so the number of iterations is logarithmic in its size, even for a long chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from linkscore.functions.pairs import explode_both_directions, canonical_pair
from linkscore.operators.graph import Graph
from linkscore.plans.workspace import materialize, store

# With a fixed hash, a representative that has absorbed many vertices is likely to absorb its
# neighbours too. Changing the salt periodically keeps an unfavourable ordering from persisting.
PASSES_PER_HASH = 6


def component_labels(graph: Graph) -> DataFrame:
    """Return materialized ``id, component`` for linked vertices. The label is any member's id."""
    links, mappings = graph.links, []
    while True:
        mappings.append(
            _choose_representatives(graph, links, salt=len(mappings) // PASSES_PER_HASH)
        )
        crossing_links = graph.at_both_ends(links, mappings[-1]).filter(
            "NOT src_leader <=> dst_leader"
        )
        contracted_links = crossing_links.select(
            *graph.keys, *canonical_pair("src_leader", "dst_leader")
        )
        remaining = store(contracted_links.distinct())
        if not remaining.rows:
            break
        links = remaining.frame
    labels = mappings.pop()
    while mappings:
        labels = materialize(_compose_representatives(graph, mappings.pop(), labels))
    return labels.withColumnRenamed("leader", "component")


def connected_components(graph: Graph) -> DataFrame:
    """Return ``id, component, component_size`` per vertex, labelled by the smallest member id."""
    labels = graph.degrees.join(
        component_labels(graph), graph.vertex_key, "left"
    ).selectExpr(*graph.vertex_key, "coalesce(component, id) AS label")
    components = labels.groupBy(*graph.keys, "label").agg(
        expr("min(id) AS component"), expr("count(*) AS component_size")
    )
    return labels.join(materialize(components), [*graph.keys, "label"], "left").drop(
        "label"
    )


def _choose_representatives(graph: Graph, links: DataFrame, salt: int) -> DataFrame:
    """Return materialized ``id, leader``. One pointer-jumping step roughly halves the iterations."""
    candidates = links.select(
        *graph.keys, explode_both_directions("id", "other")
    ).withColumn(
        "other", expr(f"if(xxhash64(id, {salt}) < xxhash64(other, {salt}), id, other)")
    )
    min_hash_vertex = expr(f"min_by(other, xxhash64(other, {salt})) AS leader")
    representatives = materialize(
        candidates.groupBy(*graph.vertex_key).agg(min_hash_vertex)
    )
    return materialize(
        _compose_representatives(graph, representatives, representatives)
    )


def _compose_representatives(
    graph: Graph, first: DataFrame, second: DataFrame
) -> DataFrame:
    lookup = second.selectExpr(*graph.keys, "id AS leader", "leader AS next")
    return first.join(lookup, [*graph.keys, "leader"], "left").selectExpr(
        *graph.vertex_key, "coalesce(next, leader) AS leader"
    )
