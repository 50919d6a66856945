"""Aggregate large numbers of vertex pairs without shuffling one row per pair.

A *strip* is a row with one ``src`` and a bounded array ``dst`` of larger ids. Each ``dst_x`` column
is an array parallel to ``dst``, and all other columns apply to the whole strip. Strips are
repartitioned by ``src`` before being exploded, using enough partitions to aggregate in memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, lit, sort_array
from pyspark.sql.types import StructType

from linkscore.operators.graph import Graph
from linkscore.plans.combining import broadcast_if_small, union_by_name
from linkscore.plans.tiling import GroupStats, estimate_task_count, build_tiles

# Memory cost of aggregating one pair, relative to a pass-through row.
AGGREGATION_COST = 4
# If a vertex's neighbours fill more than this many blocks, its pairs are shuffled individually.
BLOCKS_PER_VERTEX = 8
# Above this ratio of pairs to legs, an extra shuffle of the tiles is worth the cost.
DENSE_PAIRS_PER_LEG = 12


def aggregate_wedges_by_candidate(
    graph: Graph,
    *aggregates: Column,
    legs: DataFrame | None = None,
    groups: GroupStats | None = None,
    extra: DataFrame | None = None,
) -> DataFrame:
    """Aggregate the wedges (paths src - id - dst) of each unlinked pair ``src < dst``.

    See :meth:`Graph.wedges` for ``legs`` and ``groups``. If ``neighbour`` is a struct, its field
    ``x`` is exposed as ``src_x`` and ``dst_x``. Pairs in ``extra`` are aggregated with the wedges.
    """
    groups = groups or graph.neighbourhoods
    strips = _build_wedge_strips(graph, graph.legs if legs is None else legs, groups)
    strips = union_by_name([strips, None if extra is None else pairs_to_strips(extra)])
    return aggregate_strips_by_candidate(
        graph, strips, groups.pairs + groups.members, *aggregates
    )


def aggregate_strips_by_candidate(
    graph: Graph, strips: DataFrame, pair_count: float, *aggregates: Column
) -> DataFrame:
    """Aggregate strips by pair, excluding pairs that are linked or appear in a ``known`` strip.

    ``pair_count`` is an estimate used to choose the number of partitions.
    """
    strips = union_by_name(
        [strips, pairs_to_strips(graph.links).withColumn("known", lit(True))]
    )
    dst_attribute_cols = [name for name in strips.columns if name.startswith("dst_")]
    salt_cols = []
    if graph.neighbourhoods.largest > BLOCKS_PER_VERTEX * graph.hub_degree:
        strips, salt_cols = _split_hub_strips(
            graph, strips, ["dst", *dst_attribute_cols]
        ), ["_lane"]
    num_partitions = estimate_task_count(graph.spark, AGGREGATION_COST * pair_count)
    other_cols = [name for name in strips.columns if name != "dst"]
    aggregated = (
        strips.repartition(num_partitions, *graph.keys, "src", *salt_cols)
        .selectExpr(*other_cols, "posexplode(dst) AS (_place, dst)")
        .withColumns({name: expr(f"{name}[_place]") for name in dst_attribute_cols})
        .groupBy(*graph.pair_key, *salt_cols)
        .agg(*aggregates, expr("max(known) AS known"))
    )
    return aggregated.filter("known IS NOT TRUE").drop("known", *salt_cols)


def pairs_to_strips(pairs: DataFrame) -> DataFrame:
    """Convert each pair to a single-element strip."""
    return pairs.withColumn("dst", array("dst"))


def _build_wedge_strips(graph: Graph, legs: DataFrame, groups: GroupStats) -> DataFrame:
    passthrough_cols = [name for name in legs.columns if name != "neighbour"]
    tiles = build_tiles(legs, "neighbour", groups)
    tiles = tiles.withColumns({side: sort_array(side) for side in ("_down", "_across")})
    if groups.pairs > DENSE_PAIRS_PER_LEG * groups.members:
        tiles = _colocate_similar_tiles(graph, tiles, groups)
    orientation_expr = "explode(sequence(0, int(_row < _column))) AS _turn"
    dst_expr = "if(_same, slice(_highs, _place + 2, size(_highs)), filter(_highs, x -> x > _low))"
    strips = (
        tiles.selectExpr("*", "_row = _column AS _same", orientation_expr)
        .selectExpr(
            *passthrough_cols,
            "_same",
            "if(_turn = 0, _down, _across) AS _lows",
            "if(_turn = 0, _across, _down) AS _highs",
        )
        .selectExpr(
            *passthrough_cols, "_same", "posexplode(_lows) AS (_place, _low)", "_highs"
        )
        .filter("_low < try_element_at(_highs, -1)")
        .selectExpr(*passthrough_cols, "_low AS src", f"{dst_expr} AS dst")
    )
    neighbour_type = legs.schema["neighbour"].dataType
    if not isinstance(neighbour_type, StructType):
        return strips
    fields = [
        f"{end}.{x} AS {end}_{x}"
        for end in ("src", "dst")
        for x in neighbour_type.names[1:]
    ]
    return strips.selectExpr(
        *passthrough_cols, "src.id AS src", "dst.id AS dst", *fields
    )


def _colocate_similar_tiles(
    graph: Graph, blocks: DataFrame, groups: GroupStats
) -> DataFrame:
    """Colocate sorted tiles that share the same leading vertices and block.

    Co-authors of a paper with many authors have nearly identical neighbours. Colocating their
    tiles writes their strips to the shuffle consecutively, so they compress to little more than
    the size of one.
    """
    element_type = blocks.schema["_down"].dataType.elementType
    id_suffix = ".id" if isinstance(element_type, StructType) else ""
    key_exprs = {
        "id": f"get(_down, 0){id_suffix}",
        "_second": f"get(_across, 0){id_suffix}",
    }
    keyed_tiles = blocks.withColumnRenamed("id", "_centre")
    keyed_tiles = keyed_tiles.withColumns(
        {name: expr(sql) for name, sql in key_exprs.items()}
    )
    partition_cols = [*graph.vertex_key, "_second", "_block"]
    return (
        graph.neighbourhoods.in_own_block(keyed_tiles, "_centre")
        .repartition(estimate_task_count(graph.spark, groups.pairs), *partition_cols)
        .sortWithinPartitions(*partition_cols)
        .drop("id", "_second", "_block")
        .withColumnRenamed("_centre", "id")
    )


def _split_hub_strips(
    graph: Graph, strips: DataFrame, array_cols: list[str]
) -> DataFrame:
    """Split the strips of large hubs into single pairs to mitigate skew.

    Adds the salt column ``_lane``, which is the ``dst`` id for split strips and 0 otherwise.
    """
    large_hubs = graph.degrees.filter(
        f"degree > {BLOCKS_PER_VERTEX * graph.hub_degree}"
    )
    hubs = large_hubs.selectExpr(*graph.keys, "id AS src", "1 AS _length")
    hubs = broadcast_if_small(hubs, graph.neighbourhoods.oversized)
    return (
        strips.join(hubs, [*graph.keys, "src"], "left")
        .withColumn(
            "_first", expr("explode(sequence(1, if(_length = 1, size(dst), 1)))")
        )
        .withColumns(
            {
                x: expr(f"slice({x}, _first, nvl(_length, size(dst)))")
                for x in array_cols
            }
        )
        .withColumn("_lane", expr("if(_length = 1, dst[0], 0)"))
        .drop("_first", "_length")
    )
