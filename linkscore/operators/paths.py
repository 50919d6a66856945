"""Shortest paths of any length from a set of landmarks, which may be all vertices."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from linkscore.functions.pairs import canonical_pair
from linkscore.operators.gathering import (
    NARROW_ROW_BYTES,
    EdgeMessenger,
    RegionMessenger,
    gathering,
)
from linkscore.operators.graph import Graph, filter_by_vertices
from linkscore.plans.combining import union_by_name
from linkscore.plans.ordering import with_positions
from linkscore.plans.workspace import (
    MaterializedTable,
    materialize,
    read_materialized_tables,
    store,
)

HOPS_PER_STORE = 4
# Landmark bitset sizes, in 64-bit words, for which to partition by region. Below this range,
# computing regions costs more than it saves; above it, a region is too large for one task.
REGION_WORD_COUNT_RANGE = range(4, 257)


class BreadthFirstSearch:
    """Multi-source BFS from a set of landmarks, advanced a few hops at a time.

    Landmarks are packed into 64-bit words, one bit each, so a row holds a vertex's state for 64
    searches (Then et al., "The More the Merrier", 2014). Only the latest level is expanded, and in
    an undirected graph only the last two levels can be revisited.
    """

    def __init__(
        self,
        graph: Graph,
        start: MaterializedTable,
        messenger: EdgeMessenger | RegionMessenger,
    ):
        self.graph = graph
        self._gather = messenger
        self.radius = 0
        self._levels = [start]

    def advance(
        self, hops: int = HOPS_PER_STORE, graphs: DataFrame | None = None
    ) -> bool:
        """Advance in ``graphs`` (default: all). Return False if the last hop found nothing new.

        Column ``bN`` is the bitmask of searches that reach a vertex on the Nth hop. Each vertex
        sends these masks to itself, so all hops run as a single chain of shuffles.
        """
        state_key = [*self._gather.key, "word"]
        group_stats = self.graph.neighbourhoods
        state = read_materialized_tables(self._levels[-2:]).filter(
            f"distance >= {self.radius - 1}"
        )
        if graphs is not None and self.graph.keys:
            state = state.join(graphs, self.graph.keys, "left_semi")
        state = self._gather.placed(state)
        state = state.selectExpr(
            *state_key, "bits AS seen", f"if(distance = {self.radius}, bits, 0) AS b0"
        )
        hub_output_rows = (
            self._levels[0].figures["words"] * group_stats.largest
            if group_stats.oversized
            else 0
        )
        level_columns = []
        for hop in range(1, hops + 1):
            state_columns, frontier_column = ["seen", *level_columns], f"b{hop - 1}"
            state = self._gather(
                state,
                [
                    f"{frontier_column} AS news",
                    *(f"if(stays, {name}, 0) AS {name}" for name in state_columns),
                ],
                [f"bit_or({name}) AS {name}" for name in ("news", *state_columns)],
                by=["word"],
                where=f"stays OR {frontier_column} <> 0",
                output_rows=hub_output_rows,
            ).selectExpr(
                *state_key,
                "seen | news AS seen",
                *level_columns,
                f"news & ~seen AS b{hop}",
            )
            level_columns.append(f"b{hop}")
        stack_args = ", ".join(
            f"b{hop}, {self.radius + hop}" for hop in range(1, hops + 1)
        )
        new_levels = state.selectExpr(
            *state_key, f"stack({hops}, {stack_args}) AS (bits, distance)"
        )
        new_levels = new_levels.filter("bits <> 0").select(
            *self._levels[0].frame.columns
        )
        self._levels.append(store(new_levels, farthest="max(distance)"))
        self.radius += hops
        return self._levels[-1].figures["farthest"] == self.radius

    def distances(self, latest_only: bool = False) -> DataFrame:
        """Return ``id, landmark, distance`` for all visited vertices, or only the latest advance."""
        keys = self.graph.keys
        return (
            read_materialized_tables(self._levels[-1:] if latest_only else self._levels)
            .join(self._words, [*keys, "word"], "left")
            .selectExpr("*", "posexplode(landmarks) AS (place, landmark)")
            .filter("bits & shiftleft(1L, place) <> 0")
            .select(*keys, "id", "landmark", "distance")
        )

    @cached_property
    def _words(self) -> DataFrame:
        """``word, landmarks`` lookup table in bit order, so ids can be joined before unpacking."""
        by_word = self._levels[0].frame.groupBy(*self.graph.keys, "word")
        return materialize(
            by_word.agg(expr("sort_array(collect_list(id)) AS landmarks"))
        )


@contextmanager
def breadth_first_search(
    graph: Graph, landmarks: DataFrame | None = None
) -> Iterator[BreadthFirstSearch]:
    """Yield a BFS that can be advanced inside the block, shuffling the adjacency only once."""
    self_loops = graph.degrees.selectExpr(
        *graph.vertex_key, "id AS neighbour", "true AS stays"
    )
    edges = union_by_name([graph.legs.withColumn("stays", lit(False)), self_loops])
    landmark_bits = with_positions(
        _select_vertices(graph, landmarks), ["id"], graph.keys
    ).selectExpr(
        *graph.vertex_key,
        "(position - 1) div 64 AS word",
        "shiftleft(1L, int((position - 1) % 64)) AS bits",
        "0 AS distance",
    )
    start = store(landmark_bits, words="nvl(max(word) + 1, 0)")
    num_words = start.figures["words"]
    with gathering(
        graph, edges, num_words * NARROW_ROW_BYTES, num_words in REGION_WORD_COUNT_RANGE
    ) as messenger:
        yield BreadthFirstSearch(graph, start, messenger)


def shortest_paths(graph: Graph, landmarks: DataFrame | None = None) -> DataFrame:
    """Return ``id, landmark, distance``: minimum hops from each vertex to each reachable landmark.

    ``landmarks`` holds vertex ids; those not in the graph are ignored. The default is all
    vertices, which makes the result quadratic in the size of a component.
    """
    with breadth_first_search(graph, landmarks) as search:
        while search.advance():
            pass
    return search.distances()


def graph_distance(graph: Graph, targets: DataFrame | None = None) -> DataFrame:
    """Score connected candidates by negated distance, restricting ``dst`` to ``targets`` if given."""
    paths = shortest_paths(graph, targets).filter("id < landmark AND distance >= 2")
    return _paths_to_scores(graph, paths)


def landmark_distance(graph: Graph, landmarks: DataFrame) -> DataFrame:
    """Score connected candidates with a landmark at either endpoint by negated distance."""
    paths = shortest_paths(graph, landmarks).filter("distance >= 2")
    return _paths_to_scores(graph, paths).distinct()


def with_distance_bounds(
    graph: Graph, pairs: DataFrame, landmarks: DataFrame
) -> DataFrame:
    """Add a landmark-based distance ``lower_bound`` and ``upper_bound`` to pairs of distinct ids.

    Both are null if the endpoints reach no common landmark. ``landmarks`` should be small: each
    vertex holds its distances to all of them in one map, so a pair needs only two lookups.
    """
    paths_by_vertex = shortest_paths(graph, landmarks).groupBy(*graph.vertex_key)
    distance_maps = paths_by_vertex.agg(
        expr("map_from_entries(collect_list(struct(landmark, distance))) AS hops")
    )

    def build_bounds_sql(bound_expr: str) -> str:
        return f"map_values(map_zip_with(src_hops, dst_hops, (landmark, a, b) -> {bound_expr}))"

    return graph.at_both_ends(pairs, materialize(distance_maps)).selectExpr(
        *pairs.columns,
        f"array_max({build_bounds_sql('if(a = b, 1, abs(a - b))')}) AS lower_bound",
        f"array_min({build_bounds_sql('a + b')}) AS upper_bound",
    )


def nearest_landmark(graph: Graph, landmarks: DataFrame) -> DataFrame:
    """Return ``id, landmark, distance, path`` for every vertex that can reach a landmark.

    Ties for the nearest landmark are broken by smallest id, then by lexicographically smallest
    path. All landmarks share one BFS frontier, so each vertex is expanded once.
    """
    vertex_key = graph.vertex_key
    initial_routes = _select_vertices(graph, landmarks).selectExpr(
        *vertex_key, "struct(id AS landmark, array(id) AS path) AS route"
    )
    levels = [store(initial_routes)]
    route_sql = "struct(via.landmark, concat(array(id), via.path) AS path) AS route"
    with graph.stepping(graph.legs) as step:
        while levels[-1].rows:
            visited = read_materialized_tables(levels[-2:]).selectExpr(
                *vertex_key, "true AS seen"
            )
            grouped = union_by_name([step(levels[-1].frame), visited]).groupBy(
                *vertex_key
            )
            best_routes = grouped.agg(
                expr("min(route) AS via"), expr("count(seen) AS seen")
            )
            levels.append(
                store(best_routes.filter("seen = 0").selectExpr(*vertex_key, route_sql))
            )
    return read_materialized_tables(levels).selectExpr(
        *vertex_key, "route.landmark", "size(route.path) - 1 AS distance", "route.path"
    )


def _paths_to_scores(graph: Graph, paths: DataFrame) -> DataFrame:
    score = expr("bigint(-distance) AS score")
    return paths.select(*graph.keys, *canonical_pair("id", "landmark"), score)


def _select_vertices(graph: Graph, ids: DataFrame | None) -> DataFrame:
    vertices = graph.degrees.select(*graph.vertex_key)
    if ids is None:
        return vertices
    return filter_by_vertices(
        vertices, "id", ids.select(*graph.vertex_key).distinct(), graph.keys
    )
