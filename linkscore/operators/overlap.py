"""Exact common-neighbour counts for all candidate pairs, without enumerating pairs around hubs.

Candidates with a common non-hub neighbour are enumerated explicitly. Any other candidate shares
only hubs or no neighbours, so its scores depend only on each endpoint's degree and ``kind``: the
signature of its set of adjacent hubs. Vertices with the same degree and kind form an equivalence
class, which is counted or ranked as a unit.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, greatest, least, lit

from linkscore.operators.graph import Graph, filter_pairs_within, filter_by_vertices
from linkscore.operators.hubs import hub_neighbourhoods, set_signature, select_hubs
from linkscore.operators.strips import aggregate_wedges_by_candidate
from linkscore.plans.combining import union_by_name
from linkscore.plans.tiling import GroupJoin, GroupStats, generate_tiled_pairs
from linkscore.plans.workspace import MaterializedTable, materialize, store

DEGREE_COLUMNS = ["src_degree", "dst_degree"]
OVERLAP_COLUMNS = ["shared", *DEGREE_COLUMNS]
# Number of vertex pairs between classes ``low`` and ``high``, each a struct with a ``count`` field.
CLASS_PAIR_COUNT_SQL = (
    "if(low = high, low.count * (low.count - 1) div 2, low.count * high.count)"
)


class Overlap:
    """Neighbourhood overlap of the candidate pairs in ``graph``.

    ``among`` is an optional materialized table of ids that must contain both endpoints of a
    candidate. Neighbours and degrees always come from the full graph.
    """

    def __init__(self, graph: Graph, among: DataFrame | None = None):
        self.graph = graph
        self.among = among

    @cached_property
    def hubs(self) -> DataFrame | None:
        """The hubs excluded from pair enumeration, or None if there are none."""
        return select_hubs(self.graph)

    @cached_property
    def vertices(self) -> DataFrame:
        """``id, degree`` of the vertices eligible for pairing."""
        return self._among(self.graph.degrees, "id")

    @cached_property
    def links(self) -> DataFrame:
        """Existing edges (``src < dst``) between eligible vertices. These are not candidates."""
        links = self.graph.links
        return (
            links
            if self.among is None
            else filter_pairs_within(links, self.among, self.graph.keys)
        )

    @cached_property
    def listed(self) -> DataFrame:
        """``src, dst, shared, src_degree, dst_degree`` of candidates sharing a non-hub neighbour."""
        return materialize(self._described(self._ordinary_counts()).drop("ordinary"))

    @cached_property
    def walked(self) -> GroupStats:
        """Statistics for the neighbourhoods whose pairs :attr:`listed` enumerates."""
        graph = self.graph
        if not graph.neighbourhoods.oversized:
            return graph.neighbourhoods
        return GroupStats.of(
            self._legs_except(self.hubs), graph.vertex_key, graph.hub_degree
        )

    @cached_property
    def away_from_hubs(self) -> MaterializedTable:
        """Like :attr:`listed`, but ignoring all hubs, which gives a cheap lower bound.

        The ``lookups`` metric is the cost of making the counts exact.
        """
        graph = self.graph
        legs = self._legs_except(graph.degrees.filter(f"degree > {graph.hub_degree}"))
        group_stats = GroupStats.of(legs, graph.vertex_key, graph.hub_degree)
        shared_counts = aggregate_wedges_by_candidate(
            graph, expr("count(*) AS shared"), legs=legs, groups=group_stats
        )
        lookups_sql = "nvl(sum(least(src_degree, dst_degree)), 0)"
        return store(graph.with_degrees(shared_counts), lookups=lookups_sql)

    @cached_property
    def circles(self) -> DataFrame:
        """Materialized ``circle, id, degree``, where ``circle`` identifies a set of hubs.

        Every member of a circle is adjacent to all of its hubs, and any two vertices that share
        exactly those hubs are both members.
        """
        keys = self.graph.keys
        circle_kinds = self._meetings.selectExpr(
            *keys, "circle", "explode(array(low, high)) AS kind"
        )
        members = self._hub_neighbours
        group_join = GroupJoin(
            members,
            "id",
            GroupStats.of(members, [*keys, "kind"], self.graph.hub_degree),
        )
        return materialize(
            group_join.measured(materialize(circle_kinds.distinct())).drop("kind")
        )

    def unlisted(self, pairs: DataFrame) -> DataFrame:
        """Return candidates in ``pairs`` (``src < dst``) not in :attr:`listed`, with its schema."""
        pair_key = self.graph.pair_key
        candidates = self.graph.unlinked(pairs.select(*pair_key).distinct())
        candidates = candidates.join(self.listed, pair_key, "left_anti").withColumn(
            "ordinary", expr("0L")
        )
        return self._described(candidates).drop("ordinary")

    def histogram(self) -> DataFrame:
        """Count overlapping candidates, returning ``shared, src_degree, dst_degree, pairs``.

        The smaller degree comes first. Each pair of classes is counted as if all its vertex pairs
        were unlinked and shared only hubs; the enumerated and linked pairs are then subtracted.
        Pairs are aggregated as they are generated, without being materialized.
        """
        keys = self.graph.keys
        if self.hubs is None:
            partial_counts = [
                self._described(self._ordinary_counts()).withColumn("pairs", lit(1))
            ]
        else:
            linked_pairs = self.links.withColumn("ordinary", expr("0L"))
            corrections = self._described(
                union_by_name([self._ordinary_counts(), linked_pairs])
            ).selectExpr(
                *keys,
                *DEGREE_COLUMNS,
                "stack(2, shared, int(ordinary > 0), shared - ordinary, -1) AS (shared, pairs)",
            )
            partial_counts = [corrections.filter("shared > 0"), self._class_pairs()]
        min_degree = least(*DEGREE_COLUMNS)
        max_degree = greatest(*DEGREE_COLUMNS)
        normalized = union_by_name(partial_counts).withColumns(
            {"src_degree": min_degree, "dst_degree": max_degree}
        )
        return (
            normalized.groupBy(*keys, *OVERLAP_COLUMNS)
            .agg(expr("sum(pairs) AS pairs"))
            .filter("pairs > 0")
        )

    @cached_property
    def _members(self) -> DataFrame:
        """``id, degree, kind`` of each vertex; ``kind`` is null if it has no adjacent hub."""
        vertex_key = self.graph.vertex_key
        signatures = (
            hub_neighbourhoods(self.graph, self.hubs)
            .groupBy(*vertex_key)
            .agg(set_signature("hub").alias("kind"))
        )
        return materialize(self.vertices.join(signatures, vertex_key, "left"))

    @property
    def _hub_neighbours(self) -> DataFrame:
        return self._members.filter("kind IS NOT NULL")

    @cached_property
    def _meetings(self) -> DataFrame:
        """Materialized ``low <= high, hubs, circle``: shared hub count and set per pair of kinds."""
        graph, keys = self.graph, self.graph.keys
        representatives = self._hub_neighbours.groupBy(*keys, "kind").agg(
            expr("min(id) AS id")
        )
        kinds_by_hub = (
            hub_neighbourhoods(graph, self.hubs)
            .join(representatives, graph.vertex_key)
            .drop("id")
        )
        kind_pairs = class_pairs(
            materialize(kinds_by_hub), [*keys, "hub"], graph.hub_degree
        )
        agg_exprs = expr("count(*) AS hubs"), set_signature("hub").alias("circle")
        return materialize(kind_pairs.groupBy(*keys, "low", "high").agg(*agg_exprs))

    def _ordinary_counts(self) -> DataFrame:
        """Return ``src, dst, ordinary``: common-neighbour counts that exclude :attr:`hubs`."""
        count_expr = expr("count(*) AS ordinary")
        legs = self._legs_except(self.hubs)
        return aggregate_wedges_by_candidate(
            self.graph, count_expr, legs=legs, groups=self.walked
        )

    def _legs_except(self, hubs: DataFrame | None) -> DataFrame:
        legs = self._among(self.graph.legs, "neighbour")
        return (
            legs
            if hubs is None
            else filter_by_vertices(legs, "id", hubs, self.graph.keys, "left_anti")
        )

    def _among(self, df: DataFrame, column: str) -> DataFrame:
        return (
            df
            if self.among is None
            else filter_by_vertices(df, column, self.among, self.graph.keys)
        )

    def _described(self, pairs: DataFrame) -> DataFrame:
        """Add endpoint degrees and the total ``shared`` count to pairs with an ``ordinary`` count."""
        graph = self.graph
        if self.hubs is None:
            enriched = graph.at_both_ends(pairs, graph.degrees).withColumn(
                "hubs", lit(0)
            )
        else:
            enriched = graph.at_both_ends(pairs, self._members)
            enriched = join_class_pairs(enriched, self._meetings, graph.keys)
        shared_sql = "ordinary + nvl(hubs, 0) AS shared"
        return enriched.selectExpr(
            *graph.pair_key, "ordinary", shared_sql, *DEGREE_COLUMNS
        )

    def _class_pairs(self) -> DataFrame:
        keys = self.graph.keys
        class_sizes = self._hub_neighbours.groupBy(*keys, "kind", "degree").count()
        classes = materialize(
            class_sizes.selectExpr(*keys, "kind", "(kind, degree, count) AS one")
        )
        group_join = GroupJoin(
            classes,
            "one",
            GroupStats.of(classes, [*keys, "kind"], self.graph.hub_degree),
        )
        pairs = self._meetings.drop("circle")
        for side in ("low", "high"):
            joined = group_join.measured(pairs.withColumnRenamed(side, "kind"))
            pairs = joined.drop("kind").withColumnRenamed("one", side)
        return pairs.filter("low <= high").selectExpr(
            *keys,
            "hubs AS shared",
            "low.degree AS src_degree",
            "high.degree AS dst_degree",
            f"{CLASS_PAIR_COUNT_SQL} AS pairs",
        )


def join_class_pairs(
    pairs: DataFrame, kind_pairs: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Left join ``kind_pairs`` (``low <= high``) on each pair's ``src_kind`` and ``dst_kind``.

    Pairs with a null kind get a unique join key to avoid skewing them into a single task.
    """
    has_both_kinds = "src_kind IS NOT NULL AND dst_kind IS NOT NULL"
    fallback_key = "struct(src AS head, dst AS tail)"
    keyed_pairs = pairs.selectExpr(
        "*",
        f"if({has_both_kinds}, least(src_kind, dst_kind), {fallback_key}) AS low",
        f"if({has_both_kinds}, greatest(src_kind, dst_kind), {fallback_key}) AS high",
    )
    return keyed_pairs.join(kind_pairs, [*keys, "low", "high"], "left")


def class_pairs(kinds: DataFrame, group_key: list[str], block_size: int) -> DataFrame:
    """Return all ``low <= high`` pairs of ``kind`` values in each group, including self-pairs."""
    cross_pairs = generate_tiled_pairs(
        kinds, "kind", GroupStats.of(kinds, group_key, block_size)
    )
    return union_by_name(
        [cross_pairs, kinds.selectExpr(*group_key, "kind AS low", "kind AS high")]
    )
