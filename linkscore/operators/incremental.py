"""Persistent tables that ingest new edges in versioned batches, each applied exactly once."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from linkscore.functions.pairs import (
    PAIR_COLUMNS,
    explode_both_directions,
    canonical_pair,
)
from linkscore.operators.edges import unordered_edges
from linkscore.operators.graph import Graph
from linkscore.operators.scores import common_neighbours
from linkscore.plans.combining import union_by_name
from linkscore.plans.tiling import BLOCK_SIZE, GroupJoin, GroupStats
from linkscore.plans.workspace import materialize
from linkscore.sources.keyed_table import KeyedTable


def fingerprint_edges(edges: DataFrame) -> str:
    """Return a content hash of a snapshot, independent of row order and edge direction."""
    checksums = (
        expr(f"sum(CAST(xxhash64({salt}, src, dst) AS decimal(28)))") for salt in (1, 2)
    )
    summary = unordered_edges(edges).agg(count("*"), *checksums).first()
    return hashlib.sha256(" ".join(map(str, summary)).encode()).hexdigest()[:32]


class LinkStore:
    """Edge row counts per unordered pair, across snapshots numbered from 0."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "src bigint, dst bigint, all_rows bigint, last_rows bigint, last_snapshot bigint"
        self.table = KeyedTable(spark, path, schema, PAIR_COLUMNS)

    def add_snapshot(self, edges: DataFrame, name: str | None = None) -> None:
        """Merge ``edges`` as the next snapshot, unless this ``name`` has already been merged.

        ``name`` may contain letters, digits and underscores. It defaults to the content hash from
        :func:`fingerprint_edges`.
        """
        name = name or fingerprint_edges(edges)
        self.merge(edges, self.table.version_for(name), name)

    def merge(self, edges: DataFrame, snapshot: int, name: str = "") -> None:
        """Upsert the pairs of a snapshot. Merging the same snapshot number again is a no-op."""
        if self.table.has(snapshot):
            return
        grouped_edges = unordered_edges(edges).groupBy(*PAIR_COLUMNS)
        snapshot_counts = materialize(grouped_edges.agg(expr("count(*) AS last_rows")))
        existing_counts = self.table.lookup(snapshot_counts).select(
            *PAIR_COLUMNS, "all_rows"
        )
        merged = snapshot_counts.join(existing_counts, PAIR_COLUMNS, "left").selectExpr(
            *PAIR_COLUMNS,
            "nvl(all_rows, 0) + last_rows AS all_rows",
            "last_rows",
            f"{snapshot}L AS last_snapshot",
        )
        self.table.commit(snapshot, merged, label=name)

    def links(self) -> DataFrame:
        """Return ``src <= dst, old_rows, new_rows, status``, usable as the next run's old edges.

        ``new_rows`` counts the latest snapshot and ``old_rows`` all earlier ones. ``status`` is
        ``lapsed`` with only old rows, ``new`` with only new rows, and ``continued`` with both.
        """
        new_rows_sql = (
            f"if(last_snapshot = {self.table.latest_version()}, last_rows, 0)"
        )
        return self.table.read().selectExpr(
            *PAIR_COLUMNS,
            f"all_rows - {new_rows_sql} AS old_rows",
            f"{new_rows_sql} AS new_rows",
            f"CASE {new_rows_sql} WHEN 0 THEN 'lapsed' WHEN all_rows THEN 'new' "
            "ELSE 'continued' END AS status",
        )


class CommonNeighbourStore:
    """A graph's links and common-neighbour scores. Update cost scales with the new links."""

    def __init__(self, spark: SparkSession, path: str, hub_degree: int = BLOCK_SIZE):
        self.hub_degree = hub_degree
        # Store every link in both directions so that one bucket holds all neighbours of a vertex.
        arcs_schema = "src bigint, dst bigint"
        self._arcs = KeyedTable(
            spark, f"{path}/arcs", arcs_schema, PAIR_COLUMNS, bucket_by=["src"]
        )
        scores_schema = "src bigint, dst bigint, old_score bigint, new_score bigint"
        self._scores = KeyedTable(spark, f"{path}/scores", scores_schema, PAIR_COLUMNS)

    def initialise(self, edges: DataFrame) -> None:
        """Score the initial graph as version 0, unless that version already exists."""
        if not self._scores.has(0):
            graph = Graph(edges, hub_degree=self.hub_degree)
            score_exprs = ["bigint(NULL) AS old_score", "score AS new_score"]
            self._arcs.commit(0, graph.arcs.filter("src <> dst"))
            self._scores.commit(
                0, common_neighbours(graph).selectExpr(*PAIR_COLUMNS, *score_exprs)
            )

    def add_snapshot(self, edges: DataFrame, name: str | None = None) -> int:
        """Add edges as :meth:`LinkStore.add_snapshot` does, and return their version."""
        # A failure between the two table commits may have left a snapshot partially applied.
        self._rescore(self._arcs.latest_version())
        name = name or fingerprint_edges(edges)
        version = self._arcs.version_for(name)
        self.add_edges(edges, version, name)
        return version

    def add_edges(self, edges: DataFrame, version: int, name: str = "") -> None:
        """Add edges and insert, update or delete the affected scores. This is idempotent."""
        arcs = edges.filter("src <> dst").select(explode_both_directions())
        self._arcs.insert_missing(version, arcs, name)
        self._rescore(version)

    def scores(self, before_version: int | None = None) -> DataFrame:
        """Return ``src, dst, score`` for candidates with a common neighbour.

        Reads the latest scores, or those just before ``before_version`` if given.
        """
        return self._scores.read(before_version).selectExpr(
            *PAIR_COLUMNS, "new_score AS score"
        )

    def changes(self, version: int) -> DataFrame:
        """Return a version's change log as ``src, dst, old_score, new_score, action``."""
        action_sql = (
            "CASE WHEN new_score IS NULL THEN 'delete' WHEN old_score IS NULL THEN 'insert' "
            "ELSE 'update' END AS action"
        )
        return self._scores.changes(version).selectExpr("*", action_sql)

    def _rescore(self, version: int) -> None:
        """Increment scores for each two-hop path with a new edge, and delete newly linked pairs."""
        if self._scores.has(version):
            return
        added_arcs = self._arcs.changes(version)
        existing_arcs = self._arcs.lookup(added_arcs.select("src"), version)
        incident_arcs = union_by_name(
            [existing_arcs, added_arcs.withColumn("is_added", lit(True))]
        )
        deltas = _compute_score_deltas(
            materialize(incident_arcs), added_arcs, self.hub_degree
        )
        affected_pairs = materialize(
            union_by_name([deltas, added_arcs.filter("src < dst")])
        )
        old_scores = self._scores.buckets_of(affected_pairs).selectExpr(
            *PAIR_COLUMNS, "new_score AS old_score"
        )
        changes = (
            affected_pairs.join(old_scores, PAIR_COLUMNS, "left")
            .filter("gain IS NOT NULL OR old_score IS NOT NULL")
            .selectExpr(
                *PAIR_COLUMNS, "old_score", "nvl(old_score, 0) + gain AS new_score"
            )
        )
        self._scores.commit(version, changes, deleted="new_score IS NULL")


def _compute_score_deltas(
    incident_arcs: DataFrame, added_arcs: DataFrame, block_size: int
) -> DataFrame:
    """Return ``src < dst, gain`` for unlinked pairs, counting two-hop paths that use an added arc.

    ``incident_arcs`` contains all arcs leaving an endpoint of ``added_arcs``, with ``is_added`` true
    or null. Every such path starts or ends at one of those endpoints, so ``incident_arcs`` is also
    sufficient to exclude linked pairs.
    """
    second_hops = incident_arcs.selectExpr("src AS id", "dst AS end", "is_added")
    join = GroupJoin(second_hops, "end", GroupStats.of(second_hops, ["id"], block_size))
    paths = join.measured(added_arcs.toDF("id", "start")).filter(
        "start < end OR is_added IS NULL"
    )
    deltas = paths.groupBy(*canonical_pair("start", "end")).agg(
        expr("count(*) AS gain")
    )
    return deltas.join(
        incident_arcs.select(*canonical_pair()), PAIR_COLUMNS, "left_anti"
    )
