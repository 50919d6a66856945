"""Stored tables and streams: many batches, repeats, and stops at the worst moments."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from linkscore.operators.incremental import CommonNeighbourStore, LinkStore
from linkscore.queries import updates
from linkscore.session import temporary_settings
from linkscore.sources.keyed_table import KeyedTable
from linkscore.sources.tables import read_tables
from linkscore.streaming import (
    CommonNeighbourScores,
    CoreEntries,
    DailyHitRate,
    EdgeIngest,
    LinkHistory,
    VertexDegrees,
    read_feed,
)
from tests.brute_force import ReferenceGraph
from tests.odd_tables import write_table
from tests.support import (
    assert_matches_sql,
    frame,
    collect_sorted_rows,
    read_table_rows,
)

KEY_VALUE_SCHEMA = "key bigint, value string"
# Each job with the tables that it starts from, the table that it commits last, and its SQL.
UPSERT_JOBS = [
    (LinkHistory, ["edges_old"], "links", updates.STREAM_LINK_UPSERT_SQL),
    (VertexDegrees, ["edges_old"], "degrees", updates.STREAM_VERTEX_DEGREES_SQL),
    (
        CommonNeighbourScores,
        ["edges_old"],
        "scores",
        updates.STREAM_COMMON_NEIGHBOURS_SQL,
    ),
    (CoreEntries, ["authors", "edges_old"], "core", updates.STREAM_CORE_ENTRIES_SQL),
    (
        DailyHitRate,
        ["edges_old", "scored_pairs"],
        "days",
        updates.STREAM_DAILY_HIT_RATE_SQL,
    ),
]


@pytest.fixture
def deliveries(spark, odd_data, tmp_path):
    """The awkward feed as a stream of three batches, in an order of their own."""
    events = read_table_rows(odd_data, "edge_feed")[::-1]
    folder = tmp_path / "feed"
    folder.mkdir()
    for number in range(3):
        path = folder / f"delivery-{number}.parquet"
        third = events[number * len(events) // 3 : (number + 1) * len(events) // 3]
        write_table(path, "edge_feed", third)
        os.utime(path, (number + 1, number + 1))
    return read_feed(spark, str(folder), files_per_batch=1)


@pytest.mark.parametrize(
    ("job", "tables", "last_table", "sql"),
    UPSERT_JOBS,
    ids=[job.__name__ for job, *_ in UPSERT_JOBS],
)
def test_a_stream_survives_stops_before_and_after_a_commit(
    spark, odd_data, deliveries, tmp_path, monkeypatch, job, tables, last_table, sql
):
    commit = KeyedTable.commit
    stops = [("before", 2), ("after", 3)]

    def stop_once(table, moment):
        if table.path.endswith(last_table) and moment in stops:
            stops.remove(moment)
            raise RuntimeError("stopped by the test")

    def unreliable_commit(table, version, *args, **options):
        stop_once(table, ("before", version))
        commit(table, version, *args, **options)
        stop_once(table, ("after", version))

    def run():
        restarted = job(*read_tables(spark, odd_data, *tables), str(tmp_path / "job"))
        return restarted.catch_up(deliveries)

    monkeypatch.setattr(KeyedTable, "commit", unreliable_commit)
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            run()
    assert_matches_sql(run(), sql, odd_data)


def test_ingest_lands_each_event_once(spark, odd_data, deliveries, tmp_path):
    class StopsAfterWriting(EdgeIngest):
        def _apply(self, events, version):
            super()._apply(events, version)
            if version == 2:
                raise RuntimeError("stopped by the test")

    folder = tmp_path / "job"
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        StopsAfterWriting(spark, str(folder)).catch_up(deliveries)
    # Before the restart, every event is delivered once more.
    events = read_table_rows(odd_data, "edge_feed")
    write_table(tmp_path / "feed" / "again.parquet", "edge_feed", events)
    job = EdgeIngest(spark, str(folder))
    assert_matches_sql(
        job.catch_up(deliveries), updates.STREAM_EDGE_INGEST_SQL, odd_data
    )
    assert collect_sorted_rows(job.edges().select("status").distinct()) == [
        ("late",),
        ("on_time",),
    ]
    assert collect_sorted_rows(job.quarantine().select("status").distinct()) == [
        ("invalid",)
    ]


def test_a_keyed_table_equals_a_dictionary_through_rewrites(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], changes_per_rewrite=2
    )
    batches = [{1: "a", 2: "b"}, {2: None, 3: "c"}, {2: "d", 3: "e"}]
    batches += [{1: None, 9: None}, {}, {1: "f"}]
    expected, history = {}, [[]]
    for version, batch in enumerate(batches):
        table.commit(
            version,
            frame(spark, batch.items(), KEY_VALUE_SCHEMA),
            deleted="value IS NULL",
        )
        expected = {key: value for key, value in (expected | batch).items() if value}
        history.append(sorted(expected.items()))
        assert collect_sorted_rows(table.read()) == history[-1]
        assert collect_sorted_rows(table.read(before=version)) == history[-2]
    assert list(tmp_path.glob("*/full"))


def test_a_batch_of_one_event_reads_and_rewrites_only_its_buckets(
    spark, tmp_path, monkeypatch
):
    feed = tmp_path / "feed"
    old = spark.range(500).selectExpr("id AS src", "id + 1 AS dst")
    feed.mkdir()
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        job = VertexDegrees(old, str(tmp_path / "job"))
    job.degrees.changes_per_rewrite = 1
    job.catch_up(read_feed(spark, str(feed)))
    write_table(feed / "one.parquet", "edge_feed", [(1, 3, 400, None, None)])

    scan, buckets = KeyedTable._scan, set()

    def recording_scan(table, layers):
        layers = list(layers)
        buckets.update((table.path, layer.rpartition("/")[2]) for layer in layers)
        return scan(table, layers)

    monkeypatch.setattr(KeyedTable, "_scan", recording_scan)
    job.start(read_feed(spark, str(feed))).awaitTermination()
    assert Counter(path for path, _ in buckets) == {
        job.links.path: 1,
        job.degrees.path: 2,
    }
    assert len(list(tmp_path.glob("job/degrees/*/full/*=*"))) == 2
    assert collect_sorted_rows(job.result().filter("gained > 0")) == [
        (3, 3, 1),
        (400, 3, 1),
    ]


def test_three_periods_on_one_output_equal_a_recomputation(spark, tmp_path):
    periods = [
        [(1, 2), (2, 3), (3, 4)],
        [(1, 2), (2, 5)],
        [(4, 5), (1, 3)],
        [(5, 6), (2, 4)],
    ]

    def scores(upto):
        ranking = ReferenceGraph(sum(periods[: upto + 1], [])).ranking(
            "common_neighbours"
        )
        return {(src, dst): score for src, dst, score in ranking if score}

    for run, (period, latest) in enumerate([(1, 1), (2, 2), (1, 2), (3, 3), (3, 3)]):
        data = tmp_path / f"run-{run}"
        data.mkdir()
        write_table(data / "edges_old.parquet", "edges_old", periods[0])
        write_table(
            data / "edges_new.parquet", "edges_new", periods[period][:: (-1) ** run]
        )

        merged = updates.snapshot_merge(spark, str(data), str(tmp_path / "links"))
        old, new = Counter(sum(periods[:latest], [])), Counter(periods[latest])
        expected = sorted((*pair, old[pair], new[pair]) for pair in old + new)
        assert collect_sorted_rows(merged.drop("status")) == expected

        changes = updates.incremental_common_neighbours(
            spark, str(data), str(tmp_path / "scores")
        )
        before, after = scores(period - 1), scores(period)
        both = sorted(
            (*pair, before.get(pair), after.get(pair)) for pair in before | after
        )
        assert collect_sorted_rows(changes.drop("action")) == [
            row for row in both if row[2] != row[3]
        ]


def test_an_unfinished_version_is_invisible_and_a_repeated_one_ignored(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.commit(0, frame(spark, [(1, "first")], KEY_VALUE_SCHEMA))
    table.commit(1, frame(spark, [(2, "half-written")], KEY_VALUE_SCHEMA))
    (max(tmp_path.iterdir()) / "_SUCCESS").unlink()
    assert collect_sorted_rows(table.read()) == [(1, "first")]
    table.commit(1, frame(spark, [(1, "second")], KEY_VALUE_SCHEMA))
    table.commit(1, frame(spark, [(1, "repeat")], KEY_VALUE_SCHEMA))
    assert collect_sorted_rows(table.read()) == [(1, "second")]


def test_each_merged_snapshot_becomes_part_of_the_old_graph(spark, tmp_path):
    snapshots = [
        [(1, 2), (2, 1), (5, 5)],
        [(1, 2), (3, 4)],
        [(2, 1), (7, 6), (None, 1)],
    ]
    for number in (0, 1, 1, 2, 0, 2):
        LinkStore(spark, str(tmp_path)).merge(frame(spark, snapshots[number]), number)
    assert collect_sorted_rows(LinkStore(spark, str(tmp_path)).links()) == [
        (1, 2, 3, 1, "continued"),
        (3, 4, 1, 0, "lapsed"),
        (5, 5, 1, 0, "lapsed"),
        (6, 7, 0, 1, "new"),
    ]


def test_adding_the_same_edges_again_changes_no_score(spark, tmp_path):
    store = CommonNeighbourStore(spark, str(tmp_path))
    store.initialise(frame(spark, [(1, 2), (2, 3), (3, 4)]))
    for version in (1, 1, 2):
        store.add_edges(frame(spark, [(3, 1), (4, 5), (2, 5)]), version)
    assert collect_sorted_rows(store.changes(1)) == [
        (1, 3, 1, None, "delete"),
        (1, 4, None, 1, "insert"),
        (1, 5, None, 1, "insert"),
        (2, 4, 1, 2, "update"),
        (3, 5, None, 2, "insert"),
    ]
    assert collect_sorted_rows(store.changes(2)) == []
    assert collect_sorted_rows(store.scores()) == [
        (1, 4, 1),
        (1, 5, 1),
        (2, 4, 2),
        (3, 5, 2),
    ]
