"""Test text file I/O and the jobs and CLI commands that use it."""

from __future__ import annotations

import gzip
import json
from datetime import datetime
from pathlib import Path

import pytest

from linkscore import (
    MalformedLineError,
    read_edges,
    read_ranking,
    read_vertices,
)
from linkscore.cli import main
from linkscore.queries import get_query_catalog, folders, scoring, updates
from linkscore.session import temporary_settings
from linkscore.sources.datasets import DatasetLines
from linkscore.sources.tables import table_path
from tests.brute_force import ReferenceGraph
from tests.odd_tables import write_table
from tests.support import frame, read_part_file_lines, collect_sorted_rows, run_sql

OLD_EDGES = [(1, 2), (1, 3), (2, 3), (2, 4), (3, 4), (4, 5), (5, 6), (7, 8)]
NEW_EDGES = [(1, 4), (5, 2), (3, 6), (1, 2), (7, 9)]
MIN_ACTIVITY_ARGS = ["--min-old-ends", "1", "--min-new-ends", "1"]
SMALL_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "1500",
    "spark.sql.files.openCostInBytes": "0",
}


def write(path, lines, end="\n"):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}{end}" for line in lines).encode())
    return str(path)


def write_graph(directory):
    return (
        write(directory / "vertices.txt", [f"{n}\ta{n}" for n in range(1, 11)]),
        write(directory / "edges_old.txt", [f"{src}\t{dst}" for src, dst in OLD_EDGES]),
        write(directory / "edges_new.txt", [f"{src}\t{dst}" for src, dst in NEW_EDGES]),
    )


def format_ranking_lines(ranking):
    return [f"(({src},{dst}),{score})" for src, dst, score in ranking]


def parse_ranking_line(line):
    src, dst, score = line.replace("(", "").replace(")", "").split(",")
    return int(src), int(dst), float(score)


def test_read_vertices_preserves_names_and_duplicates(spark, tmp_path):
    path = write(
        tmp_path / "v.txt", ['+007\t"Ng, Å" \t\t', "-3\t#", "-3\t#"], end="\r\n"
    )
    assert collect_sorted_rows(read_vertices(spark, path)) == [
        (-3, "#"),
        (-3, "#"),
        (7, '"Ng, Å" '),
    ]


def test_reads_compressed_edge_files(spark, tmp_path):
    (tmp_path / "edges.txt.gz").write_bytes(gzip.compress(b"2\t1\n2\t1\t\n5\t5"))
    assert collect_sorted_rows(read_edges(spark, str(tmp_path / "edges.txt.gz"))) == [
        (2, 1),
        (2, 1),
        (5, 5),
    ]


# These lines are intentionally malformed.
@pytest.mark.parametrize(
    ("line", "reason"),
    [
        ("", "field_count"),
        ("1\t2\t3", "field_count"),
        (" 1\t2", "bad_id"),
        (f"1\t{2**63}", "bad_id"),
    ],
)
def test_reports_first_malformed_line_across_input_splits(
    spark, tmp_path, line, reason
):
    path = write(
        tmp_path / "a b+c.txt", ["10\t20"] * 700 + [line] + ["10\t20"] * 300 + ["later"]
    )
    with temporary_settings(spark, SMALL_SPLIT_SETTINGS), pytest.raises(
        MalformedLineError
    ) as exc_info:
        read_edges(spark, path)
    assert f"a b+c.txt, line 701: {reason} in {line!r}" in str(exc_info.value)


def test_rank_follows_line_order_across_uneven_part_files_and_splits(spark, tmp_path):
    ranking = [(n, 5000 - n, float(n)) for n in range(1, 601)]
    for name, start, stop in (
        ("part-00000", 0, 3),
        ("part-00001", 3, 500),
        ("part-1", 500, 600),
    ):
        write(tmp_path / name, format_ranking_lines(ranking[start:stop]))
    for ignored_file in ("_SUCCESS", "part-notes.txt", "old-part-00000"):
        write(tmp_path / ignored_file, ["not part of the ranking"])
    with temporary_settings(spark, SMALL_SPLIT_SETTINGS):
        actual = collect_sorted_rows(read_ranking(spark, str(tmp_path)))
    assert actual == [(*row, rank) for rank, row in enumerate(ranking, start=1)]


def test_directory_without_part_files_returns_empty_ranking(spark, tmp_path):
    write(tmp_path / "notes.txt", ["nothing yet"])
    assert collect_sorted_rows(read_ranking(spark, str(tmp_path))) == []


def test_rejects_output_directory_containing_input(spark, tmp_path, capsys):
    vertices_path, _, _ = write_graph(tmp_path)
    write(tmp_path / "shards" / "part-00000", ["1\t2"])
    input_args = [
        "--vertices",
        vertices_path,
        "--old-edges",
        str(tmp_path / "shar?s" / "part-*"),
    ]
    assert main(["rank", *input_args, "--output", str(tmp_path / "shards")], spark) == 1
    assert "holds the input" in capsys.readouterr().err
    assert read_part_file_lines(tmp_path / "shards") == ["1\t2"]


def test_sharded_compressed_and_generated_datasets_produce_same_ranking(
    spark, tmp_path
):
    root = tmp_path / "in"
    output_dir = tmp_path / "out"
    papers_path = tmp_path / "papers.parquet"
    write(root / "sharded" / "edges_old.txt" / "part-00000", ["1\t2"])
    write(root / "sharded" / "edges_old.txt" / "_SUCCESS", ["not an edge"])
    (root / "sharded" / "edges_old.txt" / "more.gz").write_bytes(gzip.compress(b"2\t3"))
    (root / "zipped").mkdir()
    (root / "zipped" / "edges_old.txt.gz").write_bytes(gzip.compress(b"1\t2\n2\t3"))
    write_table(
        papers_path, "papers", [(n, datetime(2019, 6, 1), [n, n + 1]) for n in (1, 2)]
    )
    assert (
        main(
            ["snapshots", "--papers", str(papers_path), "--output", str(root / "made")],
            spark,
        )
        == 0
    )
    assert (
        main(["rank", "--datasets", str(root), "--output", str(output_dir)], spark) == 0
    )
    for name in ("sharded", "zipped", "made"):
        assert read_part_file_lines(output_dir / f"dataset={name}") == ["((1,3),1.0)"]


@pytest.mark.parametrize(
    "query",
    [
        folders.read_vertex_files,
        folders.read_edge_files,
        folders.read_ranking_folders,
        folders.evaluate_ranking_job,
        folders.scorer_leaderboard,
    ],
)
def test_reports_all_rejected_datasets(spark, tmp_path, caplog, query):
    dataset_names = [f"bad-{index:02d}" for index in range(25)]
    files_by_table = {
        "vertex_lines": [],
        "edge_lines": ["old"],
        "ranking_lines": ["part-0"],
    }
    for table, file in files_by_table.items():
        # These lines are intentionally malformed.
        write_table(
            table_path(tmp_path, table),
            table,
            [(name, *file, 7, "?") for name in dataset_names],
        )
    assert collect_sorted_rows(query(spark, str(tmp_path), str(tmp_path / "out"))) == []
    report = map(json.loads, read_part_file_lines(tmp_path / "out" / "_rejected"))
    assert sorted((row["dataset"], row["line_no"]) for row in report) == [
        (n, 7) for n in dataset_names
    ]
    assert str(tmp_path / "out" / "_rejected") in caplog.text


def test_output_part_files_match_global_ranking(
    spark, small_data, as_on_a_cluster, tmp_path
):
    actual = collect_sorted_rows(
        scoring.write_ranking_folder(spark, small_data, str(tmp_path))
    )
    expected = run_sql(scoring.GLOBAL_PAIR_RANK_SQL, small_data).to_pylist()
    assert [row[:4] for row in actual] == sorted(
        tuple(row.values()) for row in expected
    )
    assert [row[4] for row in actual] == read_part_file_lines(tmp_path)
    assert len(list(tmp_path.glob("part-*"))) > 1


def test_writes_each_dataset_partition_in_rank_order(
    spark, medium_data, as_on_a_cluster, tmp_path
):
    result_df = folders.jaccard_job(spark, medium_data, str(tmp_path))
    ranked_rows = collect_sorted_rows(
        result_df, "dataset", "position", "src", "dst", "score"
    )
    written_rows = [
        (
            partition_dir.name.removeprefix("dataset="),
            position,
            *parse_ranking_line(line),
        )
        for partition_dir in sorted(tmp_path.glob("dataset=*"))
        for position, line in enumerate(read_part_file_lines(partition_dir), start=1)
    ]
    assert written_rows == ranked_rows


def test_snapshots_contain_one_line_per_paper_and_author_pair(
    spark, small_data, tmp_path
):
    write(tmp_path / "edges_old" / "part-99999", ["1\t2"])
    command = [
        "snapshots",
        "--papers",
        table_path(small_data, "papers"),
        "--output",
        str(tmp_path),
    ]
    assert main([*command, "--split", "2020-01-01"], spark) == 0
    counts = run_sql(updates.SNAPSHOTS_FROM_PAPERS_SQL, small_data).to_pylist()
    for era in ("old", "new"):
        era_rows = [row for row in counts if row["era"] == era]
        pairs = [
            (row["src"], row["dst"])
            for row in era_rows
            for _ in range(row["joint_papers"])
        ]
        assert collect_sorted_rows(
            read_edges(spark, str(tmp_path / f"edges_{era}"))
        ) == sorted(pairs)


def test_rank_then_evaluate_single_graph(spark, tmp_path, capsys):
    vertices_path, old_edges_path, new_edges_path = write_graph(tmp_path)
    input_args = ["--vert", vertices_path, "--eold", old_edges_path]
    output_dir = str(tmp_path / "out")
    assert (
        main(
            [
                "rank",
                *input_args,
                "--scorer",
                "common_neighbours",
                "--output",
                output_dir,
            ],
            spark,
        )
        == 0
    )
    assert read_part_file_lines(output_dir) == format_ranking_lines(
        ReferenceGraph(OLD_EDGES, range(1, 11)).ranking("common_neighbours")
    )
    assert (
        main(
            [
                "evaluate",
                *input_args,
                "--enew",
                new_edges_path,
                "--rank",
                output_dir,
                *MIN_ACTIVITY_ARGS,
            ],
            spark,
        )
        == 0
    )
    assert capsys.readouterr().out == "core size=7\n2/4\ncorrectness=0.5\n"


def test_preserves_existing_output_on_malformed_input(spark, tmp_path, capsys):
    vertices_path, _, _ = write_graph(tmp_path)
    malformed_path = write(tmp_path / "broken.txt", ["1\t2", "src\tdst"])
    write(tmp_path / "out" / "part-00000", ["((1,4),2)"])
    command = ["rank", "--vertices", vertices_path, "--old-edges", malformed_path]
    assert main([*command, "--output", str(tmp_path / "out")], spark) == 1
    assert "broken.txt, line 2" in capsys.readouterr().err
    assert read_part_file_lines(tmp_path / "out") == ["((1,4),2)"]


class TestFolderOfDatasets:
    @pytest.fixture
    def root(self, tmp_path):
        write_graph(tmp_path / "in" / "good one")
        write(
            tmp_path / "in" / "good one" / "ranking" / "part-00000",
            ["((3,6),1)", "((1,6),1)"],
        )
        write(tmp_path / "in" / "no-edges" / "vertices.txt", ["1\ta", "2\tb"])
        write(tmp_path / "in" / "broken" / "edges_old.txt", ["1\t2", "1,3"])
        return str(tmp_path / "in")

    def test_lines_are_numbered_per_file(self, spark, root):
        datasets = DatasetLines.from_folders(spark, root, ["vertices", "old"]).accept()
        vertices = collect_sorted_rows(datasets.vertices())
        assert vertices[-2:] == [("no-edges", 1, 1, "a"), ("no-edges", 2, 2, "b")]
        expected = [
            ("good one", "old", line_no, *edge)
            for line_no, edge in enumerate(OLD_EDGES, start=1)
        ]
        assert collect_sorted_rows(datasets.edges("old")) == expected

    def test_reports_malformed_dataset_and_ranks_valid_datasets(
        self, spark, root, tmp_path, caplog
    ):
        output_dir = tmp_path / "out"
        assert (
            main(["rank", "--datasets", root, "--output", str(output_dir)], spark) == 0
        )
        assert read_part_file_lines(output_dir / "dataset=no-edges") == ["((1,2),0.0)"]
        assert len(read_part_file_lines(output_dir / "dataset=good one")) == 37
        assert not (output_dir / "dataset=broken").exists()
        report = [
            tuple(json.loads(line).values())
            for line in read_part_file_lines(output_dir / "_rejected")
        ]
        assert report == [("broken", "old", 2, "1,3", "field_count")]
        assert "Rejected broken: old, line 2" in caplog.text

    def test_each_ranking_is_evaluated(self, spark, root, tmp_path):
        metrics_path = str(tmp_path / "figures")
        assert (
            main(
                [
                    "evaluate",
                    "--datasets",
                    root,
                    "--save",
                    metrics_path,
                    *MIN_ACTIVITY_ARGS,
                ],
                spark,
            )
            == 0
        )
        expected = [("good one", 7, 1, 4, 0.25), ("no-edges", 0, 0, 0, None)]
        assert collect_sorted_rows(spark.read.parquet(metrics_path)) == expected

    def test_validation_fails_on_malformed_line(self, spark, root, capsys):
        assert main(["validate", "--datasets", root], spark) == 1
        assert "field_count" in capsys.readouterr().out


def test_queries_can_be_listed_and_run(spark, small_data, capsys):
    assert main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(get_query_catalog())
    assert main(["query", "snapshot_profile", "--data", small_data], spark) == 0
    assert "max_degree" in capsys.readouterr().out


def test_query_command_prints_all_rows(spark, small_data, capsys):
    assert main(["query", "vertex_degrees", "--data", small_data], spark) == 0
    row_count = get_query_catalog()["vertex_degrees"].run(spark, small_data).count()
    assert len(capsys.readouterr().out.splitlines()) == row_count + 1 > 200


def test_rejects_missing_required_arguments(capsys):
    with pytest.raises(SystemExit):
        main(["rank", "--vertices", "vertices.txt", "--output", "out"])
    assert "--old-edges" in capsys.readouterr().err
