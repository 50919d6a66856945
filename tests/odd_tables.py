"""Small synthetic versions of every input table, populated with edge cases."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

from linkscore.sources.tables import SCHEMAS, table_path

LOWEST, HIGHEST = -(2**63), 2**63 - 1
ACTIVE_VERTEX_IDS = [LOWEST, -7, -1, *range(22), 2**32 + 5, HIGHEST]
ISOLATED = 900
ONLY_LOOPS = 901
UNDECLARED_LOOP = 902
UNKNOWN = 999
NEW_YEAR = datetime(2020, 1, 1, tzinfo=timezone.utc)
LINE_SUFFIXES = [
    "),0.5)",
    "),NaN)",
    "),1.0E-3)",
    ")",
    "), 1)",
    "),1e999)",
    "),.5,x)",
    "),1d)",
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<bigint>": pa.list_(pa.int64()),
}


def write_table(path, table_name, rows):
    fields = [column.split() for column in SCHEMAS[table_name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir, tables):
    for table_name in SCHEMAS:
        write_table(
            table_path(data_dir, table_name), table_name, tables.get(table_name, [])
        )
    return str(data_dir)


def generate_tables(seed=1):
    rng = random.Random(seed)
    candidate_ids = [
        *ACTIVE_VERTEX_IDS,
        100,
        104,
        200,
        202,
        ISOLATED,
        ONLY_LOOPS,
        UNKNOWN,
        None,
    ]
    path_edges = [(0, 100), (100, 101), (102, 101), (102, 103), (103, 104)]
    disconnected_edges = [(200, 201), (201, 202)] * 5 + [(ONLY_LOOPS, ONLY_LOOPS)] * 3
    disconnected_edges.append((UNDECLARED_LOOP, UNDECLARED_LOOP))
    scores = [
        0.9,
        0.5,
        0.5,
        0.25,
        0.0,
        -0.0,
        -3.0,
        1e-300,
        None,
        float("nan"),
        float("inf"),
    ]
    names = ["Zoe", "", " padded ", "Ａ", "\U0001d400", "a,b", None]
    author_ids = [*ACTIVE_VERTEX_IDS[:-3], HIGHEST, 200, 202, ISOLATED, ONLY_LOOPS] * 2
    scored_pairs = [
        (*pair, rng.choice(scores)) for pair in _generate_pairs(rng, candidate_ids, 250)
    ]
    return {
        "authors": [(author_id, rng.choice(names)) for author_id in author_ids],
        "edges_old": _generate_pairs(rng, ACTIVE_VERTEX_IDS, 45) * 2
        + path_edges
        + disconnected_edges
        + [(None, 950), (None, None)],
        "edges_new": _generate_pairs(rng, ACTIVE_VERTEX_IDS, 80)
        + _generate_pairs(rng, candidate_ids, 30)
        + disconnected_edges,
        "scored_pairs": scored_pairs * 2,
        "pair_requests": [
            (n, *pair)
            for n, pair in enumerate(_generate_pairs(rng, candidate_ids, 300))
        ],
        "landmarks": [
            (v,) for v in (3, 3, LOWEST, 104, 200, ISOLATED, ONLY_LOOPS, UNKNOWN)
        ],
        "edge_feed": _generate_feed(rng, candidate_ids),
        "papers": _generate_papers(rng),
        **_generate_folder_tables(rng),
    }


def _generate_pairs(rng, vertices, count):
    return [(rng.choice(vertices), rng.choice(vertices)) for _ in range(count)]


def _generate_feed(rng, vertices):
    week = timedelta(hours=168)
    delays = [timedelta(0), -week, week, week + timedelta(microseconds=1), 9 * week]
    events = []
    for event_id, pair in enumerate(_generate_pairs(rng, vertices, 90) * 2):
        timestamp = NEW_YEAR + timedelta(hours=rng.randrange(-1500, 1500))
        event_time = timestamp if event_id % 17 else None
        events.append((event_id, *pair, event_time, timestamp + rng.choice(delays)))
    events.append(
        (-1, 1, 104, datetime(1969, 12, 31, 23, tzinfo=timezone.utc), NEW_YEAR)
    )
    return events + rng.sample(events, 40)


def _generate_papers(rng):
    timestamps = [NEW_YEAR + timedelta(days=days) for days in (-800, -100, 0, 100, 500)]
    timestamps += [NEW_YEAR - timedelta(microseconds=1), None]
    papers = [
        (
            n,
            rng.choice(timestamps),
            rng.choices([*ACTIVE_VERTEX_IDS, None], k=rng.randrange(7)),
        )
        for n in range(70)
    ]
    return (
        papers
        + papers[:5]
        + [(70, NEW_YEAR, None), (71, NEW_YEAR + timedelta(days=1500), [1])]
    )


def _generate_folder_tables(rng):
    def generate_dataset_files(vertices, n_old_edges, n_new_edges):
        def generate_edge_lines(count):
            return [
                f"{src}\t{dst}" for src, dst in _generate_pairs(rng, vertices, count)
            ]

        def generate_ranking_lines(count):
            pairs = _generate_pairs(rng, vertices, count)
            return [f"(({src},{dst}{rng.choice(LINE_SUFFIXES)}" for src, dst in pairs]

        return {
            "vertices": [f"{vertex}\tAuthor {vertex}" for vertex in vertices[:-2]],
            "old": generate_edge_lines(n_old_edges) * 3,
            "new": generate_edge_lines(n_new_edges),
            "part-10": generate_ranking_lines(30),
            "part-00002": generate_ranking_lines(5),
            "part-9.txt": generate_ranking_lines(40),
            "part-notes": ["not a ranking"],
        }

    edge_case_vertex_lines = [
        '+0000000000000000000000030\t"Quoted, name" \t\t',
        "-0\t é ",
        "1\tAgain",
    ]
    base_files = generate_dataset_files(list(range(14)), 16, 60)
    # The broken-* datasets contain intentionally malformed lines.
    datasets = {
        "plain": {
            **base_files,
            "vertices": base_files["vertices"] + edge_case_vertex_lines,
            "draft": ["ignored era"],
        },
        "a b/c=α+%41": generate_dataset_files(
            [LOWEST, -5, 3, 10**12, 10**15, HIGHEST, 8, 9], 8, 30
        ),
        "007": generate_dataset_files(list(range(1, 9)), 9, 25),
        "": generate_dataset_files(list(range(1, 8)), 7, 25),
        "only-vertices": {"vertices": ["1\tA", "2\tB"]},
        "only-side-files": {"_SUCCESS": ["done"]},
        "only-other-era": {"draft": ["1\t2"]},
        "broken-vertices": {
            **base_files,
            "vertices": ["1\tA", "", "2\t", "3\tA\tB", " 4\tA", "٣\tA"],
        },
        "broken-old": {
            **base_files,
            "old": ["1\t2", f"{HIGHEST + 1}\t1", "1\t2.0", "\t1", "+\t1"],
        },
        "broken-new": {
            **base_files,
            "new": ["1\t2", "1 2", "1\t2 ", "1\t2\N{LINE SEPARATOR}"],
        },
        "broken-ranking": {
            **base_files,
            "part-0": ["((1,2),1)", "((1, 2),1)", "1,", "(5)", ""],
        },
    }
    tables = {"vertex_lines": [], "edge_lines": [], "ranking_lines": []}
    for dataset, files in datasets.items():
        for file, lines in files.items():
            for line_no, line in enumerate(lines, start=1):
                if file == "vertices":
                    tables["vertex_lines"].append((dataset, line_no, line))
                else:
                    table_name = (
                        "edge_lines"
                        if file in ("old", "new", "draft")
                        else "ranking_lines"
                    )
                    tables[table_name].append((dataset, file, line_no, line))
    for rows in tables.values():
        rng.shuffle(rows)
    return tables
