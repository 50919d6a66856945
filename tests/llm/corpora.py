"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa

SYLLABLES = "ka lo mi ne ru ta ve zo ché ñu ß 言".split()
# Names that collide with the operators' output or intermediate columns, or need special handling.
CONFLICTING_COLUMNS = [
    "block",
    "others",
    "score",
    "n_words",
    "Removed",
    "row",
    "bands",
    "label",
    "id",
    "a.b",
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate random words. Texts with different seeds rarely share a 5-gram."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return a copy of ``text`` with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def build_edge_case_corpus() -> list[tuple[int | None, str | None]]:
    """Build a corpus with shared passages, duplicate texts and IDs, nulls and a very long text."""
    passage = generate_text(1, 30)
    original = generate_text(2, 80)
    long_text = generate_text(3, 30_000)
    rows = [
        (
            100 + n,
            f"{generate_text(100 + n, n)} {passage}\n{generate_text(200 + n, n % 7)}",
        )
        for n in range(40)
    ]
    rows += [(300 + n, replace_random_words(original, n, n % 4)) for n in range(20)]
    rows += [(400 + n, generate_text(400 + n, 50)) for n in range(20)]
    rows += [
        (-(2**63), generate_text(400, 20)),
        (2**63 - 2, generate_text(4, 40)),
        (2**63 - 1, generate_text(4, 40)),
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "Two words"),
        (5, "two  WORDS"),
        (6, "a " * 300),
        (7, "b " + "a " * 40),
        (8, "x" * 500),
        (9, "\0" * 70 + "x" * 60),
        (10, "\0" * 55),
        (11, f"{generate_text(5, 20)} {generate_text(5, 20)}"),
        (12, generate_text(6, 30)),
        (12, generate_text(6, 30)),
        (12, generate_text(7, 30)),
        (13, generate_text(7, 30).replace(" ", "\t ")),
        (14, "é" + "0123456789" * 6 + "è"),
        (15, "ĩ" + "0123456789" * 6 + "ê"),
        (None, passage),
        (None, generate_text(401, 50)),
        (None, None),
        (350, long_text),
        (500, long_text[-400:]),
    ]
    random.Random(0).shuffle(rows)
    return rows


def create_documents_df(spark, rows, id_column="doc_id", text_column="text"):
    """Create a three-partition DataFrame of IDs and texts, plus the ``CONFLICTING_COLUMNS``."""
    columns = {
        id_column: pa.array([row[0] for row in rows], pa.int64()),
        text_column: pa.array([row[1] for row in rows], pa.string()),
    }
    extra_columns = {
        name: pa.array([name] * len(rows), pa.string()) for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).repartition(3)


def collect_multiset(df, *columns) -> Counter:
    """Collect rows into a multiset, converting lists to tuples."""
    return Counter(_to_hashable(row) for row in df.select(*columns or "*").collect())


def to_intervals(positions: set[int]) -> tuple[tuple[int, int], ...]:
    """Merge consecutive integers into maximal half-open intervals."""
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    return tuple(
        zip(starts, sorted(pos + 1 for pos in positions if pos + 1 not in positions))
    )


def _to_hashable(value):
    return tuple(map(_to_hashable, value)) if isinstance(value, list | tuple) else value
