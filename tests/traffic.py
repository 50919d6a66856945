"""Helpers for generating realistic synthetic graphs and measuring shuffle file sizes."""

from __future__ import annotations

import os
import random
from contextlib import suppress
from itertools import combinations


def generate_team_edges(num_teams, team_size=12):
    """Generate dense co-author teams with each edge listed twice, plus a few random edges."""
    rng = random.Random(num_teams)
    vertex_ids = rng.sample(range(10**9), num_teams * team_size)
    teams = [
        vertex_ids[start : start + team_size]
        for start in range(0, len(vertex_ids), team_size)
    ]
    team_edges = [
        pair for team in teams for pair in combinations(team, 2) if rng.random() < 0.7
    ]
    return 2 * team_edges + [
        tuple(rng.sample(vertex_ids, 2)) for _ in range(3 * num_teams)
    ]


def generate_random_edges(num_vertices, num_edges):
    """Generate edges between randomly sampled pairs of vertices."""
    rng = random.Random(num_edges)
    vertex_ids = rng.sample(range(10**9), num_vertices)
    return [tuple(rng.sample(vertex_ids, 2)) for _ in range(num_edges)]


def measure_shuffle_bytes(spark, action):
    """Run ``action`` and return its result and the total bytes of new shuffle files on disk."""
    existing_files = _get_shuffle_file_sizes(spark)
    result = action()
    return result, sum(
        size
        for name, size in _get_shuffle_file_sizes(spark).items()
        if name not in existing_files
    )


def _get_shuffle_file_sizes(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    )
    sizes = {}
    for local_dir in local_dirs:
        for dirpath, _, filenames in os.walk(local_dir.getPath()):
            for filename in filenames:
                if filename.startswith("shuffle") and filename.endswith(".data"):
                    with suppress(FileNotFoundError):
                        sizes[filename] = os.path.getsize(
                            os.path.join(dirpath, filename)
                        )
    return sizes
