"""Brute-force reference implementations of the graph metrics, using plain Python sets."""

from __future__ import annotations

import random
from collections import Counter, deque
from itertools import combinations


class ReferenceGraph:
    def __init__(self, edges, declared_vertices=()):
        self.neighbours = {vertex: set() for vertex in declared_vertices}
        for src, dst in drop_null_edges(edges):
            self.neighbours.setdefault(src, set()).add(dst)
            self.neighbours.setdefault(dst, set()).add(src)

    def around(self, vertex):
        return self.neighbours.get(vertex, set())

    def links(self):
        return [
            (a, b)
            for a in sorted(self.neighbours)
            for b in sorted(self.around(a))
            if a < b
        ]

    def candidates(self, vertex_subset=None):
        vertices = sorted(self.neighbours if vertex_subset is None else vertex_subset)
        return [(a, b) for a, b in combinations(vertices, 2) if b not in self.around(a)]

    def common_neighbours(self, a, b):
        return len(self.around(a) & self.around(b))

    def jaccard(self, a, b):
        return self.common_neighbours(a, b) / max(
            len(self.around(a) | self.around(b)), 1
        )

    def preferential_attachment(self, a, b):
        return len(self.around(a)) * len(self.around(b))

    def graph_distance(self, a, b):
        hops = self.hops_from(a).get(b)
        return None if hops is None else -hops

    def hops_from(self, source):
        hops, queue = {source: 0}, deque([source])
        while queue:
            vertex = queue.popleft()
            for neighbour in self.around(vertex):
                if neighbour not in hops:
                    hops[neighbour] = hops[vertex] + 1
                    queue.append(neighbour)
        return hops

    def ranking(self, scorer, vertex_subset=None):
        """Return ``(src, dst, score)`` for candidates scored by the named method, highest first."""
        scored = [
            (a, b, getattr(self, scorer)(a, b))
            for a, b in self.candidates(vertex_subset)
        ]
        return sorted(
            (row for row in scored if row[2] is not None), key=lambda row: -row[2]
        )


def drop_null_edges(edges):
    return [(src, dst) for src, dst in edges if src is not None and dst is not None]


def compute_core_and_ground_truth(
    declared_vertices, old_edges, new_edges, min_old_endpoints=5, min_new_endpoints=4
):
    old_counts, new_counts = (
        Counter(endpoint for edge in drop_null_edges(edges) for endpoint in edge)
        for edges in (old_edges, new_edges)
    )
    core = {
        v
        for v in declared_vertices
        if old_counts[v] >= min_old_endpoints and new_counts[v] >= min_new_endpoints
    }
    return core, {(src, dst) for src, dst in new_edges if src in core and dst in core}


def true_positives(ranking, core, ground_truth):
    core_pairs = [(src, dst) for src, dst, _ in ranking if src in core and dst in core]
    return sum(
        pair in ground_truth or pair[::-1] in ground_truth
        for pair in core_pairs[: len(ground_truth)]
    )


def generate_hub_heavy_edges(seed, size=70):
    """Generate a sparse random graph with three overlapping hubs.

    It includes a dangling path, a disconnected component, self-loops, duplicates and null endpoints.
    """
    rng = random.Random(seed)
    vertices = range(-10, size - 10)
    edges = [tuple(rng.sample(vertices, 2)) for _ in range(size)]
    for hub, edge_probability in ((7, 0.6), (-3, 0.4), (20, 0.2)):
        edges += [
            (hub, vertex) for vertex in vertices if rng.random() < edge_probability
        ]
    edges += [(7, 200 + leaf) for leaf in range(6)] + [(7, 7), (11, 11)]
    edges += [(0, 300), (300, 301), (301, 302), (302, 303), (400, 401), (401, 402)]
    return edges + rng.sample(edges, 20) + [(None, 5), (6, None)]
