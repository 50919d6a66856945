"""Solve the cutting-stock problem on a histogram of lengths (Gilmore and Gomory, 1961).

A *pattern* specifies how many pieces of each length are packed into one sequence. The linear
program (LP) chooses how often to use each pattern to pack all pieces into the fewest sequences. Its
size depends only on the sequence length, not on the number of documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# The LP has one row per length and a dense basis inverse. Rarer lengths are packed greedily.
MAX_ROWS = 2048
COLUMNS_PER_PRICING = 48
EPSILON = 1e-7


class Pattern(NamedTuple):
    """A packing pattern used ``repeats`` times, with ``pieces[length]`` pieces of each length."""

    pieces: Mapping[int, int]
    repeats: float

    @property
    def tokens(self) -> int:
        """Number of tokens in one sequence packed with this pattern."""
        return sum(length * count for length, count in self.pieces.items())


def plan_patterns(demand: np.ndarray) -> list[Pattern]:
    """Return patterns with integer repeats that use exactly ``demand[length]`` pieces per length.

    The sequence capacity is ``len(demand) - 1``. The LP solution is rounded down, and the few
    remaining pieces are packed with first-fit decreasing.
    """
    remaining, patterns = demand.copy(), []
    lp_demand = demand.copy()
    lp_demand[np.argsort(demand)[:-MAX_ROWS]] = 0
    for pieces, lp_repeats in solve_relaxation(lp_demand):
        repeats = min(
            int(lp_repeats),
            *(int(remaining[length]) // n for length, n in pieces.items()),
        )
        if repeats > 0:
            patterns.append(Pattern(pieces, repeats))
            remaining[list(pieces)] -= repeats * np.array(list(pieces.values()))
    return patterns + list(first_fit_decreasing(remaining))


def solve_relaxation(
    demand: np.ndarray, gap: float = 1e-4, max_rounds: int = 200
) -> list[Pattern]:
    """Solve the LP relaxation by column generation and revised simplex, from a greedy basis.

    Stops when no pattern improves the objective, when the result is provably within the relative
    ``gap`` (or half a sequence) of the optimum, or after ``max_rounds`` pricing rounds. Every
    intermediate solution is feasible.
    """
    lengths = np.flatnonzero(demand)
    capacity = len(demand) - 1
    if not len(lengths):
        return []
    length_to_row = np.cumsum(demand > 0) - 1
    # Perturb the demands to avoid degeneracy, so the simplex method cannot cycle.
    demand = demand + (demand > 0) * np.random.default_rng(0).uniform(
        1e-4, 2e-4, len(demand)
    )
    initial = list(first_fit_decreasing(demand))
    basis = [pattern.pieces for pattern in initial]
    usage = np.array([p.repeats for p in initial])
    matrix = np.zeros((len(lengths), len(lengths)))
    for column, pieces in enumerate(basis):
        matrix[length_to_row[list(pieces)], column] = list(pieces.values())
    inverse = _invert_triangular(matrix)
    duals = inverse.sum(axis=0)
    lower_bound = lengths @ demand[lengths] / capacity

    for _ in range(max_rounds):
        best_value, columns = _solve_pricing_problem(lengths, duals, capacity)
        lower_bound = max(lower_bound, usage.sum() / best_value)
        if usage.sum() - lower_bound <= max(gap * lower_bound, 0.5):
            break
        for pieces in columns:
            rows = length_to_row[list(pieces)]
            counts = np.array(list(pieces.values()))
            gain = duals[rows] @ counts - 1
            if gain > EPSILON:
                pivot_idx = _pivot(inverse, usage, inverse[:, rows] @ counts)
                basis[pivot_idx] = pieces
                duals -= gain * inverse[pivot_idx]
    return [Pattern(pieces, repeats) for pieces, repeats in zip(basis, usage)]


def first_fit_decreasing(demand: np.ndarray) -> Iterator[Pattern]:
    """Yield patterns of the longest pieces that fit, repeating each until a length is exhausted.

    Integer demands give integer repeats. Floating-point demands give one pattern per length,
    forming a triangular basis.
    """
    remaining = demand.copy()
    is_integer = np.issubdtype(demand.dtype, np.integer)
    while len(available := np.flatnonzero(remaining)):
        pieces = {}
        free_space = len(demand) - 1
        end = len(available)
        while end := int(np.searchsorted(available[:end], free_space, "right")):
            end -= 1
            length = int(available[end])
            pieces[length] = (
                min(free_space // length, int(remaining[length]))
                if is_integer
                else free_space // length
            )
            free_space -= length * pieces[length]
        lengths = np.array(list(pieces))
        counts = np.array(list(pieces.values()))
        if is_integer:
            repeats = int((remaining[lengths] // counts).min())
            remaining[lengths] -= repeats * counts
        else:
            repeats, exhausted_length = min(zip(remaining[lengths] / counts, lengths))
            remaining[lengths] = np.maximum(
                remaining[lengths] - repeats * counts, EPSILON
            )
            remaining[exhausted_length] = 0
        yield Pattern(pieces, repeats)


def _invert_triangular(matrix: np.ndarray) -> np.ndarray:
    """Invert a row-permuted lower triangular matrix by forward substitution.

    NumPy's general routine can hang on a large matrix in a process that has started Spark.
    """
    inverse = np.zeros_like(matrix)
    nonzero_cols = [np.flatnonzero(row) for row in matrix]
    for row in np.argsort([columns[-1] for columns in nonzero_cols]):
        solved_cols = nonzero_cols[row][:-1]
        pivot_col = nonzero_cols[row][-1]
        residual = -(matrix[row, solved_cols, None] * inverse[solved_cols]).sum(axis=0)
        residual[row] += 1
        inverse[pivot_col] = residual / matrix[row, pivot_col]
    return inverse


def _solve_pricing_problem(
    lengths: np.ndarray, duals: np.ndarray, capacity: int
) -> tuple[float, list[Counter]]:
    """Solve the unbounded knapsack problem and return the optimal value and the top patterns."""
    best_values = np.zeros(capacity + 1)
    last_piece = [0] * (capacity + 1)
    num_feasible = np.searchsorted(lengths, np.arange(capacity + 1), "right")
    for size in range(lengths[0], capacity + 1):
        candidates = (
            best_values[size - lengths[: num_feasible[size]]]
            + duals[: num_feasible[size]]
        )
        best_idx = candidates.argmax()
        if candidates[best_idx] > 0:
            best_values[size], last_piece[size] = candidates[best_idx], int(
                lengths[best_idx]
            )

    def reconstruct_pattern(length: int) -> Counter:
        pieces = Counter([length])
        free_space = capacity - length
        while last_piece[free_space]:
            pieces[last_piece[free_space]] += 1
            free_space -= last_piece[free_space]
        return pieces

    top_idx = np.argsort(-(duals + best_values[capacity - lengths]))[
        :COLUMNS_PER_PRICING
    ]
    return best_values[capacity], [
        reconstruct_pattern(length) for length in lengths[top_idx].tolist()
    ]


def _pivot(inverse: np.ndarray, usage: np.ndarray, direction: np.ndarray) -> int:
    """Pivot a column into the basis in place and return the index of the leaving variable."""
    candidates = np.flatnonzero(direction > EPSILON)
    pivot_idx = candidates[(usage[candidates] / direction[candidates]).argmin()]
    step = usage[pivot_idx] / direction[pivot_idx]
    pivot_row = inverse[pivot_idx] / direction[pivot_idx]
    rows = np.flatnonzero(np.abs(direction) > 1e-12)
    columns = np.flatnonzero(np.abs(pivot_row) > 1e-12)
    inverse[np.ix_(rows, columns)] -= np.outer(direction[rows], pivot_row[columns])
    np.maximum(usage - step * direction, 0, out=usage)
    usage[pivot_idx], inverse[pivot_idx] = step, pivot_row
    return pivot_idx
