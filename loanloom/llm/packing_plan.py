"""Build a sequence packing plan from a histogram of lengths.

Follows Krell et al., "Efficient Sequence Packing without Cross-contamination": enumerate the patterns of up to
three lengths that fill a sequence exactly, fit their repeat counts by non-negative least squares, round the
counts, and pack the remainder by best fit. The cost depends on the capacity, not on the size of the corpus.
"""

import math
from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np

# Enough to cover every three-piece pattern for capacities up to about 2,450.
MAX_PATTERNS = 500_000

# Each round refits the patterns to the residual left by rounding.
FIT_ROUNDS = 3
FIT_STEPS = 150

# Maps each pattern (a tuple of lengths) to its repeat count.
PackingPlan = Counter[tuple[int, ...]]


def plan_sequences(
    histogram: np.ndarray, max_patterns: float = MAX_PATTERNS
) -> PackingPlan:
    """Return a plan that uses exactly ``histogram[n]`` pieces of each length n. The capacity is the last index.

    If there are more than ``max_patterns`` patterns, an evenly spaced subset is fitted; ``math.inf`` fits them all.
    Every piece is packed either way.
    """
    capacity = len(histogram) - 1
    remaining = histogram.astype(np.int64)
    plan = PackingPlan()
    for _ in range(FIT_ROUNDS):
        patterns = enumerate_full_patterns(
            np.flatnonzero(remaining), capacity, max_patterns
        )
        plan += _allocate_rounded_repeats(
            patterns, fit_repeats(patterns, remaining), remaining
        )
    return plan + best_fit_decreasing(remaining)


def enumerate_full_patterns(
    lengths: np.ndarray, capacity: int, max_patterns: float = MAX_PATTERNS
) -> np.ndarray:
    """Return the non-increasing triples of ``lengths`` that sum to ``capacity``, with 0 marking an unused slot."""
    is_present = np.zeros(capacity + 1, dtype=bool)
    is_present[lengths] = is_present[0] = True
    candidates = np.flatnonzero(is_present)
    stride = max(1, math.ceil(len(candidates) ** 3 / (12 * capacity * max_patterns)))
    rows = []
    for shortest in candidates[3 * candidates <= capacity][::stride]:
        middle = candidates[
            (candidates >= shortest) & (2 * candidates <= capacity - shortest)
        ]
        middle = middle[is_present[capacity - shortest - middle]]
        rows.append(
            np.column_stack(
                [capacity - shortest - middle, middle, np.full_like(middle, shortest)]
            )
        )
    return np.concatenate(rows)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit pattern repeat counts to ``histogram`` by non-negative least squares.

    Uses the multiplicative updates of Daube-Witherspoon and Muehllehner, which avoid building a dense matrix.
    """
    columns = np.ascontiguousarray(patterns.T)

    def predict_histogram(repeats: np.ndarray) -> np.ndarray:
        return sum(np.bincount(column, repeats, len(histogram)) for column in columns)

    def sum_by_pattern(length_counts: np.ndarray) -> np.ndarray:
        # Weight errors by token count, since long leftover pieces are the hardest to pack.
        weighted = length_counts * np.arange(len(histogram))
        return sum(weighted[column] for column in columns)

    proportions = histogram / max(histogram.sum(), 1)
    proportions[0] = 1
    repeats, target = proportions[columns].prod(axis=0), sum_by_pattern(histogram)
    for _ in range(FIT_STEPS):
        repeats *= target / np.maximum(
            sum_by_pattern(predict_histogram(repeats)), np.finfo(float).tiny
        )
    return repeats


def best_fit_decreasing(histogram: np.ndarray) -> PackingPlan:
    """Apply best-fit decreasing bin packing to runs of identical sequences instead of one piece at a time."""
    capacity = len(histogram) - 1
    runs_by_space, free_spaces = defaultdict(list), []

    def add_run(pattern: tuple[int, ...], repeats: int) -> None:
        free_space = capacity - sum(pattern)
        if repeats:
            if not runs_by_space[free_space]:
                insort(free_spaces, free_space)
            runs_by_space[free_space].append((pattern, repeats))

    for length in np.flatnonzero(histogram)[::-1].tolist():
        n_remaining = int(histogram[length])
        while n_remaining:
            index = bisect_left(free_spaces, length)
            free_space = free_spaces[index] if index < len(free_spaces) else capacity
            pattern, repeats = (
                runs_by_space[free_space].pop()
                if free_space < capacity
                else ((), n_remaining)
            )
            if pattern and not runs_by_space[free_space]:
                del free_spaces[index]
            n_per_sequence = min(free_space // length, n_remaining)
            n_filled = min(repeats, n_remaining // n_per_sequence)
            add_run(pattern + (length,) * n_per_sequence, n_filled)
            add_run(pattern, repeats - n_filled if pattern else 0)
            n_remaining -= n_per_sequence * n_filled

    plan = PackingPlan()
    for pattern, repeats in (run for runs in runs_by_space.values() for run in runs):
        plan[pattern] += repeats
    return plan


def _allocate_rounded_repeats(
    patterns: np.ndarray, repeats: np.ndarray, remaining: np.ndarray
) -> PackingPlan:
    """Round ``repeats``, cap them by the available pieces, and subtract those pieces from ``remaining`` in place.

    Rounding is applied to the cumulative sum, longest pieces first, so that small fractions are not lost.
    """
    order = np.lexsort((patterns[:, 2], -patterns[:, 0]))
    rounded = np.diff(np.round(np.cumsum(repeats[order])), prepend=0).astype(np.int64)
    plan = PackingPlan()
    for row, target in zip(
        patterns[order][rounded > 0].tolist(), rounded[rounded > 0].tolist()
    ):
        pattern = tuple(filter(None, row))
        plan[pattern] = min(
            target,
            *(int(remaining[length]) // pattern.count(length) for length in pattern),
        )
        for length in pattern:
            remaining[length] -= plan[pattern]
    return +plan
