"""Build a packing plan from a length histogram using non-negative least squares.

A pattern is a combination of lengths that fills a sequence exactly. Pattern repeat counts are
fitted to reproduce the histogram (Krell et al., "Efficient Sequence Packing without
Cross-contamination", 2021). The counts are rounded, and the remaining pieces are packed with
best-fit decreasing. Runtime and plan size depend on the capacity, not on the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

Pattern = tuple[int, ...]

_STEPS_PER_PASS = 300
_MIN_GAIN_PER_PASS = 0.02


def plan_sequences(histogram: np.ndarray, depth: int = 3) -> list[tuple[Pattern, int]]:
    """Return patterns and repeat counts that together use every piece exactly once.

    ``histogram[n]`` counts the pieces of length ``n``, and its last index is the capacity. Fitted
    patterns have at most ``depth`` pieces; patterns for the remaining pieces have no such limit.
    """
    remaining = histogram.tolist()
    plan = []
    patterns, repeats = fit_patterns(histogram, depth)
    for index in np.argsort(-repeats, kind="stable"):
        plan += _allocate_pattern(
            tuple(n for n in patterns[index].tolist() if n),
            round(repeats[index]),
            remaining,
        )
    return plan + _pack_best_fit_decreasing(remaining)


def fit_patterns(histogram: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return zero-padded patterns and the fractional repeat counts that best fit the histogram.

    There are too many patterns to hold in memory, so they are generated in passes. Each pass adds
    the patterns that reduce the error fastest, refits and drops unused ones. Errors are weighted by
    length, since a missing short piece only adds a little padding.
    """
    weights = np.arange(len(histogram)) / (len(histogram) - 1)
    patterns = np.zeros((0, depth), int)
    repeats = np.zeros(0)
    residual = histogram.astype(float)
    while True:
        error = weights @ residual**2
        candidates = _find_max_gain_patterns(weights * residual, depth)
        patterns, inverse = np.unique(
            np.vstack([patterns, candidates]), axis=0, return_inverse=True
        )
        initial_repeats = np.bincount(inverse[: len(repeats)], repeats, len(patterns))
        repeats = _solve_nonnegative_least_squares(
            patterns, initial_repeats, histogram, weights
        )
        patterns = patterns[repeats > 0]
        repeats = repeats[repeats > 0]
        residual = histogram - _count_pieces_by_length(
            patterns, repeats, len(histogram)
        )
        if error - weights @ residual**2 <= _MIN_GAIN_PER_PASS * error + 1:
            return patterns, repeats


def _count_pieces_by_length(
    patterns: np.ndarray, repeats: np.ndarray, num_bins: int
) -> np.ndarray:
    return np.bincount(
        patterns.ravel(), np.repeat(repeats, patterns.shape[1]), num_bins
    )


def _find_max_gain_patterns(gains: np.ndarray, depth: int) -> np.ndarray:
    """For each length, find the pattern containing it with the highest total gain, if positive."""
    capacity = len(gains) - 1
    best_gains, backpointers = gains, []
    for _ in range(depth - 2):
        # Entry (r, n) is the best gain from filling r tokens when one piece has length n.
        remainder_gains = sliding_window_view(
            np.append(best_gains[::-1], np.full(capacity, -np.inf)), len(gains)
        )
        total_gains = remainder_gains[::-1] + gains
        backpointers.append(total_gains.argmax(axis=1))
        best_gains = total_gains.max(axis=1)
    columns = [np.flatnonzero((gains + best_gains[::-1] > 0) & (gains > 0))]
    for best_lengths in reversed(backpointers):
        columns.append(best_lengths[capacity - sum(columns)])
    return -np.sort(-np.column_stack([*columns, capacity - sum(columns)]), axis=1)


def _solve_nonnegative_least_squares(
    patterns: np.ndarray,
    repeats: np.ndarray,
    histogram: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Refine the non-negative repeat counts with accelerated projected gradient descent."""
    num_bins = len(histogram)
    curvatures = (
        weights * _count_pieces_by_length(patterns, np.ones(len(patterns)), num_bins)
    )[patterns].sum(axis=1)
    lookahead = repeats
    for step in range(_STEPS_PER_PASS):
        neg_gradient = (
            weights
            * (histogram - _count_pieces_by_length(patterns, lookahead, num_bins))
        )[patterns.T].sum(axis=0)
        updated = np.maximum(lookahead + neg_gradient / curvatures, 0)
        lookahead = updated + step / (step + 3) * (updated - repeats)
        repeats = updated
    return repeats


def _allocate_pattern(
    pattern: Pattern, repeats: int, remaining: list[int]
) -> list[tuple[Pattern, int]]:
    """Allocate up to ``repeats`` copies of a pattern from ``remaining``, updating it in place."""
    length_counts = Counter(pattern)
    repeats = min(
        repeats,
        *(remaining[length] // count for length, count in length_counts.items()),
    )
    for length, count in length_counts.items():
        remaining[length] -= count * repeats
    return [(pattern, repeats)] if repeats else []


def _pack_best_fit_decreasing(histogram: list[int]) -> list[tuple[Pattern, int]]:
    """Pack pieces longest first, placing each in the fullest sequence that can fit it."""
    capacity = len(histogram) - 1
    by_free_space: dict[int, list[tuple[Pattern, int]]] = defaultdict(list)
    free_spaces: list[int] = []

    def add_pattern(pattern: Pattern, repeats: int) -> None:
        if pattern and repeats:
            by_free_space[capacity - sum(pattern)].append((pattern, repeats))
            insort(free_spaces, capacity - sum(pattern))

    for length in range(capacity, 0, -1):
        remaining = histogram[length]
        while remaining:
            pattern, repeats = (), remaining
            if (index := bisect_left(free_spaces, length)) < len(free_spaces):
                pattern, repeats = by_free_space[free_spaces.pop(index)].pop()
            per_sequence = min((capacity - sum(pattern)) // length, remaining)
            num_sequences = min(repeats, remaining // per_sequence)
            add_pattern(pattern, repeats - num_sequences)
            add_pattern(pattern + (length,) * per_sequence, num_sequences)
            remaining -= per_sequence * num_sequences
    return [entry for entries in by_free_space.values() for entry in entries]
