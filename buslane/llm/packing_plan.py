"""Bin packing over a length histogram using the configuration linear program (LP).

A *pattern* specifies how many pieces of each length share one sequence. The LP minimizes the
fractional number of sequences whose patterns cover the demand for every length. There are too many
patterns to enumerate, so it is solved with multiplicative weights: each length has a weight, a
knapsack finds the highest-value pattern, a small amount of that pattern is added, and the weights
of its lengths decay according to the fraction of their demand covered. This consumes all lengths
evenly. Lengths that still end up in underfilled sequences are upweighted for the next pass.

The fractional solution is rounded down to whole sequences, and remaining pieces are packed best-fit.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np

# (length, copies) pairs, sorted by descending length.
Pattern = tuple[tuple[int, int], ...]

# Maximum fraction of any length's demand covered in one step.
_STEP = 1 / 2

# Covering all of a length's demand multiplies its weight by exp(-_RATE).
_RATE = 0.05

# Lengths are grouped into this many bands. The knapsack uses the highest-weight length in each.
_BANDS = 64

# Stop after this many passes, or once a plan is within this ratio of the token-count lower bound.
_MAX_PASSES = 6
_CONVERGENCE_RATIO = 1.001


def plan_sequences(demand: np.ndarray) -> Counter[Pattern]:
    """Return sequence counts per pattern that hold exactly ``demand[length]`` pieces per length.

    The sequence capacity is ``len(demand) - 1`` tokens.
    """
    relative_lengths = np.linspace(0, 1, len(demand))
    lower_bound = np.ceil(demand @ relative_lengths - 1e-6)
    weights = (demand > 0) * np.exp(_RATE * relative_lengths)
    plans = []
    for _ in range(_MAX_PASSES):
        solution = cover_demand(demand, weights)
        plans.append(_pack_remaining_best_fit(*_round_solution(solution, demand)))
        if plans[-1].total() <= _CONVERGENCE_RATIO * lower_bound:
            break
        weights *= np.sqrt(_capacity_per_token(solution, demand))
    return min(plans, key=Counter.total)


def cover_demand(demand: np.ndarray, weights: np.ndarray) -> dict[Pattern, float]:
    """Run one pass and return fractional sequence counts per pattern that exactly cover demand."""
    weights = weights.copy()
    uncovered = demand.astype(float)
    solution: dict[Pattern, float] = defaultdict(float)
    while weights.any():
        pattern = find_max_value_pattern(weights, np.ceil(uncovered).astype(np.int64))
        lengths, copies = np.array(pattern).T
        step = max(1.0, _STEP * (demand[lengths] / copies).min())
        amount = min(step, (uncovered[lengths] / copies).min())
        solution[pattern] += amount
        uncovered[lengths] -= amount * copies
        weights[lengths] *= np.exp(-_RATE * amount * copies / demand[lengths])
        weights[lengths[uncovered[lengths] < 1e-3]] = 0
    return solution


def find_max_value_pattern(weights: np.ndarray, max_copies: np.ndarray) -> Pattern:
    """Solve a bounded knapsack by dynamic programming, valuing each piece at length * weight."""
    capacity = len(weights) - 1
    band_width = -(-capacity // _BANDS)
    band_weights = np.append(weights[1:], np.zeros(-capacity % band_width)).reshape(
        -1, band_width
    )
    candidate_lengths = (
        1 + np.arange(0, capacity, band_width) + band_weights.argmax(axis=1)
    )

    best_values = np.zeros(capacity + 1)
    choices = []
    for length in candidate_lengths[weights[candidate_lengths] > 0][::-1].tolist():
        available = min(int(max_copies[length]), capacity // length)
        copies = 1
        while available:
            size = copies * length
            values_if_taken = (
                best_values[: capacity + 1 - size] + size * weights[length]
            )
            choices.append((length, copies, values_if_taken > best_values[size:]))
            np.maximum(best_values[size:], values_if_taken, out=best_values[size:])
            available -= copies
            copies = min(2 * copies, available)

    pattern: Counter[int] = Counter()
    free_space = capacity
    for length, copies, taken in reversed(choices):
        if free_space >= length * copies and taken[free_space - length * copies]:
            pattern[length] += copies
            free_space -= length * copies
    return _make_pattern(pattern)


def _make_pattern(copies: Counter[int]) -> Pattern:
    return tuple(sorted(copies.items(), reverse=True))


def _count_tokens(pattern: Pattern) -> int:
    return sum(length * copies for length, copies in pattern)


def _capacity_per_token(
    solution: dict[Pattern, float], demand: np.ndarray
) -> np.ndarray:
    """Return the average capacity consumed per token for each length, including unused space."""
    consumed = np.zeros(len(demand))
    for pattern, amount in solution.items():
        for length, copies in pattern:
            consumed[length] += (
                amount * copies * (len(demand) - 1) / _count_tokens(pattern)
            )
    return consumed / np.maximum(demand, 1)


def _round_solution(
    solution: dict[Pattern, float], demand: np.ndarray
) -> tuple[Counter, np.ndarray]:
    """Round a fractional solution down and return the integer plan and the remaining demand."""
    plan = Counter(
        {pattern: int(amount + 1e-6) for pattern, amount in solution.items()}
    )
    remaining = demand.copy()
    for pattern, count in plan.items():
        for length, copies in pattern:
            remaining[length] -= count * copies
    return +plan, remaining


def _pack_remaining_best_fit(
    plan: Counter[Pattern], remaining: np.ndarray
) -> Counter[Pattern]:
    """Add the remaining pieces to the plan using best-fit decreasing."""
    capacity = len(remaining) - 1
    bins = sorted((capacity - _count_tokens(pattern), pattern) for pattern in plan)
    for length in np.arange(capacity + 1).repeat(remaining)[::-1].tolist():
        free_space, pattern = capacity, ()
        if (index := bisect_left(bins, (length,))) < len(bins):
            free_space, pattern = bins[index]
            plan[pattern] -= 1
            if not plan[pattern]:
                del plan[pattern], bins[index]
        new_pattern = _make_pattern(Counter(dict(pattern)) + Counter([length]))
        if new_pattern not in plan:
            insort(bins, (free_space - length, new_pattern))
        plan[new_pattern] += 1
    return plan
