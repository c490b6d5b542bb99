"""NumPy helpers shared by the executor-side code of several operators."""

from __future__ import annotations

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer, in which each output bit depends on all input bits."""
    mixed = values.view(np.uint64) + GOLDEN_GAMMA
    mixed ^= mixed >> np.uint64(30)
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> np.uint64(27)
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of concatenated segments, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each position in the concatenated segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return a stable argsort of integers in [0, 2**31), using a much faster packed-key sort."""
    return np.sort(values.astype(np.int64) << 32 | np.arange(len(values))) & (2**32 - 1)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of values that differ from their predecessor. The first is always True."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def run_offsets(is_run_start: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the total length."""
    return np.append(np.flatnonzero(is_run_start), len(is_run_start))


def safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Divide counts element-wise, treating 0 / 0 as 0."""
    return numerator / np.maximum(denominator, 1)


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_run_start = np.ones(len(starts), bool)
    is_run_start[1:] = starts[1:] > ends[:-1]
    return starts[is_run_start], ends[run_offsets(is_run_start)[1:] - 1]
