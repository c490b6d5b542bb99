"""Executor-side helpers for a string merge sort that tracks longest common prefixes (LCP).

Suffixes are compared on a fixed number of bytes and stored as the rows of a zero-padded byte
matrix. A sorted *run* is front-coded: each suffix is stored as the length of the prefix it shares
with the previous suffix, plus its remaining bytes.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Number of suffixes decoded per batch, sized to fit in the CPU cache.
_ROWS_PER_STEP = 1024


class Run(NamedTuple):
    """Decoded suffixes and the indices that identify them in the merged suffix array."""

    rows: np.ndarray
    numbers: np.ndarray


def argsort_rows(rows: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort the rows of a byte matrix in lexicographic order."""
    strings = np.ascontiguousarray(rows).view(f"S{rows.shape[1]}")
    return np.argsort(strings[:, 0], kind="stable")


def compute_common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    """Return the LCP length in bytes of each row with the previous row, or 0 for the first row."""
    mismatches = np.ones((len(rows), rows.shape[1] + 1), bool)
    np.not_equal(rows[1:], rows[:-1], out=mismatches[1:, :-1])
    return mismatches.argmax(axis=1)


def within(starts: np.ndarray | int, ends: np.ndarray, width: int) -> np.ndarray:
    """Return a boolean mask that selects columns ``[start, end)`` in each row of a matrix."""
    prefix_masks = sliding_window_view(np.arange(2 * width) < width, width)[::-1]
    return prefix_masks[ends] > prefix_masks[starts]


def decode_run(
    lcp: Sequence[int],
    lengths: Sequence[int],
    tails: bytes,
    width: int,
    start_index: int = 0,
) -> Run:
    """Decode a front-coded run and number its suffixes from ``start_index``.

    The first suffix of a run has an LCP of 0, so concatenated runs can be decoded in one call.
    """
    lcp = np.asarray(lcp, np.int16)
    lengths = np.asarray(lengths, np.int16)
    rows = np.zeros((len(lcp), width), np.uint8)
    rows[within(lcp, lengths, width)] = np.frombuffer(tails, np.uint8)

    # Each prefix byte comes from the last suffix that stored that column explicitly. Packing the
    # row index into the high bits of each stored byte lets a running maximum forward-fill it.
    for start in range(0, len(rows), _ROWS_PER_STEP):
        batch = slice(max(start - 1, 0), start + _ROWS_PER_STEP)
        row_indices = np.arange(len(rows[batch]), dtype=np.int32)[:, None]
        packed = (row_indices << 8 | rows[batch]) * within(lcp[batch], width, width)
        packed[0] = rows[batch.start]
        rows[batch] = np.maximum.accumulate(packed, axis=0)
    return Run(rows, np.arange(start_index, start_index + len(rows)))


def merge_runs(runs: Sequence[Run], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge decoded runs into a suffix array and its LCP array.

    NumPy's stable string sort is a merge sort that detects and merges presorted runs, so no Python
    loop over runs or suffixes is needed.
    """
    empty_run = Run(np.empty((0, width), np.uint8), np.empty(0, np.int64))
    rows, suffix_ids = map(np.concatenate, zip(empty_run, *runs))
    order = argsort_rows(rows)
    return suffix_ids[order], compute_common_prefix_lengths(
        rows.take(order, axis=0)
    ).astype(np.int16)
