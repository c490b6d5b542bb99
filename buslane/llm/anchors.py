"""Anchors: a sparse, content-defined sample of suffixes, selected with minimizers.

Each window of ``length`` bytes is anchored at its minimizer: the seed (a substring of about half
the window length) with the smallest hash. The choice depends only on the window's bytes, so
identical windows have their anchor at the same offset. Adjacent windows usually share an anchor:
with 50-byte windows, about one suffix in 14 is an anchor.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from buslane.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)
from buslane.llm.words import sliding_uint64_view

_POSITION_BITS = np.uint64(32)
_POSITION_MASK = np.uint64(2**32 - 1)


def seed_length(window_length: int) -> int:
    return max(1, (window_length - 1) // 2)


class Anchors(NamedTuple):
    """Parallel arrays of each anchor's text index, position, seed hash and covered windows.

    Window starts range from ``first`` to ``last``, inclusive. All positions are offsets into the
    concatenated texts.
    """

    text: np.ndarray
    place: np.ndarray
    key: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def where(self, mask: np.ndarray) -> Anchors:
        return Anchors(*(column[mask] for column in self))

    def one_per_window(self) -> Anchors:
        """Expand to one anchor per window, positioned at the window's start."""
        window_counts = self.last - self.first + 1
        starts = concat_ranges(self.first, window_counts)
        return Anchors(
            self.text.repeat(window_counts),
            starts,
            self.key.repeat(window_counts),
            starts,
            starts,
        )


def find_anchors(texts: Sequence[bytes], length: int) -> Anchors:
    """Return the anchors of all windows that lie within a single text, in window order."""
    seed_size = seed_length(length)
    offsets = lengths_to_offsets(np.fromiter(map(len, texts), np.int64, len(texts)))
    hashes = _seed_hashes(b"".join([*texts, bytes(length + 8)]), seed_size)

    # Pack hash and position into one integer so the minimum is the leftmost smallest-hash seed.
    minimizers = hashes & ~_POSITION_MASK
    minimizers |= np.arange(len(minimizers), dtype=np.uint64)
    seeds_covered = 1
    seeds_per_window = length - seed_size + 1
    while seeds_covered < seeds_per_window:
        step = min(seeds_covered, seeds_per_window - seeds_covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        seeds_covered += step

    start_limits = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    is_run_start = run_start_mask(minimizers[: offsets[-1] + 1])
    is_run_start[offsets], is_run_start[start_limits] = True, True
    run_bounds = np.flatnonzero(is_run_start)
    text_indices = np.searchsorted(offsets, run_bounds[:-1], "right") - 1
    is_valid = run_bounds[:-1] < start_limits[text_indices]
    first = run_bounds[:-1][is_valid]
    last = run_bounds[1:][is_valid] - 1
    positions = (minimizers[first] & _POSITION_MASK).view(np.int64)
    return Anchors(
        text_indices[is_valid], positions, hashes[positions].view(np.int64), first, last
    )


def _seed_hashes(data: bytes, seed_size: int) -> np.ndarray:
    blocks = sliding_uint64_view(data).copy()
    if seed_size < 8:
        blocks &= np.uint64((1 << 8 * seed_size) - 1)
    last_block_offset = max(seed_size - 8, 0)
    num_seeds = len(blocks) - last_block_offset
    hashes = blocks[last_block_offset:] * GOLDEN_GAMMA
    for offset in range(0, last_block_offset, 8):
        hashes ^= hashes >> _POSITION_BITS
        hashes += blocks[offset : offset + num_seeds]
        hashes *= GOLDEN_GAMMA
    return hashes
