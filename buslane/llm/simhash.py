"""SimHash fingerprints of sliding windows, and multi-index hashing for Hamming radius search."""

from __future__ import annotations

import numpy as np

from buslane.llm.arrays import lengths_to_offsets

FINGERPRINT_BITS = 64
_NUM_BLOCKS = 4
_BLOCK_VALUES = 1 << (FINGERPRINT_BITS // _NUM_BLOCKS)


class WindowFingerprints:
    """SimHash fingerprints for sliding windows of up to ``max_window_size`` feature hashes.

    Each bit is set by majority vote of the window's features. Votes are stored as prefix sums with
    several counters packed per machine word, so a window of any size costs one subtraction.
    Overflow into adjacent counters cancels between the two sums, so the difference is exact.
    """

    def __init__(self, features: np.ndarray, max_window_size: int) -> None:
        self._counter = np.min_scalar_type(max_window_size)
        votes = np.unpackbits(features.view(np.uint8)).reshape(-1, FINGERPRINT_BITS)
        packed = votes.astype(self._counter, copy=False).view(np.uint64)
        self._sums = np.zeros((len(features) + 1, packed.shape[1]), np.uint64)
        np.cumsum(packed, axis=0, out=self._sums[1:])

    def of_size(self, size: int) -> np.ndarray:
        """Return the fingerprint of every full window of ``size`` consecutive features."""
        votes = (self._sums[size:] - self._sums[:-size]).view(self._counter)
        return np.packbits(votes > size // 2).view(np.uint64)


class HammingIndex:
    """Index for finding all stored fingerprints within Hamming distance ``radius`` of a query.

    The bits are split into four blocks whose radii, each plus one, sum to ``radius + 1``. By the
    pigeonhole principle, a match must be within the block radius in at least one block. Each
    fingerprint is indexed under every block value within that block's radius, so a query needs
    only four exact lookups.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._prints, self._radius = fingerprints, radius
        flip_masks = np.arange(_BLOCK_VALUES, dtype=np.int32)
        slots = _compute_block_indices(fingerprints)
        expanded_slots = np.hstack(
            [
                slots[:, [block]]
                ^ flip_masks[
                    np.bitwise_count(flip_masks) <= (radius - block) // _NUM_BLOCKS
                ]
                for block in range(min(_NUM_BLOCKS, radius + 1))
            ]
        )
        self._entries = (
            np.argsort(expanded_slots, axis=None) // expanded_slots.shape[1]
        ).astype(np.int32)
        slot_counts = np.bincount(
            expanded_slots.ravel(), minlength=_NUM_BLOCKS * _BLOCK_VALUES
        )
        self._occupied = slot_counts > 0
        self._bounds = lengths_to_offsets(slot_counts).astype(np.int32)

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query indices and stored fingerprint indices of all pairs within the radius."""
        slots = _compute_block_indices(queries).ravel()
        hits = np.flatnonzero(self._occupied.take(slots))
        slots = slots.take(hits)
        query_idx = hits // _NUM_BLOCKS
        cursor = self._bounds.take(slots)
        end = self._bounds.take(slots + 1)
        pairs = [np.empty(0, np.int64)]
        while len(query_idx):
            candidate_idx = self._entries.take(cursor)
            distances = np.bitwise_count(
                queries.take(query_idx) ^ self._prints.take(candidate_idx)
            )
            matches = np.flatnonzero(distances <= self._radius)
            pairs.append(
                query_idx[matches] * len(self._prints) + candidate_idx[matches]
            )
            cursor += 1
            active = np.flatnonzero(cursor < end)
            query_idx = query_idx.take(active)
            cursor = cursor.take(active)
            end = end.take(active)
        return np.divmod(np.unique(np.concatenate(pairs)), max(len(self._prints), 1))


def _compute_block_indices(fingerprints: np.ndarray) -> np.ndarray:
    """Map each fingerprint's block values to indices in one table shared by all four blocks."""
    blocks = fingerprints.view(np.uint16).reshape(-1, _NUM_BLOCKS)
    return blocks + np.arange(_NUM_BLOCKS, dtype=np.int32) * _BLOCK_VALUES
