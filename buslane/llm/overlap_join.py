"""Size-aware overlap join within one tile of sets, and selection of its size boundary.

Two sets can only be similar if their prefixes share at least ``MIN_OVERLAP`` elements. A *light*
set has a short prefix, so it enumerates all subsets of that size and is matched with light sets
that share one. A *heavy* set would have too many subsets. It instead scans the inverted lists of
its elements and counts its co-occurrences with every other set, light or heavy.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa

from buslane.llm.arrays import lengths_to_segment_ids
from buslane.llm.tasks import flatten_column

MIN_OVERLAP = 2

# The cost model is measured in steps. Each subset is a row that is shuffled twice, costing several
# steps, whereas inverted lists are scanned in bulk at many entries per step.
_SUBSET_COST = 8
ENTRIES_PER_STEP = 125

# An inverted list is long if it contains more than 1 / _LONG_LIST_SHARE of the tile's sets.
_LONG_LIST_SHARE = 24
_LISTS_PER_PRODUCT = 2048


def choose_size_boundary(
    sizes: np.ndarray, set_counts: np.ndarray, scan_costs: np.ndarray
) -> int:
    """Return the maximum prefix size at which sets should be treated as light.

    For each prefix size in ascending order, ``set_counts`` is the number of sets with that size and
    ``scan_costs`` is the number of steps needed to scan their inverted lists if they were heavy.
    """
    n_subsets = set_counts * sizes.astype(float) * (sizes - 1) / 2
    extra_cost = np.cumsum(_SUBSET_COST * n_subsets - scan_costs)
    return int(np.append(0, sizes)[np.append(0, extra_cost).argmin()])


def link_tile(threshold: Fraction, tile: pa.Table) -> pa.Table:
    """Return each linked ``set_id`` in a tile, its ``links`` count and its component's minimum id.

    Links are counted in documents, with each set representing ``weight`` documents. Pairs are
    never returned, so the result has at most as many rows as the tile.
    """
    set_ids, sizes, weights = (
        tile[name].to_numpy() for name in ("set_id", "size", "weight")
    )
    adjacency = _candidates(tile)
    if adjacency.any():
        intersection = _count_cooccurrences(tile, "elements").astype(np.int64)
        union = sizes[:, None] + sizes - intersection
        adjacency &= intersection * threshold.denominator >= union * threshold.numerator
        adjacency |= adjacency.T
    roots = _min_component_ids(adjacency, set_ids)
    links = adjacency @ weights
    has_links = links > 0
    return pa.table(
        {
            "set_id": set_ids[has_links],
            "root": roots[has_links],
            "links": links[has_links],
        }
    )


def _candidates(tile: pa.Table) -> np.ndarray:
    """Return an upper-triangular mask of pairs that pass the prefix filter and belong to this tile.

    A tile with two blocks verifies only cross-block pairs. A pair that also shares an ``earlier``
    leader is verified under that leader instead.
    """
    eligible = np.triu(_count_cooccurrences(tile, "earlier") == 0, 1)
    if tile["low_block"][0] != tile["high_block"][0]:
        blocks = tile["block"].to_numpy()
        eligible &= blocks[:, None] != blocks
    is_light = tile["light"].to_numpy()
    light_pairs = eligible & is_light[:, None] & is_light
    heavy_pairs = eligible & ~light_pairs
    if light_pairs.any():
        light_pairs &= _count_cooccurrences(tile, "subsets") > 0
    if heavy_pairs.any():
        heavy_pairs &= _count_cooccurrences(tile, "prefix") >= MIN_OVERLAP
    return light_pairs | heavy_pairs


def _count_cooccurrences(tile: pa.Table, column: str) -> np.ndarray:
    """Count the array values shared by each pair of rows. Only the strict upper triangle is valid.

    Short inverted lists are scanned entry by entry. Near duplicates all appear in the same long
    lists, where scanning would cost one step per pair per list, so those use matrix multiplication.
    """
    counts = np.zeros((len(tile), len(tile)), np.int32)
    row_ids = lengths_to_segment_ids(
        tile[column].combine_chunks().value_lengths().to_numpy()
    )
    if not len(row_ids):
        return counts
    codes, _ = pd.factorize(flatten_column(tile, column))
    list_lengths = np.bincount(codes)
    is_long = list_lengths > max(1, len(tile) // _LONG_LIST_SHARE)

    in_long = is_long[codes]
    incidence = np.zeros((len(tile), is_long.sum()), bool)
    incidence[row_ids[in_long], np.cumsum(is_long)[codes[in_long]] - 1] = True
    for start in range(0, incidence.shape[1], _LISTS_PER_PRODUCT):
        chunk = incidence[:, start : start + _LISTS_PER_PRODUCT].astype(np.float32)
        counts += (chunk @ chunk.T).astype(np.int32)

    in_short = (~is_long & (list_lengths > 1))[codes]
    entries = np.sort(codes[in_short] * len(tile) + row_ids[in_short])
    codes, row_ids = np.divmod(np.append(entries, -1), len(tile))
    active, offset = np.arange(len(entries)), 1
    while len(active := active[codes[active] == codes[active + offset]]):
        pairs = row_ids[active] * len(tile) + row_ids[active + offset]
        np.add.at(counts.reshape(-1), pairs, np.int32(1))
        offset += 1
    return counts


def _min_component_ids(adjacency: np.ndarray, set_ids: np.ndarray) -> np.ndarray:
    """Return the minimum id in each set's connected component, given an adjacency matrix."""
    roots = set_ids.copy()
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        min_id = set_ids[unvisited].min()
        frontier = set_ids == min_id
        while frontier.any():
            roots[frontier], unvisited[frontier] = min_id, False
            frontier = adjacency[frontier].any(axis=0) & unvisited
    return roots
