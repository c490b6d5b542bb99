"""Join-based graph algorithms that materialize each iteration and run until convergence."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buslane.operators.joins import repartition_for_fanout
from buslane.operators.keyed import keep_min_by_key
from buslane.runtime import materialize

# Large groups are split into blocks of about this many members for pair generation.
MEMBERS_PER_BLOCK = 256

_SPARSE_PAIRS_PER_MEMBERSHIP = 2


def _union(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def find_roots(edges: DataFrame, scope_keys: Sequence[str] = ()) -> DataFrame:
    """Return the ``root`` and ``depth`` of each ``node`` that has a ``parent``.

    A root is a parent with no row of its own. Nodes that lead into a cycle get nulls. Pointer
    jumping resolves a chain of n edges in about log2(n) iterations. If an iteration resolves no
    nodes, all remaining nodes lead into cycles.
    """
    unresolved = edges.selectExpr(
        *scope_keys, "node", "parent AS root", "1L AS depth", "false AS settled"
    )
    resolved: list[DataFrame] = []
    while True:
        pointers = _union([unresolved, *resolved]).selectExpr(
            *scope_keys, "node AS root", "struct(root, depth, settled) AS onward"
        )
        # Force a sort-merge join: edges compress so well that Spark would broadcast far too many.
        updated = materialize(
            unresolved.join(
                pointers.hint("merge"), [*scope_keys, "root"], "left"
            ).selectExpr(
                *scope_keys,
                "node",
                "coalesce(onward.root, root) AS root",
                "depth + coalesce(onward.depth, 0) AS depth",
                "coalesce(onward.settled, true) AS settled",
            )
        )
        resolved.append(updated.where("settled"))
        unresolved = updated.where("NOT settled")
        if not updated.agg(
            F.expr("bool_or(settled) AND NOT bool_and(settled)")
        ).first()[0]:
            rootless_nodes = unresolved.select(*scope_keys, "node")
            return (
                _union(resolved)
                .drop("settled")
                .unionByName(rootless_nodes, allowMissingColumns=True)
            )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node connected via edges (a, b).

    Each iteration links every node to its smallest neighbour and contracts the resulting trees.
    The number of nodes that still have edges at least halves every two iterations.
    """
    labelled = nodes.withColumn("component", F.col("node"))
    while True:
        edges = materialize(
            edges.where("a <> b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        if edges.isEmpty():
            return labelled
        parents = edges.groupBy(F.col("b").alias("node")).agg(
            F.min("a").alias("parent")
        )
        roots = find_roots(parents)
        labelled = _replace_with_roots(labelled, "component", roots)
        edges = _replace_with_roots(_replace_with_roots(edges, "a", roots), "b", roots)


def _replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.selectExpr(f"node AS {column}", "root"), column, "left")
    return joined.withColumn(column, F.coalesce("root", column)).drop("root")


def count_shared_groups(
    members: DataFrame, group_keys: Sequence[str], member_col: str
) -> DataFrame:
    """Count the groups ``shared`` by each pair of members ``a`` < ``b`` with any in common.

    Every generated pair appears in the result. Large groups are split into blocks so that the
    self-join is spread across tasks. ``members`` must have distinct rows.
    """
    num_blocks = F.ceil(
        F.count("*").over(Window.partitionBy(*group_keys)) / MEMBERS_PER_BLOCK
    )
    with_blocks = members.withColumn("blocks", num_blocks)
    left = with_blocks.selectExpr(
        *group_keys,
        f"{member_col} AS a",
        f"pmod(xxhash64({member_col}), blocks) AS block",
    )
    right = with_blocks.selectExpr(
        *group_keys, f"{member_col} AS b", "explode(sequence(0, blocks - 1)) AS block"
    )
    pairs = (
        repartition_for_fanout(left, *group_keys, "block")
        .join(right, [*group_keys, "block"])
        .where("a < b")
    )
    return pairs.groupBy("a", "b").agg(F.count("*").alias("shared"))


def compute_hop_counts(
    members: DataFrame, group_keys: Sequence[str], member_col: str
) -> DataFrame:
    """Return the minimum ``hops`` from each ``origin`` to every reachable ``node``.

    Runs a breadth-first search from all members at once, treating members of a group as adjacent.
    With large groups, the frontier expands through the groups, so each is traversed once per origin
    rather than once per pair. In sparse graphs, the frontier advances several hops along known
    paths, so long chains need few iterations.
    """
    members = materialize(members)
    num_memberships = members.count()
    symmetric_pairs = (
        "inline(array(struct(a AS origin, b AS node), struct(b AS origin, a AS node)))"
    )
    new_pairs = count_shared_groups(members, group_keys, member_col).selectExpr(
        symmetric_pairs, "1 AS hops"
    )
    layers: list[tuple[range, DataFrame]] = []
    pair_counts: list[int] = []
    depth, stride = 0, 1
    while True:
        new_pairs = materialize(new_pairs)
        hop_range = range(depth + 1, depth + stride + 1)
        layers.append((hop_range, new_pairs))
        layer_counts = dict(new_pairs.groupBy("hops").count().collect())
        depth += stride
        if depth not in layer_counts:
            return _union([layer for _, layer in layers])
        pair_counts += [layer_counts[hops] for hops in hop_range]

        frontier = new_pairs.where(f"hops = {depth}").selectExpr(
            "origin", f"node AS {member_col}"
        )
        frontier = repartition_for_fanout(frontier, "origin")
        if pair_counts[0] > _SPARSE_PAIRS_PER_MEMBERSHIP * num_memberships:
            frontier_groups = (
                frontier.join(members, member_col)
                .select("origin", *group_keys)
                .distinct()
            )
            reached = frontier_groups.join(members, list(group_keys))
            reached = reached.selectExpr("origin", f"{member_col} AS node", "1 AS hops")
        else:
            stride = _choose_stride(pair_counts)
            paths = _union_layers_between(layers, 1, stride).withColumnRenamed(
                "origin", member_col
            )
            reached = frontier.join(paths, member_col)
        new_pairs = (
            reached.where("origin <> node")
            .groupBy("origin", "node")
            .agg((F.min("hops") + depth).alias("hops"))
            .join(
                _union_layers_between(layers, depth - stride, depth),
                ["origin", "node"],
                "left_anti",
            )
        )


def _choose_stride(pair_counts: Sequence[int]) -> int:
    """Return the largest stride that costs at most twice as much as advancing one hop at a time."""
    cumulative_counts = enumerate(accumulate(pair_counts), start=1)
    return max(
        hops
        for hops, num_pairs in cumulative_counts
        if num_pairs <= 2 * hops * pair_counts[0]
    )


def _union_layers_between(
    layers: Sequence[tuple[range, DataFrame]], min_hops: int, max_hops: int
) -> DataFrame:
    overlapping = [
        layer
        for hop_range, layer in layers
        if hop_range.start <= max_hops and hop_range.stop > min_hops
    ]
    return _union(overlapping).where(F.col("hops").between(min_hops, max_hops))


def find_nearest_origins(origins: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each reachable ``node``, its minimum ``cost`` and the lowest ``origin`` at that cost.

    ``origins`` has node and region; ``edges`` has node, region, target, target_region and a
    positive cost, all bigint. Regions, such as map tiles, must be small enough for one task. Each
    iteration relaxes whole frontiers within regions that have pending updates and defers
    cross-region updates to the next, so the iteration count depends on the regions along a path
    rather than its edges. Replicating edges to nearby regions saves iterations when a path
    repeatedly crosses a boundary.
    """

    def search_region(table: pa.Table) -> pa.Table:
        region = table["region"][0].as_py()
        is_seed = table["target"].is_null()
        seeds = table.filter(is_seed)
        local_edges = table.filter(table["target"].is_valid()).sort_by("node")
        node_ids = [
            ids.to_numpy()
            for ids in (seeds["node"], local_edges["node"], local_edges["target"])
        ]
        nodes = np.unique(np.concatenate(node_ids))
        frontier, sources, targets = (np.searchsorted(nodes, ids) for ids in node_ids)
        edge_offsets = np.searchsorted(sources, np.arange(len(nodes) + 1))
        edge_costs = local_edges["cost"].to_numpy()
        node_regions = np.full(len(nodes), region)
        node_regions[targets] = local_edges["target_region"].to_numpy()

        unreached = np.iinfo(np.int64).max
        best_costs, best_origins = np.full((2, len(nodes)), unreached)
        cost = seeds["cost"].to_numpy()
        origin = seeds["origin"].to_numpy()
        while len(frontier):
            sort_order = np.lexsort((origin, cost, frontier))
            node, first_indices = np.unique(frontier[sort_order], return_index=True)
            cost = cost[sort_order[first_indices]]
            origin = origin[sort_order[first_indices]]
            improved = (cost < best_costs[node]) | (cost == best_costs[node]) & (
                origin < best_origins[node]
            )
            node = node[improved]
            best_costs[node], best_origins[node] = cost[improved], origin[improved]
            out_degree = edge_offsets[node + 1] - edge_offsets[node]
            out_edges = np.repeat(
                edge_offsets[node + 1] - out_degree.cumsum(), out_degree
            ) + np.arange(out_degree.sum())
            frontier = targets[out_edges]
            origin = best_origins[sources[out_edges]]
            cost = best_costs[sources[out_edges]] + edge_costs[out_edges]
        result = {
            "node": nodes,
            "region": node_regions,
            "cost": best_costs,
            "origin": best_origins,
        }
        return pa.table({**result, "pending": node_regions != region}).filter(
            best_costs < unreached
        )

    edges = materialize(edges)
    best = materialize(
        origins.selectExpr(
            "node", "region", "0L AS cost", "node AS origin", "true AS pending"
        )
    )
    while not best.where("pending").isEmpty():
        seeds = best.where("pending")
        active_edges = edges.join(
            seeds.select("region").distinct(), "region", "left_semi"
        )
        regions = seeds.unionByName(active_edges, allowMissingColumns=True).groupBy(
            "region"
        )
        candidates = regions.applyInArrow(search_region, best.schema)
        previous_best = best.withColumn("pending", F.lit(False))
        best = materialize(
            keep_min_by_key(
                previous_best.unionByName(candidates),
                ["node"],
                ["cost", "origin", "pending"],
            )
        )
    return best.select("node", "cost", "origin")
