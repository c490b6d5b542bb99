"""Tests for the generic operators against pure Python reference implementations."""

from __future__ import annotations

import heapq
from bisect import bisect_left
from collections import Counter, defaultdict
from itertools import combinations, groupby, permutations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from buslane.functions.arrays import with_insertion_point
from buslane.operators import graph
from buslane.operators.joins import salted_join
from buslane.operators.keyed import keep_max_by_key
from buslane.operators.ordered import HEAVY_KEY_ROWS_SETTING, KeyOrder
from buslane.operators.percentiles import exact_percentiles
from buslane.operators.spans import build_partial_spans, merge_spans
from buslane.runtime import create_local_df, session_settings
from tests.comparison import assert_same_rows, collect_sorted_rows


def test_keep_max_by_key_returns_one_full_row_and_ranks_nulls_lowest(spark):
    records = [(1, None, "a"), (1, 5, None), (1, 4, "b"), (None, None, "c")]
    df = create_local_df(spark, records, "k int, t int, v string")
    assert collect_sorted_rows(keep_max_by_key(df, ["k"], ["t"])) == [
        (None, None, "c"),
        (1, 5, None),
    ]


@pytest.mark.parametrize(("heavy_key_rows", "heavy_keys"), [(5, [(0,)]), (10_000, [])])
def test_key_order_is_exact_with_and_without_slices(spark, heavy_key_rows, heavy_keys):
    spark.conf.set(HEAVY_KEY_ROWS_SETTING, heavy_key_rows)
    rng = Random(1)
    records = [
        (n % 2 * n // 8, rng.randrange(3), n, n if rng.random() < 0.02 else None)
        for n in range(600)
    ]
    df = create_local_df(spark, records, "k int, t int, n int, rare int")
    order = KeyOrder(df, ["k"], ["t", "n"])
    assert order.heavy_keys == heavy_keys

    expected = defaultdict(list)
    for _, group in groupby(sorted(records), key=lambda record: record[0]):
        _, _, numbers, sparse_values = zip(*group)
        padded = [None, *numbers, None]
        for i, n in enumerate(numbers):
            before = [
                value for value in sparse_values[: i + 1] if value is not None
            ] or [None]
            after = [value for value in sparse_values[i:] if value is not None] or [
                None
            ]
            running_sum = sum(numbers[: i + 1])
            expected["linked"].append(
                (n, padded[i], padded[i + 2], running_sum, sum(numbers))
            )
            expected["filled"].append((n, numbers[0], before[-1], after[0]))

    neighbours_df = order.with_running_sum(
        order.with_neighbours(df, ["n"], ["n"]), "so_far", F.col("n")
    )
    neighbours_df = order.with_total(neighbours_df, "total", F.col("n"))
    assert_same_rows(
        collect_sorted_rows(
            neighbours_df.select("n", "previous.n", "following.n", "so_far", "total")
        ),
        expected["linked"],
    )
    filled_df = order.with_filled(
        order.with_first(df, "first", F.col("n")), "before", F.col("rare")
    )
    filled_df = order.with_filled(filled_df, "after", F.col("rare"), backwards=True)
    assert_same_rows(
        collect_sorted_rows(filled_df.select("n", "first", "before", "after")),
        expected["filled"],
    )


def test_key_order_distributes_skewed_key_with_identical_timestamps(spark):
    spark.conf.set("spark.sql.shuffle.partitions", 8)
    num_rows = 600_000
    df = spark.range(num_rows).selectExpr(
        "if(id % 3 = 0, -1, id % 999) AS k", "0 AS t", "id"
    )
    neighbours_df = KeyOrder(df, ["k"], ["t", "id"]).with_neighbours(df, ["id"])
    partition_counts_df = neighbours_df.groupBy(F.spark_partition_id()).agg(
        F.count_if(F.expr("k = -1 AND previous.id = id - 3")).alias("heavy")
    )
    heavy_key_counts = [row.heavy for row in partition_counts_df.collect()]
    assert sum(heavy_key_counts) == num_rows // 3 - 1
    assert max(heavy_key_counts) < sum(heavy_key_counts) / 2


def test_key_order_plans_thousands_of_slices_for_a_large_cluster(spark):
    df = spark.range(60_000).selectExpr("0 * id AS k", "id")
    spark.conf.set(HEAVY_KEY_ROWS_SETTING, 10)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "20000"}):
        order = KeyOrder(df, ["k"], ["id"])
    neighbours_df = order.with_neighbours(df, ["id"])
    running_sum_df = order.with_running_sum(
        neighbours_df, "steps", F.expr("coalesce(id - previous.id, 0)")
    )
    assert running_sum_df.agg(F.count_if(F.expr("steps = id"))).first()[0] == 60_000


def test_heavy_key_plan_leaf_count_is_constant_across_chained_operations(spark):
    spark.conf.set(HEAVY_KEY_ROWS_SETTING, 5)
    df = spark.range(600).selectExpr("if(id % 3 = 0, -1, id) AS k", "id")
    order = KeyOrder(df, ["k"], ["id"])
    assert order.heavy_keys == [(-1,)]
    for step in range(3):
        df = order.with_running_sum(df, f"sum_{step}", F.col("id"))
        assert df._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 2


@pytest.mark.parametrize("heavy_key_rows", [5, 10_000])
def test_salted_join_matches_inner_join_with_nulls_and_duplicates(
    spark, heavy_key_rows
):
    spark.conf.set(HEAVY_KEY_ROWS_SETTING, heavy_key_rows)
    left_rows = [
        (k, n % 20)
        for k, size in {0: 60, 1: 2, 2: 9, None: 9}.items()
        for n in range(size)
    ]
    right_rows = [(0, "a"), (0, "a"), (0, None), (1, "b"), (3, "c"), (None, "d")]
    left_df = create_local_df(spark, left_rows, "k int, n int")
    joined_df = salted_join(
        left_df, create_local_df(spark, right_rows, "k int, v string"), ["k"]
    )
    expected = [
        (k, n, v)
        for k, n in left_rows
        for right_key, v in right_rows
        if k == right_key is not None
    ]
    assert Counter(map(tuple, joined_df.collect())) == Counter(expected)


def test_salted_join_distributes_skewed_key_across_partitions(spark):
    spark.conf.set("spark.sql.shuffle.partitions", 8)
    spark.conf.set(HEAVY_KEY_ROWS_SETTING, 100)
    left_df = spark.range(30_000, numPartitions=1).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "id"
    )
    right_df = spark.range(10).selectExpr("0 * id AS k", "id AS partner")
    partition_counts_df = (
        salted_join(left_df, right_df, ["k"]).groupBy(F.spark_partition_id()).count()
    )
    row_counts = [row["count"] for row in partition_counts_df.collect()]
    assert sum(row_counts) == 100_000
    assert max(row_counts) < sum(row_counts) / 3


def test_insertion_point_matches_bisect_left(spark):
    cases = [
        (list(range(0, 2 * size, 2)), value)
        for size in range(9)
        for value in range(-1, 17)
    ]
    df = create_local_df(spark, cases, "sorted array<int>, value int")
    for array, value, index in with_insertion_point(
        df, "place", "sorted", "value", 8
    ).collect():
        assert index == bisect_left(array, value)


def test_exact_percentiles_match_numpy(spark):
    spark.conf.set(HEAVY_KEY_ROWS_SETTING, 5)
    rng = Random(2)
    groups = {
        size: [rng.randrange(-50, 200) for _ in range(size)] for size in (1, 2, 7, 500)
    }
    df = create_local_df(
        spark, [(k, v) for k in groups for v in groups[k]], "k int, v bigint"
    )
    quantiles = {"least": 0.0, "middle": 0.5, "high": 0.99, "most": 1.0}
    expected = [
        (k, k, *np.quantile(groups[k], [*quantiles.values()]).tolist()) for k in groups
    ]
    assert_same_rows(
        collect_sorted_rows(exact_percentiles(df, ["k"], "v", quantiles)), expected
    )


def test_spans_split_only_at_gaps_above_the_threshold(spark):
    events_df = create_local_df(
        spark, [(1, t) for t in (-11, -1, -1, 9, 20, 29, 39, 60)], "k int, t int"
    )
    spans_df = merge_spans(build_partial_spans(events_df, ["k"], "t", 10), ["k"], 10)
    assert collect_sorted_rows(spans_df) == [(1, -11, 9), (1, 20, 39), (1, 60, 60)]


def test_find_roots_resolves_deep_chains_and_returns_null_for_cycles(spark):
    chain = [(n, n - 1) for n in range(1, 300)]
    cycles = [(-1, -1), (-2, -3), (-3, -4), (-4, -2), (-5, -4)]
    roots_df = graph.find_roots(
        create_local_df(spark, chain + cycles, "node bigint, parent bigint")
    )
    expected = [(node, 0, node) for node, _ in chain] + [
        (node, None, None) for node, _ in cycles
    ]
    assert_same_rows(collect_sorted_rows(roots_df), expected)


def test_connected_components_on_long_paths_with_random_node_ids(spark):
    nodes = Random(3).sample(range(-100, 100), 130)
    paths = [nodes[:100], nodes[100:129], nodes[129:]]
    edges = [edge for path in paths for edge in zip(path, path[1:])]
    components_df = graph.connected_components(
        create_local_df(spark, zip(nodes), "node bigint"),
        create_local_df(spark, edges, "a bigint, b bigint"),
    )
    assert_same_rows(
        collect_sorted_rows(components_df.select("node", "component")),
        [(node, min(path)) for path in paths for node in path],
    )


def test_shared_group_counts_are_exact_when_a_group_is_split_into_blocks(spark):
    groups = {0: range(graph.MEMBERS_PER_BLOCK + 50), 1: (3, 4, 999)}
    members_df = create_local_df(
        spark, [(g, m) for g in groups for m in groups[g]], "g int, m int"
    )
    pair_counts = Counter(
        pair for group in groups.values() for pair in combinations(group, 2)
    )
    assert collect_sorted_rows(
        graph.count_shared_groups(members_df, ["g"], "m")
    ) == sorted((*pair, count) for pair, count in pair_counts.items())


def reference_shortest_paths(origins, edges) -> dict:
    """Run multi-source Dijkstra on (node, target, cost) edges and return {node: (cost, origin)}."""
    queue = sorted((0, origin, origin) for origin in origins)
    shortest = {}
    while queue:
        cost, origin, node = heapq.heappop(queue)
        if node not in shortest:
            shortest[node] = cost, origin
            for source, target, edge_cost in edges:
                if source == node:
                    heapq.heappush(queue, (cost + edge_cost, origin, target))
    return shortest


@pytest.mark.parametrize(("line", "clique"), [(70, 6), (5, 40)])
def test_hop_counts_on_a_path_with_a_cycle_and_a_clique(spark, line, clique):
    groups = [(n, n + 1) for n in range(line)]
    groups += [(10, 31), (200, 201), range(line, line + clique)]
    edges = [(a, b, 1) for group in groups for a, b in permutations(group, 2)]
    expected = [
        (origin, node, hops)
        for origin in {a for a, _, _ in edges}
        for node, (hops, _) in reference_shortest_paths([origin], edges).items()
        if hops
    ]
    members = [
        (group_id, member) for group_id, group in enumerate(groups) for member in group
    ]
    result_df = graph.compute_hop_counts(
        create_local_df(spark, members, "g int, m int"), ["g"], "m"
    )
    assert collect_sorted_rows(result_df) == sorted(expected)


def test_nearest_origins_across_many_regions(spark):
    rng = Random(4)
    edges = [
        (n, (n + rng.randint(1, 12)) % 90, rng.randint(1, 2)) for n in [*range(80)] * 3
    ]
    origins = [0, 3, 3, 95]
    result_df = graph.find_nearest_origins(
        create_local_df(
            spark, [(n, n // 15) for n in origins], "node bigint, region bigint"
        ),
        create_local_df(
            spark,
            [
                (node, node // 15, target, target // 15, cost)
                for node, target, cost in edges
            ],
            "node bigint, region bigint, target bigint, target_region bigint, cost bigint",
        ),
    )
    assert collect_sorted_rows(result_df) == sorted(
        (node, *nearest)
        for node, nearest in reference_shortest_paths(origins, edges).items()
    )
