"""Service planning recommendations for the existing fleet, based on observed operations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buslane.analytics import dashboard, network, spacing, trips
from buslane.analytics.reports import with_epoch_seconds
from buslane.operators.graph import connected_components
from buslane.operators.keyed import keep_max_by_key
from buslane.runtime import materialize

# Maps each action to the SQL condition that triggers it.
ACTIONS = {
    "add_vehicles": "vehicles_proposed > vehicles_now",
    "release_vehicles": "vehicles_proposed < vehicles_now",
    "even_out_headways": "wait_observed_s > 1.5 * wait_if_even_s",
    "merge_routes": "overlap >= 0.4",
    "bus_priority": "bottleneck_kph < 0.5 * route_mean_kph",
}


def build_service_plan(reports: DataFrame) -> DataFrame:
    """Return one row per route with its proposed fleet, headway, supporting metrics and actions.

    Buses are only reallocated among connected routes. A route with no fully observed trip has
    no known cycle time and keeps its current fleet.
    """
    overlaps = materialize(network.route_overlap(reports))
    routes = materialize(_compute_route_metrics(reports, overlaps))
    edges = overlaps.selectExpr("routeid_a AS a", "routeid_b AS b")
    networks = connected_components(routes.withColumn("node", F.col("routeid")), edges)
    allocations = allocate_vehicles(
        networks.withColumnRenamed("component", "network_id")
    )
    actions_sql = ", ".join(
        f"if({condition}, '{action}', NULL)" for action, condition in ACTIONS.items()
    )
    return allocations.selectExpr(
        "routeid",
        "network_id",
        f"coalesce(nullif(concat_ws(',', {actions_sql}), ''), 'keep') AS actions",
        "vehicles_now",
        "vehicles_proposed",
        "cycle_s",
        "cycle_s / vehicles_now AS headway_now_s",
        "cycle_s / vehicles_proposed AS headway_proposed_s",
        "demand",
        "wait_observed_s",
        "wait_if_even_s",
        "overlap_routeid",
        "overlap",
        "bottleneck_y",
        "bottleneck_x",
        "bottleneck_kph",
        "route_mean_kph",
    )


def _compute_route_metrics(reports: DataFrame, overlaps: DataFrame) -> DataFrame:
    route_metrics = (
        spacing.peak_vehicles(reports)
        .groupBy("routeid")
        .agg(F.expr("ceil(median(peak_vehicles)) AS vehicles_now"))
    )
    # The feed has no ridership counts, so stationary time (mostly at stops) is a proxy for demand.
    demand = (
        with_epoch_seconds(reports)
        .groupBy("routeid")
        .agg(F.expr("count_if(kph = 0) AS demand"))
    )
    cycle_times = (
        trips.running_times(reports)
        .groupBy("routeid")
        .agg(F.expr("2 * sum(trips * p50_s) / sum(trips) AS cycle_s"))
    )
    wait_times = (
        spacing.headways(reports)
        .groupBy("routeid")
        .agg(
            F.expr(
                "sum(headways * expected_wait_s) / sum(headways) AS wait_observed_s"
            ),
            F.expr(
                "sum(headways * mean_headway_s / 2) / sum(headways) AS wait_if_even_s"
            ),
        )
    )
    symmetric_overlaps = overlaps.selectExpr(
        "stack(2, routeid_a, routeid_b, routeid_b, routeid_a) AS (routeid, overlap_routeid)",
        "jaccard AS overlap",
    )
    max_overlaps = keep_max_by_key(symmetric_overlaps, ["routeid"], ["overlap"])
    # Exclude stationary buses, or the slowest cell would always be a terminal.
    bottlenecks = dashboard.find_bottlenecks(
        reports.where("kph > 0"), top=1
    ).selectExpr(
        "routeid",
        "cell_y AS bottleneck_y",
        "cell_x AS bottleneck_x",
        "mean_kph AS bottleneck_kph",
        "route_mean_kph",
    )
    for metric_df in (demand, cycle_times, wait_times, max_overlaps, bottlenecks):
        route_metrics = route_metrics.join(metric_df, "routeid", "left")
    return route_metrics


def allocate_vehicles(routes: DataFrame) -> DataFrame:
    """Add ``vehicles_proposed``, preserving the total of ``vehicles_now`` within each network.

    The mean wait is half of cycle_s / vehicles, so total wait is minimized when fleet size is
    proportional to sqrt(demand * cycle_s) (Newell, 1971). Every route keeps one bus. The rest are
    apportioned by the largest remainder method among routes whose ideal fleet exceeds one. The
    window partitions hold one row per route.
    """
    network_window = Window.partitionBy("network_id", "movable")
    remainder_window = network_window.orderBy(
        F.expr("quota - floor(quota)").desc(), "routeid"
    )

    def network_sum(expr: str) -> Column:
        return F.sum(F.expr(expr)).over(network_window)

    ideal_fleet = network_sum("vehicles_now") * F.try_divide(
        "pull", network_sum("pull")
    )
    quota = network_sum("vehicles_now - 1") * F.try_divide(
        "claim", network_sum("claim")
    )
    unallocated = network_sum("vehicles_now - 1 - floor(quota)")
    allocation = (
        1
        + F.floor("quota")
        + (F.row_number().over(remainder_window) <= unallocated).cast("int")
    )
    proposed = F.when(F.col("movable"), allocation).otherwise(F.col("vehicles_now"))
    return (
        routes.withColumn("pull", F.expr("sqrt(demand * cycle_s)"))
        .withColumn("movable", F.expr("(pull > 0) IS TRUE"))
        .withColumn("claim", F.greatest(ideal_fleet - 1, F.lit(0)))
        .withColumn("quota", F.coalesce(quota, F.lit(0)))
        .withColumn("vehicles_proposed", proposed)
        .drop("pull", "movable", "claim", "quota")
    )
