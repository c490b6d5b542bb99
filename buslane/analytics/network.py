"""Transit network analytics derived from reports: corridors, stops, transfers and travel times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buslane.analytics.reports import (
    with_map_cell,
    service_date,
    with_epoch_seconds,
    vehicle_order,
)
from buslane.analytics.spacing import detect_arrivals
from buslane.functions import geo
from buslane.functions.arrays import with_insertion_point
from buslane.functions.clock import floor_to
from buslane.functions.geo import CELL_COLUMNS
from buslane.operators import graph
from buslane.operators.joins import salted_join
from buslane.runtime import broadcast_if_small, materialize

MIN_SERVED_CELL_REPORTS = 10

MIN_CORRIDOR_DAYS = 3
CORRIDOR_SHARE_DENOMINATOR = 20

MAX_TRANSFER_WAIT_S = 1800
QUICK_TRANSFER_S = 300

STOP_CELLS_PER_DEGREE = 5000
MIN_STOP_VEHICLES = 3

MAX_VISIT_GAP_S = 120

# A search tile plus its overlap margin holds at most 160 x 160 cells with eight edges each.
TILE_CELLS = 128
TILE_MARGIN = 16


def find_served_cells(reports: DataFrame) -> DataFrame:
    """Return the map cells where each route has at least ``MIN_SERVED_CELL_REPORTS`` reports."""
    counts = with_map_cell(reports).groupBy("routeid", *CELL_COLUMNS).count()
    return counts.where(f"count >= {MIN_SERVED_CELL_REPORTS}").drop("count")


def route_overlap(reports: DataFrame) -> DataFrame:
    """Return pairs of overlapping routes with the Jaccard similarity of their served cells."""
    served_cells = materialize(find_served_cells(reports))
    cell_counts = served_cells.groupBy("routeid").count()
    return (
        graph.count_shared_groups(served_cells, CELL_COLUMNS, "routeid")
        .join(cell_counts.selectExpr("routeid AS a", "count AS cells_a"), "a")
        .join(cell_counts.selectExpr("routeid AS b", "count AS cells_b"), "b")
        .selectExpr(
            "a AS routeid_a",
            "b AS routeid_b",
            "cells_a",
            "cells_b",
            "shared AS shared_cells",
            "shared / (cells_a + cells_b - shared) AS jaccard",
        )
    )


def transfer_hops(reports: DataFrame) -> DataFrame:
    """Compute the minimum number of transfers from each route to every reachable route."""
    hops = graph.compute_hop_counts(find_served_cells(reports), CELL_COLUMNS, "routeid")
    return hops.selectExpr(
        "origin AS from_routeid", "node AS to_routeid", "hops AS transfers"
    )


def find_off_route_reports(reports: DataFrame) -> DataFrame:
    """Return reports more than one cell away from their route's usual corridor."""
    cell_reports = with_map_cell(reports).where("event_time IS NOT NULL")
    visits = cell_reports.select(
        "routeid", *CELL_COLUMNS, "id", service_date()
    ).distinct()
    vehicle_days = visits.groupBy("routeid").agg(
        F.count_distinct("id", "service_date").alias("days")
    )
    cells = materialize(
        visits.groupBy("routeid", *CELL_COLUMNS)
        .count()
        .join(vehicle_days, "routeid")
        .selectExpr(
            "routeid",
            *CELL_COLUMNS,
            f"count >= {MIN_CORRIDOR_DAYS} AND count * {CORRIDOR_SHARE_DENOMINATOR} >= days AS in_corridor",
        )
    )
    corridor = cells.where("in_corridor")
    buffered_corridor = corridor.select("routeid", F.inline(geo.surrounding_cells()))
    off_route_cells = materialize(
        cells.select("routeid", *CELL_COLUMNS)
        .join(buffered_corridor, ["routeid", *CELL_COLUMNS], "left_anti")
        .join(corridor.select("routeid").distinct(), "routeid", "left_semi")
    )
    off_route = cell_reports.join(
        broadcast_if_small(off_route_cells), ["routeid", *CELL_COLUMNS], "left_semi"
    )
    return off_route.select("record_id", "id", "routeid", "event_time", *CELL_COLUMNS)


def transfer_waits(reports: DataFrame) -> DataFrame:
    """Compute transfer wait times between pairs of routes in the cells they share.

    Each route's arrivals in a cell are collected into half-hourly timetables of at most 3,600
    distinct seconds. An arrival joins to one timetable per other route and finds its connection by
    binary search, avoiding a pairwise join of arrivals. Time bucketing spreads out skewed cells,
    and salting spreads a skewed half hour over several tasks.
    """
    location_cols = ["routeid", *CELL_COLUMNS]
    arrivals = materialize(
        detect_arrivals(with_epoch_seconds(with_map_cell(reports)), location_cols)
        .groupBy(*location_cols, "t")
        .agg(F.count("*").alias("buses"))
        .withColumn("slot", floor_to("t", MAX_TRANSFER_WAIT_S))
    )
    timetables = (
        arrivals.withColumn(
            "slot", F.expr(f"explode(array(slot, slot - {MAX_TRANSFER_WAIT_S}))")
        )
        .groupBy(*CELL_COLUMNS, "slot", F.col("routeid").alias("to_routeid"))
        .agg(F.sort_array(F.collect_list("t")).alias("times"))
    )
    joined = salted_join(arrivals, timetables, [*CELL_COLUMNS, "slot"]).where(
        "routeid <> to_routeid"
    )
    return (
        with_insertion_point(joined, "missed", "times", "t", 2 * MAX_TRANSFER_WAIT_S)
        .withColumn("wait", F.expr("get(times, missed) - t"))
        .where(f"wait <= {MAX_TRANSFER_WAIT_S}")
        .groupBy(F.col("routeid").alias("from_routeid"), "to_routeid")
        .agg(
            F.sum("buses").alias("connections"),
            F.expr("sum(buses * wait) / sum(buses) AS mean_wait_s"),
            F.expr(
                f"sum(if(wait <= {QUICK_TRANSFER_S}, buses, 0)) AS quick_connections"
            ),
        )
    )


def discover_stops(reports: DataFrame) -> DataFrame:
    """Find stops and terminals as connected components of small cells where several buses stop."""
    stationary = materialize(
        with_map_cell(reports.where("kph = 0"), STOP_CELLS_PER_DEGREE)
        .groupBy(geo.encode_cell_id().alias("node"), "id", "routeid")
        .agg(
            F.count("*").alias("n"),
            F.sum("lat").alias("lat_sum"),
            F.sum("lon").alias("lon_sum"),
        )
    )
    dense_cells = materialize(
        stationary.groupBy("node")
        .agg(F.count_distinct("id").alias("vehicles"))
        .where(f"vehicles >= {MIN_STOP_VEHICLES}")
        .select("node")
    )
    edges = (
        dense_cells.select(F.col("node").alias("a"), *geo.decode_cell_id("node"))
        .select("a", F.inline(geo.surrounding_cells()))
        .select("a", geo.encode_cell_id().alias("b"))
        .where("a < b")
        .join(dense_cells.selectExpr("node AS b"), "b", "left_semi")
    )
    by_stop = stationary.join(
        graph.connected_components(dense_cells, edges), "node"
    ).groupBy("component")
    stop_stats = by_stop.agg(
        F.count_distinct("node").alias("cells"),
        F.sum("n").alias("reports"),
        F.count_distinct("id").alias("vehicles"),
        F.count_distinct("routeid").alias("routes"),
        F.expr("sum(lat_sum) / sum(n) AS lat"),
        F.expr("sum(lon_sum) / sum(n) AS lon"),
    )
    return stop_stats.select(*geo.decode_cell_id("component"), *stop_stats.columns[1:])


def hub_travel_times(reports: DataFrame) -> DataFrame:
    """Compute the shortest-path travel time to each cell from the nearest hub.

    A route's hub is its busiest cell. Each edge between adjacent cells is weighted by the mean
    observed travel time.
    """
    margins = (-TILE_MARGIN, TILE_MARGIN)
    covering_tiles = [
        _tile_id(f"from_y + {dy}", f"from_x + {dx}") for dy in margins for dx in margins
    ]
    cell_reports = with_epoch_seconds(with_map_cell(reports))
    edges = _compute_cell_transitions(cell_reports).select(
        geo.encode_cell_id("from_y", "from_x").alias("node"),
        F.explode(F.array_distinct(F.array(*covering_tiles))).alias("region"),
        geo.encode_cell_id().alias("target"),
        _tile_id(*CELL_COLUMNS).alias("target_region"),
        "cost",
    )
    hubs = (
        cell_reports.groupBy("routeid", *CELL_COLUMNS)
        .count()
        .groupBy("routeid")
        .agg(F.expr("min(struct(-count, cell_y, cell_x)) AS busiest"))
        .select("busiest.cell_y", "busiest.cell_x")
        .select(
            geo.encode_cell_id().alias("node"), _tile_id(*CELL_COLUMNS).alias("region")
        )
    )
    return graph.find_nearest_origins(hubs, edges).select(
        *geo.decode_cell_id("node"),
        F.col("cost").alias("travel_s"),
        *geo.decode_cell_id("origin", ("hub_y", "hub_x")),
    )


def _tile_id(cell_y: str, cell_x: str) -> Column:
    return geo.encode_cell_id(
        *(f"floor(({index}) / {TILE_CELLS})" for index in (cell_y, cell_x))
    )


def _compute_cell_transitions(cell_reports: DataFrame) -> DataFrame:
    """Compute the mean entry-to-entry time in seconds for each pair of adjacent cells."""
    order = vehicle_order(cell_reports)
    entries = (
        order.with_neighbours(cell_reports, previous=["t", *CELL_COLUMNS])
        .selectExpr(
            "* EXCEPT (previous)",
            "previous.cell_y AS from_y",
            "previous.cell_x AS from_x",
            f"""if(t - previous.t <= {MAX_VISIT_GAP_S},
                   greatest(abs(cell_y - previous.cell_y), abs(cell_x - previous.cell_x)),
                   NULL) AS cells_crossed""",
        )
        .where("NOT cells_crossed <=> 0")
    )
    return (
        order.with_neighbours(entries, previous=["t"])
        .where("cells_crossed = 1")
        .groupBy("from_y", "from_x", *CELL_COLUMNS)
        .agg(F.expr("greatest(sum(t - previous.t) DIV count(*), 1) AS cost"))
    )
