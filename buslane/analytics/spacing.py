"""Vehicle spacing analytics: distance to the leader, convoys, bunching and headways."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buslane.analytics.reports import (
    with_map_cell,
    filter_valid_positions,
    service_date,
    with_epoch_seconds,
    vehicle_order,
)
from buslane.analytics.trips import filter_trip_reports
from buslane.functions import geo
from buslane.functions.clock import HOUR_S, MINUTE_S, floor_to, from_epoch_seconds
from buslane.operators.graph import find_roots
from buslane.operators.keyed import keep_max_by_key
from buslane.operators.ordered import KeyOrder
from buslane.operators.spans import build_partial_spans, merge_spans
from buslane.runtime import materialize

MAX_LEADER_AGE_S = 120
BUNCHED_WITHIN_M = 200
MAX_STAY_GAP_S = 600
MAX_HEADWAY_S = 3600
MAX_SPELL_GAP_S = 600

# Any two points in the same inner cube are bunched, since its diagonal is under 200 metres.
_INNER_CUBE_M = 115
_SEARCH_CUBE_M = 1600


def leader_spacing(reports: DataFrame) -> DataFrame:
    """For each report with a leading vehicle, find the leader's latest report and its distance.

    This is an as-of join. Follower reports are unioned with the leader's own reports and the
    leader's position is forward-filled in time order, avoiding a pairwise join.
    """
    track = with_epoch_seconds(filter_valid_positions(reports))
    common_cols = ("t", "record_id", "id", "lat", "lon")
    leaders = track.selectExpr(
        "id AS leadingvehicleid", "false AS follows", *common_cols
    )
    followers = track.where("leadingvehicleid <> id").selectExpr(
        "leadingvehicleid", "true AS follows", *common_cols
    )
    combined = leaders.unionByName(followers)
    order = KeyOrder(combined, ["leadingvehicleid"], ["t", "follows", "record_id"])
    return (
        order.with_filled(
            combined,
            "seen",
            F.expr("if(follows, NULL, struct(record_id, t, lat, lon))"),
        )
        .where("follows")
        .withColumn(
            "leader", F.expr(f"if(t - seen.t <= {MAX_LEADER_AGE_S}, seen, NULL)")
        )
        .select(
            "record_id",
            "id",
            "leadingvehicleid",
            F.expr("leader.record_id AS leader_record_id"),
            F.expr("t - leader.t AS leader_age_s"),
            geo.distance_m("leader").alias("distance_m"),
        )
    )


def _get_latest_per_vehicle_minute(
    timed_reports: DataFrame, *columns: str
) -> DataFrame:
    """Return the latest report per vehicle and minute."""
    bucketed = timed_reports.withColumn("minute", floor_to("t", MINUTE_S))
    projected = bucketed.select("id", "minute", "t", "record_id", *columns)
    return keep_max_by_key(projected, ["id", "minute"], ["t", "record_id"]).drop(
        "t", "record_id"
    )


def leader_chains(reports: DataFrame) -> DataFrame:
    """Find the head of each bus's convoy per minute, or null if its leader chain has a cycle."""
    timed_reports = with_epoch_seconds(reports)
    active_vehicles = timed_reports.select(
        floor_to("t", MINUTE_S).alias("minute"), F.col("id").alias("leadingvehicleid")
    )
    leaders = active_vehicles.distinct().withColumn("parent", F.col("leadingvehicleid"))
    edges = materialize(
        _get_latest_per_vehicle_minute(timed_reports, "leadingvehicleid")
        .join(leaders, ["minute", "leadingvehicleid"], "left")
        .selectExpr("minute", "id AS node", "parent")
    )
    chains = find_roots(edges.where("parent IS NOT NULL"), ["minute"])
    roots = edges.where("parent IS NULL").selectExpr(
        "minute", "node", "node AS root", "0L AS depth"
    )
    followers = chains.where("root IS NOT NULL")
    follower_counts = followers.groupBy("minute", "root").agg(
        F.count("*").alias("followers")
    )
    members = roots.unionByName(followers).join(
        follower_counts.hint("merge"), ["minute", "root"], "left"
    )
    return members.unionByName(
        chains.where("root IS NULL"), allowMissingColumns=True
    ).select(
        from_epoch_seconds("minute").alias("minute_start"),
        F.expr("node AS id"),
        F.expr("root AS head_id"),
        F.expr("int(depth) AS depth"),
        F.expr("if(root IS NULL, NULL, 1 + coalesce(followers, 0)) AS convoy_size"),
    )


def bunching(reports: DataFrame) -> DataFrame:
    """Count hourly vehicle-minutes spent close to another bus on the same route and direction.

    Buses in the same inner cube are bunched without a distance check. Only a bus alone in its cube
    needs a neighbour search. Few of those fit around any point, so cost stays linear in dense areas.
    """
    line_keys = ["routeid", "directionid"]
    minute_keys = ["minute", *line_keys]
    buses = materialize(
        _get_latest_per_vehicle_minute(
            filter_trip_reports(filter_valid_positions(reports)),
            *line_keys,
            "lat",
            "lon",
        )
    )
    positions = buses.withColumn("point", geo.ecef_point())

    singletons = (
        positions.groupBy(
            *minute_keys, geo.containing_cube_id("point", _INNER_CUBE_M).alias("tight")
        )
        .agg(
            F.count("*").alias("buses"),
            *[F.min(c).alias(c) for c in ("id", "lat", "lon")],
        )
        .where("buses = 1")
        .withColumn("point", geo.ecef_point())
    )
    search_cubes = geo.cube_ids_within("point", BUNCHED_WITHIN_M + 1, _SEARCH_CUBE_M)
    candidates = positions.select(
        *minute_keys,
        geo.containing_cube_id("point", _SEARCH_CUBE_M).alias("cube"),
        F.expr("struct(id, lat, lon) AS other"),
    )
    is_close = (F.col("other.id") != F.col("id")) & (
        geo.distance_m("other") <= BUNCHED_WITHIN_M
    )
    unbunched = (
        singletons.withColumn("cube", F.explode_outer(search_cubes))
        .join(candidates, [*minute_keys, "cube"])
        .groupBy(*minute_keys, "id")
        .agg(F.bool_or(is_close).alias("has_neighbour"))
        .where("NOT has_neighbour")
    )

    deltas = buses.selectExpr(
        *minute_keys, "id", "1 AS minutes", "1 AS bunched"
    ).unionByName(
        unbunched.selectExpr(*minute_keys, "id", "0 AS minutes", "-1 AS bunched")
    )
    per_vehicle = deltas.groupBy(
        *line_keys, floor_to("minute", HOUR_S).alias("hour"), "id"
    ).agg(F.sum("minutes").alias("minutes"), F.sum("bunched").alias("bunched"))
    return per_vehicle.groupBy(
        *line_keys, from_epoch_seconds("hour").alias("hour_start")
    ).agg(
        F.sum("minutes").alias("vehicle_minutes"),
        F.sum("bunched").alias("bunched_minutes"),
        F.expr("count_if(bunched > 0) AS bunched_vehicles"),
    )


def detect_arrivals(
    timed_reports: DataFrame, location_cols: Sequence[str]
) -> DataFrame:
    """Return the first report of each visit by a vehicle to a location."""
    lagged = vehicle_order(timed_reports).with_neighbours(
        timed_reports, previous=["t", *location_cols]
    )
    same_location = " AND ".join(f"previous.{name} = {name}" for name in location_cols)
    same_visit = f"t - previous.t <= {MAX_STAY_GAP_S} AND {same_location}"
    return lagged.where(f"({same_visit}) IS NOT TRUE").drop("previous")


def headways(reports: DataFrame) -> DataFrame:
    """Compute time between successive buses and the expected wait per route, direction and cell."""
    location_cols = ["routeid", "directionid", *geo.CELL_COLUMNS]
    trip_reports = filter_trip_reports(with_map_cell(reports))
    gaps = (
        KeyOrder(trip_reports, location_cols, ["t", "record_id"])
        .with_neighbours(
            detect_arrivals(trip_reports, location_cols), previous=["t", "id"]
        )
        .withColumn("gap", F.expr("t - previous.t"))
        .where(f"previous.id <> id AND gap BETWEEN 1 AND {MAX_HEADWAY_S}")
    )
    return gaps.groupBy(*location_cols).agg(
        F.count("*").alias("headways"),
        F.avg("gap").alias("mean_headway_s"),
        F.max("gap").alias("max_headway_s"),
        F.expr("sum(gap * gap) / (2 * sum(gap)) AS expected_wait_s"),
    )


def peak_vehicles(reports: DataFrame) -> DataFrame:
    """Compute peak concurrent vehicles and total service time per route and day."""
    day_keys = ["routeid", "service_date"]
    timestamps = with_epoch_seconds(reports).select(
        "routeid", service_date(), "id", "t"
    )
    partial_spans = build_partial_spans(
        timestamps, [*day_keys, "id"], "t", MAX_SPELL_GAP_S
    )
    vehicle_day_window = Window.partitionBy(*day_keys, "id").orderBy("first_at")
    sessions = merge_spans(
        partial_spans, [*day_keys, "id"], MAX_SPELL_GAP_S
    ).withColumn("debut", (F.row_number().over(vehicle_day_window) == 1).cast("int"))
    # Each session emits a +1 event at its start and a -1 event one second after its end.
    events = sessions.selectExpr(
        *day_keys,
        """stack(2, first_at, 1, debut, last_at - first_at, last_at + 1, -1, 0, 0L)
           AS (t, change, debuts, seconds)""",
    )
    per_second = events.groupBy(*day_keys, "t").agg(
        *[F.sum(name).alias(name) for name in ("change", "debuts", "seconds")]
    )
    # Each window partition has at most one row per second of the day.
    cumulative_window = Window.partitionBy(*day_keys).orderBy("t")
    return (
        per_second.withColumn("running", F.sum("change").over(cumulative_window))
        .groupBy(*day_keys)
        .agg(
            F.sum("debuts").alias("vehicles"),
            F.sum("seconds").alias("service_s"),
            F.max("running").alias("peak_vehicles"),
            from_epoch_seconds("min(struct(-running, t)).t").alias("peak_time"),
        )
    )
