"""Vehicle trajectory analytics: position outliers, distance, dwell detection and playback."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buslane.analytics.reports import (
    filter_valid_positions,
    service_date,
    with_epoch_seconds,
    vehicle_order,
)
from buslane.functions import geo
from buslane.functions.clock import MINUTE_S, floor_to, from_epoch_seconds

# Maximum plausible bus speed; a higher implied speed indicates a position error.
TOP_SPEED_KPH = 150

# Maximum time gap between positions; beyond this, the path cannot be inferred reliably.
MAX_LEG_S = 300

MAX_DWELL_GAP_S = 120
MIN_DWELL_S = 60

_POINT_COLUMNS = ("t", "lat", "lon")


def implied_kph(neighbour_col: str) -> Column:
    """Return the speed between a row and its neighbour struct, using at least one elapsed second."""
    return (
        3.6
        * geo.distance_m(neighbour_col)
        / F.expr(f"greatest(abs(t - {neighbour_col}.t), 1)")
    )


def detect_jump_outliers(reports: DataFrame) -> DataFrame:
    """Return reports whose incoming and outgoing speeds both exceed ``TOP_SPEED_KPH``."""
    positions = with_epoch_seconds(filter_valid_positions(reports))
    with_neighbours = vehicle_order(positions).with_neighbours(
        positions, _POINT_COLUMNS, _POINT_COLUMNS
    )
    speeds = with_neighbours.select(
        "record_id",
        "id",
        "event_time",
        implied_kph("previous").alias("kph_in"),
        implied_kph("following").alias("kph_out"),
    )
    return speeds.where(f"kph_in > {TOP_SPEED_KPH} AND kph_out > {TOP_SPEED_KPH}")


def daily_distance(reports: DataFrame) -> DataFrame:
    """Sum distance and tracked time per vehicle and day, for legs within the gap and speed limits."""
    positions = with_epoch_seconds(filter_valid_positions(reports))
    legs = (
        vehicle_order(positions)
        .with_neighbours(positions, previous=_POINT_COLUMNS)
        .withColumns(
            {"seconds": F.expr("t - previous.t"), "metres": geo.distance_m("previous")}
        )
        .where(f"seconds BETWEEN 1 AND {MAX_LEG_S}")
        .where(implied_kph("previous") <= TOP_SPEED_KPH)
    )
    return legs.groupBy("id", service_date()).agg(
        F.count("*").alias("legs"),
        F.sum("metres").alias("distance_m"),
        F.sum("seconds").alias("tracked_s"),
    )


def detect_dwells(reports: DataFrame) -> DataFrame:
    """Return the location and duration of each stationary period lasting at least a minute."""
    positions = with_epoch_seconds(filter_valid_positions(reports))
    order = vehicle_order(positions)
    stationary = order.with_neighbours(positions, previous=["t", "kph"]).where(
        "kph = 0"
    )
    continues_dwell = f"previous.kph = 0 AND t - previous.t <= {MAX_DWELL_GAP_S}"
    flagged = stationary.withColumn("opens", F.expr(f"({continues_dwell}) IS NOT TRUE"))
    return (
        order.with_running_sum(flagged, "dwell_no", F.expr("int(opens)"))
        .groupBy("id", "dwell_no")
        .agg(
            F.min("event_time").alias("start_time"),
            F.max("event_time").alias("end_time"),
            F.expr("max(t) - min(t) AS duration_s"),
            F.count("*").alias("reports"),
            *[
                F.expr(f"max({c}) FILTER (WHERE opens) AS {c}")
                for c in ("routeid", "lat", "lon")
            ],
        )
        .where(f"duration_s >= {MIN_DWELL_S}")
        .drop("dwell_no")
    )


def build_playback_frames(reports: DataFrame, interval_s: int = MINUTE_S) -> DataFrame:
    """Resample vehicle positions every ``interval_s`` seconds, interpolating only short gaps."""
    positions = with_epoch_seconds(filter_valid_positions(reports)).select(
        "id", "record_id", "routeid", *_POINT_COLUMNS
    )
    order = vehicle_order(positions)
    latest_per_second = order.with_neighbours(positions, following=["t"]).where(
        "NOT t <=> following.t"
    )
    legs = order.with_neighbours(
        latest_per_second.drop("following"), following=_POINT_COLUMNS
    )
    frame_bounds = {
        "first_frame": floor_to(f"t + {interval_s - 1}", interval_s),
        "last_second": F.expr(
            f"if(following.t - t <= {MAX_LEG_S}, following.t - 1, t)"
        ),
    }
    frames = (
        legs.withColumns(frame_bounds)
        .where("first_frame <= last_second")
        .selectExpr(
            "*", f"explode(sequence(first_frame, last_second, {interval_s})) AS frame"
        )
    )
    leg_fraction = "(frame - t) / (following.t - t)"
    return frames.select(
        "id",
        from_epoch_seconds("frame").alias("frame_time"),
        "routeid",
        F.expr(
            f"if(frame = t, lat, lat + (following.lat - lat) * {leg_fraction}) AS lat"
        ),
        F.expr(
            f"if(frame = t, lon, lon + (following.lon - lon) * {leg_fraction}) AS lon"
        ),
        F.expr("frame <> t AS interpolated"),
    )
