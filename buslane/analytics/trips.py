"""Sessionize vehicle reports into trips: continuous runs on one route in one direction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buslane.analytics.reports import with_epoch_seconds, vehicle_order
from buslane.functions.clock import from_epoch_seconds
from buslane.operators.ordered import KeyOrder

MAX_TRIP_GAP_S = 600


def filter_trip_reports(reports: DataFrame) -> DataFrame:
    """Return reports that have the timestamp and direction needed to assign them to a trip."""
    return with_epoch_seconds(reports).where("directionid IS NOT NULL")


def with_trip_boundaries(
    reports: DataFrame, order: KeyOrder, *extra_cols: str
) -> DataFrame:
    """Flag the first (``opens``) and last (``closes``) report of each trip.

    ``after_turn`` and ``before_turn`` mark boundaries where the vehicle changed direction on
    the same route, indicating that the actual start or end of the trip was observed.
    The output retains the ``previous`` and ``following`` structs, which include ``extra_cols``.
    """
    flags = {}
    for neighbour, boundary_col, turn_col in (
        ("previous", "opens", "after_turn"),
        ("following", "closes", "before_turn"),
    ):
        same_route = f"{neighbour}.routeid = routeid AND abs(t - {neighbour}.t) <= {MAX_TRIP_GAP_S}"
        flags[boundary_col] = F.expr(
            f"({same_route} AND {neighbour}.directionid = directionid) IS NOT TRUE"
        )
        flags[turn_col] = F.expr(
            f"({same_route} AND {neighbour}.directionid <> directionid) IS TRUE"
        )
    neighbour_cols = ("t", "routeid", "directionid", *extra_cols)
    return order.with_neighbours(reports, neighbour_cols, neighbour_cols).withColumns(
        flags
    )


def _aggregate_trips(reports: DataFrame, *aggregations: Column) -> DataFrame:
    trip_reports = filter_trip_reports(reports)
    order = vehicle_order(trip_reports)
    numbered = order.with_running_sum(
        with_trip_boundaries(trip_reports, order), "trip_no", F.expr("int(opens)")
    )
    return numbered.groupBy("id", "trip_no", "routeid", "directionid").agg(
        *aggregations
    )


def vehicle_trips(reports: DataFrame) -> DataFrame:
    """Return one summary row per trip, numbered sequentially for each vehicle."""
    return _aggregate_trips(
        reports,
        from_epoch_seconds(F.min("t")).alias("start_time"),
        from_epoch_seconds(F.max("t")).alias("end_time"),
        F.count("*").alias("reports"),
        F.avg("kph").alias("mean_kph"),
    ).withColumn("trip_no", F.col("trip_no").cast("int"))


def running_times(reports: DataFrame) -> DataFrame:
    """Compute duration statistics per route and direction for fully observed trips.

    Durations are whole seconds, so exact percentiles only store one count per distinct duration.
    """
    complete_trips = _aggregate_trips(
        reports,
        F.expr("max(t) - min(t) AS seconds"),
        F.expr("bool_or(after_turn) AND bool_or(before_turn) AS complete"),
    ).where("complete")
    return complete_trips.groupBy("routeid", "directionid").agg(
        F.count("*").alias("trips"),
        F.avg("seconds").alias("mean_s"),
        F.percentile("seconds", 0.5).alias("p50_s"),
        F.percentile("seconds", 0.9).alias("p90_s"),
        F.max("seconds").alias("max_s"),
    )
