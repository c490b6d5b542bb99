"""Report filters and derived columns shared by the analytics modules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buslane.functions import geo
from buslane.functions.clock import epoch_seconds
from buslane.operators.ordered import KeyOrder

MAX_PLAUSIBLE_KPH = 120


def service_date() -> Column:
    return F.expr("CAST(event_time AS DATE) AS service_date")


def filter_plausible_speed(reports: DataFrame) -> DataFrame:
    """Keep reports with a plausible speed, excluding device error values."""
    return reports.where(f"kph BETWEEN 0 AND {MAX_PLAUSIBLE_KPH}")


def filter_valid_positions(reports: DataFrame) -> DataFrame:
    """Keep reports with a valid position."""
    return reports.where(geo.is_valid_position())


def with_map_cell(
    reports: DataFrame, cells_per_degree: int = geo.CELLS_PER_DEGREE
) -> DataFrame:
    """Keep reports with a valid position and add their map cell columns."""
    return filter_valid_positions(reports).withColumns(geo.map_cell(cells_per_degree))


def with_epoch_seconds(reports: DataFrame) -> DataFrame:
    """Keep reports with a non-null event time and add it as epoch seconds in ``t``."""
    return reports.where("event_time IS NOT NULL").withColumn(
        "t", epoch_seconds("event_time")
    )


def vehicle_order(timed_reports: DataFrame) -> KeyOrder:
    """Return the time ordering of each vehicle's reports, with ``record_id`` as the tiebreaker."""
    return KeyOrder(timed_reports, ["id"], ["t", "record_id"])
