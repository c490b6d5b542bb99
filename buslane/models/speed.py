"""Predict speed from route, time and location."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buslane.analytics.reports import (
    MAX_PLAUSIBLE_KPH,
    filter_valid_positions,
    filter_plausible_speed,
)
from buslane.functions import geo
from buslane.models.backoff import BackoffModel

# Grid cells are about 110 m (block) and 45 m (spot), small enough to separate a stop from the road.
_MODEL = BackoffModel(
    levels=(
        ("routeid", "weekend", "hour"),
        ("block",),
        ("spot", "compass"),
        ("spot", "compass", "weekend", "day_part"),
    ),
    prior_rows=5,
)


def filter_valid_reports(reports: DataFrame) -> DataFrame:
    """Keep reports with a plausible speed, a valid position and a non-null event time."""
    return filter_valid_positions(filter_plausible_speed(reports)).where(
        "event_time IS NOT NULL"
    )


def fit(reports: DataFrame, path: str) -> None:
    _MODEL.fit(_with_features(filter_valid_reports(reports)), F.avg("kph"), path)


def score(reports: DataFrame, path: str) -> DataFrame:
    """Add ``predicted_kph`` without using the reports' observed speeds."""
    scored = _MODEL.score(_with_features(reports), path, "estimate")
    clamped_prediction = (
        f"least(greatest(estimate, 0), {MAX_PLAUSIBLE_KPH}) AS predicted_kph"
    )
    return scored.selectExpr(*reports.columns, clamped_prediction)


def _with_features(reports: DataFrame) -> DataFrame:
    return reports.withColumns(
        {
            "weekend": F.expr("weekday(event_time) >= 5"),
            "hour": F.expr("hour(event_time)"),
            "day_part": F.expr("hour(event_time) DIV 3"),
            "compass": F.expr(
                "if(heading BETWEEN 0 AND 360, (heading + 45) DIV 90 % 4, NULL)"
            ),
            "block": geo.position_cell_id(1000),
            "spot": geo.position_cell_id(2500),
        }
    )
