"""Predict a bus's remaining travel time to the end of its route."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buslane.analytics import trips
from buslane.analytics.reports import vehicle_order
from buslane.functions import geo
from buslane.models.backoff import BackoffModel

_MODEL = BackoffModel(
    levels=(
        ("elapsed_band",),
        ("routeid", "elapsed_band"),
        ("routeid", "bound", "district"),
        ("routeid", "bound", "block"),
    ),
    prior_rows=2,
)

_ELAPSED_BAND_S = 120


def build_examples(reports: DataFrame) -> DataFrame:
    """Build examples with ``remaining_s`` and ``trip_end`` from trips observed to completion.

    To avoid leakage, features use only the report itself and its trip's start time.
    """
    trip_reports = trips.filter_trip_reports(reports)
    order = vehicle_order(trip_reports)
    with_boundaries = trips.with_trip_boundaries(trip_reports, order)
    with_start = order.with_filled(
        with_boundaries, "began", F.expr("if(opens, t, NULL)")
    )
    last_report = F.expr("if(closes, struct(t, event_time, before_turn), NULL)")
    completed = order.with_filled(
        with_start, "last", last_report, backwards=True
    ).where("last.before_turn")
    return completed.select(
        "record_id",
        "routeid",
        F.expr("last.t - t AS remaining_s"),
        F.expr("last.event_time AS trip_end"),
        F.expr(f"(t - began) DIV {_ELAPSED_BAND_S} AS elapsed_band"),
        # directionid has the format route_bound_branch. Drop the branch, as branches mostly overlap.
        F.expr("substring_index(directionid, '_', 2) AS bound"),
        geo.position_cell_id(100).alias("district"),
        geo.position_cell_id(400).alias("block"),
    )


def fit(train_df: DataFrame, path: str) -> None:
    """Fit and save the model, averaging square roots to limit the effect of rare long layovers."""
    _MODEL.fit(train_df, F.expr("pow(avg(sqrt(remaining_s)), 2)"), path)


def score(df: DataFrame, path: str) -> DataFrame:
    """Add ``predicted_s``, the predicted remaining travel time in seconds."""
    scored = _MODEL.score(df, path, "predicted_s")
    return scored.withColumn("predicted_s", F.expr("greatest(predicted_s, 0)"))
