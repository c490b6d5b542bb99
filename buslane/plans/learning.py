"""Jobs that train, save and apply models. Forecasts are scored only on later, held-out reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buslane.functions.clock import utc_literal
from buslane.models import arrival, reliability, shapes, speed, traffic_kinds
from buslane.runtime import materialize, create_work_folder
from buslane.sources import archive, parquet

DEFAULT_CUTOFF = datetime(2024, 3, 4)


def _split_train_test(
    df: DataFrame, time_col: str, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = F.col(time_col) < utc_literal(cutoff)
    return df.where(is_before_cutoff), df.where(~is_before_cutoff)


def speed_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Train a speed model on route, location and time, and score reports from the cutoff onward."""
    train_df, test_df = _split_train_test(
        archive.reports(spark, data_dir), "event_time", cutoff
    )
    model_path = create_work_folder(spark, "speed-model").path
    speed.fit(train_df, model_path)
    predictions = speed.score(speed.filter_valid_reports(test_df), model_path)
    return predictions.select("record_id", "routeid", "kph", "predicted_kph")


def trip_arrival_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict remaining trip time with a model trained on trips that ended before the cutoff."""
    examples = materialize(arrival.build_examples(archive.reports(spark, data_dir)))
    train_df, test_df = _split_train_test(examples, "trip_end", cutoff)
    model_path = create_work_folder(spark, "arrival-model").path
    arrival.fit(train_df, model_path)
    return arrival.score(test_df, model_path).select(
        "record_id", "remaining_s", "predicted_s"
    )


def predictable_classifier(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Train a classifier for reports the feed flags as unpredictable, and score later reports."""
    train_df, test_df = _split_train_test(
        archive.reports(spark, data_dir), "event_time", cutoff
    )
    model_path = create_work_folder(spark, "reliability-model").path
    reliability.fit(train_df, model_path)
    return reliability.score(test_df, model_path).select(
        "record_id", "predictable", "risk"
    )


def cell_speed_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster grid cells into four traffic types by speed distribution."""
    distributions = materialize(
        traffic_kinds.compute_speed_distributions(archive.reports(spark, data_dir))
    )
    model_path = create_work_folder(spark, "traffic-kinds").path
    traffic_kinds.fit(distributions, model_path)
    return traffic_kinds.assign_clusters(distributions, model_path)


def route_shape_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a polyline per route and direction, and save it as numbered vertices."""
    polylines = shapes.infer_shapes(archive.reports(spark, data_dir))
    return parquet.save(polylines, create_work_folder(spark, "shapes").path)


def route_shape_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snap each geolocated report to an inferred route polyline and return its distance along it."""
    polylines = route_shape_lines(spark, data_dir)
    return shapes.snap_to_shapes(archive.reports(spark, data_dir), polylines)
