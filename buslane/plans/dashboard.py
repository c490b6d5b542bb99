"""Dashboard metrics, data quality checks and approximate aggregates over the report history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buslane.analytics import dashboard, estimates, quality
from buslane.lake import LakeTable
from buslane.runtime import create_work_folder
from buslane.sources import archive, parquet


def route_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute report count, vehicle count, and mean and maximum speed per route."""
    return dashboard.route_summary(archive.reports(spark, data_dir))


def latest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's latest report for display on the map."""
    return dashboard.latest_positions(archive.reports(spark, data_dir))


def route_speed_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute report count, vehicle count and mean speed per route in five-minute buckets."""
    return dashboard.speed_over_time(archive.reports(spark, data_dir))


def dashboard_rollup_extract(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Overwrite the dashboard extract with a rollup by date, route and direction."""
    path = table_path or create_work_folder(spark, "extract").path
    extract = LakeTable(spark, path, dashboard.EXTRACT_TABLE)
    extract.overwrite(dashboard.build_rollup_extract(archive.reports(spark, data_dir)))
    return extract.read()


def route_speed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's typical speeds by hour of day, for weekdays and weekends."""
    return dashboard.speed_profile(archive.reports(spark, data_dir))


def speed_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic volume and mean speed per grid cell at three zoom levels."""
    return dashboard.speed_heatmap(archive.reports(spark, data_dir))


def route_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five slowest locations on each route."""
    return dashboard.find_bottlenecks(archive.reports(spark, data_dir))


def route_speed_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect ten-minute windows in which a route's speed was far below its baseline."""
    return dashboard.detect_speed_anomalies(archive.reports(spark, data_dir))


def report_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's nulls, distinct values and range per day to detect bad loads."""
    return quality.profile_columns(archive.reports(spark, data_dir))


def vehicle_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize stale, mislocated and implausible reports per GPS device and day."""
    return quality.device_quality(archive.reports(spark, data_dir))


def distinct_gps_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reports to one row per GPS fix."""
    return quality.deduplicate_gps_fixes(archive.reports(spark, data_dir))


def approx_active_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a vehicle sketch per route and day, then roll them up to estimate distinct vehicles."""
    sketches = estimates.build_vehicle_sketches(archive.reports(spark, data_dir))
    return estimates.estimate_active_vehicles(
        parquet.save(sketches, create_work_folder(spark, "sketches").path)
    )


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of speed and GPS fix age per route."""
    return estimates.estimate_route_quantiles(archive.reports(spark, data_dir))


def approx_busiest_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the grid cells that account for at least one in 500 reports."""
    return estimates.find_busiest_cells(archive.reports(spark, data_dir))


def route_sample_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted sample of up to 200 reports per route."""
    return estimates.sample_by_route(archive.reports(spark, data_dir))
