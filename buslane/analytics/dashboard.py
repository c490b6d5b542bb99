"""Dashboard metrics. Each aggregates first, which keeps shuffles small for high-volume routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buslane.analytics.reports import (
    with_map_cell,
    service_date,
    with_epoch_seconds,
    filter_plausible_speed,
)
from buslane.functions.clock import MINUTE_S, floor_to, from_epoch_seconds
from buslane.functions.geo import CELL_COLUMNS
from buslane.lake import TableSpec
from buslane.operators.grains import aggregate_grouping_sets
from buslane.operators.keyed import keep_max_by_key
from buslane.runtime import broadcast_if_small, materialize

EXTRACT_GRAINS = {
    "total": (),
    "date": ("service_date",),
    "route": ("routeid",),
    "route_date": ("service_date", "routeid"),
    "route_date_direction": ("service_date", "routeid", "directionid"),
}

EXTRACT_TABLE = TableSpec(
    schema=(
        "grain string, service_date date, routeid bigint, directionid string, reports bigint, "
        "vehicles bigint, mean_kph double, predictable_share double"
    )
)

# Cells per degree. Each level divides the finest by a power of two, so its cells nest exactly.
ZOOM_LEVELS = (50, 200, 800)


def route_summary(reports: DataFrame) -> DataFrame:
    """Return the report count, distinct vehicles, and unfiltered mean and max speed per route."""
    return reports.groupBy("routeid").agg(
        F.count("*").alias("reports"),
        F.count_distinct("id").alias("vehicles"),
        F.avg("kph").alias("mean_kph"),
        F.max("kph").alias("max_kph"),
    )


def latest_positions(reports: DataFrame) -> DataFrame:
    """Return each vehicle's latest report with all columns. Null event times rank lowest."""
    return keep_max_by_key(reports, ["id"], ["event_time", "record_id"])


def filter_to_latest_timestamp(reports: DataFrame) -> DataFrame:
    """Keep only the reports at each vehicle's latest event time.

    Spark sorts whole rows to pick the latest, so this prefilter saves much time on a long history.
    """
    by_vehicle = reports.groupBy(F.col("id").alias("_id"))
    latest_times = materialize(by_vehicle.agg(F.max("event_time").alias("_last_time")))
    is_latest = F.expr("id <=> _id AND event_time <=> _last_time")
    return reports.join(broadcast_if_small(latest_times), is_latest, "left_semi")


def speed_over_time(reports: DataFrame, bucket_s: int = 5 * MINUTE_S) -> DataFrame:
    """Return the report count, distinct vehicles and mean speed per route and time bucket."""
    return (
        with_epoch_seconds(reports)
        .groupBy("routeid", floor_to("t", bucket_s).alias("bucket_start"))
        .agg(
            F.count("*").alias("reports"),
            F.count_distinct("id").alias("vehicles"),
            F.avg("kph").alias("mean_kph"),
        )
        .withColumn("bucket_start", from_epoch_seconds("bucket_start"))
    )


def build_rollup_extract(reports: DataFrame) -> DataFrame:
    """Build subtotals by date, route and direction, with exact vehicle counts at every grain."""
    per_vehicle = reports.groupBy(service_date(), "routeid", "directionid", "id").agg(
        F.count("*").alias("n"),
        F.sum("kph").alias("kph_sum"),
        F.count("predictable").alias("flagged"),
        F.count_if("predictable").alias("trusted"),
    )
    return aggregate_grouping_sets(
        per_vehicle,
        EXTRACT_GRAINS,
        F.sum("n").alias("reports"),
        F.count_distinct("id").alias("vehicles"),
        F.expr("sum(kph_sum) / sum(n) AS mean_kph"),
        F.expr("try_divide(sum(trusted), sum(flagged)) AS predictable_share"),
    )


def speed_profile(reports: DataFrame) -> DataFrame:
    """Compute each route's speed quartiles by hour of day, for weekdays and weekends.

    There are 121 plausible speeds, so exact percentiles need only a 121-bin histogram per group.
    """
    histogram = (
        filter_plausible_speed(reports)
        .where("event_time IS NOT NULL")
        .groupBy(
            "routeid",
            F.expr("weekday(event_time) >= 5 AS weekend"),
            F.expr("hour(event_time) AS hour_of_day"),
            "kph",
        )
        .agg(F.count("*").alias("n"))
    )
    profiles = histogram.groupBy("routeid", "weekend", "hour_of_day").agg(
        F.expr("sum(n) AS reports"),
        F.expr("sum(if(kph = 0, n, 0)) / sum(n) AS stopped_share"),
        F.expr("percentile(kph, array(0.25, 0.5, 0.75), n) AS quartiles"),
    )
    quartile_exprs = [f"quartiles[{i}] AS p{25 * (i + 1)}_kph" for i in range(3)]
    return profiles.selectExpr("* EXCEPT (quartiles)", *quartile_exprs)


def speed_heatmap(reports: DataFrame) -> DataFrame:
    """Compute traffic counts and mean speed per map cell at each zoom level."""
    max_zoom = max(ZOOM_LEVELS)
    visits = (
        with_map_cell(filter_plausible_speed(reports), max_zoom)
        .groupBy(*CELL_COLUMNS, "id", "routeid")
        .agg(F.count("*").alias("n"), F.sum("kph").alias("kph_sum"))
    )
    levels_sql = ", ".join(map(str, ZOOM_LEVELS))
    scaled_cols = {
        name: F.expr(f"int(floor({name} / ({max_zoom} / cells_per_degree)))")
        for name in CELL_COLUMNS
    }
    return (
        visits.selectExpr("*", f"explode(array({levels_sql})) AS cells_per_degree")
        .withColumns(scaled_cols)
        .groupBy("cells_per_degree", *CELL_COLUMNS)
        .agg(
            F.sum("n").alias("reports"),
            F.count_distinct("id").alias("vehicles"),
            F.count_distinct("routeid").alias("routes"),
            F.expr("sum(kph_sum) / sum(n) AS mean_kph"),
        )
    )


def find_bottlenecks(
    reports: DataFrame, top: int = 5, min_reports: int = 20
) -> DataFrame:
    """Return each route's slowest map cells, along with the route's overall mean speed."""
    cell_stats = (
        with_map_cell(filter_plausible_speed(reports))
        .groupBy("routeid", *CELL_COLUMNS)
        .agg(F.count("*").alias("reports"), F.sum("kph").alias("kph_sum"))
    )
    route_stats = cell_stats.groupBy("routeid").agg(
        F.expr("sum(kph_sum) / sum(reports) AS route_mean_kph")
    )
    speed_window = Window.partitionBy("routeid").orderBy("mean_kph", *CELL_COLUMNS)
    return (
        cell_stats.where(F.col("reports") >= min_reports)
        .withColumn("mean_kph", F.expr("kph_sum / reports"))
        .withColumn("slow_rank", F.row_number().over(speed_window))
        .where(F.col("slow_rank") <= top)
        .join(route_stats, "routeid")
        .select(
            "routeid",
            "slow_rank",
            *CELL_COLUMNS,
            "reports",
            "mean_kph",
            "route_mean_kph",
        )
    )


def detect_speed_anomalies(
    reports: DataFrame,
    bucket_s: int = 10 * MINUTE_S,
    min_reports: int = 10,
    mad_threshold: int = 3,
) -> DataFrame:
    """Find time buckets several median absolute deviations (MAD) below the route's median speed."""
    buckets = (
        with_epoch_seconds(filter_plausible_speed(reports))
        .groupBy("routeid", floor_to("t", bucket_s).alias("bucket_start"))
        .agg(F.count("*").alias("reports"), F.avg("kph").alias("mean_kph"))
        .where(F.col("reports") >= min_reports)
    )
    # Each window partition has one row per time bucket, regardless of the route's report volume.
    route_window = Window.partitionBy("routeid")
    return (
        buckets.withColumn("median_kph", F.median("mean_kph").over(route_window))
        .withColumn(
            "mad_kph", F.median(F.expr("abs(mean_kph - median_kph)")).over(route_window)
        )
        .where(f"mad_kph > 0 AND median_kph - mean_kph > {mad_threshold} * mad_kph")
        .withColumn("bucket_start", from_epoch_seconds("bucket_start"))
    )
