"""Bounded-size summaries for interactive use: sketches, heavy hitters and a weighted sample."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buslane.analytics.reports import with_map_cell, service_date
from buslane.functions.geo import CELL_COLUMNS
from buslane.operators.grains import aggregate_grouping_sets
from buslane.runtime import broadcast_if_small, materialize

# 2^14 registers give a standard error of 0.8 percent in at most 16 KB.
SKETCH_LOG_SIZE = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

VEHICLE_GRAINS = {
    "route_date": ("routeid", "service_date"),
    "route": ("routeid",),
    "date": ("service_date",),
    "total": (),
}


def build_vehicle_sketches(reports: DataFrame) -> DataFrame:
    """Return the report count and a HyperLogLog sketch of vehicle IDs per route and day."""
    per_vehicle = (
        reports.where("event_time IS NOT NULL")
        .groupBy("routeid", service_date(), "id")
        .count()
    )
    return per_vehicle.groupBy("routeid", "service_date").agg(
        F.sum("count").alias("reports"),
        F.hll_sketch_agg("id", SKETCH_LOG_SIZE).alias("sketch"),
    )


def estimate_active_vehicles(sketches: DataFrame) -> DataFrame:
    """Merge the sketches to estimate distinct vehicles by route, by day, by both and overall."""
    return aggregate_grouping_sets(
        sketches,
        VEHICLE_GRAINS,
        F.sum("reports").alias("reports"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_vehicles"),
    )


def estimate_route_quantiles(
    reports: DataFrame,
    metrics: Sequence[str] = ("kph", "secssincereport"),
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Estimate percentiles per route and metric, using sketches merged across tasks."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = reports.groupBy("routeid").agg(
        F.count("*").alias("reports"),
        *[
            F.percentile_approx(metric, fractions, QUANTILE_ACCURACY).alias(metric)
            for metric in metrics
        ],
    )
    stack_rows = [
        f"'{metric}', {percentile}, reports, {metric}[{i}]"
        for metric in metrics
        for i, percentile in enumerate(percentiles)
    ]
    return quantiles.selectExpr(
        "routeid",
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (metric, pct, reports, estimate)",
    )


def find_busiest_cells(reports: DataFrame, share_denominator: int = 500) -> DataFrame:
    """Return the map cells that contain at least ``1 / share_denominator`` of all reports.

    Map-side aggregation of the per-cell counts costs no more than a sketch would, so
    ``approx_reports`` is exact despite its name.
    """
    counts = (
        with_map_cell(reports)
        .groupBy(*CELL_COLUMNS)
        .agg(F.count("*").alias("approx_reports"))
    )
    total = counts.agg(F.sum("approx_reports")).scalar()
    return counts.withColumn("total_reports", total).where(
        f"approx_reports * {share_denominator} >= total_reports"
    )


def sample_by_route(
    reports: DataFrame, sample_size: int = 200, oversampling: float = 3.0
) -> DataFrame:
    """Draw a deterministic uniform sample per route, with weights that sum to its report count.

    Uses bottom-k sampling on the hash of ``record_id``. Rows above a hash threshold are filtered
    out before sorting. In the very unlikely case that this leaves a route with too few rows, the
    threshold is doubled and the sampling is retried.
    """
    totals = materialize(reports.groupBy("routeid").agg(F.count("*").alias("total")))
    expected_count = (
        totals.agg(F.sum(F.least("total", F.lit(sample_size)))).first()[0] or 0
    )
    hashed = reports.join(broadcast_if_small(totals), "routeid").withColumn(
        "ticket", F.expr(f"shiftrightunsigned(xxhash64(record_id), 11) / {1 << 53}")
    )
    hash_window = Window.partitionBy("routeid").orderBy("ticket", "record_id")
    while True:
        sample = materialize(
            hashed.where(F.col("ticket") * F.col("total") < oversampling * sample_size)
            .withColumn("place", F.row_number().over(hash_window))
            .where(F.col("place") <= sample_size)
            .selectExpr(
                *("record_id", "routeid", "id", "kph", "lat", "lon", "event_time"),
                f"total / least(total, {sample_size}) AS weight",
            )
        )
        if sample.count() == expected_count:
            return sample
        oversampling *= 2
