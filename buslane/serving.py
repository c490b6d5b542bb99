"""Serving layer that exposes the lake's report table to SQL users and the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buslane.analytics import dashboard
from buslane.cdc.apply import read_reports
from buslane.cdc.envelope import to_source_types
from buslane.functions.clock import DAY_S, SECOND_MS
from buslane.lake import LakeTable
from buslane.runtime import temporary_stages
from buslane.sources import parquet

# The serving table's columns, in order.
SERVING_COLUMNS = (
    "record_id",
    "id",
    "routeid",
    "directionid",
    "kph",
    "predictable",
    "secssincereport",
    "heading",
    "lat",
    "lon",
    "leadingvehicleid",
    "event_time",
)

SERVING_VIEW = "bus_status_serving"

_DAILY_ROUTE_METRICS_SQL = """
    SELECT routeid, event_time AS service_date, count(*) AS reports,
           count(DISTINCT id) AS vehicles, avg(kph) AS mean_kph, max(kph) AS max_kph
    FROM IDENTIFIER(:view)
    GROUP BY routeid, event_time
"""


def to_serving_rows(lake_df: DataFrame) -> DataFrame:
    """Select the serving columns, converting event_time to a UTC date."""
    event_date = F.date_from_unix_date(
        F.floor(F.col("event_time") / (DAY_S * SECOND_MS)).try_cast("int")
    )
    return lake_df.withColumn("event_time", event_date).select(*SERVING_COLUMNS)


def publish(table: LakeTable, view_name: str = SERVING_VIEW) -> DataFrame:
    """Register the current snapshot as a temporary view in the table's session."""
    to_serving_rows(read_reports(table)).createOrReplaceTempView(view_name)
    return table.spark.table(view_name)


def register_live_view(table: LakeTable, view_name: str = SERVING_VIEW) -> str:
    """Register a global temporary view of a table being loaded and return its qualified name.

    The view is refreshed on each commit made through ``table``, before old data is cleaned up.
    """

    def refresh_view(*_: object) -> None:
        to_serving_rows(read_reports(table)).createOrReplaceGlobalTempView(view_name)

    refresh_view()
    table.followers.append(refresh_view)
    return f"{table.spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"


def refresh_dashboard(table: LakeTable, path: str) -> dict[str, DataFrame]:
    """Write the three dashboard tables from a single lake snapshot to a new folder."""
    lake_df = read_reports(table)
    reports_df = to_source_types(lake_df)
    with temporary_stages():
        latest_df = dashboard.latest_positions(
            dashboard.filter_to_latest_timestamp(lake_df.where("id IS NOT NULL"))
        )
        dashboard_tables = {
            "route_summary": dashboard.route_summary(reports_df),
            "latest_positions": to_source_types(latest_df),
            "speed_over_time": dashboard.speed_over_time(reports_df),
        }
        return {
            name: parquet.save(df, f"{path}/{name}")
            for name, df in dashboard_tables.items()
        }


def compute_daily_route_metrics(
    spark: SparkSession, view_name: str = SERVING_VIEW
) -> DataFrame:
    """Aggregate the serving view into report counts, vehicle counts and speeds by route and day."""
    return spark.sql(_DAILY_ROUTE_METRICS_SQL, args={"view": view_name})
