"""Data quality metrics for the report table and the devices that feed it."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buslane.analytics.reports import (
    MAX_PLAUSIBLE_KPH,
    service_date,
    with_epoch_seconds,
)
from buslane.functions import geo
from buslane.functions.clock import epoch_seconds, from_epoch_seconds
from buslane.schemas import REPORT_FIELDS, ReportField

STALE_AFTER_S = 90


def profile_columns(reports: DataFrame) -> DataFrame:
    """Compute the null count, exact distinct count and value range per day and column.

    Pre-aggregating by (day, column, value) distributes each day across all tasks.
    """
    unpivoted = reports.select(
        service_date(), F.inline(F.array(*map(_to_typed_value, REPORT_FIELDS)))
    )
    value_counts = unpivoted.groupBy(
        "service_date", "column_no", "whole", "real", "text"
    ).count()
    value_sql = "coalesce(double(whole), real, double(length(text)))"
    profile = value_counts.groupBy("service_date", "column_no").agg(
        F.expr("sum(count) AS row_count"),
        F.expr(f"sum(if({value_sql} IS NULL, count, 0)) AS null_count"),
        F.expr(f"count({value_sql}) AS distinct_count"),
        F.expr(f"min({value_sql}) AS min_value"),
        F.expr(f"max({value_sql}) AS max_value"),
    )
    column_names_sql = ", ".join(f"'{field.column}'" for field in REPORT_FIELDS)
    return profile.selectExpr(
        "service_date",
        f"array({column_names_sql})[column_no] AS column_name",
        "* EXCEPT (service_date, column_no)",
    )


def _to_typed_value(field: ReportField) -> Column:
    """Store a value in one of three typed struct fields, as large IDs lose precision as doubles."""
    struct_types = {"whole": "bigint", "real": "double", "text": "string"}
    target_name = {"double": "real", "string": "text"}.get(field.source_type, "whole")
    is_timestamp = field.source_type == "timestamp_ntz"
    value = (
        epoch_seconds(field.column)
        if is_timestamp
        else F.expr(f"{struct_types[target_name]}({field.column})")
    )
    struct_fields = [
        (
            value.alias(name)
            if name == target_name
            else F.expr(f"{data_type}(NULL) AS {name}")
        )
        for name, data_type in struct_types.items()
    ]
    return F.struct(
        F.expr(f"{REPORT_FIELDS.index(field)} AS column_no"), *struct_fields
    )


def device_quality(reports: DataFrame) -> DataFrame:
    """Return counts by fault type and the share of fault-free reports per vehicle and day."""
    faults = {
        "stale": F.expr(f"secssincereport > {STALE_AFTER_S}"),
        "bad_position": ~geo.is_valid_position(),
        "bad_speed": F.expr(f"kph NOT BETWEEN 0 AND {MAX_PLAUSIBLE_KPH}"),
        "bad_heading": F.expr("heading IS NULL OR heading NOT BETWEEN 0 AND 359"),
        "unpredictable": F.expr("predictable IS FALSE"),
    }
    return reports.groupBy("id", service_date()).agg(
        F.count("*").alias("reports"),
        *[F.count_if(condition).alias(name) for name, condition in faults.items()],
        (F.count_if(~reduce(or_, faults.values())) / F.count("*")).alias("clean_share"),
    )


def deduplicate_gps_fixes(reports: DataFrame) -> DataFrame:
    """Return one row per GPS fix, with the fix time and the values from its first report."""
    by_fix = with_epoch_seconds(reports).groupBy(
        "id", F.expr("t - secssincereport AS taken"), "lat", "lon"
    )
    return by_fix.agg(
        F.min("record_id").alias("first_record"),
        F.min_by("routeid", "record_id").alias("routeid"),
        F.min_by("kph", "record_id").alias("kph"),
        F.count("*").alias("reports"),
        F.max("event_time").alias("last_seen"),
    ).select(
        F.col("first_record").alias("record_id"),
        "id",
        from_epoch_seconds("taken").alias("fix_time"),
        "lat",
        "lon",
        "routeid",
        "kph",
        "reports",
        "last_seen",
    )
