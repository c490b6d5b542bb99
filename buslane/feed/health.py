"""Health metrics for the vehicle feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buslane.feed import answers
from buslane.functions.clock import (
    HOUR_S,
    SECOND_MS,
    epoch_millis,
    floor_to,
    from_epoch_millis,
)
from buslane.operators.ordered import KeyOrder
from buslane.runtime import materialize


def poll_health(polls: DataFrame) -> DataFrame:
    """Compute failed, malformed and empty poll counts and the longest data gap per URL and hour."""
    poll_results = materialize(
        answers.with_elements(polls)
        .select(
            "url",
            "poll_id",
            epoch_millis("polled_at").alias("at_ms"),
            F.expr(f"NOT http_status <=> {answers.HTTP_OK} AS failed"),
            F.array_size("elements").alias("elements"),
        )
        .distinct()
    )
    valid_polls = KeyOrder(poll_results, ["url"], ["at_ms", "poll_id"]).with_neighbours(
        poll_results.where("elements IS NOT NULL"), previous=["at_ms"]
    )
    hour_start = from_epoch_millis(floor_to("at_ms", HOUR_S * SECOND_MS))
    return (
        valid_polls.unionByName(
            poll_results.where("elements IS NULL"), allowMissingColumns=True
        )
        .groupBy("url", hour_start.alias("hour_start"))
        .agg(
            F.count("*").alias("polls"),
            F.count_if("failed").alias("failed"),
            F.expr("count_if(NOT failed AND elements IS NULL) AS malformed"),
            F.expr("count_if(elements = 0) AS empty_polls"),
            F.expr("coalesce(sum(elements), 0) AS elements"),
            F.expr("max(at_ms - previous.at_ms) AS longest_gap_ms"),
        )
    )
