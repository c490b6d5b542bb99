"""Track simplification for rendering, using the Douglas-Peucker algorithm (1973).

A segment is split at its farthest point until all points are within the tolerance. Segments that
fit in one task are simplified locally. Longer ones are split by the same rule using a distributed
aggregation, so partition boundaries never cause a point to be retained.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buslane.analytics.reports import (
    filter_valid_positions,
    service_date,
    with_epoch_seconds,
)
from buslane.functions.clock import from_epoch_seconds
from buslane.functions.geo import METRES_PER_DEGREE
from buslane.operators.ordered import KeyOrder
from buslane.runtime import broadcast_if_small, materialize

POINTS_PER_TASK = 100_000

# Break near-ties in distance by boosting points near the temporal midpoint by up to this fraction.
# This splits a zigzag in half instead of removing one point per pass.
_MIDPOINT_BONUS = 0.02

_TRACK_KEYS = ["id", "service_date"]
_SEGMENT_KEYS = [*_TRACK_KEYS, "segment"]


def simplify_tracks(
    reports: DataFrame, tolerance_m: float = 50, points_per_task: int = POINTS_PER_TASK
) -> DataFrame:
    """Return the reports needed to draw each vehicle's daily track to within the tolerance."""
    track = with_epoch_seconds(filter_valid_positions(reports)).select(
        "record_id", "id", service_date(), "t", "lat", "lon"
    )
    order = KeyOrder(track, _TRACK_KEYS, ["t", "record_id"])
    points = order.with_first(track, "first_lat", F.col("lat")).selectExpr(
        *track.columns,
        f"{METRES_PER_DEGREE} * lon * cos(radians(first_lat)) AS x",
        f"{METRES_PER_DEGREE} * lat AS y",
        "false AS is_copy",
    )
    group_keys = _TRACK_KEYS
    if order.heavy_keys:
        points = _split_long_segments(points, tolerance_m, points_per_task)
        group_keys = _SEGMENT_KEYS
    is_start = (
        F.row_number().over(Window.partitionBy(*group_keys).orderBy("t", "record_id"))
        == 1
    )
    points = points.withColumn("opens", is_start).sortWithinPartitions(
        *group_keys, "t", "record_id"
    )
    simplified = points.mapInArrow(_make_simplifier(tolerance_m), points.schema).where(
        "NOT is_copy"
    )
    return simplified.select(
        "record_id",
        "id",
        "service_date",
        from_epoch_seconds("t").alias("event_time"),
        "lat",
        "lon",
    )


def _split_long_segments(
    points: DataFrame, tolerance_m: float, max_points: int
) -> DataFrame:
    """Split until each ``segment`` fits in a task, copying split points into the next segment."""
    sort_key = "struct(t, record_id)"
    point = "struct(t, record_id, x, y)"
    agg_exprs = f"min({point}) AS a", f"max({point}) AS b", "count(*) AS size"
    points = points.withColumn("segment", F.lit(-(2**63)))
    finished_dfs = []
    while True:
        segment_stats = points.groupBy(*_SEGMENT_KEYS).agg(*map(F.expr, agg_exprs))
        oversized = materialize(segment_stats.where(f"size > {max(max_points, 2)}"))
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, [points, *finished_dfs])
        oversized = broadcast_if_small(oversized)
        columns = points.columns
        finished_dfs.append(points.join(oversized, _SEGMENT_KEYS, "left_anti"))
        scored = points.join(oversized, _SEGMENT_KEYS).selectExpr(
            "*",
            "b.x - a.x AS dx",
            "b.y - a.y AS dy",
            "((x - a.x) * dx + (y - a.y) * dy) / greatest(dx * dx + dy * dy, 1e-18) AS ahead",
            "greatest(0D, least(ahead, 1D)) AS along",
            "hypot(x - a.x - along * dx, y - a.y - along * dy) AS distance",
            "(t - a.t) / greatest(b.t - a.t, 1) AS elapsed",
            f"distance * (1 + {4 * _MIDPOINT_BONUS}D * elapsed * (1 - elapsed)) AS claim",
        )
        candidates = scored.where(F.col("distance") > tolerance_m).groupBy(
            *_SEGMENT_KEYS
        )
        splits = materialize(
            candidates.agg(
                F.expr(f"min_by({sort_key}, struct(-claim, {sort_key})) AS far")
            )
        )
        sides_sql = f"""CASE WHEN {sort_key} = far THEN array(false, true)
                         ELSE array(({sort_key} > far) IS TRUE) END"""
        updated_cols = {
            "segment": F.expr("if(onward, far.record_id, segment)"),
            "is_copy": F.expr("is_copy OR onward AND record_id = far.record_id"),
        }
        points = materialize(
            scored.join(broadcast_if_small(splits), _SEGMENT_KEYS, "left")
            .where("far IS NOT NULL OR record_id IN (a.record_id, b.record_id)")
            .withColumn("onward", F.explode(F.expr(sides_sql)))
            .withColumns(updated_cols)
            .select(*columns)
        )


def _make_simplifier(
    tolerance_m: float,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the ``mapInArrow`` function as a closure, so executors do not need this package."""

    def simplify_table(points: pa.Table) -> list[pa.RecordBatch]:
        """Simplify many tracks at once. Each pass splits all pending segments at their farthest point."""
        coords = points["x"].to_numpy() + 1j * points["y"].to_numpy()
        is_start = points["opens"].to_numpy()
        times = points["t"].to_numpy()
        keep_mask = is_start | np.append(is_start[1:], True)
        pending = np.flatnonzero(~keep_mask)
        while len(pending := pending[~keep_mask[pending]]):
            anchors = np.flatnonzero(keep_mask)
            segment = np.searchsorted(anchors, pending)
            start = coords[anchors[segment - 1]]
            chord = coords[anchors[segment]] - start
            offset = coords[pending] - start
            projection = (offset * chord.conj()).real / np.maximum(
                np.abs(chord) ** 2, 1e-18
            )
            distance = np.abs(offset - np.clip(projection, 0, 1) * chord)
            start_time = times[anchors[segment - 1]]
            end_time = times[anchors[segment]]
            time_fraction = (times[pending] - start_time) / np.maximum(
                end_time - start_time, 1
            )
            bonus = 1 + 4 * _MIDPOINT_BONUS * time_fraction * (1 - time_fraction)
            score = np.where(distance > tolerance_m, distance * bonus, 0)

            is_first = np.diff(segment, prepend=-1) != 0
            max_score = np.maximum.reduceat(score, np.flatnonzero(is_first))
            max_score = max_score[np.cumsum(is_first) - 1]
            needs_split = max_score > 0
            maxima = np.flatnonzero(needs_split & (score == max_score))
            keep_mask[pending[maxima[np.diff(segment[maxima], prepend=-1) != 0]]] = True
            pending = pending[needs_split]
        return points.filter(keep_mask).to_batches()

    def simplify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            starts = np.flatnonzero(batch["opens"].to_numpy(zero_copy_only=False))
            if len(starts) and (buffer or starts[-1]):
                yield from simplify_table(
                    pa.Table.from_batches([*buffer, batch[: starts[-1]]])
                )
                buffer, batch = [], batch[starts[-1] :]
            buffer.append(batch)
        if buffer:
            yield from simplify_table(pa.Table.from_batches(buffer))

    return simplify_batches
