"""Tests for estimates, sampling and track simplification against exact results and error bounds."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from buslane.analytics import estimates
from buslane.analytics.simplify import simplify_tracks
from buslane.operators.ordered import HEAVY_KEY_ROWS_SETTING
from buslane.sources import archive
from tests.builders import make_df, report
from tests.comparison import collect_sorted_rows
from tests.rough_archive import generate_dirty_tables


@pytest.fixture(params=["sample", "rough"])
def reports(request, spark, sample_dir):
    if request.param == "sample":
        return archive.reports(spark, sample_dir)
    return make_df(spark, "bus_status", generate_dirty_tables()["bus_status"])


def is_located(row: dict) -> bool:
    return (
        abs(row["lat"]) <= 90
        and abs(row["lon"]) <= 180
        and (row["lat"], row["lon"]) != (0, 0)
    )


def group_rows(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def test_vehicle_estimates_at_every_grain(reports):
    vehicle_ids_by_group = defaultdict(list)
    for row in reports.where("event_time IS NOT NULL").toArrow().to_pylist():
        route = row["routeid"]
        date = row["event_time"].date()
        grains = (
            ("route_date", route, date),
            ("route", route, None),
            ("date", None, date),
        )
        for group in (*grains, ("total", None, None)):
            vehicle_ids_by_group[group].append(row["id"])
    estimate_rows = collect_sorted_rows(
        estimates.estimate_active_vehicles(estimates.build_vehicle_sketches(reports))
    )
    assert len(estimate_rows) == len(vehicle_ids_by_group)
    for *group, count, approx_vehicles in estimate_rows:
        vehicle_ids = vehicle_ids_by_group[tuple(group)]
        assert count == len(vehicle_ids)
        assert approx_vehicles == pytest.approx(len(set(vehicle_ids)), rel=0.05, abs=2)


def test_vehicle_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    reports_df = spark.range(400_000).selectExpr(
        "id % 3 AS routeid",
        "id DIV 2 AS id",
        "TIMESTAMP_NTZ '2024-03-01 00:00' AS event_time",
    )
    sketches_df = estimates.build_vehicle_sketches(reports_df)
    assert sketches_df.agg(F.max(F.length("sketch"))).first()[0] < 17_000
    total = (
        estimates.estimate_active_vehicles(sketches_df).where("grain = 'total'").first()
    )
    assert total.approx_vehicles == pytest.approx(200_000, rel=0.03)


def test_quantile_rank_error_is_at_most_one_percent(reports):
    rows_by_route = group_rows(
        reports.toArrow().to_pylist(), lambda row: row["routeid"]
    )
    estimate_rows = collect_sorted_rows(
        estimates.estimate_route_quantiles(reports.repartition(7))
    )
    assert len(estimate_rows) == 6 * len(rows_by_route)
    for route, metric, percentile, count, estimate in estimate_rows:
        values = np.array([row[metric] for row in rows_by_route[route]])
        assert count == len(values) and estimate in values
        assert (values <= estimate).sum() >= (percentile - 1) * count / 100 - 1
        assert (values < estimate).sum() <= (percentile + 1) * count / 100 + 1


def test_busiest_cells_match_exact_counts(reports):
    located_rows = filter(is_located, reports.toArrow().to_pylist())
    cell_counts = Counter(
        (math.floor(row["lat"] * 200), math.floor(row["lon"] * 200))
        for row in located_rows
    )
    total = cell_counts.total()
    expected = [
        (*cell, count, total)
        for cell, count in cell_counts.items()
        if count >= total / 500
    ]
    assert collect_sorted_rows(estimates.find_busiest_cells(reports)) == sorted(
        expected
    )


def test_stratified_sample_has_target_size_and_is_unbiased_and_deterministic(reports):
    rows_by_route = group_rows(
        reports.toArrow().to_pylist(), lambda row: row["routeid"]
    )
    sample_df = estimates.sample_by_route(reports)
    samples_by_route = group_rows(
        sample_df.toArrow().to_pylist(), lambda row: row["routeid"]
    )
    for route, rows in rows_by_route.items():
        assert len({row["record_id"] for row in samples_by_route[route]}) == min(
            len(rows), 200
        )
        assert sum(row["weight"] for row in samples_by_route[route]) == pytest.approx(
            len(rows)
        )
        for column in ("kph", "record_id") if len(rows) > 200 else ():
            population_values = [row[column] - rows[0][column] for row in rows]
            sample_values = [
                row[column] - rows[0][column] for row in samples_by_route[route]
            ]
            assert abs(
                np.mean(sample_values) - np.mean(population_values)
            ) <= 0.4 * np.std(population_values)
    low_oversampling_df = estimates.sample_by_route(
        reports.repartition(5), oversampling=0.6
    )
    assert collect_sorted_rows(low_oversampling_df) == collect_sorted_rows(sample_df)


def offsets(points: np.ndarray) -> np.ndarray:
    """Return each point's distance from the segment joining the first and last points."""
    chord = points[-1] - points[0]
    relative = points - points[0]
    fraction = (
        np.clip(relative @ chord / (chord @ chord), 0, 1)
        if chord.any()
        else 0 * relative[:, 0]
    )
    return np.linalg.norm(relative - np.outer(fraction, chord), axis=1)


def douglas_peucker_count(points: np.ndarray) -> int:
    distances = offsets(points)
    farthest_index = distances.argmax()
    if distances[farthest_index] <= 50:
        return min(len(points), 2)
    return (
        douglas_peucker_count(points[: farthest_index + 1])
        + douglas_peucker_count(points[farthest_index:])
        - 1
    )


def check_simplification(reports_df, simplified_df) -> float:
    """Assert the 50 m tolerance and return the retained point count relative to Douglas-Peucker."""
    retained_ids = [
        record_id
        for (record_id,) in collect_sorted_rows(simplified_df.select("record_id"))
    ]
    assert len(retained_ids) == len(set(retained_ids))
    retained_ids = set(retained_ids)
    rows = [
        row
        for row in reports_df.toArrow().to_pylist()
        if row["event_time"] and is_located(row)
    ]
    rows.sort(key=lambda row: (row["event_time"], row["record_id"]))
    reference_count = 0
    for track in group_rows(
        rows, lambda row: (row["id"], row["event_time"].date())
    ).values():
        lon_scale = math.cos(math.radians(track[0]["lat"]))
        points = 111_195 * np.array(
            [(row["lon"] * lon_scale, row["lat"]) for row in track]
        )
        retained_indices = [
            index for index, row in enumerate(track) if row["record_id"] in retained_ids
        ]
        assert (retained_indices[0], retained_indices[-1]) == (0, len(track) - 1)
        for start, end in zip(retained_indices, retained_indices[1:]):
            assert offsets(points[start : end + 1]).max() <= 50 + 1e-6
        reference_count += douglas_peucker_count(points)
    return len(retained_ids) / reference_count


def test_simplified_tracks_meet_tolerance_and_match_douglas_peucker_point_count(
    reports,
):
    reports.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    assert check_simplification(reports, simplify_tracks(reports)) == pytest.approx(
        1, abs=0.05
    )


def test_track_simplified_in_chunks_meets_tolerance(spark):
    spark.conf.set(HEAVY_KEY_ROWS_SETTING, 300)
    rng = Random(5)
    lat = 60.0
    lon = 170.0
    rows = [report(-1, -1, lat=10.0)]
    for record_id in range(3000):
        lat = lat + rng.gauss(0, 0.0003)
        lon = lon + rng.gauss(0, 0.0003)
        rows.append(report(record_id, record_id // 2, lat=lat, lon=lon))
    reports_df = make_df(spark, "bus_status", rows)
    chunked_df = simplify_tracks(reports_df, points_per_task=700)
    assert check_simplification(reports_df, chunked_df) == pytest.approx(1, abs=0.05)
    assert collect_sorted_rows(chunked_df) == collect_sorted_rows(
        simplify_tracks(reports_df)
    )


@pytest.mark.parametrize("partitions", [2, 16])
def test_long_straight_track_retains_only_endpoints(spark, partitions):
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    track_df = spark.range(250_000).selectExpr(
        "id AS record_id",
        "1L AS id",
        "TIMESTAMP_NTZ '2024-03-10' + make_dt_interval(0, 0, 0, record_id DIV 3) AS event_time",
        "40 + record_id / 1e6 AS lat",
        "-44D AS lon",
    )
    assert collect_sorted_rows(simplify_tracks(track_df).select("record_id")) == [
        (0,),
        (249_999,),
    ]


def test_long_zigzag_track_retains_all_points(spark):
    rows = [report(n, n, lat=40 + n % 2 / 100, lon=n / 500) for n in range(40_000)]
    assert simplify_tracks(make_df(spark, "bus_status", rows)).count() == len(rows)
