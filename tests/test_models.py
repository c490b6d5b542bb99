"""Tests for model quality on holdout data, route shape inference and service planning."""

from __future__ import annotations

import math
import re
from pathlib import Path
from random import Random

import numpy as np
import pytest

from buslane.analytics import planning
from buslane.models import arrival, reliability, shapes, speed
from buslane.plans import catalog, learning
from buslane.runtime import create_local_df
from tests.builders import make_df, report
from tests.comparison import collect_sorted_rows, run_sql

_HOLDOUT_FILTER = "event_time >= '2024-03-04'"


def test_speed_forecast_outperforms_mean_baseline(spark, sample_dir):
    valid_filter = "kph BETWEEN 0 AND 120 AND abs(lat) <= 90 AND abs(lon) <= 180 AND (lat, lon) <> (0, 0)"
    aggregates = (
        f"avg(kph) FILTER (NOT {_HOLDOUT_FILTER}), count(*) FILTER ({_HOLDOUT_FILTER})"
    )
    query = f"SELECT {aggregates} FROM bus_status WHERE {valid_filter}"
    ((train_mean, holdout_count),) = collect_sorted_rows(run_sql(sample_dir, query))
    scored_pdf = learning.speed_forecast(spark, sample_dir).toPandas()
    assert len(scored_pdf) == scored_pdf.record_id.nunique() == holdout_count
    assert scored_pdf.predicted_kph.between(0, 120).all()
    error = np.linalg.norm(scored_pdf.kph - scored_pdf.predicted_kph)
    assert error < 0.8 * np.linalg.norm(scored_pdf.kph - train_mean)


def test_speed_forecast_falls_back_for_unseen_locations_and_ignores_label(
    spark, tmp_path
):
    model_path = str(tmp_path / "model")
    train_rows = [report(n, kph=40 * (n % 2), lat=40.0 + n % 2) for n in range(400)]
    speed.fit(make_df(spark, "bus_status", train_rows), model_path)
    holdout_rows = [
        report(1, kph=99, lat=40.0),
        report(2, kph=0, lat=41.0, heading=None, directionid=None),
        report(3, routeid=99, lat=-30.0),
    ]
    scored_df = speed.score(make_df(spark, "bus_status", holdout_rows), model_path)
    assert [kph for *_, kph in collect_sorted_rows(scored_df)] == pytest.approx(
        [0, 40, 20], abs=1
    )


def test_arrival_model_outperforms_median_baseline(spark, sample_dir):
    scored_pdf = learning.trip_arrival_model(spark, sample_dir).toPandas()
    labels_sql = f"""
        WITH reports AS ({catalog.get_reference_sql("shared/trip_reports")}),
             trips AS ({catalog.get_reference_sql("vehicle_trips")})
        SELECT record_id, date_diff('second', event_time, trip.end_time)
        FROM reports JOIN trips trip USING (id, trip_no)
        JOIN trips next ON next.id = trip.id AND next.trip_no = trip.trip_no + 1
        WHERE next.routeid = trip.routeid AND trip.end_time >= '2024-03-04'
          AND next.start_time <= trip.end_time + INTERVAL 600 SECOND"""
    assert sorted(
        zip(scored_pdf.record_id, scored_pdf.remaining_s)
    ) == collect_sorted_rows(run_sql(sample_dir, labels_sql))
    assert len(scored_pdf) > 1000
    assert (scored_pdf.predicted_s >= 0).all()
    baseline_mae = (
        (scored_pdf.remaining_s - scored_pdf.remaining_s.median()).abs().mean()
    )
    assert (
        scored_pdf.remaining_s - scored_pdf.predicted_s
    ).abs().mean() < 0.55 * baseline_mae


def test_arrival_examples_use_only_trips_ending_in_turnaround(spark):
    rows = [
        report(1, 0),
        report(2, 100, directionid=None),
        report(3, 600, lat=91.0),
        report(4, 1200, directionid="back"),
        report(5, 1801),
        report(6, 1802, routeid=8),
    ]
    examples_df = arrival.build_examples(make_df(spark, "bus_status", rows))
    assert collect_sorted_rows(examples_df.select("record_id", "remaining_s")) == [
        (1, 600),
        (3, 0),
    ]


def test_reliability_model_ranks_unpredictable_reports_first(spark, sample_dir):
    scored_pdf = learning.predictable_classifier(spark, sample_dir).toPandas()
    assert [(len(scored_pdf),)] == collect_sorted_rows(
        run_sql(sample_dir, f"SELECT count(*) FROM bus_status WHERE {_HOLDOUT_FILTER}")
    )
    assert scored_pdf.risk.between(0, 1).all()
    labeled_pdf = scored_pdf.dropna(subset="predictable")
    is_unpredictable = ~labeled_pdf.predictable.astype(bool)
    mean_rank = labeled_pdf.risk.rank()[is_unpredictable].mean()
    assert (mean_rank - (is_unpredictable.sum() + 1) / 2) / (
        ~is_unpredictable
    ).sum() > 0.85
    assert labeled_pdf.risk.mean() == pytest.approx(is_unpredictable.mean(), abs=0.015)


def test_reliability_model_handles_single_class_training_data(spark, tmp_path):
    reports_df = make_df(
        spark, "bus_status", [report(n, heading=n or None) for n in range(50)]
    )
    reliability.fit(reports_df, str(tmp_path / "model"))
    risks = reliability.score(reports_df, str(tmp_path / "model")).toPandas().risk
    assert risks.between(0, 0.1).all()


def test_traffic_clusters_are_compact_and_ordered_by_speed(spark, sample_dir):
    cells_pdf = learning.cell_speed_clusters(spark, sample_dir).toPandas()
    shares = cells_pdf.filter(like="_share")
    assert np.allclose(shares.sum(axis=1), 1) and cells_pdf.reports.min() >= 20
    centroids = shares.groupby(cells_pdf.cluster_no).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    sq_distances = ((shares.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (sq_distances.argmin(axis=1) == cells_pdf.cluster_no).mean() >= 0.97
    within_cluster_sq_distances = sq_distances[
        np.arange(len(cells_pdf)), cells_pdf.cluster_no
    ]
    assert (
        within_cluster_sq_distances.sum()
        < 0.4 * ((shares - shares.mean()) ** 2).to_numpy().sum()
    )
    assert (centroids @ np.arange(4)).is_monotonic_increasing


def corner_street_position(along_m: float, offset_m: float = 0) -> dict:
    """Return the coordinates of a point along a street that runs 3 km north, then 2 km east."""
    north_m = min(along_m, 3000)
    east_m = max(along_m - 3000, 0)
    return {
        "lat": 40 + (north_m + offset_m) / 111_195,
        "lon": -44 + (east_m - offset_m) / 111_195 / math.cos(math.radians(40)),
    }


def test_infers_shape_from_noisy_trips_and_snaps_reports_to_it(spark):
    rng, rows, expected_along_m = Random(6), [], {}
    for trip in range(40):
        for driven_m in [0, 0, *range(rng.randrange(50, 250), 5000, 200), 5000]:
            is_outlier = 0 < driven_m < 5000 and rng.random() < 0.02
            along_m = 5000 - driven_m if trip % 2 else driven_m
            position = corner_street_position(
                along_m, 9000 if is_outlier else rng.gauss(0, 4)
            )
            expected_along_m[len(rows)] = None if is_outlier else driven_m
            rows.append(
                report(len(rows), 30 * len(rows), directionid=str(trip % 2), **position)
            )
    rows += [
        report(
            -1, id=2, directionid=None, event_time=None, **corner_street_position(2500)
        ),
        report(-2, id=2, routeid=8),
        report(-3, id=2, lat=0.0, lon=0.0),
    ]
    reports_df = make_df(spark, "bus_status", rows)
    snapped_rows = shapes.snap_to_shapes(
        reports_df, shapes.infer_shapes(reports_df)
    ).collect()
    snapped_by_id = {row.record_id: row for row in snapped_rows}

    assert len(snapped_rows) == len(snapped_by_id) == len(rows) - 1
    for record_id, driven_m in expected_along_m.items():
        row = snapped_by_id[record_id]
        assert row.shape_m == pytest.approx(5000, rel=0.03)
        if driven_m is None:
            assert row.offset_m > 5000
        else:
            assert row.offset_m < 70 and row.along_m == pytest.approx(driven_m, abs=150)
    assert snapped_by_id[-1].along_m == pytest.approx(2500, abs=150)
    assert snapped_by_id[-2].along_m is None


def test_sample_shapes_have_valid_directions_similar_lengths_and_fit_reports(
    spark, sample_dir
):
    largest_sample_dir = str(Path(sample_dir).with_name("sf0.1"))
    snapped_df = (
        learning.route_shape_inference(spark, largest_sample_dir)
        .where("shape_m IS NOT NULL")
        .cache()
    )
    route_shapes = collect_sorted_rows(
        snapped_df.select("routeid", "shape_directionid", "shape_m").distinct()
    )
    for route, direction, length in route_shapes:
        assert re.fullmatch(rf"{route}_[01]_{route}[A-Z]?", direction)
        assert length < 2 * min(
            other_length
            for other_route, _, other_length in route_shapes
            if other_route == route
        )
    assert snapped_df.where("offset_m <= 50").count() >= 0.97 * snapped_df.count()


def test_vehicle_allocation_follows_square_root_rule_within_each_network(spark):
    routes = [
        (1, 1, 6, 100, 3600.0),
        (2, 1, 6, 400, 3600.0),
        (3, 1, 4, 900, None),
        (4, 4, 3, 1, 60.0),
        (5, 4, 2, 9000, 3600.0),
        (6, 6, 1, 5, 60.0),
    ]
    schema = "routeid bigint, network_id bigint, vehicles_now bigint, demand bigint, cycle_s double"
    allocation_df = planning.allocate_vehicles(create_local_df(spark, routes, schema))
    proposed = dict(
        collect_sorted_rows(allocation_df.select("routeid", "vehicles_proposed"))
    )
    assert proposed == {1: 4, 2: 8, 3: 4, 4: 1, 5: 4, 6: 1}


def test_service_plan_reallocates_vehicles_to_busy_route_and_recommends_actions(spark):
    def get_speed_kph(route: int, along_m: int) -> int:
        if route == 2:
            return 30 if along_m else 0
        return 0 if 1000 <= along_m <= 2000 else 5 if 3250 <= along_m <= 4250 else 30

    rows = []
    departures = [(1, 0), (1, 20), (2, 0), (2, 300), (2, 600), (2, 900)]
    for vehicle_id, (route, departure_s) in enumerate(departures):
        for step in range(280):
            trip, trip_step = divmod(step, 20)
            along_m = 250 * (20 - trip_step if trip % 2 else trip_step)
            trip_fields = {
                "id": vehicle_id,
                "routeid": route,
                "directionid": str(trip % 2),
            }
            motion_fields = {
                "kph": get_speed_kph(route, along_m),
                **corner_street_position(along_m),
            }
            rows.append(
                report(
                    len(rows), departure_s + 30 * step, **trip_fields, **motion_fields
                )
            )
    busy_route, quiet_route = sorted(
        planning.build_service_plan(make_df(spark, "bus_status", rows)).collect()
    )
    assert (
        busy_route.actions == "add_vehicles,even_out_headways,merge_routes,bus_priority"
    )
    assert quiet_route.actions == "release_vehicles,merge_routes"
    assert busy_route.vehicles_proposed + quiet_route.vehicles_proposed == 6
    assert busy_route.headway_proposed_s < busy_route.headway_now_s
