"""Small test cases with hand-computed results, mostly covering boundary conditions."""

from __future__ import annotations

import json

import pytest

from buslane.cdc import dead_letters
from buslane.plans import catalog
from tests.builders import (
    time_at,
    vehicle_element,
    envelope,
    make_df,
    row_image,
    inserts,
    message,
    poll,
    report,
    write_archive,
)
from tests.comparison import collect_sorted_rows


@pytest.fixture
def answer(spark, tmp_path):
    def run_plan(plan_name: str, columns: str, **tables) -> list[tuple]:
        result_df = catalog.discover_plans()[plan_name](
            spark, write_archive(spark, tmp_path, **tables)
        )
        return collect_sorted_rows(result_df.select(*columns.split()))

    return run_plan


def reports_at(*seconds: int, **overrides) -> list[dict]:
    return [report(second, second, **overrides) for second in seconds]


def test_route_summary_uses_unfiltered_speeds(answer):
    rows = [
        report(1, kph=-1),
        report(2, kph=255, event_time=None),
        report(3, id=2, kph=10),
    ]
    columns = "routeid reports vehicles mean_kph max_kph"
    assert answer("route_summary", columns, bus_status=rows) == [(7, 3, 2, 88.0, 255)]


def test_latest_positions_rank_by_event_time_then_record_id_with_nulls_lowest(answer):
    null_time_rows = [report(8, event_time=None), report(9, id=2, event_time=None)]
    rows = [report(1, 5), report(2, 5), report(3, 4), *null_time_rows]
    assert answer("latest_positions", "id record_id", bus_status=rows) == [
        (1, 2),
        (2, 9),
    ]


def test_data_quality_flags_values_just_beyond_thresholds(answer):
    rows = [
        report(1, secssincereport=90, kph=120, heading=359, predictable=None),
        report(2, secssincereport=91, kph=121),
        report(3, heading=360, lat=0.0, lon=0.0),
        report(4, heading=None, predictable=False),
    ]
    columns = "stale bad_position bad_speed bad_heading unpredictable clean_share"
    assert answer("vehicle_data_quality", columns, bus_status=rows) == [
        (1, 1, 1, 2, 1, 0.25)
    ]


def test_trip_is_not_split_by_600_second_gap_or_null_direction(answer):
    missing_direction_rows = [
        report(5, 300, directionid=None),
        report(6, 1202, directionid=""),
    ]
    rows = [*reports_at(0, 600, 1201), *missing_direction_rows]
    assert answer("vehicle_trips", "trip_no reports", bus_status=rows) == [
        (1, 2),
        (2, 1),
        (3, 1),
    ]


def test_daily_distance_counts_only_legs_of_1_to_300_seconds(answer):
    rows = [report(1, 0), *reports_at(300, 601, lat=40.21), report(700, 601, lat=40.21)]
    legs = answer(
        "vehicle_daily_distance", "legs tracked_s distance_m", bus_status=rows
    )
    assert legs == [(1, 300, pytest.approx(1111.95, abs=0.01))]


def test_dwell_requires_60_seconds_and_allows_gaps_up_to_120_seconds(answer):
    rows = [*reports_at(0, 120, 241, 300, 310, 370, kph=0), report(305, 305)]
    dwells = answer("vehicle_dwells", "start_time duration_s", bus_status=rows)
    assert dwells == [(time_at(0), 120), (time_at(310), 60)]


def test_leader_spacing_looks_back_120_seconds_and_breaks_ties_by_latest_record(answer):
    rows = [
        report(1, id=2),
        report(2, id=2),
        *reports_at(-1, 120, 121, leadingvehicleid=2),
    ]
    spacing = answer(
        "leader_spacing", "record_id leader_record_id leader_age_s", bus_status=rows
    )
    assert spacing == [(-1, None, None), (120, 2, 120), (121, None, None)]


def test_route_overlap_requires_at_least_ten_reports_per_route_and_cell(answer):
    visits = [(1, 40.2)] * 10 + [(1, 41.2)] * 10 + [(2, 40.2)] * 10 + [(3, 40.2)] * 9
    rows = [report(n, routeid=route, lat=lat) for n, (route, lat) in enumerate(visits)]
    assert answer("route_overlap", "routeid_a routeid_b jaccard", bus_status=rows) == [
        (1, 2, 0.5)
    ]


def test_offset_gaps_are_detected_between_consecutive_messages_per_partition(answer):
    rows = [
        *(message(n, None) for n in (5, 6, 6, 9)),
        message(7, None, msg_partition=1),
    ]
    assert answer("topic_offset_gaps", "first_missing missing", change_topic=rows) == [
        (7, 2)
    ]


def test_compaction_keeps_key_unless_latest_message_is_a_tombstone(answer):
    reinserted_key_rows = [
        message(1, "a"),
        message(2, None),
        message(3, ""),
        message(3, ""),
    ]
    rows = [
        *reinserted_key_rows,
        message(4, "b", msg_key=b"gone"),
        message(5, None, msg_key=b"gone"),
    ]
    assert answer(
        "topic_key_compaction", "msg_offset superseded", change_topic=rows
    ) == [(3, 2)]


def test_reconciliation_reports_different_missing_and_extra_rows(answer):
    discrepancies = answer(
        "source_lake_reconcile",
        "record_id problem differing_columns",
        bus_status=[report(1), report(2, kph=1, heading=None), report(3)],
        bus_status_backup=[report(1, kph=0), report(2), report(4)],
        change_topic=inserts([report(1)]),
    )
    assert discrepancies == [
        (2, "different", "kph,heading"),
        (3, "missing", None),
        (4, "extra", None),
    ]


# These suffixes are crafted to break out of the JSON wrapper added around the input for parsing.
JSON_INJECTION_PAYLOADS = ['],"x":[1', '],"closed":true}', ',"x":1']


def test_poll_is_valid_only_if_body_is_a_single_complete_json_array(answer):
    valid_json = json.dumps([vehicle_element(), None])
    rows = [
        poll(1, valid_json),
        poll(2, " [] ", 1.5),
        poll(3, valid_json, 2, http_status=None),
    ]
    rows += [
        poll(4 + n, valid_json + suffix, 3)
        for n, suffix in enumerate(JSON_INJECTION_PAYLOADS)
    ]
    columns = "polls failed malformed empty_polls elements longest_gap_ms"
    assert answer("feed_poll_health", columns, feed_polls=rows) == [
        (6, 1, 3, 1, 2, 1500)
    ]


def test_message_with_trailing_content_is_invalid(answer):
    valid_json = json.dumps(envelope(row_image(report(1, directionid="a]"))))
    rows = [
        message(n, valid_json + suffix)
        for n, suffix in enumerate(["", *JSON_INJECTION_PAYLOADS])
    ]
    kinds = answer("classify_messages", "msg_offset kind", change_topic=rows)
    assert [kind for _, kind in kinds] == ["upsert", "invalid", "invalid", "invalid"]


def test_repair_preserves_commit_timestamp(spark):
    rows = [
        message(1, envelope(row_image(report(1), kph="20"), ts_ms=ts))
        for ts in (1234, None)
    ]
    repaired_df = dead_letters.repair(make_df(spark, "change_topic", rows))
    assert collect_sorted_rows(repaired_df.select("kind", "ts_ms")) == [
        ("upsert", None),
        ("upsert", 1234),
    ]
