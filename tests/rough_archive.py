"""Generate a small archive of dirty test data. All of it, including corrupted text, is synthetic.

The data is skewed: one vehicle, one record and one message each account for about a third of their
table. One town is on the antimeridian and another on the equator. Timestamps include ties, cross
midnight and fall exactly on the thresholds that the jobs check.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from itertools import count
from random import Random

from tests.builders import (
    time_at,
    change,
    vehicle_element,
    envelope,
    row_image,
    message,
    to_epoch_millis,
    poll,
    report,
)

_TOWN_COORDINATES = ((40.2, -44.7), (-0.006, -0.006), (65.0, 179.994))
_GAPS_S = (30,) * 24 + (0, 0, 1, 15, 60, 120, 121, 300, 301, 600, 601, 1800, 1801)
_STEPS_PER_TRIP = 9
_STEP_DEGREES = 0.0015

_DIRTY_OVERRIDES = (
    {"event_time": None},
    {"directionid": None},
    {"directionid": ""},
    {"directionid": 'Å "x"\\ '},
    {"predictable": None},
    {"predictable": False, "secssincereport": 400},
    {"secssincereport": -2},
    {"kph": 255},
    {"kph": -1},
    {"heading": None},
    {"heading": 360},
    {"lat": 0.0, "lon": 0.0},
    {"lat": 91.0, "lon": 181.0},
    {"lat": 1e30},
    {"lat": 90.0, "lon": -180.0},
    {"routeid": -5},
    {"leadingvehicleid": 2**40},
)


def generate_dirty_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = Random(seed)
    reports = _generate_reports(rng)
    backup = [
        _apply_random_edit(row, rng) if rng.random() < 0.1 else row
        for row in rng.sample(reports, len(reports) // 2)
    ]
    backup.append(report(5))
    tables = {
        "bus_status": reports,
        "bus_status_backup": backup,
        "change_topic": _generate_messages(reports, rng),
        "binlog_rows": _generate_change_log(reports, rng),
        "feed_polls": _generate_polls(rng),
    }
    for name in ("change_topic", "binlog_rows", "feed_polls"):
        tables[name] += rng.sample(tables[name], len(tables[name]) // 10)
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _generate_reports(rng: Random) -> list[dict]:
    record_ids, rows = count(2**53, 3), []
    for run in range(36):
        route = run % 6
        base_lat, base_lon = _TOWN_COORDINATES[route // 2]
        vehicle_id = 2**35 if run >= 24 else run
        seconds = rng.choice((0, 0, 15, 1500, 80_700))
        for step in range(45):
            trip, trip_step = divmod(step, _STEPS_PER_TRIP)
            offset_degrees = _STEP_DEGREES * (
                _STEPS_PER_TRIP - trip_step if trip % 2 else trip_step
            )
            seconds += rng.choice(_GAPS_S) if step > 20 else 30
            row = report(
                next(record_ids),
                seconds,
                id=vehicle_id,
                routeid=2**33 + route,
                directionid=f"{route}_{trip % 2}_{route}",
                kph=0 if trip_step < 3 or step < 10 else rng.choice((5, 25, 50, 120)),
                lat=base_lat + offset_degrees + rng.choice((0, 0, 0.0002)),
                lon=(base_lon + offset_degrees + 180) % 360 - 180,
                leadingvehicleid=rng.choice(
                    (None, run + 6, run + 6, run - 6, vehicle_id, 2**35)
                ),
            )
            rows.append(
                {**row, **rng.choice(_DIRTY_OVERRIDES)} if rng.random() < 0.12 else row
            )
    return rows + [{**rows[-1], "record_id": next(record_ids)} for _ in range(60)]


def _apply_random_edit(row: dict, rng: Random) -> dict:
    time_shift = timedelta(seconds=rng.choice((-7200, -60, 60)))
    edits = (
        {"kph": rng.randrange(60)},
        {"routeid": 2**33 + rng.randrange(6)},
        {"event_time": row["event_time"] and row["event_time"] + time_shift},
        rng.choice(_DIRTY_OVERRIDES),
    )
    return {**row, **rng.choice(edits)}


def _make_edge_case_payloads(row: dict) -> list:
    valid_envelope = envelope(row_image(row))
    valid_json = json.dumps(valid_envelope)
    field_overrides = (
        {"kph": "16"},
        {"kph": " 16"},
        {"kph": "016"},
        {"kph": 0.5},
        {"kph": "1e1"},
        {"kph": 2**31},
        {"kph": [1]},
        {"kph": None},
        {"id": None},
        {"lat": "40.25"},
        {"lat": 40},
        {"lat": None},
        {"predictable": False},
        {"predictable": "true"},
        {"predictable": "1"},
        {"routeId": "7X"},
        {"routeId": None, "routeid": 3},
        {"record_id": 2**63},
        {"directionId": 12},
        {"directionId": {"to": ["A"]}},
        {"doors": {"kph": "x"}, "": 1},
    )
    image_without_route = {
        name: value for name, value in row_image(row).items() if name != "routeId"
    }
    return [
        *(envelope(row_image(row, **fields)) for fields in field_overrides),
        envelope({**image_without_route, "ROUTEID": "9"}),
        envelope({**image_without_route, "ROUTEID": 9, "routeid": 8}),
        envelope(row_image(row), "C"),
        envelope(row_image(row), "t"),
        envelope(row_image(row), "u", before="lost", ts_ms="soon"),
        envelope(row_image(row), "u", before={"record_id": "x"}, ts_ms=None),
        envelope(row_image(row), "d", before={"record_id": 5, "kph": "x"}, ts_ms=1.5),
        envelope(None, "d", before={"record_id": "5"}),
        envelope([1]),
        valid_envelope["payload"],
        {"payload": None, **valid_envelope["payload"]},
        {"schema": {"fields": [{"payload": 1}]}, **valid_envelope},
        json.dumps(valid_envelope, indent=2),
        valid_json[:-1],
        valid_json[:150],
        valid_json + "}",
        valid_json + " x",
        valid_json + "," + valid_json,
        valid_json.replace('"', "'"),
        f"[{valid_json}]",
        valid_json.encode().replace(b'"c"', b'"c", "note": "\xff"'),
        "",
        "null",
        "ping",
    ]


def _generate_messages(reports: list[dict], rng: Random) -> list[dict]:
    events = []
    for row in reports[::2] + reports[1:400:2]:
        commit_ms = to_epoch_millis(time_at(rng.randrange(3)))
        events.append(
            (row, envelope(row_image(row), rng.choice("ccccr"), ts_ms=commit_ms))
        )
        for _ in range(rng.choice((0, 0, 0, 1, 3))):
            update_ms = commit_ms + rng.choice((0, 1000))
            events.append(
                (
                    row,
                    envelope(
                        row_image(_apply_random_edit(row, rng)),
                        "u",
                        row_image(row),
                        update_ms,
                    ),
                )
            )
        if rng.random() < 0.05:
            events += [
                (row, envelope(None, "d", row_image(row), commit_ms + 500)),
                (row, None),
            ]
    events += [events[0]] * (len(events) // 2)
    events += [
        (report(n), _make_edge_case_payloads(report(n))[n])
        for n in range(len(_make_edge_case_payloads(report(0))))
    ]
    rng.shuffle(events)

    offsets = [count(2**32 - 40), count(0), count(2**32 - 40)]
    rows = []
    for row, value in events:
        partition = (row["record_id"] // 3 + (rng.random() < 0.05)) % 3
        rows.append(
            message(
                next(offsets[partition]),
                value,
                rng.choice((-1, 2, 3, 9)),
                msg_partition=partition,
                msg_key=None if rng.random() < 0.03 else str(row["record_id"]).encode(),
                msg_time=time_at(rng.choice((1, 100, 7000)) * rng.random()),
            )
        )
    retained_rows = [row for row in rows if rng.random() > 0.02]
    non_upsert_rows = [message(2**40, None, 12), message(2**40 + 2, "ping", 12)]
    return (
        retained_rows
        + non_upsert_rows
        + [{**row, "topic": "dbserver1.demo.trial"} for row in rows[:30]]
    )


def _generate_change_log(reports: list[dict], rng: Random) -> list[dict]:
    state = {row["record_id"]: row for row in reports[:60]} | dict.fromkeys(range(10))
    keys, rows = list(state), []
    for i in range(450):
        key = keys[0] if i % 3 == 0 else rng.choice(keys)
        before = state[key]
        after = _apply_random_edit(before or report(key), rng)
        if rng.random() < 0.1:
            after = {**after, rng.choice(("id", "routeid", "kph")): None}
        if before and rng.random() < 0.2:
            after = None
        state[key] = after
        source_overrides = rng.choice(
            [{}] * 12 + [{"db_name": "Demo"}, {"table_name": "trial"}]
        )
        committed_at = datetime(2024, 3, 6, 11) + timedelta(minutes=i // 5)
        rows.append(
            change(7 * i, before, after, committed_at=committed_at, **source_overrides)
        )
    return rows


def _generate_polls(rng: Random) -> list[dict]:
    field_overrides = (
        {"id": 12},
        {"id": "0012"},
        {"id": "-3"},
        {"id": " 12"},
        {"id": "12\n"},
        {"id": "+12"},
        {"id": ""},
        {"id": str(2**63)},
        {"routeId": "7X", "lon": None},
        {"kph": "28"},
        {"kph": 28.0},
        {"kph": 2**31},
        {"heading": "NE"},
        {"heading": None, "directionId": None, "predictable": None},
        {"lat": "40.20"},
        {"lat": "NaN"},
        {"lat": 0.00001},
        {"lat": True},
        {"predictable": "false"},
        {"predictable": 1},
        {"predictable": "TRUE"},
        {"directionId": "🚌" * 40},
        {"directionId": "x" * 41},
        {"directionId": 'a "b"\\'},
        {"leadingVehicleId": "none"},
    )
    elements = [vehicle_element(**fields) for fields in field_overrides]
    elements += [None, 5, "bus", [vehicle_element()], {}, json.dumps(vehicle_element())]
    elements += [
        vehicle_element(id=str(n), routeId=str(n % 3), kph=n) for n in range(40)
    ]
    valid_body = json.dumps([vehicle_element()])
    bodies = [rng.sample(elements, rng.randrange(8)) for _ in range(60)] + [elements]
    bodies += [
        None,
        "",
        " ",
        "[]",
        f" {valid_body}\n",
        valid_body[:-1],
        valid_body + "]",
        "{}",
        "<html>",
        "null",
    ]
    rows = [
        poll(
            3 * i,
            body,
            rng.choice((0.999, 0.999, 1.0, 1900.5, 81_000, 5000 * rng.random())),
            url=f"https://feed.example/lines/{min(i % 4, 1)}",
        )
        for i, body in enumerate(bodies)
    ]
    return rows + [
        poll(1, valid_body, http_status=503),
        poll(2, None, http_status=None),
    ]
