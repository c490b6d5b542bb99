"""Tests for encoding, decoding, classifying and repairing CDC messages."""

from __future__ import annotations

import json
from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from buslane import schemas
from buslane.cdc import capture, dead_letters
from buslane.cdc import envelope as codec
from buslane.plans.capture import change_capture_publish, initial_snapshot_publish
from buslane.sources.broker import FolderBroker
from tests.builders import (
    change,
    envelope,
    make_df,
    row_image,
    message,
    to_epoch_millis,
    report,
    write_archive,
)
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.rough_archive import generate_dirty_tables

ROW = row_image(report(1))
ENVELOPE_JSON = json.dumps(envelope(ROW))

# The malformed values are synthetic test data.
MESSAGE_KIND_CASES = [
    (ENVELOPE_JSON, "upsert"),
    (envelope({**ROW, "doors": 2}, "r"), "upsert"),
    (envelope(ROW, "u", before={"kph": "fast"}, ts_ms="now"), "upsert"),
    (envelope({"record_id": 1, "routeId": 7, "event_time": 0}), "upsert"),
    (envelope(None, "d", before=ROW), "delete"),
    (None, "tombstone"),
    (envelope(None, "d", before={"record_id": "1"}), "invalid"),
    (envelope({**ROW, "kph": "20"}), "invalid"),
    (envelope({**ROW, "kph": 3_000_000_000}), "invalid"),
    (envelope({**ROW, "predictable": True}), "invalid"),
    (envelope({**ROW, "lat": "NaN"}), "invalid"),
    (envelope({**ROW, "event_time": None}), "invalid"),
    (envelope(ROW)["payload"], "invalid"),
    (ENVELOPE_JSON.replace("40.2", "NaN"), "invalid"),
    (ENVELOPE_JSON[:-1], "invalid"),
    (ENVELOPE_JSON + "]", "invalid"),
    (ENVELOPE_JSON[:-1] + ",}", "invalid"),
    ("", "invalid"),
    (b"\xff\xfe", "invalid"),
]


def test_classifies_messages_by_kind(spark):
    messages = [
        message(offset, value) for offset, (value, _) in enumerate(MESSAGE_KIND_CASES)
    ]
    classified_df = dead_letters.classify(make_df(spark, "change_topic", messages * 2))
    assert collect_sorted_rows(classified_df.select("msg_offset", "kind")) == list(
        enumerate(k for _, k in MESSAGE_KIND_CASES)
    )
    assert collect_sorted_rows(
        dead_letters.select_dead_letters(classified_df).select(
            "msg_offset", "msg_value"
        )
    ) == [
        (msg["msg_offset"], msg["msg_value"])
        for msg, (_, kind) in zip(messages, MESSAGE_KIND_CASES)
        if kind == "invalid"
    ]


def test_type_mismatch_nulls_one_field_and_truncation_nulls_all_fields(spark):
    values = [envelope({**ROW, "kph": {"lat": 1}}), ENVELOPE_JSON[:-1]]
    messages_df = make_df(
        spark, "change_topic", [message(0, value) for value in values]
    )
    assert collect_sorted_rows(codec.extract_after_images(messages_df)) == [
        (None,) * 12,
        tuple({**ROW, "kph": None}.values()),
    ]


def test_repair_fixes_only_unambiguous_format_errors(spark):
    lowercase_row = {name.lower(): value for name, value in ROW.items()}
    values = [
        envelope({**lowercase_row, "kph": "20", "predictable": True})["payload"],
        envelope({**lowercase_row, "ROUTEID": 8}),
        envelope({**ROW, "kph": "20 "}),
        envelope({**ROW, "kph": 20.0}),
        envelope({**ROW, "predictable": "true"}),
    ]
    rejected_df = make_df(
        spark,
        "change_topic",
        [message(offset, value) for offset, value in enumerate(values)],
    )
    retried_df = dead_letters.repair(rejected_df)
    recovered_df = codec.select_upserts(retried_df).select(
        "msg_offset", *schemas.REPORT_COLUMNS
    )
    assert collect_sorted_rows(recovered_df) == [(0, *ROW.values())]
    assert collect_sorted_rows(retried_df.select("msg_value")) == collect_sorted_rows(
        rejected_df.select("msg_value")
    )


_BIGINTS = st.integers(-(2**63), 2**63 - 1)
_INTS = st.integers(-(2**31), 2**31 - 1)
_REPORTS = st.builds(
    report,
    record_id=_BIGINTS,
    seconds=st.just(0),
    routeid=_BIGINTS,
    directionid=st.none() | st.text(max_size=40),
    predictable=st.none() | st.booleans(),
    kph=_INTS,
    heading=st.none() | _INTS,
    lat=st.floats(allow_nan=False, allow_infinity=False),
    event_time=st.none() | st.datetimes(datetime(1900, 1, 1), datetime(9999, 1, 1)),
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(_REPORTS, min_size=10, max_size=30))
def test_encode_decode_round_trip(root_session, rows):
    messages_df = capture.build_snapshot_messages(
        make_df(root_session, "bus_status", rows), "any"
    )
    decoded_rows = codec.extract_after_images(messages_df).toArrow().to_pylist()
    assert [list(row.values()) for row in decoded_rows] == [
        list(row_image(row).values()) for row in rows
    ]


def test_lake_types_convert_back_to_source_types(spark):
    source_df = make_df(spark, "bus_status", generate_dirty_tables()["bus_status"])
    assert collect_sorted_rows(
        codec.to_source_types(codec.to_lake_types(source_df))
    ) == collect_sorted_rows(source_df)


def test_snapshot_publishes_full_image_of_every_row(spark, tmp_path):
    rows_by_id = {
        row["record_id"]: row for row in generate_dirty_tables()["bus_status"]
    }
    archive = write_archive(spark, tmp_path, bus_status=rows_by_id.values())
    messages = initial_snapshot_publish(spark, archive).toArrow().to_pylist()
    assert sorted(msg["record_id"] for msg in messages) == sorted(rows_by_id)
    for msg in messages:
        after = row_image(rows_by_id[msg["record_id"]])
        payload = json.loads(msg["msg_value"])["payload"]
        assert (payload["before"], payload["after"], payload["op"]) == (
            None,
            after,
            "r",
        )
        assert payload["source"] == {
            "name": "dbserver1",
            "db": "demo",
            "table": "bus_status",
        }
        assert msg["msg_key"] == '{"payload":{"record_id":%d}}' % msg["record_id"]
        assert msg["topic"] == "dbserver1.demo.bus_status"
        assert [msg[name] for name in schemas.REPORT_COLUMNS] == list(after.values())


def test_capture_publishes_each_included_change_once(spark, tmp_path):
    binlog_rows = generate_dirty_tables()["binlog_rows"]
    published_df = change_capture_publish(
        spark, write_archive(spark, tmp_path, binlog_rows=binlog_rows)
    )
    messages = {(row.log_pos, row.tombstone): row for row in published_df.collect()}
    included_changes = {
        row["log_pos"]: row for row in binlog_rows if row["db_name"] == "demo"
    }
    delete_positions = [
        position for position, row in included_changes.items() if row["op"] == "d"
    ]
    assert published_df.count() == len(included_changes) + len(delete_positions)

    for position, row in included_changes.items():
        before, after = (
            row[image_col]
            and row_image({"record_id": row["record_id"], **row[image_col]})
            for image_col in ("before_row", "after_row")
        )
        event = messages[position, False]
        assert event.topic == f"dbserver1.demo.{row['table_name']}"
        assert json.loads(event.msg_value)["payload"] == {
            "before": before,
            "after": after,
            "source": {"name": "dbserver1", "db": "demo", "table": row["table_name"]},
            "op": row["op"],
            "ts_ms": to_epoch_millis(row["committed_at"]),
        }
        assert event.before_kph == (before and before["kph"])
        assert list(event[-12:]) == (list(after.values()) if after else [None] * 12)
    for position in delete_positions:
        assert messages[position, True].msg_key == messages[position, False].msg_key
        assert messages[position, True].msg_value is None


def test_per_key_message_order_is_preserved_across_publishes(spark, tmp_path):
    row = report(900)
    binlog_rows = [change(5, None, row), change(1, row, row), change(2, row, None)]
    broker = FolderBroker(str(tmp_path))
    broker.publish(
        capture.build_snapshot_messages(make_df(spark, "bus_status", [row]), "s")
    )
    broker.publish(
        capture.build_change_messages(
            make_df(spark, "binlog_rows", binlog_rows), "s", ["demo"]
        )
    )
    decoded_rows = collect_sorted_rows(
        codec.decode(broker.read(spark)).select("msg_offset", "msg_partition", "op")
    )
    assert [op for _, _, op in decoded_rows] == ["r", "u", "d", None, "c"]
    assert len({partition for _, partition, _ in decoded_rows}) == 1


def test_publish_writes_in_input_order_and_assigns_offsets_by_position(spark, tmp_path):
    messages_df = spark.range(100, numPartitions=1).selectExpr(
        "concat('t', id % 2) AS topic",
        "binary('key') AS msg_key",
        "binary(string(id)) AS msg_value",
        "localtimestamp() AS msg_time",
        "1000 + id * 37 % 100 AS position",
    )
    broker = FolderBroker(str(tmp_path))
    broker.publish(messages_df)
    for topic in (0, 1):
        stored_rows = spark.read.parquet(broker.topic_path(f"t{topic}")).collect()
        assert [row.msg_offset for row in stored_rows] == [
            n * 37 % 100 for n in range(topic, 100, 2)
        ]


def test_applying_diff_reproduces_new_snapshot(spark):
    tables = generate_dirty_tables()
    old_df, new_df = (
        make_df(spark, name, tables[name])
        for name in ("bus_status_backup", "bus_status")
    )
    diff_df = capture.diff_snapshots(old_df, new_df)
    upserts_df = diff_df.where("op <> 'd'").select("record_id", "after_row.*")
    assert_same_rows(
        collect_sorted_rows(
            old_df.join(diff_df, "record_id", "anti").union(upserts_df)
        ),
        collect_sorted_rows(new_df),
    )
