"""Tests for restarts, redeliveries and late reports in the streaming jobs."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from buslane.cdc.apply import (
    MIRROR_TABLE,
    REPORT_TABLE,
    read_reports,
    report_table_spec,
)
from buslane.lake import LakeTable
from buslane.plans.load import stream_start_from_latest
from buslane.plans.scratch import create_scratch_settings
from buslane.sources.parquet import read_file_stream
from buslane.streaming import alerts, live, once, summary, upstream
from buslane.streaming.drill import CrashPoint, FaultInjectingCommitLog
from buslane.streaming.load import lake_load
from buslane.streaming.replay import Replay
from tests.builders import (
    time_at,
    change,
    envelope,
    make_df,
    row_image,
    inserts,
    message,
    to_epoch_millis,
    report,
    write_archive,
)
from tests.comparison import collect_sorted_rows


class StreamJobHarness:
    """Run a streaming job on scripted input, restarting it from persisted state at each step."""

    def __init__(
        self,
        spark,
        folder,
        job_factory,
        spec,
        rows,
        source="change_topic",
        part="batch_no",
    ):
        self.open_table = partial(LakeTable, spark, str(folder / "table"), spec)
        self.replay = Replay(
            make_df(spark, source, rows), F.expr(part), str(folder / "landing")
        )
        self.checkpoint = str(folder / "checkpoint")
        self.build = job_factory

    def job(self, table: LakeTable):
        return self.build(self.replay.stream(), table, self.checkpoint)

    def step(self, num_parts: int = 1) -> LakeTable:
        table = self.open_table()
        self.replay.run(self.job(table), self.replay.waiting[:num_parts])
        return table

    def crash(self, crash_point: CrashPoint) -> LakeTable:
        table = self.open_table()
        job = self.job(table)
        table.log = FaultInjectingCommitLog(
            table.log.folder, {(table.log.latest_version() + 1, crash_point)}
        )
        with pytest.raises(StreamingQueryException, match="restart drill"):
            self.replay.run(job, self.replay.waiting[:1])
        return self.open_table()


@pytest.fixture
def deploy(spark, tmp_path):
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    return partial(StreamJobHarness, spark, tmp_path)


def collect_record_ids(table: LakeTable) -> list[int]:
    return [
        record_id
        for (record_id,) in collect_sorted_rows(table.read().select("record_id"))
    ]


def test_load_commits_atomically_and_exactly_once_across_crashes(deploy):
    harness = deploy(
        lake_load, REPORT_TABLE, inserts([report(1)], [report(2)], [report(3)])
    )
    harness.step()
    table = harness.crash(CrashPoint.BEFORE_COMMIT)
    assert collect_record_ids(table) == [1]
    assert table.unneeded_files().count() == 1
    assert collect_record_ids(harness.step(0)) == [1, 2]

    assert collect_record_ids(harness.crash(CrashPoint.AFTER_COMMIT)) == [1, 2, 3]
    history_df = harness.step(0).history().select("version", "batch_no", "inserted")
    assert collect_sorted_rows(history_df) == [(0, 0, 1), (1, 1, 1), (2, 2, 1)]


def test_new_checkpoint_is_not_treated_as_a_replay(deploy, tmp_path):
    harness = deploy(lake_load, REPORT_TABLE, inserts([report(1)], [report(2)]))
    harness.step()
    harness.checkpoint = str(tmp_path / "another checkpoint")
    harness.replay.land(harness.replay.waiting)
    assert collect_record_ids(harness.step(0)) == [1, 2]


def test_mirror_applies_updates_and_deletes_and_ignores_redelivered_inserts(deploy):
    moved_row = row_image(report(1))
    deleted_row = row_image(report(2))
    messages = [
        message(0, envelope(moved_row, ts_ms=1)),
        message(1, envelope(deleted_row, ts_ms=1)),
        message(
            2,
            envelope({**moved_row, "routeId": 8}, "u", moved_row, ts_ms=2),
            batch_no=1,
        ),
        message(3, envelope(None, "d", deleted_row, ts_ms=2), batch_no=1),
        message(4, envelope(moved_row, ts_ms=1), batch_no=2),
        message(5, envelope(deleted_row, ts_ms=1), batch_no=2),
    ]
    mirror = deploy(lake_load, MIRROR_TABLE, messages).step(3)
    assert collect_sorted_rows(read_reports(mirror).select("record_id", "routeid")) == [
        (1, 8)
    ]


def test_redeliveries_are_deduplicated_across_crashes(deploy):
    messages = [
        message(5, "a"),
        message(4, "a"),
        message(6, "a", msg_key=None),
        message(1, "a", batch_no=1),
        message(7, "a", batch_no=1, msg_key=b""),
        message(8, "a ", batch_no=2),
        message(9, "a", batch_no=2, msg_key=b""),
    ]
    harness = deploy(once.first_deliveries, once.FIRST_DELIVERIES_TABLE, messages)
    harness.crash(CrashPoint.BEFORE_COMMIT)
    harness.step(0)
    harness.crash(CrashPoint.AFTER_COMMIT)
    deduplicated_df = harness.step().read().select("msg_offset", "msg_key", "msg_value")
    assert collect_sorted_rows(deduplicated_df) == [
        (4, b"key", b"a"),
        (6, None, b"a"),
        (7, b"", b"a"),
        (8, b"key", b"a "),
    ]


def test_speed_windows_count_each_report_once_when_a_batch_is_replayed(deploy):
    duplicate = report(1, kph=10)
    batches = inserts(
        [duplicate, duplicate],
        [duplicate, report(2, 299, kph=30), report(3, 1, kph=None)],
    )
    harness = deploy(live.speed_windows, live.SPEED_WINDOWS_TABLE, batches)
    harness.crash(CrashPoint.AFTER_COMMIT)
    assert collect_sorted_rows(live.read_speed_windows(harness.step())) == [
        (7, time_at(start), 3, 20.0, 30) for start in (-600, -300, 0)
    ]


@pytest.mark.parametrize(
    ("build", "spec"),
    [
        (live.vehicle_sessions, live.SESSIONS_TABLE),
        (alerts.silences, alerts.SILENCES_TABLE),
    ],
)
def test_very_late_report_is_applied_and_rewrites_only_affected_files(
    deploy, build, spec
):
    history = [report(n, 7200 * (n // 4), id=n % 4) for n in range(400)]
    late_report = report(999, 7260, id=1)
    table = deploy(
        build, replace(spec, rows_per_file=40), inserts(history, [late_report])
    ).step(2)
    assert collect_sorted_rows(table.changes(0).select("id", "last_at")) == [
        (1, to_epoch_millis(time_at(7260)))
    ]
    assert table.files(0).count() >= 10
    assert table.files(0).join(table.files(1), "path", "left_anti").count() <= 2


def test_incoming_update_wins_tie_after_checkpoint_reset(deploy, tmp_path):
    after_images = [row_image(report(1, kph=kph)) for kph in (1, 2, 3)]
    messages = [
        message(n, envelope(after), batch_no=None)
        for n, after in enumerate(after_images)
    ]
    harness = deploy(
        lake_load,
        report_table_spec(conflict="newest_wins"),
        messages,
        part="msg_offset",
    )
    harness.step(2)
    harness.checkpoint = str(tmp_path / "another checkpoint")
    harness.replay.land(harness.replay.waiting)
    assert collect_sorted_rows(harness.step(0).read().select("kph")) == [(3,)]


def test_cdc_starts_after_snapshot_and_publishes_late_binlog_ranges_once(
    spark, tmp_path
):
    settings = create_scratch_settings(spark)
    checkpoint = str(tmp_path / "checkpoint")
    for positions in ([1, 5, 6], [2, 3, 4, 5]):
        binlog_df = make_df(
            spark, "binlog_rows", [change(n, None, report(n)) for n in positions]
        )
        binlog_df.write.parquet(f"{tmp_path}/log", "append")
        stream_df = read_file_stream(spark, f"{tmp_path}/log", binlog_df.schema)
        upstream.publish_initial_snapshot(
            make_df(spark, "bus_status", [report(0)]), 2, settings, checkpoint
        )
        upstream.create_cdc_job(stream_df, settings, checkpoint).start(
            True
        ).awaitTermination()
    published = collect_sorted_rows(
        settings.broker.read(spark).selectExpr("msg_offset", "position DIV 2")
    )
    assert [position for _, position in published] == [0, 5, 6, 3, 4]


def test_batches_arriving_during_downtime_are_committed_separately(spark, tmp_path):
    batches = inserts(*([report(n, routeid=n)] for n in range(6)))
    loaded_df = stream_start_from_latest(
        spark, write_archive(spark, tmp_path, change_topic=batches)
    )
    table = LakeTable(spark, loaded_df.inputFiles()[0].partition("/data/write=")[0])
    assert collect_sorted_rows(table.history().select("version", "routeid")) == [
        (0, 2),
        (1, 3),
        (2, 4),
        (3, 5),
    ]


def test_late_report_merges_two_sessions(deploy):
    initial_reports = [report(0, -9000), report(1, 0), report(2, 3600)]
    batches = inserts(initial_reports, [report(3, 1800, routeid=8)])
    harness = deploy(live.vehicle_sessions, live.SESSIONS_TABLE, batches)
    assert live.read_sessions(harness.step()).count() == 3
    assert collect_sorted_rows(live.read_sessions(harness.step())) == [
        (1, time_at(-9000), time_at(-9000), 1, 1),
        (1, time_at(0), time_at(3600), 3, 2),
    ]


def test_silence_alert_opens_closes_and_is_retracted(deploy):
    batches = inserts(
        [report(1, 0)], [report(2, 301, id=2)], [report(3, 600)], [report(4, 300)]
    )
    harness = deploy(alerts.silences, alerts.SILENCES_TABLE, batches)
    alerts_per_batch = [
        collect_sorted_rows(alerts.read_silence_alerts(harness.step()))
        for _ in range(4)
    ]
    assert alerts_per_batch == [
        [],
        [(1, time_at(0), None)],
        [(1, time_at(0), time_at(600))],
        [],
    ]


def test_close_following_pair_is_emitted_once_regardless_of_arrival_order(deploy):
    batches = inserts(
        [report(1, 0, leadingvehicleid=2), report(2, 100, id=2)],
        [report(3, 15, id=2), report(4, 16, id=2), report(5, 85, leadingvehicleid=2)],
    )
    harness = deploy(alerts.close_following, alerts.CLOSE_FOLLOWING_TABLE, batches)
    harness.step()
    harness.crash(CrashPoint.AFTER_COMMIT)
    pairs_df = harness.step(0).read().select("record_id", "leader_record_id")
    assert collect_sorted_rows(pairs_df) == [(1, 3), (5, 2)]


def test_late_high_speed_report_retracts_slowdown_alert(deploy, spark):
    job_factory = partial(
        alerts.slowdowns, history=make_df(spark, "bus_status", [report(0, kph=20)])
    )
    batches = inserts([report(n, n, kph=13) for n in range(10)], [report(10, kph=40)])
    harness = deploy(job_factory, alerts.SLOWDOWNS_TABLE, batches)
    assert collect_sorted_rows(alerts.read_slowdown_alerts(harness.step())) == [
        (7, time_at(0), 10, 13.0, 20.0)
    ]
    assert alerts.read_slowdown_alerts(harness.step()).isEmpty()


def test_route_summary_applies_out_of_order_updates_and_deletes_across_a_crash(
    deploy, spark
):
    fast_report = report(1, kph=90)
    slow_report = report(2, id=2, kph=10)
    job_factory = partial(
        summary.route_summary_upkeep,
        snapshot=make_df(spark, "bus_status", [fast_report, slow_report]),
    )
    changes = [
        change(2, fast_report, None),
        change(4, slow_report, {**slow_report, "routeid": 8}),
        change(1, fast_report, fast_report),
    ]
    harness = deploy(
        job_factory, summary.SUMMARY_TABLE, changes, "binlog_rows", "log_pos % 2"
    )
    assert collect_sorted_rows(harness.step(0).read()) == [(7, 2, 2, 50.0, 90)]
    harness.crash(CrashPoint.BEFORE_COMMIT)
    assert collect_sorted_rows(harness.step().read()) == [(8, 1, 1, 10.0, 10)]
