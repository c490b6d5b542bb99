"""Tests for settings, the broker connection and the CLI."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from buslane.cdc import capture
from buslane.cdc.apply import MIRROR_TABLE, REPORT_TABLE
from buslane.cli import main
from buslane.lake import Conflict, LakeTable
from buslane.plans import catalog
from buslane.settings import SettingsError, load_settings, parse_settings
from buslane.sources.broker import FolderBroker, KafkaBroker
from tests.builders import (
    time_at,
    change,
    vehicle_element,
    make_df,
    to_epoch_millis,
    poll,
    report,
    write_archive,
)
from tests.comparison import collect_sorted_rows

EXAMPLE_SETTINGS_PATH = Path(__file__).parent.parent / "conf" / "settings.toml"
MINIMAL_SETTINGS = {"environment": "prod", "broker": {"address": "broker.example:9092"}}


@pytest.fixture
def command(root_session, tmp_path):
    path_names = ("checkpoint", "table", "dead_letter", "source", "quarantine")
    lines = [
        'environment = "prod"',
        'subscription = { topic = "dbserver1.demo.bus_status", start_position = "earliest" }',
        f'broker = {{ format = "folder", address = "{tmp_path}/broker" }}',
        "[prod]",
        *(f'{name}_path = "{tmp_path}/{name}"' for name in path_names),
    ]
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text("\n".join(lines))
    return lambda *args: main([*args, "--settings", str(settings_path)])


def test_example_settings_define_prod_and_dev():
    prod = load_settings(EXAMPLE_SETTINGS_PATH)
    dev = load_settings(EXAMPLE_SETTINGS_PATH, "dev")
    assert (prod.environment, prod.table, prod.databases) == (
        "prod",
        REPORT_TABLE,
        ("demo",),
    )
    assert prod.broker.read_options(prod.subscription) == {
        "kafka.bootstrap.servers": "broker-1.example:9092,broker-2.example:9092",
        "subscribe": "dbserver1.demo.bus_status",
        "startingOffsets": "latest",
    }
    assert isinstance(dev.broker, FolderBroker) and dev.database is None
    with pytest.raises(SettingsError, match="checkpoint_path is not set"):
        dev.path("checkpoint")


def test_environment_overrides_individual_shared_options():
    prod_overrides = {"table": {"conflict": "newest_wins"}}
    spec = parse_settings(
        {**MINIMAL_SETTINGS, "table": {"write_tasks": 9}, "prod": prod_overrides}
    ).table
    assert (spec.write_tasks, spec.conflict) == (9, Conflict.NEWEST_WINS)
    assert (
        parse_settings({**MINIMAL_SETTINGS, "table": {"mirror": True}}).table
        == MIRROR_TABLE
    )


@pytest.mark.parametrize(
    "mistake",
    [
        {"environment": "staging"},
        {"broker": {"format": "pigeon", "address": "roof"}},
        {"subscription": {"topic": "t", "start_position": "middle"}},
        {"table": {"retained_commits": 0}},
        {"tabel_path": "somewhere"},
    ],
)
def test_invalid_settings_are_rejected(mistake):
    with pytest.raises(SettingsError):
        parse_settings({**MINIMAL_SETTINGS, **mistake})


def test_messages_convert_to_and_from_kafka_records(spark):
    row = report(1)
    binlog_df = make_df(
        spark, "binlog_rows", [change(9, row, None), change(3, None, row)]
    )
    records_df = KafkaBroker.to_records(
        capture.build_change_messages(binlog_df, "s", ["demo"])
    )
    assert records_df.dtypes == [
        ("topic", "string"),
        ("key", "binary"),
        ("value", "binary"),
    ]
    insert, delete, tombstone = (record.value for record in records_df.collect())
    assert b'"op":"c"' in insert and b'"op":"d"' in delete and tombstone is None

    consumed_df = records_df.selectExpr(
        "*",
        "2 AS partition",
        "5L AS offset",
        f"timestamp_millis({to_epoch_millis(time_at(0))}) AS timestamp",
        "0 AS timestampType",
    )
    messages_df = KafkaBroker.from_records(consumed_df)
    assert messages_df.dtypes == make_df(spark, "change_topic", []).dtypes
    assert collect_sorted_rows(messages_df.select("msg_time").distinct()) == [
        (time_at(0),)
    ]


def test_cli_runs_end_to_end_from_feed_to_sql(spark, tmp_path, command, capsys):
    updated_row = report(1, kph=77)
    null_time_row = report(9, event_time=None)
    archive = write_archive(
        spark,
        tmp_path / "archive",
        feed_polls=[poll(1, [vehicle_element(kph=11), vehicle_element(kph=22)])],
        binlog_rows=[change(1, report(1), updated_row), change(2, None, null_time_row)],
    )

    def query_serving_view(output_name: str) -> list[tuple]:
        output_path = f"{tmp_path}/{output_name}"
        command(
            "sql",
            "SELECT record_id, kph FROM bus_status_serving",
            "--output",
            output_path,
        )
        return collect_sorted_rows(spark.read.parquet(output_path))

    command("intake", f"{archive}/feed_polls.parquet")
    command("snapshot")
    command("stream", "--until-caught-up")
    command("capture", f"{archive}/binlog_rows.parquet")
    command("stream", "--until-caught-up")
    assert query_serving_view("current") == [(1, 77), (2, 22)]
    assert LakeTable(spark, f"{tmp_path}/dead_letter").read().count() == 1

    command("undo")
    assert query_serving_view("undone") == [(1, 11), (2, 22)]
    for maintenance_command in ("compact", "clean", "history"):
        command(maintenance_command)
    assert "rows_after" in capsys.readouterr().out

    command("stream", "--until-caught-up", "--environment", "dev")
    stdout = capsys.readouterr().out
    assert "Batch 0" in stdout and stdout.count("7_0_7") == 4


def test_cli_streams_from_landing_directories_and_updates_live_tables(
    spark, tmp_path, command
):
    def run_streaming_command(*args: str) -> None:
        checkpoint = f"{tmp_path}/{args[0]}-checkpoint"
        command(*args, "--checkpoint", checkpoint, "--until-caught-up")

    responses_dir = tmp_path / "answers"
    responses_dir.mkdir()
    for kph in (11, 22):
        (responses_dir / f"{kph}.json").write_text(
            json.dumps([vehicle_element(kph=kph)])
        )
        run_streaming_command("intake", str(responses_dir), "--raw")
    command("bootstrap")
    table = LakeTable(spark, f"{tmp_path}/table")
    assert collect_sorted_rows(table.read().select("record_id", "kph")) == [
        (1, 11),
        (2, 22),
    ]

    binlog_rows = [change(1, None, report(3, 30)), change(2, None, report(4, 60))]
    for overlapping_batch in (binlog_rows[:1], binlog_rows):
        make_df(spark, "binlog_rows", overlapping_batch).write.parquet(
            f"{tmp_path}/log", "append"
        )
        run_streaming_command("capture", f"{tmp_path}/log")
    assert FolderBroker(f"{tmp_path}/broker").read(spark).count() == 2
    run_streaming_command("live", "positions", f"{tmp_path}/positions")
    assert collect_sorted_rows(
        LakeTable(spark, f"{tmp_path}/positions").read().select("record_id")
    ) == [(4,)]


def test_unknown_environment_exits_with_error(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        command("stream", "--environment", "staging")
    assert exc_info.value.code == 2
    assert "unknown environment 'staging'" in capsys.readouterr().err


def test_builtin_jobs_are_listed_and_run_by_name(spark, tmp_path, capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == [
        *catalog.discover_plans()
    ]
    main(
        ["run", "route_summary", write_archive(spark, tmp_path, bus_status=[report(1)])]
    )
    assert "mean_kph" in capsys.readouterr().out
