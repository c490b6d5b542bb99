"""Tests for LakeTable. Row tuples are (record_id, routeid, event_time, kph)."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path
from random import Random

import pytest

from buslane import serving
from buslane.cdc import apply, capture, envelope, history
from buslane.lake import Conflict, LakeTable, TableSpec
from buslane.plans.dashboard import dashboard_rollup_extract
from buslane.plans.lake import lake_previous_version, lake_small_file_compaction
from buslane.runtime import BROADCAST_VALUES_SETTING, create_local_df
from tests.builders import envelope as wrapped
from tests.builders import make_df, row_image, inserts, message, report, write_archive
from tests.comparison import collect_sorted_rows, run_sql
from tests.rough_archive import generate_dirty_tables

SPEC = TableSpec(
    schema="record_id bigint, routeid bigint, event_time bigint, kph int",
    cluster_by="record_id",
    key=("record_id", "routeid"),
    partition_by="routeid",
    order_by=("event_time",),
)


@pytest.fixture
def new_table(spark, tmp_path):
    return lambda **options: LakeTable(spark, str(tmp_path), replace(SPEC, **options))


def rows(table: LakeTable, *records: tuple):
    return create_local_df(table.spark, records, table.spec.schema)


def stored_paths(table_dir: Path) -> set[str]:
    return {
        str(path.relative_to(table_dir / "data"))
        for path in table_dir.glob("data/**/*.parquet")
    }


def snapshot_paths(table: LakeTable, version: int | None = None) -> set[str]:
    return {file.path for file in table.files(version).collect()}


@pytest.mark.parametrize(
    ("write", "options"),
    [(LakeTable.upsert, {}), (LakeTable.append, {"key": (), "cluster_by": None})],
)
def test_repeated_small_inserts_keep_file_count_low(new_table, write, options):
    table = new_table(**options)
    for record_id in range(7):
        write(table, rows(table, (record_id, 7, 0, 0)))
    assert collect_sorted_rows(table.files().select("rows")) == [(1,), (2,), (4,)]


def test_failed_write_leaves_table_unchanged(new_table):
    table = new_table(key=(), cluster_by=None)
    table.append(rows(table, (1, 7, 0, 5)))
    failing_df = table.spark.range(9, numPartitions=3).selectExpr(
        "id AS record_id",
        "7L AS routeid",
        "0L AS event_time",
        "int(1 DIV (id - 8)) AS kph",
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.overwrite(failing_df)
    assert collect_sorted_rows(table.read()) == [(1, 7, 0, 5)]


def test_rolling_back_the_only_commit_empties_table(spark, tmp_path):
    archive = write_archive(spark, tmp_path, change_topic=inserts([report(1)]))
    assert lake_previous_version(spark, archive).isEmpty()


def test_compaction_merges_small_files_idempotently_and_preserves_rows(new_table):
    table = new_table(rows_per_file=50, write_tasks=1)
    for day in range(5):
        table.append(
            rows(table, *[(100 * day + n, 7 if n else 8, day, 0) for n in range(21)])
        )
    rows_before = collect_sorted_rows(table.read())
    commit = table.compact()
    assert collect_sorted_rows(table.partitions()) == [(7, 3, 100), (8, 1, 5)]
    assert collect_sorted_rows(table.read()) == rows_before
    assert table.changes(commit.version - 1).isEmpty()
    assert table.compact() is None


def test_compaction_job_preserves_data_for_every_route(spark, tmp_path):
    archive = write_archive(
        spark, tmp_path, bus_status=generate_dirty_tables()["bus_status"]
    )
    route_stats = collect_sorted_rows(lake_small_file_compaction(spark, archive))
    expected_sql = """SELECT routeid, count(*), count(DISTINCT id), sum(kph),
                         min(record_id), max(record_id)
                  FROM bus_status GROUP BY ALL"""
    assert [stats[:6] for stats in route_stats] == collect_sorted_rows(
        run_sql(archive, expected_sql)
    )
    assert all(
        files_before > files_after == 1 for *_, files_before, files_after in route_stats
    )


def test_table_persists_creation_options(new_table, spark, tmp_path):
    new_table(conflict=Conflict.NEWEST_WINS)
    assert LakeTable(spark, str(tmp_path)).spec.conflict is Conflict.NEWEST_WINS
    with pytest.raises(ValueError, match="other options"):
        new_table()
    with pytest.raises(FileNotFoundError):
        LakeTable(spark, str(tmp_path / "elsewhere"))


def test_route_filter_prunes_other_partitions(spark, tmp_path):
    table = LakeTable(spark, str(tmp_path), apply.REPORT_TABLE)
    apply.bootstrap(
        table, make_df(spark, "bus_status", [report(1), report(2, routeid=8)])
    )
    serving.publish(table)
    # Corrupt route 8's files so the query fails unless that partition is pruned.
    for path in tmp_path.rglob("routeid=8/*.parquet"):
        path.write_bytes(b"not parquet")
    query = (
        "SELECT record_id, string(event_time) FROM bus_status_serving WHERE routeid = 7"
    )
    assert collect_sorted_rows(spark.sql(query)) == [(1, "2024-03-10")]


def test_live_view_exposes_every_commit_to_another_session(spark, tmp_path):
    table = LakeTable(spark, str(tmp_path / "lake"), apply.REPORT_TABLE)
    view_name = serving.register_live_view(table, "followed")
    reader_session = spark.newSession()
    for kph in range(4):
        table.upsert(
            envelope.decode_upserts(
                make_df(spark, "change_topic", inserts([report(1, kph=kph)]))
            )
        )
        table.clean(1)
        assert collect_sorted_rows(
            reader_session.sql(f"SELECT kph FROM {view_name}")
        ) == [(kph,)]
    extracts = serving.refresh_dashboard(
        LakeTable(reader_session, table.path), str(tmp_path / "dashboard")
    )
    assert collect_sorted_rows(extracts["route_summary"]) == [(7, 1, 1, 3.0, 3)]


def test_new_column_is_backfilled_only_from_each_rows_current_message(spark, tmp_path):
    table = LakeTable(
        spark, str(tmp_path), replace(apply.REPORT_TABLE, retained_commits=None)
    )
    records = [
        (1, 7, 11),
        (2, 7, 22),
        (2, 7, None),
        (3, 8, "33"),
        (4, 8, 2**31),
        (5, 8, [5]),
    ]
    after_images = [
        row_image(report(n, routeid=route), seats=seats) for n, route, seats in records
    ]
    messages = [
        message(offset, wrapped(after)) for offset, after in enumerate(after_images)
    ]
    archived_df = make_df(spark, "change_topic", messages)
    table.upsert(envelope.decode_upserts(archived_df))
    rows_before = collect_sorted_rows(apply.read_reports(table))

    apply.add_and_backfill_column(table, "seats", "int", archived_df)
    seats_df = LakeTable(spark, table.path).read().select("record_id", "seats")
    assert collect_sorted_rows(seats_df) == [
        (1, 11),
        (2, None),
        (3, None),
        (4, None),
        (5, None),
    ]
    assert (
        collect_sorted_rows(apply.read_reports(table))
        == collect_sorted_rows(apply.read_reports(table, 0))
        == rows_before
    )
    assert [
        "routeid=8" in path for path in snapshot_paths(table, 0) & snapshot_paths(table)
    ] == [True]
    assert apply.add_and_backfill_column(table, "seats", "int", archived_df) is None


def test_dashboard_extract_overwrites_previous_output(spark, tmp_path):
    for route in (7, 8):
        archive = write_archive(
            spark, tmp_path / str(route), bus_status=[report(1, routeid=route)]
        )
        extract_df = dashboard_rollup_extract(spark, archive, str(tmp_path / "extract"))
    assert collect_sorted_rows(extract_df.select("routeid").distinct()) == [
        (None,),
        (8,),
    ]


def test_applying_batches_is_idempotent(spark, tmp_path):
    table = LakeTable(spark, str(tmp_path), apply.REPORT_TABLE)
    messages = inserts([report(1)], [report(1, kph=0)])
    upserts_df = envelope.decode_upserts(make_df(spark, "change_topic", messages))
    apply.apply_pending_batches(table, upserts_df)
    first_run_rows = collect_sorted_rows(table.read())
    apply.apply_pending_batches(table, upserts_df)
    assert table.log.latest_version() == 1
    table.upsert(upserts_df.where("batch_no = 1"))
    assert collect_sorted_rows(table.read()) == first_run_rows


def test_incremental_history_merge_matches_full_merge_and_is_idempotent(
    spark, tmp_path
):
    tables = generate_dirty_tables()
    changes_df = capture.filter_table_changes(
        make_df(spark, "binlog_rows", tables["binlog_rows"])
    )
    full_table, incremental_table = (
        LakeTable(spark, f"{tmp_path}/{n}", history.HISTORY_TABLE) for n in "ab"
    )
    for table, end_positions in (
        (full_table, [9999]),
        (incremental_table, [700, 1500, 9999]),
    ):
        history.initialize_history(
            table, make_df(spark, "bus_status", tables["bus_status"])
        )
        for end_position in end_positions:
            history.merge_history(table, changes_df.where(f"log_pos < {end_position}"))
    assert collect_sorted_rows(incremental_table.read()) == collect_sorted_rows(
        full_table.read()
    )
    assert history.merge_history(incremental_table, changes_df) is None
