"""Tests for scratch storage, size checks and query plan properties that affect scalability."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from buslane import runtime
from buslane.cdc import envelope
from buslane.plans import catalog
from buslane.sources import archive
from buslane.sources.folder import Folder


@pytest.fixture
def plan_of(spark, capsys):
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)

    def explain(df) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


def test_scratch_storage_uses_session_checkpoint_dir(spark):
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=None
    )
    assert runtime.get_shared_root(session) == "hdfs:///shared"
    root = Folder(spark, runtime.get_shared_root(spark)).path.removeprefix("file:")
    assert all(
        root in path for path in runtime.materialize(spark.range(3)).inputFiles()
    )


def test_temporary_stages_removes_only_stages_created_in_its_scope(spark):
    outer_df = runtime.materialize(spark.range(3))
    with runtime.temporary_stages():
        temp_file = runtime.materialize(outer_df).inputFiles()[0]
    assert not Folder(spark, temp_file).exists()
    assert outer_df.count() == 3


def test_shared_root_requires_checkpoint_dir_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_root(SimpleNamespace(conf={}, sparkContext=context))


def test_removal_is_restricted_to_folders_created_by_this_run(spark, tmp_path):
    existing_dir = Folder(spark, str(tmp_path))
    existing_dir.create_line("kept", "å")
    scratch_dir = existing_dir.new_child("scratch")
    scratch_dir.create_line("draft", "")
    with pytest.raises(ValueError):
        scratch_dir.remove("../kept")
    scratch_dir.remove()
    assert not hasattr(existing_dir, "remove")
    assert (existing_dir.names(), existing_dir.read_line("kept")) == (["kept"], "å")


def test_settings_are_restored_after_a_failure(spark):
    overrides = {"spark.sql.shuffle.partitions": "3", "spark.buslane.trial": "on"}
    with pytest.raises(KeyError), runtime.session_settings(spark, overrides):
        raise KeyError
    assert [spark.conf.get(name, None) for name in overrides] == ["4", None]


def test_only_small_tables_are_broadcast(spark, plan_of):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.conf.set(runtime.BROADCAST_VALUES_SETTING, 10)
    for size, expected in ((10, True), (11, False)):
        joined_df = spark.range(99).join(
            runtime.broadcast_if_small(spark.range(size)), "id"
        )
        assert ("Broadcast" in plan_of(joined_df)) == expected


def test_decoding_reads_payload_once_without_shuffle_or_python_udf(
    spark, sample_dir, plan_of
):
    plan = plan_of(
        envelope.decode_upserts(archive.read_report_messages(spark, sample_dir)).where(
            "kph > 0"
        )
    )
    assert plan.count("cast(msg_value") == 1
    assert "EqualTo(topic,dbserver1.demo.bus_status)" in plan
    assert "Exchange" not in plan and "Python" not in plan and "msg_key" not in plan


def test_route_summary_prunes_unused_columns(spark, sample_dir, plan_of):
    plan = plan_of(catalog.discover_plans()["route_summary"](spark, sample_dir))
    assert "ReadSchema: struct<id:bigint,routeid:bigint,kph:int>" in plan


@pytest.mark.parametrize(
    "name",
    [
        "latest_positions",
        "gps_jump_outliers",
        "vehicle_daily_distance",
        "vehicle_dwells",
        "vehicle_trips",
        "fleet_playback_frames",
        "leader_spacing",
        "track_simplify",
    ],
)
def test_per_vehicle_jobs_shuffle_once(spark, sample_dir, plan_of, name):
    plan = plan_of(catalog.discover_plans()[name](spark, sample_dir))
    assert plan.count("Exchange") == plan.count("Exchange hashpartitioning") == 1
