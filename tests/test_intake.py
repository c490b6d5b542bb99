"""Tests for feed ingestion and the file-backed and database-backed source tables."""

from __future__ import annotations

import json
import os
import uuid

import pytest

from buslane.feed import answers, intake
from buslane.lake import LakeTable
from buslane.sources.relational import DatabaseSourceTable, JdbcTable, SourceTable
from tests.builders import (
    time_at,
    vehicle_element,
    make_df,
    to_epoch_millis,
    poll,
    report,
)
from tests.comparison import collect_sorted_rows

_CREATE_TABLE = """CREATE TABLE bus_status (
    record_id BIGINT PRIMARY KEY, id BIGINT NOT NULL, routeid BIGINT NOT NULL, directionid CLOB,
    predictable BOOLEAN, secssincereport INT NOT NULL, kph INT NOT NULL, heading INT,
    lat DOUBLE NOT NULL, lon DOUBLE NOT NULL, leadingvehicleid BIGINT, event_time TIMESTAMP)"""


@pytest.fixture
def quarantine(spark, tmp_path):
    return LakeTable(spark, str(tmp_path / "quarantine"), intake.QUARANTINE_TABLE)


@pytest.fixture
def database(spark, tmp_path):
    """Yield an in-memory Derby table embedded in the Spark JVM, so no server is needed."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    connection = spark._jvm.java.sql.DriverManager.getConnection(url)
    connection.createStatement().execute(_CREATE_TABLE)
    yield JdbcTable(url, "bus_status", connections=3)
    connection.close()


def test_invalid_fields_are_listed_per_element_in_column_order(spark):
    elements = [
        vehicle_element(directionId="x" * 40, predictable=None, heading=None, kph="-0"),
        vehicle_element(lat=None, routeId="7A"),
        vehicle_element(directionId="x" * 41, lon="1e999"),
        None,
    ]
    validated_df = answers.parse_and_validate_elements(
        make_df(spark, "feed_polls", [poll(1, elements), poll(2, [])])
    )
    assert collect_sorted_rows(validated_df.select("pos", "bad_fields")) == [
        (0, ""),
        (1, "routeId,lat"),
        (2, "directionId,lon"),
        (3, "id,routeId,secsSinceReport,kph,lat,lon"),
    ]


def test_rerun_appends_only_new_polls(spark, tmp_path, quarantine):
    existing_df = make_df(spark, "bus_status", [report(50)])
    source = SourceTable(spark, str(tmp_path / "source"), existing_df)
    # The truncated body and the error page are synthetic test data.
    polls = [
        poll(
            2,
            [
                vehicle_element(kph=1),
                vehicle_element(kph="n/a"),
                vehicle_element(kph=1),
            ],
            10.9,
        ),
        poll(3, '[{"id":'),
        poll(4, "<html>", http_status=503),
    ]
    intake.ingest_polls(make_df(spark, "feed_polls", polls), source, quarantine)
    polls.append(poll(1, [vehicle_element(kph=2)], 5))
    intake.ingest_polls(make_df(spark, "feed_polls", polls), source, quarantine)

    assert collect_sorted_rows(
        source.read().select("record_id", "kph", "event_time")
    ) == [
        (50, 20, time_at(0)),
        (51, 1, time_at(10)),
        (52, 1, time_at(10)),
        (53, 2, time_at(5)),
    ]
    rejected_element, *rejected_responses = collect_sorted_rows(
        quarantine.read().drop("polled_at")
    )
    assert rejected_element[:4] == (2, 1, "bad_fields", "kph")
    assert json.loads(rejected_element[4]) == vehicle_element(kph="n/a")
    assert rejected_responses == [
        (3, intake.WHOLE_RESPONSE_POS, "malformed_body", None, '[{"id":'),
        (4, intake.WHOLE_RESPONSE_POS, "failed_poll", None, "<html>"),
    ]


def test_response_files_are_read_as_polls(spark, tmp_path):
    path = tmp_path / "answer.json"
    path.write_text(json.dumps([vehicle_element(), vehicle_element(id="13")], indent=2))
    os.utime(path, (to_epoch_millis(time_at(0)) / 1000,) * 2)
    validated_df = answers.parse_and_validate_elements(
        answers.read_poll_files(spark, str(tmp_path))
    )
    assert collect_sorted_rows(validated_df.select("id", "polled_at")) == [
        (12, time_at(0)),
        (13, time_at(0)),
    ]
    assert answers.read_poll_files(spark, str(tmp_path), streaming=True).isStreaming


def test_jdbc_table_round_trips_and_is_scanned_in_parallel(spark, database):
    assert database.read(spark).isEmpty()
    rows = [report(2**40 + n, 1800) for n in range(9)]
    rows.append(report(2**40 - 1, directionid=None, predictable=None, event_time=None))
    database.insert_missing(make_df(spark, "bus_status", rows[:4]))
    database.insert_missing(make_df(spark, "bus_status", rows))
    scanned_df = database.read(spark)
    assert collect_sorted_rows(scanned_df) == collect_sorted_rows(
        make_df(spark, "bus_status", rows)
    )
    assert scanned_df.selectExpr("spark_partition_id()").distinct().count() == 3


def test_ingestion_recovers_from_partial_insert(spark, tmp_path, database, quarantine):
    class FailingJdbcTable(JdbcTable):
        def insert_missing(self, df):
            if not df.isEmpty():
                super().insert_missing(df.where("record_id = 2"))
                raise ConnectionError

    polls_df = make_df(
        spark,
        "feed_polls",
        [poll(1, [vehicle_element(kph=kph) for kph in (10, 20, 30)])],
    )
    journal_path = str(tmp_path / "journal")
    failing_source = DatabaseSourceTable(
        spark, journal_path, FailingJdbcTable(database.url, database.table)
    )
    with pytest.raises(ConnectionError):
        intake.ingest_polls(polls_df, failing_source, quarantine)
    intake.ingest_polls(
        polls_df, DatabaseSourceTable(spark, journal_path, database), quarantine
    )
    assert collect_sorted_rows(database.read(spark).select("record_id", "kph")) == [
        (1, 10),
        (2, 20),
        (3, 30),
    ]
