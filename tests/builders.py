"""Test data builders. All vehicles, addresses and messages are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from buslane import schemas

# DST starts on this date in the test session's time zone: clocks jump from 02:00 to 03:00.
START = datetime(2024, 3, 10, 1, 30)
EPOCH = datetime(1970, 1, 1)

_TABLE_SCHEMAS = {
    "bus_status": schemas.SOURCE_SCHEMA,
    "bus_status_backup": schemas.SOURCE_SCHEMA,
    "change_topic": schemas.MESSAGE_SCHEMA,
    "binlog_rows": schemas.CHANGE_LOG_SCHEMA,
    "feed_polls": schemas.POLL_SCHEMA,
}


def time_at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def to_epoch_millis(timestamp: datetime | None) -> int | None:
    return (
        None if timestamp is None else (timestamp - EPOCH) // timedelta(milliseconds=1)
    )


def report(record_id: int, seconds: int = 0, **changed) -> dict:
    """Build a source table row."""
    return {
        "record_id": record_id,
        "id": 1,
        "routeid": 7,
        "directionid": "7_0_7",
        "predictable": True,
        "secssincereport": 3,
        "kph": 20,
        "heading": 90,
        "lat": 40.2,
        "lon": -44.7,
        "leadingvehicleid": None,
        "event_time": time_at(seconds),
        **changed,
    }


def row_image(row: Mapping, **changed) -> dict:
    """Convert a source row to a CDC row image."""
    predictable = None if row["predictable"] is None else int(row["predictable"])
    encoded = {
        **row,
        "predictable": predictable,
        "event_time": to_epoch_millis(row["event_time"]),
    }
    return {
        **{f.json_name: encoded[f.column] for f in schemas.REPORT_FIELDS},
        **changed,
    }


def envelope(after: Mapping | None, op: str = "c", before=None, ts_ms=1) -> dict:
    return {"payload": {"before": before, "after": after, "op": op, "ts_ms": ts_ms}}


def message(
    offset: int, value: Mapping | str | bytes | None, batch_no: int = 0, **changed
) -> dict:
    """Build a row for an ingested broker message."""
    if isinstance(value, Mapping):
        value = json.dumps(value)
    return {
        "msg_key": b"key",
        "msg_value": value.encode() if isinstance(value, str) else value,
        "topic": schemas.REPORT_TOPIC,
        "msg_partition": 0,
        "msg_offset": offset,
        "msg_time": START,
        "msg_time_type": 0,
        "batch_no": batch_no,
        **changed,
    }


def inserts(*batches: Iterable[Mapping]) -> list[dict]:
    """Build insert messages from source rows, with one batch_no per argument."""
    batched_rows = [
        (batch_no, row) for batch_no, batch in enumerate(batches) for row in batch
    ]
    return [
        message(offset, envelope(row_image(row)), batch_no)
        for offset, (batch_no, row) in enumerate(batched_rows)
    ]


def change(
    log_pos: int, before: Mapping | None, after: Mapping | None, **changed
) -> dict:
    """Build a change log row."""
    images = [
        row and {c: row[c] for c in schemas.IMAGE_COLUMNS} for row in (before, after)
    ]
    return {
        "log_pos": log_pos,
        "committed_at": time_at(log_pos),
        "db_name": schemas.DATABASE,
        "table_name": schemas.TABLE,
        "op": "c" if before is None else "d" if after is None else "u",
        "record_id": (after or before)["record_id"],
        "before_row": images[0],
        "after_row": images[1],
        **changed,
    }


def vehicle_element(**changed) -> dict:
    """Build a vehicle element of a feed response."""
    return {
        "id": "12",
        "routeId": "7",
        "directionId": "7_0_7",
        "predictable": True,
        "secsSinceReport": 3,
        "kph": 20,
        "heading": 90,
        "lat": 40.2,
        "lon": -44.7,
        "leadingVehicleId": None,
        "_links": {"self": {"href": "https://feed.example/fleet/12"}},
        **changed,
    }


def poll(poll_id: int, body: list | str | None, seconds: float = 0, **changed) -> dict:
    return {
        "poll_id": poll_id,
        "polled_at": time_at(seconds),
        "url": "https://feed.example/lines/7",
        "http_status": 200,
        "body": json.dumps(body) if isinstance(body, list) else body,
        **changed,
    }


def _to_arrow_table(
    spark: SparkSession, table: str, rows: Iterable[Mapping]
) -> pa.Table:
    schema = spark.createDataFrame([], _TABLE_SCHEMAS[table]).schema
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark: SparkSession, table: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(
        _to_arrow_table(spark, table, rows), _TABLE_SCHEMAS[table]
    )


def write_archive(
    spark: SparkSession, folder: Path, **tables: Iterable[Mapping]
) -> str:
    """Write an archive with one Parquet file per table. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in _TABLE_SCHEMAS:
        pq.write_table(
            _to_arrow_table(spark, table, tables.get(table, [])),
            folder / f"{table}.parquet",
        )
    return str(folder)
