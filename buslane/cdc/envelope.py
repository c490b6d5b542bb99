"""Encode, decode and classify CDC messages in the JSON envelope format.

    {"payload": {"before": ROW, "after": ROW, "source": {...}, "op": "c", "ts_ms": 0}}

op is c (insert), r (snapshot read), u (update) or d (delete). A message with a null value is a
tombstone, which follows a delete so that log compaction can remove the key.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buslane.functions import json_text
from buslane.functions.clock import epoch_millis, from_epoch_millis
from buslane.schemas import REPORT_COLUMNS, REPORT_FIELDS

UPSERT = "upsert"
DELETE = "delete"
TOMBSTONE = "tombstone"
INVALID = "invalid"

# Columns that define message arrival order; higher values arrived later.
ARRIVAL_COLUMNS = ("batch_no", "msg_offset", "msg_partition")

# The twelve fields of a decoded message's after image, aliased to their column names.
AFTER_FIELDS = tuple(
    f"after.{field.json_name} AS {field.column}" for field in REPORT_FIELDS
)

_ROW_SCHEMA = ", ".join(
    f"{field.json_name} {field.lake_type}" for field in REPORT_FIELDS
)


def to_lake_types(df: DataFrame) -> DataFrame:
    """Cast source rows to the CDC types: predictable as 1 or 0, event_time as epoch milliseconds."""
    return df.withColumns(
        {
            "predictable": F.col("predictable").cast("int"),
            "event_time": epoch_millis("event_time"),
        }
    )


def to_source_types(df: DataFrame) -> DataFrame:
    """Cast lake rows back to the source table's types, as the analytics functions expect."""
    return df.select(*REPORT_COLUMNS).withColumns(
        {
            "predictable": F.col("predictable") != 0,
            "event_time": from_epoch_millis("event_time"),
        }
    )


def encode_key() -> Column:
    """Serialize a row's record_id as a JSON message key."""
    return json_text.to_json_bytes(F.expr("struct(struct(record_id) AS payload)"))


def encode_value(server: str) -> Column:
    """Serialize a change log row as a JSON message value."""
    source = F.struct(
        F.lit(server).alias("name"),
        F.col("db_name").alias("db"),
        F.col("table_name").alias("table"),
    )
    payload = F.struct(
        _encode_image("before_row").alias("before"),
        _encode_image("after_row").alias("after"),
        source.alias("source"),
        "op",
        epoch_millis("committed_at").alias("ts_ms"),
    )
    return json_text.to_json_bytes(F.struct(payload.alias("payload")))


def _encode_image(image_col: str) -> Column:
    values = {
        f.column: F.expr(f"CAST({image_col}.{f.column} AS {f.lake_type})")
        for f in REPORT_FIELDS
    }
    values.update(
        record_id=F.col("record_id"), event_time=epoch_millis(f"{image_col}.event_time")
    )
    json_fields = [
        values[field.column].alias(field.json_name) for field in REPORT_FIELDS
    ]
    return F.when(F.col(image_col).isNotNull(), F.struct(*json_fields))


def decode(
    messages: DataFrame,
    json_col: Column | None = None,
    new_fields: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add op, ts_ms, the before and after images, and ``kind`` without dropping any messages.

    Missing or mistyped fields are null, as are all fields if the value is not UTF-8 JSON. An upsert
    requires a key, route, event time and no mistyped fields in its after image; a delete requires
    the key in its before image. If given, ``json_col`` is parsed instead of msg_value.
    ``new_fields`` maps additional after-image fields to types; they never invalidate a message.
    """
    json_col = json_text.decode_utf8("msg_value") if json_col is None else json_col
    after_schema = ", ".join([_ROW_SCHEMA, *map(" ".join, (new_fields or {}).items())])
    payload_schema = f"before struct<{_ROW_SCHEMA}>, after struct<{after_schema}>, op string, ts_ms bigint"
    parsed = json_text.with_parsed_json(
        messages.withColumn("valueless", F.col("msg_value").isNull()),
        json_col,
        f"struct<payload struct<{payload_schema}>>",
        checked_type=f"struct<payload struct<after struct<{_ROW_SCHEMA}>>>",
    )
    kind_expr = f"""CASE WHEN valueless THEN '{TOMBSTONE}'
                    WHEN op IN ('c', 'r', 'u') AND after.record_id IS NOT NULL
                         AND after.routeId IS NOT NULL AND after.event_time IS NOT NULL
                         AND well_typed THEN '{UPSERT}'
                    WHEN op = 'd' AND before.record_id IS NOT NULL THEN '{DELETE}'
                    ELSE '{INVALID}' END AS kind"""
    flattened = parsed.selectExpr("*", "inline_outer(array(document.payload))")
    return flattened.selectExpr("* EXCEPT (valueless, document, well_typed)", kind_expr)


def extract_after_images(messages: DataFrame) -> DataFrame:
    """Return the twelve report fields per message, all null if it has no parseable after image."""
    return decode(messages).selectExpr(*AFTER_FIELDS)


def select_upserts(decoded: DataFrame) -> DataFrame:
    """Flatten decoded upserts into rows with their op, commit time and arrival order columns."""
    new_fields = decoded.schema["after"].dataType.names[len(AFTER_FIELDS) :]
    fields = [*AFTER_FIELDS, *(f"after.{name}" for name in new_fields)]
    return decoded.where(F.col("kind") == UPSERT).selectExpr(
        *fields, "op", "ts_ms", *ARRIVAL_COLUMNS
    )


def decode_upserts(messages: DataFrame) -> DataFrame:
    """Decode messages and return the valid upserts."""
    return select_upserts(decode(messages))
