"""Dead-letter handling: quarantine invalid messages and repair the recoverable ones."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buslane.cdc import envelope
from buslane.functions import json_text
from buslane.functions.barrier import with_column_evaluated_once
from buslane.lake import TableSpec
from buslane.schemas import REPORT_FIELDS, ReportField

DEAD_LETTER_TABLE = TableSpec(
    schema="msg_partition int, msg_offset bigint, batch_no int, msg_key binary, msg_value binary",
    cluster_by="msg_offset",
    key=("msg_offset", "msg_partition"),
)

_JSON_NUMBER = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][-+]?[0-9]+)?\z"


def classify(messages: DataFrame) -> DataFrame:
    """Return each distinct message's kind and record_id, keeping raw bytes only for invalid ones."""
    return (
        envelope.decode(messages)
        .selectExpr(
            "msg_partition",
            "msg_offset",
            "batch_no",
            "kind",
            f"""CASE kind WHEN '{envelope.UPSERT}' THEN after.record_id
                          WHEN '{envelope.DELETE}' THEN before.record_id END AS record_id""",
            f"if(kind = '{envelope.INVALID}', msg_key, NULL) AS msg_key",
            f"if(kind = '{envelope.INVALID}', msg_value, NULL) AS msg_value",
        )
        .distinct()
    )


def select_dead_letters(classified: DataFrame) -> DataFrame:
    """Select invalid messages for the dead-letter table."""
    invalid = classified.where(F.col("kind") == envelope.INVALID)
    return invalid.select(
        "msg_partition", "msg_offset", "batch_no", "msg_key", "msg_value"
    )


def repair(dead_letters: DataFrame) -> DataFrame:
    """Fix formatting errors in dead letters without changing their meaning, then retry decoding.

    Add a missing payload wrapper, match field names case-insensitively where unambiguous, unquote
    numbers and convert a boolean ``predictable`` to 1 or 0. The repaired JSON must pass the same
    strict decoder as any other message; msg_value is left unchanged.
    """
    raw_json = json_text.decode_utf8("msg_value")
    parsed = json_text.with_parsed_json(dead_letters, raw_json, "map<string, string>")
    wrapped_json = F.when(F.map_contains_key("document", "payload"), raw_json).when(
        F.col("document").isNotNull(),
        F.concat(F.lit('{"payload":'), raw_json, F.lit("}")),
    )
    # Parse fields twice: as strings to preserve their text, and as variants to get their type.
    for name, value_type in (("spelled", "string"), ("typed", "variant")):
        payload_schema = (
            f"payload struct<op string, ts_ms bigint, after map<string, {value_type}>>"
        )
        payload = json_text.parse(wrapped_json, payload_schema)["payload"]
        parsed = with_column_evaluated_once(parsed, name, payload)

    repaired_fields = F.concat_ws(",", *map(_repair_member, REPORT_FIELDS))
    envelope_template = '{"payload":{"op":"%s","ts_ms":%s,"after":{%s}}}'
    repaired_json = F.when(
        F.expr("spelled.op IN ('c', 'r', 'u')"),
        F.format_string(
            envelope_template, "spelled.op", "spelled.ts_ms", repaired_fields
        ),
    )
    with_resolved_names = parsed.withColumns(
        {f"name_of_{f.column}": _resolve_member_name(f) for f in REPORT_FIELDS}
    )
    repaired = with_column_evaluated_once(with_resolved_names, "mended", repaired_json)
    repaired = repaired.select(*dead_letters.columns, "mended")
    return envelope.decode(repaired, F.col("mended")).drop("mended")


def _resolve_member_name(field: ReportField) -> Column:
    """Resolve a field's JSON key by exact match, or else by a unique match ignoring ASCII case."""
    lowercase_name = (
        f"translate(name, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    matching_keys = (
        f"filter(map_keys(spelled.after), name -> {lowercase_name} = '{field.column}')"
    )
    return F.expr(
        f"""CASE WHEN map_contains_key(spelled.after, '{field.json_name}') THEN '{field.json_name}'
                 WHEN size({matching_keys}) = 1 THEN get({matching_keys}, 0) END"""
    )


def _repair_member(field: ReportField) -> Column:
    """Return a field's repaired ``"name":value`` JSON, or null. Non-numeric values stay quoted."""
    raw_value = F.expr(f"spelled.after[name_of_{field.column}]")
    value = F.to_json(raw_value.cast("variant"))
    if field.source_type == "boolean":
        typed_json = F.expr(f"to_json(typed.after[name_of_{field.column}])")
        value = (
            F.when(typed_json == "true", "1")
            .when(typed_json == "false", "0")
            .otherwise(value)
        )
    if field.lake_type != "string":
        value = F.when(raw_value.rlike(_JSON_NUMBER), raw_value).otherwise(value)
    return F.concat(F.lit(f'"{field.json_name}":'), value)
