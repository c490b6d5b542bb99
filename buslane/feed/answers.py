"""Parse raw feed responses into typed reports with field-level validation errors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buslane.functions import json_text
from buslane.functions.barrier import with_column_evaluated_once
from buslane.functions.clock import from_epoch_millis
from buslane.schemas import FEED_FIELDS, ReportField

HTTP_OK = 200

# The format a raw value, quoted or not, must match for each column type. Spark's casts alone
# would also accept whitespace padding, "NaN" and "yes".
_INTEGER = r"\A-?[0-9]+\z"
_TYPE_PATTERNS = {
    "bigint": _INTEGER,
    "int": _INTEGER,
    "double": r"\A-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?\z",
    "boolean": r"\A(true|false)\z",
}


def read_poll_files(
    spark: SparkSession, path: str, streaming: bool = False
) -> DataFrame:
    """Read polls from a directory containing one file per successful response.

    The poll timestamp is the file's modification time. The poll ID combines that epoch second with
    a hash of the path, so IDs increase over time and duplicate checks only scan recent polls.
    """
    files = (spark.readStream if streaming else spark.read).text(path, wholetext=True)
    timestamp_bits = F.shiftleft(F.unix_seconds("_metadata.file_modification_time"), 31)
    return files.select(
        (
            timestamp_bits + F.pmod(F.xxhash64("_metadata.file_path"), F.lit(1 << 31))
        ).alias("poll_id"),
        from_epoch_millis(F.unix_millis("_metadata.file_modification_time")).alias(
            "polled_at"
        ),
        F.lit(path).alias("url"),
        F.lit(HTTP_OK).alias("http_status"),
        F.col("value").alias("body"),
    )


def with_elements(polls: DataFrame) -> DataFrame:
    """Add ``elements``, each array element as text; null unless the response is a 200 JSON array."""
    body = F.when(F.col("http_status") == HTTP_OK, F.col("body"))
    parsed_df = json_text.with_parsed_json(polls, body, "array<string>")
    # Parsing a JSON string as text strips its quotes, so it could be mistaken for an object.
    # Such a string contains escapes, so only bodies with a backslash need to be checked.
    requoted = F.zip_with(
        "document",
        F.coalesce(json_text.parse(body, "array<variant>"), F.array()),
        lambda text, variant: F.when(
            json_text.json_type_of(variant) == "string", F.to_json(variant)
        ).otherwise(text),
    )
    elements = F.when(body.contains("\\"), requoted).otherwise(F.col("document"))
    return parsed_df.withColumn("elements", elements).drop("document", "well_typed")


def with_report_fields(
    elements: DataFrame, fields: Sequence[ReportField] = FEED_FIELDS
) -> DataFrame:
    """Parse the JSON in ``content`` into typed columns and add ``bad_fields``.

    ``bad_fields`` is a comma-separated list of the JSON fields that are required but missing, or
    invalid for their column type. It is empty for a valid element. Unknown fields are ignored.
    """
    raw_fields = json_text.parse(
        "content", ", ".join(f"{f.json_name} string" for f in fields)
    )
    parsed_df = with_column_evaluated_once(elements, "spelled", raw_fields)
    typed_fields = F.struct(
        *[_cast_field(field).alias(field.column) for field in fields]
    )
    typed_df = parsed_df.select("*", F.inline_outer(F.array(typed_fields)))
    return typed_df.withColumn(
        "bad_fields", F.concat_ws(",", *map(_field_error, fields))
    ).drop("spelled")


def parse_and_validate_elements(
    polls: DataFrame, fields: Sequence[ReportField] = FEED_FIELDS
) -> DataFrame:
    """Explode valid responses into one row per element with its index, content, fields and errors."""
    elements = with_elements(polls).selectExpr(
        "poll_id", "polled_at", "posexplode(elements) AS (pos, content)"
    )
    return with_report_fields(elements, fields)


def _cast_field(field: ReportField) -> Column:
    raw_value = F.col(f"spelled.{field.json_name}")
    if field.source_type == "string":
        return F.when(F.length(raw_value) <= field.max_length, raw_value)
    value = raw_value.try_cast(field.source_type)
    is_valid = raw_value.rlike(_TYPE_PATTERNS[field.source_type])
    if field.source_type == "double":
        is_valid &= F.abs(value) < float("inf")
    return F.when(is_valid, value)


def _field_error(field: ReportField) -> Column:
    expects_value = (
        "true" if field.required else f"spelled.{field.json_name} IS NOT NULL"
    )
    return F.expr(
        f"if({expects_value} AND {field.column} IS NULL, '{field.json_name}', NULL)"
    )
