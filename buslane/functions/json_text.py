"""Strict JSON parsing on top of Spark's permissive parser."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buslane.functions.barrier import with_column_evaluated_once

_CORRUPT_RECORD_COLUMN = "_fault"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def decode_utf8(binary_col: str) -> Column:
    """Decode a binary column to a string, returning null for invalid UTF-8."""
    return F.expr(f"try_validate_utf8(CAST({binary_col} AS STRING))")


def parse(text: Column | str, schema: str) -> Column:
    """Parse text known to be valid JSON. Only fields with a type mismatch are set to null."""
    return F.from_json(text, schema, _STRICT_JSON_OPTIONS)


def with_parsed_json(
    df: DataFrame, text: Column, schema: str, checked_type: str | None = None
) -> DataFrame:
    """Add ``document``, the parsed JSON, and ``well_typed``, whether it fully matches the schema.

    ``document`` is null unless the entire text is a single valid JSON value. Spark's parser stops
    after the first value, so the text is parsed inside a wrapper whose final sentinel field is only
    reached if there is no trailing content. Text containing ``]`` could close the wrapper's array
    itself, so it must also parse inside an object wrapper. Corrupt records, which are rare, are
    reparsed to distinguish type mismatches from syntax errors. If ``checked_type`` is given, only
    its fields are type-checked.
    """
    df = with_column_evaluated_once(df, "_text", text)
    text = F.col("_text")
    object_wrapper = parse(
        F.concat(F.lit('{"item":'), text, F.lit(',"closed":true}')), "closed boolean"
    )
    is_safe_to_wrap = F.when(text.contains("]"), object_wrapper["closed"]).otherwise(
        True
    )
    wrapped_json = F.when(
        is_safe_to_wrap, F.concat(F.lit('{"items":['), text, F.lit('],"closed":true}'))
    )
    is_single_value = F.expr(
        "coalesce(_frame.closed AND size(_frame.items) = 1, false)"
    )
    corrupt_record = F.col(f"_frame.{_CORRUPT_RECORD_COLUMN}")
    is_valid_json = F.when(corrupt_record.isNull(), True).otherwise(
        F.try_parse_json(corrupt_record).isNotNull()
    )
    matches_schema = (
        _parse_wrapped_json(corrupt_record, checked_type)[_CORRUPT_RECORD_COLUMN]
        if checked_type
        else corrupt_record
    ).isNull()
    output_cols = {
        "document": F.when(
            is_single_value & is_valid_json, F.expr("get(_frame.items, 0)")
        ),
        "well_typed": is_single_value & matches_schema,
    }
    parsed_df = with_column_evaluated_once(
        df, "_frame", _parse_wrapped_json(wrapped_json, schema)
    )
    return parsed_df.withColumns(output_cols).drop("_text", "_frame")


def _parse_wrapped_json(wrapped_json: Column, schema: str) -> Column:
    """Parse wrapped JSON, storing the full text in the corrupt record field on any parse error."""
    return parse(
        wrapped_json,
        f"items array<{schema}>, closed boolean, {_CORRUPT_RECORD_COLUMN} string",
    )


def json_type_of(variant: Column) -> Column:
    """Return the JSON type of a variant: null, boolean, number, string, array or object."""
    type_prefix = F.left(
        F.coalesce(F.schema_of_variant(variant), F.lit("VOID")), F.lit(3)
    )
    json_types_by_prefix = F.expr(
        "map('VOI', 'null', 'BOO', 'boolean', 'STR', 'string', 'ARR', 'array', 'OBJ', 'object')"
    )
    return F.coalesce(json_types_by_prefix[type_prefix], F.lit("number"))


def to_json_bytes(value: Column) -> Column:
    """Serialize a struct to UTF-8 JSON bytes, including null fields."""
    return F.to_json(value, {"ignoreNullFields": "false"}).cast("binary")
