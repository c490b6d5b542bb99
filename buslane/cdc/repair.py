"""Reconcile a report table with the source table and repair discrepancies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buslane.cdc import envelope
from buslane.cdc.apply import align_to_table_schema
from buslane.cdc.envelope import ARRIVAL_COLUMNS
from buslane.lake import Conflict, LakeTable
from buslane.operators.keyed import keep_max_by_key
from buslane.runtime import materialize
from buslane.schemas import REPORT_COLUMNS


def reconcile(lake: DataFrame, source: DataFrame) -> DataFrame:
    """Compare the lake with the source and return the keys of missing, extra or mismatched rows."""
    join_keys = ["record_id", "routeid"]
    value_cols = [name for name in REPORT_COLUMNS if name not in join_keys]
    actual = lake.select(*join_keys, F.struct(*value_cols).alias("held"))
    expected = envelope.to_lake_types(source).select(
        *join_keys, F.struct(*value_cols).alias("wanted")
    )
    diff_exprs = ", ".join(
        f"if(held.{name} <=> wanted.{name}, NULL, '{name}')" for name in value_cols
    )
    return (
        actual.join(expected, join_keys, "full")
        .where("NOT held <=> wanted")
        .selectExpr(
            "routeid",
            "record_id",
            """CASE WHEN held IS NULL THEN 'missing' WHEN wanted IS NULL THEN 'extra'
                    ELSE 'different' END AS problem""",
            f"""CASE WHEN held IS NOT NULL AND wanted IS NOT NULL
                     THEN concat_ws(',', {diff_exprs}) END AS differing_columns""",
        )
    )


def resync(table: LakeTable, source: DataFrame) -> DataFrame:
    """Sync the table to the source, changing only rows that differ, and return the discrepancies."""
    if table.spec.conflict is not Conflict.LAST_COMMIT_WINS:
        raise ValueError("only a table in which the last commit wins can be overruled")
    discrepancies = materialize(reconcile(table.read(), source))
    keys_to_upsert = discrepancies.where("problem <> 'extra'")
    table.upsert(
        align_to_table_schema(
            source.join(keys_to_upsert, "record_id", "left_semi"), table.spec
        )
    )
    table.delete(discrepancies.where("problem = 'extra'"))
    return discrepancies


def find_stale_route_duplicates(lake: DataFrame, upserts: DataFrame) -> DataFrame:
    """Find duplicate lake rows whose route differs from the record's latest committed upsert."""
    latest_routes = keep_max_by_key(
        upserts.selectExpr(
            "record_id", "routeid AS kept_routeid", "ts_ms", *ARRIVAL_COLUMNS
        ),
        ["record_id"],
        ["ts_ms", *ARRIVAL_COLUMNS],
    )
    duplicated_records = (
        lake.groupBy("record_id")
        .agg(F.count("*").alias("copies"))
        .where("copies > 1")
        .join(latest_routes, "record_id")
    )
    stale_rows = lake.join(duplicated_records, "record_id").where(
        "routeid <> kept_routeid"
    )
    return stale_rows.select("routeid", "record_id", "kept_routeid", "copies")


def remove_stale_route_duplicates(table: LakeTable, upserts: DataFrame) -> DataFrame:
    """Delete stale duplicates in one commit and return them after verifying record_id is unique."""
    stale_rows = materialize(
        find_stale_route_duplicates(table.read().select(*table.spec.key), upserts)
    )
    table.delete(stale_rows)
    remaining_duplicate = (
        table.read().groupBy("record_id").count().where("count > 1").first()
    )
    if remaining_duplicate:
        raise RuntimeError(
            f"record {remaining_duplicate.record_id} is still on several routes; no upsert says which is right"
        )
    return stale_rows
