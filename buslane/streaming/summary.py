"""Incrementally maintain the route summary across inserts, updates, route changes and deletes.

Distinct counts and maxima cannot be retracted using the aggregates alone, so the checkpoint holds
two supporting tables: the latest state of each record, and per-route record counts by vehicle and
by speed. Each change retracts the stored state rather than its own before image, which keeps the
aggregates correct when the change log has gaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buslane.lake import BatchId, LakeTable, TableSpec
from buslane.operators.keyed import keep_max_by_key
from buslane.runtime import cached
from buslane.streaming.job import StreamJob

SUMMARY_TABLE = TableSpec(
    schema="routeid bigint, reports bigint, vehicles bigint, mean_kph double, max_kph int",
    cluster_by="routeid",
    key=("routeid",),
)

_STATES_TABLE = TableSpec(
    schema="record_id bigint, log_pos bigint, state struct<routeid bigint, id bigint, kph int>",
    cluster_by="record_id",
    key=("record_id",),
    order_by=("log_pos",),
)

# Record counts per route: the total (measure "all") and one row per distinct "id" or "kph" value.
_VALUE_COUNTS_TABLE = TableSpec(
    schema="routeid bigint, measure string, value bigint, records bigint",
    cluster_by="routeid",
    key=("routeid", "measure", "value"),
)


def route_summary_upkeep(
    changes: DataFrame, table: LakeTable, checkpoint: str, snapshot: DataFrame
) -> StreamJob:
    """Bootstrap the summary from the snapshot on first run, then apply one table's change log."""
    state_table = LakeTable(table.spark, f"{checkpoint}/states", _STATES_TABLE)
    counts_table = LakeTable(table.spark, f"{checkpoint}/tallies", _VALUE_COUNTS_TABLE)

    # Commit the state table last so that retries are idempotent: an interrupted batch recomputes
    # the same deltas, and tables that already committed the batch skip it.
    def commit_changes(
        updates: DataFrame, deltas: DataFrame, batch_id: BatchId
    ) -> None:
        with cached(_sum_count_deltas(deltas)) as net_deltas:
            counts_table.accumulate(net_deltas, _sum_count_deltas, batch_id)
            table.revise(
                _read_affected_routes(table, net_deltas),
                _summarize_routes(_read_affected_routes(counts_table, net_deltas)),
                batch_id,
            )
        state_table.upsert(updates, batch_id)

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        with (
            cached(keep_max_by_key(batch_df, ["record_id"], ["log_pos"])) as latest,
            cached(_filter_newer_changes(latest, state_table)) as updates,
        ):
            commit_changes(
                updates,
                _build_count_deltas(updates, "state", 1).unionByName(
                    _build_count_deltas(updates, "known", -1)
                ),
                batch_id,
            )

    if state_table.log.latest_version() < 0:
        initial_states = snapshot.selectExpr(
            "record_id", "bigint(NULL) AS log_pos", "struct(routeid, id, kph) AS state"
        )
        commit_changes(
            initial_states,
            _build_count_deltas(initial_states, "state", 1),
            BatchId("snapshot", 0),
        )

    state_expr = "if(after_row IS NULL, NULL, struct(after_row.routeid, after_row.id, after_row.kph))"
    state_changes = changes.selectExpr("record_id", "log_pos", f"{state_expr} AS state")
    return StreamJob("route_summary_upkeep", state_changes, process_batch, checkpoint)


def _read_affected_routes(table: LakeTable, deltas: DataFrame) -> DataFrame:
    routes = deltas.selectExpr("routeid AS touched")
    return table.read_around(deltas).join(
        routes, F.expr("routeid <=> touched"), "left_semi"
    )


def _filter_newer_changes(latest: DataFrame, state_table: LakeTable) -> DataFrame:
    """Return changes newer than their record's stored state, with that state added as ``known``."""
    stored = state_table.read_around(latest).join(latest, "record_id", "left_semi")
    previous = stored.selectExpr("record_id", "log_pos AS known_pos", "state AS known")
    return latest.join(previous, "record_id", "left").where(
        "known_pos IS NULL OR log_pos > known_pos"
    )


def _build_count_deltas(df: DataFrame, state_col: str, sign: int) -> DataFrame:
    return (
        df.where(f"{state_col} IS NOT NULL")
        .selectExpr(
            f"{state_col}.routeid",
            f"""stack(3, 'all', 0L, 'id', {state_col}.id, 'kph', bigint({state_col}.kph))
                AS (measure, value)""",
            f"{sign}L AS records",
        )
        .where("value IS NOT NULL")
    )


def _sum_count_deltas(tallies: DataFrame) -> DataFrame:
    totals = tallies.groupBy("routeid", "measure", "value").agg(
        F.expr("sum(records) AS records")
    )
    return totals.where("records <> 0")


def _summarize_routes(tallies: DataFrame) -> DataFrame:
    kph_filter = "FILTER (WHERE measure = 'kph')"
    return tallies.groupBy("routeid").agg(
        F.expr("sum(records) FILTER (WHERE measure = 'all') AS reports"),
        F.expr("count_if(measure = 'id') AS vehicles"),
        F.expr(
            f"sum(double(value) * records) {kph_filter} / sum(records) {kph_filter} AS mean_kph"
        ),
        F.expr(f"int(max(value) {kph_filter}) AS max_kph"),
    )
