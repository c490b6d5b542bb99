"""CLI entry point: ``python -m buslane COMMAND``. Master and packages come from spark-submit."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from buslane import schemas, serving
from buslane.cdc import apply, capture, envelope
from buslane.feed import answers, intake
from buslane.lake import LakeTable
from buslane.plans import catalog
from buslane.runtime import temporary_stages
from buslane.settings import Settings, SettingsError, load_settings
from buslane.sources.parquet import read_file_stream
from buslane.sources.relational import DatabaseSourceTable, SourceTable
from buslane.streaming import alerts, live, once, upstream
from buslane.streaming.job import StreamJob
from buslane.streaming.load import create_topic_job

Options = argparse.Namespace

# Live tables fed by the CDC topic: name -> (job factory, table spec).
LIVE_TABLES = {
    "positions": (live.live_positions, live.POSITIONS_TABLE),
    "speed-windows": (live.speed_windows, live.SPEED_WINDOWS_TABLE),
    "sessions": (live.vehicle_sessions, live.SESSIONS_TABLE),
    "silences": (alerts.silences, alerts.SILENCES_TABLE),
    "close-following": (alerts.close_following, alerts.CLOSE_FOLLOWING_TABLE),
    "slowdowns": (alerts.slowdowns, alerts.SLOWDOWNS_TABLE),
    "first-deliveries": (once.first_deliveries, once.FIRST_DELIVERIES_TABLE),
}


def follow_topic(
    spark: SparkSession, settings: Settings, options: Options
) -> StreamJob:
    """Stream the CDC topic to the lake in prod, or to the console in dev."""
    return create_topic_job(spark, settings)


def keep_live_table(
    spark: SparkSession, settings: Settings, options: Options
) -> StreamJob:
    """Continuously update a live table from the CDC topic."""
    create_job, spec = LIVE_TABLES[options.name]
    if options.name == "slowdowns":
        history = envelope.to_source_types(
            apply.read_reports(_open_lake_table(spark, settings))
        )
        create_job = partial(create_job, history=history)
    messages = settings.broker.subscribe(
        spark, settings.subscription, options.checkpoint
    )
    return create_job(
        messages, LakeTable(spark, options.table, spec), options.checkpoint
    )


def take_in_polls(
    spark: SparkSession, settings: Settings, options: Options
) -> StreamJob | None:
    """Ingest reports from landed feed responses into the source table."""
    if options.raw:
        polls = answers.read_poll_files(
            spark, options.landing, bool(options.checkpoint)
        )
    else:
        polls = _read_landing(spark, options, schemas.POLL_SCHEMA)
    source = _open_source_table(spark, settings)
    quarantine = LakeTable(spark, settings.path("quarantine"), intake.QUARANTINE_TABLE)
    if options.checkpoint:
        return upstream.create_intake_job(polls, source, quarantine, options.checkpoint)
    return intake.ingest_polls(polls, source, quarantine)


def publish_snapshot(spark: SparkSession, settings: Settings, options: Options) -> None:
    """Publish every row of the source table as a snapshot event."""
    source_df = _open_source_table(spark, settings).read()
    if not options.checkpoint:
        settings.broker.publish(
            capture.build_snapshot_messages(source_df, settings.server)
        )
    elif options.log_position is None:
        raise SettingsError("--checkpoint needs --log-position")
    else:
        upstream.publish_initial_snapshot(
            source_df, options.log_position, settings, options.checkpoint
        )


def publish_changes(
    spark: SparkSession, settings: Settings, options: Options
) -> StreamJob | None:
    """Publish landed rows from the source server's change log as CDC events."""
    change_log = _read_landing(spark, options, schemas.CHANGE_LOG_SCHEMA)
    if options.checkpoint:
        return upstream.create_cdc_job(change_log, settings, options.checkpoint)
    messages = capture.build_change_messages(
        change_log, settings.server, settings.databases
    )
    return settings.broker.publish(messages)


def bootstrap_lake(spark: SparkSession, settings: Settings, options: Options) -> None:
    """Load a new lake table directly from the source table."""
    table = LakeTable(spark, settings.path("table"), settings.table)
    apply.bootstrap(table, _open_source_table(spark, settings).read())


def refresh_dashboard(
    spark: SparkSession, settings: Settings, options: Options
) -> None:
    """Write the route summary, latest positions and speed time series from the lake."""
    serving.refresh_dashboard(_open_lake_table(spark, settings), options.folder)


def add_field(spark: SparkSession, settings: Settings, options: Options) -> None:
    """Add and backfill a lake column for a new source field. Stop the load job while this runs."""
    messages = spark.read.schema(schemas.MESSAGE_SCHEMA).parquet(options.messages)
    topic_messages = messages.where(messages.topic == settings.subscription.topic)
    apply.add_and_backfill_column(
        _open_lake_table(spark, settings), options.field, options.type, topic_messages
    )


def compact_lake(
    spark: SparkSession, settings: Settings, options: Options
) -> DataFrame:
    """Compact the lake table's small files."""
    table = _open_lake_table(spark, settings)
    table.compact()
    return table.partitions()


def clean_lake(spark: SparkSession, settings: Settings, options: Options) -> DataFrame:
    """Expire old commits and list the files that are no longer needed."""
    table = _open_lake_table(spark, settings)
    table.clean(options.retain)
    return table.unneeded_files()


def undo_commit(spark: SparkSession, settings: Settings, options: Options) -> None:
    """Roll back the lake table's last commit."""
    _open_lake_table(spark, settings).undo_last_commit()


def show_history(
    spark: SparkSession, settings: Settings, options: Options
) -> DataFrame:
    """Show the commit history with per-route statistics."""
    return _open_lake_table(spark, settings).history()


def run_sql(spark: SparkSession, settings: Settings, options: Options) -> DataFrame:
    """Query the serving table, bus_status_serving."""
    serving.publish(_open_lake_table(spark, settings))
    return spark.sql(options.statement)


def _read_landing(spark: SparkSession, options: Options, schema: str) -> DataFrame:
    if options.checkpoint:
        return read_file_stream(spark, options.landing, schema)
    return spark.read.schema(schema).parquet(options.landing)


def _open_lake_table(spark: SparkSession, settings: Settings) -> LakeTable:
    return LakeTable(spark, settings.path("table"))


def _open_source_table(spark: SparkSession, settings: Settings) -> SourceTable:
    if settings.database:
        return DatabaseSourceTable(spark, settings.path("source"), settings.database)
    return SourceTable(spark, settings.path("source"))


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="buslane", description=__doc__)
    parser.set_defaults(output=None)
    subparsers = parser.add_subparsers(dest="command", required=True)

    output_args, stream_args, landing_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    output_args.add_argument(
        "--output", help="write the result as Parquet to this new folder"
    )
    stream_args.add_argument(
        "--until-caught-up", action="store_true", help="stop after the backlog"
    )
    landing_args.add_argument(
        "landing", help="the folder in which the input lands as Parquet"
    )
    landing_args.add_argument(
        "--checkpoint", help="keep following the folder, saving progress here"
    )

    def add_command(
        name: str, job: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=job.__doc__)
        subparser.add_argument("--settings", required=True, help="a TOML settings file")
        subparser.add_argument(
            "--environment", help="overrides the one in the settings file"
        )
        subparser.set_defaults(job=job)
        return subparser

    intake_parser = add_command("intake", take_in_polls, landing_args, stream_args)
    intake_parser.add_argument(
        "--raw", action="store_true", help="read one saved answer per file instead"
    )
    snapshot_parser = add_command("snapshot", publish_snapshot)
    snapshot_parser.add_argument(
        "--checkpoint", help="that of the capture job which is to take over"
    )
    snapshot_parser.add_argument(
        "--log-position", type=int, help="the last change that the table holds"
    )
    add_command("capture", publish_changes, landing_args, stream_args)
    add_command("bootstrap", bootstrap_lake)
    add_command("stream", follow_topic, stream_args)
    live_parser = add_command("live", keep_live_table, stream_args)
    live_parser.add_argument("name", choices=LIVE_TABLES)
    live_parser.add_argument("table", help="where the table is kept")
    live_parser.add_argument(
        "--checkpoint", required=True, help="where progress and state are kept"
    )
    add_command("dashboard", refresh_dashboard).add_argument(
        "folder", help="a new folder for the tables"
    )
    field_parser = add_command("add-field", add_field)
    field_parser.add_argument("field", help="its name in the change messages")
    field_parser.add_argument("type", help="its Spark SQL type, such as int")
    field_parser.add_argument(
        "messages", help="a Parquet folder with the topic's earlier messages"
    )
    add_command("compact", compact_lake, output_args)
    add_command("clean", clean_lake, output_args).add_argument(
        "--retain", type=int, default=2
    )
    add_command("undo", undo_commit)
    add_command("history", show_history, output_args)
    add_command("sql", run_sql, output_args).add_argument("statement")

    subparsers.add_parser("list", help="List the ready-made jobs.")
    run_parser = subparsers.add_parser(
        "run", parents=[output_args], help="Run a ready-made job on an archive."
    )
    run_parser.add_argument("name", choices=catalog.discover_plans(), metavar="name")
    run_parser.add_argument("archive", help="the folder that holds the tables")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, plan in catalog.discover_plans().items():
            print(f"{name:28} {inspect.getdoc(plan)}")
        return
    try:
        with temporary_stages():
            _finish(_begin(options), options)
    except SettingsError as error:
        parser.error(str(error))


def _begin(options: Options) -> DataFrame | StreamJob | None:
    builder = SparkSession.builder.appName(f"buslane {options.command}")
    if options.command == "run":
        return catalog.discover_plans()[options.name](
            builder.getOrCreate(), options.archive
        )
    settings = load_settings(options.settings, options.environment)
    return options.job(builder.getOrCreate(), settings, options)


def _finish(result: DataFrame | StreamJob | None, options: Options) -> None:
    if isinstance(result, StreamJob):
        result.start(options.until_caught_up).awaitTermination()
    elif options.output:
        result.write.parquet(options.output)
    elif result is not None:
        result.show(truncate=False)
