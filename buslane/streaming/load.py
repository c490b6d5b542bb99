"""Main streaming job: consume the CDC topic and write to the lake (prod) or the console (dev)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buslane import serving
from buslane.cdc import dead_letters, envelope
from buslane.cdc.apply import select_changes_for_table
from buslane.lake import BatchId, LakeTable
from buslane.runtime import cached, create_work_folder
from buslane.settings import DEV, Settings
from buslane.streaming.job import StreamJob


def create_topic_job(spark: SparkSession, settings: Settings) -> StreamJob:
    """Create the streaming job for the configured environment."""
    if settings.environment == DEV:
        checkpoint = (
            settings.checkpoint_path or create_work_folder(spark, "preview").path
        )
        messages = settings.broker.subscribe(spark, settings.subscription, checkpoint)
        return create_console_preview_job(
            messages, checkpoint, settings.query_name, settings.preview_rows
        )

    checkpoint = settings.path("checkpoint")
    table = LakeTable(spark, settings.path("table"), settings.table)
    if settings.serving_name:
        serving.register_live_view(table, settings.serving_name)
    dead_letter_table = None
    if settings.dead_letter_path:
        dead_letter_table = LakeTable(
            spark, settings.dead_letter_path, dead_letters.DEAD_LETTER_TABLE
        )
    messages = settings.broker.subscribe(spark, settings.subscription, checkpoint)
    return lake_load(
        messages, table, checkpoint, settings.query_name, dead_letter_table
    )


def lake_load(
    messages: DataFrame,
    table: LakeTable,
    checkpoint: str,
    name: str = "lake_load",
    rejects: LakeTable | None = None,
) -> StreamJob:
    """Upsert each micro-batch in a single commit.

    Tombstones and invalid messages are filtered out, as are deletes unless the table is a mirror.
    Invalid messages are written to the ``rejects`` dead-letter table, if provided.
    """

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        # Micro-batch IDs reset with a new checkpoint, so derive arrival order from the table log.
        snapshot = table.log.readable()
        next_batch_no = 1 + max([snapshot.version, *snapshot.last_batches.values()])
        batch_df = batch_df.withColumn(
            "batch_no", F.expr(f"coalesce(batch_no, {next_batch_no})")
        )
        if rejects is None:
            table.upsert(select_changes_for_table(table, batch_df), batch_id)
            return
        with cached(batch_df):
            rejects.upsert(dead_letters.select_dead_letters(batch_df), batch_id)
            table.upsert(select_changes_for_table(table, batch_df), batch_id)

    decoded = envelope.decode(messages, new_fields=table.added_columns)
    return StreamJob(name, decoded, process_batch, checkpoint)


def create_console_preview_job(
    messages: DataFrame,
    checkpoint: str,
    name: str = "preview",
    limit: int | None = None,
) -> StreamJob:
    """Print the flattened after images of each micro-batch, regardless of message type.

    Spark's console sink collects the whole batch on the driver. This job fetches one partition at
    a time instead, or only the first ``limit`` rows if set. Values are not truncated.
    """

    def print_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        print(f"Batch {batch_id.number}")
        if limit is not None:
            batch_df.show(limit, truncate=False)
            return
        for (line,) in batch_df.select(F.to_json(F.struct("*"))).toLocalIterator():
            print(line)

    return StreamJob(
        name, envelope.extract_after_images(messages), print_batch, checkpoint
    )
