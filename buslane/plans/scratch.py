"""A temporary deployment in the shared scratch space, for running jobs over an archive."""

from __future__ import annotations

from pyspark.sql import SparkSession

from buslane.runtime import create_work_folder
from buslane.schemas import REPORT_TOPIC
from buslane.settings import PROD, Settings
from buslane.sources.broker import FolderBroker, Subscription


def create_scratch_settings(
    spark: SparkSession, environment: str = PROD, start_position: str = "earliest"
) -> Settings:
    """Create settings with the broker, checkpoint and tables in a new, empty work directory."""
    work_dir = create_work_folder(spark, "deployment")
    return Settings(
        environment=environment,
        broker=FolderBroker(work_dir / "broker"),
        subscription=Subscription(REPORT_TOPIC, start_position),
        query_name=work_dir.name,
        checkpoint_path=work_dir / "checkpoint",
        table_path=work_dir / "lake",
        source_path=work_dir / "source",
        quarantine_path=work_dir / "quarantine",
    )
