"""The source table that ingestion appends to and CDC scans, backed by a database or by files."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buslane.lake import Consumer, LakeTable, TableSpec
from buslane.runtime import materialize
from buslane.schemas import REPORT_COLUMNS, REPORT_FIELDS, SOURCE_SCHEMA

# Appended rows, each with its source poll ID and its position within that poll.
JOURNAL_TABLE = TableSpec(
    schema=f"poll_id bigint, pos int, {SOURCE_SCHEMA}", cluster_by="poll_id"
)


@dataclass(frozen=True)
class JdbcTable:
    """A database table of reports. ``options``, such as credentials, go to Spark's JDBC source."""

    url: str
    table: str
    connections: int = 16
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def key_range(self, spark: SparkSession) -> tuple[int, int]:
        """Return the min and max record_id using the database index, or (0, 0) if empty."""
        query = (
            f"SELECT MIN(record_id) AS low, MAX(record_id) AS high FROM {self.table}"
        )
        min_id, max_id = spark.read.load(
            format="jdbc", query=query, **self._options()
        ).first()
        return min_id or 0, max_id or 0

    def read(
        self, spark: SparkSession, key_bounds: tuple[int, int] | None = None
    ) -> DataFrame:
        """Read the table, or an inclusive key range, over parallel JDBC connections."""
        min_id, max_id = key_bounds or self.key_range(spark)
        df = spark.read.load(
            format="jdbc",
            dbtable=self.table,
            partitionColumn="record_id",
            lowerBound=min_id,
            upperBound=max_id,
            numPartitions=self.connections,
            **self._options(),
        )
        return df.where(F.col("record_id").between(min_id, max_id)).selectExpr(
            *[
                f"CAST({f.column} AS {f.source_type}) AS {f.column}"
                for f in REPORT_FIELDS
            ]
        )

    def insert_missing(self, df: DataFrame) -> None:
        """Insert rows whose keys do not exist yet, so a partial insert can be retried safely."""
        min_id, max_id = df.agg(F.min("record_id"), F.max("record_id")).first()
        if min_id is None:
            return
        existing_df = self.read(df.sparkSession, (min_id, max_id))
        # Materialize the anti join first so that it cannot see rows inserted by this write.
        missing_df = materialize(
            df.join(existing_df, "record_id", "left_anti").select(*REPORT_COLUMNS)
        )
        missing_df.write.save(
            format="jdbc",
            mode="append",
            dbtable=self.table,
            numPartitions=self.connections,
            **self._options(),
        )

    def _options(self) -> dict[str, str]:
        return {
            "url": self.url,
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
            **self.options,
        }


class SourceTable:
    """A file-backed source table: immutable initial rows plus an append-only journal."""

    def __init__(
        self, spark: SparkSession, path: str, existing_df: DataFrame | None = None
    ) -> None:
        self.journal = LakeTable(spark, path, JOURNAL_TABLE)
        self._existing = existing_df

    def read(self) -> DataFrame:
        appended_df = self.journal.read().select(*REPORT_COLUMNS)
        return (
            appended_df
            if self._existing is None
            else self._existing.unionByName(appended_df)
        )

    def appended_around(self, polls_df: DataFrame) -> DataFrame:
        """Return a superset of the journal rows appended from the given polls."""
        return self.journal.read_around(polls_df)

    def last_record_id(self) -> int:
        """Return the max record_id. Keys only increase, so scanning the latest append is enough."""
        if self.journal.log.readable().files:
            last_append_version = (
                self.journal.files().agg(F.max("newest_version")).first()[0]
            )
            latest_df = self.journal.changes(last_append_version - 1)
        elif self._existing is not None:
            latest_df = self._existing
        else:
            return 0
        return latest_df.agg(F.coalesce(F.max("record_id"), F.lit(0))).first()[0]

    def append(self, df: DataFrame) -> None:
        self.journal.append(df)


class DatabaseSourceTable(SourceTable):
    """A database-backed source table.

    Parallel inserts do not share a transaction, so rows and their keys are committed to the
    journal first, then copied to the database. An incomplete copy is resumed from the journal.
    """

    def __init__(
        self, spark: SparkSession, journal_path: str, database: JdbcTable
    ) -> None:
        super().__init__(spark, journal_path)
        self._database = database
        self._copied = Consumer(self.journal, f"{journal_path}/copied")

    def read(self) -> DataFrame:
        return self._database.read(self.journal.spark)

    def last_record_id(self) -> int:
        self._copy_pending()
        return self._database.key_range(self.journal.spark)[1]

    def append(self, df: DataFrame) -> None:
        super().append(df)
        self._copy_pending()

    def _copy_pending(self) -> None:
        with self._copied.pull() as pending_df:
            self._database.insert_missing(pending_df)
