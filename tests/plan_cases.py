"""Run the built-in jobs on full archives in a thread pool, concurrently with the other tests.

Each job mostly waits on tiny Spark stages, so running them sequentially would leave cores idle.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

from buslane.operators.ordered import HEAVY_KEY_ROWS_SETTING
from buslane.plans import catalog
from buslane.runtime import BROADCAST_VALUES_SETTING
from tests.comparison import assert_matches_sql

# Applied to the "rough" archive so it also exercises the code paths for large, skewed data.
_LARGE_DATA_CONF = {
    HEAVY_KEY_ROWS_SETTING: "10",
    BROADCAST_VALUES_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# Run this job synchronously so its console output doesn't leak into other tests' captured output.
_CONSOLE_JOB = "stream_console_preview"


class PlanCases:
    """Eagerly submit (archive, job) cases; ``archive_dirs`` maps each archive to its directory."""

    def __init__(
        self,
        session: SparkSession,
        archive_dirs: Mapping[str, str],
        cases: Iterable[tuple[str, str]],
    ) -> None:
        self._session = session
        self._folders = archive_dirs
        self._pool = ThreadPoolExecutor(4)
        self._started = {
            case: self._pool.submit(self._run, *case)
            for case in cases
            if case[1] != _CONSOLE_JOB
        }

    def checked_row_count(self, archive: str, job: str) -> int:
        """Return the job's row count. Raise if it fails or doesn't match its reference SQL."""
        future = self._started.get((archive, job))
        return future.result() if future else self._run(archive, job)

    def close(self) -> None:
        self._pool.shutdown(cancel_futures=True)

    def _run(self, archive: str, job: str) -> int:
        spark = self._session.newSession()
        archive_dir = self._folders[archive]
        if archive == "rough":
            for key, value in _LARGE_DATA_CONF.items():
                spark.conf.set(key, value)
        result = catalog.discover_plans()[job](spark, archive_dir)
        if job in catalog.list_plans_with_sql():
            return assert_matches_sql(
                result, archive_dir, catalog.get_reference_sql(job)
            )
        return result.toArrow().num_rows
