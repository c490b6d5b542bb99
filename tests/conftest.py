from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import closing
from pathlib import Path

import pytest
from pyspark import SparkConf
from pyspark.sql import SparkSession

from tests.builders import write_archive
from tests.plan_cases import PlanCases
from tests.rough_archive import generate_dirty_tables

# Speed up thousands of tiny jobs by disabling the C2 JIT compiler and using vfork to launch the
# chmod subprocess that Hadoop runs for every local file.
_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
    "-Djdk.lang.Process.launchMechanism=vfork"
)


@pytest.fixture(scope="session")
def root_session(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    tmp_dir = tmp_path_factory.mktemp("spark")
    conf = SparkConf(loadDefaults=False).setAll(
        [
            ("spark.ui.enabled", "false"),
            ("spark.ui.showConsoleProgress", "false"),
            ("spark.sql.shuffle.partitions", "4"),
            ("spark.sql.warehouse.dir", str(tmp_dir / "warehouse")),
            # Use a non-UTC zone to expose any dependence on the session time zone.
            ("spark.sql.session.timeZone", "America/New_York"),
            ("spark.python.sql.dataFrameDebugging.enabled", "false"),
            ("spark.sql.codegen.cache.maxEntries", "2000"),
            ("spark.sql.artifact.isolation.enabled", "false"),
            ("spark.driver.memory", "6g"),
            ("spark.driver.extraJavaOptions", _JVM_OPTIONS),
        ]
    )
    session = SparkSession.builder.master("local[*]").config(conf=conf).getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_dir / "checkpoints"))
    yield session
    session.stop()


@pytest.fixture
def spark(root_session: SparkSession) -> SparkSession:
    """Return a per-test session with isolated configuration and temporary views."""
    return root_session.newSession()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample archives")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


def _get_plan_case(item: pytest.Item) -> tuple[str, str] | None:
    params = item.callspec.params if hasattr(item, "callspec") else {}
    return (params["archive"], params["job"]) if "job" in params else None


def pytest_collection_modifyitems(items: list[pytest.Item]) -> None:
    """Move tests that check background plan cases to the end of the run."""
    items.sort(key=lambda item: _get_plan_case(item) is not None)


@pytest.fixture(scope="session", autouse=True)
def plan_cases(request, tmp_path_factory) -> Iterator[PlanCases | None]:
    cases = list(filter(None, map(_get_plan_case, request.session.items)))
    if not cases:
        yield None
        return
    session = request.getfixturevalue("root_session")
    archive_dirs = {
        "rough": write_archive(
            session, tmp_path_factory.mktemp("rough"), **generate_dirty_tables()
        ),
        "empty": write_archive(session, tmp_path_factory.mktemp("empty")),
    }
    if "TEST_DATA_DIR" in os.environ:
        archive_dirs["sample"] = request.getfixturevalue("sample_dir")
    cases = [case for case in cases if case[0] in archive_dirs]
    with closing(PlanCases(session, archive_dirs, cases)) as runner:
        yield runner
