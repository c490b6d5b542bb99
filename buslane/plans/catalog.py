"""Look up the built-in jobs and their reference SQL by name."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from buslane.plans import (
    capture,
    dashboard,
    feed,
    lake,
    learning,
    live,
    load,
    movement,
    topic,
)

Plan = Callable[[SparkSession, str], DataFrame]

MODULES = (feed, capture, topic, load, lake, dashboard, movement, live, learning)

_SQL_DIR = resources.files(__package__) / "sql"
_SQL_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def discover_plans() -> dict[str, Plan]:
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def list_plans_with_sql() -> list[str]:
    return [name for name in discover_plans() if (_SQL_DIR / f"{name}.sql").is_file()]


def get_reference_sql(name: str) -> str:
    """Return a job's equivalent SQL statement, expanding ``${part}`` from ``shared/<part>.sql``."""
    template = _SQL_DIR.joinpath(f"{name}.sql").read_text(encoding="utf-8").strip()
    return _SQL_INCLUDE_PATTERN.sub(
        lambda match: get_reference_sql(f"shared/{match[1]}"), template
    )
