"""Deployment settings, read from a TOML file such as ``conf/settings.toml``."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path
from typing import Any

from buslane import schemas
from buslane.cdc.apply import REPORT_TABLE, mirror_table_spec, report_table_spec
from buslane.lake import TableSpec
from buslane.sources.broker import Broker, FolderBroker, KafkaBroker, Subscription
from buslane.sources.relational import JdbcTable

DEV = "dev"
PROD = "prod"
ENVIRONMENTS = (DEV, PROD)

_BROKERS = {"kafka": KafkaBroker, "folder": FolderBroker}


class SettingsError(ValueError):
    """Raised when a setting is missing or invalid."""


@dataclass(frozen=True)
class Settings:
    """Job configuration for one environment. Unused paths may be omitted."""

    environment: str
    broker: Broker
    subscription: Subscription = Subscription(schemas.REPORT_TOPIC)
    query_name: str = "bus_status_load"
    table: TableSpec = REPORT_TABLE
    server: str = schemas.SERVER
    databases: tuple[str, ...] = (schemas.DATABASE,)
    database: JdbcTable | None = None
    preview_rows: int | None = None
    serving_name: str | None = None
    checkpoint_path: str | None = None
    table_path: str | None = None
    dead_letter_path: str | None = None
    source_path: str | None = None
    quarantine_path: str | None = None

    def __post_init__(self) -> None:
        _check_choice("environment", self.environment, ENVIRONMENTS)

    def path(self, name: str) -> str:
        """Return the required ``<name>_path`` setting, raising ``SettingsError`` if it is unset."""
        value = getattr(self, f"{name}_path")
        if not value:
            raise SettingsError(
                f"{name}_path is not set for environment {self.environment}"
            )
        return value


def load_settings(path: str | Path, environment: str | None = None) -> Settings:
    """Load a TOML settings file, optionally overriding the environment it specifies."""
    return parse_settings(
        tomllib.loads(Path(path).read_text(encoding="utf-8")), environment
    )


def parse_settings(
    config: Mapping[str, Any], environment: str | None = None
) -> Settings:
    """Merge the shared settings with the selected environment's overrides."""
    environment = environment or config.get("environment")
    _check_choice("environment", environment, ENVIRONMENTS)
    values = {name: value for name, value in config.items() if name not in ENVIRONMENTS}
    for name, value in config.get(environment, {}).items():
        values[name] = (
            {**values.get(name, {}), **value} if isinstance(value, dict) else value
        )
    builders = {
        "broker": _create_broker,
        "subscription": lambda options: Subscription(**options),
        "table": _table,
        "database": lambda options: JdbcTable(**options),
        "databases": tuple,
    }
    try:
        parsed = {
            name: build(values[name])
            for name, build in builders.items()
            if name in values
        }
        return Settings(**{**values, **parsed, "environment": environment})
    except (TypeError, ValueError) as error:
        raise SettingsError(f"bad settings for {environment}: {error}") from error


def _table(options: Mapping[str, Any]) -> TableSpec:
    options = dict(options)
    build_spec = (
        mirror_table_spec if options.pop("mirror", False) else report_table_spec
    )
    return build_spec(**options)


def _create_broker(options: Mapping[str, Any]) -> Broker:
    options = dict(options)
    broker_format = options.pop("format", "kafka")
    _check_choice("broker format", broker_format, tuple(_BROKERS))
    return _BROKERS[broker_format](**options)


def _check_choice(setting_name: str, value: object, choices: tuple[str, ...]) -> None:
    if value not in choices:
        raise SettingsError(
            f"unknown {setting_name} {value!r}; choose one of {', '.join(choices)}"
        )
