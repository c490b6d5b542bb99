"""Keyed Parquet tables that Spark jobs update through atomic, copy-on-write commits."""

from buslane.lake.consumer import Consumer
from buslane.lake.spec import Conflict, TableSpec
from buslane.lake.table import LakeTable

__all__ = [
    "Conflict",
    "Consumer",
    "LakeTable",
    "TableSpec",
]
