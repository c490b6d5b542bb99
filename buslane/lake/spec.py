"""Configuration options for a lake table."""

from __future__ import annotations

from dataclasses import dataclass
from enum import StrEnum


class Conflict(StrEnum):
    """Conflict resolution policy for an incoming row whose key already exists."""

    LAST_COMMIT_WINS = "last_commit_wins"
    NEWEST_WINS = "newest_wins"


@dataclass(frozen=True)
class TableSpec:
    """Schema, layout and maintenance settings for a table.

    Attributes:
        schema: The columns, as DDL.
        cluster_by: An integer column. Files hold narrow ranges of it, so that a change only
            rewrites the files whose range it overlaps. Optional for a table that is only appended
            to or overwritten; without it, the table is written in a single pass.
        key: The primary key columns. If they include ``partition_by``, the same record can exist
            in several partitions; if not, a row moves when its partition value changes.
        partition_by: An integer or string column with one directory per value.
        order_by: Columns that rank rows with the same key; the greatest is the newest.
        conflict: Whether that ranking also applies to existing rows, or only within a batch.
        retained_commits: How many commits stay readable; all of them if None.
        rows_per_file: The target row count of a data file.
        write_tasks: A fixed number of write tasks; derived from the row count if None.
    """

    schema: str
    cluster_by: str | None = None
    key: tuple[str, ...] = ()
    partition_by: str | None = None
    order_by: tuple[str, ...] = ()
    conflict: Conflict = Conflict.LAST_COMMIT_WINS
    retained_commits: int | None = 2
    rows_per_file: int = 4_000_000
    write_tasks: int | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "key", tuple(self.key))
        object.__setattr__(self, "order_by", tuple(self.order_by))
        object.__setattr__(self, "conflict", Conflict(self.conflict))
        if self.key and self.cluster_by not in self.key:
            raise ValueError("cluster_by must be part of the key")
        if self.conflict is Conflict.NEWEST_WINS and not self.order_by:
            raise ValueError("newest_wins needs order_by columns")
        for name in ("retained_commits", "rows_per_file", "write_tasks"):
            if getattr(self, name) is not None and getattr(self, name) < 1:
                raise ValueError(f"{name} must be at least 1")

    @property
    def cluster_value(self) -> str:
        """SQL expression for the cluster value used in file ranges. Nulls sort first."""
        return f"coalesce(bigint({self.cluster_by or 0}), {1 - 2**63}L)"

    @property
    def keys_are_local(self) -> bool:
        """Whether a row's key determines its partition."""
        return self.partition_by is None or self.partition_by in self.key

    @property
    def meaning(self) -> tuple:
        """The options that are immutable once a table contains data."""
        layout = (self.schema, self.cluster_by, self.partition_by)
        return (*layout, self.key, self.order_by, self.conflict)
