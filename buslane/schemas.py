"""Bus report schemas for each pipeline stage, from the feed to the dashboard."""

from __future__ import annotations

from typing import NamedTuple


class ReportField(NamedTuple):
    """A report field definition. JSON names are case-sensitive; column names are lowercased."""

    json_name: str
    source_type: str
    lake_type: str
    required: bool = False
    max_length: int | None = None

    @property
    def column(self) -> str:
        return self.json_name.lower()


# Source table columns and constraints. CDC encodes booleans as 1 or 0 and timestamps as epoch
# milliseconds.
REPORT_FIELDS = (
    ReportField("record_id", "bigint", "bigint", required=True),
    ReportField("id", "bigint", "bigint", required=True),
    ReportField("routeId", "bigint", "bigint", required=True),
    ReportField("directionId", "string", "string", max_length=40),
    ReportField("predictable", "boolean", "int"),
    ReportField("secsSinceReport", "int", "int", required=True),
    ReportField("kph", "int", "int", required=True),
    ReportField("heading", "int", "int"),
    ReportField("lat", "double", "double", required=True),
    ReportField("lon", "double", "double", required=True),
    ReportField("leadingVehicleId", "bigint", "bigint"),
    ReportField("event_time", "timestamp_ntz", "bigint"),
)

# The feed omits the primary key and event time; both are assigned on insert.
FEED_FIELDS = REPORT_FIELDS[1:-1]

REPORT_COLUMNS = tuple(field.column for field in REPORT_FIELDS)

# Change log row images contain every column except the primary key.
IMAGE_COLUMNS = REPORT_COLUMNS[1:]

SOURCE_SCHEMA = ", ".join(
    f"{field.column} {field.source_type}" for field in REPORT_FIELDS
)
LAKE_SCHEMA = ", ".join(f"{field.column} {field.lake_type}" for field in REPORT_FIELDS)
IMAGE_SCHEMA = ", ".join(
    f"{field.column} {field.source_type}" for field in REPORT_FIELDS[1:]
)

POLL_SCHEMA = (
    "poll_id bigint, polled_at timestamp_ntz, url string, http_status int, body string"
)

CHANGE_LOG_SCHEMA = (
    "log_pos bigint, committed_at timestamp_ntz, db_name string, table_name string, op string, "
    f"record_id bigint, before_row struct<{IMAGE_SCHEMA}>, after_row struct<{IMAGE_SCHEMA}>"
)

MESSAGE_SCHEMA = (
    "msg_key binary, msg_value binary, topic string, msg_partition int, msg_offset bigint, "
    "msg_time timestamp_ntz, msg_time_type int, batch_no int"
)

# Source table identifiers, which also form the CDC topic name.
SERVER = "dbserver1"
DATABASE = "demo"
TABLE = "bus_status"
REPORT_TOPIC = f"{SERVER}.{DATABASE}.{TABLE}"
