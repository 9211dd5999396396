"""Schemas for log events at each stage from the sender to the log table."""

from __future__ import annotations

from collections.abc import Mapping

DEFAULT_TOPIC = "logs.ingestion.raw.v1"
RETENTION_DAYS = 30

# Known log levels in ascending severity, and the subset treated as errors.
LEVELS = ("DEBUG", "INFO", "WARN", "ERROR", "FATAL")
ERROR_LEVELS = ("ERROR", "FATAL")
DEFAULT_LEVEL = "INFO"

# Stored events have no nulls: missing strings default to '', numbers to 0, attrs to an empty map.
EVENT_FIELDS = {
    "timestamp": "timestamp",
    "id": "decimal(20,0)",
    "log_level": "string",
    "message": "string",
    "service": "string",
    "host": "string",
    "environment": "string",
    "request_id": "string",
    "client_ip": "string",
    "user_agent": "string",
    "request_method": "string",
    "request_path": "string",
    "response_status": "int",
    "response_duration_ms": "double",
    "attrs": "map<string,string>",
}
LOG_FIELDS = {**EVENT_FIELDS, "ingested_at": "timestamp"}

EVENT_COLUMNS = tuple(EVENT_FIELDS)
SCALAR_COLUMNS = tuple(name for name in EVENT_FIELDS if name != "attrs")
TEXT_COLUMNS = tuple(name for name, dtype in EVENT_FIELDS.items() if dtype == "string")

# Metadata that the gateway records for every request, regardless of protocol.
REQUEST_FIELDS = {
    "request_no": "bigint",
    "received_at": "timestamp",
    "sender": "string",
}

# A broker record is uniquely identified by its topic, partition and offset.
PARTITION_KEY = ("topic", "partition_no")
RECORD_KEY_FIELDS = {"topic": "string", "partition_no": "bigint", "offset_no": "bigint"}
RECORD_KEY = tuple(RECORD_KEY_FIELDS)


def resource_logs_type(
    time_type: str, int_type: str = "bigint", severity_type: str = "int"
) -> str:
    """Return the DDL type of an OTLP export's `resource_logs`, using the given integer field types."""
    value_type = f"""struct<
        string_value: string, bool_value: boolean, int_value: {int_type}, double_value: double,
        array_value: array<string>, kvlist_value: array<struct<key: string, value: string>>,
        bytes_value: binary>"""
    attributes_type = f"array<struct<key: string, value: {value_type}>>"
    return f"""array<struct<
        resource: struct<attributes: {attributes_type}>,
        scope_logs: array<struct<
            scope: struct<name: string, attributes: {attributes_type}>,
            log_records: array<struct<
                time_unix_nano: {time_type}, severity_number: {severity_type},
                severity_text: string, body: {value_type}, attributes: {attributes_type}
            >>
        >>
    >>"""


def to_ddl(fields: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in fields.items())
