"""Encode and decode the topic wire format: one flat JSON object per event."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from logweir.functions import strict_json
from logweir.functions.events import (
    INVALID_JSON,
    normal_level,
    or_zero,
    rejection_reason,
)
from logweir.functions.text import quote
from logweir.functions.times import (
    UNSET_TIME,
    from_rfc3339,
    to_rfc3339,
    truncate_to_millis,
)
from logweir.operators.frames import derive, derive_once, struct_of
from logweir.schema import EVENT_COLUMNS, SCALAR_COLUMNS, TEXT_COLUMNS

PAYLOAD_FIELDS = {
    "timestamp": replace(strict_json.TEXT, zero=quote(UNSET_TIME)),
    "id": strict_json.UINT64,
    **dict.fromkeys(TEXT_COLUMNS, strict_json.TEXT),
    "response_status": strict_json.UINT16,
    "response_duration_ms": strict_json.NUMBER,
    "attrs": strict_json.TEXT_MAP,
}


def encode_event() -> str:
    """Build SQL that serializes the event columns as a payload, omitting only empty `attrs`."""
    fields = {name: or_zero(name) for name in EVENT_COLUMNS}
    fields["timestamp"] = to_rfc3339("timestamp")
    fields["attrs"] = "if(size(attrs) > 0, attrs, NULL)"
    return f"to_json({struct_of(fields)}, map('ignoreNullFields', 'true'))"


def read_published(records: DataFrame) -> DataFrame:
    """Parse payloads encoded by this library, adding the event columns and `timestamp_text`.

    Skips validation and normalization. Use `decode` for payloads from other producers.
    """
    event = strict_json.parse_trusted_object("payload", PAYLOAD_FIELDS)
    return derive_once(records, event=event).selectExpr(
        *records.columns,
        "event.timestamp AS timestamp_text",
        "timestamp(event.timestamp) AS timestamp",
        *(f"event.{name}" for name in SCALAR_COLUMNS if name != "timestamp"),
        "coalesce(event.attrs, map()) AS attrs",
    )


def decode(records: DataFrame) -> DataFrame:
    """Parse `payload` into event columns and add a rejection `reason` for invalid records.

    Levels are normalized and timestamps truncated to milliseconds. Only invalid records keep their
    `payload`, and their event columns are undefined.
    """
    event = {
        name: json_type.or_zero(f"sent.value.{name}")
        for name, json_type in PAYLOAD_FIELDS.items()
    }
    event_time = from_rfc3339(event["timestamp"])
    event.update(
        timestamp=truncate_to_millis("sent_at"),
        log_level=normal_level(event["log_level"]),
    )
    validation_error = rejection_reason(
        timestamp=f"nullif(sent_at, timestamp '{UNSET_TIME}')"
    )
    reason = f"if(sent.problem IS NOT NULL OR sent_at IS NULL, '{INVALID_JSON}', {validation_error})"
    return (
        derive_once(
            records, sent=strict_json.parse_single_object("payload", PAYLOAD_FIELDS)
        )
        .transform(derive, sent_at=event_time)
        .transform(derive, **event)
        .transform(derive_once, reason=reason)
        .transform(derive, payload="if(reason IS NULL, NULL, payload)")
        .drop("sent", "sent_at")
    )
