"""Encode and decode the REST wire format: one nested JSON body per event."""

from __future__ import annotations

from pyspark.sql import DataFrame

from logweir.functions import strict_json
from logweir.functions.events import (
    INVALID_JSON,
    LEVEL_INVALID,
    Repairs,
    format_rejection_reason,
    normal_level,
    rejection_reason,
)
from logweir.functions.strict_json import (
    INT64,
    NUMBER,
    TEXT,
    TEXT_MAP,
    UINT64,
    JsonType,
)
from logweir.functions.times import (
    FIRST_EPOCH_MS,
    LAST_EPOCH_MS,
    UNSET_EPOCH_MS,
    truncate_to_millis,
)
from logweir.operators.frames import derive, derive_once
from logweir.schema import EVENT_COLUMNS

# The stages after decoding at which a request can fail.
VALIDATION_FAILED = "validation failed"
PUBLISH_FAILED = "publish failed"

# Maps each JSON field to (column, type), or to the layout of a nested object.
LAYOUT = {
    "id": ("id", UINT64),
    "timestamp": ("epoch_ms", UINT64),
    "logLevel": ("log_level", TEXT),
    "message": ("message", TEXT),
    "metadata": {
        "requestId": ("request_id", TEXT),
        "clientIp": ("client_ip", TEXT),
        "userAgent": ("user_agent", TEXT),
        "requestMethod": ("request_method", TEXT),
        "requestPath": ("request_path", TEXT),
        "responseStatus": ("response_status", INT64),
        "responseDuration": ("response_duration_ms", NUMBER),
        "extra": ("attrs", TEXT_MAP),
    },
    "source": {
        "host": ("host", TEXT),
        "service": ("service", TEXT),
        "environment": ("environment", TEXT),
        "extra": ("source_attrs", TEXT_MAP),
    },
}


def _get_json_types(layout: dict) -> dict[str, JsonType]:
    return {
        field: (
            strict_json.object_type(_get_json_types(entry))
            if isinstance(entry, dict)
            else entry[1]
        )
        for field, entry in layout.items()
    }


def _flatten_fields(layout: dict, parent_path: str) -> dict[str, str]:
    """Map each column to the SQL that extracts it from the decoded struct at `parent_path`."""
    columns = {}
    for field, entry in layout.items():
        if isinstance(entry, dict):
            columns |= _flatten_fields(entry, f"{parent_path}.{field}")
        else:
            column, json_type = entry
            columns[column] = json_type.or_zero(f"{parent_path}.{field}")
    return columns


def _nest_columns(layout: dict) -> str:
    """Build SQL that nests the columns into a struct matching `layout`."""
    fields = (
        f"{_nest_columns(entry) if isinstance(entry, dict) else entry[0]} AS {field}"
        for field, entry in layout.items()
    )
    return f"struct({', '.join(fields)})"


BODY_SCHEMA = strict_json.object_type(_get_json_types(LAYOUT)).sql_type


def decode(requests: DataFrame, repairs: Repairs = Repairs()) -> DataFrame:
    """Parse each request into event columns, or set `error` to the stage that rejected it.

    Rejected requests also get `details` for the client. Validation failures additionally set
    `reason` and, where applicable, `bad_level`.
    """
    timestamp_in_range = f"epoch_ms BETWEEN {FIRST_EPOCH_MS} AND {LAST_EPOCH_MS}"
    validation_error = rejection_reason(timestamp=f"nullif(epoch_ms, {UNSET_EPOCH_MS})")
    error = f"""CASE WHEN sent.problem IS NOT NULL THEN '{INVALID_JSON}'
        WHEN fault IS NOT NULL THEN '{VALIDATION_FAILED}'
        WHEN NOT {timestamp_in_range} THEN '{PUBLISH_FAILED}' END"""
    bad_level = f"if(reason = '{LEVEL_INVALID}', log_level, NULL)"
    details = f"""coalesce(sent.problem, {format_rejection_reason("reason", bad_level)},
        if(error IS NULL, NULL, 'timestamp lies outside the years 0 to 9999'))"""
    return (
        derive_once(
            requests,
            sent=strict_json.parse_first_object("body", _get_json_types(LAYOUT)),
        )
        .transform(derive, **_flatten_fields(LAYOUT, "sent.value"))
        # The field is unsigned, but pre-1970 timestamps wrap into the upper half of its range.
        .transform(
            derive, epoch_ms=f"bigint(epoch_ms - if(epoch_ms < {2**63}, 0, {2**64}))"
        )
        .transform(
            derive,
            log_level=normal_level(),
            timestamp=f"""CASE WHEN epoch_ms = 0 THEN {truncate_to_millis("received_at")}
                WHEN {timestamp_in_range} THEN timestamp_millis(epoch_ms) END""",
            response_status=f"int(pmod(response_status, {strict_json.MAX_UINT16 + 1}))",
            attrs="map_filter(map_concat(source_attrs, attrs), (key, value) -> key <> '')",
        )
        .transform(derive, **repairs.columns())
        .transform(derive, fault=f"if(sent.problem IS NULL, {validation_error}, NULL)")
        .transform(derive_once, reason="fault", error=error)
        .selectExpr(
            *requests.columns,
            *EVENT_COLUMNS,
            "repaired",
            "error",
            "reason",
            f"{bad_level} AS bad_level",
            f"{details} AS details",
        )
    )


def build_responses(decoded: DataFrame) -> DataFrame:
    """Build the HTTP response for each decoded request: an acknowledgement or rejection reason."""
    return decoded.selectExpr(
        "request_no",
        f"""CASE WHEN error IS NULL THEN 201 WHEN error = '{PUBLISH_FAILED}' THEN 502
            ELSE 400 END AS http_status""",
        "error IS NULL AS success",
        "error",
        "reason",
        "if(error IS NULL, id, NULL) AS id",
        "if(error IS NULL, service, NULL) AS service",
    )


def encode(events: DataFrame) -> DataFrame:
    """Each event as a REST `body`, with all its attrs in `metadata.extra`."""
    prepared = derive(
        events,
        epoch_ms="unix_millis(timestamp)",
        source_attrs="cast(map() AS map<string,string>)",
    )
    return prepared.selectExpr(f"to_json({_nest_columns(LAYOUT)}) AS body")
