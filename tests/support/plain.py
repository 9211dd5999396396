"""Pure-Python reference implementation of the ingestion rules, used to verify the Spark jobs."""

from __future__ import annotations

import base64
import json
import math
import re
from datetime import UTC, datetime, timedelta

import numpy as np
from google.protobuf import json_format
from google.protobuf.message import DecodeError

from logweir.schema import LEVELS, TEXT_COLUMNS
from logweir.sources.otlp_wire import get_request_class

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
WHITESPACE = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f"
)
SEVERITY_LEVELS = ("TRACE", "DEBUG", "INFO", "WARN", "ERROR", "FATAL")
Request = get_request_class()

# Source attribute keys for each event field, in priority order, defined independently of logweir.
FIELD_KEYS = {
    field: keys
    for field, *keys in map(
        str.split,
        """service service.name service
        host host.name host
        environment deployment.environment environment
        request_id http.request_id request_id requestId
        client_ip client.address client_ip clientIp
        user_agent user_agent.original user_agent userAgent
        request_method http.request.method request_method requestMethod
        request_path url.path request_path requestPath
        response_status http.response.status_code response_status responseStatus
        response_duration_ms http.server.request.duration response_duration_ms responseDuration
        """.strip().splitlines(),
    )
}


def cut(timestamp: datetime) -> datetime:
    return timestamp.replace(microsecond=timestamp.microsecond // 1000 * 1000)


def normalize_level(level: str) -> str:
    return level.strip(WHITESPACE).upper() or "INFO"


def attrs_text(attrs: dict) -> str:
    return ";".join(f"{key}={value}" for key, value in sorted(attrs.items()))


def fault(event: dict) -> str | None:
    checks = {
        "message is required": (event["message"] or "").strip(WHITESPACE),
        "source.service is required": (event["service"] or "").strip(WHITESPACE),
        "logLevel is invalid": (event["log_level"] or "INFO").strip(WHITESPACE).upper()
        in LEVELS,
        "timestamp is required": event["timestamp"]
        not in (None, datetime.min.replace(tzinfo=UTC)),
    }
    return next((reason for reason, passed in checks.items() if not passed), None)


def _reject_json_constant(constant: str):
    raise ValueError(constant)


_JSON_DECODER = json.JSONDecoder(
    object_pairs_hook=tuple, parse_constant=_reject_json_constant
)


def _check_type_or_default(value, default, *allowed_types):
    if value is not None and type(value) not in (allowed_types or (type(default),)):
        raise ValueError("wrong type")
    if isinstance(value, str):
        return value.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
    return default if value is None else value


class _JsonMembers:
    """Typed accessors for the members of a JSON object.

    With `repeats`, every occurrence of a duplicate key is processed instead of only the last.
    """

    def __init__(self, pairs, repeats: bool = False) -> None:
        self._pairs = _check_type_or_default(pairs, ())
        self._repeats = repeats

    def _all(self, name: str) -> list:
        matches = [value for key, value in self._pairs if key.lower() == name.lower()]
        return matches if self._repeats else matches[-1:]

    def _scalar(self, name: str, default, is_valid, *allowed_types):
        values = [
            _check_type_or_default(value, default, *allowed_types)
            for value in self._all(name)
            if value is not None
        ]
        return (
            [default, *values][-1]
            if all(map(is_valid, values))
            else _reject_json_constant(name)
        )

    def inner(self, name: str) -> _JsonMembers:
        return _JsonMembers(
            sum((_check_type_or_default(pairs, ()) for pairs in self._all(name)), ()),
            self._repeats,
        )

    def text(self, name: str, default: str = "") -> str:
        return self._scalar(name, default, lambda text: True)

    def texts(self, name: str) -> dict:
        merged = {}
        for pairs in self._all(name):
            entries = {
                _check_type_or_default(k, ""): _check_type_or_default(v, "")
                for k, v in _check_type_or_default(pairs, ())
            }
            merged = {} if pairs is None else merged | entries
        return merged

    def whole(self, name: str, valid_range: range) -> int:
        return self._scalar(name, 0, lambda number: number in valid_range)

    def number(self, name: str) -> float:
        return float(
            self._scalar(name, 0, lambda number: abs(number) < 2**1024, int, float)
        )


def rest_request(request: dict, repair=lambda event: event) -> dict:
    """Parse and validate a REST request, returning it with `error`, `reason` and `events`."""
    try:
        root = _JsonMembers(
            _JSON_DECODER.raw_decode((request["body"] or "").lstrip(" \t\r\n"))[0],
            repeats=True,
        )
        metadata = root.inner("metadata")
        source = root.inner("source")
        millis = (root.whole("timestamp", range(2**64)) + 2**63) % 2**64 - 2**63
        event = {
            "timestamp": cut(request["received_at"]),
            "id": root.whole("id", range(2**64)),
            "log_level": normalize_level(root.text("logLevel")),
            "message": root.text("message"),
            **{name: source.text(name) for name in TEXT_COLUMNS[2:5]},
            **{name: metadata.text(name.replace("_", "")) for name in TEXT_COLUMNS[5:]},
            "response_status": metadata.whole("responseStatus", range(-(2**63), 2**63))
            % 65536,
            "response_duration_ms": metadata.number("responseDuration"),
            "attrs": source.texts("extra") | metadata.texts("extra"),
        }
    except ValueError:
        return _make_outcome(request, "invalid json")
    event["attrs"].pop("", None)
    event, is_timestamp_in_range = repair(event), True
    try:
        if millis:
            event["timestamp"] = EPOCH + timedelta(milliseconds=millis)
    except OverflowError:
        is_timestamp_in_range = False
    if reason := fault(event):
        return _make_outcome(
            request, "validation failed", reason=reason, bad_event=event
        )
    if not is_timestamp_in_range:
        return _make_outcome(request, "publish failed")
    return _make_outcome(request, None, events=[event])


def _make_outcome(request: dict, error: str | None, **details) -> dict:
    defaults = {"reason": None, "bad_record_no": None, "records": None, "events": []}
    return {**request, **defaults, "error": error, **details}


def flatten_events(outcomes: list[dict]) -> list[dict]:
    return [
        {
            **outcome,
            **event,
            "record_no": record_no,
            "attrs_text": attrs_text(event["attrs"]),
        }
        for outcome in outcomes
        for record_no, event in enumerate(outcome["events"])
    ]


def parse_payload_event(payload: str | None) -> dict:
    """Parse a payload into event columns and a rejection `reason`, which is None if valid."""
    try:
        root = _JsonMembers(_JSON_DECODER.decode(payload or ""))
        raw_timestamp = root.text("timestamp", "0001-01-01T00:00:00Z")
        if not re.fullmatch(
            r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)", raw_timestamp
        ):
            _reject_json_constant(raw_timestamp)
        event = {
            **{name: root.text(name) for name in TEXT_COLUMNS},
            "timestamp": datetime.fromisoformat(raw_timestamp).astimezone(UTC),
            "id": root.whole("id", range(2**64)),
            "log_level": normalize_level(root.text("log_level")),
            "response_status": root.whole("response_status", range(65536)),
            "response_duration_ms": root.number("response_duration_ms"),
            "attrs": root.texts("attrs"),
        }
    except ValueError:
        return {"reason": "invalid json"}
    return event | {
        "reason": fault(event),
        "timestamp": cut(event["timestamp"]),
        "log_date": event["timestamp"].date(),
        "attrs_text": attrs_text(event["attrs"]),
    }


def is_json(request: dict) -> bool:
    return "json" in (request["content_type"] or "").lower()


# A quoted integer must be a valid JSON number, but the protobuf library also accepts "007".
_ZERO_PADDED = re.compile(r'(?i)(nano|int_?value)": ?"-?0[0-9]')


def _replace_severity_name(name: re.Match) -> str:
    return (
        str(4 * SEVERITY_LEVELS.index(name[1]) + int(name[2] or 1))
        if name[1] in SEVERITY_LEVELS
        else name[0]
    )


def parse_otlp_body(request: dict) -> list | None:
    """Parse the body into resource logs with the protobuf library, or return None on failure."""
    body = (request["body"] or b"")[: 8 << 20]
    try:
        if is_json(request):
            text = re.sub(
                r'"SEVERITY_NUMBER_([A-Z]+)([234]?)"',
                _replace_severity_name,
                body.decode(),
            )
            if type(_JSON_DECODER.decode(text)) is not tuple or _ZERO_PADDED.search(
                text
            ):
                return None
            message = json_format.Parse(text, Request())
        else:
            message = Request.FromString(body)
    except (ValueError, DecodeError, json_format.ParseError):
        return None
    fields = json_format.MessageToDict(message, preserving_proto_field_name=True)
    return fields.get("resource_logs", [])


def get_value_kind(value: dict | None) -> str:
    names = [name for name, content in (value or {}).items() if content is not None]
    return names[0].removesuffix("_value") if names else "none"


def stringify_value(value: dict | str | None) -> str:
    """Convert a value from a typed export or from `parse_otlp_body` to a string."""
    if isinstance(value, str) or (kind := get_value_kind(value)) == "none":
        return value if isinstance(value, str) else ""
    content = value[f"{kind}_value"]
    if kind in ("array", "kvlist"):
        members = content.get("values", []) if isinstance(content, dict) else content

        def to_json_string(member) -> str:
            return json.dumps(stringify_value(member), ensure_ascii=False)

        if kind == "array":
            return f"[{','.join(map(to_json_string, members))}]" if members else ""
        pairs = [
            f"{to_json_string(m.get('key'))}:{to_json_string(m.get('value'))}"
            for m in members
        ]
        return f"{{{','.join(pairs)}}}" if members else ""
    if kind == "bytes":
        raw = base64.b64decode(content) if isinstance(content, str) else content
        return raw.decode(errors="replace")
    if kind == "double":
        text = np.format_float_positional(float(content), trim="-")
        return {"nan": "NaN", "inf": "+Inf", "-inf": "-Inf"}.get(text, text)
    return json.dumps(content) if kind == "bool" else str(content)


def attributes(entity: dict | None) -> list:
    return (entity or {}).get("attributes") or []


def stringify_attributes(entity: dict | None) -> dict:
    return {
        a["key"]: stringify_value(a.get("value"))
        for a in attributes(entity)
        if a.get("key")
    }


def iter_log_records(resource_logs: list | None):
    """Yield (indices, resource, scope, record) for each log record."""
    for i, resource in enumerate(resource_logs or []):
        for j, scope in enumerate(resource.get("scope_logs") or []):
            for k, record in enumerate(scope.get("log_records") or []):
                yield (i, j, k), resource.get("resource"), scope.get("scope"), record


def resolve_field(field: str, attrs: dict) -> tuple:
    """Return the key and parsed value of the highest-priority valid attribute for a field."""
    for key in FIELD_KEYS[field]:
        text = attrs.get(key, "")
        if field == "response_status":
            if (digits := re.match(" *[0-9]+", text)) and int(digits[0]) < 65536:
                return key, int(digits[0])
        elif field == "response_duration_ms":
            number = re.match(
                r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII
            )
            if number and math.isfinite(float(number[0])):
                return key, float(number[0])
        elif text:
            return key, text
    return "", "" if field in TEXT_COLUMNS else 0


def otlp_request(request: dict, repair=lambda event: event) -> dict:
    """Process a typed export or HTTP request, adding `error`, `reason`, `records` and `events`."""
    resource_logs = (
        parse_otlp_body(request)
        if "body" in request
        else request["resource_logs"] or []
    )
    if resource_logs is None:
        return _make_outcome(
            request, f"invalid otlp {'json' if is_json(request) else 'protobuf'}"
        )
    events = []
    for _, resource, _, record in iter_log_records(resource_logs):
        attrs = stringify_attributes(resource) | stringify_attributes(record)
        nanos = int(record.get("time_unix_nano") or 0)
        number = record.get("severity_number") or 0
        fallback_level = (
            SEVERITY_LEVELS[min((number - 1) // 4, 5)] if number > 4 else "INFO"
        )
        event_time = EPOCH + timedelta(milliseconds=nanos // 10**6)
        events.append(
            {
                "timestamp": event_time if nanos else cut(request["received_at"]),
                "id": 0,
                "log_level": normalize_level(
                    record.get("severity_text") or fallback_level
                ),
                "message": stringify_value(record.get("body")),
                **{field: resolve_field(field, attrs)[1] for field in FIELD_KEYS},
                "attrs": attrs,
            }
        )
    events = [repair(event) for event in events]
    for number, event in enumerate(events):
        if reason := fault(event):
            details = {
                "reason": reason,
                "bad_record_no": number,
                "records": len(events),
            }
            return _make_outcome(
                request, "otlp mapping failed", bad_event=event, **details
            )
    return _make_outcome(request, None, records=len(events), events=events)
