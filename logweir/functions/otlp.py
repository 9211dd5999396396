"""Expressions that convert OTLP values, attributes and severities to event fields."""

from __future__ import annotations

from logweir.functions.events import normal_level
from logweir.functions.strict_json import MAX_UINT16
from logweir.functions.text import plain_decimal, quote
from logweir.schema import DEFAULT_LEVEL, EVENT_FIELDS

# Source attribute keys for each event field, in priority order.
FIELD_KEYS = {
    "service": ("service.name", "service"),
    "host": ("host.name", "host"),
    "environment": ("deployment.environment", "environment"),
    "request_id": ("http.request_id", "request_id", "requestId"),
    "client_ip": ("client.address", "client_ip", "clientIp"),
    "user_agent": ("user_agent.original", "user_agent", "userAgent"),
    "request_method": ("http.request.method", "request_method", "requestMethod"),
    "request_path": ("url.path", "request_path", "requestPath"),
    "response_status": (
        "http.response.status_code",
        "response_status",
        "responseStatus",
    ),
    "response_duration_ms": (
        "http.server.request.duration",
        "response_duration_ms",
        "responseDuration",
    ),
}

# Minimum severity number for each level. Lower numbers (TRACE, unset) get the default level.
SEVERITY_FLOORS = {"DEBUG": 5, "INFO": 9, "WARN": 13, "ERROR": 17, "FATAL": 21}

VALUE_KINDS = ("string", "bool", "int", "double", "array", "kvlist", "bytes")

_LEADING_DIGITS = "^ *([0-9]+)"
_LEADING_NUMBER = r"^ *([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"


def value_kind(value: str) -> str:
    """Return the kind of an OTLP value based on which field is set, or 'none' if it is unset."""
    cases = " ".join(
        f"WHEN {value}.{kind}_value IS NOT NULL THEN '{kind}'" for kind in VALUE_KINDS
    )
    return f"CASE {cases} ELSE 'none' END"


def value_text(value: str) -> str:
    """Stringify an OTLP value. Lists become compact JSON; unset values and empty lists become ''.

    Returns null only for a list that the decoder could not render and flagged with a null element.
    """
    members = f"transform({value}.kvlist_value, m -> btrim(to_json(map(m.key, m.value)), '{{}}'))"
    return f"""coalesce(
        {value}.string_value,
        string({value}.bool_value),
        string({value}.int_value),
        {plain_decimal(f"{value}.double_value")},
        make_valid_utf8(string({value}.bytes_value)),
        if(size({value}.kvlist_value) > 0, '{{' || array_join({members}, ',') || '}}', NULL),
        CASE WHEN coalesce(size({value}.array_value), 0) < 1 THEN ''
            WHEN {value}.array_value[0] IS NOT NULL THEN to_json({value}.array_value) END)"""


def attribute_map(attributes: str) -> str:
    """Convert attributes to a string map, dropping empty keys and keeping each key's last value."""
    valid_attrs = f"filter({attributes}, attribute -> attribute.key <> '')"
    entry = f"struct(attribute.key, {value_text('attribute.value')})"
    return f"coalesce(map_from_entries(transform({valid_attrs}, attribute -> {entry})), map())"


def severity_level(text: str, number: str) -> str:
    """Derive the log level from the severity text if set (even if unknown), else the number."""
    cases = " ".join(
        f"WHEN {number} >= {min_severity} THEN '{level}'"
        for level, min_severity in reversed(SEVERITY_FLOORS.items())
    )
    return f"CASE WHEN {text} <> '' THEN {normal_level(text)} {cases} ELSE '{DEFAULT_LEVEL}' END"


def _parse_field_attribute(field: str, key: str, attr_maps: tuple[str, ...]) -> str:
    """Parse an attribute as a field value, or return null. Text after a number is ignored."""
    raw_value = (
        f"coalesce({', '.join(f'{attrs}[{quote(key)}]' for attrs in attr_maps)})"
    )
    if field == "response_status":
        status = (
            f"try_cast(regexp_extract({raw_value}, {quote(_LEADING_DIGITS)}) AS int)"
        )
        return f"if({status} <= {MAX_UINT16}, {status}, NULL)"
    if field == "response_duration_ms":
        duration = (
            f"try_cast(regexp_extract({raw_value}, {quote(_LEADING_NUMBER)}) AS double)"
        )
        return f"if(abs({duration}) < double('Infinity'), {duration}, NULL)"
    return f"if({raw_value} <> '', {raw_value}, NULL)"


def field_value(field: str, *attr_maps: str) -> str:
    """Resolve an event field from the first of its attribute keys with a valid value.

    `attr_maps` are in precedence order: a key in an earlier map shadows the same key in later ones.
    """
    candidates = ", ".join(
        _parse_field_attribute(field, key, attr_maps) for key in FIELD_KEYS[field]
    )
    default = "''" if EVENT_FIELDS[field] == "string" else "0"
    return f"coalesce({candidates}, {default})"


def field_source(field: str, *attr_maps: str) -> str:
    """Return the attribute key that `field_value` uses, or '' if none has a valid value."""
    cases = " ".join(
        f"WHEN {_parse_field_attribute(field, key, attr_maps)} IS NOT NULL THEN {quote(key)}"
        for key in FIELD_KEYS[field]
    )
    return f"CASE {cases} ELSE '' END"
