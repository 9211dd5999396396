"""Log event validation and normalization, shared by the gateway, writer, storage and reports."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from logweir.functions.text import is_blank, one_of, quote, trimmed
from logweir.schema import DEFAULT_LEVEL, ERROR_LEVELS, EVENT_FIELDS, LEVELS

# Rejection reasons, in validation order. Producers match on these exact strings.
INVALID_JSON = "invalid json"
MESSAGE_REQUIRED = "message is required"
SERVICE_REQUIRED = "source.service is required"
LEVEL_INVALID = "logLevel is invalid"
TIMESTAMP_REQUIRED = "timestamp is required"

IS_ERROR = one_of("log_level", ERROR_LEVELS)
IS_TIMED = "(response_duration_ms > 0)"
HAS_STATUS = "(response_status > 0)"
# '-' is a placeholder that unrelated requests share.
HAS_REQUEST = "(request_id NOT IN ('', '-'))"

ERROR_COUNT = f"count_if({IS_ERROR})"
LOG_DATE = "to_date(timestamp)"
HOUR = "date_trunc('HOUR', timestamp)"
# An all-zero trace ID is a placeholder, so it maps to null just like a missing ID.
TRACE_ID = "if(btrim(attrs['traceId'], '0') <> '', attrs['traceId'], NULL)"

_ZERO_VALUES = {"timestamp": "NULL", "string": "''", "map<string,string>": "map()"}


def or_zero(column: str) -> str:
    """Replace null in an event column with '', 0 or an empty map. Null timestamps stay null."""
    sql_type = EVENT_FIELDS[column]
    return f"cast(coalesce({column}, {_ZERO_VALUES.get(sql_type, '0')}) AS {sql_type})"


def percent(numerator: str, denominator: str) -> str:
    """Return 100 * numerator / denominator as a double, or 0 if the denominator is 0."""
    return f"coalesce(try_divide(100D * {numerator}, {denominator}), 0D)"


def normal_level(level: str = "log_level") -> str:
    """Trim and uppercase a log level, using the default if it is blank. Unknown levels are kept."""
    return f"if({is_blank(level)}, '{DEFAULT_LEVEL}', upper({trimmed(level)}))"


def is_known_level(level: str = "log_level") -> str:
    """Check whether a log level is in `LEVELS`, ignoring case and surrounding whitespace."""
    return one_of(f"upper({trimmed(level)})", LEVELS)


def rejection_reason(
    message: str = "message",
    service: str = "service",
    level: str = "log_level",
    timestamp: str = "timestamp",
) -> str:
    """Return an event's first validation error, or null if the event is valid."""
    return f"""CASE
        WHEN {is_blank(message)} THEN '{MESSAGE_REQUIRED}'
        WHEN {is_blank(service)} THEN '{SERVICE_REQUIRED}'
        WHEN {level} <> '' AND NOT {is_known_level(level)} THEN '{LEVEL_INVALID}'
        WHEN {timestamp} IS NULL THEN '{TIMESTAMP_REQUIRED}' END"""


def format_rejection_reason(reason: str, bad_level: str) -> str:
    """Format a rejection reason for the producer, appending the quoted invalid level, if any."""
    quoted_level = f"btrim(to_json(array({bad_level})), '[]')"
    return f"({reason} || if({bad_level} IS NULL, '', ': ' || {quoted_level}))"


@dataclass(frozen=True)
class Repairs:
    """Corrections applied to decoded events before validation. The default is a no-op.

    `levels` maps trimmed, uppercased log levels to replacements. `service` fills in blank services.
    """

    levels: Mapping[str, str] = field(default_factory=dict)
    service: str | None = None

    def of_level(self, level: str) -> str:
        cases = " ".join(
            f"WHEN {quote(old)} THEN {quote(new)}" for old, new in self.levels.items()
        )
        return f"CASE {level} {cases} ELSE {level} END" if cases else level

    def of_service(self, service: str) -> str:
        if self.service is None:
            return service
        return f"if({is_blank(service)}, {quote(self.service)}, {service})"

    def columns(self) -> dict[str, str]:
        """Return expressions for the corrected `log_level` and `service`, and a `repaired` flag."""
        level = self.of_level("log_level")
        service = self.of_service("service")
        repaired = f"{level} <> log_level OR {service} <> service"
        return {"repaired": repaired, "log_level": level, "service": service}
