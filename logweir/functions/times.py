"""Expressions that convert between timestamps and their wire formats."""

from __future__ import annotations

from logweir.functions.text import quote

# Sentinel value that producers write for an unset timestamp.
UNSET_TIME = "0001-01-01T00:00:00Z"
UNSET_EPOCH_MS = -62_135_596_800_000

# The range RFC 3339 can represent: the first millisecond of year 0 to the last of year 9999.
FIRST_EPOCH_MS = -62_167_219_200_000
LAST_EPOCH_MS = 253_402_300_799_999

_RFC_3339 = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?"
    r"(Z|[+-]([01][0-9]|2[0-3]):[0-5][0-9])\z"
)


def floor_div(dividend: str, divisor: int) -> str:
    """Divide, rounding toward negative infinity so pre-1970 timestamps truncate consistently."""
    return f"({dividend} div {divisor} - if({dividend} % {divisor} < 0, 1, 0))"


def truncate_to_millis(timestamp: str) -> str:
    """Truncate a timestamp to the log table's millisecond precision."""
    return f"date_trunc('MILLISECOND', {timestamp})"


def window_start(timestamp: str, window_seconds: int) -> str:
    """Return the start of the tumbling window of the given length that contains a timestamp."""
    epoch_seconds = f"unix_seconds({timestamp})"
    return (
        f"timestamp_seconds({epoch_seconds} - pmod({epoch_seconds}, {window_seconds}))"
    )


def week_start(time: str) -> str:
    """Return the Monday of the week that contains a date or timestamp."""
    return f"trunc(to_date({time}), 'WEEK')"


def from_epoch_nanos(nanos: str) -> str:
    """Convert Unix epoch nanoseconds to a timestamp, truncated to milliseconds."""
    return f"timestamp_millis({floor_div(nanos, 1_000_000)})"


def to_rfc3339(timestamp: str) -> str:
    """Format a UTC timestamp like 2025-04-02T08:15:00.25Z, without trailing fractional zeros."""
    return f"concat(replace(string({timestamp}), ' ', 'T'), 'Z')"


def from_rfc3339(text: str) -> str:
    """Parse an RFC 3339 string into a timestamp, returning null for any other input.

    A plain cast would also accept bare dates and times without an offset, and would reject
    offsets beyond 18 hours.
    """
    is_utc = f"endswith({text}, 'Z')"
    local_time = (
        f"try_cast(left({text}, length({text}) - if({is_utc}, 1, 6)) AS timestamp)"
    )
    offset_minutes = f"""if({is_utc}, 0, if(substr({text}, -6, 1) = '-', -1, 1)
        * (int(substr({text}, -5, 2)) * 60 + int(substr({text}, -2))))"""
    return f"""CASE WHEN {text} RLIKE {quote(_RFC_3339)}
        THEN timestamp_micros(unix_micros({local_time}) - {offset_minutes} * 60000000L) END"""
