"""Log filtering by the dashboard's time range, five field filters and saved views."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import reduce
from operator import and_
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.events import LOG_DATE
from logweir.operators.frames import derive

PATTERN_COLUMNS = ("service", "environment", "log_level", "host")
DEFAULT_RANGE = timedelta(hours=1)
VIEW_START = (
    f"coalesce(time_from, time_to - INTERVAL {DEFAULT_RANGE.total_seconds()} SECONDS)"
)

# Maximum number of views to inline in the query plan as literals; above this, a join is used.
MAX_INLINE_VIEWS = 64

# Matches a pattern up to its next '$' that is neither escaped nor inside a character class.
_UP_TO_END_ANCHOR = r"(?s)\G((?:\\.|\[\^?\]?(?:\\.|[^\]])*+\]|[^$])*+)\$"

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def timestamp_literal(dt: datetime) -> Column:
    """Build a timestamp literal that is independent of the system time zone."""
    return F.expr(f"timestamp '{as_utc(dt).isoformat()}'")


def in_time_range(column: str, start: datetime | None, end: datetime | None) -> Column:
    """Build the predicate `start <= column < end`. None leaves that side unbounded."""
    after_start = F.col(column) >= timestamp_literal(start) if start else F.lit(True)
    return (
        after_start & (F.col(column) < timestamp_literal(end)) if end else after_start
    )


def _with_re2_semantics(pattern: Column) -> Column:
    """Rewrite a regex so '$' matches only at end of input and '.' excludes only line feeds."""
    return F.concat(
        F.lit("(?d)"), F.regexp_replace(pattern, _UP_TO_END_ANCHOR, r"$1\\z")
    )


def exact_match_pattern(values: Iterable[str]) -> str:
    """Build a regex that exactly matches any of the values selected in a multi-value filter."""
    return rf"\A(?:{'|'.join(map(re.escape, values))})\z"


@dataclass(frozen=True)
class LogFilter:
    """Selects logs with `time_from <= timestamp < time_to` that match all five field filters.

    Patterns are case-sensitive, unanchored regular expressions applied to their column. `search`
    is a case-insensitive literal substring match on the message. Filters that are None or empty
    match every log.
    """

    time_from: datetime | None = None
    time_to: datetime | None = None
    service: str | None = None
    environment: str | None = None
    log_level: str | None = None
    host: str | None = None
    search: str | None = None

    @classmethod
    def last(
        cls, lookback: timedelta = DEFAULT_RANGE, now: datetime | None = None, **filters
    ) -> Self:
        """Create a filter for a lookback window ending at `now`, by default the last hour."""
        now = now or datetime.now(UTC)
        return cls(now - lookback, now, **filters)

    def condition(self) -> Column:
        predicates = [F.expr(self.time_range())]
        for name in PATTERN_COLUMNS:
            if pattern := getattr(self, name):
                predicates.append(
                    F.regexp_like(name, _with_re2_semantics(F.lit(pattern)))
                )
        if self.search:
            predicates.append(F.lower("message").contains(F.lower(F.lit(self.search))))
        return reduce(and_, predicates)

    def time_range(self) -> str:
        """Return the time range as a SQL predicate on `timestamp`."""
        return self._within("timestamp", lambda dt: f"timestamp '{dt.isoformat()}'")

    def day_range(self) -> str:
        """Return a SQL predicate for the `log_date` partitions that overlap the time range."""
        return self._within("log_date", lambda dt: f"date '{dt.date()}'")

    def touches_day(self, partition_date: str) -> bool:
        """Check a partition value against `day_range`. Its year may be outside Python's range."""
        date_parts = tuple(map(int, partition_date.rsplit("-", 2)))
        if self.time_from and date_parts < as_utc(self.time_from).timetuple()[:3]:
            return False
        inclusive_end = self.time_to and as_utc(self.time_to) - timedelta.resolution
        return not inclusive_end or date_parts <= inclusive_end.timetuple()[:3]

    def _within(self, column: str, to_literal: Callable[[datetime], str]) -> str:
        bounds = ["true"]
        if self.time_from:
            bounds.append(f"{column} >= {to_literal(as_utc(self.time_from))}")
        if self.time_to:
            bounds.append(
                f"{column} <= {to_literal(as_utc(self.time_to) - timedelta.resolution)}"
            )
        return " AND ".join(bounds)

    def apply(self, logs: DataFrame) -> DataFrame:
        """Return the matching logs, pruning partitions if the table is partitioned by date."""
        return (
            logs
            if self == ALL_LOGS
            else _prune_date_partitions(logs, [self]).where(self.condition())
        )


ALL_LOGS = LogFilter()


def _prune_date_partitions(logs: DataFrame, filters: Iterable[LogFilter]) -> DataFrame:
    """Filter on `log_date` if present, since a `timestamp` predicate does not prune partitions."""
    if "log_date" not in logs.columns:
        return logs
    return logs.where(
        " OR ".join(sorted({log_filter.day_range() for log_filter in filters}))
    )


def get_covering_time_range(views: DataFrame) -> LogFilter:
    """Return a filter for the smallest time range that covers all views."""
    bounds = views.selectExpr(
        f"unix_micros(min({VIEW_START}))", "unix_micros(max(time_to))"
    ).first()
    return LogFilter(*(_EPOCH + timedelta(microseconds=bound or 0) for bound in bounds))


def select_by_views(
    logs: DataFrame, views: DataFrame, max_inline: int = MAX_INLINE_VIEWS
) -> DataFrame:
    """Return one row per view and matching log, tagged with `view_id`. `logs` may be a stream.

    Up to `max_inline` views are inlined as literals in a single scan, which avoids a join, compiles
    each pattern once and prunes partitions outside all ranges. Otherwise the views are joined by
    date to the logs in their covering time range.
    """
    views = derive(views, time_from=VIEW_START).where("time_from < time_to")
    view_rows = views.selectExpr(
        "view_id",
        "unix_micros(time_from)",
        "unix_micros(time_to)",
        *(f"{name}_pattern" for name in PATTERN_COLUMNS),
        "search_text",
    ).take(max_inline + 1)
    if not 0 < len(view_rows) <= max_inline:
        return _join_views(logs, views)

    filters = {
        view_id: LogFilter(
            *(_EPOCH + timedelta(microseconds=t) for t in (start, end)), *field_filters
        )
        for view_id, start, end, *field_filters in view_rows
    }
    in_any_range = " OR ".join(sorted({view.time_range() for view in filters.values()}))
    candidates = _prune_date_partitions(logs, filters.values()).where(in_any_range)
    matches = [
        F.when(view.condition(), F.expr(f"{view_id}L"))
        for view_id, view in filters.items()
    ]
    tagged = candidates.select(F.explode(F.array(*matches)).alias("view_id"), "*")
    return tagged.where("view_id IS NOT NULL")


def _join_views(logs: DataFrame, views: DataFrame) -> DataFrame:
    patterns = {
        f"{n}_pattern": _with_re2_semantics(F.col(f"{n}_pattern"))
        for n in PATTERN_COLUMNS
    }
    explode_dates = "explode(sequence(to_date(time_from), to_date(time_to)))"
    view_days = derive(views.withColumns(patterns), view_day=explode_dates)
    # Joining on the partition column lets Spark also prune partitions between the views' ranges.
    date_expr = "log_date" if "log_date" in logs.columns else LOG_DATE
    predicates = [
        F.expr(
            f"{date_expr} = view_day AND timestamp >= time_from AND timestamp < time_to"
        ),
        *(
            F.expr(f"{name} RLIKE coalesce({name}_pattern, '')")
            for name in PATTERN_COLUMNS
        ),
        F.expr(
            "coalesce(search_text, '') = '' OR contains(lower(message), lower(search_text))"
        ),
    ]
    joined = (
        get_covering_time_range(views)
        .apply(logs)
        .join(view_days, reduce(and_, predicates))
    )
    return joined.select("view_id", *logs.columns)
