"""Dashboard panel queries.

Each panel takes the logs, a `LogFilter`, and optional grouping columns (`by`), which let one pass
serve many saved views. Duplicate rows are always counted. Count-only panels also accept the output
of `preaggregate_logs` in place of the logs, so they can share one scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions.events import HAS_STATUS, HOUR, IS_ERROR, percent
from logweir.operators import percentiles
from logweir.operators.filters import ALL_LOGS, PATTERN_COLUMNS, LogFilter
from logweir.operators.frames import derive, summarize
from logweir.operators.ranking import with_row_number, top_n_per_group

RANKING_LENGTH = 10
LIST_LENGTH = 100


def newest_first(*tie_breakers: str) -> list[Column | str]:
    """Return the sort order for log lists. Timestamps and IDs can both tie, hence tie-breakers."""
    return [F.desc("timestamp"), F.desc("id"), *tie_breakers]


def slowest_first(tie_breaker: str) -> list[Column | str]:
    """Return a descending p95 sort order, rounded so floating-point noise does not break ties."""
    return [F.round("p95_ms", 6).desc(), tie_breaker]


def preaggregate_logs(logs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate logs by hour, level, service and status, with the row count in `tally`."""
    keys = [*by, f"{HOUR} AS timestamp", "log_level", "service", "response_status"]
    return summarize(logs, keys, tally="count(*)")


def _count(logs: DataFrame, condition: str = "true") -> str:
    if "tally" in logs.columns:
        return f"sum(if({condition}, tally, 0))"
    return f"count_if({condition})"


def count_by_service_and_status(logs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count logs and errors per service and status, the grain needed for exact KPI counts."""
    keys = [*by, "service", "response_status"]
    return summarize(logs, keys, logs=_count(logs), errors=_count(logs, IS_ERROR))


def compute_kpi_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute all KPIs except latency from the output of `count_by_service_and_status`."""
    return summarize(
        counts,
        by,
        total_logs="coalesce(sum(logs), 0)",
        errors="coalesce(sum(errors), 0)",
        error_rate_pct=percent("sum(errors)", "sum(logs)"),
        active_services="count(DISTINCT service)",
        distinct_statuses=f"count(DISTINCT response_status) FILTER (WHERE {HAS_STATUS})",
    )


def overview_kpis(
    logs: DataFrame, where: LogFilter = ALL_LOGS, by: Sequence[str] = ()
) -> DataFrame:
    """Return total logs, errors, error rate, p95 latency, active services and distinct statuses."""
    logs = where.apply(logs)
    counts = compute_kpi_counts(count_by_service_and_status(logs, by), by)
    return percentiles.with_latency(counts, logs, by, percentiles.P95).selectExpr(
        *by,
        "total_logs",
        "errors",
        "error_rate_pct",
        "p95_ms",
        "active_services",
        "distinct_statuses",
    )


def volume_by_level(
    logs: DataFrame, where: LogFilter = ALL_LOGS, by: Sequence[str] = ()
) -> DataFrame:
    """Count logs per hour and level."""
    return summarize(
        where.apply(logs), [*by, f"{HOUR} AS bucket", "log_level"], logs=_count(logs)
    )


def errors_over_time(
    logs: DataFrame, where: LogFilter = ALL_LOGS, by: Sequence[str] = ()
) -> DataFrame:
    """Count errors per hour, omitting hours without errors."""
    errors = where.apply(logs).where(IS_ERROR)
    return summarize(errors, [*by, f"{HOUR} AS bucket"], errors=_count(logs))


def top_services(
    logs: DataFrame,
    where: LogFilter = ALL_LOGS,
    by: Sequence[str] = (),
    limit: int = RANKING_LENGTH,
) -> DataFrame:
    """Return the services with the highest log volume."""
    volumes = summarize(where.apply(logs), [*by, "service"], logs=_count(logs))
    return top_n_per_group(volumes, [F.desc("logs"), "service"], limit, by)


def http_status_counts(
    logs: DataFrame, where: LogFilter = ALL_LOGS, by: Sequence[str] = ()
) -> DataFrame:
    """Return the count and percentage of each HTTP status among logs that have one."""
    logs_with_status = where.apply(logs).where(HAS_STATUS)
    counts = summarize(logs_with_status, [*by, "response_status"], logs=_count(logs))
    # Statuses are 16-bit values, which bounds the window partition size.
    return counts.withColumn(
        "total", F.sum("logs").over(Window.partitionBy(*by))
    ).selectExpr(
        *by, "response_status", "logs", f"{percent('logs', 'total')} AS share_pct"
    )


def latency_percentiles(
    logs: DataFrame, where: LogFilter = ALL_LOGS, by: Sequence[str] = ()
) -> DataFrame:
    """Compute exact p50, p95 and p99 latency per hour."""
    hourly = derive(where.apply(logs), bucket=HOUR)
    return percentiles.compute_latency_stats(
        hourly, [*by, "bucket"], percentiles.P50_P95_P99
    ).drop("avg_ms")


def slowest_paths(
    logs: DataFrame,
    where: LogFilter = ALL_LOGS,
    by: Sequence[str] = (),
    limit: int = RANKING_LENGTH,
) -> DataFrame:
    """Return the request paths with the highest exact p95 latency."""
    request_logs = where.apply(logs).where("request_path <> ''")
    path_stats = percentiles.compute_latency_stats(
        request_logs, [*by, "request_path"], percentiles.P95
    )
    return top_n_per_group(path_stats, slowest_first("request_path"), limit, by)


def recent_errors(
    logs: DataFrame,
    where: LogFilter = ALL_LOGS,
    by: Sequence[str] = (),
    limit: int = LIST_LENGTH,
) -> DataFrame:
    """Return the latest error logs."""
    display_cols = (
        "service",
        "host",
        "log_level",
        "message",
        "request_path",
        "response_status",
    )
    errors = (
        where.apply(logs)
        .where(IS_ERROR)
        .selectExpr(*by, "timestamp", "id", *display_cols)
    )
    return top_n_per_group(errors, newest_first(*display_cols), limit, by)


def log_viewer(
    logs: DataFrame,
    where: LogFilter = ALL_LOGS,
    by: Sequence[str] = (),
    limit: int = LIST_LENGTH,
) -> DataFrame:
    """Return the latest logs with formatted timestamps."""
    display_cols = ("service", "environment", "host", "log_level", "message")
    projected = where.apply(logs).selectExpr(*by, "timestamp", "id", *display_cols)
    return top_n_per_group(
        projected, newest_first(*display_cols), limit, by
    ).selectExpr(
        *by,
        "place",
        "date_format(timestamp, 'yyyy-MM-dd HH:mm:ss') AS time_text",
        "id",
        *display_cols,
    )


def filter_options(logs: DataFrame) -> DataFrame:
    """Return the distinct values for each pattern filter, numbered in ascending order."""
    pairs = ", ".join(f"'{name}', {name}" for name in PATTERN_COLUMNS)
    options = logs.selectExpr(
        f"stack({len(PATTERN_COLUMNS)}, {pairs}) AS (filter_name, option_value)"
    ).distinct()
    return with_row_number(options, ["filter_name"], ["option_value"])
