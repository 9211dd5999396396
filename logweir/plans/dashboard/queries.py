"""Queries for dashboard panels and ad hoc lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweir.jobs import dashboard
from logweir.operators import lookups, panels
from logweir.operators.filters import ALL_LOGS, LogFilter, select_by_views
from logweir.session import new_work_folder
from logweir.sources.datasets import DASHBOARD_VIEWS, STORED_LOGS


def overview_kpis(
    spark: SparkSession, data_dir: str, where: LogFilter = ALL_LOGS
) -> DataFrame:
    """Compute overview KPIs: logs, errors, error rate, p95 latency, services and statuses."""
    return panels.overview_kpis(STORED_LOGS.load(spark, data_dir), where)


def volume_by_level(
    spark: SparkSession, data_dir: str, where: LogFilter = ALL_LOGS
) -> DataFrame:
    """Count logs per hour and level."""
    return panels.volume_by_level(STORED_LOGS.load(spark, data_dir), where)


def errors_over_time(
    spark: SparkSession, data_dir: str, where: LogFilter = ALL_LOGS
) -> DataFrame:
    """Count errors per hour."""
    return panels.errors_over_time(STORED_LOGS.load(spark, data_dir), where)


def top_services(
    spark: SparkSession, data_dir: str, where: LogFilter = ALL_LOGS
) -> DataFrame:
    """Return the top 10 services by log volume."""
    return panels.top_services(STORED_LOGS.load(spark, data_dir), where)


def http_status_counts(
    spark: SparkSession, data_dir: str, where: LogFilter = ALL_LOGS
) -> DataFrame:
    """Count responses by HTTP status code."""
    return panels.http_status_counts(STORED_LOGS.load(spark, data_dir), where)


def latency_percentiles(
    spark: SparkSession, data_dir: str, where: LogFilter = ALL_LOGS
) -> DataFrame:
    """Compute exact p50, p95 and p99 latency per hour."""
    return panels.latency_percentiles(STORED_LOGS.load(spark, data_dir), where)


def slowest_paths(
    spark: SparkSession, data_dir: str, where: LogFilter = ALL_LOGS
) -> DataFrame:
    """Return the 10 request paths with the highest p95 latency."""
    return panels.slowest_paths(STORED_LOGS.load(spark, data_dir), where)


def recent_errors(
    spark: SparkSession, data_dir: str, where: LogFilter = ALL_LOGS
) -> DataFrame:
    """Return the 100 most recent errors."""
    return panels.recent_errors(STORED_LOGS.load(spark, data_dir), where)


def log_viewer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most recent logs for each saved view."""
    logs = STORED_LOGS.load(spark, data_dir)
    views = DASHBOARD_VIEWS.load(spark, data_dir)
    return panels.log_viewer(select_by_views(logs, views), by=["view_id"])


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize all panels for each saved view and return the stored values."""
    output = dashboard.refresh(
        spark,
        STORED_LOGS.location(data_dir),
        DASHBOARD_VIEWS.location(data_dir),
        new_work_folder(spark, "dashboard"),
    )
    return dashboard.panel_values(output)


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the available values for the service, environment, level and host filters."""
    return panels.filter_options(STORED_LOGS.load(spark, data_dir))


def count_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logs per level, ranked by frequency."""
    return lookups.count_by_level(STORED_LOGS.load(spark, data_dir))


def latest_logs(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the most recent logs as a quick ingestion health check."""
    return lookups.latest_logs(STORED_LOGS.load(spark, data_dir), limit)


def message_search(
    spark: SparkSession, data_dir: str, text: str = "TimeOut"
) -> DataFrame:
    """Return all logs whose message contains `text` (case-insensitive)."""
    matches = LogFilter(search=text).apply(STORED_LOGS.load(spark, data_dir))
    return matches.select("timestamp", "id", "service", "host", "log_level", "message")


def message_prefix_stats(
    spark: SparkSession, data_dir: str, prefix: str = "smoke_check"
) -> DataFrame:
    """Count logs whose message starts with `prefix`, to verify smoke test ingestion."""
    return lookups.prefix_stats(STORED_LOGS.load(spark, data_dir), prefix)


def message_exact_count(
    spark: SparkSession, data_dir: str, message: str = "smoke_check ok"
) -> DataFrame:
    """Count exact matches of `message` and report when they were stored."""
    return lookups.count_exact_matches(STORED_LOGS.load(spark, data_dir), message)
