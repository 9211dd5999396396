"""Common queries for exploring the log table and verifying ingestion."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.operators import panels
from logweir.operators.filters import LogFilter
from logweir.operators.frames import derive, summarize
from logweir.operators.ranking import top_n_per_group


def count_by_level(logs: DataFrame) -> DataFrame:
    """Count logs per level and rank the levels by frequency in `place`."""
    counts = summarize(logs, ["log_level"], logs="count(*)")
    # Validation allows only a few levels, so the unpartitioned window stays small.
    return derive(counts, place="row_number() OVER (ORDER BY logs DESC, log_level)")


def latest_logs(logs: DataFrame, limit: int = 10) -> DataFrame:
    """Return the latest logs by event time."""
    display_cols = ("service", "log_level", "message")
    projected = logs.selectExpr("timestamp", "id", *display_cols)
    return top_n_per_group(projected, panels.newest_first(*display_cols), limit).drop(
        "id"
    )


def prefix_stats(logs: DataFrame, prefix: str) -> DataFrame:
    """Return one row of counts for the logs whose message starts with a literal prefix."""
    counts = panels.count_by_service_and_status(
        logs.where(F.col("message").startswith(prefix))
    )
    return panels.compute_kpi_counts(counts).selectExpr(
        "total_logs AS logs",
        "errors",
        "distinct_statuses",
        "active_services AS services",
    )


def count_exact_matches(logs: DataFrame, message: str) -> DataFrame:
    """Return one row with the count and first and last ingestion times of an exact message."""
    return summarize(
        logs.where(F.col("message") == message),
        [],
        logs="count(*)",
        first_ingested_at="min(ingested_at)",
        last_ingested_at="max(ingested_at)",
    )


def filter_service_logs(
    logs: DataFrame, service: str, start: datetime, end: datetime
) -> DataFrame:
    """Return one service's logs from `start` up to `end`.

    On a log table, the time range prunes date partitions, and the sort order lets Parquet skip
    other services.
    """
    return LogFilter(start, end).apply(logs).where(F.col("service") == service)
