"""Queries that stream the stored logs through a live view and return its final state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweir.session import new_work_folder
from logweir.sources.datasets import DASHBOARD_VIEWS, STORED_LOGS
from logweir.streaming import live


def _run_live_view(
    spark: SparkSession, data_dir: str, view_class: type, *args
) -> DataFrame:
    view = view_class(spark, new_work_folder(spark, "live"), *args)
    view.start(
        STORED_LOGS.stream(spark, STORED_LOGS.location(data_dir))
    ).awaitTermination()
    return view.read()


def stream_overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute streaming overview KPIs per environment."""
    return _run_live_view(spark, data_dir, live.OverviewKpis)


def stream_volume_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logs per 5-minute window and level, updating the counts as late data arrives."""
    return _run_live_view(spark, data_dir, live.VolumeByLevel)


def stream_error_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active alerts on each service's error rate over a 15-minute sliding window."""
    return _run_live_view(spark, data_dir, live.ErrorAlerts)


def stream_top_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each day's top 10 services by log volume."""
    return _run_live_view(spark, data_dir, live.TopServicesByDay)


def stream_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute streaming estimates of p50, p95 and p99 latency per hour."""
    return _run_live_view(spark, data_dir, live.LatencyPercentiles)


def stream_recent_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the 10 most recent errors per service."""
    return _run_live_view(spark, data_dir, live.RecentErrors)


def stream_host_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest log and latest error per host and service."""
    return _run_live_view(spark, data_dir, live.HostStatus)


def stream_view_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all logs emitted to each saved view's live tail."""
    return _run_live_view(
        spark, data_dir, live.SavedViewTail, DASHBOARD_VIEWS.load(spark, data_dir)
    )
