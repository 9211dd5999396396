"""Operational reports over the stored logs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from logweir.operators import health, inventory, timelines
from logweir.sources.datasets import STORED_LOGS


def service_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily volume, failures and latency week over week, per service and environment."""
    return health.service_health_daily(STORED_LOGS.load(spark, data_dir))


def ingest_lag_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily ingestion lag per service."""
    return health.ingest_lag_daily(STORED_LOGS.load(spark, data_dir))


def route_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report latency and server errors per route, normalizing IDs in request paths."""
    return health.route_latency(STORED_LOGS.load(spark, data_dir))


def release_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each release with the previous one to detect error and latency regressions."""
    return health.release_comparison(STORED_LOGS.load(spark, data_dir))


def error_signatures(
    spark: SparkSession, data_dir: str, new_since: datetime = datetime(2025, 3, 29)
) -> DataFrame:
    """Group each service's errors by signature and flag new signatures."""
    return health.error_signatures(STORED_LOGS.load(spark, data_dir), new_since)


def storage_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report storage usage in bytes by service and level."""
    return inventory.storage_by_service(STORED_LOGS.load(spark, data_dir))


def attribute_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List attribute keys with their usage and value cardinality."""
    return inventory.attribute_catalog(STORED_LOGS.load(spark, data_dir))


def fatal_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the host's logs in the 5 minutes before each fatal error."""
    return timelines.fatal_context(STORED_LOGS.load(spark, data_dir))


def error_rate_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find continuous periods in which a service breached the error rate threshold."""
    return timelines.error_rate_incidents(STORED_LOGS.load(spark, data_dir))


def host_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each host's past and ongoing ingestion gaps longer than 6 hours."""
    return timelines.host_silences(STORED_LOGS.load(spark, data_dir))


def client_peak_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's peak request count in any 60-second window, for setting rate limits."""
    return timelines.client_peak_rate(STORED_LOGS.load(spark, data_dir))


def client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return client sessions with their entry and exit paths and whether they ended in an error."""
    return timelines.client_sessions(STORED_LOGS.load(spark, data_dir))
