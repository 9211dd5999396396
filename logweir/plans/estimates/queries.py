"""Sketch-based approximate aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweir.jobs.rollups import ClientSketches
from logweir.operators import sketches
from logweir.session import new_work_folder
from logweir.sources.datasets import STORED_LOGS


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p95 and p99 latency, per service and overall, in a single pass."""
    return sketches.latency_percentiles(STORED_LOGS.load(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily distinct counts of services, hosts, clients and requests."""
    return sketches.daily_distinct_counts(STORED_LOGS.load(spark, data_dir))


def approx_weekly_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store client sketches per service and day, then merge them to estimate weekly clients."""
    client_sketches = ClientSketches(spark, new_work_folder(spark, "clients"))
    client_sketches.refresh(STORED_LOGS.load(spark, data_dir))
    return client_sketches.weekly_clients()


def approx_frequent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages that each account for at least 0.5% of all logs."""
    return sketches.frequent_messages(STORED_LOGS.load(spark, data_dir))
