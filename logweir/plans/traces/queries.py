"""Queries that correlate logs across services by trace and by request."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweir.functions.events import ERROR_COUNT
from logweir.operators import traces
from logweir.operators.frames import summarize
from logweir.session import new_work_folder
from logweir.sources.datasets import STORED_LOGS
from logweir.sources.log_table import LogTable


def service_call_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return call and failure counts for each caller-callee pair of services."""
    return traces.call_graph(STORED_LOGS.load(spark, data_dir))


def service_blast_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the services that each service's outage would affect, with their hop counts."""
    return traces.blast_radius(STORED_LOGS.load(spark, data_dir))


def span_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the depth of each span in its call tree."""
    return traces.span_depths(STORED_LOGS.load(spark, data_dir))


def correlation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group requests that are connected by shared traces."""
    return traces.correlation_groups(STORED_LOGS.load(spark, data_dir))


def request_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's path through the services and the first service that failed."""
    return traces.request_summaries(STORED_LOGS.load(spark, data_dir))


def sample_requests(
    spark: SparkSession, data_dir: str, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Write a weighted sample of complete requests to a log table and aggregate it by request."""
    table = LogTable(spark, new_work_folder(spark, "sample"), {"weight": "int"})
    table.replace_logs(
        traces.sample_requests(STORED_LOGS.load(spark, data_dir), one_in, seed)
    )
    return summarize(
        table.read(),
        ["request_id"],
        logs="count(*)",
        errors=ERROR_COUNT,
        weight="max(weight)",
    )
