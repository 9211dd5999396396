"""Queries that write, maintain and export log tables. Input data is never modified."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from logweir.functions.text import format_map_entries
from logweir.jobs import batches, exports, maintenance
from logweir.jobs.rollups import HourlyRollup
from logweir.operators import lookups, payloads
from logweir.operators.batches import validate
from logweir.operators.filters import in_time_range, timestamp_literal
from logweir.operators.frames import (
    derive,
    materialize,
    combine_summaries,
    summarize,
    union_all,
)
from logweir.plans.shapes import flatten_events
from logweir.schema import RETENTION_DAYS, SCALAR_COLUMNS
from logweir.session import new_work_folder
from logweir.sources.brokers import FolderBroker
from logweir.sources.datasets import EVENT_BATCHES, STORED_LOGS
from logweir.sources.log_table import LogTable

_MESSAGE_BYTES = "sum(octet_length(message))"
_LOGS_PER_APPEND_TASK = 1_000_000


def _build_log_table(spark: SparkSession, data_dir: str) -> LogTable:
    table = LogTable(spark, new_work_folder(spark, "logs"))
    maintenance.load(STORED_LOGS.load(spark, data_dir), table)
    return table


def _build_table_with_daily_appends(spark: SparkSession, data_dir: str) -> LogTable:
    """Build a log table with separate files for each ingestion date."""
    logs = derive(
        STORED_LOGS.load(spark, data_dir),
        day="to_date(ingested_at)",
        row_no="_metadata.row_index",
    )
    table = LogTable(spark, new_work_folder(spark, "logs")).create()
    daily_tasks = summarize(
        logs, ["day"], tasks=f"ceil(count(*) / {_LOGS_PER_APPEND_TASK})"
    )
    daily_tasks = materialize(
        derive(daily_tasks, first_task="sum(tasks) OVER (ORDER BY day) - tasks")
    )
    if num_tasks := daily_tasks.selectExpr("sum(tasks)").first()[0]:
        assigned_logs = derive(
            logs.join(daily_tasks, "day"), task="int(first_task + row_no % tasks)"
        )
        table.append_logs(
            assigned_logs.repartitionById(num_tasks, "task"), balance=False
        )
    return table


def load_log_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load the logs into a new log table and aggregate it by date and service."""
    return summarize(
        _build_log_table(spark, data_dir).read(),
        ["log_date", "service"],
        logs="count(*)",
        first_time="min(timestamp)",
        last_time="max(timestamp)",
        last_ingested_at="max(ingested_at)",
        max_id="max(id)",
        message_bytes=_MESSAGE_BYTES,
        attr_entries="sum(size(attrs))",
    )


def service_time_slice(
    spark: SparkSession,
    data_dir: str,
    service: str = "quay-edge",
    start: datetime = datetime(2025, 3, 16, 13, 30),
    end: datetime = datetime(2025, 3, 23, 6),
) -> DataFrame:
    """Load a log table and return one service's logs in a time range, pruning date partitions."""
    logs = lookups.filter_service_logs(
        _build_log_table(spark, data_dir).read(), service, start, end
    )
    return logs.select("timestamp", "id", "log_level", "host", "request_id", "message")


def retention_sweep(
    spark: SparkSession,
    data_dir: str,
    now: datetime = datetime(2025, 4, 5, 9, 30),
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Load a log table, delete expired logs, and return a per-day report."""
    table = _build_log_table(spark, data_dir)
    report = maintenance.sweep(table, now, retention_days)
    table.release()
    return report


def table_auto_expiry(
    spark: SparkSession,
    data_dir: str,
    append_times: Sequence[datetime] = (
        datetime(2025, 3, 25),
        datetime(2025, 4, 2, 9, 30),
        datetime(2025, 4, 5, 9, 30),
    ),
    last_read_time: datetime = datetime(2025, 4, 20, 12),
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Append to a table with automatic expiry and report visible and on-disk row counts over time.

    Each append writes the logs ingested since the previous one; the last writes all remaining logs.
    """
    logs = STORED_LOGS.load(spark, data_dir)
    path = new_work_folder(spark, "logs")
    LogTable(spark, path, retention_days=retention_days).create()
    periods = dict(zip(append_times, pairwise([None, *append_times[:-1], None])))
    snapshots = []
    for now in (*append_times, last_read_time):
        table, (start, end) = LogTable(spark, path, now=now), periods.get(
            now, (None, None)
        )
        if now in periods:
            table.append_logs(logs.where(in_time_range("ingested_at", start, end)))
        on_disk_logs = spark.read.schema("timestamp timestamp").parquet(
            path, recursiveFileLookup=True
        )
        snapshot = combine_summaries(
            [],
            summarize(
                logs.where(in_time_range("ingested_at", None, end)),
                [],
                appended="count(*)",
            ),
            summarize(
                table.read(), [], visible="count(*)", oldest_visible="min(timestamp)"
            ),
            summarize(on_disk_logs, [], on_disk="count(*)"),
        )
        snapshots.append(
            materialize(snapshot.select(timestamp_literal(now).alias("clock"), "*"))
        )
    return union_all(snapshots)


def erase_client_logs(
    spark: SparkSession,
    data_dir: str,
    client_ips: Sequence[str] = ("203.0.113.9", "10.0.0.1", "2001:db8::0:4"),
) -> DataFrame:
    """Load a log table, erase the given clients and their requests, and return a per-day report."""
    return maintenance.erase_clients(_build_log_table(spark, data_dir), client_ips)


def compact_log_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a table fragmented by daily appends and return the resulting per-day statistics."""
    table = _build_table_with_daily_appends(spark, data_dir)
    file_stats = maintenance.compact(table)
    table.release()
    daily_stats = summarize(
        table.read(),
        ["log_date"],
        logs="count(*)",
        services="count(DISTINCT service)",
        message_bytes=_MESSAGE_BYTES,
        appends="count(DISTINCT to_date(ingested_at))",
        late_logs="count_if(to_date(ingested_at) > log_date)",
    )
    return combine_summaries(["log_date"], daily_stats, file_stats)


def deduplicate_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated log table and return each event with its original occurrence count."""
    table = maintenance.deduplicate(
        STORED_LOGS.load(spark, data_dir), new_work_folder(spark, "logs")
    )
    return table.read().selectExpr(
        *SCALAR_COLUMNS,
        f"{format_map_entries()} AS attrs_text",
        "ingested_at",
        "copies",
    )


def hourly_rollup_upsert(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime] = (datetime(2025, 4, 3), datetime(2025, 4, 4)),
) -> DataFrame:
    """Build the hourly rollup incrementally, splitting the logs by ingestion time at `cutoffs`.

    The last increment is resubmitted to simulate a scheduler retry and is counted only once.
    """
    logs = STORED_LOGS.load(spark, data_dir)
    rollup = HourlyRollup(spark, new_work_folder(spark, "rollup"))
    periods = list(pairwise([None, *cutoffs, None]))
    for start, end in [*periods, periods[-1]]:
        increment = logs.where(in_time_range("ingested_at", start, end))
        rollup.apply(f"ingested from {start} to {end}", increment)
    return rollup.read()


def export_rest_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the logs as REST request bodies and read their fields back from the exported files."""
    folder = new_work_folder(spark, "export")
    exports.export_rest_bodies(STORED_LOGS.load_spread(spark, data_dir), folder)
    return exports.read_rest_bodies(spark, folder).selectExpr(
        "request.id",
        "bigint(request.timestamp) AS epoch_ms",
        "request.logLevel AS log_level",
        "request.message",
        "request.source.service",
        "request.source.host",
        "request.metadata.requestPath AS request_path",
        "int(request.metadata.responseStatus) AS response_status",
        "request.metadata.responseDuration AS response_duration_ms",
        f"{format_map_entries('request.metadata.extra')} AS extra_text",
        "body",
    )


def archive_and_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the logs as one payload per line, restore them, and return the restored table."""
    folder = new_work_folder(spark, "archive")
    table = LogTable(spark, f"{folder}/restored")
    exports.archive(
        STORED_LOGS.load(spark, data_dir), f"{folder}/lines", f"{folder}/invalid"
    )
    exports.restore(f"{folder}/lines", table, f"{folder}/damaged")
    return flatten_events(table.read())


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each event and its batch."""
    return validate(EVENT_BATCHES.load(spark, data_dir))


def store_append_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append batches whose events are all valid to a log table and return the table."""
    folder = new_work_folder(spark, "store")
    table = LogTable(spark, f"{folder}/logs")
    batches.append_batches(
        EVENT_BATCHES.load(spark, data_dir), table, f"{folder}/refused"
    )
    return flatten_events(table.read(), "log_date")


def publish_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each batch up to its first invalid event and return the topic's records."""
    folder = new_work_folder(spark, "publish")
    broker = FolderBroker(spark, f"{folder}/topics")
    batches.publish_batches(
        EVENT_BATCHES.load(spark, data_dir), broker, f"{folder}/stopped"
    )
    return payloads.read_published(broker.read()).selectExpr(
        "bigint(headers['batch_no']) AS batch_no",
        "int(headers['seq_no']) AS seq_no",
        "timestamp_text",
        "id",
        "log_level",
        "service",
        "message",
        "size(json_object_keys(payload)) AS members",
        "size(attrs) AS attr_count",
        "payload",
    )
