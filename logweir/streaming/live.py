"""Dashboard tables updated incrementally from a log stream.

Logs can arrive weeks late or have future timestamps, so no watermark is used. Instead, the state
holds only aggregates, so it grows with time, services and hosts rather than with log volume.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.functions.events import (
    ERROR_COUNT,
    HOUR,
    IS_ERROR,
    IS_TIMED,
    LOG_DATE,
    percent,
)
from logweir.functions.times import week_start, window_start
from logweir.jobs.merging import upsert
from logweir.operators import panels, sketches
from logweir.operators.filters import select_by_views
from logweir.operators.frames import derive, summarize
from logweir.operators.ranking import top_n_per_group
from logweir.operators.timelines import EXCEEDS_ERROR_THRESHOLD
from logweir.schema import EVENT_FIELDS, to_ddl
from logweir.sources.journal import Batch
from logweir.sources.tables import Table, open_table
from logweir.streaming import runner

# Retention period for replaced files, so that in-flight dashboard queries can still read them.
READER_GRACE_SECONDS = 600


class LiveView(ABC):
    """A materialized view that is updated after each micro-batch and can be read at any time.

    Changed rows are upserted on `key`, which is idempotent. Rows that fail the `keep` predicate
    are deleted. If `time_column` is set, the table is partitioned by week and only the affected
    partitions are rewritten.
    """

    key: tuple[str, ...] = ()
    time_column: str | None = None
    keep = "true"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self._table_path = f"{folder}/table"
        self._progress = f"{folder}/progress"

    def start(self, logs: DataFrame, interval: float | None = None) -> StreamingQuery:
        """Start updating the view from a stream of events, resuming from the last checkpoint."""
        changes_df = self.changes(logs)
        if self.time_column:
            changes_df = derive(changes_df, week=week_start(self.time_column))
        partition_by = "week" if self.time_column else None
        table = Table(
            self.spark, self._table_path, dict(changes_df.dtypes), partition_by
        ).create()

        def process_batch(batch_df: DataFrame, batch: Batch) -> None:
            self.store(table, batch_df, batch)
            table.release(READER_GRACE_SECONDS)

        return runner.start(
            changes_df, process_batch, self._progress, interval, stateful=True
        )

    def read(self) -> DataFrame:
        """Return the view as of the last completed micro-batch."""
        return self.present(
            open_table(self.spark, self._table_path).read().drop("week")
        )

    @abstractmethod
    def changes(self, logs: DataFrame) -> DataFrame:
        """Return the stream of rows to store, usually an aggregation."""

    def store(self, table: Table, batch_df: DataFrame, batch: Batch) -> None:
        """Apply one micro-batch of `changes` to the table."""
        upsert(table, batch_df, self.key, self.keep)

    def present(self, stored_df: DataFrame) -> DataFrame:
        """Transform the stored rows into the result returned to readers."""
        return stored_df


class OverviewKpis(LiveView):
    """KPI counts per environment, with exact distinct counts of services and statuses."""

    key = ("environment", "service", "response_status")

    def changes(self, logs: DataFrame) -> DataFrame:
        return panels.count_by_service_and_status(logs, ["environment"])

    def present(self, stored_df: DataFrame) -> DataFrame:
        return panels.compute_kpi_counts(stored_df, ["environment"])


class VolumeByLevel(LiveView):
    """Log counts per five-minute window and log level."""

    key = ("window_start", "log_level")
    time_column = "window_start"

    def changes(self, logs: DataFrame) -> DataFrame:
        group_keys = [f"{window_start('timestamp', 300)} AS window_start", "log_level"]
        return summarize(logs, group_keys, logs="count(*)")


class ErrorAlerts(LiveView):
    """High error rate alerts per service, over 15-minute windows that slide every five minutes.

    Late-arriving logs can raise or retract an alert.
    """

    key = ("service", "window_start")
    time_column = "window_start"
    keep = EXCEEDS_ERROR_THRESHOLD

    def changes(self, logs: DataFrame) -> DataFrame:
        group_keys = ["service", "window(timestamp, '15 minutes', '5 minutes') AS span"]
        return summarize(
            logs, group_keys, logs="count(*)", errors=ERROR_COUNT
        ).selectExpr(
            "service",
            "span.start AS window_start",
            "logs",
            "errors",
            f"{percent('errors', 'logs')} AS error_rate_pct",
        )


class TopServicesByDay(LiveView):
    """Top services by daily log count. All services are tracked, so counts stay exact as ranks change."""

    key = ("log_date", "service")
    time_column = "log_date"

    def changes(self, logs: DataFrame) -> DataFrame:
        return summarize(logs, [f"{LOG_DATE} AS log_date", "service"], logs="count(*)")

    def present(self, stored_df: DataFrame) -> DataFrame:
        return top_n_per_group(
            stored_df, [F.desc("logs"), "service"], panels.RANKING_LENGTH, ["log_date"]
        )


class LatencyPercentiles(LiveView):
    """Approximate hourly latency percentiles, computed from a mergeable sketch per hour."""

    key = ("bucket",)
    time_column = "bucket"
    accuracy = 1000

    def changes(self, logs: DataFrame) -> DataFrame:
        return summarize(
            logs.where(IS_TIMED),
            [f"{HOUR} AS bucket"],
            timed="count(*)",
            max_ms="max(response_duration_ms)",
            **sketches.latency_estimates(self.accuracy),
        )


class HostStatus(LiveView):
    """The latest log and the time of the last error for each service and host."""

    key = ("service", "host")

    def changes(self, logs: DataFrame) -> DataFrame:
        host_stats_df = summarize(
            logs.where("host <> ''"),
            self.key,
            logs="count(*)",
            newest="min(struct(-unix_micros(timestamp) AS age, -id AS tie, log_level, message))",
            last_error_at=f"max(if({IS_ERROR}, timestamp, NULL))",
        )
        return host_stats_df.selectExpr(
            *self.key,
            "logs",
            "timestamp_micros(-newest.age) AS last_time",
            "newest.log_level AS last_level",
            "newest.message AS last_message",
            "last_error_at",
        )


class RecentErrors(LiveView):
    """The most recent errors for each service.

    Structured Streaming has no top-k aggregate, so the table serves as the state: each micro-batch
    is unioned with the stored rows and re-ranked. The table records the batch ID so that each
    batch is applied only once.
    """

    length = 10
    _SHOWN = ("host", "log_level", "message")

    def changes(self, logs: DataFrame) -> DataFrame:
        return logs.where(IS_ERROR).selectExpr(
            "service", "timestamp", "id", *self._SHOWN
        )

    def store(self, table: Table, batch_df: DataFrame, batch: Batch) -> None:
        table.rewrite(
            lambda stored_df: self.present(stored_df.unionByName(batch_df)), batch=batch
        )

    def present(self, stored_df: DataFrame) -> DataFrame:
        return top_n_per_group(
            stored_df, panels.newest_first(*self._SHOWN), self.length, ["service"]
        )


class SavedViewTail:
    """Appends the logs matching each saved view to that view's partition, exactly once."""

    _COLUMNS = ("timestamp", "id", "service", "host", "log_level", "message")

    def __init__(self, spark: SparkSession, folder: str, views: DataFrame) -> None:
        self.spark = spark
        self._views = views
        self._matches = f"{folder}/matches"
        self._progress = f"{folder}/progress"

    def start(self, logs: DataFrame, interval: float | None = None) -> StreamingQuery:
        matches_df = select_by_views(logs, self._views).selectExpr(
            "view_id", *self._COLUMNS
        )
        writer = runner.create_stream_writer(matches_df, self._progress, interval)
        return writer.format("parquet").partitionBy("view_id").start(self._matches)

    def read(self) -> DataFrame:
        fields = {name: EVENT_FIELDS[name] for name in self._COLUMNS} | {
            "view_id": "bigint"
        }
        matches_df = self.spark.read.schema(to_ddl(fields)).parquet(self._matches)
        return matches_df.selectExpr("view_id", *self._COLUMNS)
