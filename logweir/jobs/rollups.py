"""Pre-aggregated tables that can be queried without the raw logs, even after those expire."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweir.functions.events import HOUR, IS_TIMED
from logweir.functions.times import week_start
from logweir.jobs.merging import merge, upsert
from logweir.operators import sketches
from logweir.operators.frames import derive, summarize
from logweir.sources.journal import Batch
from logweir.sources.tables import Table

_ROLLUP_KEY = {"bucket": "timestamp", "service": "string", "log_level": "string"}
_ROLLUP_MEASURES = {
    "logs": "bigint",
    "timed": "bigint",
    "duration_sum_ms": "double",
    "duration_max_ms": "double",
}


class HourlyRollup:
    """Incrementally maintained counts and durations per hour, service and log level."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        fields = {**_ROLLUP_KEY, **_ROLLUP_MEASURES, "week": "date"}
        self.table = Table(spark, path, fields, "week", sort_by=list(_ROLLUP_KEY))

    def apply(self, batch_name: str, logs: DataFrame) -> None:
        """Merge a batch of newly ingested logs, unless `batch_name` has already been applied.

        Only the weekly partitions with logs in the batch are rewritten, regardless of their age.
        """
        increment = summarize(
            logs,
            [f"{HOUR} AS bucket", "service", "log_level"],
            logs="count(*)",
            timed=f"count_if({IS_TIMED})",
            duration_sum_ms=f"sum(response_duration_ms) FILTER (WHERE {IS_TIMED})",
            duration_max_ms=f"max(response_duration_ms) FILTER (WHERE {IS_TIMED})",
        )
        merge(
            self.table,
            derive(increment, week=week_start("bucket")),
            _merge_rollups,
            Batch(batch_name),
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("week")


def _merge_rollups(stored: DataFrame, increment: DataFrame) -> DataFrame:
    return summarize(
        stored.unionByName(increment),
        [*_ROLLUP_KEY, "week"],
        logs="sum(logs)",
        timed="sum(timed)",
        duration_sum_ms="sum(duration_sum_ms)",
        duration_max_ms="max(duration_max_ms)",
    )


class ClientSketches:
    """Stores one sketch of distinct clients per service and day."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = Table(
            spark, path, {**sketches.CLIENT_SUMMARY_FIELDS, "week": "date"}, "week"
        )

    def refresh(self, logs: DataFrame) -> None:
        """Upsert summaries from complete days of logs. Other days and services are unchanged."""
        summaries = derive(
            sketches.daily_client_summaries(logs), week=week_start("log_date")
        )
        upsert(self.table, summaries, ["service", "log_date"])

    def weekly_clients(self) -> DataFrame:
        return sketches.weekly_clients(self.table.read())
