"""The log table: 16 columns, partitioned by UTC day and sorted by service, time and id."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import AbstractContextManager, suppress
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from logweir.functions.events import LOG_DATE, or_zero, rejection_reason
from logweir.functions.times import truncate_to_millis
from logweir.operators.filters import ALL_LOGS, LogFilter, as_utc
from logweir.operators.frames import derive, apply_bloom_filter, summarize
from logweir.schema import EVENT_COLUMNS, LOG_FIELDS
from logweir.sources.datasets import STORED_LOGS, empty_dataframe
from logweir.sources.files import Folder
from logweir.sources.journal import Batch
from logweir.sources.tables import (
    DEFINITION_FILE,
    ConcurrentRewrite,
    StagedWrite,
    Table,
    validate_schema,
)

SORT_KEY = ("service", "timestamp", "id")


def retention_cutoff(now: datetime, days: int) -> datetime:
    """Return the oldest timestamp to retain.

    A log expires `days` days after its timestamp, truncated to the second.
    """
    return (as_utc(now) - timedelta(days=days)).replace(microsecond=0) + timedelta(
        seconds=1
    )


def _to_log_schema(events: DataFrame) -> DataFrame:
    reason = rejection_reason()
    exprs = {name: or_zero(name) for name in EVENT_COLUMNS}
    exprs["message"] = f"if({reason} IS NULL, message, raise_error({reason}))"
    exprs["timestamp"] = truncate_to_millis(
        f"coalesce(timestamp, raise_error({reason}))"
    )
    exprs["ingested_at"] = truncate_to_millis("current_timestamp()")
    return derive(events, **exprs)


class LogTable(Table):
    """A log table. `extra_fields` adds job-specific columns to the standard schema.

    `retention_days` is persisted when the table is created. If it is set, reads exclude logs that
    have expired as of `now` (default: the current time), and appends drop expired partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        extra_fields: Mapping[str, str] | None = None,
        retention_days: int | None = None,
        now: datetime | None = None,
    ) -> None:
        fields = {**LOG_FIELDS, **(extra_fields or {}), "log_date": "date"}
        settings = {"retention_days": retention_days}
        super().__init__(spark, path, fields, "log_date", SORT_KEY, settings)
        self.retention_days = self._definition.get("retention_days")
        if retention_days not in (None, self.retention_days):
            raise ValueError(
                f"table {path} was created with a retention of {self.retention_days}"
            )
        self._now = now

    def unexpired(self) -> LogFilter:
        """Return a filter for logs within the table's retention period."""
        if self.retention_days is None:
            return ALL_LOGS
        return LogFilter(
            retention_cutoff(self._now or datetime.now(UTC), self.retention_days)
        )

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        if (ttl_filter := self.unexpired()) == ALL_LOGS:
            return super().read(partitions)
        days = self.partitions() if partitions is None else map(str, partitions)
        return ttl_filter.apply(super().read(filter(ttl_filter.touches_day, days)))

    def select(self, log_filter: LogFilter) -> DataFrame:
        """Return the matching logs, pruning partitions by time range before listing files."""
        return log_filter.apply(
            self.read(filter(log_filter.touches_day, self.partitions()))
        )

    def append_logs(
        self,
        logs: DataFrame | StagedWrite,
        batch: Batch | None = None,
        balance: bool = True,
    ) -> None:
        """Append previously stored logs unchanged, preserving `ingested_at`."""
        ttl_filter = self.unexpired()
        data = (
            logs
            if isinstance(logs, StagedWrite)
            else derive(ttl_filter.apply(logs), log_date=LOG_DATE)
        )
        self.append(data, batch, balance)
        if self.retention_days is not None:
            self._drop_days(
                [day for day in self.partitions() if not ttl_filter.touches_day(day)]
            )

    def _drop_days(self, days: Sequence[str]) -> None:
        if non_empty_days := [day for day in days if self.writes([day])]:
            # Conflicts are safe to ignore because the next append retries the drop.
            with suppress(ConcurrentRewrite):
                self.rewrite(lambda logs: logs.limit(0), non_empty_days)
            self.release()

    def replace_logs(self, logs: DataFrame) -> None:
        """Overwrite the table with previously stored logs, preserving `ingested_at`."""
        self.replace(derive(logs, log_date=LOG_DATE))

    def append_events(
        self, events: DataFrame | StagedWrite, batch: Batch | None = None
    ) -> None:
        """Validate, normalize and append events.

        Truncates timestamps to milliseconds, fills nulls with zero values and sets `ingested_at`.
        If any event is invalid, the append fails and nothing is stored. A staged write from
        `drafted_events` is already validated and normalized.
        """
        self.append_logs(
            events if isinstance(events, StagedWrite) else _to_log_schema(events), batch
        )

    def drafted_events(
        self, events: DataFrame, by: str
    ) -> AbstractContextManager[Callable[[int], StagedWrite]]:
        """Stage multiple `append_events` calls with a shared `ingested_at`. See `drafted`."""
        logs = self.unexpired().apply(_to_log_schema(events))
        return self.drafted(derive(logs, log_date=LOG_DATE), by)

    def lacking(self, events: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        """Return the events whose key is not already in the table.

        Equal keys must imply equal timestamps, because only the events' date partitions are
        scanned. Only the key columns are read, and a Bloom filter prunes rows before the anti join.
        """
        if self.is_empty():
            return events
        existing_df = self.read(
            self.touched(events.selectExpr(f"{LOG_DATE} AS log_date"))
        )
        return events.join(
            apply_bloom_filter(existing_df.select(*join_keys), events, join_keys),
            list(join_keys),
            "left_anti",
        )

    def files(self, by_write: bool = False) -> DataFrame:
        """Return file count (`files`) and size (`bytes`) per `log_date` and optionally `write`."""
        if writes := self.writes():
            files_df = self._load(self.spark.read.format("binaryFile"), writes)
        else:
            files_df = empty_dataframe(
                self.spark, {"log_date": "date", "write": "string", "length": "long"}
            )
        group_keys = ["date(log_date) AS log_date", *(["write"] if by_write else [])]
        return summarize(files_df, group_keys, files="count(*)", bytes="sum(length)")

    def check_files(self) -> None:
        """Validate one write from the latest partition against the log schema.

        Raises `SchemaMismatch` if a column is missing or has the wrong type.
        """
        for write in self.writes(self.partitions()[-1:])[-1:]:
            df = self.spark.read.parquet(self.folder.location(write.name))
            validate_schema(dict(df.dtypes), LOG_FIELDS, f"files of {self.folder.path}")


def read_logs(
    spark: SparkSession, path: str, log_filter: LogFilter = ALL_LOGS
) -> DataFrame:
    """Read matching logs from a log table or from plain Parquet files with the log schema."""
    if Folder(spark, path).exists(DEFINITION_FILE):
        return LogTable(spark, path).select(log_filter)
    return log_filter.apply(STORED_LOGS.read(spark, path))
