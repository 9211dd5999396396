"""Streaming writer that consumes topics and appends valid events to the log table in batches."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from itertools import batched
from time import sleep, time_ns

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logweir.operators import payloads
from logweir.operators.frames import cached, derive, summarize
from logweir.operators.ranking import ChunkRows, in_chunks
from logweir.schema import DEFAULT_TOPIC, RECORD_KEY
from logweir.sources.brokers import Broker, open_broker
from logweir.sources.journal import Batch, Journal
from logweir.sources.log_table import LogTable
from logweir.sources.quarantine import rejected_records
from logweir.sources.tables import StagedWrite
from logweir.streaming import runner

# Default flush size, and the approximate maximum number of records fetched per topic per trigger.
BATCH_SIZE = 50_000_000

# Launching a Spark job costs more than writing a small flush, so up to this many flushes share jobs.
FLUSHES_PER_JOB = 500

# Additional column that a log table needs in order to deduplicate payloads.
DIGEST_FIELDS = {"payload_digest": "binary"}

# Flush log schema, with one row per flush and topic. Each trigger fetches the pending records and
# numbers its flushes from 0. The cause is 'size' for a full flush; otherwise it is 'interval', or
# 'drain' if no interval is set. A flush that exhausts its retries has no events written and one
# write error. A dropped duplicate counts as written, because its event is in the table.
FLUSH_FIELDS = {
    "trigger_no": "bigint",
    "flush_no": "bigint",
    "cause": "string",
    "topic": "string",
    "records": "bigint",
    "events_written": "bigint",
    "decode_errors": "bigint",
    "write_errors": "bigint",
    "attempts": "int",
    "flushed_at": "timestamp",
}


class PoisonRecordError(RuntimeError):
    """Raised when the writer encounters an invalid record and no quarantine is configured."""


@dataclass(frozen=True)
class Retry:
    """The maximum number of attempts for a table write, and the delay between attempts."""

    attempts: int = 3
    pause_seconds: float = 0.2

    def __post_init__(self) -> None:
        if self.attempts < 1 or self.pause_seconds < 0:
            raise ValueError(
                "a write needs at least one attempt, and a pause is not negative"
            )


@dataclass
class _Flush:
    """A rank range of a trigger's records that is committed as a unit, and its write status."""

    number: int
    ranks: range
    cause: str
    attempts: int = 0
    redone: bool = False
    ended_micros: int = 0


def _get_rank_range(flushes: Sequence[_Flush]) -> range:
    return range(flushes[0].ranks.start, flushes[-1].ranks.stop)


def _make_batch(trigger_id: Batch, ranks: range) -> Batch:
    """Build a batch ID from the rank range, so a replayed trigger skips only committed writes."""
    return Batch(f"{trigger_id.producer}-{ranks.start}-{ranks.stop}", trigger_id.number)


def _get_unjournaled_flushes(
    journal: Journal, flushes: Sequence[_Flush], trigger_id: Batch
) -> Sequence[_Flush]:
    """Return the flushes that no earlier run of this trigger recorded in the journal."""
    if not any(flush.redone for flush in flushes):
        return flushes
    producers = journal.producers(f"{trigger_id.producer}-", trigger_id.number)
    high_water_mark = max(
        (int(producer.rpartition("-")[2]) for producer in producers), default=0
    )
    return [
        flush
        for flush in flushes
        if not flush.redone or flush.ranks.stop > high_water_mark
    ]


@dataclass(frozen=True)
class _Flusher:
    table: LogTable
    quarantine: Journal | None
    flush_log: Journal | None
    batch_size: int
    cause_unless_full: str
    retry: Retry
    drop_copies: bool
    after_write: Callable[[Batch], None] | None

    def __call__(self, decoded_df: DataFrame, trigger_id: Batch) -> None:
        sort_keys = ["appended_at", *RECORD_KEY]
        with cached(decoded_df), in_chunks(decoded_df, self.batch_size, sort_keys) as (
            chunks,
            rows,
        ):
            flushes = (
                _Flush(flush_no, ranks, self._cause(ranks))
                for flush_no, ranks in enumerate(chunks)
            )
            for group in batched(flushes, FLUSHES_PER_JOB):
                self._flush_each(group, rows, trigger_id)

    def _cause(self, ranks: range) -> str:
        return "size" if len(ranks) == self.batch_size else self.cause_unless_full

    def _flush_each(
        self, group: Sequence[_Flush], rows: ChunkRows, trigger_id: Batch
    ) -> None:
        """Stage the files for consecutive flushes in one job, then commit each flush separately."""
        poison_record = (
            None
            if self.quarantine
            else rows(_get_rank_range(group)).where("reason IS NOT NULL").first()
        )
        exit_stack, get_staged_write, unreported = ExitStack(), None, []

        def get_events(flush: _Flush) -> DataFrame | StagedWrite:
            nonlocal get_staged_write
            # A failed attempt may have consumed its staged files, so a retry writes new ones.
            if flush.attempts > 1 or len(group) == 1:
                return self._events_to_store([flush], rows)
            if get_staged_write is None:
                remaining_df = self._events_to_store(group[group.index(flush) :], rows)
                get_staged_write = exit_stack.enter_context(
                    self.table.drafted_events(remaining_df, "chunk_no")
                )
            return get_staged_write(flush.number)

        with exit_stack:
            exit_stack.callback(self._report, unreported, rows, trigger_id)
            for flush in group:
                if poison_record and poison_record.chunk_no == flush.number:
                    location = f"{poison_record.topic}/{poison_record.partition_no} at offset {poison_record.offset_no}"
                    raise PoisonRecordError(f"{location}: {poison_record.reason}")
                self._flush(flush, get_events, rows, trigger_id)
                unreported.append(flush)
                # A restart can backfill a missing report, but it cannot recover the retry count.
                if self.after_write or flush.attempts > 1:
                    self._report(unreported, rows, trigger_id)
                    unreported.clear()
                if self.after_write:
                    self.after_write(_make_batch(trigger_id, flush.ranks))

    def _flush(
        self,
        flush: _Flush,
        events: Callable[[_Flush], DataFrame | StagedWrite],
        rows: ChunkRows,
        trigger_id: Batch,
    ) -> None:
        batch = _make_batch(trigger_id, flush.ranks)
        while True:
            flush.attempts += 1
            try:
                flush.redone = self.table.has(batch)
                self.table.append_events(
                    StagedWrite() if flush.redone else events(flush), batch
                )
                flush.ended_micros = time_ns() // 1000
                return
            except Exception:
                if flush.attempts == self.retry.attempts:
                    flush.ended_micros = time_ns() // 1000
                    failed_batch = Batch(
                        f"failed-{uuid.uuid4().hex}", trigger_id.number
                    )
                    self._log([flush], rows, failed_batch, written=False)
                    raise
                sleep(self.retry.pause_seconds)

    def _events_to_store(self, flushes: Sequence[_Flush], rows: ChunkRows) -> DataFrame:
        valid_df = rows(_get_rank_range(flushes)).where("reason IS NULL")
        if not self.drop_copies:
            return valid_df
        # Unlike streaming dropDuplicates, this deduplicates within each task before the shuffle.
        dedup_keys = list(DIGEST_FIELDS)
        if len(flushes) == 1:
            return self.table.lacking(valid_df.dropDuplicates(dedup_keys), dedup_keys)
        earliest_df = summarize(
            valid_df, dedup_keys, event="min_by(struct(*), chunk_no)"
        )
        return self.table.lacking(earliest_df.select("event.*"), dedup_keys)

    def _report(
        self, committed: Sequence[_Flush], rows: ChunkRows, trigger_id: Batch
    ) -> None:
        """Quarantine invalid records from consecutive committed flushes and update the flush log."""
        if self.quarantine and (
            pending := _get_unjournaled_flushes(self.quarantine, committed, trigger_id)
        ):
            invalid_df = rows(_get_rank_range(pending)).where("reason IS NOT NULL")
            self.quarantine.append(
                derive(invalid_df, deliveries="1"),
                _make_batch(trigger_id, _get_rank_range(pending)),
            )
        if self.flush_log and (
            pending := _get_unjournaled_flushes(self.flush_log, committed, trigger_id)
        ):
            self._log(
                pending,
                rows,
                _make_batch(trigger_id, _get_rank_range(pending)),
                written=True,
            )

    def _log(
        self, flushes: Sequence[_Flush], rows: ChunkRows, batch: Batch, written: bool
    ) -> None:
        def build_lookup_expr(attribute: str) -> str:
            literals = ", ".join(repr(getattr(flush, attribute)) for flush in flushes)
            return f"array({literals})[int(chunk_no - {flushes[0].number})]"

        if self.flush_log:
            counts_df = summarize(
                rows(_get_rank_range(flushes)),
                ["chunk_no", "topic"],
                records="count(*)",
                events_written=f"count_if({written} AND reason IS NULL)",
                decode_errors=f"count_if({written} AND reason IS NOT NULL)",
            )
            entries_df = derive(
                counts_df,
                trigger_no=str(batch.number),
                flush_no="chunk_no",
                cause=build_lookup_expr("cause"),
                write_errors=f"if({written}, 0, 1)",
                attempts=build_lookup_expr("attempts"),
                flushed_at=f"timestamp_micros({build_lookup_expr('ended_micros')})",
            )
            self.flush_log.append(entries_df, batch)


def start_writer(
    spark: SparkSession,
    broker: str | Broker,
    table: LogTable,
    *,
    quarantine: str | None,
    progress: str,
    topics: Sequence[str] | None = (DEFAULT_TOPIC,),
    batch_size: int = BATCH_SIZE,
    flush_interval: float | None = None,
    flush_log: str | None = None,
    retry: Retry = Retry(),
    drop_copies: bool = False,
    after_write: Callable[[Batch], None] | None = None,
) -> StreamingQuery:
    """Ingest events from `topics` (None for all), starting at the checkpoint or earliest offset.

    Every `flush_interval` seconds, pending records are flushed in arrival order, in batches of at
    most `batch_size`. Without an interval, the writer drains the topics and stops. The checkpoint
    at `progress` is committed after the writes, and replaying a batch after a crash is idempotent
    as long as `batch_size` is unchanged. Late events are stored under their event date.

    Each batch is committed and retried independently. When there is a backlog, one job stages the
    files for up to `FLUSHES_PER_JOB` batches, and their rejected records and flush log entries are
    written together after the commits.

    Invalid records are written to `quarantine`. If it is None, an invalid record stops the writer
    before its batch is written. With `drop_copies`, payloads already in the table are skipped; the
    table must include `DIGEST_FIELDS` and is the only deduplication state. `after_write` is called
    after each batch is written and before the checkpoint is committed.
    """
    if batch_size < 1:
        raise ValueError("a batch has at least one record")
    fetch_size = max(batch_size, BATCH_SIZE)
    records_df = open_broker(spark, broker).stream(topics, fetch_size).drop("headers")
    if drop_copies:
        records_df = derive(records_df, payload_digest="unhex(sha2(payload, 256))")
    flusher = _Flusher(
        table.create(),
        rejected_records(spark, quarantine) if quarantine else None,
        Journal(spark, flush_log, FLUSH_FIELDS) if flush_log else None,
        batch_size,
        "drain" if flush_interval is None else "interval",
        retry,
        drop_copies,
        after_write,
    )
    return runner.start(payloads.decode(records_df), flusher, progress, flush_interval)


def read_flush_log(spark: SparkSession, flush_log: str) -> DataFrame:
    """Return all flush log entries, with the `FLUSH_FIELDS` schema."""
    return Journal(spark, flush_log, FLUSH_FIELDS).read()


def get_writer_totals(spark: SparkSession, flush_log: str) -> DataFrame:
    """Return total events written, decode errors, write errors and batches flushed per topic."""
    return summarize(
        read_flush_log(spark, flush_log),
        ["topic"],
        events_written="sum(events_written)",
        decode_errors="sum(decode_errors)",
        write_errors="sum(write_errors)",
        batches_flushed="count_if(events_written > 0)",
    )
