"""Queries that run the writer on captured topic records and report on consumers."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.functions.events import IS_ERROR
from logweir.jobs import replay
from logweir.operators import offsets
from logweir.operators.filters import timestamp_literal
from logweir.operators.frames import combine_summaries, summarize
from logweir.plans.shapes import flatten_events
from logweir.schema import DEFAULT_TOPIC, RECORD_KEY, RECORD_KEY_FIELDS
from logweir.session import new_work_folder
from logweir.sources.brokers import Broker, FolderBroker
from logweir.sources.datasets import OFFSET_COMMITS, TOPIC_RECORDS
from logweir.sources.journal import Batch
from logweir.sources.log_table import LogTable
from logweir.streaming import runner, writer
from logweir.streaming.subscriptions import ConsumptionLedger, subscribe

# Default cutoff for queries that deliver their records in two phases.
SECOND_WAVE_START = datetime(2025, 4, 4)

_SUMMARY_COLUMNS = ("timestamp", "id", "log_level", "service", "message")


class _WriterWorkspace:
    """A new work folder holding the log table, quarantine and checkpoint for one or more runs."""

    def __init__(
        self, spark: SparkSession, extra_fields: dict[str, str] | None = None
    ) -> None:
        self.spark = spark
        self.folder = new_work_folder(spark, "writer")
        self.table = LogTable(spark, f"{self.folder}/logs", extra_fields)
        self.topics = f"{self.folder}/topics"
        self.flush_log = f"{self.folder}/flushes"

    def start(self, broker: str | Broker, **options) -> StreamingQuery:
        return writer.start_writer(
            self.spark,
            broker,
            self.table,
            quarantine=f"{self.folder}/quarantine",
            progress=f"{self.folder}/progress",
            **options,
        )

    def drain(self, broker: str | Broker, **options) -> None:
        self.start(broker, **options).awaitTermination()


def _load_topic(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    return TOPIC_RECORDS.load(spark, data_dir).where(F.col("topic") == topic)


def _split_deliveries(
    records: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = F.col("appended_at") < timestamp_literal(cutoff)
    return records.where(is_before_cutoff), records.where(~is_before_cutoff)


def writer_stream(
    spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC
) -> DataFrame:
    """Stream a topic into a log table and return the table."""
    workspace = _WriterWorkspace(spark)
    workspace.drain(TOPIC_RECORDS.location(data_dir), topics=[topic])
    return flatten_events(workspace.table.read(), "log_date")


def stream_drop_retries(
    spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC
) -> DataFrame:
    """Stream a topic into a log table, deduplicating by payload."""
    workspace = _WriterWorkspace(spark, writer.DIGEST_FIELDS)
    workspace.drain(TOPIC_RECORDS.location(data_dir), topics=[topic], drop_copies=True)
    return workspace.table.read().select(
        "timestamp", "id", "log_level", "service", "host", "request_id", "message"
    )


def writer_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all topics into a log table and return the writer's totals per topic."""
    workspace = _WriterWorkspace(spark)
    workspace.drain(
        TOPIC_RECORDS.location(data_dir), topics=None, flush_log=workspace.flush_log
    )
    return writer.get_writer_totals(spark, workspace.flush_log)


def writer_micro_batches(
    spark: SparkSession,
    data_dir: str,
    topic: str = DEFAULT_TOPIC,
    batch_size: int = 1000,
    flush_interval: float = 1.0,
) -> DataFrame:
    """Consume a topic in size-limited micro-batches at a fixed interval and return the flush log.

    A flush's `cause` is 'size' for a full batch and 'interval' for a partial one at trigger time.
    """
    workspace = _WriterWorkspace(spark)
    query = workspace.start(
        TOPIC_RECORDS.location(data_dir),
        topics=[topic],
        batch_size=batch_size,
        flush_interval=flush_interval,
        flush_log=workspace.flush_log,
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return writer.read_flush_log(spark, workspace.flush_log).drop("flushed_at")


def writer_restart(
    spark: SparkSession,
    data_dir: str,
    topic: str = DEFAULT_TOPIC,
    cutoff: datetime = SECOND_WAVE_START,
) -> DataFrame:
    """Simulate a writer failure between a write and its commit, then restart the writer twice.

    The first restart replays the uncommitted batch and consumes the records from `cutoff` onward;
    the second finds no new data. Returns per-day table statistics, including the number of rows
    added by the final run.
    """
    workspace = _WriterWorkspace(spark)
    failed_batches = []
    broker = FolderBroker(spark, workspace.topics)
    records = TOPIC_RECORDS.load_spread(spark, data_dir).where(F.col("topic") == topic)
    initial_records, new_records = _split_deliveries(records, cutoff)

    def fail_before_commit(batch_id: Batch) -> None:
        failed_batches.append(batch_id)
        raise RuntimeError(
            f"recovery drill: stopping before batch {batch_id.number} is committed"
        )

    broker.mirror(initial_records)
    try:
        workspace.drain(broker, topics=[topic], after_write=fail_before_commit)
    except StreamingQueryException:
        if not failed_batches:
            raise
    broker.mirror(new_records)
    workspace.drain(broker, topics=[topic])
    recovered_counts = summarize(
        workspace.table.read(), ["log_date"], recovered_rows="count(*)"
    )
    workspace.drain(broker, topics=[topic])

    events = summarize(
        workspace.table.read(),
        ["log_date", "timestamp", "id", "service", "message"],
        copies="count(*)",
        is_error=f"bool_or({IS_ERROR})",
    )
    daily_stats = summarize(
        events,
        ["log_date"],
        events="count(*)",
        error_events="count_if(is_error)",
        last_time="max(timestamp)",
        stored_rows="sum(copies)",
    )
    return combine_summaries(["log_date"], daily_stats, recovered_counts).selectExpr(
        *daily_stats.columns,
        "stored_rows - coalesce(recovered_rows, 0) AS third_run_rows",
    )


def writer_resume(
    spark: SparkSession,
    data_dir: str,
    group: str = "writer",
    topic: str = DEFAULT_TOPIC,
) -> DataFrame:
    """Resume from a consumer group's committed offsets and return the remaining events."""
    folder = new_work_folder(spark, "resume")
    table = LogTable(spark, f"{folder}/logs", RECORD_KEY_FIELDS)
    initial_commits = OFFSET_COMMITS.load(spark, data_dir)
    consumer = replay.ConsumerGroup(spark, group, f"{folder}/commits", initial_commits)
    replay.resume(
        _load_topic(spark, data_dir, topic), consumer, table, f"{folder}/quarantine"
    )
    return table.read().select("partition_no", "offset_no", *_SUMMARY_COLUMNS)


def writer_halt_on_poison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all topics in strict mode and report each partition's progress and what blocked it."""
    folder = new_work_folder(spark, "strict")
    consumer = replay.ConsumerGroup(spark, "strict-writer", f"{folder}/commits")
    table = LogTable(spark, f"{folder}/logs")
    try:
        return replay.resume_strictly(
            TOPIC_RECORDS.load(spark, data_dir), consumer, table
        )
    except replay.PartitionsBlocked as exc:
        return exc.report


def topic_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the records from all topics that the writer could not store."""
    records = TOPIC_RECORDS.load_spread(spark, data_dir)
    rejects = replay.quarantine_invalid(records, new_work_folder(spark, "quarantine"))
    return rejects.drop("appended_at")


def topic_replay_merge(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = SECOND_WAVE_START,
    overlap: timedelta = timedelta(days=1),
) -> DataFrame:
    """Merge two overlapping time ranges of topic records and return the deduplicated table."""
    folder = new_work_folder(spark, "replay")
    table = LogTable(spark, f"{folder}/logs", replay.PROVENANCE_FIELDS)
    records = TOPIC_RECORDS.load(spark, data_dir)
    first_batch, _ = _split_deliveries(records, cutoff)
    _, second_batch = _split_deliveries(records, cutoff - overlap)
    for load_no, batch in enumerate((first_batch, second_batch), start=1):
        replay.merge_records(batch, table, f"{folder}/quarantine", load_no)
    return table.read().select(*RECORD_KEY, "load_no", "log_date", *_SUMMARY_COLUMNS)


def topic_fan_in(
    spark: SparkSession, data_dir: str, cutoff: datetime = SECOND_WAVE_START
) -> DataFrame:
    """Subscribe to all topics, replay the backlog, consume new records, and report on both."""
    folder = new_work_folder(spark, "fan-in")
    broker = FolderBroker(spark, f"{folder}/topics")
    ledger = ConsumptionLedger(spark, f"{folder}/ledger")
    records = TOPIC_RECORDS.load(spark, data_dir)
    # Subscribing requires a list of names; this collects only one row per topic.
    topics = [row.topic for row in records.select("topic").distinct().collect()]
    if topics:
        initial_records, new_records = _split_deliveries(records, cutoff)
        broker.mirror(initial_records)
        query = subscribe(
            spark, broker, topics, ledger, f"{folder}/progress", interval=0
        )
        try:
            runner.wait_until_caught_up(query)
            broker.mirror(new_records)
            runner.wait_until_caught_up(query)
        finally:
            query.stop()
    return ledger.report()


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of unconsumed records per consumer group and partition."""
    return offsets.consumer_lag(
        TOPIC_RECORDS.load(spark, data_dir), OFFSET_COMMITS.load(spark, data_dir)
    )
