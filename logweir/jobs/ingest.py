"""Run the write path end to end: gateway, topic, writer, log table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from logweir.jobs.gateway import run_gateway
from logweir.session import overridden
from logweir.sources.brokers import FolderBroker
from logweir.sources.files import Folder
from logweir.sources.log_table import LogTable
from logweir.streaming.writer import start_writer

# Only the DataSource V2 Parquet reader can compute a count from file footers.
_AGGREGATE_PUSHDOWN_CONF = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


class CountMismatch(RuntimeError):
    """The number of rows added to the table differs from the number of events published."""


def _count_rows(spark: SparkSession, read_fn: Callable[[], DataFrame]) -> int:
    """Count rows from Parquet footer metadata. Filtered reads still require a scan."""
    with overridden(spark, _AGGREGATE_PUSHDOWN_CONF):
        return read_fn().count()


def ingest(
    spark: SparkSession, sources: dict[str, str], table: LogTable, run_dir: str
) -> int:
    """Ingest the requests at `sources` into the table and return the number of events stored.

    `run_dir` is a new directory for this run's topic, quarantines and checkpoints. There must be
    no concurrent writers, because the number of rows added is reconciled against the topic.
    """
    if Folder(spark, run_dir).exists("topics"):
        raise FileExistsError(f"{run_dir} holds an earlier run")
    broker = FolderBroker(spark, f"{run_dir}/topics")
    initial_count = 0 if table.is_empty() else _count_rows(spark, table.read)
    run_gateway(spark, sources, broker, f"{run_dir}/rejected_requests")
    start_writer(
        spark,
        broker,
        table,
        quarantine=f"{run_dir}/rejected_records",
        progress=f"{run_dir}/progress",
    ).awaitTermination()

    published = _count_rows(spark, broker.read)
    stored = _count_rows(spark, table.read) - initial_count
    if stored != published:
        raise CountMismatch(
            f"{published} events were published, but {stored} were stored"
        )
    return stored
