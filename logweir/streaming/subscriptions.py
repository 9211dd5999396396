"""Consume multiple topics with a custom micro-batch handler."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logweir.operators import offsets
from logweir.sources.brokers import Broker, open_broker
from logweir.sources.journal import Batch, Journal
from logweir.streaming import runner

_LEDGER_FIELDS = {
    "topic": "string",
    "partition_no": "bigint",
    "word_no": "bigint",
    "seen": "bigint",
    "deliveries": "bigint",
    "first_offset": "bigint",
    "last_offset": "bigint",
    "payload_bytes": "bigint",
}


def subscribe(
    spark: SparkSession,
    broker: str | Broker,
    topics: Sequence[str],
    handler: runner.BatchHandler,
    checkpoint_path: str,
    batch_size: int | None = None,
    interval: float | None = None,
) -> StreamingQuery:
    """Stream records from `topics` to a single handler: existing records first, then new ones.

    The topics share one checkpoint, so a handler failure stops all of them and no offsets are
    committed for the failed batch.
    """
    if not topics:
        raise ValueError("at least one topic is required")
    records_df = open_broker(spark, broker).stream(topics, batch_size)
    return runner.start(records_df, handler, checkpoint_path, interval)


class ConsumptionLedger:
    """A micro-batch handler that tracks consumed offsets without decoding payloads."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._journal = Journal(spark, path, _LEDGER_FIELDS)

    def __call__(self, deliveries: DataFrame, batch: Batch) -> None:
        self._journal.append(offsets.build_offset_bitmaps(deliveries), batch)

    def report(self) -> DataFrame:
        """Return cumulative deliveries, distinct records, offset range, gaps and bytes per partition."""
        return offsets.consumed_per_partition(self._journal.read())
