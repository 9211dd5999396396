"""Helpers for starting streaming queries: triggers, checkpoints and micro-batch handlers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from logweir.session import overridden
from logweir.sources.journal import Batch

BatchHandler = Callable[[DataFrame, Batch], None]

_MIN_STATE_PARTITIONS = 8
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def _get_state_store_config(spark: SparkSession) -> dict[str, str]:
    """Return the config for RocksDB state with changelog checkpointing and one partition per core.

    Every state partition is opened and committed in every micro-batch, so a shuffle partition
    count tuned for large batch jobs would be slow here. The count is fixed on the first run; set
    `spark.default.parallelism` if the cluster is expected to grow.
    """
    num_partitions = max(spark.sparkContext.defaultParallelism, _MIN_STATE_PARTITIONS)
    return {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }


def create_stream_writer(
    rows: DataFrame, progress: str, interval: float | None
) -> DataStreamWriter:
    """Create a writer that checkpoints to `progress` and triggers every `interval` seconds.

    If `interval` is None, it processes all available input and stops.
    """
    writer = rows.writeStream.option("checkpointLocation", progress)
    if interval is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=f"{int(interval * 1000)} milliseconds")


def start(
    rows: DataFrame,
    handler: BatchHandler,
    progress: str,
    interval: float | None = None,
    stateful: bool = False,
) -> StreamingQuery:
    """Start a query that passes each micro-batch of new or updated rows to `handler`.

    A batch is committed to the checkpoint only after the handler returns. If the handler raises,
    the query stops, and a restart replays the same rows with the same `Batch`.
    """

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        # The query ID is stored in the checkpoint, so it is stable across restarts.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, Batch(query_id, batch_number))

    writer = create_stream_writer(rows, progress, interval).outputMode("update")
    spark = rows.sparkSession
    with overridden(spark, _get_state_store_config(spark) if stateful else {}):
        return writer.foreachBatch(process_batch).start()


def wait_until_caught_up(query: StreamingQuery) -> None:
    """Block until a running query has processed all data published before this call.

    Waits twice because the first wait may return based on a source listing that started before
    this call. The second cannot.
    """
    query.processAllAvailable()
    query.processAllAvailable()
