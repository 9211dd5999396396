"""Structured Streaming job for the gateway."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logweir.jobs.gateway import Gateway
from logweir.operators.frames import cached
from logweir.schema import DEFAULT_TOPIC
from logweir.sources.brokers import Broker
from logweir.sources.feeds import Feeds
from logweir.sources.journal import Batch
from logweir.streaming import runner


def start_gateway(
    spark: SparkSession,
    sources: dict[str, str],
    broker: str | Broker,
    *,
    quarantine: str,
    progress: str,
    counters: str | None = None,
    topic: str = DEFAULT_TOPIC,
    files_per_batch: int | None = None,
    interval: float | None = None,
) -> StreamingQuery:
    """Stream requests from `sources` (one path per channel) and publish their events.

    The query is stateless and has no watermark, so late and duplicate requests are not dropped.
    During a broker outage it keeps running and quarantines requests for `Gateway.redrive`.
    Use `request_totals` to read the running counts stored at `counters`.
    """
    gateway = Gateway(spark, broker, quarantine, counters, topic)

    def process_batch(requests: DataFrame, batch: Batch) -> None:
        with cached(requests):
            gateway.deliver(Feeds.unstacked(requests, sources), batch)

    requests = Feeds.stream(spark, sources, files_per_batch).stacked()
    return runner.start(requests, process_batch, progress, interval)
