"""Write numbered batches of typed events to the log table or publish them to a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame

from logweir.operators import batches, payloads
from logweir.operators.frames import derive, materialize
from logweir.schema import DEFAULT_TOPIC
from logweir.sources.brokers import Broker, open_broker
from logweir.sources.log_table import LogTable


def append_batches(events: DataFrame, table: LogTable, report_path: str) -> DataFrame:
    """Append the batches whose events are all valid.

    Returns a report of each rejected batch's first invalid event, also written to `report_path`.
    """
    first_invalid_events = materialize(
        batches.find_first_invalid_events(events), report_path
    )
    table.create().append_events(
        batches.filter_valid_batches(events, first_invalid_events)
    )
    return first_invalid_events


def publish_batches(
    events: DataFrame,
    broker: str | Broker,
    report_path: str,
    topic: str = DEFAULT_TOPIC,
) -> DataFrame:
    """Publish each batch in order, stopping before its first invalid event.

    Returns a report of where and why batches stopped, also written to `report_path`. The headers
    carry `batch_no` and `seq_no`, which also define the order of a batch too large for one task.
    """
    first_invalid_events = materialize(
        batches.find_first_invalid_events(events), report_path
    )
    sorted_events = (
        batches.filter_valid_prefixes(events, first_invalid_events)
        .hint("rebalance", "batch_no")
        .sortWithinPartitions("batch_no", "seq_no")
    )
    messages = derive(
        sorted_events,
        payload=payloads.encode_event(),
        headers="map('batch_no', string(batch_no), 'seq_no', string(seq_no))",
    )
    open_broker(events.sparkSession, broker).publish(topic, messages)
    return first_invalid_events
