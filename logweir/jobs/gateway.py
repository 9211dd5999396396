"""Gateway job: decode requests, publish their events to a topic, quarantine rejected requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweir.functions.events import Repairs
from logweir.operators import gateway
from logweir.operators.frames import derive, materialize, spooled, summarize
from logweir.schema import DEFAULT_TOPIC
from logweir.sources.brokers import Broker, PublishError, open_broker
from logweir.sources.feeds import Feeds
from logweir.sources.journal import Batch, Journal
from logweir.sources.quarantine import RejectedRequests

COUNTER_FIELDS = {
    "protocol": "string",
    "result": "string",
    "requests": "bigint",
    "events": "bigint",
    "publish_failures": "bigint",
}

# The headers trace each published event back to its source request and record.
_HEADERS = """map(
    'channel', channel, 'request_no', string(request_no), 'record_no', string(record_no))"""


class Gateway:
    """Writes to the gateway's sinks. Request counters are stored only if `counters` is set."""

    def __init__(
        self,
        spark: SparkSession,
        broker: str | Broker,
        quarantine: str,
        counters: str | None = None,
        topic: str = DEFAULT_TOPIC,
    ) -> None:
        self.broker = open_broker(spark, broker)
        self.topic = topic
        self.quarantine = RejectedRequests(spark, quarantine)
        self.counters = Journal(spark, counters, COUNTER_FIELDS) if counters else None

    def deliver(self, feeds: Feeds, batch_id: Batch | None = None) -> None:
        """Decode the requests once, publish their events, then record each request's outcome.

        If publishing fails, the affected requests are quarantined and counted as errors.
        """
        with spooled(gateway.build_dispatches(feeds)) as dispatches:
            try:
                self._publish(dispatches, batch_id)
            except PublishError as exc:
                with spooled(gateway.refused(feeds, str(exc))) as outcomes:
                    self._record(outcomes, batch_id)
            else:
                self._record(gateway.dispatches_to_outcomes(dispatches), batch_id)

    def redrive(self, repairs: Repairs = Repairs()) -> DataFrame:
        """Retry all quarantined requests with `repairs` applied and return a per-request report.

        Recovered requests are removed from quarantine only after publishing; the rest remain with
        their new failure reason. Counters are unchanged, as the requests were counted on arrival.
        """
        entries = self.quarantine.read()
        with spooled(
            gateway.build_dispatches(Feeds.of_rejects(entries), repairs)
        ) as dispatches:
            outcomes = gateway.dispatches_to_outcomes(dispatches)
            # Derive the batch ID from its requests so a folder-backed topic can detect a retry.
            digest_df = outcomes.where("error IS NULL").selectExpr(
                "bit_xor(xxhash64(entry_id))"
            )
            if (digest := digest_df.first()[0]) is not None:
                self._publish(dispatches, Batch(f"redrive-{digest % 2**64:x}"))
            self.quarantine.append(derive(outcomes, stage="error"))
            sorted_records_expr = (
                "sort_array(collect_list(struct(record_no, log_level)))"
            )
            after = summarize(
                dispatches,
                ["entry_id"],
                recovered="every(error IS NULL)",
                cause_after="max(coalesce(reason, error))",
                events="count(record_no)",
                repaired_events="count_if(repaired)",
                levels=f"array_join({sorted_records_expr}.log_level, ',')",
            )
            before = entries.selectExpr(
                "entry_id",
                "channel",
                "request_no",
                "coalesce(reason, stage) AS cause_before",
            )
            return materialize(before.join(after, "entry_id").drop("entry_id"))

    def _publish(self, dispatches: DataFrame, batch_id: Batch | None) -> None:
        events = derive(dispatches.where("record_no IS NOT NULL"), headers=_HEADERS)
        self.broker.publish(self.topic, events, batch_id)

    def _record(self, outcomes: DataFrame, batch_id: Batch | None) -> None:
        self.quarantine.append(gateway.rejects(outcomes), batch_id)
        if self.counters:
            self.counters.append(gateway.count_requests(outcomes), batch_id)


def run_gateway(
    spark: SparkSession,
    sources: dict[str, str],
    broker: str | Broker,
    quarantine: str,
    counters: str | None = None,
    topic: str = DEFAULT_TOPIC,
) -> None:
    """Read requests from `sources`, a mapping of channel to path, and publish their events.

    Runs as a single batch. Use `start_gateway` to checkpoint progress through a backlog.
    """
    Gateway(spark, broker, quarantine, counters, topic).deliver(
        Feeds.read(spark, sources)
    )


def request_totals(spark: SparkSession, counters: str) -> DataFrame:
    """Sum requests, events and publish failures by protocol and result across all batches."""
    return gateway.sum_request_counts(Journal(spark, counters, COUNTER_FIELDS).read())
