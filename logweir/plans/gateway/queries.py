"""Queries that run the gateway on captured requests and report on their payloads and outcomes."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from logweir.functions.events import Repairs
from logweir.jobs.gateway import Gateway, request_totals, run_gateway
from logweir.jobs.ingest import ingest
from logweir.operators import gateway, otlp, otlp_audit, payloads, rest
from logweir.operators.filters import in_time_range
from logweir.operators.frames import materialize, summarize, union_all
from logweir.plans.shapes import flatten_events
from logweir.schema import EVENT_COLUMNS
from logweir.session import new_work_folder
from logweir.sources.brokers import FolderBroker, PublishError
from logweir.sources.datasets import OTLP_EXPORTS, OTLP_REQUESTS, REST_REQUESTS
from logweir.sources.feeds import CHANNELS, Feeds
from logweir.sources.journal import Batch
from logweir.sources.log_table import LogTable
from logweir.sources.quarantine import RejectedRequests
from logweir.streaming.gateway import start_gateway

# Level aliases from other logging libraries, and a default for missing service names.
DEFAULT_REPAIRS = Repairs(
    {"WARNING": "WARN", "SEVERE": "ERROR", "NOTICE": "INFO", "TRACE": "INFO"},
    "unknown_service",
)

_REQUEST_NO = "bigint(headers['request_no']) AS request_no"
_RECORD_NO = "int(headers['record_no']) AS record_no"


def _get_source_paths(
    data_dir: str, channels: Iterable[str] = CHANNELS
) -> dict[str, str]:
    return {name: CHANNELS[name].location(data_dir) for name in channels}


def _load_outcomes(
    spark: SparkSession, data_dir: str, channels: Iterable[str] = CHANNELS
) -> DataFrame:
    return gateway.compute_outcomes(
        Feeds.read(spark, _get_source_paths(data_dir, channels))
    )


def _publish_and_read_events(
    spark: SparkSession, data_dir: str, channel: str
) -> DataFrame:
    work_dir = new_work_folder(spark, channel)
    broker = FolderBroker(spark, f"{work_dir}/topics")
    run_gateway(
        spark, _get_source_paths(data_dir, [channel]), broker, f"{work_dir}/quarantine"
    )
    return payloads.read_published(broker.read())


def rest_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid REST requests, quarantine invalid ones, and return the published events."""
    return flatten_events(
        _publish_and_read_events(spark, data_dir, "rest"), _REQUEST_NO
    )


def otlp_http_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid OTLP/HTTP requests (JSON or protobuf) and return the published events."""
    return flatten_events(
        _publish_and_read_events(spark, data_dir, "otlp_http"), _REQUEST_NO, _RECORD_NO
    )


def otlp_grpc_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish OTLP/gRPC exports whose records are all valid and return the published events."""
    return flatten_events(
        _publish_and_read_events(spark, data_dir, "otlp_grpc"), _REQUEST_NO, _RECORD_NO
    )


def gateway_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all three feeds through the gateway and return the published events."""
    work_dir = new_work_folder(spark, "gateway")
    broker = FolderBroker(spark, f"{work_dir}/topics")
    start_gateway(
        spark,
        _get_source_paths(data_dir),
        broker,
        quarantine=f"{work_dir}/quarantine",
        counters=f"{work_dir}/counters",
        progress=f"{work_dir}/progress",
    ).awaitTermination()
    return payloads.read_published(broker.read()).selectExpr(
        "headers['channel'] AS channel",
        _REQUEST_NO,
        _RECORD_NO,
        "topic",
        "timestamp",
        "id",
        "log_level",
        "service",
        "message",
        "size(attrs) AS attr_count",
        "payload",
    )


def ingest_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all requests through the gateway, topic and writer, then summarize the log table."""
    work_dir = new_work_folder(spark, "ingest")
    table = LogTable(spark, f"{work_dir}/logs")
    ingest(spark, _get_source_paths(data_dir), table, work_dir)
    return summarize(
        table.read(),
        ["log_date", "service", "log_level"],
        logs="count(*)",
        with_status="count_if(response_status > 0)",
        message_bytes="sum(octet_length(message))",
        attr_entries="sum(size(attrs))",
        last_time="max(timestamp)",
    )


def rest_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the HTTP response for each REST request and quarantine rejected requests."""
    validated = gateway.validate_rest_requests(
        REST_REQUESTS.load_spread(spark, data_dir)
    )
    validated = materialize(validated.drop(*set(EVENT_COLUMNS) - {"id", "service"}))
    RejectedRequests(spark, new_work_folder(spark, "quarantine")).append(
        gateway.rejects(validated)
    )
    return rest.build_responses(validated)


def otlp_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each OTLP request's event count, or the failing stage and record if rejected."""
    return _load_outcomes(spark, data_dir, ["otlp_http", "otlp_grpc"]).selectExpr(
        "if(channel = 'otlp_http', 'http', 'grpc') AS transport",
        "request_no",
        "error IS NULL AS accepted",
        "error",
        "reason",
        "bad_record_no",
        "records",
        "events",
    )


def gateway_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests and accepted events by protocol and result."""
    return gateway.count_requests(_load_outcomes(spark, data_dir)).drop(
        "publish_failures"
    )


def rejects_by_sender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rejected requests by sender and reason, with the time range of each group."""
    return gateway.rejects_by_sender(_load_outcomes(spark, data_dir))


def _run_gateway(spark: SparkSession, data_dir: str) -> Gateway:
    work_dir = new_work_folder(spark, "gateway")
    gateway_job = Gateway(spark, f"{work_dir}/topics", f"{work_dir}/quarantine")
    gateway_job.deliver(Feeds.read(spark, _get_source_paths(data_dir)))
    return gateway_job


def quarantine_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the gateway and return the error details for each quarantined request."""
    quarantined = _run_gateway(spark, data_dir).quarantine.read()
    return quarantined.selectExpr(
        "channel", "request_no", "stage AS error", "bad_level", "details"
    )


def quarantine_redrive(
    spark: SparkSession, data_dir: str, repairs: Repairs = DEFAULT_REPAIRS
) -> DataFrame:
    """Run the gateway, redrive rejected requests with `repairs`, and return each outcome."""
    return _run_gateway(spark, data_dir).redrive(repairs)


class _SwitchableBroker(FolderBroker):
    """A file-based broker that simulates an outage by failing to publish while `is_down` is set."""

    is_down = False

    def publish(
        self, topic: str, messages: DataFrame, batch: Batch | None = None
    ) -> None:
        if self.is_down:
            raise PublishError("it is down for a drill")
        super().publish(topic, messages, batch)


def gateway_broker_outage(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2025, 4, 4, 6),
    end: datetime = datetime(2025, 4, 4, 18),
) -> DataFrame:
    """Simulate a broker outage for requests received from `start` until `end`.

    Returns the gateway's counters by protocol before, during and after the outage.
    """
    work_dir = new_work_folder(spark, "outage")
    feeds = Feeds.read(spark, _get_source_paths(data_dir))
    broker = _SwitchableBroker(spark, f"{work_dir}/topics")
    reports = []
    phases = {"before": (None, start), "outage": (start, end), "after": (end, None)}
    for phase, time_range in phases.items():
        broker.is_down, counters_path = (
            phase == "outage",
            f"{work_dir}/counters-{phase}",
        )
        phase_feeds = feeds.where(in_time_range("received_at", *time_range))
        Gateway(spark, broker, f"{work_dir}/quarantine", counters_path).deliver(
            phase_feeds
        )
        report = summarize(
            request_totals(spark, counters_path),
            [f"'{phase}' AS phase", "protocol"],
            ok="sum(requests) FILTER (WHERE result = 'ok')",
            errors="sum(requests) FILTER (WHERE result = 'error')",
            publish_failures="sum(publish_failures)",
            events="sum(events)",
        )
        reports.append(report)
    return union_all(reports)


def otlp_decode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode OTLP request bodies into raw log records, before mapping and validation."""
    return otlp_audit.raw_records(
        otlp.parse_bodies(OTLP_REQUESTS.load_spread(spark, data_dir))
    )


def otlp_attribute_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each exported log record's merged attributes as strings, with their origin."""
    return otlp_audit.attribute_values(OTLP_EXPORTS.load_spread(spark, data_dir))


def otlp_severity_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List exporter severities and the log levels they map to, including unrecognized levels."""
    return otlp_audit.severity_levels(OTLP_EXPORTS.load(spark, data_dir))


def otlp_field_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the attribute keys that populate each service's event fields."""
    return otlp_audit.field_sources(OTLP_EXPORTS.load_spread(spark, data_dir))
