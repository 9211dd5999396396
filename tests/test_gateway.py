"""Test the gateway against a plain Python reference implementation of its rules."""

import json
from collections import Counter, defaultdict
from datetime import UTC, datetime

import pytest

from logweir.jobs.gateway import Gateway, request_totals, run_gateway
from logweir.jobs.ingest import CountMismatch, ingest
from logweir.operators import gateway, otlp, payloads
from logweir.plans.gateway import queries
from logweir.schema import DEFAULT_TOPIC, EVENT_COLUMNS
from logweir.sources.brokers import FolderBroker
from logweir.sources.datasets import OTLP_EXPORTS, OTLP_REQUESTS, REST_REQUESTS
from logweir.sources.feeds import CHANNELS, Feeds
from logweir.sources.log_table import LogTable
from logweir.sources.otlp_json import parse_resource_logs_fast_path
from logweir.sources.quarantine import RejectedRequests
from logweir.streaming.gateway import start_gateway
from tests.support import awkward, plain
from tests.support.rows import (
    NOON,
    add_data_file,
    assert_same_rows,
    create_df,
    make_log,
    collect_rows,
    count_scanned_rows,
    read_stored_rows,
    values,
)


def compute_expected_outcomes(
    channel: str, requests: list[dict], *repair
) -> list[dict]:
    reference_fn = plain.rest_request if channel == "rest" else plain.otlp_request
    return [
        reference_fn(r, *repair) | {"channel": channel, "protocol": channel[:4]}
        for r in requests
    ]


@pytest.fixture(scope="module")
def outcomes(data_dir) -> list[dict]:
    feeds = CHANNELS.items()
    return [
        o
        for channel, dataset in feeds
        for o in compute_expected_outcomes(channel, read_stored_rows(data_dir, dataset))
    ]


def compute_expected_counters(outcomes: list[dict]) -> list[dict]:
    groups = {
        (protocol, result): []
        for protocol in ("rest", "otlp")
        for result in ("ok", "error")
    }
    for o in outcomes:
        groups[o["protocol"], "error" if o["error"] else "ok"].append(len(o["events"]))
    return [
        {
            "protocol": protocol,
            "result": result,
            "requests": len(event_counts),
            "events": sum(event_counts),
        }
        for (protocol, result), event_counts in groups.items()
    ]


@pytest.mark.parametrize("channel", CHANNELS)
def test_published_events(spark, data_dir, outcomes, channel):
    expected = plain.flatten_events([o for o in outcomes if o["channel"] == channel])
    assert_same_rows(getattr(queries, f"{channel}_ingest")(spark, data_dir), expected)


def test_rest_responses(spark, data_dir, outcomes):
    status_by_error = {None: 201, "publish failed": 502}
    expected = [
        o
        | {
            "http_status": status_by_error.get(o["error"], 400),
            "success": not o["error"],
        }
        | (o["events"] or [{"id": None, "service": None}])[0]
        for o in outcomes
        if o["channel"] == "rest"
    ]
    assert_same_rows(queries.rest_responses(spark, data_dir), expected)


def test_otlp_request_outcomes(spark, data_dir, outcomes):
    expected = [
        o
        | {
            "transport": o["channel"][-4:],
            "accepted": not o["error"],
            "events": len(o["events"]),
        }
        for o in outcomes
        if o["protocol"] == "otlp"
    ]
    assert_same_rows(queries.otlp_request_outcomes(spark, data_dir), expected)


def test_gateway_counters(spark, data_dir, outcomes):
    assert_same_rows(
        queries.gateway_counters(spark, data_dir), compute_expected_counters(outcomes)
    )


def test_rejects_by_sender(spark, data_dir, outcomes):
    request_counts = Counter((o["sender"] or "", o["protocol"]) for o in outcomes)
    rejection_times = defaultdict(list)
    for o in outcomes:
        if cause := o["reason"] or o["error"]:
            rejection_times[o["sender"] or "", o["protocol"], cause].append(
                o["received_at"]
            )
    expected = [
        {
            "sender": sender,
            "protocol": protocol,
            "cause": cause,
            "rejects": len(times),
            "requests": request_counts[sender, protocol],
            "reject_pct": 100 * len(times) / request_counts[sender, protocol],
            "first_at": min(times),
            "last_at": max(times),
        }
        for (sender, protocol, cause), times in rejection_times.items()
    ]
    assert_same_rows(queries.rejects_by_sender(spark, data_dir), expected)


def test_stream_publishes_all_events_to_topic(spark, data_dir, outcomes):
    published = collect_rows(queries.gateway_stream(spark, data_dir))
    for row in published:
        payload = row.pop("payload")
        assert len(json.loads(payload)) == 14 + (row["attr_count"] > 0)
        event = plain.parse_payload_event(payload)
        assert all(
            row.setdefault(name, event[name]) == event[name] for name in EVENT_COLUMNS
        )
    expected = [
        event | {"topic": DEFAULT_TOPIC, "attr_count": len(event["attrs"])}
        for event in plain.flatten_events(outcomes)
    ]
    assert_same_rows(published, expected)


def test_end_to_end_ingest_writes_all_events_to_table(spark, data_dir, outcomes):
    groups = defaultdict(list)
    for event in plain.flatten_events(outcomes):
        groups[event["timestamp"].date(), event["service"], event["log_level"]].append(
            event
        )
    expected = [
        {
            **dict(zip(("log_date", "service", "log_level"), key)),
            "logs": len(events),
            "with_status": sum(e["response_status"] > 0 for e in events),
            "message_bytes": sum(len(e["message"].encode()) for e in events),
            "attr_entries": sum(len(e["attrs"]) for e in events),
            "last_time": max(e["timestamp"] for e in events),
        }
        for key, events in groups.items()
    ]
    assert_same_rows(queries.ingest_end_to_end(spark, data_dir), expected)


def test_otlp_decode_records(spark, data_dir):
    expected = [
        {
            "request_no": request["request_no"],
            **dict(zip(("resource_idx", "scope_idx", "record_idx"), indices)),
            "encoding": "json" if plain.is_json(request) else "protobuf",
            "scope_name": (scope or {}).get("name", ""),
            "time_unix_nano": int(record.get("time_unix_nano", 0)),
            "severity_number": record.get("severity_number", 0),
            "severity_text": record.get("severity_text", ""),
            "body_kind": plain.get_value_kind(record.get("body")),
            "resource_attrs": len(plain.attributes(resource)),
            "record_attrs": len(plain.attributes(record)),
        }
        for request in read_stored_rows(data_dir, OTLP_REQUESTS)
        for indices, resource, scope, record in plain.iter_log_records(
            plain.parse_otlp_body(request)
        )
    ]
    assert_same_rows(queries.otlp_decode_records(spark, data_dir), expected)


def test_attribute_values_and_field_sources(spark, data_dir):
    attributes, source_counts = [], Counter()
    for export in read_stored_rows(data_dir, OTLP_EXPORTS):
        for record_no, (_, resource, _, record) in enumerate(
            plain.iter_log_records(export["resource_logs"])
        ):
            record_attrs = plain.stringify_attributes(record)
            attrs = plain.stringify_attributes(resource) | record_attrs
            attributes += [
                (
                    export["request_no"],
                    record_no,
                    key,
                    value,
                    "record" if key in record_attrs else "resource",
                )
                for key, value in attrs.items()
            ]
            _, service = plain.resolve_field("service", attrs)
            source_counts.update(
                (service, f, plain.resolve_field(f, attrs)[0]) for f in plain.FIELD_KEYS
            )
    actual_df = queries.otlp_attribute_values(spark, data_dir)
    assert values(actual_df, *actual_df.columns) == sorted(attributes)
    actual_df = queries.otlp_field_sources(spark, data_dir)
    assert values(actual_df, *actual_df.columns) == sorted(
        (*key, n) for key, n in source_counts.items()
    )


def test_complete_rest_body_populates_all_columns(spark):
    body = {
        "id": 42,
        "timestamp": 1743595200000,
        "logLevel": "warn",
        "message": "card declined",
        "metadata": {
            "requestId": "r1",
            "clientIp": "192.0.2.1",
            "userAgent": "probe",
            "requestMethod": "POST",
            "requestPath": "/pay",
            "responseStatus": 402,
            "responseDuration": 19.5,
            "extra": {"zone": "b"},
        },
        "source": {
            "host": "h",
            "service": "till",
            "environment": "qa",
            "extra": {"zone": "a"},
        },
    }
    request = {"request_no": 1, "received_at": NOON, "body": json.dumps(body)}
    validated_df = gateway.validate_rest_requests(
        create_df(spark, [request], REST_REQUESTS)
    )
    assert values(validated_df, *EVENT_COLUMNS) == [
        (
            NOON,
            42,
            "WARN",
            "card declined",
            "till",
            "h",
            "qa",
            "r1",
            "192.0.2.1",
            "probe",
        )
        + ("POST", "/pay", 402, 19.5, {"zone": "b"})
    ]


def test_otlp_body_is_truncated_to_8_mib(spark):
    padding = b" " * (otlp.MAX_BODY_BYTES - 2)
    bodies = [
        b"{" + padding + b"}",
        b"{" + padding + b"} never read",
        b"{ " + padding + b"}",
    ]
    requests = [
        {"request_no": n, "received_at": NOON, "content_type": "json", "body": body}
        for n, body in enumerate(bodies)
    ]
    parsed_df = otlp.parse_bodies(create_df(spark, requests, OTLP_REQUESTS))
    assert values(parsed_df, "request_no", "error") == [
        (0, None),
        (1, None),
        (2, "invalid otlp json"),
    ]


def create_http_requests_df(spark, *bodies: bytes, content_type: str = "json"):
    requests = [
        {
            "request_no": n,
            "received_at": NOON,
            "content_type": content_type,
            "body": body,
        }
        for n, body in enumerate(bodies)
    ]
    return create_df(spark, requests, OTLP_REQUESTS)


def test_pathological_requests_do_not_stall_job_or_drop_valid_events(spark):
    # All inputs are synthetic: one resource per record, and a value nested 60 levels deep.
    nested_value = string_value = {"stringValue": "m"}
    for _ in range(60):
        nested_value = {"arrayValue": {"values": [nested_value]}}
    service_attr = {"key": "service", "value": {"stringValue": "s" * 200}}

    def build_export_body(record: dict, copies: int = 1, **scope) -> bytes:
        scope_logs = [{"scope": scope, "logRecords": [{"body": string_value} | record]}]
        resource = {"resource": {"attributes": [service_attr]}, "scopeLogs": scope_logs}
        return json.dumps({"resourceLogs": [resource] * copies}).encode()

    requests_df = create_http_requests_df(
        spark,
        build_export_body({}, copies=20_000),
        build_export_body(
            {}, attributes=[{"key": "of the scope", "value": nested_value}]
        ),
        build_export_body(
            {
                "attributes": [
                    {"key": "replaced", "value": value}
                    for value in (nested_value, string_value)
                ]
            }
        ),
        build_export_body({"body": nested_value}),
    )
    dispatches_df = gateway.build_dispatches(Feeds(otlp_http=requests_df))
    assert Counter(values(dispatches_df, "request_no", "error", "reason")) == {
        (0, None, None): 20_000,
        (1, None, None): 1,
        (2, None, None): 1,
        (3, "otlp mapping failed", "nested value is too long as text"): 1,
    }


def test_most_json_bodies_use_jvm_fast_path(spark, sample_dir):
    json_requests_df = OTLP_REQUESTS.load(spark, sample_dir).where(otlp.IS_JSON)
    used_fast_path = values(
        json_requests_df,
        f"{parse_resource_logs_fast_path('body')} IS NOT NULL AS usual",
    )
    assert sum(used_fast_path) > 0.7 * len(used_fast_path)


def test_protobuf_field_numbers_match_otlp_spec(spark):
    def encode_field(field_number: int, *parts: bytes) -> bytes:
        content = b"".join(parts)
        return (
            bytes([field_number << 3 | 2, len(content) & 127 | 128, len(content) >> 7])
            + content
        )

    def encode_key_value(field_number: int, key: bytes, value: bytes) -> bytes:
        return encode_field(field_number, encode_field(1, key), encode_field(2, value))

    values_by_type = {
        b"bool": b"\x10\x01",
        b"int": b"\x18\x07",
        b"double": b"\x21" + bytes(6) + b"\xf8\x3f",
        b"array": encode_field(5, encode_field(1, encode_field(1, b"a"))),
        b"kvlist": encode_field(6, encode_key_value(1, b"k", encode_field(1, b"v"))),
        b"bytes": encode_field(7, b"raw"),
    }
    error_record = encode_field(
        2,
        b"\x09" + (1743595200 * 10**9).to_bytes(8, "little") + b"\x10\x11",
        encode_field(5, encode_field(1, b"hello")),
        *(encode_key_value(6, key, value) for key, value in values_by_type.items()),
    )
    warn_record = encode_field(
        2, encode_field(3, b"warn"), encode_field(5, encode_field(1, b"named"))
    )
    body = encode_field(
        1,
        encode_field(1, encode_key_value(1, b"service", encode_field(1, b"till"))),
        encode_field(2, error_record, warn_record),
    )
    requests_df = otlp.parse_bodies(
        create_http_requests_df(spark, body, content_type="protobuf")
    )
    events_df = otlp.explode_events(otlp.validate(requests_df))
    expected_strings = ["true", "7", "1.5", '["a"]', '{"k":"v"}', "raw"]
    attrs = {"service": "till"} | dict(
        zip(map(bytes.decode, values_by_type), expected_strings)
    )
    assert values(
        events_df, "record_no", "timestamp", "log_level", "message", "attrs"
    ) == [
        (0, NOON, "ERROR", "hello", attrs),
        (1, NOON, "WARN", "named", {"service": "till"}),
    ]


def test_quarantine_records_error_details(spark, data_dir, outcomes):
    entries = collect_rows(queries.quarantine_details(spark, data_dir))
    rejected = {(o["channel"], o["request_no"]): o for o in outcomes if o["error"]}
    assert len(entries) == len(rejected)
    for entry in entries:
        o = rejected[entry["channel"], entry["request_no"]]
        level = (
            o["bad_event"]["log_level"]
            if o["reason"] == "logLevel is invalid"
            else None
        )
        assert (entry["error"], entry["bad_level"]) == (o["error"], level)
        assert entry["details"].strip() not in ("", o["error"])
        if o["reason"]:
            prefix = "otlp: log record: " * (o["protocol"] == "otlp")
            assert entry["details"] == prefix + o["reason"] + (
                f': "{level}"' if level else ""
            )


def test_error_details_identify_invalid_rest_field(spark):
    bodies = [
        '{"ID":-1}',
        '{"source":[]}',
        '{"metadata":{"extra":{"k":1}}}',
        '{"message":',
    ]
    requests = [{"request_no": n, "body": body} for n, body in enumerate(bodies)]
    validated_df = gateway.validate_rest_requests(
        create_df(spark, requests, REST_REQUESTS)
    )
    first_words = [
        details.split()[0]
        for _, details in values(validated_df, "request_no", "details")
    ]
    assert first_words == ["id", "source", "metadata.extra", "expected"]


def test_redrive_recovers_repairable_requests(spark, data_dir, outcomes):
    def repair_event(event: dict) -> dict:
        level_aliases = {
            "WARNING": "WARN",
            "SEVERE": "ERROR",
            "NOTICE": "INFO",
            "TRACE": "INFO",
        }
        service = (
            event["service"]
            if event["service"].strip(plain.WHITESPACE)
            else "unknown_service"
        )
        level = event["log_level"]
        repaired_fields = {
            "log_level": level_aliases.get(level, level),
            "service": service,
        }
        return event | repaired_fields | {"repaired": event | repaired_fields != event}

    expected = []
    for before in (o for o in outcomes if o["error"]):
        (after,) = compute_expected_outcomes(before["channel"], [before], repair_event)
        report = {
            "cause_before": before["reason"] or before["error"],
            "recovered": not after["error"],
            "cause_after": after["reason"] or after["error"],
            "events": len(after["events"]),
            "repaired_events": sum(event["repaired"] for event in after["events"]),
            "levels": ",".join(event["log_level"] for event in after["events"]),
        }
        expected.append(before | report)
    assert_same_rows(queries.quarantine_redrive(spark, data_dir), expected)


def test_requests_fail_during_broker_outage_and_redrive_is_idempotent(
    spark, tmp_path, awkward_dir
):
    sources = {
        channel: dataset.location(awkward_dir) for channel, dataset in CHANNELS.items()
    }
    expected_outcomes = [
        o
        for c, dataset in CHANNELS.items()
        for o in compute_expected_outcomes(c, read_stored_rows(awkward_dir, dataset))
    ]
    paths = {
        name: f"{tmp_path}/{name}" for name in ("quarantine", "counters", "progress")
    }
    # Simulate a broker outage: the topics directory cannot be created under a regular file.
    (tmp_path / "down").touch()
    start_gateway(spark, sources, f"{tmp_path}/down/topics", **paths).awaitTermination()
    expected_failures = sum(
        bool(o["events"]) or o["error"] == "publish failed" for o in expected_outcomes
    )
    totals_df = request_totals(spark, paths["counters"])
    assert values(totals_df, "sum(events)", "sum(publish_failures)") == [
        (0, expected_failures)
    ]

    recovered_gateway = Gateway(spark, f"{tmp_path}/topics", paths["quarantine"])
    for _ in range(2):
        recovered_gateway.redrive()
        published_df = payloads.read_published(recovered_gateway.broker.read()).select(
            *EVENT_COLUMNS
        )
        assert_same_rows(published_df, plain.flatten_events(expected_outcomes))
        assert recovered_gateway.quarantine.read().count() == sum(
            bool(o["error"]) for o in expected_outcomes
        )


def test_simulated_broker_outage_reports_counts_per_phase(spark, sample_dir):
    start, end = (datetime(2025, 4, 4, hour, tzinfo=UTC) for hour in (6, 18))
    counts = defaultdict(Counter)
    for channel, dataset in CHANNELS.items():
        for o in compute_expected_outcomes(
            channel, read_stored_rows(sample_dir, dataset)
        ):
            phase = ["before", "outage", "after"][
                sum(o["received_at"] >= t for t in (start, end))
            ]
            error = (
                "publish failed" if phase == "outage" and o["events"] else o["error"]
            )
            counts[phase, o["protocol"]].update(
                ok=int(not error),
                errors=int(bool(error)),
                publish_failures=int(error == "publish failed"),
                events=0 if error else len(o["events"]),
            )
    expected = [
        {"phase": key[0], "protocol": key[1], **row} for key, row in counts.items()
    ]
    assert_same_rows(queries.gateway_broker_outage(spark, sample_dir), expected)


def test_stream_replays_interrupted_batch_without_duplicates(spark, tmp_path):
    class DropFirstAckBroker(FolderBroker):
        dropped = False

        def publish(self, topic, messages, batch=None):
            super().publish(topic, messages, batch)
            if not self.dropped:
                self.dropped = True
                raise OSError("no reply")

    feeds = {
        "rest": awkward.rest_requests(),
        "otlp_http": awkward.otlp_requests(),
        "otlp_grpc": awkward.otlp_exports(),
    }
    broker = DropFirstAckBroker(spark, f"{tmp_path}/topics")
    paths = {
        name: f"{tmp_path}/{name}" for name in ("quarantine", "counters", "progress")
    }

    def stream_requests(offset: int) -> None:
        sources = {
            c: add_data_file(tmp_path, feeds[c][offset::2], CHANNELS[c]) for c in feeds
        }
        start_gateway(spark, sources, broker, **paths).awaitTermination()

    with pytest.raises(Exception, match="no reply"):
        stream_requests(0)
    stream_requests(1)

    outcomes = [
        o
        for channel, requests in feeds.items()
        for o in compute_expected_outcomes(channel, requests)
    ]
    assert broker.read().count() == len(plain.flatten_events(outcomes))
    totals_df = request_totals(spark, paths["counters"]).drop("publish_failures")
    assert_same_rows(totals_df, compute_expected_counters(outcomes))
    quarantined_df = RejectedRequests(spark, paths["quarantine"]).read()
    rejected = [o | {"stage": o["error"]} for o in outcomes if o["error"]]
    metadata_df = quarantined_df.drop(
        "entry_id", "bad_level", "details", "content_type", "body"
    )
    assert_same_rows(metadata_df, rejected)
    http_bodies_df = quarantined_df.where("channel = 'otlp_http'").select(
        "request_no", "body"
    )
    assert_same_rows(
        http_bodies_df, [o for o in rejected if o["channel"] == "otlp_http"]
    )


def test_ingest_fails_when_table_drops_events(spark, tmp_path):
    class LossyLogTable(LogTable):
        def append_events(self, events, batch=None):
            super().append_events(events.where("message <> 'second'"), batch)

    sources = {"rest": add_data_file(tmp_path, awkward.rest_requests(), REST_REQUESTS)}
    with pytest.raises(CountMismatch):
        ingest(
            spark, sources, LossyLogTable(spark, f"{tmp_path}/logs"), f"{tmp_path}/run"
        )


# Synthetic request bodies: one valid and three invalid.
VALID_BODY = (
    '{"timestamp": 1743595200000, "message": "up", "source": {"service": "api"}}'
)
INVALID_BODIES = [None, "", '{"message": "cut sh']


def posted(data_dir, bodies: list[str | None]) -> dict[str, str]:
    requests = [
        {"request_no": n, "received_at": NOON, "body": b} for n, b in enumerate(bodies)
    ]
    return {"rest": add_data_file(data_dir, requests, REST_REQUESTS)}


def test_ingest_reconciles_counts_without_rescanning_events(spark, tmp_path):
    sources = posted(tmp_path, [VALID_BODY] * 200 + INVALID_BODIES * 10)
    table = LogTable(spark, f"{tmp_path}/logs")
    scanned_rows = count_scanned_rows(
        spark, lambda: ingest(spark, sources, table, f"{tmp_path}/run")
    )
    # Expected scans: the requests, their spool once per sink, and the topic,
    # plus one row per file footer or cached batch.
    assert 0 <= scanned_rows - (230 + 2 * 230 + 200) < 20
    assert table.read().count() == 200
    rejected_df = RejectedRequests(spark, f"{tmp_path}/run/rejected_requests").read()
    assert values(rejected_df, "request_no") == list(range(200, 230))


@pytest.mark.parametrize(
    ("bodies", "days"),
    [
        ([], None),
        (INVALID_BODIES, None),
        ([VALID_BODY] * 2, None),
        ([VALID_BODY, None], 30),
    ],
)
def test_ingest_counts_only_appended_rows(spark, tmp_path, bodies, days):
    table = LogTable(spark, f"{tmp_path}/logs", retention_days=days, now=NOON)
    table.append_logs(create_df(spark, [make_log()] * 3))
    appended_count = ingest(spark, posted(tmp_path, bodies), table, f"{tmp_path}/run")
    assert appended_count == bodies.count(VALID_BODY) == table.read().count() - 3
    rejected_df = RejectedRequests(spark, f"{tmp_path}/run/rejected_requests").read()
    assert rejected_df.count() == len(bodies) - appended_count


def test_gateway_requires_at_least_one_feed(spark, tmp_path):
    with pytest.raises(ValueError, match="at least one"):
        run_gateway(spark, {}, f"{tmp_path}/topics", f"{tmp_path}/quarantine")
