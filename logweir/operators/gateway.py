"""Gateway validation and routing for all three request feeds, in batch or streaming mode."""

from __future__ import annotations

from pyspark.sql import DataFrame

from logweir.functions.events import Repairs, percent
from logweir.functions.text import quote
from logweir.operators import otlp, payloads, rest
from logweir.operators.frames import derive, derive_once, summarize, union_all
from logweir.schema import EVENT_COLUMNS, REQUEST_FIELDS
from logweir.sources.feeds import Feeds

_OUTCOME_COLUMNS = (
    *("protocol", "channel", *REQUEST_FIELDS, "content_type", "records"),
    *("error", "reason", "bad_record_no", "bad_level", "details"),
)
_EVENT_COUNT = "if(error IS NULL, records, 0) AS events"


def validate_rest_requests(
    requests: DataFrame, repairs: Repairs = Repairs(), broker_error: str | None = None
) -> DataFrame:
    """Decode REST requests to the schema shared by all channels, keeping `body` only on errors."""
    validated = derive(
        rest.decode(requests, repairs),
        protocol="'rest'",
        channel="'rest'",
        content_type="string(NULL)",
        bad_record_no="int(NULL)",
        records="1L",
    )
    return derive(
        _mark_publish_failures(validated, broker_error),
        record_no="if(error IS NULL, 0, NULL)",
        body="if(error IS NULL, NULL, binary(body))",
    )


def _mark_publish_failures(validated: DataFrame, broker_error: str | None) -> DataFrame:
    """On a broker error, mark every accepted request that contains events as failed."""
    if broker_error is None:
        return validated
    publish_failed = "error IS NULL AND records > 0"
    return derive(
        validated,
        details=f"if({publish_failed}, {quote(f'the broker refused the events: {broker_error}')}, details)",
        error=f"if({publish_failed}, '{rest.PUBLISH_FAILED}', error)",
    )


def _process_rest_feed(feeds: Feeds, *options) -> list[DataFrame]:
    return [] if feeds.rest is None else [validate_rest_requests(feeds.rest, *options)]


def _process_otlp_feeds(
    feeds: Feeds, repairs: Repairs = Repairs(), broker_error: str | None = None
) -> list[DataFrame]:
    parsed_feeds = []
    if feeds.otlp_http is not None:
        parsed_feeds.append(
            derive(otlp.parse_bodies(feeds.otlp_http), channel="'otlp_http'")
        )
    if feeds.otlp_grpc is not None:
        null_columns = dict.fromkeys(
            ["error", "details", "content_type"], "string(NULL)"
        )
        parsed_feeds.append(
            derive(
                feeds.otlp_grpc,
                channel="'otlp_grpc'",
                body="binary(NULL)",
                **null_columns,
            )
        )
    if not parsed_feeds:
        return []
    # The generator in `derive_once` stops Catalyst pushing the projection into both union branches.
    requests = derive_once(union_all(parsed_feeds), protocol="'otlp'")
    # gRPC exports arrive already deserialized, so rejected ones are stored as JSON.
    body_expr = """CASE WHEN error IS NULL THEN NULL
        WHEN channel = 'otlp_grpc' THEN binary(to_json(resource_logs)) ELSE body END"""
    return [
        derive(
            _mark_publish_failures(otlp.validate(requests, repairs), broker_error),
            body=body_expr,
        )
    ]


def compute_outcomes(feeds: Feeds) -> DataFrame:
    """Return one row per request with its accepted `events` count or its rejection `error`."""
    return union_all(
        [
            frame.selectExpr(*_OUTCOME_COLUMNS, _EVENT_COUNT)
            for frame in _process_rest_feed(feeds) + _process_otlp_feeds(feeds)
        ]
    )


def refused(feeds: Feeds, broker_error: str) -> DataFrame:
    """Like `compute_outcomes` when publishing fails, adding the `body` of each failed request."""
    frames = _process_rest_feed(feeds, Repairs(), broker_error) + _process_otlp_feeds(
        feeds, Repairs(), broker_error
    )
    return union_all(
        [frame.selectExpr(*_OUTCOME_COLUMNS, _EVENT_COUNT, "body") for frame in frames]
    )


def build_dispatches(feeds: Feeds, repairs: Repairs = Repairs()) -> DataFrame:
    """Build the gateway's outbound rows: the `compute_outcomes` columns plus a `payload` or `body`.

    There is one row per accepted event, with its `record_no`, `payload`, `log_level` and
    `repaired` flag, and one row per request without events, with its raw `body` if it was
    rejected. Requests replayed from quarantine keep their `entry_id`.
    """
    frames = _process_rest_feed(feeds, repairs) + [
        otlp.explode_events(frame, repairs)
        for frame in _process_otlp_feeds(feeds, repairs)
    ]
    base_columns = [
        *_OUTCOME_COLUMNS,
        "body",
        "record_no",
        *({"entry_id"} & set(frames[0].columns)),
    ]
    unioned = union_all(
        [
            frame.selectExpr(*base_columns, "repaired", *EVENT_COLUMNS)
            for frame in frames
        ]
    )
    event_fields = {
        "payload": payloads.encode_event(),
        "log_level": "log_level",
        "repaired": "repaired",
    }
    event_exprs = [
        f"if(record_no IS NULL, NULL, {expr}) AS {name}"
        for name, expr in event_fields.items()
    ]
    return unioned.selectExpr(*base_columns, _EVENT_COUNT, *event_exprs)


def dispatches_to_outcomes(dispatches: DataFrame) -> DataFrame:
    """Reduce the output of `build_dispatches` to one row per request."""
    return dispatches.where("coalesce(record_no, 0) = 0")


def rejects(validated: DataFrame) -> DataFrame:
    """Return the rejected requests, with `error` copied to `stage` to show where each failed."""
    return derive(validated.where("error IS NOT NULL"), stage="error")


def count_requests(request_outcomes: DataFrame) -> DataFrame:
    """Count requests, accepted events and publish failures for all four protocol/result pairs."""
    counts = request_outcomes.selectExpr(
        "protocol",
        "if(error IS NULL, 'ok', 'error') AS result",
        "1L AS requests",
        "events",
        f"bigint(error <=> '{rest.PUBLISH_FAILED}') AS publish_failures",
    )
    return sum_request_counts(counts)


def sum_request_counts(counts: DataFrame) -> DataFrame:
    """Sum `count_requests` results across batches."""
    all_groups = counts.sparkSession.sql(
        """SELECT protocol, explode(array('ok', 'error')) AS result
        FROM VALUES ('rest'), ('otlp') AS protocols(protocol)"""
    )
    totals = {
        n: f"coalesce(sum({n}), 0)" for n in ("requests", "events", "publish_failures")
    }
    return summarize(union_all([all_groups, counts]), ["protocol", "result"], **totals)


def rejects_by_sender(request_outcomes: DataFrame) -> DataFrame:
    """Compute rejection counts and rates per sender and protocol, broken down by cause."""
    counts_by_cause = summarize(
        request_outcomes,
        [
            "coalesce(sender, '') AS sender",
            "protocol",
            "coalesce(reason, error) AS cause",
        ],
        rejects="count(*)",
        first_at="min(received_at)",
        last_at="max(received_at)",
    )
    return (
        derive(
            counts_by_cause,
            requests="sum(rejects) OVER (PARTITION BY sender, protocol)",
        )
        .where("cause IS NOT NULL")
        .selectExpr(
            "sender",
            "protocol",
            "cause",
            "rejects",
            "requests",
            f"{percent('rejects', 'requests')} AS reject_pct",
            "first_at",
            "last_at",
        )
    )
