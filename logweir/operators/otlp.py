"""Parse OTLP log export bodies into typed requests and convert them to events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.functions.events import (
    LEVEL_INVALID,
    Repairs,
    format_rejection_reason,
    rejection_reason,
)
from logweir.functions.otlp import (
    FIELD_KEYS,
    attribute_map,
    field_value,
    severity_level,
    value_text,
)
from logweir.functions.text import let
from logweir.functions.times import from_epoch_nanos, truncate_to_millis
from logweir.operators.frames import derive, derive_once, struct_of
from logweir.sources.otlp_json import parse_resource_logs_fast_path
from logweir.sources.otlp_wire import MAX_BODY_BYTES, TEXT_TOO_LONG, decode_body

# The stages at which a request can fail.
INVALID_OTLP_JSON = "invalid otlp json"
INVALID_OTLP_PROTOBUF = "invalid otlp protobuf"
MAPPING_FAILED = "otlp mapping failed"

IS_JSON = "coalesce(contains(lower(content_type), 'json'), false)"

# For `explode_records` output: resource attributes, overridden by record attributes.
MERGED_ATTRS = "map_concat(inherited, record.attrs)"

_INHERITED_ATTRS = "resource_attrs[record.resource_no]"


def parse_bodies(requests: DataFrame) -> DataFrame:
    """Parse each HTTP body into `resource_logs`, or set `error` and the decoder's `details`.

    The endpoint reads at most `MAX_BODY_BYTES` of a body, so longer bodies are truncated.
    """
    body = f"substr(coalesce(body, X''), 1, {MAX_BODY_BYTES})"
    fast_parsed = derive_once(
        requests, usual=f"if({IS_JSON}, {parse_resource_logs_fast_path(body)}, NULL)"
    )
    fallback = decode_body(F.expr(f"if(usual IS NULL, {body}, NULL)"), F.expr(IS_JSON))
    error_stage = f"if({IS_JSON}, '{INVALID_OTLP_JSON}', '{INVALID_OTLP_PROTOBUF}')"
    return derive(
        fast_parsed.withColumn("other", fallback),
        resource_logs="coalesce(usual, other.resource_logs)",
        error=f"if(usual IS NULL AND other.resource_logs IS NULL, {error_stage}, NULL)",
        details="other.problem",
    ).drop("usual", "other")


def transform_records(expression: str) -> str:
    """Build SQL that maps the log records of all resources and scopes into one flat array.

    The expression can reference `log_record` and its resource's index, `resource_no`.
    """
    return f"""flatten(transform(coalesce(resource_logs, array()), (resource, resource_no) ->
        flatten(transform(coalesce(resource.scope_logs, array()), scope ->
            transform(coalesce(scope.log_records, array()), log_record -> {expression})))))"""


def with_text_records(exports: DataFrame) -> DataFrame:
    """Add `log_records` and `resource_attrs`, with all values converted to strings.

    Resource attributes are converted and stored once per resource rather than once per record.
    """
    record = f"""struct(
        resource_no AS resource_no,
        log_record.time_unix_nano AS nanos,
        {severity_level("log_record.severity_text", "log_record.severity_number")} AS log_level,
        {value_text("log_record.body")} AS message,
        {attribute_map("log_record.attributes")} AS attrs)"""
    return derive(
        exports,
        log_records=transform_records(record),
        resource_attrs=f"transform(resource_logs, r -> {attribute_map('r.resource.attributes')})",
    )


def explode_records(requests: DataFrame, records: str = "log_records") -> DataFrame:
    """Explode to one row per `record`, with its `record_no` and `inherited` resource attributes.

    A request without records keeps one row with a null `record_no`. Each record's resource is
    looked up immediately to avoid copying the full resource array into every row.
    """
    exploded = requests.selectExpr(
        "*", f"posexplode_outer({records}) AS (record_no, record)"
    )
    enriched = derive_once(exploded, inherited=_INHERITED_ATTRS)
    return enriched.drop("resource_logs", "resource_attrs", "log_records")


def validate(requests: DataFrame, repairs: Repairs = Repairs()) -> DataFrame:
    """Accept or reject each request as a whole, using row-level checks that need no shuffle.

    Expects `resource_logs` and any upstream `error` and `details`. Adds the `records` count. For a
    request with an invalid record, also sets `error`, `details`, and the first invalid record's
    `bad_record_no`, `reason` and any `bad_level`.
    """
    validation_error = rejection_reason(
        message="record.message",
        service=repairs.of_service(
            field_value("service", "record.attrs", _INHERITED_ATTRS)
        ),
        level=repairs.of_level("record.log_level"),
        timestamp="received_at",
    )
    texts = f"array_append(map_values(map_concat({_INHERITED_ATTRS}, record.attrs)), record.message)"
    is_too_long = f"details IS NOT NULL AND exists({texts}, text -> text IS NULL)"
    record_errors = f"transform(log_records, record -> if({is_too_long}, '{TEXT_TOO_LONG}', {validation_error}))"
    level = repairs.of_level("get(log_records, bad_record_no).log_level")
    return (
        derive_once(with_text_records(requests), faults=record_errors)
        .transform(derive, reason="get(array_compact(faults), 0)")
        .transform(derive, bad_record_no="int(array_position(faults, reason)) - 1")
        .transform(derive, bad_level=f"if(reason = '{LEVEL_INVALID}', {level}, NULL)")
        .transform(
            derive,
            records="if(error IS NULL, bigint(size(faults)), NULL)",
            details=f"""if(error IS NULL,
                'otlp: log record: ' || {format_rejection_reason("reason", "bad_level")}, details)""",
            error=f"coalesce(error, if(reason IS NULL, NULL, '{MAPPING_FAILED}'))",
        )
        .drop("faults")
    )


def explode_events(validated: DataFrame, repairs: Repairs = Repairs()) -> DataFrame:
    """Explode accepted requests to one row per event, with its `record_no`.

    A request that produces no events keeps one row with a null `record_no`.
    """
    event_time = from_epoch_nanos("record.nanos")
    event = {
        "timestamp": f"if(record.nanos <> 0, {event_time}, {truncate_to_millis('received_at')})",
        "id": "cast(0 AS decimal(20,0))",
        "log_level": "record.log_level",
        "message": "record.message",
        **{field: field_value(field, "attrs") for field in FIELD_KEYS},
        "attrs": "attrs",
    }
    # `let` keeps the fields out of whole-stage codegen, which would generate a single method too
    # large for the JVM to compile.
    return (
        explode_records(validated, "if(error IS NULL, log_records, NULL)")
        .transform(derive, event=let("attrs", MERGED_ATTRS, struct_of(event)))
        .selectExpr("*", "event.*")
        .drop("record", "inherited", "event")
        .transform(derive, **repairs.columns())
    )
