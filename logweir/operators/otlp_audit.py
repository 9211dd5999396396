"""Audit reports on OTLP requests, covering both valid and invalid records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from logweir.functions.events import is_known_level
from logweir.functions.otlp import (
    FIELD_KEYS,
    field_source,
    field_value,
    severity_level,
    value_kind,
)
from logweir.functions.text import let
from logweir.operators import otlp
from logweir.operators.frames import derive, struct_of, summarize


def _explode_text_records(exports: DataFrame) -> DataFrame:
    return otlp.explode_records(otlp.with_text_records(exports)).where(
        "record_no IS NOT NULL"
    )


def raw_records(parsed: DataFrame) -> DataFrame:
    """Flatten decoded HTTP bodies to one row per log record, with its position and raw fields."""
    request_cols = ("request_no", "encoding")
    return (
        derive(parsed, encoding=f"if({otlp.IS_JSON}, 'json', 'protobuf')")
        .selectExpr(
            *request_cols, "posexplode_outer(resource_logs) AS (resource_idx, resource)"
        )
        .selectExpr(
            *request_cols,
            "resource_idx",
            "coalesce(array_size(resource.resource.attributes), 0) AS resource_attrs",
            "resource.scope_logs",
        )
        .selectExpr("*", "posexplode(scope_logs) AS (scope_idx, scope)")
        .selectExpr(
            "*", "coalesce(scope.scope.name, '') AS scope_name", "scope.log_records"
        )
        .selectExpr("*", "posexplode(log_records) AS (record_idx, record)")
        .selectExpr(
            "request_no",
            "resource_idx",
            "scope_idx",
            "record_idx",
            "encoding",
            "scope_name",
            "coalesce(record.time_unix_nano, 0) AS time_unix_nano",
            "coalesce(record.severity_number, 0) AS severity_number",
            "coalesce(record.severity_text, '') AS severity_text",
            f"{value_kind('record.body')} AS body_kind",
            "resource_attrs",
            "coalesce(array_size(record.attributes), 0) AS record_attrs",
        )
    )


def attribute_values(exports: DataFrame) -> DataFrame:
    """Return one row per record and merged attribute, with its string value and origin."""
    return (
        _explode_text_records(exports)
        .selectExpr("*", f"explode({otlp.MERGED_ATTRS}) AS (attr_key, attr_value)")
        .selectExpr(
            "request_no",
            "record_no",
            "attr_key",
            "attr_value",
            "if(map_contains_key(record.attrs, attr_key), 'record', 'resource') AS origin",
        )
    )


def severity_levels(exports: DataFrame) -> DataFrame:
    """Count each severity text and number pair, with its mapped level and whether that is known."""
    severity = """struct(
        coalesce(log_record.severity_text, '') AS severity_text,
        coalesce(log_record.severity_number, 0) AS severity_number)"""
    records = exports.selectExpr(
        "request_no", f"inline({otlp.transform_records(severity)})"
    )
    keys = ["severity_text", "severity_number"]
    counts = summarize(
        records, keys, records="count(*)", requests="count(DISTINCT request_no)"
    )
    return derive(counts, log_level=severity_level(*keys)).selectExpr(
        *keys, "log_level", f"{is_known_level()} AS known", "records", "requests"
    )


def field_sources(exports: DataFrame) -> DataFrame:
    """Count records by service, event field and the attribute key that populates the field."""
    sources = ", ".join(
        f"'{field}', {field_source(field, 'attrs')}" for field in FIELD_KEYS
    )
    audit = struct_of(
        {"service": field_value("service", "attrs"), "sources": f"map({sources})"}
    )
    audited = derive(
        _explode_text_records(exports), audit=let("attrs", otlp.MERGED_ATTRS, audit)
    )
    exploded = audited.selectExpr(
        "audit.service", "explode(audit.sources) AS (field, source_key)"
    )
    return summarize(exploded, ["service", "field", "source_key"], records="count(*)")
