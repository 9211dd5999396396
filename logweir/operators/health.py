"""Health reports for services, endpoints, releases and the ingestion pipeline."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.functions.events import ERROR_COUNT, IS_ERROR, LOG_DATE, percent
from logweir.functions.text import headline, mask_numbers, route
from logweir.operators import percentiles
from logweir.operators.filters import timestamp_literal
from logweir.operators.frames import derive, summarize

LATE_AFTER_MS = 300_000

_ERROR_RATE = percent(ERROR_COUNT, "count(*)")
_HOSTS = "count(DISTINCT nullif(host, ''))"


def _status_count(status_class: int) -> str:
    return f"count_if(response_status BETWEEN {status_class}00 AND {status_class}99)"


def service_health_daily(logs: DataFrame) -> DataFrame:
    """Report daily volume, errors, hosts, p95 and prior-week volume per service and environment."""
    keys = ["log_date", "service", "environment"]
    dated_logs = derive(logs, log_date=LOG_DATE)
    counts = summarize(
        dated_logs,
        keys,
        logs="count(*)",
        errors=ERROR_COUNT,
        error_rate_pct=_ERROR_RATE,
        status_4xx=_status_count(4),
        status_5xx=_status_count(5),
        hosts=_HOSTS,
    )
    prior_week_window = """PARTITION BY service, environment ORDER BY unix_date(log_date)
        RANGE BETWEEN 7 PRECEDING AND 7 PRECEDING"""
    return derive(
        percentiles.with_latency(counts, dated_logs, keys, percentiles.P95),
        logs_week_before=f"coalesce(sum(logs) OVER ({prior_week_window}), 0)",
    )


def ingest_lag_daily(logs: DataFrame, late_after_ms: int = LATE_AFTER_MS) -> DataFrame:
    """Report the lag from event time to ingestion time per ingestion date and service."""
    keys = ["ingest_date", "service"]
    lags = derive(
        logs,
        ingest_date="to_date(ingested_at)",
        lag_ms="unix_millis(ingested_at) - unix_millis(timestamp)",
    )
    counts = summarize(
        lags,
        keys,
        logs="count(*)",
        ahead="count_if(lag_ms < 0)",
        late=f"count_if(lag_ms > {late_after_ms:d})",
        backdated=f"count_if({LOG_DATE} < ingest_date)",
        max_lag_ms="max(lag_ms)",
    )
    quantiles = {"p50_lag_ms": 0.5, "p99_lag_ms": 0.99}
    lag_percentiles = percentiles.exact_percentiles(lags, keys, "lag_ms", quantiles)
    return counts.join(lag_percentiles, keys).selectExpr(
        *keys, "logs", "ahead", "late", "backdated", *quantiles, "max_lag_ms"
    )


def route_latency(logs: DataFrame) -> DataFrame:
    """Report volume, server errors and exact latency percentiles per service, method and route."""
    keys = ["service", "method", "route"]
    requests = derive(
        logs.where("request_path <> ''"),
        method="upper(request_method)",
        route=route("request_path"),
    )
    counts = summarize(
        requests,
        keys,
        logs="count(*)",
        paths="count(DISTINCT request_path)",
        status_5xx=_status_count(5),
    )
    return percentiles.with_latency(
        counts, requests, keys, {"p50_ms": 0.5, "p95_ms": 0.95}
    )


def release_comparison(logs: DataFrame) -> DataFrame:
    """Compare each release's error rate and p95 latency with the service's previous release.

    Releases are ordered by first ingestion time, since sender clocks may be wrong.
    """
    keys = ["service", "version"]
    versioned = derive(logs, version="attrs['service.version']").where("version <> ''")
    counts = summarize(
        versioned,
        keys,
        first_seen="min(ingested_at)",
        logs="count(*)",
        error_rate_pct=_ERROR_RATE,
    )
    lag_exprs = {
        f"previous_{name}": f"lag({name}) OVER (PARTITION BY service ORDER BY first_seen, version)"
        for name in ("version", "error_rate_pct", "p95_ms")
    }
    return derive(
        percentiles.with_latency(counts, versioned, keys, percentiles.P95), **lag_exprs
    )


def error_signatures(logs: DataFrame, new_since: datetime) -> DataFrame:
    """Group errors by service and signature (the first line with ids and numbers masked)."""
    errors = derive(logs.where(IS_ERROR), headline=headline("message"))
    signatures = summarize(
        errors,
        ["service", f"{mask_numbers('headline')} AS signature"],
        errors="count(*)",
        hosts=_HOSTS,
        example="min(headline)",
        first_seen="min(ingested_at)",
        last_seen="max(ingested_at)",
    )
    return signatures.withColumn(
        "is_new", F.col("first_seen") >= timestamp_literal(new_since)
    )
