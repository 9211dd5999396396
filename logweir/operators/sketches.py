"""Approximate aggregations using bounded-size sketches, for when exact results cost too much."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.functions.events import IS_TIMED, LOG_DATE
from logweir.operators.frames import materialize, summarize
from logweir.operators.percentiles import P50_P95_P99

# HyperLogLog sketches of 2^14 registers: at most 16 KiB each, with a standard error of 0.8%.
HLL_BITS = 14

CLIENT_SUMMARY_FIELDS = {
    "service": "string",
    "log_date": "date",
    "logs": "bigint",
    "clients": "binary",
}

_DISTINCT_COLUMNS = {
    "services": "service",
    "hosts": "host",
    "client_ips": "client_ip",
    "request_ids": "request_id",
}

# Per-task sketches are merged into this many intermediate groups before the final merge.
_MERGE_GROUPS = 256
_MERGE_GROUP = f"pmod(spark_partition_id(), {_MERGE_GROUPS}) AS merge_group"

# Sketches store messages of up to 256 bytes verbatim, and longer ones as a SHA-256 digest.
_MESSAGE_KEY = (
    "if(octet_length(message) <= 256, '=' || message, '#' || sha2(message, 256))"
)


def _hll_sketch(column: str) -> str:
    return f"hll_sketch_agg(nullif({column}, ''), {HLL_BITS})"


def latency_estimates(accuracy: int) -> dict[str, str]:
    """Build p50, p95 and p99 aggregates that share one sketch, with rank error <= 1/accuracy."""
    fractions = ", ".join(map(str, P50_P95_P99.values()))
    quantiles = (
        f"approx_percentile(response_duration_ms, array({fractions}), {accuracy:d})"
    )
    return {name: f"{quantiles}[{i}]" for i, name in enumerate(P50_P95_P99)}


def latency_percentiles(logs: DataFrame, sketch_size: int = 16_384) -> DataFrame:
    """Estimate latency percentiles per service (grain 'service') and overall (grain 'all').

    Per-task KLL sketches are merged in two stages, so no single reducer receives all of them. The
    rank error is about 3 / `sketch_size`.
    """
    durations = logs.where(IS_TIMED).selectExpr(
        "service", "response_duration_ms", _MERGE_GROUP
    )
    partial = summarize(
        durations.selectExpr(
            "* EXCEPT (service)",
            "stack(2, 'service', service, 'all', '') AS (grain, service)",
        ),
        ["grain", "service", "merge_group"],
        timed="count(*)",
        sketch=f"kll_sketch_agg_double(response_duration_ms, {sketch_size:d})",
    )
    merged = f"kll_merge_agg_double(sketch, {sketch_size:d})"
    estimates = {
        name: f"kll_sketch_get_quantile_double({merged}, {fraction}D)"
        for name, fraction in P50_P95_P99.items()
    }
    return summarize(partial, ["grain", "service"], timed="sum(timed)", **estimates)


def daily_distinct_counts(logs: DataFrame) -> DataFrame:
    """Count logs and estimate distinct services, hosts, clients and requests per day."""
    estimates = {
        name: f"hll_sketch_estimate({_hll_sketch(column)})"
        for name, column in _DISTINCT_COLUMNS.items()
    }
    return summarize(logs, [f"{LOG_DATE} AS log_date"], logs="count(*)", **estimates)


def daily_client_summaries(logs: DataFrame) -> DataFrame:
    """Count logs with a client IP and build a `clients` HLL sketch per service and day."""
    return summarize(
        logs.where("client_ip <> ''"),
        ["service", f"{LOG_DATE} AS log_date"],
        logs="count(*)",
        clients=_hll_sketch("client_ip"),
    )


def weekly_clients(summaries: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct clients from `daily_client_summaries`."""
    rolling_counts = summarize(
        summaries.selectExpr("*", "explode(sequence(0, 6)) AS age"),
        ["service", "date_add(log_date, age) AS log_date"],
        week_logs="sum(logs)",
        day_clients="max(hll_sketch_estimate(clients)) FILTER (WHERE age = 0)",
        week_clients="hll_sketch_estimate(hll_union_agg(clients))",
    )
    return rolling_counts.where("day_clients IS NOT NULL")


def frequent_messages(
    logs: DataFrame, share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Return every message with at least `share` of all logs, and none below `share - error`.

    One scan builds frequent-items sketches, which avoids shuffling the messages. A sketch with k
    counters is off by at most 3.5 / k of all logs; k is chosen to keep that within `error / 2`.
    A second scan recovers the message text only if a frequent message was stored as a digest.
    """
    num_counters = math.ceil(7 / error)
    threshold = share - error / 2
    partial = summarize(
        logs.selectExpr(f"{_MESSAGE_KEY} AS key", _MERGE_GROUP),
        ["merge_group"],
        sketch=f"approx_top_k_accumulate(key, {num_counters})",
        logs="count(*)",
    )
    # Group by a constant so that empty input produces no rows instead of an empty sketch.
    merged = summarize(
        partial,
        ["true AS everything"],
        sketch=f"approx_top_k_combine(sketch, {num_counters})",
        total_logs="sum(logs)",
    )
    top_k = f"approx_top_k_estimate(sketch, {math.ceil(1 / (share - error))})"
    estimates = merged.selectExpr(f"inline({top_k}) AS (key, logs)", "total_logs")
    frequent = materialize(estimates.where(f"logs >= {threshold!r}D * total_logs"))
    if frequent.where("startswith(key, '#')").isEmpty():
        return frequent.selectExpr("substr(key, 2) AS message", "logs", "total_logs")
    messages = logs.selectExpr(f"{_MESSAGE_KEY} AS key", "message").join(
        F.broadcast(frequent), "key"
    )
    return messages.select("message", "logs", "total_logs").distinct()
