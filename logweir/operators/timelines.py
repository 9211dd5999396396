"""Time-based log analysis: incidents, gaps, peak rates, sessions and fatal error context.

No window function runs over all raw logs of a host, client or service. Rows are pre-aggregated by
timestamp or period, and sliding windows are computed from running totals within fixed time buckets.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from logweir.functions.events import ERROR_COUNT, HAS_STATUS, IS_ERROR, percent
from logweir.functions.times import floor_div, window_start
from logweir.operators.frames import derive, materialize, summarize, union_all

# A window breaches the threshold when it reaches both the minimum error count and error rate.
MIN_ERRORS = 2
MIN_ERROR_RATE = 0.25
EXCEEDS_ERROR_THRESHOLD = (
    f"errors >= {MIN_ERRORS} AND errors >= {MIN_ERROR_RATE} * logs"
)

# HTTP status codes for unauthorized, forbidden and rate-limited requests.
REJECTION_STATUS_CODES = (401, 403, 429)


def _to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def _time_bucket_and_offset(timestamp: str, bucket_size: timedelta) -> tuple[str, str]:
    """Return SQL expressions for a timestamp's bucket index and microsecond offset within it."""
    epoch = f"unix_micros({timestamp})"
    return (
        floor_div(epoch, _to_micros(bucket_size)),
        f"pmod({epoch}, {_to_micros(bucket_size)})",
    )


def group_consecutive_windows(
    windows: DataFrame, seconds: int, by: Sequence[str] = ()
) -> DataFrame:
    """Add a `run_no` shared by consecutive windows. Expects one row per `window_start` and key."""
    partition_clause = f"PARTITION BY {', '.join(by)}" if by else ""
    row_number = f"row_number() OVER ({partition_clause} ORDER BY window_start)"
    return derive(
        windows, run_no=f"unix_seconds(window_start) div {seconds} - {row_number}"
    )


def error_rate_incidents(
    logs: DataFrame, window: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Merge each service's consecutive windows that breach the error threshold into incidents."""
    seconds = int(window.total_seconds())
    windows = summarize(
        logs,
        ["service", f"{window_start('timestamp', seconds)} AS window_start"],
        logs="count(*)",
        errors=ERROR_COUNT,
    )
    return summarize(
        group_consecutive_windows(
            windows.where(EXCEEDS_ERROR_THRESHOLD), seconds, ["service"]
        ),
        ["service", "run_no"],
        started_at="min(window_start)",
        ended_at=f"timestampadd(SECOND, {seconds}, max(window_start))",
        logs="sum(logs)",
        errors="sum(errors)",
        peak_error_rate_pct=f"max({percent('errors', 'logs')})",
    ).drop("run_no")


def host_silences(
    logs: DataFrame, longer_than: timedelta = timedelta(hours=6)
) -> DataFrame:
    """Find ingestion gaps per host, including any still open at the table's latest `ingested_at`.

    A gap exceeding `longer_than` cannot fit inside a bucket of that size, so only the first and
    last ingestion times of each bucket are needed.
    """
    bucket, _ = _time_bucket_and_offset("ingested_at", longer_than)
    bucket_bounds = summarize(
        logs.where("host <> ''"),
        ["host", f"{bucket} AS block"],
        first_at="min(ingested_at)",
        silent_from="max(ingested_at)",
    )
    return (
        derive(
            bucket_bounds,
            next_at="lead(first_at) OVER (PARTITION BY host ORDER BY block)",
        )
        .withColumn("table_end", logs.selectExpr("max(ingested_at)").scalar())
        .transform(derive, silent_until="coalesce(next_at, table_end)")
        .transform(derive, gap="unix_micros(silent_until) - unix_micros(silent_from)")
        .where(f"gap > {_to_micros(longer_than)}")
        .selectExpr(
            "host",
            "silent_from",
            "silent_until",
            "gap div 1000 AS silent_ms",
            "next_at IS NULL AS ongoing",
        )
    )


def client_peak_rate(
    logs: DataFrame, window: timedelta = timedelta(seconds=60)
) -> DataFrame:
    """Return each client's request count, rejection count and peak requests per sliding `window`.

    A window ending at a request covers the current bucket up to that request's offset, and the
    previous bucket after it. Each request is therefore copied into the next bucket as `carried`.
    """
    bucket, offset = _time_bucket_and_offset("timestamp", window)
    requests = logs.where(f"client_ip <> '' AND {HAS_STATUS}").selectExpr(
        "client_ip", "timestamp", "response_status", "explode(array(0, 1)) AS shift"
    )
    offset_counts = summarize(
        requests,
        ["client_ip", f"{bucket} + shift AS block", f"{offset} AS into_block"],
        own="count_if(shift = 0)",
        carried="count_if(shift = 1)",
        refused=f"count_if(shift = 0 AND response_status IN {REJECTION_STATUS_CODES})",
    )
    bucket_spec = "PARTITION BY client_ip, block"
    running_spec = f"{bucket_spec} ORDER BY into_block ROWS UNBOUNDED PRECEDING"
    rates = derive(
        offset_counts,
        rate=f"sum(carried) OVER ({bucket_spec}) + sum(own - carried) OVER ({running_spec})",
    )
    client_stats = summarize(
        rates.where("own > 0"),
        ["client_ip"],
        requests="sum(own)",
        refused="sum(refused)",
        peak=f"min(struct(-rate AS calm, block * {_to_micros(window)} + into_block AS micros))",
    )
    peaks = derive(
        client_stats,
        peak_requests="-peak.calm",
        peak_at="timestamp_micros(peak.micros)",
    )
    return peaks.drop("peak")


def client_sessions(
    logs: DataFrame, gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Sessionize requests by client IP and user agent, splitting when inactivity exceeds `gap`.

    Requests in the same `gap`-sized bucket always share a session, so buckets are pre-aggregated
    and even the busiest client has only one row per bucket to sort.
    """
    bucket, _ = _time_bucket_and_offset("timestamp", gap)
    client_keys = ["client_ip", "user_agent"]
    bucket_stats = summarize(
        logs.where(f"client_ip <> '' AND {HAS_STATUS}"),
        [*client_keys, f"{bucket} AS block"],
        requests="count(*)",
        errors=ERROR_COUNT,
        services="collect_set(service)",
        first="min(struct(timestamp, request_path))",
        last=f"max(struct(timestamp, {IS_ERROR} AS failed))",
        exit="min(struct(-unix_micros(timestamp), request_path))",
    )
    over_clause = "OVER (PARTITION BY client_ip, user_agent ORDER BY block)"
    idle_micros = (
        f"unix_micros(first.timestamp) - unix_micros(lag(last.timestamp) {over_clause})"
    )
    sessionized = derive(
        derive(bucket_stats, pause=idle_micros),
        session_no=f"count_if(pause > {_to_micros(gap)}) {over_clause}",
    )
    return summarize(
        sessionized,
        [*client_keys, "session_no"],
        started_at="min(first.timestamp)",
        ended_at="max(last.timestamp)",
        requests="sum(requests)",
        errors="sum(errors)",
        services="bigint(size(array_distinct(flatten(collect_set(services)))))",
        entry_path="min(first).request_path",
        exit_path="min(exit).request_path",
        ended_in_error="max(last).failed",
    ).drop("session_no")


def fatal_context(
    logs: DataFrame, lookback: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Summarize the host's logs in the `lookback` window before each fatal error.

    A range join between fatal errors and logs would be quadratic during a crash loop. Instead,
    each fatal error is inserted as a probe row into two of its host's buckets. It reads the totals
    before its offset in the current bucket, and from its offset onward in the previous bucket.
    """
    bucket, offset = _time_bucket_and_offset("timestamp", lookback)
    host_logs = derive(logs.where("host <> ''"), block=bucket)
    fatals = (
        host_logs.where("log_level = 'FATAL'")
        .select("host", "service", "timestamp")
        .distinct()
    )
    probes = derive(fatals, blocks_back="explode(array(0, 1))")
    probes = materialize(derive(probes, block=f"{bucket} - blocks_back"))

    candidate_logs = host_logs.join(probes, ["host", "block"], "left_semi")
    count_exprs = {
        "logs": "count(*)",
        "warnings": "count_if(log_level = 'WARN')",
        "errors": ERROR_COUNT,
    }
    timestamp_stats = summarize(
        candidate_logs,
        ["host", "block", "timestamp"],
        **count_exprs,
        message="min(message)",
    )
    timeline = derive(
        union_all([timestamp_stats, probes]),
        into_block=offset,
        entry="if(blocks_back IS NULL, struct(timestamp, message), NULL)",
    )

    bucket_spec = "PARTITION BY host, block"
    # Probe rows sort before log rows with the same offset.
    running_spec = f"{bucket_spec} ORDER BY into_block, blocks_back NULLS LAST ROWS UNBOUNDED PRECEDING"

    def sum_over_lookback(column: str) -> str:
        before, total = (
            f"coalesce(sum({column}) OVER ({w}), 0)"
            for w in (running_spec, bucket_spec)
        )
        return f"if(blocks_back = 0, {before}, {total} - {before})"

    lookback_totals = derive(
        timeline,
        **{name: sum_over_lookback(name) for name in count_exprs},
        entry=f"if(blocks_back = 0, max(entry) OVER ({running_spec}), max(entry) OVER ({bucket_spec}))",
    )
    contexts = summarize(
        lookback_totals.where("blocks_back IS NOT NULL"),
        ["host", "service", "timestamp AS fatal_at"],
        **{f"{name}_before": f"sum({name})" for name in count_exprs},
        last="max(entry) FILTER (WHERE logs > 0)",
    )
    return derive(
        contexts, last_time="last.timestamp", last_message="last.message"
    ).drop("last")
