"""Tests that approximate results stay within their stated error bounds."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

from logweir.jobs.rollups import ClientSketches
from logweir.operators import sketches
from logweir.plans.estimates import queries
from logweir.plans.live.queries import stream_latency_percentiles
from logweir.plans.traces.queries import sample_requests
from logweir.sources.datasets import STORED_LOGS
from logweir.streaming import live
from tests.support.rows import (
    add_data_file,
    at,
    create_df,
    make_log,
    collect_rows,
    read_stored_rows,
    values,
)


def assert_rank_error_within(row: dict, durations: list[float], error: float) -> None:
    sorted_durations = sorted(durations)
    n = len(durations)
    assert row["timed"] == n
    for column, p in (("p50_ms", 0.5), ("p95_ms", 0.95), ("p99_ms", 0.99)):
        min_rank = max(math.floor((p - error) * n), 1)
        max_rank = min(math.ceil((p + error) * n) + 1, n)
        assert (
            sorted_durations[min_rank - 1]
            <= row[column]
            <= sorted_durations[max_rank - 1]
        )


def assert_approx_distinct_count(estimate: int, distinct_values: set) -> None:
    exact_count = len(distinct_values - {""})
    assert abs(estimate - exact_count) <= (
        max(0.05 * exact_count, 2) if exact_count else 0
    )


def test_latency_percentiles(spark, data_dir):
    durations_by_group = defaultdict(list)
    for row in read_stored_rows(data_dir):
        if row["response_duration_ms"] > 0:
            durations_by_group["service", row["service"]].append(
                row["response_duration_ms"]
            )
            durations_by_group["all", ""].append(row["response_duration_ms"])
    for row in collect_rows(queries.approx_latency_percentiles(spark, data_dir)):
        assert_rank_error_within(
            row, durations_by_group.pop((row["grain"], row["service"])), 0.001
        )
    assert not durations_by_group


def test_live_latency_percentiles(spark, data_dir):
    durations_by_hour = defaultdict(list)
    for row in read_stored_rows(data_dir):
        if row["response_duration_ms"] > 0:
            durations_by_hour[f"{row['timestamp']:%F %H}"].append(
                row["response_duration_ms"]
            )
    for row in collect_rows(stream_latency_percentiles(spark, data_dir)):
        durations = durations_by_hour.pop(f"{row['bucket']:%F %H}")
        assert_rank_error_within(row, durations, 0.01)
        assert row["max_ms"] == max(durations)
    assert not durations_by_hour


def test_live_percentiles_stay_within_error_bound_for_sorted_input(spark, tmp_path):
    sample_lognormal = random.Random(1).lognormvariate
    durations = sorted(sample_lognormal(4, 1) for _ in range(30_000))
    for start in range(0, len(durations), 10_000):
        batch = durations[start : start + 10_000]
        path = add_data_file(
            tmp_path, [make_log(response_duration_ms=duration) for duration in batch]
        )
    view = live.LatencyPercentiles(spark, f"{tmp_path}/view")
    view.start(STORED_LOGS.stream(spark, path, files_per_batch=1)).awaitTermination()
    assert_rank_error_within(*collect_rows(view.read()), durations, 0.01)


def test_distinct_counts(spark, data_dir):
    logs_by_date = defaultdict(list)
    for row in read_stored_rows(data_dir):
        logs_by_date[row["timestamp"].date()].append(row)
    for row in collect_rows(queries.approx_distinct_counts(spark, data_dir)):
        logs = logs_by_date.pop(row["log_date"])
        assert row["logs"] == len(logs)
        for column in ("service", "host", "client_ip", "request_id"):
            assert_approx_distinct_count(
                row[f"{column}s"], {entry[column] for entry in logs}
            )
    assert not logs_by_date


def test_weekly_clients(spark, data_dir):
    ips_by_service_date = defaultdict(list)
    for row in read_stored_rows(data_dir):
        if row["client_ip"]:
            ips_by_service_date[row["service"], row["timestamp"].date()].append(
                row["client_ip"]
            )
    estimates = collect_rows(queries.approx_weekly_clients(spark, data_dir))
    assert sorted((row["service"], row["log_date"]) for row in estimates) == sorted(
        ips_by_service_date
    )
    for row in estimates:
        daily_ips = [
            ips_by_service_date[row["service"], row["log_date"] - timedelta(days_ago)]
            for days_ago in range(7)
        ]
        assert row["week_logs"] == sum(map(len, daily_ips))
        assert_approx_distinct_count(row["day_clients"], set(daily_ips[0]))
        assert_approx_distinct_count(row["week_clients"], set().union(*daily_ips))


def test_client_sketches_persist_after_source_logs_expire(spark, tmp_path):
    client_sketches = ClientSketches(spark, f"{tmp_path}/clients")
    client_sketches.refresh(
        create_df(spark, [make_log(client_ip=client) for client in "ab"])
    )
    for _ in range(2):
        client_sketches.refresh(
            create_df(
                spark, [make_log(client_ip=c, timestamp=at(days=1)) for c in "bc"]
            )
        )
    weekly_counts = values(
        client_sketches.weekly_clients(), "week_logs", "day_clients", "week_clients"
    )
    assert weekly_counts == [(2, 2, 2), (4, 2, 3)]


def assert_frequent_messages(
    estimates: list[dict], exact_counts: Counter, total: int
) -> None:
    reported_messages = {row["message"] for row in estimates}
    assert reported_messages >= {
        message for message, n in exact_counts.items() if n >= 0.005 * total
    }
    for row in estimates:
        assert (
            exact_counts[row["message"]] >= 0.004 * total and row["total_logs"] == total
        )
        assert abs(row["logs"] - exact_counts[row["message"]]) <= 0.001 * total


def test_frequent_messages(spark, data_dir):
    exact_counts = Counter(row["message"] for row in read_stored_rows(data_dir))
    estimates = collect_rows(queries.approx_frequent_messages(spark, data_dir))
    assert_frequent_messages(estimates, exact_counts, exact_counts.total())


def test_frequent_messages_when_cardinality_exceeds_sketch_capacity(spark):
    message_expr = "CASE WHEN id % 200 = 0 THEN 'spread' WHEN id < 1600 THEN 'early' ELSE string(id) END"
    logs_df = spark.range(400_000).selectExpr(f"{message_expr} AS message")
    assert_frequent_messages(
        collect_rows(sketches.frequent_messages(logs_df)), Counter(spread=2000), 400_000
    )


def test_long_frequent_message_is_not_truncated(spark):
    message_expr = "CASE id % 4 WHEN 0 THEN repeat('trace ', 500) WHEN 1 THEN '#1' ELSE string(id) END"
    frequent_df = sketches.frequent_messages(
        spark.range(2000).selectExpr(f"{message_expr} AS message")
    )
    assert values(frequent_df, "message", "logs") == [
        ("#1", 500),
        ("trace " * 500, 500),
    ]


def test_sample_includes_all_failed_and_ten_percent_of_successful_requests(
    spark, data_dir
):
    log_counts, error_counts = Counter(), Counter()
    for row in read_stored_rows(data_dir):
        if row["request_id"] not in ("", "-"):
            log_counts[row["request_id"]] += 1
            error_counts[row["request_id"]] += row["log_level"] in ("ERROR", "FATAL")
    sampled_rows = values(
        sample_requests(spark, data_dir), "request_id", "logs", "errors", "weight"
    )
    assert sampled_rows == [
        (r, log_counts[r], error_counts[r], 1 if error_counts[r] else 10)
        for r, *_ in sampled_rows
    ]
    failed_ids = {request_id for request_id in log_counts if error_counts[request_id]}
    success_count = len(log_counts) - len(failed_ids)
    assert failed_ids <= {request_id for request_id, *_ in sampled_rows}
    assert (
        abs(len(sampled_rows) - len(failed_ids) - success_count / 10)
        <= 1.5 * math.sqrt(success_count) + 1
    )
