"""Tests for log table layout, commits, maintenance and exports."""

import json
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from logweir.jobs import batches, dashboard, exports, maintenance
from logweir.jobs.rollups import HourlyRollup
from logweir.operators import gateway, lookups, panels, rest
from logweir.operators.filters import LogFilter, select_by_views
from logweir.plans.storage import queries
from logweir.schema import EVENT_COLUMNS, LOG_FIELDS
from logweir.session import overridden
from logweir.sources.datasets import DASHBOARD_VIEWS, EVENT_BATCHES, STORED_LOGS
from logweir.sources.files import Folder
from logweir.sources.journal import Batch
from logweir.sources.log_table import SORT_KEY, LogTable, read_logs
from logweir.sources.tables import ConcurrentRewrite, SchemaMismatch, Table
from tests.support import awkward, plain
from tests.support.rows import (
    NOON,
    add_data_file,
    assert_same_rows,
    at,
    create_df,
    make_log,
    get_physical_plan,
    collect_rows,
    read_stored_rows,
    values,
)


@pytest.fixture
def table(spark, tmp_path) -> LogTable:
    return LogTable(spark, f"{tmp_path}/logs").create()


def get_input_files(table: Table, day: str = "") -> set[Path]:
    return {
        Path(uri.removeprefix("file://"))
        for uri in table.read().inputFiles()
        if day in uri
    }


def assert_sorted_by_day(table: LogTable) -> None:
    for file in get_input_files(table):
        arrow_table = pq.ParquetFile(file).read()
        assert arrow_table.column_names == list(LOG_FIELDS)
        keys = [tuple(row.values()) for row in arrow_table.select(SORT_KEY).to_pylist()]
        assert keys == sorted(keys)
        assert {f"log_date={ts.date()}" for _, ts, _ in keys} == {
            file.parent.parent.name
        }


def test_load_writes_all_rows_to_sorted_date_partitions(spark, table, awkward_dir):
    maintenance.load(STORED_LOGS.load(spark, awkward_dir), table)
    assert_sorted_by_day(table)
    reopened_table = LogTable(spark, table.folder.path).create()
    assert_same_rows(reopened_table.read().drop("log_date"), awkward.logs())


def test_schema_mismatch_is_rejected(spark, tmp_path, table):
    with pytest.raises(SchemaMismatch, match="id is bigint.*host is missing"):
        table.append_logs(
            create_df(spark, [make_log()]).drop("host").withColumn("id", F.expr("1L"))
        )
    Table(spark, f"{tmp_path}/other", {"message": "string"}).create()
    with pytest.raises(SchemaMismatch):
        LogTable(spark, f"{tmp_path}/other").create()


def test_one_invalid_event_fails_entire_append(spark, table):
    with pytest.raises(Exception, match="source.service is required"):
        table.append_events(
            create_df(spark, [make_log(), make_log(service=" "), make_log()])
        )
    assert table.is_empty()


def test_append_is_idempotent_per_batch_id(spark, table):
    for batch_id in (
        Batch("a", 0),
        Batch("a", 1),
        Batch("a", 1),
        Batch("a", 0),
        Batch("b", 0),
    ):
        table.append_logs(
            create_df(
                spark, [make_log(message=f"{batch_id.producer}{batch_id.number}")]
            ),
            batch_id,
        )
    assert values(table.read(), "message") == ["a0", "a1", "b0"]


def test_time_range_filter_prunes_partitions(spark, table):
    table.append_logs(
        create_df(spark, [make_log(timestamp=at(days=day), id=day) for day in range(4)])
    )
    # Corrupt the partitions that should be pruned, so the query fails if it reads them.
    for file in get_input_files(table, "04-02") | get_input_files(table, "04-05"):
        file.write_text("not Parquet")
    time_range = datetime(2025, 4, 3), datetime(2025, 4, 5)
    filtered_df = lookups.filter_service_logs(table.read(), "api", *time_range)
    assert values(filtered_df, "id") == [1, 2]
    assert "PushedFilters: [IsNotNull(timestamp)" in get_physical_plan(filtered_df)


def test_many_views_prune_partitions_outside_overall_time_range(spark, table):
    table.append_logs(
        create_df(spark, [make_log(timestamp=at(days=day), id=day) for day in range(3)])
    )
    # Corrupt the partitions that should be pruned, so the query fails if it reads them.
    for file in get_input_files(table, "04-02") | get_input_files(table, "04-04"):
        file.write_text("not Parquet")
    views = [{"view_id": n, "time_to": at(days=1, seconds=1)} for n in range(65)]
    selected_df = select_by_views(
        table.read(), create_df(spark, views, DASHBOARD_VIEWS)
    )
    assert values(selected_df, "id") == [1] * 65


def test_reading_one_hour_lists_only_its_partition(spark, table, monkeypatch):
    table.append_logs(
        create_df(spark, [make_log(timestamp=at(days=day), id=day) for day in range(3)])
    )
    patterns, list_names = [], Folder.names
    monkeypatch.setattr(
        Folder, "names", lambda *args: patterns.append(args[1]) or list_names(*args)
    )
    last_hour_df = read_logs(
        spark, table.folder.path, LogFilter.last(now=at(days=1, seconds=1))
    )
    assert values(last_hour_df, "id") == [1]
    assert [p for p in patterns if "write" in p] == ["log_date=2025-04-03/write=*"]


def test_concurrent_appends_commit_each_batch_once_with_empty_markers(spark, tmp_path):
    logs_df = create_df(spark, [make_log()])

    def append_batch(batch_no: int) -> None:
        batch_df = logs_df.withColumn("response_status", F.lit(batch_no))
        LogTable(spark, f"{tmp_path}/logs").append_logs(
            batch_df, Batch("writer", batch_no)
        )

    with ThreadPoolExecutor(6) as pool:
        list(pool.map(append_batch, [n // 2 for n in range(36)]))
    assert values(read_logs(spark, f"{tmp_path}/logs"), "response_status") == list(
        range(18)
    )
    assert not any(path.is_file() for path in tmp_path.glob("logs/_commits/**/*"))


def test_views_prune_partitions_between_time_ranges(spark, table):
    table.append_logs(
        create_df(spark, [make_log(timestamp=at(days=day), id=day) for day in range(3)])
    )
    # Corrupt the partition that should be pruned, so the query fails if it reads it.
    for file in get_input_files(table, "04-03"):
        file.write_text("not Parquet")
    views = [{"view_id": day, "time_to": at(days=day, seconds=1)} for day in (0, 2)]
    selected_df = select_by_views(
        table.read(), create_df(spark, views, DASHBOARD_VIEWS)
    )
    assert values(selected_df, "view_id", "id") == [(0, 0), (2, 2)]


def test_rewrite_preserves_concurrent_append(spark, table):
    concurrent_writer = LogTable(spark, table.folder.path)
    table.append_logs(create_df(spark, [make_log(message="old")]))

    def transform_with_concurrent_append(df):
        concurrent_writer.append_logs(create_df(spark, [make_log(message="meanwhile")]))
        return df.withColumn("message", F.lit("new"))

    table.rewrite(transform_with_concurrent_append)
    assert values(table.read(), "message") == ["meanwhile", "new"]


def test_concurrent_rewrites_of_same_partition_fail_on_second_commit(spark, table):
    table.append_logs(create_df(spark, [make_log()]))

    def transform_with_concurrent_rewrite(df):
        LogTable(spark, table.folder.path).rewrite(lambda current_df: current_df)
        return df

    with pytest.raises(ConcurrentRewrite):
        table.rewrite(transform_with_concurrent_rewrite)
    assert table.read().count() == 1


def test_uncommitted_write_is_invisible_and_does_not_block_next_write(
    spark, table, monkeypatch
):
    table.append_logs(create_df(spark, [make_log(message="old")]))

    def rewrite_message(message: str) -> None:
        table.rewrite(lambda df: df.withColumn("message", F.lit(message)))

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "create", lambda *args: 1 / 0)
        rewrite_message("lost")
    assert values(table.read(), "message") == ["old"]
    assert len(table.unused_folders(timedelta(0))) == 1
    rewrite_message("new")
    assert values(table.read(), "message") == ["new"]


def test_rewrite_rejects_rows_outside_target_partitions(spark, table):
    table.append_logs(create_df(spark, [make_log()]))
    with pytest.raises(ValueError, match="outside of its partitions"):
        table.rewrite(
            lambda df: df.withColumn("log_date", F.current_date()), ["2025-04-02"]
        )
    assert values(table.read(), "string(log_date)") == ["2025-04-02"]


def test_interrupted_compaction_can_be_retried(spark, table, monkeypatch):
    logs = [make_log(timestamp=at(seconds=-n), service=f"s{n % 2}") for n in range(6)]
    for batch in (logs[:2], logs[2:], [*logs, make_log(timestamp=at(days=1))]):
        table.append_logs(create_df(spark, batch))
    rows_before = collect_rows(table.read())
    untouched_files = get_input_files(table, "04-03")

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "create_text", lambda *args: 1 / 0)
        maintenance.compact(table)
    assert_same_rows(table.read(), rows_before)

    assert values(maintenance.compact(table), "files_before", "files_after") == [
        (1, 1),
        (3, 1),
    ]
    assert_same_rows(table.read(), rows_before)
    assert_sorted_by_day(table)
    assert get_input_files(table, "04-03") == untouched_files


def test_compaction_splits_large_partition_of_identical_rows(spark, table):
    for _ in range(4):
        table.append_logs(create_df(spark, [make_log()] * 50))
    (partition_bytes,) = values(table.files(), "bytes")
    report_df = maintenance.compact(table, target_bytes=partition_bytes // 2 + 1)
    assert values(report_df, "files_before", "files_after") == [(4, 2)]
    assert table.read().count() == 200


def assert_non_overlapping_key_ranges(files: set[Path]) -> None:
    services_per_file = [
        pq.ParquetFile(file).read()["service"].to_pylist() for file in files
    ]
    assert len(files) > 1
    assert all(
        prev[-1] <= curr[0] for prev, curr in pairwise(sorted(services_per_file))
    )


def test_compaction_writes_non_overlapping_key_ranges_and_skips_full_files_after_late_data(
    spark, table
):
    logs = [make_log(service=f"s{n % 50:02}", message=f"{n**9:x}") for n in range(2400)]
    for batch_no in range(8):
        table.append_logs(create_df(spark, logs[300 * batch_no :][:300]))
    (partition_bytes,) = values(table.files(), "bytes")
    maintenance.compact(table, target_bytes=partition_bytes // 3 + 1)
    assert_non_overlapping_key_ranges(compacted_files := get_input_files(table))

    for _ in range(2):
        table.append_logs(create_df(spark, [make_log()]))
    report_df = maintenance.compact(
        table, target_bytes=min(file.stat().st_size for file in compacted_files)
    )
    assert values(report_df, "files_before", "files_after") == [(5, 4)]
    assert compacted_files < get_input_files(table) and table.read().count() == 2402


def test_load_writes_non_overlapping_key_ranges(spark, table):
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        maintenance.load(
            create_df(spark, [make_log(service=f"s{n % 50:02}") for n in range(500)]),
            table,
        )
    assert_non_overlapping_key_ranges(get_input_files(table))


def test_compaction_handles_dates_after_year_9999(spark, table):
    far_future_ts = F.expr("timestamp '9999-12-31T23:59:59-10:00'")
    for _ in range(2):
        table.append_events(
            create_df(spark, [make_log()]).withColumn("timestamp", far_future_ts)
        )
    assert values(maintenance.compact(table), "files_before", "files_after") == [(2, 1)]


def test_retention_sweep_skips_unexpired_partitions_and_is_idempotent(spark, table):
    offsets = [
        {"days": -1},
        {"milliseconds": 999},
        {"seconds": 1},
        {"days": 1},
        {"days": 99},
    ]
    table.append_logs(
        create_df(
            spark,
            [
                make_log(timestamp=at(**offset), id=n)
                for n, offset in enumerate(offsets)
            ],
        )
    )
    unexpired_files = get_input_files(table, "04-03")
    now = at(days=30, milliseconds=500)

    actions = values(maintenance.sweep(table, now), "action")
    assert actions == ["dropped", "trimmed", "untouched", "untouched"]
    assert values(table.read(), "id") == [2, 3, 4]
    assert get_input_files(table, "04-03") == unexpired_files

    files_after_sweep = get_input_files(table)
    assert values(maintenance.sweep(table, now), "removed") == [0, 0, 0]
    assert get_input_files(table) == files_after_sweep


def test_retention_policy_automatically_hides_and_deletes_expired_logs(spark, tmp_path):
    def open_table_at_day(days: int) -> LogTable:
        return LogTable(spark, f"{tmp_path}/logs", now=at(days=days))

    LogTable(spark, f"{tmp_path}/logs", retention_days=2).create()
    logs = [make_log(timestamp=at(days=day), id=day + 9) for day in (-9, 0, 1, 5)]
    open_table_at_day(0).append_logs(create_df(spark, logs))
    (unexpired_file,) = get_input_files(open_table_at_day(0), "04-07")
    assert [values(open_table_at_day(days).read(), "id") for days in (0, 2)] == [
        [9, 10, 14],
        [10, 14],
    ]
    assert read_logs(spark, f"{tmp_path}/logs").isEmpty()

    open_table_at_day(4).append_events(
        create_df(spark, [make_log(timestamp=at(days=1))])
    )
    assert list(tmp_path.rglob("*.parquet")) == [unexpired_file]
    with pytest.raises(ValueError, match="retention of 2"):
        LogTable(spark, f"{tmp_path}/logs", retention_days=30)


def test_table_auto_expiry_enforces_retention_at_each_snapshot(spark, data_dir):
    logs = read_stored_rows(data_dir)
    snapshots = collect_rows(queries.table_auto_expiry(spark, data_dir))
    for index, row in enumerate(sorted(snapshots, key=lambda row: row["clock"])):
        cutoff = row["clock"] - timedelta(days=30, seconds=-1)
        timestamps = [
            log["timestamp"]
            for log in logs
            if index > 1 or log["ingested_at"] < row["clock"]
        ]
        visible_timestamps = [ts for ts in timestamps if ts >= cutoff]
        assert (row["appended"], row["visible"]) == (
            len(timestamps),
            len(visible_timestamps),
        )
        assert row["oldest_visible"] == min(visible_timestamps, default=None)
        max_on_disk = (
            sum(ts.date() >= cutoff.date() for ts in timestamps)
            if index < 3
            else len(timestamps)
        )
        assert len(visible_timestamps) <= row["on_disk"] <= max_on_disk


def test_interrupted_erasure_can_be_retried_and_purges_rows_from_all_files(
    spark, table, monkeypatch
):
    logs = [
        make_log(client_ip="192.0.2.1", request_id="r1"),
        make_log(attrs={"peer": "192.0.2.1"}, request_id="-"),
        make_log(timestamp=at(days=1), request_id="r1"),
        make_log(message="kept 192.0.2.1", client_ip="192.0.2.10", request_id="-"),
        make_log(message="kept", timestamp=at(days=2)),
    ]
    table.append_logs(create_df(spark, logs))
    untouched_files = get_input_files(table, "04-04")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "create_text", lambda *args: 1 / 0)
        maintenance.erase_clients(table, ["192.0.2.1"])

    for expected in ([(0, 0, 1), (0, 1, 0), (2, 0, 1)], [(0, 0, 1), (0, 0, 1)]):
        report_df = maintenance.erase_clients(table, ["192.0.2.1"])
        assert values(report_df, "direct_rows", "linked_rows", "kept") == expected
    assert get_input_files(table, "04-04") == untouched_files
    for file in Path(table.folder.path).rglob("*.parquet"):
        assert all(
            "kept" in message
            for message in pq.ParquetFile(file).read()["message"].to_pylist()
        )


def test_only_folders_written_by_current_run_are_deleted(spark, table, monkeypatch):
    table.append_logs(create_df(spark, [make_log()]))
    (previous_run_file,) = get_input_files(table)
    monkeypatch.setattr("logweir.sources.files._RUN_ID", "0" * 20)
    current_run_table = LogTable(spark, table.folder.path)
    current_run_table.append_logs(create_df(spark, [make_log()]))
    (current_run_file,) = get_input_files(current_run_table) - {previous_run_file}

    maintenance.sweep(current_run_table, at(days=99))
    current_run_table.release(grace_seconds=60)
    assert current_run_file.exists()
    current_run_table.release()
    assert previous_run_file.exists() and not current_run_file.exists()
    assert current_run_table.unused_folders() == []
    assert current_run_table.unused_folders(min_age=timedelta(0)) == [
        str(previous_run_file.parent)
    ]
    with pytest.raises(ValueError, match="not written by this run"):
        current_run_table.folder.discard(
            str(previous_run_file.parent.relative_to(table.folder.path))
        )


def test_rollup_increments_are_idempotent_across_runs(spark, tmp_path):
    late_logs_df = create_df(spark, [make_log(response_duration_ms=5.0)])
    for increment_name in ("first", "second", "first"):
        rollup = HourlyRollup(spark, f"{tmp_path}/rollup")
        rollup.apply(increment_name, late_logs_df)
    assert values(rollup.read(), "logs", "duration_sum_ms") == [(2, 10.0)]


def test_dashboard_refresh_overwrites_previous_output(spark, tmp_path, table):
    table.append_logs(
        create_df(spark, [make_log(log_level="ERROR", message="disk full")])
    )
    for view_id in (1, 2):
        view = {"view_id": view_id, "time_to": at(seconds=1)}
        views_path = add_data_file(tmp_path / str(view_id), [view], DASHBOARD_VIEWS)
        output_df = dashboard.refresh(
            spark, table.folder.path, views_path, f"{tmp_path}/panels"
        ).read()
    assert set(values(output_df, "view_id")) == {2}
    entries = values(
        output_df.where("place = 1"), "panel", "get_json_object(entry, '$.message')"
    )
    assert entries == [("log_viewer", "disk full"), ("recent_errors", "disk full")]


def test_stored_list_panels_match_full_range_results(spark, tmp_path, data_dir):
    logs_path = STORED_LOGS.location(data_dir)
    views_path = DASHBOARD_VIEWS.location(data_dir)
    entries_df = (
        dashboard.refresh(spark, logs_path, views_path, f"{tmp_path}/panels")
        .read()
        .where("place > 0")
    )
    selected_df = select_by_views(
        STORED_LOGS.read(spark, logs_path), DASHBOARD_VIEWS.read(spark, views_path)
    )
    for panel in (panels.recent_errors, panels.log_viewer):
        panel_df = entries_df.where(F.col("panel") == panel.__name__)
        expected = values(
            panel(selected_df, by=["view_id"]), "view_id", "place", "message"
        )
        assert (
            values(panel_df, "view_id", "place", "get_json_object(entry, '$.message')")
            == expected
        )


def test_compacted_partition_stats_match_appended_logs(spark, data_dir):
    rows_by_day = defaultdict(list)
    for row in read_stored_rows(data_dir):
        rows_by_day[row["timestamp"].date()].append(row)
    expected = [
        {
            "log_date": day,
            "logs": len(rows),
            "services": len({row["service"] for row in rows}),
            "message_bytes": sum(len(row["message"].encode()) for row in rows),
            "appends": (
                append_count := len({row["ingested_at"].date() for row in rows})
            ),
            "late_logs": sum(row["ingested_at"].date() > day for row in rows),
            "files_before": append_count,
            "files_after": 1,
        }
        for day, rows in rows_by_day.items()
    ]
    assert_same_rows(queries.compact_log_table(spark, data_dir), expected)


def test_rejected_batches_report_first_validation_error(
    spark, tmp_path, table, awkward_dir
):
    events_df = EVENT_BATCHES.load(spark, awkward_dir)
    batches.append_batches(events_df.limit(0), table, f"{tmp_path}/nothing")
    assert table.is_empty()
    report_df = batches.append_batches(events_df, table, f"{tmp_path}/refused")
    assert values(report_df, "batch_no", "seq_no", "reason") == [
        (1, -1, "message is required"),
        (2, 1, "source.service is required"),
        (3, 3, "logLevel is invalid"),
        (4, 5, "logLevel is invalid"),
        (5, 7, "timestamp is required"),
    ]


def test_batches_are_published_until_first_invalid_event(spark, data_dir):
    expected, failed_batches = [], set()
    for event in sorted(
        read_stored_rows(data_dir, EVENT_BATCHES), key=lambda event: event["seq_no"]
    ):
        if plain.fault(event):
            failed_batches.add(event["batch_no"])
        if event["batch_no"] not in failed_batches:
            non_null_fields = {
                name: value for name, value in event.items() if value is not None
            }
            iso_timestamp = (
                f"{event['timestamp']:%Y-%m-%dT%H:%M:%S.%f}".rstrip("0").rstrip(".")
                + "Z"
            )
            attr_count = len(event["attrs"] or {})
            timestamp_fields = {
                "timestamp": iso_timestamp,
                "timestamp_text": iso_timestamp,
            }
            count_fields = {
                "members": 15 if attr_count else 14,
                "attr_count": attr_count,
            }
            expected.append(
                make_log(log_level="")
                | non_null_fields
                | timestamp_fields
                | count_fields
            )
    published = collect_rows(queries.publish_batches(spark, data_dir))
    payloads = [{"attrs": {}} | json.loads(row.pop("payload")) for row in published]
    assert_same_rows(published, expected)
    assert_same_rows(payloads, expected)


def test_exported_rest_bodies_preserve_log_fields(spark, data_dir):
    expected = [
        row
        | {"epoch_ms": round(row["timestamp"].timestamp() * 1000)}
        | {"extra_text": plain.attrs_text(row["attrs"])}
        for row in read_stored_rows(data_dir)
    ]
    exported = collect_rows(queries.export_rest_bodies(spark, data_dir))
    for row in exported:
        body = json.loads(row.pop("body"))
        assert (len(body), len(body["metadata"]), body["source"]["extra"]) == (6, 8, {})
    assert_same_rows(exported, expected)


def test_exported_rest_bodies_round_trip_through_gateway(spark, sample_dir):
    logs_df = STORED_LOGS.load(spark, sample_dir)
    request_exprs = [
        "0L AS request_no",
        f"timestamp '{NOON}' AS received_at",
        "'' AS sender",
        "body",
    ]
    validated_df = gateway.validate_rest_requests(
        rest.encode(logs_df).selectExpr(*request_exprs)
    )
    assert_same_rows(
        validated_df.where("error IS NULL").select(*EVENT_COLUMNS), logs_df
    )


def test_archive_and_restore_quarantine_invalid_logs_and_corrupt_lines(
    spark, tmp_path, table
):
    archive_dir = tmp_path / "lines"
    exports.archive(
        create_df(spark, [make_log(), make_log(service=" ")]),
        str(archive_dir),
        f"{tmp_path}/invalid",
    )
    # Inject a truncated JSON line.
    (archive_dir / "log_date=2025-04-02" / "cut.txt").write_text(
        '{"message":"damaged li\n'
    )
    exports.restore(str(archive_dir), table, f"{tmp_path}/damaged")
    assert_same_rows(table.read().select(*EVENT_COLUMNS), [make_log()])
    for folder, reason in (
        ("invalid", "source.service is required"),
        ("damaged", "invalid json"),
    ):
        assert values(spark.read.parquet(f"{tmp_path}/{folder}"), "reason") == [reason]


@pytest.mark.parametrize("valid", [[], [make_log(host=None, attrs=None)] * 2])
@pytest.mark.parametrize(
    "invalid",
    [
        [],
        [make_log(timestamp=None, reason="timestamp is required")],
        [
            *[
                make_log(
                    message=None,
                    timestamp=at(microseconds=1),
                    reason="message is required",
                )
            ]
            * 2,
            make_log(
                log_level="LOUD",
                timestamp=at(days=-30_000),
                reason="logLevel is invalid",
            ),
            make_log(service=None, timestamp=None, reason="source.service is required"),
        ],
    ],
)
def test_archive_handles_edge_case_and_empty_input_without_data_loss(
    spark, tmp_path, table, valid, invalid
):
    logs_df = STORED_LOGS.read(spark, add_data_file(tmp_path, valid + invalid))
    exports.archive(logs_df, f"{tmp_path}/lines", f"{tmp_path}/invalid")
    exports.restore(f"{tmp_path}/lines", table, f"{tmp_path}/damaged")
    assert_same_rows(table.read().select(*EVENT_COLUMNS), [make_log()] * len(valid))
    assert_same_rows(spark.read.parquet(f"{tmp_path}/invalid").drop("segment"), invalid)


def test_empty_table_produces_empty_archive(spark, tmp_path, table):
    exports.archive(table.read(), f"{tmp_path}/lines", f"{tmp_path}/invalid")
    assert spark.read.text(f"{tmp_path}/lines").isEmpty()
    assert spark.read.parquet(f"{tmp_path}/invalid").isEmpty()
