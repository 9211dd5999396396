"""Tests for topic consumption: stored output and failure handling."""

import json
import time
from collections import Counter, defaultdict
from datetime import UTC, datetime

import pytest
from pyspark.errors import StreamingQueryException

from logweir.jobs import maintenance, replay
from logweir.operators import offsets
from logweir.operators.frames import materialize
from logweir.plans.writer import queries
from logweir.schema import DEFAULT_TOPIC, RECORD_KEY
from logweir.session import overridden
from logweir.sources import brokers
from logweir.sources.datasets import OFFSET_COMMITS, TOPIC_RECORDS
from logweir.sources.files import Folder
from logweir.sources.log_table import LogTable
from logweir.sources.quarantine import rejected_records
from logweir.streaming import writer
from logweir.streaming.subscriptions import ConsumptionLedger, subscribe
from tests.support import plain
from tests.support.rows import (
    NOON,
    add_data_file,
    assert_same_rows,
    create_df,
    get_physical_plan,
    collect_rows,
    read_stored_rows,
    values,
)


@pytest.fixture(scope="module")
def deliveries(data_dir) -> list[dict]:
    return [
        row | plain.parse_payload_event(row["payload"])
        for row in read_stored_rows(data_dir, TOPIC_RECORDS)
    ]


def group_rows(rows: list[dict], *columns: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[name] for name in columns)].append(row)
    return groups


def deduplicate_deliveries(deliveries: list[dict]) -> list[dict]:
    delivery_groups = group_rows(deliveries, *RECORD_KEY).values()
    return [rows[0] | {"deliveries": len(rows)} for rows in delivery_groups]


def ingested(deliveries: list[dict]) -> list[dict]:
    return [
        row for row in deliveries if row["topic"] == DEFAULT_TOPIC and not row["reason"]
    ]


def test_every_valid_delivery_is_stored(spark, data_dir, deliveries):
    assert_same_rows(queries.writer_stream(spark, data_dir), ingested(deliveries))


def test_identical_payloads_are_deduplicated(spark, data_dir, deliveries):
    expected = [
        rows[0] for rows in group_rows(ingested(deliveries), "payload").values()
    ]
    assert_same_rows(queries.stream_drop_retries(spark, data_dir), expected)


def test_rejected_records_report_first_rejection_reason(spark, data_dir, deliveries):
    expected = [
        record for record in deduplicate_deliveries(deliveries) if record["reason"]
    ]
    assert_same_rows(queries.topic_rejects(spark, data_dir), expected)


def test_counters_cover_every_delivery(spark, data_dir, deliveries):
    expected = [
        {
            "topic": topic,
            "events_written": sum(not row["reason"] for row in rows),
            "decode_errors": sum(bool(row["reason"]) for row in rows),
            "write_errors": 0,
            "batches_flushed": int(any(not row["reason"] for row in rows)),
        }
        for (topic,), rows in group_rows(deliveries, "topic").items()
    ]
    assert_same_rows(queries.writer_counters(spark, data_dir), expected)


def test_flushes_stay_within_the_batch_size(spark, data_dir, deliveries):
    pending_count = sum(row["topic"] == DEFAULT_TOPIC for row in deliveries)
    batch_size = 2 * pending_count // 5
    flushes_df = queries.writer_micro_batches(spark, data_dir, batch_size=batch_size)
    assert values(flushes_df, "flush_no", "cause", "records") == [
        (0, "size", batch_size),
        (1, "size", batch_size),
        (2, "interval", pending_count - 2 * batch_size),
    ]
    assert values(flushes_df, "sum(events_written)") == [len(ingested(deliveries))]


def test_restart_does_not_lose_or_duplicate_events(spark, data_dir, deliveries):
    def count_distinct_events(rows) -> int:
        return len(group_rows(rows, "timestamp", "id", "service", "message"))

    expected = [
        {
            "log_date": day,
            "events": count_distinct_events(rows),
            "error_events": count_distinct_events(
                r for r in rows if r["log_level"] in ("ERROR", "FATAL")
            ),
            "last_time": max(row["timestamp"] for row in rows),
            "stored_rows": len(rows),
            "third_run_rows": 0,
        }
        for (day,), rows in group_rows(ingested(deliveries), "log_date").items()
    ]
    assert_same_rows(queries.writer_restart(spark, data_dir), expected)


def test_resume_starts_at_latest_committed_offset(spark, data_dir, deliveries):
    commits = group_rows(
        read_stored_rows(data_dir, OFFSET_COMMITS), "group_name", "topic"
    )
    sorted_commits = sorted(
        commits["writer", DEFAULT_TOPIC],
        key=lambda c: (c["committed_at"], c["next_offset"]),
    )
    start_offsets = {
        commit["partition_no"]: commit["next_offset"] for commit in sorted_commits
    }
    expected = [
        record
        for record in deduplicate_deliveries(ingested(deliveries))
        if record["offset_no"]
        >= start_offsets.get(record["partition_no"], record["offset_no"])
    ]
    assert_same_rows(queries.writer_resume(spark, data_dir), expected)


def test_each_partition_halts_at_first_poison_record(spark, data_dir, deliveries):
    expected = []
    for records in group_rows(
        deduplicate_deliveries(deliveries), "topic", "partition_no"
    ).values():
        records.sort(key=lambda record: record["offset_no"])
        poison_record = next((record for record in records if record["reason"]), None)
        written_count = records.index(poison_record) if poison_record else len(records)
        expected.append(
            (poison_record or records[0])
            | {
                "poison_offset": poison_record and poison_record["offset_no"],
                "written": written_count,
                "blocked": len(records) - written_count,
                "resume_offset": (
                    poison_record["offset_no"]
                    if poison_record
                    else records[-1]["offset_no"] + 1
                ),
            }
        )
    assert_same_rows(queries.writer_halt_on_poison(spark, data_dir), expected)


def test_overlapping_loads_store_each_record_once(spark, data_dir, deliveries):
    expected = [
        record
        | {
            "load_no": (
                1 if record["appended_at"] < datetime(2025, 4, 4, tzinfo=UTC) else 2
            )
        }
        for record in deduplicate_deliveries(deliveries)
        if not record["reason"]
    ]
    assert_same_rows(queries.topic_replay_merge(spark, data_dir), expected)


def record(
    offset_no: int, message: str, topic: str = DEFAULT_TOPIC, partition_no: int = 0
) -> dict:
    payload = {
        "timestamp": "2025-04-02T12:00:00Z",
        "service": "api",
        "message": message,
    }
    record_key = {"topic": topic, "partition_no": partition_no, "offset_no": offset_no}
    return {**record_key, "appended_at": NOON, "payload": json.dumps(payload)}


class FlakyTable(LogTable):
    failures_left = 0

    def append_events(self, events, batch=None):
        if self.failures_left:
            self.failures_left -= 1
            raise OSError("store unavailable")
        super().append_events(events, batch)


@pytest.fixture
def table(spark, tmp_path, request) -> FlakyTable:
    return FlakyTable(spark, f"{tmp_path}/logs", getattr(request, "param", None))


@pytest.fixture
def write(spark, tmp_path, table):
    """Add records to a topic folder and run the writer until it has caught up."""

    def run_writer(*records: dict, **options) -> None:
        paths = {
            name: f"{tmp_path}/{name}"
            for name in ("quarantine", "progress", "flush_log")
        }
        topics = add_data_file(tmp_path, list(records), TOPIC_RECORDS)
        writer.start_writer(spark, topics, table, **paths | options).awaitTermination()

    return run_writer


def test_failed_write_is_retried_after_delay(
    spark, tmp_path, table, write, monkeypatch
):
    retry_delays = []
    monkeypatch.setattr(writer, "sleep", retry_delays.append)
    table.failures_left, start_time = 2, time.time()
    write(record(0, "a"))
    assert retry_delays == [0.2, 0.2]
    assert values(
        writer.read_flush_log(spark, f"{tmp_path}/flush_log"), "attempts"
    ) == [3]
    (ingested_at,) = values(table.read(), "ingested_at")
    assert start_time <= ingested_at.timestamp() <= time.time()


def test_three_failures_stop_the_writer_without_a_commit(spark, tmp_path, table, write):
    def get_totals() -> list[tuple]:
        totals_df = writer.get_writer_totals(spark, f"{tmp_path}/flush_log")
        return values(totals_df, *totals_df.columns[1:])

    table.failures_left = 3
    with pytest.raises(StreamingQueryException, match="store unavailable"):
        write(record(0, "a"), record(1, ""))
    assert get_totals() == [(0, 0, 1, 0)]
    write(record(2, "b"))
    assert values(table.read(), "message") == ["a", "b"]
    assert get_totals() == [(2, 1, 1, 2)]


def test_single_file_flushes_in_offset_order_without_duplicates_after_crash(
    spark, tmp_path, table, write
):
    def simulate_crash(batch):
        if table.read().count() == 8:
            raise OSError("power cut")

    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        records = [record(n, f"m{n}") for n in (9, 3, 7, 0, 4, 8, 1, 6, 2, 5)]
        with pytest.raises(StreamingQueryException, match="power cut"):
            write(*records, batch_size=4, after_write=simulate_crash)
        assert values(table.read(), "message") == [f"m{n}" for n in range(8)]
        write(batch_size=4)
    assert values(table.read(), "message") == [f"m{n}" for n in range(10)]
    flushes = values(
        writer.read_flush_log(spark, f"{tmp_path}/flush_log"),
        "flush_no",
        "cause",
        "records",
    )
    assert flushes == [(0, "size", 4), (1, "size", 4), (2, "drain", 2)]


def get_messages_per_commit(table: LogTable) -> list[list[str]]:
    folders_by_batch = defaultdict(list)
    for folder in table.writes():
        folders_by_batch[folder.batch].append(folder)
    return sorted(
        values(table.scan(folders), "message") for folders in folders_by_batch.values()
    )


def test_more_flushes_add_commits_without_extra_spark_jobs(spark, tmp_path):
    topics = add_data_file(
        tmp_path, [record(n, f"m{n:02}") for n in range(40)], TOPIC_RECORDS
    )

    def run_and_count_jobs(batch_size: int) -> int:
        table = LogTable(spark, f"{tmp_path}/{batch_size}/logs")
        paths = {
            n: f"{tmp_path}/{batch_size}/{n}"
            for n in ("quarantine", "progress", "flush_log")
        }
        query = writer.start_writer(
            spark, topics, table, batch_size=batch_size, **paths
        )
        query.awaitTermination()
        assert get_messages_per_commit(table) == [
            [f"m{n:02}" for n in range(start, start + batch_size)]
            for start in range(0, 40, batch_size)
        ]
        logged_flushes = values(
            writer.read_flush_log(spark, paths["flush_log"]), "flush_no", "records"
        )
        assert logged_flushes == [
            (flush_no, batch_size) for flush_no in range(40 // batch_size)
        ]
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(query.runId))

    assert 0 < run_and_count_jobs(2) <= run_and_count_jobs(20)


def test_partially_failed_flush_is_retried_individually_and_in_full(
    spark, tmp_path, table, write, monkeypatch
):
    original_create, markers = table.folder.create, []

    def fail_on_second_marker(name):
        markers.append(name)
        if len(markers) == 2:
            raise OSError("store unavailable")
        original_create(name)

    monkeypatch.setattr(table.folder, "create", fail_on_second_marker)
    write(*(record(n, message) for n, message in enumerate("abcde")), batch_size=2)
    assert get_messages_per_commit(table) == [["a", "b"], ["c", "d"], ["e"]]
    flushes_df = writer.read_flush_log(spark, f"{tmp_path}/flush_log")
    sorted_flushes = [
        row[1:]
        for row in values(flushes_df, "flushed_at", "cause", "attempts", "flush_no")
    ]
    assert sorted_flushes == [("size", 1, 0), ("size", 2, 1), ("drain", 1, 2)]
    assert not table.folder.names("_draft-*")


@pytest.mark.parametrize("broken", ["logs", "quarantine", "flush_log"])
def test_backlog_is_stored_and_reported_once_after_partial_failure(
    spark, tmp_path, table, write, monkeypatch, broken
):
    original_publish = Folder.publish

    def fail_after_four_commits(folder, staging_dir, name):
        if folder.path.endswith(broken) and len(table.folder.names("_commits/*")) >= 4:
            raise OSError("store unavailable")
        return original_publish(folder, staging_dir, name)

    monkeypatch.setattr(writer, "FLUSHES_PER_JOB", 3)
    records = [record(n, "" if n % 2 else f"m{n:02}") for n in range(14)]
    with monkeypatch.context() as patch:
        patch.setattr(Folder, "publish", fail_after_four_commits)
        with pytest.raises(StreamingQueryException, match="store unavailable"):
            write(*records, batch_size=2)
    write(batch_size=2)
    assert get_messages_per_commit(table) == [[f"m{n:02}"] for n in range(0, 14, 2)]
    rejected_df = rejected_records(spark, f"{tmp_path}/quarantine").read()
    assert values(rejected_df, "offset_no") == list(range(1, 14, 2))
    flushes_df = writer.read_flush_log(spark, f"{tmp_path}/flush_log")
    logged_flushes = values(
        flushes_df, "write_errors", "flush_no", "events_written", "decode_errors"
    )
    failed_flushes = [(1, 4, 0, 0)] if broken == "logs" else []
    assert (
        logged_flushes
        == [(0, flush_no, 1, 1) for flush_no in range(7)] + failed_flushes
    )


def test_backlog_stops_at_flush_containing_poison_record(spark, tmp_path, table, write):
    records = [record(n, "" if n in (5, 8) else f"m{n}") for n in reversed(range(10))]
    for new_records in (records, []):
        with pytest.raises(
            StreamingQueryException, match="offset 5: message is required"
        ):
            write(*new_records, batch_size=2, quarantine=None)
        assert get_messages_per_commit(table) == [["m0", "m1"], ["m2", "m3"]]
        assert values(
            writer.read_flush_log(spark, f"{tmp_path}/flush_log"), "flush_no"
        ) == [0, 1]
    assert not table.folder.names("_draft-*")


@pytest.mark.parametrize("table", [writer.DIGEST_FIELDS], indirect=True)
def test_backlog_deduplication_keeps_record_from_earliest_flush(table, write):
    write(record(0, "a"), drop_copies=True)
    records = [record(n, message) for n, message in enumerate("abcbbcdc", start=1)]
    write(*records, batch_size=2, drop_copies=True)
    assert get_messages_per_commit(table) == [["a"], ["b"], ["c"], ["d"]]


def test_missing_topic_folder_raises_until_created(spark, tmp_path, table):
    broker = brokers.FolderBroker(spark, f"{tmp_path}/typo")
    paths = {"quarantine": None, "progress": f"{tmp_path}/progress"}
    for consume in (
        broker.read,
        lambda: writer.start_writer(spark, broker, table, **paths),
    ):
        with pytest.raises(FileNotFoundError):
            consume()
    assert not (tmp_path / "typo").exists()
    writer.start_writer(spark, broker.create(), table, **paths).awaitTermination()


@pytest.mark.parametrize("load", ["resume", "resume strictly", "merge"])
def test_loading_by_offset_stores_exactly_what_was_published(spark, tmp_path, load):
    broker = brokers.FolderBroker(spark, f"{tmp_path}/topics")
    quarantine_path = f"{tmp_path}/rejects"
    group = replay.ConsumerGroup(spark, "writer", f"{tmp_path}/commits")
    table = LogTable(
        spark, f"{tmp_path}/logs", replay.PROVENANCE_FIELDS if load == "merge" else {}
    )
    run_load = {
        "resume": lambda: replay.resume(broker.read(), group, table, quarantine_path),
        "resume strictly": lambda: replay.resume_strictly(broker.read(), group, table),
        "merge": lambda: replay.merge_records(broker.read(), table, quarantine_path, 1),
    }[load]
    records_df = create_df(
        spark, [record(0, message) for message in "aaab"], TOPIC_RECORDS
    )
    for expected_messages in ("aaab", "aaaaaabb"):
        broker.publish(
            DEFAULT_TOPIC,
            records_df.coalesce(2).selectExpr("payload", "map() AS headers"),
        )
        run_load()
        assert values(table.read(), "message") == list(expected_messages)
    run_load()
    assert table.read().count() == 8


def test_deliveries_without_an_offset_raise_error(spark, tmp_path, table):
    group = replay.ConsumerGroup(spark, "writer", f"{tmp_path}/commits")
    with pytest.raises(Exception, match="a delivery has no offset_no"):
        replay.resume_strictly(
            create_df(spark, [record(None, "a")], TOPIC_RECORDS), group, table
        )


def test_poison_record_fails_every_run_without_quarantine(table, write):
    write(record(0, "a"), quarantine=None)
    for offset_no in (1, 3):
        with pytest.raises(
            StreamingQueryException, match="offset 2: message is required"
        ):
            write(record(offset_no, "b"), record(offset_no + 1, " "), quarantine=None)
    assert values(table.read(), "message") == ["a"]


@pytest.mark.parametrize("table", [writer.DIGEST_FIELDS], indirect=True)
def test_duplicates_are_dropped_after_crash_and_compaction(spark, table, write):
    def simulate_crash(batch):
        raise OSError("power cut")

    with pytest.raises(StreamingQueryException, match="power cut"):
        write(
            record(0, "a"), record(1, "a"), drop_copies=True, after_write=simulate_crash
        )
    write(record(2, "a"), record(3, "b"), drop_copies=True)
    maintenance.compact(LogTable(spark, table.folder.path))
    write(record(9, "b", partition_no=4), drop_copies=True)
    assert values(table.read(), "message") == ["a", "b"]


def test_resume_is_idempotent(spark, tmp_path, table, awkward_dir):
    initial_commits_df = OFFSET_COMMITS.load(spark, awkward_dir)
    group = replay.ConsumerGroup(
        spark, "writer", f"{tmp_path}/commits", initial_commits_df
    )
    resume_args = (
        TOPIC_RECORDS.load(spark, awkward_dir),
        group,
        table,
        f"{tmp_path}/quarantine",
    )
    initial_positions = collect_rows(group.positions())

    table.failures_left = 1
    with pytest.raises(OSError, match="store unavailable"):
        replay.resume(*resume_args)
    assert_same_rows(group.positions(), initial_positions)

    replay.resume(*resume_args)
    first_load_rows = collect_rows(table.read())
    replay.resume(*resume_args)
    assert first_load_rows
    assert_same_rows(table.read(), first_load_rows)


def test_strict_load_stores_and_commits_only_up_to_poison_record(
    spark, tmp_path, table
):
    records = [
        record(0, "a"),
        record(4, ""),
        record(5, "held"),
        record(7, "b", partition_no=1),
    ]
    group = replay.ConsumerGroup(spark, "strict", f"{tmp_path}/commits")
    for _ in range(2):
        with pytest.raises(replay.PartitionsBlocked):
            replay.resume_strictly(
                create_df(spark, records, TOPIC_RECORDS), group, table
            )
        assert values(table.read(), "message") == ["a", "b"]
        assert values(group.positions(), "partition_no", "committed_offset") == [
            (0, 4),
            (1, 8),
        ]


def test_offset_ranges_are_bounded_cover_each_delivery_once_and_are_pushed_down(
    spark, tmp_path
):
    offset_values = [-(2**63), *range(0, 960, 10), 500, 2**62, 2**63 - 1]
    records_df = create_df(
        spark,
        [record(n, "m", partition_no=n % 3) for n in offset_values],
        TOPIC_RECORDS,
    )
    deliveries_df = materialize(records_df, f"{tmp_path}/records")
    range_dfs = [
        deliveries_df.where(predicate)
        for predicate in offsets.split_offset_ranges(deliveries_df, 25)
    ]
    range_offsets = [values(range_df, "offset_no") for range_df in range_dfs]
    assert (
        sum(range_offsets, []) == sorted(offset_values)
        and max(map(len, range_offsets)) <= 26
    )
    assert "LessThanOrEqual(offset_no" in get_physical_plan(range_dfs[1])
    assert len(offsets.split_offset_ranges(deliveries_df.limit(0), 25)) == 1


def test_failed_load_preserves_completed_offset_ranges(spark, tmp_path, table):
    records_df = create_df(spark, [record(n, f"m{n}") for n in range(6)], TOPIC_RECORDS)

    class FailsAfterCommit(replay.ConsumerGroup):
        def commit(self, next_offsets):
            super().commit(next_offsets)
            table.failures_left = 1

    def resume(group_cls):
        group = group_cls(spark, "writer", f"{tmp_path}/commits")
        replay.resume(records_df, group, table, f"{tmp_path}/quarantine", stretch=2)

    with pytest.raises(OSError, match="store unavailable"):
        resume(FailsAfterCommit)
    assert values(table.read(), "message") == ["m0", "m1"]
    resume(replay.ConsumerGroup)
    assert values(table.read(), "message") == [f"m{n}" for n in range(6)]


def test_poison_record_blocks_its_partition_in_all_later_offset_ranges(
    spark, tmp_path, table
):
    records = [
        record(n, message) for n, message in enumerate(["a", "", "b", "c", "", "d"])
    ]
    records += [record(n, f"m{n}", partition_no=1) for n in range(6)]
    group = replay.ConsumerGroup(spark, "strict", f"{tmp_path}/commits")
    with pytest.raises(replay.PartitionsBlocked) as exc_info:
        replay.resume_strictly(
            create_df(spark, records, TOPIC_RECORDS), group, table, stretch=4
        )
    report = values(
        exc_info.value.report, "partition_no", "poison_offset", "written", "blocked"
    )
    assert report == [(0, 1, 1, 5), (1, None, 6, 0)]
    assert values(table.read(), "message") == ["a", *(f"m{n}" for n in range(6))]
    assert values(group.positions(), "partition_no", "committed_offset") == [
        (0, 1),
        (1, 6),
    ]


def test_merge_across_offset_ranges_stores_each_record_once(spark, tmp_path):
    table = LogTable(spark, f"{tmp_path}/logs", replay.PROVENANCE_FIELDS)
    records = [record(n, "a") for n in range(4)] * 2
    with pytest.raises(Exception, match="a delivery has no offset_no"):
        null_offset_df = create_df(spark, [*records, record(None, "a")], TOPIC_RECORDS)
        replay.merge_records(
            null_offset_df, table, f"{tmp_path}/quarantine", 1, stretch=4
        )
    replay.merge_records(
        create_df(spark, records, TOPIC_RECORDS), table, f"{tmp_path}/q", 1, stretch=4
    )
    assert values(table.read(), "offset_no") == [0, 1, 2, 3]


def test_merge_is_idempotent(spark, tmp_path):
    table = LogTable(spark, f"{tmp_path}/logs", replay.PROVENANCE_FIELDS)
    records_df = create_df(
        spark, [record(0, "a"), record(1, "a"), record(2, "")] * 2, TOPIC_RECORDS
    )
    for load_no in (1, 2):
        replay.merge_records(records_df, table, f"{tmp_path}/quarantine", load_no)
    assert values(table.read(), "offset_no", "load_no") == [(0, 1), (1, 1)]
    assert values(
        rejected_records(spark, f"{tmp_path}/quarantine").read(), "offset_no"
    ) == [2]


def test_handler_failure_commits_no_offsets_for_any_topic(spark, tmp_path):
    broker = brokers.FolderBroker(spark, f"{tmp_path}/topics")
    broker.mirror(
        create_df(spark, [record(0, "m", topic) for topic in "abc"], TOPIC_RECORDS)
    )
    ledger = ConsumptionLedger(spark, f"{tmp_path}/ledger")
    delivery_counts = Counter()

    def handle_batch(batch_df, batch):
        ledger(batch_df, batch)
        delivery_counts.update(values(batch_df, "topic"))
        if delivery_counts["a"] == 1:
            raise OSError("handler failed")

    with pytest.raises(StreamingQueryException, match="handler failed"):
        subscribe(
            spark, broker, ["a", "b"], handle_batch, f"{tmp_path}/progress"
        ).awaitTermination()
    subscribe(
        spark, broker, ["b", "a"], handle_batch, f"{tmp_path}/progress"
    ).awaitTermination()
    assert delivery_counts == {"a": 2, "b": 2}
    assert values(ledger.report(), "topic", "deliveries") == [("a", 1), ("b", 1)]


@pytest.mark.parametrize("topics", [[], None, "one-name"])
def test_subscribe_requires_non_empty_topic_list(spark, tmp_path, topics):
    with pytest.raises(ValueError, match="at least one topic"):
        subscribe(spark, f"{tmp_path}/topics", topics, print, f"{tmp_path}/progress")


def test_kafka_row_round_trip_preserves_payload_and_headers(spark):
    produced_df = brokers.to_kafka_rows(
        spark.sql("SELECT 'é' AS payload, map('k', 'v') AS headers")
    )
    assert produced_df.columns == ["value", "headers"]
    consumed_df = produced_df.selectExpr(
        "binary(value) AS value",
        "headers",
        "'t' AS topic",
        "3 AS `partition`",
        "9L AS `offset`",
        f"timestamp '{NOON}' AS timestamp",
    )
    deliveries_df = brokers.from_kafka_rows(consumed_df)
    assert dict(deliveries_df.dtypes) == brokers.DELIVERY_FIELDS
    assert values(deliveries_df, *deliveries_df.columns) == [
        (3, 9, NOON, "é", {"k": "v"}, "t")
    ]


def test_kafka_is_read_from_earliest_offset_in_bounded_batches(spark):
    options = brokers.open_broker(spark, "kafka://broker.test:9092").source_options(
        ["b", "a"], 50
    )
    assert options["kafka.bootstrap.servers"] == "broker.test:9092"
    assert options["startingOffsets"] == "earliest"
    assert (options["subscribe"], options["maxOffsetsPerTrigger"]) == ("a,b", "50")
