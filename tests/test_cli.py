"""End-to-end CLI tests, from request ingestion to dashboard panels."""

import json
import shlex

import pytest
from google.protobuf.json_format import ParseDict

from logweir.cli import main
from logweir.session import get_shared_folder
from logweir.sources.brokers import FolderBroker
from logweir.sources.datasets import (
    DASHBOARD_VIEWS,
    REST_REQUESTS,
    STORED_LOGS,
    TOPIC_RECORDS,
)
from logweir.sources.files import Folder
from logweir.sources.log_table import read_logs
from logweir.sources.tables import open_table
from tests.support import plain
from tests.support.rows import NOON, add_data_file, make_log, values


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands '@' to `tmp_path` and returns the captured stdout."""

    def run_command(command: str, expected_exit_code: int = 0) -> str:
        assert (
            main(shlex.split(command.replace("@", f"{tmp_path}/")))
            == expected_exit_code
        )
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def requests(tmp_path) -> str:
    bodies = [
        {"message": message, "source": {"service": "till"}}
        for message in ("sold", "returned", "")
    ]
    rows = [
        {"request_no": request_no, "received_at": NOON, "body": json.dumps(body)}
        for request_no, body in enumerate(bodies)
    ]
    return add_data_file(tmp_path, rows, REST_REQUESTS)


def test_log_lifecycle_end_to_end(spark, tmp_path, run, requests):
    run(f"gateway --rest {requests} --broker @topics --state @gateway")
    assert "message is required" in run(
        "redrive --broker @topics --state @gateway --levels a=b"
    )
    run(
        "writer --broker @topics --table @logs --state @writer --attempts 5 --retry-pause 0"
    )
    panel_output = run(
        "panel log_viewer --table @logs --until 2025-04-02T12:30 --search SOLD"
    )
    assert "sold" in panel_output and "returned" not in panel_output
    assert "returned" in run("sql --table @logs 'SELECT min(message) FROM logs'")
    assert "till" in run("live TopServices --broker @topics --folder @top")

    counters = run(
        "metrics --gateway-state @gateway --writer-state @writer"
    ).splitlines()
    assert (
        'logweir_gateway_requests_total{protocol="rest",result="error"} 1' in counters
    )
    assert "logweir_writer_events_written_total 2" in counters
    assert "logweir_writer_batches_flushed_total 1" in counters

    run("archive --table @logs --folder @archive --quarantine @invalid")
    assert "dropped" in run("sweep --table @logs")
    assert "log_date=2025-04-02" in run("unused --table @logs --min-age 0")
    run("restore --folder @archive --table @logs --quarantine @damaged")
    assert values(read_logs(spark, f"{tmp_path}/logs"), "message") == [
        "returned",
        "sold",
    ]


def test_bulk_commands(spark, tmp_path, run, requests, awkward_dir):
    run(f"load --logs {STORED_LOGS.location(awkward_dir)} --table @logs")
    assert (
        run(f"ingest --rest {requests} --table @logs --state @run")
        == "2 events stored\n"
    )
    assert "linked_rows" in run("erase --table @logs 192.0.2.99")
    assert "files_after" in run("compact --table @logs")
    run(
        f"dashboard --table @logs --views {DASHBOARD_VIEWS.location(awkward_dir)} --folder @panels"
    )
    assert not open_table(spark, f"{tmp_path}/panels").is_empty()
    assert run("unused --table @panels --min-age 0") == ""
    run(f"--output @result query latest_logs --data {awkward_dir}")
    assert spark.read.parquet(f"{tmp_path}/result").count() == 10


def test_ingests_raw_bodies_from_lines_and_files(spark, tmp_path, run):
    run(
        f"export --table {add_data_file(tmp_path, [make_log(message='exported')])} --folder @lines"
    )
    (tmp_path / "files").mkdir()
    service = {"key": "service", "value": {"stringValue": "till"}}
    record = {"body": {"stringValue": "posted"}, "attributes": [service]}
    export = {"resourceLogs": [{"scopeLogs": [{"logRecords": [record]}]}]}
    (tmp_path / "files/a.json").write_text(json.dumps(export))
    (tmp_path / "files/json.pb").write_bytes(
        ParseDict(export, plain.Request()).SerializeToString()
    )

    source_args = "--rest raw:@lines --otlp-http raw:@files"
    run(f"ingest {source_args} --table @logs --state @run")
    logs_df = read_logs(spark, f"{tmp_path}/logs")
    assert values(logs_df, "message") == ["exported", "posted", "posted"]
    run(f"gateway {source_args} --broker @topics --state @gateway")
    assert FolderBroker(spark, f"{tmp_path}/topics").read().count() == 3


def test_create_persists_table_retention(spark, tmp_path, run):
    run("create --table @logs --days 7")
    run(f"load --logs {add_data_file(tmp_path, [make_log()])} --table @logs")
    assert read_logs(spark, f"{tmp_path}/logs").isEmpty()


def test_blocked_strict_load_exits_nonzero(run, awkward_dir):
    source_args = f"--broker {TOPIC_RECORDS.location(awkward_dir)} --group writer"
    assert "message is required" in run(
        f"resume {source_args} --table @logs --state @s --strict", 1
    )


def test_command_cleans_up_temporary_tables(spark, run, awkward_dir):
    shared_folder = Folder(spark, get_shared_folder(spark))
    entries_before = set(shared_folder.names("*"))
    assert "hops" in run(f"query service_blast_radius --data {awkward_dir}")
    assert set(shared_folder.names("*")) == entries_before
