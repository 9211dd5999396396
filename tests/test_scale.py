"""Tests for query plan properties that affect performance on large or skewed data."""

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from logweir.jobs import dashboard
from logweir.operators import batches, gateway, panels, payloads, percentiles
from logweir.operators.filters import select_by_views
from logweir.operators.frames import apply_bloom_filter
from logweir.plans.catalog import all_queries
from logweir.session import CHECKPOINT_DIR, overridden, new_work_folder
from logweir.sources.datasets import (
    DASHBOARD_VIEWS,
    REST_REQUESTS,
    STORED_LOGS,
    TOPIC_RECORDS,
    empty_dataframe,
)
from logweir.sources.feeds import CHANNELS, Feeds
from logweir.sources.log_table import LogTable
from tests.support.rows import create_df, make_log, get_physical_plan, values

# Low thresholds make a few thousand rows too large to broadcast or to process in a single task.
LARGE_SCALE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def replicate_log(spark, count: int):
    """Return `count` copies of one log, numbered by `n` and spread across several partitions."""
    replicated_df = create_df(spark, [make_log()]).selectExpr(
        "*", f"explode(sequence(1, {count})) AS n"
    )
    return replicated_df.repartition(8, "n")


def test_skewed_date_partition_is_written_by_multiple_tasks(spark, tmp_path):
    table = LogTable(spark, f"{tmp_path}/logs")
    with overridden(spark, LARGE_SCALE_CONFIG):
        table.append_logs(replicate_log(spark, 60_000))
    assert values(table.files(), "files") > [1]
    assert table.read().count() == 60_000


def test_hot_key_uses_skew_join_when_lookup_is_too_large_to_broadcast(spark):
    events_df = replicate_log(spark, 60_000).selectExpr(
        "* EXCEPT (message)",
        "if(n % 3 = 0, 0, n) AS batch_no",
        "n AS seq_no",
        "if(n = 300, '', md5(string(n))) AS message",
    )
    with overridden(spark, LARGE_SCALE_CONFIG):
        validated_df = batches.validate(events_df)
        assert sum(not row.batch_valid for row in validated_df.collect()) == 20_000
    assert "skew=true" in get_physical_plan(validated_df)


def test_percentiles_are_exact_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(percentiles, "MAX_BROADCAST_RANKS", 0)
    df = spark.range(100_001).selectExpr("1e6 + id AS x")
    with overridden(spark, LARGE_SCALE_CONFIG):
        median_df = percentiles.exact_percentiles(df, [], "x", {"p50": 0.5})
        assert median_df.collect()[0].p50 == 1_050_000
    assert "Join" in get_physical_plan(
        median_df
    ) and "Broadcast" not in get_physical_plan(median_df)


def test_filtering_decoded_rows_does_not_reparse_json(spark, awkward_dir):
    records_df = payloads.decode(TOPIC_RECORDS.load(spark, awkward_dir))
    requests_df = gateway.validate_rest_requests(REST_REQUESTS.load(spark, awkward_dir))
    for decoded_df in (records_df, requests_df):
        filtered_plan = get_physical_plan(
            decoded_df.where("reason IS NULL AND log_level = 'ERROR'")
        )
        assert (
            0
            < filtered_plan.count("from_json")
            <= get_physical_plan(decoded_df).count("from_json")
        )
        assert "Python" not in filtered_plan


def test_gateway_plan_has_no_shuffle_and_one_python_eval(spark, awkward_dir):
    sources = {
        name: dataset.location(awkward_dir) for name, dataset in CHANNELS.items()
    }
    plan = get_physical_plan(gateway.build_dispatches(Feeds.read(spark, sources)))
    assert "Exchange" not in plan
    assert plan.count("ArrowEvalPython") == 1


def test_bloom_filter_prunes_stored_keys_before_shuffle(spark):
    stored_df = spark.range(300_000)
    batch_df = spark.range(0, 300_000, 300)
    candidates_df = apply_bloom_filter(stored_df, batch_df, ["id"])
    assert (
        1000 <= len(candidates_df.collect()) <= 1010
        and batch_df.subtract(candidates_df).isEmpty()
    )
    assert re.search(
        r"Broadcast.*LeftSemi.*\n.*Range \(0, 300000, step=1,",
        get_physical_plan(candidates_df),
    )


@pytest.mark.parametrize(
    "name", ["rest_ingest", "archive_and_restore", "writer_resume"]
)
def test_batch_jobs_do_not_persist_dataframes(spark, awkward_dir, monkeypatch, name):
    monkeypatch.delattr(type(spark.range(0)), "persist")
    monkeypatch.delattr(DataFrame, "persist")
    assert not all_queries()[name](spark, awkward_dir).isEmpty()


def test_dashboard_refresh_scans_time_ranges_at_most_three_times(
    spark, sample_dir, tmp_path, monkeypatch
):
    plans, write_parquet = [], DataFrameWriter.parquet

    def record_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(get_physical_plan(writer._df))
        write_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    # Stub out the list panels, since they scan only the most recent hours of each range.
    monkeypatch.setattr(
        dashboard, "_list", lambda *_: empty_dataframe(spark, dashboard.PANEL_FIELDS)
    )
    input_paths = STORED_LOGS.location(sample_dir), DASHBOARD_VIEWS.location(sample_dir)
    with overridden(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        dashboard.refresh(spark, *input_paths, f"{tmp_path}/panels")
    assert 2 <= sum(plan.count("stored_logs.parquet") for plan in plans) <= 3


def test_log_viewer_limits_before_shuffle_and_selects_views_without_join(
    spark, awkward_dir
):
    logs_df = STORED_LOGS.load(spark, awkward_dir)
    views_df = DASHBOARD_VIEWS.load(spark, awkward_dir)
    plan = get_physical_plan(
        panels.log_viewer(select_by_views(logs_df, views_df), by=["view_id"])
    )
    assert re.search(r"Exchange.*WindowGroupLimit[^\n]*Partial", plan, re.DOTALL)
    assert "Join" not in plan


@pytest.mark.parametrize(
    ("name", "columns", "pushed"),
    [
        ("count_by_level", ["log_level"], ""),
        ("errors_over_time", ["timestamp", "log_level"], "In(log_level"),
        ("http_status_counts", ["response_status"], "GreaterThan(response_status,0)"),
        ("message_exact_count", ["message", "ingested_at"], "EqualTo(message"),
    ],
)
def test_scans_prune_columns_and_push_down_filters(
    spark, awkward_dir, name, columns, pushed
):
    plan = get_physical_plan(all_queries()[name](spark, awkward_dir))
    assert re.findall(r"(\w+):", re.search("ReadSchema: (.*)", plan)[1]) == columns
    assert pushed in plan


def test_work_folders_are_unique_and_under_checkpoint_dir(spark):
    first = new_work_folder(spark, "test")
    second = new_work_folder(spark, "test")
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    assert first != second and first.startswith(checkpoint_dir)


def test_cluster_requires_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *args: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        new_work_folder(spark, "test")
