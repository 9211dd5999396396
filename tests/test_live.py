"""Test that live views produce the same results regardless of batching or crashes."""

import pytest
from pyspark.errors import StreamingQueryException

from logweir.plans.live import queries
from logweir.plans.statements import get_query_sql
from logweir.sources.datasets import DASHBOARD_VIEWS, STORED_LOGS
from logweir.streaming import live
from tests.support import awkward
from tests.support.rows import (
    add_data_file,
    assert_same_rows,
    at,
    make_log,
    run_sql,
    values,
)


def stream_rows_to_view(view, data_dir, rows: list[dict]) -> None:
    view.start(
        STORED_LOGS.stream(view.spark, add_data_file(data_dir, rows))
    ).awaitTermination()


@pytest.mark.parametrize(
    ("kind", "query"),
    [
        (live.OverviewKpis, queries.stream_overview_kpis),
        (live.VolumeByLevel, queries.stream_volume_by_level),
        (live.ErrorAlerts, queries.stream_error_alerts),
        (live.TopServicesByDay, queries.stream_top_services),
        (live.HostStatus, queries.stream_host_status),
        (live.RecentErrors, queries.stream_recent_errors),
    ],
)
def test_batch_replay_is_idempotent(spark, tmp_path, kind, query):
    class CrashAfterWriteView(kind):
        def store(self, table, rows, batch):
            super().store(table, rows, batch)
            raise OSError("power cut")

    def compute_expected_rows() -> list[dict]:
        return run_sql(str(tmp_path), get_query_sql(query)).to_pylist()

    logs_newest_first = sorted(
        awkward.logs(), key=lambda row: row["ingested_at"], reverse=True
    )
    view = kind(spark, f"{tmp_path}/view")
    with pytest.raises(StreamingQueryException, match="power cut"):
        stream_rows_to_view(
            CrashAfterWriteView(spark, f"{tmp_path}/view"),
            tmp_path,
            logs_newest_first[:400],
        )
    assert_same_rows(view.read(), compute_expected_rows())
    stream_rows_to_view(view, tmp_path, logs_newest_first[400:])
    assert_same_rows(view.read(), compute_expected_rows())


def test_late_arriving_logs_retract_alerts(spark, tmp_path):
    alerts = live.ErrorAlerts(spark, f"{tmp_path}/view")
    stream_rows_to_view(
        alerts,
        tmp_path,
        [make_log(log_level="ERROR")] * 2 + [make_log(timestamp=at(days=400))],
    )
    assert values(alerts.read(), "window_start") == [
        at(minutes=-10),
        at(minutes=-5),
        at(),
    ]
    stream_rows_to_view(alerts, tmp_path, [make_log(timestamp=at(minutes=-1))] * 7)
    assert values(alerts.read(), "window_start") == [at()]


def test_saved_view_tail_resumes_from_checkpoint(spark, tmp_path):
    views_df = DASHBOARD_VIEWS.read(
        spark, add_data_file(tmp_path, awkward.views(), DASHBOARD_VIEWS)
    )
    for offset in (0, 1):
        tail = live.SavedViewTail(spark, f"{tmp_path}/tail", views_df)
        stream_rows_to_view(tail, tmp_path, awkward.logs()[offset::2])
    expected = run_sql(str(tmp_path), get_query_sql(queries.stream_view_tail))
    assert_same_rows(tail.read(), expected.to_pylist())
