"""Refresh every dashboard panel for all saved views."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from logweir.functions.events import HOUR, IS_ERROR
from logweir.operators import panels, percentiles
from logweir.operators.filters import (
    VIEW_START,
    select_by_views,
    get_covering_time_range,
)
from logweir.operators.frames import derive, materialize, summarize, union_all
from logweir.operators.ranking import top_n_per_group
from logweir.session import run_concurrently
from logweir.sources.datasets import DASHBOARD_VIEWS
from logweir.sources.log_table import read_logs
from logweir.sources.tables import Table

# Each data point is a `value` keyed by `bucket` and `series`. Rows of the two list panels store
# their rank in `place` and their columns as JSON in `entry`, with value 1 in the 'rows' series.
PANEL_FIELDS = {
    "panel": "string",
    "bucket": "string",
    "series": "string",
    "value": "double",
    "place": "int",
    "entry": "string",
    "view_id": "bigint",
}

_VIEW_KEY = ["view_id"]
_KPI_COLUMNS = ("total_logs", "errors", "error_rate_pct", "active_services")
_HOUR_LABEL = "date_format(bucket, 'yyyy-MM-dd HH:mm')"

# Maps each list panel to the predicate for the logs it can show.
_LIST_PANEL_FILTERS = {panels.recent_errors: IS_ERROR, panels.log_viewer: "true"}


def _series_panel(
    panel: str, rows: DataFrame, series: str, value: str, bucket: str = "''"
) -> DataFrame:
    """Build a panel with one data point per input row."""
    return rows.selectExpr(
        "view_id",
        f"'{panel}' AS panel",
        f"{bucket} AS bucket",
        f"string({series}) AS series",
        f"double({value}) AS value",
    )


def _unpivot_panel(
    panel: str, rows: DataFrame, columns: Sequence[str], bucket: str = "''"
) -> DataFrame:
    """Unpivot `columns` into a panel with one series per column."""
    stack_args = ", ".join(f"'{name}', double({name})" for name in columns)
    unpivoted = rows.selectExpr(
        "*", f"stack({len(columns)}, {stack_args}) AS (series, value)"
    )
    return _series_panel(panel, unpivoted, "series", "value", bucket)


def _latency_percentiles(view_logs: DataFrame) -> DataFrame:
    """Compute latency percentiles for each view: overall, per hour and per request path."""
    grain_expr = f"""stack(3, 'view', '', 'hour', {_HOUR_LABEL}, 'path', nullif(request_path, ''))
        AS (grain, name)"""
    stacked = derive(view_logs, bucket=HOUR).selectExpr(
        *_VIEW_KEY, "response_duration_ms", grain_expr
    )
    keys = [*_VIEW_KEY, "grain", "name"]
    stats = percentiles.compute_latency_stats(
        stacked.where("name IS NOT NULL"), keys, percentiles.P50_P95_P99
    )
    return materialize(stats)


def _latency_panels(latencies: DataFrame, views: DataFrame) -> DataFrame:
    overall = views.select(_VIEW_KEY).join(
        latencies.where("grain = 'view'"), _VIEW_KEY, "left"
    )
    by_hour = latencies.where("grain = 'hour'")
    by_path = latencies.where("grain = 'path'")
    slowest_paths = top_n_per_group(
        by_path, panels.slowest_first("name"), panels.RANKING_LENGTH, _VIEW_KEY
    )
    return union_all(
        [
            _unpivot_panel("overview_kpis", overall, ["p95_ms"]),
            _unpivot_panel(
                "latency_percentiles", by_hour, list(percentiles.P50_P95_P99), "name"
            ),
            _series_panel("slowest_paths", slowest_paths, "name", "p95_ms"),
        ]
    )


def _count_panels(tallies: DataFrame, views: DataFrame) -> DataFrame:
    totals = panels.compute_kpi_counts(
        panels.count_by_service_and_status(tallies, _VIEW_KEY), _VIEW_KEY
    )
    totals = (
        views.select(_VIEW_KEY).join(totals, _VIEW_KEY, "left").fillna(0, _KPI_COLUMNS)
    )
    volume = panels.volume_by_level(tallies, by=_VIEW_KEY)
    errors = panels.errors_over_time(tallies, by=_VIEW_KEY)
    statuses = panels.http_status_counts(tallies, by=_VIEW_KEY)
    return union_all(
        [
            _unpivot_panel("overview_kpis", totals, _KPI_COLUMNS),
            _series_panel("volume_by_level", volume, "log_level", "logs", _HOUR_LABEL),
            _series_panel(
                "errors_over_time", errors, "'errors'", "errors", _HOUR_LABEL
            ),
            _series_panel(
                "top_services",
                panels.top_services(tallies, by=_VIEW_KEY),
                "service",
                "logs",
            ),
            _series_panel("http_status_counts", statuses, "response_status", "logs"),
        ]
    )


def _narrow_to_latest_hours(views: DataFrame, eligible_counts: DataFrame) -> DataFrame:
    """Narrow each view's time range to the latest hours with enough logs to fill a list panel."""
    hourly_counts = summarize(
        eligible_counts, [*_VIEW_KEY, f"{HOUR} AS bucket"], logs="sum(tally)"
    )
    newer_count_expr = (
        "sum(logs) OVER (PARTITION BY view_id ORDER BY bucket DESC) - logs"
    )
    required_hours = derive(hourly_counts, newer=newer_count_expr).where(
        f"newer < {panels.LIST_LENGTH}"
    )
    start_hours = summarize(required_hours, _VIEW_KEY, first_hour="min(bucket)")
    return derive(
        views.join(start_hours, _VIEW_KEY),
        time_from=f"greatest({VIEW_START}, first_hour)",
    )


def _list(
    panel: Callable, logs: DataFrame, tallies: DataFrame, views: DataFrame
) -> DataFrame:
    recent_logs = select_by_views(
        logs, _narrow_to_latest_hours(views, tallies.where(_LIST_PANEL_FILTERS[panel]))
    )
    entries = panel(recent_logs, by=_VIEW_KEY).selectExpr(
        "view_id",
        f"'{panel.__name__}' AS panel",
        "'' AS bucket",
        "'rows' AS series",
        "1D AS value",
        "place",
        "to_json(struct(* EXCEPT (view_id, place))) AS entry",
    )
    return union_all([_series_panel(panel.__name__, views, "'rows'", "0"), entries])


def refresh(spark: SparkSession, logs: str, views: str, output: str) -> Table:
    """Compute every panel for every view and overwrite the table at `output`.

    The views' time ranges are scanned three times: once for all counts and twice for all
    percentiles. The counts also determine which hours the two list panels need to read.
    """
    views_df = DASHBOARD_VIEWS.read(spark, views)
    logs_df = read_logs(spark, logs, get_covering_time_range(views_df))
    view_logs = select_by_views(logs_df, views_df)

    def build_count_and_list_panels() -> DataFrame:
        counts = materialize(panels.preaggregate_logs(view_logs, _VIEW_KEY))
        list_panels = run_concurrently(
            spark,
            *(
                partial(_list, p, logs_df, counts, views_df)
                for p in _LIST_PANEL_FILTERS
            ),
        )
        return union_all([_count_panels(counts, views_df), *list_panels])

    panel_dfs = run_concurrently(
        spark,
        build_count_and_list_panels,
        lambda: _latency_panels(_latency_percentiles(view_logs), views_df),
    )
    table = Table(
        spark, output, PANEL_FIELDS, "view_id", ["panel", "bucket", "series", "place"]
    )
    table.replace(union_all(panel_dfs))
    return table


def panel_values(output: Table) -> DataFrame:
    """Return a refreshed dashboard's values, with each list panel reduced to its row count."""
    return summarize(
        output.read(), [*_VIEW_KEY, "panel", "bucket", "series"], value="sum(value)"
    )
