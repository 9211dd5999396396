"""Test general-purpose operators and expressions on edge cases and less common code paths."""

import math
import random
import struct
from datetime import datetime, timedelta, timezone

import numpy as np
import pyarrow as pa
import pytest

from logweir.functions.text import plain_decimal, quote
from logweir.operators import graphs, panels, ranking
from logweir.operators.filters import LogFilter, exact_match_pattern, select_by_views
from logweir.operators.percentiles import exact_percentiles
from logweir.session import overridden
from logweir.sources.datasets import DASHBOARD_VIEWS, STORED_LOGS
from tests.support.rows import (
    assert_same_rows,
    at,
    create_df,
    make_log,
    collect_rows,
    values,
)

NO_COALESCE_CONFIG = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def create_df_from_tuples(spark, rows: list[tuple], *columns: str):
    return spark.createDataFrame(pa.table(dict(zip(columns, zip(*rows)))))


def test_exact_percentiles_match_numpy(spark):
    rng = np.random.default_rng(0)
    groups = {
        "one": [7.0],
        "two": [1.0, 1e12],
        "spread": rng.lognormal(3, 2, 5000),
        "signed": np.append(rng.normal(0, 1e-3, 999), [0.0, -0.0, 5e-324, -1e300]),
        "one band": 1000 + rng.random(3000) / 1e3,
        "one value": [*[250.0] * 2000, *rng.random(100)],
    }
    quantiles = {"least": 0.0, "p10": 0.1, "p50": 0.5, "p99": 0.99, "greatest": 1.0}
    rows = [(name, float(x)) for name, sample in groups.items() for x in sample] + [
        ("one", None)
    ]
    expected = [
        {"name": name, "observations": len(sample), "mean": float(np.mean(sample))}
        | {column: float(np.quantile(sample, p)) for column, p in quantiles.items()}
        for name, sample in groups.items()
    ]
    actual_df = exact_percentiles(
        create_df_from_tuples(spark, rows, "name", "x"), ["name"], "x", quantiles
    )
    assert_same_rows(actual_df, expected)


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    df = spark.range(3000).selectExpr(
        "if(id < 2900, 'large', 'small') AS kind", "-id AS x"
    )
    with overridden(spark, NO_COALESCE_CONFIG):
        numbered_rows = values(
            ranking.with_row_number(df, ["kind"], ["x"]), "kind", "x", "place"
        )
    assert [row_number for *_, row_number in numbered_rows] == [
        *range(1, 2901),
        *range(1, 101),
    ]


@pytest.mark.parametrize("small_tree", [0, 30, 256])
def test_forest_roots_match_reference_traversal(spark, small_tree):
    choice = random.Random(2).choice
    forest = {
        "chain": {str(n): str(n - 1) for n in range(64)},
        "star": {"hub": None} | {str(n): "hub" for n in range(40)},
        "loop": {"a": "b", "b": "c", "c": "a", "tail": "a", "root": None},
    }
    for i in range(30):
        forest[f"t{i}"] = {
            n: choice([None, *"abcdefgh".replace(n, "")]) for n in "abcdefg"
        }
    expected = []
    for tree, parents in forest.items():
        for node in parents:
            path = [node]
            while parents[path[-1]] in parents and len(path) <= len(parents):
                path.append(parents[path[-1]])
            root_info = {
                "root": path[-1],
                "depth": len(path) - 1,
                "orphaned": bool(parents[path[-1]]),
            }
            if len(path) > len(parents):
                root_info = dict.fromkeys(root_info)
            expected.append({"tree": tree, "node": node, **root_info})
    rows = [
        (tree, *edge) for tree, parents in forest.items() for edge in parents.items()
    ]
    nodes_df = create_df_from_tuples(spark, rows, "tree", "node", "parent")
    assert_same_rows(graphs.find_forest_roots(nodes_df, small_tree), expected)


def test_connected_components_merge_across_tasks(spark):
    rng = random.Random(4)
    nodes = [f"n{i}" for i in range(420)]
    rng.shuffle(nodes)
    chain = nodes[:300]
    star = nodes[300:380]
    random_graph = nodes[380:]
    edges = [*zip(chain, chain[1:]), *((star[0], leaf) for leaf in star[1:])]
    edges += [
        *zip(random_graph, random_graph[1:]),
        *(rng.sample(random_graph, 2) for _ in range(60)),
    ]
    edges_df = create_df_from_tuples(
        spark, [(max(edge), min(edge)) for edge in edges], "node", "label"
    )
    expected = [
        (n, min(component))
        for component in (chain, star, random_graph)
        for n in component
        if n != min(component)
    ]
    actual_df = graphs.connected_components(edges_df, edges_per_task=110)
    assert values(actual_df, "node", "label") == sorted(expected)


def test_shortest_path_lengths_on_ring_with_shortcut(spark):
    num_nodes = 12
    edges = [(n, (n + 1) % num_nodes) for n in range(num_nodes)] + [
        (0, 3),
        (5, 5),
        (0, 1),
    ]
    hops = np.full((num_nodes, num_nodes), np.inf)
    hops[tuple(zip(*edges))] = 1
    for via in range(num_nodes):
        hops = np.minimum(hops, hops[:, [via]] + hops[[via], :])
    actual_df = graphs.shortest_path_lengths(
        create_df_from_tuples(spark, edges, "source", "target")
    )
    expected = [
        (a, b, hops[a, b]) for a in range(num_nodes) for b in range(num_nodes) if a != b
    ]
    assert values(actual_df, "source", "target", "hops") == expected


def test_doubles_format_as_shortest_decimal_without_exponent(spark):
    rng = random.Random(6)
    numbers = [struct.unpack("d", rng.randbytes(8))[0] for _ in range(1500)]
    numbers += [
        float(f"{rng.randrange(1, 999)}e{exponent}") for exponent in range(-30, 30)
    ]
    numbers = [number for number in numbers if math.isfinite(number)]
    formatted = values(
        create_df_from_tuples(spark, list(zip(numbers)), "x"), "x", plain_decimal("x")
    )
    assert formatted == [
        (x, np.format_float_positional(x, trim="-")) for x in sorted(numbers)
    ]


def test_quoted_literals_round_trip_through_sql_parser(spark):
    text = 'it\'s \\ a "test"\n\\n%_'
    assert values(spark.range(1), quote(text)) == [text]


def test_select_by_views_result_is_independent_of_max_inline(spark, awkward_dir):
    logs_df = STORED_LOGS.load(spark, awkward_dir)
    views_df = DASHBOARD_VIEWS.load(spark, awkward_dir)
    assert_same_rows(
        select_by_views(logs_df, views_df, max_inline=2),
        select_by_views(logs_df, views_df),
    )
    assert select_by_views(logs_df, views_df.limit(0)).isEmpty()


@pytest.mark.parametrize("max_inline", [0, 9])
def test_regex_dollar_anchors_to_end_of_input_unless_literal(spark, max_inline):
    logs_df = create_df(
        spark, [make_log(service=name) for name in ("api", "api\n", "a\ri", "api$")]
    )
    patterns = ["^(a.i$|db$)", "api[$]$", r"api\$"]
    views = [
        {"view_id": view_id, "time_to": at(seconds=1), "service_pattern": pattern}
        for view_id, pattern in enumerate(patterns)
    ]
    selected_df = select_by_views(
        logs_df, create_df(spark, views, DASHBOARD_VIEWS), max_inline
    )
    expected = [(0, "a\ri"), (0, "api"), (1, "api$"), (2, "api$")]
    assert values(selected_df, "view_id", "service") == expected


def test_exact_match_pattern_treats_values_as_literals(spark):
    names = ["a.b", "aXb", "a.b2", "a.b\n", "(c) d|配", ""]
    logs_df = create_df(spark, [make_log(service=name) for name in names])
    selected_services = ["", "(c) d|配", "a.b"]
    assert (
        values(
            LogFilter(service=exact_match_pattern(selected_services)).apply(logs_df),
            "service",
        )
        == selected_services
    )


def test_time_ranges_are_half_open_in_any_timezone(spark):
    logs_df = create_df(
        spark, [make_log(timestamp=at(minutes=m), id=m + 61) for m in (-61, -60, -1, 0)]
    )
    utc_noon_in_ist = datetime(
        2025, 4, 2, 17, 30, tzinfo=timezone(timedelta(hours=5.5))
    )
    for now in (utc_noon_in_ist, datetime(2025, 4, 2, 12)):
        assert values(LogFilter.last(now=now).apply(logs_df), "id") == [1, 60]


@pytest.mark.parametrize(
    "panel",
    [
        panels.overview_kpis,
        panels.volume_by_level,
        panels.errors_over_time,
        panels.top_services,
        panels.http_status_counts,
        panels.latency_percentiles,
        panels.slowest_paths,
        panels.recent_errors,
        panels.log_viewer,
    ],
)
def test_every_panel_applies_every_filter(spark, panel):
    http_fields = {
        "request_path": "/",
        "response_status": 500,
        "response_duration_ms": 4.0,
    }
    matching_log = make_log(
        log_level="ERROR",
        host="h1",
        environment="qa",
        message="Disk FULL",
        **http_fields,
    )
    mismatches = {"timestamp": at(hours=1), "log_level": "FATAL"}
    mismatches |= dict.fromkeys(["service", "environment", "host", "message"], "other")
    logs_df = create_df(
        spark,
        [
            matching_log,
            *(matching_log | {name: value} for name, value in mismatches.items()),
        ],
    )
    log_filter = LogFilter(at(), at(hours=1), "^ap", "qa", "ERR", "h[0-9]", "k fu")
    assert_same_rows(
        panel(logs_df, log_filter), panel(create_df(spark, [matching_log]))
    )


def test_overview_kpis_on_small_and_empty_inputs(spark):
    rows = [
        ("INFO", 200, 10.0, "web"),
        ("INFO", 200, 20.0, "db"),
        ("WARN", 404, 30.0, "web"),
        ("ERROR", 500, 130.0, "db"),
        ("FATAL", 0, 0.0, "queue"),
    ]
    columns = ("log_level", "response_status", "response_duration_ms", "service")
    logs_df = create_df(spark, [make_log(**dict(zip(columns, row))) for row in rows])
    (kpis,), (empty_kpis,) = (
        collect_rows(panels.overview_kpis(df)) for df in (logs_df, logs_df.limit(0))
    )
    assert list(kpis.values()) == [5, 2, 40.0, pytest.approx(115.0), 3, 3]
    assert list(empty_kpis.values()) == [0, 0, 0.0, None, 0, 0]
