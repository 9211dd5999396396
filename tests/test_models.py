"""Test the models against brute-force results, held-out data and synthetic ground truth."""

import json
import random
from collections import Counter, defaultdict
from datetime import UTC, date, datetime, timedelta
from itertools import pairwise

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from logweir.models import error_classifier, host_clusters, root_causes, templates
from logweir.plans.learning import queries
from logweir.sources.datasets import INCIDENT_LOGS, STORED_LOGS
from tests.support.rows import (
    assert_same_rows,
    at,
    create_df,
    make_log,
    collect_rows,
    read_stored_rows,
    values,
)


def is_error(row: dict) -> bool:
    return row["log_level"] in ("ERROR", "FATAL")


def test_forecast_matches_least_squares_fit(spark, data_dir):
    daily_counts = defaultdict(lambda: np.zeros(35))
    for row in read_stored_rows(data_dir):
        if 0 <= (day := (row["timestamp"].date() - date(2025, 3, 1)).days) < 35:
            daily_counts[row["service"]][day] += 1
    design_matrix = np.column_stack([np.eye(7)[np.arange(42) % 7], np.arange(42)])
    expected = []
    for service, history in daily_counts.items():
        coefficients = np.linalg.lstsq(design_matrix[:35], history)[0]
        expected += [
            {
                "service": service,
                "forecast_date": date(2025, 3, 1) + timedelta(day),
                "forecast_logs": round(
                    max(float(design_matrix[day] @ coefficients), 0), 4
                ),
                "trend_per_day": round(float(coefficients[-1]), 4),
            }
            for day in range(35, 42)
        ]
    assert_same_rows(queries.volume_forecast(spark, data_dir), expected)


def test_classifier_halves_baseline_brier_score_on_holdout(spark, sample_dir):
    logs = read_stored_rows(sample_dir)
    split_time = datetime(2025, 3, 29, tzinfo=UTC)
    base_rate = np.mean(
        [is_error(row) for row in logs if row["timestamp"] < split_time]
    )
    holdout = [row for row in logs if row["timestamp"] >= split_time]
    scored = {
        row["message"]: row
        for row in collect_rows(queries.error_classifier(spark, sample_dir))
    }
    assert {m: row["logs"] for m, row in scored.items()} == Counter(
        r["message"] for r in holdout
    )
    labels = np.array([is_error(row) for row in holdout])
    predictions = np.array(
        [scored[row["message"]]["error_probability"] for row in holdout]
    )
    assert np.mean((predictions - labels) ** 2) <= 0.5 * np.mean(
        (base_rate - labels) ** 2
    )


def test_saved_classifier_handles_long_messages_and_unseen_words(spark, tmp_path):
    prefix = "step done " * 500
    logs = [make_log(message=f"{prefix} {n}") for n in range(30)]
    logs += [
        make_log(message=f"{prefix} {n} refused", log_level="ERROR") for n in range(10)
    ]
    error_classifier.train(create_df(spark, logs)).save(f"{tmp_path}/model")
    new_logs = [
        make_log(message=text) for text in ("", "quite new", f"{prefix} 77 REFUSED")
    ]
    scored_df = error_classifier.score(
        PipelineModel.load(f"{tmp_path}/model"), create_df(spark, new_logs)
    )
    *unseen_probs, refused_prob = [
        p for _, p in values(scored_df, "message", "error_probability")
    ]
    assert refused_prob > 0.9 and all(
        0 <= probability <= 1 for probability in unseen_probs
    )


def test_host_clusters_are_compact_and_deterministic(spark, data_dir):
    logs_by_host = defaultdict(list)
    for row in read_stored_rows(data_dir):
        logs_by_host[row["host"]].append(row)
    expected = [
        {
            "host": host,
            "error_share": np.mean([is_error(row) for row in rows]),
            "debug_share": np.mean([row["log_level"] == "DEBUG" for row in rows]),
            "mean_log_ms": np.mean(np.log1p(durations)),
        }
        for host, rows in logs_by_host.items()
        if host
        and (durations := [d for row in rows if (d := row["response_duration_ms"]) > 0])
    ]
    actual = collect_rows(queries.host_clusters(spark, data_dir))
    assert_same_rows(expected, actual)
    assert_same_rows(queries.host_clusters(spark, data_dir), actual)

    points = np.array(
        [[row[feature] for feature in host_clusters.FEATURE_COLUMNS] for row in actual]
    )
    points = (points - points.mean(0)) / np.where(points.std(0) > 0, points.std(0), 1)
    labels = np.array([row["cluster_no"] for row in actual])
    assert set(labels) == set(range(min(4, len(np.unique(points, axis=0)))))
    centroids = np.array(
        [points[labels == label].mean(0) for label in sorted(set(labels))]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(2)
    assert np.mean(squared_distances.argmin(1) == labels) >= 0.95
    assert (
        squared_distances[np.arange(len(labels)), labels].sum()
        <= 0.6 * (points**2).sum()
    )


def test_hosts_with_identical_features_share_a_cluster(spark):
    logs = [make_log(host=host, response_duration_ms=9.0) for host in "abcde"]
    logs += [make_log(host="e", log_level="FATAL"), make_log(host="untimed")]
    actual_df = host_clusters.cluster_hosts(create_df(spark, logs))
    assert values(actual_df, "host", "cluster_no") == [
        *((host, 0) for host in "abcd"),
        ("e", 1),
    ]


def test_clustering_warns_when_max_spread_is_exceeded(spark):
    logs_df = create_df(
        spark, [make_log(host=f"h{n}", response_duration_ms=2.0**n) for n in range(9)]
    )
    with pytest.warns(host_clusters.ClusterConvergenceWarning, match="of the variance"):
        actual_df = host_clusters.cluster_hosts(
            logs_df, clusters=2, max_spread=0.01, max_starts=2
        )
    assert set(values(actual_df, "cluster_no")) == {0, 1}


def test_existing_templates_match_new_parameter_values(spark):
    names = ["ada", "bo", "cy", "di", "ed"]
    known_templates = templates.learn_templates(
        create_df(spark, [make_log(message=f"user {name} logged in") for name in names])
    )
    new_logs_df = create_df(
        spark,
        [make_log(message="user zoe logged in"), make_log(message="user zoe went out")],
    )
    assigned_df = templates.assign_templates(
        new_logs_df, templates.extend_templates(known_templates, new_logs_df)
    )
    assert values(assigned_df, "message", "template", "parameters") == [
        ("user zoe logged in", "user <*> logged in", ["zoe"]),
        ("user zoe went out", None, None),
    ]


def test_recovers_templates_from_synthetic_messages(spark):
    choice = random.Random(3).choice
    names = ["ada", "bo", "cy", "di", "ed", "flo"]
    entities = ["cart", "order", "user", "заказ"]
    message_factories = {
        "user <*> opened <*> <*>": lambda n: f"user {choice(names)} opened {choice(entities)} {n}",
        "cache miss for <*>:<*>": lambda n: f"cache miss for {choice(entities)}:{n:x}0",
        "cannot load <*>": lambda n: f"cannot load {choice(entities)}"
        + "\n\tat a.b(c:1)" * n,
        "connection opened": lambda n: "connection opened",
        "connection closed": lambda n: "connection closed",
        "?!": lambda n: "?!",
        "": lambda n: "",
    }
    logs_df = create_df(
        spark,
        [
            make_log(message=factory(n), service=t)
            for t, factory in message_factories.items()
            for n in [*range(1, 60), 5000]
        ],
    )
    assigned_df = templates.assign_templates(
        logs_df, templates.learn_templates(logs_df)
    )
    assert set(values(assigned_df, "service", "template")) == {
        (t, t) for t in message_factories
    }
    assert values(templates.catalog(assigned_df), "template", "logs") == [
        (template, 60) for template in sorted(message_factories)
    ]


def test_template_and_parameters_reconstruct_message(spark, data_dir):
    assigned = collect_rows(queries.mine_message_templates(spark, data_dir))
    assert sorted(r["message"] for r in assigned) == sorted(
        r["message"] for r in read_stored_rows(data_dir)
    )
    for row in assigned:
        parts = zip(
            row["template"].split(templates.PLACEHOLDER),
            [*json.loads(row["parameters"]), ""],
        )
        rendered = "".join(literal + parameter for literal, parameter in parts)
        assert rendered + row["stack_trace"] == row["message"]
    template_counts = Counter(row["template"] for row in assigned)
    assert len(template_counts) < 70
    catalog_df = queries.template_catalog(spark, data_dir)
    assert values(catalog_df, "template", "logs") == sorted(template_counts.items())


def test_detects_injected_faults_and_separates_unrelated_incidents(spark):
    # Each fault is (active hours within two days of traffic, conditions the affected logs match).
    faults = [
        (range(4, 6), {"service=api"}),
        (range(6, 7), {"service=db"}),
        (range(12, 13), {"host=h1"}),
        (range(20, 22), {"service=web", "version=2"}),
        (range(21, 23), {"service=api", "region=west"}),
        (range(30, 31), {"service=db", "host=h2"}),
        (range(30, 31), {"service=db", "region=east"}),
        (range(36, 37), {"service=web", "region=west", "version=1"}),
    ]
    dimensions = {"service": ["api", "db", "web"], "host": ["h1", "h2", "h3"]}
    dimensions |= {"version": ["1", "2"], "region": ["east", "west"]}
    rng, logs = random.Random(5), []
    for step in range(48 * 900):
        fields = {name: rng.choice(options) for name, options in dimensions.items()}
        conditions = {f"{name}={value}" for name, value in fields.items()}
        is_faulty = any(
            step // 900 in hours and required <= conditions
            for hours, required in faults
        )
        level = "ERROR" if rng.random() < (0.8 if is_faulty else 0.02) else "INFO"
        attrs = {
            "service.version": fields.pop("version"),
            "region": fields.pop("region"),
        }
        fields |= {"environment": "prod", "attrs": attrs}
        logs.append(make_log(timestamp=at(seconds=4 * step), log_level=level, **fields))
    incidents = defaultdict(set)
    for row in collect_rows(root_causes.rank_causes(create_df(spark, logs))):
        hour = round((row["started_at"] - at()) / timedelta(hours=1))
        incidents[row["incident"]].add((hour, row["service"], row["condition"]))
    assert [incidents[name] for name in sorted(incidents)] == [
        {(4, "api", "")},
        {(6, "db", "")},
        {(12, service, "host=h1") for service in dimensions["service"]},
        {(20, "web", "version=2")},
        {(21, "api", "region=west")},
        {(30, "db", "host=h2"), (30, "db", "region=east")},
        {(36, "web", "region=west and version=1")},
    ]


def test_caller_error_burst_is_attributed_to_failing_dependency(spark):
    logs = []
    for step in range(3000):
        level = "ERROR" if step % 2 and step // 300 == 4 or step % 97 == 0 else "INFO"
        common_fields = {"timestamp": at(seconds=6 * step), "log_level": level}
        parent_span = {"traceId": f"t{step}", "spanId": "a"}
        logs.append(make_log(service="web", attrs=parent_span, **common_fields))
        if step % 2:
            child_span = parent_span | {"spanId": "b", "parentSpanId": "a"}
            logs.append(make_log(service="db", attrs=child_span, **common_fields))
    ranked_df = root_causes.rank_causes(create_df(spark, logs))
    assert values(ranked_df, "incident", "service", "kind", "condition") == [
        ("2025-04-02 14:00:00 db", "db", "service", ""),
        ("2025-04-02 14:00:00 db", "web", "called service", "calls=db"),
    ]


@pytest.mark.parametrize(
    ("query", "dataset"),
    [
        (queries.incident_root_causes, STORED_LOGS),
        (queries.fleet_root_causes, INCIDENT_LOGS),
    ],
)
def test_sample_root_causes_are_ranked_with_correct_counts(
    spark, sample_dir, query, dataset
):
    logs = read_stored_rows(sample_dir, dataset)
    ranking = collect_rows(
        query(spark, sample_dir).orderBy("started_at", "service", "place")
    )
    assert ranking
    for row, next_row in pairwise(ranking):
        assert next_row["place"] == 1 or next_row["score"] <= row["score"]
    for row in ranking:
        service_logs = [log for log in logs if log["service"] == row["service"]]
        burst_logs = [
            log
            for log in service_logs
            if row["started_at"] <= log["timestamp"] < row["ended_at"]
        ]
        assert (row["burst_logs"], row["burst_errors"]) == (
            len(burst_logs),
            sum(map(is_error, burst_logs)),
        )
        assert (
            row["expected_errors"] < row["errors"] <= row["logs"] <= row["burst_logs"]
        )
        if (row["kind"], row["place"]) == ("service", 1):
            assert (row["logs"], row["errors"]) == (
                row["burst_logs"],
                row["burst_errors"],
            )
