"""Queries that train and apply models on the stored logs."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from logweir.models import error_classifier as classifier
from logweir.models import root_causes, templates, volume
from logweir.models.host_clusters import cluster_hosts
from logweir.operators.filters import LogFilter
from logweir.operators.frames import materialize
from logweir.session import new_work_folder
from logweir.sources.datasets import INCIDENT_LOGS, STORED_LOGS

HISTORY_START = date(2025, 3, 1)


def volume_anomalies(
    spark: SparkSession,
    data_dir: str,
    first_day: date = HISTORY_START,
    training_days: int = 28,
    scored_days: int = 7,
) -> DataFrame:
    """Fit and store hourly volume baselines per service, then detect anomalies in later hours."""
    logs = STORED_LOGS.load(spark, data_dir)
    fitted_baselines = volume.learn_baselines(logs, first_day, training_days)
    baselines = materialize(fitted_baselines, new_work_folder(spark, "baselines"))
    return volume.detect_anomalies(
        logs, baselines, first_day + timedelta(training_days), scored_days
    )


def volume_forecast(
    spark: SparkSession, data_dir: str, first_day: date = HISTORY_START, weeks: int = 5
) -> DataFrame:
    """Forecast each service's daily volume one week past its history, for capacity planning."""
    return volume.forecast_daily_volume(
        STORED_LOGS.load(spark, data_dir), first_day, weeks
    )


def error_classifier(
    spark: SparkSession, data_dir: str, train_until: datetime = datetime(2025, 3, 29)
) -> DataFrame:
    """Train and save an error classifier on messages before `train_until`, then score the rest."""
    logs = STORED_LOGS.load(spark, data_dir)
    model = classifier.train(LogFilter(time_to=train_until).apply(logs))
    model.save(new_work_folder(spark, "error-model"))
    return classifier.score(model, LogFilter(time_from=train_until).apply(logs))


def host_clusters(spark: SparkSession, data_dir: str, clusters: int = 4) -> DataFrame:
    """Cluster hosts by error rate, debug log ratio and latency."""
    return cluster_hosts(STORED_LOGS.load(spark, data_dir), clusters)


def _with_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    logs = STORED_LOGS.load_spread(spark, data_dir)
    mined_templates = materialize(
        templates.learn_templates(logs), new_work_folder(spark, "templates")
    )
    return templates.assign_templates(logs, mined_templates)


def mine_message_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine and store message templates, then return each log with its template and parameters."""
    return _with_templates(spark, data_dir).selectExpr(
        "timestamp",
        "id",
        "service",
        "log_level",
        "message",
        "template_id",
        "template",
        "to_json(parameters) AS parameters",
        "stack_trace",
    )


def template_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize volume, errors and usage per template to find the noisiest log statements."""
    return templates.catalog(_with_templates(spark, data_dir))


def incident_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service's error bursts with their root causes and associated incidents."""
    return root_causes.rank_causes(STORED_LOGS.load(spark, data_dir))


def fleet_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the `incident_root_causes` analysis on a busy fleet with short, overlapping bursts."""
    return root_causes.rank_causes(
        INCIDENT_LOGS.load(spark, data_dir), timedelta(minutes=5)
    )
