"""Per-service log volume baselines, anomaly detection and forecasts."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame

from logweir.functions.events import HOUR, LOG_DATE
from logweir.operators.filters import LogFilter
from logweir.operators.frames import derive, summarize


def _filter_date_range(logs: DataFrame, start_date: date, days: int) -> DataFrame:
    start = datetime.combine(start_date, time())
    return LogFilter(start, start + timedelta(days=days)).apply(logs)


def _count_hourly_logs(logs: DataFrame, start_date: date, days: int) -> DataFrame:
    keys = ["service", f"{HOUR} AS bucket"]
    return summarize(_filter_date_range(logs, start_date, days), keys, logs="count(*)")


def learn_baselines(logs: DataFrame, start_date: date, days: int) -> DataFrame:
    """Compute the mean (`expected`) and `spread` of hourly volume per service and `hour_of_day`.

    Hours without logs count as 0. `spread` is the population standard deviation, floored at 1 so
    that a single log from a low-volume service is not flagged as an anomaly.
    """
    moments = summarize(
        _count_hourly_logs(logs, start_date, days),
        ["service", "hour(bucket) AS hour_of_day"],
        total="cast(sum(logs) AS decimal(18,0))",
        squares="sum(cast(logs AS decimal(14,0)) * cast(logs AS decimal(14,0)))",
    )
    profiles = summarize(
        moments,
        ["service"],
        profile="map_from_entries(collect_list(struct(hour_of_day, struct(total, squares))))",
    )
    service_hours = profiles.selectExpr("*", "explode(sequence(0, 23)) AS hour_of_day")
    scaled_variance = f"double({days:d} * seen.squares - seen.total * seen.total)"
    return derive(service_hours, seen="profile[hour_of_day]").selectExpr(
        "service",
        "hour_of_day",
        f"coalesce(double(seen.total) / {days:d}, 0D) AS expected",
        f"greatest(sqrt({scaled_variance}) / {days:d}, 1D) AS spread",
    )


def detect_anomalies(
    logs: DataFrame,
    baselines: DataFrame,
    start_date: date,
    days: int,
    threshold: float = 3.0,
) -> DataFrame:
    """Return hours, including empty ones, whose absolute volume z-score is at least `threshold`."""
    service_hours = derive(
        baselines, day_no=f"explode(sequence(0, {days - 1:d}))"
    ).transform(
        derive,
        bucket=f"timestampadd(HOUR, 24 * day_no + hour_of_day, timestamp '{start_date}')",
    )
    return (
        service_hours.join(
            _count_hourly_logs(logs, start_date, days), ["service", "bucket"], "left"
        )
        .selectExpr(
            "service", "bucket", "coalesce(logs, 0) AS logs", "expected", "spread"
        )
        .transform(derive, score="(logs - expected) / spread")
        .where(f"abs(round(score, 6)) >= {threshold:f}")
    )


def forecast_daily_volume(logs: DataFrame, start_date: date, weeks: int) -> DataFrame:
    """Forecast each service's daily volume for the week following `weeks` full weeks of history.

    The model is a least-squares fit with one intercept per weekday and a shared slope. Over full
    weeks it has a closed form: the slope weights each day by its week's offset from the middle
    week, and each weekday's line passes through that weekday's mean. Days without logs contribute
    nothing to either sum, so they do not need to be zero-filled.
    """
    if weeks < 2:
        raise ValueError("a trend needs at least two weeks of history")
    middle_week = (weeks - 1) / 2
    sum_squared_offsets = 7 * sum(
        (7 * (week - middle_week)) ** 2 for week in range(weeks)
    )
    daily_counts = summarize(
        _filter_date_range(logs, start_date, 7 * weeks),
        ["service", f"datediff({LOG_DATE}, date '{start_date}') AS day_no"],
        logs="count(*)",
    )
    mean_exprs = ", ".join(
        f"sum(if(day_no % 7 = {day}, logs, 0)) / {weeks}" for day in range(7)
    )
    coefficients = summarize(
        daily_counts,
        ["service"],
        slope=f"sum(7 * (day_no div 7 - {middle_week}D) * logs) / {sum_squared_offsets}D",
        weekday_means=f"array({mean_exprs})",
    )
    return coefficients.selectExpr(
        "*", "posexplode(weekday_means) AS (day, mean)"
    ).selectExpr(
        "service",
        f"date_add(date '{start_date}', {7 * weeks} + day) AS forecast_date",
        f"round(greatest(mean + slope * {7 * (weeks - middle_week)}D, 0D), 4) AS forecast_logs",
        "round(slope, 4) AS trend_per_day",
    )
