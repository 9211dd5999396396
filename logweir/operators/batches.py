"""Validation of typed events submitted in numbered batches."""

from __future__ import annotations

from pyspark.sql import DataFrame

from logweir.functions.events import normal_level, rejection_reason
from logweir.operators.frames import derive, materialize, summarize


def find_first_invalid_events(events: DataFrame) -> DataFrame:
    """Return the `seq_no` and `reason` of the first invalid event in each batch that has one."""
    invalid_events = derive(events, reason=rejection_reason()).where(
        "reason IS NOT NULL"
    )
    return summarize(
        invalid_events,
        ["batch_no"],
        seq_no="min(seq_no)",
        reason="min_by(reason, seq_no)",
    )


def filter_valid_batches(events: DataFrame, first_invalid: DataFrame) -> DataFrame:
    """Keep only events from batches that contain no invalid event."""
    return (
        _join_first_invalid_event(events, first_invalid)
        .where("fault_at IS NULL")
        .drop("fault_at")
    )


def filter_valid_prefixes(events: DataFrame, first_invalid: DataFrame) -> DataFrame:
    """Keep each batch's events up to, but excluding, its first invalid event."""
    joined = _join_first_invalid_event(events, first_invalid)
    return joined.where("fault_at IS NULL OR seq_no < fault_at").drop("fault_at")


def validate(events: DataFrame) -> DataFrame:
    """Return each event's first failed rule, normalized level and whether its batch is valid."""
    return _join_first_invalid_event(
        events, materialize(find_first_invalid_events(events))
    ).selectExpr(
        "batch_no",
        "seq_no",
        f"{rejection_reason()} AS reason",
        f"{normal_level()} AS normal_level",
        "fault_at IS NULL AS batch_valid",
    )


def _join_first_invalid_event(events: DataFrame, first_invalid: DataFrame) -> DataFrame:
    return events.join(
        first_invalid.selectExpr("batch_no", "seq_no AS fault_at"), "batch_no", "left"
    )
