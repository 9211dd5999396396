"""Exact percentiles for groups that are too large for one task.

Spark's `percentile` holds all distinct values of a group in one task's memory. This module first
builds a histogram with a bounded number of narrow logarithmic buckets per group (the `band`
column). Cumulative counts identify the bucket containing each target rank. This often resolves the
value, because the bucket has one distinct value or the rank is its first or last. For the remaining
ranks, a second scan fetches only their buckets and sorts each one independently.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.functions.events import IS_TIMED
from logweir.operators.frames import (
    derive,
    materialize,
    combine_summaries,
    summarize,
    union_all,
)

P50_P95_P99 = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
P95 = {"p95_ms": 0.95}

# Values in one bucket differ by less than 0.02%.
BUCKETS_PER_DOUBLING = 4096

# The second scan uses a broadcast join up to this many unresolved ranks, and a shuffle join above.
MAX_BROADCAST_RANKS = 200_000

# A percentile position is interpolated between two integer ranks.
_RANK_BOUNDS = ("floor", "ceil")

# Adding 1075 makes the log of even the smallest double positive, so buckets sort in value order.
_BUCKET = f"""if(value = 0, 0L,
    bigint(signum(value)) * floor((log2(abs(value)) + 1075) * {BUCKETS_PER_DOUBLING}))"""


def exact_percentiles(
    rows: DataFrame, keys: Sequence[str], value: str, fractions: Mapping[str, float]
) -> DataFrame:
    """Compute each group's `observations` count, `mean`, and one percentile column per fraction.

    Fraction p interpolates linearly at position p * (n - 1) among the n sorted values. Null values
    are ignored, and keys must not be null. Without keys, the result has exactly one row.
    """
    values = rows.selectExpr(*keys, f"double({value}) AS value").where(
        "value IS NOT NULL"
    )
    values = derive(values, band=_BUCKET)
    ranks = {
        f"{name}_{bound}": f"{bound}({fraction!r}D * (observations - 1))"
        for name, fraction in fractions.items()
        for bound in _RANK_BOUNDS
    }
    located = materialize(_locate_ranks(values, keys, ranks))
    unresolved = located.where("value IS NULL").select(
        *keys, "rank_name", "band", "rank_in_band"
    )
    if count := unresolved.count():
        target_ranks = (
            F.broadcast(unresolved) if count <= MAX_BROADCAST_RANKS else unresolved
        )
        located = union_all(
            [located, _resolve_ranks_in_buckets(values, keys, target_ranks)]
        )

    def interpolate(name: str, fraction: float) -> str:
        low, high = (
            f"max(if(rank_name = '{name}_{bound}', value, NULL))"
            for bound in _RANK_BOUNDS
        )
        position = f"({fraction!r}D * (max(observations) - 1))"
        return f"{low} + ({high} - {low}) * ({position} - floor{position})"

    return summarize(
        located,
        keys,
        observations="coalesce(max(observations), 0)",
        mean="max(mean)",
        **{name: interpolate(name, fraction) for name, fraction in fractions.items()},
    )


def _locate_ranks(
    values: DataFrame, keys: Sequence[str], ranks: Mapping[str, str]
) -> DataFrame:
    """Return `band`, `rank_in_band` and `value` (null if unresolved) per group and rank."""
    window_spec = (
        f"PARTITION BY {', '.join(keys)} ORDER BY band" if keys else "ORDER BY band"
    )
    full_window = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    buckets = summarize(
        values,
        [*keys, "band"],
        size="count(*)",
        total="sum(value)",
        least="min(value)",
        greatest="max(value)",
    ).transform(
        derive,
        observations=f"sum(size) {full_window}",
        total=f"sum(total) {full_window}",
        below=f"sum(size) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) - size",
    )
    offsets = ", ".join(f"'{name}', {rank} - below" for name, rank in ranks.items())
    return (
        buckets.selectExpr(
            "*", f"stack({len(ranks)}, {offsets}) AS (rank_name, rank_in_band)"
        )
        .where("rank_in_band BETWEEN 0 AND size - 1")
        .selectExpr(
            *keys,
            "observations",
            "total / observations AS mean",
            "rank_name",
            "band",
            "rank_in_band",
            """CASE WHEN rank_in_band = 0 OR least = greatest THEN least
                WHEN rank_in_band = size - 1 THEN greatest END AS value""",
        )
    )


def _resolve_ranks_in_buckets(
    values: DataFrame, keys: Sequence[str], ranks: DataFrame
) -> DataFrame:
    """Return the `value` at each given rank, aggregating duplicate values before sorting."""
    rank_keys = [*keys, "rank_name", "rank_in_band"]
    counts = summarize(
        values.join(ranks, [*keys, "band"]), [*rank_keys, "value"], copies="count(*)"
    )
    cumulative_window = (
        f"PARTITION BY {', '.join(rank_keys)} ORDER BY value ROWS UNBOUNDED PRECEDING"
    )
    return (
        derive(counts, below=f"sum(copies) OVER ({cumulative_window}) - copies")
        .where("rank_in_band - below BETWEEN 0 AND copies - 1")
        .select(*keys, "rank_name", "value")
    )


def compute_latency_stats(
    logs: DataFrame, keys: Sequence[str], fractions: Mapping[str, float]
) -> DataFrame:
    """Compute the count (`timed`), `avg_ms` and percentiles of positive durations per group."""
    stats = exact_percentiles(
        logs.where(IS_TIMED), keys, "response_duration_ms", fractions
    )
    return stats.withColumnsRenamed({"observations": "timed", "mean": "avg_ms"})


def with_latency(
    summary: DataFrame,
    logs: DataFrame,
    keys: Sequence[str],
    fractions: Mapping[str, float],
) -> DataFrame:
    """Add latency percentiles to a log summary; they are null for groups without durations."""
    return combine_summaries(
        keys,
        summary,
        compute_latency_stats(logs, keys, fractions).drop("timed", "avg_ms"),
    )
