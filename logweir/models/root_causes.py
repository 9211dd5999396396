"""Detect error bursts per service and identify the root causes of their excess errors.

Both steps use the binomial log-likelihood ratio (LLR) of the observed errors against the service's
baseline error rate. A burst's first cause is the candidate that best separates its failing logs
from the rest, or the whole service if no split outweighs its complexity penalty. The logs explained
by that cause are then removed, and the search repeats on the remainder.

Bursts from different services are grouped into one incident only if they overlap in time and share
a cause, or if one service's calls to the other fail.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from logweir.functions.events import ERROR_COUNT, IS_ERROR, TRACE_ID, percent
from logweir.functions.otlp import FIELD_KEYS
from logweir.functions.text import one_of
from logweir.functions.times import window_start
from logweir.operators.frames import derive, materialize, summarize, union_all
from logweir.operators.graphs import connected_components
from logweir.operators.timelines import MIN_ERRORS, group_consecutive_windows

# Minimum lift over the service's baseline error rate, and minimum LLR, for an anomalous window.
MIN_LIFT = 3.0
WINDOW_EVIDENCE = 3.0
# Minimum total LLR for consecutive anomalous windows to form a burst. Each cause after a burst's
# first must reach the same threshold.
BURST_EVIDENCE = 10.0
# Score penalty per condition in a candidate cause, to correct for multiple comparisons.
CONDITION_PENALTY = 4.0

# Attributes that identify a single call, or that duplicate a column or another condition type.
_IGNORED_KEYS = (
    "traceId",
    "spanId",
    "parentSpanId",
    "service.version",
    *(key for keys in FIELD_KEYS.values() for key in keys),
)

_CONDITIONS = f"""sort_array(array_distinct(array_compact(concat(
    transform(
        filter(map_entries(attrs), e -> e.value <> '' AND NOT {one_of("e.key", _IGNORED_KEYS)}),
        e -> e.key || '=' || e.value),
    transform(coalesce(failed_callees, array()), callee -> 'calls=' || callee),
    array(
        'host=' || nullif(host, ''),
        'version=' || nullif(attrs['service.version'], ''),
        'environment=' || nullif(environment, ''))))))"""

# A log's candidate causes: the whole service (empty array), each condition and each condition pair.
_CANDIDATES = """array(slice(conditions, 1, 0)) || flatten(transform(conditions, (one, i) ->
    transform(slice(conditions, i + 1, size(conditions)),
        other -> array_distinct(array(one, other)))))"""

_CAUSE_TYPE = """CASE WHEN size(suspect) = 0 THEN 'service' WHEN size(suspect) = 2 THEN 'combination'
    WHEN startswith(suspect[0], 'host=') THEN 'host'
    WHEN startswith(suspect[0], 'version=') THEN 'release'
    WHEN startswith(suspect[0], 'calls=') THEN 'called service' ELSE 'attribute' END"""


def _log_likelihood_ratio(errors: str = "errors", logs: str = "logs") -> str:
    expected = f"({logs} * usual_share)"
    non_errors = f"({logs} - {errors})"
    return f"""if({errors} <= {expected}, 0D, {errors} * ln({errors} / {expected})
        + if({non_errors} = 0, 0D, {non_errors} * ln({non_errors} / ({logs} - {expected}))))"""


def _compute_baseline_error_rates(window_counts: DataFrame) -> DataFrame:
    """Return each service's median error rate, floored at the pooled rate of all normal windows."""
    medians = materialize(
        summarize(window_counts, ["service"], own="median(errors / logs)")
    )
    normal_windows = window_counts.join(medians, "service").where(
        f"errors <= greatest({MIN_ERRORS}, {MIN_LIFT} * own * logs)"
    )
    pooled_rate = normal_windows.selectExpr(
        "(sum(errors) + 0.5D) / (sum(logs) + 1)"
    ).scalar()
    return medians.withColumn("calm", pooled_rate).selectExpr(
        "service", "least(greatest(own, calm), 0.99D) AS usual_share"
    )


def _detect_burst_windows(window_counts: DataFrame, window_seconds: int) -> DataFrame:
    """Return one row per service and window within a burst, tagged with its `burst` id."""
    anomalous_windows = (
        derive(
            window_counts.join(
                materialize(_compute_baseline_error_rates(window_counts)), "service"
            ),
            evidence=_log_likelihood_ratio(),
        )
        .where(f"errors >= greatest({MIN_ERRORS}, {MIN_LIFT} * logs * usual_share)")
        .where(f"evidence >= {WINDOW_EVIDENCE}")
    )
    over_clause = "OVER (PARTITION BY service, run_no)"
    runs = group_consecutive_windows(
        anomalous_windows, window_seconds, ["service"]
    ).selectExpr(
        "service",
        "window_start",
        "usual_share",
        f"sum(evidence) {over_clause} AS evidence",
        f"min(window_start) {over_clause} AS started_at",
        f"timestampadd(SECOND, {window_seconds}, max(window_start) {over_clause}) AS ended_at",
        f"sum(logs) {over_clause} AS burst_logs",
        f"sum(errors) {over_clause} AS burst_errors",
    )
    return derive(
        runs.where(f"evidence >= {BURST_EVIDENCE}"),
        burst="started_at || ' ' || service",
    )


def _count_logs_by_conditions(logs: DataFrame, bursts: DataFrame) -> DataFrame:
    """Count each burst's logs and errors, grouped by the `conditions` they match.

    A log matches 'calls=<service>' if one of its downstream calls failed during a burst of that
    service.
    """
    spans = derive(
        logs.join(bursts, ["service", "window_start"]),
        trace=TRACE_ID,
        span="attrs['spanId']",
    )
    failed_calls = summarize(
        spans.where(f"{IS_ERROR} AND trace IS NOT NULL"),
        ["trace", "nullif(attrs['parentSpanId'], '') AS span"],
        callees="collect_set(service)",
    )
    spans_with_callees = spans.join(
        materialize(failed_calls), ["trace", "span"], "left"
    )
    return summarize(
        derive(spans_with_callees, failed_callees="array_remove(callees, service)"),
        ["burst", "usual_share", f"{_CONDITIONS} AS conditions"],
        logs="count(*)",
        errors=ERROR_COUNT,
    )


def _select_best_candidates(condition_counts: DataFrame) -> DataFrame:
    """Return each burst's best split candidate (`suspect`) with its `logs`, `errors` and `score`."""
    aggs = {"logs": "sum(logs)", "errors": "sum(errors)"}
    totals = summarize(
        condition_counts,
        ["burst"],
        **{f"all_{name}": expr for name, expr in aggs.items()},
    )
    exploded = derive(condition_counts, suspect=f"explode({_CANDIDATES})")
    candidates = summarize(exploded, ["burst", "usual_share", "suspect"], **aggs)
    scored = derive(
        candidates.join(materialize(totals), "burst").where(
            "errors / logs >= all_errors / all_logs"
        ),
        score=f"round({_log_likelihood_ratio()} - {CONDITION_PENALTY} * size(suspect), 6)",
        others=f"round({_log_likelihood_ratio('(all_errors - errors)', '(all_logs - logs)')}, 6)",
    )
    best_expr = (
        "min_by(struct(suspect, logs, errors, score), struct(-score - others, suspect))"
    )
    return summarize(scored, ["burst"], best=best_expr).select("burst", "best.*")


def _find_causes(remaining_counts: DataFrame) -> DataFrame:
    """Greedily select each burst's causes. Those after the first must reach `BURST_EVIDENCE`."""
    causes_by_pass = [materialize(_select_best_candidates(remaining_counts))]
    while not causes_by_pass[-1].where("size(suspect) > 0").isEmpty():
        counts_with_cause = remaining_counts.join(
            causes_by_pass[-1].select("burst", "suspect"), "burst"
        )
        remaining_counts = materialize(
            counts_with_cause.where("size(array_except(suspect, conditions)) > 0").drop(
                "suspect"
            )
        )
        causes_by_pass.append(
            materialize(
                _select_best_candidates(remaining_counts).where(
                    f"score >= {BURST_EVIDENCE}"
                )
            )
        )
    return union_all(causes_by_pass)


def _group_bursts_into_incidents(
    causes: DataFrame, condition_counts: DataFrame, bursts: DataFrame
) -> DataFrame:
    """Map each `burst` connected to an earlier one to the first burst of its `incident`."""
    # Exclude versions: they are service-specific, while hosts and attributes are shared.
    cause_keys = causes.selectExpr("burst", "explode(suspect) AS tie").where(
        "tie NOT LIKE 'version=%'"
    )
    error_keys = condition_counts.where("errors > 0").selectExpr(
        "burst", "explode(conditions) AS tie"
    )
    callee_keys = bursts.selectExpr("burst", "'calls=' || service AS tie")
    join_keys = union_all(
        [cause_keys, error_keys.where("tie LIKE 'calls=%'"), callee_keys]
    ).distinct()
    keyed_windows = materialize(
        join_keys.join(bursts.select("burst", "window_start"), "burst")
    )
    earliest_bursts = materialize(
        summarize(keyed_windows, ["window_start", "tie"], label="min(burst)")
    )
    edges = keyed_windows.join(earliest_bursts, ["window_start", "tie"]).where(
        "label < burst"
    )
    components = connected_components(
        edges.selectExpr("burst AS node", "label").distinct()
    )
    return components.selectExpr("node AS burst", "label AS incident")


def rank_causes(
    logs: DataFrame, window: timedelta = timedelta(minutes=15)
) -> DataFrame:
    """Return one row per cause of each service's error bursts, ranked by descending score.

    A cause is the whole service, a host, a release, an attribute, a downstream service, or a pair
    of such conditions. Its `logs` and `errors` exclude those attributed to previously found causes,
    and `explained_pct` is its percentage of the burst's excess errors. `incident` identifies a
    group of related bursts by the start time and service of the earliest one.
    """
    window_seconds = int(window.total_seconds())
    logs = derive(logs, window_start=window_start("timestamp", window_seconds))
    window_counts = materialize(
        summarize(
            logs, ["service", "window_start"], logs="count(*)", errors=ERROR_COUNT
        )
    )
    bursts = materialize(_detect_burst_windows(window_counts, window_seconds))
    condition_counts = materialize(_count_logs_by_conditions(logs, bursts))
    causes = _find_causes(condition_counts)
    over_clause = "OVER (PARTITION BY burst ORDER BY score DESC, suspect)"
    ranked = derive(
        causes.join(bursts.where("window_start = started_at"), "burst"),
        place=f"row_number() {over_clause}",
        whole=f"size(first(suspect) {over_clause}) = 0",
    )
    # If the top cause is service-wide, it subsumes all narrower causes.
    ranked = derive(
        ranked.where("place = 1 OR NOT whole"),
        logs="if(whole, burst_logs, logs)",
        errors="if(whole, burst_errors, errors)",
        score=f"if(whole, round({_log_likelihood_ratio('burst_errors', 'burst_logs')}, 6), score)",
    )
    excess_errors = "(errors - logs * usual_share)"
    explained_pct = percent(
        excess_errors,
        f"greatest(burst_errors - burst_logs * usual_share, {excess_errors})",
    )
    return ranked.join(
        _group_bursts_into_incidents(ranked, condition_counts, bursts), "burst", "left"
    ).selectExpr(
        "coalesce(incident, burst) AS incident",
        "service",
        "started_at",
        "ended_at",
        "burst_logs",
        "burst_errors",
        "place",
        f"{_CAUSE_TYPE} AS kind",
        "array_join(suspect, ' and ') AS condition",
        "logs",
        "errors",
        "round(logs * usual_share, 6) AS expected_errors",
        f"round({explained_pct}, 4) AS explained_pct",
        "score",
    )
