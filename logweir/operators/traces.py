"""Reconstruct call trees and requests from the trace attributes and request IDs in logs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from logweir.functions.events import ERROR_COUNT, HAS_REQUEST, IS_ERROR, TRACE_ID
from logweir.operators import graphs
from logweir.operators.frames import derive, materialize, summarize


def spans(logs: DataFrame) -> DataFrame:
    """Return one row per `trace_id` and `span_id`, with its `service`, `parent_id` and `failed`.

    Conflicting services or parents resolve to the minimum value. A self-referencing `parent_id`
    is set to null.
    """
    span_logs = logs.selectExpr(
        f"{TRACE_ID} AS trace_id",
        "attrs['spanId'] AS span_id",
        "nullif(attrs['parentSpanId'], '') AS parent_id",
        "service",
        "log_level",
    ).where("trace_id IS NOT NULL AND span_id <> ''")
    merged = summarize(
        span_logs,
        ["trace_id", "span_id"],
        service="min(service)",
        parent_id="min(parent_id)",
        failed=f"bool_or({IS_ERROR})",
    )
    return derive(merged, parent_id="nullif(parent_id, span_id)")


def _count_calls(logs: DataFrame) -> DataFrame:
    """Count calls per parent span and callee, aggregating before the join to avoid hot keys."""
    all_spans = materialize(spans(logs))
    children = summarize(
        all_spans.where("parent_id IS NOT NULL"),
        ["trace_id", "parent_id", "service AS callee"],
        calls="count(*)",
        failed_calls="count_if(failed)",
    )
    parents = all_spans.selectExpr(
        "trace_id", "span_id AS parent_id", "service AS caller"
    )
    return children.join(parents, ["trace_id", "parent_id"])


def call_graph(logs: DataFrame) -> DataFrame:
    """Count calls, failed calls and distinct traces for each caller and callee service pair."""
    return summarize(
        _count_calls(logs),
        ["caller", "callee"],
        calls="sum(calls)",
        failed_calls="sum(failed_calls)",
        traces="count(DISTINCT trace_id)",
    )


def blast_radius(logs: DataFrame) -> DataFrame:
    """Return every direct or transitive `dependent` of each service, with its minimum `hops`."""
    paths = graphs.shortest_path_lengths(
        _count_calls(logs).selectExpr("caller AS source", "callee AS target")
    )
    return paths.selectExpr("target AS service", "source AS dependent", "hops")


def span_depths(logs: DataFrame) -> DataFrame:
    """Return each span's root and depth, flagged as `orphaned` if the root's parent is missing."""
    nodes = spans(logs).selectExpr(
        "trace_id AS tree", "span_id AS node", "parent_id AS parent"
    )
    return graphs.find_forest_roots(nodes).selectExpr(
        "tree AS trace_id",
        "node AS span_id",
        "root AS root_span_id",
        "depth",
        "orphaned",
    )


def correlation_groups(logs: DataFrame) -> DataFrame:
    """Assign requests to connected components based on shared traces, and add group totals.

    Each request is linked only to the minimum request ID in its trace, avoiding pairwise edges.
    """
    request_traces = materialize(
        summarize(
            logs.where(HAS_REQUEST),
            ["request_id", f"{TRACE_ID} AS trace_id"],
            logs="count(*)",
            errors=ERROR_COUNT,
        )
    )
    traced_requests = request_traces.where("trace_id IS NOT NULL")
    trace_labels = summarize(
        traced_requests, ["trace_id"], label="min(request_id)", requests="count(*)"
    )
    edges = (
        traced_requests.join(
            materialize(trace_labels.where("requests > 1")), "trace_id"
        )
        .where("request_id > label")
        .selectExpr("request_id AS node", "label")
    )
    components = graphs.connected_components(edges).withColumnRenamed(
        "node", "request_id"
    )

    members = derive(
        request_traces.join(components, "request_id", "left"),
        group_id="coalesce(label, request_id)",
    )
    group_totals = summarize(
        members,
        ["group_id"],
        group_requests="count(DISTINCT request_id)",
        group_logs="sum(logs)",
        group_errors="sum(errors)",
    )
    multi_request_groups = materialize(group_totals.where("group_requests > 1"))
    return summarize(
        members.join(multi_request_groups, "group_id", "left"),
        ["request_id", "group_id"],
        group_requests="coalesce(max(group_requests), 1)",
        group_logs="coalesce(max(group_logs), sum(logs))",
        group_errors="coalesce(max(group_errors), sum(errors))",
    )


def request_summaries(logs: DataFrame) -> DataFrame:
    """Return each request's time range, ordered service path and first failing service.

    Logs are pre-aggregated to one row per request and service, which bounds the collected list.
    """
    service_stats = summarize(
        logs.where(HAS_REQUEST),
        ["request_id", "service"],
        logs="count(*)",
        errors=ERROR_COUNT,
        first_at="min(timestamp)",
        last_at="max(timestamp)",
        failed_at=f"min(timestamp) FILTER (WHERE {IS_ERROR})",
    )
    return summarize(
        service_stats,
        ["request_id"],
        logs="sum(logs)",
        errors="sum(errors)",
        started_at="min(first_at)",
        ended_at="max(last_at)",
        service_path="array_join(sort_array(collect_list(struct(first_at, service))).service, '>')",
        first_error_service="min(if(failed_at IS NULL, NULL, struct(failed_at, service))).service",
    )


def sample_requests(logs: DataFrame, one_in: int = 10, seed: int = 0) -> DataFrame:
    """Keep the logs of all failed requests and 1 in `one_in` others, adding a sampling `weight`.

    Sampling hashes the request ID with the seed, so it is deterministic and a request's logs are
    kept or dropped together.
    """
    logs = logs.where(HAS_REQUEST)
    failed = logs.where(IS_ERROR).selectExpr("request_id", "true AS failed").distinct()
    in_sample = f"pmod(xxhash64({seed:d}L, request_id), {one_in:d}) = 0"
    sampled = logs.join(materialize(failed), "request_id", "left").where(
        f"failed OR {in_sample}"
    )
    return derive(sampled, weight=f"if(failed, 1, {one_in:d})").drop("failed")
