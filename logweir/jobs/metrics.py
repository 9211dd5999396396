"""Render gateway and writer counters in the Prometheus text format for a textfile collector."""

from __future__ import annotations

from pyspark.sql import SparkSession

from logweir.jobs.gateway import request_totals
from logweir.streaming.writer import read_flush_log

# Each flush logs one row per topic, all with the same timestamp.
_WRITER_COUNTERS = {
    "events_written": "sum(events_written)",
    "batches_flushed": "count(DISTINCT flush_no, flushed_at) FILTER (WHERE events_written > 0)",
    "decode_errors": "sum(decode_errors)",
    "write_errors": "count(DISTINCT flush_no, flushed_at) FILTER (WHERE write_errors > 0)",
}


def _format_counter(name: str, samples: dict[str, int]) -> str:
    metric = f"logweir_{name}_total"
    lines = [f"{metric}{labels} {value}\n" for labels, value in sorted(samples.items())]
    return f"# TYPE {metric} counter\n{''.join(lines)}"


def gateway_metrics(spark: SparkSession, counters: str) -> str:
    """Render requests by protocol and result; accepted events and publish failures by protocol."""
    rows = request_totals(spark, counters).collect()
    requests = {
        f'{{protocol="{r.protocol}",result="{r.result}"}}': r.requests for r in rows
    }
    text = _format_counter("gateway_requests", requests)
    for name, result in (("events", "ok"), ("publish_failures", "error")):
        samples = {
            f'{{protocol="{r.protocol}"}}': r[name] for r in rows if r.result == result
        }
        text += _format_counter(f"gateway_{name}", samples)
    return text


def writer_metrics(spark: SparkSession, flush_log: str) -> str:
    """Render events written, batches flushed, decode errors and write errors across all topics."""
    totals = (
        read_flush_log(spark, flush_log).selectExpr(*_WRITER_COUNTERS.values()).first()
    )
    pairs = zip(_WRITER_COUNTERS, totals)
    return "".join(
        _format_counter(f"writer_{name}", {"": value or 0}) for name, value in pairs
    )
