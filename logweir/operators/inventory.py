"""Log table profiling: storage usage, attributes and duplicate events."""

from __future__ import annotations

from pyspark.sql import DataFrame

from logweir.functions.events import percent
from logweir.operators.frames import derive, materialize, summarize, union_all
from logweir.schema import SCALAR_COLUMNS, TEXT_COLUMNS


def storage_by_service(logs: DataFrame) -> DataFrame:
    """Count logs and UTF-8 text bytes per service and level, with subtotals and a grand total."""
    attrs_text = "concat_ws('', map_keys(attrs), map_values(attrs))"
    row_bytes = " + ".join(
        f"bigint(octet_length({expr}))" for expr in (*TEXT_COLUMNS, attrs_text)
    )
    level_totals = materialize(
        summarize(
            logs,
            ["service", "log_level"],
            logs="count(*)",
            text_bytes=f"sum({row_bytes})",
        )
    )
    aggregations = {
        "logs": "coalesce(sum(logs), 0)",
        "text_bytes": "coalesce(sum(text_bytes), 0)",
    }
    grand_total = summarize(level_totals, [], grain="'all'", **aggregations)
    service_totals = summarize(
        level_totals, ["service"], grain="'service'", **aggregations
    )
    return (
        union_all([derive(level_totals, grain="'level'"), service_totals, grand_total])
        .withColumn("all_bytes", grand_total.select("text_bytes").scalar())
        .selectExpr(
            "grain",
            "coalesce(service, '') AS service",
            "coalesce(log_level, '') AS log_level",
            "logs",
            "text_bytes",
            f"{percent('text_bytes', 'all_bytes')} AS share_pct",
        )
    )


def attribute_catalog(logs: DataFrame) -> DataFrame:
    """Profile each attribute key: usage counts, exact cardinality and most frequent value.

    A single scan pre-aggregates by (key, value) and by (key, service), so a key's logs are never
    collected into one task.
    """
    entries = logs.selectExpr("service", "explode(attrs) AS (attr_key, attr_value)")
    grouping_sets = entries.selectExpr(
        "attr_key", "stack(2, attr_value, NULL, NULL, service) AS (attr_value, service)"
    )
    key_stats = summarize(
        summarize(grouping_sets, grouping_sets.columns, seen="count(*)"),
        ["attr_key"],
        logs="sum(seen) FILTER (WHERE service IS NOT NULL)",
        services="count(service)",
        empty_values="sum(if(attr_value = '', seen, 0))",
        distinct_values="count(attr_value)",
        top="min(struct(-seen AS rarity, attr_value)) FILTER (WHERE attr_value IS NOT NULL)",
    )
    return derive(
        key_stats, top_value="top.attr_value", top_value_logs="-top.rarity"
    ).drop("top")


def deduplicate_events(logs: DataFrame) -> DataFrame:
    """Deduplicate events, keeping the earliest `ingested_at` and an occurrence count (`copies`).

    Logs are duplicates when all 15 event columns are equal, ignoring the order of `attrs` entries.
    """
    events = summarize(
        logs,
        [*SCALAR_COLUMNS, "sort_array(map_entries(attrs)) AS attrs"],
        ingested_at="min(ingested_at)",
        copies="count(*)",
    )
    return derive(events, attrs="map_from_entries(attrs)")
