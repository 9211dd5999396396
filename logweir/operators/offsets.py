"""Consumer offset tracking for topic partitions."""

from __future__ import annotations

import math
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.operators.frames import derive, materialize, summarize
from logweir.schema import PARTITION_KEY, RECORD_KEY

_GROUP_PARTITION = ["group_name", *PARTITION_KEY]


def require_record_keys(deliveries: DataFrame) -> DataFrame:
    """Add lazy checks that fail the job when a null topic, partition or offset is read."""
    null_checks = {
        n: f"coalesce({n}, raise_error('a delivery has no {n}'))" for n in RECORD_KEY
    }
    return derive(deliveries, **null_checks)


def deduplicate_records(deliveries: DataFrame) -> DataFrame:
    """Deduplicate by record key and count `deliveries`. Assumes redeliveries are exact copies."""
    value_aggs = {
        name: f"any_value({name})"
        for name in deliveries.columns
        if name not in RECORD_KEY
    }
    return summarize(
        require_record_keys(deliveries), RECORD_KEY, **value_aggs, deliveries="count(*)"
    )


def split_offset_ranges(deliveries: DataFrame, batch_size: int) -> list[Column]:
    """Return predicates that split offsets into ascending ranges of about `batch_size` deliveries.

    The ranges are the same for every partition, so a scan can skip files outside its range. All
    deliveries of a record fall into the same range.
    """
    if batch_size < 1:
        raise ValueError("a stretch has at least one record")
    validated = require_record_keys(deliveries)
    boundaries = set()
    num_ranges = math.ceil(
        validated.selectExpr("count(offset_no)").first()[0] / batch_size
    )
    if num_ranges > 1:
        fractions = [i / num_ranges for i in range(1, num_ranges)]
        boundaries.update(
            validated.select(
                F.approx_percentile("offset_no", fractions, 100 * num_ranges)
            ).first()[0]
        )
    bounds = [-(2**63) - 1, *sorted(boundaries | {2**63 - 1})]
    return [
        F.col("offset_no").between(lower + 1, upper)
        for lower, upper in pairwise(bounds)
    ]


def positions(commits: DataFrame) -> DataFrame:
    """Return the latest commit per group and partition, even if it rewinds the offset."""
    latest = summarize(
        commits, _GROUP_PARTITION, last="max(struct(committed_at, next_offset))"
    )
    return latest.selectExpr(
        *_GROUP_PARTITION, "last.next_offset AS committed_offset", "last.committed_at"
    )


def filter_unconsumed(deliveries: DataFrame, group_positions: DataFrame) -> DataFrame:
    """Keep deliveries at or after one group's committed offset, or in partitions with no commit."""
    start_offsets = group_positions.select(*PARTITION_KEY, "committed_offset")
    return (
        require_record_keys(deliveries)
        .join(start_offsets, list(PARTITION_KEY), "left")
        .where("committed_offset IS NULL OR offset_no >= committed_offset")
        .drop("committed_offset")
    )


def consumer_lag(deliveries: DataFrame, commits: DataFrame) -> DataFrame:
    """Return the pending record count and oldest pending timestamp per group and partition.

    Only unread records are aggregated per group, and only where the group has a commit. A group
    without a commit falls back to the partition totals.
    """
    committed = materialize(positions(commits).drop("committed_at"))
    records = summarize(deliveries, RECORD_KEY, appended_at="min(appended_at)")
    partition_totals = summarize(
        records,
        PARTITION_KEY,
        end_offset="max(offset_no) + 1",
        records="count(*)",
        oldest_at="min(appended_at)",
    )
    unread = summarize(
        records.join(committed, list(PARTITION_KEY)).where(
            "offset_no >= committed_offset"
        ),
        _GROUP_PARTITION,
        unread="count(*)",
        oldest_unread_at="min(appended_at)",
    )
    groups = committed.agg(F.collect_set("group_name")).scalar()
    return (
        partition_totals.withColumn("group_names", groups)
        .selectExpr("*", "explode(group_names) AS group_name")
        .join(committed, _GROUP_PARTITION, "left")
        .join(unread, _GROUP_PARTITION, "left")
        .selectExpr(
            *_GROUP_PARTITION,
            "committed_offset",
            "end_offset",
            "if(committed_offset IS NULL, records, coalesce(unread, 0)) AS pending",
            "if(committed_offset IS NULL, oldest_at, oldest_unread_at) AS oldest_pending_at",
        )
    )


def build_offset_bitmaps(deliveries: DataFrame) -> DataFrame:
    """Aggregate deliveries into mergeable bitmaps: one bit per offset, 64 offsets per row."""
    return summarize(
        deliveries,
        [*PARTITION_KEY, "shiftright(offset_no, 6) AS word_no"],
        seen="bit_or(shiftleft(1L, int(offset_no & 63)))",
        deliveries="count(*)",
        first_offset="min(offset_no)",
        last_offset="max(offset_no)",
        payload_bytes="sum(coalesce(octet_length(payload), 0))",
    )


def consumed_per_partition(bitmaps: DataFrame) -> DataFrame:
    """Merge `build_offset_bitmaps` rows into exact partition totals, regardless of batching."""
    totals = {
        "deliveries": "sum(deliveries)",
        "first_offset": "min(first_offset)",
        "last_offset": "max(last_offset)",
        "payload_bytes": "sum(payload_bytes)",
    }
    merged = summarize(
        bitmaps, [*PARTITION_KEY, "word_no"], seen="bit_or(seen)", **totals
    )
    return summarize(
        merged, PARTITION_KEY, records="sum(bit_count(seen))", **totals
    ).selectExpr(
        *PARTITION_KEY,
        "deliveries",
        "records",
        "first_offset",
        "last_offset",
        "last_offset - first_offset + 1 - records AS skipped_offsets",
        "payload_bytes",
    )
