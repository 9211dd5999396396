"""Replay topic records by offset: resume a consumer group, stop at poison records, or merge.

A backlog is loaded in chunks of increasing offsets. This bounds the size of the shuffle and the
temporary files, and a failed job loses only the chunk in progress.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.operators import offsets, payloads
from logweir.operators.frames import derive, materialize, spooled, summarize
from logweir.schema import PARTITION_KEY, RECORD_KEY, RECORD_KEY_FIELDS
from logweir.sources.datasets import OFFSET_COMMITS, empty_dataframe
from logweir.sources.journal import Journal
from logweir.sources.log_table import LogTable
from logweir.sources.quarantine import rejected_records

# Extra columns that a log table needs to be the target of `merge_records`.
PROVENANCE_FIELDS = {**RECORD_KEY_FIELDS, "load_no": "int"}

RECORDS_PER_CHUNK = 50_000_000

_PARTITION_COLUMNS = list(PARTITION_KEY)
_REPORT_FIELDS = {
    **{name: RECORD_KEY_FIELDS[name] for name in _PARTITION_COLUMNS},
    "poison_offset": "bigint",
    "reason": "string",
    "written": "bigint",
    "blocked": "bigint",
    "resume_offset": "bigint",
}


class PartitionsBlocked(RuntimeError):
    """A strict load encountered invalid records. `report` holds the status of each partition."""

    def __init__(self, blocked: int, report: DataFrame) -> None:
        super().__init__(f"an invalid record blocks {blocked} partition(s)")
        self.report = report


class ConsumerGroup:
    """A consumer group's file-based offset log, plus any commits `inherited` from a broker."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        path: str,
        inherited: DataFrame | None = None,
    ) -> None:
        self.name = name
        self._log = Journal(spark, path, OFFSET_COMMITS.fields)
        self._inherited = inherited

    def positions(self) -> DataFrame:
        commits = self._log.read()
        if self._inherited is not None:
            commits = commits.unionByName(self._inherited)
        return offsets.positions(commits.where(F.col("group_name") == self.name))

    def pending(
        self, deliveries: DataFrame, stretch: int = RECORDS_PER_CHUNK
    ) -> Iterator[DataFrame]:
        """Yield unconsumed records, deduplicated and decoded, in chunks of about `stretch` rows.

        Each partition's end offset is captured up front. Otherwise a late-arriving record could
        fall in an already processed chunk, and the next commit would skip it.
        """
        unconsumed = offsets.filter_unconsumed(
            deliveries, materialize(self.positions())
        )
        offset_bounds = materialize(
            summarize(
                unconsumed,
                _PARTITION_COLUMNS,
                lowest="min(offset_no)",
                highest="max(offset_no)",
            )
        )
        for range_filter in offsets.split_offset_ranges(unconsumed, stretch):
            chunk = deliveries.where(range_filter).join(
                offset_bounds, _PARTITION_COLUMNS
            )
            chunk = chunk.where("offset_no BETWEEN lowest AND highest").drop(
                "lowest", "highest"
            )
            yield payloads.decode(offsets.deduplicate_records(chunk))

    def commit(self, next_offsets: DataFrame) -> None:
        """Commit a `next_offset` per partition, timestamped no earlier than the previous commit."""
        commits = next_offsets.join(
            self.positions().drop("group_name"), _PARTITION_COLUMNS, "left"
        )
        commits = derive(
            commits, committed_at="greatest(current_timestamp(), committed_at)"
        )
        self._log.append(commits.withColumn("group_name", F.lit(self.name)))


def quarantine_invalid(deliveries: DataFrame, quarantine: str) -> DataFrame:
    """Quarantine each distinct invalid record with its reason, and return the rows written.

    Decoding runs before deduplication so that only invalid payloads are shuffled.
    """
    invalid = payloads.decode(deliveries).where("reason IS NOT NULL")
    records = offsets.deduplicate_records(invalid)
    return rejected_records(deliveries.sparkSession, quarantine).append(records)


def resume(
    deliveries: DataFrame,
    group: ConsumerGroup,
    table: LogTable,
    quarantine: str,
    stretch: int = RECORDS_PER_CHUNK,
) -> None:
    """Load the group's unconsumed records, committing offsets after each chunk is written."""
    for chunk in group.pending(deliveries, stretch):
        with spooled(chunk) as records:
            table.create().append_events(records.where("reason IS NULL"))
            rejected_records(table.spark, quarantine).append(
                records.where("reason IS NOT NULL")
            )
            group.commit(
                summarize(records, _PARTITION_COLUMNS, next_offset="max(offset_no) + 1")
            )


def resume_strictly(
    deliveries: DataFrame,
    group: ConsumerGroup,
    table: LogTable,
    stretch: int = RECORDS_PER_CHUNK,
) -> DataFrame:
    """Like `resume`, but stop each partition before its first invalid record.

    Returns one row per partition with pending records. If any partition is blocked, raises
    `PartitionsBlocked` with that report after writing and committing all unblocked records.
    """
    report = empty_dataframe(table.spark, _REPORT_FIELDS)
    for chunk in group.pending(deliveries, stretch):
        with spooled(chunk) as records:
            report = _store_until_poison(records, report, table)
        group.commit(
            report.selectExpr(*_PARTITION_COLUMNS, "resume_offset AS next_offset")
        )
    if blocked_count := report.where("blocked > 0").count():
        raise PartitionsBlocked(blocked_count, report)
    return report


def _store_until_poison(
    records: DataFrame, report: DataFrame, table: LogTable
) -> DataFrame:
    """Write one chunk and return the updated report. Previously blocked partitions stay blocked."""
    prior_poison_records = report.where("blocked > 0").selectExpr(
        *_PARTITION_COLUMNS, "poison_offset", "reason"
    )
    poison_offset_expr = "if(reason IS NULL, NULL, offset_no)"
    stop_offsets = summarize(
        records.select(*_PARTITION_COLUMNS, "offset_no", "reason").union(
            prior_poison_records
        ),
        _PARTITION_COLUMNS,
        poison_offset=f"min({poison_offset_expr})",
        poison_reason=f"min_by(reason, {poison_offset_expr})",
        resume_offset=f"coalesce(min({poison_offset_expr}), max(offset_no) + 1)",
    )
    joined = records.join(materialize(stop_offsets), _PARTITION_COLUMNS)
    table.create().append_events(joined.where("offset_no < resume_offset"))
    outcomes = derive(
        joined,
        reason="poison_reason",
        written="bigint(offset_no < resume_offset)",
        blocked="bigint(offset_no >= resume_offset)",
    )
    totals = summarize(
        outcomes.select(*_REPORT_FIELDS).union(report),
        _PARTITION_COLUMNS,
        poison_offset="max(poison_offset)",
        reason="max(reason)",
        written="sum(written)",
        blocked="sum(blocked)",
        resume_offset="max(resume_offset)",
    )
    return materialize(totals)


def merge_records(
    deliveries: DataFrame,
    table: LogTable,
    quarantine: str,
    load_no: int,
    stretch: int = RECORDS_PER_CHUNK,
) -> None:
    """Idempotently insert records missing from the table, keyed by topic, partition and offset."""
    key_columns = list(RECORD_KEY)
    quarantine_journal = rejected_records(table.spark, quarantine)
    for range_filter in offsets.split_offset_ranges(deliveries, stretch):
        deduplicated = offsets.deduplicate_records(deliveries.where(range_filter))
        with spooled(payloads.decode(deduplicated)) as records:
            events = derive(records.where("reason IS NULL"), load_no=f"{load_no:d}")
            table.append_events(table.lacking(events, key_columns))
            invalid = records.where("reason IS NOT NULL")
            quarantine_journal.append(
                invalid.join(quarantine_journal.read(), key_columns, "left_anti")
            )
