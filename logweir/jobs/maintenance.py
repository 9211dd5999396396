"""Log table maintenance: bulk loading, deduplication, retention, erasure and compaction."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.functions.events import HAS_REQUEST, LOG_DATE
from logweir.functions.text import one_of
from logweir.operators import inventory
from logweir.operators.filters import LogFilter
from logweir.operators.frames import (
    derive,
    materialize,
    combine_summaries,
    spooled,
    summarize,
    union_all,
)
from logweir.schema import RETENTION_DAYS
from logweir.sources.log_table import SORT_KEY, LogTable, retention_cutoff
from logweir.sources.tables import Write

TARGET_FILE_BYTES = 128 * 1024 * 1024


def load(logs: DataFrame, table: LogTable) -> None:
    """Bulk-load stored logs unchanged, creating the table if needed, and validate the files.

    Each day's files cover disjoint sort key ranges, so a filter on service skips most of them.
    """
    range_exprs = [LOG_DATE, *SORT_KEY, "xxhash64(request_id, host, ingested_at)"]
    table.create().append_logs(
        logs.repartitionByRange(*map(F.expr, range_exprs)), balance=False
    )
    table.check_files()


def deduplicate(logs: DataFrame, path: str) -> LogTable:
    """Write deduplicated events to a log table, with each event's occurrence count in `copies`."""
    table = LogTable(logs.sparkSession, path, {"copies": "bigint"})
    table.replace_logs(inventory.deduplicate_events(logs))
    return table


def sweep(
    table: LogTable, now: datetime, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Delete expired logs and return the removed and retained row counts per day.

    Fully expired partitions are dropped. At most one, containing the cutoff, is rewritten.
    """
    cutoff = retention_cutoff(now, retention_days)
    expired = LogFilter(time_to=cutoff).apply(table.scan(table.writes()))
    removed_counts = materialize(summarize(expired, ["log_date"], removed="count(*)"))
    if affected_partitions := table.touched(removed_counts):
        table.rewrite(LogFilter(time_from=cutoff).apply, affected_partitions)
    retained = table.scan(table.writes())
    retained_stats = summarize(
        retained, ["log_date"], kept="count(*)", oldest_kept="min(timestamp)"
    )
    return combine_summaries(["log_date"], removed_counts, retained_stats).selectExpr(
        "log_date",
        "coalesce(removed, 0) AS removed",
        "coalesce(kept, 0) AS kept",
        "oldest_kept",
        """CASE WHEN kept IS NULL THEN 'dropped' WHEN removed IS NULL THEN 'untouched'
            ELSE 'trimmed' END AS action""",
    )


def erase_clients(table: LogTable, client_ips: Sequence[str]) -> DataFrame:
    """Delete logs that reference the given clients, and all other logs from the same requests.

    A log references a client if its `client_ip` or any attribute value equals that address.
    Returns the deleted (`direct_rows`, `linked_rows`) and retained (`kept`) counts per day. All
    affected partitions are replaced atomically, so retrying an interrupted run still finds the
    linked rows. Superseded files from earlier runs must be cleaned up manually: the erasure is
    complete only once the `replaced_folders` are deleted.
    """
    if not client_ips or not all(client_ips):
        raise ValueError(
            "at least one client address is required, and none may be empty"
        )
    matches_client = f"exists(array_append(map_values(attrs), client_ip), v -> {one_of('v', client_ips)})"
    stored = table.scan(table.writes())
    matched_requests = stored.where(f"{matches_client} AND {HAS_REQUEST}").selectExpr(
        "request_id", "true AS linked"
    )
    with spooled(matched_requests.distinct()) as requests:

        def tag_matches(logs: DataFrame) -> DataFrame:
            match_type_expr = f"CASE WHEN {matches_client} THEN 'direct' WHEN linked THEN 'linked' END"
            return derive(
                logs.join(requests, "request_id", "left"), fate=match_type_expr
            )

        count_aggs = {
            f"{match_type}_rows": f"count_if(fate = '{match_type}')"
            for match_type in ("direct", "linked")
        }
        rows_to_delete = tag_matches(stored).where("fate IS NOT NULL")
        removed_counts = materialize(
            summarize(rows_to_delete, ["log_date"], **count_aggs)
        )
        if affected_partitions := table.touched(removed_counts):
            table.rewrite(
                lambda logs: tag_matches(logs).where("fate IS NULL"),
                affected_partitions,
            )
    table.release()
    size_aggs = {"kept": "count(*)", "kept_message_bytes": "sum(octet_length(message))"}
    retained_stats = summarize(table.scan(table.writes()), ["log_date"], **size_aggs)
    return combine_summaries(["log_date"], removed_counts, retained_stats).fillna(0)


def compact(table: LogTable, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Compact each day's small files into files with disjoint sort key ranges.

    Writes whose average file size is at least half the target are skipped. Returns `files_before`
    and `files_after` per day. The new files replace the old ones atomically at the end, so an
    interrupted run changes nothing and is safe to retry.
    """
    file_stats = materialize(table.files(by_write=True))
    # Collect dates as strings, because a sender's timestamp may be outside Python's date range.
    small_file_stats = summarize(
        file_stats.where(f"2 * bytes < files * {target_bytes}"),
        ["string(log_date) AS day"],
        writes="collect_list(write)",
        files="sum(files)",
        bytes="sum(bytes)",
    )
    target_file_counts, writes_to_compact = {}, set()
    for day, writes, num_files, total_bytes in small_file_stats.collect():
        if num_files > (target_count := math.ceil(total_bytes / target_bytes)):
            target_file_counts[day] = target_count
            writes_to_compact.update(
                Write.named(f"log_date={day}/write={write}") for write in writes
            )

    def repartition_logs(logs: DataFrame) -> DataFrame:
        multi_file_days = {
            day: count for day, count in target_file_counts.items() if count > 1
        }
        day_col = F.col("log_date").cast("string")
        # Use the file row index as a tiebreaker, so even identical rows spread across partitions.
        logs = derive(logs, row_no="_metadata.row_index")
        range_partitioned = [
            logs.where(day_col == day).repartitionByRange(count, *SORT_KEY, "row_no")
            for day, count in multi_file_days.items()
        ]
        return union_all(
            [
                logs.where(~day_col.isin(*multi_file_days)).repartition("log_date"),
                *range_partitioned,
            ]
        )

    if target_file_counts:
        table.rewrite(
            repartition_logs, target_file_counts, balance=False, only=writes_to_compact
        )
    return combine_summaries(
        ["log_date"],
        summarize(file_stats, ["log_date"], files_before="sum(files)"),
        table.files().selectExpr("log_date", "files AS files_after"),
    )
