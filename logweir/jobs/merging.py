"""Merge changes into a table by rewriting only the affected partitions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from logweir.operators.frames import cached, derive
from logweir.sources.journal import Batch
from logweir.sources.tables import Table


def merge(
    table: Table,
    changes: DataFrame,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    batch_id: Batch | None = None,
) -> None:
    """Overwrite partitions affected by aggregated `changes` with `merge_fn(stored, changes)`."""
    if not table.partition_by or table.is_empty():
        table.rewrite(lambda stored: merge_fn(stored, changes), batch=batch_id)
    elif not table.has(batch_id):
        with cached(changes):
            table.rewrite(
                lambda stored: merge_fn(stored, changes),
                table.touched(changes),
                batch_id,
            )


def upsert(
    table: Table,
    changes: DataFrame,
    key_columns: Sequence[str],
    keep_condition: str = "true",
) -> None:
    """Upsert `changes` by key. Changes that fail `keep_condition` act as deletes.

    The key must determine the partition.
    """
    is_latest = (
        f"row_number() OVER (PARTITION BY {', '.join(key_columns)} ORDER BY age) = 1"
    )

    def apply_updates(stored: DataFrame, updates: DataFrame) -> DataFrame:
        combined = stored.selectExpr("*", "1 AS age").unionByName(
            updates.selectExpr("*", "0 AS age")
        )
        return derive(combined, is_newest=is_latest).where(
            f"is_newest AND ({keep_condition})"
        )

    if table.is_empty():
        table.append(changes.where(keep_condition))
    else:
        merge(table, changes, apply_updates)
