"""Row ranking that avoids sorting an entire group in one task."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.operators.frames import cached, derive, materialize, summarize

# Takes the rank range of one or more chunks and returns their rows with a 0-based `chunk_no`.
ChunkRows = Callable[[range], DataFrame]


def top_n_per_group(
    rows: DataFrame, order: Sequence[Column | str], limit: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top `limit` rows per group, with a 1-based `place` after the grouping columns.

    Each task applies the limit locally before the shuffle.
    """
    if not by:
        rows = rows.orderBy(*order).limit(limit)
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    value_cols = [name for name in rows.columns if name not in by]
    ranked = rows.withColumn("place", row_number).where(F.col("place") <= limit)
    return ranked.selectExpr(*by, "place", *value_cols)


def with_row_number(
    rows: DataFrame, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add `place`, the 1-based row number within each group, sorted ascending by `order`.

    Rows are range-partitioned and numbered in parallel, then offset by the group's row count in
    preceding partitions. Range boundaries are sampled, so the partitions are materialized once.
    """
    partitioned = materialize(
        rows.repartitionByRange(*by, *order).withColumn(
            "slice_no", F.spark_partition_id()
        )
    )
    group_cols = ", ".join(by)
    offsets = derive(
        summarize(partitioned, [*by, "slice_no"], size="count(*)"),
        shift=f"sum(size) OVER (PARTITION BY {group_cols} ORDER BY slice_no) - size",
    )
    local_rank = f"row_number() OVER (PARTITION BY {group_cols}, slice_no ORDER BY {', '.join(order)})"
    return partitioned.join(offsets, [*by, "slice_no"]).selectExpr(
        *rows.columns, f"int(shift + {local_rank}) AS place"
    )


@contextmanager
def in_chunks(
    rows: DataFrame, size: int, order: Sequence[str]
) -> Iterator[tuple[Iterator[range], ChunkRows]]:
    """Split cached rows into ordered chunks of `size`, for use within a `with` block.

    Yields the chunks' rank ranges and a function that fetches their rows. Chunk boundaries are
    deterministic as long as rows that tie on `order` are identical.
    """
    total = rows.count()
    chunks = (range(start, min(start + size, total)) for start in range(0, total, size))
    if total <= size:
        yield chunks, lambda ranks: derive(rows, chunk_no="0L")
        return
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    # A row ID holds the partition ID in its upper bits and the local row index in the lower 33.
    partition_expr = "int(shiftright(row_id, 33))"
    with cached(derive(ordered, row_id="monotonically_increasing_id()")) as indexed:
        partition_stats = summarize(
            indexed, [partition_expr], first="min(row_id)", rows="count(*)"
        )
        partition_ids, first_ids, counts = zip(*sorted(partition_stats.collect()))
        first_ranks = [0, *accumulate(counts)]
        offsets = [0] * (partition_ids[-1] + 1)
        for partition_id, first_id, first_rank in zip(
            partition_ids, first_ids, first_ranks
        ):
            offsets[partition_id] = first_id - first_rank
        offset_expr = (
            f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_expr}]"
        )

        def get_row_id(rank: int) -> int:
            return rank + offsets[partition_ids[bisect_right(first_ranks, rank) - 1]]

        def get_chunk_rows(ranks: range) -> DataFrame:
            selected = indexed.where(
                f"row_id BETWEEN {get_row_id(ranks[0])} AND {get_row_id(ranks[-1])}"
            )
            return derive(
                selected, chunk_no=f"(row_id - {offset_expr}) DIV {size}"
            ).drop("row_id")

        yield chunks, get_chunk_rows
