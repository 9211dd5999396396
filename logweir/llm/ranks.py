"""Distributed row numbering for groups that are too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from logweir.llm.corpus import stage
from logweir.operators.frames import derive, summarize

_ROWS_PER_BLOCK = 1_000_000
_MIN_BLOCKS = 256


def num_blocks_for(num_rows: int) -> int:
    """Return the number of blocks per group, assuming one group could contain every row."""
    return max(_MIN_BLOCKS, num_rows // _ROWS_PER_BLOCK)


def hash_to_unit_interval(hash_expr: str) -> str:
    """Build SQL that maps a 64-bit hash to [0, 1), preserving order."""
    return f"(shiftright({hash_expr}, 12) / pow(2, 52) + 0.5D)"


def add_group_rank(
    df: DataFrame, keys: Sequence[str], block_expr: str, order_by: Sequence[str]
) -> DataFrame:
    """Add each row's zero-based `rank` within its group, and the group's row count as `total`.

    `block_expr` must be non-decreasing in `order_by` order. Each block is sorted separately, and
    its ranks are offset by the row count of the preceding blocks. Keys and blocks must not be
    null. The input is read twice, so it should be staged.
    """
    blocked_df = derive(df, rank_block=block_expr)
    block_keys = [*keys, "rank_block"]
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    offsets_df = summarize(blocked_df, block_keys, size="count(*)").selectExpr(
        *block_keys,
        f"sum(size) OVER ({partition_clause} ORDER BY rank_block) - size AS rank",
        f"sum(size) OVER ({partition_clause}) AS total",
    )
    row_number = f"row_number() OVER (PARTITION BY {', '.join(block_keys)} ORDER BY {', '.join(order_by)})"
    # Use a sort-merge join: the offsets grow with the input, and the window needs the same shuffle.
    joined_df = blocked_df.join(stage(offsets_df).hint("merge"), block_keys)
    return derive(joined_df, rank=f"rank + {row_number} - 1").drop("rank_block")
