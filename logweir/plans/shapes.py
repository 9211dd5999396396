"""Output projections shared by multiple queries."""

from __future__ import annotations

from pyspark.sql import DataFrame

from logweir.functions.text import format_map_entries
from logweir.schema import SCALAR_COLUMNS


def flatten_events(events: DataFrame, *leading_cols: str) -> DataFrame:
    """Select `leading_cols`, the scalar event columns, and `attrs` as a string for comparison."""
    return events.selectExpr(
        *leading_cols, *SCALAR_COLUMNS, f"{format_map_entries()} AS attrs_text"
    )
