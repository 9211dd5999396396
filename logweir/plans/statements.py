"""Load the reference SQL that defines each query's expected result independently of Spark."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_INCLUDE = re.compile(r"\$\{([\w./]+)\}")


def _expand_includes(sql_path: Path) -> str:
    """Read a SQL file, recursively inlining `name.sql` (relative to it) for each `${name}`."""
    sql = sql_path.read_text(encoding="utf-8")
    return _INCLUDE.sub(
        lambda match: _expand_includes(sql_path.parent / f"{match[1]}.sql"), sql
    )


def get_query_sql(query: Callable) -> str | None:
    """Return a query's DuckDB SQL over views named after the datasets, or None if unavailable."""
    sql_path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return _expand_includes(sql_path) if sql_path.exists() else None
