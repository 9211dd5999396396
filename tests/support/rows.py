"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logweir.schema import TEXT_COLUMNS, to_ddl
from logweir.sources import datasets
from logweir.sources.datasets import STORED_LOGS, Dataset

NOON = datetime(2025, 4, 2, 12, tzinfo=UTC)
DATASETS = [value for value in vars(datasets).values() if isinstance(value, Dataset)]


def at(**offset) -> datetime:
    return NOON + timedelta(**offset)


def make_log(**fields) -> dict:
    """Build a valid stored log row, overriding the defaults with `fields`."""
    return {
        **dict.fromkeys(TEXT_COLUMNS, ""),
        "timestamp": NOON,
        "id": 0,
        "log_level": "INFO",
        "message": "ready",
        "service": "api",
        "response_status": 0,
        "response_duration_ms": 0.0,
        "attrs": {},
        "ingested_at": fields.get("timestamp", NOON),
        **fields,
    }


def _to_arrow_table(rows: list[dict], dataset: Dataset) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(to_ddl(dataset.fields)))
    )


def create_df(
    spark: SparkSession, rows: list[dict], dataset: Dataset = STORED_LOGS
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, dataset), to_ddl(dataset.fields))


def add_data_file(data_dir, rows: list[dict], dataset: Dataset = STORED_LOGS) -> str:
    """Append rows to a dataset in `data_dir` as one Parquet file and return the dataset's path."""
    dataset_dir = Path(dataset.location(data_dir))
    dataset_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(rows, dataset), dataset_dir / f"{uuid.uuid4().hex}.parquet"
    )
    return str(dataset_dir)


def read_stored_rows(data_dir: str, dataset: Dataset = STORED_LOGS) -> list[dict]:
    """Read a dataset's rows with PyArrow, bypassing Spark."""
    return pq.read_table(dataset.location(data_dir)).to_pylist(maps_as_pydicts="strict")


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist(maps_as_pydicts="strict")


def values(df: DataFrame, *columns: str) -> list:
    """Collect one column as sorted values, or multiple columns as sorted tuples."""
    rows = [tuple(row.values()) for row in collect_rows(df.selectExpr(*columns))]
    return sorted(rows if len(columns) > 1 else (value for (value,) in rows))


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for dataset in DATASETS:
            if (path := Path(dataset.location(data_dir))).exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(dataset.name)
        return pa.table(connection.sql(statement).arrow())


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC).isoformat()
    if isinstance(value, dict):
        return sorted(value.items())
    return int(value) if isinstance(value, Decimal) else value


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert multiset equality on the columns of `actual`, with a floating-point tolerance."""
    actual, expected = (
        collect_rows(x) if isinstance(x, DataFrame) else x for x in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    columns = list(actual[0]) if actual else []
    float_columns = [
        name for name in columns if any(isinstance(row[name], float) for row in actual)
    ]
    exact_columns = [name for name in columns if name not in float_columns]

    def sort_key(row: dict) -> tuple:
        rounded_values = [
            -math.inf if row[name] is None else round(row[name], 6)
            for name in float_columns
        ]
        return (
            repr([_normalize_value(row[name]) for name in exact_columns]),
            rounded_values,
        )

    def sort_with_keys(rows: list[dict]) -> list[tuple]:
        return sorted(((sort_key(row), row) for row in rows), key=lambda pair: pair[0])

    for (actual_key, actual_row), (expected_key, expected_row) in zip(
        sort_with_keys(actual), sort_with_keys(expected)
    ):
        floats_match = all(
            actual_row[name] == expected_row[name]
            or None not in (actual_row[name], expected_row[name])
            and math.isclose(
                actual_row[name], expected_row[name], rel_tol=1e-9, abs_tol=1e-12
            )
            for name in float_columns
        )
        assert (
            floats_match and actual_key[0] == expected_key[0]
        ), f"got {actual_row}, expected {expected_row}"


def count_scanned_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the number of input records read by its Spark tasks."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final executed plan once `df` has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
