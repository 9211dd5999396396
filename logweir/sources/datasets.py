"""Parquet input datasets and their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from logweir.schema import (
    EVENT_FIELDS,
    LOG_FIELDS,
    RECORD_KEY_FIELDS,
    REQUEST_FIELDS,
    to_ddl,
    resource_logs_type,
)
from logweir.session import configure
from logweir.sources.files import Folder

# Limit the micro-batch size so that a large backlog is processed and committed incrementally.
FILES_PER_BATCH = 10_000

# Typical Parquet row group size, and the minimum input size that justifies a decoding task.
_ROW_GROUP_BYTES = 128 * 1024 * 1024
_DECODE_TASK_BYTES = 256 * 1024


def empty_dataframe(spark: SparkSession, fields: Mapping[str, str]) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    columns = ", ".join(
        f"cast(NULL AS {dtype}) AS {name}" for name, dtype in fields.items()
    )
    return spark.sql(f"SELECT {columns} WHERE false")


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a stream reader with a file limit per micro-batch (default: `FILES_PER_BATCH`)."""
    reader = configure(spark).readStream
    return reader.option("maxFilesPerTrigger", files_per_batch or FILES_PER_BATCH)


def stream_parquet(
    spark: SparkSession,
    path: str,
    fields: Mapping[str, str],
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a Parquet file or folder, reading existing files first and then new ones."""
    reader = file_stream_reader(spark, files_per_batch).schema(to_ddl(fields))
    folder = Folder(spark, path)
    # The file source requires a folder or a glob, so pass a single file as a glob pattern.
    return reader.parquet(
        f"{folder.path[:-1]}[{folder.path[-1]}]" if folder.is_file() else path
    )


def spread(rows: DataFrame, path: str) -> DataFrame:
    """Repartition a single-file input if it has too few row groups to use all cores.

    The shuffle only pays off before work that is far more expensive than reading, such as decoding.
    """
    spark = rows.sparkSession
    source = Folder(spark, path)
    num_cores = spark.sparkContext.defaultParallelism
    file_size = source.file_size() if source.is_file() else 0
    num_tasks = min(num_cores, file_size // _DECODE_TASK_BYTES)
    return (
        rows.repartition(num_tasks)
        if num_tasks > 1 and file_size < num_cores * _ROW_GROUP_BYTES
        else rows
    )


@dataclass(frozen=True)
class Dataset:
    """An input dataset, stored in the data directory as a `<name>.parquet` file or folder."""

    name: str
    fields: Mapping[str, str]

    def location(self, data_dir: str) -> str:
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        return configure(spark).read.schema(to_ddl(self.fields)).parquet(path)

    def stream(
        self, spark: SparkSession, path: str, files_per_batch: int | None = None
    ) -> DataFrame:
        return stream_parquet(spark, path, self.fields, files_per_batch)

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the dataset from its default path under `data_dir`."""
        return self.read(spark, self.location(data_dir))

    def load_spread(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Load the dataset, repartitioning it for decoding or encoding if needed. See `spread`."""
        return spread(self.load(spark, data_dir), self.location(data_dir))


STORED_LOGS = Dataset("stored_logs", LOG_FIELDS)
INCIDENT_LOGS = Dataset("incident_logs", LOG_FIELDS)
REST_REQUESTS = Dataset("rest_requests", {**REQUEST_FIELDS, "body": "string"})
OTLP_REQUESTS = Dataset(
    "otlp_requests", {**REQUEST_FIELDS, "content_type": "string", "body": "binary"}
)
OTLP_EXPORTS = Dataset(
    "otlp_exports", {**REQUEST_FIELDS, "resource_logs": resource_logs_type("bigint")}
)
TOPIC_RECORDS = Dataset(
    "topic_records",
    {**RECORD_KEY_FIELDS, "appended_at": "timestamp", "payload": "string"},
)
OFFSET_COMMITS = Dataset(
    "offset_commits",
    {
        "next_offset": "bigint",
        "group_name": "string",
        "topic": "string",
        "partition_no": "bigint",
        "committed_at": "timestamp",
    },
)
EVENT_BATCHES = Dataset(
    "event_batches", {"batch_no": "bigint", "seq_no": "int", **EVENT_FIELDS}
)
DASHBOARD_VIEWS = Dataset(
    "dashboard_views",
    {
        "view_id": "bigint",
        "time_from": "timestamp",
        "time_to": "timestamp",
        "service_pattern": "string",
        "environment_pattern": "string",
        "log_level_pattern": "string",
        "host_pattern": "string",
        "search_text": "string",
    },
)
