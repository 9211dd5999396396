"""Append-only Parquet directories for topics, quarantines, counters and commit logs."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from logweir.schema import to_ddl
from logweir.session import configure
from logweir.sources.datasets import empty_dataframe, spread, stream_parquet
from logweir.sources.files import Folder


class Batch(NamedTuple):
    """Identifies a producer's batch so that sinks can deduplicate retried writes."""

    producer: str
    number: int = 0


class Journal:
    """An append-only directory with one `segment=` subdirectory per append.

    Each segment is staged under a hidden name and then renamed, so readers and streams never see
    a partial append. Segments are named by batch ID, which makes appends idempotent.
    Partition columns must come last in `fields`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fields: Mapping[str, str],
        partition_by: Sequence[str] = (),
        rows_per_file: int = 0,
    ) -> None:
        self.spark = configure(spark)
        self.folder = Folder(spark, path)
        self.fields = dict(fields)
        self.partition_by = tuple(partition_by)
        self.rows_per_file = rows_per_file

    def append(self, df: DataFrame, batch: Batch | None = None) -> DataFrame:
        """Append the rows unless the batch already exists, and return the stored segment."""
        batch = batch or Batch(uuid.uuid4().hex)
        segment = f"segment={batch.producer}-{batch.number:010d}"
        if not self.folder.exists(segment):
            staging_dir = self.folder.new_name("_draft-")
            (
                df.selectExpr(
                    *(
                        f"cast({c} AS {dtype}) AS {c}"
                        for c, dtype in self.fields.items()
                    )
                )
                .write.option("maxRecordsPerFile", self.rows_per_file)
                .partitionBy(*self.partition_by)
                .parquet(self.folder.location(staging_dir))
            )
            self.folder.publish(staging_dir, segment)
        return self._scan(segment)

    def producers(self, prefix: str, batch_number: int) -> list[str]:
        """Return the producers starting with `prefix` that have appended the given batch."""
        segments = self.folder.names(f"segment={prefix}*-{batch_number:010d}")
        return [name.removeprefix("segment=").rpartition("-")[0] for name in segments]

    def read(self) -> DataFrame:
        return (
            self._scan("")
            if self.folder.exists()
            else empty_dataframe(self.spark, self.fields)
        )

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream the journal from the beginning, picking up new segments as they arrive."""
        if not self.folder.exists():
            raise FileNotFoundError(f"there is nothing to follow at {self.folder.path}")
        df = stream_parquet(
            self.spark, self.folder.path, self._stored_fields(), files_per_batch
        )
        return spread(df.selectExpr(*self.fields), self.folder.path)

    def _scan(self, subdir: str) -> DataFrame:
        reader = self.spark.read.schema(to_ddl(self._stored_fields()))
        return reader.parquet(self.folder.location(subdir)).selectExpr(*self.fields)

    def _stored_fields(self) -> dict[str, str]:
        data_fields = {
            c: dtype for c, dtype in self.fields.items() if c not in self.partition_by
        }
        return {**data_fields, "segment": "string", **self.fields}
