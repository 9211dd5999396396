"""Corpus table definitions and helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logweir.llm.arrays import bounded_slices, to_byte_buffer
from logweir.operators import frames
from logweir.session import configure, overridden
from logweir.sources.datasets import Dataset
from logweir.sources.files import Folder

DOCUMENTS = Dataset(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)
LABELS = Dataset("labels", {"doc_id": "bigint", "quality": "int", "toxic": "int"})
PAGES = Dataset("pages", {"page_id": "bigint", "url": "string", "html": "string"})
BENCHMARK = Dataset("benchmark", {"item_id": "bigint", "text": "string"})
CONVERSATIONS = Dataset(
    "conversations",
    {"conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string"},
)

# Bytes of text a Python worker processes at once. Its arrays need about 40x as much memory.
BLOCK_BYTES = 4 * 1024 * 1024

_STAGING_CONF = {
    # Shuffle files are no longer needed once the result is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def stage(frame: DataFrame, path: str | None = None) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, cleaning up its shuffle files."""
    with overridden(configure(frame.sparkSession), _STAGING_CONF):
        return frames.materialize(frame, path)


def stage_by_document(frame: DataFrame, parts: int) -> DataFrame:
    """Stage a DataFrame already in `parts` partitions by `doc_id`, bucketed for later joins."""
    with overridden(configure(frame.sparkSession), _STAGING_CONF):
        return frames.materialize_bucketed(frame, "doc_id", parts)


def scratch(
    spark: SparkSession,
) -> AbstractContextManager[Callable[[DataFrame], DataFrame]]:
    """Delete data staged in a `with` block on exit. Yields a function to persist its one result."""
    return frames.scratch(spark, stage)


def stage_once(
    spark: SparkSession, path: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Return the completed result under `path`, computing and staging it if there is none.

    Each attempt writes to its own folder, which is only reused if it has a `_SUCCESS` marker.
    Intermediate data staged by `compute` is deleted.
    """
    folder = Folder(spark, path)
    if success_markers := folder.names("attempt-*/_SUCCESS"):
        return configure(spark).read.parquet(
            folder.location(min(success_markers).partition("/")[0])
        )
    with scratch(spark):
        return stage(compute(), folder.location(folder.new_name("attempt-")))


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per `doc_id`, for operators that need it as a unique key.

    Rows with a null id are dropped. Among duplicates, the row whose text sorts last is kept.
    """
    valid_docs = docs.where("doc_id IS NOT NULL")
    if valid_docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        return valid_docs
    row_structs = valid_docs.select("doc_id", F.struct("*").alias("row"))
    max_row = F.expr("max_by(row, struct(row.text, to_json(row))) AS row")
    return row_structs.groupBy("doc_id").agg(max_row).select("row.*")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, deduplicated by `doc_id`. Null text becomes an empty string."""
    return deduplicate_by_doc_id(
        docs.selectExpr("bigint(doc_id) AS doc_id", "coalesce(text, '') AS text")
    )


def text_bytes(rows: DataFrame) -> int:
    """Return the total size of the `text` column in bytes."""
    return rows.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str | StructType,
) -> DataFrame:
    """Run `mapInArrow` with batches of about `BLOCK_BYTES`, regardless of row size."""
    rows.sparkSession.conf.set(
        "spark.sql.execution.arrow.maxBytesPerBatch", str(BLOCK_BYTES)
    )
    return rows.mapInArrow(func, schema)


def text_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks of `BLOCK_BYTES` of text. A block's last row may exceed the limit."""
    for batch in batches:
        _, offsets = to_byte_buffer(batch["text"])
        for row_slice in bounded_slices(offsets[1:] - offsets[:-1], BLOCK_BYTES):
            yield batch[row_slice]


def map_blocks(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str | StructType,
) -> DataFrame:
    """Apply `func` to each of a DataFrame's `text_blocks`, producing one batch per block."""
    return map_batches(rows, lambda batches: map(func, text_blocks(batches)), schema)
