"""Group large numbers of small records by bucket ID.

Spark's per-row size and CPU overhead outweighs a record of two or three numbers, so the records
from one text block are packed into a single binary value per bucket for the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.llm.arrays import to_binary_array, to_byte_buffer, run_offsets
from logweir.llm.corpus import map_batches

BUNDLE_SCHEMA = "bucket bigint, records binary"


def bundle_by_bucket(records: np.ndarray, bucket_ids: np.ndarray) -> pa.RecordBatch:
    """Pack records into one row per bucket, preserving their order so they compress well."""
    sort_keys = np.sort(bucket_ids.astype(np.int64) << 32 | np.arange(len(bucket_ids)))
    offsets = run_offsets(sort_keys >> 32)
    sorted_records = records.view(f"V{records.itemsize}").take(sort_keys & 0xFFFFFFFF)
    return pa.record_batch(
        {
            "bucket": sort_keys[offsets[:-1]] >> 32,
            "records": to_binary_array(sorted_records, offsets),
        }
    )


def map_buckets(
    bundles: DataFrame,
    num_buckets: int,
    record_dtype: np.dtype,
    bucket_fn: Callable[[Iterator[np.ndarray]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Call `bucket_fn` once per bucket, passing its records as an iterator of arrays."""

    def unpack_bundles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            bucket_ids = batch["bucket"].to_numpy()
            data, offsets = to_byte_buffer(batch["records"])
            for start, stop in pairwise(run_offsets(bucket_ids)):
                yield bucket_ids[start], data[offsets[start] : offsets[stop]].view(
                    record_dtype
                )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, chunks in groupby(unpack_bundles(batches), key=lambda chunk: chunk[0]):
            yield from bucket_fn(records for _, records in chunks)

    # Buckets are equally sized, so assign them round-robin. Hash partitioning would cause skew.
    num_partitions = min(
        num_buckets, int(bundles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    partitioned = bundles.repartitionById(
        num_partitions, F.expr(f"int(bucket % {num_partitions})")
    )
    return map_batches(
        partitioned.sortWithinPartitions("bucket"), process_partition, schema
    )
