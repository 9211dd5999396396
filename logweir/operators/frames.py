"""DataFrame helpers for building query plans and materializing intermediate results."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.session import overridden, get_shared_folder
from logweir.sources.files import Folder

# Maximum size of the filter built by `apply_bloom_filter`, in 64-bit words.
_BLOOM_FILTER_WORDS = 2**20

# Directory of the innermost `scratch` block.
_scratch_dir: ContextVar[str | None] = ContextVar("scratch", default=None)


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Format named SQL expressions as `expression AS name` arguments for `selectExpr`."""
    return [f"{expression} AS {name}" for name, expression in expressions.items()]


def struct_of(expressions: Mapping[str, str]) -> str:
    """Combine named SQL expressions into a struct expression."""
    return f"struct({', '.join(alias_expressions(expressions))})"


def derive(frame: DataFrame, **expressions: str) -> DataFrame:
    """Add or replace columns using SQL expressions."""
    return frame.withColumns({name: F.expr(expr) for name, expr in expressions.items()})


def derive_once(frame: DataFrame, **expressions: str) -> DataFrame:
    """Add expensive columns without letting predicate pushdown re-evaluate them.

    Catalyst pushes a filter below a projection by inlining the projected expressions, which would
    parse each row several times. Filters on a generator's output cannot be pushed down, so the new
    columns are emitted by a single-row generator.
    """
    computed = frame.selectExpr("*", f"{struct_of(expressions)} AS computed")
    return computed.selectExpr("* EXCEPT (computed)", "inline(array(computed))")


def summarize(frame: DataFrame, keys: Sequence[str], **aggregations: str) -> DataFrame:
    """Group by columns or `expression AS name` keys and compute the named SQL aggregations."""
    return frame.groupBy(*map(F.expr, keys)).agg(
        *map(F.expr, alias_expressions(aggregations))
    )


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def combine_summaries(keys: Sequence[str], *summaries: DataFrame) -> DataFrame:
    """Merge summaries that each have one row per key. Unlike in a join, `keys` may be empty."""
    unioned = union_all(summaries)
    aggregations = {
        name: f"max({name})" for name in unioned.columns if name not in keys
    }
    return summarize(unioned, keys, **aggregations)


def _new_scratch_location(spark: SparkSession, prefix: str) -> tuple[Folder, str]:
    folder = Folder(spark, _scratch_dir.get() or get_shared_folder(spark))
    return folder, folder.new_name(prefix)


def materialize(frame: DataFrame, path: str | None = None) -> DataFrame:
    """Write a DataFrame to a new path, by default under the shared work folder, and read it back.

    This truncates lineage, survives executor loss and gives Spark accurate size statistics. As the
    lookup side of a join, the result is broadcast only if it is under the broadcast threshold.
    Otherwise both sides are shuffled and Spark can split skewed partitions, which it cannot do
    when the lookup side comes directly from an aggregation on the join key.
    """
    spark = frame.sparkSession
    if path is None:
        folder, name = _new_scratch_location(spark, "stage-")
        path = folder.location(name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def materialize_bucketed(frame: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Like `materialize`, but bucketed by `key` so that joins on it shuffle only the other side.

    The input should already be partitioned to match, or every task writes a file to every bucket.
    """
    spark = frame.sparkSession
    folder, name = _new_scratch_location(spark, "stage_")
    # Without concurrent writers, a task sorts its rows even if they all belong to one bucket.
    with overridden(spark, {"spark.sql.maxConcurrentOutputFileWriters": "2"}):
        frame.write.bucketBy(num_buckets, key).saveAsTable(
            name, "parquet", path=folder.location(name)
        )
    # Bucketing requires a catalog table. The files and this scan stay valid after it is dropped.
    try:
        return spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")


@contextmanager
def scratch(
    spark: SparkSession, write: Callable[[DataFrame, str], DataFrame] = materialize
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete data materialized in the block on exit. Yields a function that retains one result."""
    folder, name = _new_scratch_location(spark, "scratch-")
    token = _scratch_dir.set(folder.location(name))
    try:
        yield lambda result: write(result, folder.location(f"{name}-result"))
    finally:
        _scratch_dir.reset(token)
        folder.discard(name)


def apply_bloom_filter(
    probe_side: DataFrame, build_side: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep `probe_side` rows whose key may be in `build_side`, without shuffling `probe_side`.

    Each build key sets three bits in a Bloom filter of bounded size. False positives are possible.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = f"pmod({key_hash}, {_BLOOM_FILTER_WORDS})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {n}) & 63))" for n in (40, 46, 52)
    )
    bloom_filter = summarize(
        build_side, [f"{word_index} AS filter_word"], filter_bits=f"bit_or({bitmask})"
    )
    might_contain = f"{word_index} = filter_word AND (({bitmask}) & ~filter_bits) = 0"
    return probe_side.join(
        F.broadcast(bloom_filter), F.expr(might_contain), "left_semi"
    )


@contextmanager
def spooled(frame: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame of any size for reuse within a `with` block, then delete it."""
    folder, name = _new_scratch_location(frame.sparkSession, "spool-")
    try:
        yield materialize(frame, folder.location(name))
    finally:
        folder.discard(name)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame of bounded size within a `with` block. Lost partitions are recomputed."""
    # Compression costs a fifth as much as decoding and does not pay off for rows read only twice.
    with overridden(
        frame.sparkSession, {"spark.sql.inMemoryColumnarStorage.compressed": "false"}
    ):
        frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
