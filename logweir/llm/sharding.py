"""Stratified sharding that preserves the corpus's data mixture in every shard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.llm.corpus import deduplicate_by_doc_id, stage
from logweir.llm.ranks import num_blocks_for, add_group_rank, hash_to_unit_interval
from logweir.operators.frames import derive


def assign_shards(
    docs: DataFrame, shards: int = 8, stratum: str = "source", seed: int = 0
) -> DataFrame:
    """Assign each document a `shard` and a zero-based `slot` in it by stratified interleaving.

    Documents in each stratum are shuffled using the seed and spaced evenly over [0, 1) by rank.
    All documents are then sorted by that fraction and split into shards whose row counts differ by
    at most one. Any contiguous range of slots, and therefore any shard, contains each stratum in
    proportion to its size. The result depends only on the ids, strata and seed.

    Null is treated as its own stratum, and the text is not used. Null and duplicate ids are handled
    by `corpus.deduplicate_by_doc_id`. Existing `shard` and `slot` columns are replaced, and all
    other columns are preserved.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    docs = deduplicate_by_doc_id(docs)
    keys_df = docs.select("doc_id", F.to_json(F.array(F.col(stratum))).alias("stratum"))
    shuffled_df = stage(derive(keys_df, lot=f"xxhash64({seed}L, doc_id)"))
    num_blocks = num_blocks_for(shuffled_df.count())

    block_expr = f"floor({hash_to_unit_interval('lot')} * {num_blocks})"
    # A per-stratum offset prevents small strata from all clustering at the midpoint.
    stratum_offset = hash_to_unit_interval(f"xxhash64({seed}L, stratum)")
    fractions_df = add_group_rank(
        shuffled_df, ["stratum"], block_expr, ["lot", "doc_id"]
    ).selectExpr("doc_id", f"(rank + {stratum_offset}) / total AS fraction")
    ranked_df = add_group_rank(
        stage(fractions_df),
        [],
        f"floor(fraction * {num_blocks})",
        ["fraction", "doc_id"],
    )
    assignments_df = derive(
        ranked_df, shard=f"int(rank * {shards} DIV total)"
    ).selectExpr(
        "doc_id", "shard", f"rank - (shard * total + {shards - 1}) DIV {shards} AS slot"
    )
    return docs.drop("shard", "slot").join(assignments_df, "doc_id")


def write_shards(sharded: DataFrame, path: str, rows_per_part: int = 100_000) -> None:
    """Write `assign_shards` output to a new directory as `shard=<n>/part=<n>/`, sorted by slot.

    Each part is a contiguous range of slots written by one task, so write parallelism is not
    limited by the number of shards.
    """
    partitioned_df = derive(sharded, part=f"slot DIV {rows_per_part}").repartition(
        "shard", "part"
    )
    sorted_df = partitioned_df.sortWithinPartitions("shard", "part", "slot")
    sorted_df.write.partitionBy("shard", "part").parquet(path)
