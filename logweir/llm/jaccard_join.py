"""Jaccard similarity join on word shingles, with Bayesian candidate pruning.

Documents with identical shingle sets are deduplicated to one representative. Two representatives
form a candidate pair if they match on a MinHash band. Their MinHash values are then compared
incrementally, and the pair is pruned once the posterior probability of reaching the threshold
falls below a tolerance. Remaining pairs are verified against the actual shingles. See Satuluri
and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity Search" (2012).

Candidate pairs are never materialized as rows. They are generated inside tasks, one bounded-size
tile at a time, and large near-duplicate groups are spread across as many tiles as needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from logweir.llm.corpus import map_batches, map_blocks, scratch, stage, select_texts
from logweir.llm.minhash import BOTH, LEFT, RIGHT, MinHashComparer, Similarity
from logweir.llm.ranks import hash_to_unit_interval
from logweir.operators.frames import derive, apply_bloom_filter, summarize
from logweir.operators.graphs import connected_components


def similarity_classes(docs: DataFrame, config: Similarity = Similarity()) -> DataFrame:
    """Cluster near duplicates with a similarity self-join, returning one row per document.

    `n_links` counts the other documents whose Jaccard similarity meets the threshold, `class_id`
    is the minimum `doc_id` in the connected component, and `copy_of` is the minimum `doc_id` with
    identical shingles. There are no false positives, and the false negative rate is roughly the
    tolerance.

    Null or blank texts have no shingles or links and form singleton clusters. Texts are never
    truncated. Null and duplicate ids are handled by `corpus.deduplicate_by_doc_id`, and other
    columns are ignored.
    """
    comparer = MinHashComparer(config)
    with scratch(docs.sparkSession) as persist_result:
        members, candidates = _find_candidates(select_texts(docs), comparer)
        links = stage(
            map_batches(
                candidates, comparer.link_counts, "node long, label long, links long"
            )
        )
        components = connected_components(
            links.where("label < node").select("node", "label")
        )
        link_counts = summarize(links, ["node"], links="sum(links)")
        clusters = stage(
            link_counts.join(components, "node", "left").withColumnRenamed(
                "node", "copy_of"
            )
        )
        clustered_docs = members.join(clusters, "copy_of", "left").selectExpr(
            "doc_id",
            "coalesce(label, copy_of) AS class_id",
            "copies - 1 + coalesce(links, 0) AS n_links",
            "copy_of",
        )
        return persist_result(clustered_docs)


def similar_pairs(
    docs: DataFrame, config: Similarity = Similarity()
) -> tuple[DataFrame, DataFrame]:
    """Find the similar pairs of representatives that `similarity_classes` clusters on.

    Returns the pairs (`doc_id`, `other_id`, `jaccard`) with `doc_id` < `other_id`, and a mapping
    from each `doc_id` to its representative, `copy_of`.
    """
    comparer = MinHashComparer(config)
    members, candidates = _find_candidates(select_texts(docs), comparer)
    pairs = map_batches(
        candidates, comparer.pairs, "doc_id long, other_id long, jaccard double"
    )
    return pairs, members.select("doc_id", "copy_of")


def _find_candidates(
    texts: DataFrame, comparer: MinHashComparer
) -> tuple[DataFrame, DataFrame]:
    """Return each document's representative, and the texts to verify partitioned by block pair."""
    texts = derive(texts, text="lower(text)")
    schema = "doc_id long, digest binary, shingles long, sketch binary"
    sketches = stage(map_blocks(texts, comparer.sketches, schema))
    representatives = stage(
        summarize(
            sketches.where("shingles > 0"),
            ["digest"],
            doc_id="min(doc_id)",
            copies="count(*)",
            shingles="any_value(shingles)",
            sketch="any_value(sketch)",
        )
    )
    digest_lookup = representatives.selectExpr("digest", "doc_id AS copy_of", "copies")
    members = sketches.join(digest_lookup, "digest", "left").selectExpr(
        "doc_id",
        "coalesce(copy_of, doc_id) AS copy_of",
        "coalesce(copies, 1) AS copies",
    )

    bucketed_docs = _assign_buckets_and_blocks(
        representatives.drop("digest"), comparer.similarity
    )
    tiles = _build_tiles(bucketed_docs, comparer.similarity)
    candidate_blocks = map_batches(
        tiles, comparer.partner_blocks, "doc_id long, blocks array<long>"
    )
    distinct_blocks = "array_distinct(flatten(collect_set(blocks)))"
    partner_blocks = stage(
        summarize(candidate_blocks, ["doc_id"], partners=distinct_blocks)
    )
    prefiltered_texts = apply_bloom_filter(texts, partner_blocks, ["doc_id"])
    candidate_docs = bucketed_docs.join(partner_blocks, "doc_id").join(
        prefiltered_texts, "doc_id"
    )
    candidates = candidate_docs.selectExpr(
        "*", "explode(partners) AS partner"
    ).selectExpr(
        "least(block, partner) AS low",
        "greatest(block, partner) AS high",
        f"{_join_side('block', 'partner')} AS side",
        "doc_id",
        "copies",
        "sketch",
        "text",
    )
    return members, candidates.repartition("low", "high").sortWithinPartitions(
        "low", "high", "side"
    )


def _assign_buckets_and_blocks(
    representatives: DataFrame, config: Similarity
) -> DataFrame:
    """Return representatives that share an LSH bucket, with their `buckets` and `block`.

    Documents are blocked by their minimum neighbour id, so most links fall within one block and
    most texts are verified in one place. Oversized groups are split into several blocks.
    """
    band_width = config.band_values
    max_shingles = config.block_shingles
    band_hashes = representatives.selectExpr(
        "doc_id", "sketch", f"explode(sequence(0, {config.bands - 1})) AS band"
    ).selectExpr(
        "doc_id",
        "band",
        f"xxhash64(band, substring(sketch, 1 + {band_width} * band, {band_width})) AS bucket",
    )
    bucket_stats = summarize(
        band_hashes, ["bucket"], size="count(*)", least="min(doc_id)"
    )
    doc_buckets = summarize(
        band_hashes.join(stage(bucket_stats.where("size > 1")), "bucket"),
        ["doc_id"],
        anchor="min(least)",
        buckets="collect_list(struct(band, bucket, size))",
    )
    bucketed_docs = stage(representatives.join(doc_buckets, "doc_id"))
    # Count each text as at least 512 shingles, which also bounds the documents per block.
    n_blocks = f"ceil(sum(greatest(shingles, 512)) / {max_shingles})"
    oversized_groups = stage(
        summarize(bucketed_docs, ["anchor"], blocks=n_blocks).where("blocks > 1")
    )
    block_id = f"xxhash64(anchor, {_partition_id('coalesce(blocks, 1)')})"
    return derive(
        bucketed_docs.join(oversized_groups, "anchor", "left"), block=block_id
    )


def _build_tiles(bucketed_docs: DataFrame, config: Similarity) -> DataFrame:
    """Split buckets into slices and replicate each sketch to every slice pair (tile) it is in."""
    n_slices = f"ceil(size / {config.slice_docs})"
    slice_pairs = bucketed_docs.selectExpr(
        "doc_id", "block", "sketch", "inline(buckets)"
    ).selectExpr(
        "*",
        f"{_partition_id(n_slices)} AS own",
        f"explode(sequence(0, {n_slices} - 1)) AS other",
    )
    tiles = slice_pairs.selectExpr(
        "xxhash64(bucket, least(own, other), greatest(own, other)) AS tile",
        f"{_join_side('own', 'other')} AS side",
        "band",
        "doc_id",
        "block",
        "sketch",
    )
    return tiles.repartition("tile").sortWithinPartitions("tile", "side")


def _partition_id(n_partitions: str) -> str:
    """Build a SQL expression for a document's partition id.

    All splits use the same hash order, so each slice overlaps only a few blocks.
    """
    return f"floor({hash_to_unit_interval('xxhash64(doc_id)')} * {n_partitions})"


def _join_side(own_col: str, other_col: str) -> str:
    return f"if({own_col} = {other_col}, {BOTH}, if({own_col} < {other_col}, {LEFT}, {RIGHT}))"
