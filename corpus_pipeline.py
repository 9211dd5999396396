"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the documents from the previous stage, and the data directory,
which also contains the labels and the benchmark. Every stage except the last returns documents.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from logweir.llm import toxicity
from logweir.llm.corpus import (
    BENCHMARK,
    DOCUMENTS,
    LABELS,
    deduplicate_by_doc_id,
    scratch,
    stage,
    stage_once,
)
from logweir.llm.decontamination import contamination
from logweir.llm.jaccard_join import similarity_classes
from logweir.llm.packing import pack
from logweir.llm.phrase_index import PhraseIndex
from logweir.llm.queries import TOXIC_SCORE, surrogate_secret
from logweir.llm.surrogates import replace_personal_data
from logweir.llm.tokenization import tokenize_and_chunk
from logweir.operators.frames import derive
from logweir.session import new_work_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on documents labeled toxic and drop every document it flags.

    Rows are scored independently, with null text as empty. Without toxic labels, all rows are kept.
    """
    scored = toxicity.train(docs, LABELS.load(spark, sf_dir)).score(docs)
    return scored.where(f"score < {TOXIC_SCORE}D").select(*DOCUMENTS.fields)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest `doc_id` in each cluster of exact or near duplicates, and all blank texts."""
    return _exclude_documents(
        docs, similarity_classes(docs).where("doc_id <> class_id")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose word overlap with the benchmark reaches 5%. Blank texts are kept."""
    with scratch(spark) as materialize:
        overlap = materialize(
            contamination(PhraseIndex.build(docs), BENCHMARK.load(spark, sf_dir))
        )
    return _exclude_documents(docs, overlap.where("contaminated"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values and update `n_chars` to match. No rows are dropped."""
    masked = replace_personal_data(
        docs.select(*DOCUMENTS.fields), surrogate_secret(spark)
    )
    return derive(masked, n_chars="if(n_replaced > 0, length(text), n_chars)").drop(
        "n_replaced"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each chunk's token `ids`, their checksum, and its position in a 2,048-token sequence.

    Null text is treated as empty. `packing.assemble_sequences` turns these rows into sequences.
    """
    return pack(derive(tokenize_and_chunk(docs), ids_crc32="crc32(ids)"))


def _exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Deduplicate by `doc_id` and anti-join `excluded_docs`. Result IDs are unique and non-null."""
    excluded_ids = stage(excluded_docs.select("doc_id"))
    return deduplicate_by_doc_id(docs.select(*DOCUMENTS.fields)).join(
        excluded_ids, "doc_id", "left_anti"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each result under `output`.

    Reusing the `output` of an interrupted run resumes after its last completed stage, so different
    input needs a different directory. Defaults to a new directory in shared storage.
    """
    output = output or new_work_folder(spark, "corpus")
    docs = DOCUMENTS.load_spread(spark, sf_dir)
    for name, stage_fn in STAGES:
        docs = stage_once(
            spark, f"{output}/{name}", partial(stage_fn, spark, docs, sf_dir)
        )
    return docs
