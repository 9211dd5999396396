"""Predefined queries that run the corpus operators on a data directory.

Where an operator returns text or token ids, its query reports digests instead, which are small
enough to store and compare between runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweir.llm import toxicity
from logweir.llm.corpus import BENCHMARK, DOCUMENTS, LABELS, PAGES
from logweir.llm.decontamination import contamination
from logweir.llm.html_extraction import extract_main_text, learn_weights
from logweir.llm.jaccard_join import similarity_classes
from logweir.llm.packing import pack
from logweir.llm.phrase_index import PhraseIndex
from logweir.llm.quality import judge_quality
from logweir.llm.sharding import assign_shards
from logweir.llm.substring_dedup import remove_repeats
from logweir.llm.surrogates import replace_personal_data
from logweir.llm.tokenization import tokenize_and_chunk
from logweir.operators.frames import derive

# Documents scoring at or above this threshold are classified as toxic.
TOXIC_SCORE = 0.3

# Spark config key for the surrogate secret. The default is public and only meant to make demo runs
# reproducible: anyone who knows the secret can test whether a given person was in the corpus.
SURROGATE_SECRET = "spark.logweir.surrogate.secret"
_DEMO_SECRET = "trial"


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-grams seen in earlier documents; return word counts and a digest of the rest."""
    normalized_text = r"trim(regexp_replace(text, r'[ \t-\r]{2,}|[\t-\r]', ' '))"
    return remove_repeats(DOCUMENTS.load_spread(spark, data_dir)).selectExpr(
        "doc_id", "n_words", "n_removed", f"sha2({normalized_text}, 256) AS kept_sha256"
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights learned from pages that mark their article."""
    pages = PAGES.load_spread(spark, data_dir)
    extracted_df = extract_main_text(pages, learn_weights(pages))
    return extracted_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return each chunk's position."""
    chunks_df = tokenize_and_chunk(DOCUMENTS.load_spread(spark, data_dir))
    return pack(chunks_df.selectExpr("* EXCEPT (ids)", "crc32(ids) AS ids_crc32"))


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards, balanced by row count and stratified by source."""
    docs = derive(
        DOCUMENTS.load(spark, data_dir),
        size="coalesce(octet_length(text), 0) + 1L",
        text_crc32="crc32(coalesce(text, ''))",
    )
    return assign_shards(docs).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it passes its language's cutoffs."""
    quality_df = judge_quality(
        DOCUMENTS.load_spread(spark, data_dir), LABELS.load(spark, data_dir)
    )
    return quality_df.selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "array_join(broken_rules, ',') AS broken_rules",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, with a quarter `held_out` from training for evaluation."""
    is_held_out = "crc32(string(doc_id)) % 4 = 2"
    docs = derive(DOCUMENTS.load_spread(spark, data_dir), held_out=is_held_out)
    labels = LABELS.load(spark, data_dir).where(f"NOT {is_held_out}")
    scored_df = toxicity.train(docs.where("NOT held_out"), labels).score(docs)
    return scored_df.selectExpr(
        "doc_id", "held_out", "score", f"int(score >= {TOXIC_SCORE}D) AS predicted"
    )


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, and the replacement count."""
    docs = DOCUMENTS.load_spread(spark, data_dir).select("doc_id", "text")
    return replace_personal_data(docs, surrogate_secret(spark))


def surrogate_secret(spark: SparkSession) -> str:
    return spark.conf.get(SURROGATE_SECRET, _DEMO_SECRET)


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return similarity_classes(DOCUMENTS.load_spread(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 13-gram overlap with the benchmark and a digest of matched items."""
    index = PhraseIndex.build(DOCUMENTS.load_spread(spark, data_dir))
    item_ids_csv = "array_join(sort_array(cast(item_ids AS array<string>)), ',')"
    return contamination(index, BENCHMARK.load(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        f"sha2({item_ids_csv}, 256) AS items_sha256",
        "contaminated",
    )
