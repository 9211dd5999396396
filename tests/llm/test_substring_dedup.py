"""Tests for substring deduplication against a brute-force sliding-window search."""

import random
import re

import pyarrow as pa
import pytest

from logweir.llm import queries, substring_dedup
from logweir.llm.corpus import map_blocks
from logweir.llm.substring_dedup import remove_repeats, repeat_lengths
from logweir.plans.statements import get_query_sql
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    documents,
    create_edge_case_documents,
    generate_text,
    split_words,
)
from tests.support.rows import assert_same_rows, get_physical_plan, collect_rows, values


def brute_force_dedup(texts: dict, window_size: int) -> dict:
    seen, results = set(), {}
    for doc_id in sorted(texts):
        words = split_words(texts[doc_id])
        windows = [
            tuple(words[i : i + window_size])
            for i in range(len(words) - window_size + 1)
        ]
        removed = {
            i + k
            for i, window in enumerate(windows)
            if window in seen
            for k in range(window_size)
        }
        results[doc_id] = (
            len(words),
            len(removed),
            [w for i, w in enumerate(words) if i not in removed],
        )
        seen.update(windows)
    return results


def collect_dedup_results(deduped_df) -> dict:
    rows = collect_rows(deduped_df)
    assert len(rows) == len({row["doc_id"] for row in rows})
    return {
        r["doc_id"]: (r["n_words"], r["n_removed"], split_words(r["text"]))
        for r in rows
    }


def generate_overlapping_texts(count: int) -> dict:
    """Build texts from excerpts of a few sources, using a tiny vocabulary so short windows recur."""
    rng = random.Random(7)
    sources = [generate_text(90, seed, vocabulary=4).split() for seed in range(6)] + [
        ["echo"] * 90
    ]

    def sample_excerpt() -> str:
        start = rng.randrange(60)
        return " ".join(rng.choice(sources)[start : start + rng.randrange(70)])

    doc_ids = rng.sample(range(-500, 500), count)
    return {
        doc_id: "\n".join(sample_excerpt() for _ in range(rng.randrange(4)))
        for doc_id in doc_ids
    }


@pytest.mark.parametrize(("min_words", "first_length"), [(13, 4), (50, 3), (2, 4)])
def test_dedup_matches_brute_force(spark, min_words, first_length):
    texts = generate_overlapping_texts(120)
    deduped_df = remove_repeats(documents(spark, texts), min_words, first_length)
    assert collect_dedup_results(deduped_df) == brute_force_dedup(texts, min_words)


def test_bucket_windows_can_be_processed_in_multiple_batches(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "_WINDOWS_AT_ONCE", 1)
    monkeypatch.setattr(substring_dedup, "_SMALLEST_BUCKET_BYTES", 500)
    monkeypatch.setattr("logweir.llm.corpus.BLOCK_BYTES", 600)
    texts = generate_overlapping_texts(40)
    assert collect_dedup_results(
        remove_repeats(documents(spark, texts))
    ) == brute_force_dedup(texts, 13)


@pytest.mark.parametrize(("length", "share"), [(4, 0.2), (8, 0.3)])
def test_pruning_pass_emits_few_windows_and_balances_buckets(length, share):
    texts = [generate_text(1000, seed) for seed in range(50)]
    search = substring_dedup._DuplicateWindowSearch(
        length, 13, buckets=8, exact=False, later_only=False
    )
    bucketed_windows = search.windows(
        pa.record_batch({"doc_id": list(range(50)), "text": texts})
    )
    bucket_sizes = [
        len(records) // search.record.itemsize
        for records in bucketed_windows["records"].to_pylist()
    ]
    assert sum(bucket_sizes) < share * 50_000
    assert len(bucket_sizes) == 8 and max(bucket_sizes) < 1.25 * min(bucket_sizes)


def test_detects_duplicates_near_window_size_at_any_offset(spark):
    rng = random.Random(11)
    source = generate_text(1500, seed=5).split()

    def sample_padded_excerpt() -> str:
        start = rng.randrange(1480)
        padding = generate_text(rng.randrange(25), rng.getrandbits(30))
        return " ".join(
            [*source[start : start + rng.randrange(4, 17)], *padding.split()]
        )

    texts = {
        n: " ".join(sample_padded_excerpt() for _ in range(rng.randrange(8)))
        for n in range(300)
    }
    expected = brute_force_dedup(texts, 13)
    assert sum(n_removed == 13 for _, n_removed, _ in expected.values()) > 10
    assert collect_dedup_results(remove_repeats(documents(spark, texts))) == expected


def test_joins_shuffle_spans_but_not_text(spark, monkeypatch):
    plans = []

    def map_blocks_spy(df, *args):
        plans.append(get_physical_plan(df))
        return map_blocks(df, *args)

    monkeypatch.setattr(substring_dedup, "map_blocks", map_blocks_spy)
    monkeypatch.setattr(substring_dedup, "_SMALLEST_BUCKET_BYTES", 1000)
    texts = generate_overlapping_texts(40)
    initial_tables = spark.catalog.listTables()
    assert collect_dedup_results(
        remove_repeats(documents(spark, texts))
    ) == brute_force_dedup(texts, 13)
    join_plans = [plan for plan in plans if "Join" in plan]
    assert len(join_plans) == 3 and spark.catalog.listTables() == initial_tables
    for plan in join_plans:
        assert plan.count("Exchange") == 1 and not re.search("Broadcast|Sort", plan)
        assert "text#" not in plan.partition("Exchange")[2]


def test_preserves_whitespace_in_retained_text(spark):
    passage = generate_text(13, seed=3)
    texts = [f" {passage}\n{passage}\n", f"Dear\tall,\n\nsee {passage} and\n  so on"]
    first, second = collect_rows(
        remove_repeats(documents(spark, texts)).orderBy("doc_id")
    )
    assert (first["text"], first["removed"]) == (texts[0], [])
    assert second["text"] == "Dear\tall,\n\nsee and\n  so on"
    assert second["removed"] == [{"start": 3, "end": 16}]


def test_window_size_doubles_until_no_candidates_remain(spark):
    source = generate_text(100, seed=4).split()
    texts = [" ".join(source[:n]) for n in (100, 63, 16, 7, 3)]
    assert values(repeat_lengths(documents(spark, texts)), "doc_id", "length") == [
        (0, 32),
        (1, 32),
        (2, 16),
        (3, 4),
    ]


def test_handles_edge_cases_and_empty_input(spark):
    assert collect_dedup_results(
        remove_repeats(create_edge_case_documents(spark))
    ) == brute_force_dedup(EDGE_CASE_TEXTS, 13)
    assert remove_repeats(documents(spark, [])).isEmpty()
    assert collect_dedup_results(remove_repeats(documents(spark, [None]))) == {
        0: (0, 0, [])
    }


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_corpus_sql(sample_dir, get_query_sql(queries.substring_dedup))
    assert any(row["n_removed"] for row in expected)
    assert_same_rows(queries.substring_dedup(spark, sample_dir), expected)
