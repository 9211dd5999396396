"""Tests for inverted index phrase search, checked against a brute-force scan."""

import re

import pytest

from logweir.llm import queries
from logweir.llm.decontamination import contamination
from logweir.llm.phrase_index import PhraseIndex
from logweir.plans.statements import get_query_sql
from tests.llm.support import (
    SHARED_TEXT,
    run_corpus_sql,
    documents,
    create_edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support.rows import assert_same_rows, values

ITEMS_SCHEMA = "item_id bigint, text string"


def find_contaminated_positions(
    text: str, item_text: str, window: int, slop: int
) -> set[int]:
    doc_words, item_words = (
        re.findall("[0-9a-z]+", raw_text.lower()) for raw_text in (text, item_text)
    )
    ngram_size = min(window, len(item_words))
    positions = set()
    for ngram in (
        item_words[i : i + ngram_size] for i in range(len(item_words) - ngram_size + 1)
    ):
        for start in (i for i, word in enumerate(doc_words) if [word] == ngram[:1]):
            remaining, end = list(ngram), start
            while remaining and end < min(len(doc_words), start + ngram_size + slop):
                remaining = remaining[doc_words[end] == remaining[0] :]
                end = end + 1
            positions.update(() if remaining else range(start, end))
    return positions


@pytest.mark.parametrize(
    ("window", "slop", "block_bytes"), [(5, 0, 10**6), (6, 2, 100)]
)
def test_phrase_and_proximity_search_match_brute_force_scan(
    spark, window, slop, block_bytes
):
    texts = [generate_text(seed % 50, seed, vocabulary=5) for seed in range(80)]
    items = [
        (n, generate_text(2 * n, 100 + n, vocabulary=5).upper().replace(" ", ", "))
        for n in range(9)
    ]
    index = PhraseIndex.build(documents(spark, texts))
    matches_df = index.search(
        table(spark, ITEMS_SCHEMA, items), window, slop, block_bytes
    )
    assert values(
        matches_df, "doc_id", "item_id", "explode(sequence(start, end - 1))"
    ) == sorted(
        (doc_id, item_id, position)
        for doc_id, text in enumerate(texts)
        for item_id, item_text in items
        for position in find_contaminated_positions(text, item_text, window, slop)
    )


def test_persisted_index_is_searchable_and_respects_document_boundaries(
    spark, tmp_path
):
    texts = ["so red", "green again", "Red-green", "RED Éa", "red éa"]
    PhraseIndex.build(documents(spark, texts).coalesce(1), f"{tmp_path}/index")
    items_df = table(
        spark, "item_id string, text string", [("a", "red green"), ("b", "red Éa")]
    )
    matches_df = PhraseIndex.open(spark, f"{tmp_path}/index").search(items_df)
    assert values(matches_df, "doc_id", "item_id", "start", "end") == [
        (2, "a", 0, 2),
        (3, "b", 0, 2),
    ]


def test_contamination_threshold_is_five_percent_of_words(spark):
    texts = [f"{generate_text(n, seed=1)} the answer" for n in (38, 39)]
    result_df = contamination(
        PhraseIndex.build(documents(spark, texts)),
        table(spark, ITEMS_SCHEMA, [(1, "The answer?")]),
    )
    assert values(result_df, "n_words", "n_hit", "contaminated") == [
        (40, 2, True),
        (41, 2, False),
    ]


def test_handles_edge_cases_and_empty_input(spark):
    index = PhraseIndex.build(create_edge_case_documents(spark))
    rows = [
        (10, SHARED_TEXT),
        (10, SHARED_TEXT),
        (9, SHARED_TEXT),
        (None, "zulu"),
        (7, None),
        (8, "?!"),
    ]
    items_df = with_conflicting_columns(table(spark, ITEMS_SCHEMA, rows))
    assert values(
        contamination(index, items_df), "doc_id", "n_words", "n_hit", "item_ids"
    ) == [
        (-(2**63), 40, 40, [9, 10]),
        (1, 0, 0, []),
        (2, 0, 0, []),
        (3, 0, 0, []),
        (4, 40, 40, [9, 10]),
        (5, 1, 1, []),
        (6, 4, 0, []),
        (2**63 - 1, 60_040, 40, [9, 10]),
    ]
    assert (
        values(contamination(index, items_df.limit(0)), "contaminated") == [False] * 8
    )
    assert contamination(PhraseIndex.build(documents(spark, [])), items_df).isEmpty()
    null_text_index = PhraseIndex.build(documents(spark, [None]))
    assert values(contamination(null_text_index, items_df), "n_words") == [0]


def test_benchmark_contamination_matches_reference_sql(spark, sample_dir):
    expected = run_corpus_sql(
        sample_dir, get_query_sql(queries.benchmark_contamination)
    )
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(queries.benchmark_contamination(spark, sample_dir), expected)
