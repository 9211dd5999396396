"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from logweir.llm import queries
from logweir.llm.jaccard_join import similar_pairs, similarity_classes
from logweir.llm.minhash import Similarity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    create_edge_case_documents,
    generate_text,
    load_sample_texts,
    split_words,
)
from tests.support.rows import assert_same_rows, values


def get_shingles(text: str | None) -> frozenset:
    words = split_words(text and text.lower())
    return frozenset(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def find_similar_pairs(texts: dict) -> dict[tuple, float]:
    shingle_sets = {
        doc_id: shingles
        for doc_id in sorted(texts)
        if (shingles := get_shingles(texts[doc_id]))
    }
    links = {}
    for (a, left), (b, right) in combinations(shingle_sets.items(), 2):
        if 5 * min(len(left), len(right)) >= 4 * max(len(left), len(right)):
            intersection = len(left & right)
            if 5 * intersection >= 4 * (union := len(left) + len(right) - intersection):
                links[a, b] = intersection / union
    return links


def brute_force_jaccard_join(texts: dict) -> list[dict]:
    links = find_similar_pairs(texts)
    classes = {doc_id: doc_id for doc_id in texts}
    representatives = {}
    while unmerged_pairs := [
        pair for pair in links if classes[pair[0]] != classes[pair[1]]
    ]:
        for a, b in unmerged_pairs:
            classes[a] = classes[b] = min(classes[a], classes[b])
    return [
        {
            "doc_id": doc_id,
            "class_id": classes[doc_id],
            "n_links": sum(doc_id in pair for pair in links),
            "copy_of": representatives.setdefault(
                get_shingles(texts[doc_id]) or doc_id, doc_id
            ),
        }
        for doc_id in sorted(texts)
    ]


@pytest.fixture(scope="module")
def texts() -> dict:
    """A cluster straddling the similarity threshold, a long chain, duplicates and unique texts."""
    rng = random.Random(5)

    def replace_words(words: list[str], num_edits: int) -> str:
        replacements = dict.fromkeys(
            rng.sample(range(len(words)), num_edits), f"x{rng.random()}"
        )
        return " ".join(replacements.get(i, word) for i, word in enumerate(words))

    base_words = generate_text(120, seed=1).split()
    chain_words = generate_text(500, seed=2).split()
    corpus = [replace_words(base_words, rng.randrange(5)) for _ in range(150)]
    corpus += [" ".join(chain_words[start : start + 100]) for start in range(0, 400, 8)]
    corpus += [generate_text(50, seed) for seed in range(10, 40)] + [
        "Short one",
        "short\n\nONE",
        "short two",
    ]
    return dict(zip(rng.sample(range(10_000), len(corpus)), corpus))


@pytest.mark.parametrize(
    "similarity", [Similarity(), Similarity(slice_docs=16, block_shingles=8192)]
)
def test_classes_and_link_counts_are_exact_across_slice_and_block_sizes(
    spark, texts, similarity
):
    assert_same_rows(
        similarity_classes(documents(spark, texts), similarity),
        brute_force_jaccard_join(texts),
    )


def test_similar_pairs_returns_pairs_between_representatives(spark, texts):
    pairs_df, members_df = similar_pairs(
        documents(spark, texts), Similarity(block_shingles=8192)
    )
    representatives = {
        doc_id: texts[doc_id] for doc_id in values(members_df, "copy_of")
    }
    expected = [
        (a, b, jaccard)
        for (a, b), jaccard in find_similar_pairs(representatives).items()
    ]
    assert values(pairs_df, "doc_id", "other_id", "jaccard") == expected


def test_similarity_threshold_is_inclusive(spark):
    words = generate_text(104, seed=3).split()
    texts = [" ".join(words), " ".join(words[:84]), " ".join(words[21:])]
    assert values(similarity_classes(documents(spark, texts)), "doc_id", "n_links") == [
        (0, 1),
        (1, 1),
        (2, 0),
    ]


@pytest.mark.parametrize("compared", [32, 96, 175])
def test_prunes_pairs_when_posterior_is_below_tolerance(compared):
    rates = np.linspace(0, 1, 400_001)

    def compute_posterior(matches: int) -> float:
        likelihood = rates**matches * (1 - rates) ** (compared - matches)
        return likelihood[rates >= 0.8 + 0.2 / 256].sum() / likelihood.sum()

    min_matches = Similarity().fewest_matches(compared)
    assert compute_posterior(min_matches - 1) < 1e-6 <= compute_posterior(min_matches)


def test_handles_edge_cases_and_empty_input(spark):
    assert_same_rows(
        similarity_classes(create_edge_case_documents(spark)),
        brute_force_jaccard_join(EDGE_CASE_TEXTS),
    )
    assert similarity_classes(documents(spark, [])).isEmpty()


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    expected = brute_force_jaccard_join(load_sample_texts(sample_dir))
    assert any(row["class_id"] != row["copy_of"] for row in expected)
    assert_same_rows(queries.jaccard_classes(spark, sample_dir), expected)
