"""Tests for encoding against the reference tokenizer and packing against its lower bound."""

import math
import os
import random
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from logweir.llm import queries, tokenization
from logweir.llm.packing import assemble_sequences, pack, plan_sequences
from logweir.llm.tokenization import Encoder, tokenize_and_chunk
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    create_edge_case_documents,
    load_sample_texts,
    table,
    with_conflicting_columns,
)
from tests.support.rows import assert_same_rows, collect_rows, values


def read_tokenizer_definition(filename: str = "byte_bpe_50k.json") -> str:
    return Path(os.environ["TOKENIZER_DIR"], filename).read_text(encoding="utf-8")


def encode_texts(texts: dict) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    return {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for doc_id, text in texts.items()
    }


def get_sequence_lengths(chunks: list[dict]) -> list[int]:
    lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == lengths[chunk["sequence_id"]]
        lengths[chunk["sequence_id"]] += chunk["length"]
    return list(lengths.values())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_word_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokenization, "_REMEMBERED_WORDS", 500)
    fragments = [
        *"     \n\n\t\r\x1c\x85\xa0\u1680\u2003\u2028\u205f\u3000\u200bà配🚢1.,)'\""
    ]
    fragments += ["'s", "'ll", "the", "The", "cat", "42", "<|endoftext|>"]
    rng = random.Random(1)
    encoder = Encoder(read_tokenizer_definition(name))
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    for _ in range(5):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(400)
        ]
        for batch in (texts, texts, [""]):
            ids, offsets = encoder.encode(pa.array(batch))
            actual = [
                ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
            ]
            assert actual == [
                tokenizer.encode(t, add_special_tokens=False).ids for t in batch
            ]


@settings(max_examples=200, deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 60), st.integers(1, 5) | st.integers(1, 10**12)))
def test_plan_assigns_each_chunk_once_within_capacity(histogram):
    plan = plan_sequences(histogram, 60)
    assigned_counts = Counter()
    for pattern in plan:
        assert pattern.sequences > 0 and 0 < sum(pattern.pieces.elements()) <= 60
        assigned_counts.update(
            {length: n * pattern.sequences for length, n in pattern.pieces.items()}
        )
    assert assigned_counts == histogram
    assert len(plan) <= 6 * len(histogram)


def test_plan_finds_exact_fits_missed_by_best_fit():
    # Plain best fit would pair each 5 with a 4 and need three sequences instead of two.
    plan = plan_sequences({5: 1, 4: 1, 3: 3, 2: 1}, 10)
    assert [sorted(pattern.pieces.elements()) for pattern in plan] == [
        [2, 3, 5],
        [3, 3, 4],
    ]
    (pattern,) = plan_sequences({70: 2, 13: 2, 10: 2, 7: 2}, 100)
    assert (sorted(pattern.pieces), pattern.sequences) == ([7, 10, 13, 70], 2)


@pytest.mark.parametrize(
    ("shortest", "longest"), [(1, 2048), (1, 300), (500, 900), (600, 1300)]
)
def test_plan_uses_no_more_sequences_than_best_fit_decreasing(shortest, longest):
    rng, free_space = random.Random(2), []
    lengths = [rng.randint(shortest, longest) for _ in range(1500)]
    for length in sorted(lengths, reverse=True):
        best_fit_idx = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(best_fit_idx) if best_fit_idx < len(free_space) else 2048)
            - length,
        )
    assert sum(
        pattern.sequences for pattern in plan_sequences(Counter(lengths), 2048)
    ) <= len(free_space)


def test_edge_case_documents_round_trip_through_packing(spark):
    packed_df = pack(
        tokenize_and_chunk(create_edge_case_documents(spark), max_tokens=128),
        capacity=128,
    )
    chunks_by_doc = defaultdict(dict)
    for sequence in collect_rows(assemble_sequences(packed_df)):
        ids = np.frombuffer(sequence["ids"], "<u4").tolist()
        assert len(ids) == sequence["length"] <= 128
        for chunk in sequence["pieces"]:
            chunks_by_doc[chunk["doc_id"]][chunk["piece"]] = ids[chunk["offset"] :][
                : chunk["length"]
            ]
    actual = {
        d: [i for n in range(len(chunks)) for i in chunks[n]]
        for d, chunks in chunks_by_doc.items()
    }
    assert actual == encode_texts(EDGE_CASE_TEXTS)


def test_handles_edge_case_chunks_and_empty_input(spark):
    rows = [(1, 0, 4)] * 900 + [(None, None, 2), (2, 0, None), (3, 0, 0), (4, 0, 11)]
    chunks_df = with_conflicting_columns(
        table(spark, "doc_id bigint, piece int, length int", rows)
    )
    packed_df = pack(chunks_df, capacity=10)
    assert values(
        packed_df.where("sequence_id IS NULL AND row = 'extra'"), "doc_id"
    ) == [2, 3, 4]
    assert sorted(
        get_sequence_lengths(collect_rows(packed_df.where("offset >= 0")))
    ) == [8] * 449 + [10]
    assert pack(tokenize_and_chunk(documents(spark, []))).isEmpty()


def test_query_packs_sample_data_near_optimally(spark, sample_dir):
    expected = []
    for doc_id, ids in encode_texts(load_sample_texts(sample_dir)).items():
        boundaries = [0, *range((len(ids) - 1) % 2048 + 1, len(ids) + 1, 2048)]
        for chunk_idx, (start, stop) in enumerate(zip(boundaries, boundaries[1:])):
            checksum = zlib.crc32(np.array(ids[start:stop], "<u4"))
            chunk = {
                "doc_id": doc_id,
                "piece": chunk_idx,
                "start": start,
                "length": stop - start,
            }
            expected.append(chunk | {"ids_crc32": checksum})
    chunks = collect_rows(queries.sequence_packing(spark, sample_dir))
    assert_same_rows(expected, chunks)
    lengths = get_sequence_lengths(chunks)
    assert max(lengths) <= 2048
    assert len(lengths) <= math.ceil(1.01 * sum(lengths) / 2048)
