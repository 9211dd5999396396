"""A positional inverted index for phrase and proximity search over a corpus.

The index is partitioned by document: each segment covers one block of texts and has one row per
term. This keeps posting lists short even for the most frequent terms, and building the index
requires no shuffle.

Terms are runs of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.llm.arrays import (
    bounded_slices,
    to_list_array,
    merge_spans,
    sizes_to_offsets,
    parent_indices,
    ragged_range,
)
from logweir.llm.corpus import map_blocks, stage, text_bytes, select_texts
from logweir.llm.words import ALPHANUMERIC, Words
from logweir.operators.frames import derive, union_all

# `gaps` holds delta-encoded word positions within the segment. The row for the empty term is a
# sentinel that lists the segment's `documents` in order.
_SCHEMA = """segment bigint, term binary, gaps array<int>,
    documents array<struct<doc_id: bigint, n_words: bigint>>"""

# Bytes of phrase text to collect and broadcast per scan of the index.
PHRASE_BLOCK_BYTES = 2 * 1024 * 1024

_CANDIDATE_BATCH_SIZE = 500_000


@dataclass(frozen=True)
class PhraseIndex:
    postings: DataFrame

    @classmethod
    def build(cls, docs_df: DataFrame, path: str | None = None) -> PhraseIndex:
        """Index every word of every document into a new directory, by default in shared storage.

        A null text has no words. Null and duplicate ids are handled as in
        `corpus.deduplicate_by_doc_id`, and other columns are ignored.
        """
        return cls(
            stage(map_blocks(select_texts(docs_df), _build_segment, _SCHEMA), path)
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> PhraseIndex:
        """Load an existing index, e.g. to search for a benchmark released after it was built."""
        return cls(spark.read.schema(_SCHEMA).parquet(path))

    def documents(self) -> DataFrame:
        """Return the `doc_id` and `n_words` of every indexed document."""
        return self.postings.where("term = X''").selectExpr("inline(documents)")

    def search(
        self,
        items_df: DataFrame,
        window: int = 13,
        slop: int = 0,
        block_bytes: int = PHRASE_BLOCK_BYTES,
    ) -> DataFrame:
        """Find all occurrences of the n-grams of each item, given as `item_id` and `text`.

        An n-gram is `window` consecutive words of an item, or the whole item if it is shorter. It
        matches where its words appear in order with at most `slop` intervening words in total, so
        0 means exact phrase search. Returns `doc_id`, `item_id` and the half-open word range
        [`start`, `end`). Overlapping or adjacent matches of an item are merged.

        Items with null text or no words match nothing, and duplicate items count once. Texts that
        share an id may produce overlapping matches. There is no limit on the number of items: they
        are searched in blocks of about `block_bytes`.
        """
        if window < 1 or slop < 0:
            raise ValueError("a window has at least one word, and slop is not negative")
        items_df = derive(
            items_df.select("item_id", "text").distinct(), lot="xxhash64(item_id, text)"
        )
        num_blocks = max(1, math.ceil(text_bytes(items_df) / block_bytes))
        block_dfs = (
            items_df.where(f"pmod(lot, {num_blocks}) = {block}")
            for block in range(num_blocks)
        )
        return union_all(
            [self._search_block(block_df, window, slop) for block_df in block_dfs]
        )

    def _search_block(self, items_df: DataFrame, window: int, slop: int) -> DataFrame:
        spark = items_df.sparkSession
        vocabulary, phrases = _Phrases.of(items_df.toArrow(), window)
        terms = pa.table(
            {
                "term": pa.concat_arrays([pa.array([b""]), vocabulary]),
                "term_no": np.arange(-1, len(vocabulary)),
            }
        )
        postings_df = self.postings.join(
            F.broadcast(spark.createDataFrame(terms)), "term"
        ).drop("term")
        broadcast_phrases = spark.sparkContext.broadcast(vars(phrases))

        def search_segment(rows: pa.Table) -> pa.Table:
            return _Segment(rows, _Phrases(**broadcast_phrases.value)).matches(slop)

        item_type = items_df.schema["item_id"].dataType.simpleString()
        schema = f"doc_id bigint, item_id {item_type}, start bigint, end bigint"
        try:
            return stage(
                postings_df.groupBy("segment").applyInArrow(search_segment, schema)
            )
        finally:
            broadcast_phrases.destroy()


def _tokenize(texts: pa.Array) -> Words:
    return Words.of(texts, ALPHANUMERIC, lower_ascii=True)


def _build_segment(block: pa.RecordBatch) -> pa.RecordBatch:
    words = _tokenize(block["text"])
    vocabulary, codes = words.encoded()
    positions = np.sort(codes.astype(np.int64) << 32 | np.arange(len(codes))).astype(
        np.int32
    )
    offsets = sizes_to_offsets(np.bincount(codes))
    gaps = np.diff(positions, prepend=np.int32(0))
    gaps[offsets[:-1]] = positions[offsets[:-1]]
    documents = pa.StructArray.from_arrays(
        [block["doc_id"], words.counts()], ["doc_id", "n_words"]
    )
    return pa.record_batch(
        {
            "segment": np.full(len(offsets), block["doc_id"][0].as_py()),
            "term": pa.concat_arrays([pa.array([b""]), vocabulary]),
            "gaps": to_list_array(gaps, np.append(0, offsets)),
            "documents": to_list_array(
                documents, np.append(0, np.full(len(offsets), len(block)))
            ),
        }
    )


@dataclass(frozen=True)
class _Phrases:
    """Dictionary-encoded query n-grams.

    N-gram `i` belongs to `items[i]` and spans `lengths[i]` term ids from `terms[starts[i]]`.
    """

    item_ids: pa.Array
    terms: np.ndarray
    items: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table, window: int) -> tuple[pa.Array, _Phrases]:
        """Tokenize the items and return the vocabulary and the encoded n-grams."""
        words = _tokenize(rows["text"].combine_chunks())
        vocabulary, codes = words.encoded()
        ids = rows["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
        lengths = np.minimum(words.counts(), window)
        ngram_counts = np.where(lengths > 0, words.counts() - lengths + 1, 0)
        return vocabulary, cls(
            item_ids=ids.dictionary,
            terms=codes.astype(np.int64),
            items=np.repeat(ids.indices.to_numpy(), ngram_counts),
            starts=ragged_range(words.offsets[:-1], ngram_counts),
            lengths=np.repeat(lengths, ngram_counts),
        )


class _Segment:
    """One segment's decoded posting lists for the query terms."""

    def __init__(self, rows: pa.Table, phrases: _Phrases) -> None:
        rows = rows.sort_by("term_no")
        self.phrases = phrases
        self.doc_ids, n_words = rows["documents"][0].values.flatten()
        self.doc_offsets = sizes_to_offsets(n_words.to_numpy())

        terms = rows["term_no"].to_numpy()[1:]
        gaps = rows["gaps"].combine_chunks()[1:]
        sizes = gaps.value_lengths().to_numpy()
        prefix_sums = sizes_to_offsets(gaps.flatten().to_numpy())
        self.positions = prefix_sums[1:] - np.repeat(
            prefix_sums[sizes_to_offsets(sizes)[:-1]], sizes
        )
        self.frequency = np.zeros(phrases.terms.max(initial=0) + 1, np.int32)
        self.frequency[terms] = sizes
        self.list_offsets = sizes_to_offsets(self.frequency)
        self.postings = np.append(np.repeat(terms, sizes) << 32 | self.positions, 2**62)

    def matches(self, slop: int) -> pa.Table:
        phrases = self.phrases
        missing_cumsum = sizes_to_offsets(self.frequency[phrases.terms] == 0)
        ngrams = np.flatnonzero(
            missing_cumsum[phrases.starts + phrases.lengths]
            == missing_cumsum[phrases.starts]
        )
        # Sort each n-gram's word offsets, rarest term first. Short n-grams repeat their last word.
        width = phrases.lengths.max(initial=1)
        word_offsets = np.minimum(np.arange(width), phrases.lengths[ngrams, None] - 1)
        frequency = self.frequency[
            phrases.terms[phrases.starts[ngrams, None] + word_offsets]
        ]
        word_offsets = np.take_along_axis(
            word_offsets, np.argsort(frequency, axis=1), axis=1
        )

        spans = [np.zeros((3, 0), np.int64)]
        for chunk in bounded_slices(
            frequency.min(axis=1) * (slop + 1), _CANDIDATE_BATCH_SIZE
        ):
            spans.append(
                np.array(self._intersect(ngrams[chunk], word_offsets[chunk], slop))
            )
        keys, starts, ends = merge_spans(*np.hstack(spans))
        return pa.table(
            {
                "doc_id": self.doc_ids.take(keys >> 32),
                "item_id": phrases.item_ids.take(keys & 0xFFFFFFFF),
                "start": starts - self.doc_offsets[keys >> 32],
                "end": ends - self.doc_offsets[keys >> 32],
            }
        )

    def _next(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's next occurrence at or after a position, or a past-the-end sentinel."""
        next_postings = self.postings[
            np.searchsorted(self.postings, (terms << 32) + positions)
        ]
        return np.minimum(next_postings - (terms << 32), 2**31)

    def _intersect(
        self, ngrams: np.ndarray, word_offsets: np.ndarray, slop: int
    ) -> tuple:
        """Intersect each n-gram's posting lists, rarest first, and return the matching spans."""
        phrases = self.phrases
        ngram_starts = self.phrases.starts[ngrams]
        rarest = phrases.terms[ngram_starts + word_offsets[:, 0]]
        rows = parent_indices(sizes_to_offsets(self.frequency[rarest]))
        anchors = self.positions[
            ragged_range(self.list_offsets[rarest], self.frequency[rarest])
        ]
        starts = (
            (anchors - word_offsets[rows, 0])[:, None] - np.arange(slop + 1)
        ).ravel()
        rows = np.repeat(rows, slop + 1)[starts >= 0]
        starts = starts[starts >= 0]
        for offset in word_offsets.T[1:]:
            expected = starts + offset[rows]
            within_slop = (
                self._next(phrases.terms[ngram_starts[rows] + offset[rows]], expected)
                <= expected + slop
            )
            rows = rows[within_slop]
            starts = starts[within_slop]

        # Scan the few remaining candidates word by word to find where each match ends.
        ngram_starts = ngram_starts[rows]
        lengths = phrases.lengths[ngrams[rows]]
        first_term_matches = self._next(phrases.terms[ngram_starts], starts) == starts
        ends = starts
        for offset in range(word_offsets.shape[1]):
            terms = phrases.terms[ngram_starts + np.minimum(offset, lengths - 1)]
            ends = np.where(offset < lengths, self._next(terms, ends) + 1, ends)
        doc_idx = np.searchsorted(self.doc_offsets, starts, side="right") - 1
        is_match = (
            first_term_matches
            & (ends - starts <= lengths + slop)
            & (ends <= self.doc_offsets[doc_idx + 1])
        )
        keys = doc_idx << 32 | phrases.items[ngrams[rows]]
        return merge_spans(keys[is_match], starts[is_match], ends[is_match])
