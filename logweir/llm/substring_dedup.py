"""Cross-document substring deduplication using word windows of doubling length.

A window can only be a duplicate if all shorter windows inside it are. The search therefore starts
with short windows, prunes each document to the spans around those that occur in other documents,
and searches only those spans for windows of twice the length. It stops when no candidates remain
or the windows reach the minimum length for removal; any longer duplicate is a chain of those.

The earlier levels only prune candidates: a false positive adds a little work but does not change
the result. They therefore compare just 32 hash bits within a bucket, and just one short window per
full-length window, its anchor (a minimizer). The anchor depends only on the words, so all copies
of a window share it and none is missed. The final level compares every remaining window by a
128-bit hash.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from logweir.llm.arrays import (
    to_list_array,
    merge_spans,
    sizes_to_offsets,
    parent_indices,
    ragged_range,
    run_offsets,
    mix64,
    sliding_argmin,
)
from logweir.llm.bundles import BUNDLE_SCHEMA, bundle_by_bucket, map_buckets
from logweir.llm.corpus import (
    BLOCK_BYTES,
    map_blocks,
    scratch,
    stage,
    stage_by_document,
    text_bytes,
    select_texts,
)
from logweir.llm.words import Words, hash_binaries, window_hashes
from logweir.operators.frames import summarize, union_all

# Half-open ranges of zero-based word positions, relative to the full document.
_SPANS_TYPE = "array<struct<start: int, end: int>>"
_LOCATION_DTYPE = [("position", "<i4"), ("doc_id", "<i8")]

# Number of new windows a bucket buffers before dropping known duplicates.
_WINDOWS_AT_ONCE = 1_000_000
_SMALLEST_BUCKET_BYTES = 256 * 1024

# Maximum blocks per partition, since each join task holds its partition's spans in memory.
_BLOCKS_PER_PARTITION = 32


def remove_repeats(
    docs: DataFrame, min_words: int = 13, initial_length: int = 4
) -> DataFrame:
    """Remove every `min_words`-word window that also occurs in a document with a lower `doc_id`.

    Words are split on ASCII whitespace and compared exactly. Windows are matched against the
    original input, and repeats within a single document are ignored. Returns one row per document
    with `doc_id`, `n_words`, `n_removed`, the `removed` spans of word positions, and the remaining
    `text`: the retained passages, unchanged and joined by a space.

    Null text is treated as empty, and text shorter than a window is unchanged. Long texts are never
    truncated. Null and duplicate ids are handled as in `corpus.deduplicate_by_doc_id`, and other
    columns are ignored.

    The result reads from a staged copy of the texts, which an enclosing `scratch` block deletes.
    """
    if min(min_words, initial_length) < 1:
        raise ValueError("a window has at least one word")
    texts, num_buckets, parts = _repartition_texts(select_texts(docs))
    candidates = texts
    length = min(initial_length, min_words)
    with scratch(docs.sparkSession) as keep:
        while True:
            is_final = length == min_words
            level = _DuplicateWindowSearch(
                length, min_words, num_buckets, exact=is_final, later_only=is_final
            )
            repeats = _repeats(candidates, level)
            if is_final or repeats.isEmpty():
                break
            candidates, length = _narrow_to_repeats(candidates, repeats, parts), min(
                2 * length, min_words
            )
            num_buckets = _num_buckets(candidates)
        repeats = keep(repeats)
    schema = f"doc_id bigint, n_words bigint, n_removed bigint, removed {_SPANS_TYPE}, text string"
    joined_df = texts.join(repeats.hint("shuffle_hash"), "doc_id", "left")
    return map_blocks(
        joined_df.selectExpr("doc_id", "text", "coalesce(spans, array()) AS spans"),
        _remove_spans,
        schema,
    )


def repeat_lengths(docs: DataFrame, initial_length: int = 4) -> DataFrame:
    """Estimate shared passage lengths by doubling the window until no candidates remain.

    Returns `doc_id` and `length` for each document that shares a window with another document,
    where `length` is the longest match among `initial_length`, twice that, and so on. Useful for
    tuning `min_words`. Nulls and duplicate ids are handled as in `remove_repeats`.
    """
    candidates, num_buckets, parts = _repartition_texts(select_texts(docs))
    length, level_dfs = initial_length, []
    while True:
        level = _DuplicateWindowSearch(
            length, length, num_buckets, exact=True, later_only=False
        )
        repeats = _repeats(candidates, level)
        level_dfs.append(repeats.selectExpr("doc_id", f"{length} AS length"))
        if repeats.isEmpty():
            return summarize(union_all(level_dfs), ["doc_id"], length="max(length)")
        candidates = _narrow_to_repeats(candidates, repeats, parts)
        length = 2 * length
        num_buckets = _num_buckets(candidates)


def _repartition_texts(texts: DataFrame) -> tuple[DataFrame, int, int]:
    """Repartition once for all later joins; return the texts, bucket count and partition count."""
    num_buckets = _num_buckets(texts)
    shuffle_partitions = int(
        texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    parts = max(
        min(num_buckets, shuffle_partitions),
        math.ceil(num_buckets / _BLOCKS_PER_PARTITION),
    )
    return (
        stage_by_document(texts.repartition(parts, "doc_id"), parts),
        num_buckets,
        parts,
    )


def _num_buckets(candidates: DataFrame) -> int:
    """Choose a bucket count that keeps cores busy, with at most one block of windows per bucket."""
    size = text_bytes(candidates)
    cores = candidates.sparkSession.sparkContext.defaultParallelism
    return max(
        min(4 * cores, 1 + size // _SMALLEST_BUCKET_BYTES),
        math.ceil(size / BLOCK_BYTES),
    )


def _repeats(candidates: DataFrame, level: _DuplicateWindowSearch) -> DataFrame:
    """Return, per `doc_id`, the `spans` of all `min_words`-word windows containing a duplicate."""
    windows_df = map_blocks(candidates, level.windows, BUNDLE_SCHEMA)
    locations_df = map_buckets(
        windows_df, level.buckets, level.record, level.repeated_places, BUNDLE_SCHEMA
    )
    schema = f"doc_id bigint, spans {_SPANS_TYPE}"
    return stage(
        map_buckets(
            locations_df, level.buckets, np.dtype(_LOCATION_DTYPE), level.spans, schema
        )
    )


@dataclass(frozen=True)
class _DuplicateWindowSearch:
    """Finds windows of a given `length` that occur in multiple documents.

    Windows are first deduplicated within each block, and only those with the lowest `doc_id` are
    shuffled to the window's bucket. This avoids bucket skew even if a third of all documents share
    a passage.
    """

    length: int
    min_words: int
    buckets: int
    exact: bool
    later_only: bool

    @property
    def record(self) -> np.dtype:
        key_field = ("key", "<u8", (2,)) if self.exact else ("key", "<u4", (1,))
        return np.dtype([key_field, *_LOCATION_DTYPE, ("settled", "?")])

    @property
    def slack(self) -> int:
        """Difference in words between a full-length window and a window at this level."""
        return self.min_words - self.length

    def _bucket_of(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(32)) * np.uint64(self.buckets) >> np.uint64(32)

    def _home_of(self, doc_ids: np.ndarray) -> np.ndarray:
        return self._bucket_of(mix64(doc_ids.astype(np.uint64)))

    def _compare(
        self, keys: np.ndarray, doc_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return masks for windows with the lowest `doc_id` per key and duplicates to report."""
        order = np.lexsort(keys.T) if self.exact else np.argsort(keys[:, 0])
        runs = run_offsets(*keys[order].T)
        ids = doc_ids[order]
        group_ids = np.empty(len(order), np.int64)
        group_ids[order] = parent_indices(runs)
        min_ids = np.minimum.reduceat(ids, runs[:-1])
        max_ids = np.maximum.reduceat(ids, runs[:-1])
        is_canonical = doc_ids == min_ids[group_ids]
        return is_canonical, (
            ~is_canonical if self.later_only else (min_ids < max_ids)[group_ids]
        )

    def _keyed(self, words: Words, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and hash keys to compare for the full-length windows at `starts`."""
        vocabulary, codes = words.encoded()

        def hash_windows(seed: int) -> np.ndarray:
            return window_hashes(hash_binaries(vocabulary, seed)[codes], self.length)

        if self.exact:
            return starts, np.column_stack(
                [hash_windows(seed)[starts] for seed in range(2)]
            )
        # Adjacent windows usually share their minimum hash, so there are few anchors. Select them
        # by a remixed hash, since picking the smallest raw hashes would skew the first buckets.
        hashes = hash_windows(0)
        anchors = sliding_argmin(mix64(hashes), self.slack + 1)[starts]
        anchors = anchors[run_offsets(anchors)[:-1]]
        return anchors, hashes[anchors, np.newaxis]

    def windows(self, block: pa.RecordBatch) -> pa.RecordBatch:
        """Bucket canonical windows by hash, and known duplicates (`settled`) by document."""
        words = Words.of(block["text"])
        positions = _encode_word_positions(block, words)
        last_offset = self.min_words - 1
        starts = np.flatnonzero(
            positions[last_offset:] - positions[: max(0, len(words) - last_offset)]
            == last_offset
        )
        starts, keys = self._keyed(words, starts)
        doc_ids = block["doc_id"].to_numpy()[positions[starts] >> 32]
        canonical, duplicates = map(np.flatnonzero, self._compare(keys, doc_ids))

        indices = np.concatenate([canonical, duplicates])
        records = np.zeros(len(indices), self.record)
        records["doc_id"], records["position"] = (
            doc_ids[indices],
            positions[starts[indices]] & 0xFFFFFFFF,
        )
        records["key"][: len(canonical)] = keys[canonical]
        records["settled"][len(canonical) :] = True
        buckets = [
            self._bucket_of(keys[canonical, 0]),
            self._home_of(doc_ids[duplicates]),
        ]
        return bundle_by_bucket(records, np.concatenate(buckets))

    def repeated_places(self, parts: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        """Find duplicate windows in one bucket and rebucket their locations by document."""
        canonical = np.zeros(0, self.record)
        for batch in _coalesce_arrays(_WINDOWS_AT_ONCE, parts):
            candidates = np.concatenate([canonical, batch.compress(~batch["settled"])])
            is_canonical, is_duplicate = self._compare(
                candidates["key"], candidates["doc_id"]
            )
            canonical = candidates.compress(is_canonical)
            duplicates = [
                batch.compress(batch["settled"]),
                candidates.compress(is_duplicate),
            ]
            locations = np.concatenate(duplicates)[["position", "doc_id"]].astype(
                _LOCATION_DTYPE
            )
            yield bundle_by_bucket(locations, self._home_of(locations["doc_id"]))

    def spans(self, parts: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        """Merge each document's windows into word spans. Anchor spans may extend past the text."""
        locations = np.concatenate(list(parts))
        ids, starts, stops = merge_spans(
            locations["doc_id"], locations["position"], locations["position"] + 1
        )
        starts = np.maximum(starts - self.slack, 0)
        ends = stops + self.min_words - 1
        ids, starts, ends = merge_spans(ids, starts, ends)
        offsets = run_offsets(ids)
        spans = _span_lists(starts, ends, offsets)
        yield pa.record_batch({"doc_id": ids[offsets[:-1]], "spans": spans})


def _coalesce_arrays(size: int, parts: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate arrays into batches of at least `size` elements; the last may be smaller."""
    buffer: list[np.ndarray] = []
    for part in parts:
        buffer.append(part)
        if sum(map(len, buffer)) >= size:
            yield np.concatenate(buffer)
            buffer = []
    if buffer:
        yield np.concatenate(buffer)


def _span_lists(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Build an Arrow list array of (start, end) structs, split at `offsets`."""
    bounds = [starts.astype(np.int32), ends.astype(np.int32)]
    return to_list_array(pa.StructArray.from_arrays(bounds, ["start", "end"]), offsets)


def _flatten_spans(spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and end of every span."""
    starts, ends = (field.to_numpy() for field in spans.flatten().flatten())
    return parent_indices(spans.offsets.to_numpy()), starts, ends


def _encode_word_positions(block: pa.RecordBatch, words: Words) -> np.ndarray:
    """Pack each word's row index (high 32 bits) and document position (low 32) into an integer.

    If a candidate has been pruned, its text contains only the words of its `excerpts`.
    """
    if "excerpts" not in block.schema.names:
        return ragged_range(np.arange(len(block)) << 32, words.counts())
    rows, starts, ends = _flatten_spans(block["excerpts"])
    return ragged_range(rows << 32 | starts, ends - starts)


def _join_passages(words: Words, first: np.ndarray, last: np.ndarray) -> pa.Array:
    """Join each text's passages with spaces, given their `first` and `last` word indices."""
    passages = to_list_array(
        words.passages(first, last), np.searchsorted(first, words.offsets)
    )
    return pc.binary_join(passages, b" ").view(pa.string())


def _within(
    positions: np.ndarray, spans: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last word index of each contiguous run of positions within `spans`."""
    rows, starts, ends = _flatten_spans(spans)
    first, stop = (
        np.searchsorted(positions, rows << 32 | bound) for bound in (starts, ends)
    )
    splits = np.union1d(
        np.flatnonzero(np.diff(positions) > 1) + 1, np.concatenate([first, stop])
    )
    in_span = np.searchsorted(first, splits[:-1], "right") > np.searchsorted(
        stop, splits[:-1], "right"
    )
    return splits[:-1][in_span], splits[1:][in_span] - 1


def _narrow_to_repeats(
    candidates: DataFrame, repeats: DataFrame, parts: int
) -> DataFrame:
    """Filter to candidates with duplicate spans and prune their text to those spans."""

    def prune_block(block: pa.RecordBatch) -> pa.RecordBatch:
        words = Words.of(block["text"])
        positions = _encode_word_positions(block, words)
        first, last = _within(positions, block["spans"])
        starts = positions[first] & 0xFFFFFFFF
        ends = (positions[last] & 0xFFFFFFFF) + 1
        excerpts = _span_lists(starts, ends, np.searchsorted(first, words.offsets))
        return pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "text": _join_passages(words, first, last),
                "excerpts": excerpts,
            }
        )

    schema = f"doc_id bigint, text string, excerpts {_SPANS_TYPE}"
    joined_df = candidates.join(repeats.hint("shuffle_hash"), "doc_id")
    return stage_by_document(map_blocks(joined_df, prune_block, schema), parts)


def _remove_spans(block: pa.RecordBatch) -> pa.RecordBatch:
    words = Words.of(block["text"])
    rows, starts, ends = _flatten_spans(block["spans"])
    first = np.sort(np.concatenate([words.offsets[:-1], words.offsets[rows] + ends]))
    stop = np.sort(np.concatenate([words.offsets[1:], words.offsets[rows] + starts]))
    remaining_text = _join_passages(words, first[first < stop], stop[first < stop] - 1)
    n_removed = np.diff(
        sizes_to_offsets(ends - starts)[
            np.searchsorted(rows, np.arange(len(block) + 1))
        ]
    )
    return pa.record_batch(
        {
            "doc_id": block["doc_id"],
            "n_words": words.counts(),
            "n_removed": n_removed,
            "removed": block["spans"],
            "text": pc.if_else(n_removed > 0, remaining_text, block["text"]),
        }
    )
