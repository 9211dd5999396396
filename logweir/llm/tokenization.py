"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from logweir.llm.arrays import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    parent_indices,
    to_byte_buffer,
)
from logweir.llm.corpus import map_batches, text_blocks, select_texts
from logweir.llm.words import build_byte_mask
from logweir.operators.frames import derive

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_REMEMBERED_WORDS = 1_000_000
_WORDS_PER_CALL = 200
_LETTERS = build_byte_mask(rb"[A-Za-z0-9]")
_MARKS = build_byte_mask(rb'[.,;:!?")]')


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    max_tokens: int = 2048,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split it into chunks of at most `max_tokens`.

    Returns one row per chunk: `doc_id`, `piece` (zero-based chunk index), `start` (token offset in
    the document), `length`, and `ids` (packed little-endian uint32). Only a document's first chunk
    can be shorter than `max_tokens`. `tokenizer_file` is a `tokenizers` JSON file and defaults to
    `DEFAULT_TOKENIZER` under `TOKENIZER_DIR`. It is read only on the driver.

    A null or empty text yields one chunk containing only `end_id`. Null and duplicate document ids
    are handled as in `corpus.deduplicate_by_doc_id`. Other columns are ignored.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        path.read_text(encoding="utf-8")
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in text_blocks(batches):
            encoder = encoder or Encoder(tokenizer_broadcast.value)
            token_ids, offsets = encoder.encode(batch["text"])
            doc_lengths = np.diff(offsets) + 1
            first_chunks = sizes_to_offsets(-(-doc_lengths // max_tokens))
            doc_indices = parent_indices(first_chunks)
            chunk_lengths = np.full(len(doc_indices), max_tokens)
            chunk_lengths[first_chunks[:-1]] = (doc_lengths - 1) % max_tokens + 1
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": (
                        np.arange(len(doc_indices)) - first_chunks[doc_indices]
                    ).astype(np.int32),
                    "start": sizes_to_offsets(chunk_lengths)[:-1]
                    - sizes_to_offsets(doc_lengths)[doc_indices],
                    "length": chunk_lengths,
                    "ids": to_binary_array(
                        np.insert(token_ids, offsets[1:], end_id),
                        sizes_to_offsets(chunk_lengths),
                    ),
                }
            )

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_batches(
        derive(select_texts(docs), text="make_valid_utf8(text)"),
        tokenize_batches,
        schema,
    )


class Encoder:
    """Tokenizer wrapper that caches token ids per distinct word without changing the output.

    Byte-level tokens never cross from a visible character to whitespace, or from a letter to
    punctuation, so texts can be split at those boundaries and each word looked up in the cache.
    Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs one worker per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_sizes(json.loads(tokenizer_json))
        self._words = pa.array([], pa.binary())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        data, offsets = to_byte_buffer(texts)
        if self._token_bytes is None:
            return self._encode_whole(data, offsets)
        boundaries = _word_breaks(data)
        boundaries[offsets] = True
        boundaries = np.flatnonzero(boundaries)
        words = to_binary_array(data, boundaries).dictionary_encode()
        word_token_ids = self._ids_of(words.dictionary).take(words.indices)
        word_offsets = boundaries.searchsorted(offsets)
        return (
            word_token_ids.flatten().to_numpy(),
            word_token_ids.offsets.to_numpy()[word_offsets],
        )

    def _encode_whole(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        id_arrays = [np.zeros(0, "<u4")]
        for text in to_binary_array(data, offsets).to_pylist():
            (encoded,) = self._tokenizer.encode_batch_fast(
                [text.decode(errors="replace")], add_special_tokens=False
            )
            id_arrays.append(np.array(encoded.ids, "<u4"))
        return np.concatenate(id_arrays), np.cumsum([len(ids) for ids in id_arrays])

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        if len(self._words) > _REMEMBERED_WORDS:
            # Evict the newest cache entries, since frequent words tend to be seen first.
            self._words = self._words[: _REMEMBERED_WORDS // 2]
            self._word_ids = self._word_ids[: _REMEMBERED_WORDS // 2]
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))

        # Encode cache misses in batches, then recover word boundaries from token byte lengths.
        data, offsets = to_byte_buffer(new_words)
        is_batch_boundary = ~_word_breaks(data)[offsets]
        is_batch_boundary[::_WORDS_PER_CALL] = True
        token_ids, _ = self._encode_whole(data, offsets[is_batch_boundary])
        new_ids = to_list_array(
            token_ids,
            sizes_to_offsets(self._token_bytes[token_ids]).searchsorted(offsets),
        )
        self._words = pa.concat_arrays([self._words, new_words])
        self._word_ids = pa.concat_arrays([self._word_ids, new_ids])
        return self._word_ids.take(cache_indices)


def _word_breaks(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets in UTF-8 text that are guaranteed token boundaries."""
    text = b"\0\0\0" + data.tobytes() + b"\0"
    padded = np.frombuffer(text, np.uint8)
    third_last = padded[:-3]
    second_last = padded[1:-2]
    last = padded[2:-1]
    next_byte = padded[3:]
    # Non-ASCII whitespace has the lead byte C2, E1, E2 or E3.
    maybe_space = (
        (last <= 0x20) | (second_last == 0xC2) | (third_last >> 2 == 0xE0 >> 2)
    )
    before_space = (next_byte == ord(" ")) | (next_byte == ord("\n"))
    after_alnum = np.frombuffer(text.translate(_LETTERS), bool)[2:-1]
    before_punctuation = np.frombuffer(text.translate(_MARKS), bool)[3:]
    return before_space & ~maybe_space | after_alnum & before_punctuation


def _token_sizes(config: dict) -> np.ndarray | None:
    """Return the byte length of each token id, or None if splitting texts into words is unsafe."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    added_tokens = config.get("added_tokens", [])
    if (
        config.get("normalizer")
        or (pre_tokenizer.get("type"), model.get("type")) != ("ByteLevel", "BPE")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        or any(
            _word_breaks(np.frombuffer(t["content"].encode(), np.uint8)).any()
            for t in added_tokens
        )
    ):
        return None
    size_by_id = {token_id: len(token) for token, token_id in model["vocab"].items()}
    size_by_id |= {
        token["id"]: len(token["content"].encode()) for token in added_tokens
    }
    sizes = np.zeros(max(size_by_id) + 1, np.int64)
    sizes[list(size_by_id)] = list(size_by_id.values())
    return sizes
