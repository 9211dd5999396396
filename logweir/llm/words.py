"""Vectorized byte-level word splitting and word hashing utilities for batches of text."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from logweir.llm.arrays import to_binary_array, parent_indices, to_byte_buffer, mix64


def build_byte_mask(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching `pattern` to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)
    )


# Both masks treat non-ASCII bytes as word bytes, so multi-byte characters are never split.
NON_SPACE = build_byte_mask(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = build_byte_mask(rb"[0-9A-Za-z\x80-\xFF]")


@dataclass(frozen=True)
class Words:
    """Word spans: word `i` is `data[starts[i]:ends[i]]`; text `t` starts at word `offsets[t]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, byte_mask: bytes = NON_SPACE, lower_ascii: bool = False
    ) -> Words:
        data, byte_offsets = to_byte_buffer(texts)
        text = data.tobytes().lower() if lower_ascii else data.tobytes()
        in_word = np.frombuffer(b"\0" + text.translate(byte_mask) + b"\0", bool)
        continues_word = in_word[:-1] & in_word[1:]
        continues_word[byte_offsets] = False
        starts = np.flatnonzero(in_word[1:] & ~continues_word)
        ends = np.flatnonzero(in_word[:-1] & ~continues_word)
        return cls(
            np.frombuffer(text, np.uint8),
            starts,
            ends,
            np.searchsorted(starts, byte_offsets),
        )

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """Return the row index of the text that contains each word."""
        return parent_indices(self.offsets)

    def passages(
        self, first_words: np.ndarray | slice, last_words: np.ndarray | slice
    ) -> pa.Array:
        """Return the bytes of each inclusive word range. Ranges must be sorted and disjoint."""
        boundaries = np.column_stack(
            [self.starts[first_words], self.ends[last_words]]
        ).ravel()
        segments = to_binary_array(self.data, np.append(boundaries, len(self.data)))
        return segments.take(np.arange(0, len(boundaries), 2))

    def encoded(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the binary vocabulary and each word's index."""
        dictionary_array = self.passages(slice(None), slice(None)).dictionary_encode()
        return dictionary_array.dictionary, dictionary_array.indices.to_numpy()


def hash_binaries(values: pa.Array, seed: int = 0) -> np.ndarray:
    """Return a 64-bit hash of each binary value."""
    hash_fn = xxhash.xxh3_64_intdigest
    hashes = [hash_fn(value, seed) for value in values.to_numpy(zero_copy_only=False)]
    return np.array(hashes, np.uint64)


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of `window_size` words by combining sub-window hashes pairwise."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        hashes = mix64(hashes[:-step] * np.uint64(0x9E3779B97F4A7C15) + hashes[step:])
        current_size += step
    return hashes
