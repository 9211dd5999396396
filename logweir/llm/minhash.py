"""Per-task steps of the MinHash LSH similarity join: sketching, pruning and verification."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash

from logweir.llm.arrays import (
    to_binary_array,
    bounded_slices,
    connected_components,
    to_list_array,
    sizes_to_offsets,
    parent_indices,
    ragged_range,
    to_byte_buffer,
    run_offsets,
    mix64,
    align_batches_to_groups,
)
from logweir.llm.words import Words, hash_binaries, window_hashes

# A tile cross joins its left and right rows. BOTH rows are also paired with each other.
LEFT, BOTH, RIGHT = -1, 0, 1

_VALUES_PER_STEP = 32
_PAIR_BATCH_SIZE = 250_000
_SHINGLE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class Similarity:
    """Jaccard threshold and LSH parameters for near-duplicate detection.

    Text is split on ASCII whitespace and lowercased. A text with fewer than `shingle_words` words
    forms a single shingle. `tolerance` bounds both the probability that a pair exactly at the
    threshold shares no band, and the posterior probability at which a pair is pruned.

    The last two fields only control task size. A tile holds two slices of about `slice_docs`
    sketches each, and a cell holds two blocks of about `block_shingles` shingles each.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    tolerance: float = 1e-6
    band_values: int = 5
    slice_docs: int = 2048
    block_shingles: int = 2**19

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.tolerance < 1):
            raise ValueError("threshold and tolerance lie between 0 and 1")

    @property
    def bands(self) -> int:
        band_miss_prob = 1 - self.threshold**self.band_values
        return (
            math.ceil(math.log(self.tolerance, band_miss_prob)) if band_miss_prob else 1
        )

    @property
    def values(self) -> int:
        return self.bands * self.band_values

    def fewest_matches(self, num_compared: int) -> int:
        """Return the minimum matches out of `num_compared` values for a pair to survive pruning.

        Each MinHash value is reduced to one byte, so values can also match by chance. With a
        uniform prior, the match rate has a beta posterior, whose tail is a binomial sum.
        """
        rate = self.threshold + (1 - self.threshold) / 256
        trials = num_compared + 1
        if rate == 1:
            return num_compared
        log_terms = (
            math.log(math.comb(trials, k))
            + k * math.log(rate)
            + (trials - k) * math.log1p(-rate)
            for k in range(num_compared)
        )
        posteriors = accumulate(map(math.exp, log_terms))
        return sum(posterior < self.tolerance for posterior in posteriors)


class MinHashComparer:
    """Arrow batch transforms for the similarity join. Tiles and cells must be sorted by `side`."""

    def __init__(self, similarity: Similarity) -> None:
        self.similarity = similarity
        bounds = [*range(0, similarity.values, _VALUES_PER_STEP), similarity.values]
        self.steps = [(a, b, similarity.fewest_matches(b)) for a, b in pairwise(bounds)]
        seeds = mix64(mix64(np.arange(1, similarity.values + 1, dtype=np.uint64)))
        self.multipliers = seeds.astype(np.uint32) | np.uint32(1)

    def _shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        words = Words.of(texts)
        shingle_size = self.similarity.shingle_words
        vocabulary, codes = words.encoded()
        hashes = hash_binaries(vocabulary)[codes]
        shingles = window_hashes(hashes, shingle_size)
        sets = []
        for start, stop in pairwise(words.offsets.tolist()):
            if stop - start < shingle_size:
                sets.append(window_hashes(hashes[start:stop], stop - start))
            else:
                doc_shingles = np.sort(shingles[start : stop - shingle_size + 1])
                sets.append(
                    doc_shingles[np.append(True, doc_shingles[1:] != doc_shingles[:-1])]
                )
        return sets

    def sketches(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Compute each text's shingle set `digest`, shingle count and 8-bit MinHash sketch."""
        sets = self._shingle_sets(batch["text"])
        min_hashes = np.full((len(sets), len(self.multipliers)), 2**32 - 1, np.uint32)
        for signature, shingles in zip(min_hashes, sets):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                chunk = shingles[start : start + _SHINGLE_BATCH_SIZE].astype(np.uint32)
                np.minimum(
                    signature,
                    np.multiply.outer(self.multipliers, chunk).min(axis=1),
                    out=signature,
                )
        values = mix64(min_hashes.astype(np.uint64)).astype(np.uint8)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                "shingles": [len(shingles) for shingles in sets],
                "sketch": to_binary_array(
                    values.ravel(), np.arange(len(sets) + 1) * values.shape[1]
                ),
            }
        )

    def _values(self, batch: pa.RecordBatch) -> np.ndarray:
        return to_byte_buffer(batch["sketch"])[0].reshape(
            len(batch), self.similarity.values
        )

    def _plausible(
        self, values: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compare sketches incrementally, pruning pairs whose posterior falls below tolerance."""
        matches = np.zeros(len(left), np.int32)
        for start, stop, min_matches in self.steps:
            chunk = values[:, start:stop]
            matches += (chunk[left] == chunk[right]).sum(axis=1, dtype=np.uint8)
            is_candidate = matches >= min_matches
            left = left[is_candidate]
            right = right[is_candidate]
            matches = matches[is_candidate]
        return left, right

    def partner_blocks(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield, for each document, the blocks containing its candidates after pruning."""
        for batch in align_batches_to_groups(batches, ["tile"]):
            values = self._values(batch)
            band = batch["band"].to_numpy()
            bands = values.view(f"V{self.similarity.band_values}")
            band_keys = [
                np.unique(column, return_inverse=True)[1] for column in bands.T
            ]
            blocks, block_idx = np.unique(
                batch["block"].to_numpy(), return_inverse=True
            )
            candidates = np.zeros(0, np.int64)
            for left, right in _pairs(
                run_offsets(batch["tile"].to_numpy()), batch["side"].to_numpy()
            ):
                # Deduplicate across bands: handle each pair only in its first matching band.
                for band_idx, keys in enumerate(band_keys):
                    is_new = (keys[left] != keys[right]) | (band[left] <= band_idx)
                    left, right = left[is_new], right[is_new]
                left, right = self._plausible(values, left, right)
                packed_keys = [
                    candidates,
                    left << 32 | block_idx[right],
                    right << 32 | block_idx[left],
                ]
                candidates = np.unique(np.concatenate(packed_keys))
            offsets = run_offsets(candidates >> 32)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(candidates[offsets[:-1]] >> 32),
                    "blocks": to_list_array(blocks[candidates & 0xFFFFFFFF], offsets),
                }
            )

    def _verified(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of complete cells with their matching pairs and exact Jaccard scores."""
        threshold = Fraction(self.similarity.threshold).limit_denominator(10**6)
        for aligned_batch in align_batches_to_groups(batches, ["low", "high"]):
            all_cell_offsets = run_offsets(
                aligned_batch["low"].to_numpy(), aligned_batch["high"].to_numpy()
            )
            for chunk in bounded_slices(
                np.diff(all_cell_offsets) ** 2, _PAIR_BATCH_SIZE
            ):
                cell_offsets = all_cell_offsets[chunk.start : chunk.stop + 1]
                batch, cell_offsets = (
                    aligned_batch[int(cell_offsets[0]) : int(cell_offsets[-1])],
                    cell_offsets - cell_offsets[0],
                )
                values, sides = self._values(batch), batch["side"].to_numpy()
                candidates = [
                    self._plausible(values, *pairs)
                    for pairs in _pairs(cell_offsets, sides)
                ]
                left, right = map(np.concatenate, zip(*candidates))

                sets, intersection = self._shingle_sets(batch["text"]), np.zeros(
                    len(left), np.int64
                )
                pairs_by_cell = pairwise(left.searchsorted(cell_offsets))
                for (start, stop), (a, b) in zip(pairwise(cell_offsets), pairs_by_cell):
                    intersection[a:b] = _intersection_sizes(sets[start:stop])[
                        left[a:b] - start, right[a:b] - start
                    ]
                sizes = np.array([len(shingles) for shingles in sets])
                union = sizes[left] + sizes[right] - intersection
                is_match = (
                    intersection * threshold.denominator >= union * threshold.numerator
                )
                yield batch, left[is_match], right[is_match], intersection[
                    is_match
                ] / union[is_match]

    def link_counts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Per batch of cells, yield each document's link count and its component's smallest id."""
        for batch, left, right, _ in self._verified(batches):
            copies = batch["copies"].to_numpy()
            ids, node_idx = np.unique(batch["doc_id"].to_numpy(), return_inverse=True)
            links = np.zeros(len(ids), np.int64)
            np.add.at(links, node_idx[left], copies[right])
            np.add.at(links, node_idx[right], copies[left])
            labels = ids[
                connected_components(len(ids), node_idx[left], node_idx[right])
            ]
            yield pa.record_batch(
                {"node": ids, "label": labels, "links": links}
            ).filter(links > 0)

    def pairs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each cell's near-duplicate pairs with their Jaccard similarity."""
        for batch, left, right, jaccard in self._verified(batches):
            ids = batch["doc_id"].to_numpy()
            min_ids, max_ids = np.sort([ids[left], ids[right]], axis=0)
            yield pa.record_batch(
                {"doc_id": min_ids, "other_id": max_ids, "jaccard": jaccard}
            )


def _pairs(
    tile_offsets: np.ndarray, sides: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row index pairs to compare within each tile, in batches of bounded size."""
    row_idx = np.arange(len(sides))
    tile_idx = parent_indices(tile_offsets)
    left_ends = tile_offsets[:-1] + np.bincount(
        tile_idx[sides == LEFT], minlength=len(tile_offsets) - 1
    )
    starts = np.where(sides == LEFT, left_ends[tile_idx], row_idx + 1)
    counts = np.where(sides == RIGHT, 0, tile_offsets[1:][tile_idx] - starts)
    for chunk in bounded_slices(counts, _PAIR_BATCH_SIZE):
        yield np.repeat(row_idx[chunk], counts[chunk]), ragged_range(
            starts[chunk], counts[chunk]
        )


def _intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes by incidence matrix product (off-diagonal only)."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    runs = run_offsets(shingles[order])
    doc_freq = np.diff(runs)
    in_all_sets = doc_freq == len(sets)
    partially_shared = (doc_freq > 1) & (doc_freq < len(sets))
    set_idx = parent_indices(
        sizes_to_offsets([len(shingle_set) for shingle_set in sets])
    )[order]
    starts = runs[:-1][partially_shared]
    doc_freq = doc_freq[partially_shared]

    intersections = np.full((len(sets), len(sets)), in_all_sets.sum())
    for start in range(0, len(starts), _SHINGLE_BATCH_SIZE):
        chunk = slice(start, start + _SHINGLE_BATCH_SIZE)
        incidence = np.zeros((len(starts[chunk]), len(sets)), np.float32)
        containing_sets = set_idx[ragged_range(starts[chunk], doc_freq[chunk])]
        incidence[
            parent_indices(sizes_to_offsets(doc_freq[chunk])), containing_sets
        ] = 1
        intersections += (incidence.T @ incidence).astype(np.int64)
    return intersections
