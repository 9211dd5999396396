"""Array helpers for the work inside one task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of consecutive parts begins, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ragged_range(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """`arange(start, start + size)` for every start, one after the other."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each element, the number of the part that it lies in."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the runs of rows that are equal in all the columns."""
    size = len(columns[0])
    changes = np.zeros(size + 1, bool)
    changes[[0, size]] = True
    for column in columns:
        changes[1:size] |= column[1:] != column[:-1]
    return np.flatnonzero(changes)


def bounded_slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows into slices that weigh less than `limit` without their last row."""
    for start, stop in pairwise(
        run_offsets(sizes_to_offsets(weights)[:-1] // limit).tolist()
    ):
        yield slice(start, stop)


def merge_spans(
    groups: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unite the half-open spans of each group that overlap or touch. The result is sorted."""
    names, ranks = np.unique(groups, return_inverse=True)
    # With each group moved to a range of its own, one sweep serves them all.
    shifts = ranks.astype(np.int64) << 32
    opens = np.sort(shifts + starts)
    closes = np.sort(shifts + ends)
    apart = np.ones(len(opens) + 1, bool)
    apart[1:-1] = opens[1:] > closes[:-1]
    opens = opens[apart[:-1]]
    closes = closes[apart[1:]]
    return names[opens >> 32], opens & 0xFFFFFFFF, closes & 0xFFFFFFFF


def sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """For every run of `width` values, the index of its least one; of equal ones, the first."""
    indices, covered = np.arange(len(values)), 1
    while covered < width:
        step = min(covered, width - covered)
        indices = np.where(
            values[step:] < values[:-step], indices[step:], indices[:-step]
        )
        values = np.minimum(values[step:], values[:-step])
        covered += step
    return indices


def connected_components(size: int, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """For nodes numbered from 0 and edges between them, the least node of each one's component."""
    least = np.arange(size)
    while (apart := least[one] != least[other]).any():
        one = least[one[apart]]
        other = least[other[apart]]
        np.minimum.at(least, np.maximum(one, other), np.minimum(one, other))
        while (least[least] != least).any():
            least = least[least]
    return least


def mix64(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit numbers with their bits mixed, one to one."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries, one after the other, and their offsets. Null is empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The opposite of `raw_bytes`. The offsets count elements of `data`, whatever their type."""
    places = np.asarray(offsets, np.int64) * data.itemsize
    buffers = [
        None,
        pa.py_buffer(places),
        pa.py_buffer(np.ascontiguousarray(data).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(places) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Values as consecutive lists."""
    return pa.ListArray.from_arrays(np.asarray(offsets, np.int32), values)


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Recut batches that are sorted by numeric keys, so that no group lies in two of them."""
    unfinished: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        held = pa.concat_batches([*unfinished, batch])
        last_group = int(run_offsets(*(held[key].to_numpy() for key in keys))[-2])
        if last_group:
            yield held[:last_group]
        unfinished = [held[last_group:]]
    yield from unfinished
