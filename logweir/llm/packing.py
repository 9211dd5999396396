"""Bin packing of document pieces into as few training sequences as possible.

Pieces of equal length are interchangeable, so packing is planned on the length histogram, which
has at most one row per possible length regardless of corpus size. The planner first exhausts
combinations that fill a sequence exactly, then packs the remainder with best-fit decreasing. Each
piece is assigned a slot by its rank among pieces of the same length.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.llm.corpus import stage
from logweir.llm.ranks import num_blocks_for, add_group_rank, hash_to_unit_interval
from logweir.operators.frames import summarize


@dataclass(frozen=True)
class PackingPattern:
    """A sequence layout, as piece counts by length, and the number of `sequences` that use it."""

    pieces: Counter[int]
    sequences: int


def pack(pieces_df: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each piece (`doc_id`, `piece`, `length`) a `sequence_id` and an `offset` within it.

    No sequence exceeds `capacity`, and pieces are contiguous from offset 0. Pieces of equal length
    are ordered by a hash of their ids, so results are deterministic and adjacent pieces are
    unrelated. Duplicate rows each get their own slot, and ids may be null. A piece whose length is
    null or outside [1, `capacity`] cannot be packed and gets nulls. Existing `sequence_id` and
    `offset` columns are replaced; all other columns are preserved.
    """
    spark = pieces_df.sparkSession
    staged_df = stage(
        pieces_df.drop("sequence_id", "offset").selectExpr(
            "struct(*) AS row",
            "monotonically_increasing_id() AS row_no",
            f"if(length BETWEEN 1 AND {capacity}, bigint(length), 0) AS length",
            "xxhash64(doc_id, piece) AS lot",
        )
    )
    histogram = dict(staged_df.groupBy("length").count().collect())
    plan = plan_sequences(
        {length: n for length, n in histogram.items() if length}, capacity
    )
    # Safe to broadcast: nearly every pattern exhausts a length, so there are few rows per length.
    slots_df = F.broadcast(spark.createDataFrame(_build_slot_table(plan)))

    block_expr = f"floor({hash_to_unit_interval('lot')} * {num_blocks_for(sum(histogram.values()))})"
    ranked_df = add_group_rank(
        staged_df.drop("row"), ["length"], block_expr, ["lot", "row_no"]
    )
    join_condition = F.expr(
        "length = slot_length AND rank >= first_rank AND rank < end_rank"
    )
    assignments_df = ranked_df.join(slots_df, join_condition).selectExpr(
        "row_no",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * slot_length AS offset",
    )
    return staged_df.join(assignments_df, "row_no", "left").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed pieces' `ids`, returning `length`, `ids` and `pieces` per `sequence_id`."""
    parts_expr = "sort_array(collect_list(struct(offset, doc_id, piece, length, ids)))"
    assigned_df = packed_df.where("sequence_id IS NOT NULL")
    return summarize(
        assigned_df, ["sequence_id"], length="sum(length)", parts=parts_expr
    ).selectExpr(
        "sequence_id",
        "length",
        "aggregate(parts, X'', (ids, part) -> concat(ids, part.ids)) AS ids",
        "transform(parts, p -> struct(p.doc_id, p.piece, p.offset, p.length)) AS pieces",
    )


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return packing patterns that exactly cover the piece counts in `histogram`.

    When short pieces are scarce, using three on one gap leaves none to combine with medium ones.
    Complements of up to three, two and one pieces are therefore each tried, and the plan with the
    fewest sequences is returned.
    """
    plans = (
        _plan_patterns(histogram, capacity, max_complement_size)
        for max_complement_size in (3, 2, 1)
    )
    return min(plans, key=lambda plan: sum(pattern.sequences for pattern in plan))


def _plan_patterns(
    histogram: Mapping[int, int], capacity: int, max_complement_size: int
) -> list[PackingPattern]:
    pool = _PiecePool(histogram, capacity)
    patterns = []
    residual = Counter()
    for longest in sorted(histogram, reverse=True):
        while remaining := int(pool.counts[longest]):
            if pieces := pool.exact_fill(longest, max_complement_size):
                patterns.append(PackingPattern(pieces, pool.take(pieces)))
            else:
                residual[longest] = remaining
                pool.take(Counter([longest]))
    return patterns + _best_fit_decreasing(residual, capacity)


class _PiecePool:
    """Unassigned pieces, indexed by the sums of one, two and three of their lengths.

    `sums[k][total]` is the number of ways to draw `k` lengths that add up to `total`.
    """

    def __init__(self, histogram: Mapping[int, int], capacity: int) -> None:
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(histogram)] = list(histogram.values())
        self.sums = [(np.arange(capacity + 1) == 0).astype(np.int64)]
        for _ in range(3):
            self.sums.append(
                np.convolve(self.sums[-1], self.counts > 0)[: capacity + 1]
            )

    def take(self, pieces: Counter[int]) -> int:
        """Remove as many copies of a combination as are available, and return that count."""
        repeats = min(int(self.counts[length]) // n for length, n in pieces.items())
        for length, n in pieces.items():
            self.counts[length] -= repeats * n
            if not self.counts[length]:
                self._unindex(length)
        return repeats

    def _unindex(self, length: int) -> None:
        for k in (1, 2, 3):
            for uses in range(1, min(k, self.capacity // length) + 1):
                partial_counts = self.sums[k - uses][
                    : self.capacity + 1 - uses * length
                ]
                self.sums[k][uses * length :] -= math.comb(k, uses) * partial_counts

    def exact_fill(self, longest: int, max_complement_size: int) -> Counter[int] | None:
        """Find available pieces, including one of length `longest`, that fill a sequence exactly.

        The final gap takes at most `max_complement_size` pieces. Returns None if no fit is found.
        """
        pieces = Counter([longest])
        gap = self.capacity - longest
        available = self.counts.copy()
        available[longest] -= 1
        while True:
            for k in range(max_complement_size + 1):
                for complement in self._combinations(gap, k, available):
                    return pieces + Counter(complement)
            # If the gap is too wide for a complement, shrink it with the longest available pieces.
            candidate_lengths = np.flatnonzero(available[: gap + 1])
            if not len(candidate_lengths) or gap <= 2 * (
                length := int(candidate_lengths[-1])
            ):
                return None
            n = min(int(available[length]), max(1, gap // length - 3))
            pieces[length] += n
            available[length] -= n
            gap -= n * length

    def _combinations(
        self, total: int, k: int, available: np.ndarray
    ) -> Iterator[list[int]]:
        """Yield combinations of `k` available lengths that sum to `total`, most balanced first.

        This order conserves short pieces, which are the only ones that fit the final gaps.
        """
        if not self.sums[k][total]:
            return
        if k == 0:
            yield []
            return
        min_lengths = np.arange(total // k, 0, -1)
        is_feasible = (available[min_lengths] > 0) & (
            self.sums[k - 1][total - min_lengths] > 0
        )
        for length in min_lengths[is_feasible].tolist():
            for rest in self._combinations(total - length, k - 1, available):
                if available[length] > rest.count(length) and length <= min(
                    rest, default=length
                ):
                    yield [length, *rest]


def _best_fit_decreasing(
    residual: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Pack with best-fit decreasing, processing identical sequences as a group."""
    by_gap: list[list[PackingPattern]] = [[] for _ in range(capacity + 1)]
    by_gap[capacity].append(PackingPattern(Counter(), sum(residual.values())))
    for length, remaining in sorted(residual.items(), reverse=True):
        while remaining:
            gap = next(gap for gap in range(length, capacity + 1) if by_gap[gap])
            best_fit = by_gap[gap].pop()
            per_sequence = min(gap // length, remaining)
            num_filled = min(best_fit.sequences, remaining // per_sequence)
            if num_filled < best_fit.sequences:
                by_gap[gap].append(
                    PackingPattern(best_fit.pieces, best_fit.sequences - num_filled)
                )
            extended = PackingPattern(
                best_fit.pieces + Counter({length: per_sequence}), num_filled
            )
            by_gap[gap - per_sequence * length].append(extended)
            remaining -= per_sequence * num_filled
    return [pattern for patterns in by_gap[:capacity] for pattern in patterns]


def _build_slot_table(plan: list[PackingPattern]) -> pa.Table:
    """Build a lookup from rank range to sequence and offset, with a row per pattern and length."""
    rows, next_rank, sequence_id = [], Counter(), 0
    for pattern in plan:
        offset = 0
        for length, per_sequence in sorted(pattern.pieces.items(), reverse=True):
            first_rank = next_rank[length]
            next_rank[length] += per_sequence * pattern.sequences
            rows.append(
                (
                    length,
                    first_rank,
                    next_rank[length],
                    sequence_id,
                    offset,
                    per_sequence,
                )
            )
            offset += per_sequence * length
        sequence_id += pattern.sequences
    columns = "slot_length first_rank end_rank first_sequence first_offset per_sequence".split()
    return pa.table(
        dict(zip(columns, np.array(rows, np.int64).reshape(-1, len(columns)).T))
    )
