"""Detect documents that contain benchmark passages."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame

from logweir.llm.phrase_index import PhraseIndex
from logweir.operators.frames import derive, summarize

# Number of words covered by `spans`, counting overlaps once.
_COVERED_WORDS = """aggregate(
    sort_array(spans),
    struct(0L AS words, 0L AS reach),
    (sofar, span) -> struct(
        sofar.words + greatest(0, span.end - greatest(span.start, sofar.reach)) AS words,
        greatest(span.end, sofar.reach) AS reach),
    sofar -> sofar.words)"""


def contamination(
    index: PhraseIndex,
    items: DataFrame,
    window: int = 13,
    slop: int = 0,
    min_overlap: float = 0.05,
) -> DataFrame:
    """Measure each indexed document's overlap with the benchmark items.

    Returns `doc_id`, `n_words`, `n_hit` (words inside any `PhraseIndex.search` match), the sorted
    matching `item_ids`, and a `contaminated` flag. A document is contaminated if it has matched
    words and their fraction of all its words is at least `min_overlap`.

    Documents without words are never flagged, and nothing is flagged if `items` is empty. Items
    with a null id count towards `n_hit` but are omitted from `item_ids`; duplicate items are
    listed once. Other columns of `items` are ignored.
    """
    threshold = Fraction(min_overlap).limit_denominator(10**6)
    matches = summarize(
        index.search(items, window, slop),
        ["doc_id"],
        spans="collect_set(struct(start, end))",
        item_ids="collect_set(item_id)",
    )
    overlap_stats = (
        index.documents()
        .join(matches, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "n_words",
            f"coalesce({_COVERED_WORDS}, 0) AS n_hit",
            "coalesce(sort_array(item_ids), array()) AS item_ids",
        )
    )
    meets_threshold = f"n_hit > 0 AND {threshold.denominator} * n_hit >= {threshold.numerator} * n_words"
    return derive(overlap_stats, contaminated=meets_threshold)
