"""Extract the main text of web pages using maximum subsequence segmentation.

Words get positive scores and tags get negative scores, and a linear scan finds the contiguous
token span with the highest total. See Pasternack and Roth, "Extracting Article Text from the Web
with Maximum Subsequence Segmentation" (2009).

The scores are learned from labelled pages. A page is labelled if an `<article>` or `<main>`
element encloses its content, whether added by its author or an annotator. Such pages are common
in any crawl, and the learned weights generalize to pages without that markup.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.llm.corpus import map_batches
from logweir.llm.html_layout import Page
from logweir.llm.html_tokens import INLINE_TAGS
from logweir.operators.frames import derive, summarize

# Prior probability that each token kind is content. Only these kinds get their own weights, so
# the model has a fixed size.
_PRIORS = {
    "text": 0.9,
    "link": 0.2,
    "<a>": 0.5,
    "<furniture>": 0.5,
    "<other>": 0.3,
    **dict.fromkeys(
        "<p> <br> <h1> <h2> <h3> <h4> <h5> <h6> <blockquote> <pre>".split(), 0.95
    ),
    **dict.fromkeys(
        "<ul> <ol> <li> <dl> <dt> <dd> <figure> <figcaption> <hr>".split(), 0.7
    ),
    **dict.fromkeys(
        "<table> <thead> <tbody> <tr> <th> <td> <div> <section>".split(), 0.5
    ),
    **{f"<{name}>": 0.9 for name in INLINE_TAGS - {"a"}},
}

# Multiplier on a token's prior odds, by zone. Labelled pages use inside/outside the content
# element. Other pages use near/far from the headline section, or "anywhere" if there is none.
_ZONE_ODDS = {"inside": 1e4, "outside": 1e-4, "near": 20, "far": 0.01, "anywhere": 1}

# Always blend in the prior, because unlabelled pages use different templates from labelled ones.
_PRIOR_WEIGHT = 0.2
_PRIOR_TOKENS = 10


@dataclass(frozen=True)
class TokenWeights:
    """Content and total token counts from labelled pages, keyed by zone and token kind."""

    counts: Mapping[tuple[str, str], tuple[int, int]] = field(default_factory=dict)

    def scores(self) -> dict[str, dict[str, float]]:
        """Return scores by zone and kind: content probability for words, its log for tags."""
        scores: dict[str, dict[str, float]] = {zone: {} for zone in _ZONE_ODDS}
        for zone, zone_scores in scores.items():
            for kind, base_prior in _PRIORS.items():
                prior = 1 / (1 + (1 - base_prior) / base_prior / _ZONE_ODDS[zone])
                n_content, n_total = self.counts.get((zone, kind), (0, 0))
                smoothed_rate = (n_content + _PRIOR_TOKENS * prior) / (
                    n_total + _PRIOR_TOKENS
                )
                probability = (
                    1 - _PRIOR_WEIGHT
                ) * smoothed_rate + _PRIOR_WEIGHT * prior
                zone_scores[kind] = (
                    math.log(probability) if kind.startswith("<") else probability
                )
        return scores


def learn_weights(pages: DataFrame) -> TokenWeights:
    """Learn weights from token counts in labelled pages, or use the priors if there are none."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[tuple[str, bool, str]] = Counter()
        for page in (Page(html.as_py()) for batch in batches for html in batch["html"]):
            if content_range := page.labelled_content():
                for index, (token, zone) in enumerate(
                    zip(page.tokens, _assign_layout_zones(page))
                ):
                    kind = token.kind if token.kind in _PRIORS else "<other>"
                    is_content = index in content_range and not token.furniture
                    counts[kind, is_content, zone] += (
                        1 if kind[0] == "<" else token.words
                    )
        if counts:
            columns = [*zip(*counts), list(counts.values())]
            yield pa.record_batch(columns, ["kind", "is_content", "zone", "tokens"])

    schema = "kind string, is_content boolean, zone string, tokens bigint"
    partial_counts = map_batches(pages.select(_html_column()), count_tokens, schema)
    zones_expr = (
        "array_distinct(array(zone, 'anywhere', if(is_content, 'inside', 'outside')))"
    )
    totals = summarize(
        derive(partial_counts, zone=f"explode({zones_expr})"),
        ["zone", "kind"],
        content="sum(if(is_content, tokens, 0))",
        seen="sum(tokens)",
    )
    return TokenWeights(
        {(row.zone, row.kind): (row.content, row.seen) for row in totals.collect()}
    )


def extract_main_text(pages: DataFrame, weights: TokenWeights) -> DataFrame:
    """Add a `text` column with the main text of the full `html`, collapsing all whitespace.

    Character references are decoded. Boilerplate inside the best-scoring region, such as an ad
    between paragraphs, is removed. Null and boilerplate-only pages produce an empty string. Ties
    go to the first region. Only `html` is read, so null ids and duplicate rows have no effect. All
    input columns are preserved, except that an existing `text` column is overwritten.
    """
    scores = weights.scores()

    @F.arrow_udf("string")
    def main_text_udf(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html.as_py(), scores) for html in html_batch], pa.string()
        )

    return pages.withColumn("text", main_text_udf(_html_column()))


def _html_column() -> Column:
    return F.expr("make_valid_utf8(coalesce(html, ''))").alias("html")


def _assign_zones(
    page: Page, region: range, inside_zone: str, outside_zone: str
) -> list[str]:
    return [
        inside_zone if index in region else outside_zone
        for index in range(len(page.tokens))
    ]


def _assign_layout_zones(page: Page) -> list[str]:
    region = page.headline_section()
    return _assign_zones(page, region, "near", "far" if region else "anywhere")


def max_subarray(scores: Sequence[float]) -> tuple[int, int]:
    """Return (start, stop) of the first maximum-sum subarray, or (0, 0) if no sum is positive."""
    best_span = (0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for stop, score in enumerate(scores, 1):
        running_sum += score
        if running_sum > best_sum:
            best_span, best_sum = (start, stop), running_sum
        elif running_sum <= 0:
            start, running_sum = stop, 0.0
    return best_span


def main_text(html: str, scores: Mapping[str, Mapping[str, float]]) -> str:
    """Return the text of a page's best-scoring region, expanded to block boundaries."""
    page, tokens, token_scores = Page(html), [], []
    content_range = page.labelled_content()
    zones = (
        _assign_zones(page, content_range, "inside", "outside")
        if content_range
        else _assign_layout_zones(page)
    )
    for token, zone in zip(page.tokens, zones):
        if not token.furniture:
            score = scores[zone].get(token.kind) or scores[zone]["<other>"]
            tokens.append(token)
            token_scores.append(score if score < 0 else score * token.words)
    start, stop = max_subarray(token_scores)
    is_boundary = [token.kind[0] == "<" and token.text == " " for token in tokens]
    while start > 0 and not is_boundary[start - 1]:
        start -= 1
    while 0 < stop < len(tokens) and not is_boundary[stop]:
        stop += 1
    return " ".join("".join(token.text for token in tokens[start:stop]).split())
