"""Locate a page's main content from its DOM structure."""

from __future__ import annotations

from collections import Counter
from itertools import accumulate

from logweir.llm.html_tokens import HEADING_TAGS, INLINE_TAGS, Element, parse

# Minimum body size for a headline section, as a fraction of the page's largest body.
_BODY_SHARE = 0.4

# Maximum number of boilerplate layers to unwrap when they enclose all of a page's content.
_WRAPPER_LAYERS = 4


class Page:
    """A parsed HTML page. Regions are represented as index ranges into `tokens`."""

    def __init__(self, html: str) -> None:
        wrapper_indices: set[int] = set()
        self.tokens, elements = parse(html)
        while len(wrapper_indices) < _WRAPPER_LAYERS and (
            index := self._wrapper(elements)
        ):
            wrapper_indices.add(index)
            self.tokens, elements = parse(html, wrapper_indices)
        self._blocks = [
            e for e in elements if not e.furniture and e.name not in INLINE_TAGS
        ]
        word_counts = (
            0 if t.furniture or t.kind == "link" else t.words for t in self.tokens
        )
        self._words_before = [0, *accumulate(word_counts)]

    def _wrapper(self, elements: list[Element]) -> int | None:
        """Return the index of a wrapper misclassified as boilerplate, such as a page-wide form."""
        markers = [
            element for element in elements if element.name in ("h1", "article", "main")
        ]
        if not markers or not all(marker.furniture for marker in markers):
            return None
        wrapper = next(
            (marker for marker in reversed(markers) if marker.name == "h1"), None
        )
        while wrapper and wrapper.parent.furniture:
            wrapper = wrapper.parent
        inner_tokens = self.tokens[wrapper.start : wrapper.stop] if wrapper else []
        has_most_words = 2 * sum(t.words for t in inner_tokens) > sum(
            t.words for t in self.tokens
        )
        return (
            elements.index(wrapper)
            if has_most_words and any(t.kind == "<p>" for t in inner_tokens)
            else None
        )

    def _words(self, element: Element) -> int:
        return self._words_before[element.stop] - self._words_before[element.start]

    def labelled_content(self) -> range:
        """Return the token range of `<article>`, falling back to `<main>`, then an empty range.

        Candidates are ranked by whether they contain the headline, then by word count. One with
        neither the headline nor most of the page's words is skipped as a teaser for another page.
        """
        h1_prefix_sums = [
            0,
            *accumulate(t.kind == "<h1>" and not t.furniture for t in self.tokens),
        ]

        def rank_key(element: Element) -> tuple[bool, int]:
            has_headline = h1_prefix_sums[element.stop] > h1_prefix_sums[element.start]
            return has_headline or not h1_prefix_sums[-1], self._words(element)

        for name in ("article", "main"):
            if best := max(
                (e for e in self._blocks if e.name == name), key=rank_key, default=None
            ):
                is_titled, word_count = rank_key(best)
                if word_count and (
                    is_titled or 2 * word_count > self._words_before[-1]
                ):
                    return range(best.start, best.stop)
        return range(0)

    def headline_section(self) -> range:
        """Return the token range of the innermost element with a top-level heading and a body.

        An element's body is the text of its own paragraphs. Pages without headings use the largest
        body. The range is empty if the selected element is the whole page.
        """
        containers = {block.parent for block in self._blocks}
        body_sizes = Counter({block: self._words(block) for block in self._blocks})
        for block in containers.intersection(self._blocks):
            body_sizes[block.parent] -= self._words(block)
        top_heading = min(
            (block.name for block in self._blocks if block.name in HEADING_TAGS),
            default=None,
        )
        titled_blocks = {
            block
            for block in self._blocks
            if block.name == top_heading or not top_heading
        }
        # Children follow their parents, so a reverse pass propagates sizes and headings to the root.
        for block in reversed(self._blocks[1:]):
            body_sizes[block.parent] = max(body_sizes[block.parent], body_sizes[block])
            titled_blocks.update([block.parent] if block in titled_blocks else [])

        min_size = _BODY_SHARE * body_sizes[self._blocks[0]]
        eligible = titled_blocks & containers
        sections = [
            block
            for block in self._blocks
            if block in eligible and body_sizes[block] >= min_size
        ]
        section_parents = {section.parent for section in sections}
        innermost = (section for section in sections if section not in section_parents)
        best = max(innermost, key=body_sizes.get, default=self._blocks[0])
        return (
            range(0)
            if best.name in ("", "html", "body")
            else range(best.start, best.stop)
        )
