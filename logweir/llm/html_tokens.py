"""Tokenize HTML into a sequence of tags and text runs, tolerating malformed markup."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Inline elements do not break a text block; void elements have no content.
INLINE_TAGS = frozenset(
    """a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q s samp
    small span strike strong sub sup time tt u var wbr""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")

# Elements implicitly closed by a following start tag of the same name.
_IMPLIED_END_TAGS = frozenset("dd dt li option td th tr".split())

# Tags, roles, and class or id keywords that indicate boilerplate ("furniture").
_FURNITURE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg video".split()
)
_FURNITURE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner
    breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies
    copyright foot footer gdpr masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related replies reply search share sharing sidebar signup social
    sponsor sponsored subscribe toolbar topbar widget""".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
        | (script|style|title|textarea|noscript|template|iframe)(?=[\s/>]) .*? (?:</\1\s*>|\Z)
        | (/?) ([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) >?
        | [!?/][^>]*+>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Modifier classes such as has-sidebar or tag-cookies do not identify an element's purpose.
_MODIFIER_CLASS = re.compile(r"\S*\b(?:has|with|without|no|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element whose content spans the token range [`start`, `stop`).

    The inherited flags indicate whether it is inside boilerplate (`furniture`), a link (`link`),
    or an `<article>` or `<main>` (`marked`).
    """

    name: str
    parent: Element | None = None
    furniture: bool = False
    link: bool = False
    marked: bool = False
    start: int = 0
    stop: int = 0


class Token(NamedTuple):
    """A tag or text run. `kind` is a tag name in angle brackets, 'text' or 'link'.

    Block-level tags have a single space as their `text`. `furniture` is set inside boilerplate
    such as menus and ads, whose outermost tag has the kind `<furniture>`.
    """

    kind: str
    text: str
    words: int
    furniture: bool


def parse(
    html: str, wrapper_indices: Collection[int] = ()
) -> tuple[list[Token], list[Element]]:
    """Parse HTML into tokens and elements in document order. The first element is the root.

    Comments, scripts and styles are skipped. Elements at `wrapper_indices` are not classified as
    boilerplate based on their tag, class, id or role.
    """
    tokens, elements = [], [Element("")]
    current, open_tag_counts, position = elements[0], Counter(), 0

    def add_text(raw: str) -> None:
        text = _decode_entities(raw)
        kind = "link" if current.link else "text"
        tokens.append(Token(kind, text, len(text.split()), current.furniture))

    def close_element(name: str) -> Element:
        nonlocal current
        while True:
            closed, current = current, current.parent
            closed.stop = len(tokens)
            open_tag_counts[closed.name] -= 1
            if closed.name == name:
                return closed

    for match in _MARKUP.finditer(html):
        if match.start() > position:
            add_text(html[position : match.start()])
        position = match.end()
        _, closing_slash, name, attributes = match.groups()
        if not name:
            continue
        name = name.lower()
        if closing_slash:
            element = close_element(name) if open_tag_counts[name] else current
        else:
            if (
                open_tag_counts["p"]
                and name not in INLINE_TAGS
                and name not in _VOID_TAGS
            ):
                close_element("p")
            if name in _IMPLIED_END_TAGS and current.name == name:
                close_element(name)
            element = _create_element(
                name, attributes, current, len(elements) in wrapper_indices
            )
        kind = (
            "<furniture>"
            if element.furniture and not current.furniture
            else f"<{name}>"
        )
        tokens.append(
            Token(kind, "" if name in INLINE_TAGS else " ", 0, current.furniture)
        )
        if not (
            closing_slash
            or name in _VOID_TAGS
            or attributes.endswith(('"/', "'/", " /"))
        ):
            current, element.start = element, len(tokens)
            elements.append(element)
            open_tag_counts[name] += 1
    add_text(html[position:])
    close_element("")
    return tokens, elements


def _decode_entities(text: str) -> str:
    # Python rejects integers with thousands of digits, which are not valid code points anyway.
    return unescape(re.sub(r"&#[0-9]{64,};?", "\ufffd", text)) if "&" in text else text


def _create_element(
    name: str, attributes: str, parent: Element, is_wrapper: bool
) -> Element:
    """Create an element, deriving its flags from its parent, tag name and attributes."""
    keywords, is_hidden = set(), False
    # Classes inside code blocks are only used for syntax highlighting.
    if (
        attributes
        and name not in ("html", "body")
        and parent.name not in ("code", "pre")
    ):
        values = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE.findall(attributes)
        }
        is_hidden = "hidden" in values or "display:none" in values.get(
            "style", ""
        ).replace(" ", "")
        # A heading's id usually repeats its text and does not indicate its purpose.
        name_attrs = ("class",) if name in HEADING_TAGS else ("class", "id", "role")
        if names := " ".join(values[key] for key in name_attrs if key in values):
            non_modifiers = (
                part for part in names.split() if not _MODIFIER_CLASS.fullmatch(part)
            )
            keywords = {
                word.lower() for word in _NAME_WORD.findall(" ".join(non_modifiers))
            }

    if name == "main":
        return Element(name, parent, furniture=is_hidden, marked=True)
    is_header = name == "header" or "header" in keywords
    has_boilerplate_name = (
        name in _FURNITURE_TAGS
        or not keywords.isdisjoint(_FURNITURE_WORDS)
        or (is_header and not parent.marked and keywords.isdisjoint(_ARTICLE_WORDS))
    )
    is_boilerplate = (
        parent.furniture or is_hidden or (has_boilerplate_name and not is_wrapper)
    )
    return Element(
        name,
        parent,
        is_boilerplate,
        parent.link or name == "a",
        parent.marked or name == "article",
    )
