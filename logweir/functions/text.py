"""Expressions over text."""

from __future__ import annotations

from collections.abc import Iterable

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A maximal run of ASCII letters and digits that holds a digit: a number, an id or a hash.
_WORD_WITH_DIGIT = "(?<![A-Za-z0-9])[A-Za-z]*+[0-9][A-Za-z0-9]*+"

# A whole path segment that is a decimal number or at least eight hexadecimal digits.
_ID_SEGMENT = "(?<![^/])(?:[0-9]++|[0-9A-Fa-f]{8,}+)(?![^/])"


def quote(value: str) -> str:
    """Spell a constant as a string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def one_of(text: str, values: Iterable[str]) -> str:
    """Whether the text equals one of the constants."""
    return f"({text} IN ({', '.join(map(quote, values))}))"


def let(name: str, value: str, body: str) -> str:
    """Evaluate `value` once and `body` with `name` bound to it."""
    return f"transform(array({value}), {name} -> {body})[0]"


def trimmed(text: str) -> str:
    """The text without Unicode white space at either end; `trim` would only drop spaces."""
    return f"btrim({text}, {quote(WHITE_SPACE)})"


def is_blank(text: str) -> str:
    """Whether the text is null, empty or only white space."""
    return f"coalesce({trimmed(text)} = '', true)"


def format_map_entries(attrs: str = "attrs") -> str:
    """A map as `key=value` pairs, sorted by key and joined by ';'."""
    pairs = (
        f"transform(sort_array(map_entries({attrs})), e -> concat(e.key, '=', e.value))"
    )
    return f"coalesce(array_join({pairs}, ';'), '')"


def headline(message: str) -> str:
    """The first line of a message."""
    return f"substring_index({message}, '\\n', 1)"


def mask_numbers(text: str) -> str:
    """The text with '#' in place of every word that holds a digit."""
    return f"regexp_replace({text}, {quote(_WORD_WITH_DIGIT)}, '#')"


def route(path: str) -> str:
    """A request path without its query, and with ':id' in place of the segments that are ids."""
    return (
        f"regexp_replace(substring_index({path}, '?', 1), {quote(_ID_SEGMENT)}, ':id')"
    )


def plain_decimal(number: str) -> str:
    """A double as the shortest decimal that reads back equal, with no exponent and no '.0'.

    A cast gives those digits from 0.001 up to ten million. Outside that range it writes an
    exponent and at times too many digits, so the precision is searched for.
    """
    shortest = f"""filter(
        transform(sequence(0, 16), places -> format_string('%.' || places || 'e', abs({number}))),
        spelling -> double(spelling) = abs({number}))[0]"""
    digits = "replace(substring_index(scientific, 'e', 1), '.', '')"
    point = "(int(substring_index(scientific, 'e', -1)) + 1)"
    expanded = f"""CASE
        WHEN {point} <= 0 THEN '0.' || repeat('0', -{point}) || {digits}
        WHEN {point} >= length({digits}) THEN rpad({digits}, {point}, '0')
        ELSE overlay({digits}, '.', {point} + 1, 0) END"""
    return f"""CASE
        WHEN {number} IS NULL THEN NULL
        WHEN {number} = 0 OR abs({number}) >= 1e-3 AND abs({number}) < 1e7
            THEN regexp_replace(string({number}), '[.]0$', '')
        WHEN isnan({number}) THEN 'NaN'
        WHEN abs({number}) = double('Infinity') THEN if({number} > 0, '+Inf', '-Inf')
        ELSE if({number} < 0, '-', '') || {let("scientific", shortest, expanded)} END"""
