"""Detecting personal data and credentials in text, with SQL expressions alone."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from logweir.functions.text import let, one_of, quote
from logweir.operators.frames import derive, derive_once

# Common given names in Latin, Cyrillic and Greek script, without those that are ordinary words.
_FEMALE_NAMES = (
    """Alice Amelia Ana Anna Barbara Camille Carmen Charlotte Chloé Claire Elena
    Elizabeth Emily Emma Fatima Hannah Isabel Jane Jennifer Jessica Julia Laura Linda Lucía Maria
    María Marie Mary Monika Olivia Patricia Priya Sabine Sarah Sofia Sophie Susan Ursula
    Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна
    Άννα Γεωργία Ελένη Κατερίνα Μαρία Σοφία""".split()
)
_MALE_NAMES = """Ahmed Alejandro Andreas Antoine Antonio Carlos Charles Daniel David Diego François
    George Hans Henry James Javier Jean John José Joseph Juan Jürgen Klaus Louis Luis Manuel
    Matthew Michael Miguel Nicolas Paul Peter Pierre Richard Robert Stefan Thomas William
    Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей
    Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Πέτρος""".split()

# Forms of address, by the gender that they imply.
_FEMALE_TITLES = "Frau Madame Miss Mlle Mme Mrs Ms Señora Sra".split()
_MALE_TITLES = "Herr Monsieur Mr Señor Sr".split()
_NEUTRAL_TITLES = "Dr Prof".split()

# The words for a street in English, German, French and Spanish, and those that join it to a name.
_STREET_EN = "Avenue|Ave|Boulevard|Blvd|Lane|Road|Rd|Street|St"
_STREET_DE = r"allee|gasse|platz|straße|strasse|str\.|weg"
_STREET_FR = "allée|avenue|boulevard|impasse|quai|rue"
_STREET_ES = "Avenida|Calle|Paseo|Plaza"
_STREET_PREPOSITION = "d'|de l'|de la |del |des |de |du "

_BEFORE = r"(?<![\p{L}\p{N}])"
_AFTER = r"(?![\p{L}\p{N}])"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTETS = r"\p{XDigit}{1,4}+(?::\p{XDigit}{1,4}+)"
_SECRET_LABEL = r"""(?:
    (?i:api[_-]?key|access[_-]?key|secret[_-]?key|passw(?:or)?d|secret|token)["']?\s{0,4}[:=]\s{0,4}
    ["']?|AKIA|gh[pousr]_|sk-|Bearer\x20)"""
_COUNTRY_CODE = r"\+(?:[17]|\d{1,3}(?=[ .(-])|\d\d)"
_NAME_WORD = (
    r"\p{Lu}(?:'\p{Lu})?\p{Ll}{1,30}+(?:-?\p{Lu}\p{Ll}{1,30}+){0,2}(?![\w.+-]{0,64}@)"
)
_TITLE = rf"(?:{'|'.join(_FEMALE_TITLES + _MALE_TITLES + _NEUTRAL_TITLES)})\.? "
_WEB_TOKEN = r"eyJ[\w-]{8,2048}+\.[\w-]{8,}+\.[\w-]*+"
_KEY_HEADER = r"BEGIN (?:[A-Z]{2,9} )?PRIVATE KEY-----\s*+"
_STREET_NAME = f"(?:{_STREET_PREPOSITION})?{_NAME_WORD}(?: {_NAME_WORD}){{0,2}}"
_HOUSE_NUMBER = r"[1-9]\d{0,4}+[a-zA-Z]?(?![ .-]\d)"

# The parts of an address that tell nothing about who lives there.
STREET_WORDS = (
    rf"{_BEFORE}(?:(?:{_STREET_EN}|{_STREET_FR}|{_STREET_ES}){_AFTER}|{_STREET_PREPOSITION})"
    rf"|(?:{_STREET_DE})(?= \d)"
)

# The shapes of everything but names. Where several fit at one place, the first one counts.
_PII_PATTERNS = {
    "email": r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
    "secret": rf"(?x:{_SECRET_LABEL})(?:{_WEB_TOKEN}|(?=[\w+/-]{{0,40}}\d)[\w+/-]{{12,}}+)"
    rf"|{_WEB_TOKEN}",
    "private_key": rf"{_KEY_HEADER}[A-Za-z0-9+/=]{{16}}[A-Za-z0-9+/=\r\n]*+",
    "iban": r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){3,7}(?: ?\d{1,3}|[A-Z0-9]{1,3})?",
    "card": r"(?<!\d\.)[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
    "national_id": r"\d{3}-\d\d-\d{4}",
    "ipv4": rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    "ipv6": rf"(?=[a-fA-F:]{{0,39}}\d)(?:{_HEXTETS}{{7}}|{_HEXTETS}{{0,5}}::{_HEXTETS}{{0,5}})",
    "phone": r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    r"|\+[1-9](?:[ .-]?\(?\d\)?){6,13}\d(?![.-]\d)",
    "street": f"{_HOUSE_NUMBER}"
    f"(?: {_STREET_NAME} (?:{_STREET_EN})|,? (?:{_STREET_FR}) {_STREET_NAME})"
    rf"|(?=\p{{Lu}})(?:(?:{_STREET_ES}) {_STREET_NAME},?"
    rf"|(?=\p{{L}}{{5,40}}+\.? \d)\p{{L}}{{2,33}}(?:{_STREET_DE})) {_HOUSE_NUMBER}",
}


@dataclass(frozen=True)
class GivenNames:
    """The given names that announce a person, and that stand in for each other."""

    female: Sequence[str] = tuple(_FEMALE_NAMES)
    male: Sequence[str] = tuple(_MALE_NAMES)

    def by_script(self, gender: str) -> dict[str, list[str]]:
        """The 'female' or 'male' names under the Unicode name of their script."""
        groups: dict[str, list[str]] = {}
        for name in getattr(self, gender):
            groups.setdefault(unicodedata.name(name[0]).split()[0], []).append(name)
        return groups

    def gender_of(self, word: str) -> str:
        """An expression for 'female' or 'male', or null if the word is not listed."""
        return f"""CASE WHEN {one_of(word, self.female)} THEN 'female'
            WHEN {one_of(word, self.male)} THEN 'male' END"""

    def pattern(self) -> str:
        """A title or a listed given name, and the rest of the person's name."""
        given = f"(?:{'|'.join(map(re.escape, [*self.female, *self.male]))})"
        titled = f"(?:{_TITLE}){{1,3}}(?:{_NAME_WORD} )?"
        # Most words are ruled out by their shape, before the list is tried.
        two_capitals = r"(?=\p{Lu}\p{L}{1,30}+\.? \p{Lu})"
        return f"{two_capitals}(?:{titled}|(?:{given} ){{1,2}}){_NAME_WORD}"


def mention_pattern(names: GivenNames, people: str | None = None) -> str:
    """An expression for the pattern of all mentions; with `people`, of those bare words as well."""
    shapes = "|".join([*_PII_PATTERNS.values(), names.pattern()])
    bare = f" || concat_ws('|', '', {people})" if people else ""
    return f"{quote(f'{_BEFORE}(?:{shapes}')}{bare} || {quote(f'){_AFTER}')}"


def luhn_sum(digits: str) -> str:
    """The checksum of a card number, which is 0 for a valid one."""
    weighted = f"""transform(split(reverse({digits}), ''), (digit, place) ->
        int(if(place % 2 = 0, digit, translate(digit, '0123456789', '0246813579'))))"""
    return f"(aggregate({weighted}, 0, (total, term) -> total + term) % 10)"


def iban_remainder(iban: str) -> str:
    """The checksum of a bank account number, which is 1 for a valid one."""
    rotated = f"substr({iban}, 5) || left({iban}, 4)"
    numbers = f"transform(split({rotated}, ''), c -> int(conv(c, 36, 10)))"
    return (
        f"aggregate({numbers}, 0, (rest, n) -> (rest * if(n < 10, 10, 100) + n) % 97)"
    )


def find_mentions(texts: DataFrame, names: GivenNames = GivenNames()) -> DataFrame:
    """The personal data in rows of `key` and `text`, as one row for each part of each mention.

    `mention` and `part` number them in the text's order. `kind` is a key of the shapes above,
    'given' or 'surname', and null for a part that only introduces one, like a title. `surface` is
    the part as written, and `value` what it denotes, whatever the spelling. `people` lists the
    text's name words: once a person is named in full, each of them is a mention on its own too.
    Numbers that fail their checksum have a null kind. A null text has no mentions.
    """

    def part(kind: str, surface: str, gender: str = "NULL") -> str:
        return f"struct(string({kind}) AS kind, {surface} AS surface, string({gender}) AS gender)"

    def introduced(prefix: str, rest: str) -> str:
        lead = f"regexp_extract(m, {quote(f'^(?:{prefix})')}, 0)"
        tail = let("rest", "substr(m, length(lead) + 1)", rest)
        return let("lead", lead, f"array({part('NULL', 'lead')}) || {tail}")

    title = r"regexp_extract(lead, r'^\p{L}*', 0)"
    gender = f"""coalesce({names.gender_of("word")}, CASE WHEN {one_of(title, _FEMALE_TITLES)}
        THEN 'female' WHEN {one_of(title, _MALE_TITLES)} THEN 'male' END)"""
    role = "CASE WHEN word = ' ' THEN NULL WHEN i = size(words) - 1 THEN 'surname' ELSE 'given' END"
    name_words = f"transform(words, (word, i) -> {part(role, 'word', gender)})"
    person = introduced(
        f"(?:{_TITLE})*",
        let("words", "regexp_extract_all(rest, '[^ ]+| ', 0)", name_words),
    )
    prefixes = {
        "secret": f"(?x:{_SECRET_LABEL})?(?:(?={_WEB_TOKEN})eyJ)?",
        "private_key": _KEY_HEADER,
        "phone": _COUNTRY_CODE,
    }
    cases = " ".join(
        f"WHEN m RLIKE {quote(f'^(?:{shape})$')} THEN "
        + introduced(prefixes.get(kind, ""), f"array({part(quote(kind), 'rest')})")
        for kind, shape in _PII_PATTERNS.items()
    )
    is_person = f"m RLIKE {quote(f'^{names.pattern()}$')}"

    found = derive_once(
        texts, found=f"regexp_extract_all(text, {mention_pattern(names)}, 0)"
    )
    named = derive_once(
        found.where("size(found) > 0"),
        name_parts=f"""array_distinct(filter(
            flatten(transform(filter(array_distinct(found), m -> {is_person}), m -> {person})),
            p -> p.kind IS NOT NULL))""",
    )
    with_people = f"regexp_extract_all(text, {mention_pattern(names, 'people')}, 0)"
    parts = f"""transform(if(size(people) > 0, {with_people}, found), m -> CASE {cases}
        WHEN {is_person} THEN {person}
        ELSE slice(name_parts, int(array_position(people, m)), 1) END)"""
    mentions = derive(named, people="name_parts.surface").selectExpr(
        "key", "people", f"posexplode({parts}) AS (mention, parts)"
    )
    flat = mentions.selectExpr("*", "posexplode(parts) AS (part, p)").selectExpr(
        "key",
        "mention",
        "part",
        "p.*",
        "if(mention + part = 0, people, NULL) AS people",
    )
    value = """CASE
        WHEN kind IN ('card', 'iban', 'national_id', 'phone')
            THEN regexp_replace(surface, '[^0-9A-Z]', '')
        WHEN kind IN ('email', 'ipv6') OR kind = 'secret' AND surface RLIKE '^[0-9A-F]+$'
            THEN lower(surface)
        ELSE surface END"""
    checked = f"""CASE kind WHEN 'card' THEN if({luhn_sum("value")} = 0, kind, NULL)
        WHEN 'iban' THEN if({iban_remainder("value")} = 1, kind, NULL) ELSE kind END"""
    return derive(derive(flat, value=value), kind=checked)
