"""Replacing personal data with keyed, realistic stand-ins, with SQL expressions alone.

Each distinct entity of the corpus gets one surrogate of its own kind, drawn from a keyed hash of
the entity. So all mentions of an entity still refer to one thing, and nobody without the secret
can test a guess. Draws that collide are repeated until all surrogates differ.

The key is part of the query plans, so their event logs must be guarded like the secret itself.
"""

from __future__ import annotations

import hashlib
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.functions.text import let, quote
from logweir.llm.corpus import scratch, stage
from logweir.llm.personal_data import (
    STREET_WORDS,
    GivenNames,
    find_mentions,
    iban_remainder,
    luhn_sum,
    mention_pattern,
)
from logweir.operators.frames import derive, derive_once, summarize, union_all

# A character is replaced from the first alphabet whose pattern it matches, in lower case. Vowels
# stay vowels, so that words can still be pronounced.
_ALPHABETS = {
    r"\p{N}": "0123456789",
    "[aeiouyà-æè-ïò-öø-ü]": "aeiou",
    "[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрст",
    "[αάεέηήιίοόυύωώ]": "αεηιο",
    r"\p{IsGreek}": "βγδκλμνπρτφχ",
    r"\p{IsArabic}": "بتجدرسعفكلمن",
    r"\p{IsHebrew}": "בגדהלמנסרשת",
    r"[\p{IsDevanagari}&&\p{L}]": "कगचजतदनपमरलस",
    r"\p{IsHan}": "王李张刘陈杨黄赵周吴林明华文",
    r"\p{IsHiragana}": "かきさしたなはまやら",
    r"\p{IsKatakana}": "カキサシタナハマヤラ",
    r"\p{IsHangul}": "김이박최정민서준지현",
    r"\p{L}": "bcdfghklmnprstvz",
}

# The endings by which surnames show gender.
_GENDERED_ENDING = (
    "(?<=..)(?:[оеё]ва?|ина?|ский|ская|[οηα]ς|ου|[oe]v[aá]?|sk[aiy]|sson|dóttir)$"
)

# Each pass of collision checks tries the attempts from one of these numbers up to the next.
_PASSES = (0, 1, *range(8, 129, 8))
# After so many attempts, and again after as many more, a surrogate may outgrow its original.
_ATTEMPTS_PER_SIZE = 8


def replace_personal_data(
    docs: DataFrame, secret: str, names: GivenNames = GivenNames()
) -> DataFrame:
    """Put surrogates in place of what `find_mentions` detects, and count them in `n_replaced`.

    Separators, letter case, country codes, titles and words for a street stay as written, as does
    all other text.

    Every row stays, also with a null or repeated `doc_id`, and a null text stays null. All columns
    stay too, except one named `n_replaced`.
    """
    docs = docs.drop("n_replaced")
    # Most texts have nothing to replace. Scanning them twice spares them the shuffle.
    is_affected = f"coalesce(text RLIKE ({mention_pattern(names)}), false)"
    key = "struct(doc_id, xxhash64(text) AS text_hash) AS key"
    # The working tables tie surrogates to their originals, so they must not outlast the job.
    with scratch(docs.sparkSession) as keep:
        rows = stage(docs.where(is_affected).selectExpr("struct(*) AS row", key))
        mentions = stage(find_mentions(rows.select("key", "row.text"), names))
        surrogates = assign_surrogates(
            mentions.where("kind IS NOT NULL"), secret, names
        )
        edited = keep(
            _apply_surrogates(
                rows, mentions.join(surrogates, ["kind", "value"], "left"), names
            )
        )
    return edited.union(derive(docs.where(f"NOT {is_affected}"), n_replaced="0L"))


def _apply_surrogates(
    rows: DataFrame, mentions: DataFrame, names: GivenNames
) -> DataFrame:
    """Cut each text at its mentions, and put their surrogates in between, spelled alike."""
    refilled = """array_join(transform(split(surface, ''), (c, i) -> if(c RLIKE '[0-9A-Z]',
        substr(surrogate, regexp_count(left(surface, i + 1), '[0-9A-Z]'), 1), c)), '')"""
    spelled = f"""CASE WHEN kind IS NULL THEN surface
        WHEN surface = value THEN surrogate
        WHEN surface = upper(value) THEN upper(surrogate)
        WHEN lower(surface) = value THEN surrogate
        ELSE {refilled} END"""
    edits = summarize(
        mentions,
        ["key"],
        parts=f"collect_set(struct(mention, part, {spelled} AS text, kind IS NOT NULL AS new))",
        people="any_value(people, true)",
    )
    between = f"""transform(split(row.text, {mention_pattern(names, "people")}),
        (text, mention) -> struct(mention, -1 AS part, text, false AS new))"""
    text = f"array_join(sort_array(parts || {between}).text, '')"
    edited = rows.join(stage(edits).hint("merge"), "key").select(
        F.col("row").withField("text", F.expr(text)).alias("row"),
        F.expr("bigint(size(filter(parts, p -> p.new))) AS n_replaced"),
    )
    return edited.select("row.*", "n_replaced")


def assign_surrogates(
    mentions: DataFrame, secret: str, names: GivenNames = GivenNames()
) -> DataFrame:
    """One `surrogate` for each `kind` and `value`, different from those of all other values.

    Nor is it any real value of the corpus, except that given names stand in for each other. Of
    entities that draw the same, the earlier attempt and then the lesser value wins. Raises if a
    kind has so many entities that its format has no room for their surrogates.
    """
    if not secret:
        raise ValueError("surrogates need a secret")
    pending = stage(summarize(mentions, ["kind", "value"], gender="min(gender)"))
    real = pending.where("kind <> 'given'").selectExpr("kind", "value AS surrogate")
    settled: list[DataFrame] = []
    for first, stop in pairwise(_PASSES):
        attempts = pending.selectExpr(
            "*", f"explode(sequence({first}, {stop - 1})) AS attempt"
        )
        drawn = derive_once(attempts, surrogate=_candidate_surrogate(secret, names))
        taken = union_all([real, *settled])
        free = drawn.where("surrogate <> value").join(
            taken, ["kind", "surrogate"], "left_anti"
        )
        won = summarize(
            free, ["kind", "surrogate"], winner="min(struct(attempt, value))"
        )
        earliest = "min_by(surrogate, winner.attempt)"
        settled.append(
            stage(summarize(won, ["kind", "winner.value AS value"], surrogate=earliest))
        )
        pending = stage(pending.join(settled[-1], ["kind", "value"], "left_anti"))
        if pending.isEmpty():
            return union_all(settled)
    raise RuntimeError(
        f"no free surrogate is left for an entity of kind {pending.first().kind}"
    )


def _random_index(index: str, size: str) -> str:
    """A number below `size`, from the `seed` of the attempt."""
    return f"int(bigint(conv(left(sha2(seed || {index}, 256), 12), 16, 10)) % {size})"


def _scramble_text(
    text: str, alphabets: dict[str, str] = _ALPHABETS, spared: str = ""
) -> str:
    """The text with each letter and digit replaced by one of its script, class and case.

    Words that match the pattern `spared` stay as they are.
    """
    cases = " ".join(
        f"WHEN lower(c) RLIKE {quote(p)} THEN '{a}'" for p, a in alphabets.items()
    )
    drawn = (
        f"coalesce(substr(letters, 1 + {_random_index('i', 'length(letters)')}, 1), c)"
    )
    letters = let("lower", f"CASE {cases} END", "if(c = lower(c), lower, upper(lower))")
    replaced = let("letters", letters, drawn)
    pieces = f"split({text}, '')"
    if spared:
        pieces = f"regexp_extract_all({text}, {quote(f'{spared}|.')}, 0)"
        replaced = f"if(length(c) > 1, c, {replaced})"
    return f"array_join(transform({pieces}, (c, i) -> {replaced}), '')"


def _extend_text(text: str) -> str:
    """The text, lengthened by repeating its end once its own size has had its attempts."""
    return f"({text} || repeat(lower(right({text}, 2)), int(attempt DIV {_ATTEMPTS_PER_SIZE})))"


def _surrogate_given_name(names: GivenNames) -> str:
    """A listed name of the same gender and script; failing that, one with such a name's ending."""
    pools = " ".join(
        f"WHEN gender = '{gender}' AND value RLIKE r'^\\p{{Is{script}}}'"
        f" THEN array({', '.join(map(quote, pool))})[{_random_index('-1', str(len(pool)))}]"
        for gender in ("female", "male")
        for script, pool in names.by_script(gender).items()
    )
    model = "coalesce(listed, value)"
    stem = f"left({model}, greatest(2, length({model}) - 2))"
    invented = f"{_scramble_text(_extend_text(stem))} || right({model}, 2)"
    chosen = (
        f"if(listed IS NULL OR attempt >= {_ATTEMPTS_PER_SIZE}, {invented}, listed)"
    )
    return let(
        "listed", f"CASE WHEN gender IS NULL THEN string(NULL) {pools} END", chosen
    )


def _candidate_surrogate(secret: str, names: GivenNames) -> str:
    """What a row of `kind`, `value`, `gender` and `attempt` draws."""
    hexadecimal = {"[0-9a-f]": "0123456789abcdef"}
    stem = f"regexp_replace(value, {quote(_GENDERED_ENDING)}, '')"
    octet = f"""CASE WHEN attempt >= {_ATTEMPTS_PER_SIZE} THEN 1 + {_random_index("i", "254")}
        WHEN length(octet) = 1 THEN 1 + {_random_index("i", "9")}
        WHEN length(octet) = 2 THEN 10 + {_random_index("i", "90")}
        ELSE 100 + {_random_index("i", "if(i = 0, 124, 155)")} END"""
    mailbox = (
        _extend_text("substring_index(value, '@', 1)")
        + " || regexp_extract(value, '@[^.]*', 0)"
    )
    card = "left(value, 1) || " + _scramble_text("substr(value, 2, length(value) - 2)")
    remainder = iban_remainder("(left(value, 2) || '00' || body)")
    iban = f"left(value, 2) || lpad(string(98 - {remainder}), 2, '0') || body"
    last_digits = f"repeat('$0', 1 + int(attempt DIV {_ATTEMPTS_PER_SIZE}))"
    address = rf"regexp_replace(value, r'\d(?!\d)', {last_digits})"
    by_kind = {
        # No mail is ever delivered under this reserved domain.
        "email": f"{_scramble_text(mailbox)} || '.example.com'",
        "card": let(
            "body", card, f"""body || (10 - {luhn_sum("(body || '0')")}) % 10"""
        ),
        "iban": let("body", _scramble_text("substr(value, 5)"), iban),
        "ipv4": f"array_join(transform(split(value, '[.]'), (octet, i) -> string({octet})), '.')",
        "ipv6": _scramble_text("value", hexadecimal),
        "secret": f"""if(value RLIKE '^[0-9a-f]+$',
            {_scramble_text("value", hexadecimal)}, {_scramble_text("value")})""",
        "street": _scramble_text(
            address, _ALPHABETS | {r"\p{N}": "123456789"}, STREET_WORDS
        ),
        "given": _surrogate_given_name(names),
        "surname": f"{_scramble_text(_extend_text(stem))} || substr(value, length({stem}) + 1)",
    }
    cases = " ".join(
        f"WHEN '{kind}' THEN {proposal}" for kind, proposal in by_kind.items()
    )
    # Surnames draw by their stem, so that the forms of one family name stay alike.
    entity = f"concat_ws(':', kind, attempt, if(kind = 'surname', {stem}, value))"
    key = quote(hashlib.sha256(secret.encode()).hexdigest())
    seed = f"sha2({key} || sha2({key} || {entity}, 256), 256)"
    return let("seed", seed, f"CASE kind {cases} ELSE {_scramble_text('value')} END")
