"""Strictly typed JSON object parsing that runs inside the JVM.

`from_json` alone is too lenient: it coerces 5 to '5', misses keys that differ in case, and ignores
trailing content. It is therefore used directly only on a fast path, where a regex has confirmed
known fields, exact names and correct types. This covers nearly all traffic.

All other input takes a slow path that parses it into a list of names and raw values. To preserve
JSON type information, a space is first inserted after every quote. After a closing quote it is just
whitespace; after an opening quote it marks a string, as no number, literal, array or object starts
with a space.

Unknown fields are always ignored, regardless of their length or nesting depth.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import count

from logweir.functions.text import let, quote

MAX_UINT16 = 2**16 - 1
MAX_UINT64 = 2**64 - 1

_STRING_MAP_TYPE = "map<string,string>"
_EMPTY_STRING_MAP = f"cast(map() AS {_STRING_MAP_TYPE})"
_OPTIONS = f"""map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
    'maxNestingDepth', '{2**31 - 1}', 'maxNumLen', '{2**31 - 1}', 'maxStringLen', '{2**31 - 1}',
    'columnNameOfCorruptRecord', 'malformed')"""
_STARTS_WITH_NULL = r"^[ \t\r\n]*null"

# Escape sequences for UTF-16 surrogates. An unpaired surrogate is not a valid character.
_HIGH_SURROGATE = r"\\u[dD][89abAB][0-9a-fA-F]{2}"
_LOW_SURROGATE = r"\\u[dD][c-fC-F][0-9a-fA-F]{2}"
_UNPAIRED_SURROGATE = f"{_HIGH_SURROGATE}(?!{_LOW_SURROGATE})|{_LOW_SURROGATE}(?<!{_HIGH_SURROGATE}{_LOW_SURROGATE})"
_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"

_ESCAPE = rf'\\["\\/bfnrt]|\\u(?![dD][89a-fA-F])[0-9a-fA-F]{{4}}|{_HIGH_SURROGATE}{_LOW_SURROGATE}'
_UNESCAPED = r'(?>[^"\\\x00-\x1f]*)'
STRING = rf'"{_UNESCAPED}(?:(?=\\)(?:{_ESCAPE}){_UNESCAPED})*+"'
_SHORT_NAME = r'"[^"\\\x00-\x1f]{0,1000}+"'

# These patterns assume no escaped quotes. In order, they match: everything through the next key;
# everything through a number's 1,000th digit, plus its excess digits; and either a bracket or
# everything up to the next bracket.
_NEXT_NAME = r'\G((?:[^"]++|"[^"]*+"(?![ \t\r\n]*+:))*+)("[^"]*+")[ \t\r\n]*+:'
_NEXT_LONG_NUMBER = (
    r'\G((?:[^"0-9]++|"[^"]*+"|[0-9]{1,1000}+(?![0-9]))*+[0-9]{1000})[0-9]++'
)
_BRACKET_OR_REST = r'[\[\]{}]|(?:[^\[\]{}"]++|"[^"]*+"?)++'

# The parser only returns raw values up to _MAX_PARSER_DEPTH. Nothing nested deeper than
# _MAX_RETAINED_DEPTH is ever read.
_MAX_PARSER_DEPTH = 1000
_MAX_RETAINED_DEPTH = 8
_MAX_PARSER_NAME_LENGTH = 50_000


@dataclass(frozen=True)
class JsonType:
    """The type and parsing rules of a JSON field.

    `usual` is the fast-path regex, which matches only valid values. `read` takes the marked raw
    values of all occurrences of a field and its default (`zero`) value. It returns the parsed
    value, or null if any occurrence has the wrong type or is out of range.
    """

    sql_type: str
    zero: str
    usual: str
    read: Callable[[str, str], str]
    members: Mapping[str, JsonType] = field(default_factory=dict)

    def or_zero(self, value: str) -> str:
        """Return a decoded field's value, or the type's default if it was missing or null."""
        # `from_json` leaves duplicate keys in a map; `map_concat` keeps the last value for each.
        deduplicated = (
            f"map_concat({value})" if self.sql_type == _STRING_MAP_TYPE else value
        )
        return f"coalesce({deduplicated}, {self.zero})"


def unsigned_int_pattern(max_digits: int) -> str:
    """Build a regex for an unsigned integer with at most `max_digits` digits."""
    return f"(?:0|[1-9][0-9]{{0,{max_digits - 1}}}+)"


def _object_pattern(member_pattern: str) -> str:
    return rf'\{{(?:{member_pattern}(?:, ?(?=")|(?=\}})))*+\}}'


def _scalar(sql_type: str, zero: str, fast_path_pattern: str, value: str) -> JsonType:
    """Build a scalar type whose `value` is parsed from `text`. The last non-null duplicate wins."""
    merge_expr = f"if(text IS NULL OR sofar IS NULL, sofar, {value})"

    def read(texts: str, zero: str) -> str:
        return f"aggregate({texts}, {zero}, (sofar, text) -> {merge_expr})"

    return JsonType(sql_type, zero, fast_path_pattern, read)


def _number_type(
    sql_type: str, fast_path_pattern: str, condition: str = "true"
) -> JsonType:
    """Build a numeric type constrained by `condition`, in which `{n}` is the parsed value."""
    number = f"try_cast(text AS {sql_type})"
    value = f"if(NOT startswith(text, ' ') AND {condition.format(n=number)}, {number}, NULL)"
    return _scalar(sql_type, f"cast(0 AS {sql_type})", fast_path_pattern, value)


def _strip_string_marker(text: str) -> str:
    return f"if(startswith({text}, ' '), substr({text}, 2), NULL)"


def _to_member_entries(parsed_map: str) -> str:
    """Convert the map parsed from `_mark_strings` output to an array of (`name`, `text`) pairs."""
    pairs = """transform(items, (item, i) ->
        struct(substr(item, 2) AS name, get(items, i + 1) AS text))"""
    return let(
        "items", f"map_values({parsed_map})", f"filter({pairs}, (pair, i) -> i % 2 = 0)"
    )


def _members(text: str) -> str:
    return _to_member_entries(
        f"if(startswith({text}, '{{'), from_json({text}, '{_STRING_MAP_TYPE}', {_OPTIONS}), NULL)"
    )


def _read_text_map(texts: str, zero: str) -> str:
    """Parse and merge all occurrences of a string map field. A null occurrence clears the map."""
    entry = f"struct(m.name, if(m.text IS NULL, '', {_strip_string_marker('m.text')}) AS text)"
    validated_map = (
        "if(exists(entries, e -> e.text IS NULL), NULL, map_from_entries(entries))"
    )
    parsed_map = let(
        "entries", f"transform({_members('text')}, m -> {entry})", validated_map
    )
    merge_expr = f"if(text IS NULL AND sofar IS NOT NULL, {zero}, map_concat(sofar, {parsed_map}))"
    return f"aggregate({texts}, {zero}, (sofar, text) -> {merge_expr})"


TEXT = _scalar("string", "''", STRING, _strip_string_marker("text"))
TEXT_MAP = JsonType(
    _STRING_MAP_TYPE,
    _EMPTY_STRING_MAP,
    _object_pattern(f"{_SHORT_NAME}: ?{STRING}"),
    _read_text_map,
)
# Integers must not have a fractional part or an exponent.
_ONLY_DIGITS = "btrim(text, '0123456789') = ''"
UINT16 = _number_type(
    "int", unsigned_int_pattern(4), f"{_ONLY_DIGITS} AND {{n}} <= {MAX_UINT16}"
)
UINT64 = _number_type(
    "decimal(20,0)",
    f"(?:1[0-7][0-9]{{18}}|{unsigned_int_pattern(19)})",
    f"{_ONLY_DIGITS} AND {{n}} <= {MAX_UINT64}",
)
INT64 = _number_type("bigint", f"-?{unsigned_int_pattern(18)}")
NUMBER = _number_type(
    "double",
    rf"-?{unsigned_int_pattern(18)}(?:\.[0-9]{{1,30}}+)?",
    "abs({n}) < double('Infinity')",
)


def _read_fields(
    members: str, fields: Mapping[str, JsonType], last_only: bool = False
) -> str:
    """Parse `members` into a struct, with null for invalid fields. Null input returns null."""

    def build_field_expr(name: str, json_type: JsonType) -> str:
        texts = f"filter(members, m -> m.name = '{name.lower()}').text"
        return f"'{name}', {json_type.read(f'slice({texts}, -1, 1)' if last_only else texts, json_type.zero)}"

    struct_expr = (
        f"named_struct({', '.join(build_field_expr(*item) for item in fields.items())})"
    )
    normalized_members = (
        f"transform({members}, m -> struct(lower(m.name) AS name, m.text))"
    )
    return let(
        "members", normalized_members, f"if(members IS NULL, NULL, {struct_expr})"
    )


def object_type(fields: Mapping[str, JsonType]) -> JsonType:
    """Build an object type, parsed as a struct of optional fields. Duplicate objects are merged."""

    def read(texts: str, zero: str) -> str:
        merged = (
            f"flatten(transform(array_compact({texts}), text -> {_members('text')}))"
        )
        return _read_fields(merged, fields)

    return JsonType(
        f"struct<{', '.join(f'{name}: {json_type.sql_type}' for name, json_type in fields.items())}>",
        f"struct({', '.join(f'{json_type.zero} AS {name}' for name, json_type in fields.items())})",
        _fast_path_object_pattern(fields, count()),
        read,
        fields,
    )


def _fast_path_object_pattern(
    fields: Mapping[str, JsonType], group_ids: Iterator[int]
) -> str:
    """Build the fast-path regex for an object.

    Each nested object may appear only once, because `from_json` does not merge duplicates.
    """
    names_by_pattern: dict[str, list[str]] = {}
    for name, json_type in fields.items():
        pattern = (
            _fast_path_object_pattern(json_type.members, group_ids)
            if json_type.members
            else json_type.usual
        )
        if json_type.members or json_type.sql_type == _STRING_MAP_TYPE:
            # This zero-width group can match only once, which rules out a duplicate key.
            group_name = f"seen{next(group_ids)}"
            pattern = rf"(?<{group_name}>(?!\k<{group_name}>)){pattern}"
        names_by_pattern.setdefault(pattern, []).append(name)
    members = "|".join(
        f'(?:{"|".join(names)})": ?{pattern}'
        for pattern, names in names_by_pattern.items()
    )
    return _object_pattern(f'"(?:{members})')


def _mark_strings(text: str) -> str:
    """Prefix every JSON string with a space, and rewrite the JSON to fit the parser's limits.

    Escaped backslashes and quotes first become Unicode escapes, so only delimiters are marked.
    Unpaired surrogates become U+FFFD. The parser limits the length of keys but not values, so each
    key is moved into an empty-keyed member before its value. Digits after the first 1,000 are
    dropped, which leaves an integer still out of range and a fraction effectively unchanged.
    """
    for character in '\\"':
        short_escape = f"\\{character}"
        unicode_escape = f"\\u{ord(character):04x}"
        text = f"replace({text}, {quote(short_escape)}, {quote(unicode_escape)})"
    for pattern, replacement in (
        (_UNPAIRED_SURROGATE, _REPLACEMENT_CHAR),
        (_NEXT_LONG_NUMBER, "$1"),
        (_NEXT_NAME, '$1"":$2,"":'),
    ):
        text = f"regexp_replace({text}, {quote(pattern)}, {quote(replacement)})"
    return let("marked", f"""replace({text}, '"', '" ')""", _truncate_nesting("marked"))


def _truncate_nesting(text: str) -> str:
    """Empty deeply nested arrays and objects if the JSON is well-formed but too deep to parse."""
    depth = "sofar.depth + int(token IN ('[', '{')) - int(token IN (']', '}'))"
    truncated = f"""aggregate(
        regexp_extract_all({text}, {quote(_BRACKET_OR_REST)}, 0),
        struct(0 AS depth, '' AS kept),
        (sofar, token) -> struct({depth} AS depth,
            if(least(sofar.depth, {depth}) < {_MAX_RETAINED_DEPTH}, sofar.kept || token, sofar.kept)
            AS kept),
        sofar -> sofar.kept)"""
    return f"""if(octet_length({text}) > {2 * _MAX_PARSER_DEPTH}
        AND from_json({text}, '{_STRING_MAP_TYPE}', {_OPTIONS}) IS NULL
        AND from_json({text}, 'malformed string', {_OPTIONS}).malformed IS NULL,
        {truncated}, {text})"""


def _field_paths(fields: Mapping[str, JsonType]) -> Iterator[str]:
    for name, json_type in fields.items():
        yield name
        yield from (f"{name}.{path}" for path in _field_paths(json_type.members))


def _read_object(
    text: str, fields: Mapping[str, JsonType], slow_path_expr: str, expected: str
) -> str:
    json_type = object_type(fields)
    fast_path_pattern = rf"^{json_type.usual}[\r\n]*+\z"
    field_error_cases = " ".join(
        f"WHEN fields.{path} IS NULL THEN '{path} has the wrong type or is out of range'"
        for path in _field_paths(fields)
    )
    error_expr = (
        f"CASE WHEN fields IS NULL THEN 'expected {expected}' {field_error_cases} END"
    )
    return f"""if({text} RLIKE {quote(fast_path_pattern)},
        struct(from_json({text}, '{json_type.sql_type}', {_OPTIONS}) AS value, string(NULL) AS problem),
        {let("fields", slow_path_expr, f"struct(fields AS value, {error_expr} AS problem)")})"""


def parse_trusted_object(text: str, fields: Mapping[str, JsonType]) -> str:
    """Parse a JSON object that is known to be valid into a struct."""
    members = _to_member_entries(
        f"from_json({_mark_strings(text)}, '{_STRING_MAP_TYPE}', {_OPTIONS})"
    )
    return f"""if(octet_length({text}) < {_MAX_PARSER_NAME_LENGTH},
        from_json({text}, '{object_type(fields).sql_type}'), {_read_fields(members, fields)})"""


def parse_first_object(text: str, fields: Mapping[str, JsonType]) -> str:
    """Parse the JSON object at the start of `text`, ignoring any trailing content.

    Returns a `value` struct, which is undefined if `problem` reports an error: malformed JSON, a
    value other than an object or null, or a field that has the wrong type or is out of range.
    Duplicate keys are all validated and applied in order.
    """
    members = f"""coalesce(from_json({_mark_strings(text)}, '{_STRING_MAP_TYPE}', {_OPTIONS}),
        if({text} RLIKE {quote(_STARTS_WITH_NULL)}, map(), NULL))"""
    slow_path_expr = _read_fields(_to_member_entries(members), fields)
    return _read_object(text, fields, slow_path_expr, "a well-formed JSON object")


def parse_single_object(text: str, fields: Mapping[str, JsonType]) -> str:
    """Like `parse_first_object`, but allow only trailing whitespace and use each key's last value.

    `from_json` stops after one value, so the input is parsed as the first element of an array. The
    second element is a sentinel containing the input's own hash, which the input cannot forge.
    """
    sentinel = f"string(xxhash64({text}))"
    wrapped = f"""concat('[', {_mark_strings(text)}, ',{{"', {sentinel}, '":null}}]')"""
    members = let(
        "elements",
        f"from_json({wrapped}, 'array<{_STRING_MAP_TYPE}>', {_OPTIONS})",
        f"""CASE WHEN size(elements) = 2 AND map_contains_key(elements[1], {sentinel})
            THEN coalesce(elements[0], map()) END""",
    )
    slow_path_expr = _read_fields(_to_member_entries(members), fields, last_only=True)
    return _read_object(
        text, fields, slow_path_expr, "one well-formed JSON object and nothing else"
    )
