"""Validate variant values against a JSON Schema using only SQL expressions."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from logweir.functions.text import quote

# Regex matching the compact JSON serialization of each type.
_TYPES = {
    "object": r"^\{",
    "array": r"^\[",
    "string": '^"',
    "boolean": "^[tf]",
    "null": "^n",
    "number": "^[-0-9]",
    "integer": r"^-?[0-9]+(?:\.0)?$",
}

# Range and size keywords, mapped to (applicable type, SQL template, comparison operator).
_BOUNDS = {
    "minimum": ("number", "try_cast({} AS double)", ">="),
    "maximum": ("number", "try_cast({} AS double)", "<="),
    "exclusiveMinimum": ("number", "try_cast({} AS double)", ">"),
    "exclusiveMaximum": ("number", "try_cast({} AS double)", "<"),
    "minLength": ("string", "length(try_cast({} AS string))", ">="),
    "maxLength": ("string", "length(try_cast({} AS string))", "<="),
    "minItems": ("array", "size(try_cast({} AS array<variant>))", ">="),
    "maxItems": ("array", "size(try_cast({} AS array<variant>))", "<="),
    "minProperties": ("object", "size(try_cast({} AS map<string, variant>))", ">="),
    "maxProperties": ("object", "size(try_cast({} AS map<string, variant>))", "<="),
}
# Combinator keywords, mapped to the condition on the number of matching subschemas.
_COMBINATORS = {"anyOf": "> 0", "oneOf": "= 1", "not": "= 0"}
_ANNOTATIONS = frozenset(
    """$comment $defs $schema default definitions deprecated description examples format readOnly
    title writeOnly""".split()
)
_OTHER_KEYWORDS = frozenset(
    """$ref additionalProperties allOf const enum items pattern properties required type
    uniqueItems""".split()
)


def violations(
    value: str, schema: Mapping, skip_pattern: str | None = None, path: str = "$"
) -> str:
    """Build a SQL array expression with a message like '$.limit: maximum' per violated keyword.

    Missing values and values whose JSON matches `skip_pattern` are not validated. Unsupported
    keywords raise `ValueError`, so no constraint is silently ignored. An external, unknown or
    recursive `$ref` also raises `ValueError`.
    """
    return _violations(value, schema, skip_pattern, path, [schema])


def _resolve_ref(reference: str, ref_stack: Sequence[Mapping]) -> Mapping:
    """Resolve a `$ref` against the root schema, `ref_stack[0]`, rejecting circular references."""
    document, *segments = unquote(reference).split("/")
    target = ref_stack[0] if document == "#" else None
    for segment in segments:
        name = segment.replace("~1", "/").replace("~0", "~")
        target = target.get(name) if isinstance(target, Mapping) else None
    if target is None or any(target is schema for schema in ref_stack):
        raise ValueError(f"unknown or recursive schema reference: {reference}")
    return target


def _violations(
    value: str,
    schema: Mapping | bool,
    skip_pattern: str | None,
    path: str,
    ref_stack: Sequence[Mapping],
) -> str:
    if isinstance(schema, bool):
        schema = {} if schema else {"not": {}}
    if unsupported := schema.keys() - {
        *_BOUNDS,
        *_COMBINATORS,
        *_ANNOTATIONS,
        *_OTHER_KEYWORDS,
    }:
        raise ValueError(
            f"unsupported schema keywords at {path}: {sorted(unsupported)}"
        )
    json_text = f"to_json({value})"
    members = f"try_cast({value} AS map<string, variant>)"
    elements = f"try_cast({value} AS array<variant>)"
    properties, checks = schema.get("properties", {}), ["array()"]

    def has_type(*types: str) -> str:
        return f"{json_text} RLIKE {quote('|'.join(_TYPES[name] for name in types))}"

    def add_check(is_invalid: str, keyword: str, error_path: str = path) -> None:
        checks.append(
            f"if({is_invalid}, array({quote(f'{error_path}: {keyword}')}), array())"
        )

    def validate(expr: str, subschema: Mapping, error_path: str = path) -> str:
        return _violations(expr, subschema, skip_pattern, error_path, ref_stack)

    def validate_each(values: str, subschema: Mapping, error_path: str) -> str:
        name = f"v{len(error_path)}"
        return f"flatten(transform({values}, {name} -> {validate(name, subschema, error_path)}))"

    if types := schema.get("type"):
        add_check(
            f"NOT {has_type(types) if isinstance(types, str) else has_type(*types)}",
            "type",
        )
    if "enum" in schema:
        options = (
            f"cast(parse_json({quote(json.dumps(schema['enum']))}) AS array<variant>)"
        )
        add_check(
            f"NOT exists({options}, option -> to_json(option) = {json_text})", "enum"
        )
    if "const" in schema:
        add_check(
            f"{json_text} <> to_json(parse_json({quote(json.dumps(schema['const']))}))",
            "const",
        )
    if "pattern" in schema:
        matches = f"try_cast({value} AS string) RLIKE {quote(schema['pattern'])}"
        add_check(f"{has_type('string')} AND NOT {matches}", "pattern")
    for keyword, (json_type, template, comparison) in _BOUNDS.items():
        if keyword in schema:
            in_bounds = (
                f"{template.format(value)} {comparison} {float(schema[keyword])!r}D"
            )
            add_check(f"{has_type(json_type)} AND NOT {in_bounds}", keyword)

    for name in schema.get("required", ()):
        is_missing = f"{has_type('object')} AND {members}[{quote(name)}] IS NULL"
        add_check(is_missing, "required", f"{path}.{name}")
    for name, subschema in properties.items():
        checks.append(
            validate(f"{members}[{quote(name)}]", subschema, f"{path}.{name}")
        )
    declared_keys = f"cast(array({', '.join(map(quote, properties))}) AS array<string>)"
    extra_values = f"map_values(map_filter({members}, (k, v) -> NOT array_contains({declared_keys}, k)))"
    if (additional := schema.get("additionalProperties", True)) is False:
        add_check(f"size({extra_values}) > 0", "additionalProperties")
    elif additional is not True:
        checks.append(
            f"coalesce({validate_each(extra_values, additional, f'{path}.*')}, array())"
        )
    if "items" in schema:
        checks.append(
            f"coalesce({validate_each(elements, schema['items'], f'{path}[]')}, array())"
        )
    if schema.get("uniqueItems"):
        distinct_elements = (
            f"array_distinct(transform({elements}, element -> to_json(element)))"
        )
        add_check(f"size({distinct_elements}) < size({elements})", "uniqueItems")

    if "$ref" in schema:
        target = _resolve_ref(schema["$ref"], ref_stack)
        checks.append(
            _violations(value, target, skip_pattern, path, [*ref_stack, target])
        )
    checks += [validate(value, subschema) for subschema in schema.get("allOf", ())]
    for keyword, count_condition in _COMBINATORS.items():
        if keyword in schema:
            subschemas = [schema[keyword]] if keyword == "not" else schema[keyword]
            match_count = " + ".join(
                ["0", *(f"int(size({validate(value, s)}) = 0)" for s in subschemas)]
            )
            add_check(f"NOT ({match_count} {count_condition})", keyword)

    should_skip = f"{value} IS NULL" + (
        f" OR {json_text} RLIKE {quote(skip_pattern)}" if skip_pattern else ""
    )
    return f"cast(if({should_skip}, array(), concat({', '.join(checks)})) AS array<string>)"
