"""Fast path for parsing OTLP JSON bodies in the JVM.

A body qualifies if a regex confirms that it has only known fields, in a single naming convention,
with the right types and no array or key-value list values, and if it has no duplicate keys.
`from_json` parses such bodies reliably.
"""

from __future__ import annotations

from collections.abc import Callable

from logweir.functions.strict_json import STRING, unsigned_int_pattern
from logweir.functions.text import let, quote
from logweir.schema import resource_logs_type
from logweir.sources.otlp_wire import MESSAGES, SEVERITY_NUMBERS, camel_case

# Integers may be sent as strings and severities by name, so both are parsed as strings first.
_RAW_RESOURCE_LOGS_TYPE = resource_logs_type(
    "string", int_type="string", severity_type="string"
)

_WHITESPACE = r"[ \t\r\n]*+"
_BASE64 = "[A-Za-z0-9+/]"

# Conservative patterns that match only valid, in-range literals of each scalar type.
_SCALAR_PATTERNS = {
    "string": STRING,
    "bool": "true|false",
    "bytes": f'"(?:{_BASE64}{{4}})*+(?:{_BASE64}[AQgw]==|{_BASE64}{{2}}[AEIMQUYcgkosw048]=)?"',
    "double": rf"(?!-0(?![.eE]))-?{unsigned_int_pattern(18)}(?:\.[0-9]{{1,30}}+)?(?:[eE][+-]?[0-9]{{1,2}}+)?",
    "int32": f'-?{unsigned_int_pattern(9)}|"(?:{"|".join(SEVERITY_NUMBERS)})"',
    "int64": f'"-?{unsigned_int_pattern(18)}"|-?{unsigned_int_pattern(18)}',
    "uint32": unsigned_int_pattern(9),
    "fixed32": unsigned_int_pattern(9),
    "fixed64": f'"{unsigned_int_pattern(19)}"|{unsigned_int_pattern(19)}',
}


def _delimited_list_pattern(opening: str, item: str, closing: str) -> str:
    separator = rf",{_WHITESPACE}(?!{closing})|(?={closing})"
    return (
        rf"{opening}{_WHITESPACE}(?:(?:{item}){_WHITESPACE}(?:{separator}))*+{closing}"
    )


def _pattern(type_name: str, convert_case: Callable[[str], str]) -> str:
    if type_name.endswith("[]"):
        return _delimited_list_pattern(
            r"\[", _pattern(type_name.removesuffix("[]"), convert_case), r"\]"
        )
    if type_name in _SCALAR_PATTERNS:
        return f"(?:{_SCALAR_PATTERNS[type_name]})"
    field_pattern = "|".join(
        f'"{convert_case(name)}"{_WHITESPACE}:{_WHITESPACE}{_pattern(field_type, convert_case)}'
        for name, (_, field_type) in MESSAGES[type_name].items()
        if field_type not in ("ArrayValue", "KeyValueList")
    )
    if type_name == "AnyValue":
        return rf"\{{{_WHITESPACE}(?:{field_pattern})?+{_WHITESPACE}\}}"
    return _delimited_list_pattern(r"\{", field_pattern, r"\}")


def _build_parse_case(convert_case: Callable[[str], str]) -> str:
    """Build the SQL WHEN clause that parses `text` for one field naming convention."""
    request_pattern = (
        rf"^{_WHITESPACE}{_pattern('Request', convert_case)}{_WHITESPACE}\z"
    )
    name = convert_case("resource_logs")
    parse_expr = (
        f"from_json(text, '{name} {convert_case(_RAW_RESOURCE_LOGS_TYPE)}').{name}"
    )
    return f"WHEN text RLIKE {quote(request_pattern)} THEN cast({parse_expr} AS {_RAW_RESOURCE_LOGS_TYPE})"


def parse_resource_logs_fast_path(body: str) -> str:
    """Build a SQL expression that parses `resource_logs` from a JSON body.

    It evaluates to null for any body that does not qualify for the fast path, even a valid one.
    """
    # Parsing as VARIANT rejects duplicate keys.
    parse_expr = f"""CASE WHEN try_parse_json(text) IS NULL THEN NULL
        {_build_parse_case(camel_case)} {_build_parse_case(str)} END"""
    map_entries = ", ".join(
        f"'{name}', '{number}'" for name, number in SEVERITY_NUMBERS.items()
    )
    severity_expr = (
        f"coalesce(map({map_entries})[l.severity_number], l.severity_number)"
    )
    normalized_expr = f"""transform({let("text", f"try_validate_utf8(string({body}))", parse_expr)}, r -> struct(
        r.resource, transform(r.scope_logs, s -> struct(s.scope, transform(s.log_records, l ->
            struct(l.time_unix_nano, {severity_expr}, l.severity_text, l.body, l.attributes))))))"""
    return f"cast({normalized_expr} AS {resource_logs_type('decimal(20,0)')})"
