"""Decode protobuf bodies, and JSON that the fast path cannot parse, into the OTLP export schema.

This is the only ingestion step that runs in Python. Spark needs a separate connector for protobuf,
and values can nest to any depth, which a Spark schema cannot represent. Typical JSON takes the
fast path instead (see `otlp_json`), and mapping and validation run downstream in the JVM.
"""

from __future__ import annotations

import base64
import json
import math
import re
import sys
from collections.abc import Callable, Iterator
from decimal import Decimal
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from logweir.schema import resource_logs_type

try:
    from google.protobuf import descriptor_pb2, descriptor_pool, message_factory
    from google.protobuf.message import DecodeError
except ImportError:
    DecodeError = None

MAX_BODY_BYTES = 8 * 1024 * 1024

# Per-request limit on the serialized size of list values. Each nesting level doubles the
# backslashes, so a small body could otherwise expand to terabytes.
MAX_LIST_TEXT = 8 * MAX_BODY_BYTES
TEXT_TOO_LONG = "nested value is too long as text"

# OTLP logs export messages: field name -> (field number, type); '[]' marks a repeated field.
MESSAGES = {
    "Request": {"resource_logs": (1, "ResourceLogs[]")},
    "ResourceLogs": {
        "resource": (1, "Resource"),
        "scope_logs": (2, "ScopeLogs[]"),
        "schema_url": (3, "string"),
    },
    "Resource": {
        "attributes": (1, "KeyValue[]"),
        "dropped_attributes_count": (2, "uint32"),
    },
    "ScopeLogs": {
        "scope": (1, "Scope"),
        "log_records": (2, "LogRecord[]"),
        "schema_url": (3, "string"),
    },
    "Scope": {
        "name": (1, "string"),
        "version": (2, "string"),
        "attributes": (3, "KeyValue[]"),
        "dropped_attributes_count": (4, "uint32"),
    },
    "LogRecord": {
        "time_unix_nano": (1, "fixed64"),
        "severity_number": (2, "int32"),
        "severity_text": (3, "string"),
        "body": (5, "AnyValue"),
        "attributes": (6, "KeyValue[]"),
        "dropped_attributes_count": (7, "uint32"),
        "flags": (8, "fixed32"),
        "trace_id": (9, "bytes"),
        "span_id": (10, "bytes"),
        "observed_time_unix_nano": (11, "fixed64"),
    },
    "KeyValue": {"key": (1, "string"), "value": (2, "AnyValue")},
    "AnyValue": {
        "string_value": (1, "string"),
        "bool_value": (2, "bool"),
        "int_value": (3, "int64"),
        "double_value": (4, "double"),
        "array_value": (5, "ArrayValue"),
        "kvlist_value": (6, "KeyValueList"),
        "bytes_value": (7, "bytes"),
    },
    "ArrayValue": {"values": (1, "AnyValue[]")},
    "KeyValueList": {"values": (1, "KeyValue[]")},
}

# Limit the decoded requests held in memory, as Python objects are many times the size of a body.
_DECODE_BATCH_SIZE = 128

# Severity name -> number. Each level has four steps, the first without a suffix.
SEVERITY_NUMBERS = {"SEVERITY_NUMBER_UNSPECIFIED": 0} | {
    f"SEVERITY_NUMBER_{level}{suffix}": 4 * level_index + step
    for level_index, level in enumerate(
        ("TRACE", "DEBUG", "INFO", "WARN", "ERROR", "FATAL")
    )
    for step, suffix in enumerate(("", "2", "3", "4"), start=1)
}
_INTEGER_RANGES = {
    "int32": (-(2**31), 2**31),
    "int64": (-(2**63), 2**63),
    "uint32": (0, 2**32),
    "fixed32": (0, 2**32),
    "fixed64": (0, 2**64),
}
_NUMBER = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")


def camel_case(name: str) -> str:
    return re.sub("_(.)", lambda match: match[1].upper(), name)


# Message -> JSON key (snake_case or camelCase) -> (field name, type, whether it is repeated).
_JSON_FIELDS = {
    message: {
        json_key: (name, field_type.removesuffix("[]"), field_type.endswith("[]"))
        for name, (_, field_type) in fields.items()
        for json_key in (name, camel_case(name))
    }
    for message, fields in MESSAGES.items()
}


class _ListRenderer:
    """Serializes the list elements in one request to strings, up to `MAX_LIST_TEXT`."""

    def __init__(self) -> None:
        self.left = MAX_LIST_TEXT

    def flatten(self, resource_logs: list[dict]) -> None:
        """Flatten list values in place. A value that exceeds the size limit becomes `[None]`."""
        for resource in resource_logs:
            messages = [resource.get("resource", {})]
            for scope in resource.get("scope_logs", ()):
                # Scope attributes are never included in events.
                scope.get("scope", {}).pop("attributes", None)
                messages += scope.get("log_records", ())
            for message in messages:
                values = [
                    attribute.get("value")
                    for attribute in message.get("attributes", ())
                ]
                for value in (message.get("body"), *values):
                    if value and ("array_value" in value or "kvlist_value" in value):
                        value_type, content = value.popitem()
                        try:
                            value[value_type] = self._members(value_type, content)
                        except OverflowError:
                            value["array_value"] = [None]

    def _members(self, value_type: str, content: dict) -> list:
        elements = content.get("values", ())
        if value_type == "array_value":
            return [self._text(element) for element in elements]
        return [
            (pair.get("key", ""), self._text(pair.get("value"))) for pair in elements
        ]

    def _text(self, value: dict | None) -> str:
        """Serialize a nested value using the rules that Spark applies to top-level values."""
        value_type, content = (
            next(iter(value.items())) if value else ("string_value", "")
        )
        if value_type == "array_value":
            elements = ",".join(map(self._quoted, self._members(value_type, content)))
            return elements and f"[{elements}]"
        if value_type == "kvlist_value":
            pairs = ",".join(
                ":".join(map(self._quoted, p))
                for p in self._members(value_type, content)
            )
            return pairs and f"{{{pairs}}}"
        if value_type == "bytes_value":
            return content.decode(errors="replace")
        if value_type == "double_value":
            formatted = format(Decimal(repr(content)).normalize(), "f")
            return {"Infinity": "+Inf", "-Infinity": "-Inf"}.get(formatted, formatted)
        return content if value_type == "string_value" else str(content).lower()

    def _quoted(self, text: str) -> str:
        self.left -= len(text)
        if self.left < 0:
            raise OverflowError
        return json.dumps(text, ensure_ascii=False)


def _parse_json_scalar(type_name: str, value):
    """Convert a JSON value to the given protobuf scalar type."""
    is_string = type(value) is str
    if type_name == "string" and is_string:
        # The UTF-8 round trip rejects unpaired surrogate escapes.
        return value if value.isascii() else value.encode().decode()
    if type_name == "bool" and type(value) is bool:
        return value
    if type_name == "bytes" and is_string:
        return base64.b64decode(
            value + "=" * (-len(value) % 4), altchars=b"-_", validate=True
        )
    if type_name == "int32" and is_string and value in SEVERITY_NUMBERS:
        return SEVERITY_NUMBERS[value]
    if type_name == "double" and value in ("NaN", "Infinity", "-Infinity"):
        return float(value)
    if (
        type(value) in (int, Decimal)
        or is_string
        and type_name != "int32"
        and _NUMBER.fullmatch(value)
    ):
        number = Decimal(value)
        if type_name == "double" and math.isfinite(number):
            return float(number)
        low, high = _INTEGER_RANGES.get(type_name, (0, 0))
        if low <= number < high and number == int(number):
            return int(number)
    raise ValueError(f"not a valid {type_name}")


def _from_json(type_name: str, value):
    """Convert a JSON value to a message dict or scalar. Objects must be tuples of pairs."""
    field_specs = _JSON_FIELDS.get(type_name)
    if field_specs is None:
        return _parse_json_scalar(type_name, value)
    if type(value) is not tuple:
        raise ValueError(f"{type_name} is not an object")
    fields, seen = {}, set()
    for json_key, field_value in value:
        if json_key not in field_specs:
            raise ValueError(f"{type_name} has no member {json_key!a}")
        name, field_type, is_repeated = field_specs[json_key]
        seen.add(name)
        if field_value is None:
            continue
        if is_repeated != (type(field_value) is list):
            raise ValueError(f"{name} is wrongly typed")
        if is_repeated:
            fields[name] = [_from_json(field_type, item) for item in field_value]
        else:
            fields[name] = _from_json(field_type, field_value)
    if len(seen) < len(value) or type_name == "AnyValue" and len(fields) > 1:
        raise ValueError(f"{type_name} repeats a member")
    return fields


def _from_protobuf(type_name: str, message) -> dict:
    """Convert a parsed protobuf message to plain dicts and lists."""
    # String attributes make up most of a request, and reading them directly nearly halves the time.
    if type_name == "KeyValue" and (text := message.value.string_value):
        return {"key": message.key, "value": {"string_value": text}}
    fields, field_specs = {}, _JSON_FIELDS[type_name]
    for descriptor, field_value in message.ListFields():
        name, field_type, is_repeated = field_specs[descriptor.name]
        if is_repeated:
            field_value = [_from_protobuf(field_type, item) for item in field_value[:]]
        elif field_type in MESSAGES:
            field_value = _from_protobuf(field_type, field_value)
        fields[name] = field_value
    return fields


def get_request_class():
    """Build the protobuf class for an export request from `MESSAGES`."""
    field_proto = descriptor_pb2.FieldDescriptorProto
    file_proto = descriptor_pb2.FileDescriptorProto(
        name="otlp_logs.proto", syntax="proto3"
    )
    for message_name, fields in MESSAGES.items():
        message = file_proto.message_type.add(name=message_name)
        if message_name == "AnyValue":
            message.oneof_decl.add(name="value")
        for name, (number, _) in fields.items():
            _, field_type, is_repeated = _JSON_FIELDS[message_name][name]
            message.field.add(
                name=name,
                number=number,
                label=(
                    field_proto.LABEL_REPEATED
                    if is_repeated
                    else field_proto.LABEL_OPTIONAL
                ),
                type=(
                    field_proto.TYPE_MESSAGE
                    if field_type in MESSAGES
                    else f"TYPE_{field_type.upper()}"
                ),
                type_name=f".{field_type}" if field_type in MESSAGES else None,
                oneof_index=0 if message.oneof_decl else None,
            )
    pool = descriptor_pool.DescriptorPool()
    pool.Add(file_proto)
    return message_factory.GetMessageClass(pool.FindMessageTypeByName("Request"))


def _build_body_decoder() -> Callable[[bytes | None, bool], dict]:
    """Return a function that decodes `(body, is_json)` into `resource_logs` and `problem`."""
    parse_protobuf = get_request_class().FromString
    parse_json = json.JSONDecoder(object_pairs_hook=tuple, parse_float=Decimal).decode

    def decode_request(body: bytes | None, is_json: bool) -> dict:
        if body is None:
            return {}
        try:
            if is_json:
                request = _from_json("Request", parse_json(body.decode()))
            else:
                request = _from_protobuf("Request", parse_protobuf(body))
            resource_logs = request.get("resource_logs", [])
            renderer = _ListRenderer()
            renderer.flatten(resource_logs)
        except (ValueError, ArithmeticError, DecodeError) as exc:
            return {"problem": str(exc)}
        except RecursionError:
            return {"problem": "values are nested too deeply"}
        error = TEXT_TOO_LONG if renderer.left < 0 else None
        return {"resource_logs": resource_logs, "problem": error}

    return decode_request


def decode_body(body: Column, is_json: Column) -> Column:
    """Decode a request body into a struct of `resource_logs` and `problem`.

    If decoding fails, `resource_logs` is null and `problem` holds the error. Otherwise `problem`
    is set only if a list value could not be serialized. Null bodies are skipped.
    """
    if DecodeError is None:
        raise RuntimeError("reading OTLP bodies needs the protobuf package")
    resource_logs_ddl = resource_logs_type("decimal(20,0)")
    spark_type = DataType.fromDDL(
        f"struct<resource_logs: {resource_logs_ddl}, problem: string>"
    )
    arrow_type = to_arrow_type(spark_type)

    def decode(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        decode_request = _build_body_decoder()
        for bodies, json_flags in batches:
            requests = map(decode_request, bodies.to_pylist(), json_flags.to_pylist())
            while chunk := list(islice(requests, _DECODE_BATCH_SIZE)):
                yield pa.array(chunk, arrow_type)

    # Pickle this module by value so that executors do not need the library installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return F.arrow_udf(decode, spark_type)(body, is_json)
