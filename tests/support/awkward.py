"""Small test datasets that cover boundary values and edge cases.

All data is synthetic, including the addresses and the deliberately corrupted bodies.
"""

from __future__ import annotations

import gzip
import json
import re
import random
from datetime import UTC, datetime, timedelta

from google.protobuf import json_format

from logweir.schema import DEFAULT_TOPIC, LEVELS
from logweir.sources import datasets
from tests.support import plain
from tests.support.rows import add_data_file, at, make_log

NBSP, IDEOGRAPHIC_SPACE, ZERO_WIDTH_SPACE, BOM = map(
    chr, (0xA0, 0x3000, 0x200B, 0xFEFF)
)
MAX_ID = 2**64 - 1

_BOUNDARY_TIMESTAMPS = [
    datetime(*parts, tzinfo=UTC)
    for parts in (
        (1970, 1, 1),
        (2025, 3, 1),
        (2025, 3, 6, 9, 30, 1),
        (2025, 3, 16, 13, 30),
        (2025, 3, 22),
        (2025, 3, 23, 6),
        (2025, 3, 29),
        (2025, 4, 3),
        (2025, 4, 4),
        (2025, 4, 5),
    )
]
_STEPS_MS = [
    0,
    0,
    1,
    1000,
    59_999,
    60_000,
    300_000,
    300_001,
    600_000,
    3_600_000,
    21_600_000,
]
_MESSAGES = [
    "smoke_check ok",
    "smoke_check ok ",
    "smokeXcheck ok",
    "TIMEOUT after 31ms\n\tat a.b(c.src:1)\r\n\tat d.e(f.src:2)",
    "line one\ntimeouts: 100% of x9y_7",
    'ÉCHEC "quoted" \\ 🚢',
    "\nempty headline",
    NBSP,
    ZERO_WIDTH_SPACE,
]
_PATHS = [
    "",
    "/a/12/",
    "/a/7?x=/9",
    "/a/DEADbeef",
    "/a/deadbee",
    "//1//2",
    "12",
    "/a/1\n",
    "?q",
]


def logs(count: int = 900) -> list[dict]:
    choice = random.Random(7).choice
    rows = []
    for _ in range(count):
        offset = timedelta(milliseconds=choice(_STEPS_MS) * choice([-1, 1]))
        timestamp = choice(_BOUNDARY_TIMESTAMPS) + offset
        trace_no = choice(range(40))
        attrs = {
            "traceId": choice(
                [f"t{trace_no}", f"t{trace_no}", f"t{trace_no}", "000", "", None]
            ),
            "spanId": choice([*"abcdefgh", "", None]),
            "parentSpanId": choice([*"abcdefghz", "", None]),
            "service.version": choice(["1.9", "1.10", "2", "", None]),
            "a": choice(["1;b=2", "1", None, None]),
            "a.b": choice(["", None, None]),
        }
        entries = [(key, value) for key, value in attrs.items() if value is not None]
        row = make_log(
            timestamp=timestamp,
            id=choice([0, 1, 2**63, MAX_ID]),
            log_level=choice([*LEVELS, "ERROR", "", " warn ", "error", "NOTICE"]),
            message=choice(_MESSAGES),
            service=choice(
                [
                    "quay-edge",
                    "quay-edge",
                    "Quay-Edge",
                    "api",
                    "api ",
                    "配船",
                    "🚢",
                    "ｚ",
                ]
            ),
            host=choice(["", "h1", "h2", "H2"]),
            environment=choice(["", "production"]),
            request_id=choice(
                ["", "-", f"r{trace_no}", f"r{trace_no + (trace_no % 9 > 0)}"]
            ),
            client_ip=choice(["", "192.0.2.1", "2001:db8::1"]),
            request_method=choice(["get", "GET", ""]),
            request_path=choice(_PATHS),
            response_status=choice(
                [0, 5, 200, 399, 401, 429, 499, 500, 599, 600, 65535]
            ),
            response_duration_ms=choice(
                [0.0, -1.0, 1e-9, 5.0, 5.0, 5.0001, 5.0002, 80.25, 3e21]
            ),
            attrs=dict(entries),
            ingested_at=timestamp
            + timedelta(milliseconds=choice([-1, *_STEPS_MS, 21_600_001])),
        )
        rows.append(row)
        if choice(range(6)) == 0:
            redelivered_at = row["ingested_at"] + timedelta(days=choice([0, 2]))
            rows.append(
                row | {"attrs": dict(reversed(entries)), "ingested_at": redelivered_at}
            )
    return rows


def views() -> list[dict]:
    time_range = {
        "time_from": _BOUNDARY_TIMESTAMPS[1],
        "time_to": _BOUNDARY_TIMESTAMPS[-1],
    }
    view_filters = [
        {"time_to": _BOUNDARY_TIMESTAMPS[-1]},
        time_range | {"service_pattern": "", "search_text": ""},
        time_range | {"service_pattern": "^(api|配船)$", "host_pattern": "h[12]"},
        time_range | {"environment_pattern": "^(dev|)$", "log_level_pattern": "R.*R"},
        time_range | {"search_text": "échec"},
        time_range | {"search_text": "100%"},
        time_range | {"search_text": '" \\'},
        {"time_from": _BOUNDARY_TIMESTAMPS[-1], "time_to": _BOUNDARY_TIMESTAMPS[1]},
    ]
    return [{"view_id": index - 1, **view} for index, view in enumerate(view_filters)]


def _make_json_variants(valid_members: str, variants: list[str]) -> list[str | None]:
    """Return a valid JSON object, a copy with each variant appended, and malformed inputs."""
    valid_json = f"{{{valid_members}}}"
    common_variants = [
        '"MESSAGE":"second"',
        '"message":null',
        '"message":5',
        '"message":{"text":"x"}',
        f'"message":"{NBSP}{IDEOGRAPHIC_SPACE}\\t"',
        f'"message":"{ZERO_WIDTH_SPACE}"',
        '"message":"raw\nbreak"',
        f'"message":{json.dumps("🚢 " + chr(0))}',
        f'"message":{json.dumps("half " + chr(0xD83D) + "🚢" + chr(0xDEA2))}',
        f'"message":{json.dumps(chr(92) * 3 + chr(34) + " ud83d" + chr(92) + "ud83d")}',
        '"other":{"message":4,"deep":[[{}]]}',
        '"other":NaN',
        '"other":01',
        '"other":"a":1',
        '"other":["a":1]',
        f'"other":{"[" * 1100}"]"{"]" * 1100},"message":"after a deep member"',
        f'"other":{"[" * 1100}1 2{"]" * 1100}',
        f'"other":{"7" * 1200},"message":"{"7" * 1200}"',
        f'"{"k" * 60_000}":1',
        '"message":5,"message":"typed"',
        *(
            f'"id":{n}'
            for n in (MAX_ID, MAX_ID + 1, 2**63, -1, "1.0", "1e2", '"1"', "true")
        ),
    ]
    invalid = [
        None,
        "",
        " ",
        "{",
        "null",
        " null ",
        "{}",
        "[]",
        "5",
        '"text"',
        f"[{valid_json}]",
    ]
    mutated = [
        BOM + valid_json,
        f"\r\n {valid_json}\t\n",
        valid_json.replace('"', "'"),
        f"{{{valid_members},}}",
    ]
    with_trailing_data = [
        valid_json + suffix
        for suffix in (" #sent", valid_json, "]", f",{valid_json}", ',{"0":0}] ')
    ]
    return [
        valid_json,
        *(f"{{{valid_members},{v}}}" for v in common_variants + variants),
        *invalid,
        *mutated,
        *with_trailing_data,
    ]


def rest_requests() -> list[dict]:
    variants = [
        *(
            f'"logLevel":"{level}"'
            for level in (" warn\\t", "", NBSP, "TRACE", "Fatal")
        ),
        *(
            f'"timestamp":{n}'
            for n in (0, "null", 253402300799999, 253402300800000, MAX_ID, -1)
        ),
        '"timestamp":253402300800000,"logLevel":"LOUD"',
        *(
            f'"timestamp":{2**64 - n}'
            for n in (86_400_000, 62_135_596_800_000, 10**14, 2**63)
        ),
        '"source":{"host":"merged"},"source":null',
        '"source":{"host":"usual, but merged"}',
        '"metadata":{"extra":{"a":"1"},"extra":{"b":"2"}}',
        '"metadata":{"extra":{"a":"1"}},"metadata":{"extra":null,"extra":{"b":null}}',
        '"metadata":{"extra":{"a":1},"extra":null}',
        f'"metadata":{{"responseDuration":0.{"3" * 1500},"extra":{{"{"k" * 60_000}":"v"}}}}',
        *(f'"metadata":{value}' for value in ("null", "[]", '"{}"', "{}")),
        *(
            f'"metadata":{{"responseStatus":{n}}}'
            for n in (70000, -1, 204.0, 2**63, -(2**63))
        ),
        *(
            f'"metadata":{{"responseDuration":{n}}}'
            for n in (7, 0.1, "2.5e-5", "1e999", '"7"')
        ),
        '"metadata":{"responseDuration":123456789012345678901234567890.123456789012345}',
        '"metadata":{"REQUESTID":"r","clientIp":null,"extra":{"a":"1","A":"2","a":"3","":"x"}}',
        '"metadata":{"extra":{"a":1}}',
        '"metadata":{"extra":[]}',
        '"metadata":{"extra":{"k":"m"}},"source":{"service":"s","extra":{"k":"s","n":null}}',
        '"source":{"service":"first","Service":"last"}',
        '"source":{"Service":"first","service":"last"}',
        '"SOURCE":{"service":" "}',
        '"source":"api"',
    ]
    bodies = _make_json_variants(
        '"timestamp":1743595200123,"message":"m","source":{"service":"s"}', variants
    )
    return _add_request_metadata([{"body": body} for body in bodies])


def topic_records() -> list[dict]:
    timestamps = [
        "2025-04-02T23:59:59.999999999-08:00",
        "2025-04-02T00:00:00+23:59",
        "1969-12-31T23:59:59.9995Z",
        "2024-02-29T00:00:00Z",
        "2025-02-29T00:00:00Z",
        "2025-04-02T12:00:60Z",
        "2025-04-02T12:00:00+24:00",
        "2025-04-02T12:00:00",
        "2025-04-02 12:00:00Z",
        "2025-04-02T12:00:00.Z",
        "2025-04-02T12:00:00Z\\n",
        "2025-04-02",
        "0001-01-01T00:00:00Z",
        "0001-01-01T05:30:00+05:30",
        "",
    ]
    variants = [
        *(f'"timestamp":"{timestamp}"' for timestamp in timestamps),
        '"timestamp":null',
        '"timestamp":1743595200123',
        *(f'"log_level":"{level}"' for level in (" error ", " ", "NOTICE")),
        *(f'"response_status":{n}' for n in (65535, 65536, -1, 200.0)),
        '"ATTRS":{"":"kept","k":null,"K":"x"}',
        '"attrs":{"k":true}',
        '"attrs":{"replaced":"1"},"attrs":{"k":"2"}',
        f'"attrs":{{"{"k" * 60_000}":"v"}}',
        '"Service":""',
    ]
    payloads = _make_json_variants(
        '"timestamp":"2025-04-02T12:00:00Z","message":"m","service":"s"', variants
    )
    records = [
        {
            "topic": topic,
            "partition_no": partition_no,
            "offset_no": first_offset + 3 * index // 2,
            "appended_at": at(hours=index),
            "payload": payload,
        }
        for topic, partition_no, first_offset, partition_payloads in (
            (DEFAULT_TOPIC, 0, 0, payloads),
            (DEFAULT_TOPIC, 1, 2**40 - 5, payloads[::-1]),
            (DEFAULT_TOPIC, 2, 62, payloads[:2] * 2),
            ("logs/other=1", 0, 7, payloads[:5]),
        )
        for index, payload in enumerate(partition_payloads)
    ]
    return records + records[::7]


def offset_commits() -> list[dict]:
    commits = [
        (40, "writer", DEFAULT_TOPIC, 0, at(hours=1)),
        (9, "writer", DEFAULT_TOPIC, 0, at(hours=2)),
        (3, "writer", DEFAULT_TOPIC, 0, at(hours=2)),
        (63, "writer", DEFAULT_TOPIC, 2, at(days=40_000)),
        (5, "writer", DEFAULT_TOPIC, 9, at()),
        (99, "archiver", DEFAULT_TOPIC, 2, at()),
        (1, "retired", "gone", 0, at()),
    ]
    return [dict(zip(datasets.OFFSET_COMMITS.fields, commit)) for commit in commits * 2]


def event_batches() -> list[dict]:
    valid_events = [
        make_log(
            timestamp=at(microseconds=250_000), attrs={"": "x", "k": 'a"b'}, id=MAX_ID
        ),
        {
            "timestamp": plain.EPOCH - timedelta(microseconds=1),
            "message": "m",
            "service": "s",
        },
        make_log(log_level=" warn\t", message="two\nlines"),
        make_log(log_level="", timestamp=at(seconds=10)),
    ]
    invalid_fields = [
        {"message": None, "service": ""},
        {"service": IDEOGRAPHIC_SPACE},
        {"log_level": " "},
        {"log_level": "TRACE", "timestamp": None},
        {"timestamp": None},
    ]
    batches = [
        valid_events,
        *(
            [*valid_events[:n], make_log(**fields), *valid_events]
            for n, fields in enumerate(invalid_fields)
        ),
    ]
    return [
        {**event, "batch_no": batch_no, "seq_no": 2 * seq_no - 1}
        for batch_no, batch in enumerate(batches)
        for seq_no, event in enumerate(batch)
    ]


_NUMERIC_STRINGS = [
    "503 busy",
    " 7",
    "-3",
    "65536",
    "0" * 30 + "42",
    "9" * 30,
    "-.5",
    "1e3x",
    "1e999",
]
_DOUBLES = [
    200.0,
    -0.0,
    0.001,
    1e7,
    12345678.9,
    2e23,
    -1.5e-9,
    5e-324,
    1.7976931348623157e308,
]


def _make_attribute(key: str | None, **value) -> dict:
    return {"key": key, "value": value or None}


def _record(*attributes: dict, **fields) -> dict:
    defaults = {"time_unix_nano": 1743595200123999999, "body": {"string_value": "m"}}
    return {**defaults, "attributes": list(attributes), **fields}


def _make_resource_logs(*records: dict, service: str = "api") -> dict:
    attributes = [
        _make_attribute("service.name", string_value=service),
        _make_attribute("k", int_value=1),
    ]
    scope = {
        "name": "lib",
        "attributes": [_make_attribute("host", string_value="ignored")],
    }
    return {
        "resource": {"attributes": attributes},
        "scope_logs": [{}, {"scope": scope, "log_records": list(records)}],
    }


def _make_exports() -> list[list]:
    """Build resource logs using only the schema shared by typed exports and request bodies."""
    numeric_records = [
        _record(
            _make_attribute("http.response.status_code", string_value=text),
            _make_attribute("responseStatus", double_value=201.0),
            _make_attribute("http.server.request.duration", string_value=text),
        )
        for text in _NUMERIC_STRINGS
    ]
    override_record = _record(
        _make_attribute("service.name", string_value=""),
        _make_attribute("service", bool_value=False),
        _make_attribute("k", string_value="first"),
        _make_attribute("k"),
        _make_attribute("", int_value=-(2**63)),
    )
    return [
        [],
        [{}, _make_resource_logs()],
        [
            {},
            _make_resource_logs(override_record, *numeric_records),
            _make_resource_logs(_record(time_unix_nano=0), service="db"),
        ],
        [
            _make_resource_logs(
                *(_record(body={"double_value": number}) for number in _DOUBLES)
            )
        ],
        [
            _make_resource_logs(
                *(_record(severity_number=number) for number in range(-1, 27))
            )
        ],
        [
            _make_resource_logs(
                *(
                    _record(severity_text=t, severity_number=21)
                    for t in (" warn\t", NBSP, "")
                )
            )
        ],
        [
            _make_resource_logs(_record()),
            _make_resource_logs(_record(severity_text="TRACE"), _record(body=None)),
        ],
        [_make_resource_logs(_record(), _record(body={}, severity_text="LOUD"))],
        [
            _make_resource_logs(
                _record(_make_attribute("service", string_value="unused")), service=" "
            )
        ],
    ]


def otlp_exports() -> list[dict]:
    bodies = [
        {"array_value": ["a", 'q"\\\n', "é🚢"]},
        {"kvlist_value": [{"key": "{z", "value": "1}"}, {"key": "{z", "value": ""}]},
        {"bytes_value": b"ab\xffc\xe2\x82"},
        *({"double_value": float(text)} for text in ("nan", "inf", "-inf")),
    ]
    empty_values_record = _record(
        _make_attribute("list", array_value=[]),
        _make_attribute("map", kvlist_value=[]),
        _make_attribute(None, int_value=1),
        time_unix_nano=-1,
    )
    typed_only = [
        None,
        [
            _make_resource_logs(
                empty_values_record, *(_record(body=body) for body in bodies)
            )
        ],
    ]
    return _add_request_metadata(
        [{"resource_logs": export} for export in _make_exports() + typed_only]
    )


def otlp_requests() -> list[dict]:
    array_values = [
        {"int_value": 4},
        {"double_value": 3e21},
        {"double_value": "-Infinity"},
        {"bool_value": True},
        {"bytes_value": "Yf8="},
        {},
        {
            "kvlist_value": {
                "values": [_make_attribute("in", array_value={"values": [{}]}), {}]
            }
        },
    ]
    nested_record = _record(
        body={"array_value": {"values": array_values}}, time_unix_nano=MAX_ID, flags=1
    )
    exports = [
        {"resource_logs": export}
        for export in [*_make_exports(), [_make_resource_logs(nested_record)]]
    ]
    messages = [json_format.ParseDict(export, plain.Request()) for export in exports]
    proto_bodies = [message.SerializeToString() for message in messages]
    json_bodies = [*map(json.dumps, exports), *map(json_format.MessageToJson, messages)]

    for member in (
        '"severityNumber":"SEVERITY_NUMBER_WARN2","traceId":null',
        '"severityNumber":"SEVERITY_NUMBER_LOUD"',
        '"severityText":5',
        '"unknown":null',
        '"flags":1,"flags":1',
        '"flags":-1',
        '"flags":1.5',
        '"flags":true',
        '"flags":"1e2"',
        '"attributes":[null]',
        '"attributes":{"key":"k"}',
        '"attributes":[{"key":"k","value":{"intValue":1,"boolValue":true}}]',
        '"attributes":[{"key":"k","value":{"doubleValue":NaN}}]',
        '"attributes":[{"key":"k","value":{"bytesValue":"_-8"}}]',
        '"attributes":[{"key":"k","value":{"bytesValue":""}},{"key":"n","value":{"intValue":-7}}]',
    ):
        export = {
            "resourceLogs": [
                _make_resource_logs({"body": {"stringValue": "m"}, "member": 0})
            ]
        }
        mixed_case = json.dumps(export)
        camel_case = re.sub("_(.)", lambda match: match[1].upper(), mixed_case)
        json_bodies += [
            text.replace('"member": 0', member) for text in (mixed_case, camel_case)
        ]
    json_bodies += [
        "",
        "{}",
        "[]",
        "null",
        json_bodies[2] + " #sent",
        json_bodies[2][:-9],
        BOM + json_bodies[2],
    ]

    unknown_field = b"\x78\x01"
    proto_bodies += [
        b"",
        None,
        b"not-proto",
        proto_bodies[2][:-3],
        proto_bodies[2] + unknown_field,
    ]
    proto_bodies += [
        proto_bodies[2].replace(b"api", b"a\xffi"),
        gzip.compress(proto_bodies[2]),
        json_bodies[2].encode(),
    ]
    requests = [
        ("Application/JSON; charset=utf-8", text.encode()) for text in json_bodies
    ]
    requests += [("application/x-protobuf", body) for body in proto_bodies]
    requests += [
        (None, proto_bodies[2]),
        ("application/json", None),
        ("application/json", proto_bodies[2]),
    ]
    return _add_request_metadata(
        [
            {"content_type": content_type, "body": body}
            for content_type, body in requests
        ]
    )


def _add_request_metadata(requests: list[dict]) -> list[dict]:
    senders = [None, "", "192.0.2.7"]
    return [
        {
            "request_no": n,
            "received_at": at(microseconds=999 * n),
            "sender": senders[n % 3],
            **request,
        }
        for n, request in enumerate(requests)
    ]


def write_all_datasets(data_dir: str) -> None:
    """Write each dataset as a directory of two Parquet files."""
    dataset_rows = [
        (datasets.STORED_LOGS, logs()),
        (datasets.DASHBOARD_VIEWS, views()),
        (datasets.REST_REQUESTS, rest_requests()),
        (datasets.OTLP_EXPORTS, otlp_exports()),
        (datasets.OTLP_REQUESTS, otlp_requests()),
        (datasets.TOPIC_RECORDS, topic_records()),
        (datasets.OFFSET_COMMITS, offset_commits()),
        (datasets.EVENT_BATCHES, event_batches()),
    ]
    for dataset, rows in dataset_rows:
        add_data_file(data_dir, rows[0::2], dataset)
        add_data_file(data_dir, rows[1::2], dataset)
