"""Fuzz tests: corrupted input decodes as in the Python reference and never fails a job.

The corruption is synthetic: random mutations are applied to sample traffic.
"""

import random

from pyspark.sql import functions as F

from logweir.operators import gateway, payloads
from logweir.schema import EVENT_COLUMNS
from logweir.sources.datasets import OTLP_REQUESTS, REST_REQUESTS, TOPIC_RECORDS
from logweir.sources.feeds import Feeds
from logweir.sources.otlp_json import parse_resource_logs_fast_path
from logweir.sources.otlp_wire import decode_body
from tests.support import plain
from tests.support.rows import (
    NOON,
    assert_same_rows,
    create_df,
    read_stored_rows,
    values,
)

FUZZ_TOKENS = [
    *'"\\{}[],: \n\t-+.019eEZT',
    '\\"',
    "\\\\",
    "null",
    '"":',
    '"id":7,',
    "é",
    "\x01",
]


def damaged(text: str, rng: random.Random) -> str:
    for _ in range(rng.choice([1, 1, 2])):
        start = rng.randrange(len(text) + 1)
        end = start + rng.choice([0, 0, 1, 1, 6])
        replacement = rng.choice(
            ["", text[start:end].swapcase(), *rng.sample(FUZZ_TOKENS, 3)]
        )
        text = text[:start] + replacement + text[end:]
    return text


def generate_fuzzed_rows(
    rows: list[dict], column: str, id_column: str, count: int = 4000
) -> list:
    rng = random.Random(11)
    return [
        row | {id_column: row_id, column: damaged(row[column] or "", rng)}
        for row_id, row in enumerate(rng.choices(rows, k=count))
    ]


def test_fuzzed_payloads_match_reference(spark, sample_dir):
    records = generate_fuzzed_rows(
        read_stored_rows(sample_dir, TOPIC_RECORDS), "payload", "offset_no"
    )
    expected = [
        record | plain.parse_payload_event(record["payload"]) for record in records
    ]
    records = payloads.decode(create_df(spark, records, TOPIC_RECORDS).repartition(4))
    assert_same_rows(records.select("offset_no", "reason"), expected)
    valid_df = records.where("reason IS NULL").select("offset_no", *EVENT_COLUMNS)
    assert_same_rows(valid_df, [record for record in expected if not record["reason"]])


def test_fuzzed_rest_bodies_match_reference(spark, sample_dir):
    requests = generate_fuzzed_rows(
        read_stored_rows(sample_dir, REST_REQUESTS), "body", "request_no"
    )
    expected = [plain.rest_request(request) for request in requests]
    validated_df = gateway.validate_rest_requests(
        create_df(spark, requests, REST_REQUESTS).repartition(4)
    )
    assert_same_rows(validated_df.select("request_no", "error", "reason"), expected)
    accepted_df = validated_df.where("error IS NULL").select(
        "request_no", *EVENT_COLUMNS
    )
    assert_same_rows(accepted_df, plain.flatten_events(expected))


def test_rest_bodies_with_duplicate_keys_match_reference(spark):
    rng = random.Random(13)
    extra = dict.fromkeys(["a", "b", "A"], ['"1"', '"2"'])
    string_values = ['"x"', '"y"', '"y:\\"z"']
    source = {
        "service": string_values,
        "host": string_values,
        "HOST": string_values,
        "extra": extra,
    }
    metadata = {"responseStatus": ["1", "2"], "extra": extra}

    def generate_json(spec: dict | list) -> str:
        if rng.random() < 0.1:
            return rng.choice([*["null"] * 8, "true"])
        if isinstance(spec, list):
            return rng.choice(spec)
        keys = rng.choices(list(spec), k=rng.randrange(5))
        return (
            "{" + ",".join(f'"{key}":{generate_json(spec[key])}' for key in keys) + "}"
        )

    required_fields = '"message":"m","source":{"service":"s"}'
    body_spec = {"source": source, "metadata": metadata}
    bodies = [
        generate_json(body_spec).replace("{", f"{{{required_fields},", 1)
        for _ in range(2000)
    ]
    requests = [
        {"request_no": n, "received_at": NOON, "body": b} for n, b in enumerate(bodies)
    ]
    validated_df = gateway.validate_rest_requests(
        create_df(spark, requests, REST_REQUESTS)
    )
    accepted_df = validated_df.where("error IS NULL").select(
        "request_no", *EVENT_COLUMNS
    )
    assert_same_rows(
        accepted_df, plain.flatten_events([plain.rest_request(r) for r in requests])
    )


def test_jvm_fast_path_matches_python_or_returns_null_on_fuzzed_otlp_json(
    spark, sample_dir
):
    json_requests = [
        r
        for r in read_stored_rows(sample_dir, OTLP_REQUESTS)
        if plain.is_json(r) and r["body"]
    ]
    truncated_requests = [
        r | {"body": r["body"][:1500].decode(errors="ignore")} for r in json_requests
    ]
    requests_df = create_df(
        spark,
        generate_fuzzed_rows(truncated_requests, "body", "request_no", 12_000),
        OTLP_REQUESTS,
    )
    parsed_df = requests_df.select(
        F.expr(parse_resource_logs_fast_path("body")).alias("usual"),
        decode_body(F.col("body"), F.lit(True)).resource_logs.alias("general"),
    )
    records_template = (
        "transform({}, r -> struct(r.resource, r.scope_logs.log_records))"
    )
    match_expr = f"{records_template.format('usual')} <=> {records_template.format('general')} AS agree"
    assert set(values(parsed_df.where("usual IS NOT NULL"), match_expr)) == {True}


def test_fuzzed_otlp_bodies_match_reference(spark, sample_dir):
    rng = random.Random(12)
    small_requests = [
        r
        for r in read_stored_rows(sample_dir, OTLP_REQUESTS)
        if 0 < len(r["body"] or b"") < 3000
    ]
    requests = []
    for request_no, request in enumerate(rng.choices(small_requests, k=1500)):
        body = bytearray(request["body"])
        body[rng.randrange(len(body))] ^= 1 << rng.randrange(8)
        requests.append(request | {"request_no": request_no, "body": bytes(body)})
    outcomes_df = gateway.compute_outcomes(
        Feeds(otlp_http=create_df(spark, requests, OTLP_REQUESTS))
    )
    assert_same_rows(
        outcomes_df.select("request_no", "error", "reason", "bad_record_no", "records"),
        [plain.otlp_request(request) for request in requests],
    )
