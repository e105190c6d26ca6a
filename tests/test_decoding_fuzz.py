"""Fuzz tests comparing the decoder with Python's JSON parser on thousands of mutated synthetic messages."""

import json
from random import Random

from pyspark.sql.types import ArrayType, DataType, StructType

from dustline.functions.documents import with_parsed_document
from dustline.plans.topics.evolution import count_unknown_fields
from dustline.sources.messages import classify_messages
from dustline.sources.schemas import FLAG, INTEGER, MEASUREMENT_SCHEMA
from tests.support import make_message, rows, topic

FUZZ_JSON_VALUES = (
    None,
    True,
    False,
    0,
    -7,
    2**31,
    10**25,
    2.5,
    3.0,
    "",
    "true",
    '{"id": 1}',
    "é\n",
    [],
    [0, {}],
    {"id": 1},
)
FUZZ_BYTES = (
    b"",
    b"{",
    b"}",
    b"[",
    b"]",
    b'"',
    b",",
    b":",
    b"\\",
    b" ",
    b"\n",
    b"0",
    b"-",
    b"\x00",
    b"\xc3",
    b"null",
)


def mutate_types(rng: Random, node):
    if rng.random() < 0.06:
        return rng.choice(FUZZ_JSON_VALUES)
    if isinstance(node, dict):
        return {
            name: mutate_types(rng, node[name])
            for name in rng.sample(list(node), len(node))
        }
    return (
        [mutate_types(rng, item) for item in node * 2]
        if isinstance(node, list)
        else node
    )


def mutate_bytes(rng: Random, payload: bytes) -> bytes:
    for _ in range(rng.randrange(3)):
        position = rng.choice(
            (
                0,
                len(payload),
                rng.randrange(len(payload) + 1),
                rng.randrange(len(payload) + 1),
            )
        )
        payload = (
            payload[:position]
            + rng.choice(FUZZ_BYTES)
            + payload[position + rng.randrange(3) :]
        )
    return payload


def typed(value, data_type: DataType):
    if isinstance(data_type, StructType):
        return (
            {f.name: typed(value.get(f.name), f.dataType) for f in data_type}
            if type(value) is dict
            else None
        )
    if isinstance(data_type, ArrayType):
        return (
            [typed(item, data_type.elementType) for item in value]
            if type(value) is list
            else None
        )
    if data_type == FLAG:
        return value if type(value) is bool else None
    if data_type == INTEGER:
        return value if type(value) is int and -(2**31) <= value < 2**31 else None
    return str(value) if type(value) in (str, int, float) else None


def expected_document(payload: bytes) -> dict | None:
    try:
        return typed(json.loads(payload.decode()), MEASUREMENT_SCHEMA)
    except ValueError:
        return None


def test_decoder_matches_stdlib_json_parser(spark):
    rng = Random(11)
    messages = (
        json.dumps(mutate_types(rng, json.loads(make_message()))).encode()
        for _ in range(8000)
    )
    payloads = [mutate_bytes(rng, payload) for payload in messages]
    decoded_rows = (
        with_parsed_document(topic(spark, payloads), MEASUREMENT_SCHEMA)
        .toArrow()
        .to_pylist()
    )
    assert len(decoded_rows) == len(payloads)
    for row in decoded_rows:
        assert row["document"] == expected_document(row["payload"]), row["payload"]


def test_pathological_payloads_do_not_fail_the_job(spark):
    pathological_values = [
        b"[" * 900 + b"]" * 900,
        b"[" * 50_000 + b"]" * 50_000,
        b'{"a":' * 50_000,
        b"9" * 5000,
        b"1e999999999",
        b"0." + b"0" * 900 + b"1",
        b'"\\ud800"',
        b'{"id": 1, "id": 2}',
        b'"%s"' % (b"1" * 200_000 + b"x"),
    ]
    templates = [
        make_message(value="?"),
        make_message(location="?"),
        make_message(timestamp="?"),
        make_message(extra="?"),
    ]
    records_df = topic(
        spark,
        [
            make_message(),
            *(
                template.replace(b'"?"', value)
                for template in templates
                for value in pathological_values
            ),
        ],
    )
    quality_classes = rows(
        classify_messages(records_df), "topic_offset", "quality_class"
    )
    assert len(quality_classes) == records_df.count() and quality_classes[0] == (
        0,
        "valid",
    )
    assert rows(count_unknown_fields(records_df), "field_path") == [("extra",)]
