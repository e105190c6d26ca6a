"""Tests for decoding payloads into typed rows. All invalid payloads are synthetic."""

import json

import pytest
from pyspark.sql.functions import col, lit, replace

from dustline.plans.topics.evolution import count_unknown_fields
from dustline.sources.messages import classify_messages, decode_messages
from dustline.sources.results import decode_results, result_payload
from dustline.sources.schemas import MEASUREMENT_SCHEMA, REQUIRED_FIELDS_SCHEMA
from tests.support import at, make_df, make_message, result, rows, table, topic

VALID_MESSAGE = make_message()


def with_field(field_json: bytes) -> bytes:
    return b"{%s, %s" % (field_json, VALID_MESSAGE[1:])


PAYLOADS_BY_QUALITY_CLASS = {
    "malformed": [
        None,
        b"",
        b" ",
        b"}",
        b"null",
        b"12",
        b'"text"',
        b"[%s]" % VALID_MESSAGE,
        VALID_MESSAGE[:-1],
        VALID_MESSAGE[: VALID_MESSAGE.index(b"}") + 1],
        VALID_MESSAGE + b"}",
        VALID_MESSAGE + b" trailing",
        VALID_MESSAGE + VALID_MESSAGE,
        VALID_MESSAGE + b"," + VALID_MESSAGE,
        VALID_MESSAGE + b', "x": 1',
        b"{} {}",
        VALID_MESSAGE[:-1] + b",}",
        VALID_MESSAGE.replace(b'"', b"'"),
        VALID_MESSAGE.decode().encode("utf-16"),
        b"\xef\xbb\xbf" + VALID_MESSAGE,
        with_field(b'"x": "\xff"'),
        with_field(b'"x": NaN'),
        with_field(b'"x": 01'),
        with_field(b'"x": "raw\ttab"'),
        with_field(b'"x": {"y" 1}'),
        with_field(b'"_checksum": 0') + b"}",
    ],
    "missing_required": [
        b"{}",
        b" { \n} ",
        make_message(id=None),
        make_message(id={"nested": 1}),
        make_message(id=True),
        make_message(sensor=[5]),
        make_message(value=None),
        make_message(value=False),
        make_message(kind=None),
        make_message(timestamp="2025-03-09T00:07:00"),
        make_message(timestamp="2025-02-29 00:07:00"),
        make_message(timestamp=1741478820),
        make_message(location={"id": "3"}),
        make_message(location={"id": 3.5}),
        make_message(location={"id": 2**31}),
        make_message(location=[{"id": 3}]),
        make_message(sensordatavalues="[]"),
        make_message(sensordatavalues=[None]),
        make_message(sensordatavalues=[7]),
        VALID_MESSAGE.replace(b'"timestamp"', b'"Timestamp"'),
    ],
    "bad_value": [
        *(
            make_message(value=value)
            for value in ("", "NaN", "Infinity", "17,40", "12f", "true", "{1}")
        ),
        *(make_message(value=too_large) for too_large in ("1e39", 1e39)),
    ],
    "irrelevant": [
        make_message(kind="p1"),
        make_message(kind="P2 "),
        make_message(kind="P0", value="x"),
        make_message(sensordatavalues=[]),
    ],
    "valid": [
        VALID_MESSAGE,
        b"\n\t" + VALID_MESSAGE + b" \r\n",
        json.dumps(json.loads(VALID_MESSAGE), indent=2, sort_keys=True).encode(),
        VALID_MESSAGE.replace(b'"timestamp"', b'"\\u0074imestamp"').replace(
            b'"P1"', b'"\\u00501"'
        ),
        *(make_message(value=value) for value in (20.5, 7, " 21.5 ", "1.2e1", "-1.00")),
        make_message(sensor="true"),
        make_message(sensor="{made up}"),
        make_message(location={"id": 3, "indoor": 1, "country": ["XA"]}),
        make_message(extra={"blob": "x" * 50_000}),
        with_field(b'"x": 1, "x": 2'),
        with_field(b'"_checksum": "x", "_trouble": "x"'),
    ],
}


@pytest.mark.parametrize(
    "schema",
    [MEASUREMENT_SCHEMA, REQUIRED_FIELDS_SCHEMA],
    ids=["all fields", "required fields"],
)
def test_assigns_quality_classes(spark, schema):
    expected = [
        (payload, name)
        for name, payloads in PAYLOADS_BY_QUALITY_CLASS.items()
        for payload in payloads
    ]
    classified_df = classify_messages(
        topic(spark, [payload for payload, _ in expected]), schema
    )
    assert set(rows(classified_df, "payload", "quality_class")) ^ set(expected) == set()


def test_type_mismatch_nulls_only_the_affected_field(spark):
    location = {
        "id": 3,
        "latitude": 48.0,
        "longitude": 9.25,
        "altitude": 10**20,
        "country": 'Ø "x"\n',
    }
    element = {"id": 9, "value": 12.5, "value_type": "P1"}
    well_typed = make_message(location=location, sensordatavalues=[None, element])
    mistyped = make_message(
        location={"indoor": 0, "exact_location": "true"} | location,
        sensordatavalues=[7, element],
    )
    decoded_df = decode_messages(topic(spark, [well_typed, mistyped]))
    first_row, second_row = decoded_df.select(
        "location", "sensor", "sensordatavalues"
    ).collect()
    assert first_row == second_row
    assert first_row.location == (3, "48.0", "9.25", str(10**20), 'Ø "x"\n', None, None)
    assert first_row.sensordatavalues == [None, ("9", "12.5", "P1")]


def test_schema_version_of_any_json_type_is_decoded_as_string(spark):
    versions = [
        (None, "1"),
        (1, "1"),
        ("1", "1"),
        (" 1", " 1"),
        (1.0, "1.0"),
        (True, "true"),
        ([2], "[2]"),
    ]
    decoded_df = decode_messages(
        topic(
            spark,
            [
                *(make_message(schema_version=raw) for raw, _ in versions),
                VALID_MESSAGE,
                b"?",
            ],
        )
    )
    expected = [*(text for _, text in versions), "1", None]
    assert rows(decoded_df, "topic_offset", "schema_version") == list(
        enumerate(expected)
    )


def test_detects_unknown_fields_at_every_schema_level(spark):
    payload = make_message(
        ID=None,
        extra={"inner": 1},
        location={"id": 3, "floor": None},
        sensordatavalues=[{"unit": "a"}, {"unit": "b"}, 7],
    ).replace(b'"name"', b'"revision"')
    unknown_fields_df = count_unknown_fields(
        topic(spark, [payload, VALID_MESSAGE, payload[:-1]])
    )
    expected_paths = [
        "ID",
        "extra",
        "location.floor",
        "sensor.sensor_type.revision",
        "sensordatavalues[].unit",
    ]
    assert rows(unknown_fields_df, "field_path", "messages") == [
        (path, 1) for path in expected_paths
    ]


def test_published_json_uses_utc_and_omits_nulls(spark):
    columns = {
        "pollution_type": ["P1"] * 2,
        "window_start": [at(0)] * 2,
        "window_end": [at(15)] * 2,
    }
    reports_df = make_df(
        spark, sensor_id=["5", None], pollution_level=[20.5, None], **columns
    )
    window = {"start": "2025-03-09T00:00:00.000Z", "end": "2025-03-09T00:15:00.000Z"}
    common_fields = {"pollution_type": "P1", "window": window}
    published = [
        json.loads(payload) for (payload,) in rows(reports_df.select(result_payload()))
    ]
    assert published == [
        common_fields,
        {"sensor_id": "5", "pollution_level": 20.5, **common_fields},
    ]


def test_result_level_must_be_a_finite_json_number(spark):
    records = [
        result(offset, "5", 0, level)
        for offset, level in enumerate([20.5, 7, "20.5", "NaN", True, None, -1.0])
    ]
    overflow_payload = replace(
        col("payload").cast("string"), lit("-1.0"), lit("1e999")
    ).cast("binary")
    decoded_df = decode_results(
        table(spark, "result_topic", records).withColumn("payload", overflow_payload)
    )
    assert rows(decoded_df, "topic_offset", "pollution_level") == list(
        enumerate([20.5, 7.0, *[None] * 5])
    )
    assert set(rows(decoded_df, "defect", "window_start")) == {(None, at(0))}
