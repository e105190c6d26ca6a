"""Small synthetic tables covering the edge cases their schemas allow. All malformed data is intentional.

The data is skewed: sensor 1 has about a third of the rows. Timestamps cluster around midnight and window
boundaries, on the weekend when the test session's time zone switches to daylight saving time.
"""

import json
import math
from datetime import UTC, datetime, timedelta
from random import Random

from dustline.functions.times import HOUR
from tests.support import MIDNIGHT, at, make_measurement, make_message, report, result

# Includes IDs that collide when cast to numbers or trimmed, and two that sort differently in UTF-8 and UTF-16.
SENSOR_IDS = (
    "1",
    "01",
    "1 ",
    "",
    "10",
    "9",
    "a",
    "Z",
    "é",
    "～",
    "\U0001f32b",
    "east",
    "west",
    "pole",
    "lost",
    "new",
)
COORDINATES = (
    ("48.150", "9.250"),
    ("48.150", "9.250"),
    (" 48.151 ", "9.252"),
    ("4.8152e1", "+9.27"),
    ("48.16", "9.29"),
    ("48.175", "9.295"),
    ("48,15", "9,25"),
    ("0", "0.0"),
    ("91", "9.25"),
    ("48.150", "9.250"),
    ("48.150", "9.250"),
    ("-16.5", "179.995"),
    ("-16.5", "-179.995"),
    ("90", "-180"),
)
INVALID_VALUES = (None, "", "NaN", "Infinity", "17,40", "12f", "0x10", "1e39")
EDGE_CASE_VALUES = (*INVALID_VALUES, " 21.5 ", "1.2e1", "-1.00", ".5", "5.", "900")
EDGE_CASE_KINDS = (None, "p1", "P2 ", "P0", "P1")
EDGE_CASE_LEVELS = (None, math.nan, math.inf, -math.inf, 0.0, -3.5, 100.0, 1999.9)
EPOCH_MINUTES = (datetime(1970, 1, 1, tzinfo=UTC) - MIDNIGHT) / timedelta(minutes=1)
MINUTES_PER_DAY = 1440


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = Random(7)
    return {
        "sensors": _make_sensors(rng),
        "locations": _make_locations(rng),
        "sensor_types": [
            {"sensor_type_id": 1, "type_name": 'Må "1"', "manufacturer": "Maker"},
            {"sensor_type_id": 2},
        ],
        "report_history": _make_history(rng),
        "measurements": _make_measurements(rng),
        "measurement_topic": _make_messages(rng),
        "result_topic": _make_results(rng),
        "query_metrics": _make_metrics(rng),
        "load_tests": _make_load_tests(rng),
        "benchmark_lines": _make_benchmark_lines(rng),
        "consumer_log": _make_consumer_log(rng),
    }


def _maybe_edge_case(rng: Random, default, *edge_cases, share: float = 0.08):
    return rng.choice(edge_cases) if rng.random() < share else default


def _random_sensor_id(rng: Random) -> str | None:
    return _maybe_edge_case(rng, rng.choice((*SENSOR_IDS, None)), "1", share=0.3)


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.sample(rows, len(rows) // 20) + rows[-1:] * 200
    return rng.sample(rows, len(rows))


def _make_sensors(rng: Random) -> list[dict]:
    return [
        {
            "sensor_id": sensor_id,
            "pin": rng.choice(("1", None)),
            "sensor_type_id": rng.choice((1, 2, 3, None)),
            "location_id": None if sensor_id == "mute" else i,
            "updated_at": rng.choice((None, at(0), at(9 * MINUTES_PER_DAY))),
        }
        for i, sensor_id in enumerate((*SENSOR_IDS[:-1], "mute"))
    ]


def _make_locations(rng: Random) -> list[dict]:
    return [
        {
            "location_id": i,
            "latitude": latitude,
            "longitude": longitude,
            "altitude": rng.choice(("12.5", "", "NaN", None)),
            "country": ("XA", "XA", "xa", "unknown", None, "")[i % 6],
            "indoor": (False, None, False, True)[i % 4],
        }
        for i, (latitude, longitude) in enumerate(COORDINATES)
    ]


def _make_history(rng: Random) -> list[dict]:
    starts_near_midnight = [
        day * MINUTES_PER_DAY + minutes
        for day in (0, 1, 2, 4)
        for minutes in range(-180, 180, 5)
    ]
    rows = []
    for sensor_id in (*SENSOR_IDS, None):
        starts = (
            [*range(0, 2 * MINUTES_PER_DAY, 5), *starts_near_midnight]
            if sensor_id in ("1", "9")
            else starts_near_midnight
        )
        starts = [
            *starts,
            2,
            62,
            62.001,
            MINUTES_PER_DAY - 0.5,
            EPOCH_MINUTES - 5,
            EPOCH_MINUTES,
        ]
        for pollutant in ("P1",) if sensor_id == "a" else ("P1", "P2"):
            mean_level = rng.choice((20, 60, 110))
            for start in starts * (3 if sensor_id == "1" else 1):
                is_stuck = sensor_id == "Z" or (
                    sensor_id == "10" and abs(start - MINUTES_PER_DAY) < 45
                )
                if is_stuck or (
                    rng.random() > 0.1
                    and not 75 < start % MINUTES_PER_DAY < rng.choice((135, 150))
                ):
                    level = (
                        42.0
                        if is_stuck
                        else _maybe_edge_case(
                            rng, rng.gauss(mean_level, 25), *EDGE_CASE_LEVELS
                        )
                    )
                    publish_minutes = start + _maybe_edge_case(
                        rng, 16, 3 * MINUTES_PER_DAY
                    )
                    rows.append(
                        report(0, sensor_id, start, level, publish_minutes)
                        | {"pollution_type": pollutant}
                    )
    rng.shuffle(rows)
    return _with_duplicates(
        rng, [row | {"record_id": i - 50} for i, row in enumerate(rows)]
    )


def _make_sensor_values(rng: Random) -> list[dict | None] | None:
    value_types = rng.choice(
        (("P1", "P2"), ("P1", "P2"), ("P2",), ("temperature", "humidity", "pressure"))
    )
    elements = [
        {
            "id": _maybe_edge_case(rng, str(i), None, share=0.02),
            "value": _maybe_edge_case(
                rng, f"{rng.uniform(1, 130):.2f}", *EDGE_CASE_VALUES
            ),
            "value_type": _maybe_edge_case(rng, value_type, *EDGE_CASE_KINDS),
        }
        for i, value_type in enumerate(value_types)
    ]
    return _maybe_edge_case(rng, elements, None, [], [None, *elements], elements * 9)


def _make_measurements(rng: Random) -> list[dict]:
    rows = []
    for i in range(3000):
        sensor_id = _random_sensor_id(rng)
        minutes = rng.choice((0, 1, 2, 4)) * MINUTES_PER_DAY + _maybe_edge_case(
            rng, rng.randrange(-90, 90), 0.25, 15 - 1e-6
        )
        ingest_minutes = (
            minutes
            + _maybe_edge_case(rng, rng.random(), 0, 5, 30, 2 * MINUTES_PER_DAY)
            - (120 if sensor_id == "east" else 0)
        )
        location_id = _maybe_edge_case(
            rng, SENSOR_IDS.index(sensor_id or "1") % len(COORDINATES), 0, 3
        )
        location = dict(
            zip(("latitude", "longitude"), COORDINATES[location_id]),
            id=_maybe_edge_case(rng, location_id, None),
        )
        location |= {
            "country": ("XA", "unknown", None)[location_id % 3],
            "indoor": _maybe_edge_case(rng, False, True, None),
        }
        sensor_type = _maybe_edge_case(rng, {"id": 1, "name": "Model"}, None, {"id": 2})
        sensor = {
            "id": sensor_id,
            "pin": _maybe_edge_case(rng, "7", None),
            "sensor_type": sensor_type,
        }
        rows.append(
            make_measurement(
                i,
                sensor_id,
                _maybe_edge_case(rng, minutes, None, EPOCH_MINUTES + 1, share=0.03),
                arrived=ingest_minutes,
            )
            | {
                "measurement_id": _maybe_edge_case(rng, str(i), None, "", "same"),
                "sensor": _maybe_edge_case(rng, sensor, None),
                "location": _maybe_edge_case(rng, location, None),
                "sensordatavalues": _make_sensor_values(rng),
            }
        )
    redelivered_rows = [
        row
        | {
            "record_id": -1 - row["record_id"],
            "ingest_ts": row["ingest_ts"] + rng.randrange(50) * HOUR,
        }
        for row in rng.sample(rows, 150)
    ]
    return _with_duplicates(rng, rows + redelivered_rows)


def _maybe_corrupt(rng: Random, payload: bytes) -> bytes | None:
    malformed = (
        None,
        b"",
        b"null",
        b"{}",
        payload[:-1],
        payload[:40],
        payload * 2,
        b"[%s]" % payload,
        b'{"x": "\xff"}',
    )
    reformatted = json.dumps(
        json.loads(payload), indent=1, sort_keys=True, ensure_ascii=False
    ).encode()
    return _maybe_edge_case(
        rng, payload, *malformed, b" %s\n" % payload, reformatted, share=0.12
    )


def _make_messages(rng: Random) -> list[dict]:
    overrides = [
        *({name: None} for name in ("id", "timestamp", "location", "schema_version")),
        *({"schema_version": version} for version in (1, "1", " 1", 2, "2-rc", True)),
        *(
            {"timestamp": text}
            for text in ("yesterday", "2025-02-30 00:00:00", "1970-01-01 00:00:07")
        ),
        {"location": {"id": "3", "latitude": 48.0, "indoor": 0, "floor": None}},
        {"location": {"id": 3, "indoor": 1, "Country": {"deep": 1}}},
        {"location": {"id": 2**31}},
        {"location": "here", "ID": 4},
        {"sensordatavalues": {"id": 1, "value": "1", "value_type": "P1"}},
        {
            "sensordatavalues": [
                {"id": 1, "value": 101.5, "value_type": "P1", "unit": "µg"},
                5,
            ]
        },
    ]
    rows = []
    for i in range(1500):
        sensor_id = _random_sensor_id(rng)
        minutes = rng.randrange(-70, 70)
        fields = {
            "id": i,
            "sensordatavalues": _make_sensor_values(rng),
        } | _maybe_edge_case(rng, {}, *overrides, share=0.25)
        payload = _maybe_corrupt(rng, make_message(sensor_id, minutes, **fields))
        for _ in range(_maybe_edge_case(rng, 1, 2, 6)):
            rows.append(
                {
                    "topic_offset": 3 * len(rows),
                    "topic_partition": len(sensor_id) if sensor_id is not None else 63,
                    "message_key": (
                        sensor_id if sensor_id is None else sensor_id.encode()
                    ),
                    "payload": payload,
                    "ingest_ts": at(
                        minutes
                        + _maybe_edge_case(rng, rng.random(), 0, 1, -60, 45, share=0.3)
                    ),
                }
            )
    return rows


def _make_results(rng: Random) -> list[dict]:
    rows = []
    for offset in rng.sample(range(9000), 2500):
        start = _maybe_edge_case(
            rng, rng.randrange(-80, 80, 5), 2, -3 * MINUTES_PER_DAY, share=0.03
        )
        level = _maybe_edge_case(
            rng, round(rng.uniform(1, 130), 3), None, "NaN", "12.5", 100, 101
        )
        publish_minutes = start + _maybe_edge_case(
            rng, rng.uniform(0, 25), 5, 15, 65, 3 * MINUTES_PER_DAY + 30, share=0.2
        )
        topic = _maybe_edge_case(
            rng, "report", "alert", share=0.2 if start >= 0 else 0.04
        )
        row = result(
            offset,
            _random_sensor_id(rng),
            start,
            level,
            topic,
            publish_minutes,
            _maybe_edge_case(rng, 15, 0, -5, 7, 4 * MINUTES_PER_DAY),
        )
        pollutant = _maybe_edge_case(
            rng, rng.choice((b'"P1"', b'"P2"')), b'"p1"', b"null"
        )
        rows.append(
            row
            | {
                "payload": _maybe_corrupt(
                    rng, row["payload"].replace(b'"P1"', pollutant)
                )
            }
        )
    return rows


def _make_metrics(rng: Random) -> list[dict]:
    rows = []
    for i in range(1200):
        logged_at = f"{at(rng.randrange(-60, 60) / 4):%Y-%m-%dT%H:%M:%S}.{_maybe_edge_case(rng, '000', '001', '999')}Z"
        stage_durations = {
            "triggerExecution": _maybe_edge_case(rng, 900, 0, None),
            "addBatch": rng.randrange(900),
            "": 1,
        }
        rows.append(
            {
                "metric_id": i,
                "app_id": rng.choice((1, 1, 2, 3)),
                "run_id": rng.choice(("a", "a", "A", "")),
                "logged_at": _maybe_edge_case(
                    rng, logged_at, logged_at[:16], logged_at[:-1], ""
                ),
                "query_state": _maybe_edge_case(rng, None, "idle", "IDLE", ""),
                "num_input_rows": _maybe_edge_case(rng, rng.randrange(5000), None, 0),
                "input_rps": _maybe_edge_case(
                    rng, rng.uniform(90, 110), None, math.nan, math.inf, 0.0
                ),
                "processed_rps": _maybe_edge_case(
                    rng, rng.uniform(80, 112), None, math.nan, 0.0
                ),
                "duration_ms": _maybe_edge_case(
                    rng, stage_durations, None, {}, {"walCommit": 3}
                ),
                "batch_duration": _maybe_edge_case(
                    rng, rng.randrange(1, 9000), None, 0
                ),
            }
        )
    return [
        *rows,
        {
            "metric_id": -1,
            "app_id": 9,
            "run_id": "a",
            "logged_at": "never",
            "duration_ms": {"addBatch": 2},
        },
    ]


def _make_load_tests(rng: Random) -> list[dict]:
    return [
        {
            "test_id": i,
            "app_id": rng.choice((1, 1, 2, 4)),
            "started_at": at(rng.randrange(-40, 40) / 2),
            "n_sensors": 10,
            "msg_p_s": 100,
            **{
                column: _maybe_edge_case(rng, 0.0, 0.5, share=0.2)
                for column in ("p_extra", "p_missing", "p_wrong")
            },
        }
        for i in range(60)
    ]


def _make_benchmark_lines(rng: Random) -> list[dict]:
    rows = []
    for i in range(600):
        load_params = [rng.choice(("1", "2", "10", " 10", "010")) for _ in range(2)]
        fault_rates = [
            rng.choice(("0", "0.0", "0", "-0", "0.5", "1")) for _ in range(3)
        ]
        fields = [
            *load_params,
            *fault_rates,
            *(f"{rng.uniform(90, 110):.3f}" for _ in range(3)),
        ]
        fields = [
            _maybe_edge_case(
                rng, field, "", "nan", "1e400", "2147483648", "0", share=0.02
            )
            for field in fields
        ]
        line = ",".join(fields + rng.choice(([], [], ["a"], [" b "], [""], ["a", "b"])))
        text = _maybe_edge_case(
            rng,
            line,
            "",
            "  ",
            " n_sensors ,msg_p_s",
            "10,100,0,0,0,0,0",
            ",,,,,,",
            "made-up words",
        )
        suite = ("speed", "faults", "parallelism")[i % 3]
        rows.append(
            {
                "file_name": f"{suite}{i % 2}.csv",
                "line_no": i + 1,
                "suite": suite,
                "line_text": text,
            }
        )
    return rows


def _make_consumer_log(rng: Random) -> list[dict]:
    entries = [
        {
            "consumer_id": _maybe_edge_case(rng, "a", "A", ""),
            "batch_no": _maybe_edge_case(rng, 0, 1, share=0.4),
        }
        | {
            "topic_partition": partition,
            "topic_offset": offset,
            "processed_ts": _maybe_edge_case(rng, at(0), None),
        }
        for partition, end_offset in ((1, 4000), (2, 9000), (4, 500), (77, 30))
        for offset in range(0, end_offset, 3)
        for _ in range(_maybe_edge_case(rng, 1, 0, 2, 3, share=0.3))
    ]
    return [entry | {"log_id": i} for i, entry in enumerate(entries)]
