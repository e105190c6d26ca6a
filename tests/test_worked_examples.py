"""Tests with hand-computed expected results, to catch bugs shared by a job and its SQL equivalent."""

import pytest

from dustline.plans.air.trends import daily_limit_exceedances
from dustline.plans.air.weather import humidity_effect
from dustline.plans.fleet.neighbours import neighbour_bias, neighbour_outliers
from dustline.plans.fleet.register import located_history
from dustline.plans.performance.load_tests import load_test_summary
from dustline.plans.performance.sizing import open_window_counts, processor_utilization
from dustline.plans.topics.consumers import audit_consumers
from dustline.plans.topics.delivery import report_coverage, report_revision_summary
from dustline.plans.topics.evolution import unknown_field_census
from dustline.sources.messages import classify_messages, extract_pollution_readings
from dustline.streaming.health.schema import new_field_notices_stream
from dustline.streaming.ingest.measurements import raw_ingest_stream
from tests.support import (
    at,
    make_measurement,
    make_message,
    report,
    result,
    rows,
    table,
    topic,
    make_topic_records,
    write_tables,
)


def progress(minutes: float, batch_ms: int, **overrides) -> dict:
    logged_at = f"{at(minutes):%Y-%m-%dT%H:%M:%S}.000Z"
    return {
        "metric_id": 0,
        "app_id": 1,
        "run_id": "r",
        "logged_at": logged_at,
        "batch_duration": batch_ms,
    } | overrides


def test_early_reports_of_relocated_sensor_use_first_observed_location(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        measurements=[
            make_measurement(1, "moved", 100, 1),
            make_measurement(2, "moved", 200, 2),
            make_measurement(3, "old", 100, 4),
        ],
        sensors=[
            {"sensor_id": "moved", "location_id": 2, "updated_at": at(200)},
            {"sensor_id": "old", "location_id": 3, "updated_at": at(-500)},
            {"sensor_id": "unseen", "location_id": 5},
        ],
        report_history=[
            *(report(minutes, "moved", minutes, 1) for minutes in (0, 150, 250)),
            *(report(1, sensor, 0, 1) for sensor in ("old", "stranger", "unseen")),
        ],
    )
    assert rows(
        located_history(spark, data_dir),
        "sensor_id",
        "window_start",
        "location_id",
        "location_source",
    ) == [
        ("moved", at(0), 1, "first_observed"),
        ("moved", at(150), 1, "observed"),
        ("moved", at(250), 2, "observed"),
        ("old", at(0), 3, "register"),
        ("stranger", at(0), None, "unknown"),
        ("unseen", at(0), 5, "register"),
    ]


def test_utilization_is_busy_time_divided_by_uptime(spark, tmp_path):
    batches = [
        progress(30, 2000),
        progress(90, 2000),
        progress(239, 90_000),
        progress(239, 90_000),
    ]
    utilization_df = processor_utilization(
        spark, write_tables(tmp_path, query_metrics=batches)
    )
    assert rows(utilization_df, "hour_start", "batches", "utilization") == [
        (at(0), 1, 2 / 1800),
        (at(60), 1, 2 / 3600),
        (at(120), 0, 0),
        (at(180), 1, 60 / 3600),
        (at(240), 0, 1),
    ]


def test_open_windows(spark, tmp_path):
    """The second reading opens one more window before the first closes; the third arrives too late for any window."""
    readings = [
        make_measurement(1, "a", 1, P1=1),
        make_measurement(2, "a", 6, P1=1),
        make_measurement(3, "b", 1, arrived=30, P1=1),
    ]
    assert rows(
        open_window_counts(spark, write_tables(tmp_path, measurements=readings))
    ) == [(at(0), 4, 4)]


def test_report_coverage(spark, tmp_path):
    """A message at minute 7 should produce reports for the windows starting at minutes -5, 0 and 5."""
    published_reports = [
        result(offset, "5", minutes, 20) for offset, minutes in enumerate((0, 0, 30))
    ]
    data_dir = write_tables(
        tmp_path,
        measurement_topic=make_topic_records([make_message()], 8),
        result_topic=published_reports,
    )
    assert rows(report_coverage(spark, data_dir)) == [
        ("P1", at(-60), 1, 1, 0, 0.0),
        ("P1", at(0), 2, 1, 1, 0.5),
    ]


def test_report_revisions(spark, tmp_path):
    versions = [
        ("a", 150, 15),
        ("a", 90, 25),
        ("b", 90, 15),
        ("b", 150, 20),
        ("c", 20, 15),
    ]
    history = [
        report(index, sensor, 0, level, published_minute)
        for index, (sensor, level, published_minute) in enumerate(versions)
    ]
    summary_df = report_revision_summary(
        spark, write_tables(tmp_path, report_history=history)
    )
    assert rows(summary_df) == [("P1", at(0).date(), 3, 2, 1, 1, 300.0, 600.0)]


def test_humidity_effect(spark, tmp_path):
    """The sensor's mean is 20; it reads 0.5x the mean at low humidity and 1.5x at high humidity."""
    readings = [
        make_measurement(1, "a", 0, 1, P1=10, humidity=45),
        make_measurement(2, "a", 600, 1, P1=30, humidity=100),
    ]
    effect_df = humidity_effect(spark, write_tables(tmp_path, measurements=readings))
    assert rows(effect_df) == [("P1", 40, 1, 1, 10.0, 0.5), ("P1", 90, 1, 1, 30.0, 1.5)]


def test_daily_limit_exceedances_require_minimum_coverage(spark, tmp_path):
    days = [(216, 80), (288, 10), (215, 500)]
    history = [
        report(0, "a", 1440 * day + 5 * step, level)
        for day, (steps, level) in enumerate(days)
        for step in range(steps)
    ]
    exceedances_df = daily_limit_exceedances(
        spark, write_tables(tmp_path, report_history=history)
    )
    assert rows(exceedances_df) == [("a", "P1", 2, 1, at(0).date(), 80.0)]


def test_load_test_summary_averages_batches_within_five_minute_window(spark, tmp_path):
    settings = {
        "n_sensors": 10,
        "msg_p_s": 100,
        "p_extra": 0.0,
        "p_missing": 0.5,
        "p_wrong": 0.0,
    }
    batches = [(9, 1, 1), (11, 1000, 90), (14, 3000, 110), (16, 1, 1)]
    metrics = [
        progress(minutes, ms, input_rps=rate, processed_rps=2 * rate)
        for minutes, ms, rate in batches
    ]
    metrics += [
        progress(12, None, query_state="idle"),
        progress(13, 1, app_id=2, input_rps=1, processed_rps=1),
    ]
    load_tests = [{"test_id": 7, "app_id": 1, "started_at": at(10)} | settings]
    summary_df = load_test_summary(
        spark, write_tables(tmp_path, query_metrics=metrics, load_tests=load_tests)
    )
    assert rows(summary_df) == [(7, "r", *settings.values(), 2, 100.0, 200.0, 2000.0)]


def test_extreme_value_is_excluded_from_its_own_neighbour_statistics(spark, tmp_path):
    levels = dict(zip("abcde", (1e18, 20_000, 10, 12, 14)))
    data_dir = write_tables(
        tmp_path,
        report_history=[
            report(step, sensor, 5 * step, level)
            for sensor, level in levels.items()
            for step in range(12)
        ],
        sensors=[{"sensor_id": sensor, "location_id": 1} for sensor in levels],
        locations=[{"location_id": 1, "latitude": "48.15", "longitude": "9.25"}],
    )
    outliers = rows(
        neighbour_outliers(spark, data_dir), "sensor_id", "neighbour_mean", "z_score"
    )
    assert outliers == [("a", 5009, pytest.approx(1e18 / 9994))] * 12
    assert rows(neighbour_bias(spark, data_dir), "sensor_id", "reference_mean")[0] == (
        "a",
        5009,
    )


def test_consumer_audit_across_blocks(spark):
    entries = [
        (0, "a", 0),
        (1, "a", 0),
        (1, "a", 0),
        (2, "a", 0),
        (5, "a", 0),
        (5, "a", 1),
        (6, "a", 1),
        (6, "b", 9),
        (99, "a", 2),
    ]
    consumer_log = [
        {
            "topic_partition": 0,
            "topic_offset": offset,
            "consumer_id": consumer_id,
            "batch_no": batch_no,
        }
        for offset, consumer_id, batch_no in entries
    ]
    audit_df = audit_consumers(
        topic(spark, [None] * 10),
        table(spark, "consumer_log", consumer_log),
        block_bits=1,
    )
    assert rows(
        audit_df, "first_offset", "last_offset", "status", "records", "last_ingest_ts"
    ) == [
        (0, 2, "once", 3, at(2)),
        (3, 4, "lost", 2, at(4)),
        (5, 5, "repeated", 1, at(5)),
        (6, 6, "shared", 1, at(6)),
        (7, 9, "pending", 3, at(9)),
    ]


def test_nested_fields_can_be_selected_from_classified_messages(spark, tmp_path):
    records_df = spark.read.parquet(
        f"{write_tables(tmp_path, measurement_topic=make_topic_records([make_message()]))}/measurement_topic.parquet"
    )
    coordinates_df = classify_messages(records_df).select(
        "quality_class", "location.latitude", "location.longitude"
    )
    assert rows(coordinates_df) == [("valid", "48.1", "9.2")]
    common_columns = (
        "event_ts",
        "sensor.pin",
        "sensor.id",
        "location.id",
        "location.country",
    )
    array_fields_df = classify_messages(records_df).select(
        "quality_class",
        *common_columns,
        "sensordatavalues.id",
        "sensordatavalues.value",
    )
    assert rows(array_fields_df.toDF(*"abcdefgh")) == [
        ("valid", at(7), "1", "5", 3, "XA", ["9"], ["20.5"])
    ]
    readings_df = extract_pollution_readings(classify_messages(records_df)).select(
        "reading", "quality_class", *common_columns
    )
    assert rows(readings_df.toDF(*"abcdefg")) == [
        (20.5, "valid", at(7), "1", "5", 3, "XA")
    ]


def test_duplicate_json_keys_do_not_invalidate_messages(spark, tmp_path):
    # The duplicate keys and the indoor flag of 0 are synthetic test data.
    duplicate_key_payload = make_message(
        location={"id": 3, "x": 1, "y": 2, "indoor": 0, "country": "XA"}
    ).replace(b'"y"', b'"x"')
    array_duplicate_key_payload = duplicate_key_payload.replace(
        b'"value_type"', b'"u": 1, "u": {"v": 1, "v": 2}, "value_type"'
    )
    payloads = [
        make_message(),
        duplicate_key_payload,
        array_duplicate_key_payload,
        duplicate_key_payload + b"}",
    ]
    quality_classes = rows(
        classify_messages(topic(spark, payloads)), "topic_offset", "quality_class"
    )
    assert quality_classes == list(enumerate(["valid", "valid", "valid", "malformed"]))

    data_dir = write_tables(tmp_path, measurement_topic=make_topic_records(payloads))
    ingested_rows = rows(
        raw_ingest_stream(spark, data_dir),
        "topic_offset",
        "location_id",
        "country",
        "indoor",
        "value_count",
    )
    assert ingested_rows == [
        (0, 3, "XA", False, 1),
        (1, 3, "XA", None, 1),
        (2, 3, "XA", None, 1),
    ]
    unknown_field_counts = rows(
        unknown_field_census(spark, data_dir), "field_path", "messages"
    )
    assert unknown_field_counts == [("location.x", 2), ("sensordatavalues[].u", 1)]
    notices = rows(new_field_notices_stream(spark, data_dir))
    assert notices == [
        ("location.x", at(1), 0, 1, "k"),
        ("sensordatavalues[].u", at(2), 0, 2, "k"),
    ]
