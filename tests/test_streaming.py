"""Runtime behaviour of streaming jobs: late data, state, side outputs, failures and metrics."""

import time

import pytest
from pyspark.errors import StreamingQueryException

from dustline.functions.times import MINUTE
from dustline.plans.air.store import HistoryStore
from dustline.plans.reports import REPORT_SCHEMA
from dustline.session import session_settings
from dustline.sources.results import decode_results
from dustline.sources.schemas import TABLE_SCHEMAS
from dustline.sources.stores import read_appended
from dustline.streaming.forecast.scoring import INFERENCE_SCHEMA, start_inference
from dustline.streaming.ingest.measurements import (
    INGESTED_SCHEMA,
    start_deduplication,
    start_version_router,
)
from dustline.streaming.ingest.results import start_result_ingest
from dustline.streaming.monitor.reports import get_current_results, start_monitor
from dustline.streaming.monitor.timing import (
    REVISION_SCHEMA,
    start_closing_averages,
    start_revisions,
    with_fallback_event_time,
)
from dustline.streaming.monitor.validated import OUTPUT_SCHEMA, start_validated_monitor
from dustline.streaming.runner import Mode, StreamRun
from tests.support import (
    at,
    append_table_file,
    make_df,
    make_measurement,
    make_message,
    result,
    rows,
    make_topic_records,
)

STATE_ROW_TRACKING_CONF = {
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true"
}


@pytest.fixture
def path(tmp_path):
    return lambda name: str(tmp_path / name)


@pytest.fixture
def read(spark, path):
    return lambda name, schema: read_appended(spark, path(name), schema)


@pytest.fixture
def catch_up(spark, path):
    return lambda **kwargs: StreamRun(
        spark, path("checkpoint"), Mode.CATCH_UP, **kwargs
    )


def count_state_rows(query) -> int:
    return sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)


def test_closed_windows_are_evicted_from_state_and_drop_late_readings(
    spark, tmp_path, path, read, catch_up
):
    first_batch = [
        make_measurement(1, "a", 1, P1=10),
        make_measurement(2, "a", 61, P1=20),
        make_measurement(3, "a", 900, arrived=62, P1=1),
    ]
    second_batch = [
        *(make_measurement(4, "a", 2, arrived=63, P1=1000) for _ in range(7)),
        make_measurement(5, "a", 62, P1=40),
    ]
    for batch in (first_batch, second_batch):
        with session_settings(spark, STATE_ROW_TRACKING_CONF), catch_up(
            metrics=path("metrics")
        ) as run:
            start_closing_averages(
                run, append_table_file(tmp_path, "measurements", batch), path("output")
            )
    closed_windows = [(at(start), 10.0) for start in (-10, -5, 0)]
    assert (
        rows(read("output", REPORT_SCHEMA), "window_start", "pollution_level")
        == closed_windows
    )
    assert (
        sum(late_count for (late_count,) in rows(read("metrics", "late_rows bigint")))
        == 7
    )
    assert rows(
        read("checkpoint/fast_clocks", "event_ts timestamp, reason string")
    ) == [(at(900), "ahead_of_arrival")]
    assert count_state_rows(run.queries[-1]) == 3


@pytest.mark.parametrize(("complete", "untouched"), [(False, 3), (True, 6)])
def test_revisions_continue_after_restart(
    tmp_path, path, read, catch_up, complete, untouched
):
    for batch in (
        [make_measurement(1, "a", 1, P1=10), make_measurement(2, "b", 600, P1=5)],
        [make_measurement(3, "a", 2, P1=30)],
    ):
        with catch_up() as run:
            start_revisions(
                run,
                append_table_file(tmp_path, "measurements", batch),
                path("output"),
                complete=complete,
            )
    expected = [("a", 1, 10.0)] * 3 + [("a", 2, 20.0)] * 3 + [("b", 1, 5.0)] * untouched
    assert (
        rows(
            read("output", REVISION_SCHEMA), "sensor_id", "readings", "pollution_level"
        )
        == expected
    )


def test_monitor_republishes_all_windows_in_complete_mode(
    tmp_path, path, read, catch_up
):
    first_batch = [
        make_message(minutes=0, value="1"),
        make_message(minutes=1, value="3"),
        make_message(minutes=120, value="5"),
    ]
    for offset, payloads in (
        (0, first_batch),
        (10, [make_message(minutes=2, value="200")]),
    ):
        source = append_table_file(
            tmp_path, "measurement_topic", make_topic_records(payloads, offset)
        )
        with catch_up() as run:
            start_monitor(
                run,
                source,
                path("report"),
                path("alert"),
                lateness=5 * MINUTE,
                complete=True,
            )
    level_counts_df = (
        decode_results(read("report", TABLE_SCHEMAS["result_topic"]))
        .groupBy("pollution_level")
        .count()
    )
    assert rows(level_counts_df) == [(2.0, 3), (5.0, 6), (68.0, 3)]


def test_future_dated_reading_does_not_advance_watermark(
    tmp_path, path, read, catch_up
):
    for offset, payloads in (
        (10, [make_message(5, 7), make_message(6, 600)]),
        (20, [make_message(7, 8)]),
    ):
        source = append_table_file(
            tmp_path, "measurement_topic", make_topic_records(payloads, offset)
        )
        with catch_up() as run:
            start_monitor(
                run, source, path("report"), path("alert"), lateness=5 * MINUTE
            )
    assert (
        rows(decode_results(read("report", TABLE_SCHEMAS["result_topic"])), "sensor_id")
        == [("5",)] * 3 + [("7",)] * 3
    )


def test_validated_monitor_output_is_ingested_into_history_store(
    spark, tmp_path, path, read, catch_up
):
    # The invalid payloads are synthetic.
    first_batch = [
        make_message(value="100"),
        b"\xff",
        make_message(value="NaN"),
        make_message(id=None),
        make_message(kind="pressure"),
    ]
    second_batch = [
        make_message(value="100.0"),
        make_message(id=2, value="120"),
        make_message(minutes=60),
    ]
    for offset, payloads in ((10, first_batch), (60, second_batch)):
        source = append_table_file(
            tmp_path, "measurement_topic", make_topic_records(payloads, offset)
        )
        with session_settings(spark, STATE_ROW_TRACKING_CONF), catch_up() as run:
            start_validated_monitor(
                run, source, path("report"), path("alert"), path("quarantine")
            )

    closed_windows = [
        ("5", "P1", at(start), at(start + 15), 2, 110.0, True) for start in (-5, 0, 5)
    ]
    assert (
        rows(read("report", OUTPUT_SCHEMA))
        == rows(read("alert", OUTPUT_SCHEMA))
        == closed_windows
    )
    reasons = dict(zip(first_batch[1:], ("malformed", "bad_value", "missing_required")))
    assert rows(read("quarantine", "payload binary, reason string")) == sorted(
        reasons.items()
    )
    assert count_state_rows(run.queries[-1]) == 1

    with catch_up() as run:
        start_result_ingest(run, path("report"), path("store"), path("set_aside"))
    assert (
        rows(HistoryStore(spark, path("store")).read(), "pollution_level", "origin")
        == [(110.0, "topic")] * 3
    )


def test_deduplication_recovers_from_lost_checkpoint_and_index(
    spark, tmp_path, path, read
):
    for attempt in range(3):
        source = append_table_file(
            tmp_path,
            "measurements",
            [
                make_measurement(0, "a", 1, P1=1),
                make_measurement(attempt, "b", 2, P1=1),
            ],
        )
        if attempt == 2:
            (tmp_path / "table" / "_keys").rename(tmp_path / "lost index")
        with StreamRun(spark, path(f"checkpoint {attempt}"), Mode.CATCH_UP) as run:
            start_deduplication(run, source, path("table"), path("set_aside"))
    stored_rows = rows(
        read("table", TABLE_SCHEMAS["measurements"]), "sensor.id", "measurement_id"
    )
    assert stored_rows == [("a", "0"), ("b", "0"), ("b", "1"), ("b", "2")]


def test_old_and_new_router_versions_each_consume_all_messages(
    tmp_path, path, read, catch_up
):
    records = make_topic_records(
        [
            make_message(),
            make_message(schema_version=2, firmware="4.2"),
            b"made-up junk",
        ]
    )
    source = append_table_file(tmp_path, "measurement_topic", records)
    for version in ("1", "2", "1"):
        with catch_up() as run:
            start_version_router(
                run,
                source,
                path("table"),
                path(f"deferred{version}"),
                path(version),
                [version],
            )
    assert rows(read("table", INGESTED_SCHEMA), "topic_offset", "schema_version") == [
        (0, "1"),
        (1, "2"),
    ]
    assert read(
        "deferred1", TABLE_SCHEMAS["measurement_topic"]
    ).toArrow().to_pylist() == [records[1]]
    assert rows(read("1", "topic_offset bigint, reason string")) == [(2, "malformed")]


def test_sink_failure_stops_monitor_and_retry_writes_no_duplicates(
    tmp_path, path, read, catch_up, caplog
):
    source = append_table_file(
        tmp_path, "measurement_topic", make_topic_records([make_message(value="150")])
    )
    (tmp_path / "a file").touch()
    with pytest.raises(StreamingQueryException), catch_up() as run:
        start_monitor(run, source, path("report"), path("a file/alert"))
    assert any(
        record.levelname == "ERROR" and "monitor@" in record.getMessage()
        for record in caplog.records
    )
    with catch_up() as run:
        start_monitor(run, source, path("report"), path("alert"))
    assert [
        read(name, TABLE_SCHEMAS["result_topic"]).count()
        for name in ("report", "alert")
    ] == [3, 3]


def test_query_failure_stops_all_queries_in_job(spark, tmp_path, path):
    source = append_table_file(
        tmp_path,
        "measurement_topic",
        make_topic_records([make_message(), b"made-up junk"]),
    )
    (tmp_path / "a file").touch()
    with pytest.raises(StreamingQueryException), StreamRun(
        spark, path("checkpoint"), Mode.LIVE
    ) as run:
        start_validated_monitor(
            run, source, path("report"), path("alert"), path("a file/quarantine")
        )
    assert [query.isActive for query in run.queries] == [False, False]


def test_scorer_failure_loses_no_records(tmp_path, path, read, catch_up):
    source = append_table_file(
        tmp_path,
        "result_topic",
        [result(offset, "a", offset, offset) for offset in range(200)],
    )
    with pytest.raises(StreamingQueryException, match="0 answers"), catch_up() as run:
        start_inference(run, source, path("output"), lambda batch: [])
    with catch_up() as run:
        start_inference(
            run,
            source,
            path("output"),
            lambda batch: batch["pollution_level"] * 100 + len(batch),
            10,
        )
    predictions = rows(
        read("output", INFERENCE_SCHEMA), "topic_offset", "forecast_level"
    )
    assert [(offset, prediction // 100) for offset, prediction in predictions] == [
        (offset, offset) for offset in range(200)
    ]
    assert max(prediction % 100 for _, prediction in predictions) == 10


def test_large_backlog_is_split_into_micro_batches(tmp_path, path, read, catch_up):
    for offset, value in enumerate(("150", "10", "20")):
        source = append_table_file(
            tmp_path,
            "measurement_topic",
            make_topic_records([make_message(value=value)], offset),
        )
    with catch_up(batch_bytes=1) as run:
        start_monitor(run, source, path("topics/report"), path("topics/alert"))
    assert [progress.numInputRows for progress in run.queries[0].recentProgress] == [
        1,
        1,
        1,
    ]
    current_df = get_current_results(read("topics", TABLE_SCHEMAS["result_topic"]))
    assert rows(current_df, "topic", "pollution_level") == [("report", 60.0)] * 3


def test_drained_checkpoint_cannot_be_resumed(spark, path, catch_up):
    with StreamRun(spark, path("checkpoint"), Mode.DRAIN):
        pass
    with pytest.raises(ValueError, match="was drained"), catch_up():
        pass


def test_checkpoint_with_incompatible_window_state_cannot_be_resumed(
    tmp_path, path, catch_up
):
    (tmp_path / "checkpoint" / "writer").mkdir(parents=True)
    (tmp_path / "checkpoint" / "writer" / "older").touch()
    source = append_table_file(
        tmp_path, "measurement_topic", make_topic_records([make_message()])
    )
    with pytest.raises(ValueError, match="another head start"), catch_up() as run:
        start_monitor(run, source, path("report"), path("alert"))


def test_event_time_falls_back_to_ingestion_then_processing_time(spark):
    actual_df = with_fallback_event_time(
        make_df(spark, event_ts=[at(0), None, None], ingest_ts=[at(1), at(2), None])
    )
    event, ingestion, processing = rows(actual_df, "time_source", "event_ts")
    assert (event, ingestion) == (("event", at(0)), ("ingestion", at(2)))
    assert (
        processing[0] == "processing"
        and abs(processing[1].timestamp() - time.time()) < 600
    )
    assert rows(with_fallback_event_time(spark.range(1)), "time_source") == [
        ("processing",)
    ]
