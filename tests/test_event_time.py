"""Tests that watermarks never drop on-time readings due to clock skew, old timestamps or backlog ordering."""

from collections import Counter
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from dustline.session import session_settings
from dustline.sources.messages import extract_pollution_readings
from dustline.sources.stores import read_appended
from dustline.sources.tables import with_flat_ids
from dustline.streaming.air import alerts, levels
from dustline.streaming.feeding import SliceConfig
from dustline.streaming.forecast.retraining import alert_triggered_retraining
from dustline.streaming.health import sensors
from dustline.streaming.health.schema import new_field_notices_stream
from dustline.streaming.ingest.measurements import measurement_dedup_stream
from dustline.streaming.monitor.timing import event_time_fallback_stream
from dustline.streaming.monitor.validated import validated_monitor_stream
from dustline.streaming.replay import Replay
from dustline.streaming.runner import Mode, StreamRun
from tests.awkward_tables import EPOCH_MINUTES
from tests.support import (
    at,
    append_table_file,
    make_measurement,
    make_message,
    result,
    rows,
    make_topic_records,
    write_tables,
)

PRE_EPOCH_MINUTES = EPOCH_MINUTES - 180


def test_live_job_with_default_settings_accounts_for_every_reading(
    spark, data_dir, tmp_path
):
    measurements = pq.read_table(f"{data_dir}/measurements.parquet").sort_by(
        "ingest_ts"
    )
    batch_size = len(measurements) // 8 + 1
    source = append_table_file(tmp_path, "measurements", [])
    output = str(tmp_path / "output")
    metrics = str(tmp_path / "metrics")
    with StreamRun(spark, str(tmp_path / "checkpoint"), metrics=metrics) as run:
        levels.start_rolling_hour(run, source, output)
        for start in range(0, len(measurements), batch_size):
            pq.write_table(measurements[start : start + batch_size], tmp_path / "next")
            (tmp_path / "next").rename(f"{source}/{start}.parquet")
            for query in run.queries:
                query.processAllAvailable()
        run.stop()
    with StreamRun(spark, str(tmp_path / "checkpoint"), Mode.DRAIN) as run:
        levels.start_rolling_hour(run, source, output)

    readings = rows(
        extract_pollution_readings(with_flat_ids(spark.read.parquet(source))),
        "sensor_id",
        "event_ts",
        "ingest_ts",
    )
    future_dated = [
        reading
        for reading in readings
        if reading[1] - reading[2] > timedelta(minutes=1)
    ]
    schema = "sensor_id string, event_ts timestamp, ingest_ts timestamp"
    assert (
        future_dated
        and rows(read_appended(spark, str(tmp_path / "checkpoint/fast_clocks"), schema))
        == future_dated
    )

    windows = rows(
        read_appended(spark, output, levels.ROLLING_HOUR_SCHEMA),
        "sensor_id",
        "window_start",
        "readings",
    )
    window_counts = Counter(
        {(sensor, start.timestamp() // 300): count for sensor, start, count in windows}
    )
    on_time = [
        reading
        for reading in readings
        if -60 <= (reading[2] - reading[1]).total_seconds() <= 240
    ]
    assert (
        Counter(
            (sensor, event_ts.timestamp() // 300 - lag)
            for sensor, event_ts, _ in on_time
            for lag in range(12)
        )
        <= window_counts
    )
    late_count = sum(
        count or 0
        for (count,) in rows(read_appended(spark, metrics, "late_rows bigint"))
    )
    assert (
        0
        < late_count
        <= 12 * (len(readings) - len(future_dated)) - window_counts.total()
        <= 12 * late_count
    )


def test_replay_state_size_does_not_grow_with_day_count(spark, tmp_path):
    peak_state_rows = []
    for days in (3, 6):
        input_dir = write_tables(
            tmp_path / str(days),
            measurements=[
                make_measurement(n, "a", 60 * n, P1=1) for n in range(24 * days)
            ],
        )
        replay = Replay(spark, input_dir, slicing=SliceConfig(min_batches=100))
        row_tracking_conf = {
            "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true"
        }
        with session_settings(spark, row_tracking_conf), replay.run() as run:
            levels.start_air_index(
                run, replay.source("measurements"), replay.path("output")
            )
        assert replay.read("output", levels.AIR_INDEX_SCHEMA).count() == 24 * days
        state_metrics = [
            progress.stateOperators[0] for progress in run.queries[-1].recentProgress
        ]
        peak_state_rows.append(
            max(state.numRowsTotal + state.numRowsRemoved for state in state_metrics)
        )
    # State holds at most two days: one is evicted while the next is added.
    assert peak_state_rows[0] == peak_state_rows[1] <= 2 * 25


@pytest.fixture(scope="module")
def reset_clocks_dir(tmp_path_factory):
    """Write 1969 data for four sensors, one with a spike that causes a critical hour, plus one current message."""
    location_fields = {"location": {"id": 1, "latitude": "48.15", "longitude": "9.25"}}
    spike = {("d", 5): 5000}
    pre_epoch_measurements = [
        make_measurement(
            0,
            sensor,
            PRE_EPOCH_MINUTES + minute,
            arrived=0,
            P1=spike.get((sensor, minute), 10),
        )
        | location_fields
        for sensor in "abcd"
        for minute in range(6)
    ]
    reports = [
        result(step, "d", PRE_EPOCH_MINUTES + 5 * step, 150, published=0)
        for step in range(10)
    ]
    return write_tables(
        tmp_path_factory.mktemp("reset"),
        measurements=[*pre_epoch_measurements, make_measurement(1, "a", 0, P1=1)],
        measurement_topic=make_topic_records(
            [make_message(minutes=PRE_EPOCH_MINUTES), make_message()]
        ),
        result_topic=[
            *reports,
            result(0, "d", PRE_EPOCH_MINUTES, 150, "alert", published=0),
        ],
        report_history=[],
        sensors=[],
        locations=[],
    )


@pytest.fixture(scope="module")
def outcomes(side_by_side, reset_clocks_dir, awkward_dir):
    """Run each of this module's replay jobs with its input split into about three micro-batches."""
    data_dirs = {"reset": reset_clocks_dir, "awkward": awkward_dir}
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            Replay.__init__,
            "__defaults__",
            (False, SliceConfig(longest=timedelta(hours=1), min_batches=3)),
        )
        yield side_by_side(
            lambda session, job, tables: job(session, data_dirs[tables]).toArrow()
        )


@pytest.mark.parametrize("tables", ["reset"])
@pytest.mark.parametrize(
    "job",
    [
        event_time_fallback_stream,
        validated_monitor_stream,
        levels.hourly_air_quality_index_stream,
        levels.rolling_hour_alerts_stream,
        levels.country_air_quality_stream,
        alerts.alert_rate_stream,
        alerts.reading_spikes_stream,
        alerts.alert_notifications_stream,
        sensors.sensor_sessions_stream,
        sensors.neighbour_outliers_stream,
        alert_triggered_retraining,
    ],
)
def test_pre_epoch_timestamps_are_not_dropped_as_late(request, outcomes, job, tables):
    actual = outcomes[request.node.name].result()
    time_col = next(
        name for name in actual.column_names if name.endswith(("_start", "event_ts"))
    )
    assert (
        at(PRE_EPOCH_MINUTES - 60)
        < min(actual[time_col].to_pylist())
        <= at(PRE_EPOCH_MINUTES + 5)
    )
