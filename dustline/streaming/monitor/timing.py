"""Sliding-average jobs that handle missing event times, late data and early results."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    current_timestamp,
    lit,
    struct,
    when,
)

from dustline.domain import DEFAULT_LATENESS
from dustline.functions.times import utc_date
from dustline.plans.reports import REPORT_SCHEMA, compute_sliding_averages
from dustline.sources.messages import READING_COLUMNS, extract_pollution_readings
from dustline.sources.tables import read_table
from dustline.streaming.replay import Replay
from dustline.streaming.runner import StreamRun, make_publisher

FALLBACK_SCHEMA = """
    sensor_id string, pollution_type string, window_start timestamp, window_end timestamp,
    readings bigint, fallback_readings bigint, pollution_level double"""
REVISION_SCHEMA = f"batch_date date, {REPORT_SCHEMA}"


def with_fallback_event_time(measurements_df: DataFrame) -> DataFrame:
    """Fill missing ``event_ts`` from ingestion time, then processing time, and record the choice in ``time_source``."""
    event_ts, ingest_ts = (
        col(name) if name in measurements_df.columns else lit(None).cast("timestamp")
        for name in ("event_ts", "ingest_ts")
    )
    time_source = (
        when(event_ts.isNotNull(), "event")
        .when(ingest_ts.isNotNull(), "ingestion")
        .otherwise("processing")
    )
    resolved_ts = coalesce(event_ts, ingest_ts, current_timestamp())
    return measurements_df.withColumns(
        {"time_source": time_source, "event_ts": resolved_ts}
    )


def start_fallback_averages(
    run: StreamRun, source: str, output: str, lateness: timedelta = DEFAULT_LATENESS
) -> None:
    """Write sliding averages with a fallback for missing event times, and count the readings that used it."""
    timestamped_df = extract_pollution_readings(
        with_fallback_event_time(run.measurements(source))
    ).select(*READING_COLUMNS, "time_source")
    readings_df = run.in_event_time(timestamped_df, lateness)
    fallback_count = count_if(col("time_source") != "event").alias("fallback_readings")
    run.start_windows(
        "fallback-averages",
        compute_sliding_averages(readings_df, fallback_count),
        make_publisher(output),
    )


def start_closing_averages(
    run: StreamRun, source: str, output: str, lateness: timedelta = DEFAULT_LATENESS
) -> None:
    """Write each sliding average once, ``lateness`` after its window ends, and drop readings that arrive later.

    Readings with an event time after their ingestion time are quarantined first, as they would advance the watermark
    prematurely. The number of late readings is logged and recorded in the metrics table as ``late_rows``.
    """
    readings_df = run.without_fast_clocks(
        run.readings(source), col("event_ts") > col("ingest_ts")
    )
    watermarked_df = run.watermarked(readings_df, "event_ts", lateness)
    run.start_windows(
        "closing-averages",
        compute_sliding_averages(watermarked_df),
        make_publisher(output),
    )


def start_revisions(
    run: StreamRun,
    source: str,
    output: str,
    lateness: timedelta | None = None,
    complete: bool = False,
) -> None:
    """After each batch, write the running averages of the updated windows, or of all windows if ``complete`` is set.

    ``batch_date`` is the latest UTC ingestion date among the window's readings. Without ``lateness``, windows
    can be updated indefinitely, so their state is never evicted.
    """
    readings_df = run.in_event_time(
        run.readings(source), None if complete else lateness
    )
    revisions_df = compute_sliding_averages(
        readings_df, utc_date(F.max("ingest_ts")).alias("batch_date")
    )
    run.start_windows(
        "revisions",
        revisions_df,
        make_publisher(output),
        "complete" if complete else "update",
    )


def _read_pruned_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all stored measurements, selecting only the fields needed for the averages."""
    sensor = struct("sensor.id").alias("sensor")
    return read_table(spark, data_dir, "measurements").select(
        "event_ts", sensor, "sensordatavalues", "ingest_ts"
    )


def event_time_fallback_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sliding averages of the stored measurements, including those without a parseable event time."""
    return Replay(spark, data_dir).through(
        start_fallback_averages, "measurements", FALLBACK_SCHEMA
    )


def late_reading_drop_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored measurements in daily batches and return the windows finalized by a five-minute watermark."""
    replay = Replay(spark, data_dir)
    with replay.day_by_day(
        _read_pruned_measurements(spark, data_dir), metrics=replay.path("metrics")
    ) as (run, source):
        start_closing_averages(run, source, replay.path("output"))
    return replay.read("output", REPORT_SCHEMA)


def report_revisions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored measurements in daily batches and return every revision of each window."""
    replay = Replay(spark, data_dir)
    with replay.day_by_day(_read_pruned_measurements(spark, data_dir)) as (run, source):
        start_revisions(run, source, replay.path("output"))
    return replay.read("output", REVISION_SCHEMA)
