"""Sensor health monitoring: activity counts, inactivity detection and spatial outliers."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    session_window,
)

from dustline.domain import DEFAULT_LATENESS, SERIES_KEY, SILENCE_TIMEOUT
from dustline.functions.geo import MAP_CELL
from dustline.functions.times import HOUR, to_interval_string
from dustline.operators.groups import join_summary
from dustline.operators.quantiles import exact_quantiles
from dustline.plans.history import with_position, coalesce_unknown
from dustline.plans.reports import aggregate_by_period
from dustline.sources.messages import READING_COLUMNS, extract_pollution_readings
from dustline.streaming.replay import Replay
from dustline.streaming.runner import Mode, StreamRun, make_publisher

SESSION_SCHEMA = """
    sensor_id string, session_start timestamp, last_event_ts timestamp, silent_at timestamp, messages bigint"""
OUTLIER_SCHEMA = """
    sensor_id string, pollution_type string, hour_start timestamp, cell_lat int, cell_lon int,
    sensor_mean double, sensors bigint, cell_median double"""
ACTIVITY_SCHEMA = """
    hour_start timestamp, country string, messages bigint, active_sensors bigint, active_locations bigint"""

# HyperLogLog with 2^14 registers: at most 16 KB of state for a standard error of 0.8%.
SKETCH_BITS = 14


def start_sessions(
    run: StreamRun,
    source: str,
    output: str,
    silence: timedelta = SILENCE_TIMEOUT,
    lateness: timedelta = DEFAULT_LATENESS,
) -> None:
    """Sessionize messages by sensor and write each session once its inactivity gap exceeds ``silence``."""
    messages = run.measurements(source).dropna(subset=["sensor_id", "event_ts"])
    sessions = (
        run.in_event_time(
            messages.select("sensor_id", "event_ts", "ingest_ts"), lateness, silence
        )
        .groupBy("sensor_id", session_window("event_ts", to_interval_string(silence)))
        .agg(F.max("event_ts").alias("last_event_ts"), count("*").alias("messages"))
        .select(
            "sensor_id",
            col("session_window.start").alias("session_start"),
            "last_event_ts",
            col("session_window.end").alias("silent_at"),
            "messages",
        )
    )
    run.start_windows("sessions", sessions, make_publisher(output))


def start_neighbour_check(
    run: StreamRun,
    source: str,
    output: str,
    min_distance: float = 10.0,
    lateness: timedelta = DEFAULT_LATENESS,
) -> None:
    """Write hourly sensor means that deviate from their map cell's median by more than both 50% and ``min_distance``.

    Coordinates come from the message, so relocated and unregistered sensors are checked too. Cells with
    fewer than four sensors are skipped.
    """
    group_cols = [*MAP_CELL, "pollution_type", "hour_start"]

    def detect_outliers(sensor_hours: DataFrame) -> DataFrame:
        cell_stats = exact_quantiles(
            sensor_hours,
            group_cols,
            "sensor_mean",
            {"cell_median": 0.5},
            count("*").alias("sensors"),
        )
        deviation = F.abs(col("sensor_mean") - col("cell_median"))
        joined_df = join_summary(
            sensor_hours, cell_stats.filter(col("sensors") >= 4), group_cols
        )
        return joined_df.filter(
            (deviation > min_distance) & (deviation > col("cell_median") / 2)
        )

    geolocated_df = with_position(
        run.measurements(source), "location.latitude", "location.longitude"
    )
    readings = run.in_event_time(
        extract_pollution_readings(geolocated_df).select(*READING_COLUMNS, *MAP_CELL),
        lateness,
        HOUR,
    )
    mean = avg("reading").alias("sensor_mean")
    hourly_means = aggregate_by_period(
        readings, "event_ts", HOUR, "hour_start", [*SERIES_KEY, *MAP_CELL], mean
    )
    run.start_windows(
        "neighbour-check", hourly_means, make_publisher(output, detect_outliers)
    )


def start_activity(
    run: StreamRun, source: str, output: str, lateness: timedelta = DEFAULT_LATENESS
) -> None:
    """Write message counts and approximate distinct sensor and location counts per ingestion hour and country."""
    country = coalesce_unknown("location.country").alias("country")
    messages = run.measurements(source).select(
        "ingest_ts", "sensor_id", "location_id", country
    )
    hourly_activity = aggregate_by_period(
        run.watermarked(
            messages.dropna(subset=["sensor_id"]), "ingest_ts", lateness, HOUR
        ),
        "ingest_ts",
        HOUR,
        "hour_start",
        ["country"],
        count("*").alias("messages"),
        hll_sketch_estimate(hll_sketch_agg("sensor_id", SKETCH_BITS)).alias(
            "active_sensors"
        ),
        hll_sketch_estimate(hll_sketch_agg("location_id", SKETCH_BITS)).alias(
            "active_locations"
        ),
    )
    run.start_windows("activity", hourly_activity, make_publisher(output))


def sensor_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stored measurements and return the closed sensor sessions. Open sessions are excluded."""
    replay = Replay(spark, data_dir)
    with replay.run(Mode.CATCH_UP) as run:
        start_sessions(run, replay.source("measurements"), replay.path("output"))
    return replay.read("output", SESSION_SCHEMA)


def neighbour_outliers_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stored measurements and return the hourly sensor means that are far from their map cell's median."""
    return Replay(spark, data_dir).through(
        start_neighbour_check, "measurements", OUTLIER_SCHEMA
    )


def active_sensors_approx_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stored measurements and return approximate network activity per country and hour."""
    return Replay(spark, data_dir).through(
        start_activity, "measurements", ACTIVITY_SCHEMA
    )
