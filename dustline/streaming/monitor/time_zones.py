"""Monitoring job that corrects for sensor clocks set to different time zones."""

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from dustline.domain import (
    ALERT_THRESHOLD,
    DEFAULT_LATENESS,
    REPORT_WINDOW_DURATION,
    REPORT_SLIDE_DURATION,
    SERIES_KEY,
)
from dustline.functions.times import (
    HOUR,
    MINUTE,
    floor_time,
    to_micros,
    shift_time,
    time_window,
)
from dustline.operators.groups import broadcast_if_small
from dustline.plans.fleet.clocks import clock_offsets
from dustline.plans.reports import flatten_window
from dustline.sources.files import Location
from dustline.sources.messages import (
    READING_COLUMNS,
    RECORD_KEY,
    decode_messages,
    extract_pollution_readings,
)
from dustline.sources.schemas import READING_FIELDS_SCHEMA
from dustline.sources.stores import append_once, read_appended
from dustline.sources.tables import read_measurements
from dustline.sources.topics import make_report_publisher
from dustline.streaming.feeding import SliceConfig
from dustline.streaming.replay import Replay
from dustline.streaming.runner import AHEAD_OF_ARRIVAL, StreamRun

logger = logging.getLogger(__name__)

OUTPUT_SCHEMA = """
    sensor_id string, pollution_type string, window_start timestamp, window_end timestamp,
    offset_hours int, readings bigint, pollution_level double, is_alert boolean"""

TOO_LATE = "too_late"


def start_time_zone_monitor(
    run: StreamRun,
    source: str,
    reports: str,
    alerts: str,
    set_aside: str,
    data_dir: str,
    threshold: float = ALERT_THRESHOLD,
    lateness: timedelta = DEFAULT_LATENESS,
    broker_disorder: timedelta = MINUTE,
) -> None:
    """Correct event times by each sensor's clock offset, and write each sliding average once when its window closes.

    Offsets are estimated from the measurements in ``data_dir`` on the first run and stored with the checkpoint.
    A reading contributes to a window only if it arrives before the window end plus ``lateness``, so results do not
    depend on other sensors or on batch boundaries. ``broker_disorder`` is how far out of ingestion-time order the
    source may deliver records. Readings that are still future-dated after correction, or too late for all their
    windows, are written to ``set_aside`` with a ``reason``. Row counts are logged and reconciled for each batch.
    """

    def quarantine_and_reconcile(batch_df: DataFrame, batch_label: str) -> None:
        append_once(batch_df.filter(col("reason").isNotNull()), set_aside, batch_label)
        rejected_df = read_appended(
            batch_df.sparkSession, f"{set_aside}/{batch_label}", "reason string"
        )
        rejected_counts = dict(rejected_df.groupBy("reason").count().collect())
        total_count, accepted_count = batch_df.agg(
            count("*"), count_if(col("reason").isNull())
        ).first()
        logger.info(
            "%s: %d readings, %d counted, set aside %s",
            batch_label,
            total_count,
            accepted_count,
            rejected_counts,
        )
        if accepted_count + sum(rejected_counts.values()) != total_count:
            raise RuntimeError(
                f"Of {total_count} readings in {batch_label}, {accepted_count} were counted and {rejected_counts} set aside."
            )

    def select_accepted_readings(readings_df: DataFrame) -> DataFrame:
        """Return accepted readings with ``open_at``, the later of event time and ingestion time minus ``lateness``.

        A reading contributes to the windows that contain both its ``event_ts`` and its ``open_at``.
        """
        open_at = greatest("event_ts", shift_time("ingest_ts", -lateness)).alias(
            "open_at"
        )
        return readings_df.filter(col("reason").isNull()).select(
            *READING_COLUMNS, "offset_hours", open_at
        )

    corrected_df = correct_clocks(
        run.messages(source), _load_clock_offsets(run, data_dir), lateness
    )
    accepted_df = run.relay(
        "clocks",
        corrected_df,
        "ingest_ts",
        select_accepted_readings,
        quarantine_and_reconcile,
    )
    # A null-rejecting predicate would be pushed below the watermark and drop the end-of-stream marker in drain mode.
    window_contains_event = coalesce(col("window.start") <= col("event_ts"), lit(True))
    windows_df = (
        run.watermarked(accepted_df, "open_at", lateness + broker_disorder)
        .withColumn(
            "window",
            time_window("open_at", REPORT_WINDOW_DURATION, REPORT_SLIDE_DURATION),
        )
        .filter(window_contains_event)
        .groupBy(*SERIES_KEY, "window", "offset_hours")
        .agg(count("*").alias("readings"), avg("reading").alias("pollution_level"))
        .withColumn("is_alert", col("pollution_level") > threshold)
    )
    publish = make_report_publisher(reports, alerts, col("is_alert"), as_tables=True)
    run.start_windows("windows", flatten_window(windows_df), publish)


def correct_clocks(
    records_df: DataFrame, offsets_df: DataFrame, lateness: timedelta
) -> DataFrame:
    """Subtract ``offset_hours`` from each reading's ``event_ts`` and set ``reason`` if future-dated or too late."""
    corrected_ts = timestamp_micros(
        unix_micros("event_ts") - col("offset_hours") * to_micros(HOUR)
    )
    late_cutoff_ts = shift_time(
        floor_time("event_ts", REPORT_SLIDE_DURATION), REPORT_WINDOW_DURATION + lateness
    )
    ingest_ts = col("ingest_ts")
    reason = when(ingest_ts < col("event_ts"), AHEAD_OF_ARRIVAL).when(
        ingest_ts >= late_cutoff_ts, TOO_LATE
    )
    return (
        extract_pollution_readings(decode_messages(records_df, READING_FIELDS_SCHEMA))
        .select(*RECORD_KEY, *READING_COLUMNS)
        .join(offsets_df, "sensor_id", "left")
        .fillna({"offset_hours": 0})
        .withColumn("event_ts", corrected_ts)
        .withColumn("reason", reason)
    )


def _load_clock_offsets(run: StreamRun, data_dir: str) -> DataFrame:
    """Load the non-zero sensor clock offsets, computing them on first use. The result is expected to be small."""

    def write_offsets(staging_dir: Location) -> None:
        offsets_df = clock_offsets(read_measurements(run.spark, data_dir)).select(
            "sensor_id", "offset_hours"
        )
        offsets_df.filter(col("offset_hours") != 0).write.parquet(staging_dir.path)

    offsets_dir = Location(run.spark, run.checkpoint).add_once(
        "clock_offsets", write_offsets
    )
    return broadcast_if_small(run.spark.read.parquet(offsets_dir.path))


def time_zone_monitor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored input topic in ingestion order and return sliding averages over corrected event times."""
    replay = Replay(spark, data_dir, slicing=SliceConfig(longest=HOUR, min_batches=3))
    job_args = replay.path("alert"), replay.path("set_aside"), data_dir
    return replay.through(
        start_time_zone_monitor, "measurement_topic", OUTPUT_SCHEMA, *job_args
    )
