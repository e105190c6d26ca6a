"""Real-time alerting on reading spikes, pollution onsets and hours with a critical alert rate."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lag,
    lit,
    min_by,
    unix_micros,
)

from dustline.domain import (
    ALERT_THRESHOLD,
    DEFAULT_LATENESS,
    REPORT_KEY,
    REPORT_WINDOW_DURATION,
    REPORT_SLIDE_DURATION,
    SERIES_KEY,
)
from dustline.functions.times import HOUR, to_micros, micros_between
from dustline.plans.air.critical_hours import is_critical
from dustline.plans.history import read_sites
from dustline.plans.reports import aggregate_by_period, report_window
from dustline.sources.results import ALERT_TOPIC, get_results_with_level
from dustline.sources.topics import publish_rows
from dustline.streaming.replay import Replay
from dustline.streaming.runner import StreamRun, make_publisher
from dustline.streaming.slices import emit_finalized_slices

SPIKE_SCHEMA = """
    sensor_id string, pollution_type string, event_ts timestamp, reading double,
    baseline_points bigint, baseline_mean double"""
ALERT_RATE_SCHEMA = """
    hour_start timestamp, reports bigint, alerts bigint, alerting_sensors bigint,
    alert_rate double, is_critical boolean"""
NOTIFICATION_SCHEMA = """
    sensor_id string, pollution_type string, window_start timestamp, pollution_level double,
    location_id bigint, country string, latitude string, longitude string"""

SPIKE_BASELINE = timedelta(minutes=15)
MIN_BASELINE_POINTS = 3


def start_reading_spikes(
    run: StreamRun,
    source: str,
    output: str,
    factor: float = 3.0,
    min_rise: float = 20.0,
    every: timedelta = REPORT_SLIDE_DURATION,
    lateness: timedelta = DEFAULT_LATENESS,
) -> None:
    """Write readings above both ``factor`` times the sensor's trailing 15-minute mean and that mean plus ``min_rise``.

    Readings with the same timestamp are deduplicated to their maximum, which limits even the busiest sensor
    to one point per timestamp and pollutant. ``every`` sets how often points are checked and does not affect
    the result.
    """

    def detect_spikes(points: DataFrame) -> DataFrame:
        series_window = Window.partitionBy("slice_start", *SERIES_KEY).orderBy("at")
        baseline = series_window.rangeBetween(-to_micros(SPIKE_BASELINE), -1)
        reading = col("reading")
        mean = col("baseline_mean")
        baseline_stats = {
            "baseline_points": count("*").over(baseline),
            "baseline_mean": avg(reading).over(baseline),
        }
        return (
            points.withColumn("at", unix_micros("event_ts"))
            .withColumns(baseline_stats)
            .filter(col("in_slice") & (col("baseline_points") >= MIN_BASELINE_POINTS))
            .filter((reading > mean * factor) & (reading > mean + min_rise))
            .drop("slice_start", "in_slice", "at")
        )

    readings = run.in_event_time(run.readings(source), lateness, every)
    max_reading = {"reading": F.max("reading").cast("double")}
    points = emit_finalized_slices(
        readings, "event_ts", SERIES_KEY, max_reading, every, before=SPIKE_BASELINE
    )
    run.start_windows("reading-spikes", points, make_publisher(output, detect_spikes))


def start_alert_rate(
    run: StreamRun,
    source: str,
    output: str,
    critical: str,
    threshold: float = ALERT_THRESHOLD,
    lateness: timedelta = DEFAULT_LATENESS,
) -> None:
    """Write the hourly ratio of alerts to reports, and also write critical hours to ``critical``.

    Each report is counted once, with its final mean, in the hour in which its window ends.
    """

    def publish(sensor_hours: DataFrame, label: str) -> None:
        hourly_rates = (
            sensor_hours.groupBy("hour_start")
            .agg(
                F.sum("reports").alias("reports"),
                F.sum("alerts").alias("alerts"),
                count_if(col("alerts") > 0).alias("alerting_sensors"),
            )
            .withColumns(
                {
                    "alert_rate": col("alerts") / col("reports"),
                    "is_critical": is_critical(),
                }
            )
        )
        publish_rows(hourly_rates, output, label)
        publish_rows(hourly_rates.filter("is_critical"), critical, label)

    readings = run.in_event_time(run.readings(source), lateness)
    reports = readings.groupBy(*SERIES_KEY, report_window().alias("span")).agg(
        avg("reading").alias("level")
    )
    counts = (
        count("*").alias("reports"),
        count_if(col("level") > threshold).alias("alerts"),
    )
    run.start_windows(
        "alert-rate",
        aggregate_by_period(
            reports, "span", HOUR, "hour_start", ["sensor_id"], *counts
        ),
        publish,
    )


def start_notifications(
    run: StreamRun,
    source: str,
    outbox: str,
    data_dir: str,
    quiet_period: timedelta = timedelta(minutes=30),
    every: timedelta = REPORT_SLIDE_DURATION,
    lateness: timedelta = REPORT_WINDOW_DURATION + DEFAULT_LATENESS,
) -> None:
    """Write a notification, enriched with the sensor's location, for each alert after an alert-free ``quiet_period``.

    Event time is the start of the alert's window. An alert can be raised until its window closes,
    so the default ``lateness`` includes the window duration.
    """

    def build_notifications(alerts: DataFrame) -> DataFrame:
        prev_start = lag("window_start").over(
            Window.partitionBy("slice_start", *SERIES_KEY).orderBy("window_start")
        )
        is_onset = coalesce(
            micros_between(prev_start, "window_start") > to_micros(quiet_period),
            lit(True),
        )
        return (
            alerts.withColumn("is_onset", is_onset)
            .filter(col("in_slice") & col("is_onset"))
            .join(read_sites(alerts.sparkSession, data_dir), "sensor_id", "left")
            .select(
                *REPORT_KEY,
                "pollution_level",
                "location_id",
                "country",
                "latitude",
                "longitude"
            )
        )

    alert_records = get_results_with_level(run.results(source), ALERT_TOPIC).select(
        *REPORT_KEY, "pollution_level", "topic_offset"
    )
    watermarked_alerts = run.watermarked(alert_records, "window_start", lateness, every)
    first_level = {"pollution_level": min_by("pollution_level", "topic_offset")}
    alerts = emit_finalized_slices(
        watermarked_alerts,
        "window_start",
        SERIES_KEY,
        first_level,
        every,
        before=quiet_period,
    )
    run.start_windows(
        "notifications", alerts, make_publisher(outbox, build_notifications)
    )


def reading_spikes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stored measurements and return the spikes. Checks run hourly, since latency does not matter in a replay."""
    return Replay(spark, data_dir).through(
        start_reading_spikes, "measurements", SPIKE_SCHEMA, every=HOUR
    )


def alert_rate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stored measurements and return the hourly alert rates."""
    replay = Replay(spark, data_dir)
    return replay.through(
        start_alert_rate, "measurements", ALERT_RATE_SCHEMA, replay.path("critical")
    )


def alert_notifications_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored alert topic and return the notifications that citizens would have received."""
    return Replay(spark, data_dir).through(
        start_notifications, "result_topic", NOTIFICATION_SCHEMA, data_dir
    )
