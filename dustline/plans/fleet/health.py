"""Sensor health checks: reporting gaps, stuck levels, duplicate and late messages, and invalid values."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    exists,
    inline,
    lit,
    size,
    when,
)

from dustline.domain import REPORT_SLIDE_DURATION, SERIES_KEY, SILENCE_TIMEOUT
from dustline.functions.numbers import parse_reading
from dustline.functions.times import (
    DAY,
    floor_time,
    to_micros,
    micros_between,
    count_whole_periods,
)
from dustline.operators.runs import find_runs
from dustline.operators.timeline import with_next_time
from dustline.plans.fleet.clocks import DELAY_THRESHOLD
from dustline.plans.history import coalesce_unknown, read_levels
from dustline.sources.tables import read_measurements, read_table


def find_event_gaps(
    measurements: DataFrame, gap_threshold: timedelta = SILENCE_TIMEOUT
) -> DataFrame:
    """Return the gaps between each sensor's consecutive event times that exceed ``gap_threshold``.

    Events are pre-aggregated to the min and max timestamp per time bucket. Buckets are ``gap_threshold`` wide,
    so no qualifying gap can fall within a single bucket.
    """
    buckets = (
        measurements.dropna(subset=["sensor_id", "event_ts"])
        .groupBy("sensor_id", floor_time("event_ts", gap_threshold))
        .agg(
            F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("silent_from")
        )
    )
    gap = micros_between("silent_from", "resumed_at")
    return (
        with_next_time(buckets, ["sensor_id"], "first_ts", "resumed_at")
        .filter(gap > to_micros(gap_threshold))
        .select(
            "sensor_id",
            "silent_from",
            "resumed_at",
            count_whole_periods(gap, timedelta(seconds=1)).alias("gap_seconds"),
        )
    )


def find_stuck_runs(levels: DataFrame, min_windows: int = 12) -> DataFrame:
    """Return runs of at least ``min_windows`` consecutive windows with an identical level."""
    runs = find_runs(
        levels,
        SERIES_KEY,
        ["window_start", "window_end", "pollution_level"],
        floor_time("window_start", DAY),
        lambda previous, current: (
            previous["pollution_level"] == current["pollution_level"]
        )
        & (
            micros_between(previous["window_start"], current["window_start"])
            == to_micros(REPORT_SLIDE_DURATION)
        ),
        min_length=min_windows,
    )
    return runs.select(
        *SERIES_KEY,
        col("first.window_start").alias("run_start"),
        col("last.window_end").alias("run_end"),
        col("length").alias("windows"),
        col("first.pollution_level").alias("stuck_level"),
    )


def assess_health(measurements: DataFrame, sensors: DataFrame) -> DataFrame:
    """Return one row per registered or observed sensor, with its data quality counts and status."""
    values = col("sensordatavalues")
    has_invalid_values = (
        values.isNull()
        | (size(values) == 0)
        | exists(values, lambda e: parse_reading(e["value"]).isNull())
    )
    records = measurements.filter(col("sensor_id").isNotNull()).select(
        "record_id",
        "sensor_id",
        "measurement_id",
        "ingest_ts",
        (micros_between("event_ts", "ingest_ts") > to_micros(DELAY_THRESHOLD)).alias(
            "delayed"
        ),
        (col("event_ts").isNull() | has_invalid_values).alias("faulty"),
    )
    message_stats = (
        records.distinct()
        .groupBy("sensor_id")
        .agg(
            count("*").alias("messages"),
            (count("measurement_id") - count_distinct("measurement_id")).alias(
                "resent"
            ),
            count_if("delayed").alias("delayed"),
            count_if("faulty").alias("faulty"),
            F.max("ingest_ts").alias("last_heard"),
        )
    )
    latest_ingest_ts = measurements.agg(F.max("ingest_ts")).scalar()
    status = (
        when(col("last_heard").isNull(), "never_heard")
        .when(
            micros_between("last_heard", latest_ingest_ts) > to_micros(SILENCE_TIMEOUT),
            "silent",
        )
        .otherwise("active")
    )
    return (
        sensors.select("sensor_id", lit(True).alias("registered"))
        .join(message_stats, "sensor_id", "full")
        .fillna(
            {"registered": False, "messages": 0, "resent": 0, "delayed": 0, "faulty": 0}
        )
        .withColumn("status", status)
    )


def profile_value_types(measurements: DataFrame) -> DataFrame:
    """Compute total, null and invalid value counts and summary statistics per sensor model and value type."""
    exploded = measurements.select(
        coalesce_unknown("sensor.sensor_type.name").alias("type_name"),
        "sensor_id",
        "ingest_ts",
        inline("sensordatavalues"),
    )
    return (
        exploded.filter(col("value_type").isNotNull())
        .withColumn("reading", parse_reading(col("value")).cast("double"))
        .groupBy("type_name", "value_type")
        .agg(
            count("*").alias("value_count"),
            count_distinct("sensor_id").alias("sensors"),
            (count("*") - count("value")).alias("null_values"),
            (count("value") - count("reading")).alias("bad_values"),
            F.min("reading").alias("min_value"),
            F.max("reading").alias("max_value"),
            avg("reading").alias("avg_value"),
            F.min("ingest_ts").alias("first_seen"),
        )
    )


def sensor_silence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every period longer than 15 minutes in which a sensor sent no measurements."""
    return find_event_gaps(read_measurements(spark, data_dir))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs where a level stayed constant for an hour or more, which indicates a stuck sensor."""
    return find_stuck_runs(read_levels(spark, data_dir, "window_end"))


def sensor_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sensor's registration, status and resent, delayed and faulty message counts for maintenance."""
    return assess_health(
        read_measurements(spark, data_dir), read_table(spark, data_dir, "sensors")
    )


def measurement_kind_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the value types each sensor model sends, with data quality metrics."""
    return profile_value_types(read_measurements(spark, data_dir))
