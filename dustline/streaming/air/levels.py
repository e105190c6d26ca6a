"""Streaming aggregations of hourly pollution levels, per sensor and per country."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, greatest, when

from dustline.domain import (
    ALERT_THRESHOLD,
    DEFAULT_LATENESS,
    POLLUTANTS,
    REPORT_SLIDE_DURATION,
    SERIES_KEY,
)
from dustline.functions.air_index import DEFAULT_BREAKPOINTS, Breakpoints, air_index
from dustline.functions.times import HOUR, time_window
from dustline.plans.history import read_sites, with_country
from dustline.plans.reports import flatten_window, aggregate_by_period
from dustline.streaming.replay import Replay
from dustline.streaming.runner import StreamRun, make_publisher

AIR_INDEX_SCHEMA = """
    sensor_id string, hour_start timestamp, p1_mean double, p2_mean double, air_index double, dominant_type string"""
ROLLING_HOUR_SCHEMA = """
    sensor_id string, window_start timestamp, window_end timestamp, readings bigint,
    p1_mean double, p2_mean double, is_alert boolean"""
COUNTRY_SCHEMA = """
    country string, pollution_type string, hour_start timestamp, sensors bigint,
    mean_level double, max_level double, sensors_above bigint"""


def start_air_index(
    run: StreamRun,
    source: str,
    output: str,
    breakpoints: Breakpoints = DEFAULT_BREAKPOINTS,
    lateness: timedelta = DEFAULT_LATENESS,
) -> None:
    """Write each sensor's hourly air-quality index, the higher of its two pollutant sub-indices."""
    readings = run.in_event_time(run.readings(source), lateness, HOUR)
    hourly_means = aggregate_by_period(
        readings, "event_ts", HOUR, "hour_start", ["sensor_id"], *_pollutant_means()
    )
    hourly_index = hourly_means.withColumns(
        air_index(col("p1_mean"), col("p2_mean"), breakpoints)
    )
    run.start_windows("air-index", hourly_index, make_publisher(output))


def start_rolling_hour(
    run: StreamRun,
    source: str,
    output: str,
    threshold: float = ALERT_THRESHOLD,
    lateness: timedelta = DEFAULT_LATENESS,
) -> None:
    """Write each sensor's rolling one-hour means every five minutes, flagged if either exceeds the threshold."""
    rolling_means = (
        run.in_event_time(run.readings(source), lateness)
        .groupBy("sensor_id", time_window("event_ts", HOUR, REPORT_SLIDE_DURATION))
        .agg(count("*").alias("readings"), *_pollutant_means())
        .withColumn("is_alert", greatest("p1_mean", "p2_mean") > threshold)
    )
    run.start_windows(
        "rolling-hour", flatten_window(rolling_means), make_publisher(output)
    )


def start_country_levels(
    run: StreamRun,
    source: str,
    output: str,
    data_dir: str,
    threshold: float = ALERT_THRESHOLD,
    lateness: timedelta = DEFAULT_LATENESS,
) -> None:
    """Write hourly outdoor levels per country, weighting sensors equally regardless of reporting frequency.

    All sensor means for an hour are finalized in the same micro-batch, so the rollup is stateless.
    The sensor registry in ``data_dir`` is reloaded for each batch.
    """

    def aggregate_by_country(sensor_hours: DataFrame) -> DataFrame:
        sites = read_sites(sensor_hours.sparkSession, data_dir)
        return (
            with_country(sensor_hours, sites, "indoor")
            .filter("indoor IS NOT TRUE")
            .groupBy("country", "pollution_type", "hour_start")
            .agg(
                count("*").alias("sensors"),
                avg("level").alias("mean_level"),
                F.max("level").alias("max_level"),
                count_if(col("level") > threshold).alias("sensors_above"),
            )
        )

    readings = run.in_event_time(run.readings(source), lateness, HOUR)
    hourly_means = aggregate_by_period(
        readings,
        "event_ts",
        HOUR,
        "hour_start",
        SERIES_KEY,
        avg("reading").alias("level"),
    )
    run.start_windows(
        "country-levels", hourly_means, make_publisher(output, aggregate_by_country)
    )


def _pollutant_means() -> list[Column]:
    return [
        avg(when(col("pollution_type") == pollutant, col("reading"))).alias(
            f"{pollutant.lower()}_mean"
        )
        for pollutant in POLLUTANTS
    ]


def hourly_air_quality_index_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stored measurements and return the air-quality index per sensor and hour."""
    return Replay(spark, data_dir).through(
        start_air_index, "measurements", AIR_INDEX_SCHEMA
    )


def rolling_hour_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stored measurements and return rolling one-hour means, flagged where pollution is sustained."""
    return Replay(spark, data_dir).through(
        start_rolling_hour, "measurements", ROLLING_HOUR_SCHEMA
    )


def country_air_quality_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stored measurements and return hourly outdoor levels per country."""
    return Replay(spark, data_dir).through(
        start_country_levels, "measurements", COUNTRY_SCHEMA, data_dir
    )
