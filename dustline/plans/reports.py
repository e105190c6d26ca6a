"""Time window aggregations, including sliding averages, shared by batch and streaming queries."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count

from dustline.domain import REPORT_WINDOW_DURATION, REPORT_SLIDE_DURATION, SERIES_KEY
from dustline.functions.times import time_window

REPORT_SCHEMA = """
    sensor_id string, pollution_type string, window_start timestamp, window_end timestamp,
    readings bigint, pollution_level double"""


def report_window() -> Column:
    """Assign each row to the three sliding report windows that contain its ``event_ts``."""
    return time_window("event_ts", REPORT_WINDOW_DURATION, REPORT_SLIDE_DURATION)


def flatten_window(df: DataFrame) -> DataFrame:
    """Replace the ``window`` struct with ``window_start`` and ``window_end``, preserving column order."""
    bounds = [
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
    ]
    return df.select(
        *(
            column
            for name in df.columns
            for column in (bounds if name == "window" else [name])
        )
    )


def compute_sliding_averages(readings: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one report per series and window with the reading count, mean and any additional ``aggregates``."""
    grouped = readings.groupBy(*SERIES_KEY, report_window())
    return flatten_window(
        grouped.agg(
            count("*").alias("readings"),
            avg("reading").alias("pollution_level"),
            *aggregates
        )
    )


def aggregate_by_period(
    df: DataFrame,
    time_col: str,
    period: timedelta,
    start_col: str,
    keys: Sequence[str],
    *aggregates: Column
) -> DataFrame:
    """Aggregate per key and tumbling window, storing the window start in ``start_col``."""
    aggregated = df.groupBy(*keys, time_window(time_col, period)).agg(*aggregates)
    return aggregated.withColumn("window", col("window.start")).withColumnRenamed(
        "window", start_col
    )
