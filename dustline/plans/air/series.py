"""Time series analysis of each sensor's pollution levels."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lag, struct

from dustline.domain import ALERT_THRESHOLD, REPORT_WINDOW_DURATION, SERIES_KEY
from dustline.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    floor_time,
    to_micros,
    micros_between,
    count_whole_periods,
)
from dustline.operators.runs import find_runs
from dustline.operators.smoothing import smooth_exponentially
from dustline.operators.timeline import with_bounded_window_columns
from dustline.plans.history import read_levels


def with_trailing_stats(levels: DataFrame, duration: timedelta = HOUR) -> DataFrame:
    """Add the rolling count, mean and maximum per series over the ``duration`` ending at each row."""

    def build_rolling_columns(window: WindowSpec) -> dict[str, Column]:
        trailing_window = window.rangeBetween(1 - to_micros(duration), 0)
        return {
            "windows": count("*").over(trailing_window),
            "rolling_mean": avg("pollution_level").over(trailing_window),
            "rolling_max": F.max("pollution_level").over(trailing_window),
        }

    return with_bounded_window_columns(
        levels, SERIES_KEY, "window_start", build_rolling_columns, before=duration
    )


def find_level_spikes(
    levels: DataFrame, factor: float = 2.0, min_rise: float = 20.0
) -> DataFrame:
    """Return levels that are at least ``factor`` times the previous level and at least ``min_rise`` above it.

    The previous window must start no more than ``REPORT_WINDOW_DURATION`` earlier.
    """

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "previous_start": lag("window_start").over(window),
            "previous_level": lag("pollution_level").over(window),
        }

    level = col("pollution_level")
    previous_level = col("previous_level")
    return (
        with_bounded_window_columns(
            levels,
            SERIES_KEY,
            "window_start",
            build_lag_columns,
            before=REPORT_WINDOW_DURATION,
        )
        .withColumn("rise", level - previous_level)
        .filter(
            micros_between("previous_start", "window_start")
            <= to_micros(REPORT_WINDOW_DURATION)
        )
        .filter((level >= previous_level * factor) & (col("rise") >= min_rise))
    )


def find_episodes(levels: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Merge each series' overlapping or adjacent alert windows into episodes."""
    level = col("pollution_level")
    episodes = find_runs(
        levels.filter(level > threshold),
        SERIES_KEY,
        ["window_start"],
        floor_time("window_start", DAY),
        lambda previous, current: micros_between(
            previous["window_start"], current["window_start"]
        )
        <= to_micros(REPORT_WINDOW_DURATION),
        {
            "episode_end": (F.max, col("window_end")),
            "level_sum": (F.sum, level),
            "peak": (F.min, struct((-level).alias("negated_level"), "window_start")),
        },
    )
    return episodes.select(
        *SERIES_KEY,
        col("first.window_start").alias("episode_start"),
        "episode_end",
        count_whole_periods(
            micros_between("first.window_start", "episode_end"), MINUTE
        ).alias("duration_minutes"),
        col("length").alias("windows"),
        (col("level_sum") / col("length")).alias("mean_level"),
        (-col("peak.negated_level")).alias("peak_level"),
        col("peak.window_start").alias("peak_start"),
    )


def rolling_hour_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored level with its trailing one-hour mean and maximum. Gaps are not filled."""
    return with_trailing_stats(read_levels(spark, data_dir))


def level_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes between consecutive windows, including those below the alert threshold."""
    return find_level_spikes(read_levels(spark, data_dir))


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate alerts repeated every five minutes into pollution episodes with a duration and peak."""
    return find_episodes(read_levels(spark, data_dir, "window_end"))


def smoothed_levels(
    spark: SparkSession, data_dir: str, weight: float = 0.2
) -> DataFrame:
    """Apply exponential smoothing to each series to reduce noise, resetting after an hour without data."""
    levels = read_levels(spark, data_dir)
    smoothed = smooth_exponentially(
        levels, SERIES_KEY, "window_start", "pollution_level", weight, HOUR
    )
    return smoothed.withColumnRenamed("smoothed", "smoothed_level")
