"""Build forecast examples and split them chronologically to prevent test data leaking into training."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros, when

from dustline.domain import REPORT_KEY, SERIES_KEY
from dustline.functions.times import HOUR, MINUTE, to_micros, shift_time, utc_hour
from dustline.operators.timeline import with_bounded_window_columns
from dustline.plans.history import read_levels
from dustline.session import save, save_partitioned

HORIZON = HOUR
LAGS = {f"lag_{minutes}": -minutes * MINUTE for minutes in (15, 30, 60)}
TRAINING_PERCENT = 80


def with_values_at(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    value: str,
    offsets: Mapping[str, timedelta],
) -> DataFrame:
    """Add a column per offset with the key's value at that exact time offset, or null. All offsets share one shuffle."""

    def build_offset_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            name: F.max(value).over(
                window.rangeBetween(to_micros(offset), to_micros(offset))
            )
            for name, offset in offsets.items()
        }

    frame_offsets = [timedelta(0), *offsets.values()]
    return with_bounded_window_columns(
        rows,
        keys,
        time,
        build_offset_columns,
        before=-min(frame_offsets),
        after=max(frame_offsets),
    )


def with_lags_and_target(
    levels: DataFrame, lags: Mapping[str, timedelta] | None = None
) -> DataFrame:
    """Add the given lag columns and ``target_level``, the series' level one hour later. Missing values are null."""
    return with_values_at(
        levels,
        SERIES_KEY,
        "window_start",
        "pollution_level",
        {**(lags or {}), "target_level": HORIZON},
    )


def has_target() -> Column:
    return col("target_level").isNotNull()


def train_test_cutoff(examples: DataFrame, time: str = "window_start") -> Column:
    """Return a literal of the earliest timestamp with at least 80% of examples at or before it, or null for empty input.

    Examples are first counted per distinct timestamp, so the global sort handles at most one row per
    report window, regardless of the number of sensors.
    """
    cumulative_window = Window.orderBy(time)
    unbounded_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cutoff_reached = (
        F.sum("count").over(cumulative_window) * 100
        >= F.sum("count").over(unbounded_window) * TRAINING_PERCENT
    )
    counts_by_time = (
        examples.groupBy(time).count().withColumn("reached", cutoff_reached)
    )
    cutoff_micros = (
        counts_by_time.filter("reached").agg(unix_micros(F.min(time))).first()[0]
    )
    return timestamp_micros(lit(cutoff_micros).cast("bigint"))


def data_set(cut: Column, time: str = "window_start") -> Column:
    """Label a row ``test`` if it is after the cutoff, ``train`` if its target is at or before it, otherwise ``gap``."""
    return (
        when(col(time) > cut, "test")
        .when(shift_time(time, HORIZON) <= cut, "train")
        .otherwise("gap")
    )


def split_examples(levels: DataFrame) -> DataFrame:
    """Return every level that has a target, with its lags, hour of day and ``data_set`` split."""
    examples = save(with_lags_and_target(levels, LAGS).filter(has_target()))
    return examples.select(
        *REPORT_KEY,
        "pollution_level",
        *LAGS,
        utc_hour("window_start").alias("hour_of_day"),
        "target_level",
        data_set(train_test_cutoff(examples)).alias("data_set"),
    )


def forecast_examples_split(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save one-hour-ahead examples with lag features, partitioned by ``data_set``."""
    return save_partitioned(
        split_examples(read_levels(spark, data_dir)), "data_set", output
    )
