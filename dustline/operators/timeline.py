"""Time-ordered window functions that split each key into time blocks to limit partition size."""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    lag,
    lead,
    sequence,
    unix_micros,
    when,
)

from dustline.functions.times import DAY, floor_time, to_micros, count_whole_periods


def with_bounded_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    time_col: Column | str,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    before: timedelta = timedelta(0),
    after: timedelta = timedelta(0),
    block: timedelta = DAY,
) -> DataFrame:
    """Add window columns with a lookback of at most ``before`` and a lookahead of at most ``after``.

    ``build_columns`` receives a window ordered by epoch microseconds and partitioned by key and time block.
    Rows near a boundary are replicated into adjacent blocks, so a single shuffle gives the same result
    as a window over the entire key.
    """
    time_micros = col("_at")
    block_ids = sequence(
        count_whole_periods(time_micros - to_micros(after), block),
        count_whole_periods(time_micros + to_micros(before), block),
    )
    return (
        df.withColumn("_at", unix_micros(time_col))
        .withColumn("_block", explode(block_ids))
        .withColumns(
            dict(build_columns(Window.partitionBy(*keys, "_block").orderBy("_at")))
        )
        .filter(col("_block") == count_whole_periods(time_micros, block))
        .drop("_at", "_block")
    )


def with_next_time(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    output_col: str,
    block: timedelta = DAY,
) -> DataFrame:
    """Add the next timestamp for the same key, with unbounded lookahead. Timestamps must be unique per key.

    ``lead`` is computed within each time block. Only the first and last rows of each block take part
    in the window across blocks.
    """
    block_window = Window.partitionBy(*keys, "_block").orderBy(time_col)
    cross_block_window = Window.partitionBy(
        *keys, when(~col("_at_edge"), col("_block"))
    ).orderBy(time_col)
    next_time = lead(time_col).over(block_window)
    return (
        df.withColumn("_block", floor_time(time_col, block))
        .withColumns(
            {
                output_col: next_time,
                "_at_edge": next_time.isNull()
                | lag(time_col).over(block_window).isNull(),
            }
        )
        .withColumn(
            output_col, coalesce(output_col, lead(time_col).over(cross_block_window))
        )
        .drop("_block", "_at_edge")
    )


def exclusive_running_max(
    df: DataFrame,
    time_col: str,
    value_col: str,
    output_col: str,
    block_sizes: Sequence[timedelta],
) -> DataFrame:
    """Return each distinct timestamp with the maximum ``value_col`` of strictly earlier rows as ``output_col``.

    ``block_sizes`` are nested periods in ascending order. The running maximum is computed within each block,
    then recursively across blocks, so only one row per longest period needs a global sort.
    """
    max_values = df.groupBy(time_col).agg(F.max(value_col).alias(value_col))
    if not block_sizes:
        preceding_window = Window.orderBy(time_col).rowsBetween(
            Window.unboundedPreceding, -1
        )
        return max_values.select(
            time_col, F.max(value_col).over(preceding_window).alias(output_col)
        )
    max_values = max_values.withColumn("_block", floor_time(time_col, block_sizes[0]))
    preceding_window = (
        Window.partitionBy("_block")
        .orderBy(time_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_block_max = exclusive_running_max(
        max_values.select(col("_block").alias(time_col), value_col),
        time_col,
        value_col,
        output_col,
        block_sizes[1:],
    )
    return (
        max_values.withColumn(output_col, F.max(value_col).over(preceding_window))
        .join(prior_block_max.toDF("_block", "_carried"), "_block")
        .select(time_col, greatest(output_col, "_carried").alias(output_col))
    )
