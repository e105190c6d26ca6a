"""Exponential smoothing as a parallel scan.

The recurrence is linear: within a chunk of a series, the smoothed value is a weighted sum of the
chunk's values plus a decaying contribution from its seed (initial value). Chunks are therefore
summed independently, and only one row per chunk is processed sequentially.
"""

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    element_at,
    greatest,
    inline,
    lag,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from dustline.functions.numbers import clamp
from dustline.functions.times import DAY, floor_time, to_micros, micros_between

# A chunk ends before the weight of its oldest value falls below this, staying well clear of double underflow.
MIN_WEIGHT = 1e-40


def smooth_exponentially(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    alpha: float,
    max_gap: timedelta,
) -> DataFrame:
    """Add ``segment_start`` and ``smoothed``, computed as ``alpha * value + (1 - alpha) * previous_smoothed``.

    A key's first row, and any row more than ``max_gap`` after the previous one, starts a new segment
    seeded with its own value. Timestamps must be unique per key.
    """
    if not 0 < alpha < 1:
        raise ValueError("The smoothing weight must lie strictly between 0 and 1.")
    chunks = _sum_within_chunks(df, keys, time_col, value_col, alpha, max_gap)
    seed = col("_seed")
    # Clamp so that rounding error cannot push the result outside the range of its inputs.
    smoothed = clamp(
        col("_own") + col("_fade") * seed, least("_low", seed), greatest("_high", seed)
    )
    seeded = chunks.join(
        _compute_chunk_seeds(chunks, keys, time_col, value_col, max_gap),
        [*keys, "_piece"],
    )
    return seeded.select(*df.columns, "segment_start", smoothed.alias("smoothed"))


def _sum_within_chunks(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    alpha: float,
    max_gap: timedelta,
) -> DataFrame:
    """Split each key's daily rows into chunks with no gap over ``max_gap`` and compute running weighted sums.

    ``_piece`` identifies a chunk by its first timestamp.
    """
    decay = 1 - alpha
    max_rows = max(1, int(math.log(MIN_WEIGHT, decay)))
    day_window = Window.partitionBy(*keys, "_day").orderBy(time_col)
    chunk_window = Window.partitionBy(*keys, "_day", "_piece").orderBy(time_col)
    running_window = chunk_window.rowsBetween(Window.unboundedPreceding, 0)
    after_gap = micros_between(lag(time_col).over(day_window), time_col) > to_micros(
        max_gap
    )
    scale = F.pow(lit(decay), max_rows - col("_place"))
    return (
        df.withColumn("_day", floor_time(time_col, DAY))
        .withColumn(
            "_piece",
            when(
                after_gap | ((row_number().over(day_window) - 1) % max_rows == 0),
                col(time_col),
            ),
        )
        .withColumn(
            "_piece",
            F.max("_piece").over(day_window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .withColumn("_place", row_number().over(chunk_window))
        .withColumns(
            {
                "_own": F.sum(col(value_col) * alpha * scale).over(running_window)
                / scale,
                "_fade": F.pow(lit(decay), "_place"),
                "_low": F.min(value_col).over(running_window),
                "_high": F.max(value_col).over(running_window),
            }
        )
    )


def _compute_chunk_seeds(
    chunks: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    max_gap: timedelta,
) -> DataFrame:
    """Compute each chunk's segment and seed (the preceding smoothed value), in about one sequential step per day."""
    chunk_summaries = chunks.groupBy(*keys, "_day", "_piece").agg(
        F.max(time_col).alias("_end"),
        min_by(value_col, time_col).cast("double").alias("_first"),
        max_by("_own", time_col).alias("_own"),
        max_by("_fade", time_col).alias("_fade"),
    )
    key_window = Window.partitionBy(*keys).orderBy("_piece")
    continues_segment = micros_between(
        lag("_end").over(key_window), "_piece"
    ) <= to_micros(max_gap)
    segments = (
        chunk_summaries.withColumn(
            "segment_start", when(continues_segment, None).otherwise(col("_piece"))
        )
        .withColumn("segment_start", F.max("segment_start").over(key_window))
        .groupBy(*keys, "segment_start")
        .agg(
            sort_array(collect_list(struct("_piece", "_first", "_own", "_fade"))).alias(
                "_steps"
            )
        )
    )

    def append_next_seed(acc: Column, step: Column) -> Column:
        return array_append(acc, step["_own"] + step["_fade"] * element_at(acc, -1))

    steps = col("_steps")
    seeds = aggregate(
        F.slice(steps, 1, size(steps) - 1), array(steps[0]["_first"]), append_next_seed
    )
    chunk_seeds = zip_with(
        steps,
        seeds,
        lambda step, seed: struct(step["_piece"].alias("_piece"), seed.alias("_seed")),
    )
    return segments.select(*keys, "segment_start", inline(chunk_seeds))
