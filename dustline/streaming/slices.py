"""Buffer streaming rows in state until their time slice and its surrounding context are complete."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, timestamp_micros, unix_micros

from dustline.functions.times import shift_time, time_window


def emit_finalized_slices(
    stream: DataFrame,
    time_col: str,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    slice_duration: timedelta,
    before: timedelta = timedelta(0),
    after: timedelta = timedelta(0),
    is_context: Column | None = None,
) -> DataFrame:
    """Emit a watermarked stream in time slices, each with context rows from ``before`` and ``after`` it.

    Streams do not support analytic window functions, and out-of-order input breaks row-by-row state updates.
    Instead, each slice is emitted once, complete and together with its context, so batch code can process it.

    Rows with the same keys and timestamp are combined using ``aggregates``. Each group is its own state entry,
    so a hot key is spread across all partitions. The result adds ``slice_start`` and ``in_slice``, which is
    false for context rows. ``is_context`` optionally restricts which rows are included as context.
    """

    def is_in_slice(ts: Column) -> Column:
        return (ts >= shift_time("window.start", before)) & (
            ts < shift_time("window.end", -after)
        )

    windowed_df = stream.withColumn(
        "window", time_window(time_col, before + slice_duration + after, slice_duration)
    )
    if is_context is not None:
        windowed_df = windowed_df.filter(is_context | is_in_slice(col(time_col)))
    aggregated_df = windowed_df.groupBy(
        "window", *keys, unix_micros(time_col).alias("_at")
    ).agg(*(expr.alias(name) for name, expr in aggregates.items()))
    ts = timestamp_micros("_at")
    return aggregated_df.select(
        shift_time("window.start", before).alias("slice_start"),
        *keys,
        ts.alias(time_col),
        *aggregates,
        is_in_slice(ts).alias("in_slice"),
    )
