"""Event-time shifting for stateful operators, and late-row metrics.

Spark's initial watermark is the Unix epoch, so pre-1970 readings from a reset, lagging clock would be treated
as late. To avoid this, all timestamps are shifted forward before watermarking and shifted back on output.
"""

import json
from datetime import timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import call_function, date_add, lit, to_json, unix_millis
from pyspark.sql.streaming.listener import StreamingQueryProgress

from dustline.functions.times import floor_time, shift_time

# Exceeds the 1969 years before the epoch, and is a multiple of 1 through 16 days to preserve window boundaries.
EVENT_TIME_SHIFT = timedelta(days=720_720)

# Per-batch counts are exact for up to 75% of this many distinct window ends, or seven years of report windows.
_CLOSING_TIMES = 1_000_000
_OBSERVATION_NAME = "closing-times"


def moved(df: DataFrame, shift: timedelta) -> DataFrame:
    """Add ``shift``, a whole number of days, to every timestamp and date column."""
    timestamp_cols = {
        name: shift_time(name, shift)
        for name, dtype in df.dtypes
        if dtype == "timestamp"
    }
    date_cols = {
        name: date_add(name, shift.days) for name, dtype in df.dtypes if dtype == "date"
    }
    return df.withColumns(timestamp_cols | date_cols)


def observe_window_ends(
    stream: DataFrame, time_col: str, step: timedelta, observation_id: int
) -> DataFrame:
    """Add an observed metric that counts each batch's rows by their earliest window end, a multiple of ``step``."""
    window_end_ms = unix_millis(shift_time(floor_time(time_col, step), step))
    counts = call_function(
        "approx_top_k", window_end_ms, lit(_CLOSING_TIMES), lit(_CLOSING_TIMES)
    )
    return stream.observe(
        f"{_OBSERVATION_NAME}-{observation_id}", to_json(counts).alias("counts")
    )


def watermark_ms(progress: StreamingQueryProgress) -> int:
    return int(
        np.datetime64(
            progress.eventTime.get("watermark", "1970").strip("+Z"), "ms"
        ).astype(np.int64)
    )


def late_rows(progress: StreamingQueryProgress, closed_until_ms: int) -> int:
    """Count the batch's input rows, such as readings, that arrived too late for at least one of their windows.

    Spark's built-in metric is unsuitable because it counts partial aggregates, each covering any number of rows.
    """
    metrics = (
        row.counts
        for name, row in progress.observedMetrics.items()
        if name.startswith(_OBSERVATION_NAME)
    )
    counts = (
        entry
        for counts_json in metrics
        for entry in json.loads(counts_json or "[]")
        if "item" in entry
    )
    return sum(entry["count"] for entry in counts if entry["item"] <= closed_until_ms)
