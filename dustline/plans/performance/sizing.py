"""Resource sizing for the monitor: streaming state size and processor utilization."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
    unix_millis,
)

from dustline.domain import DEFAULT_LATENESS, SERIES_KEY
from dustline.functions.times import (
    HOUR,
    MILLISECOND,
    MINUTE,
    floor_time,
    to_micros,
    shift_time,
)
from dustline.plans.performance.runs import RUN_KEY, get_progress_documents
from dustline.plans.reports import report_window
from dustline.sources.messages import extract_pollution_readings
from dustline.sources.tables import read_measurements, read_table


def count_open_windows(measurements: DataFrame, lateness: timedelta) -> DataFrame:
    """Count the report windows opened per ingestion hour, and the peak number open in any minute of that hour.

    A window opens when its first reading is ingested and closes ``lateness`` after its end. Readings with
    an event time after their ingestion time, or ingested after the window closes, do not open a window.
    Windows are pre-aggregated by opening and closing minute before being exploded into one row per minute.
    """
    open_time = col("opens")
    close_time = col("closes")
    window_counts = (
        extract_pollution_readings(
            measurements.filter(col("event_ts") <= col("ingest_ts"))
        )
        .groupBy(*SERIES_KEY, report_window())
        .agg(F.min("ingest_ts").alias("opens"))
        .withColumn("closes", shift_time("window.end", lateness))
        .filter(open_time < close_time)
        .groupBy(
            unix_micros(floor_time(open_time, MINUTE)).alias("opens"),
            unix_micros(close_time).alias("closes"),
        )
        .agg(count("*").alias("windows"))
    )
    is_opening_minute = (col("minute") == open_time).cast("int")
    return (
        window_counts.withColumn(
            "minute",
            explode(sequence(open_time, close_time - 1, lit(to_micros(MINUTE)))),
        )
        .groupBy("minute")
        .agg(
            F.sum(col("windows") * is_opening_minute).alias("opened"),
            F.sum("windows").alias("held"),
        )
        .groupBy(floor_time(timestamp_micros("minute"), HOUR).alias("hour_start"))
        .agg(
            F.sum("opened").alias("opened_windows"),
            F.max("held").alias("peak_open_windows"),
        )
    )


def measure_utilization(metrics: DataFrame) -> DataFrame:
    """Compute utilization per run and hour: batch processing time divided by the run's uptime in that hour.

    Uptime lasts from the start of the first batch to the end of the last; idle hours in between have zero
    utilization. Batches are deduplicated and counted in the hour they start, and their durations are split
    at hour boundaries.
    """
    start_ms = unix_millis("logged_ts")
    hourly_keys = [*RUN_KEY, "hour_start"]
    batches = (
        get_progress_documents(metrics)
        .groupBy(*RUN_KEY, start_ms.alias("began"))
        .agg(F.max(start_ms + greatest("batch_duration", lit(0))).alias("ended"))
    )
    uptime = _split_spans_by_hour(
        batches.groupBy(*RUN_KEY).agg(
            F.min("began").alias("began"), F.max("ended").alias("ended")
        )
    )
    starts_in_hour = col("began") >= unix_millis("hour_start")
    busy_time = (
        _split_spans_by_hour(batches)
        .groupBy(*hourly_keys)
        .agg(count_if(starts_in_hour).alias("batches"), F.sum("ms").alias("busy_ms"))
    )
    return (
        uptime.join(busy_time, hourly_keys, "left")
        .fillna(0, ["batches", "busy_ms"])
        .select(*hourly_keys, "batches", "busy_ms", col("ms").alias("elapsed_ms"))
        .withColumn("utilization", col("busy_ms") / col("elapsed_ms"))
    )


def _split_spans_by_hour(spans: DataFrame) -> DataFrame:
    """Explode each span from ``began`` to ``ended`` into one row per overlapping hour, with the overlap in ``ms``."""
    ms_per_hour = HOUR // MILLISECOND
    first_hour, last_hour = (
        floor(col(bound_col) / ms_per_hour) for bound_col in ("began", "ended")
    )
    hour_start_ms = col("hour") * ms_per_hour
    overlap_ms = least("ended", hour_start_ms + ms_per_hour) - greatest(
        "began", hour_start_ms
    )
    hourly_spans = spans.withColumn("hour", explode(sequence(first_hour, last_hour)))
    return hourly_spans.withColumns(
        {"hour_start": timestamp_millis(hour_start_ms), "ms": overlap_ms}
    ).filter(col("ms") > 0)


def open_window_counts(
    spark: SparkSession, data_dir: str, lateness: timedelta = DEFAULT_LATENESS
) -> DataFrame:
    """Estimate the monitor's state size for a given allowed lateness, and its growth rate without a watermark."""
    return count_open_windows(read_measurements(spark, data_dir), lateness)


def processor_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each query run's utilization, to identify over- or under-provisioned machines."""
    return measure_utilization(read_table(spark, data_dir, "query_metrics"))
