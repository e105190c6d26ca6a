"""Compare event time with ingestion time to detect time zone errors and tune watermarks for out-of-order data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    floor,
    inline,
    lit,
    struct,
    when,
)

from dustline.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    to_micros,
    micros_between,
    count_whole_periods,
)
from dustline.operators.groups import join_summary
from dustline.operators.quantiles import exact_quantiles
from dustline.operators.timeline import exclusive_running_max
from dustline.sources.tables import read_measurements

CANDIDATE_DELAYS_S = (0, 60, 120, 300, 900, 3600, 86400)
DELAY_THRESHOLD = 5 * MINUTE


def clock_offsets(measurements: DataFrame) -> DataFrame:
    """Compute each sensor's ``median_skew_s`` (event minus ingestion time) and nearest whole ``offset_hours``."""
    skew_s = (micros_between("ingest_ts", "event_ts") / 1e6).alias("skew_s")
    skews = measurements.dropna(subset=["sensor_id", "event_ts"]).select(
        "sensor_id", skew_s
    )
    medians = exact_quantiles(skews, ["sensor_id"], "skew_s", {"median_skew_s": 0.5})
    return medians.withColumn(
        "offset_hours", floor(col("median_skew_s") / 3600 + 0.5).cast("int")
    )


def estimate_clock_offsets(measurements: DataFrame) -> DataFrame:
    """Estimate each sensor's median clock skew and whole-hour offset, and count future-dated and delayed messages.

    A message is delayed if its latency exceeds five minutes after correcting for the offset. Messages are
    pre-aggregated by the largest offset at which they would be on time, so only counts are joined by sensor.
    """
    skew_micros = micros_between("ingest_ts", "event_ts")
    skews = measurements.dropna(subset=["sensor_id", "event_ts"]).select(
        "sensor_id",
        skew_micros.alias("skew"),
        count_whole_periods(skew_micros + to_micros(DELAY_THRESHOLD), HOUR).alias(
            "on_time_up_to"
        ),
    )
    message_counts = skews.groupBy("sensor_id", "on_time_up_to").agg(
        count("*").alias("messages"), count_if(col("skew") > 0).alias("future_messages")
    )
    delayed_count = when(
        col("offset_hours") > col("on_time_up_to"), col("messages")
    ).otherwise(0)
    return (
        clock_offsets(measurements)
        .join(message_counts, "sensor_id")
        .groupBy("sensor_id", "median_skew_s", "offset_hours")
        .agg(
            F.sum("messages").alias("messages"),
            F.sum("future_messages").alias("future_messages"),
            F.sum(delayed_count).alias("delayed_messages"),
        )
        .select(
            "sensor_id",
            "messages",
            "median_skew_s",
            "offset_hours",
            "future_messages",
            "delayed_messages",
        )
    )


def evaluate_watermark_delays(
    measurements: DataFrame, delays_s: Sequence[int] = CANDIDATE_DELAYS_S
) -> DataFrame:
    """Count the late messages and affected sensors for each candidate watermark delay.

    A message's lag is how far its event time is behind the maximum event time ingested before it.
    Messages whose event time is after their ingestion time are excluded.
    """
    messages = measurements.filter(col("event_ts") <= col("ingest_ts")).select(
        "sensor_id", "event_ts", "ingest_ts"
    )
    max_event_times = exclusive_running_max(
        messages, "ingest_ts", "event_ts", "newest_ts", [MINUTE, DAY]
    )
    lag_micros = micros_between("event_ts", "newest_ts")
    late_count_cols = {delay: f"late_{delay}" for delay in delays_s}
    sensor_stats = (
        join_summary(messages, max_event_times, ["ingest_ts"])
        .groupBy("sensor_id")
        .agg(
            count("*").alias("messages"),
            *(
                count_if(lag_micros > delay * 10**6).alias(late_count_cols[delay])
                for delay in late_count_cols
            ),
        )
    )
    delay_metrics = (
        struct(
            lit(delay).alias("delay_seconds"),
            coalesce(F.sum("messages"), lit(0)).alias("messages"),
            coalesce(F.sum(name), lit(0)).alias("late_messages"),
            (F.sum(name) / F.sum("messages")).alias("late_share"),
            count(when(col(name) > 0, col("sensor_id"))).alias("late_sensors"),
        )
        for delay, name in late_count_cols.items()
    )
    return sensor_stats.agg(array(*delay_metrics).alias("outcomes")).select(
        inline("outcomes")
    )


def sensor_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate clock offsets to identify sensors set to the wrong time zone."""
    return estimate_clock_offsets(read_measurements(spark, data_dir))


def watermark_delay_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many messages each watermark delay would drop, to help choose a job's allowed lateness."""
    return evaluate_watermark_delays(read_measurements(spark, data_dir))
