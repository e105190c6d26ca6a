"""Latency from a measurement to its published report."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    avg,
    col,
    count,
    explode,
    lit,
    percentile_approx,
)

from dustline.domain import (
    POLLUTANTS,
    REPORT_WINDOW_DURATION,
    REPORT_SLIDE_DURATION,
    SERIES_KEY,
)
from dustline.functions.times import (
    HOUR,
    MILLISECOND,
    floor_time,
    micros_between,
    shift_time,
    count_whole_periods,
)
from dustline.operators.temporal_joins import asof_join, interval_join
from dustline.session import save
from dustline.sources.messages import RECORD_KEY, decode_messages
from dustline.sources.results import REPORT_TOPIC, get_complete_results
from dustline.sources.schemas import READING_FIELDS_SCHEMA
from dustline.sources.tables import read_topic_table

# As-of join tolerance: a report published more than this long after ingestion is not matched to the measurement.
MAX_WAIT = HOUR

PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def extract_latency_inputs(records: DataFrame) -> DataFrame:
    """Explode each message into one row per pollutant, dropping messages without a sensor ID or event time."""
    messages = decode_messages(records, READING_FIELDS_SCHEMA).dropna(
        subset=["sensor_id", "event_ts"]
    )
    pollutant = explode(
        array_intersect(lit(list(POLLUTANTS)), "sensordatavalues.value_type")
    )
    return messages.select(
        *RECORD_KEY,
        "sensor_id",
        pollutant.alias("pollution_type"),
        "event_ts",
        "ingest_ts",
    )


def extract_publications(records: DataFrame) -> DataFrame:
    """Return the series key, window bounds and publish time of each published report."""
    return get_complete_results(records, REPORT_TOPIC).select(
        *SERIES_KEY, "window_start", "window_end", "publish_ts"
    )


def match_latencies(
    inputs: DataFrame, publications: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Compute each input's latency to the first report after its ingestion whose window contains its event time.

    Unmatched inputs are dropped. A high-volume sensor has many inputs and many versions of each window.
    To avoid a many-to-many join, each report is exploded into the three five-minute steps of its window,
    and each input is as-of joined to the next publication for its step. Both DataFrames are read more
    than once. ``extra_keys`` are additional join keys.
    """
    series_keys = [*extra_keys, *SERIES_KEY]
    window_start = col("window_start")
    is_standard = (window_start == floor_time(window_start, REPORT_SLIDE_DURATION)) & (
        col("window_end") == shift_time(window_start, REPORT_WINDOW_DURATION)
    )
    step_starts = array(
        *(
            shift_time(window_start, step * REPORT_SLIDE_DURATION)
            for step in range(REPORT_WINDOW_DURATION // REPORT_SLIDE_DURATION)
        )
    )
    matched = _with_next_publication(
        inputs.withColumn("step", floor_time("event_ts", REPORT_SLIDE_DURATION)),
        publications.filter(is_standard).withColumn("step", explode(step_starts)),
        [*series_keys, "step"],
    ).drop("step")

    # Nonstandard windows (e.g. from a differently configured monitor) are matched individually with an interval join.
    nonstandard_reports = publications.filter(~is_standard)
    window_keys = [*series_keys, "window_start", "window_end"]
    if not nonstandard_reports.isEmpty():
        distinct_windows = nonstandard_reports.select(*window_keys).distinct()
        windowed_inputs = interval_join(
            inputs,
            distinct_windows,
            series_keys,
            "event_ts",
            "window_start",
            "window_end",
            REPORT_SLIDE_DURATION,
        )
        matched = (
            matched.union(
                _with_next_publication(
                    windowed_inputs, nonstandard_reports, window_keys
                ).select(*matched.columns)
            )
            .groupBy(*inputs.columns)
            .agg(F.min("publish_ts").alias("publish_ts"))
        )
    return matched.withColumns(
        {
            "end_to_end_ms": count_whole_periods(
                micros_between("event_ts", "publish_ts"), MILLISECOND
            ),
            "processing_ms": count_whole_periods(
                micros_between("ingest_ts", "publish_ts"), MILLISECOND
            ),
        }
    )


def _with_next_publication(
    inputs: DataFrame, publications: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    value_cols = {"publish_ts": col("publish_ts")}
    joined = asof_join(
        inputs,
        publications,
        join_keys,
        "ingest_ts",
        "publish_ts",
        value_cols,
        MAX_WAIT,
        forward=True,
    )
    return joined.filter(col("publish_ts").isNotNull())


def summarize_latencies(latencies: DataFrame) -> DataFrame:
    """Compute the exact count, mean and maximum, and approximate percentiles, per ingestion hour and latency kind."""
    unpivoted = latencies.select(
        floor_time("ingest_ts", HOUR).alias("hour_start"),
        col("end_to_end_ms").alias("end_to_end"),
        col("processing_ms").alias("processing"),
    ).unpivot("hour_start", None, "latency_kind", "ms")
    approx_percentiles = percentile_approx("ms", list(PERCENTILES.values()), 2000)
    return unpivoted.groupBy("hour_start", "latency_kind").agg(
        count("*").alias("inputs"),
        avg("ms").alias("avg_ms"),
        F.max("ms").alias("max_ms"),
        *(
            approx_percentiles[index].alias(name)
            for index, name in enumerate(PERCENTILES)
        ),
    )


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly end-to-end latency (from the sensor) and processing latency (from the broker).

    If only the end-to-end latency is high, the delay is in the network.
    """
    inputs = save(
        extract_latency_inputs(read_topic_table(spark, data_dir, "measurement_topic"))
    )
    publications = save(
        extract_publications(read_topic_table(spark, data_dir, "result_topic"))
    )
    return summarize_latencies(match_latencies(inputs, publications))
