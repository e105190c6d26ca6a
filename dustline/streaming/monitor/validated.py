"""Monitoring job that validates input, deduplicates readings and emits each window once."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, unix_micros, when

from dustline.domain import (
    ALERT_THRESHOLD,
    DEFAULT_LATENESS,
    REPORT_WINDOW_DURATION,
    REPORT_SLIDE_DURATION,
    SERIES_KEY,
)
from dustline.functions.times import time_window
from dustline.plans.reports import REPORT_SCHEMA, flatten_window
from dustline.sources.messages import (
    RECORD_COLUMNS,
    classify_messages,
    extract_pollution_readings,
)
from dustline.sources.schemas import REQUIRED_FIELDS_SCHEMA
from dustline.sources.stores import append_once
from dustline.sources.topics import make_report_publisher
from dustline.streaming.replay import Replay
from dustline.streaming.runner import Mode, StreamRun

OUTPUT_SCHEMA = f"{REPORT_SCHEMA}, is_alert boolean"


def start_validated_monitor(
    run: StreamRun,
    source: str,
    reports: str,
    alerts: str,
    quarantine: str,
    threshold: float = ALERT_THRESHOLD,
    lateness: timedelta = DEFAULT_LATENESS,
) -> None:
    """Average valid, deduplicated readings and write each window once when it closes.

    Messages that fail schema validation are written to ``quarantine`` unchanged, with a ``reason``. Well-formed
    messages without pollutant values are skipped. An upstream query decodes each message once and forwards valid
    readings to the windowed aggregation. All state is evicted as the watermark advances.
    """
    dedup_key = [*SERIES_KEY, "measurement_id", "value_id", "reading"]
    quality_class = col("quality_class")
    is_future_dated = run.is_ahead()
    is_rejected = ~quality_class.isin("valid", "irrelevant")

    def extract_valid_readings(messages_df: DataFrame) -> DataFrame:
        return extract_pollution_readings(
            messages_df.filter(quality_class == "valid")
        ).select(*dedup_key, "event_ts", "ingest_ts")

    def quarantine_records(batch_df: DataFrame, batch_label: str) -> None:
        append_once(
            batch_df.filter(is_rejected).select(
                *RECORD_COLUMNS, quality_class.alias("reason")
            ),
            quarantine,
            batch_label,
        )
        if run.max_clock_lead is not None:
            run.set_aside_ahead(
                extract_valid_readings(batch_df.filter(is_future_dated)), batch_label
            )

    messages_df = classify_messages(run.messages(source), REQUIRED_FIELDS_SCHEMA).drop(
        "location", "sensor"
    )
    messages_df = messages_df.withColumn("payload", when(is_rejected, col("payload")))
    readings_df = run.relay(
        "checks",
        messages_df,
        "event_ts",
        lambda df: extract_valid_readings(df.filter(~is_future_dated)),
        quarantine_records,
    )
    # Unlike dropDuplicates, groupBy uses partial aggregation to collapse bursts of duplicates before the shuffle.
    deduplicated_df = (
        run.watermarked(readings_df, "event_ts", lateness)
        .groupBy(
            time_window("event_ts", REPORT_SLIDE_DURATION).alias("step"),
            unix_micros("event_ts"),
            *dedup_key,
        )
        .count()
    )
    windows_df = (
        deduplicated_df.groupBy(
            *SERIES_KEY,
            time_window("step", REPORT_WINDOW_DURATION, REPORT_SLIDE_DURATION),
        )
        .agg(count("*").alias("readings"), avg("reading").alias("pollution_level"))
        .withColumn("is_alert", col("pollution_level") > threshold)
    )
    publish = make_report_publisher(reports, alerts, col("is_alert"), as_tables=True)
    run.start_windows("windows", flatten_window(windows_df), publish)


def validated_monitor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the validated monitor over the stored input topic and return the finalized windows."""
    replay = Replay(spark, data_dir)
    with replay.run(Mode.CATCH_UP) as run:
        output_paths = map(replay.path, ("report", "alert", "quarantine"))
        start_validated_monitor(run, replay.source("measurement_topic"), *output_paths)
    return replay.read("report", OUTPUT_SCHEMA)
