"""Main monitoring job: consumes sensor messages and publishes reports and alerts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    lit,
    max_by,
    unix_micros,
    when,
)

from dustline.domain import ALERT_THRESHOLD, POLLUTANTS, REPORT_KEY
from dustline.plans.performance.runs import get_progress_documents
from dustline.plans.reports import compute_sliding_averages
from dustline.sources.messages import (
    READING_COLUMNS,
    decode_messages,
    explode_sensor_values,
)
from dustline.sources.results import ALERT_TOPIC, REPORT_TOPIC, decode_results
from dustline.sources.schemas import READING_FIELDS_SCHEMA, TABLE_SCHEMAS
from dustline.sources.stores import append_once
from dustline.sources.tables import read_table
from dustline.sources.topics import make_report_publisher
from dustline.streaming.replay import Replay
from dustline.streaming.runner import StreamRun


def extract_unvalidated_readings(records_df: DataFrame) -> DataFrame:
    """Extract pollutant readings from messages with an event time, even if the sensor ID or numeric value is null."""
    timestamped_df = decode_messages(records_df, READING_FIELDS_SCHEMA).filter(
        col("event_ts").isNotNull()
    )
    readings_df = explode_sensor_values(timestamped_df, POLLUTANTS).withColumnRenamed(
        "value_type", "pollution_type"
    )
    return readings_df.select(*READING_COLUMNS)


def start_monitor(
    run: StreamRun,
    source: str,
    reports: str,
    alerts: str,
    threshold: float = ALERT_THRESHOLD,
    lateness: timedelta | None = None,
    complete: bool = False,
) -> None:
    """Publish each sensor's sliding 15-minute averages as reports, and those above the threshold as alerts.

    Each batch republishes the windows it updated, or all windows if ``complete`` is set. By default there is no
    watermark, so late readings are never dropped and state is never evicted; set ``lateness`` for long-running jobs.
    Both outputs share one topic read and one aggregation, so they fail together.
    """
    publish = make_report_publisher(reports, alerts, col("pollution_level") > threshold)
    readings_df = run.in_event_time(
        extract_unvalidated_readings(run.messages(source)),
        None if complete else lateness,
    )
    run.start_windows(
        "monitor",
        compute_sliding_averages(readings_df),
        publish,
        "complete" if complete else "update",
    )


def get_current_results(records_df: DataFrame) -> DataFrame:
    """Return the latest report for each window, plus its latest alert if the pollution levels still match."""
    level = col("pollution_level")
    offset = col("topic_offset")
    windows_df = (
        decode_results(records_df)
        .groupBy(*REPORT_KEY, "window_end")
        .agg(
            max_by(level, when(col("topic") == REPORT_TOPIC, offset)).alias(
                "pollution_level"
            ),
            max_by(level, when(col("topic") == ALERT_TOPIC, offset)).alias(
                "alerted_level"
            ),
        )
    )
    is_alert_active = col("alerted_level") == level
    topics = when(is_alert_active, lit([REPORT_TOPIC, ALERT_TOPIC])).otherwise(
        lit([REPORT_TOPIC])
    )
    return windows_df.select(
        explode(topics).alias("topic"), *REPORT_KEY, "window_end", "pollution_level"
    )


def report_and_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monitor over the stored input topic and return the final reports and active alerts."""
    replay = Replay(spark, data_dir, any_order=True)
    with replay.run() as run:
        output_paths = map(replay.path, ("results/report", "results/alert"))
        start_monitor(run, replay.source("measurement_topic"), *output_paths)
    return get_current_results(replay.read("results", TABLE_SCHEMAS["result_topic"]))


def query_metrics_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monitor over the stored input topic with a restart halfway, and aggregate the recorded metrics.

    If ``input_rows`` equals the topic's record count, the metrics table captured every batch of both runs.
    """
    replay = Replay(spark, data_dir, any_order=True)
    topic_df = read_table(spark, data_dir, "measurement_topic")
    ingest_micros = unix_micros("ingest_ts")
    is_first_half = (
        ingest_micros
        <= topic_df.agg(F.min(ingest_micros) / 2 + F.max(ingest_micros) / 2).scalar()
    )
    for batch_label, batch_filter in (
        ("before-restart", is_first_half),
        ("after-restart", ~is_first_half),
    ):
        append_once(topic_df.filter(batch_filter), replay.path("inbox"), batch_label)
        with replay.run(metrics=replay.path("metrics")) as run:
            start_monitor(
                run, replay.path("inbox"), replay.path("report"), replay.path("alert")
            )
    return get_progress_documents(
        replay.read("metrics", TABLE_SCHEMAS["query_metrics"])
    ).agg(
        F.sum("num_input_rows").alias("input_rows"),
        count_distinct("run_id").alias("runs"),
        count("*").alias("batches"),
        F.sum("batch_duration").alias("total_batch_ms"),
    )
