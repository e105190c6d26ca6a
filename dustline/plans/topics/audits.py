"""Topic audits: partition skew and reconciliation of reports with alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    make_valid_utf8,
    min_by,
    octet_length,
    struct,
    when,
)

from dustline.domain import ALERT_THRESHOLD, REPORT_KEY
from dustline.sources.results import ALERT_TOPIC, REPORT_TOPIC, get_results_with_level
from dustline.sources.tables import read_table, read_topic_table


def compute_partition_loads(records: DataFrame) -> DataFrame:
    """Compute each partition's record and byte counts, most frequent key, and load relative to the mean."""
    key_stats = records.groupBy("topic_partition", "message_key").agg(
        count("*").alias("records"),
        F.sum(coalesce(octet_length("payload"), lit(0))).alias("bytes"),
    )
    keyed_record_count = when(col("message_key").isNotNull(), col("records"))
    top_key_order = when(
        keyed_record_count.isNotNull(), struct(-col("records"), "message_key")
    )
    partition_stats = key_stats.groupBy("topic_partition").agg(
        F.sum("records").alias("messages"),
        F.sum("bytes").alias("payload_bytes"),
        count("message_key").alias("distinct_keys"),
        make_valid_utf8(min_by("message_key", top_key_order).cast("string")).alias(
            "top_key"
        ),
        coalesce(F.max(keyed_record_count), lit(0)).alias("top_key_messages"),
    )
    mean_load = records.groupBy("topic_partition").count().agg(avg("count")).scalar()
    return partition_stats.withColumn("load_ratio", col("messages") / mean_load)


def reconcile_alerts(
    records: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Return windows that have a report above the threshold but no alert, or an alert but no such report."""
    is_alert = col("topic") == ALERT_TOPIC
    is_high_report = (col("topic") == REPORT_TOPIC) & (
        col("pollution_level") > threshold
    )
    window_stats = (
        get_results_with_level(records)
        .filter(is_alert | is_high_report)
        .groupBy(*REPORT_KEY)
        .agg(
            when(bool_or(is_alert), "missing_report")
            .otherwise("missing_alert")
            .alias("finding"),
            count_if(is_high_report).alias("high_reports"),
            count_if(is_alert).alias("alerts"),
            F.max("pollution_level").alias("max_level"),
            F.min("publish_ts").alias("first_publish_ts"),
        )
    )
    return window_stats.filter((col("high_reports") == 0) | (col("alerts") == 0))


def partition_load_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report load skew across the input topic's partitions and the highest-volume sensor in each."""
    return compute_partition_loads(read_table(spark, data_dir, "measurement_topic"))


def alert_report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the two output topics to find missing alerts and missing reports."""
    return reconcile_alerts(read_topic_table(spark, data_dir, "result_topic"))
