"""Throughput, stage durations and backlogs of each streaming query run, derived from logged metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    spark_partition_id,
    try_divide,
    when,
)

from dustline.functions.columns import with_column_no_pushdown
from dustline.functions.numbers import finite_or_null
from dustline.functions.times import parse_utc_time
from dustline.operators.groups import with_group_aggregates
from dustline.operators.runs import find_runs
from dustline.sources.tables import read_table

RUN_KEY = ("app_id", "run_id")
IDLE = "idle"

# Maps each run-level mean to its source column. All batches are weighted equally.
BATCH_MEANS = {
    "avg_ips": "input_rps",
    "avg_ops": "processed_rps",
    "avg_batch_duration": "batch_duration",
}

# Minimum ratio of processing rate to input rate for a processor to count as keeping up.
MIN_THROUGHPUT_RATIO = 0.95

# The stage that spans a whole batch.
WHOLE_BATCH_STAGE = "triggerExecution"


def get_progress_documents(metrics: DataFrame) -> DataFrame:
    """Return batch progress documents with a valid timestamp, parsed as ``logged_ts``. Non-finite rates become null."""
    progress = metrics.filter(col("query_state").isNull())
    return (
        with_column_no_pushdown(progress, "logged_ts", parse_utc_time(col("logged_at")))
        .filter(col("logged_ts").isNotNull())
        .withColumns(
            {
                "input_rps": finite_or_null("input_rps"),
                "processed_rps": finite_or_null("processed_rps"),
            }
        )
    )


def get_documents_with_rates(metrics: DataFrame) -> DataFrame:
    """Return progress documents with non-null input and processing rates."""
    return get_progress_documents(metrics).dropna(subset=["input_rps", "processed_rps"])


def summarize_runs(metrics: DataFrame) -> DataFrame:
    """Aggregate volume and throughput per run.

    ``weighted_ops`` is total rows divided by total batch time, so short batches cannot inflate it.
    """
    has_rows_and_duration = col("num_input_rows").isNotNull() & (
        col("batch_duration") > 0
    )
    total_rows, total_ms = (
        F.sum(when(has_rows_and_duration, col(name)))
        for name in ("num_input_rows", "batch_duration")
    )
    runs = (
        get_progress_documents(metrics)
        .groupBy(*RUN_KEY)
        .agg(
            count("*").alias("batches"),
            F.min("logged_ts").alias("first_ts"),
            F.max("logged_ts").alias("last_ts"),
            F.sum("num_input_rows").alias("input_rows"),
            *(avg(name).alias(mean_col) for mean_col, name in BATCH_MEANS.items()),
            (total_rows * 1000.0 / total_ms).alias("weighted_ops"),
        )
    )
    return with_group_aggregates(runs, ["app_id"], app_runs=count("*"))


def summarize_stage_durations(metrics: DataFrame) -> DataFrame:
    """Aggregate durations per run and stage, including each stage's share of the run's total batch time."""
    timings = metrics.filter(col("query_state").isNull()).select(
        *RUN_KEY, explode("duration_ms").alias("stage", "ms")
    )
    stages = (
        timings.filter(col("ms").isNotNull())
        .groupBy(*RUN_KEY, "stage")
        .agg(
            count("*").alias("batches"),
            F.sum("ms").alias("total_ms"),
            avg("ms").alias("avg_ms"),
            F.max("ms").alias("max_ms"),
        )
    )
    total_batch_ms = F.max(when(col("stage") == WHOLE_BATCH_STAGE, col("total_ms")))
    stages_with_total = with_group_aggregates(stages, RUN_KEY, whole_ms=total_batch_ms)
    return stages_with_total.withColumn(
        "time_share", try_divide("total_ms", "whole_ms")
    ).drop("whole_ms")


def find_backlogs(metrics: DataFrame, min_batches: int = 3) -> DataFrame:
    """Find periods of at least ``min_batches`` consecutive batches in which a run fell behind its input."""
    order_cols = ["logged_ts", "metric_id"]
    progress = get_documents_with_rates(metrics).select(
        *RUN_KEY,
        *order_cols,
        (col("processed_rps") < col("input_rps") * MIN_THROUGHPUT_RATIO).alias(
            "behind"
        ),
        (col("input_rps") - col("processed_rps")).alias("deficit"),
    )
    # Many documents can share a timestamp, so use equal-sized range partitions as blocks instead of time buckets.
    partitioned = progress.repartitionByRange(*RUN_KEY, *order_cols).withColumn(
        "block", spark_partition_id()
    )
    periods = find_runs(
        partitioned,
        RUN_KEY,
        [*order_cols, "behind"],
        col("block"),
        lambda previous, current: previous["behind"] == current["behind"],
        {"deficit": (F.sum, col("deficit"))},
        min_batches,
    )
    return periods.filter("first.behind").select(
        *RUN_KEY,
        col("first.metric_id").alias("first_metric_id"),
        col("first.logged_ts").alias("start_ts"),
        col("last.logged_ts").alias("end_ts"),
        col("length").alias("batches"),
        (col("deficit") / col("length")).alias("avg_deficit_rps"),
    )


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each query run's volume and throughput, both averaged per batch and weighted by duration."""
    return summarize_runs(read_table(spark, data_dir, "query_metrics"))


def stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each query run's batch time by stage."""
    return summarize_stage_durations(read_table(spark, data_dir, "query_metrics"))


def processor_backlog_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each query run's backlog periods with their time range, batch count and mean throughput deficit."""
    return find_backlogs(read_table(spark, data_dir, "query_metrics"))
