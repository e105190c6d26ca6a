"""Join load tests to the query metrics logged while they ran."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    try_divide,
    when,
)

from dustline.functions.times import parse_utc_time
from dustline.operators.temporal_joins import with_forward_window_sums
from dustline.plans.performance.benchmarks import (
    FAULT_RATE_COLUMNS,
    BENCHMARK_COLUMNS,
    SETTING_COLUMNS,
)
from dustline.plans.performance.runs import (
    BATCH_MEANS,
    IDLE,
    MIN_THROUGHPUT_RATIO,
    get_progress_documents,
    get_documents_with_rates,
)
from dustline.session import save, create_scratch_folder
from dustline.sources.tables import read_table

TEST_LENGTH = timedelta(minutes=5)


def compute_test_means(
    tests: DataFrame, progress: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add the batch count and mean metrics of each test's app over the five minutes after the test starts."""
    sum_exprs = {"batches": lit(1)}
    for name in BATCH_MEANS.values():
        sum_exprs |= {
            name: col(name).cast("double"),
            f"{name}_count": col(name).isNotNull().cast("int"),
        }
    totals = with_forward_window_sums(
        tests,
        progress,
        ["app_id"],
        "started_at",
        "logged_ts",
        sum_exprs,
        TEST_LENGTH,
        group_cols,
    )
    mean_exprs = (
        try_divide(name, f"{name}_count").alias(mean_col)
        for mean_col, name in BATCH_MEANS.items()
    )
    return totals.select(*tests.columns, *group_cols, "batches", *mean_exprs)


def summarize_tests(tests: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return one summary row per test and query run that logged progress during the test."""
    run_means = compute_test_means(tests, get_progress_documents(metrics), ["run_id"])
    return run_means.select(
        "test_id", "run_id", *SETTING_COLUMNS, "batches", *BATCH_MEANS
    )


def append_benchmark(summary: DataFrame, path: str) -> None:
    """Append test results to a benchmark folder as CSV files with a header, preserving existing files."""
    summary.select(*BENCHMARK_COLUMNS, col("run_id").alias("runId")).write.csv(
        path, mode="append", header=True
    )


def find_latest_idle(metrics: DataFrame, tests: DataFrame) -> DataFrame:
    """Return each app's latest idle event and latest test start, and whether the idle event is more recent."""
    idle_ts = when(col("query_state") == IDLE, parse_utc_time(col("logged_at")))
    idle_event = when(
        col("idle_ts").isNotNull(), struct("idle_ts", "metric_id", "run_id")
    )
    latest_idle_events = (
        metrics.withColumn("idle_ts", idle_ts)
        .groupBy("app_id")
        .agg(F.max(idle_event).alias("event"))
    )
    latest_tests = tests.groupBy("app_id").agg(
        F.max("started_at").alias("last_test_ts")
    )
    return latest_idle_events.join(latest_tests, "app_id", "left").select(
        "app_id",
        "event.metric_id",
        col("event.run_id").alias("query_id"),
        "event.idle_ts",
        "last_test_ts",
        coalesce(col("event.idle_ts") > col("last_test_ts"), lit(False)).alias(
            "idle_since_test"
        ),
    )


def plan_capacity(tests: DataFrame, metrics: DataFrame, target_rps: float) -> DataFrame:
    """Return each app's highest sustained rate in fault-free tests and the processors needed for ``target_rps``."""
    for rate_col in FAULT_RATE_COLUMNS:
        tests = tests.filter(col(rate_col) == 0)
    is_sustained = (col("avg_ops") > 0) & (
        col("avg_ops") >= col("avg_ips") * MIN_THROUGHPUT_RATIO
    )
    return (
        compute_test_means(
            tests.select("test_id", "app_id", "started_at"),
            get_documents_with_rates(metrics),
        )
        .groupBy("app_id")
        .agg(
            count("*").alias("tests"),
            count_if(is_sustained).alias("sustained_tests"),
            F.max(when(is_sustained, col("avg_ops"))).alias("sustained_rps"),
        )
        .withColumn("processors_needed", ceil(target_rps / col("sustained_rps")))
    )


def load_test_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Average the metrics per load test and query run, and append the results to the benchmark at ``output``."""
    tests, metrics = (
        read_table(spark, data_dir, name) for name in ("load_tests", "query_metrics")
    )
    summary = save(summarize_tests(tests, metrics))
    append_benchmark(summary, output or create_scratch_folder(spark))
    return summary


def latest_idle_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each app has finished processing its latest load test and is ready for the next."""
    return find_latest_idle(
        read_table(spark, data_dir, "query_metrics"),
        read_table(spark, data_dir, "load_tests"),
    )


def processor_capacity_plan(
    spark: SparkSession, data_dir: str, target_rps: float = 10_000.0
) -> DataFrame:
    """Estimate how many processors each app needs to handle ``target_rps`` messages per second."""
    tests, metrics = (
        read_table(spark, data_dir, name) for name in ("load_tests", "query_metrics")
    )
    return plan_capacity(tests, metrics, target_rps)
