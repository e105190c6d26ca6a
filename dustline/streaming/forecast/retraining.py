"""Trigger the batch training workflow whenever the stream detects a critical hour."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    lit,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from dustline.domain import (
    DEFAULT_LATENESS,
    REPORT_KEY,
    REPORT_WINDOW_DURATION,
    SERIES_KEY,
)
from dustline.functions.times import HOUR
from dustline.plans.air.critical_hours import find_critical_hours
from dustline.plans.forecast.snapshots import HistorySnapshot
from dustline.plans.forecast.workflow import train_forecast
from dustline.plans.history import read_sites
from dustline.plans.reports import aggregate_by_period
from dustline.session import scratch_scope, session_settings
from dustline.sources.files import Location
from dustline.sources.results import get_complete_results
from dustline.sources.stores import append_once
from dustline.sources.tables import read_table
from dustline.streaming.replay import Replay
from dustline.streaming.runner import StreamRun, batch_settings

RETRAINING_NOTICE_SCHEMA = """
    hour_start timestamp, alerts bigint, reports bigint, history_windows bigint,
    test_examples bigint, rmse double, result_folder string"""

# Maximum number of concurrent training workflows. Several hours can be finalized at once during catch-up.
PARALLEL_WORKFLOWS = 4

# Spark settings applied to the workflows unless already set on the session.
WORKFLOW_DEFAULTS = {
    # A stored report takes only a few bytes, so a default-sized split holds more windows than a task can aggregate.
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # A workflow reads its own tables several times, and the default timestamp encoding is slow to decode.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def start_retraining(
    run: StreamRun,
    source: str,
    notices: str,
    results: str,
    data_dir: str,
    lateness: timedelta = REPORT_WINDOW_DURATION + DEFAULT_LATENESS,
) -> None:
    """Monitor reports and alerts, retraining the forecast and writing a notice for each critical hour.

    ``source`` must contain both topics. Each hour's model is trained on the history in ``data_dir`` as of the end
    of that hour and saved in its own directory under ``results``. Nearby hours share one history snapshot, which
    stays in scratch space until the next replaces it.
    """
    snapshot: HistorySnapshot | None = None

    def process_batch(batch_df: DataFrame, label: str) -> None:
        nonlocal snapshot
        spark = batch_df.sparkSession
        critical_hours = (
            find_critical_hours(batch_df)
            .withColumn("hour_start", unix_seconds("hour_start"))
            .collect()
        )
        if not critical_hours:
            return
        history = read_table(spark, data_dir, "report_history")
        cutoffs = [
            _end(hour)
            for hour in critical_hours
            if not (Location(spark, results) / _format_hour_label(hour)).exists()
        ]

        @scratch_scope()
        def train(cutoff: int, output_dir: str) -> None:
            train_forecast(
                snapshot.advanced(history, cutoff),
                read_sites(spark, data_dir),
                output_dir,
                has_lags=True,
            )

        with session_settings(spark, _workflow_settings(history)), ThreadPoolExecutor(
            PARALLEL_WORKFLOWS
        ) as pool:
            if cutoffs and not (snapshot and snapshot.serves(history, min(cutoffs))):
                if snapshot:
                    snapshot.discard()
                snapshot = HistorySnapshot(history, min(cutoffs))
            futures = [
                pool.submit(
                    inheritable_thread_target(spark)(_retrain),
                    spark,
                    hour,
                    train,
                    results,
                    notices,
                )
                for hour in critical_hours
            ]
            for future in futures:
                future.result()

    records = get_complete_results(run.results(source)).select("topic", *REPORT_KEY)
    watermarked_df = run.watermarked(records, "window_start", lateness, HOUR)
    keyed_df = watermarked_df.withColumn("start", unix_micros("window_start"))
    deduped_df = aggregate_by_period(
        keyed_df,
        "window_start",
        HOUR,
        "hour_start",
        ["topic", *SERIES_KEY, "start"],
        count("*"),
    )
    run.start_windows("retraining", deduped_df, process_batch)


def _workflow_settings(history: DataFrame) -> dict[str, str]:
    """Return Spark settings sized for the history, which is far larger than the state the stream is partitioned for."""
    spark = history.sparkSession
    defaults = {
        key: value
        for key, value in WORKFLOW_DEFAULTS.items()
        if spark.conf.get(key, None) is None
    }
    return defaults | batch_settings(spark, history.count())


def _format_hour_label(hour: Row) -> str:
    return f"{datetime.fromtimestamp(hour.hour_start, UTC):%Y-%m-%dT%H}"


def _end(hour: Row) -> int:
    return hour.hour_start + int(HOUR.total_seconds())


def _retrain(
    spark: SparkSession,
    hour: Row,
    train: Callable[[int, str], None],
    results: str,
    notices: str,
) -> None:
    """Train the model for a critical hour and write its notice. Each step is skipped if its output already exists."""
    label = _format_hour_label(hour)
    hour_start = timestamp_seconds(lit(hour.hour_start))
    result_dir = Location(spark, results).add_once(
        label, lambda temp_dir: train(_end(hour), temp_dir.path)
    )
    notice = spark.read.parquet((result_dir / "evaluation").path).select(
        hour_start.alias("hour_start"),
        lit(hour.alerts).cast("bigint").alias("alerts"),
        lit(hour.reports).cast("bigint").alias("reports"),
        "history_windows",
        when(col("training_rows") > 0, col("rows")).otherwise(0).alias("test_examples"),
        when(col("training_rows") > 0, col("rmse")).alias("rmse"),
        lit(result_dir.path).alias("result_folder"),
    )
    append_once(notice, notices, label)


def alert_triggered_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored result topic and return each critical hour with the metrics of the training run it triggered."""
    replay = Replay(spark, data_dir)
    notices = replay.through(
        start_retraining,
        "result_topic",
        RETRAINING_NOTICE_SCHEMA,
        replay.path("results"),
        data_dir,
    )
    return notices.drop("result_folder")
