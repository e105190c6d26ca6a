"""Streaming ingestion of the results published by the monitor."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from dustline.domain import ALERT_THRESHOLD, SERIES_KEY
from dustline.plans.air.store import STORED_REPORT_COLUMNS, HistoryStore
from dustline.sources.results import (
    REPORT_TOPIC,
    decode_results,
    get_results_with_level,
)
from dustline.sources.schemas import TABLE_SCHEMAS
from dustline.sources.stores import VersionedTable, append_once, read_current_table
from dustline.streaming.replay import Replay
from dustline.streaming.runner import StreamRun

CURRENT_LEVELS_SCHEMA = """
    sensor_id string, pollution_type string, window_start timestamp, window_end timestamp,
    pollution_level double, publish_ts timestamp, is_alert boolean, topic_offset bigint"""


def start_result_ingest(
    run: StreamRun, source: str, store: str, set_aside: str, history: str | None = None
) -> None:
    """Upsert published reports into the history store.

    Write cost scales with batch size, apart from periodic compaction of daily partitions. A new store is seeded
    from the append-only ``history`` table, if provided. Records that cannot be decoded or do not identify a window
    are written to ``set_aside`` with a ``reason``.
    """
    history_store = HistoryStore(run.spark, store)
    if history:
        history_store.seed(
            read_current_table(run.spark, history, TABLE_SCHEMAS["report_history"])
        )
    records_df = run.results(source)
    defect = col("defect")

    def upsert_batch(batch_df: DataFrame, batch_label: str) -> None:
        history_store.merge_published(batch_df.filter(defect.isNull()), batch_label)
        append_once(
            batch_df.filter(defect.isNotNull()).select(
                *records_df.columns, defect.alias("reason")
            ),
            set_aside,
            batch_label,
        )

    reports_df = decode_results(records_df, REPORT_TOPIC).withColumn(
        "payload", when(defect.isNotNull(), col("payload"))
    )
    run.start("result-ingest", reports_df, upsert_batch)


def start_current_levels(
    run: StreamRun, source: str, table: str, threshold: float = ALERT_THRESHOLD
) -> None:
    """Upsert the latest pollution level per series. Corrections to older windows never overwrite a newer window."""

    def upsert_batch(batch_df: DataFrame, batch_label: str) -> None:
        levels_table = VersionedTable(
            batch_df.sparkSession, table, CURRENT_LEVELS_SCHEMA
        )
        levels_table.upsert(
            batch_df, batch_label, SERIES_KEY, recency=["window_start", "topic_offset"]
        )

    is_alert = (col("pollution_level") > threshold).alias("is_alert")
    reports_df = get_results_with_level(run.results(source), REPORT_TOPIC).select(
        *STORED_REPORT_COLUMNS, is_alert, "topic_offset"
    )
    run.start("current-levels", reports_df, upsert_batch)


def result_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the stored result topic into the report history and return the contents of the history store."""
    replay = Replay(spark, data_dir, any_order=True)
    with replay.run() as run:
        store_path = replay.path("store")
        quarantine_path = replay.path("set_aside")
        start_result_ingest(
            run,
            replay.source("result_topic"),
            store_path,
            quarantine_path,
            replay.source("report_history"),
        )
    return HistoryStore(spark, store_path).read()


def current_levels_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored result topic and return the latest pollution level per series."""
    replay = Replay(spark, data_dir, any_order=True)
    with replay.run() as run:
        start_current_levels(run, replay.source("result_topic"), replay.path("table"))
    return (
        VersionedTable(spark, replay.path("table"), CURRENT_LEVELS_SCHEMA)
        .read()
        .drop("topic_offset")
    )
