"""Maintain the tables derived from report history: the history store, daily statistics and the enriched view."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_date, unix_micros

from dustline.domain import REPORT_KEY, SERIES_KEY
from dustline.functions.geo import parse_latitude, parse_longitude
from dustline.functions.numbers import parse_decimal
from dustline.functions.times import DAY, to_micros, utc_date
from dustline.operators.groups import join_summary
from dustline.plans.air.trends import compute_daily_stats
from dustline.plans.history import (
    get_latest_versions,
    read_levels,
    read_sites,
    get_latest_levels,
)
from dustline.plans.reports import compute_sliding_averages
from dustline.session import save, create_scratch_folder
from dustline.sources.messages import extract_pollution_readings
from dustline.sources.schemas import TABLE_SCHEMAS
from dustline.sources.stores import (
    VersionedTable,
    day_partition,
    distinct_days,
    new_label,
)
from dustline.sources.tables import read_measurements, read_table

STORED_REPORT_COLUMNS = (*REPORT_KEY, "window_end", "pollution_level", "publish_ts")

# Number of published report batches a daily partition can accumulate as deltas before it is compacted.
MAX_DELTAS = 30

DAILY_SCHEMA = """
    sensor_id string, pollution_type string, level_date date, windows bigint,
    mean_level double, min_level double, max_level double, alert_windows bigint"""


class HistoryStore:
    """A ``report_history`` table with one row per sensor, pollutant and window, partitioned by window start date.

    ``origin`` identifies the row's source: the append-only ``history``, the report ``topic`` or a ``backfill``.
    ``record_id`` is the topic offset, or -1 for the other origins.
    """

    SCHEMA = f"{TABLE_SCHEMAS['report_history']}, origin string"

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(
            spark, path, self.SCHEMA, day_partition("window_start")
        )

    def read(self) -> DataFrame:
        return self.table.read().select(*STORED_REPORT_COLUMNS, "origin")

    def seed(self, history: DataFrame) -> None:
        """Seed the store with the latest version of each window in ``history``, unless it already has commits."""
        if not self.table.labels():
            self.table.replace(
                self._rows(get_latest_versions(history), "history", lit(-1)), "seed"
            )

    def merge_published(self, reports: DataFrame, label: str) -> None:
        """Upsert published reports. Keeping the highest offset makes this idempotent and order-independent."""
        updates = self._rows(reports, "topic", col("topic_offset"))
        self.table.upsert(updates, label, REPORT_KEY, ["record_id"], MAX_DELTAS)

    def merge_recomputed(self, reports: DataFrame) -> None:
        """Upsert recomputed reports, one per window, unconditionally overwriting matching rows."""
        self.table.upsert(
            self._rows(reports, "backfill", lit(-1)), new_label(), REPORT_KEY
        )

    @staticmethod
    def _rows(reports: DataFrame, origin: str, record_id: Column) -> DataFrame:
        provenance = (
            record_id.cast("bigint").alias("record_id"),
            lit(origin).alias("origin"),
        )
        return reports.select(*STORED_REPORT_COLUMNS, *provenance)


def backfill(measurements: DataFrame, store: HistoryStore) -> DataFrame:
    """Recompute and upsert reports from raw measurements, returning each with its merge action and previous level.

    A report's ``publish_ts`` is the latest ingestion time of its readings, which makes reruns idempotent.
    """
    records = measurements.select(
        "record_id", "sensor_id", "event_ts", "ingest_ts", "sensordatavalues"
    ).distinct()
    reports = save(
        compute_sliding_averages(
            extract_pollution_readings(records), F.max("ingest_ts").alias("publish_ts")
        )
    )
    existing_reports = store.table.read(distinct_days(reports, store.table.day)).select(
        *REPORT_KEY,
        lit("update").alias("merge_action"),
        col("pollution_level").alias("previous_level"),
    )
    store.merge_recomputed(reports)
    return (
        reports.drop("publish_ts")
        .join(existing_reports, list(REPORT_KEY), "left")
        .fillna({"merge_action": "insert"})
    )


class DailyStatsStore:
    """Daily statistics per series, loaded incrementally from a history appended in ``publish_ts`` order.

    Each commit is labelled with its ``publish_ts`` high-water mark, so data and checkpoint update atomically.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(
            spark, path, DAILY_SCHEMA, col("level_date").cast("string")
        )

    def loaded_until(self) -> int | None:
        """Return the exclusive ``publish_ts`` high-water mark in epoch microseconds, or None if never loaded."""
        labels = self.table.labels()
        return int(labels[-1]) if labels else None

    def load(self, history: DataFrame, until: int) -> None:
        """Load reports published before ``until``, recomputing only the affected days of each series."""
        high_water_mark = self.loaded_until()
        if high_water_mark is not None and until <= high_water_mark:
            return
        snapshot = history.filter(col("publish_ts") < timestamp_micros(lit(until)))
        if high_water_mark is None:
            self.table.replace(
                compute_daily_stats(get_latest_levels(snapshot)), str(until)
            )
            return

        join_keys = [*SERIES_KEY, "level_date"]
        dated_reports = snapshot.withColumn("level_date", utc_date("window_start"))
        changed_keys = save(
            dated_reports.filter(
                col("publish_ts") >= timestamp_micros(lit(high_water_mark))
            )
            .select(*join_keys)
            .distinct()
        )
        changed_days = distinct_days(changed_keys, self.table.day)
        first_day = changed_keys.agg(F.min(unix_date("level_date"))).first()[0] or 0
        recent_reports = dated_reports.filter(
            col("window_start") >= timestamp_micros(lit(first_day * to_micros(DAY)))
        )
        recomputed_stats = compute_daily_stats(
            get_latest_levels(
                join_summary(recent_reports, changed_keys, join_keys, "left_semi")
            )
        )
        unchanged_stats = self.table.read(changed_days).join(
            changed_keys, join_keys, "left_anti"
        )
        self.table.replace(
            unchanged_stats.unionByName(recomputed_stats), str(until), changed_days
        )


def enrich_levels(
    levels: DataFrame, sites: DataFrame, sensor_types: DataFrame
) -> DataFrame:
    """Add sensor model and location to every level; coordinates are parsed once per sensor, not per level."""
    sensor_metadata = sites.join(sensor_types, "sensor_type_id", "left").select(
        "sensor_id",
        lit(True).alias("registered"),
        "type_name",
        "manufacturer",
        "location_id",
        "country",
        "indoor",
        parse_latitude(col("latitude")).alias("latitude"),
        parse_longitude(col("longitude")).alias("longitude"),
        parse_decimal(col("altitude")).alias("altitude"),
    )
    return levels.join(sensor_metadata, "sensor_id", "left").fillna(
        {"registered": False}
    )


def sliding_average_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the history store from raw measurements, including late data dropped by the monitor."""
    store = HistoryStore(spark, output or create_scratch_folder(spark))
    store.seed(read_table(spark, data_dir, "report_history"))
    return backfill(read_measurements(spark, data_dir), store)


def daily_levels_incremental(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update daily statistics, loading completed publish dates first and then the current one."""
    history = read_table(spark, data_dir, "report_history")
    store = DailyStatsStore(spark, output or create_scratch_folder(spark))
    max_publish_micros = history.agg(unix_micros(F.max("publish_ts"))).first()[0]
    if max_publish_micros is not None:
        store.load(
            history, until=max_publish_micros - max_publish_micros % to_micros(DAY)
        )
        store.load(history, until=max_publish_micros + 1)
    return store.table.read()


def enriched_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save levels enriched with sensor model and location for downstream analysis."""
    sensor_types = read_table(spark, data_dir, "sensor_types")
    return save(
        enrich_levels(
            read_levels(spark, data_dir), read_sites(spark, data_dir), sensor_types
        ),
        output,
    )
