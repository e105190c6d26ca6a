"""Streaming jobs must still match their SQL specification after a restart.

Each job receives the edge-case tables in two parts. The commit log entry of its last batch is deleted to simulate
a crash between writing and committing, so the second run also has to replay a batch.
"""

from datetime import timedelta
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from dustline.plans.air.store import HistoryStore
from dustline.sources.schemas import TABLE_SCHEMAS
from dustline.sources.stores import VersionedTable, read_appended
from dustline.sources.tables import with_flat_ids
from dustline.streaming.air import alerts, levels
from dustline.streaming.health import sensors
from dustline.streaming.health.schema import NEW_FIELD_SCHEMA, start_schema_watch
from dustline.streaming.ingest import measurements, results
from dustline.streaming.monitor import reports, time_zones
from dustline.streaming.runner import Mode, StreamRun
from tests.support import assert_same_rows, at, append_table_file, run_specification

# Exceeds the delay of any out-of-order record in the edge-case tables, whose timestamps go back to 1970.
UNBOUNDED_LATENESS = timedelta(days=30_000)


class RestartHarness:
    """Manage a streaming job's directories and run it twice, with a simulated crash in between."""

    def __init__(self, spark, tables_dir: str, work_dir: Path):
        self.spark = spark
        self.tables = tables_dir
        self.folder = work_dir

    def path(self, name: str) -> str:
        return str(self.folder / name)

    def read(self, name: str, schema: str):
        return read_appended(self.spark, self.path(name), schema)

    def run(
        self,
        start,
        first_run_filters: dict,
        *args,
        last_mode: Mode = Mode.DRAIN,
        **kwargs,
    ) -> None:
        for mode, is_first in ((Mode.CATCH_UP, True), (last_mode, False)):
            sources = [
                append_table_file(
                    self.folder,
                    name,
                    pq.read_table(f"{self.tables}/{name}.parquet").filter(
                        predicate == is_first
                    ),
                )
                for name, predicate in first_run_filters.items()
            ]
            # Disable the clock skew check, since the SQL specification includes future-dated readings.
            with StreamRun(
                self.spark, self.path("checkpoint"), mode, max_clock_lead=None
            ) as run:
                start(run, sources[0], *args, **kwargs)
            for commits_dir in self.folder.glob("checkpoint/queries/*/commits"):
                last_batch_id = max(
                    int(path.name) for path in commits_dir.glob("[0-9]*")
                )
                for name in (str(last_batch_id), f".{last_batch_id}.crc"):
                    (commits_dir / name).unlink()

    def output(self, start, first_run_filters: dict, schema: str, *args, **kwargs):
        self.run(start, first_run_filters, self.path("output"), *args, **kwargs)
        return self.read("output", schema)


def build_cutoff_filter(column: str, cutoff):
    return pc.coalesce(pc.field(column) < cutoff, pc.scalar(True))


# The cutoffs fall inside windows, sessions and lookback periods. Result topic offsets are not in time order.
EVENT_TIME_FILTERS = {"measurements": build_cutoff_filter("event_ts", at(1440 + 22))}
INGEST_TIME_FILTERS = {"measurement_topic": build_cutoff_filter("ingest_ts", at(12))}
OFFSET_FILTERS = {"result_topic": ~build_cutoff_filter("topic_offset", 4000)}


def report_and_alert_stream(trial):
    trial.run(
        reports.start_monitor,
        INGEST_TIME_FILTERS,
        trial.path("topics/report"),
        trial.path("topics/alert"),
    )
    return reports.get_current_results(
        trial.read("topics", TABLE_SCHEMAS["result_topic"])
    )


def time_zone_monitor_stream(trial):
    extra_paths = trial.path("alert"), trial.path("set_aside"), trial.tables
    windows_df = trial.output(
        time_zones.start_time_zone_monitor,
        INGEST_TIME_FILTERS,
        time_zones.OUTPUT_SCHEMA,
        *extra_paths,
    )
    assert_same_rows(
        trial.read("alert", time_zones.OUTPUT_SCHEMA), windows_df.filter("is_alert")
    )
    assert {
        row.reason for row in trial.read("set_aside", "reason string").collect()
    } == {"ahead_of_arrival", "too_late"}
    return windows_df


def hourly_air_quality_index_stream(trial):
    return trial.output(
        levels.start_air_index, EVENT_TIME_FILTERS, levels.AIR_INDEX_SCHEMA
    )


def country_air_quality_stream(trial):
    return trial.output(
        levels.start_country_levels,
        EVENT_TIME_FILTERS,
        levels.COUNTRY_SCHEMA,
        trial.tables,
    )


def reading_spikes_stream(trial):
    return trial.output(
        alerts.start_reading_spikes, EVENT_TIME_FILTERS, alerts.SPIKE_SCHEMA
    )


def alert_rate_stream(trial):
    hourly_df = trial.output(
        alerts.start_alert_rate,
        EVENT_TIME_FILTERS,
        alerts.ALERT_RATE_SCHEMA,
        trial.path("critical"),
    )
    assert_same_rows(
        trial.read("critical", alerts.ALERT_RATE_SCHEMA),
        hourly_df.filter("is_critical"),
    )
    return hourly_df


def alert_notifications_stream(trial):
    schema = alerts.NOTIFICATION_SCHEMA
    return trial.output(
        alerts.start_notifications,
        OFFSET_FILTERS,
        schema,
        trial.tables,
        lateness=UNBOUNDED_LATENESS,
    )


def sensor_sessions_stream(trial):
    return trial.output(
        sensors.start_sessions,
        EVENT_TIME_FILTERS,
        sensors.SESSION_SCHEMA,
        last_mode=Mode.CATCH_UP,
    )


def neighbour_outliers_stream(trial):
    return trial.output(
        sensors.start_neighbour_check, EVENT_TIME_FILTERS, sensors.OUTLIER_SCHEMA
    )


def new_field_notices_stream(trial):
    return trial.output(start_schema_watch, INGEST_TIME_FILTERS, NEW_FIELD_SCHEMA)


def raw_ingest_stream(trial):
    schema = "topic_partition int, topic_offset bigint, measurement_id string, event_ts timestamp"
    return trial.output(
        measurements.start_raw_ingest,
        INGEST_TIME_FILTERS,
        schema,
        trial.path("quarantine"),
    )


def measurement_dedup_stream(trial):
    filters = {"measurements": build_cutoff_filter("ingest_ts", at(1440 + 22))}
    stored_df = trial.output(
        measurements.start_deduplication,
        filters,
        TABLE_SCHEMAS["measurements"],
        trial.path("set_aside"),
    )
    return with_flat_ids(stored_df).select(
        *measurements.MEASUREMENT_KEY, "record_id", "ingest_ts"
    )


def result_ingest_stream(trial):
    store_path = trial.path("store")
    history_path = f"{trial.tables}/report_history.parquet"
    trial.run(
        results.start_result_ingest,
        OFFSET_FILTERS,
        store_path,
        trial.path("set_aside"),
        history_path,
    )
    return HistoryStore(trial.spark, store_path).read()


def current_levels_stream(trial):
    trial.run(results.start_current_levels, OFFSET_FILTERS, trial.path("table"))
    return (
        VersionedTable(trial.spark, trial.path("table"), results.CURRENT_LEVELS_SCHEMA)
        .read()
        .drop("topic_offset")
    )


@pytest.fixture(scope="module")
def outcomes(side_by_side, awkward_dir, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("restarts")
    return side_by_side(
        lambda session, story: story(
            RestartHarness(session, awkward_dir, base_dir / story.__name__)
        ).toArrow()
    )


@pytest.mark.parametrize(
    "story",
    [
        report_and_alert_stream,
        time_zone_monitor_stream,
        hourly_air_quality_index_stream,
        country_air_quality_stream,
        reading_spikes_stream,
        alert_rate_stream,
        alert_notifications_stream,
        sensor_sessions_stream,
        neighbour_outliers_stream,
        new_field_notices_stream,
        raw_ingest_stream,
        measurement_dedup_stream,
        result_ingest_stream,
        current_levels_stream,
    ],
)
def test_restart_does_not_lose_or_duplicate_rows(request, outcomes, awkward_dir, story):
    actual = outcomes[request.node.name].result()
    assert_same_rows(
        actual,
        run_specification(awkward_dir, story.__name__).select(actual.column_names),
    )
