"""Streaming ingestion of sensor measurements."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat_ws,
    lit,
    min_by,
    struct,
    when,
)

from dustline.functions.columns import all_not_null
from dustline.functions.times import utc_hour
from dustline.sources.files import Location
from dustline.sources.messages import (
    FIRST_SCHEMA_VERSION,
    MEASUREMENT_COLUMNS,
    RECORD_COLUMNS,
    RECORD_KEY,
    decode_messages,
    is_pollutant,
    with_schema_version,
)
from dustline.sources.schemas import TABLE_SCHEMAS
from dustline.sources.stores import (
    VersionedTable,
    append_once,
    day_partition,
    distinct_days,
    read_appended,
)
from dustline.sources.tables import with_flat_ids
from dustline.sources.topics import forward_records
from dustline.streaming.replay import Replay
from dustline.streaming.runner import StreamRun

# Measurement columns plus the partition, offset and schema version of the source topic record.
INGESTED_COLUMNS = (*MEASUREMENT_COLUMNS, *RECORD_KEY, "schema_version")
INGESTED_SCHEMA = f"{TABLE_SCHEMAS['measurements']}, topic_partition int, topic_offset bigint, schema_version string"

MEASUREMENT_KEY = ("measurement_id", "sensor_id", "event_ts")
KEY_SCHEMA = (
    "measurement_id string, sensor_id string, event_ts timestamp, record_id bigint"
)
MAX_KEY_DELTAS = 30


def start_raw_ingest(run: StreamRun, source: str, table: str, quarantine: str) -> None:
    """Append every message that is a JSON object to a table of nested measurements, and quarantine the rest."""

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        append_once(
            batch_df.filter("is_object").select(*INGESTED_COLUMNS), table, batch_label
        )
        append_once(_get_malformed_records(batch_df), quarantine, batch_label)

    run.start(
        "raw-ingest",
        _decode_records(run.messages(source), needs_payload=~col("is_object")),
        write_batch,
    )


def start_version_router(
    run: StreamRun,
    source: str,
    table: str,
    deferred: str,
    quarantine: str,
    versions: Sequence[str] = (FIRST_SCHEMA_VERSION,),
) -> None:
    """Ingest messages with supported schema ``versions`` and forward other versions to the ``deferred`` topic.

    Each set of versions has its own checkpoint, so during a rollout both the old and the new job read every message.
    """
    is_supported = col("is_object") & col("schema_version").isin(*versions)

    def route_batch(batch_df: DataFrame, batch_label: str) -> None:
        append_once(
            batch_df.filter(is_supported).select(*INGESTED_COLUMNS), table, batch_label
        )
        forward_records(
            batch_df.filter(col("is_object") & ~is_supported).select(*RECORD_COLUMNS),
            deferred,
            batch_label,
        )
        append_once(_get_malformed_records(batch_df), quarantine, batch_label)

    run.start(
        f"versions-{'+'.join(sorted(versions))}",
        _decode_records(run.messages(source), needs_payload=~is_supported),
        route_batch,
    )


def start_deduplication(
    run: StreamRun, source: str, table: str, set_aside: str
) -> None:
    """Deduplicate measurements into ``table``, regardless of how often or how late they are redelivered.

    Stored keys are tracked in a hidden index partitioned by event hour, so each batch reads only the matching
    partitions. Streaming state does not grow over time, and losing the checkpoint does not create duplicates.
    Rows with a null measurement ID, sensor ID or event time cannot be deduplicated and are written to ``set_aside``.
    """
    event_day = day_partition("event_ts")
    key_columns = list(MEASUREMENT_KEY)
    has_complete_key = all_not_null(*key_columns)
    key_index = VersionedTable(
        run.spark,
        f"{table}/_keys",
        KEY_SCHEMA,
        concat_ws("T", event_day, utc_hour("event_ts")),
    )

    def upsert_batch_keys(batch_label: str) -> None:
        stored_df = with_flat_ids(
            read_appended(
                run.spark, f"{table}/{batch_label}", TABLE_SCHEMAS["measurements"]
            )
        )
        key_index.upsert(
            stored_df.select(*key_columns, "record_id"),
            batch_label,
            key_columns,
            max_deltas=MAX_KEY_DELTAS,
        )

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        valid_df = batch_df.filter(has_complete_key)
        earliest_record = min_by(
            struct(*MEASUREMENT_COLUMNS), struct("ingest_ts", "record_id")
        )
        # Filter the index with a semi join first, so a small batch does not shuffle entire hourly partitions.
        existing_keys_df = key_index.read(distinct_days(valid_df, key_index.day)).join(
            valid_df, key_columns, "left_semi"
        )
        new_df = (
            valid_df.groupBy(*key_columns)
            .agg(earliest_record.alias("delivery"))
            .join(existing_keys_df, key_columns, "left_anti")
        )
        append_once(new_df.select("delivery.*"), table, batch_label, event_day)
        upsert_batch_keys(batch_label)
        append_once(
            batch_df.filter(~has_complete_key).select(*MEASUREMENT_COLUMNS),
            set_aside,
            batch_label,
        )

    for unindexed_label in sorted(
        set(Location(run.spark, table).names()) - set(key_index.labels())
    ):
        upsert_batch_keys(
            unindexed_label
        )  # Recover from a crash between the table write and the index update.
    run.start(
        "deduplication", run.ordered(run.measurements(source), "ingest_ts"), write_batch
    )


def _decode_records(records_df: DataFrame, needs_payload: Column) -> DataFrame:
    """Decode topic records, retaining the raw payload only where ``needs_payload`` is true."""
    payload = when(needs_payload, col("payload")).alias("payload")
    return decode_messages(records_df).select(
        *INGESTED_COLUMNS, "is_object", "message_key", payload
    )


def _get_malformed_records(batch_df: DataFrame) -> DataFrame:
    return batch_df.filter(~col("is_object")).select(
        *RECORD_COLUMNS, lit("malformed").alias("reason")
    )


def raw_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stored input topic and return the main fields of each measurement in the table."""
    replay = Replay(spark, data_dir, any_order=True)
    ingested_df = replay.through(
        start_raw_ingest,
        "measurement_topic",
        INGESTED_SCHEMA,
        replay.path("quarantine"),
    )
    return ingested_df.select(
        *RECORD_KEY,
        "ingest_ts",
        "measurement_id",
        "event_ts",
        col("sensor.id").alias("sensor_id"),
        col("sensor.sensor_type.name").alias("type_name"),
        "sensor.sensor_type.manufacturer",
        col("location.id").alias("location_id"),
        "location.latitude",
        "location.longitude",
        "location.country",
        "location.indoor",
        array_size("sensordatavalues").alias("value_count"),
    )


def schema_version_routing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the stored input topic with only schema version 1 supported, and return each record's route."""
    replay = Replay(spark, data_dir, any_order=True)
    side_output_paths = (replay.path("deferred"), replay.path("rejected"))
    routes_df = replay.through(
        start_version_router, "measurement_topic", INGESTED_SCHEMA, *side_output_paths
    ).select(
        *RECORD_KEY,
        "schema_version",
        lit("processed").alias("route"),
        coalesce(array_size(F.filter("sensordatavalues", is_pollutant)), lit(0)).alias(
            "pollution_values"
        ),
    )
    for route in ("deferred", "rejected"):
        records_df = with_schema_version(
            replay.read(route, TABLE_SCHEMAS["measurement_topic"])
        )
        side_output_df = records_df.select(
            *RECORD_KEY, "schema_version", lit(route).alias("route")
        )
        routes_df = routes_df.unionByName(side_output_df, allowMissingColumns=True)
    return routes_df


def measurement_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stored measurements and return the record retained for each key."""
    replay = Replay(spark, data_dir)
    deduplicated_df = replay.through(
        start_deduplication,
        "measurements",
        TABLE_SCHEMAS["measurements"],
        replay.path("set_aside"),
    )
    return with_flat_ids(deduplicated_df).select(
        *MEASUREMENT_KEY, "record_id", "ingest_ts"
    )
