"""Schema drift detection. All other jobs ignore unknown fields, so new ones would otherwise go unnoticed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8, struct

from dustline.plans.topics.evolution import find_unknown_fields
from dustline.sources.messages import RECORD_KEY
from dustline.sources.stores import append_once, read_appended
from dustline.streaming.replay import Replay
from dustline.streaming.runner import StreamRun

NEW_FIELD_SCHEMA = "field_path string, first_seen timestamp, topic_partition int, topic_offset bigint, sender string"


def start_schema_watch(run: StreamRun, source: str, notices: str) -> None:
    """Write one notice for each field not in the schema, identifying the record in which it first appeared.

    Fields are deduplicated against the ``notices`` directory, so the job needs no streaming state.
    """
    sender = make_valid_utf8(col("message_key").cast("string")).alias("sender")
    occurrence = struct(col("ingest_ts").alias("first_seen"), *RECORD_KEY, sender)

    def publish(unknown_fields: DataFrame, label: str) -> None:
        reported_fields = read_appended(
            unknown_fields.sparkSession, notices, "field_path string"
        )
        first_occurrences = unknown_fields.groupBy("field_path").agg(
            F.min(occurrence).alias("sighting")
        )
        new_fields = first_occurrences.join(
            reported_fields, "field_path", "left_anti"
        ).select("field_path", "sighting.*")
        if not new_fields.isEmpty():
            append_once(new_fields, notices, label)

    run.start(
        "schema-watch",
        run.ordered(find_unknown_fields(run.messages(source)), "ingest_ts"),
        publish,
    )


def new_field_notices_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored input topic and return the notices for new fields."""
    return Replay(spark, data_dir).through(
        start_schema_watch, "measurement_topic", NEW_FIELD_SCHEMA
    )
