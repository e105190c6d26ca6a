"""Audit whether a consumer group splits the topic among its members and processes each record exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright, when

from dustline.operators.groups import broadcast_if_small
from dustline.operators.runs import find_runs
from dustline.session import save
from dustline.sources.messages import RECORD_KEY
from dustline.sources.tables import read_table

# Records are sorted in blocks of at most 2 ** BLOCK_BITS offsets, regardless of topic partition size.
BLOCK_BITS = 16


def audit_consumers(
    records: DataFrame, consumer_log: DataFrame, block_bits: int = BLOCK_BITS
) -> DataFrame:
    """Group each partition's consecutive records into maximal offset ranges with the same ``status``.

    A record is ``shared`` if multiple consumers processed it, ``repeated`` if one consumer processed it in
    multiple batches, and otherwise ``once``. A record without a log entry is ``lost`` if a later record in
    its partition has one, and otherwise ``pending``.
    Log entries for records not in the topic are ignored, and offset gaps do not split a range.
    """
    status = (
        when(F.min("consumer_id") != F.max("consumer_id"), "shared")
        .when(F.min("batch_no") != F.max("batch_no"), "repeated")
        .otherwise("once")
    )
    processed = consumer_log.groupBy(*RECORD_KEY).agg(status.alias("status"))
    ingest_aggregates = {
        "first_ingest_ts": (F.min, col("ingest_ts")),
        "last_ingest_ts": (F.max, col("ingest_ts")),
    }
    offset_ranges = find_runs(
        records.select(*RECORD_KEY, "ingest_ts")
        .join(processed, list(RECORD_KEY), "left")
        .fillna({"status": "lost"}),
        ["topic_partition"],
        ["topic_offset", "status"],
        shiftright("topic_offset", block_bits),
        lambda previous, current: previous["status"] == current["status"],
        ingest_aggregates,
    )
    # Ranges are maximal, so an unprocessed range is followed by processed records unless it ends the partition.
    end_offsets = save(
        records.groupBy("topic_partition").agg(
            F.max("topic_offset").alias("end_offset")
        )
    )
    is_pending = (col("first.status") == "lost") & (
        col("last.topic_offset") == col("end_offset")
    )
    return offset_ranges.join(
        broadcast_if_small(end_offsets), "topic_partition"
    ).select(
        "topic_partition",
        col("first.topic_offset").alias("first_offset"),
        col("last.topic_offset").alias("last_offset"),
        when(is_pending, "pending").otherwise(col("first.status")).alias("status"),
        col("length").alias("records"),
        *ingest_aggregates,
    )


def consumer_group_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the input topic's offset ranges as processed once, lost, repeated, shared or pending."""
    return audit_consumers(
        *(
            read_table(spark, data_dir, name)
            for name in ("measurement_topic", "consumer_log")
        )
    )
