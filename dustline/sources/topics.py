"""Read and write topics backed by a Kafka broker or a directory of Parquet files.

An address is ``kafka://host:9092/topic`` or a directory path. A Kafka address may list comma-separated
hosts or topics and include connector options, as in ``?startingOffsets=earliest``. Both backends expose
the same columns, so jobs work with either. Batches are written exactly once to a directory
and at least once to Kafka.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    spark_partition_id,
    split,
    struct,
    to_json,
    when,
)

from dustline.sources.files import Location
from dustline.sources.results import ALERT_TOPIC, REPORT_TOPIC, result_payload
from dustline.sources.schemas import TABLE_SCHEMAS
from dustline.sources.stores import append_once, load_parquet, read_appended
from dustline.sources.tables import repartition_records

FOLDER_TOPIC_PARTITIONS = 64

# Maps each topic type's column names to the corresponding Kafka source columns.
BROKER_COLUMNS = {
    "measurement_topic": {
        "topic_offset": "offset",
        "topic_partition": "partition",
        "message_key": "key",
        "payload": "value",
        "ingest_ts": "timestamp",
    },
    "result_topic": {
        "topic_offset": "offset",
        "topic": "topic",
        "payload": "value",
        "publish_ts": "timestamp",
    },
}

# monotonically_increasing_id() stores the row index within a partition in the low 33 bits.
_ROW_INDEX_MASK = 2**33 - 1
_MAX_OFFSET = 2**63 - 1

# Hidden topic subdirectory of empty marker files, each named after the exclusive end offset reserved by a batch.
_RESERVED_OFFSETS = "_offsets"


@dataclass(frozen=True)
class Broker:
    """Topics and connector options parsed from a ``kafka://`` address."""

    topics: str
    options: dict[str, str]

    @staticmethod
    def at(address: str) -> "Broker | None":
        """Parse a Kafka address, or return None if the address is a directory."""
        url = urlsplit(address)
        if url.scheme != "kafka":
            return None
        if not url.netloc or not url.path.strip("/"):
            raise ValueError("A broker address has the form kafka://host:port/topic")
        return Broker(
            url.path.strip("/"),
            {"kafka.bootstrap.servers": url.netloc, **dict(parse_qsl(url.query))},
        )

    def subscribe(self, spark: SparkSession, batch_limit: int | None) -> DataFrame:
        # Keying by sensor creates a hot partition; minPartitions splits it into offset ranges.
        defaults = {
            "startingOffsets": "latest",
            "minPartitions": spark.sparkContext.defaultParallelism,
        }
        if batch_limit:
            defaults["maxOffsetsPerTrigger"] = batch_limit
        return spark.readStream.load(
            format="kafka", subscribe=self.topics, **{**defaults, **self.options}
        )

    def send(self, records: DataFrame) -> None:
        records.write.save(
            format="kafka", mode="append", topic=self.topics, **self.options
        )


def stream_folder(
    spark: SparkSession,
    path: str,
    table: str,
    batch_limit: int | None = None,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Stream the Parquet files under ``path``, capping batches at ``batch_limit`` files or, if unset, ``batch_bytes``."""
    reader = spark.readStream
    if batch_limit:
        reader = reader.option("maxFilesPerTrigger", batch_limit)
    elif batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return load_parquet(reader, Location(spark, path), TABLE_SCHEMAS[table])


def stream_topic(
    spark: SparkSession,
    address: str,
    topic_type: str,
    batch_limit: int | None = None,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Stream the records of a ``measurement_topic`` or a ``result_topic``."""
    if broker := Broker.at(address):
        columns = (
            col(kafka_name).alias(name)
            for name, kafka_name in BROKER_COLUMNS[topic_type].items()
        )
        return broker.subscribe(spark, batch_limit).select(*columns)
    return repartition_records(
        stream_folder(spark, address, topic_type, batch_limit, batch_bytes)
    )


def publish_rows(df: DataFrame, address: str, label: str) -> None:
    """Append typed rows to a directory, or send them to Kafka as JSON."""
    if broker := Broker.at(address):
        broker.send(df.select(to_json(struct("*"), {"timeZone": "UTC"}).alias("value")))
    else:
        append_once(df, address, label)


def forward_records(records: DataFrame, address: str, label: str) -> None:
    """Forward input topic records to another topic, preserving keys and payloads byte for byte."""
    if broker := Broker.at(address):
        broker.send(_to_kafka_records(records))
    else:
        append_once(records, address, label)


class TopicWriter:
    """Publishes new records to one address.

    For a directory, the next offset is looked up once and cached, so the cost per batch does not grow with the topic.
    This assumes a single writer: reuse the instance, and create a new one if another writer has appended since.
    """

    def __init__(self, address: str):
        self.address = address
        self._broker = Broker.at(address)
        self._next_offset: int | None = None

    def publish_messages(self, messages: DataFrame, label: str) -> None:
        """Publish sensor messages from the ``message_key`` and ``payload`` columns."""
        if self._broker:
            self._broker.send(_to_kafka_records(messages))
        else:
            partition = pmod(F.hash("message_key"), lit(FOLDER_TOPIC_PARTITIONS)).alias(
                "topic_partition"
            )
            ingest_ts = current_timestamp().alias("ingest_ts")
            self._append(
                messages.select(partition, "message_key", "payload", ingest_ts), label
            )

    def publish_results(
        self, results: DataFrame, topic: str, label: str, extra_cols: Sequence[str] = ()
    ) -> None:
        """Publish reports or alerts as JSON. A directory also stores ``extra_cols`` so it can be queried as a table.

        Kafka records are keyed by sensor, which keeps the revisions of a window in one partition and in order.
        """
        payload = result_payload().alias("payload")
        if self._broker:
            key = col("sensor_id").cast("binary").alias("message_key")
            self._broker.send(_to_kafka_records(results.select(key, payload)))
        else:
            publish_ts = current_timestamp().alias("publish_ts")
            self._append(
                results.select(
                    lit(topic).alias("topic"), payload, publish_ts, *extra_cols
                ),
                label,
            )

    def _append(self, records: DataFrame, label: str) -> None:
        """Append records with consecutive offsets, skipping the write if this batch label already exists.

        Each partition's start offset comes from the preceding row counts, so the input must be materialized or cached.
        """
        topic_dir = Location(records.sparkSession, self.address)
        partition_id = spark_partition_id()

        def write(temp_dir: Location) -> None:
            row_counts = dict(records.groupBy(partition_id).count().collect())
            partition_sizes = [
                row_counts.get(i, 0) for i in range(max(row_counts, default=0) + 1)
            ]
            start_offsets = accumulate(
                partition_sizes,
                initial=self._take_offsets(topic_dir, sum(partition_sizes)),
            )
            bounds = split(lit(",".join(map(str, start_offsets))), ",").cast(
                "array<bigint>"
            )
            offset = get(
                bounds, partition_id
            ) + monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
            row_count_error = raise_error("The rows changed after counting.")
            validated_offset = when(
                offset < get(bounds, partition_id + 1), offset
            ).otherwise(row_count_error)
            records.select(validated_offset.alias("topic_offset"), "*").write.parquet(
                temp_dir.path
            )

        topic_dir.add_once(label, write)

    def _take_offsets(self, topic_dir: Location, count: int) -> int:
        """Reserve ``count`` offsets and return the first. A failed write leaves the reserved range unused."""
        start_offset = (
            _get_next_offset(topic_dir)
            if self._next_offset is None
            else self._next_offset
        )
        if start_offset + count > _MAX_OFFSET:
            raise OverflowError(f"{topic_dir.path} has no offsets left.")
        (topic_dir / _RESERVED_OFFSETS).add_file(str(start_offset + count))
        self._next_offset = start_offset + count
        return start_offset


def make_report_publisher(
    report_address: str, alert_address: str, is_alert: Column, as_tables: bool = False
) -> Callable[[DataFrame, str], None]:
    """Return a callback that publishes a batch's reports and alerts. ``as_tables`` also stores the batch's columns."""
    report_writer = TopicWriter(report_address)
    alert_writer = TopicWriter(alert_address)

    def publish(batch_df: DataFrame, label: str) -> None:
        extra_cols = batch_df.columns if as_tables else ()
        report_writer.publish_results(batch_df, REPORT_TOPIC, label, extra_cols)
        alert_writer.publish_results(
            batch_df.filter(is_alert), ALERT_TOPIC, label, extra_cols
        )

    return publish


def _to_kafka_records(records: DataFrame) -> DataFrame:
    return records.select(
        col("message_key").alias("key"), col("payload").alias("value")
    )


def _get_next_offset(topic_dir: Location) -> int:
    """Return the next unreserved offset, falling back to scanning the data if there are no marker files."""
    if end_offsets := (topic_dir / _RESERVED_OFFSETS).names():
        return max(map(int, end_offsets))
    if not topic_dir.names():
        return 0
    last_offset = (
        read_appended(topic_dir.spark, topic_dir.path, "topic_offset bigint")
        .agg(F.max("topic_offset"))
        .first()[0]
    )
    return 0 if last_offset is None else last_offset + 1
