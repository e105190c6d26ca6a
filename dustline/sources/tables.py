"""Readers for a data directory that stores each table as a file or folder named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, row_number

from dustline.sources.schemas import TABLE_SCHEMAS
from dustline.sources.stores import read_current_table

REPARTITION_RECORDS_CONF = "spark.dustline.spreadRecords"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Also supports tables that a job appends or upserts to."""
    return read_current_table(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def read_topic_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a stored topic, repartitioning it for payload decoding if configured."""
    return repartition_records(read_table(spark, data_dir, name))


def read_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw measurements, adding ``sensor_id`` and ``location_id`` as top-level columns."""
    return with_flat_ids(read_table(spark, data_dir, "measurements"))


def with_flat_ids(measurements: DataFrame) -> DataFrame:
    return measurements.withColumns(
        {"sensor_id": col("sensor.id"), "location_id": col("location.id")}
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as rows of ``file_name``, 1-based ``line_no`` and ``line_text``.

    Large files are read in splits. Lines are numbered per split, then offset by the line count of earlier splits.
    """
    split_key = ["file_name", "split_start"]
    lines = spark.read.text(path).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("order"),
        col("value").alias("line_text"),
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    offsets = (
        lines.groupBy(*split_key)
        .count()
        .select(*split_key, (cumulative_count - col("count")).alias("earlier"))
    )
    line_no = col("earlier") + row_number().over(
        Window.partitionBy(*split_key).orderBy("order")
    )
    return lines.join(offsets, split_key).select(
        "file_name", line_no.alias("line_no"), "line_text"
    )


def repartition_records(
    records: DataFrame, partition_col: str = "topic_offset"
) -> DataFrame:
    """Repartition records across all cores before decoding, if the session enables ``REPARTITION_RECORDS_CONF``.

    This helps when the input has fewer splits than there are cores, since decoding costs more than the shuffle.
    """
    spark = records.sparkSession
    if spark.conf.get(REPARTITION_RECORDS_CONF, "false").lower() != "true":
        return records
    return records.repartition(spark.sparkContext.defaultParallelism, partition_col)
