"""Tests that a backlog is split into bounded micro-batches and tasks, regardless of its compression ratio."""

from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, timestamp_seconds, when

from dustline.sources.files import Location
from dustline.streaming import runner
from dustline.streaming.feeding import SliceFeeder, SliceConfig
from tests.support import at, result, rows


def feed_batches(spark, base_dir, backlog_df, slice_config):
    """Stage a backlog and yield each batch's files, using a new single-core feeder to simulate a restart."""
    staging_dir, inbox_dir = (
        Location(spark, str(base_dir / name)).make_folder()
        for name in ("staged", "inbox")
    )
    SliceFeeder(slice_config, 1).stage(backlog_df, "time", staging_dir, "backlog", 0)
    feeder = SliceFeeder(slice_config, 1)
    seen_files = set()
    has_more = True
    feeder.enqueue(staging_dir, inbox_dir)
    while has_more:
        has_more = feeder.deliver_batch()
        new_files = {
            str(path) for path in base_dir.glob("inbox/*/*.parquet")
        } - seen_files
        seen_files |= new_files
        yield new_files


def test_high_volume_hour_is_split_into_bounded_time_ordered_batches(spark, tmp_path):
    backlog_df = spark.range(1_000_000).select(
        timestamp_seconds(col("id") % 3600).alias("time")
    )
    batches = list(feed_batches(spark, tmp_path, backlog_df, SliceConfig()))
    aggregates = count("*"), F.min("time"), F.max("time")
    row_counts, min_times, max_times = zip(
        *(spark.read.parquet(*files).agg(*aggregates).first() for files in batches)
    )
    assert sum(row_counts) == 1_000_000
    assert max(row_counts) <= 500_000
    assert all(
        previous_max < next_min
        for previous_max, next_min in zip(max_times, min_times[1:])
    )
    assert (
        max(pq.read_metadata(file).num_rows for files in batches for file in files)
        <= 50_000
    )


def test_null_timestamps_come_first_and_equal_timestamps_share_a_batch(spark, tmp_path):
    epoch_seconds = when(col("id") >= 40, 60).when(col("id") >= 20, -60)
    backlog_df = spark.range(100).select(
        epoch_seconds.alias("second"), timestamp_seconds(epoch_seconds).alias("time")
    )
    batches = feed_batches(spark, tmp_path, backlog_df, SliceConfig(rows_per_core=16))
    counts_per_batch = [
        Counter(row.second for row in spark.read.parquet(*files).collect())
        for files in batches
    ]
    assert counts_per_batch == [{None: 20}, {-60: 20}, {60: 60}]


def test_shuffle_partitions_scale_with_batch_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(runner, "ROWS_PER_PARTITION", 10)
    source = str(tmp_path / "source")
    partition_counts = []
    spark.range(95).write.parquet(source)

    def record_shuffle_partitions(batch_df, label):
        partition_counts.append(
            batch_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )

    with runner.StreamRun(
        spark, str(tmp_path / "checkpoint"), runner.Mode.CATCH_UP
    ) as run:
        run.start(
            "numbers",
            spark.readStream.schema("id bigint").parquet(source),
            record_shuffle_partitions,
        )
    assert partition_counts == ["10"]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"
