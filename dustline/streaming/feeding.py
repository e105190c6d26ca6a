"""Feed a backlog to a streaming query in chronological order, in batches of bounded size."""

import math
from collections import defaultdict
from dataclasses import dataclass
from datetime import timedelta

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, get, greatest, lit, unix_seconds

from dustline.functions.times import DAY, MINUTE, floor_time, min_timestamp
from dustline.sources.files import Location

# Target number of slices per batch and of files per core's row budget, so neither limit is exceeded by much.
_PARTS = 8


@dataclass(frozen=True)
class SliceConfig:
    """Batch limits: slices are added until ``bytes_per_core``, ``rows_per_core`` or 1/``min_batches`` of the backlog.

    The slice duration is ``longest`` if the source fits in one batch, and proportionally shorter otherwise. Dense
    slices are split further, down to one minute. The row limit is what bounds task memory: a narrow row
    takes a few bytes on disk, but hundreds in an aggregation.
    """

    bytes_per_core: int = 2**27
    longest: timedelta = DAY
    min_batches: int = 1
    rows_per_core: int = 400_000


class SliceFeeder:
    """Stages rows partitioned by time slice and moves the partitions to their query's input directory, oldest first."""

    def __init__(self, slicing: SliceConfig, num_cores: int):
        self._slicing = slicing
        self._batch_bytes = slicing.bytes_per_core * num_cores
        self._batch_rows = slicing.rows_per_core * num_cores
        self._waiting: dict[int, list[tuple[Location, Location, int]]] = defaultdict(
            list
        )
        self._total_bytes = 0

    def stage(
        self,
        df: DataFrame,
        time_col: str,
        staging_dir: Location,
        label: str,
        source_bytes: int,
    ) -> None:
        """Write a batch under ``staging_dir``, partitioned by slice. Null timestamps go in the earliest slice."""
        num_batches = max(1, math.ceil(source_bytes / self._batch_bytes))
        duration = max(1, self._slicing.longest // num_batches // MINUTE) * MINUTE
        rows_per_file = math.ceil(self._slicing.rows_per_core / _PARTS)

        def write(temp_dir: Location) -> None:
            df.persist()
            try:
                sliced_df = _with_slice(
                    df, time_col, duration, self._batch_rows / _PARTS
                ).hint("rebalance", "slice")
                sliced_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
                    "slice"
                ).parquet(temp_dir.path)
            finally:
                df.unpersist()

        staging_dir.add_once(label, write)

    def enqueue(self, staging_dir: Location, input_dir: Location) -> None:
        """Queue all slices under ``staging_dir``, including any left over from a previous run."""
        for label in staging_dir.names():
            if not (staging_dir / label).names():
                continue
            slices = staging_dir.spark.read.schema("slice bigint").parquet(
                (staging_dir / label).path
            )
            for start, row_count in slices.groupBy("slice").count().collect():
                self._waiting[start].append(
                    (
                        staging_dir / label / f"slice={start}",
                        input_dir / f"{label}-from-{start}",
                        row_count,
                    )
                )
        self._total_bytes += staging_dir.size()

    def deliver_batch(self) -> bool:
        """Move the next batch's slices to their input directories and return whether any remain queued."""
        byte_budget = min(
            self._batch_bytes, self._total_bytes / self._slicing.min_batches
        )
        row_budget = self._batch_rows
        for start in sorted(self._waiting):
            for slice_dir, target_dir, row_count in self._waiting.pop(start):
                byte_budget -= slice_dir.size()
                row_budget -= row_count
                slice_dir.rename_to(target_dir)
            if byte_budget <= 0 or row_budget <= 0:
                break
        return bool(self._waiting)


def _with_slice(
    df: DataFrame, time_col: str, duration: timedelta, target_rows: float
) -> DataFrame:
    """Add ``slice``, the slice start in epoch seconds. Slices begin every ``duration`` and about every ``target_rows``."""
    timestamp = coalesce(time_col, min_timestamp())
    start = unix_seconds(floor_time(timestamp, duration))
    num_buckets = math.ceil(df.count() / target_rows)
    if num_buckets <= 1:
        return df.withColumn("slice", start)
    minute_df = df.withColumn("_minute", unix_seconds(floor_time(timestamp, MINUTE)))
    splits = sorted(
        set(
            minute_df.approxQuantile(
                "_minute",
                [i / num_buckets for i in range(num_buckets)],
                0.1 / num_buckets,
            )
        )
    )
    bucketed_df = Bucketizer(
        splits=[-math.inf, *splits, math.inf], inputCol="_minute", outputCol="_cuts"
    ).transform(minute_df)
    bucket_start = get(lit(splits), col("_cuts").cast("int") - 1).cast("bigint")
    return bucketed_df.select(*df.columns, greatest(start, bucket_start).alias("slice"))
