"""Replay stored tables through streaming jobs to reprocess historical data or test configurations."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from dustline.session import create_scratch_folder
from dustline.sources.files import Location
from dustline.sources.stores import day_partition, read_appended
from dustline.sources.tables import table_path
from dustline.streaming.feeding import SliceConfig
from dustline.streaming.runner import STATE_DEFAULTS, Mode, StreamRun

# Replay checkpoints are temporary, so their state files do not need checksum files.
REPLAY_DEFAULTS = STATE_DEFAULTS | {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false"
}

BATCH_BYTES_PER_CORE = 2**30


class Replay:
    """Runs a streaming job against a data directory, with scratch space for the job's checkpoint and outputs.

    Tables are unordered, so for order-sensitive jobs the rows are first sorted into slices by the job's time column.
    This prevents late data, makes future-dated rows harmless and limits state to two batches. With ``any_order``,
    the job reads the table directly. In both cases, batches are sized for the cluster regardless of table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        any_order: bool = False,
        slicing: SliceConfig = SliceConfig(),
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.any_order = any_order
        self.slicing = slicing
        self.folder = create_scratch_folder(spark)

    def source(self, table: str) -> str:
        return table_path(self.data_dir, table)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def read(self, name: str, schema: str) -> DataFrame:
        """Read the rows the job appended to ``path(name)``."""
        return read_appended(self.spark, self.path(name), schema)

    def run(self, mode: Mode = Mode.DRAIN, **run_options) -> StreamRun:
        """Create a run on this replay's checkpoint. ``any_order`` forces catch-up mode: it has no watermark to drain."""
        run_options = {
            "max_clock_lead": None,
            "in_time_order": not self.any_order,
            "slicing": self.slicing,
            **run_options,
        }
        if self.any_order:
            mode = Mode.CATCH_UP
            run_options["batch_bytes"] = (
                BATCH_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
            )
        return StreamRun(
            self.spark,
            self.path("checkpoint"),
            mode,
            defaults=REPLAY_DEFAULTS,
            **run_options,
        )

    def through(
        self, start_job: Callable[..., None], table: str, schema: str, *args, **kwargs
    ) -> DataFrame:
        """Replay a table through ``start_job(run, source, output, ...)`` and return the output rows."""
        with self.run() as run:
            start_job(run, self.source(table), self.path("output"), *args, **kwargs)
        return self.read("output", schema)

    @contextmanager
    def day_by_day(
        self, df: DataFrame, **run_options
    ) -> Iterator[tuple[StreamRun, str]]:
        """Yield a single-query run and a source path that delivers ``df`` in one batch per UTC day of ``ingest_ts``.

        A daily partition may contain any number of files. Its directory is moved into the source path once the
        previous batch completes.
        """
        staging_dir = Location(self.spark, self.path("days"))
        source_dir = Location(self.spark, self.path("inbox")).make_folder()
        df.withColumn("day", day_partition("ingest_ts")).write.partitionBy(
            "day"
        ).parquet(staging_dir.path)
        pending_partitions = iter(staging_dir.names())

        def move_next_partition() -> None:
            if partition := next(pending_partitions, None):
                (staging_dir / partition).rename_to(source_dir / partition)

        move_next_partition()
        with self.run(
            Mode.LIVE,
            in_time_order=False,
            after_batch=move_next_partition,
            **run_options,
        ) as run:
            yield run, source_dir.path
            (query,) = run.queries
            query.processAllAvailable()
            run.stop()
