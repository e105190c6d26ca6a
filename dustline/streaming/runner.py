"""Shared streaming job lifecycle: checkpoints, triggers, watermarks and micro-batch publishing."""

import itertools
import math
from collections.abc import Callable, Mapping
from dataclasses import KW_ONLY, dataclass, field
from datetime import timedelta
from enum import StrEnum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery

from dustline.domain import REPORT_SLIDE_DURATION
from dustline.functions.times import (
    MINUTE,
    max_timestamp,
    to_interval_string,
    shift_time,
)
from dustline.session import scratch_scope, session_settings
from dustline.sources.files import Location
from dustline.sources.messages import (
    MEASUREMENT_COLUMNS,
    READING_COLUMNS,
    decode_messages,
    extract_pollution_readings,
)
from dustline.sources.stores import append_once, new_label
from dustline.sources.tables import with_flat_ids
from dustline.sources.topics import Broker, publish_rows, stream_folder, stream_topic
from dustline.streaming.event_time import EVENT_TIME_SHIFT, observe_window_ends, moved
from dustline.streaming.feeding import SliceFeeder, SliceConfig
from dustline.streaming.listener import ProgressRecorder

# Applied to a query unless already set on the session. Keep state off-heap, disable state row counting
# (which costs a lookup per write), and merge a hot sensor's session windows before the shuffle.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# Target rows per shuffle partition. A window emits all its rows at once, so output batches can be arbitrarily large.
ROWS_PER_PARTITION = 200_000

AHEAD_OF_ARRIVAL = "ahead_of_arrival"

Publisher = Callable[[DataFrame, str], None]


def make_publisher(
    address: str, transform: Callable[[DataFrame], DataFrame] | None = None
) -> Publisher:
    """Build the ``publish`` callback for a single-sink query, optionally applying ``transform`` to each batch."""
    return lambda batch_df, label: publish_rows(
        transform(batch_df) if transform else batch_df, address, label
    )


class Mode(StrEnum):
    """Controls when a run terminates."""

    LIVE = "live"
    """Run until stopped."""
    CATCH_UP = "catch-up"
    """Process the input available at startup, then stop. Open windows stay in state for the next run."""
    DRAIN = "drain"
    """Final run for a source that has ended: process the remaining input and close every window."""


@dataclass
class StreamRun:
    """Context manager for one run of a job's streaming queries. Awaits their termination on exit.

    A later run with the same ``checkpoint`` resumes where this one stopped. ``batch_limit`` caps the files or
    broker records per batch, and ``batch_bytes`` caps the total file size; remaining input is deferred to
    later batches. ``metrics`` is a table that receives one document per progress or idle event.

    A single fast sensor clock would advance the watermark and make all other sensors' data late. Watermarked jobs
    therefore quarantine rows whose event time is more than ``max_clock_lead`` ahead of their ingestion time, writing
    them with a ``reason`` to ``fast_clocks`` (by default, a checkpoint subdirectory of that name). With
    ``in_time_order``, a backlog is first sorted into time slices, so none of it is late regardless of input order.
    """

    spark: SparkSession
    checkpoint: str
    mode: Mode = Mode.LIVE
    interval: timedelta = timedelta(0)
    batch_limit: int | None = None
    batch_bytes: int | None = None
    max_clock_lead: timedelta | None = MINUTE
    fast_clocks: str | None = None
    metrics: str | None = None
    app_id: int = 0
    _: KW_ONLY
    in_time_order: bool = False
    slicing: SliceConfig = SliceConfig()
    defaults: Mapping[str, str] = field(default_factory=STATE_DEFAULTS.copy)
    after_batch: Callable[[], None] | None = None
    queries: list[StreamingQuery] = field(default_factory=list, init=False)

    def __enter__(self) -> "StreamRun":
        root = Location(self.spark, self.checkpoint)
        self._end_mark = (root / "end").make_folder()
        if self.mode == Mode.DRAIN:
            self.batch_limit = self.batch_bytes = None
        elif self._end_mark.names():
            raise ValueError(
                f"{self.checkpoint} was drained, so all further input would be late. Use a new one."
            )

        self._feeder = SliceFeeder(
            self.slicing, self.spark.sparkContext.defaultParallelism
        )
        self._sources: list[str] = []
        self._relayed: list[DataFrame] = []
        self._fed_queries: list[StreamingQuery] = []
        self._watermarks = itertools.count()

        # Batch IDs start at 0 for every checkpoint. The writer ID keeps batch labels unique across checkpoints.
        writer_dir, self._head_start = root / "writer", root / "head_start"
        if not writer_dir.names():
            self._head_start.add_file(str(EVENT_TIME_SHIFT.days))
            writer_dir.add_file(new_label())
        self._writer = writer_dir.names()[0]
        self._recorder = ProgressRecorder(
            self.spark, self._writer, self.metrics, self.app_id
        )
        self.spark.streams.addListener(self._recorder)
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        try:
            if error_type is None:
                self._await_queries()
                self._deliver()
        finally:
            self.stop()
            try:
                self._recorder.finish()
            finally:
                self.spark.streams.removeListener(self._recorder)

    def messages(self, address: str) -> DataFrame:
        """Stream records from the input topic."""
        self._sources.append(address)
        return stream_topic(
            self.spark, address, "measurement_topic", self.batch_limit, self.batch_bytes
        )

    def results(self, address: str) -> DataFrame:
        """Stream records from the report topic, the alert topic or both."""
        self._sources.append(address)
        return stream_topic(
            self.spark, address, "result_topic", self.batch_limit, self.batch_bytes
        )

    def table(self, path: str, name: str) -> DataFrame:
        """Stream the rows appended to a stored table."""
        self._sources.append(path)
        return stream_folder(self.spark, path, name, self.batch_limit, self.batch_bytes)

    def measurements(self, address: str) -> DataFrame:
        """Stream typed measurements, either read from a table or decoded from a broker's input topic."""
        if Broker.at(address):
            decoded_df = decode_messages(self.messages(address)).filter("is_object")
            return decoded_df.select(*MEASUREMENT_COLUMNS, "sensor_id", "location_id")
        return with_flat_ids(self.table(address, "measurements"))

    def readings(self, address: str) -> DataFrame:
        """Stream the valid pollution readings extracted from ``measurements``."""
        return extract_pollution_readings(self.measurements(address)).select(
            *READING_COLUMNS
        )

    def relay(
        self,
        name: str,
        stream: DataFrame,
        time: str,
        transform: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        publish: Publisher | None = None,
    ) -> DataFrame:
        """Stage ``transform``'s output with an upstream query and return it as a new stream.

        The query can also ``publish`` side outputs, so the input is decoded only once. Rows are staged in a
        checkpoint subdirectory. Unless the run is live, this blocks until the upstream query finishes, and
        the downstream query receives the rows in bounded batches ordered by ``time``.
        """
        root = Location(self.spark, f"{self.checkpoint}/relays/{name}")
        staging_dir = (root / "staged").make_folder()
        inbox_dir = (root / "inbox").make_folder()
        source_dirs = (
            []
            if self.mode == Mode.LIVE
            else [source for source in self._sources if not Broker.at(source)]
        )
        source_bytes = sum(Location(self.spark, path).size() for path in source_dirs)

        def forward_batch(batch_df: DataFrame, label: str) -> None:
            if publish:
                publish(batch_df, label)
            if self.mode == Mode.LIVE:
                append_once(transform(batch_df), inbox_dir.path, label)
            else:
                self._feeder.stage(
                    transform(batch_df), time, staging_dir, label, source_bytes
                )

        query = self._launch(
            name,
            stream,
            _with_cached_batch(forward_batch) if publish else forward_batch,
        )
        if self.mode != Mode.LIVE:
            query.awaitTermination()
        self._feeder.enqueue(staging_dir, inbox_dir)
        reader = self.spark.readStream.schema(transform(stream).schema).option(
            "recursiveFileLookup", True
        )
        self._relayed.append(reader.parquet(inbox_dir.path))
        return self._relayed[-1]

    def ordered(self, stream: DataFrame, time: str) -> DataFrame:
        """Rebatch the stream in ``time`` order if ``in_time_order`` is set. Pass only the columns you need."""
        if not self.in_time_order or any(
            stream is relayed_df for relayed_df in self._relayed
        ):
            return stream
        return self.relay(f"sorting-{len(self._relayed)}", stream, time)

    def watermarked(
        self,
        stream: DataFrame,
        time: str,
        lateness: timedelta | None,
        slide: timedelta = REPORT_SLIDE_DURATION,
    ) -> DataFrame:
        """Add a watermark on ``time`` with a delay of ``lateness``. If that is None, windows never close.

        ``slide`` is the interval between window ends, needed to count late rows. In drain mode, the end-of-stream
        marker advances the watermark past all windows. All timestamps are shifted by ``EVENT_TIME_SHIFT`` here,
        and ``start_windows`` shifts them back.
        """
        if self._head_start.names() != [str(EVENT_TIME_SHIFT.days)]:
            raise ValueError(
                f"{self.checkpoint} has another head start, so its times would be wrong. Use a new one."
            )
        stream = moved(self.ordered(stream, time), EVENT_TIME_SHIFT)
        if lateness is None:
            return stream
        if not self.in_time_order:
            stream = observe_window_ends(stream, time, slide, next(self._watermarks))
        end_ts = max_timestamp()
        end_marker_df = self.spark.readStream.text(self._end_mark.path).select(
            end_ts.alias(time)
        )
        combined_df = stream.unionByName(end_marker_df, allowMissingColumns=True)
        return combined_df.withWatermark(time, to_interval_string(lateness)).filter(
            col(time) < end_ts
        )

    def in_event_time(
        self,
        rows: DataFrame,
        lateness: timedelta | None,
        slide: timedelta = REPORT_SLIDE_DURATION,
    ) -> DataFrame:
        """Apply ``watermarked`` to sensor event time, first quarantining future-dated rows if ``lateness`` is set."""
        if lateness is not None:
            rows = self.without_fast_clocks(rows, self.is_ahead())
        return self.watermarked(rows, "event_ts", lateness, slide)

    def is_ahead(self) -> Column:
        """Return a predicate for rows whose event time exceeds ingestion time by more than ``max_clock_lead``."""
        if self.max_clock_lead is None:
            return lit(False)
        return coalesce(
            col("event_ts") > shift_time("ingest_ts", self.max_clock_lead), lit(False)
        )

    def without_fast_clocks(self, stream: DataFrame, is_ahead: Column) -> DataFrame:
        """Filter out rows matching ``is_ahead``. If ``max_clock_lead`` is set, a small side query quarantines them."""
        if self.max_clock_lead is not None:
            self._launch(
                "fast-clocks",
                stream.filter(is_ahead),
                _with_cached_batch(self.set_aside_ahead),
            )
        return stream.filter(~is_ahead)

    def set_aside_ahead(self, rows: DataFrame, label: str) -> None:
        address = self.fast_clocks or f"{self.checkpoint}/fast_clocks"
        publish_rows(rows.withColumn("reason", lit(AHEAD_OF_ARRIVAL)), address, label)

    def start(
        self,
        name: str,
        stream: DataFrame,
        publish: Publisher,
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a job's main query, calling ``publish(batch_df, label)`` for each non-empty batch.

        The batch is cached, so it is computed once regardless of the number of sinks. A failed batch is
        replayed with the same label, which lets the sinks write idempotently.
        """

        def publish_and_advance(batch_df: DataFrame, label: str) -> None:
            _with_cached_batch(publish)(batch_df, label)
            self._deliver()
            if self.after_batch:
                self.after_batch()

        self._deliver()
        uses_feeder = bool(self._relayed) and self.mode != Mode.LIVE
        query = self._launch(
            name, stream, publish_and_advance, output_mode, uses_feeder
        )
        if uses_feeder:
            self._fed_queries.append(query)
        return query

    def start_windows(
        self,
        name: str,
        stream: DataFrame,
        publish: Publisher,
        output_mode: str = "append",
    ) -> None:
        """Like ``start``, but first undo the event-time shift applied by ``watermarked``."""
        self.start(name, moved(stream, -EVENT_TIME_SHIFT), publish, output_mode)

    def stop(self) -> None:
        for query in self.queries:
            query.stop()

    def _deliver(self) -> None:
        """Deliver the next backlog slices. In drain mode, write the end-of-stream marker once none remain."""
        has_more = self._feeder.deliver_batch()
        while has_more and self.mode == Mode.LIVE:
            has_more = self._feeder.deliver_batch()
        if not has_more and self.mode == Mode.DRAIN:
            self._end_mark.add_file("drained", b"drained\n")

    def _launch(
        self,
        name: str,
        stream: DataFrame,
        publish: Publisher,
        output_mode: str = "append",
        uses_feeder: bool = False,
    ) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                publish(batch_df, f"{self._writer}-{name}-{batch_id:012d}")

        should_poll = uses_feeder or self.mode == Mode.LIVE
        trigger = (
            {"processingTime": to_interval_string(self.interval)}
            if should_poll
            else {"availableNow": True}
        )
        with session_settings(self.spark, self._query_settings()):
            query = (
                stream.writeStream.queryName(f"{name}@{self._writer}")
                .outputMode(output_mode)
                .option("checkpointLocation", f"{self.checkpoint}/queries/{name}")
                .trigger(**trigger)
                .foreachBatch(process_batch)
                .start()
            )
        self.queries.append(query)
        return query

    def _query_settings(self) -> dict[str, str]:
        sc = self.spark.sparkContext
        settings = dict(self.defaults)
        if sc.master.startswith("local"):
            settings["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
        return {
            key: value
            for key, value in settings.items()
            if self.spark.conf.get(key, None) is None
        }

    def _await_queries(self) -> None:
        """Block until all queries terminate, raising as soon as one fails."""
        for query in self._fed_queries:
            query.processAllAvailable()
            query.stop()
        active_queries = self.queries
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]


def _with_cached_batch(publish: Publisher) -> Publisher:
    """Wrap ``publish`` to cache each batch for the duration of the call and skip empty batches."""

    def publish_cached(batch_df: DataFrame, label: str) -> None:
        batch_df.persist()
        try:
            if row_count := batch_df.count():
                with session_settings(
                    batch_df.sparkSession,
                    batch_settings(batch_df.sparkSession, row_count),
                ):
                    publish(batch_df, label)
        finally:
            batch_df.unpersist()

    return publish_cached


def batch_settings(spark: SparkSession, rows: int) -> dict[str, str]:
    """Return settings that enable adaptive query execution (AQE) and scale shuffle partitions to the row count.

    Spark runs stateful queries with a fixed partition count and AQE disabled; neither suits the joins in ``publish``.
    """
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(rows / ROWS_PER_PARTITION),
    )
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.shuffle.partitions": str(num_partitions),
    }
