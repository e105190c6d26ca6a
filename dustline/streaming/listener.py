"""Log streaming query progress and persist it to a metrics table."""

import hashlib
import logging
import threading
import time
from datetime import UTC, datetime, timedelta
from itertools import groupby

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.streaming.listener import (
    QueryIdleEvent,
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryListener,
)

from dustline.functions.times import HOUR
from dustline.plans.performance.runs import IDLE
from dustline.sources.files import Location
from dustline.sources.stores import append_once
from dustline.streaming.event_time import late_rows, watermark_ms

logger = logging.getLogger(__name__)

# The ``query_metrics`` table schema plus a ``late_rows`` column.
DOCUMENT_SCHEMA = pa.schema(
    {
        "metric_id": pa.int64(),
        "app_id": pa.int64(),
        "run_id": pa.string(),
        "logged_at": pa.string(),
        "query_state": pa.string(),
        "num_input_rows": pa.int64(),
        "input_rps": pa.float64(),
        "processed_rps": pa.float64(),
        "duration_ms": pa.map_(pa.string(), pa.int64()),
        "batch_duration": pa.int64(),
        "late_rows": pa.int64(),
    }
)

EVENT_DELIVERY_TIMEOUT_S = 120
FLUSH_INTERVAL_S = 60


class ProgressRecorder(StreamingQueryListener):
    """Listener that logs events for queries whose name ends in ``suffix`` and optionally writes them to ``table``.

    Metrics are written without a Spark job, so recording does not compete with the query for executors. Output is
    partitioned by day. The buffer is flushed at most once a minute while a query is busy, and immediately when it
    becomes idle or terminates.
    """

    def __init__(
        self,
        spark: SparkSession,
        suffix: str,
        table: str | None = None,
        app_id: int = 0,
    ):
        self._suffix, self._app_id = suffix, app_id
        self._table = Location(spark, table) if table else None
        self._running: dict[str, str] = {}
        self._watermarks: dict[str, int] = {}
        self._unwritten: list[dict] = []
        self._next_write = time.monotonic()
        self._changed = threading.Condition()
        self._failure: Exception | None = None

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        if event.name and event.name.endswith(self._suffix):
            with self._changed:
                self._running[str(event.runId)] = event.name
            logger.info(
                "%s started: query %s, run %s", event.name, event.id, event.runId
            )

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        if str(progress.runId) not in self._running:
            return
        # Late rows are dropped based on the previous batch's watermark.
        late_row_count = late_rows(
            progress, self._watermarks.get(progress.name, watermark_ms(progress))
        )
        self._watermarks[progress.name] = watermark_ms(progress)
        logger.log(
            logging.WARNING if late_row_count else logging.INFO,
            "%s batch %d: %d rows in %d ms, %d too late, observed %s",
            progress.name,
            progress.batchId,
            progress.numInputRows,
            progress.batchDuration,
            late_row_count,
            {
                name: row
                for name, row in progress.observedMetrics.items()
                if "counts" not in row
            },
        )
        self._store(
            f"{progress.runId}-{progress.batchId}-{progress.timestamp}",
            run_id=str(progress.runId),
            logged_at=progress.timestamp,
            num_input_rows=progress.numInputRows,
            input_rps=progress.inputRowsPerSecond,
            processed_rps=progress.processedRowsPerSecond,
            duration_ms=list(progress.durationMs.items()),
            batch_duration=progress.batchDuration,
            late_rows=late_row_count,
        )

    def onQueryIdle(self, event: QueryIdleEvent) -> None:
        if query_name := self._running.get(str(event.runId)):
            logger.info("%s is idle", query_name)
            event_key = f"{event.id}-{event.timestamp}"
            self._store(
                event_key,
                run_id=str(event.id),
                logged_at=event.timestamp,
                query_state=IDLE,
            )
            self._write()

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        self._write()
        with self._changed:
            query_name = self._running.pop(str(event.runId), None)
            if query_name and event.exception:
                logger.error("%s failed: %s", query_name, event.exception)
            elif query_name:
                logger.info("%s stopped", query_name)
            self._changed.notify_all()

    def finish(self) -> None:
        """Wait for the final events of stopped queries, delivered asynchronously; raise if any were not persisted."""
        with self._changed:
            all_terminated = self._changed.wait_for(
                lambda: not self._running, EVENT_DELIVERY_TIMEOUT_S
            )
        if self._table and (self._failure or not all_terminated):
            raise RuntimeError(
                f"Not all query events reached {self._table.path}"
            ) from self._failure

    def _store(self, event_key: str, **fields) -> None:
        if not self._table:
            return
        metric_id = int.from_bytes(hashlib.sha256(event_key.encode()).digest()[:8]) >> 1
        self._unwritten.append(
            {"metric_id": metric_id, "app_id": self._app_id, **fields}
        )
        if time.monotonic() >= self._next_write:
            self._write()

    def _write(self) -> None:
        if not self._unwritten:
            return
        documents, self._unwritten, self._next_write = (
            self._unwritten,
            [],
            time.monotonic() + FLUSH_INTERVAL_S,
        )
        for day, day_documents in groupby(
            documents, lambda document: document["logged_at"].partition("T")[0]
        ):
            arrow_table = pa.Table.from_pylist(list(day_documents), DOCUMENT_SCHEMA)
            buffer = pa.BufferOutputStream()
            pq.write_table(arrow_table, buffer)
            try:
                (self._table / day).add_file(
                    f"{arrow_table['metric_id'][0]}.parquet",
                    buffer.getvalue().to_pybytes(),
                )
            except Exception as exc:
                logger.exception("Could not store metric documents")
                self._failure = exc


def archive_metrics(
    spark: SparkSession, metrics: str, archive: str, lateness: timedelta = HOUR
) -> list[str]:
    """Compact closed daily metrics partitions into an archive and return the source paths that are safe to delete.

    A partition closes ``lateness`` after the end of its day and is archived once, as a few large files. The archive
    is also a ``query_metrics`` table. Partitions that received rows after archival are logged and not returned.
    """

    def read_partition(table: str, day: str) -> DataFrame:
        return spark.read.schema(from_arrow_schema(DOCUMENT_SCHEMA)).parquet(
            f"{table}/{day}"
        )

    metrics_dir = Location(spark, metrics)
    cutoff_day = f"{datetime.now(UTC) - lateness:%Y-%m-%d}"
    deletable_paths = []
    for day in (day for day in metrics_dir.glob("[0-9]???-??-??") if day < cutoff_day):
        append_once(read_partition(metrics, day).hint("rebalance"), archive, day)
        if (
            read_partition(metrics, day)
            .join(read_partition(archive, day), "metric_id", "anti")
            .isEmpty()
        ):
            deletable_paths.append((metrics_dir / day).path)
        else:
            logger.warning(
                "%s has documents that came after it was archived.",
                (metrics_dir / day).path,
            )
    return deletable_paths
