"""Tests that metric records are partitioned by day and completed days are compacted without data loss."""

from datetime import UTC, datetime
from types import SimpleNamespace

from dustline.sources.schemas import TABLE_SCHEMAS
from dustline.sources.stores import read_appended
from dustline.streaming.listener import ProgressRecorder, archive_metrics
from tests.support import rows


def record_run(spark, metrics_dir, *batch_times):
    """Send a ``ProgressRecorder`` the events of a simulated run with one batch per timestamp."""
    recorder = ProgressRecorder(spark, "monitor", str(metrics_dir))
    run_event = SimpleNamespace(name="monitor", id="query", runId="run", exception=None)
    batch_metrics = {
        "numInputRows": 5,
        "inputRowsPerSecond": 1.0,
        "processedRowsPerSecond": 2.0,
        "batchDuration": 3,
    }
    details = {"durationMs": {"addBatch": 3}, "eventTime": {}, "observedMetrics": {}}
    recorder.onQueryStarted(run_event)
    for batch_id, batch_time in enumerate(batch_times):
        progress = SimpleNamespace(
            **vars(run_event),
            **batch_metrics,
            **details,
            batchId=batch_id,
            timestamp=f"{batch_time}:00.000Z",
        )
        recorder.onQueryProgress(SimpleNamespace(progress=progress))
    recorder.onQueryTerminated(run_event)
    recorder.finish()


def documents(spark, path):
    return sorted(
        read_appended(spark, str(path), TABLE_SCHEMAS["query_metrics"]).collect()
    )


def test_metrics_spanning_midnight_are_partitioned_by_day(spark, tmp_path):
    record_run(
        spark, tmp_path, "2025-02-01T23:58", "2025-02-01T23:59", "2025-02-02T00:00"
    )
    assert rows(read_appended(spark, f"{tmp_path}/2025-02-02", "logged_at string")) == [
        ("2025-02-02T00:00:00.000Z",)
    ]
    assert len(documents(spark, tmp_path / "2025-02-01")) == 2


def test_completed_day_is_listed_only_when_fully_archived(spark, tmp_path):
    metrics_dir = tmp_path / "metrics"
    archive_dir = tmp_path / "archive"
    assert archive_metrics(spark, str(metrics_dir), str(archive_dir)) == []
    for batch_time in (
        *(f"2025-02-01T10:0{minute}" for minute in range(6)),
        f"{datetime.now(UTC):%Y-%m-%dT%H:%M}",
    ):
        record_run(spark, metrics_dir, batch_time)

    for _ in range(2):
        assert archive_metrics(spark, str(metrics_dir), str(archive_dir)) == [
            f"{metrics_dir}/2025-02-01"
        ]
    assert documents(spark, archive_dir) == documents(spark, metrics_dir / "2025-02-01")
    assert [
        len(list(table_dir.rglob("*.parquet")))
        for table_dir in (metrics_dir, archive_dir)
    ] == [7, 1]

    record_run(spark, metrics_dir, "2025-02-01T23:59")
    assert archive_metrics(spark, str(metrics_dir), str(archive_dir)) == []
