"""Forecast training: data leakage, point-in-time snapshots and retraining triggers."""

import math

import pytest

from dustline.domain import REPORT_KEY
from dustline.plans.forecast import examples, snapshots
from dustline.plans.forecast.workflow import LevelForecast, train_forecast
from dustline.plans.history import get_latest_versions, get_latest_levels
from dustline.session import save_partitioned
from dustline.sources.stores import read_appended
from dustline.streaming import runner
from dustline.streaming.forecast import retraining
from dustline.streaming.forecast.retraining import (
    RETRAINING_NOTICE_SCHEMA,
    start_retraining,
)
from dustline.streaming.runner import Mode, StreamRun
from tests.support import (
    assert_same_rows,
    at,
    report,
    result,
    rows,
    table,
    write_tables,
)


def generate_window_history(
    num_steps: int, shift_step: int | None = None
) -> list[dict]:
    """Generate a synthetic series with one window every five minutes and an optional level shift."""
    levels = [
        40 + 20 * math.sin(step / 9) + (500 if shift_step and step >= shift_step else 0)
        for step in range(num_steps)
    ]
    return [report(step, "a", 5 * step, level) for step, level in enumerate(levels)]


def test_future_levels_do_not_leak_into_model_or_earlier_predictions(spark, tmp_path):
    """Of 212 levels, 200 have a target, so the train/test split is at step 159."""
    pre_shift_dfs = []
    for name, shift_step in (("plain", None), ("jumping", 162)):
        levels_df = get_latest_levels(
            table(spark, "report_history", generate_window_history(212, shift_step))
        )
        predictions_df = train_forecast(levels_df, None, str(tmp_path / name)).drop(
            "actual"
        )
        pre_shift_dfs.append(
            predictions_df.filter(predictions_df.window_start < at(5 * 162))
        )
    assert pre_shift_dfs[0].count() == 2
    assert_same_rows(*pre_shift_dfs)


def test_insufficient_history_logs_that_forecast_is_untrained(spark, tmp_path, caplog):
    levels_df = get_latest_levels(
        table(spark, "report_history", generate_window_history(3))
    )
    train_forecast(levels_df, None, str(tmp_path), lags={})
    predictions_df = LevelForecast.load(spark, str(tmp_path)).predict(levels_df)
    assert caplog.text.count("untrained") == 2
    assert [
        row.predicted / row.pollution_level for row in predictions_df.collect()
    ] == pytest.approx([1, 1, 1])


def test_each_critical_hour_triggers_retraining_and_notice_exactly_once(
    spark, tmp_path
):
    report_counts = {0: 10, 10: 11, 12: 10}
    events = [
        (hour * 60 + 5 * step, "report")
        for hour, count in report_counts.items()
        for step in range(count)
    ]
    events += [(hour * 60, "alert") for hour in report_counts] * 2
    records = [
        result(offset, "a", minutes, 150, topic)
        for offset, (minutes, topic) in enumerate(events)
    ]
    data_dir = write_tables(
        tmp_path,
        result_topic=records,
        report_history=generate_window_history(300),
        sensors=[],
        locations=[],
    )
    notices_dir = str(tmp_path / "notices")
    results_dir = tmp_path / "results"

    file_listings = []
    for checkpoint in ("first", "after the first was lost"):
        with StreamRun(spark, str(tmp_path / checkpoint), Mode.DRAIN) as run:
            start_retraining(
                run,
                f"{data_dir}/result_topic.parquet",
                notices_dir,
                str(results_dir),
                data_dir,
            )
        file_listings.append(sorted(results_dir.rglob("*")))
    assert file_listings[0] == file_listings[1]

    untrained_notice, trained_notice = rows(
        read_appended(spark, notices_dir, RETRAINING_NOTICE_SCHEMA)
    )
    assert untrained_notice[:6] == (at(0), 1, 10, 9, 0, None)
    assert trained_notice[:5] == (at(12 * 60), 1, 10, 153, 28)
    assert (
        trained_notice[5]
        == spark.read.parquet(f"{trained_notice[6]}/evaluation").first().rmse
    )
    assert sorted(path.parent.name for path in results_dir.glob("*/model")) == [
        "2025-03-09T00",
        "2025-03-09T12",
    ]
    assert not list(results_dir.glob("*/levels"))


def test_subsequent_retraining_uses_full_history_but_shuffles_only_recent_rows(
    spark, tmp_path, monkeypatch
):
    shuffle_stats = []
    original_with_values_at = examples.with_values_at

    def spy_with_values_at(levels_df, *args):
        shuffle_stats.append(
            (
                levels_df.count(),
                levels_df.sparkSession.conf.get("spark.sql.shuffle.partitions"),
            )
        )
        return original_with_values_at(levels_df, *args)

    monkeypatch.setattr(runner, "ROWS_PER_PARTITION", 30)
    monkeypatch.setattr(examples, "with_values_at", spy_with_values_at)
    records = [result(hour, "a", hour * 60, 150, "alert") for hour in (12, 14)]
    data_dir = write_tables(
        tmp_path,
        result_topic=records,
        report_history=generate_window_history(300),
        sensors=[],
        locations=[],
    )
    notices = rows(retraining.alert_triggered_retraining(spark, data_dir))
    assert [notice[:5] for notice in notices] == [
        (at(12 * 60), 1, 0, 153, 28),
        (at(14 * 60), 1, 0, 177, 33),
    ]
    assert shuffle_stats == [(153, "10"), (57, "10")]


def second(hour: int) -> int:
    return int(at(hour * 60).timestamp())


@pytest.mark.parametrize("most_listed", [0, 100])
def test_incremental_snapshot_matches_full_recompute(spark, monkeypatch, most_listed):
    monkeypatch.setattr(snapshots, "MAX_BROADCAST_ROWS", most_listed)
    on_time_reports = [report(1000 + step, "b", 5 * step, step) for step in range(300)]
    changes = [
        ("a", 200, 7),
        ("a", 400, None),
        ("b", 720, 9),
        ("new", 30, 1),
        ("new", 90, 2),
        (None, 10, 3),
    ]
    late_reports = [
        report(2000 + index, *change, published=13 * 60)
        for index, change in enumerate(changes)
    ]
    post_cutoff_reports = [report(3000, "b", 100, 5, published=15 * 60)]
    history_df = table(
        spark,
        "report_history",
        generate_window_history(300)
        + on_time_reports
        + late_reports * 2
        + post_cutoff_reports,
    )
    windows_df = get_latest_versions(
        history_df.filter(history_df.publish_ts < at(15 * 60))
    ).select(*REPORT_KEY, "pollution_level")
    incremental_df = snapshots.HistorySnapshot(history_df, second(13)).advanced(
        history_df, second(15)
    )
    assert rows(incremental_df) == rows(
        examples.with_lags_and_target(windows_df, examples.LAGS)
    )


def test_snapshot_is_invalid_for_changed_history_or_out_of_range_cutoff(spark):
    def make_history_df(*extra_reports):
        return table(
            spark, "report_history", [*generate_window_history(30), *extra_reports]
        )

    snapshot = snapshots.HistorySnapshot(make_history_df(), second(2))
    assert snapshot.serves(
        make_history_df(report(99, "a", 0, 1, published=120)), second(3)
    )
    assert not snapshot.serves(
        make_history_df(report(99, "a", 0, 1, published=119)), second(3)
    )
    assert not snapshot.serves(make_history_df(), second(1))
    assert not snapshot.serves(make_history_df(), second(27))


def test_save_partitioned_writes_each_split_to_its_own_partition(spark, tmp_path):
    split_df = spark.range(10).selectExpr(
        "if(id < 8, 'train', 'test') AS data_set", "id"
    )
    saved_df = save_partitioned(
        split_df, "data_set", str(tmp_path), ["train", "test", "gap"]
    )
    assert rows(saved_df) == rows(split_df)
    assert rows(spark.read.parquet(f"{tmp_path}/data_set=test")) == [(8,), (9,)]
