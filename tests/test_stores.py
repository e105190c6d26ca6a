"""Output storage: idempotent writes, failed writes, upserts, and tables maintained by batch jobs."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from dustline.plans.air.store import (
    DailyStatsStore,
    HistoryStore,
    daily_levels_incremental,
    sliding_average_backfill,
)
from dustline.plans.fleet.register import sensor_register_upsert
from dustline.session import save, create_scratch_folder, scratch_scope
from dustline.sources.files import Location
from dustline.sources.stores import (
    VersionedTable,
    append_once,
    day_partition,
    list_superseded,
    read_appended,
    read_current_table,
)
from tests.support import at, make_df, make_measurement, report, rows, write_tables


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert create_scratch_folder(spark).startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_listing_handles_special_characters_and_skips_hidden_entries(spark, tmp_path):
    folder = tmp_path / "a, {b} ü"
    folder.mkdir()
    assert (
        Location(spark, str(folder)).names()
        == Location(spark, str(folder / "absent")).names()
        == []
    )
    for name in ("x,y", "day=1", "{é} %20", "_draft", ".hidden"):
        (folder / name).mkdir()
    assert Location(spark, f"file://{folder}/").names() == ["day=1", "x,y", "{é} %20"]


def test_read_appended_filters_by_day_partition(spark, tmp_path):
    for label, minutes in (("a", -1), ("b", 0), ("c", 1), ("_unfinished", 2)):
        append_once(
            make_df(spark, time=[at(minutes)]),
            str(tmp_path),
            label,
            day_partition("time"),
        )
    actual_df = read_appended(
        spark, str(tmp_path), "time timestamp", ["2025-03-09", "1999-01-01"]
    )
    assert rows(actual_df) == [(at(0),), (at(1),)]


def test_save_never_overwrites(spark, tmp_path):
    saved_df = save(spark.range(2), str(tmp_path / "rows"))
    with pytest.raises(PySparkException, match="PATH_ALREADY_EXISTS"):
        save(spark.range(5), str(tmp_path / "rows"))
    assert saved_df.count() == 2


def test_append_once_is_atomic_and_idempotent(spark, tmp_path):
    path = str(tmp_path / "table")
    assert read_appended(spark, path, "id bigint").isEmpty()
    with pytest.raises(PySparkException):
        append_once(
            spark.range(8).filter(assert_true(col("id") < 7).isNull()), path, "first"
        )
    assert read_appended(spark, path, "id bigint").isEmpty()
    for _ in range(2):
        append_once(spark.range(2), path, "first")
    assert rows(read_appended(spark, path, "id bigint")) == [(0,), (1,)]


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), "time timestamp, version bigint", day_partition("time")
    )
    table.upsert(
        make_df(spark, time=[at(-1), at(0), at(1)], version=[5, 5, 5]),
        "a",
        ["time"],
        ["version"],
    )
    table.upsert(
        make_df(spark, time=[at(0), at(1), at(2), at(2)], version=[4, 6, 1, 2]),
        "b",
        ["time"],
        ["version"],
    )
    table.upsert(make_df(spark, time=[at(0)], version=[9]), "b", ["time"], ["version"])
    assert rows(table.read()) == [(at(-1), 5), (at(0), 5), (at(1), 6), (at(2), 2)]
    assert rows(table.read(["2025-03-08", "1999-01-01"])) == [(at(-1), 5)]
    assert table.read([]).isEmpty()
    assert [Path(folder).name for folder in list_superseded(spark, str(tmp_path))] == [
        "day=2025-03-09"
    ]


def test_small_upserts_write_deltas_until_partition_is_compacted(
    spark, tmp_path, monkeypatch
):
    schema = "time timestamp, version bigint"
    table = VersionedTable(spark, str(tmp_path), schema, day_partition("time"))
    expected = {at(minutes): 0 for minutes in range(-2, 100)}
    table.replace(
        make_df(spark, time=list(expected), version=list(expected.values())), "seed"
    )
    with monkeypatch.context() as patch:
        patch.setattr(
            Location,
            "glob",
            lambda *_: pytest.fail("The writer listed its versions again."),
        )
        for step in range(1, 7):
            changes_df = make_df(
                spark, time=[at(step), at(50)], version=[step, 10 - step]
            )
            table.upsert(changes_df, str(step), ["time"], ["version"], max_deltas=3)
            expected |= {at(step): step, at(50): 9}
    row_counts = [
        read_appended(spark, str(version), schema).count()
        for version in sorted(tmp_path.glob("0*"))
    ]
    assert row_counts == [102, 2, 2, 2, 100, 2, 2]
    assert (
        rows(table.read())
        == rows(read_current_table(spark, str(tmp_path), schema))
        == list(expected.items())
    )
    assert len(list_superseded(spark, str(tmp_path))) == 4
    with pytest.raises(ValueError, match="another key or recency"):
        table.upsert(changes_df, "other", ["time"], max_deltas=3)


def test_scratch_scope_cleans_up_only_its_own_scratch_tables(spark, tmp_path):
    outer_df = save(spark.range(2))
    with scratch_scope():
        scratch_dir = create_scratch_folder(spark)
        persistent_df = save(spark.range(3), str(tmp_path / "rows"))
    assert (
        outer_df.count(),
        persistent_df.count(),
        Location(spark, scratch_dir).exists(),
    ) == (2, 3, False)


def test_append_only_table_is_not_treated_as_versioned(spark, tmp_path):
    df = make_df(spark, time=[at(0)])
    partition = day_partition("time")
    for label in ("1-a", "2-b"):
        append_once(df, str(tmp_path), label, partition)
    assert list_superseded(spark, str(tmp_path)) == []
    with pytest.raises(ValueError, match="not versioned"):
        VersionedTable(spark, str(tmp_path), "time timestamp", partition).replace(
            df, "c"
        )


def test_backfill_replaces_recomputed_windows_and_is_idempotent(spark, tmp_path):
    history = [report(1, "a", 0, 99), report(2, "a", 60, 1), report(3, "a", 60, 2)]
    measurements = [
        make_measurement(1, "a", 1, P1=10),
        make_measurement(1, "a", 1, P1=10),
        make_measurement(2, "a", 2, arrived=900, P1=40),
    ]
    data_dir = write_tables(tmp_path, report_history=history, measurements=measurements)
    store_path = str(tmp_path / "store")

    merged_df = sliding_average_backfill(spark, data_dir, store_path)
    first_run_rows = rows(HistoryStore(spark, store_path).read())
    assert rows(merged_df, "merge_action", "previous_level") == [
        ("insert", None),
        ("insert", None),
        ("update", 99.0),
    ]
    assert [(row[2], row[4]) for row in first_run_rows] == [
        (at(-10), 25.0),
        (at(-5), 25.0),
        (at(0), 25.0),
        (at(60), 2.0),
    ]
    sliding_average_backfill(spark, data_dir, store_path)
    assert rows(HistoryStore(spark, store_path).read()) == first_run_rows


def test_daily_levels_apply_late_corrections(spark, tmp_path):
    output_path = str(tmp_path / "daily")
    columns = ("sensor_id", "windows", "mean_level")
    initial_reports = [
        report(1, "a", -3000, 1),
        report(2, "a", -60, 2),
        report(3, "a", 0, 3),
        report(4, "b", 0, 4),
    ]
    data_dir = write_tables(tmp_path, report_history=initial_reports)
    assert daily_levels_incremental(spark, data_dir, output_path).count() == 4
    initial_partitions = set(Path(output_path).glob("*/day=*"))

    write_tables(
        tmp_path,
        report_history=[report(5, "a", -60, None, 3000), report(6, "a", 0, 30, 3000)],
    )
    expected = [("a", 1, 1.0), ("a", 1, 30.0), ("b", 1, 4.0)]
    assert (
        rows(daily_levels_incremental(spark, data_dir, output_path), *columns)
        == expected
    )
    rewritten_partitions = {
        day.name for day in set(Path(output_path).glob("*/day=*")) - initial_partitions
    }
    assert rewritten_partitions == {"day=2025-03-08", "day=2025-03-09"}

    table = DailyStatsStore(spark, output_path).table
    labels_before_rerun = table.labels()
    assert (
        rows(daily_levels_incremental(spark, data_dir, output_path), *columns)
        == expected
    )
    assert table.labels() == labels_before_rerun


def test_sensor_register_upsert_is_idempotent(spark, tmp_path):
    register = [{"sensor_id": "a", "pin": "7", "location_id": 1, "updated_at": at(0)}]
    data_dir = write_tables(
        tmp_path,
        sensors=register,
        measurements=[make_measurement(1, "a", 5, 2), make_measurement(2, "b", 5, 3)],
    )
    expected = [("a", "7", None, 2, at(5)), ("b", None, None, 3, at(5))]
    for actions in (("update", "insert"), ("keep", "keep")):
        actual_df = sensor_register_upsert(spark, data_dir, str(tmp_path / "register"))
        assert rows(actual_df) == [
            (*row, action) for row, action in zip(expected, actions)
        ]
