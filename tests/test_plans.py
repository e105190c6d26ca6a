"""Physical plan properties that matter at scale but do not show up in results on small data."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, xxhash64

from dustline.operators.groups import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    join_summary,
    with_group_aggregates,
)
from dustline.plans.air.regions import most_polluted_sensors
from dustline.plans.air.series import (
    alert_episodes,
    level_spikes,
    rolling_hour_average,
    smoothed_levels,
)
from dustline.plans.fleet.health import sensor_silence_gaps, stuck_sensor_runs
from dustline.plans.fleet.neighbours import nearest_sensors, neighbour_outliers
from dustline.plans.performance.benchmarks import benchmark_speed_curve
from dustline.plans.performance.load_tests import processor_capacity_plan
from dustline.plans.performance.runs import processor_backlog_periods
from dustline.plans.reports import compute_sliding_averages
from dustline.session import session_settings
from dustline.sources.tables import read_table
from dustline.streaming.monitor.reports import extract_unvalidated_readings


@pytest.fixture
def plan(capsys):
    def get_formatted_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.mark.parametrize(
    "job",
    [
        rolling_hour_average,
        level_spikes,
        alert_episodes,
        smoothed_levels,
        most_polluted_sensors,
        sensor_silence_gaps,
        stuck_sensor_runs,
        nearest_sensors,
        neighbour_outliers,
        processor_backlog_periods,
        processor_capacity_plan,
    ],
)
def test_plan_has_no_unscalable_operators(spark, data_dir, plan, job):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan_text = plan(job(spark, data_dir))
    assert [
        node
        for node in ("SinglePartition", "Broadcast", "CartesianProduct", "EvalPython")
        if node in plan_text
    ] == []


@pytest.mark.parametrize(
    ("size", "is_broadcast"),
    [(MAX_BROADCAST_ROWS, True), (MAX_BROADCAST_ROWS + 1, False)],
)
def test_summary_is_broadcast_only_within_row_limit(spark, plan, size, is_broadcast):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan_text = plan(
            join_summary(spark.range(9), broadcast_if_small(spark.range(size)), ["id"])
        )
    assert ("BroadcastHashJoin" in plan_text) == is_broadcast


def test_group_aggregate_join_splits_skewed_partition(spark, plan):
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    }
    key = when(col("id") >= 20_000, col("id"))
    skewed_df = spark.range(60_000, numPartitions=24).select(
        key.alias("key"), xxhash64("id").alias("value")
    )
    with session_settings(spark, skew_conf):
        joined_df = with_group_aggregates(skewed_df, ["key"], peak=F.max("value"))
        assert len(joined_df.collect()) == 60_000
        assert "skew=true" in plan(joined_df)


def test_filters_do_not_reparse_payload(spark, data_dir, plan):
    """Expect four parses: one for all payloads, one for suspect payloads, and two for those the second parse rejects."""
    reports_df = compute_sliding_averages(
        extract_unvalidated_readings(read_table(spark, data_dir, "measurement_topic"))
    )
    assert plan(reports_df).count("from_json(") == 4


def test_scans_use_column_pruning_and_predicate_pushdown(spark, data_dir, plan):
    pruned_schema = "ReadSchema: struct<event_ts:timestamp,sensor:struct<id:string>>"
    assert pruned_schema in plan(sensor_silence_gaps(spark, data_dir))
    assert "EqualTo(suite,speed)" in plan(benchmark_speed_curve(spark, data_dir))


def test_top_n_limit_is_applied_before_shuffle(spark, data_dir, plan):
    assert "row_number(), 10, Partial" in plan(most_polluted_sensors(spark, data_dir))
