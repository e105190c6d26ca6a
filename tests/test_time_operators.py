"""Check block-wise operators against plain Python reference implementations that process each key in full."""

from itertools import groupby
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    floor,
    get,
    inline,
    lit,
    nullif,
    percentile,
    sqrt,
    struct,
    when,
    xxhash64,
)

from dustline.functions.times import DAY, HOUR, MINUTE, floor_time, to_micros
from dustline.operators.quantiles import exact_quantiles
from dustline.operators.runs import find_runs
from dustline.operators.smoothing import smooth_exponentially
from dustline.operators.temporal_joins import (
    asof_join,
    interval_join,
    with_forward_window_sums,
)
from dustline.operators.timeline import (
    exclusive_running_max,
    with_next_time,
    with_bounded_window_columns,
)
from tests.support import at, rows


def generate_time_series_points(seed: int) -> list[tuple]:
    """Return sorted (key, time, value) tuples for a dense key, a sparse key and a single-row key."""
    rng = Random(seed)
    minutes = {
        "busy": rng.sample(range(-300, 300), 500),
        "calm": rng.sample(range(-3000, 3000), 60),
        "once": [0],
    }
    return sorted(
        (key, at(minute), rng.choice((1, 1, 1, 2)))
        for key in minutes
        for minute in minutes[key]
    )


POINTS = generate_time_series_points(1)
FACTS = generate_time_series_points(2)


@pytest.fixture(scope="module")
def points(spark):
    return spark.createDataFrame(POINTS, "key string, time timestamp, value bigint")


@pytest.fixture(scope="module")
def facts(spark):
    return spark.createDataFrame(FACTS, "key string, fact_time timestamp, fact bigint")


def test_bounded_windows_span_block_boundaries(points):
    before, after = 90 * MINUTE, 10 * MINUTE

    def build_window_sum(window):
        return {
            "total": F.sum("value").over(
                window.rangeBetween(-to_micros(before), to_micros(after))
            )
        }

    assert rows(
        with_bounded_window_columns(
            points, ["key"], "time", build_window_sum, before, after, block=HOUR
        )
    ) == [
        (
            key,
            time,
            value,
            sum(
                v
                for k, t, v in POINTS
                if k == key and time - before <= t <= time + after
            ),
        )
        for key, time, value in POINTS
    ]


def test_next_time_skips_empty_blocks(points):
    assert rows(with_next_time(points, ["key"], "time", "next", block=HOUR)) == [
        (
            key,
            time,
            value,
            min((t for k, t, _ in POINTS if k == key and t > time), default=None),
        )
        for key, time, value in POINTS
    ]


def test_exclusive_running_max_ignores_equal_timestamps(spark):
    rng = Random(3)
    pairs = [
        (at(minute), minute + rng.randrange(900))
        for minute in rng.choices(range(-2000, 2000, 7), k=500)
    ]
    actual_df = exclusive_running_max(
        spark.createDataFrame(pairs, "t timestamp, v bigint"),
        "t",
        "v",
        "peak",
        [HOUR, DAY],
    )
    assert dict(rows(actual_df)) == {
        time: max((v for t, v in pairs if t < time), default=None) for time, _ in pairs
    }


@pytest.mark.parametrize(
    ("block", "min_length"), [(3 * MINUTE, 1), (3 * MINUTE, 4), (HOUR, 2), (HOUR, 6)]
)
def test_runs_are_merged_across_blocks(points, block, min_length):
    actual_df = find_runs(
        points,
        ["key"],
        ["time", "value"],
        floor_time("time", block),
        lambda previous, current: previous["value"] == current["value"],
        {"total": (F.sum, col("value"))},
        min_length,
    )
    runs = [list(run) for _, run in groupby(POINTS, lambda point: (point[0], point[2]))]
    assert rows(actual_df, "key", "first.time", "last.time", "length", "total") == [
        (*run[0][:2], run[-1][1], len(run), len(run) * run[0][2])
        for run in runs
        if len(run) >= min_length
    ]


@pytest.mark.parametrize("weight", [0.01, 0.2, 0.95])
def test_exponential_smoothing_matches_recurrence(points, weight):
    expected_starts, expected_values = [], []
    for (prev_key, prev_time, _), (key, time, value) in zip(
        [(None, None, None), *POINTS], POINTS
    ):
        is_new_segment = key != prev_key or time - prev_time > HOUR
        expected_starts.append(time if is_new_segment else expected_starts[-1])
        expected_values.append(
            value
            if is_new_segment
            else weight * value + (1 - weight) * expected_values[-1]
        )
    actual = rows(smooth_exponentially(points, ["key"], "time", "value", weight, HOUR))
    assert [row[3] for row in actual] == expected_starts
    assert [row[4] for row in actual] == pytest.approx(expected_values, rel=1e-12)


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join_matches_nearest_fact_within_tolerance(points, facts, forward):
    def find_nearest_time(key, time):
        candidates = [
            ((t - time) * (1 if forward else -1), t) for k, t, _ in FACTS if k == key
        ]
        return min(
            (pair for pair in candidates if 0 * MINUTE <= pair[0] <= 40 * MINUTE),
            default=(None, None),
        )[1]

    left_df = points.union(points).union(points.withColumn("key", lit(None)))
    right_df = facts.union(facts.withColumn("key", lit(None)))
    actual_df = asof_join(
        left_df,
        right_df,
        ["key"],
        "time",
        "fact_time",
        {"found": col("fact_time")},
        40 * MINUTE,
        forward,
    )
    assert rows(actual_df.filter("key IS NOT NULL")) == sorted(
        [(*point, find_nearest_time(*point[:2])) for point in POINTS] * 2
    )
    assert rows(actual_df.filter("key IS NULL"), "found") == [(None,)] * len(POINTS)


def test_interval_join_handles_empty_short_and_very_long_intervals(spark, points):
    keys = ("busy", "calm")
    starts = (-7, 0)
    lengths = (-5, 0, 1, 15, 10**7)
    intervals = [
        (key, at(start), at(start + length))
        for key in keys
        for start in starts
        for length in lengths
    ]
    intervals_df = spark.createDataFrame(
        intervals, "key string, start timestamp, end timestamp"
    )
    assert rows(
        interval_join(points, intervals_df, ["key"], "time", "start", "end", 5 * MINUTE)
    ) == sorted(
        (key, time, value, start, end)
        for key, time, value in POINTS
        for interval_key, start, end in intervals
        if key == interval_key and start <= time < end
    )


def test_forward_window_sums_exclude_start_and_include_end(points, facts):
    actual_df = with_forward_window_sums(
        points, facts, ["key"], "time", "fact_time", {"total": col("fact")}, 5 * MINUTE
    )
    totals = [
        sum(v for k, t, v in FACTS if k == key and time < t <= time + 5 * MINUTE)
        for key, time, _ in POINTS
    ]
    assert rows(actual_df) == [
        (*point, total) for point, total in zip(POINTS, totals) if total
    ]


def test_quantiles_are_exact_for_groups_too_large_for_one_task(spark):
    row_id = col("id")
    noise = xxhash64(row_id) / 2.0**63
    distributions = {
        "spread": noise * noise * noise,
        "tied": when(row_id < 30_000, 5.0).otherwise(noise * 9),
        "two values": when(row_id < 25_000, -1.0).otherwise(1.0),
        "small": when(row_id < 4, noise),
        None: noise,
    }
    cases = (
        struct(lit(name).cast("string").alias("key"), expr.alias("value"))
        for name, expr in distributions.items()
    )
    values_df = spark.range(50_000).select(inline(array(*cases)))
    probabilities = {"median": 0.5, "high": 0.999}
    actual_df = exact_quantiles(
        values_df, ["key"], "value", probabilities, F.count("value"), max_values=800
    )
    non_null_rows = rows(values_df.filter("value IS NOT NULL"))
    assert actual_df.count() == len(distributions)
    for key, *quantiles, count in rows(actual_df):
        group = [value for row_key, value in non_null_rows if row_key == key]
        assert count == len(group)
        assert quantiles == pytest.approx(
            np.quantile(group, list(probabilities.values())), rel=1e-9
        )


def test_small_group_quantiles_use_sorting_and_match_percentile_exactly(spark):
    row_id = col("id")
    special_value = get(
        lit([None, float("nan"), float("inf"), float("-inf"), 0.1, 0.1]),
        (row_id % 50).cast("int"),
    )
    value = when(row_id % 50 < 6, special_value).otherwise(xxhash64(row_id) / 2.0**63)
    values_df = spark.range(900).select(
        nullif(floor(sqrt(row_id)), lit(3)).alias("key"), value.alias("value")
    )
    probabilities = {
        "least": 0.0,
        "quarter": 0.25,
        "median": 0.5,
        "high": 0.93,
        "most": 1.0,
    }
    actual_df = exact_quantiles(
        values_df, ["key"], "value", probabilities, F.count("*")
    )
    expected_df = values_df.groupBy("key").agg(
        *(percentile("value", p) for p in probabilities.values()), F.count("*")
    )
    assert repr(rows(actual_df)) == repr(rows(expected_df))
    assert (
        "percentile" not in actual_df._jdf.queryExecution().optimizedPlan().toString()
    )
