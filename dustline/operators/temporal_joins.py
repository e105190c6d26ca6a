"""Temporal joins that avoid a Cartesian product within each join key."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    last,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

from dustline.functions.columns import all_not_null
from dustline.functions.times import to_micros, count_whole_periods
from dustline.operators.groups import join_summary
from dustline.operators.timeline import with_bounded_window_columns

# Intervals spanning more slots than this go into a single wildcard slot, which every point probes.
MAX_SLOTS = 288
_WILDCARD_SLOT = -(2**62)

# An as-of join replicates one tolerance of each block into the next, so longer blocks copy fewer rows.
_TOLERANCES_PER_BLOCK = 4


def asof_join(
    df: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    row_time_col: str,
    fact_time_col: str,
    value_exprs: Mapping[str, Column],
    tolerance: timedelta,
    forward: bool = False,
) -> DataFrame:
    """Join each row to the latest fact values for its key, or to the next ones if ``forward`` is set.

    Facts match from the row's timestamp up to ``tolerance`` away, both inclusive. Each value is looked up
    independently, ignoring nulls; timestamp ties resolve to the greatest value.
    Unmatched rows and rows with a null key get nulls.

    Both sides are reduced to distinct timestamps per key and partitioned into time blocks, so the work
    per task is bounded by timestamp resolution, not by the number of rows that share a key.
    """
    direction = -1 if forward else 1
    lookup_times = (
        df.select(*keys, col(row_time_col).alias("_time"))
        .distinct()
        .withColumn("_asked", lit(True))
    )
    fact_values = facts.groupBy(*keys, col(fact_time_col).alias("_time")).agg(
        *(F.max(value).alias(name) for name, value in value_exprs.items())
    )
    timeline = lookup_times.unionByName(fact_values, allowMissingColumns=True).filter(
        all_not_null(*keys, "_time")
    )
    signed_micros = unix_micros("_time") * direction

    def build_asof_columns(window: WindowSpec) -> dict[str, Column]:
        running_window = window.rangeBetween(Window.unboundedPreceding, 0)
        return {
            name: when(
                signed_micros
                - F.max(when(col(name).isNotNull(), signed_micros)).over(running_window)
                <= to_micros(tolerance),
                last(name, ignorenulls=True).over(running_window),
            )
            for name in value_exprs
        }

    block = max(_TOLERANCES_PER_BLOCK * tolerance, timedelta(seconds=1))
    filled = with_bounded_window_columns(
        timeline,
        keys,
        timestamp_micros(signed_micros),
        build_asof_columns,
        before=tolerance,
        block=block,
    )
    lookup_results = filled.filter("_asked").select(
        *keys, col("_time").alias(row_time_col), *value_exprs
    )
    return join_summary(df, lookup_results, [*keys, row_time_col], "left")


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    time_col: str,
    start_col: str,
    end_col: str,
    slot_size: timedelta,
) -> DataFrame:
    """Join each point to the intervals with the same key that contain it (start inclusive, end exclusive).

    Intervals are exploded into the time slots they cover, turning the range join into an equi-join
    that compares each point only with nearby intervals.
    """
    first_slot = count_whole_periods(unix_micros(start_col), slot_size)
    last_slot = count_whole_periods(unix_micros(end_col) - 1, slot_size)
    slots = when(
        last_slot - first_slot < MAX_SLOTS, sequence(first_slot, last_slot)
    ).otherwise(array(lit(_WILDCARD_SLOT)))
    interval_slots = intervals.filter(col(start_col) < col(end_col)).withColumn(
        "_slot", explode(slots)
    )
    probes = points.withColumn(
        "_slot",
        explode(
            array(
                count_whole_periods(unix_micros(time_col), slot_size),
                lit(_WILDCARD_SLOT),
            )
        ),
    )
    in_interval = (col(start_col) <= col(time_col)) & (col(time_col) < col(end_col))
    return (
        probes.join(interval_slots, [*keys, "_slot"]).filter(in_interval).drop("_slot")
    )


def with_forward_window_sums(
    df: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    row_time_col: str,
    fact_time_col: str,
    sum_exprs: Mapping[str, Column],
    duration: timedelta,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """For each distinct row, sum the facts with the same key in the window ``(time, time + duration]``.

    Each row yields one output row per combination of the facts' ``group_cols`` present in its window.
    With time blocks of size ``duration``, a window is the tail of one block plus the head of the next.
    Both are running sums, so overlapping windows share work instead of each rescanning the facts.
    """
    time_micros, sum_exprs = col("_at"), {**sum_exprs, "_facts": lit(1)}
    fact_sums = (
        facts.groupBy(*keys, *group_cols, unix_micros(fact_time_col).alias("_at"))
        .agg(*(F.sum(value).alias(name) for name, value in sum_exprs.items()))
        .withColumn("_block", count_whole_periods(time_micros, duration))
    )
    start_micros = unix_micros(row_time_col) + 1
    is_head = col("_is_head")
    probes = (
        df.withColumn("_is_head", explode(lit([0, 1])))
        .withColumns(
            {
                "_block": count_whole_periods(start_micros, duration) + is_head,
                "_at": start_micros + is_head * (to_micros(duration) - 1),
            }
        )
        .join(
            fact_sums.select(*keys, "_block", *group_cols).distinct(), [*keys, "_block"]
        )
    )
    block_window = Window.partitionBy(*keys, *group_cols, "_block")
    head_window = block_window.orderBy(time_micros)
    tail_window = block_window.orderBy(time_micros.desc())
    running_sums = {
        name: when(is_head == 1, F.sum(name).over(head_window)).otherwise(
            F.sum(name).over(tail_window)
        )
        for name in sum_exprs
    }
    return (
        probes.unionByName(fact_sums, allowMissingColumns=True)
        .withColumns(running_sums)
        .filter(is_head.isNotNull() & col("_facts").isNotNull())
        .groupBy(*df.columns, *group_cols)
        .agg(*(F.sum(name).alias(name) for name in sum_exprs))
        .drop("_facts")
    )
