"""Exact quantiles for groups of any size.

Spark's ``percentile`` keeps every distinct value of a group in one task's memory. Clamping values to
a range that contains the quantile preserves the quantile but leaves few distinct values. For large
groups, that range is narrowed iteratively with mergeable sketches.
If no group is large, each is sorted instead, which is cheaper than counting its values once per quantile.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_if,
    floor,
    get,
    lit,
    percentile,
    percentile_approx,
    size,
    sort_array,
    when,
)

from dustline.functions.numbers import clamp
from dustline.operators.groups import broadcast_if_small, join_summary
from dustline.session import save

MAX_VALUES_IN_MEMORY = 200_000

# Each pass splits a range into this many equal-frequency buckets and keeps at most four of them.
_SKETCH_BUCKETS = 200
_SKETCH_ACCURACY = 10 * _SKETCH_BUCKETS


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    *aggregates: Column,
    max_values: int = MAX_VALUES_IN_MEMORY,
) -> DataFrame:
    """Return one row per group with the keys, a column per entry in ``quantiles``, and any extra ``aggregates``.

    Quantile q is linearly interpolated at position q * (n - 1) of the group's sorted non-null values.
    ``df`` is scanned more than once, so it should be a table or otherwise cheap to recompute.
    """
    if max_values < 4 * _SKETCH_BUCKETS:
        raise ValueError(f"max_values must be at least {4 * _SKETCH_BUCKETS}.")
    group_sizes = df.groupBy(*keys).agg(count(value_col).alias("_size"))
    max_group_size = group_sizes.agg(F.max("_size")).first()[0] or 0
    if max_group_size <= max_values:
        sorted_values = sort_array(collect_list(col(value_col).cast("double")))
        groups = df.groupBy(*keys).agg(
            *(sorted_values.alias(name) for name in quantiles), *aggregates
        )
        return groups.withColumns(
            {name: _interpolate(col(name), q) for name, q in quantiles.items()}
        )

    large_groups = broadcast_if_small(
        save(group_sizes.filter(col("_size") > max_values))
    )
    n_passes = math.ceil(math.log(max_group_size / max_values, _SKETCH_BUCKETS / 4))
    joined, quantile_exprs = df, []
    for name, q in quantiles.items():
        ranges = large_groups.withColumns(
            {"_low": lit(-math.inf), "_high": lit(math.inf)}
        )
        for _ in range(n_passes):
            ranges = broadcast_if_small(
                save(_narrow_ranges(df, ranges, keys, col(value_col), q, max_values))
            )
        low_col = f"_low_{name}"
        high_col = f"_high_{name}"
        joined = join_summary(
            joined, ranges.drop("_size").toDF(*keys, low_col, high_col), keys, "left"
        )
        quantile_exprs.append(
            percentile(clamp(col(value_col), col(low_col), col(high_col)), q).alias(
                name
            )
        )
    return joined.groupBy(*keys).agg(*quantile_exprs, *aggregates)


def _interpolate(sorted_values: Column, q: float) -> Column:
    """Return quantile ``q`` of a sorted array, or null if it is empty. Rounding matches ``percentile``."""
    position = (size(sorted_values) - 1) * float(q)
    low_index = floor(position)
    high_index = ceil(position)
    low = get(sorted_values, low_index.cast("int"))
    high = get(sorted_values, high_index.cast("int"))
    return when(low == high, low).otherwise(
        (high_index - position) * low + (position - low_index) * high
    )


def _narrow_ranges(
    df: DataFrame,
    ranges: DataFrame,
    keys: Sequence[str],
    value: Column,
    q: float,
    max_values: int,
) -> DataFrame:
    """Narrow each range to the bucket containing the quantile, plus one on each side to allow for sketch error."""
    value_in_range = when((value > col("_low")) & (value < col("_high")), value)
    range_stats = (
        join_summary(df, ranges, keys)
        .groupBy(*keys, "_size", "_low", "_high")
        .agg(
            count_if(value <= col("_low")).alias("_below"),
            count(value_in_range).alias("_inside"),
            percentile_approx(
                value_in_range,
                [i / _SKETCH_BUCKETS for i in range(_SKETCH_BUCKETS + 1)],
                _SKETCH_ACCURACY,
            ).alias("_marks"),
        )
    )
    rank = (col("_size") - 1) * q - col("_below")
    bucket = when(
        col("_inside") > max_values, floor(rank * _SKETCH_BUCKETS / col("_inside"))
    )

    def get_boundary(index: Column) -> Column:
        return get("_marks", clamp(index, 0, _SKETCH_BUCKETS).cast("int"))

    return range_stats.select(
        *keys,
        "_size",
        when(bucket >= 1, get_boundary(bucket - 1))
        .otherwise(col("_low"))
        .alias("_low"),
        when(bucket + 2 <= _SKETCH_BUCKETS, get_boundary(bucket + 2))
        .otherwise(col("_high"))
        .alias("_high"),
    )
