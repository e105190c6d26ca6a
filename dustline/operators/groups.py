"""Helpers for joining group aggregates back to their rows and selecting the top N rows per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

# Each row holds only a few keys and numbers, so this caps a broadcast at tens of megabytes.
MAX_BROADCAST_ROWS = 200_000


def broadcast_if_small(summary: DataFrame) -> DataFrame:
    """Add a broadcast hint to a small, materialized summary to avoid shuffling the large groups it is joined to.

    A summary with more than ``MAX_BROADCAST_ROWS`` rows is returned unchanged, for a shuffle join.
    """
    return broadcast(summary) if summary.count() <= MAX_BROADCAST_ROWS else summary


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a per-group summary using null-safe equality on ``keys``.

    The null-safe comparison also gives each side its own shuffle, the plan shape that adaptive query execution
    needs to split a skewed key across tasks. A summary that turns out to be small is broadcast instead.
    """
    key_aliases = {key: f"_summary_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(summary.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row. Unlike a window function, this does not need the whole group in one task."""
    summary = df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return join_summary(df, summary, keys)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so each task emits at most ``n`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)
