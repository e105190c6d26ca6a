"""Maximal runs of consecutive rows (gaps and islands), computed per block and merged across block boundaries."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lag, lead, lit, struct, when

ContinuationPredicate = Callable[[Column, Column], Column]
RunAggregates = Mapping[str, tuple[Callable[[str], Column], Column]]


def find_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    block: Column,
    continues: ContinuationPredicate,
    aggregates: RunAggregates | None = None,
    min_length: int = 1,
) -> DataFrame:
    """Return one row per run of at least ``min_length`` rows: the keys, ``first``, ``last``, ``length`` and aggregates.

    ``order_cols`` must order each key's rows without ties, and make up the ``first`` and ``last`` structs.
    ``continues(previous, current)`` takes two such structs and returns whether they belong to the same run.
    ``block`` must be non-decreasing in that order. ``aggregates`` maps each output column name to a function
    (``F.sum``, ``F.min`` or ``F.max``) and its input.

    Runs in the interior of a block are final after the first pass. Only partial runs at a block's two boundaries
    are merged across blocks, so for each key a task holds either one block or two rows per block.
    """
    aggregates = {"length": (F.sum, lit(1)), **(aggregates or {})}
    row_struct = struct(*order_cols, block.alias("_block"))
    single_row_runs = df.select(
        *keys,
        block.alias("_scope"),
        row_struct.alias("first"),
        row_struct.alias("last"),
        *(value.alias(name) for name, (_, value) in aggregates.items()),
    )

    def continues_across_blocks(previous: Column, current: Column) -> Column:
        return (previous["_block"] != current["_block"]) & continues(previous, current)

    partial_runs = _merge_adjacent(
        single_row_runs, keys, continues, aggregates, min_length
    )
    rescoped_runs = partial_runs.withColumn(
        "_scope", when(~col("_at_edge"), col("_scope"))
    )
    runs = _merge_adjacent(
        rescoped_runs, keys, continues_across_blocks, aggregates, min_length
    )
    return runs.filter(col("length") >= min_length).drop("_scope", "_run", "_at_edge")


def _merge_adjacent(
    runs: DataFrame,
    keys: Sequence[str],
    continues: ContinuationPredicate,
    aggregates: RunAggregates,
    min_length: int,
) -> DataFrame:
    """Merge contiguous partial runs within each ``_scope``, dropping those that cannot reach ``min_length``."""
    order_cols = (
        f"first.{name}" for name in runs.schema["first"].dataType.fieldNames()
    )
    window = Window.partitionBy(*keys, "_scope").orderBy(*order_cols)
    previous = col("_previous")
    following = col("_following")
    continues_previous = coalesce(continues(previous, col("first")), lit(False))
    is_candidate = col("_at_edge") | (col("length") >= min_length)
    return (
        runs.withColumns(
            {
                "_previous": lag("last").over(window),
                "_following": lead("first").over(window),
            }
        )
        .withColumn("_at_edge", previous.isNull() | following.isNull())
        .filter(is_candidate | continues_previous | continues(col("last"), following))
        .withColumn(
            "_run",
            count_if(~continues_previous).over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*keys, "_scope", "_run")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.max("_at_edge").alias("_at_edge"),
            *(agg_func(name).alias(name) for name, (agg_func, _) in aggregates.items()),
        )
        .filter(is_candidate)
    )
