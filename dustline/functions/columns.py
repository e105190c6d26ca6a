"""General-purpose column helpers."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode_outer, isnotnull
from pyspark.sql.types import StructType


def all_not_null(*columns: Column | str) -> Column:
    """Return whether all the columns are non-null."""
    return reduce(operator.and_, map(isnotnull, columns))


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, blocking predicate pushdown so that downstream filters do not recompute it.

    Spark pushes a filter below a projection by inlining the projected expression, but it cannot
    push a filter below a generator whose output the filter references.
    """
    # When Spark 4.1 splits a struct into fields below stacked generators, it loses track of the columns after it.
    structs_last = sorted(
        df.schema, key=lambda field: isinstance(field.dataType, StructType)
    )
    result_df = df.select(*(field.name for field in structs_last)).withColumn(
        name, explode_outer(array(value))
    )
    return result_df.select(*dict.fromkeys([*df.columns, name]))
