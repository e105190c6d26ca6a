"""Spark helpers shared by the operators: document keys, result columns and Arrow UDFs."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    lit,
    pmod,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from dustline.llm.ragged import CHUNK_BYTES, chunk_bounds
from dustline.session import save, create_scratch_folder, session_settings
from dustline.sources.files import Location
from dustline.sources.tables import repartition_records, table_path

NULL_ID_RANK = 2**63 - 1
DOCUMENT_KEY_COLUMNS = ("rank", "version")

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = Lock()


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, name))
    return repartition_records(df, "doc_id") if name == "documents" else df


def text_or_empty(name: str = "text") -> Column:
    return coalesce(col(name).cast("string"), lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, regardless of how many times ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def document_key() -> dict[str, Column]:
    """Return the key that identifies and sorts documents: ``doc_id`` (nulls last), then a hash of the text.

    Rows are treated as the same document only if both the id and the text match.
    """
    rank = coalesce(col("doc_id").cast("long"), lit(NULL_ID_RANK))
    return {"rank": rank, "version": xxhash64(text_or_empty())}


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    return documents.select(
        *(key.alias(name) for name, key in document_key().items()),
        text_or_empty().alias("text"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    name = unique_column_name(df, "record")
    return _flatten_struct(df.withColumn(name, struct_col), name)


def join_lookup_table(
    df: DataFrame, join_keys: Mapping[str, Column], lookup_df: DataFrame
) -> DataFrame:
    """Left join the non-key columns of ``lookup_df``, which must be unique on ``join_keys``."""
    aliases = {key: unique_column_name(df, key) for key in join_keys}
    struct_name = unique_column_name(df, "found")
    values = struct(
        *(column for column in lookup_df.columns if column not in join_keys)
    ).alias(struct_name)
    lookup_df = lookup_df.select(
        *(col(key).alias(name) for key, name in aliases.items()), values
    )
    joined_df = df.join(
        lookup_df,
        [join_keys[key] == col(name) for key, name in aliases.items()],
        "left",
    )
    return _flatten_struct(joined_df.drop(*aliases.values()), struct_name)


def _flatten_struct(df: DataFrame, name: str) -> DataFrame:
    return df.withColumns(
        {field: col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def materialize(df: DataFrame) -> DataFrame:
    """Write an intermediate result to shared storage and clean up its upstream shuffle files."""
    with session_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return save(df)


def hash_sample(df: DataFrame, key: str, size: int) -> DataFrame:
    """Sample up to ``size`` rows with the smallest hashes of ``key``, shuffling only about twice that many."""
    unit_hash = pmod(xxhash64(key), lit(2**53)) / 2**53
    return (
        df.where(unit_hash < (2 * size + 64) / max(1, df.count()))
        .orderBy(unit_hash, *df.columns)
        .limit(size)
    )


def with_text_metrics(
    df: DataFrame,
    metric_fn: Callable[..., Iterable],
    schema_ddl: str,
    *inputs: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema_ddl`` by applying ``metric_fn`` to ``inputs`` in an Arrow UDF.

    ``metric_fn`` takes one Arrow array per input, with the texts first, and returns one array per output column.
    It is called on chunks of whole rows that are small enough to stay in the CPU cache.
    """
    ship_library(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    def compute_metrics(*columns: pa.Array) -> pa.Array:
        chunks = [pa.array([], arrow_type)]
        for start, stop in chunk_bounds(columns[0], chunk_bytes):
            results = metric_fn(*(column[start:stop] for column in columns))
            arrays = [
                pa.array(result, field.type)
                for result, field in zip(results, arrow_type, strict=True)
            ]
            chunks.append(pa.StructArray.from_arrays(arrays, fields=list(arrow_type)))
        return pa.concat_arrays(chunks)

    # Mark the UDF as nondeterministic, or filter pushdown on a result column would evaluate it twice.
    return with_struct_fields(
        df, arrow_udf(compute_metrics, schema).asNondeterministic()(*inputs)
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str | StructType,
) -> DataFrame:
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    return map_partitions(
        df,
        lambda batches: (result for batch in batches for result in func(batch)),
        schema,
    )


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to executors so that Python tasks can import it without installing it."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc in _shipped_contexts:
            return
        package_dir = Path(__file__).parents[1]
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        scratch_dir = Location(spark, create_scratch_folder(spark))
        zip_name = f"{package_dir.name}-tasks.zip"
        scratch_dir.add_file(zip_name, buffer.getvalue())
        sc.addPyFile((scratch_dir / zip_name).path)
        _shipped_contexts.add(sc)
