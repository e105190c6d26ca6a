"""Idempotent Parquet writes that can be retried after a failure without duplicating or losing rows.

Each write has a label, such as a micro-batch id. It is staged in a hidden folder and committed with a
single rename; a write whose label already exists is skipped. Nothing is overwritten or deleted. Like
Spark's own streaming checkpoints, this requires an atomic rename and a single writer at a time.
"""

import json
import uuid
from collections.abc import Sequence
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    element_at,
    lit,
    max_by,
    split,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import DataType

from dustline.functions.times import utc_date
from dustline.sources.files import Location

# This file marks a folder as a versioned table. If not partitioned by day, each version has a single partition.
_VERSIONED_MARKER = "_versioned"
_FULL_TABLE_PARTITION = "all"

# A partition with this suffix holds a delta for its day. The merge rule file stores the key and recency columns.
_DELTA = "-delta"
_MERGE_RULE = "_merge_rule"


def new_label() -> str:
    """Generate a unique write label that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def day_partition(timestamp: Column | str) -> Column:
    """Return the partition value for a timestamp: its UTC date, or ``unknown`` if it is null."""
    return coalesce(utc_date(timestamp).cast("string"), lit("unknown"))


def distinct_days(df: DataFrame, day: Column) -> list[str]:
    """Collect the distinct day partition values. The result is small: one short string per calendar day."""
    return [row[0] for row in df.select(day).distinct().collect()]


def append_once(
    df: DataFrame, path: str, label: str, day: Column | None = None
) -> None:
    """Idempotently append rows to the table at ``path`` as the folder ``label``, partitioned by ``day`` if given."""
    Location(df.sparkSession, path).add_once(
        label, lambda staging: _write(df, staging, day)
    )


def read_appended(
    spark: SparkSession, path: str, schema: str, days: Sequence[str] | None = None
) -> DataFrame:
    """Read the append-only table at ``path``, or only the given days. Returns no rows if nothing is written yet."""
    patterns = (
        [path]
        if days is None
        else [f"{path}/[^_]*/{partition}" for partition in _day_partition_names(days)]
    )
    return _read_folders(
        spark,
        [
            pattern
            for pattern in patterns
            if Location(spark, pattern).matches_anything()
        ],
        schema,
    )


def read_current_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the current rows of a table that must exist: plain or partitioned Parquet, append-only or versioned."""
    table = Location(spark, path)
    if _is_versioned(table):
        return VersionedTable(spark, path, schema).read()
    return load_parquet(spark.read, table, schema)


def load_parquet(
    reader: DataFrameReader | DataStreamReader, table: Location, schema: str
) -> DataFrame:
    """Read or stream all files of a table with the declared schema.

    ``recursiveFileLookup`` disables partition discovery from folder names such as ``topic=alert``,
    so it is enabled only for tables without such folders.
    """
    is_partitioned = table.is_folder() and (table / "*=*").matches_anything()
    df = (
        reader.schema(schema)
        .option("recursiveFileLookup", not is_partitioned)
        .parquet(table.path)
    )
    return df.select(*DataType.fromDDL(schema).fieldNames()) if is_partitioned else df


def list_superseded(spark: SparkSession, table: str) -> list[str]:
    """List the folders of a versioned table that later updates have replaced, and that retention may remove."""
    versioned_table = VersionedTable(spark, table, "")
    return versioned_table.superseded() if _is_versioned(versioned_table.root) else []


class VersionedTable:
    """A table where each update writes a new version: a full snapshot, the changed day partitions, or their deltas.

    The current state is the latest snapshot of each partition merged with its later deltas. The folder listing is
    cached per instance, so the single writer should reuse its instance, and a reader should create a new one to see
    later updates.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, day: Column | None = None
    ):
        self.spark = spark
        self.schema = schema
        self.day = day
        self.root = Location(spark, path)

    def labels(self) -> list[str]:
        """Return the labels of all committed updates, oldest first."""
        return [version.partition("-")[2] for version in self._versions]

    def read(self, days: Sequence[str] | None = None) -> DataFrame:
        """Read the current rows of the table, or only the given days. Only partitions with deltas are shuffled."""
        partition_layers = [
            layers
            for partition, layers in self._layers.items()
            if days is None or partition in _day_partition_names(days)
        ]
        compacted_df = self._read(
            [layers[0] for layers in partition_layers if len(layers) == 1]
        )
        folders_to_merge = [
            folder
            for layers in partition_layers
            if len(layers) > 1
            for folder in layers
        ]
        if not folders_to_merge:
            return compacted_df
        version = element_at(split(col("_metadata.file_path"), "/"), -3)
        merge_rule = json.loads((self.root / _MERGE_RULE).read_bytes())
        return compacted_df.unionByName(
            _get_latest_per_key(
                self._read(folders_to_merge).withColumn("_layer", version), **merge_rule
            )
        )

    def superseded(self) -> list[str]:
        """List the folders that reads no longer need. The latest version is kept, as the next is numbered from it."""
        active_folders = {
            folder for layers in self._layers.values() for folder in layers
        }
        active_versions = {folder.partition("/")[0] for folder in active_folders} | set(
            self._versions[-1:]
        )
        stale_folders = [
            folder
            for folder in self._parts()
            if folder not in active_folders
            and folder.partition("/")[0] in active_versions
        ]
        return sorted(
            f"{self.root.path}/{name}"
            for name in (*stale_folders, *(set(self._versions) - active_versions))
        )

    def replace(self, df: DataFrame, label: str, days: Sequence[str] = ()) -> None:
        """Replace the day partitions present in ``df``, or the whole table if it is unpartitioned.

        Any of ``days`` that has no rows in ``df`` becomes empty.
        """
        self._add_version(df, label, self.day, days)

    def upsert(
        self,
        changes: DataFrame,
        label: str,
        key: Sequence[str],
        recency: Sequence[str] = (),
        max_deltas: int = 0,
    ) -> None:
        """Upsert rows, keeping the row with the greatest ``recency`` per key and preferring the incoming row on ties.

        Changes to an existing day partition are written as deltas until it has ``max_deltas`` of them; the next
        upsert compacts it. All deltas of a table must use the same key and recency columns.
        """
        if label in self.labels():
            return
        days, partition_col, delta_days = None, self.day, []
        if self.day is not None:
            days = distinct_days(changes, self.day)
            delta_days = [
                day
                for day in days
                if 0 < len(self._layers.get(f"day={day}", ())) <= max_deltas
            ]
        if delta_days:
            self._agree_on({"key": list(key), "recency": list(recency)})
            days = [day for day in days if day not in delta_days]
            partition_col = concat(
                self.day, when(self.day.isin(delta_days), _DELTA).otherwise("")
            )
        combined_df = changes.withColumn("_layer", lit(1)).unionByName(
            self.read(days).withColumn("_layer", lit(0))
        )
        self._add_version(
            _get_latest_per_key(combined_df, key, recency), label, partition_col
        )

    @cached_property
    def _versions(self) -> list[str]:
        return self.root.names()

    @cached_property
    def _layers(self) -> dict[str, list[str]]:
        """Map each partition to its layers: the folders of its latest snapshot and of the later deltas."""
        return _stack_layers({}, self._parts())

    def _parts(self) -> list[str]:
        return self.root.glob("[0-9]*/[^_.]*")

    def _read(self, folders: Sequence[str]) -> DataFrame:
        return _read_folders(
            self.spark,
            [f"{self.root.path}/{folder}" for folder in folders],
            self.schema,
        )

    def _agree_on(self, merge_rule: dict[str, list[str]]) -> None:
        self.root.add_file(_MERGE_RULE, json.dumps(merge_rule).encode())
        if json.loads((self.root / _MERGE_RULE).read_bytes()) != merge_rule:
            raise ValueError(
                f"The deltas of {self.root.path} are merged by another key or recency."
            )

    def _add_version(
        self,
        df: DataFrame,
        label: str,
        partition_col: Column | None,
        days: Sequence[str] = (),
    ) -> None:
        def write_version(staging: Location) -> None:
            _write(
                df,
                staging / _FULL_TABLE_PARTITION if partition_col is None else staging,
                partition_col,
            )
            for name in _day_partition_names(days):
                (staging / name).make_folder()

        versions, layers = self._versions, self._layers
        if versions and not _is_versioned(self.root):
            raise ValueError(
                f"{self.root.path} already holds a table that is not versioned."
            )
        if label not in self.labels():
            version = f"{int(versions[-1].partition('-')[0]) + 1 if versions else 0:012d}-{label}"
            self.root.add_file(_VERSIONED_MARKER)
            _stack_layers(
                layers,
                [
                    f"{version}/{name}"
                    for name in self.root.add_once(version, write_version).names()
                ],
            )
            versions.append(version)


def _stack_layers(
    layers: dict[str, list[str]], folders: Sequence[str]
) -> dict[str, list[str]]:
    """Apply ``version/partition`` folders, oldest first, to ``layers``: deltas append and snapshots replace."""
    for folder in folders:
        partition = folder.partition("/")[2].removesuffix(_DELTA)
        layers[partition] = (
            [*layers.get(partition, ()), folder]
            if folder.endswith(_DELTA)
            else [folder]
        )
    return layers


def _get_latest_per_key(
    df: DataFrame, key: Sequence[str], recency: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``recency``. The greatest ``_layer`` breaks ties."""
    values = struct(*(name for name in df.columns if name not in (*key, "_layer")))
    latest_values = max_by(values, struct(*recency, "_layer")).alias("winner")
    return df.groupBy(*key).agg(latest_values).select(*key, "winner.*")


def _is_versioned(table: Location) -> bool:
    return table.is_folder() and (table / _VERSIONED_MARKER).exists()


def _day_partition_names(days: Sequence[str]) -> set[str]:
    return {f"day={name}" for name in days}


def _write(df: DataFrame, folder: Location, day: Column | None) -> None:
    """Write Parquet, partitioned by ``day`` if given. Rebalancing avoids small files and splits skewed days."""
    if day is None:
        df.write.parquet(folder.path)
    else:
        df.withColumn("day", day).hint("rebalance", "day").write.partitionBy(
            "day"
        ).parquet(folder.path)


def _read_folders(
    spark: SparkSession, folders: Sequence[str], schema: str
) -> DataFrame:
    return (
        spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*folders)
    )
