"""Spark session setup, and scratch space in the cluster's shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from dustline.sources.files import Location

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default encoding, this one has the statistics that let timestamp filters skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Capturing the Python call site of every column operation takes about as long as building the plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_scoped_scratch_folders: ContextVar[list[Location]] = ContextVar("scratch_of_scope")


def build_session(
    app_name: str = "dustline",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Build a session with the project defaults. Jobs run on any session, regardless of time zone or ANSI mode."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="dustline-"))
    return context.getCheckpointDir()


def create_app_scratch_folder(spark: SparkSession) -> Location:
    """Like ``create_scratch_folder``, but unscoped: the folder lasts until it is removed or the application ends."""
    return Location(spark, get_checkpoint_dir(spark)).make_temporary_child(
        f"dustline-{uuid.uuid4().hex}"
    )


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder in the checkpoint directory, removed when the ``scratch_scope`` or application ends."""
    folder = create_app_scratch_folder(spark)
    _scoped_scratch_folders.get([]).append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Clean up the scratch folders this thread creates in the block, so they don't accumulate in long-running jobs."""
    created_folders: list[Location] = []
    token = _scoped_scratch_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in created_folders:
            folder.remove_if_temporary()


def save(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize a DataFrame as a new Parquet table and read it back. An existing table is never overwritten.

    Without a path the table is written to scratch space. This truncates the lineage of a reused result,
    survives executor loss and gives the planner accurate size statistics.
    """
    spark = df.sparkSession
    path = path or f"{create_scratch_folder(spark)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def save_partitioned(
    df: DataFrame,
    partition_col: str,
    path: str | None = None,
    values: Sequence[str] = (),
) -> DataFrame:
    """Like ``save``, but partitioned by a low-cardinality column.

    If ``values`` is given, each partition is written in a separate pass, which avoids a sort. It must list all of
    the column's values, and they must be plain words that need no path escaping.
    """
    spark = df.sparkSession
    path = path or f"{create_scratch_folder(spark)}/rows"
    if values:
        for value in values:
            df.filter(df[partition_col] == value).drop(partition_col).write.parquet(
                f"{path}/{partition_col}={value}"
            )
    else:
        df.write.partitionBy(partition_col).parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
