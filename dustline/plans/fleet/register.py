"""Maintain the sensor registry from the metadata included in each measurement."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, min_by, struct, when

from dustline.functions.times import HOUR, max_timestamp, floor_time, min_timestamp
from dustline.operators.runs import find_runs
from dustline.operators.temporal_joins import interval_join
from dustline.operators.timeline import with_next_time
from dustline.plans.history import get_latest_levels
from dustline.session import save, create_scratch_folder
from dustline.sources.schemas import TABLE_SCHEMAS
from dustline.sources.stores import VersionedTable, new_label
from dustline.sources.tables import read_measurements, read_table

REGISTRY_SCHEMA = f"{TABLE_SCHEMAS['sensors']}, merge_action string"


def upsert_registry(registry: DataFrame, measurements: DataFrame) -> DataFrame:
    """Upsert each sensor's latest observation into the registry and record the ``merge_action``.

    An entry is updated only by a newer observation. Nulls never overwrite existing values, and sensors
    are never deleted.
    """
    observation = struct(
        col("sensor.pin").alias("pin"),
        col("sensor.sensor_type.id").cast("bigint").alias("sensor_type_id"),
        col("location_id").cast("bigint").alias("location_id"),
        col("event_ts").alias("updated_at"),
    )
    latest_observations = (
        _filter_valid_observations(measurements)
        .groupBy("sensor_id")
        .agg(max_by(observation, struct("event_ts", "record_id")).alias("observed"))
    )
    is_newer = coalesce(
        col("updated_at") < col("observed.updated_at"), col("observed").isNotNull()
    )
    action = (
        when(col("registered").isNull(), "insert")
        .when(is_newer, "update")
        .otherwise("keep")
    )
    merged_columns = (
        coalesce(when(is_newer, col("observed")[name]), name).alias(name)
        for name in ("pin", "sensor_type_id", "location_id", "updated_at")
    )
    joined = registry.withColumn("registered", lit(True)).join(
        latest_observations, "sensor_id", "full"
    )
    return joined.select("sensor_id", *merged_columns, action.alias("merge_action"))


def build_location_history(measurements: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of sensor locations, each valid from its first observation until the next change."""
    observations = (
        _filter_valid_observations(measurements)
        .groupBy("sensor_id", "event_ts")
        .agg(max_by("location_id", "record_id").cast("bigint").alias("location_id"))
    )
    location_runs = find_runs(
        observations,
        ["sensor_id"],
        ["event_ts", "location_id"],
        floor_time("event_ts", HOUR),
        lambda previous, current: previous["location_id"] == current["location_id"],
    ).withColumn("valid_from", col("first.event_ts"))
    return with_next_time(
        location_runs, ["sensor_id"], "valid_from", "valid_to", HOUR
    ).select(
        "sensor_id",
        "valid_from",
        "valid_to",
        "first.location_id",
        col("length").alias("observations"),
    )


def attach_historical_location(
    history: DataFrame, location_history: DataFrame, registry: DataFrame
) -> DataFrame:
    """Join each level to its sensor's location as of the window start, and add the ``location_source``.

    The source is ``observed`` within a location history interval. Earlier levels use the first observed location,
    as ``first_observed``. The registry holds current locations, so ``register`` applies only if the sensor was never
    observed or its entry predates the first observation. Otherwise the source is ``unknown``.
    Each level matches exactly one interval.
    """
    first_locations = location_history.groupBy("sensor_id").agg(
        F.min("valid_from").alias("valid_to"),
        min_by("location_id", "valid_from").alias("first_location"),
    )
    first_seen = col("valid_to")
    use_registry = col("location_id").isNotNull() & (
        first_seen.isNull() | (col("updated_at") < first_seen)
    )
    source = (
        when(use_registry, "register")
        .when(first_seen.isNotNull(), "first_observed")
        .otherwise("unknown")
    )
    fallback_intervals = (
        history.select("sensor_id")
        .distinct()
        .join(first_locations, "sensor_id", "left")
        .join(registry, "sensor_id", "left")
        .select(
            "sensor_id",
            min_timestamp().alias("valid_from"),
            "valid_to",
            when(use_registry, col("location_id"))
            .otherwise(col("first_location"))
            .alias("location_id"),
            source.alias("location_source"),
        )
    )
    observed_intervals = location_history.withColumn(
        "location_source", lit("observed")
    ).select(*fallback_intervals.columns)
    intervals = fallback_intervals.union(observed_intervals).withColumn(
        "valid_to", coalesce("valid_to", max_timestamp())
    )
    levels = get_latest_levels(history)
    located_levels = interval_join(
        levels, intervals, ["sensor_id"], "window_start", "valid_from", "valid_to", HOUR
    )
    return located_levels.select(*levels.columns, "location_id", "location_source")


def _filter_valid_observations(measurements: DataFrame) -> DataFrame:
    return measurements.dropna(subset=["sensor_id", "event_ts", "location_id"])


def sensor_register_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert measurement metadata into the registry at ``output``, seeded from the ``sensors`` table."""
    table = VersionedTable(
        spark, output or create_scratch_folder(spark), REGISTRY_SCHEMA
    )
    registry = (
        table.read() if table.labels() else read_table(spark, data_dir, "sensors")
    )
    table.replace(
        upsert_registry(registry, read_measurements(spark, data_dir)), new_label()
    )
    return table.read()


def sensor_location_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save each sensor's location history for point-in-time lookups."""
    return save(build_location_history(read_measurements(spark, data_dir)), output)


def located_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save levels with their location at measurement time, which may differ from the sensor's current location."""
    history, registry = (
        read_table(spark, data_dir, name) for name in ("report_history", "sensors")
    )
    return save(
        attach_historical_location(
            history, sensor_location_history(spark, data_dir), registry
        ),
        output,
    )
