"""Shared inputs for analyses: deduplicated report history and sensor site details."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit, max_by

from dustline.domain import REPORT_KEY
from dustline.functions.columns import with_column_no_pushdown
from dustline.functions.geo import (
    has_valid_location,
    map_cell,
    parse_latitude,
    parse_longitude,
    position,
)
from dustline.functions.numbers import finite_or_null
from dustline.sources.tables import read_table

UNKNOWN = "unknown"


def get_latest_versions(history: DataFrame) -> DataFrame:
    """Return the latest record per sensor, pollutant and window, with non-finite levels set to null.

    Versions are partially aggregated before the shuffle, so each window is reduced to one row
    regardless of how often it was published.
    """
    for key in REPORT_KEY:
        history = history.filter(col(key).isNotNull())
    return history.groupBy(*REPORT_KEY).agg(
        max_by("window_end", "record_id").alias("window_end"),
        max_by(finite_or_null("pollution_level"), "record_id").alias("pollution_level"),
        max_by("publish_ts", "record_id").alias("publish_ts"),
    )


def get_latest_levels(history: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the key, ``pollution_level`` and ``extra_cols`` of windows whose latest version has a non-null level."""
    levels = get_latest_versions(history).filter(col("pollution_level").isNotNull())
    return levels.select(*REPORT_KEY, "pollution_level", *extra_cols)


def read_levels(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    return get_latest_levels(read_table(spark, data_dir, "report_history"), *extra_cols)


def join_sensor_locations(sensors: DataFrame, locations: DataFrame) -> DataFrame:
    """Left join registered sensors to their locations; unmatched sensors get null location columns."""
    return sensors.join(locations, "location_id", "left")


def read_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_sensor_locations(
        read_table(spark, data_dir, "sensors"), read_table(spark, data_dir, "locations")
    )


def with_position(
    df: DataFrame, latitude_col: str = "latitude", longitude_col: str = "longitude"
) -> DataFrame:
    """Parse coordinate strings, drop rows with invalid locations, and add the map cell and ``position``."""
    coordinates = array(
        parse_latitude(col(latitude_col)), parse_longitude(col(longitude_col))
    )
    latitude = col("_degrees")[0]
    longitude = col("_degrees")[1]
    return (
        with_column_no_pushdown(df, "_degrees", coordinates)
        .filter(has_valid_location(latitude, longitude))
        .withColumns(
            {**map_cell(latitude, longitude), "position": position(latitude, longitude)}
        )
        .drop("_degrees")
    )


def coalesce_unknown(col_name: str) -> Column:
    """Replace nulls in a string column with ``unknown``."""
    return coalesce(col_name, lit(UNKNOWN))


def with_country(df: DataFrame, sites: DataFrame, *extra_cols: str) -> DataFrame:
    """Add each sensor's registered country (``unknown`` if missing) and any ``extra_cols`` from its site."""
    joined = df.join(
        sites.select("sensor_id", "country", *extra_cols), "sensor_id", "left"
    )
    return joined.withColumn("country", coalesce_unknown("country"))
