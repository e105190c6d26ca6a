"""Pollution aggregates by country, map grid cell and hotspot of neighbouring sensors."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, try_divide, weekday

from dustline.domain import ALERT_THRESHOLD
from dustline.functions.geo import MAP_CELL
from dustline.functions.times import HOUR, floor_time, utc_date, utc_hour
from dustline.operators.groups import top_n_per_group, with_group_aggregates
from dustline.operators.quantiles import exact_quantiles
from dustline.operators.spatial import Neighbourhoods
from dustline.plans.air.trends import compute_daily_stats, compute_hourly_means
from dustline.plans.history import with_position, read_levels, read_sites, with_country
from dustline.session import save

SATURDAY = 5


def profile_daily_cycle(levels: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute mean and median levels by country, pollutant, weekend flag and UTC hour.

    ``relative_level`` is the ratio of that mean to the country's overall mean for the pollutant.
    """
    group_cols = ["country", "pollution_type", "is_weekend", "hour_of_day"]
    enriched_levels = with_country(levels, sites).withColumns(
        {
            "is_weekend": weekday(utc_date("window_start")) >= SATURDAY,
            "hour_of_day": utc_hour("window_start"),
        }
    )
    profile = exact_quantiles(
        save(enriched_levels.select(*group_cols, "pollution_level")),
        group_cols,
        "pollution_level",
        {"median_level": 0.5},
        count("*").alias("windows"),
        F.sum("pollution_level").alias("total"),
    )
    country_window = Window.partitionBy(
        "country", "pollution_type"
    )  # At most 48 rows per partition.
    mean = col("total") / col("windows")
    country_mean = F.sum("total").over(country_window) / F.sum("windows").over(
        country_window
    )
    return profile.select(
        *group_cols,
        "windows",
        mean.alias("mean_level"),
        "median_level",
        try_divide(mean, country_mean).alias("relative_level")
    )


def rank_sensors(
    levels: DataFrame, sites: DataFrame, top: int = 10, min_windows: int = 12
) -> DataFrame:
    """Return the top sensors by mean per country, pollutant and day, requiring at least ``min_windows`` levels."""
    daily_stats = with_country(
        compute_daily_stats(levels).filter(col("windows") >= min_windows), sites
    )
    group_cols = ["country", "pollution_type", "level_date"]
    ranked = top_n_per_group(
        daily_stats, group_cols, [desc("mean_level"), "sensor_id"], top, "sensor_rank"
    )
    return ranked.select(
        *group_cols,
        "sensor_rank",
        "sensor_id",
        "windows",
        "mean_level",
        "alert_windows"
    )


def map_pollution(levels: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute the median and maximum of outdoor sensor means by map cell, pollutant and hour."""
    outdoor_sensors = (
        with_position(sites).filter("indoor IS NOT TRUE").select("sensor_id", *MAP_CELL)
    )
    group_cols = [*MAP_CELL, "pollution_type", "hour_start"]
    cell_stats = exact_quantiles(
        save(
            compute_hourly_means(levels)
            .join(outdoor_sensors, "sensor_id")
            .select(*group_cols, "mean_level")
        ),
        group_cols,
        "mean_level",
        {"median_level": 0.5},
        count("*").alias("sensors"),
        F.max("mean_level").alias("max_level"),
    )
    return cell_stats.select(*group_cols, "sensors", "median_level", "max_level")


def find_hotspots(
    levels: DataFrame,
    sites: DataFrame,
    radius_m: int = 2000,
    threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Cluster each hour's alerting sensors into connected components, linking sensors within ``radius_m``."""
    alerting_sensors = save(
        levels.filter(col("pollution_level") > threshold)
        .groupBy(floor_time("window_start", HOUR).alias("hour_start"), "sensor_id")
        .agg(F.max("pollution_level").alias("peak"))
        .join(with_position(sites).select("sensor_id", "position"), "sensor_id")
    )
    clustered = Neighbourhoods(
        alerting_sensors, radius_m, by=["hour_start"]
    ).with_cluster(alerting_sensors)
    agg_exprs = {
        "hotspot_id": F.min("sensor_id"),
        "hotspot_sensors": count("*"),
        "hotspot_peak": F.max("peak"),
    }
    return with_group_aggregates(clustered, ["cluster"], **agg_exprs).select(
        "hour_start", "sensor_id", *agg_exprs
    )


def daily_cycle_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's hourly pollution profile for weekdays and weekends."""
    return profile_daily_cycle(
        read_levels(spark, data_dir), read_sites(spark, data_dir)
    )


def most_polluted_sensors(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return the sensors with the highest mean level per country, pollutant and day."""
    return rank_sensors(read_levels(spark, data_dir), read_sites(spark, data_dir), top)


def area_pollution_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an hourly pollution map, using medians for robustness against a single faulty sensor."""
    return map_pollution(read_levels(spark, data_dir), read_sites(spark, data_dir))


def pollution_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster alerting sensors by hour. Large clusters indicate pollution; an isolated sensor may be faulty."""
    return find_hotspots(read_levels(spark, data_dir), read_sites(spark, data_dir))
