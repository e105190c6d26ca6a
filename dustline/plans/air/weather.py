"""Compute weather trends and enrich dust readings with data from the network's weather sensors."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    floor,
    least,
    lit,
    regr_slope,
    struct,
    try_divide,
    unix_date,
    upper,
    when,
)

from dustline.domain import POLLUTANTS, SERIES_KEY
from dustline.functions.times import utc_date
from dustline.operators.temporal_joins import asof_join
from dustline.plans.air.trends import MIN_TREND_DAYS
from dustline.plans.history import coalesce_unknown
from dustline.session import save
from dustline.sources.messages import explode_sensor_values, extract_valid_readings
from dustline.sources.tables import read_measurements

WEATHER_KINDS = ("temperature", "humidity", "pressure")

# Width of each relative humidity band, in percentage points.
HUMIDITY_BAND_WIDTH = 10


def fit_weather_trends(measurements: DataFrame) -> DataFrame:
    """Fit linear trends to each country's daily outdoor weather means, weighting sensors equally within a day."""
    group_cols = ["country", "value_type"]
    sensor_daily_means = save(
        extract_valid_readings(
            measurements.filter("location.indoor IS NOT TRUE"), WEATHER_KINDS
        )
        .withColumns(
            {
                "country": coalesce_unknown("location.country"),
                "day": unix_date(utc_date("event_ts")),
            }
        )
        .groupBy(*group_cols, "sensor_id", "day")
        .agg(avg("reading").alias("value"))
    )
    trends = (
        sensor_daily_means.groupBy(*group_cols, "day")
        .agg(avg("value").alias("value"))
        .groupBy(*group_cols)
        .agg(
            count("*").alias("day_count"),
            avg("value").alias("mean_value"),
            regr_slope("value", "day").alias("slope_per_day"),
        )
        .filter(col("day_count") >= MIN_TREND_DAYS)
    )
    sensor_counts = sensor_daily_means.groupBy(*group_cols).agg(
        count_distinct("sensor_id").alias("sensors")
    )
    return trends.join(sensor_counts, group_cols).select(
        *group_cols, "day_count", "sensors", "mean_value", "slope_per_day"
    )


def attach_weather(
    measurements: DataFrame, max_age: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Join each dust record to the latest temperature and humidity at its location as of its event time."""
    record_key = ["record_id", "sensor_id", "location_id", "event_ts"]
    weather_cols = ("temperature", "humidity")
    value_types = (*POLLUTANTS, *weather_cols)
    # Grouping deduplicates records without changing their means.
    records = save(
        explode_sensor_values(
            measurements.filter(col("event_ts").isNotNull()), value_types
        )
        .groupBy(*record_key)
        .agg(
            *(
                avg(when(col("value_type") == value_type, col("reading"))).alias(
                    value_type.lower()
                )
                for value_type in value_types
            )
        )
    )
    dust_records = records.dropna(how="all", subset=["p1", "p2"]).select(
        *record_key, "p1", "p2"
    )
    value_exprs = {
        name: when(col(name).isNotNull(), struct("record_id", name))
        for name in weather_cols
    }
    weather_records = records.dropna(how="all", subset=weather_cols)
    joined = asof_join(
        dust_records,
        weather_records,
        ["location_id"],
        "event_ts",
        "event_ts",
        value_exprs,
        max_age,
    )
    weather_values = {name: col(name)[name] for name in weather_cols}
    return joined.withColumns(
        {"location_id": col("location_id").cast("bigint"), **weather_values}
    )


def compare_humidity_bands(readings: DataFrame) -> DataFrame:
    """Compute the mean reading per pollutant and humidity band, and its ratio to the same sensors' overall means.

    ``readings`` is the output of ``attach_weather``. Normalising by sensor baselines prevents a site that is
    both humid and polluted from being mistaken for a humidity effect. The last band includes 100%.
    """
    band_start = least(
        floor(col("humidity") / HUMIDITY_BAND_WIDTH) * HUMIDITY_BAND_WIDTH,
        lit(100 - HUMIDITY_BAND_WIDTH),
    )
    sensor_band_stats = (
        readings.filter(col("sensor_id").isNotNull() & col("humidity").between(0, 100))
        .withColumn("humidity_from", band_start.cast("int"))
        .unpivot(["sensor_id", "humidity_from"], ["p1", "p2"], "column", "reading")
        .filter(col("reading").isNotNull())
        .groupBy("sensor_id", upper("column").alias("pollution_type"), "humidity_from")
        .agg(count("*").alias("readings"), F.sum("reading").alias("total"))
    )
    series_window = Window.partitionBy(
        *SERIES_KEY
    )  # At most ten rows per partition, one per band.
    baseline_mean = F.sum("total").over(series_window) / F.sum("readings").over(
        series_window
    )
    return (
        sensor_band_stats.withColumn("usual_total", baseline_mean * col("readings"))
        .groupBy("pollution_type", "humidity_from")
        .agg(
            F.sum("readings").alias("readings"),
            count("*").alias("sensors"),
            (F.sum("total") / F.sum("readings")).alias("mean_reading"),
            try_divide(F.sum("total"), F.sum("usual_total")).alias("relative_reading"),
        )
    )


def weather_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate temperature, humidity and air pressure trends for each country."""
    return fit_weather_trends(read_measurements(spark, data_dir))


def readings_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dust readings enriched with the weather at measurement time, for use as model input."""
    return attach_weather(read_measurements(spark, data_dir))


def humidity_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how dust readings vary with humidity.

    Optical sensors count water droplets as dust, so fog can trigger alerts.
    """
    return compare_humidity_bands(readings_with_weather(spark, data_dir))
