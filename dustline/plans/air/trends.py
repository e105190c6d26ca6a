"""Long-term pollution analysis: daily statistics, trends and level distributions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    create_map,
    lit,
    percentile_approx,
    regr_slope,
    unix_date,
    when,
)

from dustline.domain import ALERT_THRESHOLD, REPORT_SLIDE_DURATION, SERIES_KEY
from dustline.functions.times import DAY, HOUR, floor_time, utc_date
from dustline.plans.history import read_levels

MIN_TREND_DAYS = 3
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A daily mean is checked against a limit only if at least this fraction of the day's windows has a level.
MIN_DAILY_COVERAGE = 0.75


def compute_hourly_means(levels: DataFrame) -> DataFrame:
    """Compute ``mean_level`` per series and UTC hour."""
    hourly_groups = levels.groupBy(
        *SERIES_KEY, floor_time("window_start", HOUR).alias("hour_start")
    )
    return hourly_groups.agg(avg("pollution_level").alias("mean_level"))


def compute_daily_stats(levels: DataFrame) -> DataFrame:
    """Compute the count, mean, minimum, maximum and number of alert windows per series and UTC day."""
    return levels.groupBy(
        *SERIES_KEY, utc_date("window_start").alias("level_date")
    ).agg(
        count("*").alias("windows"),
        avg("pollution_level").alias("mean_level"),
        F.min("pollution_level").alias("min_level"),
        F.max("pollution_level").alias("max_level"),
        count_if(col("pollution_level") > ALERT_THRESHOLD).alias("alert_windows"),
    )


def fit_trends(levels: DataFrame) -> DataFrame:
    """Fit a least-squares linear trend to each series' daily means, weighting all days equally."""
    epoch_day = unix_date("level_date")
    slope = regr_slope("mean_level", epoch_day)
    trends = (
        compute_daily_stats(levels)
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("day_count"),
            F.min("level_date").alias("first_date"),
            F.max("level_date").alias("last_date"),
            avg("mean_level").alias("mean_level"),
            slope.alias("slope_per_day"),
            (avg("mean_level") - slope * (avg(epoch_day) - F.min(epoch_day))).alias(
                "start_level"
            ),
        )
    )
    return trends.filter(col("day_count") >= MIN_TREND_DAYS)


def compute_daily_distribution(levels: DataFrame) -> DataFrame:
    """Compute the network-wide count, maximum, alert rate and approximate percentiles per pollutant and day."""
    approx_percentiles = percentile_approx(
        "pollution_level", list(PERCENTILES.values()), 2000
    )
    return levels.groupBy(
        "pollution_type", utc_date("window_start").alias("level_date")
    ).agg(
        count("*").alias("windows"),
        F.max("pollution_level").alias("max_level"),
        (count_if(col("pollution_level") > ALERT_THRESHOLD) / count("*")).alias(
            "alert_share"
        ),
        *(
            approx_percentiles[index].alias(name)
            for index, name in enumerate(PERCENTILES)
        ),
    )


def count_exceedances(levels: DataFrame, limits: Mapping[str, float]) -> DataFrame:
    """Count each series' days with sufficient coverage, and those whose mean exceeds the pollutant's limit.

    The result also includes the last exceedance date and the highest daily mean.
    """
    limit = create_map(*(lit(part) for entry in limits.items() for part in entry))[
        col("pollution_type")
    ]
    mean = col("mean_level")
    return (
        compute_daily_stats(levels.filter(col("pollution_type").isin(*limits)))
        .filter(col("windows") >= MIN_DAILY_COVERAGE * (DAY // REPORT_SLIDE_DURATION))
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("valid_days"),
            count_if(mean > limit).alias("exceedance_days"),
            F.max(when(mean > limit, col("level_date"))).alias("last_exceedance"),
            F.max(mean).alias("worst_daily_mean"),
        )
    )


def pollution_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the direction and rate of change of pollution at each sensor."""
    return fit_trends(read_levels(spark, data_dir))


def level_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily distribution of levels to help tune the alert threshold."""
    return compute_daily_distribution(read_levels(spark, data_dir))


def daily_limit_exceedances(
    spark: SparkSession, data_dir: str, p1_limit: float = 50.0, p2_limit: float = 25.0
) -> DataFrame:
    """Count daily limit exceedances per sensor to detect chronic pollution that never triggers an alert."""
    return count_exceedances(
        read_levels(spark, data_dir), {"P1": p1_limit, "P2": p2_limit}
    )
