"""Detect hours with a high network-wide alert rate."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from dustline.domain import REPORT_KEY, SERIES_KEY
from dustline.functions.times import HOUR, MICROSECOND, floor_time, shift_time
from dustline.operators.groups import join_summary
from dustline.plans.history import get_latest_levels
from dustline.session import save
from dustline.sources.results import ALERT_TOPIC, REPORT_TOPIC, get_complete_results
from dustline.sources.tables import read_table, read_topic_table

# An hour is critical if it has at least one alert per this many reports.
REPORTS_PER_ALERT = 10


def is_critical() -> Column:
    """Return a predicate that checks whether an hour's ``alerts`` and ``reports`` reach the critical alert rate."""
    return (col("alerts") > 0) & (col("alerts") * REPORTS_PER_ALERT >= col("reports"))


def find_critical_hours(published: DataFrame) -> DataFrame:
    """Return critical hours and their counts, given one row per ``topic`` and window with its ``hour_start``."""
    hourly_counts = published.groupBy("hour_start").agg(
        count_if(col("topic") == ALERT_TOPIC).alias("alerts"),
        count_if(col("topic") == REPORT_TOPIC).alias("reports"),
    )
    return hourly_counts.filter(is_critical())


def aggregate_alerting_series_history(
    results: DataFrame, history: DataFrame
) -> DataFrame:
    """Compute the count, mean and maximum of levels before each critical hour for the series alerting in it.

    Levels are pre-aggregated by window end, rounded up to the hour, then accumulated with a running window.
    History is scanned once, regardless of the number of critical hours.
    """
    hour_start = floor_time("window_start", HOUR).alias("hour_start")
    published = save(
        get_complete_results(results)
        .select("topic", *REPORT_KEY, hour_start)
        .distinct()
    )
    alerts = published.filter(col("topic") == ALERT_TOPIC)
    alerting_series = join_summary(
        alerts.groupBy("hour_start", *SERIES_KEY).agg(
            count("*").alias("alert_windows")
        ),
        find_critical_hours(published),
        ["hour_start"],
        "left_semi",
    )
    available_from = floor_time(
        shift_time("window_end", HOUR - MICROSECOND), HOUR
    ).alias("hour_start")
    level = col("pollution_level")
    hourly_stats = (
        get_latest_levels(history, "window_end")
        .join(alerts.select(*SERIES_KEY).distinct(), list(SERIES_KEY))
        .groupBy(available_from, *SERIES_KEY)
        .agg(
            count("*").alias("windows"),
            F.sum(level).alias("total"),
            F.max(level).alias("peak"),
        )
    )
    running_window = Window.partitionBy(*SERIES_KEY).orderBy("hour_start")
    cumulative_stats = alerting_series.unionByName(
        hourly_stats, allowMissingColumns=True
    ).select(
        *alerting_series.columns,
        coalesce(F.sum("windows").over(running_window), lit(0)).alias(
            "history_windows"
        ),
        (
            F.sum("total").over(running_window) / F.sum("windows").over(running_window)
        ).alias("history_mean"),
        F.max("peak").over(running_window).alias("history_max"),
    )
    return cumulative_stats.filter(col("alert_windows").isNotNull())


def critical_hour_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the history of sensors alerting in each critical hour to tell recurring pollution from new events."""
    results = read_topic_table(spark, data_dir, "result_topic")
    return aggregate_alerting_series_history(
        results, read_table(spark, data_dir, "report_history")
    )
