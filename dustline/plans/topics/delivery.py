"""Report delivery metrics: window coverage, and how often a report is revised after it is first published."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    min_by,
    try_divide,
)

from dustline.domain import ALERT_THRESHOLD, REPORT_KEY, SERIES_KEY
from dustline.functions.numbers import finite_or_null
from dustline.functions.times import HOUR, floor_time, micros_between, utc_date
from dustline.plans.performance.latency import (
    extract_latency_inputs,
    extract_publications,
)
from dustline.plans.reports import report_window
from dustline.sources.tables import read_table, read_topic_table


def measure_coverage(messages: DataFrame, results: DataFrame) -> DataFrame:
    """Count the windows expected from the input and those never reported, per pollutant and hour.

    ``unexpected_windows`` counts reported windows that have no matching input message.
    """
    input_windows = extract_latency_inputs(messages).select(
        *SERIES_KEY, report_window()
    )
    all_windows = input_windows.select(
        *SERIES_KEY,
        col("window.start").alias("window_start"),
        lit(True).alias("is_input")
    ).union(extract_publications(results).select(*REPORT_KEY, lit(False)))
    expected = col("expected")
    reported = col("reported")
    return (
        all_windows.groupBy(*REPORT_KEY)
        .agg(
            bool_or("is_input").alias("expected"),
            bool_or(~col("is_input")).alias("reported"),
        )
        .groupBy("pollution_type", floor_time("window_start", HOUR).alias("hour_start"))
        .agg(
            count_if(expected).alias("expected_windows"),
            count_if(~reported).alias("missing_windows"),
            count_if(~expected).alias("unexpected_windows"),
            try_divide(count_if(expected & reported), count_if(expected)).alias(
                "coverage"
            ),
        )
    )


def summarize_revisions(
    history: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Summarize revision counts and final-version latency per pollutant and day.

    A window is revised if its last version differs from its first. An alert is ``retracted`` if only the first
    version is above the threshold, and ``belated`` if only the last one is. ``settled_s`` is the number of seconds
    from the end of the window to the publication of its last version.
    """
    level = finite_or_null("pollution_level")
    windows = (
        history.filter(col("sensor_id").isNotNull())
        .groupBy(*REPORT_KEY)
        .agg(
            min_by(level, "record_id").alias("first_level"),
            max_by(level, "record_id").alias("last_level"),
            max_by(micros_between("window_end", "publish_ts") / 1e6, "record_id").alias(
                "settled_s"
            ),
        )
    )
    first_level = col("first_level")
    last_level = col("last_level")
    was_alert, is_alert = (
        coalesce(level_col > threshold, lit(False))
        for level_col in (first_level, last_level)
    )
    return windows.groupBy(
        "pollution_type", utc_date("window_start").alias("level_date")
    ).agg(
        count("*").alias("windows"),
        count_if(~first_level.eqNullSafe(last_level)).alias("revised_windows"),
        count_if(was_alert & ~is_alert).alias("retracted_alerts"),
        count_if(is_alert & ~was_alert).alias("belated_alerts"),
        avg("settled_s").alias("avg_settled_s"),
        F.max("settled_s").alias("max_settled_s"),
    )


def report_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the windows lost between the input topic and the report topic, per hour."""
    messages, results = (
        read_topic_table(spark, data_dir, name)
        for name in ("measurement_topic", "result_topic")
    )
    return measure_coverage(messages, results)


def report_revision_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how reliable the first version of a report is, to help choose between early and final results."""
    return summarize_revisions(read_table(spark, data_dir, "report_history"))
