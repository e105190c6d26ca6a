"""Preprocess stored levels for modelling: outlier removal, gap filling and normalization."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    last,
    lead,
    lit,
    sequence,
    stddev_samp,
    timestamp_micros,
    unix_micros,
    when,
)

from dustline.domain import REPORT_KEY, REPORT_SLIDE_DURATION, SERIES_KEY
from dustline.functions.times import HOUR, to_micros
from dustline.operators.groups import broadcast_if_small, join_summary
from dustline.operators.quantiles import exact_quantiles
from dustline.operators.timeline import with_bounded_window_columns
from dustline.plans.history import get_latest_versions, read_levels
from dustline.session import save, create_scratch_folder
from dustline.sources.tables import read_table

# Tukey's fences lie this many interquartile ranges outside the quartiles.
IQR_MULTIPLIER = 1.5

# Maximum length of a gap to fill, and maximum age of a forward-filled level.
MAX_FILL = HOUR


def compute_outlier_bounds(levels: DataFrame) -> DataFrame:
    """Compute each series' exact quartiles ``q1`` and ``q3`` and Tukey's fences ``lower_bound`` and ``upper_bound``."""
    quartiles = exact_quantiles(
        levels, SERIES_KEY, "pollution_level", {"q1": 0.25, "q3": 0.75}
    )
    margin = (col("q3") - col("q1")) * IQR_MULTIPLIER
    return quartiles.withColumns(
        {"lower_bound": col("q1") - margin, "upper_bound": col("q3") + margin}
    )


def within_bounds(level_col: str) -> Column:
    return col(level_col).between(col("lower_bound"), col("upper_bound"))


def remove_outliers(levels: DataFrame) -> DataFrame:
    """Return the levels within their series' outlier bounds, with the bounds added as columns."""
    bounds = compute_outlier_bounds(levels).drop("q1", "q3")
    return join_summary(levels, bounds, SERIES_KEY).filter(
        within_bounds("pollution_level")
    )


def fill_gaps(windows: DataFrame) -> DataFrame:
    """Insert the windows missing from short gaps and impute missing levels, recording the ``fill_source``.

    Missing levels are forward-filled for up to an hour, falling back to the series mean. No windows are
    inserted for longer outages, and series with only null levels are dropped.
    """
    level = col("pollution_level")
    start = unix_micros("window_start")

    def build_fill_columns(window: WindowSpec) -> dict[str, Column]:
        cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
        return {
            "next_start": lead(start).over(window),
            "seen_level": last(level, ignorenulls=True).over(cumulative_window),
            "seen_start": F.max(when(level.isNotNull(), start)).over(cumulative_window),
        }

    fill_until = when(
        col("next_start") - start <= to_micros(MAX_FILL), col("next_start") - 1
    ).otherwise(start)
    resampled = with_bounded_window_columns(
        windows,
        SERIES_KEY,
        "window_start",
        build_fill_columns,
        before=MAX_FILL,
        after=MAX_FILL,
    ).withColumn(
        "step",
        explode(sequence(start, fill_until, lit(to_micros(REPORT_SLIDE_DURATION)))),
    )
    means = (
        windows.groupBy(*SERIES_KEY)
        .agg(avg(level).alias("mean_level"))
        .filter(col("mean_level").isNotNull())
    )
    age = col("step") - col("seen_start")
    is_recent = age <= to_micros(MAX_FILL)
    return join_summary(resampled, means, SERIES_KEY).select(
        *SERIES_KEY,
        timestamp_micros("step").alias("window_start"),
        when(is_recent, col("seen_level"))
        .otherwise(col("mean_level"))
        .alias("pollution_level"),
        when(age == 0, "observed")
        .when(is_recent, "carried")
        .otherwise("mean")
        .alias("fill_source"),
    )


def compute_scaling_parameters(levels: DataFrame) -> DataFrame:
    """Compute each pollutant's mean, sample standard deviation, minimum and maximum."""
    return levels.groupBy("pollution_type").agg(
        avg("pollution_level").alias("mean_level"),
        stddev_samp("pollution_level").alias("deviation"),
        F.min("pollution_level").alias("min_level"),
        F.max("pollution_level").alias("max_level"),
    )


def normalize(levels: DataFrame, parameters: DataFrame) -> DataFrame:
    """Add ``z_score`` and the min-max ``scaled_level``; both are 0 for a pollutant with zero variance."""
    level = col("pollution_level")
    level_range = col("max_level") - col("min_level")
    has_variance = (level_range > 0) & (col("deviation") > 0)
    return join_summary(
        levels, broadcast_if_small(parameters), ["pollution_type"]
    ).select(
        *levels.columns,
        when(has_variance, (level - col("mean_level")) / col("deviation"))
        .otherwise(0.0)
        .alias("z_score"),
        when(has_variance, (level - col("min_level")) / level_range)
        .otherwise(0.0)
        .alias("scaled_level"),
    )


def history_outlier_removal(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the history with each series' outliers removed."""
    return save(remove_outliers(save(read_levels(spark, data_dir))), output)


def history_gap_fill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the history with missing levels imputed and short gaps filled."""
    windows = get_latest_versions(read_table(spark, data_dir, "report_history")).select(
        *REPORT_KEY, "pollution_level"
    )
    return save(fill_gaps(windows), output)


def history_normalization(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the normalized history as ``levels``, along with the scaling ``parameters`` for reuse on new data."""
    output = output or create_scratch_folder(spark)
    levels = read_levels(spark, data_dir)
    return save(
        normalize(
            levels, save(compute_scaling_parameters(levels), f"{output}/parameters")
        ),
        f"{output}/levels",
    )
