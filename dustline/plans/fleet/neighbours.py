"""Compare sensors with their spatial neighbours, which should measure similar pollution levels."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    expr,
    greatest,
    inline,
    lit,
    pmod,
    sqrt,
    struct,
    try_divide,
    unix_micros,
    var_pop,
    when,
    zeroifnull,
)

from dustline.domain import REPORT_KEY, REPORT_SLIDE_DURATION, SERIES_KEY
from dustline.functions.geo import MAP_CELL
from dustline.functions.times import DAY, HOUR, to_micros, count_whole_periods
from dustline.operators.groups import join_summary, with_group_aggregates
from dustline.operators.spatial import Neighbourhoods, nearest_neighbours
from dustline.plans.history import with_position, read_levels, read_sites
from dustline.session import save

# Pivot column names, one per report window in an hour.
_SLOTS = [f"slot_{index}" for index in range(HOUR // REPORT_SLIDE_DURATION)]


def find_cell_outliers(
    levels: DataFrame, sites: DataFrame, min_neighbours: int = 3, max_z: float = 3.0
) -> DataFrame:
    """Return levels over ``max_z`` standard deviations from the other sensors in the same map cell and window.

    Leave-one-out statistics are derived from the cell aggregates to avoid a pairwise self-join. Subtracting the
    most extreme level could lose precision, so the remaining levels are also aggregated separately.
    The standard deviation has a floor of 1, so near-identical neighbours do not turn small differences into outliers.
    """
    level = col("pollution_level")
    cell_keys = [*MAP_CELL, "pollution_type", "window_start"]
    cell_levels = save(
        levels.select(*REPORT_KEY, level).join(
            with_position(sites).select("sensor_id", *MAP_CELL), "sensor_id"
        )
    )
    max_is_extreme = F.max(level) - avg(level) >= avg(level) - F.min(level)
    is_extreme = level == col("extreme")
    non_extreme_level = when(~is_extreme, level)
    cell_stats = (
        with_group_aggregates(
            cell_levels,
            cell_keys,
            extreme=when(max_is_extreme, F.max(level)).otherwise(F.min(level)),
        )
        .groupBy(*cell_keys, "extreme")
        .agg(
            (F.count("*") - 1).alias("neighbours"),
            F.sum(level).alias("total"),
            var_pop(level).alias("variance"),
            F.count(non_extreme_level).alias("rest_levels"),
            F.sum(non_extreme_level).alias("rest_total"),
            var_pop(non_extreme_level).alias("rest_variance"),
        )
    )
    levels_with_stats = join_summary(cell_levels, cell_stats, cell_keys)
    neighbour_count = col("neighbours")
    residual = level - col("neighbour_mean")
    is_unique_extreme = is_extreme & (col("rest_levels") == neighbour_count)
    neighbour_sum = when(is_unique_extreme, col("rest_total")).otherwise(
        col("total") - level
    )
    sum_of_squares = when(
        is_unique_extreme, col("rest_variance") * neighbour_count
    ).otherwise(
        col("variance") * (neighbour_count + 1)
        - residual * residual * neighbour_count / (neighbour_count + 1)
    )
    stddev = sqrt(greatest(try_divide(sum_of_squares, neighbour_count - 1), lit(1.0)))
    return (
        levels_with_stats.filter(neighbour_count >= min_neighbours)
        .withColumn("neighbour_mean", try_divide(neighbour_sum, neighbour_count))
        .select(
            *REPORT_KEY,
            *MAP_CELL,
            level,
            neighbour_count,
            "neighbour_mean",
            (residual / stddev).alias("z_score"),
        )
        .filter(F.abs("z_score") > max_z)
    )


def measure_bias(
    levels: DataFrame,
    sites: DataFrame,
    radius_m: int = 2000,
    min_neighbours: int = 2,
    min_windows: int = 12,
) -> DataFrame:
    """Compare each series' mean with the mean of the sensors within ``radius_m``, over their shared windows.

    Levels are pre-aggregated per spatial grid cube, and each neighbourhood sums the few cubes that cover it. Only
    the home cube contains the sensor's own level, so it is also summed without its largest level to preserve precision.
    A sensor is biased if its mean is more than twice, or less than half, that of its neighbours.
    """
    positions = with_position(sites).select("sensor_id", "position")
    neighbourhoods = Neighbourhoods(positions, radius_m)
    hourly_levels = save(_pivot_windows_by_hour(levels).join(positions, "sensor_id"))
    hour_keys = ["pollution_type", "hour"]
    aggregates = {
        f"{agg_name}_{slot}": expr(f"{agg_name}({slot})")
        for slot in _SLOTS
        for agg_name in ("sum", "count")
    }
    surrounding_sums = neighbourhoods.sums_away_from_home(
        hourly_levels,
        hour_keys,
        count_whole_periods(col("hour"), 7 * DAY),
        **aggregates,
    )
    home_levels = hourly_levels.withColumn("home", neighbourhoods.home())
    home_levels = join_summary(
        home_levels,
        _sums_with_and_without_largest(home_levels, ["home", *hour_keys]),
        ["home", *hour_keys],
    )

    def build_comparison(slot: str) -> Column:
        own_level = col(slot)
        home_neighbour_count = col(f"count_all_{slot}") - 1
        is_unique_largest = (F.abs(own_level) == col(f"largest_{slot}")) & (
            col(f"count_rest_{slot}") == home_neighbour_count
        )
        home_neighbour_sum = when(
            is_unique_largest, zeroifnull(f"sum_rest_{slot}")
        ).otherwise(col(f"sum_all_{slot}") - own_level)
        neighbour_count = home_neighbour_count + zeroifnull(f"count_{slot}")
        neighbour_mean = when(
            neighbour_count >= min_neighbours,
            (home_neighbour_sum + zeroifnull(f"sum_{slot}")) / neighbour_count,
        )
        return struct(own_level.alias("own"), neighbour_mean.alias("others"))

    series_stats = (
        join_summary(home_levels, surrounding_sums, ["position", *hour_keys], "left")
        .select(*SERIES_KEY, inline(array(*map(build_comparison, _SLOTS))))
        .filter(col("others").isNotNull())
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("windows"),
            avg("own").alias("sensor_mean"),
            avg("others").alias("reference_mean"),
        )
    )
    ratio = when(col("reference_mean") > 0, col("sensor_mean") / col("reference_mean"))
    bias_columns = {
        "bias_ratio": ratio,
        "is_biased": coalesce(~ratio.between(0.5, 2.0), lit(False)),
    }
    return series_stats.filter(col("windows") >= min_windows).withColumns(bias_columns)


def _sums_with_and_without_largest(
    hourly_levels: DataFrame, keys: list[str]
) -> DataFrame:
    """Compute the ``largest`` absolute level per group and slot, and sums and counts with (``all``) and without it (``rest``)."""
    largest = {f"largest_{slot}": F.max(F.abs(slot)) for slot in _SLOTS}
    aggregates = (
        expr(f"{agg_name}({level_expr})").alias(f"{agg_name}_{subset}_{slot}")
        for slot in _SLOTS
        for subset, level_expr in (
            ("all", slot),
            ("rest", f"if(abs({slot}) < largest_{slot}, {slot}, NULL)"),
        )
        for agg_name in ("sum", "count")
    )
    return (
        with_group_aggregates(hourly_levels, keys, **largest)
        .groupBy(*keys, *largest)
        .agg(*aggregates)
    )


def _pivot_windows_by_hour(levels: DataFrame) -> DataFrame:
    """Pivot to one row per series and hour with a column per window, reducing rows in downstream joins by 12x."""
    start = unix_micros("window_start")
    slot = col("slot")
    level = col("pollution_level")
    return (
        levels.withColumn(
            "slot",
            pmod(count_whole_periods(start, REPORT_SLIDE_DURATION), lit(len(_SLOTS))),
        )
        .groupBy(
            *SERIES_KEY, (start - slot * to_micros(REPORT_SLIDE_DURATION)).alias("hour")
        )
        .agg(
            *(
                F.max(when(slot == index, level)).alias(name)
                for index, name in enumerate(_SLOTS)
            )
        )
    )


def nearest_sensors(
    spark: SparkSession, data_dir: str, count: int = 5, radius_m: int = 5000
) -> DataFrame:
    """Return each sensor's nearest neighbours, for use as reference sensors."""
    return nearest_neighbours(
        with_position(read_sites(spark, data_dir)), "sensor_id", count, radius_m
    )


def neighbour_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored levels that are outliers within their map cell and window."""
    return find_cell_outliers(read_levels(spark, data_dir), read_sites(spark, data_dir))


def neighbour_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag sensors that need calibration because they consistently read above or below their neighbours within 2 km."""
    return measure_bias(read_levels(spark, data_dir), read_sites(spark, data_dir))
