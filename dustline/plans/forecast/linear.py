"""Closed-form least-squares forecasts.

Each fit depends only on means and covariances, which support partial aggregation. Any number of models can
therefore be trained in one grouped aggregation, without collecting a model's examples on a single node.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    first,
    inline,
    lit,
    max_by,
    regr_intercept,
    regr_slope,
    struct,
    try_divide,
    var_pop,
)

from dustline.domain import SERIES_KEY
from dustline.functions.numbers import root_mean_square
from dustline.functions.times import HOUR, shift_time, utc_date
from dustline.operators.groups import broadcast_if_small, join_summary
from dustline.plans.air.trends import compute_hourly_means
from dustline.plans.forecast.examples import (
    HORIZON,
    has_target,
    with_lags_and_target,
    with_values_at,
)
from dustline.plans.history import read_levels
from dustline.session import save, create_scratch_folder

MIN_EXAMPLES = 24

# Two predictors are treated as collinear (no unique fit) if their squared correlation is this close to 1.
COLLINEARITY_TOLERANCE = 1e-12


def fit_series_models(levels: DataFrame) -> DataFrame:
    """Fit and score a one-hour-ahead linear regression for each non-constant series with enough examples."""
    examples = with_lags_and_target(levels).filter(has_target())
    models = (
        examples.groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("examples"),
            regr_intercept("target_level", "pollution_level").alias("intercept"),
            regr_slope("target_level", "pollution_level").alias("slope"),
            (F.min("pollution_level") < F.max("pollution_level")).alias("varies"),
        )
        .filter((col("examples") >= MIN_EXAMPLES) & col("varies"))
    )
    return (
        join_summary(examples, models, SERIES_KEY)
        .groupBy(*SERIES_KEY, "examples", "intercept", "slope")
        .agg(
            root_mean_square(_regression_error()).alias("rmse"),
            root_mean_square(_baseline_error()).alias("baseline_rmse"),
        )
    )


def backtest(levels: DataFrame) -> DataFrame:
    """Run a walk-forward backtest, scoring each pollutant and day with a regression fitted on all earlier data."""
    examples = save(with_lags_and_target(levels).filter(has_target()).drop("sensor_id"))
    models = broadcast_if_small(save(_fit_daily_models(examples)))
    join_keys = ["pollution_type", "test_date"]
    return (
        join_summary(
            examples.withColumn("test_date", utc_date("window_start")),
            models,
            join_keys,
        )
        .groupBy(*join_keys, "train_examples")
        .agg(
            count("*").alias("test_examples"),
            root_mean_square(_regression_error()).alias("rmse"),
            avg(F.abs(_regression_error())).alias("mae"),
            root_mean_square(_baseline_error()).alias("baseline_rmse"),
            avg(F.abs(_baseline_error())).alias("baseline_mae"),
        )
    )


def _fit_daily_models(examples: DataFrame) -> DataFrame:
    """Fit each day's regression from the cumulative moments of prior days, sorting only one row per pollutant and day."""
    x = col("pollution_level")
    y = col("target_level")
    moments = examples.groupBy(
        "pollution_type",
        utc_date(shift_time("window_start", HORIZON)).alias("test_date"),
    ).agg(
        count("*").alias("n"),
        avg(x).alias("x"),
        avg(y).alias("y"),
        var_pop(x).alias("xx"),
        covar_pop(x, y).alias("xy"),
        F.min(x).alias("low"),
        F.max(x).alias("high"),
    )
    test_days = examples.select(
        "pollution_type", utc_date("window_start").alias("test_date")
    ).distinct()
    date_window = Window.partitionBy("pollution_type").orderBy("test_date")
    prior_days = date_window.rowsBetween(Window.unboundedPreceding, -1)

    def pooled_mean(value: Column) -> Column:
        return F.sum(value * col("n")).over(prior_days) / F.sum("n").over(prior_days)

    # Centre daily means on the first day's mean to avoid catastrophic cancellation with large levels.
    dx, dy = col("dx"), col("dy")
    variance = pooled_mean(col("xx") + dx * dx) - pooled_mean(dx) * pooled_mean(dx)
    slope = try_divide(
        pooled_mean(col("xy") + dx * dy) - pooled_mean(dx) * pooled_mean(dy), variance
    )
    return (
        moments.join(test_days, ["pollution_type", "test_date"], "full")
        .withColumns(
            {
                f"d{name}": col(name) - first(name, ignorenulls=True).over(date_window)
                for name in "xy"
            }
        )
        .select(
            "pollution_type",
            "test_date",
            F.sum("n").over(prior_days).alias("train_examples"),
            (F.min("low").over(prior_days) < F.max("high").over(prior_days)).alias(
                "varies"
            ),
            slope.alias("slope"),
            (pooled_mean(col("y")) - slope * pooled_mean(col("x"))).alias("intercept"),
        )
        .filter((col("train_examples") >= MIN_EXAMPLES) & col("varies"))
    )


def _regression_error() -> Column:
    return col("target_level") - (
        col("intercept") + col("slope") * col("pollution_level")
    )


def _baseline_error() -> Column:
    return col("target_level") - col("pollution_level")


def compute_lagged_hourly_means(levels: DataFrame) -> DataFrame:
    """Return each series' hourly ``mean_level`` with its one- and two-hour lags, ``one_back`` and ``two_back``."""
    lags = {"one_back": -HOUR, "two_back": -2 * HOUR}
    return with_values_at(
        compute_hourly_means(levels), SERIES_KEY, "hour_start", "mean_level", lags
    )


def fit_autoregression(hourly_means: DataFrame) -> DataFrame:
    """Fit the AR(2) model ``mean_level = a + b * one_back + c * two_back`` for each pollutant with a unique solution."""
    variables = {"y": "mean_level", "u": "one_back", "v": "two_back"}
    moments = (
        hourly_means.dropna(subset=["one_back", "two_back"])
        .groupBy("pollution_type")
        .agg(
            *(avg(column).alias(name) for name, column in variables.items()),
            *(
                covar_pop(variables[p], variables[q]).alias(p + q)
                for p, q in ("uu", "uv", "vv", "uy", "vy")
            ),
            (
                (F.min("one_back") < F.max("one_back"))
                & (F.min("two_back") < F.max("two_back"))
            ).alias("varies"),
        )
    )
    y, u, v, uu, uv, vv, uy, vy = map(
        col, ("y", "u", "v", "uu", "uv", "vv", "uy", "vy")
    )
    determinant = uu * vv - uv * uv
    b = (uy * vv - vy * uv) / determinant
    c = (vy * uu - uy * uv) / determinant
    return moments.filter(
        col("varies") & (determinant > uu * vv * COLLINEARITY_TOLERANCE)
    ).select(
        "pollution_type", (y - b * u - c * v).alias("a"), b.alias("b"), c.alias("c")
    )


def forecast_recursively(
    hourly_means: DataFrame, coefficients: DataFrame, steps: int
) -> DataFrame:
    """Forecast each series from its last two hourly means, using each prediction as input to the next step."""
    latest = hourly_means.groupBy(*SERIES_KEY).agg(
        F.max("hour_start").alias("last_hour"),
        max_by("one_back", "hour_start").alias("ahead_-1"),
        max_by("mean_level", "hour_start").alias("ahead_0"),
    )
    predictions = join_summary(
        latest.dropna(subset=["ahead_-1"]),
        broadcast_if_small(coefficients),
        ["pollution_type"],
    )
    forecast_structs = []
    for step in range(1, steps + 1):
        predicted = (
            col("a")
            + col("b") * col(f"ahead_{step - 1}")
            + col("c") * col(f"ahead_{step - 2}")
        )
        predictions = predictions.withColumn(f"ahead_{step}", predicted)
        forecast_structs.append(
            struct(
                lit(step).alias("hours_ahead"),
                shift_time("last_hour", step * HOUR).alias("forecast_hour"),
                col(f"ahead_{step}").alias("predicted"),
            )
        )
    return predictions.select(*SERIES_KEY, inline(array(*forecast_structs)))


def sensor_forecast_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a one-hour-ahead model for each sensor and pollutant, and save the models as a table."""
    return save(fit_series_models(read_levels(spark, data_dir)), output)


def forecast_backtest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save backtest metrics for a model retrained daily and a naive baseline that predicts the current level."""
    return save(backtest(read_levels(spark, data_dir)), output)


def recursive_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None, steps: int = 6
) -> DataFrame:
    """Forecast each series in hourly steps, saving ``coefficients`` and ``forecast`` under ``output``."""
    output = output or create_scratch_folder(spark)
    hourly_means = save(compute_lagged_hourly_means(read_levels(spark, data_dir)))
    coefficients = save(fit_autoregression(hourly_means), f"{output}/coefficients")
    return save(
        forecast_recursively(hourly_means, coefficients, steps), f"{output}/forecast"
    )
