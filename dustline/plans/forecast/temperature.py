"""One-hour-ahead temperature forecast for the network's weather sensors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit

from dustline.functions.numbers import clamp
from dustline.functions.times import HOUR, floor_time
from dustline.plans.forecast.examples import (
    HORIZON,
    data_set,
    train_test_cutoff,
    with_values_at,
)
from dustline.plans.forecast.models import (
    build_daily_cycle_features,
    evaluate_forecast,
    ridge_regression,
    train_and_save,
)
from dustline.session import save, create_scratch_folder
from dustline.sources.messages import extract_valid_readings
from dustline.sources.tables import read_measurements

# Hourly changes above this many degrees are treated as sensor faults rather than weather.
MAX_HOURLY_CHANGE = 10.0


def train_temperature_forecast(measurements: DataFrame, folder: str) -> DataFrame:
    """Train a model to predict the change in each sensor's hourly mean temperature.

    The features are the time of day and the previous hour's change. Writes the ``model``, the
    test-period ``predictions`` and their ``evaluation`` to ``folder``, and returns the predictions.
    """
    hourly_means = (
        extract_valid_readings(measurements, ["temperature"])
        .groupBy("sensor_id", floor_time("event_ts", HOUR).alias("hour_start"))
        .agg(avg("reading").alias("temperature"))
    )
    lagged_means = with_values_at(
        hourly_means,
        ["sensor_id"],
        "hour_start",
        "temperature",
        {"previous": -HOUR, "actual": HORIZON},
    )
    examples = save(lagged_means.filter(col("actual").isNotNull()))

    last_change = coalesce(col("temperature") - col("previous"), lit(0.0))
    features = {
        "last_change": clamp(last_change, -MAX_HOURLY_CHANGE, MAX_HOURLY_CHANGE),
        **build_daily_cycle_features("hour_start"),
    }
    prepared = examples.withColumns(
        {
            **features,
            "label": col("actual") - col("temperature"),
            "data_set": data_set(
                train_test_cutoff(examples, "hour_start"), "hour_start"
            ),
        }
    )
    train_df = prepared.filter(
        (col("data_set") == "train") & (F.abs("label") <= MAX_HOURLY_CHANGE)
    )
    model = train_and_save(
        ridge_regression(), train_df, list(features), f"{folder}/model"
    )

    predicted = (col("temperature") + col("prediction")).alias("predicted")
    scored = model.transform(prepared.filter(col("data_set") == "test"))
    output_cols = ("sensor_id", "hour_start", "temperature", "actual", predicted)
    predictions = save(scored.select(*output_cols), f"{folder}/predictions")
    save(
        evaluate_forecast(predictions, "temperature", train_df), f"{folder}/evaluation"
    )
    return predictions


def weather_forecast_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and evaluate the temperature forecast, and return its predictions for the test period."""
    return train_temperature_forecast(
        read_measurements(spark, data_dir), output or create_scratch_folder(spark)
    )
