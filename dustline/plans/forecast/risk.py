"""Predict the probability that a sensor at or below the alert threshold will exceed it an hour later."""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, coalesce, col, count_if, floor, lit, try_divide

from dustline.domain import ALERT_THRESHOLD, REPORT_KEY
from dustline.plans.forecast.examples import (
    LAGS,
    data_set,
    has_target,
    train_test_cutoff,
    with_lags_and_target,
)
from dustline.plans.forecast.models import (
    build_daily_cycle_features,
    is_trained,
    train_and_save,
)
from dustline.plans.history import read_levels
from dustline.session import save, create_scratch_folder

# Number of risk bins used to approximate the area under the ROC curve.
RISK_BINS = 10_000
UNTRAINED_RISK = 0.5


def train_alert_risk(
    levels: DataFrame, output_dir: str, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Fit a logistic regression on a chronological split and return the predicted ``risk`` for the test set.

    Features are the distance to the threshold and the lag differences, both on a log-like (asinh) scale, and the
    time of day. Saves ``model``, ``predictions`` and ``evaluation`` under ``output_dir``.
    """
    examples = save(
        with_lags_and_target(levels, LAGS).filter(
            has_target() & (col("pollution_level") <= threshold)
        )
    )
    level = asinh("pollution_level")
    features = {
        "headroom": math.asinh(threshold) - level,
        **{f"{name}_offset": coalesce(asinh(name) - level, lit(0.0)) for name in LAGS},
        **build_daily_cycle_features("window_start"),
    }
    became_alert = col("target_level") > threshold
    prepared = examples.withColumns(
        {
            **features,
            "label": became_alert.cast("double"),
            "data_set": data_set(train_test_cutoff(examples)),
        }
    )
    training, test = (
        prepared.filter(col("data_set") == name) for name in ("train", "test")
    )
    estimator = LogisticRegression(
        family="binomial", regParam=1e-4, maxIter=30, tol=1e-4
    )
    model = train_and_save(estimator, training, list(features), f"{output_dir}/model")

    risk = (
        vector_to_array("probability")[1] if is_trained(model) else lit(UNTRAINED_RISK)
    )
    scored = model.transform(test).select(
        *REPORT_KEY, became_alert.alias("became_alert"), risk.alias("risk")
    )
    predictions = save(scored, f"{output_dir}/predictions")
    save(evaluate_risk(predictions), f"{output_dir}/evaluation")
    return predictions


def evaluate_risk(predictions: DataFrame) -> DataFrame:
    """Return one row with the example count, alert count, Brier score and ROC AUC."""
    error = col("risk") - col("became_alert").cast("double")
    bins = predictions.groupBy(floor(col("risk") * RISK_BINS).alias("band")).agg(
        count_if("became_alert").alias("alerts"),
        count_if(~col("became_alert")).alias("calm"),
        F.sum(error * error).alias("squared_error"),
    )
    lower_ranked_negatives = (
        F.sum("calm").over(Window.orderBy("band")) - col("calm") / 2
    )
    row_count = F.sum("alerts") + F.sum("calm")
    return bins.withColumn("outranked", lower_ranked_negatives).agg(
        coalesce(row_count, lit(0)).alias("rows"),
        coalesce(F.sum("alerts"), lit(0)).alias("alerts"),
        (F.sum("squared_error") / row_count).alias("brier_score"),
        try_divide(
            F.sum(col("alerts") * col("outranked")),
            F.sum("alerts") * 1.0 * F.sum("calm"),
        ).alias("auc"),
    )


def alert_risk_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and evaluate the alert-risk model, and return its predictions for the test period."""
    return train_alert_risk(
        read_levels(spark, data_dir), output or create_scratch_folder(spark)
    )
