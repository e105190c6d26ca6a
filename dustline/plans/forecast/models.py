"""Shared Spark ML helpers for time-of-day features and model training, persistence and evaluation."""

import logging
import math
from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, cos, count, lit, pmod, sin, unix_micros

from dustline.functions.numbers import root_mean_square
from dustline.functions.times import DAY, to_micros

logger = logging.getLogger(__name__)

DAILY_CYCLE_FEATURES = tuple(
    f"{func}_{harmonic}" for harmonic in (1, 2) for func in ("sin", "cos")
)


def build_daily_cycle_features(time_col: str) -> dict[str, Column]:
    """Build Fourier features with 24- and 12-hour periods to capture the day/night cycle and both rush hours."""
    angle = pmod(unix_micros(time_col), lit(to_micros(DAY))) * (
        2 * math.pi / to_micros(DAY)
    )
    return dict(
        zip(
            DAILY_CYCLE_FEATURES,
            (func(angle * harmonic) for harmonic in (1, 2) for func in (sin, cos)),
        )
    )


def ridge_regression() -> GeneralizedLinearRegression:
    """Create a ridge regression estimator that fits in a single pass and tolerates collinear features."""
    return GeneralizedLinearRegression(
        family="gaussian", link="identity", regParam=1e-3
    )


def train_and_save(
    estimator: Estimator, training: DataFrame, features: Sequence[str], path: str
) -> PipelineModel:
    """Fit the estimator to ``label``, save the model at ``path`` and return it.

    If the training set is empty, log a warning and save a placeholder model that always predicts 0, so that
    jobs for a new sensor network can run before it has any history. Use ``is_trained`` to detect this case.
    """
    training = training.select("label", *features)
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    if training.isEmpty():
        logger.warning(
            "There are no training rows, so the model at %s is untrained.", path
        )
        model = PipelineModel(
            [
                assembler,
                SQLTransformer(statement="SELECT *, 0D AS prediction FROM __THIS__"),
            ]
        )
    else:
        model = Pipeline(stages=[assembler, estimator]).fit(training)
    model.save(path)
    return model


def is_trained(model: PipelineModel) -> bool:
    return not isinstance(model.stages[-1], SQLTransformer)


def evaluate_forecast(
    scored: DataFrame, baseline_col: str, training: DataFrame
) -> DataFrame:
    """Return one row with the RMSE and MAE of ``predicted`` and of ``baseline_col`` against ``actual``."""
    error = col("predicted") - col("actual")
    baseline_error = col(baseline_col) - col("actual")
    return scored.agg(
        count("*").alias("rows"),
        root_mean_square(error).alias("rmse"),
        avg(F.abs(error)).alias("mae"),
        root_mean_square(baseline_error).alias("baseline_rmse"),
        avg(F.abs(baseline_error)).alias("baseline_mae"),
    ).withColumn("training_rows", training.agg(count("*")).scalar())
