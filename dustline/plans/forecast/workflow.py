"""Train, save and evaluate a one-hour-ahead pollution forecast from the stored history.

Dust levels vary multiplicatively, so the model uses asinh(level), a log-like transform that is also
defined for zero and negative values. It predicts the next hour's change from the series' deviation from
its typical level, its lagged levels, the time of day and whether the sensor is indoors.

A run's output folder contains ``profiles`` (outlier bounds, typical level and scale per series), ``prepared``
(cleaned and normalized examples, partitioned by data set), ``model``, ``predictions`` and ``evaluation``.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asinh, coalesce, col, count, lit, nullif, sinh, when

from dustline.domain import REPORT_KEY, SERIES_KEY
from dustline.functions.numbers import clamp, finite_or_null
from dustline.operators.groups import broadcast_if_small, join_summary
from dustline.plans.forecast.examples import (
    LAGS,
    data_set,
    has_target,
    train_test_cutoff,
    with_lags_and_target,
)
from dustline.plans.forecast.models import (
    DAILY_CYCLE_FEATURES,
    build_daily_cycle_features,
    evaluate_forecast,
    is_trained,
    ridge_regression,
    train_and_save,
)
from dustline.plans.forecast.preparation import (
    compute_outlier_bounds,
    compute_scaling_parameters,
    within_bounds,
)
from dustline.plans.history import read_levels, read_sites
from dustline.session import (
    save,
    save_partitioned,
    create_scratch_folder,
    scratch_scope,
)

logger = logging.getLogger(__name__)

# Maximum change in asinh space; keeps a forecast within about a factor of 20 of the current level.
MAX_CHANGE = 3.0

DATA_SETS = ("train", "test")


@dataclass(frozen=True)
class LevelForecast:
    """A fitted regression model and its per-series profiles."""

    model: PipelineModel
    profiles: DataFrame

    @staticmethod
    def load(spark: SparkSession, folder: str) -> "LevelForecast":
        model = PipelineModel.load(f"{folder}/model")
        if not is_trained(model):
            logger.warning(
                "The forecast in %s is untrained, and will only repeat each level.",
                folder,
            )
        return LevelForecast(model, spark.read.parquet(f"{folder}/profiles"))

    def predict(self, levels: DataFrame) -> DataFrame:
        """Add ``predicted`` to batch or streaming levels. Requires lag columns if the model was trained with lags."""
        lag_cols = [
            name
            for name in LAGS
            if f"{name}_offset" in self.model.stages[0].getInputCols()
        ]
        return self.score(_prepare_features(levels, self.profiles, lag_cols)).select(
            *levels.columns, "predicted"
        )

    def score(self, prepared: DataFrame) -> DataFrame:
        """Add ``predicted``, in original units, to rows that already have feature columns."""
        level = col("pollution_level")
        change = clamp(col("prediction") * col("scale"), -MAX_CHANGE, MAX_CHANGE)
        predicted_level = when(
            ~col("stuck"), finite_or_null(sinh(asinh(level) + change))
        )
        return self.model.transform(prepared).withColumn(
            "predicted", coalesce(predicted_level, level)
        )


@scratch_scope()
def train_forecast(
    levels: DataFrame,
    sites: DataFrame | None,
    folder: str,
    lags: Mapping[str, timedelta] = LAGS,
    has_lags: bool = False,
) -> DataFrame:
    """Run the training workflow, write its outputs to ``folder`` and return the test set predictions.

    Outlier bounds, scales and the model are fitted only on levels up to the train/test cutoff. Outliers are
    removed from the training set but kept in the test set to reflect production data. Null levels are skipped.
    If ``has_lags`` is true, ``levels`` must already be a saved result of ``with_lags_and_target``.
    """
    history = levels if has_lags else save(with_lags_and_target(levels, lags))
    lagged_levels = history.filter(col("pollution_level").isNotNull())
    examples = lagged_levels.filter(has_target())
    cutoff = train_test_cutoff(examples)
    profiles = save(
        _build_series_profiles(
            lagged_levels.filter(col("window_start") <= cutoff), sites
        ),
        f"{folder}/profiles",
    )

    feature_cols = [
        "typical_offset",
        *(f"{name}_offset" for name in lags),
        "is_indoor",
        *DAILY_CYCLE_FEATURES,
    ]
    is_clean = (
        within_bounds("pollution_level") & within_bounds("target_level") & ~col("stuck")
    )
    prepared = save_partitioned(
        _prepare_features(examples, broadcast_if_small(profiles), list(lags))
        .withColumns(
            {"data_set": data_set(cutoff), "label": _offset(col("target_level"))}
        )
        .filter((col("data_set") == "test") | ((col("data_set") == "train") & is_clean))
        .select(
            *REPORT_KEY,
            "pollution_level",
            "target_level",
            "scale",
            "stuck",
            *feature_cols,
            "label",
            "data_set",
        ),
        "data_set",
        f"{folder}/prepared",
        DATA_SETS,
    )
    train_df, test_df = (prepared.filter(col("data_set") == name) for name in DATA_SETS)
    forecast = LevelForecast(
        train_and_save(ridge_regression(), train_df, feature_cols, f"{folder}/model"),
        profiles,
    )

    scored = forecast.score(test_df).withColumnRenamed("target_level", "actual")
    predictions = save(
        scored.select(*REPORT_KEY, "pollution_level", "actual", "predicted"),
        f"{folder}/predictions",
    )
    evaluation = evaluate_forecast(predictions, "pollution_level", train_df)
    save(
        evaluation.withColumn("history_windows", history.agg(count("*")).scalar()),
        f"{folder}/evaluation",
    )
    return predictions


def _build_series_profiles(
    train_levels: DataFrame, sites: DataFrame | None
) -> DataFrame:
    scaling_params = save(
        compute_scaling_parameters(
            train_levels.withColumn("pollution_level", asinh("pollution_level"))
        )
    )
    profiles = join_summary(
        compute_outlier_bounds(train_levels),
        broadcast_if_small(scaling_params),
        ["pollution_type"],
    ).select(
        *SERIES_KEY,
        "lower_bound",
        "upper_bound",
        (col("q1") / 2 + col("q3") / 2).alias("typical_level"),
        nullif("deviation", lit(0.0)).alias("scale"),
    )
    if sites is None:
        return profiles.withColumn("indoor", lit(False))
    return profiles.join(sites.select("sensor_id", "indoor"), "sensor_id", "left")


def _prepare_features(
    levels: DataFrame, profiles: DataFrame, lags: Sequence[str]
) -> DataFrame:
    """Add the feature columns.

    Missing lags are backfilled from the next more recent level. A series without a profile
    uses its current level as its typical level.
    """
    level = col("pollution_level")
    features = {"typical_offset": _offset(coalesce("typical_level", level))}
    filled_lag, is_stuck = level, lit(bool(lags))
    for name in lags:
        filled_lag = coalesce(name, filled_lag)
        features[f"{name}_offset"] = _offset(filled_lag)
        is_stuck &= level.eqNullSafe(col(name))
    return (
        join_summary(levels, profiles, SERIES_KEY, "left")
        .fillna({"scale": 1.0, "indoor": False})
        .withColumns(features | build_daily_cycle_features("window_start"))
        .withColumns({"is_indoor": col("indoor").cast("double"), "stuck": is_stuck})
    )


def _offset(other_level: Column) -> Column:
    """Return the difference from the current level, in standard deviations of the pollutant's asinh levels."""
    return (asinh(other_level) - asinh("pollution_level")) / col("scale")


def forecast_training_workflow(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join, clean, normalize, split, train and evaluate, then return the predictions for the test period."""
    levels = read_levels(spark, data_dir)
    sites = read_sites(spark, data_dir)
    return train_forecast(levels, sites, output or create_scratch_folder(spark)).drop(
        "pollution_level"
    )
