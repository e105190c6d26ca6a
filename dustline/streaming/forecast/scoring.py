"""Forecast scoring for published reports. These jobs run separately so a slow model cannot block the monitor."""

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pandas_udf, struct

from dustline.domain import REPORT_KEY
from dustline.functions.times import shift_time
from dustline.plans.forecast.examples import HORIZON
from dustline.plans.forecast.workflow import LevelForecast, train_forecast
from dustline.plans.history import get_latest_levels
from dustline.sources.results import REPORT_TOPIC, get_results_with_level
from dustline.sources.tables import read_table
from dustline.streaming.replay import Replay
from dustline.streaming.runner import StreamRun, make_publisher

Scorer = Callable[[pd.DataFrame], Sequence[float]]
"""Takes a batch of records and returns one prediction per record, in input order."""

SCORED_COLUMNS = ("topic_offset", *REPORT_KEY, "pollution_level")
_SCORED_SCHEMA = "topic_offset bigint, sensor_id string, pollution_type string, window_start timestamp, pollution_level double"
INFERENCE_SCHEMA = f"{_SCORED_SCHEMA}, forecast_level double"
LIVE_FORECAST_SCHEMA = f"{_SCORED_SCHEMA}, forecast_start timestamp, predicted double"


def linear_scorer(slope: float, intercept: float) -> Scorer:
    """Return a linear scorer that needs no external service."""
    return lambda reports: slope * reports["pollution_level"] + intercept


def score_in_batches(
    df: DataFrame, scorer: Scorer, output_col: str, batch_size: int = 1000
) -> DataFrame:
    """Add predictions as ``output_col``. The scorer runs on the executors, with at most ``batch_size`` rows per call."""

    @pandas_udf("double")
    def score_udf(records: pd.DataFrame) -> pd.Series:
        scores = np.empty(len(records))
        for start in range(0, len(records), batch_size):
            batch = records.iloc[start : start + batch_size].reset_index(drop=True)
            batch_scores = np.asarray(scorer(batch), dtype=float)
            if batch_scores.shape != (len(batch),):
                raise ValueError(
                    f"The scorer gave {batch_scores.size} answers for {len(batch)} records."
                )
            scores[start : start + batch_size] = batch_scores
        return pd.Series(scores)

    return df.withColumn(
        output_col, score_udf.asNondeterministic()(struct(*df.columns))
    )


def start_inference(
    run: StreamRun, source: str, output: str, scorer: Scorer, batch_size: int = 1000
) -> None:
    """Score published reports in batches and write each with its ``forecast_level``.

    If the scorer fails, the job stops before committing the micro-batch, and the next run retries it.
    """
    reports = get_results_with_level(run.results(source), REPORT_TOPIC).select(
        *SCORED_COLUMNS
    )
    run.start(
        "inference",
        score_in_batches(reports, scorer, "forecast_level", batch_size),
        make_publisher(output),
    )


def train_live_model(spark: SparkSession, data_dir: str, model: str) -> None:
    """Train a forecast model on the full stored history and save it for streaming inference."""
    _train_without_lags(read_table(spark, data_dir, "report_history"), model)


def _train_without_lags(history: DataFrame, model: str) -> None:
    """Train without lag features, so each prediction depends only on its own report and not on batch boundaries."""
    train_forecast(get_latest_levels(history), None, model, lags={})


def start_live_forecast(run: StreamRun, source: str, output: str, model: str) -> None:
    """Load a model saved by ``train_live_model`` and write its one-hour forecast for every published report."""
    forecast = LevelForecast.load(run.spark, model)
    reports = get_results_with_level(run.results(source), REPORT_TOPIC).select(
        *SCORED_COLUMNS, shift_time("window_start", HORIZON).alias("forecast_start")
    )
    run.start("live-forecast", reports, make_publisher(output, forecast.predict))


def forecast_inference_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stored reports through a stub for an external scoring service, which predicts 0.8 * level + 5."""
    replay = Replay(spark, data_dir, any_order=True)
    return replay.through(
        start_inference, "result_topic", INFERENCE_SCHEMA, linear_scorer(0.8, 5.0)
    )


def live_forecast_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stored reports and return forecasts from a model trained only on history published before them."""
    replay = Replay(spark, data_dir, any_order=True)
    first_publish_ts = (
        read_table(spark, data_dir, "result_topic").agg(F.min("publish_ts")).scalar()
    )
    history = read_table(spark, data_dir, "report_history").where(
        col("publish_ts") < first_publish_ts
    )
    _train_without_lags(history, replay.path("model"))
    return replay.through(
        start_live_forecast, "result_topic", LIVE_FORECAST_SCHEMA, replay.path("model")
    )
