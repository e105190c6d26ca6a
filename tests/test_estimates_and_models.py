"""Tests for jobs with inexact results: compare estimates with exact values and evaluate models on holdout data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from dustline.domain import REPORT_KEY
from dustline.plans.air.trends import level_percentiles_approx
from dustline.plans.forecast.examples import LAGS, with_lags_and_target
from dustline.plans.forecast.risk import alert_risk_model
from dustline.plans.forecast.temperature import weather_forecast_model
from dustline.plans.forecast.workflow import LevelForecast, forecast_training_workflow
from dustline.plans.history import read_levels
from dustline.plans.performance.latency import latency_percentiles
from dustline.session import create_scratch_folder
from dustline.specification import build_specification_sql
from dustline.streaming.forecast.scoring import live_forecast_stream
from dustline.streaming.health.sensors import active_sensors_approx_stream
from dustline.streaming.monitor.reports import query_metrics_capture
from tests.support import as_pandas, assert_same_rows, run_sql, run_specification


def run_reference_sql(tables: str, sql: str, spec_name: str):
    """Run ``sql`` with the specification query ``spec_name`` available as the CTE ``given``."""
    return run_sql(
        tables, f"WITH given AS ({build_specification_sql(spec_name)}) {sql}"
    )


def holdout_qualify_clause(time_col: str) -> str:
    return (
        f"QUALIFY (rank() OVER (ORDER BY {time_col}) - 1) * 5 >= 4 * count(*) OVER ()"
    )


def assert_percentiles(
    actual,
    values,
    keys: list[str],
    value_col: str,
    percentiles: dict[str, float],
    rank_tolerance: float,
) -> None:
    groups = dict(list(as_pandas(values).groupby(keys)[value_col]))
    for row in as_pandas(actual).to_dict("records"):
        group = groups[tuple(row[key] for key in keys)]
        for name, fraction in percentiles.items():
            min_rank = (group < row[name]).sum() + 1
            max_rank = (group <= row[name]).sum()
            margin = rank_tolerance * len(group) + 1
            assert (
                min_rank <= max_rank
                and min_rank - margin <= fraction * len(group) <= max_rank + margin
            )


def assert_beats_naive_baseline(scored: pd.DataFrame, baseline_col: str) -> None:
    assert (scored.predicted - scored.actual).abs().mean() < (
        scored[baseline_col] - scored.actual
    ).abs().mean()


def level_percentiles_are_close(spark, tables, realistic):
    actual = level_percentiles_approx(spark, tables).toArrow()
    select_keys = "SELECT pollution_type, window_start::DATE AS level_date"
    aggregates = "count(*) AS windows, max(pollution_level) AS max_level, avg((pollution_level > 100)::INT) AS alert_share"
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    assert_same_rows(
        actual.drop(list(percentiles)),
        run_reference_sql(
            tables, f"{select_keys}, {aggregates} FROM given GROUP BY ALL", "levels"
        ),
    )
    values = run_reference_sql(
        tables, f"{select_keys}, pollution_level FROM given", "levels"
    )
    assert_percentiles(
        actual,
        values,
        ["pollution_type", "level_date"],
        "pollution_level",
        percentiles,
        0.002,
    )


def active_sensors_are_close(spark, tables, realistic):
    sql = """
        SELECT date_trunc('hour', ingest_ts) AS hour_start, coalesce(location.country, 'unknown') AS country,
               count(*) AS messages, count(DISTINCT sensor_id) AS active_sensors,
               count(DISTINCT location_id) AS active_locations
        FROM given WHERE sensor_id IS NOT NULL GROUP BY ALL"""
    actual = active_sensors_approx_stream(spark, tables).toArrow()
    expected = run_reference_sql(tables, sql, "stored_measurements")
    approx_cols = ["active_sensors", "active_locations"]
    assert_same_rows(actual.drop(approx_cols), expected.drop(approx_cols))
    for name in approx_cols:
        assert as_pandas(actual)[name].tolist() == pytest.approx(
            as_pandas(expected)[name].tolist(), rel=0.05, abs=2
        )


def metrics_miss_no_batch(spark, tables, realistic):
    (metrics,) = query_metrics_capture(spark, tables).collect()
    assert (
        metrics.input_rows
        == run_sql(tables, "SELECT 1 FROM measurement_topic").num_rows
    )
    assert metrics.runs == 2 and metrics.batches >= 2 and metrics.total_batch_ms > 0


def level_forecast_holds_and_reloads(spark, tables, realistic):
    model_dir = create_scratch_folder(spark)
    predictions_df = forecast_training_workflow(spark, tables, model_dir)
    sql = "SELECT sensor_id, pollution_type, window_start, target_level AS actual FROM given WHERE data_set = 'test'"
    assert_same_rows(
        predictions_df.drop("predicted"),
        run_reference_sql(tables, sql, "forecast_examples_split"),
    )

    holdout_df = with_lags_and_target(read_levels(spark, tables), LAGS).join(
        predictions_df, list(REPORT_KEY), "left_semi"
    )
    rescored_df = LevelForecast.load(spark, model_dir).predict(
        holdout_df.drop("target_level")
    )
    assert_same_rows(
        rescored_df.select(*REPORT_KEY, "predicted"), predictions_df.drop("actual")
    )

    scored, (evaluation,) = (
        as_pandas(predictions_df),
        spark.read.parquet(f"{model_dir}/evaluation").collect(),
    )
    assert (
        evaluation.rows == len(scored)
        and np.isfinite(scored.predicted.astype(float)).all()
    )
    if realistic:
        assert evaluation.mae == pytest.approx(
            (scored.predicted - scored.actual).abs().mean()
        )
        assert_beats_naive_baseline(
            as_pandas(spark.read.parquet(f"{model_dir}/predictions")), "pollution_level"
        )


def alert_risk_ranks_coming_alerts_first(spark, tables, realistic):
    model_dir = create_scratch_folder(spark)
    predictions_df = alert_risk_model(spark, tables, model_dir)
    sql = f"""
        SELECT sensor_id, pollution_type, window_start, target_level > 100 AS became_alert
        FROM given WHERE pollution_level <= 100 {holdout_qualify_clause("window_start")}"""
    assert_same_rows(
        predictions_df.where(col("risk").between(0, 1)).drop("risk"),
        run_reference_sql(tables, sql, "level_examples"),
    )
    if realistic:
        scored = predictions_df.select("became_alert", "risk").toArrow().to_pandas()
        positive_ranks = scored.risk.rank()[scored.became_alert]
        negative_count = (~scored.became_alert).sum()
        auc = (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / negative_count
        assert auc >= 0.7
        assert spark.read.parquet(
            f"{model_dir}/evaluation"
        ).first().auc == pytest.approx(auc, abs=0.005)


def temperature_forecast_holds(spark, tables, realistic):
    predictions_df = weather_forecast_model(spark, tables)
    hourly_sql = """
        SELECT sensor_id, date_trunc('hour', event_ts) AS hour_start, avg(reading) AS temperature
        FROM given WHERE value_type = 'temperature' AND reading IS NOT NULL GROUP BY ALL"""
    sql = f"""
        SELECT a.*, b.temperature AS actual
        FROM ({hourly_sql}) AS a JOIN ({hourly_sql}) AS b
          ON a.sensor_id = b.sensor_id AND b.hour_start = a.hour_start + INTERVAL 1 HOUR
        {holdout_qualify_clause("a.hour_start")}"""
    assert_same_rows(
        predictions_df.where(F.abs("predicted") < np.inf).drop("predicted"),
        run_reference_sql(tables, sql, "stored_elements"),
    )
    if realistic:
        assert_beats_naive_baseline(as_pandas(predictions_df), "temperature")


def live_forecast_holds(spark, tables, realistic):
    predictions_df = live_forecast_stream(spark, tables)
    sql = "SELECT * EXCLUDE (forecast_level), window_start + INTERVAL 1 HOUR AS forecast_start FROM given"
    finite_df = predictions_df.where(F.abs("predicted") < np.inf).drop("predicted")
    assert_same_rows(
        finite_df, run_reference_sql(tables, sql, "forecast_inference_stream")
    )
    if realistic:
        reports = as_pandas(
            run_specification(tables, "forecast_inference_stream")
        ).sort_values("topic_offset")
        actual = (
            reports.groupby(list(REPORT_KEY)).pollution_level.last().rename("actual")
        )
        scored = as_pandas(predictions_df).join(
            actual, on=["sensor_id", "pollution_type", "forecast_start"], how="inner"
        )
        mae_values = (
            scored[name].sub(scored.actual).abs().mean()
            for name in ("predicted", "pollution_level")
        )
        assert next(mae_values) <= 1.2 * next(mae_values)
        assert scored.predicted.rank().corr(scored.actual.rank()) >= 0.3


@pytest.fixture(scope="module")
def outcomes(side_by_side, folders):
    return side_by_side(
        lambda session, check, tables: check(
            session, folders[tables], realistic=tables == "sample"
        )
    )


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize(
    "check",
    [
        level_percentiles_are_close,
        active_sensors_are_close,
        metrics_miss_no_batch,
        level_forecast_holds_and_reloads,
        alert_risk_ranks_coming_alerts_first,
        temperature_forecast_holds,
        live_forecast_holds,
    ],
)
def test_check_passes(request, outcomes, check, tables):
    """Model accuracy is checked only on the sample data, because the edge-case levels are unpredictable noise."""
    outcomes[request.node.name].result()
