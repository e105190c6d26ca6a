"""Registry of all jobs in the library."""

from dustline.plans.air import critical_hours, regions, series, store, trends, weather
from dustline.plans.fleet import clocks, health, neighbours, register
from dustline.plans.forecast import (
    examples,
    linear,
    preparation,
    risk,
    temperature,
    workflow,
)
from dustline.plans.performance import benchmarks, latency, load_tests, runs, sizing
from dustline.plans.topics import audits, consumers, delivery, dumps, evolution, quality
from dustline.sources import stores
from dustline.streaming import listener
from dustline.streaming.air import alerts, levels
from dustline.streaming.forecast import retraining, scoring
from dustline.streaming.health import platform, schema, sensors
from dustline.streaming.ingest import measurements, results
from dustline.streaming.monitor import reports, time_zones, timing, validated

# Streaming jobs take a StreamRun and the addresses of their source and sinks.
STREAMING_JOBS = (
    alerts.start_reading_spikes,
    alerts.start_alert_rate,
    alerts.start_notifications,
    levels.start_air_index,
    levels.start_rolling_hour,
    levels.start_country_levels,
    retraining.start_retraining,
    scoring.start_inference,
    scoring.start_live_forecast,
    platform.start_quality_shares,
    platform.start_throughput,
    platform.start_processing_delay,
    platform.start_latency_monitor,
    schema.start_schema_watch,
    sensors.start_sessions,
    sensors.start_neighbour_check,
    sensors.start_activity,
    measurements.start_raw_ingest,
    measurements.start_version_router,
    measurements.start_deduplication,
    results.start_result_ingest,
    results.start_current_levels,
    reports.start_monitor,
    time_zones.start_time_zone_monitor,
    timing.start_fallback_averages,
    timing.start_closing_averages,
    timing.start_revisions,
    validated.start_validated_monitor,
)

# Replay jobs take (spark, data_dir), replay stored tables through a streaming job and return its output.
REPLAY_JOBS = (
    alerts.reading_spikes_stream,
    alerts.alert_rate_stream,
    alerts.alert_notifications_stream,
    levels.hourly_air_quality_index_stream,
    levels.rolling_hour_alerts_stream,
    levels.country_air_quality_stream,
    retraining.alert_triggered_retraining,
    scoring.forecast_inference_stream,
    scoring.live_forecast_stream,
    platform.quality_share_stream,
    platform.total_throughput_stream,
    platform.processing_delay_stream,
    platform.latency_monitor_stream,
    schema.new_field_notices_stream,
    sensors.sensor_sessions_stream,
    sensors.neighbour_outliers_stream,
    sensors.active_sensors_approx_stream,
    measurements.raw_ingest_stream,
    measurements.schema_version_routing_stream,
    measurements.measurement_dedup_stream,
    results.result_ingest_stream,
    results.current_levels_stream,
    reports.report_and_alert_stream,
    reports.query_metrics_capture,
    time_zones.time_zone_monitor_stream,
    timing.event_time_fallback_stream,
    timing.late_reading_drop_stream,
    timing.report_revisions_stream,
    validated.validated_monitor_stream,
)

# Batch jobs take (spark, data_dir) and return their result.
BATCH_JOBS = (
    critical_hours.critical_hour_history,
    regions.daily_cycle_profile,
    regions.most_polluted_sensors,
    regions.area_pollution_map,
    regions.pollution_hotspots,
    series.rolling_hour_average,
    series.level_spikes,
    series.alert_episodes,
    series.smoothed_levels,
    store.sliding_average_backfill,
    store.daily_levels_incremental,
    store.enriched_history,
    trends.pollution_trend,
    trends.level_percentiles_approx,
    trends.daily_limit_exceedances,
    weather.weather_trend,
    weather.readings_with_weather,
    weather.humidity_effect,
    clocks.sensor_clock_offsets,
    clocks.watermark_delay_tradeoff,
    health.sensor_silence_gaps,
    health.stuck_sensor_runs,
    health.sensor_health_report,
    health.measurement_kind_catalog,
    neighbours.nearest_sensors,
    neighbours.neighbour_outliers,
    neighbours.neighbour_bias,
    register.sensor_register_upsert,
    register.sensor_location_history,
    register.located_history,
    examples.forecast_examples_split,
    linear.sensor_forecast_models,
    linear.forecast_backtest,
    linear.recursive_forecast,
    preparation.history_outlier_removal,
    preparation.history_gap_fill,
    preparation.history_normalization,
    risk.alert_risk_model,
    temperature.weather_forecast_model,
    workflow.forecast_training_workflow,
    benchmarks.benchmark_csv_load,
    benchmarks.benchmark_speed_curve,
    benchmarks.benchmark_fault_curves,
    benchmarks.benchmark_parallelism_curve,
    latency.latency_percentiles,
    load_tests.load_test_summary,
    load_tests.latest_idle_event,
    load_tests.processor_capacity_plan,
    runs.run_summary,
    runs.stage_durations,
    runs.processor_backlog_periods,
    sizing.open_window_counts,
    sizing.processor_utilization,
    audits.partition_load_balance,
    audits.alert_report_reconciliation,
    consumers.consumer_group_audit,
    delivery.report_coverage,
    delivery.report_revision_summary,
    evolution.unknown_field_census,
    evolution.schema_rollout_progress,
    quality.flat_readings_table,
    quality.message_quality_classes,
)

# Tools take a SparkSession and tool-specific paths.
TOOLS = (
    benchmarks.import_benchmark_files,
    dumps.publish_dumps,
    listener.archive_metrics,
    scoring.train_live_model,
    stores.list_superseded,
)
