"""Explicit schemas for messages and tables. Schemas are never inferred from data."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

TEXT = StringType()
INTEGER = IntegerType()
NUMBER = DoubleType()
FLAG = BooleanType()


def build_struct_type(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# JSON payload sent by a sensor. Timestamps are read as strings here and parsed strictly afterwards.
LOCATION_SCHEMA = build_struct_type(
    id=INTEGER,
    latitude=TEXT,
    longitude=TEXT,
    altitude=TEXT,
    country=TEXT,
    exact_location=FLAG,
    indoor=FLAG,
)
SENSOR_TYPE_SCHEMA = build_struct_type(id=INTEGER, name=TEXT, manufacturer=TEXT)
SENSOR_SCHEMA = build_struct_type(id=TEXT, pin=TEXT, sensor_type=SENSOR_TYPE_SCHEMA)
SENSOR_VALUES_SCHEMA = ArrayType(
    build_struct_type(id=TEXT, value=TEXT, value_type=TEXT)
)
MEASUREMENT_SCHEMA = build_struct_type(
    id=TEXT,
    timestamp=TEXT,
    location=LOCATION_SCHEMA,
    sensor=SENSOR_SCHEMA,
    sensordatavalues=SENSOR_VALUES_SCHEMA,
)

# Pruned schemas for faster decoding: only a message's required fields, or only those needed for its readings.
REQUIRED_FIELDS_SCHEMA = build_struct_type(
    id=TEXT,
    timestamp=TEXT,
    location=build_struct_type(id=INTEGER),
    sensor=build_struct_type(id=TEXT),
    sensordatavalues=SENSOR_VALUES_SCHEMA,
)
READING_FIELDS_SCHEMA = build_struct_type(
    timestamp=TEXT,
    sensor=build_struct_type(id=TEXT),
    sensordatavalues=ArrayType(build_struct_type(value=TEXT, value_type=TEXT)),
)

# JSON payload of a report or alert published by the monitor.
RESULT_SCHEMA = build_struct_type(
    sensor_id=TEXT,
    pollution_type=TEXT,
    pollution_level=NUMBER,
    window=build_struct_type(start=TEXT, end=TEXT),
)

TABLE_SCHEMAS = {
    "measurement_topic": """
        topic_offset bigint, topic_partition int, message_key binary, payload binary, ingest_ts timestamp""",
    "measurements": f"""
        record_id bigint, measurement_id string, event_ts timestamp, location {LOCATION_SCHEMA.simpleString()},
        sensor {SENSOR_SCHEMA.simpleString()}, sensordatavalues {SENSOR_VALUES_SCHEMA.simpleString()}, ingest_ts timestamp""",
    "result_topic": "topic_offset bigint, topic string, payload binary, publish_ts timestamp",
    "report_history": """
        record_id bigint, sensor_id string, pollution_type string, pollution_level double,
        window_start timestamp, window_end timestamp, publish_ts timestamp""",
    "sensors": "sensor_id string, pin string, sensor_type_id bigint, location_id bigint, updated_at timestamp",
    "locations": """
        location_id bigint, latitude string, longitude string, altitude string, country string,
        exact_location boolean, indoor boolean""",
    "sensor_types": "sensor_type_id bigint, type_name string, manufacturer string",
    "query_metrics": """
        metric_id bigint, app_id bigint, run_id string, logged_at string, query_state string,
        num_input_rows bigint, input_rps double, processed_rps double, duration_ms map<string,bigint>,
        batch_duration bigint""",
    "load_tests": """
        test_id bigint, app_id bigint, started_at timestamp, n_sensors int, msg_p_s int,
        p_extra double, p_missing double, p_wrong double""",
    "benchmark_lines": "file_name string, line_no bigint, suite string, line_text string",
    "consumer_log": """
        log_id bigint, consumer_id string, batch_no bigint, topic_partition int, topic_offset bigint,
        processed_ts timestamp""",
}
