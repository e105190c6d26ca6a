"""Sensor messages: decode topic records into typed measurements, classify their quality and extract readings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    forall,
    format_string,
    inline,
    lit,
    raise_error,
    shiftleft,
    when,
)
from pyspark.sql.types import StructType

from dustline.domain import POLLUTANTS, SERIES_KEY
from dustline.functions.columns import all_not_null, with_column_no_pushdown
from dustline.functions.documents import with_parsed_document
from dustline.functions.numbers import parse_reading
from dustline.functions.times import parse_sensor_time
from dustline.sources.schemas import MEASUREMENT_SCHEMA

RECORD_KEY = ("topic_partition", "topic_offset")
RECORD_COLUMNS = (
    "topic_offset",
    "topic_partition",
    "message_key",
    "payload",
    "ingest_ts",
)
MEASUREMENT_COLUMNS = (
    "record_id",
    "measurement_id",
    "event_ts",
    "location",
    "sensor",
    "sensordatavalues",
    "ingest_ts",
)
READING_COLUMNS = (*SERIES_KEY, "event_ts", "ingest_ts", "reading")

# Maps each column of a decoded message to its JSON path.
_JSON_PATHS = {
    "measurement_id": "id",
    "location": "location",
    "location_id": "location.id",
    "sensor": "sensor",
    "sensor_id": "sensor.id",
    "sensordatavalues": "sensordatavalues",
}

# Default version for messages that predate the version field.
FIRST_SCHEMA_VERSION = "1"

# Number of low bits in a record id that hold the partition number. The higher bits hold the offset.
PARTITION_BITS = 16


def with_schema_version(
    records: DataFrame, schema: StructType | None = None
) -> DataFrame:
    """Add ``schema_version`` to each topic record, and parse the fields of ``schema``, if given, into ``document``.

    ``is_object`` indicates whether the payload is a single UTF-8 JSON object; if not, the other two columns are null.
    """
    is_object = col("document").isNotNull()
    version = when(
        is_object, coalesce("document.schema_version", lit(FIRST_SCHEMA_VERSION))
    )
    documents = with_parsed_document(
        records, schema or StructType(), verbatim=["schema_version"]
    )
    return documents.withColumns({"is_object": is_object, "schema_version": version})


def decode_messages(
    records: DataFrame, schema: StructType = MEASUREMENT_SCHEMA
) -> DataFrame:
    """Add the schema version and typed measurement columns to each topic record (batch or streaming).

    No records are dropped. ``schema`` may be a subset of the measurement schema, in which case the columns for
    its missing fields are omitted.
    """
    paths = {
        name: path
        for name, path in _JSON_PATHS.items()
        if path.partition(".")[0] in schema.fieldNames()
    }
    decoded = (
        with_schema_version(records, schema)
        .withColumn("record_id", _record_id())
        .withColumns({name: col(f"document.{path}") for name, path in paths.items()})
    )
    return with_column_no_pushdown(
        decoded, "event_ts", parse_sensor_time(col("document.timestamp"))
    ).drop("document")


def _record_id() -> Column:
    offset = col("topic_offset")
    partition = col("topic_partition")
    in_range = offset.between(0, 2 ** (63 - PARTITION_BITS) - 1) & partition.between(
        0, 2**PARTITION_BITS - 1
    )
    error_message = format_string(
        "Partition %d and offset %d do not fit into a record id.", partition, offset
    )
    return when(~in_range, raise_error(error_message)).otherwise(
        shiftleft(offset, PARTITION_BITS).bitwiseOR(partition)
    )


def is_pollutant(element: Column) -> Column:
    """Return whether the ``value_type`` of a ``sensordatavalues`` element exactly matches a pollutant."""
    return element["value_type"].isin(*POLLUTANTS)


def quality_class() -> Column:
    """Return the quality class of a decoded message, using the first rule that matches.

    ``malformed``: not a single JSON object. ``missing_required``: a required field is null or unparseable.
    ``bad_value``: a pollutant value is not a finite number. ``irrelevant``: no pollutant. Otherwise ``valid``.
    """
    values = col("sensordatavalues")
    has_required_fields = all_not_null(
        "measurement_id", "event_ts", "location_id", "sensor_id", values
    )
    has_required_fields &= forall(
        values, lambda e: all_not_null(e["id"], e["value"], e["value_type"])
    )
    return (
        when(~col("is_object"), "malformed")
        .when(~has_required_fields, "missing_required")
        .when(
            exists(
                values, lambda e: is_pollutant(e) & parse_reading(e["value"]).isNull()
            ),
            "bad_value",
        )
        .when(~exists(values, is_pollutant), "irrelevant")
        .otherwise("valid")
    )


def classify_messages(
    records: DataFrame, schema: StructType = MEASUREMENT_SCHEMA
) -> DataFrame:
    """Decode topic records and add their ``quality_class``."""
    return with_column_no_pushdown(
        decode_messages(records, schema), "quality_class", quality_class()
    )


def explode_sensor_values(
    measurements: DataFrame, value_types: Sequence[str]
) -> DataFrame:
    """Explode sensor values of the given types into rows with ``value_type``, ``reading`` and any ``value_id``.

    ``reading`` is null where the value is not a finite decimal number.
    """
    elements = measurements.select("*", inline("sensordatavalues")).filter(
        col("value_type").isin(*value_types)
    )
    parsed = with_column_no_pushdown(elements, "reading", parse_reading(col("value")))
    return parsed.withColumnRenamed("id", "value_id").drop("sensordatavalues", "value")


def extract_valid_readings(
    measurements: DataFrame, value_types: Sequence[str]
) -> DataFrame:
    """Return the readings of the given types that have a numeric value, a sensor id and an event time."""
    valid_measurements = measurements.filter(
        col("sensor_id").isNotNull() & col("event_ts").isNotNull()
    )
    return explode_sensor_values(valid_measurements, value_types).filter(
        col("reading").isNotNull()
    )


def extract_pollution_readings(measurements: DataFrame) -> DataFrame:
    """Return the valid pollutant readings, with ``value_type`` renamed to ``pollution_type``."""
    return extract_valid_readings(measurements, POLLUTANTS).withColumnRenamed(
        "value_type", "pollution_type"
    )
