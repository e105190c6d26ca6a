"""JSON serialization and deserialization of published reports and alerts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, to_json, when

from dustline.functions.columns import all_not_null, with_column_no_pushdown
from dustline.functions.documents import with_parsed_document
from dustline.functions.numbers import finite_or_null
from dustline.functions.times import parse_iso_time
from dustline.sources.schemas import RESULT_SCHEMA

REPORT_TOPIC = "report"
ALERT_TOPIC = "alert"


def result_payload() -> Column:
    """Serialize a report as a JSON payload, with timestamps in UTC and null fields omitted."""
    window = struct(col("window_start").alias("start"), col("window_end").alias("end"))
    result = struct(
        "sensor_id", "pollution_type", "pollution_level", window.alias("window")
    )
    return to_json(result, {"timeZone": "UTC", "ignoreNullFields": "true"}).cast(
        "binary"
    )


def decode_results(records: DataFrame, topic: str | None = None) -> DataFrame:
    """Add the typed result columns to the records of both output topics, or only of ``topic`` if given.

    Unparseable fields are null, as is a ``pollution_level`` that is not a finite JSON number.
    ``defect`` gives the reason a record does not identify a series and window, and is null if it does.
    """
    if topic:
        records = records.filter(col("topic") == topic)
    result_struct = struct(
        "document.sensor_id",
        "document.pollution_type",
        parse_iso_time(col("document.window.start")).alias("window_start"),
        parse_iso_time(col("document.window.end")).alias("window_end"),
        finite_or_null("document.pollution_level").alias("pollution_level"),
    )
    decoded = with_column_no_pushdown(
        with_parsed_document(records, RESULT_SCHEMA), "result", result_struct
    )
    has_required_fields = all_not_null(
        "result.sensor_id",
        "result.pollution_type",
        "result.window_start",
        "result.window_end",
    )
    defect = when(col("document").isNull(), "malformed").when(
        ~has_required_fields, "missing_required"
    )
    return decoded.select(*records.columns, "result.*", defect.alias("defect"))


def get_complete_results(records: DataFrame, topic: str | None = None) -> DataFrame:
    """Return the results that have a sensor, a pollutant and a window. ``pollution_level`` may be null."""
    return (
        decode_results(records, topic)
        .filter(col("defect").isNull())
        .drop("payload", "defect")
    )


def get_results_with_level(records: DataFrame, topic: str | None = None) -> DataFrame:
    """Return the complete results that have a non-null ``pollution_level``."""
    return get_complete_results(records, topic).filter(
        col("pollution_level").isNotNull()
    )
