"""Detect schema drift in sensor messages and track the rollout of schema versions across senders."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    flatten,
    from_json,
    get_json_object,
    is_variant_null,
    json_object_keys,
    lit,
    map_keys,
    struct,
    transform,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, StructType, VariantType

from dustline.functions.documents import with_parsed_document
from dustline.functions.times import HOUR, floor_time
from dustline.operators.groups import with_group_aggregates
from dustline.session import save
from dustline.sources.messages import RECORD_KEY, with_schema_version
from dustline.sources.schemas import MEASUREMENT_SCHEMA, build_struct_type
from dustline.sources.tables import read_topic_table


def _get_nested_fields(schema: StructType) -> dict[str, StructType | ArrayType]:
    return {
        f.name: f.dataType
        for f in schema
        if isinstance(f.dataType, StructType | ArrayType)
    }


def _undeclared_field_names(names: Column, schema: StructType) -> Column:
    return array_except(coalesce(names, array()), lit(schema.fieldNames()))


def _undeclared_paths(
    node: Column, schema: StructType | ArrayType, path: str
) -> Column:
    """Return an array of the undeclared field paths in a JSON variant, without recursing into unknown fields."""
    if isinstance(schema, ArrayType):
        items = coalesce(try_variant_get(node, "$", "array<variant>"), array())
        return flatten(
            transform(
                items,
                lambda item: _undeclared_paths(item, schema.elementType, f"{path}[]"),
            )
        )
    # Only the keys are needed, and a struct with just a placeholder field is the cheapest type to cast values to.
    unknown_fields = _undeclared_field_names(
        map_keys(try_variant_get(node, "$", "map<string,struct<_:variant>>")), schema
    )
    nested_paths = (
        _undeclared_paths(
            try_variant_get(node, f"$.{name}", "variant"), field_type, f"{path}.{name}"
        )
        for name, field_type in _get_nested_fields(schema).items()
    )
    return concat(
        transform(unknown_fields, lambda name: concat(lit(f"{path}."), name)),
        *nested_paths,
    )


def _undeclared_paths_in_text(
    text: Column, schema: StructType | ArrayType, path: str
) -> Column:
    """Like ``_undeclared_paths``, for JSON text. Parses at each level, but unlike a variant allows duplicate keys."""
    if isinstance(schema, ArrayType):
        items = coalesce(from_json(text, "array<string>"), array())
        element_type = schema.elementType
        return flatten(
            transform(
                items,
                lambda item: _undeclared_paths_in_text(item, element_type, f"{path}[]"),
            )
        )
    unknown_fields = _undeclared_field_names(json_object_keys(text), schema)
    nested_paths = (
        _undeclared_paths_in_text(
            get_json_object(text, f"$.{name}"), field_type, f"{path}.{name}"
        )
        for name, field_type in _get_nested_fields(schema).items()
    )
    return concat(
        transform(unknown_fields, lambda name: concat(lit(f"{path}."), name)),
        *nested_paths,
    )


def find_unknown_fields(records: DataFrame) -> DataFrame:
    """Return one row per message and ``field_path`` not declared in the measurement schema (batch or streaming)."""
    nested_fields = _get_nested_fields(MEASUREMENT_SCHEMA)
    document = col("document")
    text = col("payload").cast("string")

    def find_nested_paths(name: str) -> Column:
        from_text = _undeclared_paths_in_text(
            get_json_object(text, f"$.{name}"), nested_fields[name], name
        )
        from_variant = _undeclared_paths(document[name], nested_fields[name], name)
        return when(is_variant_null(document[name]), from_text).otherwise(from_variant)

    paths = concat(
        _undeclared_field_names(json_object_keys(text), MEASUREMENT_SCHEMA),
        *map(find_nested_paths, nested_fields),
    )
    return (
        with_parsed_document(
            records, build_struct_type(**dict.fromkeys(nested_fields, VariantType()))
        )
        .filter(document.isNotNull())
        .select(
            *RECORD_KEY,
            "message_key",
            "ingest_ts",
            explode(array_distinct(paths)).alias("field_path"),
        )
    )


def count_unknown_fields(records: DataFrame) -> DataFrame:
    """Count messages and senders per undeclared field, with its first-seen and last-seen timestamps."""
    return (
        find_unknown_fields(records)
        .groupBy("field_path")
        .agg(
            count("*").alias("messages"),
            count_distinct("message_key").alias("senders"),
            F.min("ingest_ts").alias("first_seen"),
            F.max("ingest_ts").alias("last_seen"),
        )
    )


def track_schema_rollout(records: DataFrame) -> DataFrame:
    """Count messages and senders per hour and schema version, and the senders that ended the hour on that version."""
    messages = with_schema_version(
        records.filter(col("message_key").isNotNull())
    ).filter("is_object")
    usage = save(
        messages.groupBy(
            floor_time("ingest_ts", HOUR).alias("hour_start"),
            "message_key",
            "schema_version",
        ).agg(
            count("*").alias("messages"),
            F.max(struct("ingest_ts", *RECORD_KEY)).alias("last_used"),
        )
    )
    version_counts = (
        with_group_aggregates(
            usage, ["hour_start", "message_key"], last_sent=F.max("last_used")
        )
        .groupBy("hour_start", "schema_version")
        .agg(
            F.sum("messages").alias("messages"),
            count("*").alias("senders"),
            count_if(col("last_used") == col("last_sent")).alias("senders_at_close"),
        )
    )
    hourly_totals = usage.groupBy("hour_start").agg(
        F.sum("messages").alias("all_messages")
    )
    message_share = (col("messages") / col("all_messages")).alias("message_share")
    return version_counts.join(hourly_totals, "hour_start").select(
        "hour_start",
        "schema_version",
        "messages",
        message_share,
        "senders",
        "senders_at_close",
    )


def unknown_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the fields that sensors send but the schema does not declare, an early sign of schema drift."""
    return count_unknown_fields(read_topic_table(spark, data_dir, "measurement_topic"))


def schema_rollout_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly usage of each schema version, to help decide when an old job can be retired."""
    return track_schema_rollout(read_topic_table(spark, data_dir, "measurement_topic"))
