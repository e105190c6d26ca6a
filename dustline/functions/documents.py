"""Strict parsing of untrusted JSON payloads.

``from_json`` alone is too permissive: it ignores trailing text, coerces objects and booleans in string
fields to strings, and can drop valid fields along with a mistyped one. Its result is therefore only used
as a fast path for payloads that parse cleanly. The few others are reparsed as variants and type-checked per field.
Variant parsing rejects duplicate keys, so the rare payload with one is parsed down to its declared leaf fields.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from operator import getitem

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    expr,
    from_json,
    is_valid_utf8,
    length,
    lit,
    overlay,
    rtrim,
    schema_of_variant,
    struct,
    to_variant_object,
    variant_get,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from dustline.functions.columns import with_column_no_pushdown

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_trouble",
}
_WHITESPACE = " \t\r\n"

# Variant types accepted for each declared type, as three-letter prefixes of STRING, BIGINT, DECIMAL,
# DOUBLE and BOOLEAN.
_ACCEPTED_TYPE_PREFIXES = {
    "string": "'STR', 'BIG', 'DEC', 'DOU'",
    "double": "'BIG', 'DEC', 'DOU'",
    "int": "'BIG'",
    "boolean": "'BOO'",
}


def with_parsed_document(
    records_df: DataFrame, schema: StructType, verbatim: Sequence[str] = ()
) -> DataFrame:
    """Parse ``payload`` into a ``document`` column, which is null unless the payload is exactly one UTF-8 JSON object.

    Numbers in string fields are cast to strings. Any other mismatch with ``schema`` nulls only that field.
    Top-level fields listed in ``verbatim`` are added as strings regardless of their JSON type.
    """
    verbatim_fields = [StructField(name, StringType()) for name in verbatim]
    variant_fields = [StructField(field.name, VariantType()) for field in schema]
    use_fast_path = _is_fully_parsed("_quick") & ~_may_have_coerced_types(
        "_quick", schema
    )
    parsed_df = _with_checksummed_text(records_df).withColumn(
        "_quick", _parse_json([*schema, *verbatim_fields])
    )
    parsed_df = parsed_df.withColumn(
        "_careful",
        when(~use_fast_path, _parse_json([*variant_fields, *verbatim_fields])),
    )
    variant_parse_failed = col("_careful").isNotNull() & ~_is_fully_parsed("_careful")
    parsed_df = parsed_df.withColumn(
        "_careful",
        when(
            variant_parse_failed, _parse_leaf_variants(schema, verbatim_fields)
        ).otherwise(col("_careful")),
    )

    fast_result = struct(
        *(f"_quick.{name}" for name in (*schema.fieldNames(), *verbatim))
    )
    fallback_result = struct(
        *(
            expr(_build_type_checked_sql(f"_careful.{f.name}", "$", f.dataType)).alias(
                f.name
            )
            for f in schema
        ),
        *(f"_careful.{name}" for name in verbatim),
    )
    document = when(
        col("_careful").isNull() & _is_fully_parsed("_quick"), fast_result
    ).when(_is_fully_parsed("_careful"), fallback_result)
    return with_column_no_pushdown(parsed_df, "document", document).select(
        *records_df.columns, "document"
    )


def extract_string_or_integer(json: Column, *path: str) -> Column:
    """Extract the JSON value at a key path as a string, or null if it is neither a string nor an integer."""

    def extract_as(leaf_type: DataType) -> Column:
        schema = reduce(
            lambda inner, name: StructType([StructField(name, inner)]),
            reversed(path),
            leaf_type,
        )
        return reduce(getitem, path, from_json(json, schema))

    text = extract_as(StringType())
    return when(
        text.rlike(r"^-?[0-9]+\z")
        | (schema_of_variant(extract_as(VariantType())) == "STRING"),
        text,
    )


def _with_checksummed_text(records_df: DataFrame) -> DataFrame:
    """Add ``_text``: the payload with a ``_checksum`` field inserted before the last character.

    The parser only sees that field if the first JSON object ends exactly at the end of the payload.
    """
    text = col("payload").cast("string")
    trimmed = (
        when(text.endswith("}"), text)
        .otherwise(rtrim(text, lit(_WHITESPACE)))
        .cast("binary")
    )
    field_prefix = when(text.rlike(r"^\s*\{\s*\}"), '"_checksum":"').otherwise(
        ',"_checksum":"'
    )
    checksum_field = concat(field_prefix, "_checksum", lit('"')).cast("binary")
    checksummed = when(
        is_valid_utf8(text),
        overlay(trimmed, checksum_field, length(trimmed), 0).cast("string"),
    )
    return records_df.withColumn(
        "_checksum", xxhash64("payload").cast("string")
    ).withColumn("_text", checksummed)


def _parse_json(fields: Sequence[StructField]) -> Column:
    schema = StructType(
        [
            *fields,
            StructField("_checksum", StringType()),
            StructField("_trouble", StringType()),
        ]
    )
    return from_json("_text", schema, _STRICT_JSON_OPTIONS)


def _parse_leaf_variants(
    schema: StructType, verbatim_fields: Sequence[StructField]
) -> Column:
    """Parse the top-level fields as variants, building each from its declared leaf fields only."""

    def with_variant_leaves(data_type: DataType) -> DataType:
        if isinstance(data_type, StructType):
            return StructType(
                [
                    StructField(field.name, with_variant_leaves(field.dataType))
                    for field in data_type
                ]
            )
        if isinstance(data_type, ArrayType):
            return ArrayType(with_variant_leaves(data_type.elementType))
        return VariantType()

    def merge_fields(text_struct: Column, leaves: Column) -> Column:
        variant_columns = (
            variant_get(leaves, f"$.{name}", "variant").alias(name)
            for name in schema.fieldNames()
        )
        text_field_names = [
            *(field.name for field in verbatim_fields),
            "_checksum",
            "_trouble",
        ]
        return struct(
            *variant_columns,
            *(text_struct[name].alias(name) for name in text_field_names),
        )

    leaves = to_variant_object(_parse_json(with_variant_leaves(schema).fields))
    return zip_with(array(_parse_json(verbatim_fields)), array(leaves), merge_fields)[0]


def _is_fully_parsed(parsed_column: str) -> Column:
    return col(f"{parsed_column}._trouble").isNull() & col(
        f"{parsed_column}._checksum"
    ).eqNullSafe(col("_checksum"))


def _may_have_coerced_types(parsed_column: str, schema: StructType) -> Column:
    """Return whether any string field starts like an object, array or boolean, and so may have been coerced."""
    return concat_ws("\n", lit(""), *_string_field_paths(parsed_column, schema)).rlike(
        r"\n([{\[]|true|false)"
    )


def _string_field_paths(path: str, data_type: DataType) -> Iterator[str]:
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _string_field_paths(f"{path}.{field.name}", field.dataType)
    elif isinstance(data_type, ArrayType):
        yield from _string_field_paths(path, data_type.elementType)
    elif isinstance(data_type, StringType):
        yield path


def _build_type_checked_sql(variant: str, path: str, data_type: DataType) -> str:
    """Build SQL that extracts ``path`` from a variant, nulling any value that does not match its declared type."""

    def extract_as(type_name: str) -> str:
        return f"try_variant_get({variant}, '{path}', '{type_name}')"

    if isinstance(data_type, StructType):
        fields_sql = ", ".join(
            f"'{f.name}', {_build_type_checked_sql(variant, f'{path}.{f.name}', f.dataType)}"
            for f in data_type
        )
        return f"if({extract_as('struct<_:variant>')} IS NULL, NULL, named_struct({fields_sql}))"
    if isinstance(data_type, ArrayType):
        return f"transform({extract_as('array<variant>')}, item -> {_build_type_checked_sql('item', '$', data_type.elementType)})"
    type_name = data_type.simpleString()
    value = extract_as(type_name)
    type_prefix = f"left(schema_of_variant({extract_as('variant')}), 3)"
    if type_name == "string":
        # A variant would format 48.0 as 48. Only integers beyond 64 bits keep the variant formatting.
        value = f"if({type_prefix} = 'DEC' AND abs({extract_as('double')}) < 9e18, string({extract_as('double')}), {value})"
    return (
        f"if({type_prefix} IN ({_ACCEPTED_TYPE_PREFIXES[type_name]}), {value}, NULL)"
        if type_name in _ACCEPTED_TYPE_PREFIXES
        else value
    )
