"""Column expressions for locating regex matches and redacting spans.

A span is ``struct<kind, start, stop, ...>``, with zero-based code point offsets and an exclusive stop. No expression
here rescans the text for each span, so long texts with many spans stay cheap to process.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    flatten,
    greatest,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    split,
    sqrt,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from dustline.llm.frames import let

UTF32_BOM = b"\x00\x00\xfe\xff"
MIN_BLOCK_SIZE = 16


def prefix_sums(numbers: Column) -> Column:
    """Return the prefix sums of an array, starting with 0. Works in blocks to avoid repeatedly copying long arrays."""

    def append_running_total(totals: Column, value: Column) -> Column:
        return concat(totals, array(element_at(totals, -1) + value))

    def accumulate_block(block: Column, offset: Column) -> Column:
        return F.slice(
            aggregate(block, array(offset), append_running_total), 2, size(block)
        )

    def accumulate_all_blocks(blocks: Column) -> Column:
        block_sums = transform(
            blocks, lambda block: aggregate(block, lit(0), lambda acc, x: acc + x)
        )
        offsets = F.slice(
            aggregate(block_sums, array(lit(0)), append_running_total), 1, size(blocks)
        )
        return concat(
            array(lit(0)), flatten(zip_with(blocks, offsets, accumulate_block))
        )

    def split_into_blocks(values: Column) -> Column:
        block_size = greatest(sqrt(size(values)).cast("int"), lit(MIN_BLOCK_SIZE))
        return transform(
            sequence(lit(0), size(values), block_size),
            lambda start: F.slice(values, start + 1, block_size),
        )

    return let(let(numbers, split_into_blocks), accumulate_all_blocks)


def matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of a Java regex as ``start, stop, value`` structs.

    The pattern must not produce zero-length matches.
    """

    def locate_matches(values: Column) -> Column:
        segment_lengths = zip_with(
            split(text, pattern),
            values,
            lambda gap, value: length(concat_ws("", gap, value)),
        )
        return zip_with(
            values, F.slice(prefix_sums(segment_lengths), 2, size(values)), build_span
        )

    def build_span(value: Column, stop: Column) -> Column:
        return struct(
            (stop - length(value)).alias("start"),
            stop.alias("stop"),
            value.alias("value"),
        )

    matched_values = regexp_extract_all(text, lit(pattern), 0)
    return let(
        matched_values,
        lambda values: when(size(values) > 0, locate_matches(values)).otherwise(
            array()
        ),
    )


def code_points(text: Column) -> Column:
    """Encode the text as fixed-width UTF-32, so that ``excerpt`` can slice it without scanning from the start."""
    return encode(make_valid_utf8(text), "UTF-32")


def excerpt(utf32_text: Column, start: Column, stop: Column) -> Column:
    start = greatest(start, lit(0))
    # The decoder strips one leading byte order mark, so prepend one to preserve any that belongs to the text.
    return decode(
        concat(
            lit(UTF32_BOM), substring(utf32_text, 4 * start + 1, 4 * (stop - start))
        ),
        "UTF-32",
    )


def redact(text: Column, spans: Column, mask: str = "[REDACTED]") -> Column:
    """Replace each span with ``mask``, merging overlapping or adjacent spans. Null text stays null."""

    def mask_spans(utf32_text: Column) -> Column:
        # With starts and stops sorted separately, unmasked text runs from each stop to the next start, if that is later.
        gap_starts = concat(array(lit(-1)), sort_array(spans["stop"]))
        gap_stops = concat(sort_array(spans["start"]), array(length(text) + 1))
        gaps = zip_with(
            gap_starts,
            gap_stops,
            lambda start, stop: when(start < stop, excerpt(utf32_text, start, stop)),
        )
        return array_join(gaps, mask)

    # Spark 4.1 fails on nested lambdas in Python UDF arguments, where the optimizer would inline this column.
    # This always-true condition prevents that, because partition-dependent expressions are never inlined.
    inlining_barrier = spark_partition_id() >= 0
    return when(
        (size(spans) > 0) & inlining_barrier, let(code_points(text), mask_spans)
    ).otherwise(text)
