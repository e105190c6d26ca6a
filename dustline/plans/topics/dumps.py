"""Replay or backfill: publish measurements from JSON dumps to the input topic and quarantine invalid entries."""

import json
import re
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from dustline.functions.documents import extract_string_or_integer, with_parsed_document
from dustline.session import save
from dustline.sources.schemas import MEASUREMENT_SCHEMA
from dustline.sources.stores import append_once, new_label, read_appended
from dustline.sources.topics import Broker, TopicWriter

# Quarantine reasons: first for a single entry, then for a whole file or its remainder.
NOT_JSON = "not_json"
NOT_OBJECT = "not_object"
NO_SENSOR = "no_sensor"
UNREADABLE_FILE = "unreadable_file"
CUT_OFF_FILE = "cut_off_file"

ENTRY_BATCH_SIZE = 4096

_ARRAY_START = re.compile(r"\ufeff?[ \t\r\n]*\[[ \t\r\n]*(\]?)[ \t\r\n]*")
_SEPARATOR = re.compile(r"[ \t\r\n]*([\],]?)[ \t\r\n]*")
_STRING_OR_PUNCTUATION = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[\[\]{},]', re.DOTALL)
_DEPTH_DELTAS = {"[": 1, "{": 1, "]": -1, "}": -1}


def read_dumps(spark: SparkSession, path: str) -> DataFrame:
    """Read files that each hold one JSON array, returning ``dump_file``, raw ``payload`` and ``damage`` per entry.

    ``damage`` is null for valid JSON and an error code otherwise. Parsing continues after a malformed entry if its
    quotes and brackets are balanced. The unparsed remainder of a corrupt file becomes one more error row. Spark's
    built-in reader would lose the whole file because of one malformed entry. A JSON array is not splittable, so
    each file is read by a single task: prefer many moderately sized dump files.
    """

    def find_malformed_entry_end(text: str, start: int) -> int | None:
        depth = 0
        for token in _STRING_OR_PUNCTUATION.finditer(text, start):
            if depth == 0 and token[0] in (",", "]"):
                return token.start()
            depth = max(0, depth + _DEPTH_DELTAS.get(token[0], 0))
        return None

    def split_json_array(text: str) -> Iterator[tuple[str, str | None]]:
        decoder = json.JSONDecoder(parse_int=str, strict=False)
        delimiter = _ARRAY_START.match(text)
        if not delimiter:
            yield text, UNREADABLE_FILE
            return
        while delimiter[1] != "]":
            start = delimiter.end()
            try:
                end, error_code = decoder.raw_decode(text, start)[1], None
            except (ValueError, RecursionError):
                end, error_code = find_malformed_entry_end(text, start), NOT_JSON
            if end is None:
                yield text[start:], CUT_OFF_FILE
                return
            if end > start:
                yield text[start:end], error_code
            delimiter = _SEPARATOR.match(text, end)
        if delimiter.end() < len(text):
            yield text[delimiter.end() :], UNREADABLE_FILE

    def extract_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {"dump_file": pa.string(), "payload": pa.binary(), "damage": pa.string()}
        )
        for file_path, content in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            entries = split_json_array(content.as_py().decode(errors="surrogateescape"))
            while chunk := list(islice(entries, ENTRY_BATCH_SIZE)):
                payloads = [text.encode(errors="surrogateescape") for text, _ in chunk]
                error_codes = [error_code for _, error_code in chunk]
                yield pa.record_batch(
                    [[file_path.as_py()] * len(chunk), payloads, error_codes],
                    schema=schema,
                )

    files = spark.read.load(path, "binaryFile").select("path", "content")
    return files.mapInArrow(
        extract_entries, "dump_file string, payload binary, damage string"
    )


def publish_dumps(
    spark: SparkSession,
    dumps: str,
    topic: str,
    set_aside: str,
    label: str | None = None,
) -> None:
    """Publish every valid entry in a folder of JSON dumps, unchanged, as a message keyed by sensor id.

    Undeclared fields and the schema version are preserved so the version router can read the topic. Entries that
    are not JSON objects or have no sensor id, and unreadable parts of files, are quarantined in ``set_aside`` with
    their source file and a ``reason``. Output row counts are reconciled against the input. A rerun with the same
    ``label`` skips any output folder that already contains that label.
    """
    label = label or new_label()
    sensor_id = extract_string_or_integer(col("payload").cast("string"), "sensor", "id")
    reason = when(col("document").isNull(), NOT_OBJECT).when(
        col("message_key").isNull(), NO_SENSOR
    )
    entries = save(
        with_parsed_document(read_dumps(spark, dumps), MEASUREMENT_SCHEMA)
        .withColumn(
            "message_key",
            when(col("document.sensor.id").isNotNull(), sensor_id).cast("binary"),
        )
        .select(
            "message_key",
            "payload",
            "dump_file",
            coalesce("damage", reason).alias("reason"),
        )
    )
    valid_entries = entries.filter(col("reason").isNull())
    append_once(
        entries.filter(col("reason").isNotNull()).drop("message_key"), set_aside, label
    )
    TopicWriter(topic).publish_messages(valid_entries, label)

    def count_written_rows(folder: str) -> int:
        return read_appended(spark, f"{folder}/{label}", "payload binary").count()

    input_count = entries.count()
    quarantined_count = count_written_rows(set_aside)
    published_count = (
        valid_entries.count() if Broker.at(topic) else count_written_rows(topic)
    )
    if published_count + quarantined_count != input_count:
        raise RuntimeError(
            f"Of {input_count} entries, {label} has {published_count} published and {quarantined_count} set aside."
        )
