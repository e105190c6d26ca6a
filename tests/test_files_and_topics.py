"""Tests for sources and sinks: JSON dumps, benchmark CSV files and topic addresses."""

import json
from collections import Counter
from unittest.mock import MagicMock

import pytest
from pyspark.sql.functions import lit

from dustline.plans.performance.benchmarks import (
    benchmark_csv_load,
    import_benchmark_files,
)
from dustline.plans.performance.load_tests import load_test_summary
from dustline.plans.topics.dumps import ENTRY_BATCH_SIZE, publish_dumps, read_dumps
from dustline.session import session_settings
from dustline.sources.files import Location
from dustline.sources.messages import classify_messages
from dustline.sources.schemas import TABLE_SCHEMAS
from dustline.sources.stores import read_appended
from dustline.sources.tables import (
    REPARTITION_RECORDS_CONF,
    read_numbered_lines,
    read_table,
    read_topic_table,
)
from dustline.sources.topics import Broker, TopicWriter
from dustline.streaming.ingest.results import current_levels_stream
from dustline.streaming.monitor.reports import start_monitor
from dustline.streaming.runner import Mode, StreamRun
from tests.support import (
    at,
    make_df,
    make_message,
    result,
    rows,
    table,
    make_topic_records,
)


def test_dumps_are_published_as_keyed_messages(spark, tmp_path):
    # The non-boolean flag (0) and the truncated file are synthetic defects.
    entries = [
        make_message("é"),
        make_message(None),
        make_message(6, location={"indoor": 0, "id": 3}),
        make_message(7),
    ]
    (tmp_path / "dumps").mkdir()
    (tmp_path / "dumps" / "whole.json").write_bytes(b"[\n%s\n]" % b",\n".join(entries))
    (tmp_path / "dumps" / "none.json").write_bytes(b"[]")
    (tmp_path / "dumps" / "cut.json").write_bytes(b'[{"id": 1, "sen')
    dumps_dir, topic_dir, quarantine_dir = (
        str(tmp_path / name) for name in ("dumps", "topic", "set_aside")
    )
    for label in ("monday", "monday", "tuesday"):
        publish_dumps(spark, dumps_dir, topic_dir, quarantine_dir, label)

    messages_df = classify_messages(
        read_appended(spark, topic_dir, TABLE_SCHEMAS["measurement_topic"])
    )
    expected = [(sensor.encode(), sensor, "valid") for sensor in "6677éé"]
    assert rows(messages_df, "message_key", "sensor_id", "quality_class") == expected
    assert rows(messages_df, "topic_offset") == [(offset,) for offset in range(6)]
    dump_files = rows(
        read_appended(spark, f"{quarantine_dir}/monday", "dump_file string")
    )
    assert [path.rpartition("/")[2] for (path,) in dump_files] == [
        "cut.json",
        "whole.json",
    ]


def test_invalid_dump_entries_are_quarantined_without_affecting_valid_ones(
    spark, tmp_path
):
    # All corrupt data in this test is synthetic.
    a = make_message("a")
    b = make_message("b", schema_version=2, firmware="4.2")
    c = make_message(3)
    d = make_message("d")
    files = {
        "mixed": b"[%s, %s,null , %s, [],%s]" % (a, b, c, make_message(1.5)),
        "cut": b'[%s, {"x": "\xff"},\n{"id": 1, "sen' % d,
        "prose": b"not a dump",
    }
    dumps_dir, topic_dir, quarantine_dir = (
        tmp_path / name for name in ("dumps", "topic", "set_aside")
    )
    dumps_dir.mkdir()
    for name, content in files.items():
        (dumps_dir / name).write_bytes(content)
    publish_dumps(spark, str(dumps_dir), str(topic_dir), str(quarantine_dir))

    messages_df = classify_messages(
        read_appended(spark, str(topic_dir), TABLE_SCHEMAS["measurement_topic"])
    )
    expected = [(b"3", c, "1"), (b"a", a, "1"), (b"b", b, "2"), (b"d", d, "1")]
    assert rows(messages_df, "message_key", "payload", "schema_version") == expected
    quarantined = rows(
        read_appended(
            spark,
            str(quarantine_dir),
            "dump_file string, reason string, payload binary",
        )
    )
    assert [(path.rpartition("/")[2], *rest) for path, *rest in quarantined] == [
        ("cut", "cut_off_file", b'{"id": 1, "sen'),
        ("cut", "not_object", b'{"x": "\xff"}'),
        ("mixed", "no_sensor", make_message(1.5)),
        ("mixed", "not_object", b"[]"),
        ("mixed", "not_object", b"null"),
        ("prose", "unreadable_file", b"not a dump"),
    ]


def test_dump_parsing_continues_after_malformed_entry(spark, tmp_path):
    # All corrupt data in this test is synthetic.
    malformed = [
        b'{"id": 1,, "x": [2, 3]}',
        b'{"note": "\\"},]", oops}',
        b"{'id': 1}",
        b"undefined",
        b"}",
        b"[1 2]",
    ]
    valid = [
        b'{"id": %d}' % entry_id
        for entry_id in range(len(malformed) + ENTRY_BATCH_SIZE)
    ]
    mixed = [entry for pair in zip(malformed, valid) for entry in pair] + valid[
        len(malformed) :
    ]
    (tmp_path / "mixed").write_bytes(b"\xef\xbb\xbf[%s]\n" % b",\n".join(mixed))
    (tmp_path / "commas").write_bytes(b"[,1,,{} [2],]")
    (tmp_path / "open").write_bytes(b"[3,")
    (tmp_path / "trailing").write_bytes(b"[ ] more")
    expected = [(entry, None) for entry in (*valid, b"1", b"{}", b"[2]", b"3")] + [
        (entry, "not_json") for entry in malformed
    ]
    expected += [(b"", "cut_off_file"), (b"more", "unreadable_file")]
    assert Counter(
        rows(read_dumps(spark, str(tmp_path)), "payload", "damage")
    ) == Counter(expected)


def make_two_messages(spark):
    return make_df(
        spark, message_key=[b"5", b"6"], payload=[make_message(5), make_message(6)]
    )


def read_offsets(spark, topic_dir):
    return [
        offset
        for (offset,) in rows(
            read_appended(spark, str(topic_dir), "topic_offset bigint")
        )
    ]


def test_offsets_are_unique_regardless_of_label_order(spark, tmp_path):
    for label in ("thursday", "friday", "friday", "saturday"):
        TopicWriter(str(tmp_path)).publish_messages(make_two_messages(spark), label)
    assert read_offsets(spark, tmp_path) == list(range(6))
    assert read_offsets(spark, tmp_path / "saturday") == [4, 5]


def test_writer_resumes_after_existing_offsets_and_lists_dir_only_on_first_write(
    spark, tmp_path, monkeypatch
):
    table(
        spark, "measurement_topic", make_topic_records([make_message()], 3)
    ).write.parquet(str(tmp_path / "copied"))
    writer = TopicWriter(str(tmp_path))
    writer.publish_messages(make_two_messages(spark), "first")
    with monkeypatch.context() as patch:
        patch.setattr(
            Location, "names", lambda folder: pytest.fail(f"{folder.path} was listed")
        )
        writer.publish_messages(make_two_messages(spark).filter(lit(False)), "empty")
        writer.publish_messages(make_two_messages(spark), "second")
    assert read_offsets(spark, tmp_path) == [3, 4, 5, 6, 7]


def test_rejects_offset_that_overflows_record_id(spark):
    records_df = table(
        spark, "measurement_topic", make_topic_records([make_message()], 0)
    ).withColumn("topic_offset", lit(2**47))
    with pytest.raises(Exception, match="do not fit into a record id"):
        classify_messages(records_df).select("record_id").collect()


@pytest.mark.parametrize(("setting", "partitions"), [("true", 8), ("false", 1)])
def test_records_are_repartitioned_only_when_configured(
    spark, data_dir, setting, partitions
):
    with session_settings(spark, {REPARTITION_RECORDS_CONF: setting}):
        assert (
            read_topic_table(
                spark, data_dir, "measurement_topic"
            ).rdd.getNumPartitions()
            == partitions
        )


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    lines = [f"line {number}" if number % 7 else "" for number in range(1, 2000)]
    (tmp_path / "long.csv").write_text("\n".join(lines))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        assert rows(
            read_numbered_lines(spark, str(tmp_path)), "line_no", "line_text"
        ) == list(enumerate(lines, 1))


def test_load_test_results_are_appended_and_round_trip_through_csv(
    spark, data_dir, tmp_path
):
    benchmark_dir = tmp_path / "benchmark"
    for _ in range(2):
        summary_df = load_test_summary(spark, data_dir, str(benchmark_dir))
        import_benchmark_files(
            spark,
            str(benchmark_dir),
            "speed",
            str(tmp_path / "benchmark_lines.parquet"),
        )

    header = "n_sensors,msg_p_s,p_extra,p_missing,p_wrong,avg_ips,avg_ops,avg_batch_duration,runId"
    assert {
        path.read_text().splitlines()[0] for path in benchmark_dir.glob("*.csv")
    } == {header}
    columns = [
        name for name in summary_df.columns if name not in ("test_id", "batches")
    ]
    loaded_df = benchmark_csv_load(spark, str(tmp_path)).filter("status = 'result'")
    assert rows(loaded_df, *columns) == sorted(rows(summary_df.dropna(), *columns) * 2)


def test_partitioned_tables_keep_their_partition_columns(spark, tmp_path):
    records_df = table(
        spark, "result_topic", [result(1, "a", 0, 150), result(2, "a", 5, 160, "alert")]
    )
    records_df.withColumn("day", lit(1)).write.partitionBy("day", "topic").parquet(
        f"{tmp_path}/result_topic.parquet"
    )
    assert rows(read_table(spark, str(tmp_path), "result_topic")) == rows(records_df)
    assert rows(current_levels_stream(spark, str(tmp_path)), "pollution_level") == [
        (150.0,)
    ]


def test_parses_broker_addresses():
    assert Broker.at("hdfs://store/topic") is None
    with pytest.raises(ValueError, match="kafka://host:port/topic"):
        Broker.at("kafka://host:9092")

    mock_spark = MagicMock(**{"sparkContext.defaultParallelism": 8})
    Broker.at("kafka://a:9092,b:9092/report,alert?startingOffsets=earliest").subscribe(
        mock_spark, batch_limit=500
    )
    assert mock_spark.readStream.load.call_args.kwargs == {
        "format": "kafka",
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "subscribe": "report,alert",
        "startingOffsets": "earliest",
        "minPartitions": 8,
        "maxOffsetsPerTrigger": 500,
    }


def test_monitor_reads_and_writes_kafka_connector_schema(spark, tmp_path, monkeypatch):
    """The Kafka broker is stubbed with a file source."""
    records_df = make_df(
        spark,
        key=[b"5", b"6"],
        value=[make_message(5, value="150"), make_message(6, value="100")],
        topic=["in", "in"],
        partition=[0, 1],
        offset=[0, 0],
        timestamp=[at(8), at(8)],
    )
    records_df.write.parquet(str(tmp_path / "in"))
    stream_df = spark.readStream.schema(records_df.schema).parquet(str(tmp_path / "in"))
    sent_by_topic = {}
    monkeypatch.setattr(Broker, "subscribe", lambda *_: stream_df)
    monkeypatch.setattr(
        Broker,
        "send",
        lambda broker, batch_df: sent_by_topic.update(
            {broker.topics: rows(batch_df, "key", "value")}
        ),
    )
    with StreamRun(spark, str(tmp_path / "checkpoint"), Mode.CATCH_UP) as run:
        start_monitor(
            run, *(f"kafka://broker:9092/{name}" for name in ("in", "report", "alert"))
        )
    assert len(sent_by_topic["report"]) == 6
    assert [
        (key, json.loads(value)["pollution_level"])
        for key, value in sent_by_topic["alert"]
    ] == [(b"5", 150.0)] * 3
