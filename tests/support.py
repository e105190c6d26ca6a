"""Helpers for building small test inputs and comparing results."""

import json
import uuid
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from dustline.sources.schemas import TABLE_SCHEMAS
from dustline.specification import build_specification_sql

MIDNIGHT = datetime(2025, 3, 9, tzinfo=UTC)


def at(minutes: float) -> datetime:
    """Return the timestamp `minutes` after a fixed UTC midnight."""
    return MIDNIGHT + timedelta(minutes=minutes)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, with timestamps in UTC."""
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    records = zip(*(column.to_pylist() for column in arrow_table.columns))
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def as_pandas(data: DataFrame | pa.Table) -> pd.DataFrame:
    """Convert to pandas with Arrow dtypes and naive UTC timestamps, sorting by non-float columns first."""
    arrow_table = data.toArrow() if isinstance(data, DataFrame) else data
    fields = [
        (f.name, pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type)
        for f in arrow_table.schema
    ]
    sort_keys = [
        (f.name, "ascending")
        for f in sorted(arrow_table.schema, key=lambda f: pa.types.is_floating(f.type))
    ]
    return (
        arrow_table.cast(pa.schema(fields))
        .sort_by(sort_keys)
        .to_pandas(types_mapper=pd.ArrowDtype)
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the tables in a data directory."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{table_name}.parquet"
            if path.exists():
                file_pattern = path / "**" / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table_name} AS SELECT * FROM read_parquet('{file_pattern}')"
                )
        return connection.sql(sql).to_arrow_table()


def run_specification(data_dir: str, query_name: str) -> pa.Table:
    return run_sql(data_dir, build_specification_sql(query_name))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding."""
    actual, expected = as_pandas(actual), as_pandas(expected)
    assert list(actual.dtypes.items()) == list(expected.dtypes.items())
    assert len(actual) == len(expected)
    float_cols = [
        name
        for name, dtype in actual.dtypes.items()
        if pa.types.is_floating(dtype.pyarrow_dtype)
    ]
    exact_cols = [name for name in actual.columns if name not in float_cols]
    pd.testing.assert_frame_equal(actual.isna(), expected.isna())
    if not actual[exact_cols].equals(expected[exact_cols]):
        pd.testing.assert_frame_equal(
            actual[exact_cols], expected[exact_cols], check_exact=True
        )
    pd.testing.assert_frame_equal(
        actual[float_cols].astype(float),
        expected[float_cols].astype(float),
        rtol=1e-9,
        atol=1e-9,
    )


def make_arrow_table(table_name: str, records: list[dict]) -> pa.Table:
    """Build an Arrow table from dicts using the declared schema. Missing columns are null."""
    return pa.Table.from_pylist(
        records, to_arrow_schema(DataType.fromDDL(TABLE_SCHEMAS[table_name]))
    )


def table(spark, table_name: str, records: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, records))


def append_table_file(
    data_dir: Path, table_name: str, records: list[dict] | pa.Table
) -> str:
    """Append one Parquet file to a table in a data directory and return the table path."""
    path = data_dir / f"{table_name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    arrow_table = (
        records
        if isinstance(records, pa.Table)
        else make_arrow_table(table_name, records)
    )
    pq.write_table(arrow_table, path / f"{uuid.uuid4().hex}.parquet")
    return str(path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Append rows to several tables in a data directory and return the directory path."""
    for table_name, records in tables.items():
        append_table_file(data_dir, table_name, records)
    return str(data_dir)


def make_df(spark, **columns: list) -> DataFrame:
    """Build a DataFrame from one list per column."""
    return spark.createDataFrame(pa.table(columns))


def make_message(
    sensor=5, minutes: float = 7, value="20.5", kind="P1", **overrides
) -> bytes:
    """Build a valid synthetic sensor message, with optional overrides for top-level fields."""
    fields = {
        "id": 1,
        "timestamp": f"{at(minutes):%Y-%m-%d %H:%M:%S}",
        "location": {
            "id": 3,
            "latitude": "48.1",
            "longitude": "9.2",
            "country": "XA",
            "indoor": False,
        },
        "sensor": {
            "id": sensor,
            "pin": "1",
            "sensor_type": {"id": 2, "name": "Model", "manufacturer": "Maker"},
        },
        "sensordatavalues": [{"id": 9, "value": value, "value_type": kind}],
    }
    return json.dumps(fields | overrides).encode()


def make_topic_records(
    payloads: list[bytes | None], first_offset: int = 0
) -> list[dict]:
    """Wrap payloads as records in a single partition of the input topic, ingested one minute apart."""
    return [
        {
            "topic_offset": offset,
            "topic_partition": 0,
            "message_key": b"k",
            "payload": payload,
            "ingest_ts": at(offset),
        }
        for offset, payload in enumerate(payloads, first_offset)
    ]


def topic(spark, payloads: list[bytes | None]) -> DataFrame:
    return table(spark, "measurement_topic", make_topic_records(payloads))


def make_measurement(
    record_id: int,
    sensor,
    minutes: float | None,
    location_id=None,
    arrived=None,
    **readings,
) -> dict:
    """Build a measurements row with one `sensordatavalues` element per extra keyword argument."""
    return {
        "record_id": record_id,
        "measurement_id": str(record_id),
        "event_ts": None if minutes is None else at(minutes),
        "location": {"id": location_id},
        "sensor": {"id": sensor},
        "sensordatavalues": [
            {"id": kind, "value": str(value), "value_type": kind}
            for kind, value in readings.items()
        ],
        "ingest_ts": at(minutes + 1 if arrived is None else arrived),
    }


def result(
    offset: int,
    sensor,
    minutes: float,
    level,
    topic_name="report",
    published=None,
    window_minutes=15,
) -> dict:
    """Build a result topic record for one P1 window."""
    window = {
        "start": f"{at(minutes):%Y-%m-%dT%H:%M:%S}.000Z",
        "end": f"{at(minutes + window_minutes):%Y-%m-%dT%H:%M:%S}.000Z",
    }
    payload = {
        "sensor_id": sensor,
        "pollution_type": "P1",
        "pollution_level": level,
        "window": window,
    }
    return {
        "topic_offset": offset,
        "topic": topic_name,
        "payload": json.dumps(payload).encode(),
        "publish_ts": at(minutes + window_minutes if published is None else published),
    }


def report(record_id: int, sensor, minutes: float, level, published=None) -> dict:
    """Build a report history row for one P1 window."""
    return {
        "record_id": record_id,
        "sensor_id": sensor,
        "pollution_type": "P1",
        "pollution_level": None if level is None else float(level),
        "window_start": at(minutes),
        "window_end": at(minutes + 15),
        "publish_ts": at(minutes + 15 if published is None else published),
    }
