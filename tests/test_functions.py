"""Edge-case tests for column expressions."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col, lit

from dustline.functions.air_index import DEFAULT_BREAKPOINTS, air_index, sub_index
from dustline.functions.numbers import parse_int, parse_reading
from dustline.functions.times import (
    HOUR,
    floor_time,
    parse_iso_time,
    parse_sensor_time,
    parse_utc_time,
    utc_date,
)
from dustline.plans.history import with_position
from tests.support import at, make_df, rows

BEFORE_1970 = datetime(1969, 12, 31, 23, 59, 59, 999999, UTC)


@pytest.mark.parametrize(
    ("function", "accepted", "refused"),
    [
        (
            parse_reading,
            {
                " 21.5 ": 21.5,
                "1.2e1": 12.0,
                "-1.00": -1.0,
                "+.5": 0.5,
                "20.1": 20.100000381469727,
            },
            [
                "",
                ".",
                "NaN",
                "Infinity",
                "17,40",
                "12f",
                "0x1p3",
                "1e39",
                "1\n",
                "\t1",
                "١٢",
            ],
        ),
        (
            parse_int,
            {" 010 ": 10, "-2147483648": -(2**31)},
            ["", "1.0", "1e2", "2147483648"],
        ),
        (
            parse_sensor_time,
            {"2025-03-09 02:30:00": at(150)},
            [
                "2025-03-09",
                "2025-3-9 2:30:00",
                "2025-03-09 24:00:00",
                "2025-02-29 00:00:00",
                "2025-03-09 02:30:00Z",
            ],
        ),
        (
            parse_iso_time,
            {
                "2025-03-09T00:05:00.000Z": at(5),
                "2025-03-09T01:05:00+01:00": at(5),
                "2025-03-09T00:05:00": at(5),
            },
            ["2025-03-09", "now", "2025-03-09T00:05"],
        ),
        (
            parse_utc_time,
            {"2025-03-09T00:00:00.600Z": at(0.01)},
            ["2025-03-09T00:00:00.600", "2025-03-09T00:00"],
        ),
        (utc_date, {at(0): date(2025, 3, 9), BEFORE_1970: date(1969, 12, 31)}, []),
        (
            lambda ts: floor_time(ts, HOUR),
            {at(59.9): at(0), BEFORE_1970: datetime(1969, 12, 31, 23, tzinfo=UTC)},
            [],
        ),
        (
            lambda mean: sub_index(mean, DEFAULT_BREAKPOINTS["P1"]),
            {-4.0: 0.0, 25.0: 25.0, 70.0: 62.5, 180.0: 100.0, 999.0: 100.0},
            [],
        ),
    ],
)
def test_converts_valid_input_and_returns_null_for_invalid_input(
    spark, function, accepted, refused
):
    expected = accepted | dict.fromkeys([*refused, None])
    assert (
        dict(
            rows(
                make_df(spark, given=list(expected)).select(
                    "given", function(col("given"))
                )
            )
        )
        == expected
    )


def test_air_index_is_max_sub_index_and_prefers_p1_on_ties(spark):
    means_df = make_df(
        spark,
        case=[1, 2, 3, 4],
        p1=[25.0, 25.0, None, 50.0],
        p2=[15.0, 30.0, 55.0, None],
    )
    air_index_df = means_df.withColumns(air_index(col("p1"), col("p2")))
    expected = [(1, 25.0, "P1"), (2, 50.0, "P2"), (3, 75.0, "P2"), (4, 50.0, "P1")]
    assert rows(air_index_df, "case", "air_index", "dominant_type") == expected


def test_breakpoints_must_be_increasing(spark):
    with pytest.raises(ValueError, match="rising"):
        sub_index(lit(1.0), [(0, 0), (10, 50), (20, 40)])


def test_grid_cells_round_down_and_require_valid_coordinates(spark):
    locations_df = make_df(
        spark,
        latitude=["-0.01", "0", "0", "90.1", "4,5"],
        longitude=[" 9.99 ", "5", "0.0", "1", "1"],
    )
    assert rows(with_position(locations_df), "cell_lat", "cell_lon") == [
        (-1, 99),
        (0, 50),
    ]
