from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col

from modelmill.functions import geo, times
from modelmill.functions.columns import named
from tests.support import NAN, table, collect_tuples, values

START = geo.Point("lat1", "lon1")
END = geo.Point("lat2", "lon2")
ROUTE_SCHEMA = "lat1 double, lon1 double, lat2 double, lon2 double"


def _timestamps_df(spark, timestamps):
    return table(spark, "t timestamp_ntz", [(timestamp,) for timestamp in timestamps])


def test_epoch_values_ignore_session_time_zone(spark):
    # The first timestamp falls in a DST gap, so it does not exist in the session time zone.
    df = _timestamps_df(
        spark,
        [
            datetime(2021, 3, 14, 2, 30, 0, 500_000),
            datetime(1969, 12, 31, 23, 59, 58, 1),
        ],
    )
    assert values(df, times.epoch_seconds("t")) == [1615689000, -2]
    assert values(df, times.epoch_micros("t")) == [1615689000500000, -1999999]


def test_zoned_timestamp_converts_to_utc_ntz(spark):
    df = spark.sql("SELECT TIMESTAMP '2021-11-07 09:30:00.000001Z' AS t")
    assert values(df, times.to_utc_timestamp_ntz(col("t"))) == [
        datetime(2021, 11, 7, 9, 30, 0, 1)
    ]


def test_week_starts_on_sunday(spark):
    df = _timestamps_df(
        spark, [datetime(2015, 10, 23, 18, 18), datetime(2016, 1, 3), None]
    )
    fields_df = df.select(named(times.calendar_fields("t", "at")))
    assert collect_tuples(fields_df) == [
        (10, 18, 6, 1445624280),
        (1, 0, 1, 1451779200),
        (None,) * 4,
    ]


def test_strictly_between_compares_at_second_precision(spark):
    start = datetime(2016, 1, 1)
    end = datetime(2016, 1, 2)
    offsets = [0, 0.5, 1, 86399.9, 86400]
    df = _timestamps_df(
        spark, [start + timedelta(seconds=offset) for offset in offsets]
    )
    in_window = values(df, times.strictly_between("t", start, end))
    assert in_window == [False, False, True, True, False]
    assert (
        values(df, times.strictly_between("t", "2016-01-01T01:00+01:00", end))
        == in_window
    )


def test_trailing_window_excludes_start(spark):
    df = _timestamps_df(spark, [datetime(2019, 6, day) for day in (1, 2, 3, 4)])
    in_window = times.in_trailing_window("t", "2019-06-03", timedelta(days=2))
    assert values(df, in_window) == [False, True, True, False]


def test_great_circle_distance_matches_known_routes(spark):
    routes = [
        (51.51615461, -0.082422399, 51.50379168, -0.11282408),
        (51.52683806, -0.130504336, 51.52059681, -0.116688468),
        (10.0, 20.0, 10.0, 20.0),
        (0.0, 0.0, 0.0, 180.0),
        (NAN, 0.0, 1.0, 1.0),
        (0.0, 0.0, 1.0, None),
    ]
    distances = values(
        table(spark, ROUTE_SCHEMA, routes), geo.great_circle_metres(START, END)
    )
    assert distances == pytest.approx(
        [2513.254047872678, 1181.215448450556, 0, 20015118.2, None, None]
    )


def test_location_cross_rounds_coordinates_and_trims_trailing_zeros(spark):
    routes = [
        (38.519, -0.1, 38.5, -0.004),
        (99.999, 1.005, -10.0, -0.125),
        (1.0, NAN, 1.0, 1.0),
    ]
    assert values(
        table(spark, ROUTE_SCHEMA, routes), geo.location_cross(START, END)
    ) == [
        "POINT(-0.1 38.52)POINT(0 38.5)",
        "POINT(1.01 100)POINT(-0.13 -10)",
        None,
    ]
