"""Column functions and tail probabilities on small hand-made rows."""

import datetime as dt
import math

import pytest

from tablelens.functions import (
    day_type,
    days_between,
    great_circle_miles,
    interaction_label,
    minutes_between,
    parse_timestamp,
    percent_label,
    percent_of,
    replace_values,
    time_period,
)


def test_days_between_truncates_to_dates(spark):
    df = spark.createDataFrame([("2024-01-01 23:59:00", "2024-01-02"), ("bad", "2024-01-02")], "a string, b string")
    assert [r[0] for r in df.select(days_between("a", "b")).collect()] == [1, None]


def test_minutes_between_fractional(spark):
    df = spark.createDataFrame([("2024-01-01 00:00:00.250", "2024-01-01 00:01:30.750")], "a string, b string")
    v = df.select(minutes_between(parse_timestamp("a"), parse_timestamp("b"))).first()[0]
    assert v == pytest.approx(1.508333, abs=1e-6)


def test_time_period_bands_and_null(spark):
    rows = [(dt.datetime(2024, 1, 1, h),) for h in (3, 4, 12, 13, 21)] + [(None,)]
    df = spark.createDataFrame(rows, "ts timestamp_ntz")
    got = [r[0] for r in df.select(time_period("ts")).collect()]
    assert got == ["Night", "Early Morning", "Midday", "Afternoon", "Night", None]


def test_day_type(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 10, d),) for d in (5, 6, 7)] + [(None,)], "ts timestamp_ntz")
    assert [r[0] for r in df.select(day_type("ts")).collect()] == ["weekend", "weekend", "weekday", None]


def test_great_circle_miles(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0), (38.9, -77.0, 38.9, -77.0), (1.0, 1.0, None, 1.0)], "a double, b double, c double, d double")
    got = [r[0] for r in df.select(great_circle_miles("a", "b", "c", "d")).collect()]
    assert got[0] == pytest.approx(69.170703, abs=1e-6)
    assert got[1] == pytest.approx(0.0, abs=1e-9)
    assert got[2] is None


def test_percent_helpers(spark):
    df = spark.createDataFrame([(6.25, 1.0, 0.0, "Film & Video", "a", None)], "p double, n double, z double, c string, x string, y string")
    row = df.select(percent_label("p", 1), percent_of("n", "z"), replace_values("c", {"Film & Video": "Film_and_Video"}),
                    interaction_label("x", "c"), interaction_label("x", "y")).first()
    assert tuple(row) == ("6.2%", None, "Film_and_Video", "a.Film & Video", None)
