"""Delay features and cleanup expressions on hand-made rows, in two session time zones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from flightmart.functions import delay as D
from flightmart.functions.cleanup import round_coordinate, trim_spaces

# Made-up flights: departure, arrival, timetable arrival, then the expected
# delay, label, hour, weekday and duration.
CASES = [
    ("early", "2024-01-01 08:00:00", "2024-01-01 09:50:00", "10:00:00", -10.0, 0, 8, 0, 110.0),
    ("on the threshold", "2024-01-01 08:00:00", "2024-01-01 10:15:00", "10:00:00", 15.0, 0, 8, 0, 135.0),
    ("half a minute over", "2024-01-01 08:00:00", "2024-01-01 10:15:30", "10:00:00", 15.5, 1, 8, 0, 135.5),
    ("punctual overnight", "2024-01-07 23:00:00", "2024-01-08 01:00:00", "01:00:00", 1440.0, 1, 23, 6, 120.0),
    ("leaves after midnight", "2024-01-02 00:10:00", "2024-01-02 01:10:00", "23:30:00", -1340.0, 0, 0, 1, 60.0),
    ("no schedule", "2024-01-03 08:00:00", "2024-01-03 10:00:00", None, None, 0, 8, 2, 120.0),
    ("no arrival", "2024-01-03 08:00:00", None, "10:00:00", None, 0, 8, 2, None),
    ("no departure", None, "2024-01-03 10:00:00", "10:00:00", None, 0, None, None, None),
    ("US clock change", "2024-03-10 01:00:00", "2024-03-10 04:00:00", "02:30:00", 90.0, 1, 1, 6, 180.0),
]


def _ts(text):
    return None if text is None else dt.datetime.fromisoformat(text)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_delay_features_ignore_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = [(c[0], _ts(c[1]), _ts(c[2]), c[3]) for c in CASES]
        df = spark.createDataFrame(rows, "case string, departure timestamp_ntz, arrival timestamp_ntz, sched string")
        out = df.select(
            "case",
            D.delay_minutes("arrival", D.scheduled_arrival("departure", "sched")).alias("delay"),
            D.is_delayed(D.delay_minutes("arrival", D.scheduled_arrival("departure", "sched"))).alias("late"),
            D.departure_hour("departure").alias("hour"),
            D.departure_weekday("departure").alias("weekday"),
            D.duration_minutes("departure", "arrival").alias("duration"),
        )
        got = {r["case"]: (r["delay"], r["late"], r["hour"], r["weekday"], r["duration"]) for r in out.collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for case in CASES:
        assert got[case[0]] == tuple(case[4:]), case[0]


def test_scheduled_arrival_stays_on_departure_date(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 7, 23, 0), "01:00:00")], "d timestamp_ntz, s string")
    (value,) = df.select(D.scheduled_arrival("d", "s")).first()
    assert value == dt.datetime(2024, 1, 7, 1, 0)


def test_time_of_day_seconds_and_rejects_bad_text(spark):
    df = spark.createDataFrame([("00:00:00",), ("23:59:59",), ("10:00:00",), (None,)], "t string")
    assert [r[0] for r in df.select(D.time_of_day_seconds("t")).collect()] == [0, 86399, 36000, None]
    bad = spark.createDataFrame([("25:00:00",)], "t string")
    with pytest.raises(Exception, match="not a time of day"):
        bad.select(D.time_of_day_seconds("t")).collect()


def test_parse_timestamp_fails_on_unreadable_text(spark):
    good = spark.createDataFrame([("2024-03-10 02:30:00",), (None,)], "t string")
    assert [r[0] for r in good.select(D.parse_timestamp("t")).collect()] == [dt.datetime(2024, 3, 10, 2, 30), None]
    bad = spark.createDataFrame([("yesterday",)], "t string")
    with pytest.raises(Exception, match="not a timestamp"):
        bad.select(D.parse_timestamp("t")).collect()


def test_trim_spaces_only_strips_spaces(spark):
    df = spark.createDataFrame([(" a ",), ("\ta ",), ("   ",), (None,), ("a  b",)], "s string")
    assert [r[0] for r in df.select(trim_spaces("s")).collect()] == ["a", "\ta", "", None, "a  b"]


def test_round_coordinate_half_away_from_zero(spark):
    df = spark.createDataFrame(
        [(Decimal("1.23456750"),), (Decimal("-1.23456650"),), (None,)], "c decimal(11,8)"
    )
    assert [r[0] for r in df.select(round_coordinate("c")).collect()] == [
        Decimal("1.234568"),
        Decimal("-1.234567"),
        None,
    ]


def test_route_label_is_null_when_a_city_is_missing(spark):
    df = spark.createDataFrame([("A", "B"), ("A", None), ("Kelo ", "B")], "a string, b string")
    assert [r[0] for r in df.select(D.route_label("a", "b")).collect()] == ["A-B", None, "Kelo -B"]


def test_minutes_keep_microsecond_fractions(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 0, 0, 0), dt.datetime(2024, 1, 1, 0, 0, 30, 600000))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    (value,) = df.select(D.minutes_between("b", "a")).first()
    assert value == pytest.approx(30.6 / 60)
    assert df.select(D.micros_between("b", "a")).first()[0] == 30_600_000


def test_delay_threshold_is_strict(spark):
    df = spark.createDataFrame([(15.0,), (15.000001,), (None,), (-3.0,)], "d double")
    assert [r[0] for r in df.select(D.is_delayed("d")).collect()] == [0, 1, 0, 0]
    assert df.select(F.sum(D.is_delayed("d"))).first()[0] == 1
