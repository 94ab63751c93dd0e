"""Flights in relation to each other, worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from flightmart.operators import traffic

FLIGHT = "airplane_id bigint, flight_id bigint, departure timestamp_ntz, arrival timestamp_ntz"
at = lambda text: dt.datetime.fromisoformat(f"2026-03-{text}")


@pytest.fixture(scope="module")
def flights(spark):
    rows = [
        (1, 10, at("01 08:00"), at("01 10:00")), (1, 11, at("01 10:00"), at("01 11:00")),  # one lands as the other leaves
        (1, 12, at("01 09:59:30"), at("01 10:30")),
        (2, 9, at("01 22:00"), at("03 00:00")), (2, 8, at("02 12:00"), at("02 13:00")), (2, 7, at("02 12:00"), at("02 12:30")),
        (3, 6, at("02 12:00"), None), (3, 5, at("02 12:00"), at("02 12:00")), (3, 4, at("02 12:00"), at("02 11:00")),
    ]
    return spark.createDataFrame(rows, FLIGHT).repartition(4)


def test_double_bookings(flights):
    assert sorted(map(tuple, traffic.airplane_double_bookings(flights).collect())) == [
        (1, 10, 12, 0.5), (1, 11, 12, 30.0), (2, 7, 8, 30.0), (2, 7, 9, 30.0), (2, 8, 9, 60.0)
    ]


def test_peak_in_air(flights):
    assert sorted(map(tuple, traffic.peak_in_air(flights).collect())) == [
        (dt.date(2026, 3, 1), 2, at("01 09:59:30")), (dt.date(2026, 3, 2), 3, at("02 12:00"))
    ]


def test_delay_is_traced_over_a_month_change(spark):
    schema = FLIGHT + ", scheduled_departure timestamp_ntz, departure_delay_minutes double"
    day = lambda month, d, h, m=0: dt.datetime(2026, month, d, h, m)
    rows = [
        (1, 1, day(1, 31, 20, 30), day(1, 31, 23), day(1, 31, 20), 30.0),
        (1, 2, day(1, 31, 23, 30), day(2, 1, 2), day(1, 31, 22), 90.0),  # 60 of its 90 minutes inherited from 1
        (1, 3, day(2, 1, 2, 10), day(2, 1, 4), day(2, 1, 1), 70.0),  # 60 inherited, from 1 in the end
        (1, 4, day(4, 1, 8, 5), None, day(4, 1, 8), 5.0),
        (1, 5, day(4, 2, 8, 5), day(4, 2, 9), day(4, 2, 8), 5.0),  # arrival before it unknown
        (1, 6, day(4, 2, 8, 20), day(4, 2, 9), day(4, 2, 8, 15), 5.0),  # at most its own delay
        (2, 7, day(4, 2, 8), None, None, None),
    ]
    found = traffic.inherited_delay(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.flight_id, r.previous_flight_id, r.inherited_minutes, r.origin_flight_id) for r in found) == [
        (1, None, 0.0, 1), (2, 1, 60.0, 1), (3, 2, 60.0, 1), (4, 3, 0.0, 4), (5, 4, None, 5), (6, 5, 5.0, 5)
    ]
