"""Reports over a few rows each, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from flightmart.operators import reports as R

day = lambda month, d, hour=0, minute=0: dt.datetime(2026, month, d, hour, minute)


def rows_of(df) -> set[tuple]:
    found = [tuple(r) for r in df.collect()]
    assert len(set(found)) == len(found)
    return set(found)


def test_delay_by_origin_airport(spark):
    features = spark.createDataFrame(
        [(1, 10.0, 0), (1, 20.0, 1), (1, None, 0), (2, -5.0, 0), (3, None, 0), (None, 99.0, 1)],
        "from_airport_id bigint, delay_minutes double, is_delayed int",
    )
    # Rows without a delay count as flights and as not delayed, but not in the mean.
    assert rows_of(R.delay_by_origin_airport(features)) == {(1, 3, 15.0, 1 / 3), (2, 1, -5.0, 0.0), (3, 1, None, 0.0)}


def test_route_on_time_rate(spark):
    features = spark.createDataFrame(
        [("A-B", 15.0), ("A-B", 15.5), ("A-B", -3.0), ("A-B", None), ("B-A", 16.0), ("C-D", None), (None, 0.0)],
        "route string, delay_minutes double",
    )
    assert rows_of(R.route_on_time_rate(features)) == {("A-B", 3, 2 / 3), ("B-A", 1, 0.0), ("C-D", 0, None)}


def test_flight_load_factor(spark):
    booking = spark.createDataFrame([(1,), (1,), (1,), (2,), (99,)], "flight_id bigint")
    flight = spark.createDataFrame([(1, 10), (2, 11), (3, 10), (4, 12), (5, 77)], "flight_id bigint, airplane_id bigint")
    airplane = spark.createDataFrame([(10, 4), (11, None), (12, 0)], "airplane_id bigint, capacity int")
    assert rows_of(R.flight_load_factor(booking, flight, airplane)) == {
        (1, 10, 4, 3, 0.75), (2, 11, None, 1, None), (3, 10, 4, 0, 0.0), (4, 12, 0, 0, None), (5, 77, None, 0, None)
    }


def test_booking_revenue_report(spark):
    booking = spark.createDataFrame(
        [(1, Decimal("10.50")), (1, Decimal("0.00")), (1, None), (2, Decimal("5.25")), (3, Decimal("1.00")), (99, Decimal("7.00"))],
        "flight_id bigint, price decimal(10,2)",
    )
    flight = spark.createDataFrame(
        [(1, 5, day(1, 3)), (2, 5, day(2, 28)), (3, 6, None)], "flight_id bigint, airline_id bigint, departure timestamp_ntz"
    )
    airline = spark.createDataFrame([(5, "Five"), (6, "Six")], "airline_id bigint, airlinename string")
    january, february = dt.date(2026, 1, 1), dt.date(2026, 2, 1)
    assert rows_of(R.booking_revenue_report(booking, flight, airline)) == {
        ("month", 5, january, "Five", 3, Decimal("10.50")),
        ("month", 5, february, "Five", 1, Decimal("5.25")),
        ("airline", 5, None, "Five", 4, Decimal("15.75")),
        ("month", 6, None, "Six", 1, Decimal("1.00")),  # its flight's month is unknown
        ("airline", 6, None, "Six", 1, Decimal("1.00")),
        ("month", None, None, None, 1, Decimal("7.00")),  # a booking of an absent flight
        ("airline", None, None, None, 1, Decimal("7.00")),
        ("total", None, None, None, 6, Decimal("23.75")),
    }


def test_flight_version_history(spark):
    pairs = {"flightno": "string", "from": "bigint", "to": "bigint", "departure": "timestamp_ntz", "arrival": "timestamp_ntz", "airplane_id": "bigint", "airline_id": "bigint"}
    schema = "flight_id bigint, flight_log_id bigint, log_date timestamp_ntz, " + ", ".join(f"`{c}_{s}` {t}" for c, t in pairs.items() for s in ("old", "new"))
    plan = dict.fromkeys(pairs) | {"flightno": "F1", "from": 1, "to": 2, "airplane_id": 7}

    def entry(log_id: int, when: dt.datetime, old: dict, new: dict) -> tuple:
        return (4, log_id, when, *[v for c in pairs for v in ((plan | old)[c], (plan | new)[c])])

    log = [
        entry(21, day(1, 9), {"to": 3}, {"to": 3, "airplane_id": 8}),  # stored first, made second
        entry(20, day(1, 5), {}, {"to": 3}),
        entry(20, day(1, 5), {}, {"to": 3}),
        entry(22, day(1, 12), {"to": 5}, {"to": 6}),  # doesn't follow on what was planned
    ]
    found = R.flight_version_history(spark.createDataFrame(log, schema)).orderBy("version").collect()
    assert [(r.version, r.valid_from, r.valid_to, r.to_airport_id, r.airplane_id, r.follows_on) for r in found] == [
        (0, None, day(1, 5), 2, 7, None),
        (1, day(1, 5), day(1, 9), 3, 7, True),
        (2, day(1, 9), day(1, 12), 3, 8, True),
        (3, day(1, 12), None, 6, 7, False),
    ]
