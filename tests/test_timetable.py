"""Flights against their timetable: overnight arrivals, connections, the forecast, and new bookings."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from flightmart.operators import timetable as TT
from flightmart.plans import catalog, loads
from flightmart.sources.tables import ParquetSource
from flightmart.sources.warehouse import ParquetWarehouse
from tests.test_reports_and_model import _newton

FLIGHT = "flight_id bigint, flightno string, `from` bigint, `to` bigint, departure timestamp_ntz, arrival timestamp_ntz"


def _at(day: int, hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2026, 3, day, hour, minute)


def _matched(spark, flights, timetable):
    schedule = spark.createDataFrame(timetable, "flightno string, departure string, arrival string")
    return TT.match_flights_to_timetable(spark.createDataFrame(flights, FLIGHT), schedule)


def test_overnight_and_late_departures_keep_their_own_day(spark):
    flights = [
        (1, "AB1", 1, 2, _at(5, 23), _at(6, 1)),  # punctual, overnight
        (2, "AB1", 1, 2, _at(6, 0, 30), _at(6, 2, 30)),  # left after midnight, 90 minutes late
        (3, "AB2", 1, 2, _at(5, 12), _at(5, 14)),  # as far from 10:00 as from 14:00
        (4, "AB1", 1, 2, None, _at(5, 14)),
        (5, "ZZ9", 1, 2, _at(5, 12), None),
    ]
    rows = _matched(spark, flights, [("AB1", "23:00:00", "01:00:00"), ("AB2", "14:00:00", "15:00:00"), ("AB2", "10:00:00", None)])
    got = {r.flight_id: r[-4:] for r in rows.collect()}
    assert got[1] == (_at(5, 23), _at(6, 1), 0.0, 0.0)
    assert got[2] == (_at(5, 23), _at(6, 1), 90.0, 90.0)
    assert got[3] == (_at(5, 10), None, 120.0, None)
    assert got[4] == got[5] == (None, None, None, None)


def test_connections_within_a_day_and_over_two_days(spark):
    timetable = [("A", "08:00:00", "10:00:00"), ("B", "11:00:00", "12:00:00"), ("C", "23:30:00", "23:00:00"), ("D", "22:00:00", "23:00:00")]
    flights = [
        (1, "A", 1, 2, _at(5, 8), _at(5, 11, 30)),
        (2, "B", 2, 3, _at(5, 11), _at(5, 12)),  # left before flight 1 arrived
        (3, "C", 3, 4, _at(5, 23, 30), None),  # lands the next evening
        (4, "D", 4, 5, _at(7, 22), _at(7, 23)),  # 23 hours after that, two days after it left
        (5, "A", 9, 1, _at(9, 8), _at(9, 10)),  # leaves from elsewhere
    ]
    booking = spark.createDataFrame([(7, i) for i in (1, 2, 2, 3, 4, 5)] + [(8, 1), (8, 99)], "passenger_id bigint, flight_id bigint")
    rows = TT.missed_connections(booking, _matched(spark, flights, timetable)).collect()
    assert sorted(map(tuple, rows)) == [(7, 1, 2, 60.0, True), (7, 2, 3, 690.0, False), (7, 3, 4, 1380.0, None)]


def test_connections_over_a_weekend_and_without_a_passenger(spark):
    timetable = [("A", "22:00:00", "23:00:00"), ("B", "08:00:00", "09:00:00"), ("C", "10:00:00", "11:00:00"), ("D", "22:30:00", "22:00:00")]
    flights = [
        (1, "A", 1, 2, _at(8, 22), _at(8, 23)),  # on a Sunday
        (2, "B", 2, 3, _at(9, 8), _at(9, 9)),
        (3, "C", 3, 4, _at(9, 10), _at(9, 11)),
        (3, "C", 3, 4, _at(9, 10), _at(9, 11)),  # stored twice
        (4, "D", 1, 2, _at(15, 22, 30), _at(16, 22)),  # from a Sunday to the next evening
        (5, "A", 2, 3, _at(17, 22), _at(17, 23)),  # 24 hours later, on Tuesday
    ]
    booked = [(passenger, flight) for passenger in (7, None) for flight in (1, 2, 3)] + [(8, 4), (8, 5), (9, 1), (9, None)]
    booking = spark.createDataFrame(booked, "passenger_id bigint, flight_id bigint")
    rows = TT.missed_connections(booking, _matched(spark, flights, timetable)).collect()
    assert {tuple(r) for r in rows} == {(7, 1, 2, 540.0, False), (7, 2, 3, 60.0, False), (None, 2, 3, 60.0, False), (8, 4, 5, 1440.0, False)}
    assert len(rows) == 4


def test_connections_read_and_shuffle_bookings_once_per_key(spark, sf001, capsys):
    TT.missed_connections(ParquetSource(sf001).read(spark, "booking"), catalog._matched_flights(spark, sf001)).explain()
    plan = capsys.readouterr().out
    assert plan.count("booking.parquet") == 1
    assert plan.count("REPARTITION_BY_NUM") == 2


def test_forecast_is_the_exact_minimiser_learned_from_earlier_flights(spark, sf01):
    matched = catalog._matched_flights(spark, sf01)
    start = dt.datetime(2026, 7, 1)
    names = ["scheduled_departure", "late", "flight_id", *TT.FORECAST_FEATURES]
    rows = TT.forecast_rows(matched).select(names).collect()
    known = np.array([r[1:2] + r[3:] for r in rows if r[0] < start and r[1] is not None], dtype=float)
    weights = _newton(known[:, 1:], known[:, 0])
    later = {r[2]: np.array(r[3:], dtype=float) for r in rows if r[0] >= start}
    got = {r.flight_id: r.probability for r in catalog.delay_forecast(spark, sf01).collect()}
    assert got.keys() == later.keys() and got
    for flight_id, values in later.items():
        assert np.isclose(got[flight_id], 1 / (1 + np.exp(-(values @ weights[:-1] + weights[-1]))), rtol=1e-2)


def test_new_bookings_are_added_once_and_keys_stay(spark, scratch, tmp_path):
    columns = "booking_id bigint, flight_id bigint, passenger_id bigint, seat string, price decimal(10,2)"
    booking = spark.range(1, 41).select(F.col("id").alias("booking_id"), "id", "id", F.lit("1A"), F.lit(5)).toDF(*[c.split()[0] for c in columns.split(", ")])
    booking.where("booking_id % 3 = 0").write.parquet(str(tmp_path / "some" / "booking.parquet"))
    booking.write.parquet(str(tmp_path / "all" / "booking.parquet"))
    warehouse = ParquetWarehouse(scratch)
    load = lambda folder: loads.load_new_bookings(spark, ParquetSource(str(tmp_path / folder)), warehouse, step=10)
    assert load("some").rows_loaded == 13
    assert [c.rows_loaded for c in load("all").chunks] == [6, 7, 7, 6, 1]
    assert load("all").rows_loaded == 0
    keys = {r.booking_id: r.booking_key for r in warehouse.read(spark, "fact_booking").collect()}
    expected = sorted(range(1, 41), key=lambda i: (i % 3 != 0, i))
    assert keys == {i: k for k, i in enumerate(expected, 1)}


def test_tasks_for_connections_follow_the_number_of_bookings(spark, sf001, monkeypatch):
    monkeypatch.setattr(TT, "BOOKINGS_PER_TASK", 100)
    booking = ParquetSource(sf001).read(spark, "booking")
    found = TT.missed_connections(booking, catalog._matched_flights(spark, sf001))
    assert found.rdd.getNumPartitions() >= booking.count() / 100
