"""Nearest airports and earliest arrivals, by hand and against plain searches."""

from __future__ import annotations

import datetime as dt

from flightmart.operators import network
from flightmart.sources.tables import ParquetSource

START = dt.datetime(2026, 1, 1)


def test_alternates_across_date_line_and_pole(spark):
    airports = spark.createDataFrame([(i,) for i in range(1, 8)], "airport_id bigint")
    positions = [
        (1, "0", "179.9"), (2, "0", "-179.9"), (3, "0", "-170"), (3, "0", "179.8"), (4, "89.9", "0"), (5, "89.9", "180"), (6, "0", "179.9"),
        (7, "91", "0"), (8, "0", "179.9"),  # beyond the pole; not an airport
    ]
    geo = spark.createDataFrame(positions, "airport_id bigint, latitude string, longitude string")
    geo = geo.selectExpr("airport_id", "cast(latitude as decimal(11,8)) latitude", "cast(longitude as decimal(11,8)) longitude")
    found = {(r.airport_id, r["rank"]): (r.alternate_id, round(r.distance_km, 2)) for r in network.nearest_alternates(airports, geo).collect()}
    assert len(found) == 18 and {a for a, _ in found} == {1, 2, 3, 4, 5, 6}
    assert [found[1, k] for k in (1, 2, 3)] == [(6, 0.0), (3, 11.12), (2, 22.24)]
    assert found[4, 1] == (5, 22.24) and found[5, 1] == (4, 22.24)
    assert [found[2, k] for k in (1, 2, 3)] == [(1, 22.24), (6, 22.24), (3, 33.36)]


def plain_arrivals(flights: list[tuple], start_airport: int) -> dict:
    """Flights in order of departure: each is caught if its airport was reached in time."""
    reached = {start_airport: (START, None)}
    for departure, arrival, flight_id, origin, target in sorted(flights):
        if departure >= START and origin in reached and reached[origin][0] <= departure:
            if target not in reached or (arrival, flight_id) < (reached[target][0], reached[target][1] or -1):
                reached[target] = (arrival, flight_id)
    return reached


def test_arrivals_equal_a_plain_search(spark, sf01):
    flight = ParquetSource(sf01).read(spark, "flight")
    start = network.busiest_origin(flight)
    rows = flight.where("arrival > departure").select("departure", "arrival", "flight_id", "from", "to").collect()
    found = {r.airport_id: (r.earliest_arrival, r.last_flight_id) for r in network.earliest_arrivals(flight, start).collect()}
    assert found == plain_arrivals([tuple(r) for r in rows], start) and len(found) > 10


def test_arrivals_by_hand(spark):
    at = lambda hour: START + dt.timedelta(hours=hour)
    rows = [
        (1, 10, 20, at(1), at(5)), (2, 10, 30, at(1), at(2)), (3, 30, 20, at(2), at(4)),  # a change is sooner, with no time between
        (5, 30, 20, at(3), at(4)), (4, 20, 40, at(3), at(6)), (6, 20, 10, at(9), at(10)), (7, 10, 50, at(-1), at(3)),
        (8, 10, 50, at(2), None), (9, 10, 50, at(2), at(2)),
    ]
    flight = spark.createDataFrame(rows, "flight_id bigint, `from` bigint, `to` bigint, departure timestamp_ntz, arrival timestamp_ntz")
    assert network.busiest_origin(flight) == 10 and network.busiest_origin(flight.limit(0)) is None
    assert sorted(map(tuple, network.earliest_arrivals(flight, 10).collect())) == [(10, START, None), (20, at(4), 3), (30, at(2), 2)]
    assert network.earliest_arrivals(flight, 99).collect() == [(99, START, None)]
