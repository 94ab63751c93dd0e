"""Warehouse transforms on hand-made rows: orphans, duplicates and ranges."""

from __future__ import annotations

from decimal import Decimal

import pytest

from flightmart.operators import transforms as T
from flightmart.operators.enrich import join_airline, join_origin
from flightmart.sources.tables import with_declared_types

# Made-up source rows shaped like the operational tables.
AIRPORTS = [(1, "AAA", "KAAA", " First "), (2, None, "KBBB", "Second"), (3, "CCC", "KCCC", "Third")]
GEO = [
    (1, "Alpha", "Land", Decimal("1.00000000"), Decimal("2.00000000")),
    (2, "Beta", "Land", Decimal("3.00000000"), Decimal("4.00000000")),
    (2, "Beta", "Land", Decimal("3.50000000"), Decimal("4.50000000")),
    (9, "Ghost", "Land", Decimal("0E-8"), Decimal("0E-8")),
]


@pytest.fixture
def airport(spark):
    return spark.createDataFrame(AIRPORTS, "airport_id bigint, iata string, icao string, name string")


@pytest.fixture
def geo(spark):
    return spark.createDataFrame(
        GEO, "airport_id bigint, city string, country string, latitude decimal(11,8), longitude decimal(11,8)"
    )


def test_dim_airport_keeps_unmatched_and_multiplies_duplicates(airport, geo):
    rows = T.dim_airport(airport, geo).collect()
    by_id = {}
    for r in rows:
        by_id.setdefault(r["airport_id"], []).append(r)
    assert {k: len(v) for k, v in by_id.items()} == {1: 1, 2: 2, 3: 1}
    assert by_id[3][0]["city"] is None and by_id[3][0]["latitude"] is None
    assert by_id[1][0]["airport_name"] == " First "
    assert 9 not in by_id


def test_dim_airline_takes_geography_through_the_matched_airport(spark, airport, geo):
    # Made-up airlines: base 9 has geography but no airport row; base NULL; base 2 has two geography rows.
    airline = spark.createDataFrame(
        [(10, "XA", "Air X", 9), (11, "XB", "Air Y", None), (12, "XC", "Air Z", 2)],
        "airline_id bigint, iata string, airlinename string, base_airport bigint",
    )
    rows = T.dim_airline(airline, airport, geo).collect()
    by_id = {}
    for r in rows:
        by_id.setdefault(r["airline_id"], []).append(r)
    assert len(by_id[10]) == 1 and by_id[10][0]["base_airport_name"] is None and by_id[10][0]["city"] is None
    assert by_id[10][0]["base_airport_id"] == 9
    assert len(by_id[11]) == 1 and by_id[11][0]["country"] is None
    assert len(by_id[12]) == 2 and {r["latitude"] for r in by_id[12]} == {Decimal("3.00000000"), Decimal("3.50000000")}


def test_fact_flight_matches_exact_flight_numbers(spark):
    flight = spark.createDataFrame(
        [(1, "AB1", 1, 2, None, None, 1, 1), (2, "ab1", 1, 2, None, None, 1, 1), (3, "CD2", 1, 2, None, None, 1, 1)],
        "flight_id bigint, flightno string, `from` bigint, `to` bigint, departure timestamp_ntz, "
        "arrival timestamp_ntz, airline_id bigint, airplane_id bigint",
    )
    week = [True] * 7
    schedule = spark.createDataFrame(
        [("AB1", "10:00:00", "12:00:00", *week), ("CD2", "08:00:00", "09:00:00", *week), ("CD2", "08:30:00", "09:30:00", *week)],
        "flightno string, departure string, arrival string, monday boolean, tuesday boolean, wednesday boolean, "
        "thursday boolean, friday boolean, saturday boolean, sunday boolean",
    )
    rows = T.fact_flight(flight, schedule).collect()
    counts = {}
    for r in rows:
        counts[r["flight_id"]] = counts.get(r["flight_id"], 0) + 1
    assert counts == {1: 1, 2: 1, 3: 2}
    assert [r["schedule_arrival"] for r in rows if r["flight_id"] == 2] == [None]


def test_fact_flight_log_requires_its_user_column(spark):
    df = spark.createDataFrame([(1,)], "flight_log_id bigint")
    with pytest.raises(ValueError, match="user"):
        T.fact_flight_log(df)


def test_booking_range_is_half_open_and_sorted(spark):
    booking = spark.createDataFrame(
        [(20, 1, 1, "1A", None), (9, 1, 1, "1A", None), (19, 1, 1, "1A", None), (10, 1, 1, "1A", None)],
        "booking_id bigint, flight_id bigint, passenger_id bigint, seat string, price decimal(10,2)",
    )
    assert [r[0] for r in T.fact_booking(booking, 10, 20).collect()] == [10, 19]
    whole = {r[0] for r in T.booking_range(booking, 0, 15).collect()} | {r[0] for r in T.booking_range(booking, 15, 30).collect()}
    assert whole == {9, 10, 19, 20}


def test_join_origin_and_airline_by_surrogate_key(spark, airport, geo):
    facts = spark.createDataFrame([(1, 1, 2, 3), (2, 3, 1, 1), (3, 7, 1, 2)], "flight_id bigint, from_airport_id bigint, to_airport_id bigint, airline_id bigint")
    dims = T.dim_airport(airport, geo)
    joined = join_origin(facts, dims).collect()
    assert len(joined) == 3 and [r["from_city"] for r in joined if r["flight_id"] == 3] == [None]
    airline_dim = spark.createDataFrame(
        [(1, 10, "Air X"), (2, 12, "Air Z"), (3, 13, "Air W")], "airline_key bigint, airline_id bigint, airlinename string"
    )
    by_key = {r["flight_id"]: r["airlinename"] for r in join_airline(facts, airline_dim, "airline_key", ("airline_key", "airlinename")).collect()}
    assert by_key == {1: "Air W", 2: "Air X", 3: "Air Z"}
    by_id = {r["flight_id"]: r["airlinename"] for r in join_airline(facts, airline_dim, "airline_id", ("airline_id", "airlinename")).collect()}
    assert by_id == {1: None, 2: None, 3: None}


def test_declared_types_read_case_insensitively(spark):
    df = spark.createDataFrame([(1, "A", "Air", 2)], "AIRLINE_ID int, IATA string, AirlineName string, base_airport int")
    out = with_declared_types(df, "airline")
    assert out.dtypes == [("airline_id", "bigint"), ("iata", "string"), ("airlinename", "string"), ("base_airport", "bigint")]


def test_ordered_preview_repeats(spark):
    df = spark.createDataFrame([(i,) for i in range(100, 0, -1)], "id bigint").repartition(4)
    assert [r[0] for r in T.preview_rows(df, 5, "id").collect()] == [1, 2, 3, 4, 5]
    assert T.preview_rows(df, 5).count() == 5
