"""Warehouse transforms: source rows to dimension and fact rows.

Every join is a single-key left outer equi-join that keeps right-side
duplicates: a left row meeting two right rows gives two output rows. Small
reference tables (airports, geography, airplane types, timetables) are joined
by broadcast after a size check; passenger details grow with the data and are
joined by a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.functions.cleanup import round_coordinate, trim_spaces
from flightmart.operators.sizing import bounded_broadcast
from flightmart.sources.tables import missing_columns

DAYS = ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")


def _q(name: str):
    """A column by exact name, quoted (``from``, ``to`` and ``user`` are SQL words)."""
    return F.col(f"`{name}`")


def _require(df: DataFrame, table: str) -> None:
    missing = missing_columns(df, table)
    if missing:
        raise ValueError(f"{table} rows lack required columns: {', '.join(missing)}")


def dim_airline(airline: DataFrame, airport: DataFrame, airport_geo: DataFrame) -> DataFrame:
    """Each airline with its base airport's name and geography.

    Geography is matched through the *matched* airport, so a base airport absent
    from ``airport`` gives NULL name and geography even when geography has it.
    """
    base = bounded_broadcast(airport.select(_q("airport_id").alias("_base_id"), _q("name").alias("base_airport_name")))
    geo = bounded_broadcast(
        airport_geo.select(
            _q("airport_id").alias("_geo_id"), "country", "latitude", "longitude", "city"
        )
    )
    return (
        airline.join(base, _q("base_airport") == F.col("_base_id"), "left")
        .join(geo, F.col("_base_id") == F.col("_geo_id"), "left")
        .select(
            "airline_id",
            "iata",
            "airlinename",
            _q("base_airport").alias("base_airport_id"),
            "base_airport_name",
            "country",
            "latitude",
            "longitude",
            "city",
        )
    )


def dim_airport(airport: DataFrame, airport_geo: DataFrame) -> DataFrame:
    """Each airport with its geography (one row per geography row, NULLs when none)."""
    geo = bounded_broadcast(airport_geo.select("airport_id", "country", "latitude", "longitude", "city"))
    return airport.join(geo, "airport_id", "left").select(
        "airport_id",
        "iata",
        "icao",
        _q("name").alias("airport_name"),
        "country",
        "latitude",
        "longitude",
        "city",
    )


def dim_airport_clean(airport: DataFrame, airport_geo: DataFrame) -> DataFrame:
    """``dim_airport`` with outer spaces stripped and coordinates rounded to 6 places."""
    renamed = rename_airport_columns(airport)
    geo = bounded_broadcast(airport_geo.select("airport_id", "city", "country", "latitude", "longitude"))
    return renamed.join(geo, "airport_id", "left").select(
        "airport_id",
        trim_spaces("airport_name").alias("airport_name"),
        trim_spaces("city").alias("city"),
        trim_spaces("country").alias("country"),
        trim_spaces("iata").alias("IATA"),
        trim_spaces("icao").alias("ICAO"),
        round_coordinate("latitude").alias("latitude"),
        round_coordinate("longitude").alias("longitude"),
    )


def dim_airplane(airplane: DataFrame, airplane_type: DataFrame) -> DataFrame:
    """Each airplane with its type's identifier and description."""
    types = bounded_broadcast(
        airplane_type.select(
            "type_id",
            F.col("identifier").alias("type_identifier"),
            F.col("description").alias("type_description"),
        )
    )
    return airplane.join(types, "type_id", "left").select(
        "capacity", "type_id", "type_identifier", "type_description", "airline_id", "airplane_id"
    )


def dim_passenger(passenger: DataFrame, passengerdetails: DataFrame) -> DataFrame:
    """Each passenger with their details (address, city, gender, birthdate, zip).

    Both sides grow with the data, so this is a shuffle join; adaptive execution
    splits a skewed passenger partition.
    """
    details = passengerdetails.select(
        "passenger_id",
        F.col("street").alias("address"),
        "city",
        F.col("sex").alias("gender"),
        "birthdate",
        "zip",
    )
    return passenger.join(details, "passenger_id", "left").select(
        "passenger_id", "passportno", "firstname", "lastname", "address", "city", "gender", "birthdate", "zip"
    )


def dim_employee(employee: DataFrame) -> DataFrame:
    """The employee dimension's columns, rows unchanged."""
    return employee.select(
        "firstname", "lastname", "birthdate", "sex", "department", "salary", "city", "country", "employee_id"
    )


FLIGHT_LOG_COLUMNS = (
    "flight_log_id", "log_date", "user", "flight_id",
    "flightno_old", "flightno_new", "from_old", "to_old", "from_new", "to_new",
    "departure_old", "arrival_old", "departure_new", "arrival_new",
    "airplane_id_old", "airplane_id_new", "airline_id_old", "airline_id_new", "comment",
)


def fact_flight_log(flight_log: DataFrame) -> DataFrame:
    """The flight-log fact's 19 columns, old and new values side by side.

    A missing ``user`` column is an error (Spark would otherwise read ``user``
    as the session user).
    """
    _require(flight_log, "flight_log")
    return flight_log.select(*[_q(c) for c in FLIGHT_LOG_COLUMNS])


def fact_flight(flight: DataFrame, flightschedule: DataFrame) -> DataFrame:
    """Each flight with its timetable, matched by exact flight number.

    Day flags are carried, never tested against the departure date.
    """
    _require(flight, "flight")
    schedule = bounded_broadcast(
        flightschedule.select(
            F.col("flightno").alias("_sched_no"),
            F.col("departure").alias("schedule_departure"),
            F.col("arrival").alias("schedule_arrival"),
            *DAYS,
        )
    )
    return flight.join(schedule, F.col("flightno") == F.col("_sched_no"), "left").select(
        "flight_id",
        "flightno",
        _q("from").alias("from_airport_id"),
        _q("to").alias("to_airport_id"),
        "departure",
        "arrival",
        "airline_id",
        "airplane_id",
        "schedule_departure",
        "schedule_arrival",
        *DAYS,
    )


BOOKING_COLUMNS = ("booking_id", "flight_id", "passenger_id", "seat", "price")


def booking_range(booking: DataFrame, lo: int, hi: int) -> DataFrame:
    """Bookings with ``lo <= booking_id < hi`` (half-open; the filter reaches the scan)."""
    return booking.where((F.col("booking_id") >= F.lit(lo)) & (F.col("booking_id") < F.lit(hi))).select(
        *BOOKING_COLUMNS
    )


def fact_booking(booking: DataFrame, lo: int, hi: int) -> DataFrame:
    """Bookings of the half-open id range ``[lo, hi)``, sorted by booking_id."""
    return booking_sorted(booking_range(booking, lo, hi))


def booking_sorted(booking: DataFrame) -> DataFrame:
    """All bookings in ascending booking_id (a range-partitioned global sort)."""
    return booking.select(*BOOKING_COLUMNS).orderBy("booking_id")


def rename_airline_columns(airline: DataFrame) -> DataFrame:
    """Airline rows under staging names: iata_code and airline_name."""
    return airline.withColumnsRenamed({"iata": "iata_code", "airlinename": "airline_name"})


def rename_airport_columns(airport: DataFrame) -> DataFrame:
    """Airport rows with ``name`` renamed to ``airport_name``."""
    return airport.withColumnsRenamed({"name": "airport_name"})


def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
    """Every column renamed ``prefix + name``, values unchanged."""
    return df.toDF(*[f"{prefix}{c}" for c in df.columns])


def preview_rows(df: DataFrame, n: int = 5, order_by=None) -> DataFrame:
    """A preview of ``n`` rows.

    Without ``order_by`` which rows is open and nothing is sorted or shuffled;
    with it the preview repeats (the first ``n`` rows in that order, planned as
    a top-k rather than a full sort).
    """
    if order_by:
        return df.orderBy(*([order_by] if isinstance(order_by, str) else order_by)).limit(n)
    return df.limit(n)
