"""Flight-fact enrichment: origin and destination airports, airline, delay features.

Airport and airline dimensions are reference data (they stop growing at a few
thousand rows), so each is joined by broadcast after a size check; the flight
fact is never shuffled for these joins, and the hub airport that is origin or
destination of a large share of flights causes no skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.functions import delay as D
from flightmart.operators.sizing import bounded_broadcast
from flightmart.operators.transforms import prefix_columns

AIRPORT_COLUMNS = ("airport_id", "iata", "icao", "airport_name", "country", "latitude", "longitude", "city")
AIRLINE_COLUMNS = (
    "iata", "airlinename", "base_airport_id", "base_airport_name", "country", "latitude", "longitude", "city",
)


def _join_airport(frame: DataFrame, dim_airport: DataFrame, prefix: str, columns=AIRPORT_COLUMNS) -> DataFrame:
    side = bounded_broadcast(prefix_columns(dim_airport.select(*columns), prefix))
    key = f"{prefix}airport_id"
    added = [c for c in side.columns if c != key]
    joined = frame.join(side, frame[key] == side[key], "left")
    return joined.select(*[frame[c] for c in frame.columns], *[side[c] for c in added])


def join_origin(fact: DataFrame, dim_airport: DataFrame, columns=AIRPORT_COLUMNS) -> DataFrame:
    """Add the origin airport's columns as ``from_*``; the key appears once."""
    return _join_airport(fact, dim_airport, "from_", columns)


def join_destination(frame: DataFrame, dim_airport: DataFrame, columns=AIRPORT_COLUMNS) -> DataFrame:
    """Add the destination airport's columns as ``to_*``; the key appears once."""
    return _join_airport(frame, dim_airport, "to_", columns)


def join_airline(
    frame: DataFrame,
    dim_airline: DataFrame,
    match_on: str = "airline_key",
    columns=AIRLINE_COLUMNS,
) -> DataFrame:
    """Add airline columns, matching the frame's ``airline_id`` to ``match_on``.

    ``match_on="airline_key"`` matches a natural id to the dimension's surrogate
    key, as the original analysis did; it is right only while airline ids are
    dense and were loaded once, in order. ``match_on="airline_id"`` matches
    natural ids. The frame's ``airline_id`` is kept once.
    """
    keep = [c for c in columns if c not in ("airline_id", match_on)]
    side_cols = [match_on] + keep
    side = bounded_broadcast(dim_airline.select(*[F.col(c).alias(f"_al_{c}") for c in side_cols]))
    joined = frame.join(side, frame["airline_id"] == side[f"_al_{match_on}"], "left")
    extra = [] if match_on == "airline_id" else [F.col(f"_al_{match_on}").alias(match_on)]
    return joined.select(
        *[frame[c] for c in frame.columns], *extra, *[F.col(f"_al_{c}").alias(c) for c in keep]
    )


FEATURE_COLUMNS = (
    "flight_id", "flightno", "from_airport_id", "to_airport_id", "departure", "arrival", "airline_id",
    "schedule_arrival", "from_city", "to_city", "airlinename", "schedule_arrival_full", "delay_minutes",
    "is_delayed", "departure_hour", "weekday", "duration_minutes", "route",
)


def with_delay_features(frame: DataFrame) -> DataFrame:
    """Add scheduled arrival, delay, label, hour, weekday, duration and route."""
    return (
        frame.withColumn("schedule_arrival_full", D.scheduled_arrival("departure", "schedule_arrival"))
        .withColumn("delay_minutes", D.delay_minutes("arrival", "schedule_arrival_full"))
        .withColumn("is_delayed", D.is_delayed("delay_minutes"))
        .withColumn("departure_hour", D.departure_hour("departure"))
        .withColumn("weekday", D.departure_weekday("departure"))
        .withColumn("duration_minutes", D.duration_minutes("departure", "arrival"))
        .withColumn("route", D.route_label("from_city", "to_city"))
    )


def flight_delay_features(
    fact_flight: DataFrame,
    dim_airport: DataFrame,
    dim_airline: DataFrame,
    airline_match: str = "airline_key",
) -> DataFrame:
    """The per-flight analysis frame.

    Flights with timetable, joined to origin and destination airports and to
    the airline, plus delay, label and time features. Every match multiplies
    rows and unmatched sides give NULLs, so a flight can appear more than once.
    The scheduled arrival is put on the departure's date, so a punctual
    overnight flight counts as 1,440 minutes late; ``duration_minutes`` uses the
    actual arrival, so the frame describes flights after the fact rather than
    forecasting them before departure.
    """
    base = fact_flight.select(
        "flight_id", "flightno", "from_airport_id", "to_airport_id", "departure", "arrival",
        "airline_id", "schedule_arrival",
    )
    with_from = join_origin(base, dim_airport, ("airport_id", "city"))
    with_to = join_destination(with_from, dim_airport, ("airport_id", "city"))
    with_airline = join_airline(with_to, dim_airline, airline_match, ("airlinename",))
    return with_delay_features(with_airline).select(*FEATURE_COLUMNS)
