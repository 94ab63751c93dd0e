"""Airports in relation to each other: how near they are, and how soon one reaches another."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightmart.operators.sizing import bounded_broadcast
from flightmart.operators.traffic import flown
from flightmart.sources.staging import staged

EARTH_RADIUS_KM = 6371.0
#: Cube grids over the unit sphere, each with half the edge of the one before; the finest is some 25 km wide.
GRID_LEVELS = 10


def _half_chord_squared(a: Column, b: Column) -> Column:
    """The haversine of the angle between two positions."""
    turn = F.abs(a["longitude"] - b["longitude"])
    turn = F.radians(F.least(turn, F.lit(360) - turn).cast("double"))
    rise = F.radians((a["latitude"] - b["latitude"]).cast("double"))
    level = F.cos(F.radians(a["latitude"].cast("double"))) * F.cos(F.radians(b["latitude"].cast("double")))
    return F.pow(F.sin(rise / 2), F.lit(2.0)) + level * F.pow(F.sin(turn / 2), F.lit(2.0))


def distance_km(a: Column, b: Column) -> Column:
    """The shortest way over the earth between two structs of ``latitude`` and ``longitude`` (decimal degrees)."""
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(_half_chord_squared(a, b))))


def nearest_alternates(airport: DataFrame, airport_geo: DataFrame, count: int = 3) -> DataFrame:
    """The ``count`` airports nearest to each airport: ``airport_id``, ``rank``, ``alternate_id``, ``distance_km``.

    Of several positions of an airport the nearest counts; positions outside the
    globe and airports without one are ignored. Ties go to the smaller id.

    Positions are points in space, laid into cube grids of several widths. An
    airport searches the finest grid where its own cube holds enough others: those
    lie within the cube's diagonal, so all that are as near lie at most two cubes
    away. Crowded regions are thus searched finely and empty ones coarsely, and
    neither the date line nor the poles are special.
    """
    on_globe = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    places = airport_geo.where(on_globe).join(airport.select("airport_id").distinct(), "airport_id", "left_semi")
    north, east = (F.radians(F.col(c).cast("double")) for c in ("latitude", "longitude"))
    axes = {"x": F.cos(north) * F.cos(east), "y": F.cos(north) * F.sin(east), "z": F.sin(north)}
    place = F.struct("latitude", "longitude").alias("place")
    levels = F.explode(F.sequence(F.lit(0), F.lit(GRID_LEVELS - 1))).alias("level")
    laid = places.select("airport_id", place, *[value.alias(axis) for axis, value in axes.items()]).distinct()
    laid = laid.select("*", levels).select(
        "airport_id", "place", "level", *[F.floor(F.col(axis) * F.pow(F.lit(2.0), F.col("level") - 1)).alias(axis) for axis in axes]
    )
    laid = staged(laid, "airport-grids")
    cube = ["level", *axes]

    crowded = laid.groupBy(*cube).agg(F.count_distinct("airport_id").alias("airports")).where(F.col("airports") > count)
    finest = laid.join(crowded, cube, "left").groupBy("airport_id").agg(
        F.coalesce(F.max(F.when(F.col("airports").isNotNull(), F.col("level"))), F.lit(0)).alias("level")
    )
    around = laid.join(finest, ["airport_id", "level"]).select("airport_id", F.col("place").alias("own"), *cube)
    for axis in axes:
        around = around.withColumn(axis, F.explode(F.sequence(F.col(axis) - 2, F.col(axis) + 2)))
    others = laid.select(F.col("airport_id").alias("alternate_id"), F.col("place").alias("other"), *cube)
    near = (
        around.join(others, cube)
        .where(F.col("airport_id") != F.col("alternate_id"))
        .groupBy("airport_id", "alternate_id")
        .agg(F.min(distance_km(F.col("own"), F.col("other"))).alias("distance_km"))
    )
    order = Window.partitionBy("airport_id").orderBy("distance_km", "alternate_id")
    ranked = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.select("airport_id", "rank", "alternate_id", "distance_km")


def busiest_origin(flight: DataFrame) -> int | None:
    """The airport that most flights leave from, the smaller id of equals; None without flights."""
    most = flight.groupBy("from").count().orderBy(F.desc("count"), "from").first()
    return most["from"] if most else None


def earliest_arrivals(flight: DataFrame, start_airport: int, start: str = "2026-01-01 00:00:00") -> DataFrame:
    """The earliest arrival at every airport that connecting flights reach from ``start_airport``.

    Returns ``airport_id``, ``earliest_arrival`` and ``last_flight_id``, the flight
    that lands then (the smallest id of several). Connections take no least time
    and may wait as long as they like. The start has the start time and no flight.

    Each round takes the flights that can be caught at airports reached earlier than
    known before; there are as many rounds as flights in the longest of the best
    journeys. What a round hands on is one row per airport.
    """
    begin = F.lit(start).cast("timestamp_ntz")
    flights = flown(flight).where(F.col("departure") >= begin)
    flights = staged(flights.select("flight_id", "from", "to", "departure", "arrival"), "flights-ahead")
    reached = flight.sparkSession.range(1).select(
        F.lit(start_airport).cast("bigint").alias("airport_id"), begin.alias("at"), F.lit(True).alias("sooner")
    )

    def caught(places: DataFrame) -> DataFrame:
        places = bounded_broadcast(places.select(F.col("airport_id").alias("from"), "at"))
        return flights.join(places, "from").where(F.col("departure") >= F.col("at")).drop("at")

    while True:
        landings = caught(reached.where("sooner")).groupBy(F.col("to").alias("airport_id")).agg(F.min("arrival").alias("landing"))
        both = reached.select("airport_id", "at", F.lit(None).cast("timestamp_ntz").alias("landing")).unionByName(
            landings.select("airport_id", F.lit(None).cast("timestamp_ntz").alias("at"), "landing")
        )
        merged = both.groupBy("airport_id").agg(F.min("at").alias("before"), F.min("landing").alias("landing"))
        sooner = F.col("landing").isNotNull() & (F.col("before").isNull() | (F.col("landing") < F.col("before")))
        reached = staged(merged.select("airport_id", F.least("before", "landing").alias("at"), sooner.alias("sooner")), "reached")
        if reached.where("sooner").isEmpty():
            break
    last = caught(reached).groupBy(F.col("to").alias("airport_id"), F.col("arrival").alias("at")).agg(F.min("flight_id").alias("last_flight_id"))
    return reached.join(last, ["airport_id", "at"], "left").select("airport_id", F.col("at").alias("earliest_arrival"), "last_flight_id")
