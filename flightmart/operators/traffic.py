"""Flights in relation to each other: in the air together, or flown by one airplane after another.

Times are the actual ones; a flight with an unknown time, or that doesn't arrive
after it departs, is never in the air.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightmart.functions import delay as D


def flown(flight: DataFrame) -> DataFrame:
    """Flights with known times that arrive after they depart."""
    return flight.where(F.col("arrival") > F.col("departure"))


def _hour(at: str | Column) -> Column:
    """Whole hours since 1970, by the stored wall-clock time."""
    return F.floor(D.micros_between(at, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")) / 3_600_000_000).cast("bigint")


def airplane_double_bookings(flight: DataFrame) -> DataFrame:
    """Pairs of flights that claim one airplane at the same time, each pair once.

    Returns ``airplane_id``, the smaller and the larger flight id and
    ``overlap_minutes``. A flight is laid into every hour it is under way and meets
    the flights that depart in that hour, so an airplane with many flights is
    spread over its hours and only flights close in time are compared.
    """
    in_time = flown(flight).select("airplane_id", "flight_id", "departure", "arrival")
    under_way = in_time.select(
        "airplane_id",
        F.struct("departure", "flight_id", "arrival").alias("a"),
        F.explode(F.sequence(_hour("departure"), _hour("arrival"))).alias("hour"),
    )
    departing = in_time.select("airplane_id", F.struct("departure", "flight_id", "arrival").alias("b"), _hour("departure").alias("hour"))
    # Of two flights the one that departs first, or has the smaller id, is the one under way.
    first = (F.col("a.departure") < F.col("b.departure")) | (
        (F.col("a.departure") == F.col("b.departure")) & (F.col("a.flight_id") < F.col("b.flight_id"))
    )
    pairs = under_way.join(departing, ["airplane_id", "hour"]).where(first & (F.col("a.flight_id") != F.col("b.flight_id")) & (F.col("b.departure") < F.col("a.arrival")))
    return pairs.select(
        "airplane_id",
        F.least("a.flight_id", "b.flight_id").alias("flight_id"),
        F.greatest("a.flight_id", "b.flight_id").alias("other_flight_id"),
        D.minutes_between(F.least("a.arrival", "b.arrival"), F.col("b.departure")).alias("overlap_minutes"),
    )


def peak_in_air(flight: DataFrame) -> DataFrame:
    """Per day the most flights in the air at once, and the first moment with that number.

    Take-offs and landings are added up per moment before they are put in order, so
    a day costs no more than its distinct times, however many flights it has.
    """
    in_time = flown(flight).select("departure", "arrival")
    # A landing at midnight sharp doesn't touch the new day.
    last = F.to_date(F.col("arrival") - F.expr("interval '0.000001' second"))
    days = in_time.withColumn("day", F.explode(F.sequence(F.to_date("departure"), last)))
    midnight = F.col("day").cast("timestamp_ntz")
    begin = F.struct(F.greatest("departure", midnight).alias("at"), F.lit(1).alias("change"))
    landed = F.when(F.to_date("arrival") == F.col("day"), F.struct(F.col("arrival").alias("at"), F.lit(-1).alias("change")))
    moments = (
        days.select("day", F.inline(F.array_compact(F.array(begin, landed))))
        .groupBy("day", "at")
        .agg(F.sum("change").alias("change"))
    )
    in_air = F.sum("change").over(Window.partitionBy("day").orderBy("at"))
    counted = moments.select("day", "at", in_air.alias("in_air"))
    most = counted.groupBy("day").agg(F.max("in_air").alias("peak_flights"))
    at_peak = counted.join(most, "day").where(F.col("in_air") == F.col("peak_flights"))
    return at_peak.groupBy("day", "peak_flights").agg(F.min("at").alias("peak_at")).select("day", "peak_flights", "peak_at")


def inherited_delay(matched: DataFrame) -> DataFrame:
    """How much of each departure's delay the airplane brought along, and the flight where that began.

    ``matched`` comes from :func:`~flightmart.operators.timetable.match_flights_to_timetable`;
    flights without a scheduled departure are left out. ``inherited_minutes`` is how
    much later than this flight's schedule the airplane's previous flight arrived, at
    most this flight's delay and at least 0; NULL if that arrival is unknown.
    ``origin_flight_id`` follows such delays back through any number of flights.

    An airplane's flights are put in order month by month. What a month hands on to
    the next, its last flight and the last one that inherited nothing, is one row.
    """
    flights = matched.where(F.col("scheduled_departure").isNotNull()).select(
        "airplane_id", "flight_id", "scheduled_departure", "arrival", "departure_delay_minutes", F.trunc("scheduled_departure", "month").alias("month")
    )
    plane_month = ["airplane_id", "month"]
    in_month = Window.partitionBy(*plane_month).orderBy("scheduled_departure", "flight_id")
    earlier = Window.partitionBy("airplane_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)

    this = F.struct("scheduled_departure", "flight_id", "arrival")
    handed_on = flights.groupBy(*plane_month).agg(F.max(this).alias("last")).withColumn("before", F.last("last").over(earlier))
    linked = flights.withColumn("within", F.lag(this).over(in_month)).join(handed_on.select(*plane_month, "before"), plane_month)
    linked = linked.withColumn("previous", F.coalesce("within", "before")).drop("within", "before")
    late = D.minutes_between("previous.arrival", "scheduled_departure")
    brought = F.greatest(F.least(late, "departure_delay_minutes"), F.lit(0.0))
    inherited = F.when(F.col("previous").isNull(), F.lit(0.0)).when(F.col("previous.arrival").isNotNull(), brought)
    linked = linked.withColumn("inherited_minutes", inherited)

    own = F.when(F.coalesce("inherited_minutes", F.lit(0.0)) == 0, F.struct("scheduled_departure", "flight_id"))
    origins = linked.groupBy(*plane_month).agg(F.max(own).alias("last")).withColumn("before", F.last("last", ignorenulls=True).over(earlier))
    traced = linked.withColumn("within", F.last(own, ignorenulls=True).over(in_month)).join(origins.select(*plane_month, "before"), plane_month)
    return traced.select(
        "flight_id",
        "airplane_id",
        F.col("previous.flight_id").alias("previous_flight_id"),
        "departure_delay_minutes",
        "inherited_minutes",
        F.coalesce("within.flight_id", "before.flight_id").alias("origin_flight_id"),
    )
