"""Flights against the timetable departures they operated, and what follows from that.

The delay features elsewhere place scheduled arrivals on the day of the actual
departure. Here a flight is matched to the timetable departure nearest to it,
so overnight arrivals lie on the next day and a late departure after midnight
keeps its own schedule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightmart.functions import delay as D
from flightmart.operators import model as M
from flightmart.operators.sizing import bounded_broadcast

#: What is known of a flight before it departs.
FORECAST_FEATURES = ("scheduled_hour", "scheduled_weekday", "planned_minutes", "from", "to")

#: Bookings that one task sorts at a time, whatever the size of the table.
BOOKINGS_PER_TASK = 1_000_000


def _days(n: int) -> Column:
    return F.make_dt_interval(F.lit(n))


def match_flights_to_timetable(flight: DataFrame, flightschedule: DataFrame) -> DataFrame:
    """``flight`` with the timetable departure each row operated and its delays against it.

    Adds ``scheduled_departure``, ``scheduled_arrival``, ``departure_delay_minutes``
    and ``arrival_delay_minutes``. Candidates are the timetable's times of the
    same flight number on the day of the actual departure, the day before and the
    day after; the nearest counts, then the earlier departure, then the earlier
    arrival. Without a candidate all four are NULL. The timetable is gathered per
    flight number and broadcast, so flights are not shuffled.
    """
    departs, arrives = D.time_of_day_offset("departure"), D.time_of_day_offset("arrival")
    times = F.struct(departs.alias("departs"), F.when(arrives < departs, arrives + _days(1)).otherwise(arrives).alias("arrives"))
    timetable = flightschedule.where(F.col("departure").isNotNull()).groupBy("flightno").agg(F.collect_set(times).alias("times"))

    def placed(day: int):
        def candidate(t: Column) -> Column:
            start = D.midnight("departure") + _days(day)
            departure, arrival = start + t["departs"], start + t["arrives"]
            away = F.abs(D.micros_between(F.col("departure"), departure))
            # Compared field by field: distance, departure, then arrival with NULL last.
            return F.struct(away.alias("away"), departure.alias("departure"), arrival.isNull().alias("open"), arrival.alias("arrival"))

        return F.transform("times", candidate)

    nearest = F.when(F.col("departure").isNotNull(), F.array_min(F.concat(*[placed(day) for day in (-1, 0, 1)])))
    matched = flight.join(bounded_broadcast(timetable), "flightno", "left").withColumn("match", nearest)
    return matched.select(
        *[flight[c] for c in flight.columns],
        F.col("match.departure").alias("scheduled_departure"),
        F.col("match.arrival").alias("scheduled_arrival"),
        D.minutes_between(flight["departure"], "match.departure").alias("departure_delay_minutes"),
        D.minutes_between(flight["arrival"], "match.arrival").alias("arrival_delay_minutes"),
    )


def timetable_completion(matched: DataFrame, flightschedule: DataFrame) -> DataFrame:
    """Per flight number and month, how many planned departures were flown, cancelled, or flown off plan.

    ``matched`` comes from :func:`match_flights_to_timetable`. The timetable is laid
    over all days from the first to the last flown departure. Planned and flown
    departures are put together and grouped, so neither needs a join.
    """
    flown = matched.where(F.col("scheduled_departure").isNotNull()).select("flightno", F.col("scheduled_departure").alias("at"))
    span = flown.agg(F.to_date(F.min("at")).alias("first"), F.to_date(F.max("at")).alias("last")).first()
    days = F.sequence(F.lit(span["first"]).cast("date"), F.lit(span["last"]).cast("date"))
    operates = F.array(*[F.col(day) for day in ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")])
    planned = (
        flightschedule.where(F.col("departure").isNotNull())
        .select("flightno", "departure", operates.alias("operates"), F.explode(days).alias("day"))
        .where(F.get("operates", F.weekday("day")))
        .select("flightno", (F.col("day").cast("timestamp_ntz") + D.time_of_day_offset("departure")).alias("at"))
    )
    both = planned.withColumn("planned", F.lit(True)).unionByName(flown.withColumn("planned", F.lit(False)))
    departures = both.groupBy("flightno", "at").agg(F.max("planned").alias("planned"), F.max(~F.col("planned")).alias("flown"))
    counted = departures.groupBy("flightno", F.trunc("at", "month").alias("month")).agg(
        F.count_if("planned").alias("planned"),
        F.count_if(F.col("planned") & F.col("flown")).alias("operated"),
        F.count_if(~F.col("planned")).alias("off_plan"),
    )
    return counted.select("flightno", "month", "planned", "operated", (F.col("planned") - F.col("operated")).alias("cancelled"), "off_plan")


def missed_connections(booking: DataFrame, matched: DataFrame) -> DataFrame:
    """Connections that passengers booked, and whether the first flight arrived too late for the second.

    ``matched`` comes from :func:`match_flights_to_timetable`. A passenger's next
    flight is a connection if it leaves from where the flight before lands, at most
    24 hours after that one's scheduled arrival. Such a flight departs within two
    days, so flights are put in order per passenger and week, and those of a week's
    first two days also end the week before: an account that holds a large part of
    all bookings is spread over its weeks. The number of tasks follows the number of
    bookings, so that each one sorts a bounded share. Bookings without a passenger
    connect within a day only.
    """
    tasks = max(booking.sparkSession.sparkContext.defaultParallelism, -(-booking.count() // BOOKINGS_PER_TASK))
    day = F.to_date("scheduled_departure")
    own_week = F.trunc(day, "week")
    weeks = F.array_distinct(F.array(own_week, F.trunc(F.date_sub(day, 2), "week")))
    flights = matched.where(F.col("scheduled_departure").isNotNull()).select(
        "flight_id", "scheduled_departure", "scheduled_arrival", "from", "to", "departure", "arrival", F.explode(weeks).alias("week")
    )
    seats = booking.where(F.col("flight_id").isNotNull()).select("passenger_id", "flight_id")
    # A merge join leaves one flight's passengers side by side: their equal times compress well in the next shuffle.
    trips = seats.repartition(tasks, "flight_id").distinct().join(flights.hint("merge"), "flight_id")
    booked = trips.repartition(tasks, "passenger_id", "week")
    in_order = Window.partitionBy("passenger_id", "week").orderBy("scheduled_departure", "flight_id", "from", "departure")
    following = booked.withColumns(
        {f"next_{c}": F.lead(c).over(in_order) for c in ("flight_id", "scheduled_departure", "from", "departure")}
    ).where(F.col("week") == own_week)
    planned = D.minutes_between("next_scheduled_departure", "scheduled_arrival")
    one_passenger = F.col("passenger_id").isNotNull() | (day == F.to_date("next_scheduled_departure"))
    return following.where((F.col("to") == F.col("next_from")) & planned.between(0, 24 * 60) & one_passenger).select(
        "passenger_id",
        "flight_id",
        "next_flight_id",
        planned.alias("planned_minutes"),
        (F.col("arrival") > F.col("next_departure")).alias("missed"),
    )


def forecast_rows(matched: DataFrame) -> DataFrame:
    """Flights with a timetable departure: the forecast's features, ``late`` and the delay it comes from.

    ``late`` is 1 for an arrival more than 15 minutes behind schedule and NULL if
    the delay is unknown.
    """
    planned = F.coalesce(D.minutes_between("scheduled_arrival", "scheduled_departure"), F.lit(0.0))
    delay = F.col("arrival_delay_minutes")
    return matched.where(F.col("scheduled_departure").isNotNull()).select(
        "flight_id",
        "scheduled_departure",
        D.departure_hour("scheduled_departure").alias("scheduled_hour"),
        D.departure_weekday("scheduled_departure").alias("scheduled_weekday"),
        planned.alias("planned_minutes"),
        "from",
        "to",
        F.when(delay.isNotNull(), D.is_delayed(delay)).alias("late"),
    )


def delay_forecast(matched: DataFrame, learn_before: str = "2026-07-01 00:00:00") -> DataFrame:
    """The probability of a late arrival for every flight scheduled at or after ``learn_before``.

    The classifier is fitted on earlier flights whose delay is known; it fails if
    they hold only one class. Returns ``flight_id``, ``scheduled_departure``,
    ``probability``, ``prediction`` and ``late``.
    """
    rows, start = forecast_rows(matched), F.lit(learn_before).cast("timestamp_ntz")
    known = rows.where((F.col("scheduled_departure") < start) & F.col("late").isNotNull())
    model = M.fit_delay_model(known, FORECAST_FEATURES, "late")
    scored = M.predict(model, rows.where(F.col("scheduled_departure") >= start), FORECAST_FEATURES)
    return scored.select("flight_id", "scheduled_departure", "probability", "prediction", "late")
