"""Column expressions for flight-delay features.

All arithmetic is on zone-less wall-clock values (``timestamp_ntz``), so no
result depends on the session time zone: a clock change does not shift a delay.
Every function maps Columns to a Column and stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A valid time of day, ``HH:mm:ss`` on a 24-hour clock.
TIME_OF_DAY_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"

# Delay threshold in minutes; a flight is delayed when strictly above it.
DELAY_THRESHOLD_MINUTES = 15


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c) -> Column:
    """A zone-less timestamp equal to the stored wall-clock value.

    Text that cannot be read as a timestamp raises an error instead of becoming
    NULL; NULL stays NULL.
    """
    c = _col(c)
    parsed = c.try_cast("timestamp_ntz")
    return F.when(c.isNotNull() & parsed.isNull(), F.raise_error(F.concat(F.lit("not a timestamp: "), c.cast("string")))).otherwise(parsed)


def time_of_day_seconds(c) -> Column:
    """Seconds since midnight of an ``HH:mm:ss`` time of day (0 to 86,399).

    NULL gives NULL; any other text that is not a valid time of day raises.
    """
    c = _col(c)
    seconds = (
        F.substring(c, 1, 2).cast("int") * 3600
        + F.substring(c, 4, 2).cast("int") * 60
        + F.substring(c, 7, 2).cast("int")
    )
    return (
        F.when(c.isNull(), F.lit(None).cast("int"))
        .when(c.rlike(TIME_OF_DAY_PATTERN), seconds)
        .otherwise(F.raise_error(F.concat(F.lit("not a time of day: "), c)).cast("int"))
    )


def time_of_day_offset(c) -> Column:
    """An ``HH:mm:ss`` time of day as a day-time interval since midnight."""
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), time_of_day_seconds(c).cast("decimal(18,6)"))


def midnight(ts) -> Column:
    """Midnight at the start of a zone-less timestamp's calendar day."""
    return _col(ts).cast("date").cast("timestamp_ntz")


def scheduled_arrival(departure, schedule_arrival) -> Column:
    """The timetable arrival placed on the calendar date of the actual departure.

    Never moved to the next day, so a punctual overnight flight shows 1,440
    minutes of delay; that is how the delay metric is defined.
    """
    return midnight(departure) + time_of_day_offset(schedule_arrival)


def minutes_between(end, start) -> Column:
    """``end - start`` in signed fractional minutes (wall clock, microsecond exact)."""
    interval = _col(end) - _col(start)
    seconds = interval.cast("interval second").cast("decimal(20,6)")
    return seconds.cast("double") / F.lit(60.0)


def micros_between(end, start) -> Column:
    """``end - start`` in whole microseconds (bigint), for exact binning."""
    interval = _col(end) - _col(start)
    return (interval.cast("interval second").cast("decimal(20,6)") * F.lit(1_000_000)).cast("bigint")


def delay_minutes(arrival, scheduled_arrival_full) -> Column:
    """Arrival delay in minutes; negative for early arrivals, NULL when unknown."""
    return minutes_between(arrival, scheduled_arrival_full)


def is_delayed(delay) -> Column:
    """1 when the delay is strictly over 15 minutes, else 0 (also for a missing delay)."""
    return F.when(_col(delay) > F.lit(DELAY_THRESHOLD_MINUTES), F.lit(1)).otherwise(F.lit(0))


def departure_hour(ts) -> Column:
    """Hour of the wall-clock time, 0 to 23."""
    return F.hour(_col(ts))


def departure_weekday(ts) -> Column:
    """Day of the week, Monday 0 to Sunday 6."""
    return F.weekday(_col(ts).cast("date"))


def duration_minutes(departure, arrival) -> Column:
    """Actual block time, arrival minus departure, in minutes."""
    return minutes_between(arrival, departure)


def route_label(from_city, to_city) -> Column:
    """``from_city-to_city`` exactly as stored; NULL if either city is NULL."""
    return F.concat(_col(from_city), F.lit("-"), _col(to_city))
