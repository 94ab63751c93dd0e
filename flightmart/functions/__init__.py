"""Column expressions: delay features and attribute cleanup."""

from flightmart.functions.cleanup import round_coordinate, trim_spaces
from flightmart.functions.delay import (
    DELAY_THRESHOLD_MINUTES,
    delay_minutes,
    departure_hour,
    departure_weekday,
    duration_minutes,
    is_delayed,
    micros_between,
    midnight,
    minutes_between,
    parse_timestamp,
    route_label,
    scheduled_arrival,
    time_of_day_offset,
    time_of_day_seconds,
)

__all__ = [
    "DELAY_THRESHOLD_MINUTES",
    "delay_minutes",
    "departure_hour",
    "departure_weekday",
    "duration_minutes",
    "is_delayed",
    "micros_between",
    "midnight",
    "minutes_between",
    "parse_timestamp",
    "round_coordinate",
    "route_label",
    "scheduled_arrival",
    "time_of_day_offset",
    "time_of_day_seconds",
    "trim_spaces",
]
