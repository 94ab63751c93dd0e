"""Restartable, exactly-once incremental loads with Structured Streaming."""

from flightmart.streaming.loads import (
    BatchWriter,
    booking_stream_load,
    flight_log_stream_load,
    read_table_stream,
    start_stream_load,
)

__all__ = [
    "BatchWriter",
    "booking_stream_load",
    "flight_log_stream_load",
    "read_table_stream",
    "start_stream_load",
]
