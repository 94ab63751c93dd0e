"""Daily counts of a change log that arrives in pieces, with copies and late entries."""

from __future__ import annotations

import datetime as dt

from flightmart.schemas import source_schema
from flightmart.streaming import log_counts


def test_counts_over_restarts(spark, scratch):
    schema = source_schema("flight_log")

    def arrive(*entries):
        rows = [{f.name: None for f in schema.fields} | {"flight_log_id": i, "log_date": dt.datetime(2026, 1, day, hour)} for i, day, hour in entries]
        spark.createDataFrame([tuple(r.values()) for r in rows], schema).coalesce(1).write.mode("append").parquet(f"{scratch}/log")
        log_counts.count_log_entries(spark, f"{scratch}/log", f"{scratch}/results", f"{scratch}/checkpoint").awaitTermination()
        return {r.day.day: (r.entries, r.late_entries) for r in log_counts.daily_log_counts(spark, f"{scratch}/results").collect()}

    assert arrive((1, 5, 12), (2, 5, 13), (1, 5, 12), (3, 1, 0)) == {5: (2, 0), 1: (1, 0)}
    assert arrive((1, 5, 12), (4, 4, 13), (5, 4, 12), (6, 9, 0)) == {5: (2, 0), 1: (1, 0), 4: (2, 1), 9: (1, 0)}
    assert arrive((7, 5, 0), (5, 4, 12)) == {5: (3, 1), 1: (1, 0), 4: (2, 1), 9: (1, 0)}
    late = log_counts.late_log_entries(spark, f"{scratch}/results").collect()
    assert sorted((r.flight_log_id, r.load_batch) for r in late) == [(5, 1), (7, 2)]
