"""Streaming loads: every row lands once across stops, restarts and a replayed batch."""

from __future__ import annotations

from pathlib import Path

from flightmart.sources.warehouse import ParquetWarehouse
from flightmart.streaming import loads as ST

BOOKING_SCHEMA = "booking_id bigint, flight_id bigint, passenger_id bigint, seat string, price decimal(10,2)"


def _write_file(spark, folder, rows, name):
    # Made-up booking rows, one Parquet file per call.
    df = spark.createDataFrame(rows, BOOKING_SCHEMA).coalesce(1)
    df.write.parquet(f"{folder}/tmp_{name}")
    part = next(Path(f"{folder}/tmp_{name}").glob("*.parquet"))
    part.rename(Path(folder) / f"{name}.parquet")


def _run(spark, folder, wh, checkpoint):
    q = ST.booking_stream_load(spark, folder, wh, checkpoint, file_glob="batch*.parquet", max_files_per_trigger=1)
    q.awaitTermination()


def test_booking_stream_survives_restarts_and_a_replayed_batch(spark, scratch):
    folder = Path(scratch.replace("file:", "")) / "incoming"
    folder.mkdir(parents=True)
    wh = ParquetWarehouse(f"{scratch}/wh")
    checkpoint = f"{scratch}/checkpoint"
    # Ids arrive out of order (late rows in the second file).
    _write_file(spark, str(folder), [(i, 1, 1, "1A", None) for i in range(0, 10)], "batch0")
    _write_file(spark, str(folder), [(i, 1, 1, "1A", None) for i in [25, 3_000, 11, 12]], "batch1")
    _run(spark, str(folder), wh, checkpoint)
    first = wh.read(spark, "fact_booking").collect()
    assert sorted(r["booking_id"] for r in first) == sorted(list(range(10)) + [11, 12, 25, 3000])
    # Two micro-batches (one file each), numbered densely, each in booking_id order.
    assert sorted(r["booking_key"] for r in first) == list(range(1, 15))
    batch0 = sorted((r["booking_key"], r["booking_id"]) for r in first if r["booking_key"] <= 10)
    assert [b for _, b in batch0] == list(range(10))

    _run(spark, str(folder), wh, checkpoint)
    assert wh.read(spark, "fact_booking").count() == 14

    _write_file(spark, str(folder), [(i, 2, 2, "2B", None) for i in range(100, 105)], "batch2")
    _run(spark, str(folder), wh, checkpoint)
    rows = wh.read(spark, "fact_booking").collect()
    assert len(rows) == 19

    # The driver stopped after writing the last batch but before committing it.
    commits = sorted((Path(checkpoint.replace("file:", "")) / "commits").glob("[0-9]*"), key=lambda p: int(p.name))
    commits[-1].unlink()
    crc = commits[-1].with_name(f".{commits[-1].name}.crc")
    if crc.exists():
        crc.unlink()
    _run(spark, str(folder), wh, checkpoint)
    rows = wh.read(spark, "fact_booking").collect()
    ids = sorted(r["booking_id"] for r in rows)
    assert ids == sorted(list(range(10)) + [11, 12, 25, 3000] + list(range(100, 105)))
    keys = [r["booking_key"] for r in rows]
    assert len(set(keys)) == len(keys) and min(keys) > 0


def test_flight_log_stream_keeps_repeated_entries(spark, scratch, sf001):
    wh = ParquetWarehouse(f"{scratch}/wh")
    q = ST.flight_log_stream_load(spark, sf001, wh, f"{scratch}/checkpoint", file_glob="flight_log.parquet")
    q.awaitTermination()
    loaded = wh.read(spark, "fact_flight_log")
    source = spark.read.parquet(f"{sf001}/flight_log.parquet")
    assert loaded.count() == source.count()
    assert loaded.drop("flight_log_key").exceptAll(source.select(*loaded.drop("flight_log_key").columns)).count() == 0
