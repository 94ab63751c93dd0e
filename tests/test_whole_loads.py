"""Loads take every row of any stored table, and fail by column name."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from flightmart.__main__ import main
from flightmart.operators import model, reports
from flightmart.operators.quality import RELATIONS, referential_integrity_report
from flightmart.plans import catalog
from flightmart.plans import loads as L
from flightmart.sources.tables import ParquetSource, with_declared_types
from flightmart.sources.warehouse import JdbcWarehouse, ParquetWarehouse

BOOKING = "booking_id bigint, flight_id bigint, passenger_id bigint, seat string, price decimal(10,2)"


def copied_tables(spark, folder: str, target: str, **replaced) -> str:
    """The source tables of ``folder`` written as folders of part files, some replaced."""
    tables = {t for job in L.LOAD_JOBS.values() for t in job.sources} | {"booking"}
    for table in tables:
        rows = replaced.get(table, spark.read.parquet(f"{folder}/{table}.parquet"))
        rows.repartition(3).write.parquet(f"{target}/{table}.parquet")
    return target


def test_build_loads_bookings_of_any_id(spark, scratch, sf001):
    far = spark.createDataFrame([(i, 1, 1, "1A", None) for i in (3, 56_000_001, 910_000_000)], BOOKING)
    folder = copied_tables(spark, sf001, f"{scratch}/source", booking=far)
    main(["build", "--source", folder, "--warehouse", f"{scratch}/wh", "--step", "500000000"])
    loaded = ParquetWarehouse(f"{scratch}/wh").read(spark, "fact_booking")
    assert sorted(r.booking_id for r in loaded.collect()) == [3, 56_000_001, 910_000_000]


def test_streams_and_empty_loads_of_tables_stored_as_folders(spark, scratch, sf001):
    far = spark.createDataFrame([(3, 1, 1, "1A", None), (4, 1, 1, None, None)], BOOKING)
    folder = copied_tables(spark, sf001, f"{scratch}/source", booking=far)
    assert sorted(r.booking_id for r in catalog.booking_stream_load(spark, folder).collect()) == [3, 4]
    assert catalog.load_fact_booking_chunked(spark, folder).collect() == []


def test_every_build_runs_all_loads(spark, sf001):
    catalog.load_fact_flight(spark, sf001)
    assert [catalog.build_warehouse(spark, sf001).count() for _ in range(2)] == [8, 8]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_a_value_that_does_not_fit_fails_by_name(spark, ansi):
    rows = spark.createDataFrame([(1,)], "employee_id bigint").select(
        "employee_id", *[F.lit(None).cast("string").alias(c) for c in ("firstname", "lastname", "birthdate", "sex", "department", "city", "country")],
        F.lit("12345678.90").cast("decimal(12,2)").alias("salary"),
    )
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        with pytest.raises(Exception, match="column salary"):
            with_declared_types(rows, "employee").collect()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_the_label_does_not_choose_the_test_rows(spark, scratch, sf001):
    rows = catalog.fill_missing(spark, sf001)
    flipped = rows.withColumn("is_delayed", 1 - F.col("is_delayed"))
    held_out = [
        {r.flight_id for r in model.train_test_split(df, f"{scratch}/{i}").where("split = 'test'").collect()}
        for i, df in enumerate((rows, flipped))
    ]
    assert held_out[0] and held_out[0] == held_out[1]


def test_a_chunk_write_reads_only_its_ids(spark, scratch, sf001, capsys):
    booking = ParquetSource(sf001).read(spark, "booking")
    keyed, _ = L._keyed_chunks(spark, booking, [(55_000_000, 56_000_000)], 55_000_000, 1_000_000, 0, f"{scratch}/stage")
    capsys.readouterr()
    keyed.where("booking_id >= 55000010 AND booking_id < 55000020").explain("formatted")
    assert "GreaterThanOrEqual(booking_id,55000010)" in capsys.readouterr().out


def test_change_kinds_count_each_entry_once(spark):
    day = dt.datetime(2026, 3, 9, 8)
    pairs = ("flightno", "from", "to", "departure", "arrival", "airplane_id", "airline_id")
    kinds = dict(flightno="string", departure="timestamp_ntz", arrival="timestamp_ntz")
    schema = "flight_log_id bigint, log_date timestamp_ntz, " + ", ".join(
        f"`{p}_{side}` {kinds.get(p, 'bigint')}" for p in pairs for side in ("old", "new")
    )
    entry = lambda i, at=day, **new: (i, at, *[v for p in pairs for v in (None, new.get(p))])
    rows = [entry(1, to=5), entry(1, to=5), entry(2, flightno="A1", airline_id=3, arrival=day), entry(3), entry(4, **{"from": 2})]
    found = reports.flight_log_change_kinds(spark.createDataFrame(rows + [entry(5, day.replace(month=4), airplane_id=1)], schema))
    march, april = dt.date(2026, 3, 1), dt.date(2026, 4, 1)
    assert {tuple(r) for r in found.collect()} == {
        (march, "destination", 1), (march, "carrier", 1), (march, "times", 1), (april, "airplane", 1)
    }


def test_orphans_by_hand(spark):
    child = spark.createDataFrame([(1, "a"), (7, "a"), (7, None), (8, "b"), (None, "b")], "ref bigint, code string")
    parent = spark.createDataFrame([(1,), (1,)], "id bigint")
    codes = spark.createDataFrame([("a",), ("b",), (None,)], "code string")
    relations = (("child", "ref", "parent", "id"), ("child", "code", "codes", "code"))
    found = referential_integrity_report({"child": child, "parent": parent, "codes": codes}, relations)
    assert {tuple(r) for r in found.collect()} == {("child", "ref", "parent", 3, 2), ("child", "code", "codes", 0, 0)}
    assert len(RELATIONS) == 21


def test_integrity_scans_each_table_once_per_side(spark, sf001, capsys):
    catalog.referential_integrity_report(spark, sf001).explain("formatted")
    scans = re.findall(r"^\(\d+\) Scan parquet", capsys.readouterr().out, re.M)
    # Seven child tables and seven parent tables; airport_geo, booking, flight_log and passengerdetails are only children.
    assert len(scans) <= 14


def test_database_batches_append_and_refuse_leftovers(spark, monkeypatch):
    booking = spark.createDataFrame([(1, 5, 1, 1, "1A", None)], "booking_key bigint, " + BOOKING)
    calls = []
    monkeypatch.setattr(JdbcWarehouse, "append", lambda self, df, table, values=None: calls.append(table) or df.count())
    monkeypatch.setattr(JdbcWarehouse, "exists", lambda self, spark, table: True)
    monkeypatch.setattr(JdbcWarehouse, "load", lambda self, spark, table: booking)
    target = JdbcWarehouse("jdbc:none")
    assert target.replace_batch(booking, "fact_booking", {"load_batch": 0, "resumed": False}) == 1
    with pytest.raises(RuntimeError, match="booking_id 5 to 5"):
        target.replace_batch(booking, "fact_booking", {"load_batch": 0, "resumed": True})
    assert calls == ["fact_booking"]
