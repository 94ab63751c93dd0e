"""Surrogate keys, schema conformance, appends, chunked and resumed loads."""

from __future__ import annotations

import threading

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flightmart.operators.keys import conform_schema, with_surrogate_key
from flightmart.plans import loads as L
from flightmart.schemas import Column
from flightmart.sources.tables import ParquetSource, range_predicates
from flightmart.sources.warehouse import ParquetWarehouse

BOOKING_SCHEMA = "booking_id bigint, flight_id bigint, passenger_id bigint, seat string, price decimal(10,2)"


def _keys(df, key):
    return sorted(r[key] for r in df.select(key).collect())


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_surrogate_keys_are_dense_and_follow_the_id(spark, scratch, partitions):
    rows = [(i * 7 % 101, f"n{i}") for i in range(101)]
    df = spark.createDataFrame(rows, "id bigint, name string").repartition(partitions)
    keyed = with_surrogate_key(df, "k", ["id"], f"{scratch}/stage", start_after=0).collect()
    assert sorted(r["k"] for r in keyed) == list(range(1, 102))
    assert all(r["k"] == r["id"] + 1 for r in keyed)


def test_surrogate_keys_continue_after_start_and_keep_duplicates_adjacent(spark, scratch):
    # Made-up rows: id 5 appears three times, twice as an exact copy.
    df = spark.createDataFrame([(5, "a"), (5, "a"), (5, "b"), (2, "z"), (9, None)], "id bigint, v string")
    keyed = with_surrogate_key(df, "k", ["id"], f"{scratch}/stage", start_after=100).collect()
    assert sorted(r["k"] for r in keyed) == [101, 102, 103, 104, 105]
    assert {r["k"] for r in keyed if r["id"] == 5} == {102, 103, 104}
    assert [r["k"] for r in keyed if r["id"] == 2] == [101]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=-50, max_value=50), min_size=1, max_size=40), st.integers(0, 1000))
def test_raising_start_shifts_every_key(spark, ids, shift):
    from flightmart.session import work_path

    df = spark.createDataFrame([(i,) for i in ids], "id bigint")
    base = with_surrogate_key(df, "k", ["id"], work_path(spark, "a"), 0)
    moved = with_surrogate_key(df, "k", ["id"], work_path(spark, "b"), shift)
    assert sorted((r["id"], r["k"] + shift) for r in base.collect()) == sorted((r["id"], r["k"]) for r in moved.collect())


def test_conform_schema_fails_naming_the_column(spark):
    df = spark.createDataFrame([("ABC", 1)], "iata string, airline_id bigint")
    cols = (Column("iata", "string", 2), Column("airline_id", "bigint"), Column("country", "string", 50))
    with pytest.raises(Exception, match="column iata"):
        conform_schema(df, cols).collect()
    ok = conform_schema(spark.createDataFrame([("AB", 1)], "iata string, airline_id bigint"), cols)
    assert ok.collect()[0].asDict() == {"iata": "AB", "airline_id": 1, "country": None}


def test_conform_schema_counts_characters_not_bytes(spark):
    df = spark.createDataFrame([("ñé",)], "s string")
    assert conform_schema(df, (Column("s", "string", 2),)).first()[0] == "ñé"


def test_conform_schema_rejects_values_the_type_cannot_hold(spark):
    df = spark.createDataFrame([("123456789.99",)], "salary string")
    with pytest.raises(Exception, match="column salary"):
        conform_schema(df, (Column("salary", "decimal(8,2)"),)).collect()


def test_range_predicates_read_every_row_once(spark):
    df = spark.createDataFrame([(i,) for i in range(1, 551)] + [(None,)], "id bigint")
    preds = range_predicates("id", 1, 100, 16)
    assert len(preds) == 16
    counts = [df.where(p).count() for p in preds]
    assert sum(counts) == 551
    assert counts[-1] > 400
    assert df.where(preds[0]).where("id IS NULL").count() == 1


def test_append_twice_keeps_every_row(spark, scratch):
    wh = ParquetWarehouse(scratch)
    rows = spark.createDataFrame([(1, "a"), (2, None), (3, "c")], "id bigint, v string")
    assert wh.append(rows, "t") == 3
    assert wh.append(rows.select("v", "id"), "t") == 3
    assert sorted((r["id"], r["v"]) for r in wh.load(spark, "t").collect()) == sorted([(1, "a"), (2, None), (3, "c")] * 2)


@pytest.fixture
def booking_dir(spark, scratch):
    """A source folder whose booking table holds ids 0 to 39 (made up for the test)."""
    folder = f"{scratch}/source"
    rows = [(i, i % 3 + 1, i % 5 + 1, f"{i % 30 + 1}A", None) for i in range(40)]
    spark.createDataFrame(rows, BOOKING_SCHEMA).repartition(3).write.parquet(f"{folder}/booking.parquet")
    return folder


def test_chunked_load_does_not_clip_the_last_chunk(spark, scratch, booking_dir):
    wh = ParquetWarehouse(f"{scratch}/wh")
    report = L.load_fact_booking_chunked(spark, ParquetSource(booking_dir), wh, start=0, stop=25, step=10)
    assert [(c.chunk_start, c.chunk_end, c.rows_loaded) for c in report.chunks] == [(0, 10, 10), (10, 20, 10), (20, 30, 10)]
    loaded = wh.read(spark, "fact_booking").collect()
    assert sorted(r["booking_id"] for r in loaded) == list(range(30))
    assert all(r["booking_key"] == r["booking_id"] + 1 for r in loaded)
    assert report.rows_read == {"booking": 40}


def stop_in_chunk(monkeypatch, chunk: int) -> None:
    """Have the write of one chunk fail after half of its rows, once."""
    write = ParquetWarehouse.replace_batch

    def stopping(self, df, table, partition_values):
        if partition_values["load_batch"] != chunk:
            return write(self, df, table, partition_values)
        monkeypatch.setattr(ParquetWarehouse, "replace_batch", write)
        write(self, df.where("booking_id % 2 = 0"), table, partition_values)
        raise RuntimeError("stopped")

    monkeypatch.setattr(ParquetWarehouse, "replace_batch", stopping)


def test_resume_replaces_the_unfinished_chunk_and_skips_finished_ones(spark, scratch, booking_dir, monkeypatch):
    wh = ParquetWarehouse(f"{scratch}/wh")
    source = ParquetSource(booking_dir)
    run_id = L.new_run_id()
    stop_in_chunk(monkeypatch, 10)
    with pytest.raises(RuntimeError, match="stopped"):
        L.load_fact_booking_chunked(spark, source, wh, start=0, stop=25, step=10, run_id=run_id)
    finished = {r["booking_id"]: r["booking_key"] for r in wh.read(spark, "fact_booking").where("booking_id < 10").collect()}
    assert len(finished) == 10 and wh.read(spark, "fact_booking").count() == 15
    report = L.load_fact_booking_chunked(spark, source, wh, run_id=run_id, resume=True)
    rows = wh.read(spark, "fact_booking").collect()
    assert sorted(r["booking_id"] for r in rows) == list(range(30))
    assert finished == {r["booking_id"]: r["booking_key"] for r in rows if r["booking_id"] < 10}
    keys = [r["booking_key"] for r in rows]
    assert len(set(keys)) == len(keys) and min(keys) > 0
    assert [c.rows_loaded for c in report.chunks] == [10, 10, 10]
    L.load_fact_booking_chunked(spark, source, wh, start=0, stop=25, step=10, run_id=run_id, resume=True)
    assert wh.read(spark, "fact_booking").count() == 30
    with pytest.raises(ValueError, match="step 10"):
        L.load_fact_booking_chunked(spark, source, wh, step=5, run_id=run_id, resume=True)
    with pytest.raises(ValueError, match="has begun"):
        L.load_fact_booking_chunked(spark, source, wh, run_id="another", resume=True)


def test_rerun_appends_again_with_continued_keys(spark, scratch, sf001):
    wh = ParquetWarehouse(f"{scratch}/wh")
    first = L.run_load(spark, "load_dim_employee", ParquetSource(sf001), wh)
    second = L.run_load(spark, "load_dim_employee", ParquetSource(sf001), wh)
    rows = wh.read(spark, "dim_employee").collect()
    n = first.rows_loaded
    assert second.rows_loaded == n and len(rows) == 2 * n
    assert sorted(r["employee_key"] for r in rows) == list(range(1, 2 * n + 1))
    firsts = {r["employee_id"]: r["employee_key"] for r in rows if r["employee_key"] <= n}
    assert sorted(firsts, key=firsts.get) == sorted(firsts)


def test_load_stops_when_a_source_column_is_missing(spark, scratch):
    folder = f"{scratch}/source"
    spark.createDataFrame([(1, "A")], "employee_id bigint, firstname string").write.parquet(f"{folder}/employee.parquet")
    with pytest.raises(ValueError, match="lastname"):
        L.run_load(spark, "load_dim_employee", ParquetSource(folder), ParquetWarehouse(f"{scratch}/wh"))


def test_flight_log_copies_are_all_loaded(spark, scratch, sf001):
    wh = ParquetWarehouse(f"{scratch}/wh")
    report = L.run_load(spark, "load_fact_flight_log", ParquetSource(sf001), wh)
    rows = wh.read(spark, "fact_flight_log")
    assert rows.count() == report.rows_read["flight_log"] == report.rows_loaded
    assert _keys(rows, "flight_log_key") == list(range(1, report.rows_loaded + 1))


def test_range_read_options_accept_zero_bounds():
    from flightmart.sources.tables import range_read_options

    assert range_read_options("booking_id", 0, 10_000_000, 16) == {
        "partitionColumn": "booking_id",
        "lowerBound": "0",
        "upperBound": "10000000",
        "numPartitions": "16",
    }
    with pytest.raises(ValueError):
        range_read_options("booking_id", 5, 5, 16)
    with pytest.raises(ValueError):
        range_read_options("booking_id", None, 5, 16)


def test_parquet_range_reads_return_every_row(spark, booking_dir):
    source = ParquetSource(booking_dir)
    assert source.read_ranges(spark, "booking", "booking_id", 1, 10, 16).count() == 40
    assert source.read_ranges(spark, "booking", "booking_id", 0, 10_000_000, 16).count() == 40


def test_hot_ids_and_copy_groups_are_spread_over_partitions(spark, scratch):
    from flightmart.operators.keys import ranked_rows, stored_row_position

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        # Made-up rows: id 7 holds a third of them with distinct values.
        rows = [(7, f"v{i}") for i in range(3000)] + [(i, "x") for i in range(1000, 7000)]
        hot = spark.createDataFrame(rows, "id bigint, v string").repartition(4)
        keyed, n = ranked_rows(hot, "k", ["id"], f"{scratch}/hot")
        parts = spark.read.parquet(f"{scratch}/hot").where("id = 7").select("_fm_part").distinct().count()
        assert n == 9000 and parts >= 3
        sevens = sorted(r["k"] for r in keyed.where("id = 7").collect())
        assert sevens == list(range(sevens[0], sevens[0] + 3000))

        # Made-up copies: one row stored 3000 times in a file, among 6000 others.
        copies = [(7, "same")] * 3000 + [(i, "x") for i in range(1000, 7000)]
        spark.createDataFrame(copies, "id bigint, v string").repartition(4).write.parquet(f"{scratch}/copies_src")
        stored = spark.read.parquet(f"{scratch}/copies_src")
        salted = stored.withColumn("_fm_salt", stored_row_position(stored))
        keyed, n = ranked_rows(salted, "k", ["id"], f"{scratch}/copies", salt="_fm_salt")
        parts = spark.read.parquet(f"{scratch}/copies").where("id = 7").select("_fm_part").distinct().count()
        assert n == 9000 and parts >= 3
        assert sorted(r["k"] for r in keyed.collect()) == list(range(1, 9001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_next_key_uses_the_ledger_and_still_sees_unrecorded_rows(spark, scratch, sf001):
    wh = ParquetWarehouse(f"{scratch}/wh")
    report = L.run_load(spark, "load_dim_employee", ParquetSource(sf001), wh)
    assert L.next_key(spark, wh, "dim_employee") == report.rows_loaded
    # Rows appended without a ledger entry, as by a load stopped before recording itself.
    extra = wh.read(spark, "dim_employee").limit(2).withColumn("employee_key", F.col("employee_key") + 1000)
    wh.append(extra, "dim_employee")
    top = wh.read(spark, "dim_employee").agg(F.max("employee_key")).first()[0]
    assert L.next_key(spark, wh, "dim_employee") == top
    second = L.run_load(spark, "load_dim_employee", ParquetSource(sf001), wh)
    keys = [r[0] for r in wh.read(spark, "dim_employee").select("employee_key").collect()]
    assert len(keys) == len(set(keys)) == 2 * report.rows_loaded + 2
    assert min(k for k in keys if k > top) == top + 1 and second.rows_loaded == report.rows_loaded


@pytest.mark.parametrize("load", ["new", "build"])
def test_booking_chunks_are_written_side_by_side(spark, scratch, booking_dir, monkeypatch, load):
    wh, source, both = ParquetWarehouse(f"{scratch}/wh"), ParquetSource(booking_dir), threading.Barrier(2)
    write = ParquetWarehouse.replace_batch

    def meeting(self, df, table, partition_values):
        # A chunk's write opens only its own files.
        assert "PartitionFilters: [isnotnull(_fm_chunk" in df._jdf.queryExecution().toString()
        both.wait(60)
        return write(self, df, table, partition_values)

    monkeypatch.setattr(ParquetWarehouse, "replace_batch", meeting)
    if load == "new":
        report = L.load_new_bookings(spark, source, wh, step=10)
    else:
        report = L.build_warehouse(spark, source, wh, [L.BOOKING_JOB], bookings={"start": 0, "stop": 40, "step": 10})[0]
    assert [(c.chunk_start, c.rows_loaded) for c in report.chunks] == [(0, 10), (10, 10), (20, 10), (30, 10)] and not both.broken
    assert {(r.booking_key, r.booking_id) for r in wh.read(spark, "fact_booking").collect()} == {(i + 1, i) for i in range(40)}


def test_rows_are_counted_per_folder_while_they_are_numbered(spark, scratch):
    from flightmart.operators.keys import ranked_rows

    # Made-up rows: every id twice, in folders of ten ids.
    rows = spark.range(50).selectExpr("id div 2 AS id", "id AS v", "id div 20 * 10 AS tens").repartition(3)
    keyed, counts = ranked_rows(rows, "k", ["id"], f"{scratch}/tens", 5, folders="tens")
    assert counts == {0: 20, 10: 20, 20: 10}
    assert {(r.k, r.v) for r in keyed.collect()} == {(i + 6, i) for i in range(50)}
    assert ranked_rows(rows.where("id < 0"), "k", ["id"], f"{scratch}/none", folders="tens")[1] == {}


def test_repeated_bookings_are_all_loaded_in_id_order(spark, scratch):
    columns = ("id div 2 - 5 AS booking_id", "id AS flight_id", "1L AS passenger_id", "CAST(NULL AS string) AS seat", "CAST(5 AS decimal(10,2)) AS price")
    spark.range(40).selectExpr(*columns).repartition(3).write.parquet(f"{scratch}/in/booking.parquet")
    wh = ParquetWarehouse(f"{scratch}/wh")
    report = L.load_new_bookings(spark, ParquetSource(f"{scratch}/in"), wh, step=7)
    assert [(c.chunk_start, c.rows_loaded) for c in report.chunks] == [(-7, 10), (0, 14), (7, 14), (14, 2)]
    assert {(r.booking_key, r.flight_id) for r in wh.read(spark, "fact_booking").collect()} == {(i + 1, i) for i in range(40)}
