"""Physical plans: pushdown, pruning, broadcast of small sides, no Python in the hot path."""

from __future__ import annotations

from flightmart.operators import enrich as E
from flightmart.operators import model as M
from flightmart.operators import transforms as T
from flightmart.plans import catalog
from flightmart.sources.tables import ParquetSource


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_booking_range_reaches_the_scan(spark, sf001, capsys):
    booking = ParquetSource(sf001).read(spark, "booking")
    plan = _plan(T.booking_range(booking, 55_000_000, 56_000_000), capsys)
    assert "GreaterThanOrEqual(booking_id,55000000)" in plan
    assert "LessThan(booking_id,56000000)" in plan


def test_hour_query_reads_two_columns(spark, sf001, capsys):
    plan = _plan(catalog.departure_hour(spark, sf001), capsys)
    assert "ReadSchema: struct<flight_id:bigint,departure:timestamp_ntz>" in plan


def test_analysis_joins_broadcast_dimensions_without_python(spark, sf001, capsys):
    src = ParquetSource(sf001)
    facts = T.fact_flight(src.read(spark, "flight"), src.read(spark, "flightschedule"))
    airports = T.dim_airport(src.read(spark, "airport"), src.read(spark, "airport_geo"))
    airlines = T.dim_airline(src.read(spark, "airline"), src.read(spark, "airport"), src.read(spark, "airport_geo"))
    features = E.flight_delay_features(facts, airports, airlines, "airline_id")
    plan = _plan(features, capsys)
    assert plan.count("BroadcastHashJoin") >= 4
    assert "SortMergeJoin" not in plan
    assert "EvalPython" not in plan


def test_scoring_is_a_plain_expression(spark, capsys):
    rows = [(i, i % 24, i % 7, float(i), i % 5, i % 3, i % 2) for i in range(50)]
    df = spark.createDataFrame(rows, "flight_id bigint, departure_hour int, weekday int, duration_minutes double, from_airport_id bigint, to_airport_id bigint, is_delayed int")
    plan = _plan(M.predict(M.fit_delay_model(df), df), capsys)
    assert "EvalPython" not in plan and "UDF" not in plan


def test_passenger_dimension_is_not_forced_to_broadcast(spark, sf001, capsys):
    # Both sides grow with the data: without Spark's own size-based choice the join shuffles.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(catalog.dim_passenger(spark, sf001), capsys)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan
    assert "hashpartitioning(passenger_id" in plan


def test_broadcast_only_within_the_byte_bound(spark, capsys):
    from flightmart.operators.sizing import bounded_broadcast

    big = spark.range(100).withColumnRenamed("id", "k")
    small = spark.range(10).withColumnRenamed("id", "k")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = _plan(big.join(bounded_broadcast(small, max_bytes=240), "k"), capsys)
        refused = _plan(big.join(bounded_broadcast(small, max_bytes=239), "k"), capsys)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in kept
    assert "BroadcastHashJoin" not in refused and "SortMergeJoin" in refused
