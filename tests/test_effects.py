"""Delay effects against the normal equations solved in numpy."""

from __future__ import annotations

import numpy as np

from flightmart.operators import effects
from flightmart.operators.timetable import match_flights_to_timetable
from flightmart.sources.tables import ParquetSource


def test_effects_solve_the_penalised_least_squares(spark, sf01):
    tables = [ParquetSource(sf01).read(spark, t) for t in ("flight", "flightschedule")]
    matched = match_flights_to_timetable(*tables)
    rows = matched.where("arrival_delay_minutes is not null").selectExpr(
        "airline_id", "`from`", "`to`", "hour(scheduled_departure)", "arrival_delay_minutes").collect()
    levels = sorted({(k, r[k]) for r in rows for k in range(4)})
    at = {level: i + 1 for i, level in enumerate(levels)}
    x = np.zeros((len(rows), len(levels) + 1))
    x[:, 0] = 1
    for i, r in enumerate(rows):
        x[i, [at[k, r[k]] for k in range(4)]] = 1
    penalty = np.eye(len(levels) + 1)
    penalty[0, 0] = 0
    exact = np.linalg.solve(x.T @ x + penalty, x.T @ np.array([r[4] for r in rows]))
    found = effects.delay_effects(matched).collect()
    assert len(found) == len(exact)
    order = list(effects.FACTORS)
    for r in found:
        column = 0 if r.factor == "base" else at[order.index(r.factor), r.level]
        assert abs(r.effect_minutes - exact[column]) <= max(0.001, 0.001 * abs(exact[column])) / 2, (r, exact[column])
        assert r.flights == x[:, column].sum()


def test_effects_of_few_and_equal_delays(spark):
    schema = "airline_id bigint, `from` bigint, `to` bigint, scheduled_departure timestamp_ntz, arrival_delay_minutes double"
    empty = spark.createDataFrame([], schema)
    assert effects.delay_effects(empty).collect() == []
    one = spark.sql("select 1L airline_id, 2L `from`, 3L `to`, timestamp_ntz'2026-01-01 05:00' scheduled_departure, 7.5D arrival_delay_minutes")
    found = {r.factor: (r.level, r.flights, round(r.effect_minutes, 6)) for r in effects.delay_effects(one.union(one)).collect()}
    assert found == {"base": (None, 2, 7.5), "airline": (1, 2, 0), "origin": (2, 2, 0), "destination": (3, 2, 0), "hour": (5, 2, 0)}


def test_effects_settle_in_few_passes(spark, sf01):
    tables = [ParquetSource(sf01).read(spark, t) for t in ("flight", "flightschedule")]
    matched = match_flights_to_timetable(*tables)
    spark.sparkContext.setJobGroup("delay-effects", "passes over the flights")
    try:
        effects.delay_effects(matched)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("delay-effects")) < 120
