"""What airline, origin, destination and hour each add to arrival delays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.sources.staging import staged

FACTORS = {"airline": "airline_id", "origin": "from", "destination": "to", "hour": "scheduled_hour"}
# The penalty keeps every error in the effects within a few times what is left of the equations.
_LEFT_OVER = 1e-5
_MOST_STEPS = 2000
_RESULT = "factor string, level bigint, flights bigint, effect_minutes double"


def _arrays(rows: Iterable) -> Iterator[tuple]:
    """A partition's cells as arrays: positions of their levels, flights and delays."""
    cells = np.array([tuple(r) for r in rows], dtype=float)
    if len(cells):
        yield cells[:, :-2].astype(np.int64), cells[:, -2], cells[:, -1]


def _per_level(at: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sums of the cells' values for each level, and over all cells in the last place."""
    sums = sum(np.bincount(column, values, size) for column in at.T)
    sums[-1] = values.sum()
    return sums


def _solve(cells, size: int) -> np.ndarray:
    """Effects and, last, the base: conjugate gradients, scaled by the flights of each level.

    Each step is one pass over the cells, which stay where they are; only one number
    per level travels.
    """
    total = lambda values: cells.map(values).treeReduce(np.add)
    weights = total(lambda c: _per_level(c[0], c[1], size))
    mean = total(lambda c: np.dot(c[1], c[2])) / weights[-1]
    penalty = np.ones(size)
    penalty[-1] = 0
    scale = weights + penalty
    found = np.zeros(size)
    left = total(lambda c: _per_level(c[0], c[1] * (c[2] - mean), size))
    step = left / scale
    size_left = left @ step
    for _ in range(_MOST_STEPS):
        if np.linalg.norm(left) <= _LEFT_OVER:
            found[-1] += mean
            return found
        along = total(lambda c, p=step: _per_level(c[0], c[1] * (p[c[0]].sum(axis=1) + p[-1]), size)) + penalty * step
        length = size_left / (step @ along)
        found += length * step
        left = left - length * along
        before, size_left = size_left, left @ (left / scale)
        step = left / scale + size_left / before * step
    raise RuntimeError("the delay effects did not settle")


def delay_effects(matched: DataFrame) -> DataFrame:
    """A base delay and the minutes that each airline, origin, destination and scheduled hour adds to it.

    ``matched`` comes from :func:`~flightmart.operators.timetable.match_flights_to_timetable`.
    Base and effects minimise the squared errors over all flights with a known delay
    plus the squares of all effects, which keeps rare levels near zero. Returns
    ``factor``, ``level``, ``flights`` and ``effect_minutes``; the factor ``base``
    has no level.

    Flights that agree in all four factors are fitted as one weighted row, a cell.
    """
    known = matched.where(F.col("arrival_delay_minutes").isNotNull()).withColumn("scheduled_hour", F.hour("scheduled_departure"))
    levels = [F.coalesce(F.col(column).cast("string"), F.lit("")).alias(factor) for factor, column in FACTORS.items()]
    cells = staged(known.groupBy(*levels).agg(F.count("*").alias("flights"), F.avg("arrival_delay_minutes").alias("delay")), "delay-cells")
    if cells.isEmpty():
        return cells.sparkSession.createDataFrame([], _RESULT)
    factors = list(FACTORS)
    indexer = StringIndexer(inputCols=factors, outputCols=[f"{f}_at" for f in factors], stringOrderType="alphabetAsc").fit(cells)
    names = [(factor, level) for factor, own in zip(factors, indexer.labelsArray) for level in own]
    starts = np.cumsum([0, *[len(own) for own in indexer.labelsArray]]).tolist()
    positions = [(F.col(f"{f}_at") + start).alias(f"{f}_at") for f, start in zip(factors, starts)]
    arrays = indexer.transform(cells).select(*positions, "flights", "delay").rdd.mapPartitions(_arrays).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        solved = _solve(arrays, len(names) + 1)
    finally:
        arrays.unpersist()
    effects = [(f, level, float(effect)) for (f, level), effect in zip([*names, ("base", "")], solved)]
    found = cells.sparkSession.createDataFrame(effects, "factor string, level string, effect_minutes double")
    at = lambda factor, level: F.struct(F.lit(factor).alias("factor"), level.alias("level"))
    each = F.explode(F.array(at("base", F.lit("")), *[at(f, F.col(f)) for f in factors]))
    counts = cells.select(each.alias("at"), "flights").groupBy("at.factor", "at.level").agg(F.sum("flights").alias("flights"))
    return found.join(counts, ["factor", "level"]).select("factor", F.expr("nullif(level, '')").cast("bigint").alias("level"), "flights", "effect_minutes")
