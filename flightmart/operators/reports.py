"""Delay summaries and distributions over the per-flight analysis frame.

Means are grouped aggregations with map-side partial aggregation, so a hot
group (a hub route, a big airline) costs no skew. Distribution reports first
take a handful of global scalars (count, extremes, deviation) and then bin or
evaluate every value in one distributed pass; only fixed-size results (50 bins,
200 grid points, 7 quantiles) are ever gathered.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightmart.operators.sizing import bounded_broadcast

DELAY = "delay_minutes"
MEAN = "avg_delay_minutes"


def mean_delay() -> Column:
    """The mean delay in minutes, the same in whatever order rows are added.

    Whole microseconds are summed and divided once, so equal means are equal numbers.
    """
    micros = F.round(F.col(DELAY) * F.lit(60_000_000.0)).cast("decimal(19,0)")
    return F.try_divide(F.sum(micros).cast("double"), F.count(DELAY) * F.lit(60_000_000.0))


def mean_delay_by(features: DataFrame, key: str, ordered: bool = False) -> DataFrame:
    """Mean of the non-NULL delays per non-NULL ``key``; early arrivals count negative.

    A group whose delays are all NULL still appears, with a NULL mean.
    """
    out = (
        features.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(mean_delay().alias(MEAN))
    )
    return out.orderBy(key) if ordered else out


def delay_by_route(features: DataFrame) -> DataFrame:
    """Mean delay per directed city-pair route."""
    return mean_delay_by(features, "route")


def delay_by_weekday(features: DataFrame) -> DataFrame:
    """Mean delay per departure weekday (Monday 0), in weekday order."""
    return mean_delay_by(features, "weekday", ordered=True)


def delay_by_airline(features: DataFrame) -> DataFrame:
    """Mean delay per airline name; carriers sharing a name form one group."""
    return mean_delay_by(features, "airlinename")


def delay_by_hour(features: DataFrame) -> DataFrame:
    """Mean delay per departure hour, in hour order."""
    return mean_delay_by(features, "departure_hour", ordered=True)


def _ranked(df: DataFrame, label: str) -> DataFrame:
    order = [F.col(MEAN).desc_nulls_last(), F.col(label).asc()]
    # Ranks a small, already aggregated table (one row per group or the top k).
    return df.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), label, MEAN).orderBy("rank")


def top_delayed_routes(by_route: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` routes with the highest mean delay; NULL means last, ties by route."""
    top = by_route.orderBy(F.col(MEAN).desc_nulls_last(), F.col("route").asc()).limit(n)
    return _ranked(top, "route")


def airline_delay_ranking(by_airline: DataFrame) -> DataFrame:
    """Every airline name by mean delay, highest first; NULL means last, ties by name."""
    return _ranked(by_airline, "airlinename")


def _delay_values(features: DataFrame) -> DataFrame:
    return features.where(F.col(DELAY).isNotNull()).select(F.col(DELAY).cast("double").alias("d"))


HISTOGRAM_SCHEMA = "bin int, lower double, upper double, count bigint"


def delay_histogram(features: DataFrame, bins: int = 50) -> DataFrame:
    """Counts of delays in ``bins`` equal-width bins over the observed range.

    Value ``v`` falls in bin ``min(bins, 1 + floor(bins * (v - lo) / (hi - lo)))``,
    computed exactly on whole microseconds, so the maximum lands in the last
    bin and a value on an inner edge in the upper bin. A single distinct value
    gets the range widened by half a minute each way. Empty bins count 0.
    """
    spark = features.sparkSession
    values = _delay_values(features).select(
        "d", F.round(F.col("d") * F.lit(60_000_000.0)).cast("bigint").alias("us")
    )
    stats = values.agg(F.count(F.lit(1)).alias("n"), F.min("us").alias("lo"), F.max("us").alias("hi")).first()
    if not stats["n"]:
        return spark.createDataFrame([], HISTOGRAM_SCHEMA)
    lo_us, hi_us = int(stats["lo"]), int(stats["hi"])
    if lo_us == hi_us:
        lo_us, hi_us = lo_us - 30_000_000, hi_us + 30_000_000
    width_us = hi_us - lo_us
    lo, hi = lo_us / 60_000_000.0, hi_us / 60_000_000.0
    bin_of = F.least(
        F.lit(bins).cast("bigint"),
        F.lit(1) + F.expr(f"({bins} * (us - ({lo_us}))) div {width_us}"),
    ).cast("int")
    counts = values.groupBy(bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (
        grid.join(F.broadcast(counts), "bin", "left")
        .select(
            "bin",
            (F.lit(lo) + (F.col("bin") - 1) * F.lit(hi - lo) / F.lit(float(bins))).alias("lower"),
            (F.lit(lo) + F.col("bin") * F.lit(hi - lo) / F.lit(float(bins))).alias("upper"),
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        )
        .orderBy("bin")
    )


DENSITY_SCHEMA = "point int, x double, density double, scaled_count double"


def delay_density(features: DataFrame, points: int = 200, bins: int = 50) -> DataFrame:
    """Gaussian kernel density of delays at ``points`` evenly spaced grid points.

    Bandwidth ``h = s * n^(-1/5)`` (Scott's rule, ``s`` the sample standard
    deviation). ``scaled_count`` rescales the density to the counts of a
    ``bins``-bin histogram. No rows for fewer than two values or zero spread.
    Equal delays are weighted once by their count, then each distinct value
    contributes to every grid point inside one aggregation.
    """
    spark = features.sparkSession
    values = _delay_values(features)
    stats = values.agg(
        F.count(F.lit(1)).alias("n"),
        F.stddev_samp("d").alias("s"),
        F.min("d").alias("lo"),
        F.max("d").alias("hi"),
    ).first()
    n, s = stats["n"], stats["s"]
    if not n or n < 2 or s is None or s == 0 or math.isnan(s):
        return spark.createDataFrame([], DENSITY_SCHEMA)
    lo, hi = float(stats["lo"]), float(stats["hi"])
    h = float(s) * n ** (-0.2)
    step = (hi - lo) / (points - 1)
    weighted = values.groupBy("d").agg(F.count(F.lit(1)).cast("double").alias("w"))
    kernels = F.transform(
        F.sequence(F.lit(0), F.lit(points - 1)),
        lambda j: F.col("w") * F.exp(F.lit(-0.5) * F.pow((F.lit(lo) + j * F.lit(step) - F.col("d")) / F.lit(h), 2)),
    )
    sums = (
        weighted.select(F.posexplode(kernels).alias("point", "k"))
        .groupBy("point")
        .agg(F.sum("k").alias("k"))
    )
    norm = n * h * math.sqrt(2 * math.pi)
    return sums.select(
        F.col("point").cast("int").alias("point"),
        (F.lit(lo) + F.col("point") * F.lit(step)).alias("x"),
        (F.col("k") / F.lit(norm)).alias("density"),
        (F.col("k") / F.lit(norm) * F.lit(n * (hi - lo) / bins)).alias("scaled_count"),
    ).orderBy("point")


DEFAULT_QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def delay_percentiles(
    features: DataFrame, quantiles=DEFAULT_QUANTILES, accuracy: int = 10_000
) -> DataFrame:
    """Approximate delay quantiles (rank error at most ``n / accuracy``), one row each."""
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    summary = _delay_values(features).agg(F.percentile_approx("d", qs, accuracy).alias("v"))
    return (
        summary.where(F.col("v").isNotNull())
        .select(F.arrays_zip(qs.alias("quantile"), F.col("v").alias("delay_minutes")).alias("z"))
        .select(F.explode("z").alias("z"))
        .select(F.col("z.quantile").alias("quantile"), F.col("z.delay_minutes").cast("double").alias("delay_minutes"))
        .orderBy("quantile")
    )


def delay_by_origin_airport(features: DataFrame) -> DataFrame:
    """Per origin airport: analysis rows, mean delay and the share of rows labelled delayed.

    Rows without an origin airport id are left out; a mean over only NULL
    delays is NULL.
    """
    return (
        features.where(F.col("from_airport_id").isNotNull())
        .groupBy("from_airport_id")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            mean_delay().alias(MEAN),
            F.avg(F.col("is_delayed").cast("double")).alias("delayed_share"),
        )
    )


def flight_load_factor(booking: DataFrame, flight: DataFrame, airplane: DataFrame) -> DataFrame:
    """Seats booked per flight against its airplane's capacity.

    Bookings are counted per flight first (map-side partial aggregation, so a
    popular flight costs no skew) and then joined to the flights; every flight
    appears, with 0 bookings when it has none. ``load_factor`` is bookings over
    capacity, NULL when the airplane or its capacity is unknown or zero.
    Bookings naming an absent flight are not counted.
    """
    per_flight = booking.groupBy("flight_id").agg(F.count(F.lit(1)).alias("bookings"))
    planes = bounded_broadcast(airplane.select("airplane_id", "capacity"))
    joined = (
        flight.select("flight_id", "airplane_id")
        .join(per_flight, "flight_id", "left")
        .join(planes, "airplane_id", "left")
    )
    bookings = F.coalesce(F.col("bookings"), F.lit(0)).cast("bigint")
    return joined.select(
        "flight_id",
        "airplane_id",
        "capacity",
        bookings.alias("bookings"),
        F.try_divide(bookings.cast("double"), F.when(F.col("capacity") > 0, F.col("capacity").cast("double"))).alias(
            "load_factor"
        ),
    )


def route_on_time_rate(features: DataFrame) -> DataFrame:
    """Per route: rows with a known delay, and the share of them arriving within 15 minutes.

    Rows without a route are left out; a route whose delays are all unknown
    has 0 timed rows and a NULL share.
    """
    known = F.col(DELAY).isNotNull()
    on_time = known & (F.col(DELAY) <= F.lit(15))
    return (
        features.where(F.col("route").isNotNull())
        .groupBy("route")
        .agg(
            F.count(F.when(known, F.lit(1))).cast("bigint").alias("timed_rows"),
            F.count(F.when(on_time, F.lit(1))).cast("bigint").alias("on_time_rows"),
        )
        .select(
            "route",
            "timed_rows",
            F.try_divide(F.col("on_time_rows").cast("double"), F.col("timed_rows").cast("double")).alias(
                "on_time_share"
            ),
        )
    )


def delay_by_route_month(features: DataFrame) -> DataFrame:
    """Mean delay per route and departure month (first day of the month), in that order.

    Rows without a route or a departure are left out; a group whose delays are
    all unknown has a NULL mean.
    """
    month = F.trunc(F.col("departure").cast("date"), "month").alias("month")
    return (
        features.where(F.col("route").isNotNull() & F.col("departure").isNotNull())
        .groupBy("route", month)
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"), mean_delay().alias(MEAN))
    )


def flight_log_change_kinds(flight_log: DataFrame) -> DataFrame:
    """Change-log entries per month and kind of change: ``month``, ``kind``, ``entries``.

    Copies of an entry (equal ``flight_log_id``) count once. An entry counts under
    every kind it changes; NULL differs from any value, but not from NULL.
    """
    changed = lambda *names: reduce(
        Column.__or__, [~F.col(f"{n}_old").eqNullSafe(F.col(f"{n}_new")) for n in names]
    )
    kinds = {
        "times": changed("departure", "arrival"),
        "airplane": changed("airplane_id"),
        "destination": changed("to"),
        "carrier": changed("airline_id", "flightno"),
    }
    marked = F.array_compact(F.array(*[F.when(condition, F.lit(kind)) for kind, condition in kinds.items()]))
    entries = flight_log.select("flight_log_id", F.trunc("log_date", "month").alias("month"), marked.alias("kinds"))
    return (
        entries.dropDuplicates(["flight_log_id"])
        .select("month", F.explode("kinds").alias("kind"))
        .groupBy("month", "kind")
        .agg(F.count(F.lit(1)).alias("entries"))
    )


def booking_revenue_report(booking: DataFrame, flight: DataFrame, airline: DataFrame) -> DataFrame:
    """Bookings and revenue per airline and departure month, with subtotals per airline and a total.

    ``level`` tells 'month', 'airline' and 'total' rows apart; bookings of unknown
    flights or months form groups of their own. Bookings are summed per flight
    before the join, so popular flights cost no skew.
    """
    per_flight = booking.groupBy("flight_id").agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("paid"))
    month = F.trunc("departure", "month").alias("month")
    sums = (
        per_flight.join(flight.select("flight_id", "airline_id", month), "flight_id", "left")
        .rollup("airline_id", "month")
        .agg(F.grouping_id().alias("depth"), F.sum("n").alias("bookings"), F.sum("paid").alias("revenue"))
    )
    level = F.when(F.col("depth") == 0, "month").when(F.col("depth") == 1, "airline").otherwise("total")
    return sums.join(bounded_broadcast(airline.select("airline_id", "airlinename")), "airline_id", "left").select(
        level.alias("level"),
        "airline_id",
        "month",
        "airlinename",
        "bookings",
        F.coalesce("revenue", F.lit(0)).cast("decimal(20,2)").alias("revenue"),
    )


#: A flight's plan in the change log, and its names in the version history.
PLANNED = {
    "flightno": "flightno",
    "from": "from_airport_id",
    "to": "to_airport_id",
    "departure": "departure",
    "arrival": "arrival",
    "airplane_id": "airplane_id",
    "airline_id": "airline_id",
}


def flight_version_history(flight_log: DataFrame) -> DataFrame:
    """What was planned for each changed flight at any time: one row per version.

    Version 0 holds the first entry's old values, version k the k-th entry's new
    ones; each is valid until the next entry's ``log_date``. ``follows_on`` tells
    whether an entry's old values are what the version before had. Copies of an
    entry count once; entries count in order of ``log_date``, however late they
    were stored.
    """
    plan = lambda side: F.struct(*[F.col(f"{c}_{side}").alias(name) for c, name in PLANNED.items()])
    entries = flight_log.dropDuplicates(["flight_log_id"]).select(
        "flight_id", "flight_log_id", "log_date", plan("old").alias("old"), plan("new").alias("new")
    )
    in_order = Window.partitionBy("flight_id").orderBy("log_date", "flight_log_id")
    version = F.row_number().over(in_order)
    before = F.when(version == 1, F.col("old")).otherwise(F.lag("new").over(in_order))
    changes = entries.select(
        "flight_id", "log_date", "old", "new", version.alias("version"),
        F.lead("log_date").over(in_order).alias("until"), F.col("old").eqNullSafe(before).alias("follows_on"),
    )
    row = lambda number, start, end, values, follows: F.struct(
        number.cast("int").alias("version"), start.alias("valid_from"), end.alias("valid_to"), values.alias("plan"), follows.alias("follows_on")
    )
    never, unknown = F.lit(None).cast("timestamp_ntz"), F.lit(None).cast("boolean")
    original = F.when(F.col("version") == 1, row(F.lit(0), never, F.col("log_date"), F.col("old"), unknown))
    changed = row(F.col("version"), F.col("log_date"), F.col("until"), F.col("new"), F.col("follows_on"))
    return changes.select("flight_id", F.explode(F.array_compact(F.array(original, changed))).alias("v")).select(
        "flight_id", "v.version", "v.valid_from", "v.valid_to", "v.plan.*", "v.follows_on"
    )
