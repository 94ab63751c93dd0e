"""Who travels: passengers registered more than once, and different passengers per route and month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightmart.operators.links import smallest_reachable
from flightmart.session import path_exists
from flightmart.sources.staging import staged

#: Registers of a passenger sketch, as a power of two: estimates are off by about 0.8 %, small numbers hardly at all.
SKETCH_BITS = 14
_STORED = "from_airport_id bigint, to_airport_id bigint, passengers binary, month date"


def full_name(firstname: str, lastname: str) -> Column:
    """First and last name in lower case, with single spaces only."""
    both = F.concat_ws(" ", firstname, lastname)
    return F.lower(F.trim(F.regexp_replace(both, r"(?U)\s+", " ")))


def _halves(text: Column) -> Column:
    """Parts of a text of which it shares one with every text that is at most one edit away.

    One edit leaves the part before it or the part after it as it was, and one of
    them is at least half as long as the shorter text.
    """
    size = F.length(text)
    lengths = F.array_distinct(F.array(F.floor(size / 2), F.floor(F.greatest(size - 1, F.lit(0)) / 2))).cast("array<int>")
    heads = F.transform(lengths, lambda n: F.concat(F.lit("<"), F.substring(text, F.lit(1), n)))
    tails = F.transform(lengths, lambda n: F.concat(F.lit(">"), F.substring(text, size - n + 1, n)))
    return F.concat(heads, tails)


def duplicate_passengers(passenger: DataFrame) -> DataFrame:
    """Each passenger's ``passenger_id`` and ``person_id``, the smallest id registered for the same person.

    Two rows are one person if both the name and the passport number differ by at
    most one typing error, or if other rows link them so. Rows without a passport
    number stay alone.

    Rows with equal name and number are compared as one. Others meet where they
    share half of the name and half of the number, so neither a common name nor a
    number used by many brings all its rows together.
    """
    rows = passenger.select(
        "passenger_id", full_name("firstname", "lastname").alias("name"), F.lower("passportno").alias("passport")
    )
    entries = staged(
        rows.where(F.col("passport").isNotNull()).groupBy("name", "passport").agg(F.min("passenger_id").alias("entry")), "passengers"
    )
    keyed = entries.withColumn("name_part", F.explode(_halves(F.col("name")))).withColumn("passport_part", F.explode(_halves(F.col("passport"))))
    keyed = keyed.select("entry", "name", "passport", F.xxhash64("name_part", "passport_part").alias("part"))
    other = keyed.select("part", *[F.col(c).alias(f"other_{c}") for c in ("entry", "name", "passport")])
    one_edit = lambda c: F.levenshtein(c, f"other_{c}", 1) >= 0
    links = (
        keyed.join(other, "part")
        .where((F.col("entry") < F.col("other_entry")) & one_edit("passport") & one_edit("name"))
        .select("entry", "other_entry")
        .distinct()
    )
    persons = smallest_reachable(links).select(F.col("node").alias("entry"), "root")
    known = entries.join(persons, "entry", "left").select("name", "passport", F.coalesce("root", "entry").alias("person"))
    return rows.join(known, ["name", "passport"], "left").select("passenger_id", F.coalesce("person", "passenger_id").alias("person_id"))


def passenger_sketches(booking: DataFrame, flight: DataFrame) -> DataFrame:
    """A mergeable sketch of the different passengers per route and month of actual departure.

    Bookings are summed up per flight before the join, so popular flights cost no skew.
    """
    per_flight = booking.groupBy("flight_id").agg(F.hll_sketch_agg("passenger_id", SKETCH_BITS).alias("sketch"))
    departed = flight.where(F.col("departure").isNotNull()).select(
        "flight_id",
        F.col("from").alias("from_airport_id"),
        F.col("to").alias("to_airport_id"),
        F.trunc("departure", "month").alias("month"),
    )
    return _merged(per_flight.join(departed, "flight_id").withColumnRenamed("sketch", "passengers"))


def _merged(sketches: DataFrame) -> DataFrame:
    route_month = ["from_airport_id", "to_airport_id", "month"]
    merged = sketches.groupBy(*route_month).agg(F.hll_union_agg("passengers").alias("passengers"))
    return merged.select("from_airport_id", "to_airport_id", "passengers", "month")


def stored_passengers(spark: SparkSession, store: str) -> DataFrame:
    """The stored sketches, one row per route and month."""
    return spark.read.schema(_STORED).parquet(store)


def add_passengers(spark: SparkSession, store: str, booking: DataFrame, flight: DataFrame) -> None:
    """Bring the sketches stored in the folder ``store`` up to date with new bookings.

    Only the months that the bookings fall in are read and written again; earlier
    bookings are not needed. Adding a booking twice changes nothing, so a stopped
    run can simply be repeated.
    """
    fresh = staged(passenger_sketches(booking, flight), "new-passengers")
    if path_exists(spark, store):
        months = [row["month"] for row in fresh.select("month").distinct().collect()]
        held = stored_passengers(spark, store).where(F.col("month").isin(months))
        fresh = staged(_merged(held.unionByName(fresh)), "merged-passengers")
    writer = fresh.repartition("month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("month").parquet(store)


def distinct_passengers(stored: DataFrame, span: int = 12) -> DataFrame:
    """Different passengers per route in each month and the ``span - 1`` months before it, from stored sketches."""
    number = F.year("month") * 12 + F.month("month")
    months = Window.partitionBy("from_airport_id", "to_airport_id").orderBy(number).rangeBetween(1 - span, 0)
    return stored.select(
        "from_airport_id", "to_airport_id", "month", F.hll_sketch_estimate(F.hll_union_agg("passengers").over(months)).alias("passengers")
    )
