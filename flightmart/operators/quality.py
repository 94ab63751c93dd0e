"""Referential integrity of the operational tables: rows whose reference is absent.

None of the source relations is enforced, so orphans exist (bookings naming an
absent flight, flights naming an absent airport, geography rows for airports
that do not exist). Child and parent rows are gathered per key in one
aggregation (partly on the map side, so a key held by a large share of rows, such
as the group-booking passenger, costs no skew), which tells the keys that only
child rows have. NULL references are not orphans.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# (child table, child column, parent table, parent column): the documented relations.
RELATIONS = (
    ("airport_geo", "airport_id", "airport", "airport_id"),
    ("airline", "base_airport", "airport", "airport_id"),
    ("airplane", "airline_id", "airline", "airline_id"),
    ("airplane", "type_id", "airplane_type", "type_id"),
    ("flight", "from", "airport", "airport_id"),
    ("flight", "to", "airport", "airport_id"),
    ("flight", "airline_id", "airline", "airline_id"),
    ("flight", "airplane_id", "airplane", "airplane_id"),
    ("flight", "flightno", "flightschedule", "flightno"),
    ("flight_log", "flight_id", "flight", "flight_id"),
    ("flight_log", "from_old", "airport", "airport_id"),
    ("flight_log", "from_new", "airport", "airport_id"),
    ("flight_log", "to_old", "airport", "airport_id"),
    ("flight_log", "to_new", "airport", "airport_id"),
    ("flight_log", "airline_id_old", "airline", "airline_id"),
    ("flight_log", "airline_id_new", "airline", "airline_id"),
    ("flight_log", "airplane_id_old", "airplane", "airplane_id"),
    ("flight_log", "airplane_id_new", "airplane", "airplane_id"),
    ("booking", "flight_id", "flight", "flight_id"),
    ("booking", "passenger_id", "passenger", "passenger_id"),
    ("passengerdetails", "passenger_id", "passenger", "passenger_id"),
)

def referential_integrity_report(tables: dict[str, DataFrame], relations=RELATIONS) -> DataFrame:
    """One row per relation: child table and column, parent table, orphan rows and keys.

    Every row of a child table becomes one (relation, key) row per reference in a
    single scan; keys are compared as strings, so that all relations share one aggregation.
    """
    spark = next(iter(tables.values())).sparkSession
    key = lambda column: F.col(f"`{column}`").cast("string")
    by_child: dict[str, list[Column]] = {}
    by_parent: dict[str, dict[str, list[int]]] = {}
    for number, (child, column, parent, parent_column) in enumerate(relations):
        by_child.setdefault(child, []).append(F.struct(F.lit(number).alias("relation"), key(column).alias("ref")))
        by_parent.setdefault(parent, {}).setdefault(parent_column, []).append(number)
    rows = [
        tables[t].select(F.inline(F.array(*refs))).where(F.col("ref").isNotNull()).withColumn("n", F.lit(1)) for t, refs in by_child.items()
    ]
    for table, columns in by_parent.items():
        for column, numbers in columns.items():
            relation = F.explode(F.array(*map(F.lit, numbers))).alias("relation")
            rows.append(tables[table].select(relation, key(column).alias("ref"), F.lit(None).cast("int").alias("n")))
    # A parent's rows have no ``n``, so a key without any of them is an orphan's.
    per_key = reduce(DataFrame.unionByName, rows).groupBy("relation", "ref").agg(F.sum("n").alias("n"), F.max(F.col("n").isNull()).alias("known"))
    missing = per_key.where(~F.col("known"))
    counts = missing.groupBy("relation").agg(F.sum("n").alias("orphan_rows"), F.count(F.lit(1)).alias("orphan_keys"))
    names = [(i, child, column, parent) for i, (child, column, parent, _) in enumerate(relations)]
    listed = spark.createDataFrame(names, "relation int, child_table string, child_column string, parent_table string")
    # One row per relation on either side.
    return listed.join(F.broadcast(counts), "relation", "left").select(
        "child_table",
        "child_column",
        "parent_table",
        F.coalesce("orphan_rows", F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.coalesce("orphan_keys", F.lit(0)).cast("bigint").alias("orphan_keys"),
    )
