"""Connected components of a large set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.sources.staging import staged


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, root): for every linked node but the roots, the smallest node it can reach.

    ``links`` has two columns of comparable ids, either way round. Each round
    first hangs every node's larger neighbours, then its smaller ones, on the
    smallest node near it, until all components are stars. Rounds grow with the
    logarithm of the longest chain; no step gathers a component in one task.
    """
    a, b = links.columns
    edges = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct()
    before = None
    while True:
        edges = staged(edges, "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == before or now[0] == 0:
            return edges
        before = now
        around = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        nearest = around.groupBy("node").agg(F.min("root").alias("least")).withColumn("least", F.least("node", "least"))
        hung = (
            around.join(nearest, "node")
            .where(F.col("root") > F.col("node"))
            .select(F.col("root").alias("node"), F.col("least").alias("root"))
            .distinct()
        )
        lowest = hung.groupBy("node").agg(F.min("root").alias("least"))
        edges = (
            hung.join(lowest, "node")
            .where(F.col("root") != F.col("least"))
            .select(F.col("root").alias("node"), F.col("least").alias("root"))
            .unionByName(lowest.withColumnRenamed("least", "root"))
            .distinct()
        )
