"""Bounded samples of labelled texts to fit classifiers on, and the held-out fold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def fold(doc_id: Column, folds: int) -> Column:
    """A repeatable fold per document: CRC-32 of the id as text, modulo ``folds``."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds))


def labelled_sample(
    documents: DataFrame, labels: DataFrame, per_label: int, max_chars: int = 50_000, max_labels: int = 200
) -> list[tuple[str, object]]:
    """Up to ``per_label`` (text, label) pairs of each label value, chosen by a hash of ``doc_id``.

    ``labels`` holds ``doc_id`` and ``label``; null labels, null texts and texts
    over ``max_chars`` characters are not learned from, nor are labels beyond the
    ``max_labels`` most frequent. So ``per_label`` times ``max_labels`` texts reach
    the driver at most: repeated rows count once, and of several texts with one id
    the smallest is taken. The tables are read as often for any number of labels.
    """
    spark = documents.sparkSession
    known = labels.where(F.col("label").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", "label").distinct()
    known = known.withColumn("place", F.xxhash64("doc_id"))
    counts = known.groupBy("label").count().orderBy(F.desc("count"), "label").limit(max_labels).collect()
    if not counts:
        return []
    # Hashes are even, so about twice as many as wanted lie below this share of them.
    share = lambda n: min(1.0, (2 * per_label + 50) / n)
    below = [(r["label"], min(int(share(r["count"]) * 2**64), 2**64 - 1) - 2**63) for r in counts]
    bounds = spark.createDataFrame(below, StructType([known.schema["label"], StructField("bound", LongType())]))
    near = known.join(F.broadcast(bounds), "label").where(F.col("place") <= F.col("bound")).select("label", "place", "doc_id").collect()
    taken: dict[object, list] = {}
    for row in sorted(near, key=lambda r: (r["place"], r["doc_id"])):
        if len(own := taken.setdefault(row["label"], [])) < per_label:
            own.append((row["doc_id"], row["label"]))
    chosen = spark.createDataFrame([pair for own in taken.values() for pair in own], StructType([known.schema["doc_id"], known.schema["label"]]))
    texts = documents.select("doc_id", "text").where(F.length("text").between(1, max_chars))
    rows = texts.join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "label").agg(F.min("text").alias("text")).collect()
    return [(r.text, r.label) for r in sorted(rows, key=lambda r: (r.doc_id, r.label))]
