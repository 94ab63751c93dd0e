"""SpotSigs fingerprints: what follows the common words of a text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightmart.sources.staging import staged

#: Common words of English, French, German and Spanish that anchor a signature.
ANCHORS = (
    "a an and are as at be by for from have he in is it not of on or that the this to was were with "
    "au ce dans de des du elle en est et il la le les ne par pas plus pour que qui se sur un une "
    "auf das dem den der des die ein eine er es für ich im ist mit nicht sich sie und von zu "
    "como con del el ella los las no o para pero por si su una y"
).split()


def with_signatures(rows: DataFrame, text: str, name: str) -> DataFrame:
    """``rows`` with the signatures of column ``text`` added as the sorted array ``name``.

    A signature is the hash of an anchor, the content word after it and the next
    content word, whatever anchors stand between the two; of anchors in a row the
    last counts. Words are runs of letters and digits, lower-cased. A text without
    signatures has one made of all its words, so equal texts are always alike; a
    null text counts as empty.
    """
    words, content = F.col(f"{name}_words"), F.col(f"{name}_content")
    rows = rows.withColumn(f"{name}_words", F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), ""))
    numbered = F.transform(words, lambda w, i: F.when(~w.isin(ANCHORS), i))
    rows = rows.withColumn(f"{name}_content", F.array_compact(numbered))
    after_anchor = lambda i, k: (i > 0) & ((k == 0) | (F.get(content, k - 1) < i - 1))
    spot = lambda i, k: F.when(
        after_anchor(i, k),
        F.xxhash64(F.get(words, i - 1), F.get(words, i), F.coalesce(F.get(words, F.get(content, k + 1)), F.lit(""))),
    )
    spots = F.array_sort(F.array_distinct(F.array_compact(F.transform(content, spot))))
    whole = F.array(F.xxhash64(F.array_join(words, " ")))
    rows = rows.withColumn(name, spots).withColumn(name, F.when(F.size(name) > 0, F.col(name)).otherwise(whole))
    return rows.drop(f"{name}_words", f"{name}_content")


def likeness(a: Column, b: Column, at_least: float = 0.0) -> Column:
    """The Jaccard similarity of two signature sets.

    Sets whose sizes alone keep it under ``at_least`` are not compared and get 0.
    Null if a set is null.
    """
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    common = F.size(F.array_intersect(a, b))
    alike = F.when(small < at_least * large, F.lit(0.0)).otherwise(common / (F.size(a) + F.size(b) - common))
    return F.when(a.isNotNull() & b.isNotNull(), alike)


def fingerprint_text(signatures: Column) -> Column:
    """Signatures as one string of 16 hexadecimal digits each."""
    return F.array_join(F.transform(signatures, lambda s: F.lower(F.lpad(F.hex(s), 16, "0"))), "")


def with_next_text(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``next_text``: the first half-length of the next document's text.

    The next document is the one with the next smaller ``doc_id``; the smallest
    is followed by the largest. ``next_text`` holds as many code points as half
    of ``text``, rounded down, or the whole next text if that is shorter. Also
    adds ``next_signatures``. Every row gives one row. Of several texts with the
    next ``doc_id``, the one with the smallest hash counts. A row without
    ``doc_id`` has no next document: an empty text and null signatures.
    """
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    named, nameless = rows.where(F.col("doc_id").isNotNull()), rows.where(F.col("doc_id").isNull())
    half = F.floor(F.length("text") / 2).cast("int")
    # Neighbours are found among ids alone: by window within each range, and across ranges by their largest id.
    distinct = named.groupBy("doc_id").agg(F.max(half).alias("half"), F.min(F.xxhash64("text")).alias("text_hash"))
    ids = staged(distinct.repartitionByRange("doc_id").withColumn("part", F.spark_partition_id()), "id-ranges")
    least = ids.groupBy("part").agg(F.min_by(F.struct("doc_id", "half"), "doc_id").alias("least"))
    every = Window.orderBy("part")  # one row per range
    around = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    following = least.select("part", F.coalesce(F.lead("least").over(every), F.first("least").over(around)).alias("beyond"))
    above = F.lead(F.struct("doc_id", "half")).over(Window.partitionBy("part").orderBy("doc_id"))
    wanted = (
        ids.withColumn("above", above)
        .join(F.broadcast(following), "part")
        .select("doc_id", "text_hash", F.coalesce("above", "beyond").alias("asks"))
    )
    # The hash is the smallest, so this picks its text; an equality would become a join key and shuffle all texts anew.
    asked = named.join(wanted, "doc_id").where(F.xxhash64("text") <= F.col("text_hash"))
    heads = with_signatures(asked, "text", "next_signatures").select(
        F.col("asks.doc_id").alias("doc_id"), F.expr("left(text, asks.half)").alias("head"), "next_signatures"
    )
    followed = named.join(heads.dropDuplicates(["doc_id"]), "doc_id").select(
        "doc_id", "text", F.expr("left(head, length(text) div 2)").alias("next_text"), "next_signatures"
    )
    alone = nameless.select("doc_id", "text", F.lit("").alias("next_text"), F.lit(None).cast("array<bigint>").alias("next_signatures"))
    return followed.unionByName(alone)
