"""Mix document sources to target weights: temperature, repetition limit, block permutations."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightmart.operators.sizing import bounded_broadcast

#: Parts that the documents of a source are dealt into at random. The token budget
#: of a source is met to within one of them.
SLICES = 1024
#: Blocks of the mixture; each holds every source in its weight.
BLOCKS = 256


def token_estimate(text: Column) -> Column:
    """Words, numbers and symbols in a text, one at least: close to what a tokenizer makes in proportion."""
    return F.greatest(F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]")), F.lit(1)).cast("long")


def entropy(weights: list[float]) -> float:
    """Shannon entropy in bits."""
    return -sum(w * math.log2(w) for w in weights if w > 0)


def tempered(shares: list[float], exponent: float) -> list[float]:
    """The shares raised to ``exponent``, normalised: 1 keeps them, 0 makes them equal."""
    raised = [s**exponent for s in shares]
    return [r / sum(raised) for r in raised]


def repetitions(shares: list[float], weights: list[float]) -> list[float]:
    """Passes over each source in the smallest mixture that holds every source in full."""
    least = min(w / s for w, s in zip(weights, shares))
    return [w / s / least for w, s in zip(weights, shares)]


def fit_exponent(shares: list[float], max_passes: float | None = None, target_entropy: float | None = None) -> float:
    """The exponent in [0, 1] that meets the target, by bisection.

    With ``max_passes``, the flattest mixture that repeats no source more often;
    with ``target_entropy``, the least change that reaches this entropy (or the
    equal mixture, if none does); with both, the limit on passes wins.
    """
    if max_passes is None and target_entropy is None:
        return 1.0

    def flat_enough(exponent: float) -> bool:
        weights = tempered(shares, exponent)
        too_often = max_passes is not None and max(repetitions(shares, weights)) > max_passes
        return not too_often and (target_entropy is None or entropy(weights) < target_entropy)

    # Both conditions hold from some exponent upwards.
    low, high = 0.0, 1.0
    if flat_enough(low):
        return low
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (low, middle) if flat_enough(middle) else (middle, high)
    return high


#: Columns that a mixture adds.
ADDED = ("mix_tokens", "mix_weight", "mix_pass", "mix_block", "mix_order")


def mix_sources(documents: DataFrame, max_passes: float | None = 2.0, target_entropy: float | None = None, seed: int = 42) -> DataFrame:
    """Documents repeated so that every source holds its tempered share of all tokens.

    Every document appears at least once. A source whose weight asks for more
    tokens than it has is passed over again, the last time in part. Added
    columns: ``mix_tokens``, ``mix_weight`` (of its source), ``mix_pass`` (from
    0), ``mix_block`` and ``mix_order``; reading by block, then order, gives a
    random mixture that holds the weights all along. A null source counts as one
    named "". An empty table gives an empty result. Repeated rows stay together:
    each is read as often as the others. Columns of the documents that have the name
    of an added one are replaced, all others are kept. Only the token sum of each
    source reaches the driver.
    """
    slice_of = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(SLICES))
    # All of a document's own columns travel in one, so that no name clashes.
    sized = documents.select(
        F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document"),
        token_estimate(F.col("text")).alias("mix_tokens"),
        F.coalesce("source", F.lit("")).alias("mix_source"),
        slice_of.alias("mix_slice"),
    )
    slices = sized.groupBy("mix_source", "mix_slice").agg(F.sum("mix_tokens").alias("tokens"))
    running = Window.partitionBy("mix_source").orderBy("mix_slice")
    slices = slices.withColumn("before", F.sum("tokens").over(running) - F.col("tokens")).persist()
    totals = {r.mix_source: r.tokens for r in slices.groupBy("mix_source").agg(F.sum("tokens").alias("tokens")).collect()}
    shares = [t / sum(totals.values()) for t in totals.values()]
    weights = tempered(shares, fit_exponent(shares, max_passes, target_entropy)) if shares else []
    passes = repetitions(shares, weights) if shares else []
    plan = documents.sparkSession.createDataFrame(
        list(zip(totals, map(float, totals.values()), weights, passes)),
        "mix_source string, source_tokens double, mix_weight double, passes double",
    )
    # A slice's place in its source, from 0 to 1; a pass reaches it if the source's passes go so far.
    placed = slices.join(plan, "mix_source").select(
        "mix_source", "mix_slice", "mix_weight", "passes", (F.col("before") / F.col("source_tokens")).alias("place")
    )
    reached = F.greatest(F.ceil(F.col("passes") - F.col("place") - 1e-9), F.lit(1)).cast("int")
    turn = sized.join(bounded_broadcast(placed), ["mix_source", "mix_slice"]).withColumn(
        "mix_pass", F.explode(F.sequence(F.lit(0), reached - 1))
    )
    block = F.least(F.floor((F.col("mix_pass") + F.col("place")) / F.col("passes") * BLOCKS), F.lit(BLOCKS - 1)).cast("int")
    return turn.select(
        *[F.col(f"document.`{c}`") for c in documents.columns if c not in ADDED],
        "mix_tokens",
        "mix_weight",
        "mix_pass",
        block.alias("mix_block"),
        F.xxhash64(F.lit(seed), "mix_pass", "document.doc_id").alias("mix_order"),
    )
