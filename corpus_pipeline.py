"""Prepare a corpus for training: filter, deduplicate, mix and pack its documents.

Each stage takes ``(spark, docs, folder)``, where ``folder`` holds the tables
``documents`` and ``labels``, and works on all that the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.llm import mixing, packing, quality, simhash, tokens, toxicity
from flightmart.sources.staging import staged
from flightmart.operators.keys import stored_row_position, with_row_positions
from flightmart.session import work_path


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose probability of being toxic is under one half."""
    model = toxicity.toxicity_model(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(toxicity.score_toxicity(F.col("text"), model) < 0.5)


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose probability of good quality is at least 0.3."""
    model = quality.quality_model(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(quality.score_quality(F.col("text"), model) >= 0.3)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.keep_one_per_group(docs, words=3, distance=3)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mixture of their sources reads them: all at least once, none over twice.

    They are written in reading order; ``mix_row`` numbers them from 1.
    """
    position = stored_row_position(docs)
    numbered = docs if position is None else docs.withColumn("stored_row", position)
    mixed = mixing.mix_sources(numbered, max_passes=2.0).select(*numbered.columns, "mix_block", "mix_order")
    salt = None if position is None else "stored_row"
    return with_row_positions(mixed, "mix_row", ["mix_block", "mix_order"], work_path(spark, "mixture"), salt=salt)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every document in training sequences of 2,048 tokens, which follow the order of the mixture."""
    return packing.pack_documents(docs, tokens.default_tokenizer(), capacity=2048, order="mix_row")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality classifier", drop_low_quality),
    ("SimHash near-dedup", drop_near_copies),
    ("mixing sources to target weights", mix),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``sf_dir``; each one's result is written before the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
