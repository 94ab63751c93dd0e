"""Daily counts of the flight change log, kept current while it streams in.

Entries may come in any order and more than once. Each micro-batch adds its own
counts per day to the folder ``<results>/daily`` and its late entries to
``<results>/late``, as the partition ``load_batch`` of that batch. A batch that is
replayed after a stop replaces its partition, so nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightmart.schemas import source_schema
from flightmart.session import path_exists
from flightmart.streaming.loads import read_table_stream

_DAILY = "day date, entries bigint, late_entries bigint, newest timestamp_ntz, load_batch bigint"


def _write_batch(rows: DataFrame, batch_id: int, path: str) -> None:
    writer = rows.withColumn("load_batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy("load_batch").parquet(path)


def _add_batch(new: DataFrame, batch_id: int, results: str, late_after_hours: int) -> None:
    spark = new.sparkSession
    newest = None
    if path_exists(spark, f"{results}/daily"):
        earlier = spark.read.schema(_DAILY).parquet(f"{results}/daily").where(F.col("load_batch") < batch_id)
        newest = earlier.agg(F.max("newest").cast("string")).first()[0]
    behind = F.col("log_date") < F.lit(newest).cast("timestamp_ntz") - F.make_dt_interval(F.lit(0), F.lit(late_after_hours))
    marked = new.withColumn("late", F.coalesce(behind, F.lit(False))).persist()
    try:
        _write_batch(marked.where("late").drop("late"), batch_id, f"{results}/late")
        daily = marked.where(F.col("log_date").isNotNull()).groupBy(F.to_date("log_date").alias("day")).agg(
            F.count("*").alias("entries"), F.count_if("late").alias("late_entries"), F.max("log_date").alias("newest")
        )
        _write_batch(daily, batch_id, f"{results}/daily")
    finally:
        marked.unpersist()


def count_log_entries(
    spark: SparkSession,
    source_folder: str,
    results: str,
    checkpoint: str,
    late_after_hours: int = 24,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Count the change-log files that have come since the last run, then stop.

    Copies of an entry count once, however far apart they arrive: the stream keeps
    the ids seen as its state (for very long logs choose Spark's RocksDB state
    store). An entry is late if its ``log_date`` lies more than ``late_after_hours``
    behind the newest one of the batches before. ``results`` and ``checkpoint``
    are on shared storage and belong together.
    """
    log = read_table_stream(spark, source_folder, "flight_log", file_glob, max_files_per_trigger)
    writer = log.dropDuplicates(["flight_log_id"]).writeStream.option("checkpointLocation", checkpoint)
    return writer.foreachBatch(lambda new, batch_id: _add_batch(new, batch_id, results, late_after_hours)).trigger(availableNow=True).start()


def daily_log_counts(spark: SparkSession, results: str) -> DataFrame:
    """Entries and late entries per day, over all that has been counted."""
    daily = spark.read.schema(_DAILY).parquet(f"{results}/daily")
    return daily.groupBy("day").agg(F.sum("entries").alias("entries"), F.sum("late_entries").alias("late_entries"))


def late_log_entries(spark: SparkSession, results: str) -> DataFrame:
    """The entries that came late, as they were logged."""
    return spark.read.schema(source_schema("flight_log").add("load_batch", "long")).parquet(f"{results}/late")
