"""Incremental warehouse loads with Structured Streaming.

Source rows arrive as files (the booking table, the flight change log). Each
micro-batch is conformed to the target's declared schema, given surrogate keys
and written as its own batch partition ``(load_run, load_batch)`` of the
target with dynamic partition overwrite. The stream's checkpoint records which
batches committed; a batch replayed after a stop rewrites its partition instead
of adding to it, so every input row lands exactly once however often the job
restarts. Late rows are loaded like any other (no watermark drops them), and
repeated input rows are kept.

Keys continue after the largest key written so far, numbered within each
batch in natural-id order. A batch replayed after a stop gets fresh keys above
every key present, so keys stay distinct (the replaced attempt's keys are gone).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from flightmart.operators import transforms as T
from flightmart.operators.keys import conform_schema, ranked_rows
from flightmart.schemas import WAREHOUSE_TABLES, source_schema
from flightmart.session import remove_own_folder, work_path
from flightmart.sources.tables import with_declared_types
from flightmart.sources.warehouse import declared_select


def read_table_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of a source table's Parquet files in ``folder``, with declared types.

    ``file_glob`` selects the table's files when the folder holds other files
    too (for example ``booking.parquet`` among all source tables). Files are
    taken in arrival order; ``max_files_per_trigger`` bounds a micro-batch.
    """
    reader = spark.readStream.schema(source_schema(table))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return with_declared_types(reader.parquet(folder), table)


class BatchWriter:
    """``foreachBatch`` sink writing each micro-batch as a replaceable batch partition."""

    def __init__(self, warehouse, target: str, run_name: str, transform: Callable[[DataFrame], DataFrame]):
        self.warehouse = warehouse
        self.target = target
        self.run_name = run_name
        self.transform = transform
        self.spec = WAREHOUSE_TABLES[target]
        self.last_key: int | None = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if self.last_key is None:
            self.last_key = self.warehouse.max_key(spark, self.target, self.spec.key)
        rows = conform_schema(self.transform(batch), self.spec.value_columns)
        staging = work_path(spark, "stream_staging")
        try:
            keyed, n = ranked_rows(rows, self.spec.key, self.spec.order_by, staging, self.last_key)
            if n:
                self.warehouse.replace_batch(
                    declared_select(keyed, self.target), self.target,
                    {"load_run": self.run_name, "load_batch": batch_id},
                )
                self.last_key += n
        finally:
            remove_own_folder(spark, staging)


def start_stream_load(
    spark: SparkSession,
    source_folder: str,
    table: str,
    warehouse,
    target: str,
    checkpoint: str,
    run_name: str,
    transform: Callable[[DataFrame], DataFrame],
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start a restartable load of ``table``'s files into ``target``.

    ``checkpoint`` must be on shared storage and stay the same across restarts;
    ``run_name`` names the target's batch partitions for this stream.
    """
    stream = read_table_stream(spark, source_folder, table, file_glob, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(BatchWriter(warehouse, target, run_name, transform)).option(
        "checkpointLocation", checkpoint
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.queryName(f"load_{target}_{run_name}".replace("-", "_")).start()


def booking_stream_load(
    spark: SparkSession, source_folder: str, warehouse, checkpoint: str, run_name: str = "booking_stream", **kwargs
) -> StreamingQuery:
    """Load booking files as they arrive into ``fact_booking``."""
    return start_stream_load(
        spark, source_folder, "booking", warehouse, "fact_booking", checkpoint, run_name,
        lambda b: b.select(*T.BOOKING_COLUMNS), **kwargs,
    )


def flight_log_stream_load(
    spark: SparkSession, source_folder: str, warehouse, checkpoint: str, run_name: str = "flight_log_stream", **kwargs
) -> StreamingQuery:
    """Load flight change-log files as they arrive into ``fact_flight_log``; copies are kept."""
    return start_stream_load(
        spark, source_folder, "flight_log", warehouse, "fact_flight_log", checkpoint, run_name,
        T.fact_flight_log, **kwargs,
    )
