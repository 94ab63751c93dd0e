"""Intermediate tables under the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from flightmart.session import work_path


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under ``spark.checkpoint.dir`` and read back.

    The table cuts lineage: a lost executor cannot make later steps see other
    rows, and every later read costs one scan instead of a recomputation.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
