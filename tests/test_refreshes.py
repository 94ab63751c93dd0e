"""Refreshes against small source tables that change between runs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from flightmart.sources.tables import ParquetSource
from flightmart.sources.warehouse import ParquetWarehouse

PASSENGER = "passenger_id bigint, passportno string, firstname string, lastname string"
DETAILS = "passenger_id bigint, street string, city string, sex string, birthdate date, zip string"


def stored_source(spark, folder: str, **tables) -> ParquetSource:
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return ParquetSource(folder)


def test_an_unfinished_version_is_never_read(spark, scratch):
    warehouse = ParquetWarehouse(f"{scratch}/wh")
    warehouse.append(spark.createDataFrame([(1,)], "employee_key bigint").withColumn("employee_id", F.lit(7)), "dim_employee")
    stopped = spark.createDataFrame([(9,)], "employee_key bigint")
    stopped.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch}/wh/dim_employee@1")
    assert [r.employee_key for r in warehouse.read(spark, "dim_employee").collect()] == [1]
    warehouse.write_version(spark.createDataFrame([(5,)], "employee_key bigint"), "dim_employee")
    assert warehouse.current_path(spark, "dim_employee").endswith("@2")
    assert [r.employee_key for r in warehouse.read(spark, "dim_employee").collect()] == [5]
