"""Warehouse targets: append, replace one load's batch, read back, largest key.

``ParquetWarehouse`` keeps each table in ``<root>/<table>``. Tables declared
with ``partition_by`` (the facts loaded in batches) are partitioned by
``load_run`` and ``load_batch``: a batch that failed part-way is replaced as a
whole with Spark's dynamic partition overwrite, which makes restarts exact.
A table whose stored rows change gets a new version in ``<root>/<table>@<n>``; the
highest one that was written completely is the table. Older versions stay for
those who still read them, until someone clears them away.
``JdbcWarehouse`` appends through Spark's JDBC writer.

Both assume one writer per table at a time: the largest existing key is read
before an append and new keys continue after it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from flightmart.schemas import WAREHOUSE_TABLES
from flightmart.session import matching_paths, path_exists


def declared_select(df: DataFrame, table: str) -> DataFrame:
    """The declared columns of a warehouse table, in declared order and types."""
    spec = WAREHOUSE_TABLES[table]
    return df.select(*[F.col(f"`{c.name}`").cast(c.type).alias(c.name) for c in spec.columns])


def stored_schema(table: str) -> StructType:
    """Declared columns of a warehouse table, and those it is partitioned by."""
    spec = WAREHOUSE_TABLES[table]
    parts = [StructField(c, StringType() if c == "load_run" else LongType()) for c in spec.partition_by]
    return StructType([*spec.spark_schema().fields, *parts])


def append_counted(writer_df: DataFrame, write) -> int:
    """Run ``write(df)`` and return the number of rows it wrote.

    The count is an observed metric of the write itself, so the data is not
    evaluated twice.
    """
    observation = Observation("rows_written")
    observed = writer_df.observe(observation, F.count(F.lit(1)).alias("rows"))
    write(observed)
    return int(observation.get.get("rows", 0))


@dataclass(frozen=True)
class ParquetWarehouse:
    """A warehouse of Parquet tables under ``root``."""

    root: str

    def path(self, table: str) -> str:
        """The folder of a table's first version."""
        return f"{self.root.rstrip('/')}/{table}"

    def _version(self, spark: SparkSession, table: str) -> int:
        """The number of the newest complete version; 0 for a table that was never rewritten."""
        done = matching_paths(spark, f"{self.path(table)}@*/_SUCCESS")
        return max((int(p.split("/")[-2].rpartition("@")[2]) for p in done), default=0)

    def current_path(self, spark: SparkSession, table: str) -> str:
        """The folder that holds the table now."""
        version = self._version(spark, table)
        return f"{self.path(table)}@{version}" if version else self.path(table)

    def write_version(self, df: DataFrame, table: str) -> None:
        """Put ``df``, partition columns included, in place of the table's rows.

        Spark marks the new version's folder when all of it is written; from then on it is the table.
        """
        spark, spec = df.sparkSession, WAREHOUSE_TABLES[table]
        # A number once begun isn't used again, so what a stopped attempt left is never read.
        begun = [int(p.rpartition("@")[2]) for p in matching_paths(spark, f"{self.path(table)}@*")]
        writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        if spec.partition_by:
            writer = writer.partitionBy(*spec.partition_by)
        writer.parquet(f"{self.path(table)}@{max(begun, default=0) + 1}")

    def exists(self, spark: SparkSession, table: str) -> bool:
        return path_exists(spark, self.current_path(spark, table))

    def load(self, spark: SparkSession, table: str) -> DataFrame:
        """The stored table, all stored columns (partition columns included)."""
        return spark.read.parquet(self.current_path(spark, table))

    def load_as(self, spark: SparkSession, table: str, schema: str | StructType) -> DataFrame:
        """The stored table by a given schema, also while its first file is being written."""
        return spark.read.schema(schema).parquet(self.current_path(spark, table))

    def load_stored(self, spark: SparkSession, table: str) -> DataFrame:
        """A declared table with the columns it is partitioned by; without rows if none were loaded yet."""
        schema = stored_schema(table)
        return self.load_as(spark, table, schema) if self.exists(spark, table) else spark.createDataFrame([], schema)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """The table with its declared columns and types; without rows if none were loaded yet."""
        if table in WAREHOUSE_TABLES:
            return declared_select(self.load_stored(spark, table), table)
        return self.load(spark, table)

    def max_key(self, spark: SparkSession, table: str, key: str, above: int = 0) -> int:
        """The largest surrogate key stored (0 for a missing or empty table), at least ``above``.

        Only rows with keys over ``above`` are read: the filter reaches the
        Parquet scan, whose row-group statistics skip every older file when
        ``above`` is the largest key of earlier loads.
        """
        if not self.exists(spark, table):
            return above
        value = self.read(spark, table).where(F.col(key) > F.lit(above)).agg(F.max(key)).first()[0]
        return max(above, int(value or 0))

    def append(self, df: DataFrame, table: str, partition_values: dict | None = None) -> int:
        """Append rows by column name; create the table when missing. Returns rows written."""
        spec = WAREHOUSE_TABLES.get(table)
        df = self.with_partitions(df, table, partition_values)

        def write(frame: DataFrame) -> None:
            writer = frame.write.mode("append")
            if spec is not None and spec.partition_by:
                writer = writer.partitionBy(*spec.partition_by)
            writer.parquet(self.current_path(frame.sparkSession, table))

        return append_counted(df, write)

    def replace_batch(self, df: DataFrame, table: str, partition_values: dict) -> int:
        """Write one load batch, replacing whatever that batch wrote before.

        Only the partitions present in ``df`` are replaced (dynamic partition
        overwrite), so earlier batches and other runs stay untouched.
        """
        spec = WAREHOUSE_TABLES[table]
        df = self.with_partitions(df, table, partition_values)

        def write(frame: DataFrame) -> None:
            (
                frame.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(*spec.partition_by)
                .parquet(self.current_path(frame.sparkSession, table))
            )

        return append_counted(df, write)

    @staticmethod
    def with_partitions(df: DataFrame, table: str, partition_values: dict | None) -> DataFrame:
        """``df`` with the columns that its table is partitioned by."""
        spec = WAREHOUSE_TABLES.get(table)
        if spec is None or not spec.partition_by:
            return df
        values = dict(partition_values or {})
        values.setdefault("load_run", "batch")
        values.setdefault("load_batch", 0)
        return df.select(
            *df.columns,
            F.lit(str(values["load_run"])).alias("load_run"),
            F.lit(int(values["load_batch"])).cast("bigint").alias("load_batch"),
        )


@dataclass(frozen=True)
class JdbcWarehouse:
    """A warehouse in a database reached through Spark's JDBC data source.

    Appends insert by column name and let Spark create a missing table. When the
    database fills the surrogate key itself (an identity column), pass
    ``database_keys=True`` and the key column is not written.
    """

    url: str
    user: str | None = None
    password: str | None = None
    driver: str | None = None
    database_keys: bool = False
    options: dict[str, str] = field(default_factory=dict)

    def _props(self) -> dict[str, str]:
        props = dict(self.options)
        for key, value in (("user", self.user), ("password", self.password), ("driver", self.driver)):
            if value is not None:
                props[key] = value
        return props

    def load(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.jdbc(self.url, table, properties=self._props())

    def load_as(self, spark: SparkSession, table: str, schema: str | StructType) -> DataFrame:
        """The stored table; a database knows its columns."""
        return self.load(spark, table)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        if table in WAREHOUSE_TABLES:
            return declared_select(self.load(spark, table), table)
        return self.load(spark, table)

    def exists(self, spark: SparkSession, table: str) -> bool:
        try:
            self.load(spark, table).schema
            return True
        except Exception:
            return False

    def max_key(self, spark: SparkSession, table: str, key: str, above: int = 0) -> int:
        if not self.exists(spark, table):
            return above
        query = f"(SELECT MAX({key}) AS k FROM {table} WHERE {key} > {int(above)}) maxkey"
        value = spark.read.jdbc(self.url, query, properties=self._props()).first()[0]
        return max(above, int(value or 0))

    def append(self, df: DataFrame, table: str, partition_values: dict | None = None) -> int:
        spec = WAREHOUSE_TABLES.get(table)
        if spec is not None and self.database_keys and spec.key in df.columns:
            df = df.drop(spec.key)
        props = self._props()
        return append_counted(df, lambda frame: frame.write.jdbc(self.url, table, "append", props))

    def replace_batch(self, df: DataFrame, table: str, partition_values: dict) -> int:
        """Append one load batch of bookings, refusing if an earlier attempt left rows of it.

        A database table holds no batch numbers, so rows left by a stopped attempt
        are found by their id range; deleting them is up to the caller.
        """
        column = WAREHOUSE_TABLES[table].order_by[0]
        if partition_values.get("resumed") and self.exists(spark := df.sparkSession, table):
            bounds = df.agg(F.min(column), F.max(column)).first()
            if bounds[0] is not None and self.load(spark, table).where(F.col(column).between(bounds[0], bounds[1])).limit(1).count():
                raise RuntimeError(f"{table} holds rows of an unfinished batch, {column} {bounds[0]} to {bounds[1]}; delete them first")
        return self.append(df, table)
