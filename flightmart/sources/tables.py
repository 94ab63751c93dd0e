"""Source readers: whole-table scans with declared types, and range-split JDBC scans.

A *source* is where the operational tables live. ``ParquetSource`` reads one
Parquet file or folder per table; ``JdbcSource`` reads tables of a database
through Spark's JDBC data source. Both return DataFrames holding the declared
columns with the declared types (``schemas.SOURCE_TABLES``); extra columns in
the stored table are dropped, missing ones are reported by
``source_schema_check`` before a load starts.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.schemas import REQUIRED_COLUMNS, SOURCE_TABLES


def refuse_misfit(value: Column, name: str, type_: str) -> Column:
    """A CASE that fails the job, naming the column, where ``type_`` can't hold a value; add the otherwise."""
    misfit = value.isNotNull() & value.try_cast(type_).isNull()
    return F.when(misfit, F.raise_error(F.lit(f"column {name}: value does not fit {type_}")))


def with_declared_types(df: DataFrame, table: str) -> DataFrame:
    """Select a source table's declared columns, cast to the declared types.

    Names match case-insensitively, as in Spark SQL. Time-of-day columns stay
    ``HH:mm:ss`` strings (Spark's TIME type cannot be cast or stored yet); a
    JDBC TIME arriving as a timestamp is formatted back to that text.
    """
    by_lower = {c.lower(): c for c in df.columns}
    dtypes = {c.lower(): t for c, t in df.dtypes}
    out = []
    for name, type_ in SOURCE_TABLES[table].items():
        stored = by_lower.get(name.lower())
        if stored is None:
            raise ValueError(f"source table {table} has no column {name}")
        col = F.col(f"`{stored}`")
        if type_ == "string" and dtypes[name.lower()].startswith("timestamp"):
            col = F.date_format(col, "HH:mm:ss")
        elif dtypes[name.lower()] != type_:
            col = refuse_misfit(col, name, type_).otherwise(col.try_cast(type_))
        out.append(col.cast(type_).alias(name))
    return df.select(*out)


@dataclass(frozen=True)
class ParquetSource:
    """Tables stored as ``<root>/<table>.parquet`` (a file or a folder)."""

    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}.parquet"

    def load(self, spark: SparkSession, table: str) -> DataFrame:
        """The stored table, as stored (all columns, stored types)."""
        return spark.read.parquet(self.path(table))

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """The table's declared columns with declared types."""
        return with_declared_types(self.load(spark, table), table)

    def read_parallel(self, spark: SparkSession, table: str, column: str) -> DataFrame:
        """The whole table in parallel: files are split anyway."""
        return self.read(spark, table)

    def read_ranges(
        self,
        spark: SparkSession,
        table: str,
        column: str,
        lower: int | None = None,
        upper: int | None = None,
        num_partitions: int | None = None,
    ) -> DataFrame:
        """The whole table as ``num_partitions`` ranges of ``column``, each a scan with its own pushed filter.

        The bounds only set the ranges' width, as in a database read: every row is
        in exactly one range. Without all three settings the table is one scan.
        """
        lower, upper, num_partitions = range_bounds(lower, upper, num_partitions)
        rows = self.read(spark, table)
        if lower is None or upper is None or num_partitions is None:
            return rows
        ranges = [rows.where(clause) for clause in range_predicates(column, lower, upper, num_partitions)]
        return reduce(DataFrame.unionByName, ranges)


@dataclass(frozen=True)
class JdbcSource:
    """Tables of a database read through Spark's JDBC data source.

    Connection details come from the caller. ``fetchsize`` is the number of rows
    per round trip (MySQL honours it only with ``useCursorFetch=true`` in the URL).
    """

    url: str
    user: str | None = None
    password: str | None = None
    driver: str | None = None
    fetchsize: int = 100_000
    parallel_reads: int = 16
    options: dict[str, str] = field(default_factory=dict)

    def _reader(self, spark: SparkSession):
        reader = (
            spark.read.format("jdbc")
            .option("url", self.url)
            .option("fetchsize", str(self.fetchsize))
            .option("preferTimestampNTZ", "true")
        )
        for key, value in (("user", self.user), ("password", self.password), ("driver", self.driver)):
            if value is not None:
                reader = reader.option(key, value)
        for key, value in self.options.items():
            reader = reader.option(key, value)
        return reader

    def load(self, spark: SparkSession, table: str) -> DataFrame:
        return self._reader(spark).option("dbtable", table).load()

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return with_declared_types(self.load(spark, table), table)

    def read_parallel(self, spark: SparkSession, table: str, column: str) -> DataFrame:
        """The whole table over ``parallel_reads`` connections, one per range of ``column``."""
        return self.read_ranges(spark, table, column, num_partitions=self.parallel_reads)

    def column_bounds(self, spark: SparkSession, table: str, column: str) -> tuple[int, int]:
        """Smallest and largest value of a numeric column, computed by the database."""
        query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
        row = self._reader(spark).option("dbtable", query).load().first()
        return int(row["lo"] or 0), int(row["hi"] or 0)

    def read_ranges(
        self,
        spark: SparkSession,
        table: str,
        column: str,
        lower: int | None = None,
        upper: int | None = None,
        num_partitions: int | None = None,
    ) -> DataFrame:
        """Read in ``num_partitions`` parallel ranges of ``column``.

        The bounds only set the stride of the ranges: rows below ``lower`` fall
        in the first range, rows at or above ``upper`` in the last, so every row
        is read exactly once. An omitted bound defaults to the column's minimum
        or maximum; 0 is a valid bound.
        """
        if num_partitions is None:
            return self.read(spark, table)
        if lower is None or upper is None:
            lo, hi = self.column_bounds(spark, table, column)
            lower = lo if lower is None else lower
            upper = hi + 1 if upper is None else upper
        reader = self._reader(spark).option("dbtable", table)
        for key, value in range_read_options(column, lower, upper, num_partitions).items():
            reader = reader.option(key, value)
        return with_declared_types(reader.load(), table)


def range_bounds(
    lower: int | None, upper: int | None, num_partitions: int | None
) -> tuple[int | None, int | None, int | None]:
    """Validate range-read settings: bounds are tested for presence, not truth."""
    if num_partitions is not None and num_partitions < 1:
        raise ValueError("num_partitions must be at least 1")
    if lower is not None and upper is not None and lower >= upper:
        raise ValueError("lower bound must be below upper bound")
    return lower, upper, num_partitions


def range_read_options(column: str, lower: int, upper: int, num_partitions: int) -> dict[str, str]:
    """Options of Spark's JDBC source for reading ``column`` in parallel ranges.

    Bounds are checked for presence, not truth, so 0 is a valid bound.
    """
    if lower is None or upper is None or num_partitions is None:
        raise ValueError("range reads need both bounds and a partition count")
    lower, upper, num_partitions = range_bounds(lower, upper, num_partitions)
    return {
        "partitionColumn": column,
        "lowerBound": str(lower),
        "upperBound": str(upper),
        "numPartitions": str(num_partitions),
    }


def range_predicates(column: str, lower: int, upper: int, num_partitions: int) -> list[str]:
    """WHERE clauses splitting ``column`` into ranges, as a range-split JDBC read does.

    The stride is ``upper / n - lower / n``; the first clause also takes values
    below the first edge and NULLs, the last takes everything from its edge on,
    so together the clauses select every row exactly once whatever the bounds.
    Pass them as ``predicates`` to ``DataFrameReader.jdbc`` to read each range in
    its own task.
    """
    n = max(1, min(num_partitions, upper - lower))
    stride = upper // n - lower // n
    edges = [lower + stride * i for i in range(1, n)]
    clauses = []
    for i in range(n):
        parts = []
        if i > 0:
            parts.append(f"{column} >= {edges[i - 1]}")
        if i < n - 1:
            parts.append(f"{column} < {edges[i]}")
        clause = " AND ".join(parts) if parts else "1 = 1"
        if i == 0 and n > 1:
            clause = f"{clause} OR {column} IS NULL"
        clauses.append(clause)
    return clauses


def count_rows(df: DataFrame) -> int:
    """Rows in a DataFrame; for a plain Parquet scan Spark answers from file footers."""
    return df.count()


def missing_columns(df: DataFrame, table: str) -> list[str]:
    """Required columns of ``table`` that ``df`` lacks (case-insensitive), sorted."""
    present = {c.lower() for c in df.columns}
    return sorted(c for c in REQUIRED_COLUMNS[table] if c.lower() not in present)


def source_schema_check(spark: SparkSession, source, tables=None) -> DataFrame:
    """One row per source table: the required columns it lacks (empty when none).

    Reads only table schemas (Parquet footers or JDBC metadata), never rows.
    """
    rows = [
        (table, missing_columns(source.load(spark, table), table))
        for table in (tables or tuple(REQUIRED_COLUMNS))
    ]
    return spark.createDataFrame(rows, "table_name string, missing_columns array<string>")


def require_columns(spark: SparkSession, source, tables) -> None:
    """Fail before a load when a source table lacks a column the load reads."""
    check_columns({table: source.load(spark, table) for table in tables})


def check_columns(stored: dict[str, DataFrame]) -> None:
    """Fail when a stored table lacks a column the loads read."""
    problems = {}
    for table, df in stored.items():
        missing = missing_columns(df, table)
        if missing:
            problems[table] = missing
    if problems:
        detail = "; ".join(f"{t}: {', '.join(cols)}" for t, cols in problems.items())
        raise ValueError(f"source tables lack required columns: {detail}")
