"""Join-side sizing: broadcast a side only after checking that it is small."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest side that joins broadcast, in bytes of its values. Reference tables (about
# 10,000 airports and timetables, a few hundred airlines) stay far below it.
BROADCAST_MAX_BYTES = 48 << 20


def _bytes_of(value: Column, kind: T.DataType) -> Column:
    """Bytes of a value: strings and binaries by length, nested values by all they hold, others 8."""
    if isinstance(kind, (T.StringType, T.BinaryType)):
        size = F.octet_length(value)
    elif isinstance(kind, T.StructType):
        size = sum((_bytes_of(value[f.name], f.dataType) for f in kind.fields), F.lit(8))
    elif isinstance(kind, T.ArrayType):
        each = lambda total, item: total + F.lit(8) + _bytes_of(item, kind.elementType)
        size = F.aggregate(value, F.lit(8).cast("long"), lambda total, item: each(total, item).cast("long"))
    elif isinstance(kind, T.MapType):
        halves = ((F.map_keys(value), kind.keyType), (F.map_values(value), kind.valueType))
        size = sum((_bytes_of(part, T.ArrayType(own)) for part, own in halves), F.lit(0))
    else:
        return F.lit(8)
    return F.coalesce(size.cast("long"), F.lit(8))


def value_bytes(df: DataFrame) -> int:
    """Bytes that the rows' values take, plus 16 a row. Only sums leave the tasks; no rows are gathered."""
    sizes = [_bytes_of(F.col(f"`{field.name}`"), field.dataType) for field in df.schema.fields]
    return int(df.agg(F.sum(sum(sizes, F.lit(16)).cast("long"))).first()[0] or 0)


def bounded_broadcast(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``df`` marked for broadcast when its values take at most ``max_bytes``.

    A larger side is left to Spark's own join choice (sort-merge, with adaptive
    skew splitting).
    """
    return F.broadcast(df) if value_bytes(df) <= max_bytes else df
