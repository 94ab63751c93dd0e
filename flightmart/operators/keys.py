"""Dense surrogate keys and declared-schema conformance.

Dense keys in natural-id order need a global order without funnelling rows
through one task. ``ranked_rows`` range-partitions the rows on the natural id
and a hash of the row (so a hot id spreads over partitions), sorts each
partition, and stages the rows with their partition number and position in a
table under the shared folder. Per-partition counts of that table (one row per
partition) become offsets, joined back as a small table, which turn positions
into global ranks. The staging write cuts the lineage, so a lost executor
cannot change the order between counting and numbering.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.schemas import Column
from flightmart.sources.tables import refuse_misfit

_PART = "_fm_part"
_POS = "_fm_pos"


def with_row_positions(
    df: DataFrame,
    name: str,
    order_by: Sequence[str],
    staging_path: str,
    start_after: int = 0,
    salt: str | None = None,
) -> DataFrame:
    """Add ``name`` = ``start_after`` + the row's rank (1-based) in ascending order.

    Rows with equal ``order_by`` take consecutive ranks in an arbitrary order.
    ``salt`` names an optional column, deterministic per stored row (see
    ``stored_row_position``), that spreads a large group of identical rows over several
    partitions; it is dropped from the result. Ranks cover
    ``start_after + 1 .. start_after + n`` with no gaps, whatever the partitioning.
    The rows are staged at ``staging_path`` (a new folder), which the returned
    frame reads.
    """
    return ranked_rows(df, name, order_by, staging_path, start_after, salt)[0]


def ranked_rows(
    df: DataFrame,
    name: str,
    order_by: Sequence[str],
    staging_path: str,
    start_after: int = 0,
    salt: str | None = None,
    folders: str | None = None,
) -> tuple[DataFrame, int | dict[int, int]]:
    """``with_row_positions`` plus the number of rows ranked.

    ``folders`` names an optional column that never falls as ``order_by`` rises. The rows
    are staged in a folder per value of it, so reading those of one value opens no other files;
    their number is then given per value, from the same pass that numbering needs.
    """
    spark = df.sparkSession
    columns = [c for c in df.columns if c not in (salt, folders)]
    sort_cols = [F.col(f"`{c}`").asc_nulls_first() for c in [*order_by, *(c for c in columns if c not in order_by)]]
    # The range bounds are sampled from these few narrow values, not from whole rows.
    spread = [F.xxhash64(*[F.col(f"`{c}`") for c in columns]), *([F.col(f"`{salt}`")] if salt else [])]
    kept = [F.col(f"`{c}`") for c in (*columns, *([folders] if folders else []))]
    staged_rows = (
        df.repartitionByRange(*sort_cols[: len(order_by)], *spread)
        .sortWithinPartitions(*([F.col(folders).asc_nulls_first()] if folders else []), *sort_cols)
        .select(
            *kept,
            F.spark_partition_id().alias(_PART),
            F.monotonically_increasing_id().alias("_fm_id"),
        )
        .select(
            *kept,
            F.col(_PART),
            (F.col("_fm_id") - F.shiftleft(F.col(_PART).cast("bigint"), 33)).alias(_POS),
        )
    )
    staged_rows.write.partitionBy(*([folders] if folders else [])).parquet(staging_path)
    staged = spark.read.schema(staged_rows.schema).parquet(staging_path)
    # One row per range partition (bounded by the shuffle partition count) and folder in it.
    groups = [_PART, *([folders] if folders else [])]
    counts = sorted(staged.groupBy(*groups).agg(F.count(F.lit(1))).collect(), key=lambda r: r[0])
    total = 0
    starts, per_folder = {}, {}
    for part, *folder, rows in counts:
        starts.setdefault(part, start_after + total + 1)
        total += rows
        for value in folder:
            per_folder[value] = per_folder.get(value, 0) + rows
    first_rank = F.broadcast(spark.createDataFrame(list(starts.items()), f"{_PART} int, _fm_first bigint"))
    ranked = staged.join(first_rank, _PART).select(
        (F.col("_fm_first") + F.col(_POS)).alias(name), *kept
    )
    return ranked, per_folder if folders else total


def stored_row_position(rows: DataFrame):
    """A deterministic value per stored row (file and row index), or None.

    Available while ``rows`` are a projection of a file scan; it tells exact
    copies apart, so a large group of them can be spread over partitions, and
    it is the same whenever a task is retried.
    """
    position = F.xxhash64(F.col("_metadata.file_path"), F.col("_metadata.row_index"))
    try:
        rows.select(position).schema
    except AnalysisException:
        return None
    return position


def with_surrogate_key(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    staging_path: str,
    start_after: int = 0,
    salt: str | None = None,
) -> DataFrame:
    """Add a dense 64-bit surrogate key following the natural order.

    Keys are ``start_after + 1 .. start_after + n`` in ascending ``order_by``;
    pass the target's largest existing key as ``start_after`` so appends
    continue the sequence.
    """
    return with_row_positions(df, key, order_by, staging_path, start_after, salt)


def conform_schema(df: DataFrame, columns: Sequence[Column]) -> DataFrame:
    """Hold rows to declared columns: declared types, lengths, NULL for absent columns.

    Values are cast to the declared types. A value longer than its declared
    length (in characters), or one the declared type cannot hold, fails the job
    with an error naming the column; nothing is truncated. Columns are matched
    by name, case-insensitively.
    """
    present = {c.lower(): c for c in df.columns}
    out = []
    for column in columns:
        stored = present.get(column.name.lower())
        if stored is None:
            out.append(F.lit(None).cast(column.type).alias(column.name))
            continue
        value = F.col(f"`{stored}`")
        converted = value.try_cast(column.type)
        checked = refuse_misfit(value, column.name, column.type)
        if column.max_length is not None:
            checked = checked.when(
                F.char_length(value.cast("string")) > F.lit(column.max_length),
                F.raise_error(
                    F.lit(f"column {column.name}: value longer than {column.max_length} characters")
                ),
            )
        out.append(checked.otherwise(converted).cast(column.type).alias(column.name))
    return df.select(*out)
