"""Nearest neighbours by inner product over randomly rotated one-bit codes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightmart.sources.staging import staged

#: Code bits per vector component.
BITS_PER_COMPONENT = 4
#: Width of the error bounds in standard errors; about one estimate in 200 lies above its bound.
ERROR_WIDTH = 2.6
#: Vectors and queries that are compared in one task at a time.
BLOCK_VECTORS, BLOCK_QUERIES = 1 << 14, 1 << 14

_INDEX = "vec_id long, vector binary, code binary, length double, shrink double"


def usable(vector: Column) -> Column:
    """True for vectors that hold only finite numbers, not all zero."""
    numbers = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & numbers & F.exists(vector, lambda x: x != 0), F.lit(False))


def rotation(size: int, seed: int = 17) -> np.ndarray:
    """Orthonormal rows that turn a vector of ``size`` components into BITS_PER_COMPONENT times as many."""
    square = np.random.default_rng(seed).normal(size=(size * BITS_PER_COMPONENT, size))
    return np.linalg.qr(square)[0].T.astype(np.float32)


def build_index(vectors: DataFrame) -> DataFrame:
    """One row per usable vector of ``vec_id`` and ``embedding``: its sign bits after the rotation and two scalars.

    ``length`` is the vector's, ``shrink`` the inner product of its direction
    with its code's. Vectors with another number of components than most can't be
    compared and are left out, like null, zero and non-finite ones; of equally frequent sizes the larger counts.
    """
    good = vectors.where(usable(F.col("embedding"))).select(F.col("vec_id").cast("long"), "embedding")
    sizes = good.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size"))
    most = sizes.first()
    size = most["size"] if most else 1

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = rotation(size)
        for batch in batches:
            if not len(batch):
                continue
            own = batch["embedding"].flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
            length = np.linalg.norm(own, axis=1)
            turned = (own / length[:, None]) @ turn
            code = np.packbits(turned > 0, axis=1)
            yield pa.record_batch(
                {
                    "vec_id": batch["vec_id"],
                    "vector": pa.array([v.tobytes() for v in own], pa.binary()),
                    "code": pa.array([c.tobytes() for c in code], pa.binary()),
                    "length": length,
                    "shrink": np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1]),
                }
            )

    return good.where(F.size("embedding") == size).mapInArrow(encoded, _INDEX)


def _matrix(column: pa.ChunkedArray, dtype: str, rows: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=dtype).reshape(rows, -1)


def search_block(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """Each query's ``k`` nearest vectors of a block, itself excluded.

    Inner products are estimated from the codes. A vector is compared exactly if
    the upper bound of its estimate reaches the k-th best lower bound.
    """
    empty = pa.table({c: pa.array([], t) for c, t in (("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64()))})
    if not len(queries) or not len(vectors):
        return empty
    own, ids = _matrix(vectors["vector"], "<f8", len(vectors)), vectors["vec_id"].to_numpy()
    signs = np.unpackbits(_matrix(vectors["code"], "u1", len(vectors)), axis=1)
    length, shrink = vectors["length"].to_numpy(), vectors["shrink"].to_numpy()
    signs = signs.astype(np.float32) * 2 - 1
    scale = (length / shrink / np.sqrt(signs.shape[1])).astype(np.float32)
    error = (length * np.sqrt(np.maximum(1 - shrink**2, 0)) / shrink * ERROR_WIDTH / np.sqrt(signs.shape[1] - 1)).astype(np.float32)
    asked, asked_ids = _matrix(queries["vector"], "<f8", len(queries)), queries["vec_id"].to_numpy()
    turn, found = rotation(own.shape[1]), []
    for start in range(0, len(asked), 256):
        part = asked[start : start + 256]
        estimate = (part.astype(np.float32) @ turn) @ signs.T * scale
        width = np.linalg.norm(part, axis=1).astype(np.float32)[:, None] * error
        nth = min(k + 1, len(ids))  # one more, for the query itself
        floor = -np.partition(width - estimate, nth - 1, axis=1)[:, nth - 1]
        near = estimate + width >= floor[:, None]
        for query, query_id, candidates in zip(part, asked_ids[start:].tolist(), near):
            at = np.flatnonzero(candidates & (ids != query_id))
            scores = own[at] @ query
            best = np.lexsort((ids[at], -scores))[:k]
            found.append((np.full(len(best), query_id), ids[at][best], scores[best]))
    return pa.table(dict(zip(empty.column_names, map(np.concatenate, zip(*found)))))


def nearest(index: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` nearest vectors of each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both sides come from :func:`build_index`. Both are dealt into blocks, and
    every pair of blocks is compared by one task. Ties go to the smaller id. Rows
    that repeat an id count once, as queries and as neighbours.
    """
    once = lambda rows: rows.groupBy("vec_id").agg(F.min(F.struct(*[c for c in rows.columns if c != "vec_id"])).alias("v")).select("vec_id", "v.*")
    index, queries = staged(once(index), "vector-index"), staged(once(queries).drop("code"), "vector-queries")
    n_blocks = max(1, -(-index.count() // BLOCK_VECTORS))
    n_groups = max(1, -(-queries.count() // BLOCK_QUERIES))
    block, group = (F.pmod(F.xxhash64("vec_id"), F.lit(n)) for n in (n_blocks, n_groups))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    left = queries.withColumn("query_block", group).withColumn("vector_block", every(n_blocks))
    right = index.withColumn("vector_block", block).withColumn("query_block", every(n_groups))
    pair = ["query_block", "vector_block"]
    found = left.groupBy(*pair).cogroup(right.groupBy(*pair)).applyInArrow(
        lambda q, v: search_block(q, v, k), "query_id long, vec_id long, score double"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
