"""Token ids in entropy-coded files: canonical Huffman codes from global counts.

A file set is a Parquet table with one row per block of consecutive documents,
in ascending document order over its part files, beside a table of code lengths
and one of first blocks. Spark's writer commits it, so lost executors leave no
half-written files. A block holds its documents' ids as one bit string and the
bit offset of every ``CHECKPOINT``-th id, from each of which decoding may start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightmart.sources.staging import staged
from flightmart.llm.tokens import encode_tokens, smallest_id_type

#: Longest code in bits, enough for vocabularies of up to 2**MAX_BITS ids.
MAX_BITS = 18
#: A block is closed when it holds so many ids; one document never spans two blocks.
BLOCK_IDS = 1 << 18
#: Ids between two stored bit offsets of a block.
CHECKPOINT = 256

_BLOCKS = (
    "part int, block int, n_ids long, ids_before long, doc_ids binary, n_tokens binary, bit_offsets binary, payload binary"
)


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Optimal code lengths of at most ``max_bits`` for ids with these counts (package-merge).

    An id that never occurs has length 0; a single id has length 1.
    """
    lengths = np.zeros(len(counts), dtype=np.uint8)
    used = np.flatnonzero(counts)
    if len(used) <= 1:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} ids need codes of more than {max_bits} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    weights = counts[used].astype(np.float64)
    levels, packages = [], np.empty(0)
    for _ in range(max_bits):
        merged = np.concatenate([weights, packages])
        order = np.argsort(merged, kind="stable")
        levels.append(order < len(weights))
        merged = merged[order]
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
    take = 2 * len(used) - 2
    for is_id in reversed(levels):
        ids = int(is_id[:take].sum())
        lengths[used[:ids]] += 1
        take = 2 * (take - ids)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """The code of each id: codes count upwards by length, then id."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    codes = np.zeros(len(lengths), dtype=np.uint64)
    spans = np.uint64(1) << (np.uint64(MAX_BITS) - lengths[order].astype(np.uint64))
    starts = np.cumsum(spans) - spans
    codes[order] = starts >> (np.uint64(MAX_BITS) - lengths[order].astype(np.uint64))
    return codes


def decoding_table(lengths: np.ndarray) -> np.ndarray:
    """For every string of MAX_BITS bits: 32 times the id whose code it starts with, plus that code's length."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    spans = 1 << (MAX_BITS - lengths[order].astype(np.int64))
    rest = (1 << MAX_BITS) - int(spans.sum())
    return np.concatenate([np.repeat(32 * order + lengths[order], spans), np.ones(rest, dtype=np.int64)]).astype(np.uint32)


def encode_block(ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The ids' codes as one bit string, and the bit offset of every CHECKPOINT-th id."""
    if not len(ids):
        return b"", np.empty(0, dtype=np.int64)
    found = (codes.astype(np.uint32) << np.uint32(5) | lengths)[ids]
    size, code = found & np.uint32(31), (found >> np.uint32(5)).astype(np.uint64)
    ends = np.cumsum(size, dtype=np.int64)
    starts = ends - size
    at = starts >> 6
    # Free bits of the word after the code; negative if some of it runs into the next word.
    left = ((at + 1) << 6) - ends
    words = np.zeros(int(ends[-1]) // 64 + 2, dtype=np.uint64)
    spill = np.flatnonzero(left < 0)
    here = code << np.maximum(left, 0).astype(np.uint64)
    here[spill] = code[spill] >> (-left[spill]).astype(np.uint64)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    words[at[first]] = np.add.reduceat(here, first)
    words[at[spill] + 1] += code[spill] << (64 + left[spill]).astype(np.uint64)
    return words.astype(">u8").tobytes()[: -(-int(ends[-1]) // 8)], starts[::CHECKPOINT]


def decode_block(payload: bytes, offsets: np.ndarray, n_ids: int, table: np.ndarray) -> np.ndarray:
    """The ids of a block; all its checkpoints are followed side by side."""
    data = np.frombuffer(payload + bytes(8), dtype=np.uint8).astype(np.uint32)
    at = offsets.astype(np.uint32 if len(payload) < 1 << 28 else np.int64)
    out = np.empty((CHECKPOINT, len(at)), dtype=np.uint32)
    window = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
    end = at.dtype.type(8 * (len(window) - 1))
    for step in range(CHECKPOINT):
        at = np.minimum(at, end)
        bits = (window[at >> 3] << (at & 7).astype(np.uint32)) >> np.uint32(32 - MAX_BITS)
        out[step] = found = table[bits]
        at = at + (found & 31)
    return (out >> 5).T.reshape(-1)[:n_ids]


def _count_ids(batches: Iterator[pa.RecordBatch], dtype: str) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, dtype=np.int64)
    for batch in batches:
        counts = np.bincount(np.frombuffer(b"".join(batch["ids"].to_pylist()), dtype), minlength=len(total))
        counts[: len(total)] += total
        total = counts
    used = np.flatnonzero(total)
    yield pa.record_batch({"id": used.astype(np.int64), "n": total[used]})


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Encode all texts and write their ids, ``end_id`` after each document, to ``path``.

    Documents are stored in ascending ``doc_id`` order (a null id first, rows
    with the same id in any order); a null text counts as empty. Only the counts
    of the vocabulary's ids reach the driver.
    """
    spark = documents.sparkSession
    dtype = smallest_id_type(tokenizer)
    ids = encode_tokens(F.col("text"), tokenizer, end_id, dtype)
    encoded = staged(documents.select("doc_id", ids.alias("ids")), "token-ids")
    counted = encoded.select("ids").mapInArrow(lambda batches: _count_ids(batches, dtype), "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(max((r.id for r in counted), default=0) + 1, dtype=np.int64)
    for row in counted:
        counts[row.id] = row.n
    lengths = code_lengths(counts)
    codes, width = canonical_codes(lengths), np.dtype(dtype).itemsize

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, block, before, held, size = TaskContext.get().partitionId(), 0, 0, [], 0

        def closed() -> pa.RecordBatch:
            n_tokens = np.array([len(ids) // width for _, ids in held], dtype="<u4")
            ids = np.frombuffer(b"".join(ids for _, ids in held), dtype)
            payload, offsets = encode_block(ids, codes, lengths)
            known = np.array([d is not None for d, _ in held], dtype=bool)
            doc_ids = np.array([d or 0 for d, _ in held], dtype="<i8")
            row = [part, block, len(ids), before, doc_ids.tobytes() + np.packbits(known).tobytes(), n_tokens.tobytes(), offsets.astype("<u8").tobytes(), payload]
            types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), *[pa.binary()] * 4]
            names = [c.split()[0] for c in _BLOCKS.split(", ")]
            return pa.record_batch([pa.array([v], t) for v, t in zip(row, types)], names=names)

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), batch["ids"].to_pylist()):
                held.append((doc_id, ids))
                size += len(ids) // width
                if size >= BLOCK_IDS:
                    yield closed()
                    block, before, held, size = block + 1, before + size, [], 0
        if held:
            yield closed()

    ordered = encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(blocks, _BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks")
    used = np.flatnonzero(lengths)
    pairs = pa.table({"id": used.astype(np.int64), "length": lengths[used].astype(np.int32)})
    spark.createDataFrame(pairs).coalesce(1).write.parquet(f"{path}/code-lengths")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document's ids from the files at ``path``.

    Columns: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids`` (little-endian unsigned 32-bit integers).
    """
    known = spark.read.parquet(f"{path}/code-lengths").collect()
    lengths = np.zeros(max((r.id for r in known), default=0) + 1, dtype=np.uint8)
    for row in known:
        lengths[row.id] = row.length
    stored = spark.read.schema(_BLOCKS).parquet(f"{path}/blocks")
    # One row per part file; a block knows how many ids of its own part come before it.
    parts = stored.groupBy("part").agg(F.sum("n_ids").alias("ids"))
    part_starts = parts.select("part", (F.sum("ids").over(Window.orderBy("part")) - F.col("ids")).alias("part_start"))

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = decoding_table(lengths)
        for batch in batches:
            for row in batch.to_pylist():
                n_tokens = np.frombuffer(row["n_tokens"], dtype="<u4").astype(np.int64)
                n = len(n_tokens)
                known = np.unpackbits(np.frombuffer(row["doc_ids"][8 * n :], dtype=np.uint8))[:n] == 0
                offsets = np.frombuffer(row["bit_offsets"], dtype="<u8")
                data = decode_block(row["payload"], offsets, row["n_ids"], table).astype("<u4").tobytes()
                ends = np.cumsum(n_tokens)
                ids = [data[4 * (e - k) : 4 * e] for e, k in zip(ends.tolist(), n_tokens.tolist())]
                doc_ids = pa.array(np.frombuffer(row["doc_ids"][: 8 * n], dtype="<i8"), mask=known)
                yield pa.record_batch(
                    {"doc_id": doc_ids, "start": row["part_start"] + row["ids_before"] + ends - n_tokens, "n_tokens": n_tokens, "ids": pa.array(ids, pa.binary())}
                )

    return stored.join(F.broadcast(part_starts), "part").mapInArrow(decoded, "doc_id long, start long, n_tokens long, ids binary")


