"""Pack documents into training sequences of a fixed length (best-fit, longest first within a group)."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.sources.staging import staged
from flightmart.llm.tokens import token_ids

#: Sequences that may be open at once in one group of pieces.
OPEN_SEQUENCES = 1 << 13
#: Mean number of pieces packed together by one task at a time.
GROUP_PIECES = 1 << 13
#: Stretches that an ordered table is cut into at least. Copies half a table apart then never share a sequence.
LEAST_STRETCHES = 4

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
_NUMBERED = f"{_PIECES}, row long"


def best_fit(lengths: list[int], capacity: int, open_limit: int = OPEN_SEQUENCES) -> list[tuple[int, int]]:
    """The sequence number and offset of each length, in order of arrival.

    Each goes to the open sequence with the least free space that holds it. A
    bitset marks the free spaces that occur among the open sequences; when
    ``open_limit`` are open and another is needed, the fullest closes.
    """
    waiting: dict[int, list[int]] = {}  # open sequences by free space
    free = n_open = n_sequences = 0
    placed = []

    def take(space: int) -> int:
        nonlocal free, n_open
        sequence = waiting[space].pop()
        if not waiting[space]:
            free ^= 1 << space
        n_open -= 1
        return sequence

    for length in lengths:
        if fitting := free >> length:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = take(space)
        else:
            sequence, space = n_sequences, capacity
            n_sequences += 1
        placed.append((sequence, capacity - space))
        if space == length:
            continue
        if n_open >= open_limit:
            take((free & -free).bit_length() - 1)
        waiting.setdefault(space - length, []).append(sequence)
        free |= 1 << (space - length)
        n_open += 1
    return placed


def cut_pieces(n_tokens: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: full ones, after a shorter first one if it doesn't divide."""
    head = n_tokens % capacity
    return [(0, head)] * (head > 0) + [(s, capacity) for s in range(head, n_tokens, capacity)]


def document_pieces(documents: DataFrame, tokenizer: str, capacity: int, end_id: int = 0, order: str | None = None) -> DataFrame:
    """The pieces of every document's ids, ``end_id`` included, with their CRC-32. A null text is empty.

    ``row`` tells repeated rows apart: the value of column ``order``, or else a number given here.
    """

    end = end_id.to_bytes(4, "little")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (doc_id, i, start, length, zlib.crc32(memoryview(ids)[4 * start : 4 * (start + length)]), row)
                for doc_id, row, ids in zip(
                    batch["doc_id"].to_pylist(), batch["row"].to_pylist(), (i + end for i in token_ids(batch["text"], tokenizer))
                )
                for i, (start, length) in enumerate(cut_pieces(len(ids) // 4, capacity))
            ]
            columns = list(zip(*rows)) or [()] * 6
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=[c.split()[0] for c in _NUMBERED.split(", ")])

    row = F.col(order).cast("long") if order else F.monotonically_increasing_id()
    return documents.select("doc_id", "text", row.alias("row")).mapInArrow(pieces, _NUMBERED)


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, order: str | None = None) -> DataFrame:
    """Place every document in sequences of at most ``capacity`` tokens; only longer ones are cut.

    Returns one row per piece: ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset`` (its place there, without
    gaps). Pieces are dealt into groups of about ``GROUP_PIECES``, each packed by
    itself with its longest pieces first; a group leaves about one sequence
    unfilled. Repeated rows are packed once per row.

    ``order`` names a column that numbers the rows from 1 in the order in which
    they are to be read. Groups are then stretches of that order and
    ``sequence_id`` follows it. Without it, pieces are dealt at random.
    """
    pieces = staged(document_pieces(documents, tokenizer, capacity, end_id, order), "pieces")
    n_pieces, last = pieces.agg(F.count("*"), F.max("row")).first()
    # A group's number is the high half of its sequences' ids.
    groups = max(LEAST_STRETCHES if order else 1, round(n_pieces / GROUP_PIECES))
    stretch = F.floor((F.col("row") - 1) / F.lit(float(last or 1)) * groups)
    group = stretch if order else F.pmod(F.xxhash64("row", "piece"), F.lit(groups))

    def packed(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("row", "ascending"), ("piece", "ascending")])
        placed = best_fit(table["length"].to_pylist(), capacity)
        # Sequences are numbered by their earliest row, not by the length of their longest piece.
        earliest: dict[int, int] = {}
        for (sequence, _), row in zip(placed, table["row"].to_pylist()):
            earliest[sequence] = min(row, earliest.get(sequence, row))
        first = table["pack_group"][0].as_py() << 32
        number = {s: first + i for i, s in enumerate(sorted(earliest, key=lambda s: (earliest[s], s)))}
        return table.drop_columns(["pack_group", "row"]).append_column(
            "sequence_id", pa.array([number[s] for s, _ in placed], pa.int64())
        ).append_column("offset", pa.array([o for _, o in placed], pa.int64()))

    grouped = pieces.withColumn("pack_group", group.cast("long")).groupBy("pack_group")
    return grouped.applyInArrow(packed, f"{_PIECES}, sequence_id long, offset long")
