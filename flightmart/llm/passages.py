"""Remove passages that documents repeat, found by full-text indexes over shards of the corpus.

A passage is a window of consecutive words. Its anchor is the short run of words
in it with the smallest hash, so equal windows have equal anchors wherever they
stand. Neighbouring windows with one anchor travel together as a stretch to the
anchor's shard, where all equal windows meet. Three things keep this small and
even: stretches whose anchor occurs once are never sent (by a bitmap of fixed
size), frequent word runs are anchors only of windows that have no other, and a
task sends equal stretches once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.llm.fmindex import FMIndex
from flightmart.llm.tokens import text_groups

#: Words of an anchor.
ANCHOR_WORDS = 8
#: Bits of the map of repeated anchors. If it fills up, more is sent to the shards; results stay the same.
MAP_BITS = 1 << 27
#: Word runs that are anchors so often give way to rarer ones; as many as a slice of the map may list.
FREQUENT, FREQUENT_PER_SLICE = 2_000, 64
#: Anchors that a shard should hold on average, of all documents.
SHARD_ANCHORS = 1 << 19
#: Windows of a stretch at most.
STRETCH_WINDOWS = 64
#: Distinct words that a worker remembers the hash of.
MEMO_WORDS = 1_000_000

_SLICE_BITS = 1 << 15
_STRETCHES = "shard long, doc_id long, text_key long, start long, windows long, words binary"
_REPEATS = "doc_id long, text_key long, start long, windows long"


class _WordCodes(dict):
    """The hash of each word, computed when first asked for."""

    def __missing__(self, word: bytes) -> int:
        code = self[word] = xxhash.xxh64_intdigest(word)
        return code


_codes = _WordCodes()


def split_words(text: str) -> list[bytes]:
    """Runs without ASCII white space, which bytes.split() cuts at: \\x20 and \\x09 to \\x0D."""
    return text.encode().split()


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The smallest (or largest) of every ``width`` consecutive values."""
    span = 1
    while 2 * span <= width:
        values, span = pick(values[:-span], values[span:]), 2 * span
    return pick(values[: len(values) - (width - span)], values[width - span :])


class _Group:
    """The word codes of some texts in one row, and the windows that lie within one text."""

    def __init__(self, texts: list[str], window: int):
        if len(_codes) > MEMO_WORDS:
            _codes.clear()
        words = [split_words(t) for t in texts]
        self.first = np.cumsum([0, *map(len, words)])
        self.codes = np.fromiter((_codes[w] for part in words for w in part), np.uint64, int(self.first[-1]))
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.first))
        possible = max(len(self.text) - window + 1, 0)
        self.windows = np.flatnonzero(self.text[:possible] == self.text[len(self.text) - possible :])
        self.runs = np.zeros(max(len(self.codes) - ANCHOR_WORDS + 1, 0), dtype=np.uint64)
        for i in range(ANCHOR_WORDS if len(self.runs) else 0):
            self.runs = (self.runs ^ self.codes[i : i + len(self.runs)]) * np.uint64(0x9E3779B97F4A7C15)
            self.runs ^= self.runs >> np.uint64(29)

    def anchors(self, runs: np.ndarray, window: int) -> np.ndarray:
        """The smallest run of each window."""
        return _sliding(runs, window - ANCHOR_WORDS + 1, np.minimum)


def _count_anchors(texts: list[str], window: int) -> np.ndarray:
    """Every run of words that is the anchor of a window around it, once per place."""
    group = _Group(texts, window)
    if not len(group.windows):
        return np.empty(0, dtype=np.int64)
    span = window - ANCHOR_WORDS + 1
    own = np.zeros(len(group.codes) - window + 1, dtype=np.uint64)
    own[group.windows] = group.anchors(group.runs, window)[group.windows]
    edge = np.zeros(span - 1, dtype=np.uint64)
    around = _sliding(np.concatenate([edge, own, edge]), span, np.maximum)
    return group.runs[group.runs == around].view(np.int64)


def repeated_anchors(documents: DataFrame, window: int) -> tuple[np.ndarray, np.ndarray, int]:
    """A bitmap of the anchors that occur more than once, the most frequent ones, and the number of all."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts, _ in text_groups(batch["text"]):
                anchors, n = np.unique(_count_anchors(texts, window), return_counts=True)
                yield pa.record_batch({"anchor": anchors, "n": n})

    place = F.col("anchor").bitwiseAND(F.lit(MAP_BITS - 1)) + 1
    totals = documents.select("text").mapInArrow(counted, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
    frequent = F.when(F.col("n") >= FREQUENT, F.struct("n", "anchor"))
    slices = totals.groupBy(F.bitmap_bucket_number(place).alias("slice")).agg(
        # An anchor that occurs once marks the place after the last; it is cut off below.
        F.bitmap_construct_agg(F.when(F.col("n") > 1, F.bitmap_bit_position(place))).alias("bits"),
        F.slice(F.sort_array(F.collect_list(frequent), asc=False), 1, FREQUENT_PER_SLICE)["anchor"].alias("frequent"),
        F.sum("n").alias("n"),
    )
    bits, often, n_anchors = np.zeros(MAP_BITS // 8, dtype=np.uint8), [], 0
    for row in slices.collect():
        at = (row["slice"] - 1) * _SLICE_BITS // 8
        bits[at : at + len(row["bits"])] = np.frombuffer(row["bits"], dtype=np.uint8)
        often.extend(row["frequent"])
        n_anchors += row["n"]
    return bits, np.sort(np.array(often, dtype=np.int64).view(np.uint64)), n_anchors


def _stretches(group: _Group, window: int, bits: np.ndarray, often: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchor, first word and number of windows of all stretches whose anchor may occur again."""
    at = group.windows
    low = group.anchors(group.runs, window)[at] & np.uint64(MAP_BITS - 1)
    at = at[(bits[low >> np.uint64(3)] >> (low & np.uint64(7)).astype(np.uint8) & 1).astype(bool)]
    # Frequent runs come after all others.
    runs = group.runs >> np.uint64(1)
    if len(often):
        known = often[np.minimum(np.searchsorted(often, group.runs), len(often) - 1)] == group.runs
        runs |= known.astype(np.uint64) << np.uint64(63)
    anchors = group.anchors(runs, window)[at]
    new = np.ones(len(at), dtype=bool)
    new[1:] = (np.diff(at) != 1) | (anchors[1:] != anchors[:-1]) | (group.text[at[1:]] != group.text[at[:-1]])
    begins = np.flatnonzero(new)
    since = np.arange(len(at)) - np.repeat(begins, np.diff(begins, append=len(at)))
    begins = np.flatnonzero(since % STRETCH_WINDOWS == 0)
    return anchors[begins].view(np.int64), at[begins], np.diff(begins, append=len(at))


def sent_stretches(batch: pa.RecordBatch, window: int, bits: np.ndarray, often: np.ndarray, n_shards: int) -> Iterator[pa.RecordBatch]:
    """The stretches of a batch of documents with their shards; of equal ones only the earliest holds words."""
    for texts, begin in text_groups(batch["text"]):
        group = _Group(texts, window)
        if not len(group.windows):
            continue
        anchors, at, windows = _stretches(group, window, bits, often)
        data = group.codes.tobytes()
        words = [data[8 * a : 8 * b] for a, b in zip(at.tolist(), (at + windows + window - 1).tolist())]
        text = group.text[at]
        doc_ids, keys = (batch[c].slice(begin, len(texts)).take(pa.array(text)) for c in ("doc_id", "text_key"))
        start = at - group.first[text]
        place = _places(doc_ids, start).tolist()
        earliest: dict[bytes, int] = {}
        for w, p in zip(words, place):
            if earliest.get(w, p) >= p:
                earliest[w] = p
        again = np.fromiter((earliest[w] < p for w, p in zip(words, place)), bool, len(words))
        # Stretches known to repeat only pass through a shard; any will do.
        shard = np.where(again, np.arange(len(at)), anchors) % n_shards
        yield pa.record_batch(
            {
                "shard": shard, "doc_id": doc_ids, "text_key": keys, "start": start, "windows": windows,
                "words": pa.array(words, pa.binary(), mask=again),
            }
        )


def _places(doc_ids: pa.Array, start: np.ndarray) -> np.ndarray:
    """Numbers that order words by document, those without id first, then by their place in it."""
    known = doc_ids.is_valid().to_numpy(zero_copy_only=False)
    rank = np.unique(doc_ids.fill_null(0).to_numpy(zero_copy_only=False)[known], return_inverse=True)[1]
    document = np.zeros(len(start), dtype=np.int64)
    document[known] = rank + 1
    return (document << 36) + start


def repeats_in_shard(shard: pa.Table, window: int) -> pa.Table:
    """The windows of a shard that also start earlier, as runs of neighbouring ones."""
    shard = shard.combine_chunks()
    start, windows = shard["start"].to_numpy(), shard["windows"].to_numpy()
    words = shard["words"].to_pylist()
    place = _places(shard["doc_id"].combine_chunks(), start)
    order = np.argsort(place, kind="stable")
    indexed, first = [], {}
    whole = np.array([w is None for w in words], dtype=bool)
    for i in order.tolist():
        if not whole[i]:
            if words[i] not in first:
                first[words[i]] = place[i]
                indexed.append(i)
            elif first[words[i]] < place[i]:
                whole[i] = True
    found_row, found_first, found_windows = [np.flatnonzero(whole)], [np.zeros(int(whole.sum()), dtype=np.int64)], [windows[whole]]
    if indexed:
        row = np.array(indexed)
        codes = np.frombuffer(b"".join(words[i] + bytes(8) for i in indexed), dtype=np.uint64)
        length = windows[row] + window  # with the separator
        ends = np.cumsum(length)
        text = np.unique(codes, return_inverse=True)[1] + 1
        text[ends - 1] = 0
        index = FMIndex(text, int(length.max()))
        owner = np.repeat(np.arange(len(row)), windows[row])
        offset = np.arange(len(owner)) - np.repeat(np.cumsum(windows[row]) - windows[row], windows[row])
        starts = (ends - length)[owner] + offset
        which, low, high = index.repeated(starts, window)
        if len(which):
            # Where the word at each suffix stands in the corpus; a repeated window's first place is its interval's smallest.
            standing = np.full(len(text) + 1, np.iinfo(np.int64).max)
            standing[starts] = place[row][owner] + offset
            in_order = np.append(standing[index.suffixes], 0)
            lows, at = np.unique(low, return_index=True)
            smallest = np.minimum.reduceat(in_order, np.stack([lows, high[at]], axis=1).reshape(-1))[::2]
            later = which[standing[starts[which]] > smallest[np.searchsorted(lows, low)]]
            later.sort()
            new = np.ones(len(later), dtype=bool)
            new[1:] = (np.diff(later) != 1) | (owner[later[1:]] != owner[later[:-1]])
            begins = np.flatnonzero(new)
            found_row.append(row[owner[later[begins]]])
            found_first.append(offset[later[begins]])
            found_windows.append(np.diff(begins, append=len(later)))
    at = np.concatenate(found_row)
    return pa.table(
        {
            "doc_id": shard["doc_id"].take(pa.array(at)), "text_key": shard["text_key"].take(pa.array(at)),
            "start": start[at] + np.concatenate(found_first), "windows": np.concatenate(found_windows),
        }
    )


def _kept_words(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_words, n_removed, kept = [], [], []
        repeats = batch["repeats"].to_pylist()
        for text, found in zip(batch["text"], repeats):
            words = split_words(text.as_py() or "")
            n_words.append(len(words))
            if found:
                removed = np.zeros(len(words) + 1, dtype=np.int64)
                np.add.at(removed, [r["start"] for r in found], 1)
                np.add.at(removed, [r["start"] + r["windows"] + window - 1 for r in found], -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(removed)[:-1] == 0).tolist()]
            n_removed.append(n_words[-1] - len(words))
            kept.append(b" ".join(words))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"], "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64()),
                "text": pa.array(kept, pa.binary()).cast(pa.string()),
            }
        )


def repeated_windows(documents: DataFrame, window: int) -> DataFrame:
    """Where windows of ``window`` words start that also start earlier, in an earlier document or the same one.

    ``documents`` holds ``doc_id``, ``text`` and ``text_key``, a hash of the text. Returns
    both ids and runs of neighbouring windows: the first word's number and how many follow.
    """
    if window < 2 * ANCHOR_WORDS:
        raise ValueError(f"windows need {2 * ANCHOR_WORDS} words at least")
    bits, often, n_anchors = repeated_anchors(documents, window)
    n_shards = -(-n_anchors // SHARD_ANCHORS) or 1
    spread = documents.sparkSession.sparkContext.broadcast((bits, often))

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from sent_stretches(batch, window, *spread.value, n_shards)

    stretches = documents.mapInArrow(sent, _STRETCHES)
    return stretches.groupBy("shard").applyInArrow(lambda shard: repeats_in_shard(shard, window), _REPEATS)


def remove_repeats(documents: DataFrame, window: int = 20) -> DataFrame:
    """Every document without the passages of ``window`` or more words that also start earlier.

    Documents count in ascending ``doc_id``, those without one first. Returns
    ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the kept words joined by
    one space, once for every row. A null text has no words. Rows that share a
    ``doc_id`` are judged as one document's place: none of them comes earlier, so a
    passage that stands at the same place in both stays in both.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_key"))
    found = repeated_windows(rows, window).groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("start", "windows")).alias("repeats"))
    found = found.withColumnsRenamed({"doc_id": "in_doc", "text_key": "in_text"})
    same = rows["doc_id"].eqNullSafe(found["in_doc"]) & (rows["text_key"] == found["in_text"])
    return rows.join(found, same, "left").select("doc_id", "text", "repeats").mapInArrow(
        lambda batches: _kept_words(batches, window), "doc_id long, n_words long, n_removed long, text string"
    )
