"""Phrases that occur more often than their parts suggest, from suffix trees over groups of prefixes.

The corpus is partitioned vertically: a phrase belongs to the group of its first
word, and groups hold about as many suffixes as fit in memory. A first word with
more suffixes than that is extended by the next two words. Each group builds the
trees of its prefixes by itself, cut off at the longest phrase, and reads phrase
counts from the totals of their leaves.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightmart.sources.staging import staged
from flightmart.llm.tokens import text_groups

#: Words of a phrase at most; a suffix's words are packed in one 64-bit number while counting.
LONGEST = 4
#: Suffixes that a group of prefixes should hold.
GROUP_SUFFIXES = 1 << 22
#: Words that a task gathers of one language before it sends its suffixes.
CHUNK_WORDS = 1 << 21
#: Bits of the map of frequent words. If it fills up, more suffixes are sent; results stay the same.
MAP_BITS = 1 << 26

_SEED = 42
_COUNTS = "lang string, word string, n long"
_SUFFIXES = "lang string, prefix_group long, words binary, suffixes binary, counts binary"
_PHRASES = "lang string, phrase string, n long"
#: Ends of pieces become line feeds, tabs spaces.
_ENDS = bytes.maketrans(b".,;:!?\x0b\x0c\r\t", b"\n" * 9 + b" ")


def _tokens(texts: list[str]) -> list[bytes]:
    """All words in order, with A-Z in lower case; a line feed ends a piece, empty strings mean nothing."""
    data = "\n".join(texts).encode().lower().translate(_ENDS)
    return data.replace(b"\n", b" \n ").split(b" ")


def _by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, list[str]]]:
    for lang in batch["lang"].unique().to_pylist():
        rows = batch.filter(pa.compute.equal(batch["lang"], lang))
        for texts, _ in text_groups(rows["text"]):
            yield lang, texts


def count_words(documents: DataFrame) -> DataFrame:
    """How often each word occurs per language; a row without ``word`` counts all of them."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sent(lang: str, counts: Counter) -> pa.RecordBatch:
            del counts[b"\n"], counts[b""]
            words = pa.array([None, *counts], pa.binary()).cast(pa.string())
            return pa.record_batch({"lang": pa.array([lang] * len(words), pa.string()), "word": words, "n": pa.array([counts.total(), *counts.values()], pa.int64())})

        held: dict[str, Counter] = {}
        for batch in batches:
            for lang, texts in _by_language(batch):
                held.setdefault(lang, Counter()).update(_tokens(texts))
                if sum(map(len, held.values())) > CHUNK_WORDS // 4:
                    yield from (sent(*item) for item in held.items())
                    held = {}
        yield from (sent(*item) for item in held.items())

    return documents.mapInArrow(counted, _COUNTS).groupBy("lang", "word").agg(F.sum("n").alias("n"))


class _Vocabulary(dict):
    """Numbers the frequent words of a chunk from 1 as they come; other words are 0, which ends a piece."""

    def __init__(self, lang: str, bits: np.ndarray):
        super().__init__({b"": -1, b"\n": 0})
        self.words, self.codes = [b""], [0]
        self._seed, self._bits = xxhash.xxh64_intdigest(lang.encode(), _SEED), bits

    def __missing__(self, word: bytes) -> int:
        code = xxhash.xxh64_intdigest(word, self._seed)
        place = code % MAP_BITS
        number = 0
        if self._bits[place >> 3] >> (place & 7) & 1:
            number = len(self.words)
            self.words.append(word)
            self.codes.append(code)
        self[word] = number
        return number


def suffix_rows(lang: str, vocabulary: _Vocabulary, ids: np.ndarray, often: set[int], n_groups: int) -> Iterator[tuple]:
    """The distinct suffixes of a chunk that begin with two frequent words, with counts, one row per prefix group."""
    used, local = np.unique(np.append(ids, 0), return_inverse=True)
    if len(used) > 1 << 16:
        # More words than 16 bits can number; an overlap keeps the suffixes that begin in the first half.
        half = len(ids) // 2
        yield from suffix_rows(lang, vocabulary, ids[: half + LONGEST - 1], often, n_groups)
        yield from suffix_rows(lang, vocabulary, ids[half:], often, n_groups)
        return
    padded = np.concatenate([local[:-1], np.zeros(LONGEST, dtype=np.int64)]).astype(np.uint64)
    n = len(ids)
    key, going = padded[:n].copy(), padded[:n] > 0
    for i in range(1, LONGEST):
        going &= padded[i : n + i] > 0
        key = key << np.uint64(16) | np.where(going, padded[i : n + i], np.uint64(0))
    key, counts = np.unique(key[(padded[:n] > 0) & (padded[1 : n + 1] > 0)], return_counts=True)
    if not len(key):
        return
    suffixes = np.stack([(key >> np.uint64(16 * (LONGEST - 1 - i))) & np.uint64(0xFFFF) for i in range(LONGEST)], axis=1).astype(np.int64)
    codes = np.array(vocabulary.codes, dtype=np.uint64)[used]
    group = codes[suffixes[:, 0]]
    extended = np.isin(group, np.fromiter(often, np.uint64, len(often)))
    longer = (group * np.uint64(31) + codes[suffixes[:, 1]]) * np.uint64(31) + codes[suffixes[:, 2]]
    longer ^= longer >> np.uint64(32)
    # Groups of extended prefixes are numbered after the others.
    group = np.where(extended, longer % np.uint64(n_groups) + np.uint64(n_groups), group % np.uint64(n_groups)).astype(np.int64)
    order = np.argsort(group, kind="stable")
    bounds = np.flatnonzero(np.diff(group[order], prepend=-1)).tolist() + [len(order)]
    for a, b in zip(bounds, bounds[1:]):
        at = order[a:b]
        known, numbers = np.unique(suffixes[at], return_inverse=True)
        words = b"\n".join(vocabulary.words[i] for i in used[known].tolist())
        yield lang, int(group[at[0]]), words, numbers.reshape(-1).astype("<u2").tobytes(), counts[at].astype("<u4").tobytes()


def tree_counts(rows: pa.Table, n_groups: int, least: int) -> pa.Table:
    """The phrases of a group of prefixes that occur ``least`` times, by the totals of the leaves below them.

    Of an extended prefix, phrases of two words are spread over groups and all returned.
    """
    vocabulary: dict[bytes, int] = {b"": 0}
    parts = []
    for words, numbers in zip(rows["words"].to_pylist(), rows["suffixes"].to_pylist()):
        # Word 0, the empty one, marks the end of a suffix.
        own = np.array([vocabulary.setdefault(w, len(vocabulary)) for w in words.split(b"\n")])
        parts.append(own[np.frombuffer(numbers, "<u2")].reshape(-1, LONGEST))
    suffixes = np.concatenate(parts)
    counts = np.frombuffer(b"".join(rows["counts"].to_pylist()), "<u4").astype(np.int64)
    size = len(vocabulary)
    head, tail = suffixes[:, 0] * size + suffixes[:, 1], suffixes[:, 2] * size + suffixes[:, 3]
    order = np.lexsort((tail, head))
    suffixes, counts = suffixes[order], counts[order]
    words, partial = list(vocabulary), rows["prefix_group"][0].as_py() >= n_groups
    phrases, found = [], []
    differs = np.zeros(len(suffixes), dtype=bool)
    differs[0] = True
    differs[1:] = suffixes[1:, 0] != suffixes[:-1, 0]
    for depth in range(2, LONGEST + 1):
        differs[1:] |= suffixes[1:, depth - 1] != suffixes[:-1, depth - 1]
        nodes = np.flatnonzero(differs)
        totals = np.add.reduceat(counts, nodes)
        kept = (suffixes[nodes, depth - 1] > 0) & ((totals >= least) | (partial and depth == 2))
        phrases += [b" ".join([words[i] for i in node]) for node in suffixes[nodes[kept], :depth].tolist()]
        found.append(totals[kept])
    return pa.table(
        {
            "lang": pa.array([rows["lang"][0].as_py()] * len(phrases), pa.string()),
            "phrase": pa.array(phrases, pa.binary()).cast(pa.string()), "n": np.concatenate(found),
        }
    )


def count_phrases(documents: DataFrame, words: DataFrame, least: int) -> DataFrame:
    """Phrases of two to ``LONGEST`` words that occur ``least`` times: ``lang``, ``phrase``, ``n``.

    ``words`` holds the counts of all words that occur as often; a phrase can't hold any other.
    """
    code = F.xxhash64("lang", "word")
    place = F.pmod(code, F.lit(MAP_BITS)) + 1
    marked = words.where(F.col("word").isNotNull())
    slices = marked.groupBy(F.bitmap_bucket_number(place).alias("slice")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"), F.sum("n").alias("n")
    )
    bits, total = np.zeros(MAP_BITS // 8, dtype=np.uint8), 0
    for row in slices.collect():
        bits[(row["slice"] - 1) * 4096 :][:4096] = np.frombuffer(row["bits"], dtype=np.uint8)
        total += row["n"]
    n_groups = -(-total // GROUP_SUFFIXES) or 1
    # At most one word per group is that frequent.
    often = {r["code"] % (1 << 64) for r in marked.where(F.col("n") > GROUP_SUFFIXES).select(code.alias("code")).collect()}
    spread = documents.sparkSession.sparkContext.broadcast(bits)

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, tuple[_Vocabulary, list[np.ndarray]]] = {}

        def rows(lang: str) -> Iterator[pa.RecordBatch]:
            vocabulary, ids = held.pop(lang)
            columns = list(zip(*suffix_rows(lang, vocabulary, np.concatenate(ids), often, n_groups)))
            if columns:
                kinds = [pa.string(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
                names = [c.split()[0] for c in _SUFFIXES.split(", ")]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds)], names=names)

        for batch in batches:
            for lang, texts in _by_language(batch):
                vocabulary, ids = held.setdefault(lang, (_Vocabulary(lang, spread.value), []))
                tokens = _tokens([*texts, ""])
                numbers = np.fromiter(map(vocabulary.__getitem__, tokens), np.int64, len(tokens))
                ids.append(numbers[numbers >= 0])
                if sum(len(part) for _, own in held.values() for part in own) > CHUNK_WORDS:
                    for held_lang in list(held):
                        yield from rows(held_lang)
        for held_lang in list(held):
            yield from rows(held_lang)

    suffixes = documents.mapInArrow(sent, _SUFFIXES)
    counted = suffixes.groupBy("lang", "prefix_group").applyInArrow(lambda rows: tree_counts(rows, n_groups, least), _PHRASES)
    return counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _part(words: Column, start: int | Column, length: int | Column) -> Column:
    return F.concat_ws(" ", F.slice(words, start, length))


def mine_phrases(documents: DataFrame, least: int = 30, top: int = 2000) -> DataFrame:
    """Each language's ``top`` phrases by how much more often they occur than their parts.

    Words are in lower case (A-Z only); phrases don't reach over punctuation or line
    ends. A phrase of two to four words that occurs ``a`` times, at least ``least``, is
    cut in two; with ``l`` and ``r`` the counts of the parts, its score is 2,000,000 a /
    (l + r), rounded down, at the cut where that is lowest. A phrase is left out if a
    longer one that holds it occurs at least 80 % as often. A null ``lang`` counts as
    'und', a null text as empty, repeated rows each time. ``n`` counts all words of the language.
    """
    rows = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = staged(count_words(rows).where(F.col("word").isNull() | (F.col("n") >= least)), "word-counts")
    phrases = staged(count_phrases(rows, words, least), "phrase-counts")
    known = phrases.unionByName(words.where(F.col("word").isNotNull()).withColumnRenamed("word", "phrase"))
    split = phrases.select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    size = F.size("words")

    cut = split.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    parts = cut.select("lang", "phrase", "a", "k", _part(F.col("words"), 1, F.col("k")).alias("first"), _part(F.col("words"), F.col("k") + 1, size).alias("rest"))
    lookup = lambda name, count: known.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    scored = parts.join(lookup("first", "l"), ["lang", "first"]).join(lookup("rest", "r"), ["lang", "rest"])
    score = F.expr("(cast(a as decimal(20,0)) * 2000000) div cast(l + r as decimal(20,0))").alias("score")
    best = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut"))

    shorter = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda i: _part(F.col("words"), i, n))))
    held = split.where(size > 2).select("lang", F.explode(shorter).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = best.join(held, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < 80 * F.col("a"), F.lit(True)))

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = words.where(F.col("word").isNull()).select("lang", "n")
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )
