"""SimHash fingerprints of texts and exact search for near copies by vantage-point tree."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.operators.links import smallest_reachable
from flightmart.sources.staging import staged

#: Seed of a shingle's XXH64.
SEED = 42
#: Fingerprints that the vantage-point tree is fitted to. It only sets how evenly
#: the shards are filled; every fingerprint is placed and compared.
TREE_SAMPLE = 50_000
#: Mean number of fingerprints a shard should hold.
SHARD_SIZE = 2_000
#: A task splits a larger shard further before it compares codes.
SHARD_LIMIT = 4 * SHARD_SIZE
#: A node stays whole if its larger side and the codes near the radius make up more than this share.
MAX_COST = 1.2

_LINES = 1 << 16


def _fingerprint(text: str, words: int) -> int:
    # bytes.lower() and bytes.split() treat exactly A-Z and \x20, \x09-\x0D as letters and space.
    parts = text.encode().lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    if len(parts) <= words:
        return xxhash.xxh64_intdigest(joined, SEED)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1)
    starts = (ends - np.diff(ends, prepend=0))[: len(parts) - words + 1].tolist()
    stops = (ends[words - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, stops)), np.uint64, len(starts))
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), _LINES):
        bits = np.unpackbits(hashes[i : i + _LINES].astype(">u8").view(np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def simhash(text: Column, words: int = 3) -> Column:
    """The 64-bit SimHash of a text's word shingles, as a signed long.

    A-Z are lower-cased, words are runs without ASCII white space, repeated
    shingles count each time, and a bit is set if it is set in over half of the
    shingles' hashes. A text of fewer words is one shingle; one without words,
    or a null text, has fingerprint zero.
    """

    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        values = np.array([_fingerprint(t or "", words) for t in texts.to_pylist()], dtype=np.uint64)
        return pa.array(values.view(np.int64))

    return hashed.asNondeterministic()(text)


class VantageTree:
    """Splits codes into shards by the Hamming distance of some of their bits to vantage points.

    Each inner node sends codes within its radius one way and the others the
    other way. By the triangle inequality, codes up to ``distance`` apart differ
    by at most that in their distance to the vantage point, so only codes near
    the radius can have partners across it.
    """

    def __init__(self, sample: np.ndarray, bits: int, distance: int, shard_sample: float):
        self._bits = np.uint64(bits)
        self._distance = distance
        self._nodes: list[tuple[int, int, int, int] | None] = []  # vantage point, radius, inner and outer child
        self._grow(sample & self._bits, max(shard_sample, 4), np.random.default_rng(7))

    def _grow(self, codes: np.ndarray, shard_sample: float, random: np.random.Generator) -> int:
        node = len(self._nodes)
        self._nodes.append(None)
        if len(codes) <= shard_sample:
            return node
        best = None
        for point in random.choice(codes, 6):
            away = np.bitwise_count(codes ^ point).astype(np.int64)
            middle = int(np.median(away))
            for radius in (middle - 1, middle):
                inner = (away <= radius).mean()
                near = (np.abs(2 * (away - radius) - 1) < 2 * self._distance + 1).mean()
                cost = max(inner, 1 - inner) + near
                if 0 < inner < 1 and (best is None or cost < best[0]):
                    best = cost, int(point), radius, away <= radius
        if best is None or best[0] > MAX_COST:
            return node
        _, point, radius, inside = best
        inner = self._grow(codes[inside], shard_sample, random)
        outer = self._grow(codes[~inside], shard_sample, random)
        self._nodes[node] = point, radius, inner, outer
        return node

    def place(self, codes: np.ndarray, residents: int | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(shard, home, guests): indices of the codes that live there, and of those that only search there.

        Codes after the first ``residents`` are guests from the start.

        Of two codes within the distance that live in different shards, the one
        inside the radius where their ways part is a guest of the other's shard.
        """
        codes = codes & self._bits
        everyone = np.arange(len(codes))
        stack = [(0, everyone[:residents], everyone[len(codes) if residents is None else residents :])]
        while stack:
            node, home, guests = stack.pop()
            if self._nodes[node] is None:
                yield node, home, guests
                continue
            point, radius, inner, outer = self._nodes[node]
            away = np.bitwise_count(codes[home] ^ np.uint64(point)).astype(np.int64)
            far = np.bitwise_count(codes[guests] ^ np.uint64(point)).astype(np.int64)
            crossing = home[(away <= radius) & (away > radius - self._distance)]
            stack.append((inner, home[away <= radius], guests[far <= radius + self._distance]))
            stack.append((outer, home[away > radius], np.concatenate([crossing, guests[far > radius - self._distance]])))


def linked_codes(home: np.ndarray, guests: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all codes of a shard that reach each other within it.

    Each code living here is compared with those not reached yet, so a dense
    group shrinks quickly and yields one link per code, not one per pair.
    """
    left, right = [], []
    while len(home):
        start, home = home[0], home[1:]
        queue, callers = [start], guests
        while queue:
            code = queue.pop()
            near = np.bitwise_count(home ^ code) <= distance
            if near.any():
                queue.extend(home[near])
                right.append(home[near])
                left.append(np.full(len(right[-1]), start))
                home = home[~near]
            near = np.bitwise_count(callers ^ code) <= distance
            if near.any():
                right.append(callers[near])
                left.append(np.full(len(right[-1]), start))
                callers = callers[~near]
    empty = np.empty(0, dtype=np.uint64)
    return np.concatenate([empty, *left]), np.concatenate([empty, *right])


def links_in_shard(home: np.ndarray, guests: np.ndarray, bits: int, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """``linked_codes`` of a shard of any size: a large one is split by a tree fitted to its own codes.

    ``bits`` are the half that the shard was formed by. Codes that hardly differ in it stay together.
    """
    if len(home) <= SHARD_LIMIT:
        return linked_codes(home, guests, distance)
    codes = np.concatenate([home, guests])
    sample = np.random.default_rng(5).permutation(home)[:TREE_SAMPLE]
    tree = VantageTree(sample, bits, distance // 2, SHARD_SIZE * len(sample) / len(home))
    parts = [linked_codes(codes[own], codes[visiting], distance) for _, own, visiting in tree.place(codes, len(home)) if len(own)]
    return tuple(np.concatenate(side) for side in zip(*parts))


def near_code_links(codes: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all of the distinct ``code`` values within ``distance`` bits of a chain.

    Two codes that differ in at most ``distance`` bits differ in at most half as
    many in one half of their bits. So one tree partitions them by their upper
    and one by their lower half, both with the smaller distance; shards compare
    whole codes. Both trees cover every code.
    """
    n = codes.count()
    share = min(1.0, TREE_SAMPLE / max(n, 1))
    sample = codes.sample(share, seed=1) if share < 1 else codes
    fitted = np.array([r.code for r in sample.limit(2 * TREE_SAMPLE).collect()], dtype=np.int64).view(np.uint64)
    halves = (0xFFFFFFFF << 32, 0xFFFFFFFF)
    trees = [VantageTree(fitted, bits, distance // 2, SHARD_SIZE * share) for bits in halves]

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["code"].to_numpy()
            for tree, vantage in enumerate(trees):
                for shard, home, guests in vantage.place(values.view(np.uint64)):
                    who = np.concatenate([home, guests])
                    if len(who):
                        yield pa.record_batch(
                            {
                                "shard": np.full(len(who), shard * len(trees) + tree, dtype=np.int64),
                                "code": values[who],
                                "lives_here": pa.array(np.arange(len(who)) < len(home)),
                            }
                        )

    def linked(shard: pa.Table) -> pa.Table:
        values, lives = shard["code"].to_numpy().view(np.uint64), shard["lives_here"].to_numpy()
        bits = halves[shard["shard"][0].as_py() % len(trees)]
        a, b = links_in_shard(values[lives], values[~lives], bits, distance)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    return codes.mapInArrow(placed, "shard long, code long, lives_here boolean").groupBy("shard").applyInArrow(linked, "a long, b long")


def near_copy_groups(documents: DataFrame, words: int = 3, distance: int = 3) -> DataFrame:
    """Each document's SimHash and the group of near copies it belongs to.

    Returns one row per row of ``documents``: ``doc_id``, ``fingerprint`` (16
    hexadecimal digits) and ``component_id``, the smallest ``doc_id`` reachable
    over fingerprints that differ in at most ``distance`` bits. Equal
    fingerprints are always linked, those of empty and null texts too. A row
    without ``doc_id`` belongs to its group but never names it.
    """
    hashed = staged(documents.select("doc_id", simhash(F.col("text"), words).alias("code")), "fingerprints")
    codes = staged(hashed.groupBy("code").agg(F.min("doc_id").alias("first_id")), "codes")
    roots = smallest_reachable(near_code_links(codes.select("code"), distance))
    rooted = codes.join(roots.withColumnRenamed("node", "code"), "code", "left").withColumn("root", F.coalesce("root", "code"))
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(groups, "root").select("code", "component_id")
    return hashed.join(named, "code").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(documents: DataFrame, words: int = 3, distance: int = 3) -> DataFrame:
    """The document with the smallest ``doc_id`` of every group of near copies, all columns kept.

    Of repeated rows with one ``doc_id`` a single row stays. Rows without
    ``doc_id`` can't be told apart and all stay.
    """
    groups = near_copy_groups(documents.where(F.col("doc_id").isNotNull()), words, distance)
    first = groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    kept = documents.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(documents.where(F.col("doc_id").isNull()))
