"""SimHash groups, SpotSigs fingerprints and vector search against brute force."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from flightmart.llm import simhash, spotsigs, vectors
from flightmart.operators.links import smallest_reachable


def slow_simhash(text: str) -> int:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
    for space in "\t\n\v\f\r":
        lowered = lowered.replace(space, " ")
    words = [w for w in lowered.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(codes: dict[int, int], distance: int) -> dict[int, int]:
    root = {d: d for d in codes}
    for _ in codes:
        again = False
        for a in codes:
            for b in codes:
                if bin(codes[a] ^ codes[b]).count("1") <= distance and root[b] < root[a]:
                    root[a], again = root[b], True
        if not again:
            return root
    return root


def test_near_copy_groups_equal_brute_force(corpus):
    rows = simhash.near_copy_groups(corpus).collect()
    codes = {r.doc_id: slow_simhash(r.text or "") for r in corpus.collect()}
    assert {r.doc_id: r.fingerprint for r in rows} == {d: f"{c:016x}" for d, c in codes.items()}
    assert {r.doc_id: r.component_id for r in rows} == components(codes, 3)


def test_one_document_of_each_group_stays(spark, corpus, no_documents):
    groups = {r.component_id for r in simhash.near_copy_groups(corpus).collect()}
    twice = corpus.unionByName(corpus.limit(9)).withColumn("component_id", F.lit("own"))
    kept = simhash.keep_one_per_group(twice)
    assert kept.columns == twice.columns and sorted(r.doc_id for r in kept.collect()) == sorted(groups)
    assert simhash.keep_one_per_group(no_documents).collect() == []
    nameless = spark.createDataFrame([(None, "a"), (None, "a"), (2, "a")], "doc_id long, text string")
    assert simhash.keep_one_per_group(nameless).count() == 3


def test_tree_finds_the_links_of_many_codes(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD_SIZE", 40)
    r = random.Random(2)
    codes = [r.getrandbits(64) for _ in range(1500)]
    for i in range(400):  # chains and clusters around earlier codes
        codes.append(codes[r.randrange(60) if i % 2 else -1] ^ sum(1 << b for b in r.sample(range(64), r.randint(1, 4))))
    codes = np.unique(np.array(codes, dtype=np.uint64))
    links = simhash.near_code_links(spark.createDataFrame([(int(c),) for c in codes.view(np.int64)], "code long"), 3)
    found = {x.node: x.root for x in smallest_reachable(links).collect()}
    near = np.bitwise_count(codes[:, None] ^ codes[None]) <= 3
    root = np.arange(len(codes))
    while (root != (new := np.where(near, root[None], len(codes)).min(axis=1))).any():
        root = new
    signed = codes.view(np.int64).tolist()
    groups = lambda of: sorted(sorted(g) for g in of.values())
    ours, true = {}, {}
    for i, c in enumerate(signed):
        ours.setdefault(found.get(c, c), []).append(c)
        true.setdefault(int(root[i]), []).append(c)
    assert groups(ours) == groups(true)


def test_components_of_a_chain_a_star_and_no_links(spark):
    pairs = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 40)] + [(5, 5)]
    roots = {r.node: r.root for r in smallest_reachable(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert roots == {i: 100 for i in range(101, 161)} | {i: 7 for i in range(8, 40)}
    assert smallest_reachable(spark.createDataFrame([], "a long, b long")).collect() == []


def slow_signatures(text: str) -> set:
    words = "".join(c if c.isalnum() else " " for c in text.lower()).split()
    content = [i for i, w in enumerate(words) if w not in spotsigs.ANCHORS]
    spots = set()
    for k, i in enumerate(content):
        if i and words[i - 1] in spotsigs.ANCHORS:
            spots.add((words[i - 1], words[i], words[content[k + 1]] if k + 1 < len(content) else ""))
    return spots or {tuple(words)}


def test_fingerprints_of_edited_and_next_texts(corpus):
    from flightmart.llm.queries import spot_comparison

    texts = {r.doc_id: r.text or "" for r in corpus.collect()}
    order = sorted(texts, reverse=True)
    following = dict(zip(order, order[1:] + order[:1]))
    same = lambda a, b: len(a & b) / len(a | b)
    rows = spot_comparison(corpus).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    prints = {r.doc_id: r.fingerprint for r in rows}
    for r in rows:
        text, after = texts[r.doc_id], texts[following[r.doc_id]]
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert r.n_chars == len(text) and r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert abs(r.near_edited - same(slow_signatures(text), slow_signatures(edited))) < 1e-12
        assert abs(r.near_next - same(slow_signatures(text), slow_signatures(after))) < 1e-12
        assert (r.near_next == 1) == (prints[r.doc_id] == prints[following[r.doc_id]])


def test_fingerprints_of_repeated_and_missing_ids(spark):
    from flightmart.llm.queries import spot_comparison

    rows = [(1, "the cat sat"), (2, "a dog ran off"), (2, "a dog ran off"), (2, "a dog ran off"), (3, "the cow"), (3, "the cow ate grass")]
    rows += [(None, "the end"), (None, "the end"), (None, None)]
    found = spot_comparison(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_chars) for r in found) == sorted((d or 0, len(t or "")) for d, t in rows)
    edited = {(r.doc_id, r.n_chars): r.edited_sha256 for r in found}
    for key, text in {(2, 13): "a dog r" + "the ca", (3, 7): "the " + "a d", (3, 17): "the cow a" + "a dog ra", (None, 7): "the "}.items():
        assert edited[key] == hashlib.sha256(text.encode()).hexdigest()
    assert all((r.near_next is None) == (r.doc_id is None) for r in found)


def test_vector_search_recalls_the_nearest(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_VECTORS", 700)
    monkeypatch.setattr(vectors, "BLOCK_QUERIES", 40)
    own = np.random.default_rng(4).normal(size=(3000, 48)).astype(np.float32)
    own[50:70] = own[40]
    rows = [(i, v.tolist()) for i, v in enumerate(own)]
    odd = [(9001, None), (9002, [0.0] * 48), (9003, [float("nan")] + [1.0] * 47), (9004, [None] + [1.0] * 47), (9005, [1.0]), (9006, [])]
    index = vectors.build_index(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"))
    assert index.count() == 3000
    found = vectors.nearest(index, index.where("vec_id % 20 = 0"), k=10).collect()
    exact = own.astype(np.float64) @ own.astype(np.float64).T
    hits = 0
    for r in found:
        assert r.vec_id != r.query_id and abs(r.score - exact[r.query_id, r.vec_id]) < 1e-9
    for q in range(0, 3000, 20):
        true = sorted((-exact[q, i], i) for i in range(3000) if i != q)[:10]
        mine = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == list(range(1, 11))
        assert [(-r.score, r.vec_id) for r in mine] == sorted((-r.score, r.vec_id) for r in mine)
        hits += len({i for _, i in true} & {r.vec_id for r in mine})
    assert hits >= 0.97 * 1500


def test_one_longer_vector_removes_no_others(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [1.0, 1.0, 1.0])]
    index = vectors.build_index(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert sorted(r.vec_id for r in index.collect()) == [0, 1]
    assert [(r.query_id, r.vec_id) for r in vectors.nearest(index, index.where("vec_id = 0")).collect()] == [(0, 1)]


def test_vector_search_of_few_and_no_vectors(spark):
    few = vectors.build_index(spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5])], "vec_id long, embedding array<float>"))
    assert [(r.query_id, r["rank"], r.vec_id, r.score) for r in vectors.nearest(few, few.where("vec_id = 0")).collect()] == [(0, 1, 1, 0.5)]
    none = vectors.build_index(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert vectors.nearest(none, none).collect() == []


def test_repeated_vectors_count_once(spark):
    """A query stored twice, and a neighbour stored many times."""
    rows = [(i, [1.0, i / 100]) for i in range(40)] + [(20, [1.0, 0.2])] + [(39, [1.0, 0.39])] * 30
    index = vectors.build_index(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found = vectors.nearest(index, index.where("vec_id = 20"), k=10).orderBy("rank").collect()
    assert [(r["rank"], r.vec_id) for r in found] == [(i + 1, 39 - i) for i in range(10)]


def test_large_shards_are_split_without_losing_links(monkeypatch):
    """Many random codes with some near ones, in one shard."""
    monkeypatch.setattr(simhash, "SHARD_SIZE", 300)
    monkeypatch.setattr(simhash, "SHARD_LIMIT", 1_200)
    random = np.random.default_rng(6)
    codes = random.integers(0, 1 << 63, 12_000, dtype=np.uint64)
    flips = np.uint64(1) << random.integers(0, 32, (2_000, 3), dtype=np.uint64)
    codes = np.unique(np.concatenate([codes, codes[:2_000] ^ np.bitwise_or.reduce(flips, axis=1)]))
    random.shuffle(codes)
    sizes, compare = [], simhash.linked_codes
    monkeypatch.setattr(simhash, "linked_codes", lambda home, guests, d: sizes.append(len(home)) or compare(home, guests, d))
    home, guests = codes[:13_000], codes[13_000:]
    # Shards are formed by the upper half, in which near codes differ by one bit at most.
    found = simhash.links_in_shard(home, guests, 0xFFFFFFFF << 32, 3)
    assert len(sizes) > 10 and max(sizes) < len(home) / 4

    def roots(a, b):
        parent = {}
        def root(x):
            while parent.get(x, x) != x:
                x = parent[x]
            return x
        for x, y in zip(a.tolist(), b.tolist()):
            parent[max(root(x), root(y))] = min(root(x), root(y))
        return {x: root(x) for x in codes.tolist()}

    assert roots(*found) == roots(*compare(home, guests, 3))
