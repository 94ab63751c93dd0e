"""Removal of repeated passages against a search for every window, and the index against counting."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from flightmart.llm import fmindex, passages


def brute_force(rows: list[tuple], window: int) -> dict:
    """Each row's kept words, by the first place of every window."""
    rows = [(i, (d is not None, d or 0), (t or "").encode().split()) for i, (d, t) in enumerate(rows)]
    first: dict[tuple, tuple] = {}
    for _, doc, words in rows:
        for at in range(len(words) - window + 1):
            key = tuple(words[at : at + window])
            first[key] = min(first.get(key, (doc, at)), (doc, at))
    out = {}
    for i, doc, words in rows:
        removed = set()
        for at in range(len(words) - window + 1):
            if first[tuple(words[at : at + window])] < (doc, at):
                removed.update(range(at, at + window))
        out[i] = (len(words), len(removed), b" ".join(w for j, w in enumerate(words) if j not in removed).decode())
    return out


def made_up_documents(seed: int) -> list[tuple]:
    """Texts that share passages at several offsets, with periodic and short ones, copies, nulls and repeated ids."""
    r = random.Random(seed)
    word = lambda: r.choice("ka lo mi té ru sen x\x1cy ".split(" ")) + str(r.randrange(60))
    shared = [[word() for _ in range(n)] for n in (19, 20, 25, 60, 200)]
    rows = []
    for i in range(150):
        words = []
        for _ in range(r.randrange(5)):
            words += [word() for _ in range(r.randrange(30))]
            part = r.choice(shared)
            cut = r.randrange(len(part)) if r.random() < 0.4 else 0
            words += part[cut:]
        rows.append((i * 3 + 1, r.choice([" ", "  ", "\n", "\t"]).join(words)))
    rows += [(500, "a b c " * 40), (501, "b c a " * 30), (502, "z " * 400), (503, None), (504, ""), (505, rows[7][1]), (7, rows[9][1]), (None, rows[11][1]), (None, None)]
    rows += [(9_000 + i, rows[20][1]) for i in range(30)]
    r.shuffle(rows)
    return rows


@pytest.mark.parametrize("seed", range(3))
def test_removes_what_a_full_search_removes(spark, seed, monkeypatch):
    monkeypatch.setattr(passages, "SHARD_ANCHORS", 200)
    rows = made_up_documents(seed)
    got = passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    want = brute_force(rows, 20)
    key = lambda d, values: (d is None, d or 0, *values)
    assert sorted(key(r.doc_id, (r.n_words, r.n_removed, r.text)) for r in got) == sorted(key(rows[i][0], v) for i, v in want.items())


def test_frequent_runs_give_way_to_rarer_anchors():
    """A line in every document would otherwise gather all of them in one shard."""
    r = random.Random(5)
    line = "all rights reserved by the owner of this text and of its parts".split()
    own = lambda: [f"w{r.randrange(10**6)}" for _ in range(40)]
    texts = [own() + line + own() for _ in range(300)]
    bits = np.full(passages.MAP_BITS // 8, 255, dtype=np.uint8)

    def largest(often):
        batch = pa.record_batch(
            {"doc_id": pa.array(range(300), pa.int64()), "text_key": pa.array(range(300), pa.int64()), "text": [" ".join(t) for t in texts]}
        )
        shards = np.concatenate([b["shard"].to_numpy() for b in passages.sent_stretches(batch, 20, bits, often, 1 << 40)])
        return np.unique(shards, return_counts=True)[1].max()

    runs = passages._Group([" ".join(line)], 20).runs
    assert largest(np.empty(0, dtype=np.uint64)) > 150 and largest(np.sort(runs)) < 30


def test_documents_without_repeats_and_empty_tables(spark, no_documents):
    assert passages.remove_repeats(no_documents).collect() == []
    row = passages.remove_repeats(spark.createDataFrame([(1, " one  two\n")], "doc_id long, text string")).first()
    assert tuple(row) == (1, 2, 0, "one two")


def test_columns_of_other_names_do_no_harm(spark):
    rows = spark.createDataFrame([(1, "a b", 1, 2, 3)], "doc_id long, text string, repeats int, text_key int, start int")
    assert tuple(passages.remove_repeats(rows).first()) == (1, 2, 0, "a b")


def test_index_finds_every_repeated_stretch():
    random_ = np.random.default_rng(3)
    parts = [random_.integers(1, 4, 12) for _ in range(60)]
    text = np.concatenate([np.append(p, 0) for p in parts])
    starts = np.concatenate([13 * i + np.arange(12 - 5 + 1) for i in range(60)])
    index = fmindex.FMIndex(text, 12)
    which, low, high = index.repeated(starts, 5)
    stretch = lambda s: tuple(text[s : s + 5])
    counts = {}
    for s in starts.tolist():
        counts[stretch(s)] = counts.get(stretch(s), 0) + 1
    assert sorted(which.tolist()) == [i for i, s in enumerate(starts.tolist()) if counts[stretch(s)] > 1]
    for i, a, b in zip(which.tolist(), low.tolist(), high.tolist()):
        assert b - a == counts[stretch(starts[i])] and {stretch(s) for s in index.suffixes[a:b].tolist()} == {stretch(starts[i])}
