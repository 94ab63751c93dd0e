"""Phrase mining against counting every phrase, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from flightmart.llm import phrases

SCHEMA = "doc_id long, text string, lang string"


def brute_force(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts: dict[str, Counter] = defaultdict(Counter)
    total: Counter = Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = lambda p, q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
        kept = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and 100 * b >= 80 * a and inside(p, q) for q, b in candidates.items()):
                continue
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, l, r) in enumerate(sorted(kept)[:top], 1):
            out.append((lang, rank, p.decode(), -a, l, r, total[lang], -score))
    return sorted(out)


def made_up_texts(seed: int) -> list[tuple]:
    """Sentences of few words, fixed phrases, odd spaces and capitals, in languages of uneven size."""
    r = random.Random(seed)
    fixed = ["New York City", "so far so good", "Ärger ÄB", "x\x01y z", "the the the the the"]
    word = lambda: r.choice(["the", "of", "ka", "lo", "mi", "Té", "ru", "sen"]) if r.random() < 0.7 else f"w{r.randrange(80)}"
    rows = []
    for i in range(300):
        parts = [r.choice(fixed) if r.random() < 0.2 else word() for _ in range(r.randrange(60))]
        text = "".join(p + r.choice([" "] * 8 + ["  ", "\t", ". ", ",", "\r\n", "\x0b", " ; "]) for p in parts)
        rows.append((i, text, r.choice(["en"] * 6 + ["fr", None])))
    return rows + [(900, None, "en"), (901, "", "xx"), (902, None, None), (3, rows[3][1], "en"), (903, "a b " * 9000, "en")]


@pytest.mark.parametrize("seed, group, chunk", [(1, 1 << 22, 1 << 21), (2, 300, 500), (3, 60, 1 << 21)])
def test_equals_counting_every_phrase(spark, monkeypatch, seed, group, chunk):
    monkeypatch.setattr(phrases, "GROUP_SUFFIXES", group)
    monkeypatch.setattr(phrases, "CHUNK_WORDS", chunk)
    rows = made_up_texts(seed)
    got = phrases.mine_phrases(spark.createDataFrame(rows, SCHEMA).repartition(3), least=8, top=60).collect()
    want = brute_force(rows, 8, 60)
    assert len(want) > 50 and sorted(map(tuple, got)) == want


def test_more_words_than_sixteen_bits(spark, monkeypatch):
    import numpy as np

    vocabulary = phrases._Vocabulary("en", np.full(phrases.MAP_BITS // 8, 255, dtype=np.uint8))
    words = [b"%d" % (i % 70_000) for i in range(200_000)]
    ids = np.array([vocabulary[w] for w in words])
    found: Counter = Counter()
    for _, _, own, numbers, counts in phrases.suffix_rows("en", vocabulary, ids, set(), 3):
        own = own.split(b"\n")
        for suffix, n in zip(np.frombuffer(numbers, "<u2").reshape(-1, 4).tolist(), np.frombuffer(counts, "<u4").tolist()):
            found[tuple(w for w in (own[i] for i in suffix) if w)] += n
    want = Counter(tuple(words[i : i + 4]) for i in range(len(words) - 1))
    assert {s: n for s, n in found.items() if len(s) == 4} == {s: n for s, n in want.items() if len(s) == 4}


def test_empty_table(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], SCHEMA)).collect() == []
