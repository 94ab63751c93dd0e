"""The mixture's weights, repetitions and columns, on made-up documents."""

from __future__ import annotations

import re
from collections import Counter

from flightmart.llm import mixing


def tokens(text: str | None) -> int:
    return max(1, len(re.findall(r"[^\W_]+|[^\w\s]|_", text or "")))


def test_every_document_is_read_and_weights_hold(corpus):
    read = mixing.mix_sources(corpus, max_passes=2.0).collect()
    rows = corpus.collect()
    size: Counter = Counter()
    for r in rows:
        size[r.source or ""] += tokens(r.text)
    times = Counter(r.doc_id for r in read)
    assert set(times) == {r.doc_id for r in rows} and set(times.values()) <= {1, 2}
    # The weights by hand: shares to the exponent that repeats no source over twice.
    shares = {s: n / sum(size.values()) for s, n in size.items()}
    weight = {r.source or "": r.mix_weight for r in read}
    passes = {s: weight[s] / shares[s] for s in size}
    assert abs(sum(weight.values()) - 1) < 1e-9 and 1.99 < max(passes.values()) / min(passes.values()) < 2.01
    got: Counter = Counter()
    for r in read:
        got[r.source or ""] += r.mix_tokens
    largest = max(tokens(r.text) for r in rows)
    for s in size:
        assert abs(got[s] - size[s] * passes[s] / min(passes.values())) <= largest + size[s] / 100


def test_odd_tables_and_names(spark, no_documents):
    assert mixing.mix_sources(no_documents).collect() == []
    columns = "doc_id long, text string, source string, passes int, place int, mix_source int, mix_slice int, document int, mix_pass string"
    rows = spark.createDataFrame([(1, "a b", "s", 5, 6, 7, 8, 9, "x"), (1, "a b", "s", 5, 6, 7, 8, 9, "x"), (None, None, None, *[None] * 6)], columns)
    read = mixing.mix_sources(rows, max_passes=1.0).collect()
    assert len(read) == 3
    first = next(r for r in read if r.doc_id == 1)
    assert (first.passes, first.place, first.mix_source, first.mix_slice, first.document, first.mix_pass) == (5, 6, 7, 8, 9, 0)
