"""The mixture's reading order and how packing keeps it."""

from __future__ import annotations

import random

import corpus_pipeline
from flightmart.llm import packing
from flightmart.sources.staging import staged
from tests.llm.conftest import SCHEMA, prose


def test_sequences_follow_the_mixture_and_keep_copies_apart(spark, tokenizer):
    rows = [(i, prose(i, 30 + i % 90), "en", "large" if i % 4 else "small", None) for i in range(400)]
    docs = staged(spark.createDataFrame(rows, SCHEMA), "documents")
    mixed = staged(corpus_pipeline.mix(spark, docs, ""), "mixture")
    read = sorted(mixed.collect(), key=lambda r: r.mix_row)
    assert [r.mix_row for r in read] == list(range(1, len(read) + 1)) and len(read) > 450
    assert [(r.mix_block, r.mix_order) for r in read] == sorted((r.mix_block, r.mix_order) for r in read)
    places: dict[int, list[int]] = {}
    for r in read:
        places.setdefault(r.doc_id, []).append(r.mix_row)
    packed = corpus_pipeline.pack(spark, mixed, "").collect()
    assert len(packed) == len(read)
    assert len({(r.doc_id, r.sequence_id) for r in packed}) == len(packed)
    group = lambda r: r.sequence_id >> 32
    once = [(places[r.doc_id][0], group(r)) for r in packed if len(places[r.doc_id]) == 1]
    assert [g for _, g in sorted(once)] == sorted(g for _, g in once)


def test_repeated_rows_are_spread_over_groups(spark, tokenizer, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 50)
    same = spark.createDataFrame([(7, "one text", "en", "web", None)] * 400, SCHEMA)
    groups = [r.sequence_id >> 32 for r in packing.pack_documents(same, tokenizer).collect()]
    assert len(groups) == 400 and max(map(groups.count, groups)) < 120


def test_filters_keep_clean_documents_and_all_columns(spark, scratch):
    r = random.Random(2)
    rows = [(i, prose(i, 60) + (" you worthless idiot" * 3 if i % 4 == 0 else "") + (" $$$ %%% 000" * 40 if i % 5 == 0 else ""), "en", "web", None, r.random()) for i in range(400)]
    docs = spark.createDataFrame(rows, SCHEMA + ", score double")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 != 0), int(i % 4 == 0)) for i in range(400)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    polite = corpus_pipeline.drop_toxic(spark, docs, scratch)
    good = corpus_pipeline.drop_low_quality(spark, staged(polite, "polite"), scratch)
    assert good.columns == docs.columns
    kept, want = {r.doc_id for r in good.collect()}, {i for i in range(400) if i % 4 and i % 5}
    assert len(kept ^ want) <= 12


def test_run_on_an_empty_table(spark, scratch, no_documents, tokenizer):
    no_documents.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch).collect() == []
