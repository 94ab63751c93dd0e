"""Quality, language and toxicity models on made-up texts: held-out accuracy, odd rows and bounded samples."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from flightmart.llm import language, quality, toxicity
from flightmart.llm.labelled import fold, labelled_sample

WORDS = {"en": "the house of and river stone with when", "de": "das haus und der fluß stein mit wenn", "fr": "la maison et le fleuve pierre avec quand"}
ODD = [None, "", " \n\t", "½ ² Ⅷ", "7 + 7", "\0\x1c", "ß€😀 " * 50_000]


def sentence(words: str, r: random.Random, n: int) -> str:
    return " ".join(r.choice(words.split()) for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark):
    """Documents in three languages; every third one is junk of low quality, every fourth holds an insult."""
    r = random.Random(8)
    rows, labels = [], []
    for i in range(900):
        lang = ("en", "de", "fr")[i % 3]
        text = sentence(WORDS[lang], r, r.randrange(20, 60))
        good, rude = (i // 3) % 3 != 0, (i // 3) % 4 == 0
        text += "" if good else " " + "$$$ %%% click!! 000 " * 12
        text += " you worthless idiot" * rude
        rows.append((i, text, None if i % 50 == 0 else lang))
        labels.append((i, int(good), int(rude)))
    rows += [(1_000 + i, t, None) for i, t in enumerate(ODD)] + [(7, rows[7][1], "de")] * 3
    return spark.createDataFrame(rows, "doc_id long, text string, lang string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def held_out_accuracy(scored, labels, column: str, folds: int, which: int, limit: float) -> float:
    rows = scored.join(labels, "doc_id").where(fold(F.col("doc_id"), folds) == which)
    return rows.agg(F.avg(((F.col("score") >= limit) == (F.col(column) == 1)).cast("double"))).first()[0]


def test_quality_and_toxicity_of_held_out_texts(tables):
    documents, labels = tables
    good = documents.select("doc_id", quality.score_quality(F.col("text"), quality.quality_model(documents, labels)).alias("score"))
    rude = documents.select("doc_id", toxicity.score_toxicity(F.col("text"), toxicity.toxicity_model(documents, labels)).alias("score"))
    for scored, column, limit in ((good, "quality", 0.3), (rude, "toxic", 0.5)):
        assert scored.count() == documents.count()
        assert scored.where("score is null or not score between 0 and 1").count() == 0
        assert held_out_accuracy(scored, labels, column, 5, 0, limit) > 0.95


def test_language_of_held_out_texts_and_texts_without_letters(tables):
    documents, _ = tables
    found = documents.select("doc_id", "lang", language.identify_language(F.col("text"), language.language_model(documents)).alias("f")).collect()
    held = [r for r in found if r.lang and r.doc_id < 900]
    assert sum(r.f.lang == r.lang for r in held) > 0.98 * len(held)
    odd = {r.doc_id - 1_000: r.f for r in found if r.doc_id >= 1_000}
    assert all((odd[i].lang == "und") == (not any(c.isalpha() for c in t or "")) for i, t in enumerate(ODD))
    assert all(0 <= r.f.score <= 1 for r in found)


def test_models_of_empty_tables(spark, tables):
    documents, labels = tables
    nothing, unlabelled = documents.limit(0), labels.limit(0)
    model = quality.quality_model(nothing, unlabelled), toxicity.toxicity_model(nothing, unlabelled)
    scores = documents.select(quality.score_quality(F.col("text"), model[0]).alias("q"), toxicity.score_toxicity(F.col("text"), model[1]).alias("t"))
    assert scores.where("q between 0 and 1 and t between 0 and 1").count() == documents.count()
    assert {r[0] for r in nothing.select(language.identify_language(F.col("text"), language.language_model(nothing))).collect()} == set()


def test_samples_stay_bounded(spark):
    """Thousands of rows of one id, and thousands of label values."""
    rows = spark.createDataFrame([(1, f"text {i}", "en") for i in range(5_000)] + [(i, "t", f"l{i}") for i in range(2, 3_000)], "doc_id long, text string, lang string")
    own = rows.select("doc_id", F.col("lang").alias("label"))
    taken = labelled_sample(rows, own, per_label=10, max_labels=20)
    assert len(taken) == 20 and ("text 0", "en") in taken
    many = spark.range(5_000).selectExpr("id AS doc_id", "concat('t', id) AS text", "cast(id % 2 AS int) AS label")
    taken = labelled_sample(many, many.select("doc_id", "label"), per_label=30)
    order = [r.text for r in many.where("label = 1").orderBy(F.xxhash64("doc_id")).limit(30).collect()]
    assert len(taken) == 60 and sorted(t for t, label in taken if label == 1) == sorted(order)
