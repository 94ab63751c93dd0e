"""Small tables of documents, made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int) -> str:
    """Invented words and common ones, with some punctuation and line ends."""
    r = random.Random(seed)
    parts = []
    for _ in range(words):
        word = r.choice(["the", "of", "and", "is"]) if r.random() < 0.4 else "".join(r.choice(["ka", "lo", "mi", "té", "ru", "sen"]) for _ in range(r.randint(1, 4)))
        parts.append(word + r.choice(["", "", "", "", ",", ".\nSo"]))
    return " ".join(parts)


@pytest.fixture(scope="session")
def corpus(spark):
    """Documents with copies, near copies, nulls, blank, odd and long texts, and one source with a third of the rows."""
    texts = [prose(i, 20 + 13 * (i % 40)) for i in range(120)]
    texts += [texts[3]] * 30 + [texts[5] + " " + w for w in ("ka", "lo", "mi")]
    texts += [None, None, "", "  \n\t ", "a", "two words", "a  <|endoftext|> b\0", " x\x1cy  z ", prose(999, 6000), "ß€😀 " * 50]
    rows = [(i * 7 + 1, t, "en", "hot" if i % 3 == 0 else f"s{i % 5}", None) for i, t in enumerate(texts)]
    rows[9] = (*rows[9][:3], None, None)
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizer():
    from flightmart.llm.tokens import default_tokenizer

    return default_tokenizer()
