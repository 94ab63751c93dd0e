"""Language identification by error-correcting output codes over byte n-grams."""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.llm.labelled import fold, labelled_sample

#: Hash buckets of byte 2- and 3-grams.
BUCKETS = 1 << 12
#: Documents per language that the classifiers are fitted on at most.
TRAIN_PER_LANGUAGE = 600
#: A prediction is ambiguous if the best language's score is below this.
CLEAR_SCORE = 0.6
#: The answer for texts without letters.
UNKNOWN = "und"

_may_be_letter = re.compile(r"[^\W\d_]").finditer


def has_letter(text: str) -> bool:
    """Whether a text holds a letter; characters such as ½ and Ⅷ are none."""
    return any(found[0].isalpha() for found in _may_be_letter(text))


def _features(text: str) -> np.ndarray:
    """Square roots of the n-grams' shares in the whole text, lower-cased (unit length)."""
    data = np.frombuffer(f" {text.lower()} ".encode(), dtype=np.uint8).astype(np.uint32)
    pairs = data[:-1] * np.uint32(257) + data[1:]
    codes = np.concatenate([pairs, pairs[:-1] * np.uint32(263) + data[2:] + np.uint32(1 << 24)])
    counts = np.bincount((codes * np.uint32(2_654_435_761)) >> np.uint32(20), minlength=BUCKETS)
    return np.sqrt(counts / len(codes)).astype(np.float32)


def codewords(n: int, seed: int = 11) -> np.ndarray:
    """A codeword of +1 and -1 per language.

    Up to seven languages get every way to split them in two; more get random
    splits, the set with the largest least distance between codewords of 50 tries.
    """
    if n <= 7:
        splits = [[1 if i in chosen or i == 0 else -1 for i in range(n)] for k in range(n - 1) for chosen in combinations(range(1, n), k)]
        return np.array(splits, dtype=np.float32).T.reshape(n, -1)
    random, size = np.random.default_rng(seed), int(15 * np.log2(n))
    tries = [random.choice(np.array([-1, 1], dtype=np.float32), (n, size)) for _ in range(50)]
    return max(tries, key=lambda words: -(words @ words.T - size * np.eye(n)).max())


@dataclass
class LanguageModel:
    """Languages with their codewords, and per bit a linear classifier and its weight in decoding."""

    languages: list[str]
    words: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    trust: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The language whose codeword has the least weighted logistic loss, and its share of exp(-loss)."""
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        for i, text in enumerate(texts):
            if text and self.languages and has_letter(text):
                margins = (_features(text) @ self.weights + self.bias) * self.words
                losses = np.logaddexp(0, -margins) @ self.trust
                shares = np.exp(losses.min() - losses)
                best = int(losses.argmin())
                names[i], scores[i] = self.languages[best], shares[best] / shares.sum()
        return names, scores


def fit_languages(examples: list[tuple[str, object]], steps: int = 200, rate: float = 0.3) -> LanguageModel:
    """Fit all bits' logistic classifiers at once (Adam); a bit's trust grows with its accuracy on the sample."""
    languages = sorted({str(label) for _, label in examples})
    words = codewords(len(languages)) if len(languages) > 1 else np.ones((len(languages), 1), dtype=np.float32)
    weights, bias = np.zeros((BUCKETS, words.shape[1]), dtype=np.float32), np.zeros(words.shape[1], dtype=np.float32)
    if not examples:
        return LanguageModel(languages, words, weights, bias, np.ones(words.shape[1]))
    features = np.stack([_features(text) for text, _ in examples])
    label = np.array([languages.index(str(y)) for _, y in examples])
    balance = (1 / np.bincount(label) / len(languages))[label][:, None].astype(np.float32)
    bits = words[label]
    moments = [[0.0, 0.0], [0.0, 0.0]]
    for step in range(1, steps + 1):
        error = -bits * balance / (1 + np.exp(np.clip(bits * (features @ weights + bias), -30, 30)))
        values = [weights, bias]
        for k, g in enumerate((features.T @ error + 1e-5 * weights, error.sum(axis=0))):
            moments[k] = [0.9 * moments[k][0] + 0.1 * g, 0.99 * moments[k][1] + 0.01 * g * g]
            values[k] = values[k] - rate * (moments[k][0] / (1 - 0.9**step)) / (np.sqrt(moments[k][1] / (1 - 0.99**step)) + 1e-7)
        weights, bias = values
    right = (np.sign(features @ weights + bias) == bits).mean(axis=0)
    trust = np.maximum(right - 0.5, 0.01) / 0.5
    return LanguageModel(languages, words, weights.astype(np.float32), bias.astype(np.float32), trust)


def identify_language(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang`` and ``score``; null texts and texts without a letter are "und" with score 0."""

    @F.arrow_udf("lang string, score double")
    def identified(texts: pa.Array) -> pa.Array:
        names, scores = model.predict(texts.to_pylist())
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["lang", "score"])

    return identified.asNondeterministic()(text)


def language_model(documents: DataFrame, folds: int = 4, held_out: int = 2) -> LanguageModel:
    """Fit on up to TRAIN_PER_LANGUAGE documents of each non-null ``lang`` outside the held-out fold."""
    known = documents.where(fold(F.col("doc_id"), folds) != held_out).select("doc_id", F.col("lang").alias("label"))
    return fit_languages(labelled_sample(documents, known, TRAIN_PER_LANGUAGE))
