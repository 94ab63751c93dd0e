"""Toxicity: averaged subword embeddings under a linear softmax, trained jointly in numpy."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.llm.labelled import fold, labelled_sample

#: Hash buckets of character n-grams, and the length of their vectors.
BUCKETS, SIZE = 1 << 17, 8
#: Words averaged together; windows overlap by half and cover the whole text.
WINDOW = 4
#: Documents per label that the model is fitted on at most.
TRAIN_PER_LABEL = 1_500
#: Pull of every n-gram's vector towards zero. It holds back what few documents show by chance,
#: so that rare words can be learned whatever the size of the sample.
DECAY = 1e-5
#: Share of n-grams left out at random in each training step, so that a word's score rests on all of them
#: and a misspelling keeps most of it.
DROPPED = 0.5
#: Distinct words whose share of the score a worker remembers.
MEMO_WORDS = 200_000

_all_words = re.compile(r"\w+").findall


def _words(text: str) -> list[str]:
    """The lower-cased words, a word that directly follows itself only once."""
    words = _all_words(text.lower())
    return words[:1] + [b for a, b in zip(words, words[1:]) if a != b]


def _grams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(bucket, word): the 3- to 6-grams of the words' UTF-8 bytes, word ends marked."""
    marked = [f"<{w}>".encode() for w in words]
    sizes = np.fromiter(map(len, marked), np.int64, len(marked))
    data = np.frombuffer(b"".join(marked), dtype=np.uint8).astype(np.uint64)
    of_byte = np.repeat(np.arange(len(words)), sizes)
    left = np.cumsum(sizes)[of_byte] - np.arange(len(data))
    code, buckets, owners = data, [], []
    for n in range(2, 7):
        code = code[:-1] * np.uint64(1_000_003) + data[n - 1 :]
        if n > 2:
            whole = left[: len(code)] >= n
            mixed = code[whole] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)
            buckets.append((mixed % np.uint64(BUCKETS)).astype(np.int32))
            owners.append(of_byte[: len(code)][whole].astype(np.int32))
    return np.concatenate(buckets), np.concatenate(owners)


def _grams_in_parts(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """What :func:`_grams` gives, with little memory besides the result."""
    buckets, owners = [], []
    for start in range(0, len(words), 20_000):
        bucket, word = _grams(words[start : start + 20_000])
        buckets.append(bucket)
        owners.append(word + np.int32(start))
    return np.concatenate(buckets), np.concatenate(owners)


def _windows(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, first word, end) of the windows over texts of these word counts laid end to end."""
    step = WINDOW // 2
    counts = np.maximum(1, -(-(sizes - WINDOW) // step) + 1)
    document = np.repeat(np.arange(len(sizes)), counts)
    nth = np.arange(len(document)) - np.repeat(np.cumsum(counts) - counts, counts)
    base = np.repeat(np.cumsum(sizes) - sizes, counts)
    first = base + nth * step
    return document, first, np.minimum(first + WINDOW, base + sizes[document])


def _window_means(sizes: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each window's document and mean share; places that a short text leaves empty count as zero."""
    sums = np.concatenate([[0.0], np.cumsum(shares)])
    document, first, end = _windows(sizes)
    return document, (sums[end] - sums[first]) / WINDOW


@dataclass
class ToxicityModel:
    """A vector per n-gram bucket and the softmax weights and bias of "toxic" against "clean"."""

    vectors: np.ndarray
    weights: np.ndarray
    bias: float

    def __post_init__(self):
        # Averaging and the linear layer commute: an n-gram's share of the score is one number.
        self._shares = (self.vectors @ self.weights).astype(np.float32)
        self._memo: dict[str, float] = {}

    def __getstate__(self):
        return {"vectors": self.vectors, "weights": self.weights, "bias": self.bias, "_shares": self._shares, "_memo": {}}

    def scores(self, texts: list[str]) -> np.ndarray:
        """The probability of the most toxic window of each text; without words, that of the bias."""
        memo, out = self._memo, np.full(len(texts), self.bias)
        for start in range(0, len(texts), 256):
            split = [_words(t) for t in texts[start : start + 256]]
            distinct = set().union(*split)
            if len(memo) + len(distinct) > MEMO_WORDS:
                memo.clear()
            if new := list(distinct.difference(memo)):
                bucket, word = _grams(new)
                totals = np.bincount(word, self._shares[bucket], minlength=len(new))
                memo.update(zip(new, (totals / np.bincount(word, minlength=len(new))).tolist()))
            sizes = np.array([len(w) for w in split])
            shares = np.array([memo[w] for words in split for w in words])
            full = np.flatnonzero(sizes)
            if len(full):
                document, logits = _window_means(sizes[full], shares)
                out[start + full] += np.maximum.reduceat(logits, np.flatnonzero(np.diff(document, prepend=-1)))
        return 1 / (1 + np.exp(-out))


def fit_toxicity(examples: list[tuple[str, object]], epochs: int = 50, rate: float = 0.1, seed: int = 3) -> ToxicityModel:
    """Train n-gram vectors and softmax together (Adam, whole sample per step).

    A text's label is attributed to its windows by their current scores: evenly
    at first, then more and more to the highest. Without examples of both labels
    every text gets probability one half, or the only label seen.
    """
    random = np.random.default_rng(seed)
    weights = random.normal(0, 0.5, SIZE)
    labels = np.array([float(y) for _, y in examples])
    if len(set(labels)) < 2:
        constant = float(labels.mean() * 8 - 4) if len(labels) else 0.0
        return ToxicityModel(np.zeros((BUCKETS, SIZE), np.float32), weights.astype(np.float32), constant)
    index: dict[str, int] = {}
    texts = [[index.setdefault(w, len(index)) for w in _words(t)] for t, _ in examples]
    labels = labels[[len(t) > 0 for t in texts]]
    texts = [t for t in texts if t]
    sizes = np.array([len(t) for t in texts])
    words = np.concatenate([np.array(t, dtype=np.int64) for t in texts])
    flat, of_word = _grams_in_parts(list(index))
    n_grams = np.bincount(of_word, minlength=len(index))
    used, flat = np.unique(flat, return_inverse=True)
    flat = flat.astype(np.int32)
    document, first, end = _windows(sizes)
    doc_starts = np.flatnonzero(np.diff(document, prepend=-1))
    balance = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean())) / len(labels)
    table, bias = random.normal(0, 0.1, (len(used), SIZE)), 0.0
    moments = [[np.zeros_like(table), np.zeros_like(table)], [np.zeros_like(weights), np.zeros_like(weights)], [0.0, 0.0]]
    for epoch in range(1, epochs + 1):
        kept = (random.random(len(used)) >= DROPPED) / (1 - DROPPED)
        share = np.bincount(of_word, (table @ weights * kept)[flat], minlength=len(index)) / n_grams
        logits = _window_means(sizes, share[words])[1] + bias
        sharp = np.exp((logits - np.maximum.reduceat(logits, doc_starts)[document]) * (8.0 * epoch / epochs))
        part = sharp / np.add.reduceat(sharp, doc_starts)[document]
        probability = 1 / (1 + np.exp(-np.add.reduceat(part * logits, doc_starts)))
        error = ((probability - labels) * balance)[document] * part
        # Each window passes its error to its words, each word to its n-grams.
        change = np.zeros(len(words) + 1)
        np.add.at(change, first, error / WINDOW)
        np.add.at(change, end, -error / WINDOW)
        to_word = np.bincount(words, np.cumsum(change)[:-1], minlength=len(index))
        to_gram = np.bincount(flat, (to_word / n_grams)[of_word], minlength=len(used)) * kept
        gradients = [np.outer(to_gram, weights) + DECAY * table, table.T @ to_gram, error.sum()]
        values = [table, weights, bias]
        for k, g in enumerate(gradients):
            moments[k] = [0.9 * moments[k][0] + 0.1 * g, 0.99 * moments[k][1] + 0.01 * g * g]
            step = (moments[k][0] / (1 - 0.9**epoch)) / (np.sqrt(moments[k][1] / (1 - 0.99**epoch)) + 1e-8)
            values[k] = values[k] - rate * step
        table, weights, bias = values
    vectors = np.zeros((BUCKETS, SIZE), dtype=np.float32)  # n-grams not seen say nothing
    vectors[used] = table
    return ToxicityModel(vectors, weights.astype(np.float32), float(bias))


def score_toxicity(text: Column, model: ToxicityModel) -> Column:
    """The probability that a text is toxic; null and empty texts get that of no words."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores([t or "" for t in texts.to_pylist()]))

    return scored.asNondeterministic()(text)


def toxicity_model(documents: DataFrame, labels: DataFrame, folds: int = 5) -> ToxicityModel:
    """Fit on up to TRAIN_PER_LABEL documents of each ``toxic`` label outside fold 0."""
    known = labels.where(fold(F.col("doc_id"), folds) != 0).select("doc_id", F.col("toxic").alias("label"))
    return fit_toxicity(labelled_sample(documents, known, TRAIN_PER_LABEL))
