"""Quality: a byte-level convolutional network in numpy, scored over whole texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.llm.labelled import fold, labelled_sample

#: Bytes that a filter spans, and the number of filters.
SPAN, FILTERS = 5, 24
#: Bytes per chunk. Chunks overlap by SPAN - 1 bytes, so that every place a filter fits in lies in one.
CHUNK = 256
#: Documents per label that the network is fitted on at most, and chunks per training step.
TRAIN_PER_LABEL, BATCH = 1_500, 128

_STEP = CHUNK - SPAN + 1


def _chunks(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(bytes of each chunk, its text): whole texts in overlapping chunks, the last ones filled with zero bytes."""
    data = [t.encode() for t in texts]
    counts = np.array([max(1, -(-(len(d) - SPAN + 1) // _STEP)) for d in data], dtype=np.int64)
    padded = b"".join(d + bytes(n * _STEP + SPAN - 1 - len(d)) for d, n in zip(data, counts.tolist()))
    flat = np.frombuffer(padded, dtype=np.uint8)
    document = np.repeat(np.arange(len(texts)), counts)
    starts = np.arange(len(document)) * _STEP + document * (SPAN - 1)
    return np.lib.stride_tricks.sliding_window_view(flat, CHUNK)[starts], document


@dataclass
class QualityModel:
    """``filters[j, b]`` is what byte b at place j of a span adds to each filter's value."""

    filters: np.ndarray
    weights: np.ndarray
    bias: float

    def _pooled(self, chunks: np.ndarray) -> np.ndarray:
        """The value of every filter at every place: (chunk, place, filter)."""
        values = self.filters[0][chunks[:, :_STEP]]
        for j in range(1, SPAN):
            values += self.filters[j][chunks[:, j : j + _STEP]]
        return values

    def scores(self, texts: list[str]) -> np.ndarray:
        """The probability of good quality: chunks' filter maxima, weighed and averaged over the text."""
        out = np.empty(len(texts))
        for start in range(0, len(texts), 64):
            chunks, document = _chunks(texts[start : start + 64])
            logits = np.empty(len(chunks))
            for i in range(0, len(chunks), BATCH):
                best = np.maximum(self._pooled(chunks[i : i + BATCH]).max(axis=1), 0)
                logits[i : i + BATCH] = best @ self.weights + self.bias
            out[start : start + 64] = np.bincount(document, np.clip(logits, -8, 8)) / np.bincount(document)
        return 1 / (1 + np.exp(-out))


def fit_quality(examples: list[tuple[str, object]], steps: int = 600, rate: float = 0.02, seed: int = 5) -> QualityModel:
    """Train filters and weights together (Adam) on chunks drawn evenly over both labels and their texts.

    Without examples of both labels every text gets probability one half, or nearly
    that of the only label seen.
    """
    random = np.random.default_rng(seed)
    filters = random.normal(0, 0.3, (SPAN, 256, FILTERS)).astype(np.float32)
    weights = random.normal(0, 0.3, FILTERS).astype(np.float32)
    labels = np.array([float(y) for _, y in examples])
    if len(set(labels)) < 2:
        return QualityModel(filters, weights * 0, float(labels.mean() * 8 - 4) if len(labels) else 0.0)
    chunks, document = _chunks([t for t, _ in examples])
    first, count = np.flatnonzero(np.diff(document, prepend=-1)), np.bincount(document)
    of_label = [np.flatnonzero(labels == y) for y in (0, 1)]
    bias, half = 0.0, BATCH // 2
    model = QualityModel(filters, weights, bias)
    moments = [[0.0, 0.0] for _ in range(3)]
    for step in range(1, steps + 1):
        texts = np.concatenate([random.choice(own, half) for own in of_label])
        batch = chunks[first[texts] + (random.random(BATCH) * count[texts]).astype(np.int64)]
        # A third of them cut short at random, so that little text isn't taken for little variety.
        length = np.where(random.random(BATCH) < 1 / 3, random.integers(SPAN, CHUNK, BATCH), CHUNK)
        batch = np.where(np.arange(CHUNK) < length[:, None], batch, 0).astype(np.uint8)
        values = model._pooled(batch)
        place = values.argmax(axis=1)
        best = np.take_along_axis(values, place[:, None], axis=1)[:, 0]
        active = np.maximum(best, 0)
        error = (1 / (1 + np.exp(-(active @ model.weights + model.bias))) - labels[texts]) / BATCH
        to_filter = (error[:, None] * model.weights * (best > 0)).astype(np.float32)
        change = np.zeros_like(filters)
        for j in range(SPAN):
            np.add.at(change[j], (np.take_along_axis(batch, place + j, axis=1), np.arange(FILTERS)[None]), to_filter)
        values = [model.filters, model.weights, model.bias]
        for k, g in enumerate((change, active.T @ error, error.sum())):
            moments[k] = [0.9 * moments[k][0] + 0.1 * g, 0.99 * moments[k][1] + 0.01 * g * g]
            size = rate * min(1, 2 * (1 - step / steps) + 0.02)
            values[k] = values[k] - size * (moments[k][0] / (1 - 0.9**step)) / (np.sqrt(moments[k][1] / (1 - 0.99**step)) + 1e-7)
        model = QualityModel(values[0].astype(np.float32), values[1].astype(np.float32), float(values[2]))
    return model


def score_quality(text: Column, model: QualityModel) -> Column:
    """The probability that a text is of good quality; a null text counts as empty."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores([t or "" for t in texts.to_pylist()]))

    return scored.asNondeterministic()(text)


def quality_model(documents: DataFrame, labels: DataFrame, folds: int = 5) -> QualityModel:
    """Fit on up to TRAIN_PER_LABEL documents of each ``quality`` label outside fold 0."""
    known = labels.where(fold(F.col("doc_id"), folds) != 0).select("doc_id", F.col("quality").alias("label"))
    return fit_quality(labelled_sample(documents, known, TRAIN_PER_LABEL))
