"""Quality classifier: random-indexing word vectors, pooled per document, and a two-layer network.

Every word bucket has a sparse random index vector.  A word's vector is the sum of the index vectors
of its neighbours in the training sample, so words used alike get like vectors without a
factorisation.  A document is the mean and spread of its words' vectors; the network turns them into
a score, and a temperature fitted on rows it did not learn from makes the score a probability.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from riskloom.llm.texts import BoundedCache, fit_in_task

BUCKETS, DIMENSIONS, HIDDEN = 1 << 15, 32, 32
WORDS_AT_ONCE = 1 << 16
EPOCHS, RATE = 300, 0.01

find_words = re.compile(r"\w+|[^\w\s]+").findall


def word_buckets() -> BoundedCache:
    return BoundedCache(lambda word: crc32(word.encode("utf-8", "surrogatepass")) % BUCKETS)


def index_vectors() -> np.ndarray:
    """One sparse vector of -1, 0 and 1 per bucket, always the same ones."""
    return np.random.default_rng(7).choice(np.array([-1, 0, 1], np.float32), (BUCKETS, DIMENSIONS), p=[0.1, 0.8, 0.1])


def context_vectors(documents: list[np.ndarray]) -> np.ndarray:
    """Unit-length sums of neighbours' index vectors; buckets never seen keep their own index vector."""
    index = index_vectors()
    total = np.zeros_like(index)
    for start in range(0, len(documents), 200):
        part = [d for d in documents[start:start + 200] if len(d) > 1]
        if part:
            word = np.concatenate([np.concatenate([d[:-1], d[1:]]) for d in part])
            beside = np.concatenate([np.concatenate([d[1:], d[:-1]]) for d in part])
            pairs, times = np.unique(word.astype(np.int64) * BUCKETS + beside, return_counts=True)
            words, first = np.unique(pairs // BUCKETS, return_index=True)
            total[words] += np.add.reduceat(index[pairs % BUCKETS] * times[:, None].astype(np.float32), first)
    vectors = np.where(np.abs(total).sum(axis=1, keepdims=True) > 0, total, index)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)


def pooled(words: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Mean and standard deviation of the words' vectors, the length of the mean, and how alike neighbours are.

    All zeros without words.
    """
    total, squares, alike = np.zeros(DIMENSIONS), np.zeros(DIMENSIONS), 0.0
    for start in range(0, len(words), WORDS_AT_ONCE):
        part = vectors[words[start:start + WORDS_AT_ONCE]]
        total += part.sum(axis=0)
        squares += np.einsum("ij,ij->j", part, part)
        alike += float(np.einsum("ij,ij->", part[1:], part[:-1]))
    mean = total / max(len(words), 1)
    spread = np.sqrt(np.maximum(squares / max(len(words), 1) - mean ** 2, 0))
    return np.concatenate([mean, spread, [np.linalg.norm(mean), alike / max(len(words), 1)]])


class QualityModel:
    def __init__(self, vectors: np.ndarray, centre: np.ndarray, scale: np.ndarray, layers: list[np.ndarray], temperature: float):
        self.vectors, self.centre, self.scale, self.layers, self.temperature = vectors, centre, scale, layers, temperature

    def logits(self, features: np.ndarray) -> np.ndarray:
        inner, inner_bias, outer, outer_bias = self.layers
        return np.maximum((features - self.centre) / self.scale @ inner + inner_bias, 0) @ outer + outer_bias

    def probabilities(self, documents: list[np.ndarray]) -> np.ndarray:
        features = np.array([pooled(d, self.vectors) for d in documents]).reshape(len(documents), 2 * DIMENSIONS + 2)
        return 1 / (1 + np.exp(-self.logits(features) / self.temperature))


def fit(batches: Iterable[pd.DataFrame]) -> QualityModel:
    """Word vectors, network and temperature from rows (text, label); a fifth of the rows only sets the temperature.

    Without rows the network is all zeros, so that every text gets 0.5.
    """
    cache, documents, labels = word_buckets(), [], []
    for batch in batches:
        documents += [np.array([cache[w] for w in find_words(t or "")], np.int32) for t in batch["text"]]
        labels += batch["label"].tolist()
    if not labels:
        width = 2 * DIMENSIONS + 2
        return QualityModel(index_vectors(), np.zeros(width), np.ones(width),
                            [np.zeros((width, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1)], 1.0)
    vectors, target = context_vectors(documents), np.array(labels, float)
    features = np.array([pooled(d, vectors) for d in documents])
    held = np.arange(len(target)) % 5 == 0
    generator = np.random.default_rng(42)
    width = features.shape[1]
    layers = [generator.normal(0, width ** -0.5, (width, HIDDEN)), np.zeros(HIDDEN), generator.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
    model = QualityModel(vectors, features.mean(axis=0), features.std(axis=0) + 1e-6, layers, 1.0)
    x, y = ((features - model.centre) / model.scale)[~held], target[~held]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in layers]
    for step in range(1, EPOCHS + 1 if len(y) else 1):
        hidden = np.maximum(x @ layers[0] + layers[1], 0)
        residual = (1 / (1 + np.exp(-(hidden @ layers[2] + layers[3]))) - y) / len(y)
        back = np.outer(residual, layers[2]) * (hidden > 0)
        gradients = [x.T @ back + 1e-4 * layers[0], back.sum(axis=0), hidden.T @ residual, np.array([residual.sum()])]
        for value, gradient, (mean, square) in zip(layers, gradients, moments):
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient ** 2 - square)
            value -= RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    signed = model.logits(features[held]) * (2 * target[held] - 1)
    choices = np.geomspace(0.25, 8, 41)
    model.temperature = float(min(choices, key=lambda t: np.logaddexp(0, -signed / t).mean()))
    return model


def train(labelled: DataFrame, text: str = "text", label: str = "label") -> QualityModel:
    """Fit on a sample of bounded size whose label is 0 or 1; it trains in one task."""
    rows = labelled.select(F.col(text).alias("text"), F.col(label).cast("int").alias("label")).dropna(subset=["label"])
    return fit_in_task(rows, fit)


def good_probability(model: QualityModel, text: str | Column) -> Column:
    """A double column: how likely each whole text is of good quality; NULL scores like the empty text."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        buckets = word_buckets()
        for texts in batches:
            found = [shared.value.probabilities([np.fromiter(map(buckets.__getitem__, find_words(t or "")), np.int32)])
                     for t in texts]
            yield pd.Series(np.concatenate(found) if found else [], dtype=float)

    return score(text)
