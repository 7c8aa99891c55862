"""Toxicity: subword-bag embeddings averaged into a linear softmax.

A word is the bag of its character n-grams, so an unseen misspelling shares vectors with the word
it hides.  Embeddings are averaged over short passages rather than whole documents, in which a few
insults would drown; a document is as toxic as its worst passage.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from riskloom.llm.texts import BoundedCache, fit_in_task

BUCKETS, DIMENSIONS = 1 << 18, 8
PASSAGE = 12
STEPS, RATE, RARE = 100, 0.2, 0.1
"""``RARE`` is the share of the largest gradient below which a parameter's steps shrink: rare n-grams stay near zero."""

find_words = re.compile(r"\w+").findall


def subwords(word: str) -> list[int]:
    """Buckets of the word itself and of its n-grams of 3 to 5 characters (two bytes each), ends marked."""
    marked = f"<{word}>".encode("utf-16-le", "surrogatepass")
    return [crc32(marked) % BUCKETS] + [crc32(marked[k:k + n]) % BUCKETS for n in (6, 8, 10)
                                        for k in range(0, len(marked) - n + 1, 2)]


def passage_starts(words: int) -> np.ndarray:
    """Passages overlap by half, so that neighbouring words meet in one of them."""
    return np.arange(0, max(1, words - PASSAGE // 2), PASSAGE // 2)


class ToxicityModel:
    """Embeddings of subwords and the softmax weights of the classes 'clean' and 'toxic'."""

    def __init__(self, embeddings: np.ndarray, weights: np.ndarray, bias: np.ndarray):
        self.embeddings, self.weights, self.bias = embeddings, weights, bias

    def scorer(self) -> BoundedCache:
        """Log-odds that each word adds; as the softmax is linear, averaging may come after it."""
        odds = (self.embeddings @ (self.weights[:, 1] - self.weights[:, 0])).tolist()

        def of_word(word: str) -> float:
            bag = subwords(word)
            return sum(map(odds.__getitem__, bag)) / len(bag)

        return BoundedCache(of_word)

    def score(self, text: str | None, words: BoundedCache) -> float:
        """Probability that the worst passage of the text is toxic; 0 without words."""
        found = find_words((text or "").lower())
        if not found:
            return 0.0
        total = np.concatenate([[0.0], np.cumsum(np.fromiter(map(words.__getitem__, found), float, len(found)))])
        starts = passage_starts(len(found))
        ends = np.minimum(starts + PASSAGE, len(found))
        worst = ((total[ends] - total[starts]) / PASSAGE).max()
        return float(1 / (1 + np.exp(-(worst + self.bias[1] - self.bias[0]))))


def fit(batches: Iterable[pd.DataFrame]) -> ToxicityModel:
    """Train embeddings and softmax together on rows (text, label) by full-batch Adam.

    At first every passage has its document's label.  After a third of the steps, only the worst
    passage of each document counts, as in scoring.  Both classes weigh the same.  Without rows that hold a
    word the weights are zeros, so that every text with words gets 0.5.
    """
    vocabulary: dict[str, int] = {}
    refs, first, last, owner, labels = [], [], [], [], []
    at = 0
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"]):
            found = find_words((text or "").lower())
            if found:
                refs.append(np.array([vocabulary.setdefault(w, len(vocabulary)) for w in found], np.int32))
                starts = passage_starts(len(found))
                first.append(at + starts)
                last.append(at + np.minimum(starts + PASSAGE, len(found)))
                owner.append(np.full(len(starts), len(labels)))
                labels.append(int(label))
                at += len(found)
    generator = np.random.default_rng(42)
    embeddings = generator.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights, bias = generator.normal(0, 0.1, (DIMENSIONS, 2)).astype(np.float32), np.zeros(2, np.float32)
    if not labels:
        return ToxicityModel(embeddings, np.zeros_like(weights), bias)
    refs, first, last, owner = map(np.concatenate, (refs, first, last, owner))
    bags = [subwords(w) for w in vocabulary]
    sizes = np.array([len(b) for b in bags])
    grams = np.concatenate(bags).astype(np.int32)
    edges = np.cumsum(sizes) - sizes
    target = np.array(labels, np.float32)[owner]
    share = max(np.mean(labels), 1 / len(labels))
    weight = np.where(np.array(labels) == 1, 1 / share, 1 / max(1 - share, 1 / len(labels)))
    parameters = [embeddings, weights, bias]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    for step in range(1, STEPS + 1):
        difference = weights[:, 1] - weights[:, 0]
        word_odds = np.add.reduceat((embeddings @ difference)[grams], edges) / sizes
        total = np.concatenate([[0.0], np.cumsum(word_odds[refs], dtype=np.float64)])
        odds = (total[last] - total[first]) / PASSAGE + bias[1] - bias[0]
        residual = 1 / (1 + np.exp(-odds)) - target
        if step > STEPS // 3:
            worst = np.full(len(labels), -np.inf)
            np.maximum.at(worst, owner, odds)
            residual[odds < worst[owner]] = 0
        residual *= weight[owner] / (weight[owner] * (residual != 0)).sum()
        change = np.bincount(first, residual, len(refs) + 1) - np.bincount(last, residual, len(refs) + 1)
        spread = np.cumsum(change / PASSAGE)[:-1]
        by_word = np.bincount(refs, spread, len(sizes)) / sizes
        by_gram = np.bincount(grams, np.repeat(by_word, sizes), BUCKETS).astype(np.float32)
        pull = embeddings.T @ by_gram
        gradients = [np.outer(by_gram, difference), np.stack([-pull, pull], axis=1),
                     np.array([-residual.sum(), residual.sum()], np.float32)]
        for value, gradient, (mean, square) in zip(parameters, gradients, moments):
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient ** 2 - square)
            size = np.sqrt(square / (1 - 0.99 ** step))
            value -= RATE * (mean / (1 - 0.9 ** step)) / (size + RARE * size.max() + 1e-12)
    return ToxicityModel(embeddings, weights, bias)


def train(labelled: DataFrame, text: str = "text", label: str = "label") -> ToxicityModel:
    """Fit on a sample of bounded size whose label is 0 or 1; it trains in one task."""
    rows = labelled.select(F.col(text).alias("text"), F.col(label).cast("int").alias("label")).dropna(subset=["label"])
    return fit_in_task(rows, fit)


def toxic_probability(model: ToxicityModel, text: str | Column) -> Column:
    """A double column: how likely each whole text is toxic; NULL and texts without words give 0."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = shared.value.scorer()
        for texts in batches:
            yield pd.Series([shared.value.score(t, words) for t in texts], dtype=float)

    return score(text)
