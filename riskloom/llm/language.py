"""Language identification: multinomial naive Bayes over hashed character n-grams.

Counts of n-grams per language are summed over all labelled documents by Spark.  The resulting
log-probability matrix (languages x 65,536 buckets, 8 bytes a cell) goes to every task, where numpy
looks up and adds the rows of a whole slice of texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from riskloom.llm.texts import code_points, slices

BUCKETS = 1 << 16
ORDERS = (1, 2, 3)
UNDETERMINED = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngram_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of every n-gram, by order and start; the first position of each text; its number of letters.

    Anything but a letter reads as a space.  An n-gram that would pass the end of its text gets the
    bucket ``BUCKETS``, which every caller ignores.
    """
    codes, sizes = code_points([t.lower() + " " for t in texts])
    letter = _letters()[codes]
    codes = np.where(letter, codes, 32).astype(np.uint32)
    ends = np.cumsum(sizes)
    left = np.repeat(ends, sizes) - np.arange(len(codes))
    rows = np.empty((len(ORDERS), len(codes)), np.int32)
    mixed = np.zeros(len(codes), np.uint32)
    for k in range(max(ORDERS)):
        mixed[: len(codes) - k] = (mixed[: len(codes) - k] ^ codes[k:]) * np.uint32(0x9E3779B1) + np.uint32(k + 1)
        if k + 1 in ORDERS:
            buckets = ((mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x85EBCA77)) >> np.uint32(16)
            rows[ORDERS.index(k + 1)] = np.where(left > k, buckets, BUCKETS)
    starts = ends - sizes
    return rows, starts, np.add.reduceat(letter.astype(np.int64), starts)


@dataclass
class LanguageModel:
    languages: list[str]
    log_prob: np.ndarray
    """Languages by buckets, with a last column of zeros for n-grams to ignore."""
    prior: np.ndarray

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its posterior probability."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        rows, starts, letters = ngram_buckets(texts)
        total = np.tile(self.prior, (len(texts), 1))
        for k, table in enumerate(self.log_prob):
            total[:, k] += sum(np.add.reduceat(table[row], starts) for row in rows)
        best = total.argmax(axis=1)
        posterior = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        names = [self.languages[b] if n else UNDETERMINED for b, n in zip(best, letters)]
        return names, np.where(letters > 0, posterior, 0.0)


def _count_ngrams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per language of this partition, how often each bucket occurs; bucket -1 counts documents."""
    counts: dict[str, np.ndarray] = {}
    documents: dict[str, int] = {}
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            documents[lang] = documents.get(lang, 0) + len(texts)
            table = counts.setdefault(lang, np.zeros(BUCKETS + 1, np.int64))
            for part in slices(texts):
                table += np.bincount(ngram_buckets(part)[0].ravel(), minlength=BUCKETS + 1)
    for lang, table in counts.items():
        seen = np.flatnonzero(table[:BUCKETS])
        yield pd.DataFrame({"lang": lang, "bucket": np.append(seen, -1), "n": np.append(table[seen], documents[lang])})


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", smoothing: float = 0.5) -> LanguageModel:
    """Fit the model on every row whose text and language are not NULL.

    The driver receives one count per language and bucket that occurs, whatever the number of rows.
    If no row has a language, every text is undetermined.  Repeated rows count as often as they occur.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    counts = (rows.mapInPandas(_count_ngrams, "lang string, bucket long, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    if not languages:
        return LanguageModel([], np.zeros((0, BUCKETS + 1)), np.zeros(0))
    table = np.zeros((len(languages), BUCKETS + 1))
    table[counts["lang"].map(languages.index).to_numpy(int), counts["bucket"].to_numpy(int)] = counts["n"]
    documents, table = table[:, -1].copy(), table[:, :-1] + smoothing
    log_prob = np.log(table / table.sum(axis=1, keepdims=True))
    return LanguageModel(languages, np.hstack([log_prob, np.zeros((len(languages), 1))]),
                         np.log(documents / documents.sum()))


def predicted(model: LanguageModel, text: str | Column) -> Column:
    """A struct column (lang_pred, score): the text's language and its posterior probability.

    A text that is NULL or has no letter gives ``und`` with score 0.  Ties go to the language first
    in the alphabet; equal texts get equal results.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = [shared.value.predict(part) for part in slices(texts)]
        return pd.DataFrame({"lang_pred": [x for names, _ in found for x in names],
                             "score": np.concatenate([s for _, s in found]) if found else np.zeros(0)})

    return predict(text)
