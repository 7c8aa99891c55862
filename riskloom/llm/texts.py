"""Small helpers shared by the text operators."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from riskloom.functions.hashing import seeded_uniform

CHARS_PER_SLICE = 1 << 20


def slices(texts: Iterable[str | None], limit: int = CHARS_PER_SLICE) -> Iterator[list[str]]:
    """Cut a column of texts into lists of about ``limit`` characters, so that array work on a batch stays small.

    NULL becomes the empty text.  A text longer than the limit forms a list of its own.
    """
    held: list[str] = []
    size = 0
    for text in texts:
        text = text if isinstance(text, str) else ""
        if held and size + len(text) > limit:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All characters of the texts in one array, and the length of each text."""
    joined = "".join(texts).encode("utf-32-le", "surrogatepass")
    return np.frombuffer(joined, np.uint32), np.array([len(t) for t in texts], np.int64)


class BoundedCache(dict):
    """Remembers ``make(key)`` for up to ``limit`` keys, then starts afresh."""

    def __init__(self, make: Callable, limit: int = 400_000):
        super().__init__()
        self.make, self.limit = make, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.make(key)
        return value


def fold(id_column: str | Column, folds: int) -> Column:
    """The fold of a row: CRC-32 of its id as text, modulo ``folds``."""
    column = F.col(id_column) if isinstance(id_column, str) else id_column
    return F.crc32(column.cast("string").cast("binary")) % folds


def bounded_sample(labelled: DataFrame, id_column: str, label: str, most: int) -> DataFrame:
    """About ``most`` rows of each label at most, chosen by a hash of their id; smaller classes stay whole."""
    sizes = {r[0]: r[1] for r in labelled.groupBy(label).count().collect() if r[0] is not None}
    chosen = F.lit(False)
    for value, size in sizes.items():
        chosen |= (F.col(label) == value) & (seeded_uniform(42, "sample", id_column) < most / size)
    return labelled.where(chosen)


def fit_in_task(rows: DataFrame, fit: Callable[[Iterable[pd.DataFrame]], object]) -> object:
    """``fit`` over the rows in one task, for samples of bounded size; the driver gets only the result.

    Without rows ``fit`` gets no batch.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield pd.DataFrame({"model": [pickle.dumps(fit(batches))]})

    found = rows.repartition(1).mapInPandas(run, "model binary").first()
    return pickle.loads(found["model"]) if found else fit([])
