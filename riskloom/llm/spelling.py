"""Groups of words that are spelled almost alike, found through a reduced alphabet.

Every letter is hashed to one of a few symbols, so a word becomes a much coarser string, and all
strings one edit away from that can be listed, whatever the letters of the language.  Words that are one
edit apart have reduced forms that are equal or one edit apart, so a join of the lists with the
reduced vocabulary meets all of them.  The words themselves then decide.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from riskloom.llm.texts import code_points
from riskloom.session import materialize

WORD = "[A-Za-zÀ-ÿ]+"
SYMBOLS = 8
"""More symbols make fewer chance meetings but longer lists: about 2 x symbols x letters strings a word."""
BASE = np.uint64(0x9E3779B97F4A7C15)


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """(word, n): how often each run of Latin letters occurs, A to Z in lower case; NULL has no words."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return (docs.select(F.explode(F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0))).alias("word"))
            .groupBy("word").agg(F.count("*").alias("n")))


def one_edit_around(words: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Places of words of one length, hashes of their reduced forms, and of all strings one edit away from these.

    Letters are hashed to the symbols 1 to SYMBOLS.  A string's hash is the sum of its symbols, each times
    a power of a base by its place, so that the symbols on either side of an edit are added up once.
    The second array has one row a word; a string that several edits make is there several times.
    """
    lengths = words.str.len().to_numpy()
    for size in np.unique(lengths):
        places = np.flatnonzero(lengths == size)
        codes, _ = code_points(words.iloc[places].tolist())
        symbols = 1 + (codes.reshape(-1, size).astype(np.uint64) * BASE >> np.uint64(40)) % np.uint64(SYMBOLS)
        powers = np.cumprod(np.append(np.uint64(1), np.full(size + 1, BASE)))
        none = np.zeros((len(places), 1), np.uint64)

        def behind(shift: int) -> np.ndarray:
            """Sums from each place to the end, with the symbols moved by ``shift`` places."""
            moved = np.append(none[:1, 0], powers)[1 + shift:1 + shift + size]
            return np.append(np.cumsum((symbols * moved)[:, ::-1], axis=1)[:, ::-1], none, axis=1)

        before = np.append(none, np.cumsum(symbols * powers[:size], axis=1), axis=1)
        new = np.arange(1, SYMBOLS + 1, dtype=np.uint64)[:, None, None]
        made = [before[:, :-1] + behind(-1)[:, 1:], *(before[:, :-1] + new * powers[:size] + behind(0)[:, 1:]),
                *(before + new * powers[:size + 1] + behind(1))]
        yield places, before[:, -1].view(np.int64), np.concatenate(made, axis=1).view(np.int64)


def reduced(word: str | Column) -> Column:
    """A struct column: ``key``, the hash of the reduced word, and ``around``, that and the hashes of every string
    of symbols one edit away, each once."""
    @F.pandas_udf("key long, around array<long>")
    def hashes(words: pd.Series) -> pd.DataFrame:
        keys, lists = np.zeros(len(words), np.int64), np.empty(len(words), object)
        for places, own, around in one_edit_around(words):
            keys[places] = own
            around.sort(axis=1)
            first = np.append(np.ones((len(places), 1), bool), around[:, 1:] != around[:, :-1], axis=1)
            for place, row, kept in zip(places, around, first):
                lists[place] = row[kept]
        return pd.DataFrame({"key": keys, "around": lists})

    return hashes(word)


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for all pairs of ``words`` (word, n) that one inserted, deleted or replaced letter tells apart."""
    lists = words.select("word", F.explode(reduced("word").around).alias("key"))
    coded = words.select(reduced("word").key.alias("key"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return lists.join(coded, "key").where(F.levenshtein("word", "near", 1) == 1).drop("key")


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where each word of ``forms`` (word, form) ends up by going from form to form.

    Every round doubles the way that is covered, and forms are ever more frequent, so a few rounds do.
    """
    roots = materialize(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialize(roots.join(onward, "root", "left"), "word-roots")
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.where(F.col("next").isNotNull()).isEmpty():
            return roots


def spelling_variants(docs: DataFrame, text: str = "text", least_letters: int = 6, least_count: int = 5,
                      times_as_frequent: int = 5) -> DataFrame:
    """Frequent words of whole texts, each with the far more frequent spelling that it may stand for.

    Returns a row for each word of at least ``least_letters`` letters and ``least_count`` occurrences:
    ``word``; ``form``, the most frequent word one edit away (the first in code-point order among equals)
    if it occurs ``times_as_frequent`` times as often, else NULL; ``root``, the last form on the way from
    form to form, or the word itself; ``n``, ``n_near`` and ``form_n``, the counts of the word, of the
    words near it and of the form's occurrences.  Repeated rows count again; without texts there are no rows.
    """
    words = materialize(count_words(docs, text).where((F.length("word") >= least_letters) & (F.col("n") >= least_count)),
                        "frequent-words")
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    form_n = -F.col("best.less")
    judged = materialize(words.join(best, "word", "left").withColumn("form_n", F.when(form_n >= times_as_frequent * F.col("n"), form_n))
                         .select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n",
                                 F.when(F.col("form_n").isNotNull(), F.col("best.near")).alias("form")), "word-forms")
    roots = last_forms(judged.where(F.col("form").isNotNull()))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
