"""Stretches of a text in which the same words come round again and again.

A run is a stretch of words with smallest period q (words q apart are equal) that no neighbouring word
extends.  Every run ends in a square, two equal halves of q words, after which the period breaks.  Its
two halves start suffixes that agree in exactly q words, so they meet in one interval of the suffix
array whose common prefix is q, in different parts of it.  All parts but the largest are enough to
find them: the inverse suffix array says whether the suffix q words on, or q words back, lies in the
same interval.  Each such square is then rotated to the left as far as the period holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from riskloom.llm.texts import slices

LEAST_WORDS = 24
LEAST_REPEATS = 3
INTERVALS_AT_ONCE = 1 << 16


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and the place of each suffix in that order; some last symbol must be unique.

    Suffixes are ordered by their first word, then by two, four and so on; only those not yet told
    apart are sorted again.
    """
    size = len(symbols)
    order, places = np.argsort(symbols, kind="stable"), np.arange(size)
    rank, active, keys, width = np.empty(size, np.int64), places, symbols[order], 0
    while len(active):
        if width:
            suffixes = order[active]
            keys = rank[suffixes] * size + rank[suffixes + width]
            by_key = np.argsort(keys, kind="stable")
            keys, order[active] = keys[by_key], suffixes[by_key]
        first = np.append(True, keys[1:] != keys[:-1])
        rank[order[active]] = active[np.maximum.accumulate(np.where(first, places[:len(active)], 0))]
        active = active[~(first & np.append(first[1:], True))]
        width = 2 * width or 1
    return order, rank


def _equal_ahead(symbols: np.ndarray, a: int, b: int) -> int:
    """How many symbols from ``a`` and from ``b`` on are equal."""
    equal, step = 0, 64
    while True:
        left, right = symbols[a + equal:a + equal + step], symbols[b + equal:b + equal + step]
        shorter = min(len(left), len(right))
        differs = left[:shorter] != right[:shorter]
        if differs.any() or shorter < step:
            return equal + (int(differs.argmax()) if differs.any() else shorter)
        equal, step = equal + step, 2 * step


def common_prefixes(symbols: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each place in ``order`` but the first, the length of the common prefix with the suffix before.

    Where the words in front of both suffixes are equal too, the prefix is one shorter than theirs.
    Only the others are compared, which takes n log n steps in all.
    """
    before = np.full(len(order), -1)
    before[order[1:]] = order[:-1]
    places = np.arange(len(order))
    follows = (places > 0) & (before > 0)
    follows[follows] = symbols[places[follows] - 1] == symbols[before[follows] - 1]
    compared = np.flatnonzero(~follows & (before >= 0))
    lengths = np.zeros(len(order), np.int64)
    open_ = compared
    for step in range(16):
        open_ = open_[symbols[open_ + step] == symbols[before[open_] + step]]
        lengths[open_] += 1
    for a in open_.tolist():
        lengths[a] += _equal_ahead(symbols, a + 16, before[a] + 16)
    source = np.maximum.accumulate(np.where(follows, 0, places))
    return (lengths[source] - (places - source))[order]


def smaller_parts(prefixes: np.ndarray) -> Iterator[np.ndarray]:
    """Rows (depth, first and last place of an interval, first and last place of a part of it).

    An interval holds all suffixes that share ``depth`` words; its parts share more.  The largest part
    of each interval is left out.
    """
    rows: list[tuple[int, int, int, int, int]] = []
    depths, bounds = [0], [[0]]
    for place, depth in enumerate([*memoryview(prefixes[1:]), 0], 1):
        start = place - 1
        while depths[-1] > depth:
            inner, cuts = depths.pop(), bounds.pop()
            cuts.append(place)
            start = cuts[0]
            parts = list(zip(cuts, cuts[1:]))
            parts.remove(max(parts, key=lambda part: part[1] - part[0]))
            rows += [(inner, start, place - 1, a, b - 1) for a, b in parts]
        if depths[-1] < depth:
            depths.append(depth)
            bounds.append([start, place])
        elif depth:
            bounds[-1].append(place)
        if len(rows) >= INTERVALS_AT_ONCE:
            yield np.array(rows)
            rows = []
    if rows:
        yield np.array(rows)


def _last_squares(symbols: np.ndarray, least_words: int, least_repeats: int) -> np.ndarray:
    """Rows (end, period) of squares after which the period breaks and that may belong to a long enough run."""
    order, rank = suffix_array(symbols)
    found = [np.empty((0, 2), np.int64)]
    for rows in smaller_parts(common_prefixes(symbols, order)):
        sizes = rows[:, 4] - rows[:, 3] + 1
        depth, low, high, start, _ = np.repeat(rows, sizes, axis=0).T
        suffix = order[start + np.arange(len(start)) - np.repeat(np.cumsum(sizes) - sizes, sizes)]
        for first, other in ((suffix, suffix + depth), (suffix - depth, suffix - depth)):
            inside = (other >= 0) & (other < len(symbols))
            inside[inside] = (low[inside] <= rank[other[inside]]) & (rank[other[inside]] <= high[inside])
            period = depth[inside]
            end = first[inside] + 2 * period
            need = np.maximum(least_words, least_repeats * period)
            last = (end >= need) & (symbols[end] != symbols[end - period])
            end, period, need = end[last], period[last], need[last]
            for part in (1.0, 0.5):
                probe = end - period - ((need - period) * part).astype(np.int64)
                same = symbols[probe] == symbols[probe + period]
                end, period, need = end[same], period[same], need[same]
            found.append(np.column_stack([end, period]))
    return np.unique(np.concatenate(found), axis=0)


def find_runs(symbols: np.ndarray, least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of at least that many words and periods, by start and period.

    The last symbol must be unique.  A run with period q also has the periods 2q, 3q and so on; squares
    of these within a run that is already found are passed over.
    """
    runs: list[tuple[int, int, int]] = []
    here: list[tuple[int, int]] = []
    last_end, backwards = -1, symbols[::-1]
    for end, period in _last_squares(symbols, least_words, least_repeats).tolist():
        if end != last_end:
            last_end, here = end, []
        if any(period % q == 0 and 2 * period <= length for length, q in here):
            continue
        length = period + _equal_ahead(backwards, len(symbols) - end, len(symbols) - end + period)
        if length >= max(least_words, least_repeats * period):
            here.append((length, period))
            runs.append((end - length, length, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def may_repeat(symbols: np.ndarray, text_of: np.ndarray, texts: int, width: int) -> np.ndarray:
    """Which texts hold some string of about ``width`` words (a power of two at most that) twice."""
    with np.errstate(over="ignore"):
        hashes, size = (symbols.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15), 1
        while 2 * size <= width and len(hashes) > size:
            hashes ^= hashes >> np.uint64(31)
            hashes = hashes[:-size] * np.uint64(0xD6E8FEB86659FD93) + hashes[size:]
            size *= 2
        hashes += text_of[:len(hashes)].astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
    order = np.argsort(hashes)
    again = order[1:][hashes[order[1:]] == hashes[order[:-1]]]
    found = np.zeros(texts, bool)
    found[text_of[again]] = True
    return found


def runs_of_texts(texts: list[str], least_words: int, least_repeats: int) -> Iterator[tuple[list, list, list, str]]:
    """For every text the starts, lengths and periods of its runs, and its words without their repeats.

    All texts share one numbering of words, each text ends in a number of its own, and a text takes part
    in the search only if it repeats as many words as the shortest run must.
    """
    known: dict[bytes, int] = {}
    split = [text.encode("utf-8", "surrogatepass").split() for text in texts]
    coded = [np.array([*[known.setdefault(w, len(known)) for w in words], -1 - k]) for k, words in enumerate(split)]
    text_of = np.repeat(np.arange(len(texts)), [len(c) for c in coded])
    shortest = least_words - least_words // least_repeats
    repeats = may_repeat(np.concatenate(coded), text_of, len(texts), shortest) if texts else []
    for words, symbols, repeating in zip(split, coded, repeats):
        runs = find_runs(symbols, least_words, least_repeats) if repeating else []
        if runs:
            again = np.zeros(len(words) + 1, np.int64)
            for start, length, period in runs:
                again[start + period] += 1
                again[start + length] -= 1
            words = [w for w, covers in zip(words, np.cumsum(again)) if not covers]
        yield (*(list(column) for column in zip(*runs)), b" ".join(words).decode("utf-8", "surrogatepass")) if runs else (
            [], [], [], b" ".join(words).decode("utf-8", "surrogatepass"))


def word_runs(text: str | Column, least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS) -> Column:
    """A struct column: ``runs``, an array of (start, length, period) by start and period, and ``collapsed``.

    Words end at ASCII white space and count from 0.  ``collapsed`` holds the words that remain, joined by
    single spaces, when each run keeps only its first period.  NULL and texts without words give no run and
    the empty text.  Each text is searched whole, within one task: memory is about 100 bytes a word.
    """
    @F.pandas_udf("start array<long>, length array<long>, period array<long>, collapsed string")
    def of_texts(texts: pd.Series) -> pd.DataFrame:
        rows = [row for part in slices(texts) for row in runs_of_texts(part, least_words, least_repeats)]
        return pd.DataFrame(rows, columns=["start", "length", "period", "collapsed"])

    found = of_texts(text)
    return F.struct(F.arrays_zip(found["start"].alias("start"), found["length"].alias("length"),
                                 found["period"].alias("period")).alias("runs"), found["collapsed"].alias("collapsed"))


def run_digests(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its number of runs, the one that repeats most, and digests of all and of the rest.

    The run with the greatest length by period comes first, then the earliest and the shortest period.
    """
    found = docs.select(F.col(doc_id).alias("doc_id"), word_runs(text).alias("found")).select("doc_id", "found.*")
    best = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
