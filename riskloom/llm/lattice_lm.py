"""Language-model scores from a lattice of subwords.

A word's probability is the sum over all ways to cut it into pieces of an existing vocabulary,
found by forward recursion in log space.  The vocabulary's own scores give the first weights of the
pieces; expected counts over all training words then fit them to the corpus.  A plain smoothed
word unigram is scored beside it.

Word counts cover the whole corpus and grow with it.  The most frequent words, a table of bounded
size, go to every task; the others are joined, so a hot word never meets in one task.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from riskloom.llm.texts import code_points
from riskloom.session import materialize

END = b"\n"
"""The end of a text among the word counts; white space can't be a word."""
FREQUENT_WORDS = 100_000
SMOOTHING = 0.1
CHARACTERS_AT_ONCE = 1 << 13
PADDING = 0xFFFFFFFF


def split_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, ASCII letters in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


class Lattice:
    """Pieces with their log-probabilities, and sums over all segmentations of words, many words at once."""

    def __init__(self, weights: dict[str, float], end: float = 0.0):
        self.end, self.pieces = end, list(weights)
        self.weights = np.array([*weights.values(), -np.inf])
        """By place in ``pieces``; the last weight stands for 'no piece'."""
        self.bytes = [self.pieces.index(f"<0x{b:02X}>") for b in range(256)]
        lengths = np.array([len(piece) for piece in self.pieces])
        lengths[self.bytes] = 0
        self.longest = int(lengths.max())
        hashes, places = [], []
        for n in range(1, self.longest + 1):
            places.append(np.flatnonzero(lengths == n))
            codes, _ = code_points([self.pieces[k] for k in places[-1]])
            hashes.append(self._hashes(codes.reshape(-1, n), n)[-1][:, -1])
        hashes, places = np.concatenate(hashes), np.concatenate(places)
        order = np.argsort(hashes)
        self.hashes, self.places = hashes[order], places[order]
        self.marks = np.zeros(1 << 20, bool)
        self.marks[hashes >> np.uint64(44)] = True

    @classmethod
    def from_vocabulary(cls, path: str) -> Lattice:
        """Start from a sentencepiece file: by Zipf's law a piece weighs the inverse of its place by score."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = [i for i in range(model.get_piece_size()) if not model.is_control(i) and not model.is_unknown(i)]
        ids.sort(key=model.get_score, reverse=True)
        total = math.log(sum(1 / (10 + place) for place in range(len(ids))))
        return cls({model.id_to_piece(i): -math.log(10 + place) - total for place, i in enumerate(ids)})

    @staticmethod
    def _hashes(codes: np.ndarray, longest: int) -> list[np.ndarray]:
        """For each length up to ``longest``, hashes of the strings of that length by their last character."""
        mixed = (codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
        found = [mixed]
        for n in range(1, longest):
            longer = np.zeros_like(mixed)
            longer[:, n:] = found[-1][:, n - 1:-1] * np.uint64(0xD6E8FEB86659FD93) + mixed[:, n:]
            found.append(longer)
        return found

    def _arcs(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Piece and weight of every string by its end and start, the last start being one character back.

        Also which characters are no pieces themselves; those are spelled in bytes.  Padding costs nothing.
        """
        width = min(self.longest, codes.shape[1])
        piece = np.full((*codes.shape, width), len(self.pieces))
        for n, hashes in enumerate(self._hashes(codes, width), 1):
            row, last = np.nonzero(self.marks[hashes >> np.uint64(44)])
            row, last = row[last >= n - 1], last[last >= n - 1]
            wanted = hashes[row, last]
            at = np.minimum(np.searchsorted(self.hashes, wanted), len(self.hashes) - 1)
            same = self.hashes[at] == wanted
            piece[row[same], last[same], width - n] = self.places[at[same]]
        weight = self.weights[piece]
        unknown = (piece[:, :, -1] == len(self.pieces)) & (codes != PADDING)
        characters, which = np.unique(codes[unknown], return_inverse=True)
        weight[unknown, -1] = np.array([self.weights[self._spelled(c)].sum() for c in characters])[which]
        weight[codes == PADDING, -1] = 0.0
        return piece, weight, unknown

    def _spelled(self, code: int) -> list[int]:
        return [self.bytes[b] for b in chr(code).encode("utf-8", "surrogatepass")]

    @staticmethod
    def _forward(weight: np.ndarray) -> np.ndarray:
        """Log-sums over all ways to reach each place, after as many impossible places as a piece is long."""
        words, length, width = weight.shape
        reached = np.full((words, width + length), -np.inf)
        reached[:, width - 1] = 0.0
        for end in range(length):
            terms = reached[:, end:end + width] + weight[:, end]
            most = terms.max(axis=1)
            reached[:, end + width] = most + np.log(np.exp(terms - most[:, None]).sum(axis=1))
        return reached

    def log_probabilities(self, words: Sequence[bytes]) -> np.ndarray:
        """Natural logarithm of each word's probability over all its segmentations."""
        found = np.zeros(len(words))
        for part, codes in _batches(words):
            found[part] = self._forward(self._arcs(codes)[1])[:, -1]
        return found

    def expected(self, words: Sequence[bytes], times: np.ndarray) -> np.ndarray:
        """How often each piece is expected where each word occurs ``times`` times."""
        total = np.zeros(len(self.pieces) + 1)
        for part, codes in _batches(words):
            piece, weight, unknown = self._arcs(codes)
            width, reached = weight.shape[2], self._forward(weight)
            left = np.full_like(reached, -np.inf)
            left[:, -1] = 0.0
            for end in range(codes.shape[1] - 1, -1, -1):
                onward = weight[:, end] + left[:, end + width, None]
                weight[:, end] = onward + reached[:, end:end + width]
                left[:, end:end + width] = np.logaddexp(left[:, end:end + width], onward)
            share = np.exp(weight - reached[:, -1, None, None]) * times[part][:, None, None]
            total += np.bincount(piece.ravel(), share.ravel(), len(total))
            characters, which = np.unique(codes[unknown], return_inverse=True)
            for code, n in zip(characters, np.bincount(which, share[unknown, -1], len(characters))):
                np.add.at(total, self._spelled(code), n)
        return total[:-1]


def _batches(words: Sequence[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of words of like length and their characters, one word a row, padded behind.

    A mark before each word stands for the space that pieces start with.
    """
    mark = " ▁".encode()
    codes = np.frombuffer(b"".join([mark + w for w in words]).decode("utf-8", "surrogatepass")
                          .encode("utf-32-le", "surrogatepass"), np.uint32)
    starts = np.flatnonzero(codes == ord(" ")) + 1
    sizes = np.diff(np.append(starts, len(codes) + 1)) - 1
    order, at = np.argsort(sizes, kind="stable"), 0
    while at < len(order):
        part = order[at:at + max(1, CHARACTERS_AT_ONCE // sizes[order[at]])]
        part = part[sizes[part] <= 2 * sizes[part[0]]]
        at += len(part)
        column = np.arange(sizes[part[-1]])
        inside = column < sizes[part][:, None]
        yield part, np.where(inside, codes[np.where(inside, starts[part][:, None] + column, 0)], np.uint32(PADDING))


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n) over columns ``text`` and ``learn``: all words, ends included, counted where ``learn`` is true."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: Counter = Counter({END: int(batch["learn"].sum())})
            others: set[bytes] = set()
            for text, learn in zip(batch["text"], batch["learn"]):
                (seen if learn else others).update(split_words(text))
            others -= seen.keys()
            yield pd.DataFrame({"word": [*seen.keys(), *others], "n": [*seen.values(), *[0] * len(others)]})

    return texts.mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def weighed(lattice: Lattice, counts: DataFrame) -> DataFrame:
    """Each counted word with its log-probability under the lattice, found once for the whole corpus."""
    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(weight=np.where(batch["word"] == END, lattice.end, lattice.log_probabilities(batch["word"])))

    return counts.mapInPandas(weigh, "word binary, n long, weight double")


def fitted(lattice: Lattice, counts: DataFrame) -> Lattice:
    """The lattice with weights by expected counts over all counted words; the driver gets one row per piece."""
    def expect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        expected = np.zeros(len(lattice.pieces))
        for batch in batches:
            expected += lattice.expected(batch["word"], batch["n"].to_numpy())
        seen = np.flatnonzero(expected)
        yield pd.DataFrame({"piece": seen, "n": expected[seen]})

    words = counts.where((F.col("word") != F.lit(END)) & (F.col("n") > 0))
    found = {r["piece"]: r["n"] for r in words.mapInPandas(expect, "piece int, n double")
             .groupBy("piece").agg(F.sum("n").alias("n")).collect()}
    ends = counts.where(F.col("word") == F.lit(END)).agg(F.sum("n")).first()[0] or 0
    total = math.log(sum(found.values()) + SMOOTHING * (len(lattice.pieces) + 1) + ends)
    return Lattice({piece: math.log(found.get(k, 0.0) + SMOOTHING) - total for k, piece in enumerate(lattice.pieces)},
                   math.log(ends + SMOOTHING) - total)


def _frequent(counts: DataFrame) -> dict[bytes, tuple[int, float]]:
    """Count and weight of every word from some count on, chosen so that they are at most FREQUENT_WORDS."""
    counts = counts.where("n > 0")
    level = F.floor(8 * F.log2("n")).cast("int")
    room, least = FREQUENT_WORDS, None
    for row in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):
        room -= row["count"]
        if room < 0:
            break
        least = row["level"]
    return {} if least is None else {bytes(r["word"]): (r["n"], r["weight"]) for r in counts.where(level >= least).collect()}


def score(docs: DataFrame, learn: Column, vocabulary: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score whole texts after learning from those rows where ``learn`` is true.

    Returns for every row: ``doc_id``; ``n_tokens``, its words and one end; ``n_known``, those seen in
    training; ``train_tokens``; ``base_score``, the smoothed word unigram; and ``score``, the lattice's
    log10 probability.  NULL counts as the empty text, which has only its end.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    counts = materialize(count_words(rows.select("text", "learn")), "word-counts")
    size = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count_if(F.col("n") > 0).alias("words")).first()
    unit = math.log10(size["tokens"] + SMOOTHING * (size["words"] + 1))
    counts = materialize(weighed(fitted(Lattice.from_vocabulary(vocabulary), counts), counts), "word-weights")
    shared = spark.sparkContext.broadcast(_frequent(counts))

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        base = {word: (math.log10(n + SMOOTHING), weight) for word, (n, weight) in shared.value.items()}
        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            out = []
            for key, body in zip(batch["doc_id"], batch["text"]):
                words = split_words(body)
                seen = Counter(words)
                seen[END] = 1
                known = [(n, *base[w]) for w, n in seen.items() if w in base]
                rest = [(w, n) for w, n in seen.items() if w not in base]
                out.append((number, key, len(words) + 1, sum([n for n, _, _ in known]), sum([n * b for n, b, _ in known]),
                            sum([n * weight for n, _, weight in known]), [w for w, _ in rest], [n for _, n in rest]))
                number += 1
            yield pd.DataFrame(out, columns=["row", "doc_id", "n_tokens", "known", "base", "weight", "words", "times"])

    looked = materialize(rows.drop("learn").mapInPandas(look_up, f"row long, doc_id {rows.schema['doc_id'].dataType.simpleString()}, "
                         "n_tokens long, known long, base double, weight double, words array<binary>, times array<int>"), "scores")
    times = F.col("w.times")
    rare = (looked.select("row", F.explode(F.arrays_zip("words", "times")).alias("w"))
            .join(counts, F.col("w.words") == F.col("word"))
            .groupBy("row").agg(F.sum(F.when(F.col("n") > 0, times).otherwise(0)).alias("rare_known"),
                                F.sum(times * F.log10(F.col("n") + F.lit(SMOOTHING))).alias("rare_base"),
                                F.sum(times * counts["weight"]).alias("rare_weight")))
    return looked.drop("words", "times").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(size["tokens"]).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", F.lit(0.0)) - F.col("n_tokens") * unit).alias("base_score"),
        ((F.col("weight") + F.coalesce("rare_weight", F.lit(0.0))) / math.log(10)).alias("score"))
