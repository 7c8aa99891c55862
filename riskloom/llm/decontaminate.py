"""Benchmark decontamination: short test items inside long documents.

An item is contained in a document when at least ``CONTAINED`` of its five-word shingles occur there.
MinHash cannot see a short item in a long document, because their likeness is tiny.  So items
are partitioned by size, and for each partition documents are searched through overlapping windows
not much longer than its items, where a contained item always has a likeness that MinHash finds.
Items of only a few shingles are looked up by the shingles themselves.  Every candidate is then
verified by its exact shingles in the whole document.

The benchmark is the query side.  It is cut into blocks of bounded size, each of which goes to all
tasks and meets every document; documents are never shuffled.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, functions as F

from riskloom.llm.texts import BoundedCache, slices

WORDS = 5
CONTAINED = 0.8
HASHES = 32
"""At a containment of 0.8 an item fails to share any of so many minima with its window about once in 10,000 times."""
FEW = 8
"""Items of fewer different shingles are looked up exactly; at most one of these may be missing from a document."""
BLOCK_CHARS = 16_000_000
LOW_BITS, NOTHING = np.uint64(0xFFFF), np.uint64((1 << 64) - 1)

_SPACES = bytes(b if b >= 0x80 or chr(b).isalnum() or chr(b) == "_" else 0x20 for b in range(256))
_UNSPACED = re.compile(
    "[\u3000-\u3004\u3008-\u3020\u3030\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]"
    "|([\u0e00-\u109f\u1780-\u17ff\u1950-\u19ff\u1a20-\u1aaf\u3005-\u3007\u3041-\u30ff\u31f0-\u31ff\u3400-\u4dbf"
    "\u4e00-\u9fff\uaa60-\uaa7f\uf900-\ufaff\uff66-\uff9f\U00020000-\U000323af])")
"""East Asian punctuation, or a character of a script without spaces: Thai to Burmese, Khmer, Tai, kana and Han."""
_LEADS = bytes([0xE0, 0xE1, *range(0xE3, 0xEB), 0xEF, 0xF0])
"""One of these bytes begins each of those characters in UTF-8; most texts hold none."""
_odd = lambda n, seed: np.random.default_rng(seed).integers(0, 1 << 63, n, np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE, _MINIMUM = _odd(WORDS, 1), _odd(HASHES, 2)


def _words(text: str) -> list[bytes]:
    """The words of a text in lower case; in scripts without spaces, each character is one."""
    text = text.lower()
    data = text.encode("utf-8", "surrogatepass")
    if len(data.translate(None, _LEADS)) < len(data):
        data = _UNSPACED.sub(r" \1 ", text).encode("utf-8", "surrogatepass")
    return data.translate(_SPACES).split()


def _shingles(texts: list[str], words: BoundedCache) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the shingles of all texts in order, and where those of each text begin (with the end)."""
    counts = []
    parts = []
    for text in texts:
        found = _words(text)
        counts.append(max(0, len(found) - WORDS + 1))
        if counts[-1]:
            ids = np.fromiter(map(words.__getitem__, found), np.int64, len(found)).view(np.uint64)
            mixed = sum(ids[k:len(ids) - WORDS + 1 + k] * _PLACE[k] for k in range(WORDS))
            parts.append(mixed ^ (mixed >> np.uint64(29)))
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64), np.concatenate([[0], np.cumsum(counts)]).astype(int)


def _word_hashes() -> BoundedCache:
    return BoundedCache(lambda word: xxhash.xxh64_intdigest(word) >> 1)


def _block_starts(bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First shingle of each block of ``size`` shingles, blocks starting anew with each text; and the block's text."""
    blocks = -(-np.diff(bounds) // size)
    text = np.repeat(np.arange(len(blocks)), blocks)
    number = np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    return bounds[text] + number * size, text


class ItemIndex:
    """MinHash minima of a block of benchmark items, by size class, and their exact shingles."""

    def __init__(self, item_ids: list, texts: list[str]):
        self.item_ids = item_ids
        hashes, bounds = _shingles(texts, _word_hashes())
        self.shingles = [np.unique(hashes[a:b]) for a, b in zip(bounds, bounds[1:])]
        by_size: dict[int, list[int]] = {}
        few: list[tuple[int, int]] = []
        for item, length in enumerate(np.diff(bounds)):
            if len(self.shingles[item]) >= FEW:
                by_size.setdefault(1 << math.ceil(math.log2(length)), []).append(item)
            else:
                few += [(shingle, item) for shingle in self.shingles[item][:2].tolist()]
        few.sort()
        self.few = np.array([f[0] for f in few], np.uint64), np.array([f[1] for f in few], np.int64)
        self.likely_few = np.zeros(1 << 16, bool)
        self.likely_few[self.few[0] & LOW_BITS] = True
        self.classes = {}
        for size, items in sorted(by_size.items()):
            minima = np.array([[(self.shingles[i] * m).min() for i in items] for m in _MINIMUM])
            order = minima.argsort(axis=1, kind="stable")
            likely = np.zeros((HASHES, 1 << 16), bool)
            for k in range(HASHES):
                likely[k, minima[k] & LOW_BITS] = True
            self.classes[size] = np.take_along_axis(minima, order, 1), np.array(items)[order], likely

    def short_candidates(self, hashes: np.ndarray, bounds: np.ndarray) -> set[tuple[int, int]]:
        """(text, item) wherever a text has one of the first two shingles of a short item."""
        shingles, items = self.few
        if not len(shingles):
            return set()
        hits = np.flatnonzero(self.likely_few[hashes & LOW_BITS])
        first, last = (np.searchsorted(shingles, hashes[hits], side) for side in ("left", "right"))
        text = np.searchsorted(bounds, hits, "right") - 1
        return {(int(text[h]), int(item)) for h in np.flatnonzero(first < last) for item in items[first[h]:last[h]]}

    def candidates(self, hashes: np.ndarray, bounds: np.ndarray) -> set[tuple[int, int]]:
        """Short candidates, and (text, item) wherever a window of the text and an item of its size class share a minimum."""
        found = self.short_candidates(hashes, bounds)
        if not len(hashes):
            return found
        blocks = {size: _block_starts(bounds, size // 2) for size in self.classes}
        for k, multiplier in enumerate(_MINIMUM):
            values = hashes * multiplier
            for size, (minima, items, likely) in self.classes.items():
                starts, text = blocks[size]
                least = np.append(np.minimum.reduceat(values, starts), [NOTHING, NOTHING])
                near = np.append(text, [-1, -1])
                window = least[:-2]
                for step in (1, 2):
                    beside = np.where(near[step:len(text) + step] == text, least[step:len(text) + step], NOTHING)
                    window = np.minimum(window, beside)
                hits = np.flatnonzero(likely[k, window & LOW_BITS])
                first = np.searchsorted(minima[k], window[hits], "left")
                last = np.searchsorted(minima[k], window[hits], "right")
                for w in np.flatnonzero(first < last):
                    found.update((int(text[hits[w]]), int(item)) for item in items[k, first[w]:last[w]])
        return found

    def contained(self, texts: list[str], words: BoundedCache) -> list[tuple[int, object, float]]:
        """(text, item id, containment) for every item contained in a text."""
        hashes, bounds = _shingles(texts, words)
        found = []
        for text, item in sorted(self.candidates(hashes, bounds)):
            share = np.isin(self.shingles[item], hashes[bounds[text]:bounds[text + 1]]).mean()
            if share >= CONTAINED:
                found.append((text, self.item_ids[item], float(share)))
        return found


def contaminated(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """(doc_id, item_id, containment) for each benchmark item found in a document.

    Words are in lower case and end at white space and ASCII punctuation; in scripts without spaces,
    such as Chinese, Japanese and Thai, each character counts as a word.  Texts and items of fewer than
    five words, empty or NULL ones included, are in no result.  Repeated documents and items each
    give their own rows.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    items = benchmark.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text")).dropna(subset=["text"])
    chars = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = chars // BLOCK_CHARS + 1
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, " \
             f"item_id {items.schema['item_id'].dataType.simpleString()}, containment double"
    result = spark.createDataFrame([], schema)
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        index = spark.sparkContext.broadcast(ItemIndex([r["item_id"] for r in part], [r["text"] for r in part]))

        def search(batches: Iterator[pd.DataFrame], index=index) -> Iterator[pd.DataFrame]:
            words = _word_hashes()
            for batch in batches:
                done = 0
                for texts in slices(batch["text"]):
                    found = index.value.contained(texts, words)
                    yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[[done + f[0] for f in found]].to_numpy(),
                                        "item_id": [f[1] for f in found], "containment": [f[2] for f in found]})
                    done += len(texts)

        result = result.unionByName(rows.mapInPandas(search, schema))
    return result
