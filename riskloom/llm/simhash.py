"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing.

Two fingerprints within ``radius`` bits must meet in at least one table, not just probably.  Each
bit position gets a vector of radius + 1 bits, and each non-zero vector v gives a mask that keeps
the positions whose vector has an odd product with v.  The vectors of up to ``radius`` differing
positions leave some v orthogonal to all of them, and that mask keeps none of the differing bits.
"""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from riskloom.llm.components import connected_components
from riskloom.session import materialize

BITS = 64
SHINGLES_AT_ONCE = 1 << 16
PAIRED_BUCKET = 128
"""Fingerprints of a bucket are compared with each other up to this number; fuller buckets are divided first."""


def fingerprint_of(text: str | None, words_per_shingle: int, seed: int = 42) -> int:
    """SimHash of the text's word shingles: a bit is 1 if it is set in over half of their XXH64 hashes."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(words_per_shingle, len(words))
    count, ones = len(words) - size + 1, np.zeros(BITS, np.int64)
    for start in range(0, count, SHINGLES_AT_ONCE):
        part = words[start:min(start + SHINGLES_AT_ONCE, count) + size - 1]
        shingles = map(b" ".join, zip(*(part[k:] for k in range(size))))
        hashes = np.array([xxhash.xxh64_intdigest(s, seed) for s in shingles], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprint(text: str | Column, words_per_shingle: int = 3) -> Column:
    """A long column with the 64 bits of each text's fingerprint.

    ASCII letters are lower-cased and words end at ASCII white space.  A text with fewer words than
    a shingle counts as one shingle; NULL and texts without a word give 0.
    """
    @F.pandas_udf("long")
    def of_texts(texts: pd.Series) -> pd.Series:
        found = np.array([fingerprint_of(t, words_per_shingle) for t in texts], np.uint64)
        return pd.Series(found.view(np.int64))

    return of_texts(text)


def covering_masks(radius: int, level: int = 0) -> list[int]:
    """The 2^(radius+1) - 1 masks of one level, as signed 64-bit numbers; levels deal out the positions anew."""
    vectors = (1 << (radius + 1)) - 1
    places = list(range(BITS))
    random.Random(level).shuffle(places)
    vector = {place: 1 + k % vectors for k, place in enumerate(places)}
    masks = [sum(1 << p for p in places if (vector[p] & v).bit_count() % 2) for v in range(1, vectors + 1)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def close_pairs(prints: DataFrame, column: str, radius: int) -> DataFrame:
    """All pairs (low, high) of different fingerprints that differ in at most ``radius`` bits.

    Each table groups fingerprints by the bits its mask keeps.  A bucket too full to compare
    within is divided by a further set of covering masks over the bits that are still free, so
    that every close pair still meets; as buckets hold distinct fingerprints, they shrink with the
    number of free bits.
    """
    rows = prints.select(F.col(column).alias("print")).distinct().withColumn("mask", F.lit(0).cast("long"))
    found, level = [], 0
    while level == 0 or not rows.isEmpty():
        masks = F.array(*[F.lit(m).cast("long") for m in covering_masks(radius, level)])
        rows = (rows.withColumn("new", F.explode(masks))
                .select("print", F.col("mask").bitwiseOR(F.col("new")).alias("mask")))
        if level:
            rows = rows.distinct()
        rows = rows.withColumn("kept", F.col("print").bitwiseAND(F.col("mask")))
        shared = rows.groupBy("mask", "kept").agg(F.count("*").alias("n")).where("n > 1")
        shared = materialize(rows.join(shared, ["mask", "kept"]), "buckets")
        few = shared.where(F.col("n") <= PAIRED_BUCKET)
        found.append(few.select("mask", "kept", F.col("print").alias("low"))
                     .join(few.select("mask", "kept", F.col("print").alias("high")), ["mask", "kept"])
                     .where((F.col("low") < F.col("high"))
                            & (F.bit_count(F.col("low").bitwiseXOR(F.col("high"))) <= radius))
                     .select("low", "high"))
        rows, level = shared.where(F.col("n") > PAIRED_BUCKET).select("print", "mask"), level + 1
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.unionByName(more)
    return pairs.distinct()


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words_per_shingle: int = 3,
                    radius: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``radius`` differing bits.

    Returns (doc_id, fingerprint, component_id): the fingerprint as 16 hexadecimal digits and the
    smallest id of the group.  Copies share a fingerprint and are grouped before any comparison.
    Texts without words have fingerprint 0 and are linked like others; an empty table gives none.
    """
    prints = materialize(docs.select(F.col(doc_id).alias("doc_id"),
                                     fingerprint(F.col(text), words_per_shingle).alias("print")), "fingerprints")
    groups = prints.groupBy("print").agg(F.min("doc_id").alias("first"))
    roots = connected_components(close_pairs(prints, "print", radius), "low", "high")
    groups = materialize(groups.join(roots.withColumnRenamed("node", "print"), "print", "left")
                         .select("print", "first", F.coalesce("root", "print").alias("root")), "groups")
    firsts = groups.groupBy("root").agg(F.min("first").alias("component_id"))
    members = groups.join(firsts, "root").select("print", "component_id")
    return prints.join(members, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
