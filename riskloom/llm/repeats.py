"""Removal of passages that an earlier document already holds, by suffix arrays.

A passage of ``LENGTH`` bytes is removed where it also starts in a document with a smaller id.  To
bring equal passages together without sorting the whole corpus in one place, each passage is filed
under the smallest hash of the 16-byte strings in it: equal passages share it, and neighbouring
passages mostly do, so they travel as one span.  Only spans whose hash occurs in several documents
go further.  Their distinct texts are put into suffix arrays, where equal passages are adjacent.

A phrase that many documents hold, each with other text around it, would bring a span of each into
one place.  A sample of the documents finds such hashes, and their passages are filed one by one under
a digest of their own bytes: equal ones still meet, and the others spread over all tasks.

The suffix array is built in two stages: suffixes smaller than their successor are sorted directly;
all others follow from them in one scan over the buckets of first bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window, functions as F

from riskloom.llm.texts import slices
from riskloom.session import materialize

LENGTH = 50
GRAM = 16
SPANS_BYTES = 1 << 20
"""Spans are sorted in blocks of about this size; those of one hash stay together."""
REMEMBERED = 400_000
"""A task remembers about so many spans that it has sent, to send repeats once."""
FULL = 4096
"""Hashes with about so many different spans are divided into single passages."""
SAMPLED = 16
"""One in so many texts is searched for hashes that many documents hold."""
APART = 0xFF
"""Ends a span in a suffix array; UTF-8 text never holds this byte."""
_BYTE = np.random.default_rng(3).integers(0, 1 << 63, 256, np.uint64)


def passage_hashes(data: np.ndarray) -> np.ndarray:
    """For each start of a passage, the smallest hash of its 16-byte strings."""
    hashes, width = _BYTE[data], 1
    while width < GRAM:
        hashes = hashes[:-width] * np.uint64(0x9E3779B97F4A7C15) + (hashes[width:] ^ (hashes[width:] >> np.uint64(31)))
        width *= 2
    hashes ^= hashes >> np.uint64(29)
    width, wanted = 1, LENGTH - GRAM + 1
    while width < wanted:
        step = min(width, wanted - width)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        width += step
    return hashes


def _spans(texts: list[str]) -> Iterator[tuple[bytes, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of passages with one hash, as (all bytes, hash, text, place in all bytes, passages); none for short texts."""
    parts = [t.encode("utf-8", "surrogatepass") for t in texts]
    sizes = np.array([len(p) for p in parts])
    if sizes.sum() < LENGTH:
        return
    data = b"".join(parts)
    hashes = passage_hashes(np.frombuffer(data, np.uint8)).view(np.int64)
    owner = np.repeat(np.arange(len(parts)), sizes)
    starts = np.flatnonzero(owner[:len(hashes)] == owner[LENGTH - 1:])
    if len(starts):
        new = np.ones(len(starts), bool)
        new[1:] = (hashes[starts[1:]] != hashes[starts[:-1]]) | (owner[starts[1:]] != owner[starts[:-1]])
        first = np.flatnonzero(new)
        at = starts[first]
        yield data, hashes[at], owner[at], at, np.diff(np.append(first, len(starts)))


def _digests(spans: Iterable[bytes]) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(s) for s in spans], np.uint64).view(np.int64)


def _hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(hash, version) for every span, the version being a hash of its whole text."""
    for batch in batches:
        done = 0
        for texts in slices(batch["text"]):
            versions, done = batch["version"].to_numpy()[done:done + len(texts)], done + len(texts)
            for _, hashes, owner, _, _ in _spans(texts):
                yield pd.DataFrame({"hash": hashes, "version": versions[owner]})


def _span_digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(hash, digest) for every span."""
    for batch in batches:
        for texts in slices(batch["text"]):
            for data, hashes, _, at, passages in _spans(texts):
                ends = at + passages + LENGTH - 1
                yield pd.DataFrame({"hash": hashes, "digest": _digests(data[a:b] for a, b in zip(at.tolist(), ends.tolist()))})


def _shared_spans(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, list[bytes]]]:
    """Rows (hash, digest, doc_id, start) and texts of the spans whose hash is on their document's list.

    Spans of full hashes are divided into passages.  A digest of 16 bytes stands in for the text of
    each, and half of it for the hash.
    """
    for batch in batches:
        batch = batch[batch["shared"].notna()]
        done = 0
        for texts in slices(batch["text"]):
            part, done = batch.iloc[done:done + len(texts)], done + len(texts)
            begins = np.cumsum([0] + [len(t.encode("utf-8", "surrogatepass")) for t in texts])
            shared, full = (np.unique(np.concatenate(part[name].tolist())) for name in ("shared", "full"))
            for data, hashes, owner, at, passages in _spans(texts):
                found = np.isin(hashes, shared)
                hashes, owner, at, passages = hashes[found], owner[found], at[found], passages[found]
                divided = np.isin(hashes, full)
                times = np.where(divided, passages, 1)
                row = np.repeat(np.arange(len(at)), times)
                at = at[row] + np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times)
                hashes, owner, divided = hashes[row], owner[row], divided[row]
                ends = at + np.where(divided, 1, passages[row]) + LENGTH - 1
                spans = [xxhash.xxh3_128_digest(data[a:b]) if alone else data[a:b]
                         for a, b, alone in zip(at.tolist(), ends.tolist(), divided.tolist())]
                hashes[divided] = np.frombuffer(b"".join(s for s in spans if len(s) < LENGTH), np.int64)[::2]
                yield pd.DataFrame({"hash": hashes, "digest": _digests(spans), "doc_id": part["doc_id"].to_numpy()[owner],
                                    "start": at - begins[owner]}), spans


def _places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows, _ in _shared_spans(batches):
        yield rows


def _distinct_spans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(hash, holder, span): repeats go on only where their document's id is smaller than those before."""
    least: dict[int, int] = {}
    for rows, spans in _shared_spans(batches):
        chosen = []
        for k, (digest, holder) in enumerate(zip(rows["digest"].tolist(), rows["doc_id"].tolist())):
            if holder < least.get(digest, holder + 1):
                least[digest] = holder
                chosen.append(k)
        if len(least) > REMEMBERED:
            least.clear()
        yield (rows.iloc[chosen][["hash", "doc_id"]].rename(columns={"doc_id": "holder"})
               .assign(span=[spans[k] for k in chosen]))


def suffix_array(data: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order of their first 56 bytes at least.

    ``words[i]`` holds the eight bytes from i as a number.
    """
    size = len(data)
    change = np.flatnonzero(np.append(data[1:] != data[:-1], True))
    run_end = change[np.searchsorted(change, np.arange(size))]
    small = np.zeros(size, bool)
    inner = run_end < size - 1
    small[inner] = data[run_end[inner] + 1] > data[inner]
    direct = np.flatnonzero(small)
    direct = direct[np.lexsort([words[direct + k] for k in range(48, -1, -8)])]
    edges = np.searchsorted(data[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[data[-1]].append(np.array([size - 1]))
    ordered = []

    def induce(sources: np.ndarray, byte: int) -> np.ndarray:
        """File the larger predecessors of ordered suffixes; returns those that fall into the same bucket."""
        before = sources[sources > 0] - 1
        before = before[~small[before]]
        buckets = data[before]
        for other in np.unique(buckets[buckets != byte]):
            waiting[other].append(before[buckets == other])
        return before[buckets == byte]

    for byte in range(256):
        wave = np.concatenate(waiting[byte]) if waiting[byte] else np.zeros(0, np.int64)
        while len(wave):
            ordered.append(wave)
            wave = induce(wave, byte)
        own = direct[edges[byte]:edges[byte + 1]]
        if len(own):
            ordered.append(own)
            induce(own, byte)
    return np.concatenate(ordered)


def first_holders(spans: list[bytes], holders: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For every passage of every span, the smallest id of a holder of a span with that passage.

    Passages in a row with one such holder are put together: (span, first passage, end, holder).
    """
    sizes = np.array([len(s) + 1 for s in spans])
    data = np.frombuffer(b"".join(s + bytes([APART]) for s in spans), np.uint8)
    padded = np.append(data, np.full(64, APART, np.uint8)).astype(np.uint64)
    words = sum(padded[k:len(data) + 56 + k] << np.uint64(56 - 8 * k) for k in range(8))
    order = suffix_array(data, words)
    span = np.repeat(np.arange(len(spans)), sizes)
    ends = np.cumsum(sizes)
    inside = ends[span] - np.arange(len(data)) - 1 >= LENGTH
    order = order[inside[order]]
    differs = np.zeros(len(order), bool)
    differs[0] = True
    for k in (*range(0, LENGTH - 8, 8), LENGTH - 8):
        differs[1:] |= words[order[1:] + k] != words[order[:-1] + k]
    groups = np.flatnonzero(differs)
    least = np.minimum.reduceat(holders[span[order]], groups)
    found = np.zeros(len(data), holders.dtype)
    found[order] = np.repeat(least, np.diff(np.append(groups, len(order))))
    places = np.flatnonzero(inside)
    new = np.ones(len(places), bool)
    new[1:] = (span[places[1:]] != span[places[:-1]]) | (found[places[1:]] != found[places[:-1]])
    first = np.flatnonzero(new)
    at = places[first]
    start = at - (ends - sizes)[span[at]]
    return span[at], start, start + np.diff(np.append(first, len(places))), found[at]


def _sort_spans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Suffix arrays over rows (hash, holder, span) that arrive in order of hash, in blocks of whole hashes."""
    held: list[pd.DataFrame] = []

    def finished(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.assign(digest=_digests(rows["span"])).sort_values("holder").drop_duplicates(["hash", "digest"])
        alone = rows["span"].str.len() < LENGTH
        single = rows.loc[alone, ["hash", "digest", "holder"]].assign(first=0, end=1)[["hash", "digest", "first", "end", "holder"]]
        rows = rows[~alone]
        if rows.empty:
            return single
        span, first, end, holder = first_holders(rows["span"].tolist(), rows["holder"].to_numpy())
        return pd.concat([single, rows[["hash", "digest"]].iloc[span].assign(first=first, end=end, holder=holder)])

    for batch in batches:
        held.append(batch)
        if sum(int(b["span"].str.len().sum()) for b in held) >= SPANS_BYTES:
            rows = pd.concat(held, ignore_index=True)
            open_hash = rows["hash"] == rows["hash"].iloc[-1]
            if not open_hash.all():
                yield finished(rows[~open_hash])
            held = [rows[open_hash]]
    if held and sum(map(len, held)):
        yield finished(pd.concat(held, ignore_index=True))


def _without(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cut the listed passages, given as first passage and end by turns, out of every text."""
    for batch in batches:
        out = []
        for key, text, runs in zip(batch["doc_id"], batch["text"], batch["runs"]):
            data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
            cover = np.zeros(len(data) + 1, np.int64)
            if runs is not None:
                cover += np.bincount(runs[::2], minlength=len(cover))
                cover -= np.bincount(runs[1::2] + LENGTH - 1, minlength=len(cover))
            removed = np.cumsum(cover)[:-1] > 0
            spans = int(removed[:1].sum() + (removed[1:] & ~removed[:-1]).sum())
            kept = data[~removed].tobytes()
            out.append((key, len(data), int(removed.sum()), spans, kept, sha256(kept).hexdigest()))
        yield pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])


def common_hashes(texts: DataFrame) -> DataFrame:
    """(hash, full) for hashes that very many documents hold; ``full`` ones have many different spans.

    Judged by a sample of the texts, as this only decides how the work is dealt out.
    """
    return (texts.where(F.pmod(F.xxhash64("text"), F.lit(SAMPLED)) == 0).select("text")
            .mapInPandas(_span_digests, "hash long, digest long")
            .groupBy("hash", "digest").agg(F.count("*").alias("n"))
            .groupBy("hash").agg(F.sum("n").alias("n"), (F.count("*") >= FULL // SAMPLED).alias("full"))
            .where(F.col("n") >= FULL // SAMPLED).select("hash", "full"))


def shared_hashes(texts: DataFrame) -> DataFrame:
    """(version, shared, full): for each text, its hashes that other texts hold too, and the full ones of these.

    Hashes meet in one place to be compared, except common ones, which need no comparison and are
    dealt out by version.
    """
    common = materialize(common_hashes(texts), "common-hashes")
    spans = (texts.select("text", F.xxhash64("text").alias("version")).mapInPandas(_hashes, "hash long, version long")
             .join(common, "hash", "left"))
    known = F.col("full").isNotNull()
    dealt = spans.select(F.when(known, F.col("version")).otherwise(F.col("hash")).alias("place"),
                         F.when(known, F.col("hash")).otherwise(F.col("version")).alias("other"), "full")
    alike = Window.partitionBy("place")
    return (dealt.withColumn("several", F.min("other").over(alike) < F.max("other").over(alike)).where(known | F.col("several"))
            .select(F.when(known, F.col("other")).otherwise(F.col("place")).alias("hash"),
                    F.when(known, F.col("place")).otherwise(F.col("other")).alias("version"), "full")
            .groupBy("version").agg(F.collect_set("hash").alias("shared"), F.collect_set(F.when(F.col("full"), F.col("hash"))).alias("full")))


def distinct_spans(listed: DataFrame) -> DataFrame:
    """(hash, holder, span) for the different spans of texts with their lists of hashes."""
    return listed.mapInPandas(_distinct_spans, "hash long, holder long, span binary")


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every byte of a passage that also starts in a document with a smaller id.

    Ids are unique integers.  Returns (doc_id, n_bytes, n_removed, n_spans, kept, kept_sha256), one row
    for each document; ``kept`` holds the remaining bytes and ``n_spans`` counts the removed runs.
    Passages are judged on the input and never cross documents.  NULL counts as the empty text.

    Copies of a whole text wait until the end: only the first one is searched, and all passages of the
    others go.  Of all spans only hashes are shuffled; texts of spans follow where different texts share a
    hash.  What the suffix arrays find is written before the texts are cut, so that the spans' texts have
    left the disks by then.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    version = F.xxhash64("text").alias("version")
    sizes = materialize(texts.select("doc_id", version, F.sha2("text", 256).alias("sha256"), F.octet_length("text").alias("size"))
                        .where(F.col("size") >= LENGTH), "versions")
    originals = sizes.groupBy("version", "sha256").agg(F.min("doc_id").alias("doc_id"))
    lists = materialize(originals.join(shared_hashes(texts), "version").select("doc_id", "shared", "full"), "shared-hashes")
    copies = (sizes.join(originals.select("doc_id"), "doc_id", "left_anti")
              .select("doc_id", F.array(F.lit(0), F.col("size") - (LENGTH - 1)).alias("runs")))
    listed = texts.join(lists, "doc_id", "left")
    places = listed.mapInPandas(_places, "hash long, digest long, doc_id long, start int")
    holders = materialize(distinct_spans(listed).repartition("hash").sortWithinPartitions("hash")
                          .mapInPandas(_sort_spans, "hash long, digest long, first int, end int, holder long"), "passage-holders")
    runs = (places.join(holders, ["hash", "digest"]).where("holder < doc_id")
            .groupBy("doc_id").agg(F.flatten(F.collect_list(F.array(F.expr("start + first"), F.expr("start + end")))).alias("runs"))
            .unionByName(copies))
    return texts.join(runs, "doc_id", "left").mapInPandas(
        _without, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")
