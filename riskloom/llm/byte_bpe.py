"""Byte-level BPE encoding as a streaming transducer, and its incremental decoder.

Text is cut by the vocabulary's split pattern, and each cut is merged on its own.  Cuts of any
length are encoded from a window of bytes: more text on the right can only change tokens within a
distance that follows from the merge list (``lookahead``), so tokens further left are final, are
emitted, and leave the window.  Memory therefore depends on the vocabulary, not on the text.
"""

from __future__ import annotations

import codecs
import json
from array import array
from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructField, StructType

from riskloom.llm.texts import BoundedCache, CHARS_PER_SLICE

SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
SAFE_CUT = r"(?<=\p{L}) (?=\p{L})"
"""Between two words and before the space, the split pattern always ends a cut."""
PIECE = 1 << 16
WINDOW = 512
LONGEST_REMEMBERED = 64
NO_RANK = 1 << 60
OUTPUT = [StructField("token_ids", ArrayType(IntegerType())), StructField("restored", BooleanType())]


def _byte_of_symbol() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others, in order, from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + k): b for k, b in enumerate(hidden)}


def sufficient_lookahead(merges: list[tuple[bytes, bytes]]) -> int:
    """How many bytes before the end of a text its tokens may still change when more text follows.

    Let F be the place left of which the tokens agree with and without the further text.  F starts
    at the end of the text.  Only a merge (x, y) with y beginning at F moves it, to the start of x.
    The next merge that moves it comes later in the list and has a right side beginning with x.
    The longest such chain, found from the last merge to the first, bounds the whole way.
    """
    beyond: dict[bytes, int] = {}
    most = 0
    for left, right in reversed(merges):
        way = len(left) + beyond.get(left, 0)
        most = max(most, way)
        for k in range(1, len(right) + 1):
            if way > beyond.get(right[:k], 0):
                beyond[right[:k]] = way
    return most


class ByteBpe:
    """Encoder and decoder for a byte-level BPE vocabulary in the tokenizers library's JSON format."""

    def __init__(self, path: str, remembered: int = 400_000):
        """``remembered`` cuts of texts keep their tokens at most, at about 250 bytes each in every worker."""
        self.remembered = remembered
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        symbol = _byte_of_symbol()
        as_bytes = lambda token: bytes(map(symbol.__getitem__, token))
        ids = {as_bytes(t): i for t, i in spec["model"]["vocab"].items() if all(c in symbol for c in t)
               and t not in {a["content"] for a in spec["added_tokens"]}}
        merges = [tuple(map(as_bytes, m if isinstance(m, list) else m.split(" "))) for m in spec["model"]["merges"]]
        self.special = {a["content"]: a["id"] for a in spec["added_tokens"]}
        self.token_bytes = {i: t for t, i in ids.items()} | {i: t.encode() for t, i in self.special.items()}
        self.byte_ids = [ids[bytes([b])] for b in range(256)]
        self.rank = {(ids[a], ids[b]): r for r, (a, b) in enumerate(merges)}
        self.merged = [ids[a + b] for a, b in merges]
        self.lookahead = sufficient_lookahead(merges)
        self._prepare()

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("cache", "find_cuts", "safe_cut", "find_special")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._prepare()

    def _prepare(self) -> None:
        self.cache = BoundedCache(lambda cut: list(self.cut_tokens(cut)), self.remembered)
        self.find_cuts, self.safe_cut = regex.compile(SPLIT), regex.compile(SAFE_CUT)
        self.find_special = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")

    def merge(self, data: bytes) -> list[int]:
        """Tokens of one cut: the earliest merge of the list first, from left to right."""
        ids = [self.byte_ids[b] for b in data]
        rank = self.rank.get
        ranks = [rank(pair, NO_RANK) for pair in zip(ids, ids[1:])]
        while ranks and (least := min(ranks)) < NO_RANK:
            k = ranks.index(least)
            ids[k:k + 2] = [self.merged[least]]
            del ranks[k]
            if k:
                ranks[k - 1] = rank((ids[k - 1], ids[k]), NO_RANK)
            if k < len(ranks):
                ranks[k] = rank((ids[k], ids[k + 1]), NO_RANK)
        return ids

    def merge_stream(self, chunks: Iterable[bytes]) -> Iterator[int]:
        """Tokens of one cut that arrives in chunks, each emitted as soon as no further text can change it."""
        held = b""
        for chunk in chunks:
            held += chunk
            if len(held) < self.lookahead + WINDOW:
                continue
            final, done = len(held) - self.lookahead, 0
            for token in self.merge(held):
                done += len(self.token_bytes[token])
                if done > final:
                    done -= len(self.token_bytes[token])
                    break
                yield token
            held = held[done:]
        yield from self.merge(held)

    def cut_tokens(self, cut: str) -> Iterator[int]:
        """Tokens of one cut, which passes through the window in chunks."""
        return self.merge_stream(cut[k:k + WINDOW].encode("utf-8", "surrogatepass") for k in range(0, len(cut), WINDOW))

    def _pieces(self, text: str) -> Iterator[str]:
        """The text in parts of about PIECE characters, cut only where the split pattern cuts as well."""
        start = 0
        while len(text) - start > PIECE and (cut := self.safe_cut.search(text, start + PIECE)):
            yield text[start:cut.start()]
            start = cut.start()
        yield text[start:] if start else text

    def encode_parts(self, text: str) -> Iterator[list[int]]:
        """Token ids of a text, in parts of bounded size."""
        at = 0
        for special in [*self.find_special.finditer(text), None]:
            for piece in self._pieces(text[at:special.start() if special else len(text)]):
                ids: list[int] = []
                for cut in self.find_cuts.findall(piece):
                    ids += self.cache[cut] if len(cut) <= LONGEST_REMEMBERED else self.cut_tokens(cut)
                yield ids
            if special:
                yield [self.special[special[0]]]
                at = special.end()

    def decode_parts(self, parts: Iterable[Iterable[int]]) -> Iterator[str]:
        """Text of token ids; characters may span tokens and parts, and broken ones read as U+FFFD."""
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        for ids in parts:
            yield decoder.decode(b"".join(map(self.token_bytes.__getitem__, ids)))
        yield decoder.decode(b"", final=True)


def encoded(tokenizer: ByteBpe, text: str | Column) -> Column:
    """An array<int> column: the token ids of each text; NULL and the empty text give an empty array."""
    shared = SparkSession.active().sparkContext.broadcast(tokenizer)

    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        bpe = shared.value
        return pd.Series([np.array([i for part in bpe.encode_parts(t or "") for i in part], np.int32) for t in texts])

    return encode(text)


def decoded(tokenizer: ByteBpe, ids: str | Column) -> Column:
    """A string column: the text of each array of token ids; NULL gives the empty text."""
    shared = SparkSession.active().sparkContext.broadcast(tokenizer)

    @F.pandas_udf("string")
    def decode(arrays: pd.Series) -> pd.Series:
        return pd.Series(["".join(shared.value.decode_parts([a if a is not None else ()])) for a in arrays], dtype=object)

    return decode(ids)


def tokenized(docs: DataFrame, tokenizer: ByteBpe, text: str = "text") -> DataFrame:
    """The rows of ``docs`` with ``token_ids`` in place of the text, and ``restored``: whether they decode to it.

    Texts pass in slices of about a million characters, and a decoded text is compared part by part, so a
    task holds little more than one Arrow batch of the input.  NULL counts as the empty text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    others = docs.drop(text).schema
    names = others.names

    def coded(body: str, ids: array) -> bool:
        at, same = 0, True

        def parts() -> Iterator[list[int]]:
            for part in shared.value.encode_parts(body):
                ids.extend(part)
                yield part

        for part in shared.value.decode_parts(parts()):
            same = same and body.startswith(part, at)
            at += len(part)
        return same and at == len(body)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
            cuts = [0, *(np.flatnonzero(np.diff(ends // CHARS_PER_SLICE)) + 1).tolist(), len(batch)]
            for start, end in zip(cuts, cuts[1:]):
                part, ids, offsets, restored = batch.slice(start, end - start), array("i"), [0], []
                for body in part[text].to_pylist():
                    restored.append(coded(body or "", ids))
                    offsets.append(len(ids))
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(ids, np.int32)))
                yield pa.RecordBatch.from_arrays([*[part[c] for c in names], lists, pa.array(restored, pa.bool_())],
                                                 [*names, "token_ids", "restored"])

    return docs.mapInArrow(encode, StructType([*others, *OUTPUT]))


def round_trip(tokenizer: ByteBpe, text: str | Column) -> Column:
    """A struct column: number of tokens, digest of the ids, and digest of the text decoded from them.

    Nothing of the size of a text is held: ids go from the encoder to the digests part by part.
    """
    shared = SparkSession.active().sparkContext.broadcast(tokenizer)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(texts: pd.Series) -> pd.DataFrame:
        bpe = shared.value
        names = {i: str(i) for i in bpe.token_bytes}
        rows = []
        for text in texts:
            count, of_ids, of_text = 0, sha256(), sha256()

            def parts() -> Iterator[list[int]]:
                nonlocal count
                for ids in bpe.encode_parts(text or ""):
                    if ids:
                        of_ids.update(("," * (count > 0) + ",".join(map(names.__getitem__, ids))).encode())
                        count += len(ids)
                        yield ids

            for decoded_part in bpe.decode_parts(parts()):
                of_text.update(decoded_part.encode())
            rows.append((count, of_ids.hexdigest(), of_text.hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digest(text)
