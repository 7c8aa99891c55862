"""Encoding and decoding with merge-type (BPE) sentencepiece vocabularies.

Adjacent symbols wait in an agenda ordered by the score of the piece they would form, the leftmost
first among equals.  The best pair is joined, and the pairs it makes with its neighbours join the
agenda.  No piece holds a space after another character, or letters beside punctuation, so the text falls
into runs that merge on their own and are remembered.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from hashlib import sha256
from heapq import heapify, heappop, heappush
from operator import add

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, SparkSession, functions as F
from sentencepiece import sentencepiece_model_pb2

from riskloom.llm.texts import BoundedCache

SPACE = "▁"
"""Stands for a space in pieces."""
CHARACTERS_PER_PART = 1 << 15
APART = "\n"
"""A character that no piece holds, so that nothing merges across it."""
PLACE = (1 << 40) - 1
"""The bits of an agenda entry that say where its pair starts; those above are the order of its piece."""
LONG_RUN = 256
BEFORE_SPACE = re.compile(f"[^{SPACE}](?={SPACE})")
LONE_BYTE = re.compile("[\udc80-\udcff]")
UNFINISHED = re.compile("[\udcc0-\udcff][\udc80-\udcbf]{0,2}\\Z")
"""A character's first bytes at the end of a part; the next part may complete it."""


def _largest_group(pieces: Iterable[str]) -> str:
    """The characters of the largest group that pieces link by holding them side by side, for use in a pattern."""
    group: dict[str, set[str]] = {}
    for piece in pieces:
        linked = {c: group.setdefault(c, {c}) for c in piece.lstrip(SPACE)}
        joined = max(linked.values(), key=len, default=set())
        for other in linked.values():
            if other is not joined and not other <= joined:
                joined |= other
                group.update(dict.fromkeys(other, joined))
    return re.escape("".join(sorted(max(group.values(), key=len))))


class PieceBpe:
    """Encoder and decoder for a merge-type vocabulary file that leaves texts unnormalised."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.model = file.read()
        spec = sentencepiece_model_pb2.ModelProto.FromString(self.model)
        rules, kinds = spec.normalizer_spec, sentencepiece_model_pb2.ModelProto.SentencePiece
        usable = {kinds.NORMAL, kinds.BYTE, kinds.CONTROL, kinds.UNKNOWN}
        if (spec.trainer_spec.model_type != spec.trainer_spec.BPE or not spec.trainer_spec.byte_fallback
                or rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix
                or any(p.type not in usable for p in spec.pieces)):
            raise ValueError("needs a merge-type vocabulary with byte fallback, a leading space and no normalisation")
        self.ids = {p.piece: i for i, p in enumerate(spec.pieces) if p.type == kinds.NORMAL}
        if any(re.search(f"[^{SPACE}]{SPACE}|{APART}", piece) for piece in self.ids):
            raise ValueError("needs a vocabulary without pieces that span words")
        place = {score: k for k, score in enumerate(sorted({spec.pieces[i].score for i in self.ids.values()}, reverse=True))}
        self.order = {piece: place[spec.pieces[i].score] * (PLACE + 1) for piece, i in self.ids.items()}
        letters = _largest_group(self.ids)
        self.pattern = f"{SPACE}*[{letters}]+|{SPACE}*[^{letters}{SPACE}]+|{SPACE}+"
        self.inside = {piece[k:k + 2] for piece in self.ids for k in range(len(piece) - 1)}
        self.byte_ids = {int(p.piece[1:-1], 16): i for i, p in enumerate(spec.pieces) if p.type == kinds.BYTE}
        self.shown = {i: piece.replace(SPACE, " ") for piece, i in self.ids.items()}
        self.shown |= {i: bytes([b]).decode("utf-8", "surrogateescape") for b, i in self.byte_ids.items()}
        self.control = {i for i, p in enumerate(spec.pieces) if p.type == kinds.CONTROL}
        self.shown |= dict.fromkeys(self.control, "")
        self.shown |= {i: spec.trainer_spec.unk_surface for i, p in enumerate(spec.pieces) if p.type == kinds.UNKNOWN}
        self.spaced = {i for piece, i in self.ids.items() if piece.startswith(SPACE)}
        self._prepare()

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("cache", "library", "unlike", "unchecked", "find_runs")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._prepare()

    def _prepare(self) -> None:
        self.library = sentencepiece.SentencePieceProcessor(model_proto=self.model)
        self.find_runs = re.compile(self.pattern).findall
        self.unchecked: dict[str, list[int]] = {}
        self.unlike: set[str] = set()
        self.cache = BoundedCache(self._first_seen)

    def _first_seen(self, run: str) -> list[int]:
        ids = self.unchecked[run] = self.merge(run)
        return ids

    def merge(self, run: str) -> list[int]:
        """Token ids of one run.

        A long run is cut first between characters that no piece holds side by side, so that the
        agenda is no longer than it need be.
        """
        if len(run) > LONG_RUN:
            cuts = [k for k in range(1, len(run)) if run[k - 1:k + 1] not in self.inside]
            return [i for a, b in zip([0, *cuts], [*cuts, len(run)]) for i in self._agenda(run[a:b])]
        return self._agenda(run)

    def _agenda(self, run: str) -> list[int]:
        symbols: list[str | None] = list(run)
        size, order = len(symbols), self.order.get
        after, before = [*range(1, size + 1)], [*range(-1, size - 1)]
        agenda = [first + k for k, first in enumerate(map(order, map(add, run, run[1:]))) if first is not None]
        heapify(agenda)
        while agenda:
            entry = heappop(agenda)
            left = entry & PLACE
            right = after[left]
            if symbols[left] is None or right == size or order(joined := symbols[left] + symbols[right]) != entry - left:
                continue
            symbols[left], symbols[right] = joined, None
            after[left] = beyond = after[right]
            if beyond < size:
                before[beyond] = left
                if (first := order(joined + symbols[beyond])) is not None:
                    heappush(agenda, first + left)
            if (ahead := before[left]) >= 0 and (first := order(symbols[ahead] + joined)) is not None:
                heappush(agenda, first + ahead)
        ids: list[int] = []
        for symbol in symbols:
            if symbol is not None:
                known = self.ids.get(symbol)
                ids += [known] if known is not None else [self.byte_ids[b] for b in symbol.encode()]
        return ids

    def runs(self, text: str) -> Iterator[list[str]]:
        """The runs of a text that merge on their own, in parts; one more space stands before the first."""
        text, start = (SPACE + text.replace(" ", SPACE) if text else ""), 0
        while len(text) - start > CHARACTERS_PER_PART and (cut := BEFORE_SPACE.search(text, start + CHARACTERS_PER_PART)):
            yield self.find_runs(text, start, cut.end())
            start = cut.end()
        yield self.find_runs(text, start)

    def encode_parts(self, text: str) -> Iterator[list[int]]:
        """Token ids of a text, in parts of bounded size where it has spaces."""
        for part in self.runs(text):
            ids: list[int] = []
            for run in part:
                ids += self.cache[run] if len(run) <= LONG_RUN else self._first_seen(run)
            yield ids

    def decode_parts(self, parts: Iterable[Iterable[int]]) -> Iterator[str]:
        """Text of token ids; bytes that form no character read as U+FFFD, one for each.

        Bytes stand as lone surrogates among the characters of other pieces until they form one.
        The space that encoding puts before a text is left out.
        """
        started, held = False, ""
        for ids in parts:
            ids = list(ids)
            if not started:
                ids = ids[next((k for k, i in enumerate(ids) if i not in self.control), len(ids)):]
                if not ids:
                    continue
            text = held + "".join(map(self.shown.__getitem__, ids))
            if not started and ids[0] in self.spaced:
                text = text[1:]
            started = True
            open_end = UNFINISHED.search(text)
            text, held = (text[:open_end.start()], open_end[0]) if open_end else (text, "")
            yield self._joined(text)
        yield self._joined(held)

    @staticmethod
    def _joined(text: str) -> str:
        if LONE_BYTE.search(text):
            text = LONE_BYTE.sub("\ufffd", text.encode("utf-8", "surrogateescape").decode("utf-8", "surrogateescape"))
        return text

    def check(self) -> None:
        """Compare the runs merged since the last call with the sentencepiece library, in one batch."""
        lead = len(self.library.encode(APART))
        found = self.library.encode([APART + run.replace(SPACE, " ") for run in self.unchecked], num_threads=1)
        self.unlike.update(run for run, ids in zip(self.unchecked, found) if ids[lead:] != self.unchecked[run])
        self.unchecked.clear()

    def as_library(self, text: str) -> bool:
        """Whether the library gives the same tokens for every run of an encoded text, after ``check``."""
        return not self.unlike or all(self.unlike.isdisjoint(part) for part in self.runs(text))


def encoded(tokenizer: PieceBpe, text: str | Column) -> Column:
    """An array<int> column: the token ids of each text; NULL and the empty text give an empty array."""
    shared = SparkSession.active().sparkContext.broadcast(tokenizer)

    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        bpe = shared.value
        found = [np.array([i for part in bpe.encode_parts(t or "") for i in part], np.int32) for t in texts]
        bpe.unchecked.clear()
        return pd.Series(found)

    return encode(text)


def decoded(tokenizer: PieceBpe, ids: str | Column) -> Column:
    """A string column: the text of each array of token ids; NULL gives the empty text."""
    shared = SparkSession.active().sparkContext.broadcast(tokenizer)

    @F.pandas_udf("string")
    def decode(arrays: pd.Series) -> pd.Series:
        return pd.Series(["".join(shared.value.decode_parts([a if a is not None else ()])) for a in arrays], dtype=object)

    return decode(ids)


def round_trip(tokenizer: PieceBpe, text: str | Column) -> Column:
    """A struct column: number of tokens, digest of the ids, digest of the text decoded from them, and
    whether the sentencepiece library agrees.

    Ids go from the encoder to the digests part by part, so nothing of the size of a text is held.  The
    library sees each distinct run once, in a batch.
    """
    shared = SparkSession.active().sparkContext.broadcast(tokenizer)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string, as_library boolean")
    def digest(texts: pd.Series) -> pd.DataFrame:
        bpe = shared.value
        names = {i: str(i) for i in bpe.shown}
        rows = []
        for text in texts:
            count, of_ids, of_text = 0, sha256(), sha256()

            def parts() -> Iterator[list[int]]:
                nonlocal count
                for ids in bpe.encode_parts(text or ""):
                    of_ids.update(("," * (count > 0) + ",".join(map(names.__getitem__, ids))).encode())
                    count += len(ids)
                    yield ids

            for decoded_part in bpe.decode_parts(parts()):
                of_text.update(decoded_part.encode())
            rows.append((count, of_ids.hexdigest(), of_text.hexdigest()))
        bpe.check()
        found = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
        return found.assign(as_library=[bpe.as_library(text or "") for text in texts])

    return digest(text)
