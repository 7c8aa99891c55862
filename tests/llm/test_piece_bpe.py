"""Piece encoding against the sentencepiece library, on random and odd texts made up here."""

import hashlib
import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

from riskloom.llm import jobs, piece_bpe


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def texts():
    mixed, letters = " ▁ab\n\té漢😀<0x41>etaoin\x00 �ก\r　", "etaoinshrdlu"
    made = ["".join(random.Random(k).choices(mixed, k=k % 70)) for k in range(1500)]
    return [*made, None, "", " ", "a" * 5000, "".join(random.Random(1).choices(letters, k=30_000)), " " * 3000,
            "".join(random.Random(2).choices(letters + " ", k=400_000)), "<s> </s> <unk>", "same text", "same text"]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_digests_equal_the_library(spark, path, texts):
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    found = docs.select("doc_id", piece_bpe.round_trip(piece_bpe.PieceBpe(path), "text").alias("c")).select("doc_id", "c.*")
    rows = {r.doc_id: tuple(r)[1:] for r in found.collect()}
    for k, text in enumerate(texts):
        ids = library.encode(text or "")
        assert rows[k] == (len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids)), True)
    assert found.limit(0).count() == 0


def test_ids_and_texts_as_columns(spark, path, texts):
    bpe, library = piece_bpe.PieceBpe(path), sentencepiece.SentencePieceProcessor(model_file=path)
    docs = spark.createDataFrame([(t,) for t in texts[-200:]], "text string").select("text", piece_bpe.encoded(bpe, "text").alias("ids"))
    assert docs.where(piece_bpe.decoded(bpe, "ids") != F.translate(F.coalesce("text", F.lit("")), "▁", " ")).count() == 0
    assert all(r.ids == library.encode(r.text or "") for r in docs.collect())


def test_any_ids_decode_like_the_library(path):
    bpe, library = piece_bpe.PieceBpe(path), sentencepiece.SentencePieceProcessor(model_file=path)
    draw = random.Random(3)
    for _ in range(3000):
        ids = [draw.choice([draw.randrange(3, 32_000), draw.randrange(3, 259)]) for _ in range(draw.randint(0, 12))]
        ids = draw.choice([[], [0], [1]]) + ids
        assert "".join(bpe.decode_parts([[i] for i in ids])) == "".join(bpe.decode_parts([ids])) == library.decode(ids)


def test_a_run_that_the_library_reads_differently_is_reported(path):
    bpe = piece_bpe.PieceBpe(path)
    bpe.cache["▁word"] = bpe.unchecked["▁word"] = [5]
    bpe.check()
    assert not bpe.as_library("one word") and bpe.as_library("words")


def test_documents_of_a_folder(spark, path, odd):
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = [(r.doc_id, library.encode(r.text or "")) for r in spark.read.parquet(f"{odd}/documents.parquet").collect()]
    expected = [(key, len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids)), True) for key, ids in rows]
    assert sorted(map(tuple, jobs.piece_encoded_documents(spark, odd).collect()), key=str) == sorted(expected, key=str)
