"""Jobs that apply the text operators to whole tables of a folder.  Each takes (spark, root)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from riskloom.llm import (byte_bpe, decontaminate, language, lattice_lm, order_minhash, piece_bpe, quality, repeats,
                          secrets, simhash, toxicity)
from riskloom.llm.texts import bounded_sample, fold
from riskloom.sources.tables import read_table


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, by a model that learns from four fifths of them."""
    docs = read_table(spark, root, "documents")
    model = language.train(docs.where(fold("doc_id", 5) != 0))
    return docs.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"),
                       language.predicted(model, "text").alias("found")).select("doc_id", "held_out", "found.*")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded to byte-level BPE tokens and decoded again, as counts and digests."""
    bpe = byte_bpe.ByteBpe(tokenizer_file("byte_bpe_50k.json"))
    return (read_table(spark, root, "documents")
            .select("doc_id", byte_bpe.round_trip(bpe, "text").alias("coded")).select("doc_id", "coded.*"))


def piece_encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded to the pieces of a sentencepiece vocabulary and decoded again, as counts and digests."""
    bpe = piece_bpe.PieceBpe(tokenizer_file("piece_bpe_32k.model"))
    return (read_table(spark, root, "documents")
            .select("doc_id", piece_bpe.round_trip(bpe, "text").alias("coded")).select("doc_id", "coded.*"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose 3-word SimHash fingerprints differ in at most 3 bits."""
    return simhash.near_duplicates(read_table(spark, root, "documents"), words_per_shingle=3, radius=3)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document by place, with values judged by how many sources hold them."""
    found = secrets.scan(read_table(spark, root, "documents"), repository="doc_id", owner="source")
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"),
                        "spans", "n_live", "n_copied")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that occur in documents, with the share of their five-word shingles found there."""
    return decontaminate.contaminated(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


SAMPLE_PER_CLASS = 1500
"""Classifiers learn from about this many labelled documents of each class at most."""


def _sample(spark: SparkSession, root: str, label: str, folds: int, held_out: int) -> DataFrame:
    """Texts and labels of a bounded sample outside the held-out fold."""
    labels = read_table(spark, root, "labels").where(F.col(label).isNotNull() & (fold("doc_id", folds) != held_out))
    chosen = bounded_sample(labels, "doc_id", label, SAMPLE_PER_CLASS).select("doc_id", F.col(label).alias("label"))
    return read_table(spark, root, "documents").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is of good quality, by a classifier that learns from labelled ones."""
    model = quality.train(_sample(spark, root, "quality", 5, 0))
    scored = read_table(spark, root, "documents").select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), quality.good_probability(model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic, by a classifier that learns from labelled ones."""
    model = toxicity.train(_sample(spark, root, "toxic", 3, 1))
    scored = read_table(spark, root, "documents").select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), toxicity.toxic_probability(model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is under language models that learn from nine tenths of them."""
    docs = read_table(spark, root, "documents")
    scored = lattice_lm.score(docs, fold("doc_id", 10) != 0, tokenizer_file("piece_bpe_32k.model"))
    return scored.withColumn("held_out", fold("doc_id", 10) == 0)


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Order-sensitive fingerprints of every document, of an edited text, and how alike they are."""
    return order_minhash.edit_sensitivity(read_table(spark, root, "documents"))


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What remains of every document without passages of 50 bytes that an earlier one holds."""
    return repeats.remove_repeats(read_table(spark, root, "documents")).drop("kept")
