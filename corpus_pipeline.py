"""Prepare raw documents for language-model training, in five stages.

Each stage takes (spark, docs, folder of tables) and returns the documents it keeps with their
columns; the last returns token ids.  ``run`` writes every stage's result to the shared folder and
reads it again, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from riskloom.llm import byte_bpe, decontaminate, language, secrets, simhash
from riskloom.llm.jobs import tokenizer_file
from riskloom.session import materialize
from riskloom.sources.tables import read_table


def keep_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without a recognisable language; fill in the language where it is missing."""
    model = language.train(docs)
    found = docs.withColumn("__found", language.predicted(model, "text"))
    return (found.where(F.col("__found.lang_pred") != language.UNDETERMINED)
            .withColumn("lang", F.coalesce("lang", "__found.lang_pred")).select(*docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one row of each group of near-duplicates: the one with the smallest id.

    NULL ids come after all others, and one of several rows with the same id stays.  Rows get a
    written number, so that they stay apart whatever their ids are.
    """
    rows = materialize(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered-rows")
    keyed = rows.withColumn("__key", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col("__row").alias("row")))
    groups = simhash.near_duplicates(keyed, doc_id="__key", words_per_shingle=3, radius=3)
    first = groups.where("doc_id.row = component_id.row").select(F.col("doc_id.row").alias("__row"))
    return rows.join(first, "__row", "left_semi").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark.

    They are known by a digest of their text, as ids can be NULL or repeated.
    """
    keyed = docs.withColumn("__digest", F.sha2("text", 256))
    leaks = decontaminate.contaminated(keyed, read_table(spark, root, "benchmark"), doc_id="__digest")
    return keyed.join(leaks.select(F.col("doc_id").alias("__digest")), "__digest", "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep every document and put a mask in place of its live-looking credentials."""
    masked = secrets.redact(docs, repository="doc_id", owner="source")
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token ids of every document, and whether they decode to the same text."""
    bpe = byte_bpe.ByteBpe(tokenizer_file("byte_bpe_50k.json"), remembered=100_000)
    coded = byte_bpe.tokenized(docs.select("doc_id", "lang", "source", "text"), bpe)
    return coded.select("doc_id", "lang", "source", F.size("token_ids").alias("n_tokens"), "token_ids", "restored")


STAGES = [
    ("language identification", keep_languages),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", mask_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
