"""Shared inputs of the jobs: the cleaned history, its chronological parts, labelled log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from riskloom.operators.cleaning import clean_transactions
from riskloom.operators.labels import attach_labels
from riskloom.operators.sampling import chronological_split
from riskloom.session import materialize
from riskloom.sources.tables import read_table


def cleaned(spark: SparkSession, root: str) -> DataFrame:
    return clean_transactions(read_table(spark, root, "card_txn"))


def split_history(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned history with ``position`` and ``part`` ('train' / 'stream'), written once and re-read."""
    return materialize(chronological_split(cleaned(spark, root)), "split_history")


def train_and_stream(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    s = split_history(spark, root)
    return s.where(F.col("part") == "train"), s.where(F.col("part") == "stream")


def labelled_log(spark: SparkSession, root: str) -> DataFrame:
    """Every score_log row with its late label (NULL when unmatched)."""
    log = read_table(spark, root, "score_log")
    return attach_labels(log, read_table(spark, root, "card_txn"), check_pass_through=False)
