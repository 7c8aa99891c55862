"""Cleaning and label-presence filters over the transaction history."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from riskloom.functions.columns import nan_to_null
from riskloom.schemas import CLEAN_COLUMNS, INPUT_COLUMNS, V_COLUMNS


def clean_transactions(raw: DataFrame) -> DataFrame:
    """Typed history rows with an amount and a label; NaN in any double becomes NULL.

    No other filter applies: zero and negative amounts and repeated content stay.
    """
    cols = [F.col("txn_id").cast("long").alias("txn_id"),
            nan_to_null(F.col("Time").cast("double")).alias("Time"),
            nan_to_null(F.col("Amount").cast("double")).alias("Amount"),
            F.col("Class").cast("int").alias("Class")]
    cols += [nan_to_null(F.col(c).cast("double")).alias(c) for c in V_COLUMNS]
    return raw.select(*cols).where(F.col("Amount").isNotNull() & F.col("Class").isNotNull()).select(*CLEAN_COLUMNS)


def drop_labels(df: DataFrame, label: str = "Class") -> DataFrame:
    """Remove the label column if present."""
    return df.drop(label) if label in df.columns else df


def keep_labeled(df: DataFrame, label: str = "Class") -> DataFrame:
    """Keep rows that carry a label."""
    return df.where(F.col(label).isNotNull())


def drop_copies(clean: DataFrame) -> DataFrame:
    """One row per transaction of a cleaned history: of rows equal in every input, the one with the largest id.

    The label takes no part in the comparison.  ``copies`` counts the rows of a transaction, and ``other_label``
    those whose label (0 or 1) differs from the one kept.  Copies combine before the shuffle, so one that fills
    a large part of the table costs nothing extra.
    """
    kept = clean.groupBy(*INPUT_COLUMNS).agg(
        F.max("txn_id").alias("txn_id"), F.max_by("Class", "txn_id").alias("Class"), F.count(F.lit(1)).alias("copies"),
        F.count_if(F.col("Class") == 1).alias("_fraud"))
    other = F.when(F.col("Class") == 1, F.col("copies") - F.col("_fraud")).otherwise(F.col("_fraud"))
    return kept.select("txn_id", *V_COLUMNS, "Amount", "Time", "Class", "copies", other.alias("other_label"))
