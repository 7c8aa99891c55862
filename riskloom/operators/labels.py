"""Late-label lookup by (Time, Amount).

Labels come from the history: for each (Time, Amount) pair the label of the row with the
largest ``txn_id`` wins, even when that label is NULL.  The lookup table is an aggregate of
the history (``max_by`` combines map-side, so one hot pair costs nothing extra), joined to the
left side with null-safe equality; the planner and AQE choose the join strategy from its
runtime size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from riskloom.functions.columns import nan_to_null

JOIN_KEYS = ("Time", "Amount")


def latest_labels(history: DataFrame, keys: Sequence[str] = JOIN_KEYS, label: str = "Class",
                  order: str = "txn_id") -> DataFrame:
    """One row per key tuple with the label of its last history row."""
    h = history.select(*[nan_to_null(F.col(k).cast("double")).alias(k) for k in keys],
                       F.col(label).cast("int").alias(label), F.col(order))
    return h.groupBy(*keys).agg(F.max_by(label, order).alias(label))


def attach_labels(left: DataFrame, history: DataFrame, keys: Sequence[str] = JOIN_KEYS, label: str = "Class",
                  order: str = "txn_id", check_pass_through: bool = True) -> DataFrame:
    """Left join of the latest labels; the row count never changes.

    A left side whose ``label`` is already non-null on every row passes through unchanged;
    otherwise every label is replaced by the history's (NULL when unmatched).
    """
    if label in left.columns and check_pass_through:
        if left.where(F.col(label).isNull()).limit(1).count() == 0:
            return left
    return join_labels(left, latest_labels(history, keys, label, order), keys, label)


def join_labels(left: DataFrame, labels: DataFrame, keys: Sequence[str] = JOIN_KEYS, label: str = "Class") -> DataFrame:
    """Left join of a table made by ``latest_labels``; a NULL key matches a NULL key."""
    base = left.drop(label) if label in left.columns else left
    renamed = labels.select(*[F.col(k).alias(f"_lk_{k}") for k in keys], F.col(label))
    cond = None
    for k in keys:
        c = nan_to_null(base[k]).eqNullSafe(renamed[f"_lk_{k}"])
        cond = c if cond is None else cond & c
    return base.join(renamed, cond, "left").drop(*[f"_lk_{k}" for k in keys])
