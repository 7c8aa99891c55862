"""Classifier evaluation over labelled scores: confusion counts, reports, PR curve, AP.

Everything reduces to aggregates: confusion counts are conditional counts; the PR curve is a
per-distinct-score count followed by running sums in descending score order (bucketed, not a
single-task window); average precision is a weighted sum over that curve.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from riskloom.functions.columns import ratio
from riskloom.operators.ordering import running_totals

PR_EPS = 1e-8


def _z(c: Column) -> Column:
    return F.coalesce(c, F.lit(0.0))


def confusion_aggs(label: str = "Class", pred: str = "prediction") -> list[Column]:
    y, p = F.col(label), F.col(pred)
    return [F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y == 0) & (p == 1)).alias("fp"),
            F.count_if((y == 0) & (p == 0)).alias("tn"), F.count_if((y == 1) & (p == 0)).alias("fn")]


def rates_from_counts(tp: str = "tp", fp: str = "fp", fn: str = "fn") -> list[Column]:
    precision = _z(ratio(F.col(tp), F.col(tp) + F.col(fp)))
    recall = _z(ratio(F.col(tp), F.col(tp) + F.col(fn)))
    f1 = _z(ratio(2 * precision * recall, precision + recall))
    return [precision.alias("precision"), recall.alias("recall"), f1.alias("f1")]


def confusion_metrics(df: DataFrame, label: str = "Class", pred: str = "prediction",
                      group_by: Sequence[str] = ()) -> DataFrame:
    """tp, fp, tn, fn, precision, recall and F1 (0 for zero denominators), per group."""
    counts = df.groupBy(*group_by).agg(*confusion_aggs(label, pred))
    return counts.select(*group_by, "tp", "fp", "tn", "fn", *rates_from_counts())


def classification_report(df: DataFrame, label: str = "Class", pred: str = "prediction") -> DataFrame:
    """Per-class precision/recall/F1/support, accuracy, and macro and weighted averages."""
    c = df.agg(*confusion_aggs(label, pred))
    tp, fp, tn, fn = F.col("tp"), F.col("fp"), F.col("tn"), F.col("fn")
    total = tp + fp + tn + fn

    def cls(tp_, fp_, fn_, support):
        p = _z(ratio(tp_, tp_ + fp_))
        r = _z(ratio(tp_, tp_ + fn_))
        f = _z(ratio(2 * p * r, p + r))
        return p, r, f, support

    p1, r1, f1, s1 = cls(tp, fp, fn, tp + fn)
    p0, r0, f0, s0 = cls(tn, fn, fp, tn + fp)
    acc = _z(ratio(tp + tn, total))

    def wavg(a, b):
        return _z(ratio(a * s0 + b * s1, total))

    def row(name, p, r, f, support):
        return F.struct(F.lit(name).alias("label"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        support.cast("long").alias("support"))

    none = F.lit(None).cast("double")
    rows = F.array(row("0", p0, r0, f0, s0), row("1", p1, r1, f1, s1), row("accuracy", none, none, acc, total),
                   row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, total),
                   row("weighted avg", wavg(p0, p1), wavg(r0, r1), wavg(f0, f1), total))
    return c.select(F.inline(rows)).select("label", F.col("precision").cast("double"),
                                           F.col("recall").cast("double"), F.col("f1").cast("double"),
                                           F.col("support").cast("long"))


def pr_curve(df: DataFrame, score: str = "fraud_probability", label: str = "Class",
             group_by: Sequence[str] = ()) -> DataFrame:
    """Precision, recall and F1 (with the 1e-8 term) at every distinct score as threshold.

    Rows with score >= t are predicted positive.  Also returns ``pos_at`` (positives with
    exactly that score) and ``P`` (all positives), used by average precision.
    """
    group_by = list(group_by)
    per = (df.where(F.col(score).isNotNull() & F.col(label).isNotNull())
           .groupBy(*group_by, F.col(score).alias("threshold"))
           .agg(F.count_if(F.col(label) == 1).alias("pos_at"), F.count_if(F.col(label) != 1).alias("neg_at"))
           .withColumn("_neg_t", -F.col("threshold")))
    run = running_totals(per, ["_neg_t"], {"tp": "pos_at", "fp": "neg_at"}, group_by)
    totals = per.groupBy(*group_by).agg(F.sum("pos_at").alias("P"))
    joined = run.join(totals, on=group_by, how="inner") if group_by else run.crossJoin(F.broadcast(totals))
    precision = ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = F.when(F.col("P") == 0, F.lit(1.0)).otherwise(ratio(F.col("tp"), F.col("P")))
    f1 = 2 * precision * recall / (precision + recall + F.lit(PR_EPS))
    return joined.select(*group_by, "threshold", F.col("tp").cast("long").alias("tp"),
                         F.col("fp").cast("long").alias("fp"), precision.alias("precision"),
                         recall.alias("recall"), f1.alias("f1"), "pos_at", F.col("P").cast("long").alias("P"))


def best_threshold(curve: DataFrame) -> DataFrame:
    """The curve row with the largest F1; ties to the lowest threshold."""
    return curve.orderBy(F.desc("f1"), F.asc("threshold")).limit(1).select("threshold", "f1", "precision", "recall")


def average_precision(df: DataFrame, score: str = "fraud_probability", label: str = "Class",
                      group_by: Sequence[str] = ()) -> DataFrame:
    """Step-wise area under the PR curve: sum over thresholds of (R_k - R_k-1) P_k.

    The recall step at a threshold is (positives with that score) / P, so the sum needs no lag.
    NULL when there is no positive.
    """
    curve = pr_curve(df, score, label, group_by)
    ap = curve.groupBy(*group_by).agg(
        F.sum(F.col("pos_at") * F.col("precision")).alias("_num"), F.max("P").alias("positives"),
        F.sum(F.col("pos_at")).alias("_chk"))
    rows = df.where(F.col(score).isNotNull() & F.col(label).isNotNull()).groupBy(*group_by).agg(
        F.count(F.lit(1)).alias("rows"))
    out = ap.select(*group_by, F.when(F.col("positives") > 0, F.col("_num") / F.col("positives"))
                    .alias("average_precision"), F.col("positives").cast("long").alias("positives"))
    if group_by:
        return rows.join(out, on=list(group_by), how="left").select(
            *group_by, "average_precision", "rows", F.coalesce("positives", F.lit(0)).cast("long").alias("positives"))
    return rows.crossJoin(out).select("average_precision", "rows",
                                      F.coalesce("positives", F.lit(0)).cast("long").alias("positives"))


def decide(score: str | Column = "fraud_probability", threshold: float | Column = 0.5,
           strict: bool = False) -> Column:
    """1 when score >= threshold (> with strict), else 0."""
    s = F.col(score) if isinstance(score, str) else score
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return F.when((s > t) if strict else (s >= t), 1).otherwise(0).cast("int")


def decision_message(decision: Column) -> Column:
    return F.when(decision == 1, F.lit("Fraud detected")).otherwise(F.lit("Normal transaction"))
