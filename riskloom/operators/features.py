"""Model features: time gaps in history order and amounts scaled by fitted statistics.

Fitting (``amount_stats``) and applying (``apply_amount_features``) are separate, so the
statistics of a training part can be applied to held-out or live rows without leakage.
The fitted statistics are a one-row DataFrame; applying them is a cross join with a
one-row broadcast side, which never grows with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from riskloom.functions.columns import clip, log1p_or_null, ratio
from riskloom.operators.ordering import running_totals
from riskloom.operators.quantiles import exact_quantiles
from riskloom.schemas import FEATURE_COLUMNS

MAX_GAP_SECONDS = 86400.0
STAT_COLUMNS = ["mean_amt", "median_amt", "threshold_95"]


def amount_stats(df: DataFrame, amount: str = "Amount") -> DataFrame:
    """mean_amt, median_amt and threshold_95 (0.5 and 0.95 quantiles) of the non-null amounts."""
    mean = df.agg(F.avg(amount).alias("mean_amt"))
    qs = exact_quantiles(df, amount, {"median_amt": 0.5, "threshold_95": 0.95})
    return mean.crossJoin(qs).select(*STAT_COLUMNS)


def stats_frame(spark, mean_amt: float | None, median_amt: float | None, threshold_95: float | None) -> DataFrame:
    """A one-row statistics table from known values (for example, a loaded model bundle)."""
    return spark.createDataFrame([(mean_amt, median_amt, threshold_95)],
                                 "mean_amt double, median_amt double, threshold_95 double")


def amount_feature_columns(amount: str = "Amount", mean: str = "mean_amt", median: str = "median_amt",
                           p95: str = "threshold_95") -> list:
    a = F.col(amount)
    return [log1p_or_null(a).alias("log_amount"),
            ratio(a, F.col(mean)).alias("amt_to_mean_ratio"),
            ratio(a, F.col(median)).alias("amt_to_median_ratio"),
            F.when(a > F.col(p95), 1).otherwise(0).cast("int").alias("is_high_amount")]


def apply_amount_features(df: DataFrame, stats: DataFrame, amount: str = "Amount") -> DataFrame:
    """Add the four amount features, scaled by a one-row statistics table."""
    joined = df.crossJoin(F.broadcast(stats.select(*STAT_COLUMNS)))
    return joined.select(*df.columns, *amount_feature_columns(amount)).drop(*[
        c for c in STAT_COLUMNS if c not in df.columns])


def time_gap_columns(time: str = "Time", prev: str = "_prev_time") -> list:
    gap = F.coalesce(F.col(time) - F.col(prev), F.lit(0.0))
    gap = clip(gap, 0.0, MAX_GAP_SECONDS)
    return [gap.alias("time_diff"), F.log1p(gap).alias("time_diff_log")]


def add_time_features(df: DataFrame, order_by: Sequence[str] = ("Time", "txn_id"), time: str = "Time",
                      group_by: Sequence[str] = ()) -> DataFrame:
    """time_diff = gap to the previous row in ``order_by`` order, 0 first, clipped to one day."""
    out = running_totals(df, list(order_by), previous={"_prev_time": time}, group_by=group_by)
    gap, log_gap = time_gap_columns(time)
    return out.withColumn("time_diff", gap).withColumn("time_diff_log", log_gap).drop("_prev_time")


def missing_features(df: DataFrame, features: Sequence[str] = FEATURE_COLUMNS) -> list[str]:
    """Model inputs absent from ``df``."""
    have = set(df.columns)
    return [c for c in features if c not in have]


def engineer_features(df: DataFrame, stats: DataFrame, order_by: Sequence[str] = ("Time", "txn_id"),
                      keep: Sequence[str] = ("txn_id",)) -> DataFrame:
    """The 34 model inputs in model order, plus ``keep`` columns.

    Time gaps come from the whole of ``df`` in ``order_by`` order; amount features use
    ``stats`` (fit them on the training part only).
    """
    with_time = add_time_features(df, order_by)
    feats = apply_amount_features(with_time, stats)
    missing = missing_features(feats)
    if missing:
        raise ValueError(f"missing model inputs: {missing}")
    extra = [c for c in keep if c in feats.columns]
    return feats.select(*extra, *FEATURE_COLUMNS)
