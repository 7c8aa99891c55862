"""Calibration of scores: the rising step function that fits observed labels best.

Isotonic regression pools neighbouring scores while a lower score has no lower share of positives
than the next one.  Pooling may start anywhere, so every stretch of scores is pooled by itself first,
in parallel, and only the pools that are left meet.  Their shares rise strictly and are fractions of
row counts, so a stretch of n rows leaves fewer than n^(2/3) of them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from riskloom.operators.ordering import bucket_expr
from riskloom.session import materialize


def pool_starts(rows: list[int], positives: list[int]) -> np.ndarray:
    """For counts in order of score, the index at which the pool of each entry starts.

    Shares are compared as products of whole numbers, without rounding.
    """
    starts, sizes, hits = [], [], []
    for start, (n, k) in enumerate(zip(rows, positives)):
        while sizes and hits[-1] * n >= k * sizes[-1]:
            n, k, start = n + sizes.pop(), k + hits.pop(), starts.pop()
        starts.append(start)
        sizes.append(n)
        hits.append(k)
    return np.repeat(np.array(starts, np.int64), np.diff([*starts, len(rows)]))


def calibrated_scores(labelled: DataFrame, group: str, score: str, positive: str) -> DataFrame:
    """(group, score, rows, positives, calibrated), one row per group and distinct score.

    ``positive`` is a boolean column.  Group and score must not be NULL or NaN.
    """
    counts = materialize(labelled.groupBy(F.col(group).alias("_group"), F.col(score).alias("_score")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(positive).alias("positives")), "score-counts")

    def pool_scores(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("_score", ignore_index=True)
        starts = pool_starts(part["rows"].tolist(), part["positives"].tolist())
        return part.assign(_pool=part["_score"].to_numpy()[starts])[["_group", "_score", "rows", "positives", "_pool"]]

    stretches = counts.withColumn("_stretch", bucket_expr(counts, ["_group", "_score"]))
    types = {f.name: f.dataType.simpleString() for f in counts.schema}
    pooled = materialize(stretches.groupBy("_group", "_stretch").applyInPandas(
        pool_scores, f"_group {types['_group']}, _score double, rows long, positives long, _pool double"), "pooled-scores")

    def join_pools(pools: pd.DataFrame) -> pd.DataFrame:
        pools = pools.sort_values("_pool", ignore_index=True)
        starts = pool_starts(pools["n"].tolist(), pools["k"].tolist())
        sums = pools.groupby(starts)[["n", "k"]].transform("sum")
        return pools.assign(calibrated=sums["k"] / sums["n"])[["_group", "_pool", "calibrated"]]

    pools = pooled.groupBy("_group", "_pool").agg(F.sum("rows").alias("n"), F.sum("positives").alias("k"))
    shares = pools.groupBy("_group").applyInPandas(join_pools, f"_group {types['_group']}, _pool double, calibrated double")
    return pooled.join(shares, ["_group", "_pool"]).select(
        F.col("_group").alias(group), F.col("_score").alias(score), "rows", "positives", "calibrated")
