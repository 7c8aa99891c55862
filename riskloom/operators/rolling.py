"""Rolling amount statistics over the last N rows in a stated order, as the online scorer keeps them.

A sliding frame with a median costs rows x window if done with window aggregates.  Instead
rows are numbered in order (within each group), cut into blocks of ``block_rows``, and each
block also receives the ``window - 1`` rows before it.  A pandas rolling pass per block
(``applyInPandas``, Arrow batches) computes the statistics and keeps only the block's own
rows.  A hot group is spread over many blocks, and no block exceeds
``block_rows + window - 1`` rows.  The blocks of small groups are packed, and one rolling pass, whose
windows end where their group starts, covers a whole pack.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pandas.api.indexers import BaseIndexer
from pyspark.sql import DataFrame, functions as F, types as T

from riskloom.operators.ordering import with_position

WINDOW = 10_000
WARMUP = 100
FALLBACK_MEAN, FALLBACK_MEDIAN, FALLBACK_P95 = 1.0, 1.0, 1000.0
BLOCK_ROWS = 200_000


class WindowsWithinGroups(BaseIndexer):
    """Windows of the last ``window`` rows that don't reach back beyond ``first``, where each row's group starts."""

    def get_window_bounds(self, num_values=0, min_periods=None, center=None, closed=None, step=None):
        end = np.arange(1, num_values + 1)
        return np.maximum(self.first, end - self.window), end


def rolling_frame(amounts: np.ndarray, positions: np.ndarray, window: int = WINDOW, warmup: int = WARMUP,
                  first: np.ndarray | None = None) -> pd.DataFrame:
    """Statistics for consecutive rows whose 0-based group positions are ``positions``.

    ``amounts`` must hold the rows in order, including up to ``window - 1`` context rows
    before the first row that needs output.  For several groups one after the other, ``first`` gives the
    place where each row's group starts.
    """
    s = pd.Series(amounts, dtype="float64")
    r = s.rolling(window if first is None else WindowsWithinGroups(first=first, window=window), min_periods=1)
    mean = r.mean().to_numpy()
    median = r.quantile(0.5, interpolation="linear").to_numpy()
    p95 = r.quantile(0.95, interpolation="linear").to_numpy()
    warm = positions >= warmup - 1
    mean = np.where(warm & (mean > 0), mean, FALLBACK_MEAN)
    median = np.where(warm & (median > 0), median, FALLBACK_MEDIAN)
    p95 = np.where(warm & (p95 > 0), p95, FALLBACK_P95)
    return pd.DataFrame({"roll_mean": mean, "roll_median": median, "roll_p95": p95})


def rolling_amount_stats(df: DataFrame, order_by: Sequence[str], keep: Sequence[str], amount: str = "Amount",
                         group_by: Sequence[str] = (), window: int = WINDOW, warmup: int = WARMUP,
                         block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add roll_mean, roll_median and roll_p95 over the last ``window`` rows within each group.

    Group keys must be non-null; ``keep`` lists the columns carried to the output.
    """
    group_by, keep = list(group_by), list(keep)
    block_rows = max(block_rows, window)
    pos = with_position(df.select(*set(keep + group_by + list(order_by) + [amount])), list(order_by),
                        group_by=group_by, name="_pos")
    blk = F.floor(F.col("_pos") / F.lit(block_rows)).cast("long")
    in_tail = (F.col("_pos") % F.lit(block_rows)) >= F.lit(block_rows - (window - 1))
    tagged = pos.withColumn("_own", blk).withColumn(
        "_blk", F.explode(F.when(in_tail, F.array(blk, blk + 1)).otherwise(F.array(blk))))
    if group_by:
        packs = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(4 * df.count() / block_rows))
        pack = F.pmod(F.xxhash64(*group_by, "_blk"), F.lit(packs))
    else:
        pack = F.col("_blk")
    carried = [c for c in keep if c not in group_by]
    fields = [tagged.schema[c] for c in group_by + carried]
    out_schema = T.StructType(fields + [T.StructField("roll_mean", T.DoubleType()),
                                        T.StructField("roll_median", T.DoubleType()),
                                        T.StructField("roll_p95", T.DoubleType())])
    cols = group_by + carried

    def per_pack(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values([*group_by, "_blk", "_pos"], ignore_index=True)
        same = (pdf[[*group_by, "_blk"]] == pdf[[*group_by, "_blk"]].shift()).all(axis=1).to_numpy()
        first = np.maximum.accumulate(np.where(same, 0, np.arange(len(pdf))))
        stats = rolling_frame(pdf[amount].to_numpy(dtype="float64"), pdf["_pos"].to_numpy(), window, warmup, first)
        own = (pdf["_own"].to_numpy() == pdf["_blk"].to_numpy())
        res = pdf.loc[own, cols].reset_index(drop=True)
        return pd.concat([res, stats.loc[own].reset_index(drop=True)], axis=1)

    return tagged.select(*dict.fromkeys([*cols, "_pos", "_own", "_blk", amount]), pack.alias("_pack")).groupBy("_pack").applyInPandas(
        per_pack, out_schema)


def three_point(m: str = "roll_mean", d: str = "roll_median", p: str = "roll_p95") -> list:
    """Treat (mean, median, p95) as a three-value sample and take its mean, median and p95."""
    s = F.array_sort(F.array(F.col(m), F.col(d), F.col(p)))
    s1, s2 = s.getItem(1), s.getItem(2)
    return [((F.col(m) + F.col(d) + F.col(p)) / 3).alias("mean_amt"), s1.alias("median_amt"),
            (s1 + F.lit(0.9) * (s2 - s1)).alias("threshold_95")]
