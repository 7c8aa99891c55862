"""Exact and approximate quantiles that stay distributed.

``percentile`` keeps every value of a group in one buffer.  Here values are first counted per
distinct value (map-side combine collapses repeats such as the many 1.00 amounts), then ranked
with the bucketed running totals, so no task holds a whole column.  Quantiles interpolate
linearly at position (n - 1) q, counting from 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from riskloom.operators.ordering import running_totals
from riskloom.session import materialize


def exact_quantiles(df: DataFrame, value: str, quantiles: dict[str, float],
                    group_by: Sequence[str] = ()) -> DataFrame:
    """One row per group with a column per named quantile of the non-null ``value``s."""
    group_by = list(group_by)
    counts = materialize(df.where(F.col(value).isNotNull()).groupBy(*group_by, value)
                         .agg(F.count(F.lit(1)).alias("_cnt")), "value_counts")
    ranked = running_totals(counts, [value], {"_cum": "_cnt"}, group_by)
    totals = counts.groupBy(*group_by).agg(F.sum("_cnt").alias("_n"))
    joined = ranked.join(totals, on=group_by, how="inner") if group_by else ranked.crossJoin(F.broadcast(totals))
    lo_start = F.col("_cum") - F.col("_cnt")
    aggs = []
    for name, q in quantiles.items():
        pos = (F.col("_n") - 1).cast("double") * F.lit(float(q))
        lo = F.floor(pos)
        hi = F.ceil(pos)
        aggs.append(F.max(F.when((lo_start <= lo) & (lo < F.col("_cum")), F.col(value))).alias(f"_lo_{name}"))
        aggs.append(F.max(F.when((lo_start <= hi) & (hi < F.col("_cum")), F.col(value))).alias(f"_hi_{name}"))
        aggs.append(F.max(pos - lo).alias(f"_fr_{name}"))
    res = joined.groupBy(*group_by).agg(*aggs)
    out = [*group_by]
    for name in quantiles:
        lo_v, hi_v, fr = F.col(f"_lo_{name}"), F.col(f"_hi_{name}"), F.col(f"_fr_{name}")
        out.append(F.when(fr == 0, lo_v).otherwise(lo_v + (hi_v - lo_v) * fr).alias(name))
    # A global aggregation over no rows still yields one row, of NULLs.
    return res.select(*out)


def approx_quantiles(df: DataFrame, value: str, quantiles: dict[str, float], relative_error: float = 0.0005,
                     group_by: Sequence[str] = ()) -> DataFrame:
    """Quantiles within a rank error by Spark's Greenwald-Khanna sketch; each result is an input value.

    ``percentile_approx`` takes an accuracy ``a`` with rank error 1/a; the default keeps the
    error at half of 0.1% of n so the bound holds with margin.
    """
    accuracy = int(round(1.0 / relative_error))
    aggs = [F.percentile_approx(value, float(q), accuracy).alias(name) for name, q in quantiles.items()]
    return df.where(F.col(value).isNotNull()).groupBy(*group_by).agg(*aggs)
