"""Global order without funnelling rows through one task.

``Window.orderBy`` with no partition key moves every row to a single task.  Instead the rows
are cut into order-preserving buckets by splitter keys drawn from a small sample; windows run
inside each bucket, and per-bucket totals (a summary with one row per bucket and group) give
each bucket its offset.  Splitters are full sort keys, so one hot value is spread over several
buckets by the trailing key instead of landing in one task.

The splitters only decide which task handles which rows; results are exact and do not depend
on the sample.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

_SAMPLE_PER_BUCKET = 48
_MAX_BUCKETS = 1024
_ROWS_PER_BUCKET = 4_000_000


def _bucket_count(df: DataFrame, n: int, buckets: int | None) -> int:
    if buckets is None:
        parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
        buckets = max(parts, math.ceil(n / _ROWS_PER_BUCKET))
    return max(1, min(buckets, _MAX_BUCKETS, max(n, 1)))


def _sort_key(row: tuple) -> tuple:
    return tuple((v is not None, v) for v in row)


def _splitters(df: DataFrame, keys: Sequence[str], n: int, buckets: int, seed: int) -> list[tuple]:
    """Up to ``buckets - 1`` distinct key tuples cutting a sample into equal runs."""
    if buckets <= 1 or n <= 1:
        return []
    frac = min(1.0, buckets * _SAMPLE_PER_BUCKET / n)
    sample = df.select(*keys).sample(False, frac, seed).collect()
    rows = sorted((tuple(r) for r in sample), key=_sort_key)
    if not rows:
        return []
    out: list[tuple] = []
    for i in range(1, buckets):
        s = rows[(i * len(rows)) // buckets]
        if any(v is None for v in s):
            continue
        if not out or _sort_key(s) > _sort_key(out[-1]):
            out.append(s)
    return out


def _sql_literal(v) -> str | None:
    """A Spark SQL literal for simple values, or None when a Column literal is needed."""
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, int):
        return f"{v}L"
    if isinstance(v, float):
        return f"CAST('{v!r}' AS DOUBLE)" if math.isfinite(v) else None
    if isinstance(v, str):
        return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return None


def _ge_sql(keys: Sequence[str], values: tuple) -> str:
    expr = None
    for k, v in reversed(list(zip(keys, values))):
        c, lv = f"`{k}`", _sql_literal(v)
        expr = f"({c} >= {lv})" if expr is None else f"(({c} > {lv}) OR (({c} = {lv}) AND {expr}))"
    return expr


def _tree_sql(keys: Sequence[str], splitters: list[tuple], lo: int, hi: int) -> str:
    if lo == hi:
        return str(lo)
    mid = (lo + hi + 1) // 2
    return (f"CASE WHEN {_ge_sql(keys, splitters[mid - 1])} THEN {_tree_sql(keys, splitters, mid, hi)} "
            f"ELSE {_tree_sql(keys, splitters, lo, mid - 1)} END")


def _ge(keys: Sequence[str], values: tuple) -> Column:
    """Lexicographic (keys...) >= (values...)."""
    expr = None
    for k, v in reversed(list(zip(keys, values))):
        c, lv = F.col(k), F.lit(v)
        expr = (c >= lv) if expr is None else ((c > lv) | ((c == lv) & expr))
    return expr


def _tree(keys: Sequence[str], splitters: list[tuple], lo: int, hi: int) -> Column:
    """A balanced comparison tree over the splitters; one SQL expression when literals allow."""
    if all(_sql_literal(v) is not None for s in splitters for v in s):
        return F.expr(_tree_sql(keys, splitters, lo, hi)).cast("int")
    if lo == hi:
        return F.lit(lo)
    mid = (lo + hi + 1) // 2
    return F.when(_ge(keys, splitters[mid - 1]), _tree(keys, splitters, mid, hi)).otherwise(
        _tree(keys, splitters, lo, mid - 1))


def bucket_expr(df: DataFrame, keys: Sequence[str], n: int | None = None, buckets: int | None = None,
                seed: int = 17) -> Column:
    """An order-preserving bucket number for each row, by a balanced comparison tree."""
    if n is None:
        n = df.count()
    b = _bucket_count(df, n, buckets)
    spl = _splitters(df, keys, n, b, seed)
    return _tree(keys, spl, 0, len(spl)) if spl else F.lit(0)


def running_totals(df: DataFrame, order_by: Sequence[str], sums: dict[str, str | Column] | None = None,
                   group_by: Sequence[str] = (), previous: dict[str, str | Column] | None = None,
                   buckets: int | None = None, seed: int = 17,
                   maxes: dict[str, str | Column] | None = None) -> DataFrame:
    """Add running sums and previous-row values in the order ``order_by`` within ``group_by``.

    ``sums`` maps output name -> expression; the output holds the inclusive running sum.
    ``previous`` maps output name -> expression; the output holds that expression on the
    previous row of the same group (NULL on a group's first row).  ``maxes`` maps output
    name -> orderable expression; the output holds its running maximum (NULLs ignored).  Order and group keys must
    be non-null, and ``group_by + order_by`` should identify rows uniquely (ties would be
    ordered arbitrarily).
    """
    sums = dict(sums or {})
    previous = dict(previous or {})
    maxes = dict(maxes or {})
    group_by, order_by = list(group_by), list(order_by)
    keys = group_by + order_by
    base = df
    for name, c in list(sums.items()):
        base = base.withColumn(f"__w_{name}", F.col(c) if isinstance(c, str) else c)
    for name, c in list(previous.items()):
        base = base.withColumn(f"__v_{name}", F.col(c) if isinstance(c, str) else c)
    for name, c in list(maxes.items()):
        base = base.withColumn(f"__x_{name}", F.col(c) if isinstance(c, str) else c)

    bucket = bucket_expr(base, keys, buckets=buckets, seed=seed)
    part = ["__bucket"] + group_by
    staged = base.withColumn("__bucket", bucket)

    w_run = Window.partitionBy(*part).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0)
    w_ord = Window.partitionBy(*part).orderBy(*order_by)
    out = staged
    for name in sums:
        out = out.withColumn(f"__in_{name}", F.sum(f"__w_{name}").over(w_run))
    for name in maxes:
        out = out.withColumn(f"__inx_{name}", F.max(f"__x_{name}").over(w_run))
    if previous:
        out = out.withColumn("__first", F.row_number().over(w_ord) == 1)
        for name in previous:
            out = out.withColumn(f"__lag_{name}", F.lag(f"__v_{name}").over(w_ord))

    aggs = [F.sum(f"__w_{name}").alias(f"__tot_{name}") for name in sums]
    order_struct = F.struct(*order_by)
    aggs += [F.max_by(f"__v_{name}", order_struct).alias(f"__last_{name}") for name in previous]
    aggs += [F.max(f"__x_{name}").alias(f"__totx_{name}") for name in maxes]
    if not aggs:
        aggs = [F.count(F.lit(1)).alias("__rows")]
    summary = staged.groupBy(*part).agg(*aggs)
    w_sum = (Window.partitionBy(*group_by) if group_by else Window).orderBy("__bucket")
    for name in sums:
        summary = summary.withColumn(
            f"__off_{name}",
            F.coalesce(F.sum(f"__tot_{name}").over(w_sum.rowsBetween(Window.unboundedPreceding, -1)),
                       F.lit(0)))
    for name in previous:
        summary = summary.withColumn(f"__prev_{name}", F.lag(f"__last_{name}").over(w_sum))
    for name in maxes:
        summary = summary.withColumn(
            f"__offx_{name}", F.max(f"__totx_{name}").over(w_sum.rowsBetween(Window.unboundedPreceding, -1)))
    summary = summary.select(*part, *[f"__off_{n}" for n in sums], *[f"__prev_{n}" for n in previous],
                             *[f"__offx_{n}" for n in maxes])

    joined = out.join(summary, on=part, how="inner")
    for name in sums:
        joined = joined.withColumn(name, F.col(f"__in_{name}") + F.col(f"__off_{name}"))
    for name in previous:
        joined = joined.withColumn(
            name, F.when(F.col("__first"), F.col(f"__prev_{name}")).otherwise(F.col(f"__lag_{name}")))
    for name in maxes:
        joined = joined.withColumn(name, F.greatest(F.col(f"__inx_{name}"), F.col(f"__offx_{name}")))
    return joined.drop(*[c for c in joined.columns if c.startswith("__")])


def with_position(df: DataFrame, order_by: Sequence[str], group_by: Sequence[str] = (),
                  name: str = "position", buckets: int | None = None) -> DataFrame:
    """0-based rank of each row in ``order_by`` order within ``group_by``."""
    out = running_totals(df, order_by, {"_rank1": F.lit(1).cast("long")}, group_by, buckets=buckets)
    return out.withColumn(name, F.col("_rank1") - 1).drop("_rank1")
