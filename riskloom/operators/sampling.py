"""Order-based splits, seeded sampling, permutation, mixing and SMOTE oversampling.

Randomness comes from seeded hashes of row identities, so every draw is repeatable and
independent of partitioning.  Exact quotas are met by ranking rows by hash within a class,
with the bucketed running totals instead of a single-task window.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, functions as F

from riskloom.functions.hashing import seeded_hash
from riskloom.operators.ordering import with_position

SEED = 42
# Top-k by hash is used for draws up to this size; larger draws rank by hash instead.
TOPK_LIMIT = 100_000


def floor_share(n: int, ratio: float) -> int:
    """floor(n * ratio) with the ratio read as the decimal it is written as."""
    return math.floor(Fraction(str(ratio)) * n)


def ceil_share(n: int, ratio: float) -> int:
    return math.ceil(Fraction(str(ratio)) * n)


def time_order(df: DataFrame, order_by: Sequence[str] = ("Time", "txn_id")) -> DataFrame:
    """Add ``position``, the 0-based rank in ``order_by`` order."""
    return with_position(df, list(order_by))


def chronological_split(df: DataFrame, train_ratio: float = 0.8,
                        order_by: Sequence[str] = ("Time", "txn_id")) -> DataFrame:
    """Add ``position`` and ``part``: the first floor(n * ratio) rows are 'train', the rest 'stream'."""
    n = df.count()
    cut = floor_share(n, train_ratio)
    pos = with_position(df, list(order_by))
    return pos.withColumn("part", F.when(F.col("position") < cut, "train").otherwise("stream"))


def largest_remainder(total: int, counts: dict, ratio_num: int | None = None) -> dict:
    """Share ``total`` over classes in proportion to ``counts``; ties to the lower class."""
    n = sum(counts.values())
    if n == 0:
        return {k: 0 for k in counts}
    exact = {k: Fraction(total * v, n) for k, v in counts.items()}
    base = {k: math.floor(x) for k, x in exact.items()}
    left = total - sum(base.values())
    order = sorted(counts, key=lambda k: (-(exact[k] - base[k]), k))
    for k in order[:left]:
        base[k] += 1
    return base


def stratified_split(df: DataFrame, label: str = "Class", id_col: str = "txn_id", test_size: float = 0.2,
                     val_size: float = 0.2, seed: int = SEED) -> DataFrame:
    """Add ``split`` ('train', 'validation', 'test') with class shares kept in every part.

    Cut 1 holds out ceil(test_size n) rows, cut 2 ceil(val_size m) of the remaining m; each
    cut's count is shared between classes by largest remainder.  Within a class, rows are
    ranked by a seeded hash of ``id_col``; the first ranks go to test, the next to validation.
    """
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    n = sum(counts.values())
    test_q = largest_remainder(ceil_share(n, test_size), counts)
    rest = {k: counts[k] - test_q[k] for k in counts}
    m = sum(rest.values())
    val_q = largest_remainder(ceil_share(m, val_size), rest)
    h = df.withColumn("_h", seeded_hash(seed, "split", id_col))
    ranked = with_position(h, ["_h", id_col], group_by=[label], name="_rank")
    test_col = F.lit(0).cast("long")
    val_col = F.lit(0).cast("long")
    for k in counts:
        test_col = F.when(F.col(label) == F.lit(k), F.lit(test_q[k])).otherwise(test_col)
        val_col = F.when(F.col(label) == F.lit(k), F.lit(test_q[k] + val_q[k])).otherwise(val_col)
    split = (F.when(F.col("_rank") < test_col, "test").when(F.col("_rank") < val_col, "validation")
             .otherwise("train"))
    return ranked.withColumn("split", split).drop("_h", "_rank")


def split_quotas(counts: dict, test_size: float = 0.2, val_size: float = 0.2) -> dict:
    """Row counts per (split, class) implied by the quotas."""
    n = sum(counts.values())
    test_q = largest_remainder(ceil_share(n, test_size), counts)
    rest = {k: counts[k] - test_q[k] for k in counts}
    val_q = largest_remainder(ceil_share(sum(rest.values()), val_size), rest)
    train_q = {k: rest[k] - val_q[k] for k in counts}
    return {"train": train_q, "validation": val_q, "test": test_q}


def sample_rows(df: DataFrame, id_col: str = "txn_id", n: int | None = None, fraction: float | None = None,
                seed: int = SEED, purpose: str = "sample") -> DataFrame:
    """Seeded sample without replacement: ``n`` rows (capped at the table size) or round(f rows).

    Rows are ranked by a seeded hash of their id; every row has the same chance.
    """
    if (n is None) == (fraction is None):
        raise ValueError("give exactly one of n and fraction")
    if fraction is not None:
        total = df.count()
        n = int(round(fraction * total))
    h = df.withColumn("_h", seeded_hash(seed, purpose, id_col))
    if n <= TOPK_LIMIT:
        return h.orderBy("_h", id_col).limit(n).drop("_h")
    ranked = with_position(h, ["_h", id_col], name="_rank")
    return ranked.where(F.col("_rank") < n).drop("_h", "_rank")


def shuffle_positions(df: DataFrame, id_cols: Sequence[str] = ("txn_id",), seed: int = SEED,
                      purpose: str = "shuffle") -> DataFrame:
    """Add ``position``: a seeded permutation of 0..n-1."""
    h = df.withColumn("_h", seeded_hash(seed, purpose, *id_cols))
    return with_position(h, ["_h", *id_cols]).drop("_h")


def mix(reference: DataFrame, live: DataFrame, ref_ratio: float = 0.75, seed: int = SEED,
        ref_id: str = "txn_id", live_id: str = "pred_id") -> DataFrame:
    """Every reference row plus min(L, trunc(R (1 - r) / r)) live rows, shuffled.

    Output rows carry ``source``, ``row_id`` and ``position`` next to the shared columns.
    """
    if not 0 < ref_ratio <= 1:
        raise ValueError("ref_ratio must be in (0, 1]")
    r_rows = reference.count()
    l_rows = live.count()
    if r_rows == 0 or l_rows == 0:
        live_n = l_rows
    else:
        live_n = min(l_rows, int(r_rows * (1 - ref_ratio) / ref_ratio))
    ref = reference.withColumn("source", F.lit("reference")).withColumn("row_id", F.col(ref_id).cast("long"))
    liv = live.withColumn("source", F.lit("live")).withColumn("row_id", F.col(live_id).cast("long"))
    if live_n < l_rows:
        liv = sample_rows(liv, "row_id", n=live_n, seed=seed, purpose="mix")
    both = ref.unionByName(liv, allowMissingColumns=True)
    return shuffle_positions(both, ["source", "row_id"], seed=seed, purpose="mix_shuffle")
