"""Rolling amount statistics over the cleaned history, globally and per merchant."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from riskloom.operators.cleaning import clean_transactions
from riskloom.operators.rolling import BLOCK_ROWS, rolling_amount_stats as roll
from riskloom.plans.common import cleaned
from riskloom.plans.sql_text import CLEAN_SQL
from riskloom.sources.tables import read_table


def rolling_amount_stats(spark: SparkSession, root: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Rolling mean, median and p95 of the last 10,000 amounts in (Time, txn_id) order."""
    c = cleaned(spark, root).select("txn_id", "Time", "Amount")
    return roll(c, ["Time", "txn_id"], keep=["txn_id"], block_rows=block_rows).select(
        "txn_id", "roll_mean", "roll_median", "roll_p95")


def _roll_sql(source: str, part: str = "", extra: str = "") -> str:
    w = f"(PARTITION BY {part} ORDER BY Time, txn_id ROWS BETWEEN 9999 PRECEDING AND CURRENT ROW)" if part else \
        "(ORDER BY Time, txn_id ROWS BETWEEN 9999 PRECEDING AND CURRENT ROW)"
    rn = f"row_number() OVER (PARTITION BY {part} ORDER BY Time, txn_id)" if part else \
        "row_number() OVER (ORDER BY Time, txn_id)"
    return (
        f"SELECT txn_id{extra}, CASE WHEN rn >= 100 AND m > 0 THEN m ELSE 1.0 END AS roll_mean, "
        "CASE WHEN rn >= 100 AND d > 0 THEN d ELSE 1.0 END AS roll_median, "
        "CASE WHEN rn >= 100 AND p > 0 THEN p ELSE 1000.0 END AS roll_p95 FROM ("
        f"SELECT *, avg(Amount) OVER {w} AS m, quantile_cont(Amount, 0.5) OVER {w} AS d, "
        f"quantile_cont(Amount, 0.95) OVER {w} AS p, {rn} AS rn FROM ({source}))")


ROLLING_AMOUNT_STATS_SQL = _roll_sql(CLEAN_SQL)


def rolling_amount_stats_by_merchant(spark: SparkSession, root: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Rolling amount statistics kept per merchant; rows without a merchant form one group."""
    raw = read_table(spark, root, "card_txn")
    kept = clean_transactions(raw).select("txn_id", "Time", "Amount")
    merch = raw.select("txn_id", "merchant_id")
    c = kept.join(merch, "txn_id", "inner").withColumn("_m_null", F.col("merchant_id").isNull()).withColumn(
        "_m", F.coalesce("merchant_id", F.lit(0)))
    out = roll(c, ["Time", "txn_id"], keep=["txn_id", "merchant_id"], group_by=["_m_null", "_m"],
               block_rows=block_rows)
    return out.select("txn_id", "merchant_id", "roll_mean", "roll_median", "roll_p95")


ROLLING_AMOUNT_STATS_BY_MERCHANT_SQL = _roll_sql(
    f"SELECT c.*, t.merchant_id FROM ({CLEAN_SQL}) c JOIN card_txn t USING (txn_id)", part="merchant_id",
    extra=", merchant_id")
