"""Jobs that reconcile the prediction log with the topic and with the labelled history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from riskloom.functions.columns import nan_to_null, utc_hour
from riskloom.operators.labels import JOIN_KEYS
from riskloom.operators.quantiles import exact_quantiles
from riskloom.sources.messages import validate_messages
from riskloom.sources.tables import read_table


def score_latency_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact median, 95th and 99th percentile of scoring latency for each UTC hour with a measured latency."""
    log = read_table(spark, root, "score_log").select(
        utc_hour("prediction_time").alias("hour"), nan_to_null("inference_time").alias("latency")).dropna()
    rows = log.groupBy("hour").agg(F.count("*").alias("rows"))
    return rows.join(exact_quantiles(log, "latency", {"p50": 0.5, "p95": 0.95, "p99": 0.99}, ["hour"]), "hour")


SCORE_LATENCY_PERCENTILES_SQL = """
SELECT date_trunc('hour', prediction_time) AS hour, count(*) AS rows, quantile_cont(inference_time, 0.5) AS p50,
       quantile_cont(inference_time, 0.95) AS p95, quantile_cont(inference_time, 0.99) AS p99
FROM score_log WHERE inference_time IS NOT NULL AND NOT isnan(inference_time) GROUP BY 1
"""


def label_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """(Time, Amount) pairs with both labels in the history, and the predictions that such a label judges.

    ``joined_class`` is the label that the late-label join attaches, that of the newest transaction.
    """
    pair = [nan_to_null(k).alias(k) for k in JOIN_KEYS]
    history = read_table(spark, root, "card_txn").select(*pair, "Class", "txn_id").groupBy(*JOIN_KEYS).agg(
        F.count("*").alias("rows"), F.count_if(F.col("Class") == 0).alias("normal_rows"),
        F.count_if(F.col("Class") == 1).alias("fraud_rows"), F.max_by("Class", "txn_id").alias("joined_class"))
    h = history.where("normal_rows > 0 AND fraud_rows > 0").alias("h")
    p = read_table(spark, root, "score_log").select(*pair).groupBy(*JOIN_KEYS).agg(F.count("*").alias("n")).alias("p")
    same = F.col("h.Time").eqNullSafe(F.col("p.Time")) & F.col("h.Amount").eqNullSafe(F.col("p.Amount"))
    return h.join(p, same, "left").select("h.*", F.coalesce("p.n", F.lit(0)).alias("predictions"))


LABEL_CONFLICTS_SQL = """
WITH h AS (
  SELECT CASE WHEN NOT isnan(Time) THEN Time END AS Time, CASE WHEN NOT isnan(Amount) THEN Amount END AS Amount,
         count(*) AS rows, count(*) FILTER (WHERE Class = 0) AS normal_rows,
         count(*) FILTER (WHERE Class = 1) AS fraud_rows, arg_max_null(Class, txn_id) AS joined_class
  FROM card_txn GROUP BY 1, 2)
SELECT h.*, (SELECT count(*) FROM score_log s WHERE s.Time IS NOT DISTINCT FROM h.Time
             AND s.Amount IS NOT DISTINCT FROM h.Amount) AS predictions
FROM h WHERE normal_rows > 0 AND fraud_rows > 0
"""


def scoring_coverage(spark: SparkSession, root: str) -> DataFrame:
    """For each transaction of the topic or the log: its records, its predictions, and what became of it."""
    return coverage(validate_messages(read_table(spark, root, "txn_messages")), read_table(spark, root, "score_log"))


def coverage(checked: DataFrame, log: DataFrame) -> DataFrame:
    """The outcome of each transaction, from checked records (key, valid) and logged ids.

    Both tables are stacked and counted in one pass, so that ids that only one of them holds, and the
    missing id, need no join.
    """
    records = checked.select(F.col("key").alias("transaction_id"), F.lit(1).alias("record"), F.col("valid").cast("int").alias("valid"),
                             F.lit(0).alias("prediction"))
    scored = log.select("transaction_id", F.lit(0).alias("record"), F.lit(0).alias("valid"), F.lit(1).alias("prediction"))
    counts = records.unionByName(scored).groupBy("transaction_id").agg(
        F.sum("record").alias("records"), F.sum("valid").alias("valid_records"), F.sum("prediction").alias("predictions"))
    outcome = (F.when(F.col("transaction_id").isNull(), "untraceable").when(F.col("records") == 0, "unknown")
               .when(F.col("predictions") > 1, "repeated").when(F.col("predictions") == 1, "scored")
               .when(F.col("valid_records") == 0, "rejected").otherwise("missed"))
    return counts.withColumn("outcome", outcome)
