"""Late-label jobs: decoded messages and the prediction log joined to the history's labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from riskloom.operators.labels import attach_labels
from riskloom.plans.common import labelled_log
from riskloom.plans.sql_text import LATEST_LABELS_SQL, nn
from riskloom.sources.messages import decode_messages
from riskloom.sources.tables import read_table


def label_join(spark: SparkSession, root: str) -> DataFrame:
    """Every decoded record with the latest history label for its (Time, Amount)."""
    decoded = decode_messages(read_table(spark, root, "txn_messages"))
    out = attach_labels(decoded, read_table(spark, root, "card_txn"))
    return out.select("topic", "partition", "offset", "Time", "Amount", F.col("Class").cast("int"))


def label_join_prediction_log(spark: SparkSession, root: str) -> DataFrame:
    """Every prediction-log row with its late label, NULL when unmatched."""
    return labelled_log(spark, root).select("pred_id", "transaction_id", "model_version", "fraud_probability",
                                            "prediction", F.col("Class").cast("int"))


LABEL_JOIN_PREDICTION_LOG_SQL = (
    "SELECT s.pred_id, s.transaction_id, s.model_version, s.fraud_probability, s.prediction, l.Class "
    "FROM score_log s LEFT JOIN (" + LATEST_LABELS_SQL + ") l "
    "ON " + nn("s.Time") + " IS NOT DISTINCT FROM l.lt AND " + nn("s.Amount") + " IS NOT DISTINCT FROM l.la")
