"""Column lists and declared schemas of the transaction data model."""

from __future__ import annotations

from pyspark.sql import types as T

# The 28 anonymised components, in model order.
V_COLUMNS = [f"V{i}" for i in range(1, 29)]
# The 30 scoring inputs carried by every message and request.
INPUT_COLUMNS = V_COLUMNS + ["Amount", "Time"]
AMOUNT_FEATURES = ["log_amount", "amt_to_mean_ratio", "amt_to_median_ratio", "is_high_amount"]
TIME_FEATURES = ["time_diff", "time_diff_log"]
# The 34 model inputs, in the order the classifier expects them.
FEATURE_COLUMNS = V_COLUMNS + AMOUNT_FEATURES + TIME_FEATURES
# Columns whose PSI drives the data-drift verdict, in priority order for ties.
KEY_DRIFT_COLUMNS = ["V4", "Amount", "V17", "V12", "V14"]
# Columns a cleaned history keeps.
CLEAN_COLUMNS = ["txn_id", "Time", "Amount", "Class"] + V_COLUMNS

CARD_TXN_SCHEMA = T.StructType(
    [T.StructField("txn_id", T.LongType()), T.StructField("merchant_id", T.LongType()),
     T.StructField("Time", T.DoubleType())]
    + [T.StructField(c, T.DoubleType()) for c in V_COLUMNS]
    + [T.StructField("Amount", T.DoubleType()), T.StructField("Class", T.IntegerType())]
)

MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()), T.StructField("value", T.StringType()),
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("timestamp", T.TimestampType()),
])

SCORE_LOG_SCHEMA = T.StructType(
    [T.StructField("pred_id", T.LongType()), T.StructField("transaction_id", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in INPUT_COLUMNS]
    + [T.StructField("prediction", T.IntegerType()), T.StructField("fraud_probability", T.DoubleType()),
       T.StructField("prediction_time", T.TimestampType()), T.StructField("model_version", T.StringType()),
       T.StructField("inference_time", T.DoubleType())]
)

# The labelled rows that each model version was trained on.
TRAINING_ROWS_SCHEMA = T.StructType(
    [T.StructField("row_id", T.LongType()), T.StructField("model_version", T.StringType()),
     T.StructField("Time", T.DoubleType())]
    + [T.StructField(c, T.DoubleType()) for c in V_COLUMNS]
    + [T.StructField("Amount", T.DoubleType()), T.StructField("Class", T.IntegerType())]
)

MODEL_RUNS_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("experiment", T.StringType()),
    T.StructField("run_kind", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("start_time", T.TimestampType()), T.StructField("end_time", T.TimestampType()),
    T.StructField("data_version", T.StringType()), T.StructField("n_estimators", T.IntegerType()),
    T.StructField("max_depth", T.IntegerType()), T.StructField("learning_rate", T.DoubleType()),
    T.StructField("threshold", T.DoubleType()), T.StructField("auprc", T.DoubleType()),
    T.StructField("f1", T.DoubleType()), T.StructField("best_f1_val", T.DoubleType()),
    T.StructField("train_size", T.LongType()), T.StructField("test_size", T.LongType()),
])

GAUGE_SCHEMA = T.StructType([
    T.StructField("sample_id", T.LongType()), T.StructField("ts", T.TimestampType()),
    T.StructField("instance", T.StringType()), T.StructField("metric", T.StringType()),
    T.StructField("label", T.StringType()), T.StructField("value", T.DoubleType()),
])

# Staged message rows: decoded inputs plus broker metadata.
STAGED_SCHEMA = T.StructType(
    [T.StructField("key", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in INPUT_COLUMNS]
    + [T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
       T.StructField("offset", T.LongType()), T.StructField("broker_ts", T.TimestampType()),
       T.StructField("received_at", T.TimestampType())]
)

TABLE_SCHEMAS = {
    "card_txn": CARD_TXN_SCHEMA,
    "txn_messages": MESSAGE_SCHEMA,
    "score_log": SCORE_LOG_SCHEMA,
    "model_runs": MODEL_RUNS_SCHEMA,
    "gauge_samples": GAUGE_SCHEMA,
    "training_rows": TRAINING_ROWS_SCHEMA,
}
