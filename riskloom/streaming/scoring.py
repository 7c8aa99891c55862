"""Score the transaction topic with a model bundle and append the prediction log.

The bundle is loaded once when the query starts.  Every micro-batch validates its records,
sends rejects with their reasons to the quarantine, builds features from the bundle's frozen
amount statistics, scores on executors and appends the log.  Writes are keyed by batch id, so
a re-run batch after a restart adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.operators import evaluation as E
from riskloom.operators import training as TR
from riskloom.operators.boosting import BoostedTrees
from riskloom.operators.features import amount_feature_columns
from riskloom.schemas import INPUT_COLUMNS
from riskloom.sources.files import write_once
from riskloom.sources.messages import validated
from riskloom.streaming.first_delivery import first_deliveries
from pyspark.sql import types as T

LOG_COLUMNS = ["transaction_id", "topic", "partition", "offset", *INPUT_COLUMNS, "fraud_probability", "prediction",
               "message", "model_version", "prediction_time"]


def serving_frame(valid: DataFrame, meta: dict) -> DataFrame:
    """Features of single records with frozen statistics; the online scorer sees no previous row."""
    stats = valid.withColumn("mean_amt", F.lit(meta["mean_amt"])).withColumn(
        "median_amt", F.lit(meta["median_amt"])).withColumn("threshold_95", F.lit(meta["threshold_95"]))
    return stats.select("*", *amount_feature_columns("Amount")).withColumn("time_diff", F.lit(0.0)).withColumn(
        "time_diff_log", F.lit(0.0)).drop("mean_amt", "median_amt", "threshold_95")


def score_records(valid: DataFrame, model: BoostedTrees, meta: dict) -> DataFrame:
    """Prediction-log rows for validated records."""
    scored = TR.score(model, serving_frame(valid, meta))
    decision = E.decide("fraud_probability", float(meta["threshold"]))
    return scored.select(F.col("key").alias("transaction_id"), "topic", "partition", "offset", *INPUT_COLUMNS,
                         "fraud_probability", decision.alias("prediction"),
                         E.decision_message(decision).alias("message"), F.lit(meta["model_version"]).alias(
                             "model_version"), F.current_timestamp().alias("prediction_time"))


_CHECKED = T.StructType([T.StructField("key", T.StringType()), T.StructField("topic", T.StringType()),
                         T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
                         T.StructField("valid", T.BooleanType()),
                         T.StructField("reasons", T.ArrayType(T.StringType()))]
                        + [T.StructField(c, T.DoubleType()) for c in INPUT_COLUMNS])


def start_scoring(spark: SparkSession, messages: DataFrame, bundle: str, log_dir: str, quarantine_dir: str,
                  checkpoint: str, available_now: bool = True) -> StreamingQuery:
    model, meta = TR.load_bundle(spark, bundle)
    checked = validated(messages).select("key", "topic", "partition", "offset", "valid", "reasons", *INPUT_COLUMNS)
    once = first_deliveries(checked, _CHECKED)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        log_part = f"{log_dir}/batch={batch_id:08d}"
        q_part = f"{quarantine_dir}/batch={batch_id:08d}"
        batch.persist()
        write_once(batch.where(~F.col("valid")).select("key", "topic", "partition", "offset", "reasons"), q_part)
        write_once(score_records(batch.where("valid"), model, meta).select(*LOG_COLUMNS), log_part)
        batch.unpersist()

    w = once.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="5 seconds")
    return w.start()

