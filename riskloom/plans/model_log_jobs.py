"""Jobs that apply the trained model to the prediction log: explaining scores and scoring what was missed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from riskloom.functions.columns import nan_to_null
from riskloom.operators import evaluation as E
from riskloom.operators import training as TR
from riskloom.operators.drift import long_values
from riskloom.operators.explanations import explain
from riskloom.operators.features import add_time_features, apply_amount_features, stats_frame, time_gap_columns
from riskloom.operators.ordering import running_totals
from riskloom.operators.quantiles import exact_quantiles
from riskloom.plans.log_jobs import coverage
from riskloom.plans.stream_inputs import ARRIVAL_ORDER
from riskloom.plans.training_jobs import trained
from riskloom.schemas import FEATURE_COLUMNS, INPUT_COLUMNS
from riskloom.session import materialize, work_dir
from riskloom.sources.files import batch_folders, write_once
from riskloom.sources.messages import validate_messages
from riskloom.sources.tables import read_table, write_report


def explain_scores(spark: SparkSession, root: str) -> DataFrame:
    """What each of the model's inputs added to each logged score, against the median training row."""
    r = trained(spark, root)
    medians = exact_quantiles(long_values(r["features"].where(F.col("split") == "train"), FEATURE_COLUMNS), "value",
                              {"median": 0.5}, group_by=["column_name"])
    baseline = {row["column_name"]: row["median"] for row in medians.collect()}
    log = read_table(spark, root, "score_log").select("pred_id", "prediction_time", *[nan_to_null(c).alias(c) for c in INPUT_COLUMNS])
    gaps = add_time_features(log, order_by=("prediction_time", "pred_id"))
    return explain(apply_amount_features(gaps, stats_frame(spark, **r["stats"])), r["model"], baseline, "pred_id")


BACKFILLED = ["transaction_id", "topic", "partition", "offset", *INPUT_COLUMNS, "fraud_probability", "prediction",
              "model_version", "prediction_time"]


def backfill_missed_predictions(spark: SparkSession, root: str, additions: str | None = None) -> DataFrame:
    """Score the transactions whose valid records never reached the prediction log.

    ``additions`` is the folder that extends the log.  It gets one batch per run that finds something missing, so
    a repeated run adds nothing and earlier rows stay as they are; ``additions/_report`` counts valid records
    without a key, which can't be matched with the log.  Returns all rows of the folder.
    """
    additions = additions or work_dir(spark, "backfill")
    checked = materialize(validate_messages(read_table(spark, root, "txn_messages")).select(
        "key", "topic", "partition", "offset", "broker_ts", "valid", *INPUT_COLUMNS), "checked-messages")
    valid = checked.where("valid")
    write_report(valid.where("key IS NULL").agg(F.count(F.lit(1)).alias("valid_records_without_key")), f"{additions}/_report")
    scored = read_table(spark, root, "score_log").select("transaction_id")
    done = batch_folders(spark, additions)
    if done:
        scored = scored.unionByName(spark.read.parquet(*done).select("transaction_id"))
    missed = coverage(checked, scored).where("outcome = 'missed'").select(F.col("transaction_id").alias("key"))

    gap, log_gap = time_gap_columns("Time")
    gaps = running_totals(valid, ARRIVAL_ORDER, previous={"_prev_time": "Time"}).select("*", gap, log_gap)
    order = ["broker_ts", "topic", "partition", "offset"]
    first = gaps.join(missed, "key", "left_semi").groupBy("key").agg(
        F.min(F.struct(*order, *INPUT_COLUMNS, "time_diff", "time_diff_log")).alias("record")).select("key", "record.*")
    model, meta = TR.load_bundle(spark, trained(spark, root)["bundle"])
    stats = stats_frame(spark, meta["mean_amt"], meta["median_amt"], meta["threshold_95"])
    rows = materialize(TR.score(model, apply_amount_features(first, stats)).select(
        F.col("key").alias("transaction_id"), "topic", "partition", "offset", *INPUT_COLUMNS, "fraud_probability",
        E.decide("fraud_probability", float(meta["threshold"])).alias("prediction"),
        F.lit(meta["model_version"]).alias("model_version"), F.current_timestamp().alias("prediction_time")), "backfilled")
    if not done or not rows.isEmpty():
        write_once(rows, f"{additions}/batch={len(done):08d}")
    return spark.read.parquet(*batch_folders(spark, additions)).select(*BACKFILLED)
