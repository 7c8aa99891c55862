"""Training jobs: batch training, retraining with SMOTE, scoring, bundles and the runs table."""

from __future__ import annotations

import datetime as dt
import math
import time
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from riskloom.operators import evaluation as E
from riskloom.operators import training as TR
from riskloom.operators.features import add_time_features, amount_stats, apply_amount_features
from riskloom.operators.sampling import stratified_split
from riskloom.operators.smote import smote as oversample
from riskloom.plans.common import cleaned, split_history
from riskloom.schemas import FEATURE_COLUMNS, MODEL_RUNS_SCHEMA
from riskloom.session import checkpoint_root, materialize, work_dir
from riskloom.sources.files import exists
from riskloom.sources.tables import read_table

LEAST_ROWS_PER_PART = 20_000
MOST_ROWS_PER_PART = 200_000

_TRAINED: dict[tuple, dict] = {}


def prepare_splits(spark: SparkSession, clean: DataFrame) -> tuple[DataFrame, dict]:
    """Time-ordered gaps over the whole table, a 64/16/20 stratified split, and train-only amount statistics.

    The cleaned, time-ordered table is written first; returns the featurised rows with ``split``
    (written once, then re-read by every later pass) and the statistics as a dict.
    """
    ordered = materialize(add_time_features(clean), "time_ordered")
    split = stratified_split(ordered)
    stats_row = amount_stats(split.where(F.col("split") == "train")).first()
    stats = stats_row.asDict()
    stats_df = spark.createDataFrame([tuple(stats[c] for c in ("mean_amt", "median_amt", "threshold_95"))],
                                     "mean_amt double, median_amt double, threshold_95 double")
    feats = apply_amount_features(split, stats_df).select("txn_id", "Class", "split", *FEATURE_COLUMNS)
    return materialize(feats, "split_features"), stats


def _counts(df: DataFrame) -> dict:
    rows = df.groupBy("split").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("Class") == 1).alias("pos")).collect()
    return {r["split"]: (r["n"], r["pos"]) for r in rows}


def evenly_divided(train: DataFrame, n_rows: int) -> DataFrame:
    """The same rows in parts of equal size, as many as there are cores or a multiple of that; few rows get fewer parts.

    Boosting runs over a thousand short jobs on its rows, and each takes as long as its largest part.
    """
    cores = train.sparkSession.sparkContext.defaultParallelism
    parts = min(math.ceil(n_rows / LEAST_ROWS_PER_PART), cores * math.ceil(n_rows / (cores * MOST_ROWS_PER_PART)))
    return materialize(train.repartition(max(parts, 1), "txn_id").sortWithinPartitions("txn_id"), "training-rows")


def train_and_evaluate(spark: SparkSession, clean: DataFrame, use_smote: bool = False, **fit_params) -> dict:
    """Fit on the train split, tune the threshold on validation, evaluate on test."""
    checkpoint_root(spark)
    started = time.time()
    feats, stats = prepare_splits(spark, clean)
    counts = _counts(feats)
    train = feats.where(F.col("split") == "train")
    (tn, tp_), (vn, vp), (sn, sp) = counts.get("train", (0, 0)), counts.get("validation", (0, 0)), counts.get("test", (0, 0))
    neg = tn - tp_
    synthetic = 0
    if use_smote:
        syn = oversample(train, need=neg - tp_)
        synthetic = syn.count()
        train = train.select("txn_id", "Class", *FEATURE_COLUMNS).unionByName(
            syn.select(F.col("synthetic_id").alias("txn_id"), "Class", *FEATURE_COLUMNS))
        weight = 1.0
    else:
        weight = neg / tp_ if tp_ else 1.0
    model = TR.fit(evenly_divided(train, tn + synthetic), weight, **fit_params)
    # Written once, as the curve and the metrics read the scores many times.
    held_out = materialize(TR.score(model, feats.where(F.col("split") != "train")).select("split", "Class", "fraud_probability"),
                           "held-out-scores")
    val, test = held_out.where(F.col("split") == "validation"), held_out.where(F.col("split") == "test")
    best = E.best_threshold(E.pr_curve(val)).first()
    threshold = float(best["threshold"]) if best else 0.5
    ap = E.average_precision(test).first()["average_precision"]
    test_f1 = E.confusion_metrics(test.withColumn("prediction", E.decide("fraud_probability", threshold))).first()["f1"]
    run_id = uuid.uuid4().hex
    return {"run_id": run_id, "model": model, "stats": stats, "threshold": threshold,
            "best_f1_val": float(best["f1"]) if best else 0.0, "test_auprc": ap, "test_f1": test_f1,
            "train_rows": tn + synthetic, "val_rows": vn, "test_rows": sn, "train_pos": tp_, "val_pos": vp,
            "test_pos": sp, "scale_pos_weight": weight, "synthetic_rows": synthetic,
            "duration_s": time.time() - started, "features": feats, "started": dt.datetime.now() - dt.timedelta(
                seconds=time.time() - started), "ended": dt.datetime.now(), "negatives": neg}


def run_row(r: dict, experiment: str, kind: str, data_version: str | None = None) -> tuple:
    return (r["run_id"], experiment, kind, "FINISHED", r["started"], r["ended"], data_version, TR.N_TREES,
            TR.MAX_DEPTH, TR.LEARNING_RATE, r["threshold"], r["test_auprc"], r["test_f1"], r["best_f1_val"],
            int(r["train_rows"]), int(r["test_rows"]))


def append_run(spark: SparkSession, runs_path: str, row: tuple) -> None:
    """Append one run; a retried append of the same run_id records it once."""
    if exists(spark, runs_path):
        if spark.read.schema(MODEL_RUNS_SCHEMA).parquet(runs_path).where(F.col("run_id") == row[0]).limit(1).count():
            return
    spark.createDataFrame([row], MODEL_RUNS_SCHEMA).coalesce(1).write.mode("append").parquet(runs_path)


def trained(spark: SparkSession, root: str) -> dict:
    """The batch-trained model for the tables under ``root``, trained once per session and folder."""
    key = (id(spark.sparkContext), root, "train")
    if key not in _TRAINED:
        r = train_and_evaluate(spark, cleaned(spark, root))
        base = work_dir(spark, "training")
        r["bundle"] = TR.save_bundle(spark, f"{base}/bundle", r["model"], r["threshold"], r["stats"], r["run_id"],
                                     f"m-{r['run_id'][:8]}")
        runs = f"{base}/runs"
        read_table(spark, root, "model_runs").write.parquet(runs)
        append_run(spark, runs, run_row(r, "fraud_detection", "train"))
        r["runs"] = runs
        _TRAINED[key] = r
    return _TRAINED[key]


def batch_train(spark: SparkSession, root: str) -> DataFrame:
    """Clean, split, featurise, fit, tune on validation, evaluate on test and record the run."""
    r = trained(spark, root)
    return spark.createDataFrame(
        [(r["run_id"], r["train_rows"], r["val_rows"], r["test_rows"], r["train_pos"], r["val_pos"], r["test_pos"],
          float(r["scale_pos_weight"]), r["threshold"], r["best_f1_val"], r["test_auprc"], r["test_f1"])],
        "run_id string, train_rows bigint, val_rows bigint, test_rows bigint, train_pos bigint, val_pos bigint, "
        "test_pos bigint, scale_pos_weight double, threshold double, best_f1_val double, test_auprc double, "
        "test_f1 double")


def fit_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Description of the fitted class-weighted boosted-tree model."""
    r = trained(spark, root)
    n, depth = TR.model_trees(r["model"])
    return spark.createDataFrame([(n, TR.MAX_DEPTH, list(FEATURE_COLUMNS), r["train_rows"], float(r["scale_pos_weight"]))],
                                 "n_trees int, max_depth int, feature_names array<string>, train_rows bigint, "
                                 "positive_weight double")


def score_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Fraud probability of every cleaned transaction under the batch-trained model."""
    r = trained(spark, root)
    s = split_history(spark, root)
    stats = amount_stats(s.where(F.col("part") == "train"))
    feats = apply_amount_features(add_time_features(s.drop("position", "part")), stats)
    return TR.score(r["model"], feats).select("txn_id", "fraud_probability")


def run_log(spark: SparkSession, root: str) -> DataFrame:
    """The runs table after recording the batch-training run next to the earlier runs."""
    r = trained(spark, root)
    return spark.read.schema(MODEL_RUNS_SCHEMA).parquet(r["runs"])


def resolve_bundle(spark: SparkSession, runs: DataFrame, bundles: dict[str, str], local: str | None) -> str | None:
    """The best run's bundle when one is stored for it, else the local bundle."""
    from riskloom.operators.runs import best_run
    b = best_run(runs).first()
    if b is not None and b["run_id"] in bundles:
        return bundles[b["run_id"]]
    return local


def model_bundle(spark: SparkSession, root: str) -> DataFrame:
    """Save the bundle, load it in a new session, and check that test scores are unchanged."""
    r = trained(spark, root)
    path = resolve_bundle(spark, spark.read.schema(MODEL_RUNS_SCHEMA).parquet(r["runs"]),
                          {r["run_id"]: r["bundle"]}, r["bundle"])
    other = spark.newSession()
    model, meta = TR.load_bundle(other, path)
    files = r["features"].inputFiles()
    loaded_scores = work_dir(spark, "bundle_check")
    TR.score(model, other.read.parquet(*files).where(F.col("split") == "test")).select(
        "txn_id", F.col("fraud_probability").alias("b")).write.parquet(loaded_scores)
    saved = TR.score(r["model"], r["features"].where(F.col("split") == "test")).select(
        "txn_id", F.col("fraud_probability").alias("a"))
    same = saved.join(spark.read.parquet(loaded_scores), "txn_id", "full")
    eq = same.agg(F.min(F.coalesce((F.col("a") == F.col("b")), F.lit(False)).cast("int")).alias("eq")).first()["eq"]
    return spark.createDataFrame(
        [(meta["run_id"], meta["threshold"], meta["features"], meta["mean_amt"], meta["median_amt"],
          meta["threshold_95"], eq is None or eq == 1)],
        "run_id string, threshold double, features array<string>, mean_amt double, median_amt double, "
        "threshold_95 double, scores_equal boolean")


def retrain_from_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Retrain from a labelled snapshot with SMOTE on the train split; record the run and its duration."""
    r = train_and_evaluate(spark, cleaned(spark, root), use_smote=True)
    base = work_dir(spark, "retraining")
    TR.save_bundle(spark, f"{base}/bundle", r["model"], r["threshold"], r["stats"], r["run_id"], f"m-{r['run_id'][:8]}")
    runs = f"{base}/runs"
    read_table(spark, root, "model_runs").write.parquet(runs)
    append_run(spark, runs, run_row(r, "fraud_retrain", "retrain"))
    return spark.createDataFrame(
        [(r["run_id"], r["train_rows"], r["synthetic_rows"], r["val_rows"], r["test_rows"], r["threshold"],
          r["best_f1_val"], r["test_auprc"], r["test_f1"], float(r["duration_s"]))],
        "run_id string, train_rows bigint, synthetic_rows bigint, val_rows bigint, test_rows bigint, threshold double, "
        "best_f1_val double, test_auprc double, test_f1 double, duration_s double")


def smote(spark: SparkSession, root: str) -> DataFrame:
    """Synthetic fraud rows for the train split of the stratified split."""
    feats, _ = prepare_splits(spark, cleaned(spark, root))
    return oversample(feats.where(F.col("split") == "train"))
