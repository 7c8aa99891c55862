"""Judging when to retrain: a whole monitoring cycle with promotion, and a backtest of weekly retraining."""

from __future__ import annotations

import datetime as dt
import json
import math
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from riskloom.operators import evaluation as E
from riskloom.operators import training as TR
from riskloom.operators.boosting import BoostedTrees
from riskloom.operators.features import STAT_COLUMNS, add_time_features, amount_stats, apply_amount_features, stats_frame
from riskloom.operators.ordering import with_position
from riskloom.operators.registry import ModelRegistry
from riskloom.operators.runs import COOLDOWN_HOURS, MIN_ROWS
from riskloom.operators.sampling import mix, stratified_split
from riskloom.plans.common import cleaned, labelled_log, split_history
from riskloom.plans.drift_jobs import drift_report
from riskloom.plans.training_jobs import append_run, run_row, train_and_evaluate
from riskloom.schemas import FEATURE_COLUMNS, INPUT_COLUMNS
from riskloom.session import materialize, work_dir
from riskloom.sources.tables import read_table

REF_RATIO = 0.75
TEST_FROM = 0.8
WEEK = 604800
ROWS_PER_PART = 200_000
MODELS_AT_ONCE = 4
CYCLE_SCHEMA = ("alert_triggered boolean, trainable_rows bigint, mixed_rows bigint, test_rows bigint, champion_f1 double, "
                "champion_auprc double, challenger_f1 double, challenger_auprc double, decision string")
BACKTEST_SCHEMA = ("week bigint, train_rows bigint, test_rows bigint, test_pos bigint, threshold double, precision double, "
                   "recall double, f1 double, auprc double")


def _with_model_scores(rows: DataFrame, model: BoostedTrees, stats: dict, threshold: float) -> DataFrame:
    """Probability and decision of rows that have their time gaps, by a model with its own statistics and threshold."""
    feats = apply_amount_features(rows, stats_frame(rows.sparkSession, *[stats[c] for c in STAT_COLUMNS]))
    return TR.score(model, feats).withColumn("prediction", E.decide("fraud_probability", threshold))


def _quality(scored: DataFrame) -> tuple[float, float | None]:
    """F1 and area under the precision-recall curve; without rows 0 and None."""
    scored = materialize(scored.select("Class", "fraud_probability", "prediction"), "test-scores")
    ap = E.average_precision(scored).first()
    return E.confusion_metrics(scored).first()["f1"], ap and ap["average_precision"]


def _bundled(spark: SparkSession, registry: ModelRegistry, trained: dict) -> str:
    run_id = trained["run_id"]
    return TR.save_bundle(spark, f"{registry.root}/bundles/{run_id}", trained["model"], trained["threshold"], trained["stats"],
                          run_id, f"m-{run_id[:8]}")


def run_cycle(registry: ModelRegistry, cycle: str, alert: bool | None, history: DataFrame, live: DataFrame,
              now: dt.datetime, min_rows: float = MIN_ROWS, **fit_params) -> DataFrame:
    """Decide on one drift alert: retrain if there is reason and data, and promote only a better model.

    ``history`` holds labelled rows by ``txn_id`` and ``live`` labelled predictions by ``pred_id``.  The last
    fifth of the live rows in time order is the test; rows from its start on train no model.  The serving
    model, or one trained on the history if none serves yet, meets a challenger trained on history and live
    rows together.  The result has one row with the decision: 'no_alert', 'cooldown' (a retrain less than
    24 hours before ``now``), 'insufficient_data', 'promoted' or 'kept'.

    Alert, retrain, promotion and decision are recorded under ``cycle`` as they happen.  The same cycle run
    again goes on from there: it neither trains nor promotes twice, and a decided one returns its result.
    """
    spark = registry.spark
    if decided := registry.find(cycle, "decision"):
        return spark.createDataFrame([tuple(json.loads(decided["detail"])["result"])], CYCLE_SCHEMA)
    if alert:
        registry.record(cycle, "alert", now)
    live = materialize(add_time_features(with_position(live, ["Time", "pred_id"]), ("Time", "pred_id")), "live-rows")
    n_live = live.count()
    cut = live.where(F.col("position") == math.floor(TEST_FROM * n_live)).select("Time").first() if n_live else None
    before = F.col("Time") < cut["Time"] if cut else F.lit(True)
    past, recent, test = history.where(before), live.where(before), live.where(~before)
    trainable, n_test = past.count() + recent.count(), test.count()

    serving = registry.serving()
    if serving is None:
        first = train_and_evaluate(spark, past, **fit_params)
        serving = registry.record(cycle, "serving", now, first["run_id"], _bundled(spark, registry, first))

    def quality_of(bundle: str) -> tuple[float, float | None]:
        model, meta = TR.load_bundle(spark, bundle)
        return _quality(_with_model_scores(test, model, meta, meta["threshold"]))

    retrained = registry.find(cycle, "retrain")
    champion = serving["bundle"] if not registry.find(cycle, "promotion") else json.loads(retrained["detail"])["champion"]
    champion_f1, champion_auprc = quality_of(champion)
    last = registry.last_retrain()
    mixed_rows = challenger_f1 = challenger_auprc = None
    if not alert:
        decision = "no_alert"
    elif retrained is None and last is not None and now - last < dt.timedelta(hours=COOLDOWN_HOURS):
        decision = "cooldown"
    elif trainable < min_rows or not n_live:
        decision = "insufficient_data"
    else:
        if retrained is None:
            mixed = materialize(mix(past.select("txn_id", *INPUT_COLUMNS, "Class"), recent.select("pred_id", *INPUT_COLUMNS, "Class"), REF_RATIO)
                                .withColumn("txn_id", 2 * F.col("row_id") + (F.col("source") == "live").cast("long")), "mixed-rows")
            new = train_and_evaluate(spark, mixed.select("txn_id", *INPUT_COLUMNS, "Class"), use_smote=True, **fit_params)
            bundle = _bundled(spark, registry, new)
            append_run(spark, f"{registry.root}/runs", run_row(new, "fraud_retrain", "retrain"))
            retrained = registry.record(cycle, "retrain", now, new["run_id"], bundle, {"mixed_rows": mixed.count(), "champion": champion})
        mixed_rows = json.loads(retrained["detail"])["mixed_rows"]
        challenger_f1, challenger_auprc = quality_of(retrained["bundle"])
        decision = "promoted" if challenger_f1 > champion_f1 else "kept"
        if decision == "promoted":
            registry.record(cycle, "promotion", now, retrained["run_id"], retrained["bundle"])
    result = (alert, trainable, mixed_rows, n_test, champion_f1, champion_auprc, challenger_f1, challenger_auprc, decision)
    registry.record(cycle, "decision", now, detail={"result": result})
    return spark.createDataFrame([result], CYCLE_SCHEMA)


def drift_retrain_cycle(spark: SparkSession, root: str, **fit_params) -> DataFrame:
    """One monitoring cycle over the live log, starting with a registry that has no model yet."""
    registry = ModelRegistry(spark, work_dir(spark, "models"))
    read_table(spark, root, "model_runs").write.parquet(f"{registry.root}/runs")
    alert = drift_report(spark, root).first()["alert_triggered"]
    history = split_history(spark, root).where(F.col("part") == "train").drop("position", "part")
    live = labelled_log(spark, root).where(F.col("Class").isNotNull()).select("pred_id", *INPUT_COLUMNS, "Class")
    return run_cycle(registry, "first", alert, history, live, dt.datetime.now(), **fit_params)


def weekly_backtest(history: DataFrame, **fit_params) -> DataFrame:
    """How a model retrained at the start of each week does on that week, for every week with rows.

    ``history`` holds cleaned transactions.  A fifth of the earlier rows, with the classes in proportion,
    tunes the threshold; the rest fit the model and the amount statistics.  Weeks before which one class
    is missing are left out.  A few models are trained at once, as the small jobs of one leave most of a cluster idle.
    """
    spark = history.sparkSession
    rows = materialize(add_time_features(history).withColumn("week", F.floor(F.col("Time") / WEEK)), "weekly-rows")
    sizes = rows.groupBy("week").agg(F.count("*").alias("n"), F.count_if(F.col("Class") == 1).alias("pos")).orderBy("week").collect()
    prepared, n, pos = [], 0, 0
    for week in sizes:
        if 0 < pos < n:
            parts = stratified_split(rows.where(F.col("week") < week["week"]), test_size=0.0)
            # Rows in an order of their own give the same model whatever follows them in the table.
            parts = materialize(parts.repartition(math.ceil(n / ROWS_PER_PART), "txn_id").sortWithinPartitions("txn_id"), "earlier-weeks")
            fitting, tuning = parts.where("split = 'train'"), parts.where("split = 'validation'")
            stats = amount_stats(fitting).first().asDict()
            fitting = apply_amount_features(fitting, stats_frame(spark, *[stats[c] for c in STAT_COLUMNS]))
            c = fitting.agg(F.count_if(F.col("Class") == 0), F.count_if(F.col("Class") == 1)).first()
            prepared.append((week, n, fitting.select("txn_id", "Class", *FEATURE_COLUMNS), c[0] / c[1] if c[1] else 1.0, tuning, stats))
        n, pos = n + week["n"], pos + week["pos"]

    with ThreadPoolExecutor(MODELS_AT_ONCE) as pool:
        models = list(pool.map(lambda p: TR.fit(p[2], p[3], **fit_params), prepared))
    scored, judged = [], []
    for (week, n, _, _, tuning, stats), model in zip(prepared, models):
        tuned = _with_model_scores(tuning, model, stats, 0.5).select("Class", "fraud_probability")
        threshold = float(E.best_threshold(E.pr_curve(materialize(tuned, "tuning-scores"))).first()["threshold"])
        judged.append((week["week"], n, week["n"], week["pos"], threshold))
        scored.append(materialize(_with_model_scores(rows.where(F.col("week") == week["week"]), model, stats, threshold)
                                  .select("week", "Class", "fraud_probability", "prediction"), "week-scores"))
    if not judged:
        return spark.createDataFrame([], BACKTEST_SCHEMA)
    weeks = spark.createDataFrame(judged, "week bigint, train_rows bigint, test_rows bigint, test_pos bigint, threshold double")
    scores = reduce(DataFrame.unionByName, scored)
    quality = E.confusion_metrics(scores, group_by=["week"]).join(E.average_precision(scores, group_by=["week"]), "week")
    return weeks.join(quality, "week").select("week", "train_rows", "test_rows", "test_pos", "threshold", "precision", "recall", "f1",
                                              F.col("average_precision").alias("auprc"))


def walk_forward_backtest(spark: SparkSession, root: str) -> DataFrame:
    """How a model retrained every week would have done on the week that followed."""
    return weekly_backtest(cleaned(spark, root))
