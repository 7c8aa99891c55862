"""Evaluation of logged predictions against late labels, and score summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from riskloom.functions.columns import utc_day
from riskloom.operators import evaluation as E
from riskloom.operators.calibration import calibrated_scores
from riskloom.operators.quantiles import exact_quantiles
from riskloom.plans.common import labelled_log
from riskloom.plans.sql_text import LABELED_LOG_SQL
from riskloom.sources.tables import read_table

_LAB = f"SELECT * FROM ({LABELED_LOG_SQL}) WHERE Class IS NOT NULL"


def _labelled(spark: SparkSession, root: str) -> DataFrame:
    return labelled_log(spark, root).where(F.col("Class").isNotNull())


def confusion_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts, precision, recall and F1 of the logged predictions."""
    return E.confusion_metrics(_labelled(spark, root))


def _rates(tp="tp", fp="fp", fn="fn") -> str:
    p = f"(CASE WHEN {tp} + {fp} = 0 THEN 0.0 ELSE {tp}::DOUBLE / ({tp} + {fp}) END)"
    r = f"(CASE WHEN {tp} + {fn} = 0 THEN 0.0 ELSE {tp}::DOUBLE / ({tp} + {fn}) END)"
    return p, r, f"(CASE WHEN {p} + {r} = 0 THEN 0.0 ELSE 2 * {p} * {r} / ({p} + {r}) END)"


_COUNTS = ("SELECT count(*) FILTER (WHERE Class = 1 AND prediction = 1)::BIGINT AS tp, "
           "count(*) FILTER (WHERE Class = 0 AND prediction = 1)::BIGINT AS fp, "
           "count(*) FILTER (WHERE Class = 0 AND prediction = 0)::BIGINT AS tn, "
           "count(*) FILTER (WHERE Class = 1 AND prediction = 0)::BIGINT AS fn")
_P, _R, _F = _rates()
CONFUSION_METRICS_SQL = (f"SELECT tp, fp, tn, fn, {_P} AS precision, {_R} AS recall, {_F} AS f1 FROM ({_COUNTS} "
                         f"FROM ({_LAB}))")


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, with accuracy and averages."""
    return E.classification_report(_labelled(spark, root))


_P0, _R0, _F0 = _rates("tn", "fn", "fp")
CLASSIFICATION_REPORT_SQL = (
    f"WITH c AS ({_COUNTS} FROM ({_LAB})), m AS (SELECT *, {_P} AS p1, {_R} AS r1, {_F} AS f1, {_P0} AS p0, "
    f"{_R0} AS r0, {_F0} AS f0, tp + fn AS s1, tn + fp AS s0, tp + fp + tn + fn AS n FROM c) "
    "SELECT '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, s0::BIGINT AS support FROM m UNION ALL "
    "SELECT '1', p1, r1, f1, s1::BIGINT FROM m UNION ALL "
    "SELECT 'accuracy', NULL, NULL, CASE WHEN n = 0 THEN 0.0 ELSE (tp + tn)::DOUBLE / n END, n::BIGINT FROM m UNION ALL "
    "SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n::BIGINT FROM m UNION ALL "
    "SELECT 'weighted avg', CASE WHEN n = 0 THEN 0.0 ELSE (p0 * s0 + p1 * s1) / n END, "
    "CASE WHEN n = 0 THEN 0.0 ELSE (r0 * s0 + r1 * s1) / n END, CASE WHEN n = 0 THEN 0.0 ELSE (f0 * s0 + f1 * s1) / n END, "
    "n::BIGINT FROM m")


def pr_curve(spark: SparkSession, root: str) -> DataFrame:
    """Precision, recall and F1 at every distinct score as threshold."""
    return E.pr_curve(_labelled(spark, root)).select("threshold", "tp", "fp", "precision", "recall", "f1")


_CURVE = (
    "SELECT threshold, tp::BIGINT AS tp, fp::BIGINT AS fp, tp::DOUBLE / (tp + fp) AS precision, "
    "CASE WHEN P = 0 THEN 1.0 ELSE tp::DOUBLE / P END AS recall, pos_at, P FROM ("
    "SELECT threshold, pos_at, sum(pos_at) OVER (ORDER BY threshold DESC) AS tp, "
    "sum(neg_at) OVER (ORDER BY threshold DESC) AS fp, sum(pos_at) OVER () AS P FROM ("
    "SELECT fraud_probability AS threshold, count(*) FILTER (WHERE Class = 1) AS pos_at, "
    f"count(*) FILTER (WHERE Class <> 1) AS neg_at FROM ({_LAB}) GROUP BY 1))")
PR_CURVE_SQL = ("SELECT threshold, tp, fp, precision, recall, 2 * precision * recall / (precision + recall + 1e-8) AS f1 "
                f"FROM ({_CURVE})")


def best_threshold(spark: SparkSession, root: str) -> DataFrame:
    """The threshold with the largest F1, ties to the lowest threshold."""
    return E.best_threshold(E.pr_curve(_labelled(spark, root)))


BEST_THRESHOLD_SQL = f"SELECT threshold, f1, precision, recall FROM ({PR_CURVE_SQL}) ORDER BY f1 DESC, threshold LIMIT 1"


def average_precision(spark: SparkSession, root: str) -> DataFrame:
    """Step-wise area under the precision-recall curve."""
    return E.average_precision(_labelled(spark, root))


AVERAGE_PRECISION_SQL = (
    f"SELECT CASE WHEN max(P) > 0 THEN sum(pos_at * precision) / max(P) END AS average_precision, "
    f"(SELECT count(*) FROM ({_LAB}))::BIGINT AS rows, coalesce(max(P), 0)::BIGINT AS positives FROM ({_CURVE})")


def score_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Mean, population std, extremes, quartiles and share above 0.5 of the logged scores."""
    log = read_table(spark, root, "score_log")
    m = log.agg(F.avg("fraud_probability").alias("mean"), F.stddev_pop("fraud_probability").alias("std"),
                F.min("fraud_probability").alias("min"), F.max("fraud_probability").alias("max"),
                F.avg((F.col("fraud_probability") > 0.5).cast("double")).alias("fraud_ratio"))
    q = exact_quantiles(log, "fraud_probability", {"q25": 0.25, "q50": 0.5, "q75": 0.75})
    return m.crossJoin(q).select("mean", "std", "min", "max", "q25", "q50", "q75", "fraud_ratio")


SCORE_DISTRIBUTION_SQL = (
    "SELECT avg(fraud_probability) AS mean, stddev_pop(fraud_probability) AS std, min(fraud_probability) AS min, "
    "max(fraud_probability) AS max, quantile_cont(fraud_probability, 0.25) AS q25, "
    "quantile_cont(fraud_probability, 0.5) AS q50, quantile_cont(fraud_probability, 0.75) AS q75, "
    "avg(CASE WHEN fraud_probability > 0.5 THEN 1.0 ELSE 0.0 END) AS fraud_ratio FROM score_log")


def recent_metrics(spark: SparkSession, root: str, window: int = 1000) -> DataFrame:
    """Volume, score mean and spread, fraud share, latency and confusion metrics of the last 1,000 predictions."""
    from riskloom.operators.labels import attach_labels
    log = read_table(spark, root, "score_log")
    last = log.orderBy(F.desc("prediction_time"), F.desc("pred_id")).limit(window)
    lab = attach_labels(last, read_table(spark, root, "card_txn"), check_pass_through=False)
    y, p = F.col("Class"), F.col("prediction")
    has = F.count("Class") > 0
    agg = lab.agg(
        F.count(F.lit(1)).alias("total_predictions"), F.avg("fraud_probability").alias("mean_probability"),
        F.stddev_pop("fraud_probability").alias("std_probability"), F.avg(F.col("prediction").cast("double")).alias(
            "fraud_ratio"), F.avg("inference_time").alias("avg_inference_time"),
        F.when(has, F.count_if((y == 1) & (p == 1))).alias("tp"), F.when(has, F.count_if((y == 0) & (p == 1))).alias("fp"),
        F.when(has, F.count_if((y == 0) & (p == 0))).alias("tn"), F.when(has, F.count_if((y == 1) & (p == 0))).alias("fn"))
    rates = E.rates_from_counts()
    return agg.select("total_predictions", "mean_probability", "std_probability", "fraud_ratio", "avg_inference_time",
                      "tp", "fp", "tn", "fn", *[F.when(F.col("tp").isNotNull(), r).alias(n)
                                                for r, n in zip(rates, ["precision", "recall", "f1"])])


_LAST = ("SELECT s.*, l.Class FROM (SELECT * FROM score_log ORDER BY prediction_time DESC, pred_id DESC LIMIT 1000) s "
         "LEFT JOIN (SELECT lt, la, Class FROM (SELECT CASE WHEN lower(CAST(Time AS VARCHAR)) = 'nan' THEN NULL ELSE Time END AS lt, "
         "CASE WHEN lower(CAST(Amount AS VARCHAR)) = 'nan' THEN NULL ELSE Amount END AS la, Class, "
         "row_number() OVER (PARTITION BY lt, la ORDER BY txn_id DESC) AS rn FROM card_txn) WHERE rn = 1) l "
         "ON s.Time IS NOT DISTINCT FROM l.lt AND s.Amount IS NOT DISTINCT FROM l.la")
RECENT_METRICS_SQL = (
    "SELECT total_predictions, mean_probability, std_probability, fraud_ratio, avg_inference_time, tp, fp, tn, fn, "
    f"CASE WHEN tp IS NOT NULL THEN {_P} END AS precision, CASE WHEN tp IS NOT NULL THEN {_R} END AS recall, "
    f"CASE WHEN tp IS NOT NULL THEN {_F} END AS f1 FROM ("
    "SELECT count(*)::BIGINT AS total_predictions, avg(fraud_probability) AS mean_probability, "
    "stddev_pop(fraud_probability) AS std_probability, avg(prediction::DOUBLE) AS fraud_ratio, "
    "avg(inference_time) AS avg_inference_time, "
    "CASE WHEN count(Class) > 0 THEN count(*) FILTER (WHERE Class = 1 AND prediction = 1) END::BIGINT AS tp, "
    "CASE WHEN count(Class) > 0 THEN count(*) FILTER (WHERE Class = 0 AND prediction = 1) END::BIGINT AS fp, "
    "CASE WHEN count(Class) > 0 THEN count(*) FILTER (WHERE Class = 0 AND prediction = 0) END::BIGINT AS tn, "
    "CASE WHEN count(Class) > 0 THEN count(*) FILTER (WHERE Class = 1 AND prediction = 0) END::BIGINT AS fn "
    f"FROM ({_LAST}))")


def decide_predictions(spark: SparkSession, root: str, threshold: float = 0.5, strict: bool = False) -> DataFrame:
    """Decisions and response messages at a threshold, as the scorer returns them."""
    log = read_table(spark, root, "score_log")
    d = E.decide("fraud_probability", threshold, strict)
    return log.select("pred_id", F.col("Time").alias("transaction_time"), "fraud_probability",
                      d.alias("decision"), E.decision_message(d).alias("message"))


DECIDE_PREDICTIONS_SQL = (
    "SELECT pred_id, Time AS transaction_time, fraud_probability, "
    "CASE WHEN fraud_probability >= 0.5 THEN 1 ELSE 0 END AS decision, "
    "CASE WHEN fraud_probability >= 0.5 THEN 'Fraud detected' ELSE 'Normal transaction' END AS message FROM score_log")


def live_model_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day and model version: confusion metrics and AUPRC on late-labelled predictions."""
    lab = _labelled(spark, root).withColumn("day", utc_day("prediction_time"))
    keys = ["day", "model_version"]
    cm = E.confusion_metrics(lab, group_by=keys)
    ap = E.average_precision(lab, group_by=keys)
    return cm.join(ap, keys, "inner").select(
        "day", "model_version", "rows", "positives", "tp", "fp", "tn", "fn", "precision", "recall", "f1",
        "average_precision")


def calibrate_scores(spark: SparkSession, root: str) -> DataFrame:
    """The fraud rate that each score of each model version stands for, by its late-labelled predictions."""
    judged = _labelled(spark, root).where(~F.isnan("fraud_probability"))
    return calibrated_scores(judged.withColumn("fraud", F.col("Class") == 1), "model_version", "fraud_probability", "fraud")
