"""Drift jobs: the training period against the stream period, and the live log against training."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from riskloom.functions.columns import utc_day
from riskloom.operators import drift as D
from riskloom.operators.features import amount_stats, apply_amount_features, add_time_features
from riskloom.plans.common import labelled_log, train_and_stream
from riskloom.plans.sql_text import LABELED_LOG_SQL, STREAM_SQL, TRAIN_SQL, ks_pvalue_sql, ks_sql, psi_sql
from riskloom.plans.history import ENGINEER_FEATURES_SQL
from riskloom.schemas import FEATURE_COLUMNS, KEY_DRIFT_COLUMNS, V_COLUMNS
from riskloom.session import materialize, work_dir
from riskloom.sources.tables import read_table, write_report

DRIFT_COLUMNS = V_COLUMNS + ["Amount"]


def psi(spark: SparkSession, root: str) -> DataFrame:
    """PSI and status of V1..V28 and Amount, training period against stream period."""
    ref, cur = train_and_stream(spark, root)
    return D.psi_table(ref, cur, DRIFT_COLUMNS)


PSI_SQL = " UNION ALL ".join(f"SELECT * FROM ({psi_sql(c, TRAIN_SQL, STREAM_SQL)})" for c in DRIFT_COLUMNS)


def split_drift_psi(spark: SparkSession, root: str) -> DataFrame:
    """PSI and status of the five key columns between the first 80% and the last 20%."""
    ref, cur = train_and_stream(spark, root)
    return D.psi_table(ref, cur, KEY_DRIFT_COLUMNS).select(F.col("column_name").alias("feature"), "psi", "status")


SPLIT_DRIFT_PSI_SQL = " UNION ALL ".join(
    f"SELECT column_name AS feature, psi, status FROM ({psi_sql(c, TRAIN_SQL, STREAM_SQL)})" for c in KEY_DRIFT_COLUMNS)


def ks_test(spark: SparkSession, root: str) -> DataFrame:
    """KS statistic and p-value of V1..V28 and Amount, training period against stream period."""
    ref, cur = train_and_stream(spark, root)
    return D.ks_table(ref, cur, DRIFT_COLUMNS).select("column_name", "ks_statistic", "p_value")


KS_TEST_SQL = " UNION ALL ".join(f"SELECT * FROM ({ks_sql(c, TRAIN_SQL, STREAM_SQL)})" for c in DRIFT_COLUMNS)


def featurised_parts(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(train, stream, stats): both parts with the 34 features, statistics fitted on train.

    Time gaps come from the whole cleaned table in time order, before the split.
    """
    ref, cur = train_and_stream(spark, root)
    stats = amount_stats(ref)
    whole = add_time_features(ref.unionByName(cur).drop("position"))
    feats = materialize(apply_amount_features(materialize(whole, "time-gaps"), stats), "featurised")
    return feats.where(F.col("part") == "train"), feats.where(F.col("part") == "stream"), stats


def drift_score(spark: SparkSession, root: str) -> DataFrame:
    """Mean KS p-value over the 34 model features; low means drift."""
    ref, cur, _ = featurised_parts(spark, root)
    return D.drift_score(D.ks_table(ref, cur, FEATURE_COLUMNS))


_FEAT_PARTS_SQL = (f"SELECT e.*, s.part, s.Amount FROM ({ENGINEER_FEATURES_SQL}) e JOIN ({TRAIN_SQL} UNION ALL "
                   f"{STREAM_SQL}) s USING (txn_id)")
_FEAT_TRAIN = f"SELECT * FROM ({_FEAT_PARTS_SQL}) WHERE part = 'train'"
_FEAT_STREAM = f"SELECT * FROM ({_FEAT_PARTS_SQL}) WHERE part = 'stream'"
_FEATURE_KS = " UNION ALL ".join(f"SELECT * FROM ({ks_sql(c, _FEAT_TRAIN, _FEAT_STREAM)})" for c in FEATURE_COLUMNS)
DRIFT_SCORE_SQL = (f"SELECT coalesce(avg(p_value), 1.0) AS drift_score, count(p_value)::INTEGER AS n_columns "
                   f"FROM ({_FEATURE_KS})")


def data_drift(spark: SparkSession, root: str) -> DataFrame:
    """Drift verdict from the worst key-column PSI and the drift score."""
    ref, cur, _ = featurised_parts(spark, root)
    p = D.psi_table(ref, cur, KEY_DRIFT_COLUMNS)
    k = D.ks_table(ref, cur, FEATURE_COLUMNS)
    return D.data_drift(p, k, KEY_DRIFT_COLUMNS)


_KEY_PSI = " UNION ALL ".join(
    f"SELECT {i} AS ord, * FROM ({psi_sql(c, _FEAT_TRAIN, _FEAT_STREAM)})" for i, c in enumerate(KEY_DRIFT_COLUMNS))
DATA_DRIFT_SQL = (
    f"WITH p AS ({_KEY_PSI}), s AS ({DRIFT_SCORE_SQL}), "
    "w AS (SELECT coalesce(max(psi) FILTER (WHERE psi > 0), 0.0) AS max_psi, "
    "arg_min(column_name, (-psi, ord)) FILTER (WHERE psi > 0) AS max_psi_column FROM p) "
    "SELECT (drift_score < 0.05 OR max_psi > 0.1) AS drift_detected, drift_score, max_psi, max_psi_column, "
    "0.05 AS threshold FROM s, w")


def concept_drift_labeled(spark: SparkSession, root: str) -> DataFrame:
    """Precision, recall and F1 of scores above 0.5 on late-labelled predictions; drift when F1 < 0.5."""
    return D.concept_drift_labeled(labelled_log(spark, root))


def _rates_sql(tp: str, fp: str, fn: str) -> str:
    p = f"(CASE WHEN {tp} + {fp} = 0 THEN 0.0 ELSE {tp}::DOUBLE / ({tp} + {fp}) END)"
    r = f"(CASE WHEN {tp} + {fn} = 0 THEN 0.0 ELSE {tp}::DOUBLE / ({tp} + {fn}) END)"
    f1 = f"(CASE WHEN {p} + {r} = 0 THEN 0.0 ELSE 2 * {p} * {r} / ({p} + {r}) END)"
    return f"{p} AS precision, {r} AS recall, {f1} AS f1"


CONCEPT_DRIFT_LABELED_SQL = (
    "SELECT precision, recall, f1, f1 < 0.5 AS concept_drift_detected FROM (SELECT "
    + _rates_sql("tp", "fp", "fn") + " FROM (SELECT count(*) FILTER (WHERE Class = 1 AND fraud_probability > 0.5) AS tp, "
    "count(*) FILTER (WHERE Class = 0 AND fraud_probability > 0.5) AS fp, "
    "count(*) FILTER (WHERE Class = 1 AND NOT fraud_probability > 0.5) AS fn "
    f"FROM ({LABELED_LOG_SQL}) WHERE Class IS NOT NULL))")


def concept_drift_unlabeled(spark: SparkSession, root: str) -> DataFrame:
    """KS distance between the earlier and the later half of logged scores; drift above 0.1."""
    from riskloom.operators.ordering import with_position
    log = read_table(spark, root, "score_log")
    n = log.count()
    pos = with_position(log.select("pred_id", "prediction_time", "fraud_probability"), ["prediction_time", "pred_id"])
    half = n // 2
    return D.score_ks(pos.where(F.col("position") < half), pos.where(F.col("position") >= half))


_LOG_POS = "SELECT *, row_number() OVER (ORDER BY prediction_time, pred_id) - 1 AS pos, count(*) OVER () AS n FROM score_log"
CONCEPT_DRIFT_UNLABELED_SQL = (
    "SELECT ks_statistic, p_value AS ks_pvalue, ks_statistic > 0.1 AS concept_drift_detected FROM ("
    + ks_sql("fraud_probability", f"SELECT * FROM ({_LOG_POS}) WHERE pos < n // 2",
             f"SELECT * FROM ({_LOG_POS}) WHERE pos >= n // 2") + ")")


def log_features(log: DataFrame, stats: DataFrame) -> DataFrame:
    """The 34 features of prediction-log rows: reference statistics, gaps in (Time, pred_id) order."""
    return apply_amount_features(add_time_features(log, ("Time", "pred_id")), stats)


REPORT_COLUMNS = ["status", "drift_detected", "drift_score", "max_psi", "max_psi_column", "precision", "recall", "f1",
                  "concept_drift_detected", "score_mean", "score_std", "score_fraud_ratio", "alert_triggered"]


def drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Full report of the live log against the training period, saved as JSON with a detail table."""
    ref, _, stats = featurised_parts(spark, root)
    log = read_table(spark, root, "score_log")
    out = work_dir(spark, "drift_report")
    if log.limit(1).count() == 0:
        report = spark.createDataFrame([("no_data",) + (None,) * 12],
                                       "status string, drift_detected boolean, drift_score double, max_psi double, "
                                       "max_psi_column string, precision double, recall double, f1 double, "
                                       "concept_drift_detected boolean, score_mean double, score_std double, "
                                       "score_fraud_ratio double, alert_triggered boolean")
    else:
        cur = materialize(log_features(log, stats), "log-features")
        p = D.psi_table(ref, cur, KEY_DRIFT_COLUMNS)
        k = D.ks_table(ref, cur, FEATURE_COLUMNS)
        p, k = materialize(p, "psi"), materialize(k, "ks")
        dd = D.data_drift(p, k, KEY_DRIFT_COLUMNS)
        cd = D.concept_drift_labeled(labelled_log(spark, root))
        sd = log.agg(F.avg("fraud_probability").alias("score_mean"),
                     F.stddev_pop("fraud_probability").alias("score_std"),
                     F.avg((F.col("fraud_probability") > 0.5).cast("double")).alias("score_fraud_ratio"))
        report = dd.crossJoin(cd).crossJoin(sd).select(
            F.lit("ok").alias("status"), "drift_detected", "drift_score", "max_psi", "max_psi_column", "precision",
            "recall", "f1", "concept_drift_detected", "score_mean", "score_std", "score_fraud_ratio",
            (F.col("drift_detected") | F.col("concept_drift_detected")).alias("alert_triggered"))
        detail = p.select("column_name", "psi", "status").join(
            k.select("column_name", "ks_statistic", "p_value"), "column_name", "full")
        detail.write.parquet(f"{out}/detail")
    stamp = _dt.datetime.now(_dt.timezone.utc)
    return write_report(report.withColumn("timestamp", F.lit(stamp)), f"{out}/report").select(*REPORT_COLUMNS)


def daily_drift_scan(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day of the prediction log: PSI and KS of the five key columns against training."""
    ref, _ = train_and_stream(spark, root)
    log = read_table(spark, root, "score_log").withColumn("day", utc_day("prediction_time"))
    p = D.psi_table(ref, log, KEY_DRIFT_COLUMNS, group_by=["day"])
    k = D.ks_table(ref, log, KEY_DRIFT_COLUMNS, group_by=["day"])
    rows = log.groupBy("day").agg(F.count(F.lit(1)).alias("rows"))
    return (p.join(k.select("day", "column_name", "ks_statistic", "p_value"), ["day", "column_name"], "full")
            .join(rows, "day", "inner")
            .select("day", F.col("column_name").alias("feature"), "rows", "psi", "status", "ks_statistic", "p_value"))


def feature_drift_by_model_version(spark: SparkSession, root: str) -> DataFrame:
    """PSI and KS of the live inputs of each serving model version against the rows it was trained on."""
    return D.drift_by_group(read_table(spark, root, "training_rows"), read_table(spark, root, "score_log"), DRIFT_COLUMNS, "model_version")


def _values_sql(table: str, r: int) -> str:
    names = ", ".join(DRIFT_COLUMNS)
    return (f"SELECT model_version, column_name, value, {r} AS r, {1 - r} AS c FROM (UNPIVOT (SELECT model_version, {names} FROM {table}) "
            f"ON {names} INTO NAME column_name VALUE value) WHERE NOT isnan(value)")


FEATURE_DRIFT_BY_MODEL_VERSION_SQL = (
    f"WITH s AS ({_values_sql('training_rows', 1)} UNION ALL {_values_sql('score_log', 0)}), "
    "g AS (SELECT model_version, unnest([" + ", ".join(f"'{c}'" for c in DRIFT_COLUMNS) + "]) AS column_name "
    "FROM (SELECT DISTINCT model_version FROM score_log)), "
    "b AS (SELECT model_version, column_name, min(value) AS lo, max(value) AS hi, sum(r) AS n, sum(c) AS m FROM s GROUP BY ALL), "
    "t AS (SELECT *, " + " + ".join(f"(value >= lo + {i} * ((hi - lo) / 10))::INTEGER" for i in range(1, 10)) + " AS bin FROM s JOIN b "
    "USING (model_version, column_name)), "
    "h AS (SELECT model_version, column_name, i, (coalesce(sum(r) FILTER (bin = i), 0) + 1) / (any_value(n) + 10) AS rs, "
    "(coalesce(sum(c) FILTER (bin = i), 0) + 1) / (any_value(m) + 10) AS cs FROM t, range(10) AS bins(i) GROUP BY ALL), "
    "p AS (SELECT model_version, column_name, sum((cs - rs) * ln(cs / rs)) AS psi FROM h GROUP BY ALL), "
    "f AS (SELECT model_version, column_name, sum(r) OVER w / n AS fr, sum(c) OVER w / m AS fc FROM t "
    "WINDOW w AS (PARTITION BY model_version, column_name ORDER BY value)), "
    "k AS (SELECT model_version, column_name, max(abs(fr - fc)) AS d FROM f GROUP BY ALL), "
    "a AS (SELECT g.*, CASE WHEN lo = hi THEN 0.0 ELSE psi END AS psi, lo = hi AS flat, d, coalesce(n, 0) AS n, coalesce(m, 0) AS m "
    "FROM g LEFT JOIN b USING (model_version, column_name) LEFT JOIN p USING (model_version, column_name) "
    "LEFT JOIN k USING (model_version, column_name)) "
    "SELECT model_version, column_name, CASE WHEN n > 0 AND m > 0 THEN psi END AS psi, CASE WHEN n = 0 OR m = 0 THEN 'no_data' "
    "WHEN flat THEN 'no_variation' WHEN psi > 0.25 THEN 'high_drift' WHEN psi > 0.1 THEN 'moderate_drift' "
    "WHEN psi > 0.05 THEN 'low_drift' ELSE 'stable' END AS status, CASE WHEN n > 0 AND m > 0 THEN d END AS ks_statistic, "
    f"CASE WHEN n > 0 AND m > 0 THEN {ks_pvalue_sql('d', 'n', 'm')} END AS p_value, n::BIGINT AS ref_count, m::BIGINT AS cur_count FROM a")
