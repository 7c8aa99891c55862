"""Monitoring jobs over the prediction log, the gauge samples and the runs table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, functions as F

from riskloom.operators import monitoring as M
from riskloom.operators import runs as R
from riskloom.session import materialize, work_dir
from riskloom.sources.tables import read_table

log = logging.getLogger(__name__)


def prediction_counts(spark: SparkSession, root: str) -> DataFrame:
    """Predictions per hour and class, with running totals per class."""
    return M.hourly_counts(read_table(spark, root, "score_log"))


PREDICTION_COUNTS_SQL = (
    "WITH h AS (SELECT DISTINCT date_trunc('hour', prediction_time) AS hour FROM score_log), "
    "g AS (SELECT hour, p AS prediction FROM h, (SELECT 0 AS p UNION ALL SELECT 1)), "
    "c AS (SELECT date_trunc('hour', prediction_time) AS hour, prediction, count(*) AS n FROM score_log GROUP BY 1, 2) "
    "SELECT g.hour, g.prediction, coalesce(c.n, 0)::BIGINT AS count, "
    "(sum(coalesce(c.n, 0)) OVER (PARTITION BY g.prediction ORDER BY g.hour))::BIGINT AS cumulative "
    "FROM g LEFT JOIN c USING (hour, prediction)")


def _hist_sql(value: str, bounds: list[str], where: str = "") -> str:
    parts = [f"SELECT '{b}' AS le, count(*) FILTER (WHERE {value} <= {b}e0)::BIGINT AS count FROM score_log {where}"
             for b in bounds]
    parts.append(f"SELECT '+Inf', count(*)::BIGINT FROM score_log {where}")
    return (f"SELECT le, count, (SELECT count(*) FROM score_log {where})::BIGINT AS total_count, "
            f"(SELECT coalesce(sum({value}), 0.0) FROM score_log {where})::DOUBLE AS total_sum FROM ("
            + " UNION ALL ".join(parts) + ")")


def probability_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative histogram of logged scores in ten buckets of 0.1, with count and sum."""
    return M.cumulative_histogram(read_table(spark, root, "score_log"), "fraud_probability", M.PROBABILITY_BOUNDS)


PROBABILITY_HISTOGRAM_SQL = _hist_sql("fraud_probability", M.PROBABILITY_BOUNDS,
                                      "WHERE fraud_probability IS NOT NULL")


def latency_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative histogram of scoring latency with the standard bucket bounds."""
    return M.cumulative_histogram(read_table(spark, root, "score_log"), "inference_time", M.LATENCY_BOUNDS)


LATENCY_HISTOGRAM_SQL = _hist_sql("inference_time", M.LATENCY_BOUNDS, "WHERE inference_time IS NOT NULL")


def latency_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per-second rate of observations per latency bucket over a sliding five-minute window, every minute."""
    return M.sliding_rate(read_table(spark, root, "score_log"), "prediction_time", "inference_time", M.LATENCY_BOUNDS)


_BOUNDS_SQL = " UNION ALL ".join(f"SELECT '{b}' AS le, {b}e0 AS b" for b in M.LATENCY_BOUNDS) + \
    " UNION ALL SELECT '+Inf', 'inf'::DOUBLE"
LATENCY_RATE_SQL = (
    "WITH r AS (SELECT epoch_us(prediction_time) AS us, inference_time AS v FROM score_log WHERE inference_time IS NOT NULL), "
    "t AS (SELECT DISTINCT ((us + 59999999) // 60000000 + k) * 60000000 AS tus FROM r, range(5) AS g(k)), "
    f"b AS ({_BOUNDS_SQL}) "
    "SELECT make_timestamptz(t.tus) AS t, b.le, (SELECT count(*) FROM r WHERE r.us > t.tus - 300000000 AND r.us <= t.tus "
    "AND r.v <= b.b) / 300.0 AS rate FROM t, b")


def latest_gauges(spark: SparkSession, root: str) -> DataFrame:
    """Latest value of every gauge and counter per instance, with its colour band."""
    return M.latest_gauges(read_table(spark, root, "gauge_samples"))


LATEST_GAUGES_SQL = (
    "SELECT instance, metric, label, ts, value, CASE "
    "WHEN metric = 'data_drift_score' THEN CASE WHEN value < 0.05 THEN 'green' WHEN value < 0.1 THEN 'yellow' ELSE 'red' END "
    "WHEN metric = 'concept_drift_score' THEN CASE WHEN value < 0.1 THEN 'green' ELSE 'red' END "
    "WHEN metric = 'model_precision' THEN CASE WHEN value < 0.001 THEN 'green' WHEN value < 0.01 THEN 'yellow' ELSE 'red' END "
    "WHEN metric = 'model_recall' THEN CASE WHEN value < 0.5 THEN 'red' WHEN value < 0.8 THEN 'yellow' ELSE 'green' END "
    "WHEN metric = 'model_f1_score' THEN 'green' END AS band FROM ("
    "SELECT instance, metric, label, ts, value, row_number() OVER (PARTITION BY instance, metric, label ORDER BY ts DESC) AS rn "
    "FROM gauge_samples WHERE value IS NOT NULL AND lower(CAST(value AS VARCHAR)) <> 'nan') WHERE rn = 1")


def alert_rules(spark: SparkSession, root: str) -> DataFrame:
    """Every episode of the four gauge alert rules that held long enough to fire, per instance."""
    return M.alert_rules(read_table(spark, root, "gauge_samples"))


_OK = "(value IS NOT NULL AND lower(CAST(value AS VARCHAR)) <> 'nan')"
_G = "(SELECT DISTINCT ON (instance, metric, label, ts) * FROM gauge_samples)"
_SAMPLES = " UNION ALL ".join(
    f"SELECT '{n}' AS alertname, '{sev}' AS severity, {hold} AS hold_s, instance, ts, coalesce({_OK} AND value {op} {lim}, false) "
    f"AS t FROM {_G} WHERE metric = '{m}'" for n, m, op, lim, hold, sev in M.GAUGE_RULES) + (
    " UNION ALL SELECT 'HighFraudPredictionRatio', 'warning', 300, instance, ts, coalesce(v1 > v0, false) FROM ("
    f"SELECT coalesce(a.instance, b.instance) AS instance, coalesce(a.ts, b.ts) AS ts, a.v AS v1, b.v AS v0 FROM "
    f"(SELECT instance, ts, CASE WHEN {_OK} THEN value END AS v FROM {_G} WHERE metric = 'fraud_predictions_total' "
    "AND label = 'prediction=1') a FULL JOIN "
    f"(SELECT instance, ts, CASE WHEN {_OK} THEN value END AS v FROM {_G} WHERE metric = 'fraud_predictions_total' "
    "AND label = 'prediction=0') b ON a.instance = b.instance AND a.ts = b.ts)")
ALERT_RULES_SQL = (
    f"WITH s AS ({_SAMPLES}), l AS (SELECT *, lag(t) OVER w AS pt, lag(ts) OVER w AS pts FROM s "
    "WINDOW w AS (PARTITION BY alertname, instance ORDER BY ts)), "
    "f AS (SELECT *, sum(CASE WHEN coalesce(pt, false) AND epoch_us(ts) - epoch_us(pts) <= 45000000 THEN 0 ELSE 1 END) "
    "OVER (PARTITION BY alertname, instance ORDER BY ts) AS run FROM l WHERE t), "
    "r AS (SELECT alertname, instance, severity, run, min(ts) AS pending_at, max(ts) AS last_true_at, "
    "min(ts) FILTER (WHERE epoch_us(ts) - epoch_us(p0) >= hold_s * 1000000) AS firing_at FROM "
    "(SELECT *, min(ts) OVER (PARTITION BY alertname, instance, run) AS p0 FROM f) GROUP BY ALL) "
    "SELECT alertname, instance, severity, pending_at, firing_at, last_true_at FROM r WHERE firing_at IS NOT NULL")


def alert_digest(spark: SparkSession, root: str) -> DataFrame:
    """Notifications grouped by alert name, repeated every 12 hours while active."""
    return M.alert_digest(M.alert_rules(read_table(spark, root, "gauge_samples")))


def latency_alerts(spark: SparkSession, root: str) -> DataFrame:
    """High-latency alerts: mean latency per 30-second tick above 1 s for 2 minutes."""
    return M.latency_alerts(read_table(spark, root, "score_log"))


LATENCY_ALERTS_SQL = (
    "WITH t AS (SELECT epoch_us(prediction_time) // 30000000 AS tick, avg(inference_time) AS m FROM score_log "
    "WHERE inference_time IS NOT NULL GROUP BY 1), h AS (SELECT *, tick - row_number() OVER (ORDER BY tick) AS isl "
    "FROM t WHERE m > 1.0), r AS (SELECT min(tick) AS t0, max(tick) AS t1, max(m) AS mx FROM h GROUP BY isl) "
    "SELECT make_timestamptz(t0 * 30000000) AS pending_at, make_timestamptz(t0 * 30000000 + 120000000) AS firing_at, "
    "make_timestamptz(t1 * 30000000) AS last_true_at, mx AS max_mean_latency, 'warning' AS severity FROM r "
    "WHERE (t1 - t0) * 30 >= 120")


def best_run(spark: SparkSession, root: str) -> DataFrame:
    """The finished run with the highest test AUPRC, from the project's experiment or Default."""
    best = R.best_run(read_table(spark, root, "model_runs"))
    if best.isEmpty():
        log.warning("no finished run to choose from")
    return best


BEST_RUN_SQL = (
    "SELECT run_id, experiment, auprc, f1, threshold FROM model_runs WHERE status = 'FINISHED' AND experiment = "
    "(CASE WHEN EXISTS (SELECT 1 FROM model_runs WHERE experiment = 'fraud_detection') THEN 'fraud_detection' "
    "ELSE 'Default' END) ORDER BY auprc DESC NULLS LAST, run_id LIMIT 1")


def compare_models(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each retrained model against the serving champion by test F1 and AUPRC.

    Every promotion is recorded in ``out`` with the run that it replaced.
    """
    compared = materialize(R.compare_models(read_table(spark, root, "model_runs")), "compared-models")
    promoted = compared.where("promoted").select("run_id", F.col("champion_run_id").alias("replaced_run_id"))
    promoted.write.parquet(out or work_dir(spark, "promotions"))
    return compared


def retrain_gate(spark: SparkSession, root: str) -> DataFrame:
    """Retrain decision for each drift alert: cooldown, insufficient data, or retrain."""
    return R.retrain_gate(read_table(spark, root, "gauge_samples"), read_table(spark, root, "model_runs"))
