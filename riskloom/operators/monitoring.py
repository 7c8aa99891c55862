"""Monitoring over the prediction log and scraped gauges: counts, histograms, rates, alerts.

Histograms are single aggregations with one conditional count per bucket bound.  Alert rules
are gaps-and-islands over each (rule, instance) series: the previous sample comes from the
bucketed ordering helper, so one long series never lands in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from riskloom.functions.columns import utc_hour
from riskloom.operators.ordering import running_totals
from riskloom.session import materialize

# Score histogram bounds: 0.1 to 1.0 in steps of 0.1, written as decimals.
PROBABILITY_BOUNDS = ["0.1", "0.2", "0.3", "0.4", "0.5", "0.6", "0.7", "0.8", "0.9", "1.0"]
# Default latency bucket bounds in seconds.
LATENCY_BOUNDS = ["0.005", "0.01", "0.025", "0.05", "0.075", "0.1", "0.25", "0.5", "0.75", "1.0", "2.5", "5.0",
                  "7.5", "10.0"]

# Gauge alert rules: name, metric, comparison, limit, hold in seconds, severity.
GAUGE_RULES = [
    ("DataDriftDetected", "data_drift_score", "<", 0.05, 300, "warning"),
    ("ConceptDriftDetected", "concept_drift_score", ">", 0.1, 300, "critical"),
    ("ModelPerformanceDegraded", "model_f1_score", "<", 0.5, 600, "critical"),
]
RATIO_RULE = ("HighFraudPredictionRatio", 300, "warning")
SAMPLE_GAP_SECONDS = 45
REPEAT_SECONDS = 12 * 3600


def cumulative_histogram(df: DataFrame, value: str, bounds: Sequence[str]) -> DataFrame:
    """One row per bound (and '+Inf'): le, count of values <= bound, total_count, total_sum."""
    v = F.col(value)
    aggs = [F.count_if(v <= F.lit(float(b))).alias(f"b{i}") for i, b in enumerate(bounds)]
    agg = df.where(v.isNotNull()).agg(*aggs, F.count(F.lit(1)).alias("total_count"), F.sum(v).alias("total_sum"))
    rows = F.array(*[F.struct(F.lit(b).alias("le"), F.col(f"b{i}").alias("count")) for i, b in enumerate(bounds)],
                   F.struct(F.lit("+Inf").alias("le"), F.col("total_count").alias("count")))
    return agg.select(F.inline(rows), "total_count", F.coalesce("total_sum", F.lit(0.0)).alias("total_sum")).select(
        "le", F.col("count").cast("long"), F.col("total_count").cast("long"), F.col("total_sum").cast("double"))


def hourly_counts(df: DataFrame, ts: str = "prediction_time", label: str = "prediction") -> DataFrame:
    """Rows per (hour, class) for every hour with rows and both classes, with running totals per class."""
    hourly = df.withColumn("hour", utc_hour(ts))
    counts = hourly.groupBy("hour", label).agg(F.count(F.lit(1)).alias("count"))
    hours = counts.select("hour").distinct()
    classes = df.sparkSession.createDataFrame([(0,), (1,)], f"{label} int")
    grid = hours.crossJoin(F.broadcast(classes))
    full = grid.join(counts, ["hour", label], "left").withColumn("count", F.coalesce("count", F.lit(0)).cast("long"))
    # One row per hour and class: the window runs over the hourly summary, not over log rows.
    w = Window.partitionBy(label).orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    return full.withColumn("cumulative", F.sum("count").over(w).cast("long")).select("hour", label, "count",
                                                                                      "cumulative")


def sliding_rate(df: DataFrame, ts: str, value: str, bounds: Sequence[str], window_s: int = 300,
                 step_s: int = 60) -> DataFrame:
    """Per whole step t and bound: rows with ts in (t - window, t] and value <= bound, divided by window."""
    us = F.unix_micros(F.col(ts))
    step = step_s * 1_000_000
    first = F.ceil(us / F.lit(step)).cast("long") * F.lit(step)
    n = window_s // step_s
    ticks = F.sequence(first, first + F.lit((n - 1) * step), F.lit(step))
    ex = df.where(F.col(value).isNotNull()).select(F.explode(ticks).alias("_t"), F.col(value))
    # A tick exactly window seconds after a row is outside (t - window, t]; the sequence already stops before it.
    aggs = [F.count_if(F.col(value) <= F.lit(float(b))).alias(f"b{i}") for i, b in enumerate(bounds)]
    g = ex.groupBy("_t").agg(*aggs, F.count(F.lit(1)).alias("binf"))
    rows = F.array(*[F.struct(F.lit(b).alias("le"), F.col(f"b{i}").alias("c")) for i, b in enumerate(bounds)],
                   F.struct(F.lit("+Inf").alias("le"), F.col("binf").alias("c")))
    return g.select(F.timestamp_micros("_t").alias("t"), F.inline(rows)).select(
        "t", "le", (F.col("c") / F.lit(float(window_s))).alias("rate"))


def gauge_band(metric: Column, value: Column) -> Column:
    """Dashboard colour band of a gauge value."""
    return (F.when(metric == "data_drift_score",
                   F.when(value < 0.05, "green").when(value < 0.1, "yellow").otherwise("red"))
            .when(metric == "concept_drift_score", F.when(value < 0.1, "green").otherwise("red"))
            .when(metric == "model_precision",
                  F.when(value < 0.001, "green").when(value < 0.01, "yellow").otherwise("red"))
            .when(metric == "model_recall", F.when(value < 0.5, "red").when(value < 0.8, "yellow").otherwise("green"))
            .when(metric == "model_f1_score", F.lit("green")))


def latest_gauges(gauges: DataFrame) -> DataFrame:
    """Latest non-null, non-NaN value per (instance, metric, label), with its band."""
    ok = gauges.where(F.col("value").isNotNull() & ~F.isnan("value"))
    last = ok.groupBy("instance", "metric", "label").agg(F.max_by(F.struct("ts", "value"), "ts").alias("s"))
    return last.select("instance", "metric", "label", F.col("s.ts").alias("ts"), F.col("s.value").alias("value"),
                       gauge_band(F.col("metric"), F.col("s.value")).alias("band"))


def rule_samples(gauges: DataFrame) -> DataFrame:
    """(alertname, severity, hold_s, instance, ts, is_true) for every rule sample, duplicates once."""
    g = gauges.select("instance", "metric", "label", "ts", "value").dropDuplicates(["instance", "metric", "label", "ts"])
    ok = F.col("value").isNotNull() & ~F.isnan("value")
    parts = []
    for name, metric, op, limit, hold, sev in GAUGE_RULES:
        cond = (F.col("value") < limit) if op == "<" else (F.col("value") > limit)
        parts.append(g.where(F.col("metric") == metric).select(
            F.lit(name).alias("alertname"), F.lit(sev).alias("severity"), F.lit(hold).alias("hold_s"), "instance",
            "ts", F.coalesce(ok & cond, F.lit(False)).alias("is_true")))
    name, hold, sev = RATIO_RULE
    fr = g.where(F.col("metric") == "fraud_predictions_total")
    one = fr.where(F.col("label") == "prediction=1").select("instance", "ts", F.col("value").alias("v1"))
    zero = fr.where(F.col("label") == "prediction=0").select("instance", "ts", F.col("value").alias("v0"))
    both = one.join(zero, ["instance", "ts"], "full")
    good = F.col("v1").isNotNull() & ~F.isnan("v1") & F.col("v0").isNotNull() & ~F.isnan("v0")
    parts.append(both.select(F.lit(name).alias("alertname"), F.lit(sev).alias("severity"), F.lit(hold).alias("hold_s"),
                             "instance", "ts", F.coalesce(good & (F.col("v1") > F.col("v0")), F.lit(False)).alias("is_true")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def firing_runs(samples: DataFrame, group: Sequence[str], ts: str = "ts", max_gap_s: int = SAMPLE_GAP_SECONDS,
                hold: str = "hold_s") -> DataFrame:
    """Runs of true samples (each within ``max_gap_s`` of the previous sample, which must be true) that hold.

    ``hold`` names a column holding the hold time in seconds.  Returns group columns with
    pending_at, firing_at and last_true_at per firing run.
    """
    group = list(group)
    prev = running_totals(materialize(samples, "rule-samples"), [ts], group_by=group,
                          previous={"_prev_ts": ts, "_prev_true": "is_true"})
    gap_ok = (F.unix_micros(F.col(ts)) - F.unix_micros(F.col("_prev_ts"))) <= max_gap_s * 1_000_000
    start = F.col("is_true") & ~(F.coalesce(F.col("_prev_true"), F.lit(False)) & F.coalesce(gap_ok, F.lit(False)))
    flagged = prev.where(F.col("is_true")).withColumn("_start", start.cast("long"))
    flagged = materialize(flagged, "true-samples")
    runs = running_totals(flagged, [ts], {"_run": "_start"}, group_by=group)
    runs = materialize(runs, "sample-runs")
    per = runs.groupBy(*group, "_run").agg(F.min(ts).alias("pending_at"), F.max(ts).alias("last_true_at"),
                                            F.first(hold).alias("_hold"))
    per = per.withColumn("_hold_us", F.col("_hold").cast("long") * 1_000_000)
    fired = per.where(F.unix_micros("last_true_at") - F.unix_micros("pending_at") >= F.col("_hold_us"))
    # firing_at: the first sample of the run at or after pending_at + hold.
    firsts = runs.join(fired.select(*group, "_run", "pending_at", "_hold_us"), [*group, "_run"], "inner").where(
        F.unix_micros(ts) - F.unix_micros("pending_at") >= F.col("_hold_us")).groupBy(*group, "_run").agg(
        F.min(ts).alias("firing_at"))
    return fired.join(firsts, [*group, "_run"], "inner").select(*group, "pending_at", "firing_at", "last_true_at")


def alert_rules(gauges: DataFrame) -> DataFrame:
    """Every firing episode of the gauge rules per instance."""
    s = rule_samples(gauges)
    runs = firing_runs(s, ["alertname", "instance", "severity", "hold_s"])
    return runs.select("alertname", "instance", "severity", "pending_at", "firing_at", "last_true_at")


def alert_digest(alerts: DataFrame, inhibit_keys: Sequence[str] = ("alertname", "instance"),
                 repeat_s: int = REPEAT_SECONDS) -> DataFrame:
    """Notifications per alert name: at each merged active period's start, then every ``repeat_s``.

    Warning runs overlapping a critical run with the same ``inhibit_keys`` are dropped.
    """
    a = alerts.select("alertname", "instance", "severity", F.col("firing_at").alias("s"),
                      F.col("last_true_at").alias("e"))
    crit = a.where(F.col("severity") == "critical").select(*inhibit_keys, F.col("s").alias("cs"), F.col("e").alias("ce"))
    warn = a.where(F.col("severity") == "warning")
    keys = list(inhibit_keys)
    cond = [F.col(f"w.{k}") == F.col(f"c.{k}") for k in keys] + [F.col("w.s") <= F.col("c.ce"), F.col("c.cs") <= F.col("w.e")]
    warn_kept = warn.alias("w").join(crit.alias("c"), cond, "left_anti")
    kept = a.where(F.col("severity") != "warning").unionByName(warn_kept)
    # Merge overlapping or touching intervals per alert name (the interval list is small: one row per episode).
    w = Window.partitionBy("alertname").orderBy("s", "e")
    m = kept.withColumn("_prev_end", F.max("e").over(w.rowsBetween(Window.unboundedPreceding, -1)))
    m = m.withColumn("_new", F.when(F.col("_prev_end").isNull() | (F.col("s") > F.col("_prev_end")), 1).otherwise(0))
    m = m.withColumn("_period", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    periods = m.groupBy("alertname", "_period").agg(F.min("s").alias("ps"), F.max("e").alias("pe"),
                                                    F.first("severity").alias("severity"))
    step = repeat_s * 1_000_000
    n = F.floor((F.unix_micros("pe") - F.unix_micros("ps")) / F.lit(step)).cast("int")
    notes = periods.select("alertname", "severity", "_period", F.explode(F.sequence(F.lit(0), n)).alias("k"), "ps")
    notes = notes.withColumn("notify_at", F.timestamp_micros(F.unix_micros("ps") + F.col("k").cast("long") * step))
    active = kept.select("alertname", "instance", "s", "e")
    j = notes.alias("n").join(active.alias("a"), (F.col("n.alertname") == F.col("a.alertname"))
                              & (F.col("a.s") <= F.col("n.notify_at")) & (F.col("n.notify_at") <= F.col("a.e")))
    return j.groupBy("n.alertname", "n.severity", "n.notify_at").agg(
        F.array_sort(F.collect_set("a.instance")).alias("instances")).select(
        "alertname", "severity", "notify_at", "instances")


def latency_alerts(log: DataFrame, limit: float = 1.0, hold_s: int = 120, tick_s: int = 30) -> DataFrame:
    """Runs of consecutive 30-second ticks whose mean latency exceeds ``limit`` for ``hold_s``."""
    us = F.unix_micros("prediction_time")
    tick = F.floor(us / F.lit(tick_s * 1_000_000)).cast("long")
    ticks = log.where(F.col("inference_time").isNotNull()).groupBy(tick.alias("_tick")).agg(
        F.avg("inference_time").alias("mean_latency"))
    hot = ticks.where(F.col("mean_latency") > limit)
    # Consecutive ticks share tick - rank; the tick summary has one row per 30 s of log time.
    ranked = running_totals(hot, ["_tick"], {"_rank": F.lit(1).cast("long")})
    runs = ranked.withColumn("_island", F.col("_tick") - F.col("_rank")).groupBy("_island").agg(
        F.min("_tick").alias("t0"), F.max("_tick").alias("t1"), F.max("mean_latency").alias("max_mean_latency"))
    fired = runs.where((F.col("t1") - F.col("t0")) * tick_s >= hold_s)
    sec = F.lit(tick_s * 1_000_000)
    return fired.select(F.timestamp_micros(F.col("t0") * sec).alias("pending_at"),
                        F.timestamp_micros(F.col("t0") * sec + F.lit(hold_s * 1_000_000)).alias("firing_at"),
                        F.timestamp_micros(F.col("t1") * sec).alias("last_true_at"), "max_mean_latency",
                        F.lit("warning").alias("severity"))
