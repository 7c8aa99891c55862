"""Monitoring jobs against their reference SQL, plus brute-force checks of the sequential rules."""

import pandas as pd
import pytest

from riskloom.plans import monitoring_jobs as M
from tests.conftest import duck, frames_equal, spark_pdf

CASES = [
    (M.prediction_counts, M.PREDICTION_COUNTS_SQL, ["hour", "prediction"]),
    (M.probability_histogram, M.PROBABILITY_HISTOGRAM_SQL, ["le"]),
    (M.latency_histogram, M.LATENCY_HISTOGRAM_SQL, ["le"]),
    (M.latency_rate, M.LATENCY_RATE_SQL, ["t", "le"]),
    (M.latest_gauges, M.LATEST_GAUGES_SQL, ["instance", "metric", "label"]),
    (M.alert_rules, M.ALERT_RULES_SQL, ["alertname", "instance", "pending_at"]),
    (M.latency_alerts, M.LATENCY_ALERTS_SQL, ["pending_at"]),
    (M.best_run, M.BEST_RUN_SQL, None),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql, key):
    root = request.getfixturevalue(which)
    frames_equal(spark_pdf(job(spark, root)), duck(root, sql), key)


def _compare_brute(runs: pd.DataFrame) -> pd.DataFrame:
    r = runs[(runs.status == "FINISHED") & runs.f1.notna()].sort_values(["end_time", "run_id"])
    out, champ = [], None
    for row in r.itertuples():
        if row.run_kind == "train":
            champ = row
            continue
        if champ is None or row.run_kind != "retrain":
            continue
        d = row.f1 - champ.f1
        a = (0.0 if pd.isna(row.auprc) else row.auprc) - (0.0 if pd.isna(champ.auprc) else champ.auprc)
        out.append((row.run_id, champ.run_id, d, a, d > 0))
        if d > 0:
            champ = row
    return pd.DataFrame(out, columns=["run_id", "champion_run_id", "f1_delta", "auprc_delta", "promoted"])


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_compare_models_brute_force(spark, request, which):
    root = request.getfixturevalue(which)
    runs = pd.read_parquet(f"{root}/model_runs.parquet")
    frames_equal(spark_pdf(M.compare_models(spark, root)), _compare_brute(runs), ["run_id"])


def _gate_brute(g: pd.DataFrame, runs: pd.DataFrame) -> pd.DataFrame:
    al = g[(g.metric == "drift_alert_triggered") & (g.value == 1)][["instance", "ts"]].drop_duplicates()
    rows = g[g.metric == "data_total_rows"].groupby(["instance", "ts"]).value.max()
    ends = runs[(runs.run_kind == "retrain") & (runs.status == "FINISHED")].end_time.dropna().sort_values()
    out, decided = [], []
    for a in al.sort_values(["ts", "instance"]).itertuples():
        n = rows.get((a.instance, a.ts), 0.0)
        n = 0.0 if pd.isna(n) else n
        cands = [e for e in ends if e <= a.ts] + decided
        last = max(cands) if cands else None
        hours = None if last is None else (a.ts - last).total_seconds() / 3600
        d = "cooldown" if hours is not None and hours < 24 else ("insufficient_data" if n < 1000 else "retrain")
        if d == "retrain":
            decided.append(a.ts)
        out.append((a.instance, a.ts, float(n), hours, d))
    return pd.DataFrame(out, columns=["instance", "ts", "rows", "hours_since_last", "decision"])


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_retrain_gate_brute_force(spark, request, which):
    root = request.getfixturevalue(which)
    g = pd.read_parquet(f"{root}/gauge_samples.parquet")
    runs = pd.read_parquet(f"{root}/model_runs.parquet")
    frames_equal(spark_pdf(M.retrain_gate(spark, root)), _gate_brute(g, runs), ["instance", "ts"], abs_=1e-6)
