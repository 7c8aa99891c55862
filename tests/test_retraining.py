"""Weekly backtests and whole retraining cycles, with small models on the test tables and on made-up rows."""

import datetime as dt
import threading

import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskloom.operators.registry import EVENT_SCHEMA, ModelRegistry
from riskloom.plans import retraining_jobs as R
from riskloom.plans.common import cleaned
from riskloom.plans.sql_text import CLEAN_SQL, LABELED_LOG_SQL, TRAIN_SQL
from riskloom.session import work_dir
from tests.conftest import duck, spark_pdf

SMALL = {"n_trees": 2, "max_depth": 3}
NOW = dt.datetime(2026, 4, 1, 12)


def test_later_weeks_change_nothing_before_them(spark, sf001, monkeypatch):
    # The models of all three weeks are fitted at the same time: none starts before the others are there.
    together, fit = threading.Barrier(3, timeout=120), R.TR.fit
    monkeypatch.setattr(R.TR, "fit", lambda *a, **k: (together.wait(), fit(*a, **k))[1])
    history = cleaned(spark, sf001)
    first = spark_pdf(R.weekly_backtest(history, **SMALL)).set_index("week").sort_index()
    sizes = duck(sf001, f"SELECT floor(Time / 604800)::BIGINT AS week, count(*) AS n, sum(Class) AS pos FROM ({CLEAN_SQL}) GROUP BY 1 ORDER BY 1")
    assert first.index.tolist() == sizes.week.tolist()[1:]
    assert first.test_rows.tolist() == sizes.n.tolist()[1:] and first.test_pos.tolist() == sizes.pos.tolist()[1:]
    assert first.train_rows.tolist() == sizes.n.cumsum().tolist()[:-1]
    assert first.auprc.loc[1] > first.test_pos.loc[1] / first.test_rows.loc[1] and first.f1.between(0, 1).all()
    changed = history.withColumn("Amount", F.when(F.col("Time") >= 3 * R.WEEK, F.col("Amount") * 50).otherwise(F.col("Amount")))
    changed = changed.withColumn("Class", F.when(F.col("Time") >= 3 * R.WEEK, 1 - F.col("Class")).otherwise(F.col("Class")))
    again = spark_pdf(R.weekly_backtest(changed, **SMALL)).set_index("week").sort_index()
    pd.testing.assert_frame_equal(again.loc[:2], first.loc[:2])
    assert R.weekly_backtest(history.where(F.col("Time") < R.WEEK), **SMALL).count() == 0


@pytest.fixture(scope="module")
def parts(spark):
    """History in which V1 tells nothing, and live rows in which it tells fraud: made up for the test."""
    rows = spark.range(3000).select(
        F.col("id").alias("txn_id"), F.col("id").cast("double").alias("Time"), F.lit(5.0).alias("Amount"), (F.col("id") % 20 == 0).cast("int").alias("Class"),
        *[F.pmod(F.xxhash64("id", F.lit(k)), F.lit(1000)).cast("double").alias(f"V{k}") for k in range(1, 29)])
    live = rows.withColumn("Time", F.col("Time") + 3000).withColumn("V1", F.col("Class") * 5000 + F.col("V1")).withColumnRenamed("txn_id", "pred_id")
    return rows, live


@pytest.fixture(scope="module")
def promoted(spark, parts):
    """A registry after one cycle, its result, and a copy of its events."""
    registry = ModelRegistry(spark, work_dir(spark, "registry-test"))
    result = R.run_cycle(registry, "a", True, *parts, NOW, **SMALL).first()
    return registry, result, registry.events().orderBy("seq").collect()


def test_a_better_model_is_promoted_once(spark, parts, promoted):
    (history, live), (registry, result, events) = parts, promoted
    assert result.decision == "promoted" and result.challenger_f1 > result.champion_f1
    assert (result.trainable_rows, result.test_rows, result.mixed_rows) == (5400, 600, 4000)
    assert [r.kind for r in events] == ["alert", "serving", "retrain", "promotion", "decision"]
    (promotion,), serving = registry.promotions().collect(), registry.serving()
    assert promotion.run_id == serving.run_id and promotion.replaced_run_id not in (None, serving.run_id)
    assert R.run_cycle(registry, "a", True, history, live, NOW, **SMALL).first() == result
    assert registry.events().count() == 5 and spark.read.parquet(f"{registry.root}/runs").count() == 1

    soon = R.run_cycle(registry, "b", True, history, live, NOW + dt.timedelta(hours=23), **SMALL).first()
    assert soon.decision == "cooldown" and soon.champion_f1 == result.challenger_f1 and soon.mixed_rows is None
    later = R.run_cycle(registry, "c", True, history, live, NOW + dt.timedelta(hours=24), **SMALL).first()
    assert later.decision == "kept" and registry.serving() == serving


def test_a_cycle_cut_off_after_training_goes_on_from_there(spark, parts, promoted):
    _, result, events = promoted
    for done in (3, 4):
        cut = ModelRegistry(spark, work_dir(spark, "registry-test"))
        spark.createDataFrame(events[:done], EVENT_SCHEMA).write.parquet(f"{cut.root}/events")
        assert R.run_cycle(cut, "a", True, *parts, NOW, **SMALL).first() == result
        assert cut.events().count() == 5 and cut.serving().run_id == events[2].run_id


def test_cycles_without_reason_or_data_train_no_challenger(spark, parts):
    history, live = parts
    registry = ModelRegistry(spark, work_dir(spark, "registry-test"))
    for cycle, alert, rows, least, decision in [("a", False, live, 1000, "no_alert"), ("b", None, live, 1000, "no_alert"),
                                                ("c", True, live, 5401, "insufficient_data"), ("d", True, live.limit(0), 1000, "insufficient_data")]:
        result = R.run_cycle(registry, cycle, alert, history, rows, NOW, least, **SMALL).first()
        assert (result.decision, result.mixed_rows, result.challenger_f1, result.challenger_auprc) == (decision, None, None, None)
        assert result.alert_triggered == alert and result.test_rows == (600 if cycle != "d" else 0)
    assert registry.events().where("kind = 'retrain'").count() == 0 and registry.events().where("kind = 'serving'").count() == 1


def test_a_cycle_over_the_live_log(spark, sf001):
    row = R.drift_retrain_cycle(spark, sf001, **SMALL).first()
    live = duck(sf001, LABELED_LOG_SQL + " WHERE l.Class IS NOT NULL ORDER BY s.Time").Time
    cut = live[int(0.8 * len(live))]
    history = duck(sf001, f"SELECT count(*) AS n FROM ({TRAIN_SQL}) WHERE Time < {cut}").n[0]
    assert (row.test_rows, row.trainable_rows) == ((live >= cut).sum(), history + (live < cut).sum())
    assert row.decision in ("promoted", "kept") if row.alert_triggered else row.decision == "no_alert"
    if row.alert_triggered:
        assert row.mixed_rows == history + min((live < cut).sum(), int(history * 0.25 / 0.75))
