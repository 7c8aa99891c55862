"""What jobs write beside their result: reports, rejects, promotions and statistics.  Messages are made up here."""

import logging

import pytest

from riskloom.plans import history, monitoring_jobs
from riskloom.schemas import MODEL_RUNS_SCHEMA
from riskloom.sources.files import batch_folders, write_once
from riskloom.sources.tables import read_table
from tests.conftest import duck


def test_split_reports_the_classes_of_the_train_part(spark, sf001, tmp_path):
    history.chronological_data_split(spark, sf001, str(tmp_path / "split"))
    report = spark.read.json(str(tmp_path / "split/report")).first()
    want = duck(sf001, f"SELECT count(*) AS n, sum(Class) AS f FROM ({history.CHRONOLOGICAL_DATA_SPLIT_SQL}) WHERE part = 'train'").iloc[0]
    assert (report.total, report.normal, report.fraud) == (want.n, want.n - want.f, want.f)
    assert report.fraud_ratio == pytest.approx(want.f / want.n)


def test_features_keep_their_statistics_and_name_missing_inputs(spark, sf001, tmp_path):
    history.engineer_features(spark, sf001, str(tmp_path / "stats"))
    kept = spark.read.json(str(tmp_path / "stats")).first()
    want = duck(sf001, f"SELECT avg(Amount) AS m, median(Amount) AS d FROM ({history.CLEAN_SQL}) JOIN ({history.CHRONOLOGICAL_DATA_SPLIT_SQL}) "
                       "USING (txn_id) WHERE part = 'train'").iloc[0]
    assert (kept.mean_amt, kept.median_amt) == (pytest.approx(want.m), pytest.approx(want.d))
    read_table(spark, sf001, "card_txn").drop("V3", "Amount").write.parquet(str(tmp_path / "card_txn.parquet"))
    with pytest.raises(ValueError, match=r"\['V3', 'Amount'\]"):
        history.engineer_features(spark, str(tmp_path))


def test_promotions_are_recorded_and_no_run_is_reported(spark, sf001, tmp_path, caplog):
    compared = monitoring_jobs.compare_models(spark, sf001, str(tmp_path / "promotions")).where("promoted").collect()
    recorded = spark.read.parquet(str(tmp_path / "promotions")).collect()
    assert recorded and {tuple(r) for r in recorded} == {(r.run_id, r.champion_run_id) for r in compared}
    spark.createDataFrame([], MODEL_RUNS_SCHEMA).write.parquet(str(tmp_path / "model_runs.parquet"))
    with caplog.at_level(logging.WARNING):
        assert monitoring_jobs.best_run(spark, str(tmp_path)).count() == 0
    assert "no finished run" in caplog.text


def test_a_batch_cut_off_half_way_is_written_anew(spark, tmp_path):
    batch = str(tmp_path / "batch=00000000")
    spark.range(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(batch)
    assert batch_folders(spark, str(tmp_path)) == []
    for _ in range(2):
        write_once(spark.range(5), batch)
    assert spark.read.parquet(*batch_folders(spark, str(tmp_path))).count() == 5
