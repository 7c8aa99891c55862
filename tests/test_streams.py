"""Streaming jobs equal their batch counterparts, across micro-batches and a restart."""

import os

import pandas as pd
import pytest

from riskloom.operators.rolling import rolling_amount_stats
from riskloom.plans import monitoring_jobs
from riskloom.schemas import INPUT_COLUMNS
from riskloom.session import work_dir
from riskloom.streaming import counts as C
from riskloom.streaming import labelling as L
from tests.conftest import frames_equal, spark_pdf

KEY = ["topic", "partition", "offset"]
DECODED = ["key", "topic", "partition", "offset", "broker_ts", *INPUT_COLUMNS]


def _split_copy(spark, root, table, folder, parts):
    """Cut a table into ``parts`` files in file order, to feed a file stream in several batches."""
    pdf = pd.read_parquet(f"{root}/{table}.parquet")
    os.makedirs(folder, exist_ok=True)
    size = (len(pdf) + parts - 1) // parts
    files = []
    for i in range(parts):
        p = os.path.join(folder, f"part-{i:03d}.parquet")
        pdf.iloc[i * size:(i + 1) * size].to_parquet(p, index=False)
        files.append(p)
    return files


def test_watch_labels_waiting_files_together(spark, tmp_path):
    """Three waiting files take one micro-batch, and still give an output per file and a report on each."""
    staging, out = tmp_path / "staging", str(tmp_path / "out")
    staging.mkdir()
    history = spark.createDataFrame([(1, 0.0, 1.0, 0), (2, 0.0, 2.0, 1), (3, 2.0, 2.0, 1)], "txn_id long, Time double, Amount double, Class int")

    def watch(*arriving):
        for i, time in arriving:
            pd.DataFrame({"topic": ["t"] * 2, "partition": pd.Series([0, 0], dtype="int32"), "offset": [2 * i, 2 * i + 1],
                          "Time": [time] * 2, "Amount": [1.0, 2.0]}).to_parquet(staging / f"f{i}.parquet", index=False)
        L.start_label_watch(spark, str(staging), history, out, str(tmp_path / "checkpoint")).awaitTermination()

    watch((0, 0.0), (1, 1.0), (2, 2.0))
    assert [f for f in os.listdir(out) if f.startswith("batch=")] == ["batch=00000000"]
    assert sorted(f for f in os.listdir(f"{out}/batch=00000000") if "=" in f) == ["source_file=f0.parquet", "source_file=f2.parquet"]
    report = spark.read.parquet(f"{out}/_reports/batch=00000000").orderBy("source_file").drop("batch_id").collect()
    assert [tuple(r) for r in report] == [("f0.parquet", 2, 1, 1, True), ("f1.parquet", 0, 0, 0, False), ("f2.parquet", 1, 0, 1, True)]
    watch((3, 2.0))
    assert sorted(tuple(r) for r in L.read_labelled(spark, out).select("source_file", "offset", "Class").collect()) == [
        ("f0.parquet", 0, 0), ("f0.parquet", 1, 1), ("f2.parquet", 5, 1), ("f3.parquet", 7, 1)]


def test_stream_counts_equal_batch_across_restart(spark, sf001, tmp_path):
    src = str(tmp_path / "log")
    files = _split_copy(spark, sf001, "score_log", src, 4)
    hidden = str(tmp_path / "later")
    os.makedirs(hidden)
    for f in files[2:]:
        os.rename(f, os.path.join(hidden, os.path.basename(f)))
    base = work_dir(spark, "counts-restart")
    C.start_hourly_counts(C.log_stream(spark, src, max_files_per_trigger=1), f"{base}/out", f"{base}/ck").awaitTermination()
    for f in files[2:]:
        os.rename(os.path.join(hidden, os.path.basename(f)), f)
    C.start_hourly_counts(C.log_stream(spark, src, max_files_per_trigger=1), f"{base}/out", f"{base}/ck").awaitTermination()
    exp = monitoring_jobs.prediction_counts(spark, sf001).where("count > 0").select("hour", "prediction", "count")
    frames_equal(spark_pdf(C.current_counts(spark, f"{base}/out")), spark_pdf(exp), ["hour", "prediction"])
