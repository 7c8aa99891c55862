"""Streams over tables stored as one file and as a folder of part files, and over batches that are repeated."""

import os

import pytest
from pyspark.sql import types as T
from riskloom.session import work_dir
from riskloom.sources.files import batch_folders, write_once
from riskloom.streaming.labelling import labels_for, written_labels


@pytest.fixture(scope="module")
def small():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def rows(df):
    return sorted(map(str, df.collect()))


def test_a_repeated_batch_is_written_once(spark):
    out = work_dir(spark, "batches")
    for _ in range(2):
        write_once(spark.range(5), f"{out}/batch=00000000")
    assert batch_folders(spark, out) and spark.read.parquet(*batch_folders(spark, out)).count() == 5


def test_a_file_reads_only_labels_of_its_own_time(spark):
    history = spark.createDataFrame([(float(t), 1.0, t % 2, t) for t in range(100)] + [(None, 1.0, 1, 100)],
                                    "Time double, Amount double, Class int, txn_id long")
    labels = written_labels(history)
    rows = spark.createDataFrame([(20.0,), (None,), (float("nan"),), (25.0,)], "Time double")
    found = labels_for(rows, labels)
    assert {r.Time for r in found.collect()} == {None, *map(float, range(20, 26))}
    assert "GreaterThanOrEqual(Time,20.0)" in found._jdf.queryExecution().toString()
    assert {r.Time for r in labels_for(rows.limit(0), labels).collect()} == {None}
