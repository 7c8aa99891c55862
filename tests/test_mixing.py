"""Mixing: exact sizes, every reference row once, a permutation of positions, and invariance."""

import math

import pytest
from pyspark.sql import functions as F

from riskloom.operators.sampling import largest_remainder, mix as mix_rows, sample_rows, split_quotas
from riskloom.plans import history, mixing_jobs
from tests.conftest import spark_pdf


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_mix_sizes_and_permutation(spark, request, which):
    root = request.getfixturevalue(which)
    m = spark_pdf(mixing_jobs.mix(spark, root))
    ref = m[m.source == "reference"]
    live = m[m.source == "live"]
    split = spark_pdf(history.chronological_data_split(spark, root))
    r = (split.part == "train").sum()
    from riskloom.plans.common import labelled_log
    n_live = labelled_log(spark, root).where(F.col("Class").isNotNull()).count()
    assert len(ref) == r and ref.row_id.is_unique
    assert len(live) == min(n_live, int(r * (1 - 0.75) / 0.75)) and live.row_id.is_unique
    assert sorted(m.position) == list(range(len(m)))
    p = spark_pdf(mixing_jobs.prepare_training_data(spark, root)).iloc[0]
    assert p.total_records == len(m) and p.class_0 + p.class_1 == p.total_records
    assert math.isclose(p.ref_ratio, r / len(m))


def test_small_cases(spark):
    """Quota and mix sizes of small hand-made tables."""
    assert split_quotas({0: 900, 1: 100}) == {"train": {0: 576, 1: 64}, "validation": {0: 144, 1: 16},
                                              "test": {0: 180, 1: 20}}
    assert largest_remainder(3, {0: 1, 1: 1}) == {0: 2, 1: 1}
    ref = spark.range(100).withColumnRenamed("id", "txn_id").withColumn("Class", F.lit(0))
    live = spark.range(500).withColumnRenamed("id", "pred_id").withColumn("Class", F.lit(1))
    for r, want in [(0.75, 33), (0.8, 24), (0.25, 300)]:
        assert mix_rows(ref, live, r).where("source = 'live'").count() == want
    empty = spark.range(0).withColumnRenamed("id", "txn_id").withColumn("Class", F.lit(0))
    assert mix_rows(empty, live, 0.75).count() == 500


def test_sample_is_partitioning_independent(spark, sf001):
    from riskloom.plans.common import cleaned
    c = cleaned(spark, sf001)
    a = {r.txn_id for r in sample_rows(c, n=300).collect()}
    b = {r.txn_id for r in sample_rows(c.repartition(7), n=300).collect()}
    assert a == b and len(a) == 300
    assert sample_rows(c, fraction=0.1).count() == round(0.1 * c.count())


def test_stratified_split_quotas_and_invariance(spark, sf001):
    s1 = spark_pdf(history.stratified_split(spark, sf001))
    counts = s1.groupby("Class").size().to_dict()
    q = split_quotas(counts)
    got = s1.groupby(["split", "Class"]).size().to_dict()
    for part, per in q.items():
        for k, v in per.items():
            assert got.get((part, k), 0) == v
    s2 = spark_pdf(history.stratified_split(spark, sf001))
    assert s1.sort_values("txn_id").split.tolist() == s2.sort_values("txn_id").split.tolist()


def test_shuffle_is_a_permutation(spark, sf001):
    s = spark_pdf(history.shuffle(spark, sf001))
    assert sorted(s.position) == list(range(len(s))) and s.txn_id.is_unique
