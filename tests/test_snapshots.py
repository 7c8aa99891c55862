"""Snapshot store: manifests against SQL, round trips, pointer rules and retries."""

import pytest

from riskloom.operators.snapshots import SnapshotStore
from riskloom.plans import snapshot_jobs as S
from riskloom.session import work_dir
from tests.conftest import duck, frames_equal, spark_pdf

CASES = [(S.version_save, S.VERSION_SAVE_SQL, ["version"]), (S.version_load, S.VERSION_LOAD_SQL, ["txn_id"]),
         (S.version_rollback, S.VERSION_ROLLBACK_SQL, ["version"])]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql, key):
    frames_equal(spark_pdf(job(spark, sf001)), duck(sf001, sql), key)


def test_list_versions(spark, sf001):
    v = spark_pdf(S.version_list(spark, sf001))
    assert v.version.tolist() == ["v0001", "v0002", "v0003"]
    assert (v.size_bytes > 0).all() and (v.created_at <= v.modified_at).all()
    assert v.is_current.tolist() == [False, False, True]


def test_retry_and_named_versions(spark):
    store = SnapshotStore(spark, work_dir(spark, "snap-test"))
    df = spark.range(5)
    assert store.save(df, request_id="a") == "v0001"
    assert store.save(df, request_id="a") == "v0001"
    assert store.save(df, version="gold") == "gold"
    with pytest.raises(ValueError):
        store.save(df, version="gold")
    assert store.load("v0009").count() == 0
    assert store.load("v0009").columns == ["id"]
    assert sorted(r.id for r in store.load("v0001").collect()) == list(range(5))
