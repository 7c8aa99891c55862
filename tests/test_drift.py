"""Drift jobs against their reference SQL."""

import pytest
from riskloom.plans import drift_jobs as J
from tests.conftest import duck, frames_equal, spark_pdf

CASES = [
    (J.psi, J.PSI_SQL, ["column_name"]),
    (J.split_drift_psi, J.SPLIT_DRIFT_PSI_SQL, ["feature"]),
    (J.ks_test, J.KS_TEST_SQL, ["column_name"]),
    (J.drift_score, J.DRIFT_SCORE_SQL, None),
    (J.data_drift, J.DATA_DRIFT_SQL, None),
    (J.concept_drift_labeled, J.CONCEPT_DRIFT_LABELED_SQL, None),
    (J.concept_drift_unlabeled, J.CONCEPT_DRIFT_UNLABELED_SQL, None),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql, key):
    root = request.getfixturevalue(which)
    frames_equal(spark_pdf(job(spark, root)), duck(root, sql), key)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_drift_by_model_version(spark, request, which):
    root = request.getfixturevalue(which)
    got = spark_pdf(J.feature_drift_by_model_version(spark, root))
    frames_equal(got, duck(root, J.FEATURE_DRIFT_BY_MODEL_VERSION_SQL), ["model_version", "column_name"])
