"""Label-join and evaluation jobs against their reference SQL."""

import pytest

from riskloom.plans import evaluation_jobs as E
from riskloom.plans import label_jobs as L
from tests.conftest import duck, frames_equal, spark_pdf

CASES = [
    (L.label_join_prediction_log, L.LABEL_JOIN_PREDICTION_LOG_SQL, ["pred_id"]),
    (E.confusion_metrics, E.CONFUSION_METRICS_SQL, None),
    (E.classification_report, E.CLASSIFICATION_REPORT_SQL, ["label"]),
    (E.pr_curve, E.PR_CURVE_SQL, ["threshold"]),
    (E.best_threshold, E.BEST_THRESHOLD_SQL, None),
    (E.average_precision, E.AVERAGE_PRECISION_SQL, None),
    (E.score_distribution, E.SCORE_DISTRIBUTION_SQL, None),
    (E.recent_metrics, E.RECENT_METRICS_SQL, None),
    (E.decide_predictions, E.DECIDE_PREDICTIONS_SQL, ["pred_id"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql, key):
    root = request.getfixturevalue(which)
    frames_equal(spark_pdf(job(spark, root)), duck(root, sql), key)
