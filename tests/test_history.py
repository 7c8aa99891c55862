"""History jobs against their reference SQL, on the regular and the odd tables."""

import pytest

from riskloom.plans import history as H
from tests.conftest import duck, frames_equal, spark_pdf

CASES = [
    (H.clean_transactions, H.CLEAN_TRANSACTIONS_SQL, ["txn_id"]),
    (H.time_order, H.TIME_ORDER_SQL, ["txn_id"]),
    (H.chronological_data_split, H.CHRONOLOGICAL_DATA_SPLIT_SQL, ["txn_id"]),
    (H.class_distribution, H.CLASS_DISTRIBUTION_SQL, None),
    (H.time_features, H.TIME_FEATURES_SQL, ["txn_id"]),
    (H.amount_stats, H.AMOUNT_STATS_SQL, None),
    (H.amount_features, H.AMOUNT_FEATURES_SQL, ["txn_id"]),
    (H.engineer_features, H.ENGINEER_FEATURES_SQL, ["txn_id"]),
    (H.profile, H.PROFILE_SQL, ["column_name"]),
    (H.union_by_name, H.UNION_BY_NAME_SQL, None),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql, key):
    root = request.getfixturevalue(which)
    frames_equal(spark_pdf(job(spark, root)), duck(root, sql), key)
