"""The prediction log against the topic and the history."""

import pandas as pd
import pytest

from riskloom.plans import log_jobs
from tests.conftest import duck, frames_equal, spark_pdf


@pytest.mark.parametrize("job, sql, keys", [
    (log_jobs.score_latency_percentiles, log_jobs.SCORE_LATENCY_PERCENTILES_SQL, ["hour"]),
    (log_jobs.label_conflicts, log_jobs.LABEL_CONFLICTS_SQL, ["Time", "Amount"])])
def test_equals_reference_sql(spark, sf001, odd, job, sql, keys):
    for root in (sf001, odd):
        frames_equal(spark_pdf(job(spark, root)), duck(root, sql), keys)
