"""Calibrated scores against the definition, on counts and labels made up here."""

import random

import pytest

from riskloom.operators.calibration import calibrated_scores, pool_starts
from riskloom.plans import evaluation_jobs


def by_definition(rows, positives):
    """The largest, over starts up to an entry, of the smallest share of positives over ends from it on."""
    share = lambda a, b: sum(positives[a:b + 1]) / sum(rows[a:b + 1])
    size = range(len(rows))
    return [max(min(share(a, b) for b in size if b >= i) for a in size if a <= i) for i in size]


def test_pools_equal_the_definition():
    for seed in range(60):
        draw = random.Random(seed)
        rows = [draw.randint(1, 4) for _ in range(draw.randint(1, 25))]
        positives = [draw.randint(0, n) for n in rows]
        starts = pool_starts(rows, positives).tolist()
        found = [sum(k for k, s in zip(positives, starts) if s == own) / sum(n for n, s in zip(rows, starts) if s == own) for own in starts]
        assert found == pytest.approx(by_definition(rows, positives))
    assert len(pool_starts([], [])) == 0


def test_each_version_is_calibrated_over_all_stretches(spark):
    draw = random.Random(5)
    made = [(v, draw.randint(0, 60) / 60, draw.random() < 0.4) for v in "ab" for _ in range(400)]
    made += [("none", s / 7, False) for s in range(7)]
    table = spark.createDataFrame(made, "version string, score double, fraud boolean")
    found = calibrated_scores(table, "version", "score", "fraud").collect()
    for version in ("a", "b", "none"):
        own = sorted((r for r in found if r.version == version), key=lambda r: r.score)
        assert [r.score for r in own] == sorted({s for v, s, _ in made if v == version})
        assert sum(r.rows for r in own) == sum(v == version for v, _, _ in made)
        assert [r.calibrated for r in own] == pytest.approx(by_definition([r.rows for r in own], [r.positives for r in own]))
    assert calibrated_scores(table.limit(0), "version", "score", "fraud").count() == 0


def test_logged_scores_keep_their_number_of_frauds(spark, sf001, odd):
    for root in (sf001, odd):
        found = evaluation_jobs.calibrate_scores(spark, root).toPandas().sort_values(["model_version", "fraud_probability"])
        assert len(found) and not found.duplicated(["model_version", "fraud_probability"]).any()
        for _, own in found.groupby("model_version"):
            assert own["calibrated"].is_monotonic_increasing and own["calibrated"].between(0, 1).all()
            assert (own["rows"] * own["calibrated"]).sum() == pytest.approx(own["positives"].sum())
